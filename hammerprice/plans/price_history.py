"""The price-history job: stored listings to a rolling median price per sale.

Plan shape.  Everything up to the sellable sales is row-local on the listings: the
store view is one grouped ``min`` (shuffle by auction id), cleaning is a
projection, the day-rate table is broadcast, and tagging and product rules are
literal expressions.  The only further shuffles are by product and condition:
the monthly baseline histogram, the baseline fill (one row per month) and the
rolling-median buckets, plus the final sort that the published table is
ordered by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.baselines import (
    attach_baseline,
    filled_monthly_baselines,
    filter_by_baseline,
    monthly_baseline_median,
    observed_product_months,
)
from hammerprice.operators.conditions import sellable_sales
from hammerprice.operators.listings import clean_listings, current_listings
from hammerprice.operators.rates import convert_currency, daily_rates, store_sale_days
from hammerprice.operators.rolling import rolling_median
from hammerprice.operators.rules import single_product, with_rule_matches
from hammerprice.operators.tagging import tag_pattern_lists, with_tag_matches
from hammerprice.session import materialize

HISTORY_COLUMNS = ["auction_id", "card_id", "date", "month", "condition", "median_cost", "sold", "scrape_time"]
HISTORY_ORDER = ["card_id", "condition", "date", "auction_id"]


@dataclass(frozen=True)
class HistoryOptions:
    """Switches between the legacy pipeline's rules and the corrected ones.

    ``rate_mode``: ``observed`` carries rates from earlier sale days only;
    ``asof`` uses every stored rate.  ``baseline_nulls``: ``last`` counts null
    prices in baseline medians; ``ignore`` drops them.  ``keep``: ``below`` keeps
    sales under the outlier threshold; ``at_or_above`` drops them instead.
    """

    rate_mode: str = "observed"
    baseline_nulls: str = "last"
    keep: str = "below"


LEGACY_RULES = HistoryOptions()
CORRECTED_RULES = HistoryOptions(rate_mode="asof", baseline_nulls="ignore", keep="at_or_above")


@dataclass
class Dictionary:
    """The tag dictionary and product rules, as DataFrames."""

    tags: DataFrame
    patterns: DataFrame
    rules: DataFrame

    def pattern_lists(self) -> DataFrame:
        return tag_pattern_lists(self.tags, self.patterns)


def annotate(clean: DataFrame, day_rates: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Clean listings with dollar prices, tags, tag lists, rule matches and products.

    One row per listing, all row-local after the broadcast day-rate join.
    """
    priced = convert_currency(clean, day_rates)
    tagged = with_tag_matches(priced, dictionary.pattern_lists())
    with_lists = tagged.withColumns(
        {
            "tag_list": F.transform("tags", lambda t: t["tag"]),
            "group_list": F.transform("tags", lambda t: t["group_id"]),
        }
    )
    return with_rule_matches(with_lists, dictionary.rules)


def unambiguous_from(annotated: DataFrame) -> DataFrame:
    """Tagged listings that match exactly one product (confidence never breaks ties)."""
    return single_product(annotated.where(F.size("tags") > 0))


def sellable_from_listings(
    raw: DataFrame,
    rates: DataFrame,
    dictionary: Dictionary,
    rate_mode: str = "observed",
    extra: tuple[str, ...] = ("scrape_time",),
    materialized: bool = True,
) -> DataFrame:
    """Sellable sales (plus ``extra`` columns) from raw stored listings.

    The baseline, the month list and the join each read the sellable sales, so
    by default they are written once as a table under the session's checkpoint
    folder: the listing scan, tagging and rules then run once, and later stages
    restart from that table if an executor is lost.
    """
    clean = clean_listings(current_listings(raw))
    day_rates = daily_rates(clean, rates, rate_mode, days=store_sale_days(raw))
    annotated = annotate(clean, day_rates, dictionary)
    sellable = sellable_sales(unambiguous_from(annotated), extra=extra)
    return materialize(sellable, "sellable") if materialized else sellable


def kept_sales(sellable: DataFrame, options: HistoryOptions = LEGACY_RULES) -> DataFrame:
    """Sales that pass the outlier filter against their filled monthly baseline."""
    baselines = monthly_baseline_median(sellable, nulls=options.baseline_nulls)
    filled = filled_monthly_baselines(observed_product_months(sellable), baselines)
    return filter_by_baseline(attach_baseline(sellable, filled), keep=options.keep)


def history_from_kept(kept: DataFrame) -> DataFrame:
    """Rolling one-month median over the kept sales, in the published shape and order."""
    rolled = rolling_median(kept, ["card_id", "condition"], "auction_end", "final_price_usd", months=1)
    return rolled.select(
        "auction_id",
        "card_id",
        F.col("auction_end").alias("date"),
        "month",
        "condition",
        F.round("rolling_median", 2).cast("decimal(18,2)").alias("median_cost"),
        F.col("final_price_usd").alias("sold"),
        "scrape_time",
    )


def price_history_from_sellable(sellable: DataFrame, options: HistoryOptions = LEGACY_RULES, ordered: bool = True) -> DataFrame:
    """The price history of a set of sellable sales (carrying ``scrape_time``)."""
    history = history_from_kept(kept_sales(sellable, options))
    return history.orderBy(*HISTORY_ORDER) if ordered else history


def price_history(
    raw: DataFrame,
    rates: DataFrame,
    dictionary: Dictionary,
    options: HistoryOptions = LEGACY_RULES,
    ordered: bool = True,
) -> DataFrame:
    """The flagship: rolling median USD price per product and condition for every surviving sale."""
    sellable = sellable_from_listings(raw, rates, dictionary, options.rate_mode)
    return price_history_from_sellable(sellable, options, ordered)
