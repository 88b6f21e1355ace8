"""What the price history says about the market: single new sales, and the market as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.medians import exact_median
from hammerprice.operators.rolling import preceding_median
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.plans.price_history import CORRECTED_RULES, Dictionary, kept_sales, sellable_from_listings
from hammerprice.session import materialize

PAIR = ["card_id", "condition"]


def value_new_auctions(added: DataFrame, listings: DataFrame, rates: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Each new sale beside what the same card in the same condition cost in the month before.

    ``added`` are auctions that ``listings`` lacks; they never count for each other.  Earlier
    sales are those that the corrected price history keeps.  ``price_ratio`` is the sale's
    price divided by their exact median: below 1 is a bargain.  Only products that were sold
    anew are looked up in the past.
    """
    fresh = sellable_from_listings(added, rates, dictionary, CORRECTED_RULES.rate_mode, extra=())
    fresh = fresh.where(F.col("auction_end").isNotNull() & F.col("final_price_usd").isNotNull())
    sold = sellable_from_listings(listings, rates, dictionary, CORRECTED_RULES.rate_mode, extra=())
    sold = sold.join(broadcast_if_small(fresh.select(*PAIR).distinct()), PAIR, "left_semi")
    valued = preceding_median(fresh, kept_sales(sold, CORRECTED_RULES), PAIR, "auction_end", "final_price_usd")
    price, market = F.col("final_price_usd"), F.col("preceding_median")
    return valued.select(
        "auction_id",
        *PAIR,
        "auction_end",
        price.alias("price_usd"),
        F.col("n_window").alias("n_sales"),
        market.alias("market_price"),
        (price.cast("double") / F.nullif(market.cast("double"), F.lit(0.0))).alias("price_ratio"),
    )


def market_price_index(history: DataFrame) -> DataFrame:
    """Monthly index of all prices, 100 in the first month, from matched products only.

    ``history`` is a price history.  A card in one condition has the exact median of its sales
    as its price of a month.  The index moves by the geometric mean of the price changes of
    those sold in both this month and the one before, so a changed mix of cards and
    conditions doesn't move it.  Months without sales are listed, too.
    """
    prices = materialize(exact_median(history, [*PAIR, "month"], "sold", "ignore"), "monthly-prices")
    before = Window.partitionBy(*PAIR).orderBy("month")
    one_month = F.make_ym_interval(F.lit(0), F.lit(1))
    steps = (
        prices.where("median > 0")
        .withColumns({"_month": F.lag("month").over(before), "_price": F.lag("median").over(before)})
        .where(F.col("_month") + one_month == F.col("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("matched_pairs"), F.avg(F.log(F.col("median") / F.col("_price"))).alias("_growth"))
    )
    span = prices.agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = span.where("a is not null").select(F.explode(F.sequence("a", "b", one_month)).alias("month"))
    so_far = F.sum(F.coalesce("_growth", F.lit(0.0))).over(Window.orderBy("month"))  # one row a calendar month
    return months.join(steps, "month", "left").select(
        "month",
        F.coalesce("matched_pairs", F.lit(0).cast("long")).alias("matched_pairs"),
        F.exp("_growth").alias("change"),
        (100 * F.exp(so_far)).alias("index_value"),
    )
