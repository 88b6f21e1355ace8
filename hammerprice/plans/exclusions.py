"""Why an auction is not in the price history: the first step at which it drops out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import yen_to_usd
from hammerprice.operators.baselines import (
    attach_baseline,
    filled_monthly_baselines,
    filter_by_baseline,
    monthly_baseline_median,
    observed_product_months,
)
from hammerprice.operators.conditions import sellable_sales
from hammerprice.operators.listings import clean_listings, current_listings
from hammerprice.operators.rates import daily_rates, store_sale_days
from hammerprice.operators.rules import single_product
from hammerprice.plans.price_history import CORRECTED_RULES, LEGACY_RULES, Dictionary, HistoryOptions, annotate
from hammerprice.session import materialize


def _later_steps(sellable: DataFrame, options: HistoryOptions) -> DataFrame:
    """``auction_id, kept`` of the sales with a baseline."""
    baselines = monthly_baseline_median(sellable, nulls=options.baseline_nulls)
    based = materialize(attach_baseline(sellable, filled_monthly_baselines(observed_product_months(sellable), baselines)), "based-sales")
    kept = filter_by_baseline(based, keep=options.keep).select("auction_id", F.lit(True).alias("kept"))
    return based.select("auction_id").join(kept, "auction_id", "left").select("auction_id", F.coalesce("kept", F.lit(False)).alias("kept"))


def _reason(price: str, kept: str) -> Column:
    return (
        F.when(F.col("tags") == 0, "no_tag")
        .when(F.col("products") == 0, "no_product")
        .when(F.col("products") > 1, "several_products")
        .when(F.col("card_id").isNull(), "excluded_condition")
        .when(F.col("auction_end").isNull(), "no_end_time")
        .when(F.col(price).isNull(), "no_price")
        .when(F.col(kept).isNull(), "no_baseline")
        .when(F.col(kept), "kept")
        .otherwise("outlier")
    )


def price_history_exclusions(raw: DataFrame, rates: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``auction_id, card_id, condition, reason, corrected_reason`` of every stored auction.

    Listings are tagged once; only prices, baselines and the outlier filter are worked out
    for both rule sets.  ``card_id`` and ``condition`` are null for auctions that are not
    single-card sales of one product.
    """
    clean, days = clean_listings(current_listings(raw)), store_sale_days(raw)
    legacy, corrected = (daily_rates(clean, rates, o.rate_mode, days=days) for o in (LEGACY_RULES, CORRECTED_RULES))
    tagged = materialize(
        annotate(clean, legacy, dictionary).select(
            "auction_id", "auction_end", "final_price_yen", "final_price_usd", "tag_list", "group_list", "products", F.size("tags").alias("tags")
        ),
        "tagged-listings",
    )
    single = single_product(tagged.where("tags > 0"))
    sales = sellable_sales(single, extra=("final_price_yen",))
    corrected = corrected.select(F.col("sale_date").alias("_day"), F.col("usd_yen_rate").alias("_rate"))
    both = sales.join(F.broadcast(corrected), F.to_date("auction_end") == F.col("_day"), "left")  # one row a calendar day
    sales = materialize(both.withColumn("corrected_usd", yen_to_usd("final_price_yen", "_rate")).drop("_day", "_rate"), "sellable")
    again = sales.withColumn("final_price_usd", F.col("corrected_usd"))
    steps = _later_steps(sales, LEGACY_RULES), _later_steps(again, CORRECTED_RULES).withColumnRenamed("kept", "corrected_kept")
    return (
        tagged.select("auction_id", "auction_end", "tags", F.size("products").alias("products"), "final_price_usd")
        .join(sales.select("auction_id", "card_id", "condition", "corrected_usd"), "auction_id", "left")
        .join(steps[0], "auction_id", "left")
        .join(steps[1], "auction_id", "left")
        .select(
            "auction_id",
            "card_id",
            "condition",
            _reason("final_price_usd", "kept").alias("reason"),
            _reason("corrected_usd", "corrected_kept").alias("corrected_reason"),
        )
    )
