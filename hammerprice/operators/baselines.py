"""Monthly baselines, their forward fill and the outlier filter built on them.

Baseline frames hold one row per product, condition and month, so they are small
next to the sales (bounded by products x conditions x months) and are broadcast to
the sales after a counted size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.medians import month_range_median
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.session import materialize

GROUP_KEYS = ["card_id", "condition"]
BASELINE_CONFIDENCE = 100
BASELINE_MONTHS = 3
OUTLIER_PERCENT = 20


def monthly_baseline_median(
    sellable: DataFrame,
    months: int = BASELINE_MONTHS,
    confidence: int = BASELINE_CONFIDENCE,
    nulls: str = "last",
) -> DataFrame:
    """Per product, condition and month with a sale at ``confidence``: the median of
    individual such sales over the ``2 * months + 1`` calendar months centred on it.

    ``nulls='last'`` is the legacy median (null prices counted, sorted last);
    ``nulls='ignore'`` drops null prices first, so a month whose sales are all
    null gets no baseline.
    """
    base = sellable.where((F.col("card_value") == confidence) & F.col("month").isNotNull())
    if nulls == "ignore":
        base = base.where(F.col("final_price_usd").isNotNull())
    medians = month_range_median(base, GROUP_KEYS, "month", "final_price_usd", months, months, nulls)
    return medians.select(*GROUP_KEYS, "month", F.col("median").alias("baseline"))


def observed_product_months(sellable: DataFrame) -> DataFrame:
    """Distinct product, condition and month of the sellable sales (any confidence)."""
    return sellable.where(F.col("month").isNotNull()).select(*GROUP_KEYS, "month").distinct()


def filled_monthly_baselines(observed_months: DataFrame, baselines: DataFrame) -> DataFrame:
    """Carry each baseline forward to later observed months without one, never backward.

    A month takes the latest baseline month at or before it; months before the
    first baseline, and months whose carried baseline is null, get no row.
    """
    marked = observed_months.withColumn("_observed", F.lit(True)).join(
        baselines.select(*GROUP_KEYS, "month", F.struct(F.col("baseline").alias("v")).alias("_b")),
        GROUP_KEYS + ["month"],
        "full",
    )
    running = Window.partitionBy(*GROUP_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = marked.withColumn("_carried", F.last("_b", ignorenulls=True).over(running))
    return carried.where(F.col("_observed") & F.col("_carried.v").isNotNull()).select(
        *GROUP_KEYS, "month", F.col("_carried.v").cast("decimal(18,3)").alias("baseline")
    )


SALES_WITH_BASELINE_COLUMNS = [
    "auction_id",
    "card_id",
    "condition",
    "month",
    "auction_end",
    "card_value",
    "final_price_usd",
    "baseline",
]


def attach_baseline(sellable: DataFrame, filled: DataFrame) -> DataFrame:
    """Inner join of sales to their filled baseline on product, condition and month.

    Every sale column is kept; ``SALES_WITH_BASELINE_COLUMNS`` is the published shape.
    The filled baselines are written once, so their size check and the join do
    not compute them twice.
    """
    return sellable.join(broadcast_if_small(materialize(filled, "filled-baselines")), GROUP_KEYS + ["month"], "inner")


def filter_by_baseline(with_baseline: DataFrame, keep: str = "below", percent: int = OUTLIER_PERCENT) -> DataFrame:
    """Outlier filter: threshold = baseline x percent% / (confidence / 100), compared exactly.

    ``keep='below'`` keeps prices strictly under the threshold (as the legacy pipeline is
    written); ``keep='at_or_above'`` keeps the rest, dropping the very cheap sales.
    Rows with a null price or a confidence that is not positive never pass.
    """
    price = F.col("final_price_usd")
    lhs = price * F.col("card_value")
    rhs = F.col("baseline") * F.lit(percent)
    valid = price.isNotNull() & (F.col("card_value") > 0)
    if keep == "below":
        return with_baseline.where(valid & (lhs < rhs))
    if keep == "at_or_above":
        return with_baseline.where(valid & (lhs >= rhs))
    raise ValueError(f"keep must be 'below' or 'at_or_above', not {keep!r}")
