"""Exact medians of money values, grouped and over month ranges.

Grouped medians never collect a group's values.  Each group is first reduced to a
histogram of (value, count) rows with partial aggregation, so a hot group costs
one row per distinct price (cents are coarse) rather than one per sale.  A
running count over the histogram then locates the middle ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _middle(value: str, rank: Column) -> Column:
    """The histogram value at 1-based ``rank`` (null when it falls on nulls or outside)."""
    return F.max(F.when((F.col("_cum") - F.col("_w") < rank) & (rank <= F.col("_cum")), F.col(value)))


def median_from_histogram(hist: DataFrame, keys: list[str], value: str, weight: str, nulls: str = "last") -> DataFrame:
    """Exact median per group from rows (keys, value, weight).

    ``nulls='last'`` counts null values in the size and sorts them after every
    number; the median is the mean of the non-null values among the middle one or
    two.  ``nulls='ignore'`` is the standard median of the non-null values.  Empty
    groups give null.  Returns keys, ``n_all``, ``n_known`` and ``median`` (decimal,
    three places when values have two).
    """
    if nulls not in ("last", "ignore"):
        raise ValueError(f"nulls must be 'last' or 'ignore', not {nulls!r}")
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    h = hist.select(*keys, value, F.col(weight).cast("bigint").alias("_w")).withColumns(
        {
            "_cum": F.sum("_w").over(ordered),
            "_n_all": F.sum("_w").over(whole),
            "_n_known": F.sum(F.when(F.col(value).isNotNull(), F.col("_w")).otherwise(0)).over(whole),
        }
    )
    n = F.col("_n_all") if nulls == "last" else F.col("_n_known")
    h = h.withColumns({"_r1": F.floor((n + 1) / 2), "_r2": F.floor(n / 2) + 1})
    agg = h.groupBy(*keys).agg(
        F.first("_n_all").alias("n_all"),
        F.first("_n_known").alias("n_known"),
        _middle(value, F.col("_r1")).alias("_v1"),
        _middle(value, F.col("_r2")).alias("_v2"),
    )
    v1, v2 = F.col("_v1"), F.col("_v2")
    median = (
        F.when(v1.isNotNull() & v2.isNotNull(), (v1 + v2) / 2)
        .when(v1.isNotNull(), v1)
        .otherwise(v2)
    )
    return agg.select(*keys, "n_all", "n_known", median.cast("decimal(18,3)").alias("median"))


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, weight) with partial aggregation; null values are counted too."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("weight"))


def exact_median(df: DataFrame, keys: list[str], value: str, nulls: str = "last") -> DataFrame:
    """Exact grouped median of ``value`` (see ``median_from_histogram``)."""
    return median_from_histogram(value_histogram(df, keys, value), keys, value, "weight", nulls)


def month_range_median(
    sales: DataFrame, keys: list[str], month: str, value: str, before: int, after: int, nulls: str = "last"
) -> DataFrame:
    """Per group and month that has a sale: the median over sales ``before``..``after`` months away.

    Each sale counts once per target month.  The monthly histogram is copied to
    the months it affects (one copy per offset, not per sale), re-aggregated and
    reduced to medians; months without a sale of their own are dropped.
    """
    monthly = value_histogram(sales, keys + [month], value)
    offsets = F.explode(F.sequence(F.lit(-after), F.lit(before))).alias("_k")
    spread = monthly.select(*keys, month, value, "weight", offsets).select(
        *keys,
        F.add_months(F.to_date(month), F.col("_k")).cast("timestamp_ntz").alias(month),
        value,
        "weight",
    )
    reaggregated = spread.groupBy(*keys, month, value).agg(F.sum("weight").alias("weight"))
    medians = median_from_histogram(reaggregated, keys + [month], value, "weight", nulls)
    own = sales.select(*keys, month).distinct()
    return medians.join(own, keys + [month], "left_semi")


def approx_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate grouped median with a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error under
    1/10,000 of the group size and merges partial sketches before the shuffle, so
    it is cheap for dashboards over the whole history.  ``n_priced`` is exact.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias("n_priced"),
        F.percentile_approx(value, 0.5, accuracy).cast("decimal(18,2)").alias("approx_median"),
    )
