"""Gap-free numbering in a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.session import materialize


def dense_sequence(df: DataFrame, order: list, out: str = "n", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the order of ``order`` (ties broken by it only).

    The frame is range-partitioned by the order, each partition numbers its own
    rows, and per-partition row counts (one row per partition) give the offsets.
    The partitioned rows are written once: range bounds come from a sample, so counts
    and numbers taken from two evaluations could disagree and lose rows.  The order must
    be total for the numbering to be deterministic.
    """
    ordered = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    numbered = local.join(broadcast_if_small(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local") + (start - 1)).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
