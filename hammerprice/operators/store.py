"""Table upkeep on plain parquet: insert-if-absent, surrogate ids and keyed replace,
plus versioned tables whose readers always see a whole version.

A versioned table is a folder of version (or append) sub-folders; a version
becomes visible only when its commit marker is written after its data, so a
failed write is never read, and a replayed batch whose marker exists is skipped.
Paths go through the Hadoop file system API, so the folder may be on any shared
store the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.operators.sequence import dense_sequence
from hammerprice.operators.listings import current_listings


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str = "auction_id", order: str = "id") -> DataFrame:
    """Batch rows whose ``key`` is not in ``target``, one per key (smallest ``order``).

    The first writer wins and nothing is updated; inserting the same batch again
    adds nothing.
    """
    fresh = batch.join(target.select(key).distinct(), key, "left_anti")
    return current_listings(fresh, key, order).select(*batch.columns)


def first_in_file(df: DataFrame, unique_keys: list[str], position: str) -> DataFrame:
    """Rows whose every unique key value appears at no earlier ``position`` (nulls never clash)."""
    out = df
    for k in unique_keys:
        first = F.min(position).over(Window.partitionBy(k))
        out = out.withColumn(f"_first_{k}", F.col(k).isNull() | (first == F.col(position)))
    cond = F.lit(True)
    for k in unique_keys:
        cond = cond & F.col(f"_first_{k}")
    return out.where(cond).drop(*[f"_first_{k}" for k in unique_keys])


def insert_new_keys(target: DataFrame, batch: DataFrame, unique_keys: list[str], position: str) -> DataFrame:
    """Rows of ``batch`` to add: no unique key already in ``target`` or earlier in the batch."""
    fresh = batch
    for k in unique_keys:
        fresh = fresh.join(target.select(k).where(F.col(k).isNotNull()).distinct(), k, "left_anti")
    return first_in_file(fresh, unique_keys, position)


def max_id(target: DataFrame, col: str = "id") -> int:
    """The largest id of the target (0 when empty); one scalar reaches the driver."""
    value = target.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_ids(added: DataFrame, start_after: int, order: list, col: str = "id") -> DataFrame:
    """Give rows ids ``start_after + 1 ...`` in ``order`` with no gap (distributed numbering)."""
    numbered = dense_sequence(added.drop(col) if col in added.columns else added, order, "_n")
    return numbered.withColumn(col, (F.col("_n") + F.lit(start_after)).cast("bigint")).drop("_n")


def replace_by_key(target: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Delete every target row whose key is in the batch, then insert the batch.

    A key may own several rows; all of them go, even those the batch lacks.
    Applying the same batch twice gives the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return target.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)


class VersionedTable:
    """A parquet table kept as committed versions (``replace``) or committed parts (``append``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _committed(self) -> list[str]:
        marker_dir = f"{self.root}/_commits"
        if not self._exists(marker_dir):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(marker_dir)))

    def _commit(self, name: str) -> None:
        self._fs.create(self._Path(f"{self.root}/_commits/{name}"), True).close()

    def has(self, name: str) -> bool:
        return name in self._committed()

    def replace(self, df: DataFrame, version: str) -> bool:
        """Write ``df`` as version ``version``; False (nothing written) if already committed."""
        if self.has(version):
            return False
        df.write.mode("overwrite").parquet(f"{self.root}/v-{version}")
        self._commit(version)
        return True

    def append(self, df: DataFrame, part: str) -> bool:
        """Add ``df`` as part ``part``; False (nothing written) if already committed."""
        return self.replace(df, part)

    def version(self, name: str) -> DataFrame:
        """One committed version."""
        return self.spark.read.parquet(f"{self.root}/v-{name}")

    def latest(self, schema=None) -> DataFrame | None:
        """The newest committed version, or None (or an empty frame of ``schema``)."""
        names = self._committed()
        if not names:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.version(names[-1])

    def all_parts(self, schema) -> DataFrame:
        """Every committed part, unioned (an empty frame of ``schema`` when none)."""
        names = self._committed()
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/v-{n}" for n in names])
