"""Streaming jobs over folders of arriving parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hammerprice.operators.listings import RAW_COLUMNS
from hammerprice.operators.store import VersionedTable, insert_if_absent
from hammerprice.plans import ingest as ig
from hammerprice.plans.refresh import PriceStore

QUOTE_COLUMNS = ["date", "open", "high", "low", "close"]


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _part(batch_id: int) -> str:
    return f"{batch_id:012d}"


def stream_dedup(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out_root: str,
    checkpoint: str,
    key: str = "auction_id",
    order: str = "id",
    files_per_batch: int = 1,
) -> VersionedTable:
    """Pass each row whose ``key`` no earlier row had, in this or any earlier micro-batch.

    The output table doubles as the durable set of seen keys: each micro-batch
    keeps its smallest-``order`` row per new key and is committed as one part.
    """
    out = VersionedTable(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _part(batch_id)
        if out.has(part):
            return
        seen = out.all_parts(schema).select(key)
        out.append(insert_if_absent(seen, batch, key, order), part)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, handle, checkpoint)
    return out


QUOTE_SCHEMA = "date date, open decimal(12,6), high decimal(12,6), low decimal(12,6), close decimal(12,6)"


def stream_rate_quotes(
    spark: SparkSession, source: str, page_schema: StructType, rates: DataFrame, out_root: str, checkpoint: str, files_per_batch: int = 1
) -> VersionedTable:
    """Store each streamed quote whose date is neither in ``rates`` nor seen before."""
    out = VersionedTable(spark, out_root)
    schema = StructType.fromDDL(QUOTE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _part(batch_id)
        if out.has(part):
            return
        known = rates.select("date").unionByName(out.all_parts(schema).select("date"))
        out.append(ig.ingest_rate_pages(batch, known), part)

    stream = spark.readStream.schema(page_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, handle, checkpoint)
    return out


def stream_ingest(
    spark: SparkSession,
    source: str,
    file_schema: StructType,
    item_pages: DataFrame,
    prior_store: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> VersionedTable:
    """Handle each arriving id batch file: extract its pages, store new listings, retire it.

    A file name already handled does nothing.  New ids continue from the largest
    id of the prior store and the rows already added, rising in order of handling.
    Handled files are retired into a log table (their names and batch), committed
    after the rows they produced.  A run stopped between the two keeps the rows and only
    retires the files when it is repeated.
    """
    out = VersionedTable(spark, out_root)
    handled = VersionedTable(spark, out_root.rstrip("/") + "-handled")
    store_schema = prior_store.select(*RAW_COLUMNS).schema
    handled_schema = StructType.fromDDL("file_name string, file_id bigint, batch string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _part(batch_id)
        if handled.has(part):
            return
        done = handled.all_parts(handled_schema).select("file_name")
        fresh = batch.join(done, "file_name", "left_anti")
        first = fresh.groupBy("file_name").agg(F.min(F.struct("created_at", "file_id", "body")).alias("_f"))
        files = first.select("file_name", "_f.created_at", "_f.file_id", "_f.body")
        if not out.has(part):
            store = prior_store.select(*RAW_COLUMNS).unionByName(out.all_parts(store_schema))
            added, _ = ig.ingest_id_batches(files, item_pages, store)
            out.append(added, part)
        handled.append(files.select("file_name", "file_id", F.lit(part).alias("batch")), part)

    stream = spark.readStream.schema(file_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, handle, checkpoint)
    return out


def stream_refresh(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: PriceStore,
    rates: DataFrame,
    checkpoint: str,
    files_per_batch: int = 1,
) -> PriceStore:
    """Keep ``store``'s price history current as stored listings arrive.

    Each micro-batch is applied with ``PriceStore.refresh_full`` under its batch
    id, so a replayed micro-batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.refresh_full(batch, rates, f"stream-{_part(batch_id)}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, handle, checkpoint)
    return store
