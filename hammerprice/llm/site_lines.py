"""Removal of boilerplate lines that many sites share.

Every line hash gets a HyperLogLog sketch of the sites it stands on; sketches merge in
partial aggregation, so a line on every page costs one sketch a task.  The estimate
settles clear cases; lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.session import materialize
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.sources.tables import read_table

_SKETCH_BITS = 12
_MARGIN = 0.1  # about six standard errors of a sketch of this size
_MAX_BROADCAST_LINES = 1_000_000  # 16 bytes each


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("id", "site", F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''").select(
        "id", "site", F.xxhash64("line").alias("line")
    )


def widespread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line, first_id`` of every line on ``min_sites`` sites or more; takes ``id, site, text``."""
    lines = _lines(docs)
    spread = materialize(
        lines.groupBy("line")
        # Sketches skip nulls and empty strings, a hash is neither.
        .agg(F.hll_sketch_agg(F.xxhash64("site"), _SKETCH_BITS).alias("sites"), F.min("id").alias("first_id"))
        .select("line", "first_id", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - _MARGIN)),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + _MARGIN)
    near = spread.where(~sure).select("line", "first_id")
    counted = (
        lines.join(broadcast_if_small(near, _MAX_BROADCAST_LINES), "line")
        .groupBy("line", "first_id", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line", "first_id")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("line", "first_id").union(counted.select("line", "first_id"))


def remove_site_boilerplate(
    docs: DataFrame, min_sites: int = 8, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``docs`` with shared lines cut from the text, and ``removed_lines`` added.

    A line that stands on ``min_sites`` sites or more stays only in the document with the
    smallest id that has it, so no content is lost.  Lines end at a line feed and compare
    as they are; blank lines stay.  A null site counts as a site of its own; null and
    empty texts come back unchanged, as do documents without an id; rows with equal ids
    count as one document; an empty table gives an empty table.
    """
    named = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.col(text_col).alias("text")
    ).where("id is not null")
    shared = materialize(widespread_lines(named, min_sites), "shared-lines")
    cuts = (
        _lines(named)
        .join(broadcast_if_small(shared, _MAX_BROADCAST_LINES), "line")
        .where("id <> first_id")
        .groupBy("id")
        .agg(F.collect_set("line").alias("cut"))
    )
    # Texts are dealt by id once at any size, and neither side is held in memory.
    joined = docs.alias("d").join(cuts.hint("merge").alias("c"), F.col(f"d.{id_col}") == F.col("c.id"), "left")
    lines, cut = F.split(F.col(f"d.{text_col}"), "\n"), F.col("c.cut")
    kept = F.filter(lines, lambda line: ~F.array_contains(cut, F.xxhash64(line)))
    text = F.when(cut.isNull(), F.col(f"d.{text_col}")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(cut.isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    others = [text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*others, removed.cast("bigint").alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without the lines that eight sources or more share."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    return remove_site_boilerplate(docs, min_sites=8)
