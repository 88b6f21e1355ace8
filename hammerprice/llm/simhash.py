"""Near duplicates by SimHash fingerprints, linked at a small number of differing bits.

A fingerprint is mapped to the bit counts of its 32 two-bit segments.  The Manhattan
distance of two such count vectors never exceeds the number of differing bits, so it
is a safe filter.  The vectors are laid on grids: the 32 counts form eight groups, and
two vectors within distance ``d`` differ in at most ``d`` groups, so they share a cell
of at least one grid that looks at ``8 - d`` of the groups.  Pairs that share a cell
are filtered by Manhattan distance and then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.components import connected_components
from hammerprice.llm.worker_state import trimmed
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

_GROUPS = 8
_SEED = 42
_COUNT_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is 1 if over half of its shingles' XXH64 hashes have it.

    A-Z are lower-cased, words stand between ASCII white space, repeated shingles
    count again; a text of fewer words is one shingle, a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), _COUNT_CHUNK):
        part = slice(at, at + _COUNT_CHUNK)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts[part], stops[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (signed 64-bit) of every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trimmed(batches):
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id bigint, fingerprint bigint")


def _segment_counts(fp: Column) -> Column:
    """Bit counts of the two-bit segments, each written in unary (0: 00, 1: 01, 2: 11).

    In this form the Manhattan distance of two count vectors is the number of
    differing bits of the two values.
    """
    low = F.lit(0x5555555555555555)
    above = F.shiftrightunsigned(fp, 1)
    some, both = fp.bitwiseOR(above).bitwiseAND(low), fp.bitwiseAND(above).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _grids(max_bits: int) -> list[tuple[int, int]]:
    """For each grid: the bits of the groups it looks at, and a 1 for each group it skips before its last.

    A pair is kept in the first grid that its cells share: there, all skipped groups differ.
    """
    out = []
    for chosen in combinations(range(_GROUPS), _GROUPS - max_bits):
        seen = sum(0xFF << (8 * g) for g in chosen)
        skipped = sum(1 << (8 * g) for g in range(chosen[-1]) if g not in chosen)
        out.append((_signed(seen), _signed(skipped)))
    return out


def linked_pairs(groups: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: pairs of ``node`` of different ``fingerprint`` within ``max_bits`` bits, each once."""
    if not 0 < max_bits < _GROUPS:
        raise ValueError(f"max_bits must be between 1 and {_GROUPS - 1}")
    grids = F.array(*[F.struct(F.lit(seen).alias("seen"), F.lit(skipped).alias("skipped")) for seen, skipped in _grids(max_bits)])
    cells = groups.select("node", "fingerprint", F.explode(grids).alias("grid")).select(
        "node",
        "fingerprint",
        F.col("grid.skipped").alias("skipped"),
        F.col("grid.seen").alias("seen"),
        _segment_counts(F.col("fingerprint")).bitwiseAND(F.col("grid.seen")).alias("cell"),
    )
    a, b = cells.alias("a"), cells.alias("b")
    apart = _segment_counts(F.col("a.fingerprint")).bitwiseXOR(_segment_counts(F.col("b.fingerprint")))
    folded = apart
    for shift in (4, 2, 1):  # the lowest bit of each group becomes 1 if the group differs
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, shift))
    return a.join(
        b.hint("merge"),  # the cells are many times their stored size, so never broadcast
        (F.col("a.seen") == F.col("b.seen"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(apart) <= max_bits)
        & (folded.bitwiseAND(F.col("a.skipped")) == F.col("a.skipped"))
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, fingerprint`` (signed 64-bit) and ``component``.

    ``component`` is the smallest id reachable over links of ``max_bits`` differing
    bits or fewer.  Rows with equal fingerprints are one node, so copies cost no
    links.  Null and empty texts have fingerprint 0 and link like any other.  A row
    without an id makes no node; it gets the component of its fingerprint, or null.
    An empty table gives an empty table.  Repeated rows come back as often as they came.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    nodes = materialize(nodes, "fingerprint-nodes")
    found = connected_components(linked_pairs(nodes, max_bits))
    classes = materialize(
        nodes.join(found.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component")),
        "fingerprint-components",
    )
    return prints.join(classes.hint("merge"), "fingerprint", "left").select("id", "fingerprint", "component")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
