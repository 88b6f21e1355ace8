"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence give full pieces and a rest; rests stay whole.  The
histogram of rest lengths, a few hundred classes whatever the corpus, is turned into
cutting-stock patterns.  Every piece has a rank within its length class, counted where
it was tokenised and completed by one small table of offsets, and its rank decides the
sequence and the slot that it fills.  No task or group holds more than one sequence.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.patterns import cutting_patterns
from hammerprice.llm.tokens import default_tokenizer_path, tokenizer_json, word_encoder
from hammerprice.llm.worker_state import trimmed
from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

_CLASSES = 512
_BATCH_BYTES = 4 << 20
_RANKS = 1 << 48  # room for the ranks of one length class

_PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, size int, task int, task_rank bigint"


def _class_width(capacity: int) -> int:
    return max(1, -(-capacity // _CLASSES))


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut what exceeds ``capacity``.

    One row per piece with its ``ids`` (little-endian 32-bit integers), its place in the
    document, its length class ``size``, and its rank in that class within the ``task``
    that made it.  Store the result before use: a task's ranks hold for one run.
    """
    definition, end, width = tokenizer_json(tokenizer), struct.pack("<I", end_id), _class_width(capacity)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ranks, task = word_encoder(definition).encode, Counter(), TaskContext.get().partitionId()
        rows, held = [], 0
        for batch in trimmed(batches):
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    size = -(-length // width)
                    rows.append((key.as_py(), start, length, ids[4 * start : 4 * (start + length)], total, size, task, ranks[size]))
                    ranks[size] += 1
                held += len(ids)
                if held >= _BATCH_BYTES:
                    yield _piece_rows(rows)
                    rows, held = [], 0
        yield _piece_rows(rows)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(cut, _PIECES)


def _piece_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    names = [field.split()[0] for field in _PIECES.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


class _Slots:
    """Which sequence and slot each rank of a length class gets, from the patterns."""

    def __init__(self, patterns: list[tuple[dict[int, int], int]]):
        taken, starts, first, copies, slots = Counter(), [], [], [], []
        sequence = 0
        for pattern, times in patterns:
            slot = 0
            for size in sorted(pattern, reverse=True):
                starts.append(size * _RANKS + taken[size])
                first.append(sequence)
                copies.append(pattern[size])
                slots.append(slot)
                taken[size] += pattern[size] * times
                slot += pattern[size]
            sequence += times
        order = np.argsort(np.array(starts, np.int64))
        self.starts, self.first, self.copies, self.slots = (
            np.array(x, np.int64)[order] for x in (starts, first, copies, slots)
        )

    def place(self, size: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
        keys = size.astype(np.int64) * _RANKS + rank
        k = np.searchsorted(self.starts, keys, "right") - 1
        turn = keys - self.starts[k]
        return pd.DataFrame(
            {"sequence_id": self.first[k] + turn // self.copies[k], "slot": self.slots[k] + turn % self.copies[k]}
        )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every stored piece its ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` is a stored result of ``token_pieces``, with any columns beside ``length``,
    ``size``, ``task`` and ``task_rank``.
    """
    counts = materialize(pieces.groupBy("size", "task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    slots = _Slots(cutting_patterns(histogram, capacity // _class_width(capacity)))

    @F.pandas_udf("sequence_id bigint, slot bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return slots.place(size.to_numpy(), rank.to_numpy())

    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(offsets, ["size", "task"]).withColumn("at", place("size", F.col("earlier") + F.col("task_rank")))
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumns({"sequence_id": F.col("at.sequence_id"), "slot": F.col("at.slot")})
        .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .drop("size", "task", "task_rank", "earlier", "at", "slot")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Training sequences as pieces: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    Every id of every document lies in exactly one piece.  A null or empty text has the
    end id only; rows with a null id or equal ids are packed like any other; an empty
    table gives no pieces.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    return place_pieces(pieces, capacity)


def packed_piece_index(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 tokens and list the pieces with checksums of their ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer_path(), capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
