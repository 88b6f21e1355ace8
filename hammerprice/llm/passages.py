"""Removal of passages that an earlier document already holds.

Every run of a fixed number of words gets a Rabin-Karp hash.  Documents are dealt into
chunks by id; each chunk sends every distinct hash once, sorted and packed, to the task
that counts its range of hashes, and gets one bit back: whether an earlier chunk has it.
With its own first occurrences a chunk then knows every repeated run, and overlapping runs
merge into maximal intervals.  Popular passages cost one entry a chunk, however often
they occur.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.words import NOT_SPACE, Words
from hammerprice.sources.tables import read_table

_CHUNK_BYTES = 8 << 20


class _Chunk:
    """The documents of one chunk in id order, and their distinct runs in hash order."""

    def __init__(self, rows: pa.Table, run_words: int):
        self.rows = rows.sort_by("id")  # null ids last
        self.texts = [t.as_py() for t in self.rows["text"]]
        self.words = Words(self.texts, NOT_SPACE)
        hashes, self.at = self.words.runs(run_words)
        self.hashes, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        # Each document's place in id order; equal ids share one.
        ids = self.rows["id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
        place = np.unique(ids, return_inverse=True)[1]
        self.place = np.repeat(place, self.words.counts)[self.at]
        self.first_place = self.place[first]

    def cuts(self, ranges: int) -> np.ndarray:
        """Where each of the equal ranges of hashes begins in ``self.hashes``, and the end."""
        edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.hashes, edges), [len(self.hashes)]])


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane: the high planes are nearly constant and compress well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _chunk_bounds(rows: DataFrame, least: int) -> list[int]:
    """Ids that part the rows into chunks of a few megabytes, at least about ``least`` of them."""
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(least, -(-total // _CHUNK_BYTES))
    shares = [k / chunks for k in range(1, chunks)]
    bounds = rows.agg(F.percentile_approx("id", shares, 100 * chunks)).first()[0] if shares else None
    return sorted(set(bounds or []))


def remove_repeated_passages(
    docs: DataFrame, run_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, text, n_words, removed``: the words kept, joined by one space, and what was cut.

    A word goes if a run of ``run_words`` words around it also starts in a row with a
    smaller id.  ``removed`` lists maximal intervals of word positions, end exclusive.
    A null text counts as empty; texts shorter than a run stay whole; rows with equal
    ids do not cut each other; null ids come after all others.  An empty table gives
    an empty table.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(_chunk_bounds(rows, parts), np.int64)
    chunks = len(bounds) + 1

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64), "right")
        return pd.Series(np.where(ids.isna(), chunks - 1, found).astype(np.int32))

    chunked = rows.withColumn("chunk", chunk_of("id")).repartition("chunk")

    def send(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, run_words)
        cuts = chunk.cuts(chunks)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "hash_range": pa.array(full, pa.int32()),
                "chunk": pa.array(np.full(len(full), rows["chunk"][0].as_py()), pa.int32()),
                "hashes": pa.array([_pack(chunk.hashes[cuts[k] : cuts[k + 1]]) for k in full], pa.binary()),
            }
        )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        parts = [_unpack(h.as_py()) for h in rows["hashes"]]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")  # equal hashes stay in chunk order
        seen = np.zeros(len(hashes), bool)
        seen[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        ends = np.cumsum([len(p) for p in parts])
        bits = [np.packbits(seen[e - len(p) : e]).tobytes() for e, p in zip(ends, parts)]
        return pa.table({"chunk": rows["chunk"], "hash_range": rows["hash_range"], "seen": pa.array(bits, pa.binary())})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, run_words)
        cuts = chunk.cuts(chunks)
        seen = np.zeros(len(chunk.hashes), bool)
        for k, bits in zip(answers["hash_range"].to_pylist(), answers["seen"]):
            size = int(cuts[k + 1] - cuts[k])
            seen[cuts[k] : cuts[k + 1]] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=size)
        repeated = chunk.at[seen[chunk.which] | (chunk.first_place[chunk.which] < chunk.place)]
        change = np.zeros(len(chunk.words.starts) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + run_words, -1)
        return _kept(chunk, np.cumsum(change)[:-1] > 0)

    answers = (
        chunked.groupBy("chunk")
        .applyInArrow(send, "hash_range int, chunk int, hashes binary")
        .groupBy("hash_range")
        .applyInArrow(compare, "chunk int, hash_range int, seen binary")
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(cut, "id bigint, text string, n_words bigint, removed array<struct<start:bigint,end:bigint>>")
    )


def _kept(chunk: _Chunk, gone: np.ndarray) -> pa.Table:
    texts, removed, first = [], [], chunk.words.first
    for i, text in enumerate(chunk.texts):
        words, out = (text or b"").split(), gone[first[i] : first[i + 1]]
        if out.any():
            edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            words = compress(words, (~out).tolist())
        else:
            removed.append([])
        texts.append(b" ".join(words).decode("utf-8", "replace"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table(
        {
            "id": chunk.rows["id"],
            "text": pa.array(texts, pa.string()),
            "n_words": pa.array(chunk.words.counts, pa.int64()),
            "removed": pa.array(removed, spans),
        }
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from the ``documents`` table every passage of 13 words or more that an earlier document has."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"), run_words=13)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )
