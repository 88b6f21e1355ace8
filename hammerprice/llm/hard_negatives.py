"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors lie in shards, dimension by dimension, with each dimension's smallest and largest
value.  An anchor reads the dimensions in descending order of its own magnitudes.  After
each few of them the part still unread can only add so much or so little, so candidates
that cannot reach the wanted scores leave the bitmap, and later dimensions are read for the
others alone.  The first pass finds the positives, whose scores set the windows of the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.llm.neighbours import every_pair, finite_vector, whole_steps
from hammerprice.session import materialize

_SHARD_ROWS = 8192
_TILE_ANCHORS = 256
_DIMENSIONS_AT_ONCE = 8
_EXACT_DOUBLE = 2.0**53
_LARGEST = 2**63 - 1


def _labelled(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, one per id."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    return (
        rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), x.alias("x"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite_vector("x"))
        .groupBy("id")
        .agg(F.min(F.struct(whole_steps("x", scale).alias("vector"), "label")).alias("row"))
        .select("id", "row.label", "row.vector")
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One line per dimension; shorter vectors are padded with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return np.ascontiguousarray(values.reshape(len(sizes), -1).T)
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)))
    line = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), line] = values
    return out


def _dealt(rows: DataFrame, parts: int, columns: list[str], name: str) -> DataFrame:
    """Rows in ``parts`` groups of about equal size; ids are distinct, so no group can grow hot."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    return rows.groupBy(part.alias(name)).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows"))


class _Shard:
    """The vectors of a shard by dimension, in ascending id order."""

    def __init__(self, rows: pa.StructArray):
        self.ids = rows.field("id").to_numpy()
        self.labels = np.array(rows.field("label").to_pylist(), object)
        self.cells = _matrix(rows.field("vector"))
        self.low, self.high = self.cells.min(1, initial=np.inf), self.cells.max(1, initial=-np.inf)
        self.whole: tuple[np.ndarray, ...] | None = None

    def for_anchor(self, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
        """``anchor, cells, low, high`` over the common dimensions, in numbers that stay exact."""
        n = min(len(anchor), len(self.cells))
        anchor, parts = anchor[:n], (self.cells, self.low, self.high)
        if float(np.abs(anchor) @ np.maximum(np.abs(self.low[:n]), np.abs(self.high[:n]))) < _EXACT_DOUBLE:
            return anchor, *(p[:n] for p in parts)
        integers = np.vectorize(int, otypes=[object])
        self.whole = self.whole or tuple(integers(p) for p in parts)
        return integers(anchor), *(p[:n] for p in self.whole)


_Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def scan(shard: _Shard, anchor: np.ndarray, candidates: np.ndarray, keep: _Keep) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the candidates that ``keep`` retains to the last dimension.

    ``keep`` gets the least and the greatest score that each candidate can still have.
    """
    anchor, cells, low, high = shard.for_anchor(anchor)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * low, anchor * high])[:, order]
    # What the dimensions from each place of the order on add at least and at most.
    least = np.append(np.cumsum(ends.min(0)[::-1])[::-1], 0)
    most = np.append(np.cumsum(ends.max(0)[::-1])[::-1], 0)
    scores = np.zeros(len(candidates), cells.dtype)
    for at in range(0, len(order), _DIMENSIONS_AT_ONCE):
        if not len(candidates):
            break
        read = order[at : at + _DIMENSIONS_AT_ONCE]
        scores = scores + anchor[read] @ cells[np.ix_(read, candidates)]
        after = at + len(read)
        stay = keep(scores + least[after], scores + most[after])
        candidates, scores = candidates[stay], scores[stay]
    return candidates, scores


def _best(scores: np.ndarray, places: np.ndarray, count: int) -> list[int]:
    """Highest scores first, ties by smaller place."""
    return sorted(range(len(scores)), key=lambda i: (-scores[i], places[i]))[:count]


def _positives(shard: _Shard, anchor: dict, vector: np.ndarray, count: int) -> Iterator[tuple[int, int, int, int]]:
    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, len(least) - count)[len(least) - count]

    same = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["id"]))
    places, scores = scan(shard, vector, same, keep)
    for i in _best(scores, places, count):
        yield anchor["id"], 0, int(shard.ids[places[i]]), _long(scores[i])


def _negatives(shard: _Shard, anchor: dict, vector: np.ndarray, count: int) -> Iterator[tuple[int, int, int, int]]:
    windows = anchor["windows"]
    floor, ceiling = min(w["low"] for w in windows), max(w["high"] for w in windows)
    other = np.flatnonzero(shard.labels != anchor["label"])
    places, scores = scan(shard, vector, other, lambda least, most: (most >= floor) & (least <= ceiling))
    for w in windows:
        inside = np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))
        for i in _best(scores[inside], places[inside], count):
            yield anchor["id"], w["positive"], int(shard.ids[places[inside[i]]]), _long(scores[inside[i]])


def _long(score: float) -> int:
    return max(-_LARGEST, min(_LARGEST, int(score)))


_HITS = "anchor bigint, positive bigint, id bigint, score bigint"


def _search(anchors: DataFrame, shards: DataFrame, find: Callable, count: int, key: list[str]) -> DataFrame:
    """``find`` for every anchor in every shard, and the best ``count`` of each ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = _Shard(batch.column("shard_rows")[k].values)
                hits = [h for a in batch.column("rows")[k].as_py() for h in find(shard, a, np.array(a["vector"], float), count)]
                columns = list(zip(*hits)) if hits else [()] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "id", "score"])

    pairs = every_pair(shards.select(F.col("rows").alias("shard_rows")), materialize(anchors.select("rows"), "anchors"))
    best = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return pairs.select("rows", "shard_rows").mapInArrow(run, _HITS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _parts(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows where ``is_anchor``, a condition on the id column, holds.  An
    anchor's positives are the ``positives`` other rows of its label with the highest inner
    products; its negatives for one of them are the ``negatives`` highest rows of other
    labels that score ``low`` to ``high`` percent of it.  Ties go to the smaller id.
    Components count as ``floor(scale * x)``.  Rows without an id or a label, without a
    vector, or with a null or non-finite component take no part; of rows with equal ids the
    smallest vector counts.  Scores beyond 64 bits count as the largest or smallest such
    number.  Anchors without positives, and positives without rows in the window, give no rows.
    """
    rows = materialize(_labelled(vectors, id_col, vector_col, label_col, scale), "labelled-vectors")
    parts = _parts(rows, _SHARD_ROWS)
    shards = materialize(_dealt(rows, parts, ["id", "label", "vector"], "shard"), "shards")
    anchors = rows.withColumn(id_col, F.col("id")).where(is_anchor).select("id", "label", "vector")
    tiles = _parts(anchors, _TILE_ANCHORS)

    found = _search(_dealt(anchors, tiles, ["id", "label", "vector"], "tile"), shards, _positives, positives, ["anchor"])
    found = materialize(found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    share = F.col("positive_score").cast("decimal(30,0)")
    window = F.struct(
        "positive", F.ceil(share * low / 100).cast("bigint").alias("low"), F.floor(share * high / 100).cast("bigint").alias("high")
    )
    windows = found.where("positive_score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
    aimed = _dealt(anchors.join(windows.hint("merge"), "id"), tiles, ["id", "label", "vector", "windows"], "tile")
    hits = _search(aimed, shards, _negatives, negatives, ["anchor", "positive"])
    return hits.join(found.hint("merge"), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
