"""Exact nearest vectors by integer inner product, in tiles.

Vectors are packed into shards of a few thousand rows, the queries among them into
smaller tiles.  A task reads some of the shards and a few of the tiles, multiplies each
tile with each shard and keeps the best few of each query; of these short lists the best
few are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.session import materialize
from hammerprice.sources.tables import read_table

_SHARD_ROWS = 8192
_TILE_ROWS = 1024
_TILES_A_TASK = 16
_EXACT_DOUBLE = 2.0**53
_TILE = "ids binary, width int, cells binary"


def finite_vector(column: str) -> Column:
    """True if an array of doubles and all its components are there and finite."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.col(column).isNotNull() & finite


def whole_steps(column: str, scale: int) -> Column:
    """Every component as ``floor(scale * x)``, as a double; from 2**53 on doubles are whole already."""
    def step(v: Column) -> Column:
        return F.when(F.abs(v * scale) < _EXACT_DOUBLE, F.floor(v * scale).cast("double")).otherwise(v * scale)

    return F.transform(column, step)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, vector`` with every component as ``floor(scale * x)``, one row per id.

    Rows without an id, without a vector, or with a null or non-finite component are left
    out; of rows with equal ids the smallest vector counts.
    """
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    return (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), x.alias("x"))
        .where(F.col("id").isNotNull() & finite_vector("x"))
        .select("id", whole_steps("x", scale).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into matrices of at most ``size`` rows, in ascending id order within a tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = pa.Table.from_batches([batch.slice(at, size)]).sort_by("id")
                vectors = part["vector"].to_pylist()
                cells = np.zeros((len(vectors), max(map(len, vectors))))
                for row, vector in zip(cells, vectors):
                    row[: len(vector)] = vector
                ids = part["id"].to_numpy().astype("<i8")
                yield pa.record_batch(
                    [pa.array([ids.tobytes()]), pa.array([cells.shape[1]], pa.int32()), pa.array([cells.tobytes()])],
                    names=["ids", "width", "cells"],
                )

    return rows.mapInArrow(pack, _TILE)


def every_pair(shards: DataFrame, tiles: DataFrame) -> DataFrame:
    """Each stored shard beside each stored tile, read where they meet: neither side is copied or collected."""
    few = tiles.coalesce(max(1, -(-tiles.count() // _TILES_A_TASK)))
    return shards.hint("shuffle_replicate_nl").crossJoin(few)


def _scores(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products; shorter vectors count as padded with zeros.

    Doubles are exact below 2**53; beyond that Python's integers are.
    """
    width = min(queries.shape[1], shard.shape[1])
    a, b = queries[:, :width], shard[:, :width]
    if width and np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= _EXACT_DOUBLE:
        whole = np.vectorize(int, otypes=[object])
        return whole(a) @ whole(b).T
    return a @ b.T


def _best(row: dict, count: int) -> Iterator[tuple[int, int, int]]:
    """``query, id, score`` of the best rows of the shard for each query: highest score, then smallest id."""
    ids, others = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["shard_ids"], "<i8")
    scores = _scores(
        np.frombuffer(row["cells"]).reshape(len(ids), -1), np.frombuffer(row["shard_cells"]).reshape(len(others), -1)
    )
    own = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    same = np.flatnonzero(others[own] == ids)
    scores[same, own[same]] = -np.inf
    lines = np.arange(len(ids))
    for _ in range(min(count, len(others))):
        at = scores.argmax(1)  # the first, so the smallest id, of equal scores
        for query, column, score in zip(ids, at, scores[lines, at]):
            if score != -np.inf:
                yield int(query), int(others[column]), max(-(2**63) + 1, min(2**63 - 1, int(score)))
        scores[lines, at] = -np.inf


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id, rank, id, score``: the ``count`` highest inner products of every query row.

    Both tables have an id and a vector column; a query is never its own neighbour, and
    equal scores go to the smaller id.  Components are ``floor(scale * x)``.  Scores beyond
    64 bits count as the largest or smallest such number.  Queries without any other
    vector have no rows; empty tables give an empty table.
    """
    shards = materialize(_tiles(integer_vectors(vectors, id_col, vector_col, scale), _SHARD_ROWS), "shards")
    tiles = materialize(_tiles(integer_vectors(queries, id_col, vector_col, scale), _TILE_ROWS), "query-tiles")
    pairs = every_pair(shards.select(F.col("ids").alias("shard_ids"), F.col("cells").alias("shard_cells")), tiles.select("ids", "cells"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                columns = list(zip(*_best(batch.slice(k, 1).to_pylist()[0], count))) or [()] * 3
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    hits = pairs.mapInArrow(select, "query_id bigint, id bigint, score bigint").withColumn("rank", F.row_number().over(best))
    return hits.where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth id."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), count=5)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
