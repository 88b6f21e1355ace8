"""Hard negatives against a scan of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hammerprice.llm import hard_negatives as hn
from hammerprice.llm.neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, row int"  # the last two only clash with names in use


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    ok = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}

    def score(a: int, b: int) -> int:
        return sum(x * y for x, y in zip(ok[a][0], ok[b][0]))

    out = []
    for a in sorted(i for i in ok if i % every == 0):
        best = sorted((-score(a, b), b) for b in ok if b != a and ok[b][1] == ok[a][1])[:5]
        for minus, p in best:
            near = [(-score(a, b), b) for b in ok if ok[b][1] != ok[a][1] and -50 * minus <= 100 * score(a, b) <= -95 * minus]
            out += [(a, p, k, b, -minus, -s) for k, (s, b) in enumerate(sorted(near)[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "shard_rows"), [(1.0, 8192), (1.0, 40), (2e6, 60)])
def test_equals_all_pairs(spark, monkeypatch, top, shard_rows):
    monkeypatch.setattr(hn, "_SHARD_ROWS", shard_rows)
    rng = random.Random(int(top) + shard_rows)
    rows = [(i, [rng.uniform(-top / 4, top) for _ in range(12)], rng.randrange(3)) for i in range(240)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(20)]  # ties
    rows += [(400, None, 1), (405, [None] * 12, 1), (410, [math.nan] * 12, 1), (415, [math.inf] * 12, 1), (420, rows[7][1], None)]
    rows += [(425, [0.0] * 12, 2), (430, [-1e-20] * 12, 2)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    found = hn.hard_negatives(docs, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5)


def test_empty_and_lonely(spark):
    one = spark.createDataFrame([(0, [1.0], 1, "x", 0)], SCHEMA)
    assert hn.hard_negatives(one, F.col("vec_id") == 0).count() == 0
    assert hn.hard_negatives(one.limit(0), F.col("vec_id") == 0).count() == 0


def test_tiny_negative_components_round_down(spark):
    rows = [(0, [1.0]), (1, [-1e-20])]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert [r.score for r in nearest(docs, docs, 1).orderBy("query_id").collect()] == [-256, -256]


def test_vectors_stay_off_the_driver(spark):
    frame = spark.createDataFrame([(k, [k / 7, 1.0], k % 2) for k in range(9)], "vec_id bigint, embedding array<double>, label int")
    plan = hn.hard_negatives(frame, F.col("vec_id") % 3 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "CartesianProduct" in plan
