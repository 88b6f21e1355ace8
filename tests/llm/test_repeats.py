"""Repeated byte strings against brute force, with ordinary and with crowded anchors."""

from __future__ import annotations

import random

import pytest

from hammerprice.llm import repeats
from hammerprice.llm.repeats import documents_without_repeats, maximal_repeats, remove_repeats


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    letters = "abé \x00"
    base = ["".join(rng.choices(letters, k=120)) for _ in range(4)]
    out: list[str | None] = [None, "", "a", "a" * 90, "ab" * 50, base[0], base[0], base[0][10:80] + base[1]]
    for _ in range(20):
        a, b = rng.choices(base, k=2)
        i, j = rng.randrange(80), rng.randrange(80)
        out.append(a[i : i + 40] + rng.choice(letters) + b[j : j + 40])
    return out


def _covered(texts: list[bytes], size: int) -> list[set[int]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - size + 1):
            seen[t[k : k + size]] = seen.get(t[k : k + size], 0) + 1
    return [{k + j for k in range(len(t) - size + 1) if seen[t[k : k + size]] > 1 for j in range(size)} for t in texts]


@pytest.mark.parametrize("size", [16, 21])
def test_removed_bytes_equal_brute_force(spark, size):
    texts = _texts(size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.id: r for r in remove_repeats(docs, size=size).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, _covered(data, size))):
        assert {k for a, b in rows[i].removed for k in range(a, b)} == gone
        assert rows[i].kept == bytes(c for k, c in enumerate(text) if k not in gone)
        assert rows[i].n_bytes == len(text)


def test_no_text_of_a_large_batch_is_passed_over(spark):
    # 1,200 made-up texts of 8 KB in one task; each is there twice, so nothing may be left of them.
    texts = [random.Random(k % 600).randbytes(4096).hex() for k in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    assert remove_repeats(docs, size=400).where("length(kept) > 0").count() == 0


@pytest.mark.parametrize("most", [20_000, 1])
def test_every_occurrence_is_found_when_anchors_are_crowded(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "_COPIES_AT_ONCE", most)
    texts = _texts(5)
    docs = spark.createDataFrame([(None, "x", t) for t in texts], "doc_id bigint, row string, text string")
    found = maximal_repeats(docs, size=16, most=most)
    stored = {r.row: r.text for r in found.texts.collect()}
    data = dict(enumerate(stored.values()))
    number = {row: i for i, row in enumerate(stored)}
    spans: list[set[int]] = [set() for _ in data]
    strings: dict[int, set[bytes]] = {}
    for r in found.occurrences().collect():
        spans[number[r.row]].update(range(r.start, r.start + r.length))
        strings.setdefault(r.repeat, set()).add(bytes(stored[r.row][r.start : r.start + r.length]))
    assert spans == _covered([bytes(t) for t in data.values()], 16)
    assert all(len(s) == 1 for s in strings.values())
    tree = {r.repeat: r for r in found.tree.collect()}
    assert strings.keys() <= tree.keys()
    for name, (text,) in strings.items():
        outer = tree[name].outer
        if outer in strings:
            assert text.startswith(next(iter(strings[outer]))) and tree[outer].length < len(text)


def test_digest_columns(spark, tmp_path):
    shared = "Every occurrence of this made-up passage goes. " * 9
    rows = [(1, shared + "one", "extra"), (2, "two" + shared, None), (3, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, start string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in documents_without_repeats(spark, str(tmp_path)).collect()}
    assert (out[1].n_bytes, out[1].n_removed, out[1].n_spans) == (len(shared) + 3, len(shared), 1)
    assert out[2].kept_sha256 == "3fc4ccfe745870e2c0d99f71f30ff0656c8dedd41cc1d7d3d376b0dbe685e2f3"
    assert (out[3].n_bytes, out[3].n_spans) == (0, 0)
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert documents_without_repeats(spark, str(tmp_path / "none")).count() == 0
