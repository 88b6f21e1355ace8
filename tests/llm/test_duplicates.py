"""Near duplicates, repeated passages, benchmark passages and shared lines, by brute force."""

from __future__ import annotations

import random

import xxhash

from hammerprice.llm.benchmark_overlap import overlaps
from hammerprice.llm.components import _star, connected_components
from hammerprice.llm.passages import remove_repeated_passages
from hammerprice.llm.simhash import fingerprint, linked_pairs, near_duplicates
from hammerprice.llm.site_lines import remove_site_boilerplate

SCHEMA = "doc_id bigint, text string, id string, component int"  # the last two only clash with names in use


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], SCHEMA)


def _texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(40)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(8)]
    out: list[tuple[int, str | None]] = [(i, base[i % 8]) for i in range(12)]
    out += [(20 + i, " ".join([*base[i].split()[3:40], *rng.choices(words, k=9)])) for i in range(8)]
    out += [(40, None), (41, ""), (42, " \n "), (43, "one"), (44, "one"), (45, "é ü " * 3000), (46, "é ü " * 3001)]
    return out


def test_fingerprint_counts_repeated_shingles():
    words = "A b c d e a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).lower(), 42) for i in range(6)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 6)
    assert fingerprint(b"A b  c d\te a b c d", 4) % (1 << 64) == expected
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0


def test_groups_equal_brute_force(spark):
    texts = _texts(1)
    rows = {r.id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    component = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (rows[a].fingerprint ^ rows[b].fingerprint).bit_count() <= 4 or rows[a].fingerprint == rows[b].fingerprint:
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: r.component for i, r in rows.items()} == component
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 40), (40, 45), (45, 50), (60, 60)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 45: 40, 50: 40}


def test_repeated_passages_equal_brute_force(spark):
    texts = _texts(2)
    first: dict[tuple, int] = {}
    for i, text in texts:
        words = (text or "").split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    rows = {r.id: r for r in remove_repeated_passages(_docs(spark, texts), run_words=13).collect()}
    for i, text in texts:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        assert rows[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert {k for a, b in rows[i].removed for k in range(a, b)} == gone
    assert remove_repeated_passages(_docs(spark, [])).count() == 0


def test_words_with_zero_bytes_are_different_words(spark):
    words = [f"w{k}" for k in range(13)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:5], "w5\0", *words[6:]]))]
    assert all(not r.removed for r in remove_repeated_passages(_docs(spark, texts), run_words=13).collect())


def test_benchmark_windows_equal_brute_force(spark):
    texts = _texts(3)
    items = [(1, texts[0][1]), (2, " ".join(texts[1][1].split()[2:14])), (3, "one"), (4, None), (5, "é, ü! é"), (None, "one"), (2, "w1 w2")]
    rows = {r.id: r for r in overlaps(_docs(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, text in texts:
        words, hit, found = (text or "").split(), set(), set()
        for key, item in items:
            theirs = (item or "").lower().replace(",", "").replace("!", "").split() if key else []
            size = min(10, len(theirs))
            for j in range(len(theirs) - size + 1 if size else 0):
                for k in range(len(words) - size + 1):
                    if words[k : k + size] == theirs[j : j + size]:
                        hit.update(range(k, k + size))
                        found.add(str(key))
        assert {k for a, b in rows[i].spans for k in range(a, b)} == hit
        assert rows[i]["items"] == sorted(found)
    none = overlaps(_docs(spark, texts), spark.createDataFrame([], "item_id bigint, text string"))
    assert none.where("size(items) > 0").count() == 0 and none.count() == len(texts)


def test_shared_lines_stay_in_one_document(spark):
    rows = [(i, f"s{i % 9}", f"own {i}\nmenu\n\nrare" if i % 9 < 4 else f"own {i}\nmenu") for i in range(18)]
    rows += [(30, None, None), (31, "s1", ""), (None, "s1", "menu"), (32, "s2", "menu\nmenu\nlast")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    out = {r.doc_id: r for r in remove_site_boilerplate(docs, min_sites=8).collect()}
    assert out[0].text == "own 0\nmenu\n\nrare" and out[1].text == "own 1\n\nrare" and out[8].text == "own 8"
    assert (out[32].text, out[32].removed_lines) == ("last", 2)
    assert out[30].text is None and out[31].text == "" and out[None].text == "menu"
    assert remove_site_boilerplate(docs.limit(0)).count() == 0


def test_sites_without_a_name_count(spark):
    for unnamed in (None, ""):
        rows = [(i, f"s{i}" if i else unnamed, f"own {i}\nmenu") for i in range(8)]
        docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
        out = {r.doc_id: r.text for r in remove_site_boilerplate(docs, min_sites=8).collect()}
        assert out == {0: "own 0\nmenu"} | {i: f"own {i}" for i in range(1, 8)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_links_stay_off_the_driver(spark):
    assert "Broadcast" not in _plan(_star(spark.range(9).selectExpr("id as a", "id + 1 as b")))


def test_fingerprints_stay_off_the_driver(spark):
    assert "Broadcast" not in _plan(linked_pairs(spark.range(9).selectExpr("id as node", "id * 3 as fingerprint"), 4))
