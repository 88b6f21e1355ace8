"""Personal data, toxicity and nearest vectors.  All names, numbers and insults are made up."""

from __future__ import annotations

import corpus_pipeline
from hammerprice.llm.neighbours import nearest
from hammerprice.llm.personal_data import KINDS, document_personal_data, find_personal_data
from hammerprice.llm.toxicity import is_toxic, toxicity_chain

SCHEMA = "doc_id bigint, text string"


def _spans(rows, column):
    names = list(KINDS)
    return {r.id: [(names[s.kind], s.start, s.end) for s in r[column]] for r in rows}


def test_formats_and_positions(spark):
    texts = {
        1: "😀 a.b@c.example.com_x@d.e 1.2.3.4.5 300.1.1.1",
        2: "card 4111 1111-1111 1111, 4111 1111 1111 1112 tel +1 (234) 555-0100).",
        3: None,
        4: "",
        5: "7" * 50_000 + " +12 " + "a" * 50_000 + " 010.0.0.255",
    }
    rows = find_personal_data(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()
    base = _spans(rows, "base")
    assert base[1] == [("email", 2, 19), ("email", 19, 25), ("ip", 26, 33)]
    assert base[2] == [("card", 5, 24), ("phone", 50, 67)]
    assert base[3] == base[4] == [] and [k for k, *_ in base[5]] == ["ip"]
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_are_those_of_the_known_formats(spark, scratch):
    texts = [(k, f"please write to user{k}@mail.example now") for k in range(9)]
    texts += [(20, "please write to box77-office now"), (21, "1.2.3.4 and 5.6.7.8 or +49 151 5550100, a@b.example c@d.example")]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: r for r in document_personal_data(spark, scratch).collect()}
    counts = {k: (r.n_email, r.n_ip, r.n_card, r.n_phone) for k, r in out.items()}
    assert counts == {k: (1, 0, 0, 0) for k in range(9)} | {20: (0, 0, 0, 0), 21: (2, 2, 0, 1)}
    assert out[20].spans == "email:16:28"  # found by its neighbours, so listed but not counted


def test_trusted_patterns_find_other_formats(spark):
    texts = [(k, f"please write to user{k}@mail.example now") for k in range(9)]
    texts += [(20, "please write to box77-office now"), (21, "he paid for 12 apples today")]
    added = _spans(find_personal_data(spark.createDataFrame(texts, SCHEMA)).collect(), "added")
    assert added[20] == [("email", 16, 28)] and added[21] == added[0] == []


def test_identifiers_count_wherever_they_stand(spark):
    name = lambda k: "abcdefghi"[k] * 3
    texts = [(k, f"please write to {name(k)}@mail.example") for k in range(9)]  # no digits, at the text's end
    texts += [(10 + k, f"my tel:+49 151 555010{k} or +49 151 555020{k}") for k in range(9)]
    texts += [(30, "please write to jane (at) example.org"), (31, "my tel:0151-234 or 0151-235"), (32, "please write to them")]
    added = _spans(find_personal_data(spark.createDataFrame(texts, SCHEMA)).collect(), "added")
    assert added[30] == [("email", 16, 37)] and added[32] == added[0] == []
    assert added[31] == [("phone", 7, 15), ("phone", 19, 27)]


def test_chain_finds_held_out_toxic_texts(spark):
    insults = ["blorgon", "snerfel", "krumpit"]
    text = lambda k: f"plain words number{k} about weather" + (f" you {insults[k % 3]}{'abc'[k % 2]}" if k % 4 == 0 else "")
    docs = spark.createDataFrame([(k, text(k)) for k in range(400)] + [(900, None), (901, ""), (902, "Blorgonx!")], SCHEMA)
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(300)] + [(1, None, None)], "doc_id bigint, quality int, toxic int")
    score = toxicity_chain(docs, labels)
    found = {r.doc_id: r.bad for r in docs.select("doc_id", score("text").alias("p")).select("doc_id", is_toxic("p.toxic").alias("bad")).collect()}
    assert all(found[k] == (k % 4 == 0) for k in range(300, 400))
    assert found[902] and not found[900] and not found[901]
    untrained = toxicity_chain(docs, labels.limit(0))
    assert docs.select(untrained("text").alias("p")).where("p.toxic is not null").count() == 0


def test_insult_inside_a_clause_without_spaces_is_found(spark):
    filler, insult = "今天天气很好我们去公园散步然后回家吃饭看书写字", "坏铁锅"  # a made-up insult
    text = lambda k: filler[k % 9 : k % 9 + 8] + (insult if k % 4 == 0 else "") + filler[k % 7 : k % 7 + 6]
    docs = spark.createDataFrame([(k, text(k)) for k in range(300)], SCHEMA)
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(200)], "doc_id bigint, quality int, toxic int")
    score = toxicity_chain(docs, labels)
    found = docs.select("doc_id", score("text").alias("p")).select("doc_id", is_toxic("p.toxic").alias("bad")).collect()
    assert all(r.bad == (r.doc_id % 4 == 0) for r in found)


def test_documents_stay_when_nothing_is_labelled(spark, scratch):
    docs = spark.createDataFrame([(1, "plain words about weather"), (2, None), (3, "")], SCHEMA)
    labels = spark.createDataFrame([(77, 1, 1)], "doc_id bigint, quality int, toxic int")  # of no document here
    for name, rows in {"none": labels.limit(0), "others": labels}.items():
        rows.write.parquet(f"{scratch}/{name}/labels.parquet")
        assert sorted(r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").collect()) == [1, 2, 3]


def test_nearest_equals_brute_force(spark):
    vectors = {k: [((k * 37 + d * 11) % 19) / 7 - 1.2 for d in range(5)] for k in range(60)}
    vectors |= {60: [float("nan")] * 5, 61: None, 62: [None, 1.0], 63: vectors[7], 64: [1e30, 1.0], 65: []}
    kind = "vec_id bigint, embedding array<double>, id int"
    frame = spark.createDataFrame([(k, v, 0) for k, v in vectors.items()] + [(None, [1.0], 0), (3, vectors[3], 0)], kind)
    whole = {k: [int(256 * x // 1) for x in v] for k, v in vectors.items() if k not in (60, 61, 62)}
    clip = lambda n: max(-(2**63) + 1, min(2**63 - 1, n))
    expected = []
    for q in sorted(k for k in whole if k % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        expected += [(q, n + 1, k, clip(-s)) for n, (s, k) in enumerate(scores[:4])]
    found = nearest(frame, frame.where("vec_id % 10 = 0"), count=4)
    assert sorted(map(tuple, found.collect())) == expected
    assert nearest(frame.limit(0), frame, count=4).count() == 0


def test_vectors_stay_off_the_driver(spark):
    frame = spark.createDataFrame([(k, [k / 7, 1.0]) for k in range(9)], "vec_id bigint, embedding array<double>")
    plan = nearest(frame, frame, count=2)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "CartesianProduct" in plan
