"""Store upkeep and file round trips."""

from __future__ import annotations

import os

from hammerprice.operators import store as st
from hammerprice.sources import seed_csv


def test_insert_if_absent_first_writer_wins(spark):
    target = spark.createDataFrame([("a", 1)], "auction_id string, id int")
    batch = spark.createDataFrame([("a", 2), ("b", 3), ("b", 4)], "auction_id string, id int")
    added = st.insert_if_absent(target, batch)
    assert sorted(map(tuple, added.collect())) == [("b", 3)]
    assert st.insert_if_absent(target.unionByName(added), batch).count() == 0


def test_replace_by_key_removes_every_row_of_a_key(spark):
    target = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "X")], "auction_id string, card_id string")
    batch = spark.createDataFrame([("a", "Z")], "auction_id string, card_id string")
    once = st.replace_by_key(target, batch, "auction_id")
    assert sorted(map(tuple, once.collect())) == [("a", "Z"), ("b", "X")]
    assert sorted(map(tuple, st.replace_by_key(once, batch, "auction_id").collect())) == [("a", "Z"), ("b", "X")]


def test_surrogate_ids_continue_without_gaps(spark):
    added = spark.createDataFrame([(f"k{i}", i % 3) for i in range(50)], "auction_id string, w int").repartition(5)
    ids = sorted(r.id for r in st.assign_surrogate_ids(added, 100, ["w", "auction_id"]).collect())
    assert ids == list(range(101, 151))


def test_seed_csv_round_trip_with_doubled_quotes(spark, scratch):
    rules = spark.createDataFrame(
        [("Abyss, Alt", '{"A","B"}', None, 1, 100), ("Plain", "{A,B}", '{"Z"}', 2, None)],
        "card_name string, tag_combinations string, tag_exclusions string, id int, card_value int",
    )
    path = os.path.join(scratch, "rules")
    seed_csv.write_seed_csv(rules, path)
    name = [f for f in os.listdir(path) if f.endswith(".txt")][0]
    text = open(os.path.join(path, name), encoding="utf-8", newline="").read()
    assert '"{""A"",""B""}",,"1"' in text and "\r\n" in text
    back = {r.id: r for r in seed_csv.read_rules_csv(spark, path).collect()}
    assert back[1].card_name == "Abyss, Alt" and back[1].tag_combinations == ["A", "B"] and back[1].tag_exclusions is None
    assert back[2].tag_combinations == ["A", "B"] and back[2].tag_exclusions == ["Z"] and back[2].card_value is None


def test_sequence_numbers_wide_rows_without_gap_or_loss(spark):
    from pyspark.sql import functions as F

    from hammerprice.operators.sequence import dense_sequence

    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("wide "), 30).alias("text"))
    found = dense_sequence(rows, ["key"]).agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (200_000, 200_000, 1, 200_000)


def test_quoted_empty_seed_field_is_text(spark, scratch):
    from hammerprice.sources.seed_csv import load_seed_csv

    with open(f"{scratch}/seed.csv", "w") as f:
        f.write('a,b,c\n1,"",x\n2,,y\n')
    rows = load_seed_csv(spark, f"file://{scratch}/seed.csv", "a int, b string, c string").collect()
    assert [tuple(r) for r in rows] == [(1, "", "x"), (2, None, "y")]
