"""Regex tagging, product rules and conditions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex

from pyspark.sql import functions as F

from hammerprice.functions.patterns import linear_form, occurrence_form
from hammerprice.operators import conditions as cond
from hammerprice.operators import rules as rl
from hammerprice.operators import tagging as tg

TAGS = "id int, tag string, group_id int, priority int"


def test_unbounded_lookbehind_keeps_its_meaning(spark):
    pattern = "(?<=FOO.*12.*)cat"
    long_title = "FOO " + "x" * 3000 + " 12 " + "y" * 3000 + " cat"
    titles = ["FOO 12 cat", "FOO cat", long_title, "cat FOO 12"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(F.col("title").rlike(occurrence_form(pattern))).collect()]
    assert got == [bool(regex.search(pattern, t)) for t in titles] == [True, False, True, False]


def test_look_behinds_keep_their_meaning_in_every_place(spark):
    titles = ["FOO 12 cat", "FOO cat", "cat FOO 12", "dog", "a* cat", "FOO " + "x" * 3000 + " 12 cat"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    for pattern in [
        "(?<!FOO.*12.*)cat",
        "(?<=FOO.*12.*)cat|dog",
        "dog|(?<=FOO.+12.{1,})cat",
        r"(?<![+*]\ )(cat)",
        "(?:x|(?<=(?:FOO|BAR).*?12.*))cat",
    ]:
        got = [r[0] for r in df.select(F.col("title").rlike(occurrence_form(pattern))).collect()]
        assert got == [bool(regex.search(pattern, t)) for t in titles], pattern


def _dictionary(spark):
    tags = spark.createDataFrame(
        [(10, "PSA_9", 1, 1), (11, "Fake", 1, 2), (20, "A", 2, 3), (21, "B", 3, 4), (22, "Z", 4, 5), (23, "Lonely", None, 6)], TAGS
    )
    patterns = spark.createDataFrame(
        [("PSA ?9", "PSA_9"), ("レプリカ", "Fake"), ("ALPHA", "A"), ("(?<=ALPHA.*)BETA", "B"), (" ZED ", "Z"), ("ＵＲ", "A"), ("X", "A\t")],
        "pattern string, tag string",
    )
    return tags, patterns


def _titles(spark):
    return spark.createDataFrame(
        [("1", "ALPHA PSA9 レプリカ", None), ("2", "ALPHA BETA", None), ("3", "BETA ALPHA ZED ", None), ("4", "NOTHING UR", None)],
        "auction_id string, title string, scrape_time timestamp_ntz",
    )


def test_tag_lists_follow_priority_and_both_strategies_agree(spark):
    tags, patterns = _dictionary(spark)
    lists = tg.tag_pattern_lists(tags, patterns)
    literal = tg.listing_tag_lists(tg.with_tag_matches(_titles(spark), lists))
    joined = tg.listing_tag_lists(tg.with_tag_matches(_titles(spark), lists, max_literal=0))
    expect = {"1": (["PSA_9", "Fake", "A"], [1, 1, 2]), "2": (["A", "B"], [2, 3]), "3": (["A", "Z"], [2, 4])}
    for frame in (literal, joined):
        assert {r.auction_id: (r.tag_list, r.group_list) for r in frame.collect()} == expect


def _rules(spark):
    return spark.createDataFrame(
        [("X", '{"A"}', "{Z}", 1, 50), ("X", '{"A","B"}', None, 2, 100), ("Y", "{A,Z}", None, 3, None), ("Y,comma", '{"B"}', None, 4, 100)],
        "card_name string, tag_combinations string, tag_exclusions string, id int, card_value int",
    )


def test_rules_best_confidence_and_strategies_agree(spark):
    lists = spark.createDataFrame(
        [("1", ["A"], [2]), ("2", ["A", "B"], [2, 3]), ("3", ["A", "Z"], [2, 4]), ("4", ["A", "B", "Z"], [2, 3, 4])],
        "auction_id string, tag_list array<string>, group_list array<int>",
    ).withColumn("scrape_time", F.lit(None).cast("timestamp_ntz"))
    for max_literal in (1000, 0):
        matched = rl.with_rule_matches(lists, _rules(spark), max_literal=max_literal)
        products = {(r.auction_id, r.card_id): r.card_value for r in rl.listing_products(matched).collect()}
        assert products == {("1", "X"): 50, ("2", "X"): 100, ("2", "Y,comma"): 100, ("4", "X"): 100, ("4", "Y,comma"): 100}
        rules = {(r.auction_id, r.rule_id) for r in rl.match_product_rules(matched).collect()}
        assert ("3", 3) in rules and ("4", 3) in rules
        ambiguous = {r.auction_id: r.card_ids for r in rl.ambiguous_listings(matched).collect()}
        assert ambiguous == {"2": ["X", "Y,comma"], "4": ["X", "Y,comma"]}


def test_condition_pick_bucket_and_exclusion(spark):
    df = spark.createDataFrame(
        [("a", ["PSA_9", "Fake"], [1, 1]), ("b", ["Fake"], [1]), ("c", ["A"], [2]), ("d", ["Unopened", "A"], [1, None])],
        "auction_id string, tag_list array<string>, group_list array<int>",
    )
    picked = cond.bucket_conditions(cond.pick_group_tag(df))
    got = {r.auction_id: (r.regex_condition, r.condition) for r in picked.collect()}
    assert got == {"a": ("PSA_9", "Mint"), "b": ("Fake", "Fake"), "c": ("Not_described", "Not_described"), "d": ("Unopened", "Light_Play")}
    assert sorted(r.auction_id for r in cond.exclude_conditions(picked).collect()) == ["a", "c", "d"]


def test_integrity_report_kinds(spark):
    tags, patterns = _dictionary(spark)
    groups = spark.createDataFrame([(i,) for i in range(1, 5)], "group_id int").withColumn("group_name", F.lit("g"))
    report = {(r.kind, r.subject, r.detail) for r in tg.dictionary_integrity_report(groups, tags, patterns, _rules(spark)).collect()}
    assert ("label_without_tag", "X", "A\t") in report
    assert ("tag_without_pattern", "Lonely", None) in report
    assert ("tag_without_group", "Lonely", None) in report
    assert ("rule_without_confidence", "3", None) in report


def test_each_literal_rule_is_tested_once_and_only_with_its_rarest_tag(spark):
    rows = [(i, f"card {i % 3}", f"{{Shared,Own_{i}}}", f"{{Not_{i}}}", 100 - i) for i in range(6)] + [(6, "card 0", "{Own_0}", None, None)]
    rules = spark.createDataFrame(rows, "id int, card_name string, tag_combinations string, tag_exclusions string, card_value int")
    tests = str(rl._literal_matches(F.col("tag_list"), rl.parse_rules(rules).collect()))
    assert [tests.count(f"Not_{i}") for i in range(6)] == [1] * 6
    lists = spark.createDataFrame([("a", ["Shared", "Own_0", "Own_3", "Own_4", "Own_5", "Not_5"])], "auction_id string, tag_list array<string>")
    found = rl.with_rule_matches(lists, rules).first()
    assert [m.rule_id for m in found.rule_matches] == [0, 3, 4, 6]
    assert [tuple(p) for p in found.products] == [("card 0", 100), ("card 1", 96)]


def _products(rules, tags, without=None):
    """Brute force: the products of a listing, one rule left out."""
    return {
        card
        for rule_id, card, required, excluded, value in rules
        if rule_id != without and value is not None and set(required) <= set(tags) and not set(excluded) & set(tags)
    }


def test_rule_effects_equal_leaving_each_rule_out(spark, monkeypatch):
    monkeypatch.setattr(rl, "RULES_PER_BLOCK", 2)
    rules = [
        (1, "X", ["a"], [], 100), (2, "X", ["a", "b"], [], 50), (3, "Y", ["b"], ["c"], 100), (4, "Z", [], ["a", "c"], 100),
        (5, "Z", [], ["b"], None), (6, "W", ["c"], [], 100), (7, "W", ["c"], [], 100), (8, "V", [], ["a", "b", "c"], 50), (9, "U", ["q"], [], 50),
    ]
    text = [(i, card, "{" + ",".join(r) + "}", "{" + ",".join(e) + "}", v) for i, card, r, e, v in rules]
    table = spark.createDataFrame(text, "id int, card_name string, tag_combinations string, tag_exclusions string, card_value int")
    listings = [(str(k), [t for t, bit in zip("abcd", (1, 2, 4, 8)) if k & bit]) for k in range(1, 16)]
    lists = spark.createDataFrame(listings, "auction_id string, tag_list array<string>")
    expect = {}
    for rule_id, card, required, excluded, _ in rules:
        hits = [tags for _, tags in listings if set(required) <= set(tags) and not set(excluded) & set(tags)]
        change = [(len(_products(rules, tags)), len(_products(rules, tags, rule_id))) for tags in hits]
        expect[rule_id] = (card, len(hits), change.count((1, 0)), change.count((2, 1)))
    for max_literal in (100, 2):  # literal tests, and joined rules in blocks
        got = rl.rule_effects(rl.with_rule_matches(lists, table, max_literal=max_literal), table).collect()
        assert {r.rule_id: (r.card_id, r.matched, r.sales_lost, r.sales_gained) for r in got} == expect


def test_linear_forms_occur_where_the_patterns_do(spark):
    titles = ["PSA 9", "PSA 90", "PSA9\n", "CASE", "SE", "A SE", "SEX", "蒼穹の騎士", "蒼穹\r騎士", "蒼穹 騎士", "蒼穹\n騎士", "SLG-012", "GRADED 9", "a+b", "", "𠮷9"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    patterns = ["PSA ?9(?![0-9])", "(?<![A-Z])SE(?![A-Z])", "蒼穹.?騎士", "SLG-?[0-9]{3}", "(?<=GRADED.*)9(?![0-9])", "𠮷.", "[^0-9A-Z]", "B|^A"]
    for pattern in patterns[:-1]:
        got = pc.match_substring_regex(pa.array(titles), linear_form([pattern])).to_pylist()
        assert got == [r[0] for r in df.select(F.col("title").rlike(occurrence_form(pattern))).collect()], pattern
    for pattern in [patterns[-1], r"\bSE", "(A)", "A++", "A{2000}", "(?!A)B", "B(?!A|C)"]:
        assert linear_form(["PSA", pattern]) is None, pattern


def test_tags_that_need_java_mix_with_the_others(spark):
    tags = spark.createDataFrame([(1, "Word", 1, 2), (2, "Plain", 1, 1), (3, "Last", 2, 3)], TAGS)
    patterns = spark.createDataFrame([(r"\bFOX\b", "Word"), ("FOX", "Plain"), ("DEN", "Last")], "pattern string, tag string")
    titles = spark.createDataFrame([("1", "FOX DEN"), ("2", "FOXES"), ("3", None), ("4", "-")], "auction_id string, title string")
    tagged = tg.with_tag_matches(titles, tg.tag_pattern_lists(tags, patterns))
    got = {r["auction_id"]: [t["tag"] for t in r["tags"]] for r in tagged.collect()}
    assert got == {"1": ["Plain", "Word", "Last"], "2": ["Plain"], "3": [], "4": []}


def test_plain_patterns_are_searched_for_in_batches(spark):
    tagged = tg.with_tag_matches(_titles(spark), tg.tag_pattern_lists(*_dictionary(spark)))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "RLIKE" not in plan
