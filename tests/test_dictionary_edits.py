"""Previews of dictionary edits and the words that no product explains."""

from __future__ import annotations

import re

import pytest

from hammerprice.operators.listings import RAW_COLUMNS
from hammerprice.plans.dictionary_edits import dictionary_edit_preview, unclassified_title_words
from hammerprice.plans.price_history import Dictionary

TITLES = {"1": "alpha　１", "2": "Alpha beta beta", "3": "gamma\tbeta", "4": "", "5": "delta (new)", "6": "ALPHA delta"}


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(i, a, t) for i, (a, t) in enumerate(TITLES.items())] + [(99, "1", "gamma")]  # a later copy of auction 1
    df = spark.createDataFrame(rows, "id bigint, auction_id string, title string")
    return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in RAW_COLUMNS if c not in df.columns])


def _dictionary(spark, patterns, rules):
    tags = spark.createDataFrame([(1, "A", 1, 1), (2, "B", 1, 2), (3, "D", 1, 3)], "id int, tag string, group_id int, priority int")
    return Dictionary(
        tags,
        spark.createDataFrame(patterns, "pattern string, tag string"),
        spark.createDataFrame(rules, "card_name string, tag_combinations string, tag_exclusions string, id int, card_value int"),
    )


PATTERNS = [("ALPHA", "A"), ("BETA", "B"), ("DELTA", "D\t")]
RULES = [("one", "{A}", "{D}", 1, 100), ("two", "{B}", None, 2, None), ("any", None, "{A,B}", 3, 50)]


def test_preview_shows_only_listings_that_change(spark, listings):
    before = _dictionary(spark, PATTERNS, RULES)
    after = _dictionary(spark, [*PATTERNS[:2], ("DELTA", "D")], [RULES[0], ("two", "{B}", None, 2, 100), RULES[2]])
    got = {r[0]: tuple(r)[1:] for r in dictionary_edit_preview(listings, before, after).collect()}
    assert got == {
        "2": (["A", "B"], ["A", "B"], ["one"], ["one", "two"]),
        "3": (["B"], ["B"], [], ["two"]),
        "5": ([], ["D"], [], ["any"]),
        "6": (["A"], ["A", "D"], ["one"], []),
    }


def test_edits_without_effect_give_no_rows(spark, listings):
    before = _dictionary(spark, PATTERNS, RULES)
    other_value = _dictionary(spark, [*PATTERNS, ("ZETA", "B")], [("one", "{A}", "{D}", 1, 50), *RULES[1:]])
    assert dictionary_edit_preview(listings, before, before).count() == 0
    assert dictionary_edit_preview(listings, before, other_value).count() == 0


def test_words_match_a_plain_count(spark, listings):
    got = {tuple(r) for r in unclassified_title_words(listings, _dictionary(spark, PATTERNS, RULES)).collect()}
    folded = {a: set(re.split(r"\s+", t.upper().replace("１", "1"))) - {""} for a, t in TITLES.items()}
    classified = {a for a, words in folded.items() if "ALPHA" in words}
    expect = set()
    for word in set().union(*(folded[a] for a in folded.keys() - classified)):
        having = {a for a, words in folded.items() if word in words}
        expect.add((word, len(having - classified), len(having & classified), word in ("ALPHA", "BETA")))
    assert got == expect
