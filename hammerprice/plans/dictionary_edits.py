"""Help with editing the dictionary: what an edit would change, and which words it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.listings import current_listings, normalize_titles
from hammerprice.operators.rules import with_rule_matches
from hammerprice.operators.tagging import with_tag_matches
from hammerprice.plans.price_history import Dictionary
from hammerprice.session import materialize

NO_TEXTS = "array<string>"


def _titles(raw: DataFrame) -> DataFrame:
    return normalize_titles(current_listings(raw)).select("auction_id", "title")


def _with_products(listings: DataFrame, rules: DataFrame, tags: str, name: str) -> DataFrame:
    """Add the sorted products that ``rules`` find in the tag names ``tags``; without tags there are none."""
    matched = with_rule_matches(listings.withColumn("tag_list", F.col(tags)), rules)
    ids = F.array_sort(F.transform("products", lambda p: p["card_id"]))
    found = F.when(F.size(tags) > 0, ids).otherwise(F.array().cast(NO_TEXTS))
    return matched.withColumn(name, found).drop("tag_list", "rule_matches", "products")


def dictionary_edit_preview(raw: DataFrame, before: Dictionary, after: Dictionary) -> DataFrame:
    """The auctions whose tags or products differ between two dictionaries, with both versions.

    Returns ``auction_id, old_tags, new_tags, old_card_ids, new_card_ids``; auctions without
    tags or products have empty arrays.  A tag whose patterns are the same in both is tested
    once.  Of the rules, those that differ are tested first, and all rules only on auctions
    whose tags or matches of these rules differ.  Nothing stored is changed.
    """
    old, new = (materialize(d.pattern_lists(), "pattern-lists") for d in (before, after))
    found = _titles(raw)
    for name, lists in {"_same": old.intersect(new), "_gone": old.subtract(new), "_come": new.subtract(old)}.items():
        found = with_tag_matches(found, lists).withColumnRenamed("tags", name)
    names = {
        f"{age}_tags": F.transform(F.array_sort(F.concat("_same", part)), lambda t: t["tag"])
        for age, part in {"old": "_gone", "new": "_come"}.items()
    }
    tagged = found.select("auction_id", *[c.alias(n) for n, c in names.items()])
    tested = _with_products(tagged, before.rules.subtract(after.rules), "old_tags", "_gone")
    tested = _with_products(tested, after.rules.subtract(before.rules), "new_tags", "_come")
    tags_differ = F.col("old_tags") != F.col("new_tags")
    open_cases = materialize(tested.where(tags_differ | (F.size("_gone") + F.size("_come") > 0)).drop("_gone", "_come"), "edited-listings")
    both = _with_products(_with_products(open_cases, before.rules, "old_tags", "old_card_ids"), after.rules, "new_tags", "new_card_ids")
    return both.where(tags_differ | (F.col("old_card_ids") != F.col("new_card_ids")))


def unclassified_title_words(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    """The words in titles of auctions without a product, to find missing patterns, tags and rules.

    Returns ``word, unclassified_count, classified_count, known``: the auctions without and
    with a product whose title has the word, and whether some pattern matches the word alone.
    Words are split at Unicode white space.  Counts are made before the shuffle, and each
    distinct word is tested against the patterns once.
    """
    patterns = dictionary.pattern_lists()
    tagged = with_tag_matches(_titles(raw), patterns).withColumn("tag_names", F.transform("tags", lambda t: t["tag"]))
    classified = F.size("card_ids") > 0
    words = F.array_distinct(F.filter(F.split("title", r"(?U)\s+"), lambda w: w != ""))
    counts = (
        _with_products(tagged, dictionary.rules, "tag_names", "card_ids")
        .select(classified.alias("classified"), F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count_if(~F.col("classified")).alias("unclassified_count"), F.count_if("classified").alias("classified_count"))
        .where("unclassified_count > 0")
    )
    tested = with_tag_matches(materialize(counts, "title-words"), patterns, title="word", key="word")
    return tested.select("word", "unclassified_count", "classified_count", (F.size("tags") > 0).alias("known"))
