"""Regex tagging of titles from a tag dictionary, and dictionary integrity checks.

Tagging is row-local: the compiled dictionary (one expression per tag, a few
dozen to a few thousand rows) is counted, then searched for in batches of titles
with Arrow, so no listing is shuffled or joined.  Tags whose patterns only Java
understands are ``rlike`` tests with literal patterns.  A dictionary past the literal bound takes a
join on ``regexp_like`` instead, with the dictionary broadcast after its own
size check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hammerprice.functions import brace_list_to_array
from hammerprice.functions.patterns import any_of, linear_form
from hammerprice.operators.sizing import MAX_BROADCAST_ROWS, MAX_LITERAL_ENTRIES, collect_bounded, computed_once, fits

TAG_STRUCT = "struct<priority:int,tag_id:int,tag:string,group_id:int>"


@F.pandas_udf(T.StringType())
def _any_of_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda ps: any_of(list(ps)))


def tag_pattern_lists(tags: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row per tag that has patterns, with its patterns sorted by code point.

    Tags and pattern labels are matched by exact string equality (a label with a
    trailing tab names no tag); patterns are never trimmed.
    """
    t = tags.select(F.col("id").cast("int").alias("tag_id"), "tag", F.col("group_id").cast("int"), F.col("priority").cast("int"))
    joined = t.join(patterns.select("pattern", "tag"), "tag", "inner")
    return joined.groupBy("tag_id", "tag", "group_id", "priority").agg(
        F.array_sort(F.collect_list("pattern")).alias("patterns")
    )


def compile_tag_patterns(tags: DataFrame, patterns: DataFrame) -> DataFrame:
    """Each tag's patterns and ``regex``, one expression that occurs in a text
    exactly when one of the tag's patterns does."""
    lists = tag_pattern_lists(tags, patterns)
    return lists.select("tag_id", "tag", "group_id", "priority", "patterns", _any_of_udf("patterns").alias("regex"))


def _occurring(text: Column, expressions: list[str]) -> Column:
    """The positions of the Arrow expressions that occur in ``text``."""

    @F.arrow_udf("array<int>")
    def positions(texts: pa.Array) -> pa.Array:
        hits = [pc.match_substring_regex(texts, e).fill_null(False).to_numpy(zero_copy_only=False) for e in expressions]
        rows, found = np.nonzero(np.stack(hits, axis=1))
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    return positions(text)


def _dictionary_tag_matches(title: Column, rows) -> Column:
    def tag(r) -> Column:
        return F.struct(
            F.lit(r["priority"]).cast("int").alias("priority"),
            F.lit(r["tag_id"]).cast("int").alias("tag_id"),
            F.lit(r["tag"]).alias("tag"),
            F.lit(r["group_id"]).cast("int").alias("group_id"),
        )

    forms = [(r, linear_form(r["patterns"])) for r in rows]
    tests = [F.when(title.rlike(any_of(r["patterns"])), tag(r)) for r, form in forms if form is None]
    hits = F.array_compact(F.array(*tests)) if tests else F.array().cast(f"array<{TAG_STRUCT}>")
    linear = [(r, form) for r, form in forms if form is not None]
    if linear:
        tags = F.array(*[tag(r) for r, _ in linear])
        hits = F.concat(hits, F.transform(_occurring(title, [form for _, form in linear]), lambda i: F.get(tags, i)))
    return F.array_sort(hits)


def with_tag_matches(
    listings: DataFrame,
    pattern_lists: DataFrame,
    title: str = "title",
    key: str = "auction_id",
    max_literal: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    """Add ``tags``: the sorted array of (priority, tag_id, tag, group_id) matching the title.

    ``pattern_lists`` comes from ``tag_pattern_lists``.  Within ``max_literal`` tags
    the merged expressions are built on the driver and sent with the tasks.
    """
    rows = collect_bounded(pattern_lists.select("tag_id", "tag", "group_id", "priority", "patterns"), max_literal)
    if rows is not None:
        return computed_once(listings, {"tags": _dictionary_tag_matches(F.col(title), rows)})
    dictionary = pattern_lists.select(
        "tag_id", "tag", "group_id", "priority", _any_of_udf("patterns").alias("regex")
    )
    if fits(dictionary, MAX_BROADCAST_ROWS):
        dictionary = F.broadcast(dictionary)
    pairs = (
        listings.select(key, title)
        .join(dictionary, F.expr(f"regexp_like({title}, regex)"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("priority", "tag_id", "tag", "group_id"))).alias("tags"))
    )
    return listings.join(pairs, key, "left").withColumn(
        "tags", F.coalesce("tags", F.array().cast(f"array<{TAG_STRUCT}>"))
    )


def tag_listings(tagged: DataFrame, key: str = "auction_id") -> DataFrame:
    """One row per listing and matching tag: ``key``, tag_id, tag."""
    return tagged.select(key, F.explode("tags").alias("t")).select(key, "t.tag_id", "t.tag")


def listing_tag_lists(tagged: DataFrame, key: str = "auction_id") -> DataFrame:
    """Aligned ``tag_list`` and ``group_list`` in tag priority order; untagged listings drop."""
    return tagged.where(F.size("tags") > 0).select(
        key,
        F.transform("tags", lambda t: t["tag"]).alias("tag_list"),
        F.transform("tags", lambda t: t["group_id"]).alias("group_list"),
        "scrape_time",
    )


def dictionary_integrity_report(
    tag_groups: DataFrame, tags: DataFrame, patterns: DataFrame, rules: DataFrame
) -> DataFrame:
    """Dictionary rows that cannot take effect, one row per finding (kind, subject, detail)."""
    tag_names = tags.select("tag").distinct()
    label_without_tag = patterns.join(tag_names, "tag", "left_anti").select(
        F.lit("label_without_tag").alias("kind"), F.col("pattern").alias("subject"), F.col("tag").alias("detail")
    )
    tag_without_pattern = tags.join(patterns.select("tag").distinct(), "tag", "left_anti").select(
        F.lit("tag_without_pattern").alias("kind"), F.col("tag").alias("subject"), F.lit(None).cast("string").alias("detail")
    )
    groups = tag_groups.select(F.col("group_id").alias("_gid")).distinct()
    tag_without_group = (
        tags.join(groups, F.col("group_id") == F.col("_gid"), "left_anti")
        .select(
            F.lit("tag_without_group").alias("kind"),
            F.col("tag").alias("subject"),
            F.col("group_id").cast("string").alias("detail"),
        )
    )
    rule_tags = rules.select(
        "id",
        F.explode(
            F.concat(
                F.coalesce(brace_list_to_array("tag_combinations"), F.array().cast("array<string>")),
                F.coalesce(brace_list_to_array("tag_exclusions"), F.array().cast("array<string>")),
            )
        ).alias("tag"),
    )
    rule_tag_unknown = rule_tags.join(tag_names, "tag", "left_anti").select(
        F.lit("rule_tag_unknown").alias("kind"), F.col("id").cast("string").alias("subject"), F.col("tag").alias("detail")
    ).distinct()
    rule_without_confidence = rules.where(F.col("card_value").isNull()).select(
        F.lit("rule_without_confidence").alias("kind"),
        F.col("id").cast("string").alias("subject"),
        F.lit(None).cast("string").alias("detail"),
    ).distinct()
    return (
        label_without_tag.unionByName(tag_without_pattern)
        .unionByName(tag_without_group)
        .unionByName(rule_tag_unknown)
        .unionByName(rule_without_confidence)
    )
