"""Product identification: required and excluded tag sets matched against tag lists.

Like tagging, matching is row-local: the rule set is counted and turned into
``array_contains`` tests on literal tags, so listings are neither joined nor
shuffled.  A rule set past the literal bound takes an equi-join on one required
tag per rule (an "anchor"), then the full test; rules with no required tag are
tested in blocks against every listing.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import brace_list_to_array
from hammerprice.operators.sizing import MAX_BROADCAST_ROWS, MAX_LITERAL_ENTRIES, broadcast_if_small, collect_bounded, computed_once, fits

RULES_PER_BLOCK = 1_000
MAX_RULE_BLOCKS = 100
MATCH_STRUCT = "struct<rule_id:int,card_id:string,card_value:int>"
PRODUCT_STRUCT = "struct<card_id:string,card_value:int>"


def parse_rules(rules: DataFrame) -> DataFrame:
    """Rules with both tag columns read into arrays; repeated copies of a rule count once."""
    return rules.select(
        F.col("id").cast("int").alias("rule_id"),
        F.col("card_name").alias("card_id"),
        brace_list_to_array("tag_combinations").alias("required"),
        brace_list_to_array("tag_exclusions").alias("excluded"),
        F.col("card_value").cast("int").alias("card_value"),
    ).distinct()


def _condition(tags: Column, required, excluded) -> Column:
    cond = F.lit(True)
    for t in required or []:
        cond = cond & F.array_contains(tags, F.lit(t))
    for t in excluded or []:
        cond = cond & ~F.array_contains(tags, F.lit(t))
    return cond


def _literal_matches(tags: Column, rule_rows) -> Column:
    """Every matching rule.  Rules lie under the required tag that the fewest rules share, and are tested only with that tag."""
    uses = Counter(t for r in rule_rows for t in set(r["required"] or []))
    by_tag: dict[str | None, list[Column]] = {}
    for r in rule_rows:
        match = F.struct(
            F.lit(r["rule_id"]).cast("int").alias("rule_id"),
            F.lit(r["card_id"]).alias("card_id"),
            F.lit(r["card_value"]).cast("int").alias("card_value"),
        )
        rarest = min(r["required"] or [None], key=lambda t: (uses[t], t))
        by_tag.setdefault(rarest, []).append(F.when(_condition(tags, r["required"], r["excluded"]), match))
    if not by_tag:
        return F.array().cast(f"array<{MATCH_STRUCT}>")
    groups = [
        F.when(F.lit(True) if tag is None else F.array_contains(tags, F.lit(tag)), F.array(*tests)) for tag, tests in by_tag.items()
    ]
    return F.array_sort(F.array_compact(F.flatten(F.array_compact(F.array(*groups)))))


def _best_products(matches: Column) -> Column:
    """The highest confidence of each product among a listing's rule matches, in order of the products."""
    valued = F.filter(matches, lambda m: m["card_value"].isNotNull())
    ranked = F.array_sort(F.transform(valued, lambda m: F.struct(m["card_id"].alias("card_id"), m["card_value"].alias("card_value"))))
    return F.filter(ranked, lambda p, i: ~F.coalesce(F.get(ranked, i + 1)["card_id"] == p["card_id"], F.lit(False)))


def _joined_matches(tag_lists: DataFrame, parsed: DataFrame, key: str) -> DataFrame:
    """Rule matches for large rule sets: equi-join on an anchor tag, then the full test.

    Rules without a required tag match every listing not excluded (``_exclusion_matches``).
    """
    anchored = parsed.where(F.size("required") > 0).withColumn("anchor", F.col("required")[0])
    if fits(anchored, MAX_BROADCAST_ROWS):
        anchored = F.broadcast(anchored)
    listing_tags = tag_lists.select(key, "tag_list", F.explode(F.array_distinct("tag_list")).alias("anchor"))
    candidates = listing_tags.join(anchored, "anchor").drop("anchor")
    passed = candidates.where(
        (F.size(F.array_except("required", "tag_list")) == 0)
        & ~F.coalesce(F.arrays_overlap(F.coalesce("excluded", F.array().cast("array<string>")), "tag_list"), F.lit(False))
    ).select(key, "rule_id", "card_id", "card_value")
    return passed.unionByName(_exclusion_matches(tag_lists, parsed.where(F.size("required") == 0), key))


def _exclusion_matches(tag_lists: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Matches of rules without a required tag: every listing that has none of the excluded tags.

    Rules lie in blocks of about ``RULES_PER_BLOCK``; a listing meets each block once and only
    matching rules come out of it.
    """
    blocks = max(1, -(-rules.count() // RULES_PER_BLOCK))
    block = F.pmod(F.xxhash64("rule_id"), F.lit(blocks)).cast("int")
    rule = F.struct("rule_id", "card_id", "card_value", F.coalesce("excluded", F.array().cast("array<string>")).alias("excluded"))
    held = broadcast_if_small(rules.groupBy(block.alias("_block")).agg(F.collect_list(rule).alias("_rules")), MAX_RULE_BLOCKS)
    met = tag_lists.select(key, "tag_list", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")).join(held, "_block")
    kept = F.filter("_rules", lambda r: ~F.coalesce(F.arrays_overlap(r["excluded"], F.col("tag_list")), F.lit(False)))
    return met.select(key, F.explode(kept).alias("m")).select(key, "m.rule_id", "m.card_id", "m.card_value")


def with_rule_matches(tag_lists: DataFrame, rules: DataFrame, key: str = "auction_id", max_literal: int = MAX_LITERAL_ENTRIES) -> DataFrame:
    """Add ``rule_matches`` (every matching rule) and ``products`` (best confidence per product).

    ``products`` ignores rules with a null confidence.  Both arrays are built per
    row from literal rule tests while the rule set is within ``max_literal``.
    """
    parsed = parse_rules(rules)
    rule_rows = collect_bounded(parsed, max_literal)
    if rule_rows is not None:
        matched = computed_once(tag_lists, {"rule_matches": _literal_matches(F.col("tag_list"), rule_rows)})
        return computed_once(matched, {"products": _best_products(F.col("rule_matches"))})
    pairs = _joined_matches(tag_lists, parsed, key)
    per_listing = pairs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("rule_id", "card_id", "card_value"))).alias("rule_matches")
    )
    best = (
        pairs.where(F.col("card_value").isNotNull())
        .groupBy(key, "card_id")
        .agg(F.max("card_value").alias("card_value"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("card_id", "card_value"))).alias("products"))
    )
    out = tag_lists.join(per_listing, key, "left").join(best, key, "left")
    return out.withColumns(
        {
            "rule_matches": F.coalesce("rule_matches", F.array().cast(f"array<{MATCH_STRUCT}>")),
            "products": F.coalesce("products", F.array().cast(f"array<{PRODUCT_STRUCT}>")),
        }
    )


def match_product_rules(matched: DataFrame, key: str = "auction_id") -> DataFrame:
    """One row per matching listing and rule (null confidences included)."""
    return matched.select(key, F.explode("rule_matches").alias("m")).select(key, "m.rule_id", "m.card_id", "m.card_value")


def listing_products(matched: DataFrame, key: str = "auction_id") -> DataFrame:
    """One row per listing and product with the highest confidence of its matching rules."""
    return matched.select(key, F.explode("products").alias("p"), "scrape_time").select(
        key, "p.card_id", "p.card_value", "scrape_time"
    )


def rule_effects(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """What removing each single rule would do, all others staying.

    ``matched``: the listings it matches.  ``sales_lost``: those whose only product rests on
    this rule alone.  ``sales_gained``: ambiguous ones that would be left with one product.
    Rules without a confidence name no product, so they lose and gain nothing.  Each listing
    is judged by its own matches; only counts by rule are shuffled.
    """
    same_product = F.filter(
        "rule_matches", lambda m: m["card_id"].eqNullSafe(F.col("_m.card_id")) & m["card_value"].isNotNull()
    )
    each = matched.select("rule_matches", F.size("products").alias("_products"), F.explode("rule_matches").alias("_m"))
    decides = F.col("_m.card_value").isNotNull() & (F.size(same_product) == 1)
    counts = each.groupBy(F.col("_m.rule_id").alias("rule_id")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(decides & (F.col("_products") == 1)).alias("sales_lost"),
        F.count_if(decides & (F.col("_products") == 2)).alias("sales_gained"),
    )
    known = parse_rules(rules).select("rule_id", "card_id")
    return known.join(counts, "rule_id", "left").fillna(0, ["matched", "sales_lost", "sales_gained"])


def classified_listings(matched: DataFrame, key: str = "auction_id") -> DataFrame:
    """Each product match with the listing's tag lists and scrape time."""
    return matched.select(key, F.explode("products").alias("p"), "tag_list", "group_list", "scrape_time").select(
        key, "p.card_id", "p.card_value", "tag_list", "group_list", "scrape_time"
    )


def ambiguous_listings(matched: DataFrame, key: str = "auction_id") -> DataFrame:
    """Listings matching two or more products, with the products sorted by code point."""
    return matched.where(F.size("products") >= 2).select(
        key,
        F.size("products").cast("int").alias("product_count"),
        F.array_sort(F.transform("products", lambda p: p["card_id"])).alias("card_ids"),
    )


def single_product(matched: DataFrame) -> DataFrame:
    """Listings that match exactly one product, with ``card_id`` and ``card_value`` lifted out."""
    return matched.where(F.size("products") == 1).withColumns(
        {"card_id": F.col("products")[0]["card_id"], "card_value": F.col("products")[0]["card_value"]}
    )
