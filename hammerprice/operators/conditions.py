"""Condition of a sale from its tags, condition buckets and the sellable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import month_start

CONDITION_GROUP = 1
NOT_DESCRIBED = "Not_described"

# Graded and described conditions grouped into coarser buckets; any other value
# (PSA_10, Collection, Fake, Played, Not_described, ...) is kept as it is.
CONDITION_BUCKETS = {
    "PSA_9": "Mint",
    "BGS_9": "Mint",
    "PSA_8": "Near_Mint",
    "PSA_7": "Light_Play",
    "PSA_6": "Light_Play",
    "Unopened": "Light_Play",
    "PSA_5": "Played",
    "PSA_4": "Played",
    "Moderately_Played": "Played",
    "PSA_3": "Poor",
    "PSA_2": "Poor",
}

# Multi-card lots and fakes have no single-card price.
EXCLUDED_CONDITIONS = ("Collection", "Fake")


def pick_group_tag(df: DataFrame, group_id: int = CONDITION_GROUP, default: str = NOT_DESCRIBED, out: str = "regex_condition") -> DataFrame:
    """The first tag of the list whose group is ``group_id`` (priority order), else ``default``."""
    position = F.array_position("group_list", F.lit(group_id))
    return df.withColumn(out, F.coalesce(F.get("tag_list", (position - 1).cast("int")), F.lit(default)))


def bucket_conditions(df: DataFrame, source: str = "regex_condition", out: str = "condition", mapping: dict | None = None) -> DataFrame:
    """Map conditions to buckets by exact, case-sensitive lookup; unmapped values stay."""
    mapping = CONDITION_BUCKETS if mapping is None else mapping
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return df.withColumn(out, F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(source)), F.col(source)))


def exclude_conditions(df: DataFrame, col: str = "condition", values: tuple[str, ...] = EXCLUDED_CONDITIONS) -> DataFrame:
    """Drop rows whose condition is one of ``values``."""
    return df.where(~F.col(col).isin(*values))


SELLABLE_COLUMNS = ["auction_id", "card_id", "condition", "card_value", "auction_end", "month", "final_price_usd"]


def sellable_sales(unambiguous: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unambiguous sales with their condition bucket, lots and fakes removed.

    ``unambiguous`` carries ``tag_list``, ``group_list``, ``card_id``,
    ``card_value``, ``auction_end`` and ``final_price_usd`` on one row per listing,
    so this is a projection and a filter.  ``extra`` columns are carried along.
    """
    df = bucket_conditions(pick_group_tag(unambiguous))
    df = exclude_conditions(df).withColumn("month", month_start("auction_end"))
    return df.select(*SELLABLE_COLUMNS, *extra)
