"""What each saved search brings in, from listed results to usable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.listings import RAW_COLUMNS
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.plans.price_history import Dictionary, sellable_from_listings
from hammerprice.session import materialize


def saved_search_yield(cursors: DataFrame, results: DataFrame, listings: DataFrame, rates: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per saved search: distinct auctions listed, stored, usable as a sale, and usable ones that no other search lists.

    ``results`` holds search_term and auction_id of every result; an auction listed twice
    counts once.  Searches without results have zeros.  Only listed auctions are read
    from the store and classified.
    """
    pairs = materialize(results.dropna(subset=["auction_id"]).select("search_term", "auction_id").distinct(), "listed-auctions")
    listed = pairs.groupBy("auction_id").agg(F.count(F.lit(1)).alias("_terms"))
    rows = listings.select(*RAW_COLUMNS).join(broadcast_if_small(listed.select("auction_id")), "auction_id", "left_semi")
    found = materialize(rows, "listed-rows")
    usable = sellable_from_listings(found, rates, dictionary, extra=()).select("auction_id", F.lit(True).alias("_usable"))
    state = (
        listed.join(found.select("auction_id", F.lit(True).alias("_stored")).distinct(), "auction_id", "left")
        .join(usable, "auction_id", "left")
    )
    counts = pairs.join(state, "auction_id").groupBy("search_term").agg(
        F.count(F.lit(1)).alias("results"),
        F.count("_stored").alias("stored"),
        F.count("_usable").alias("usable"),
        F.count_if(F.col("_usable") & (F.col("_terms") == 1)).alias("only_here"),
    )
    return cursors.select("search_term").join(counts, "search_term", "left").fillna(0, ["results", "stored", "usable", "only_here"])
