"""Ingest jobs: delivered id batches to stored listings, rate pages to stored rates,
reconciliation of missing ids, and the sales a late rate reprices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import yen_to_usd
from hammerprice.operators import discovery as dc
from hammerprice.operators import pages as pg
from hammerprice.operators import rates as rt
from hammerprice.operators.listings import RAW_COLUMNS, clean_listings, current_listings
from hammerprice.operators.sizing import broadcast_if_small
from hammerprice.operators.store import assign_surrogate_ids, max_id
from hammerprice.session import materialize

QUARANTINE_REASONS = ("no_auction_id", "id_mismatch", "no_title", "no_images")


def page_candidates(requested: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Extracted listings of the pages fetched for the requested ids, with a reason
    (null when valid) for pages that cannot be stored."""
    url_id = F.regexp_extract("url", r"/auction/([^/]*)$", 1)
    ids = broadcast_if_small(requested.select(F.col("auction_id").alias("_requested")).distinct())
    # Only pages fetched for a requested id are parsed.
    wanted = item_pages.withColumn("_requested", url_id).join(ids, "_requested", "left_semi").drop("_requested")
    matched = pg.listings_from_item_pages(wanted).withColumn("_requested", url_id)
    reason = (
        F.when(F.col("auction_id").isNull(), "no_auction_id")
        .when(F.col("auction_id") != F.col("_requested"), "id_mismatch")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("all_images").isNull(), "no_images")
    )
    return matched.withColumn("reason", reason)


def first_valid_pages(candidates: DataFrame) -> DataFrame:
    """Per auction the listing of the valid page fetched first (ties to the smaller page id).

    Extraction is the costly part; later steps count and number the rows, so they are
    written once instead of parsed again per action.
    """
    fields = [c for c in RAW_COLUMNS if c not in ("id", "auction_id")]
    others = [c for c in fields if c != "scrape_time"]
    valid = candidates.where(F.col("reason").isNull())
    best = valid.groupBy("auction_id").agg(F.min(F.struct("scrape_time", "page_id", *others)).alias("_b"))
    return materialize(best.select("auction_id", *[F.col(f"_b.{c}").alias(c) for c in fields]), "ingest-candidates")


def requested_ids(id_files: DataFrame) -> DataFrame:
    """The distinct auction ids of all delivered batch files."""
    return dc.read_id_feed_bodies(id_files).select("auction_id").where(F.col("auction_id").isNotNull()).distinct()


def store_requested(requested: DataFrame, item_pages: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New store rows for the requested ids, and the pages set aside with a reason.

    Per requested id the valid page fetched first wins (ties to the smaller page
    id); ids already stored are skipped; new ids continue from the store's
    largest id in order of scrape time, then auction id.
    """
    candidates = page_candidates(requested, item_pages)
    chosen = first_valid_pages(candidates)
    fresh = dc.new_ids(chosen.select("auction_id"), store)
    added = chosen.join(fresh, "auction_id", "left_semi")
    start = max_id(store)
    with_ids = assign_surrogate_ids(
        added, start, [F.col("scrape_time").asc_nulls_last(), F.col("auction_id")]
    ).select(*RAW_COLUMNS)
    quarantine = candidates.where(F.col("reason").isNotNull()).select("page_id", "url", "reason")
    return with_ids, quarantine


def ingest_id_batches(id_files: DataFrame, item_pages: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``store_requested`` for the ids of the delivered batch files."""
    return store_requested(requested_ids(id_files), item_pages, store)


def dead_letter_ids(id_files: DataFrame, store: DataFrame, ingested: DataFrame, min_count: int = 2) -> DataFrame:
    """Requested ids not stored after ingest, dated by the latest batch file.

    As the legacy reconciliation does, rows appear only when at least ``min_count`` ids
    are missing.
    """
    requested = requested_ids(id_files)
    stored = store.select("auction_id").unionByName(ingested.select("auction_id"))
    missing = dc.new_ids(requested, stored)
    run_date = id_files.agg(F.to_date(F.max("created_at"))).first()[0]
    dated = missing.select("auction_id", F.lit(run_date).cast("date").alias("run_date"))
    return dated if missing.count() >= min_count else dated.limit(0)


def ingest_rate_pages(rate_pages: DataFrame, rates: DataFrame) -> DataFrame:
    """Quotes for dates the rate table lacks; per date the earliest fetch wins."""
    quotes = pg.rate_quotes_from_pages(rate_pages)
    known = broadcast_if_small(rates.select("date").where(F.col("date").isNotNull()).distinct())
    fresh = quotes.join(known, "date", "left_anti")
    best = fresh.groupBy("date").agg(F.min(F.struct("fetched_at", "page_id", "open", "high", "low", "close")).alias("_q"))
    return best.select("date", *[F.col(f"_q.{c}").alias(c) for c in ("open", "high", "low", "close")])


def late_rate_repricing(listings: DataFrame, rates: DataFrame, added_rates: DataFrame) -> DataFrame:
    """Sales whose dollar price changes when ``added_rates`` join the rate table.

    Only the day table is compared (one row per sale day); listings are then
    repriced just on the days whose rate changed, null counting as a value.
    """
    clean = clean_listings(current_listings(listings))
    days = rt.observed_sale_days(clean)
    old = rt.daily_rates_observed(days, rates).withColumnRenamed("usd_yen_rate", "_old")
    new_rates = rates.select("date", "open", "high", "low", "close").unionByName(added_rates.select("date", "open", "high", "low", "close"))
    new = rt.daily_rates_observed(days, new_rates).withColumnRenamed("usd_yen_rate", "_new")
    changed = old.join(new, "sale_date").where(~F.col("_old").eqNullSafe(F.col("_new")))
    sales = clean.withColumn("sale_date", F.to_date("auction_end")).join(broadcast_if_small(changed), "sale_date")
    priced = sales.select(
        "auction_id",
        "sale_date",
        yen_to_usd("final_price_yen", "_old").alias("old_usd"),
        yen_to_usd("final_price_yen", "_new").alias("new_usd"),
    )
    return priced.where(~F.col("old_usd").eqNullSafe(F.col("new_usd")))
