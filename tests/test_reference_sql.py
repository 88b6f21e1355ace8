"""The DataFrame jobs agree with independently written DuckDB SQL on the small tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from hammerprice.operators import discovery, listings, rates
from hammerprice.plans import jobs

CASES = {
    "current_listings": listings.CURRENT_LISTINGS_SQL,
    "decode_flags": listings.DECODE_FLAGS_SQL,
    "parse_amounts": listings.PARSE_AMOUNTS_SQL,
    "derive_tax_total": listings.DERIVE_TAX_TOTAL_SQL,
    "listing_high_water_mark": listings.LISTING_HIGH_WATER_MARK_SQL,
    "observed_sale_days": rates.OBSERVED_SALE_DAYS_SQL,
    "rank_rate_dates": rates.RANK_RATE_DATES_SQL,
    "item_request_urls": discovery.ITEM_REQUEST_URLS_SQL,
    "read_id_feed_files": discovery.READ_ID_FEED_FILES_SQL,
    "normalize_titles": listings.NORMALIZE_TITLES_SQL,
    "parse_listing_times": listings.PARSE_LISTING_TIMES_SQL,
    "flag_deletion_category": listings.FLAG_DELETION_CATEGORY_SQL,
    "daily_rates_asof": rates.DAILY_RATES_ASOF_SQL,
    "validate_listings": listings.VALIDATE_LISTINGS_SQL,
    "rate_gap_groups": rates.RATE_GAP_GROUPS_SQL,
    "daily_rates_observed": rates.DAILY_RATES_OBSERVED_SQL,
    "search_request_urls": discovery.SEARCH_REQUEST_URLS_SQL,
}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, small_dir, name):
    got = sorted((_key(r) for r in getattr(jobs, name)(spark, small_dir).collect()))
    want = sorted((_key(r) for r in duck.execute(CASES[name]).fetchall()))
    assert got == want
