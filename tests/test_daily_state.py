"""State that carries over from run to run: cursors, recovered auctions, exclusion reasons."""

from __future__ import annotations

import json

import pytest

from hammerprice.operators.store import VersionedTable
from hammerprice.plans import jobs
from hammerprice.plans.price_history import CORRECTED_RULES, Dictionary, price_history

RESULTS = "search_term string, seq int, auction_id string"


def _results(spark, terms: dict[str, str]):
    return spark.createDataFrame([(t, k, a) for t, ids in terms.items() for k, a in enumerate(ids, 1)], RESULTS)


def test_quarantine_gives_every_reason(spark, small_dir):
    rows = jobs.quarantined_item_pages(spark, small_dir).collect()
    assert rows and all(r.reasons == sorted(set(r.reasons)) for r in rows)
    assert all(("no_auction_id" in r.reasons) == (r.auction_id is None) for r in rows)
    assert all(("id_mismatch" in r.reasons) == (r.auction_id not in (None, r.requested_id)) for r in rows)


def test_exclusion_reasons_agree_with_both_histories(spark, small_dir):
    rows = jobs.price_history_exclusions(spark, small_dir).collect()
    assert sorted(r.auction_id for r in rows) == sorted(r.auction_id for r in jobs.current_listings(spark, small_dir).collect())
    for column, history in (("reason", jobs.price_history), ("corrected_reason", jobs.price_history_corrected)):
        assert {r.auction_id for r in rows if r[column] == "kept"} == {r.auction_id for r in history(spark, small_dir).collect()}
