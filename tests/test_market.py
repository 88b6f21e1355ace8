"""Market prices, the price index and the yield of saved searches."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from hammerprice.plans import market, search_yield

SALES = "card_id string, at timestamp_ntz, usd decimal(18,2)"


def test_index_follows_products_sold_in_both_months(spark):
    months = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 5, 6)]
    prices = {"X": [10, 20, 20, 90, None], "Y": [10, 5, 10, None, 7]}
    rows = [(c, "Mint", m, float(p)) for c, ps in prices.items() for m, p in zip(months, ps) if p is not None]
    history = spark.createDataFrame(rows, "card_id string, condition string, month timestamp_ntz, p double")
    history = history.selectExpr("card_id", "condition", "month", "cast(p as decimal(18,2)) sold")
    got = market.market_price_index(history).orderBy("month").collect()
    assert [r.month.month for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.matched_pairs for r in got] == [0, 2, 2, 0, 0, 0]
    assert [r.change for r in got] == [None, pytest.approx(1), pytest.approx(2**0.5), None, None, None]
    assert [r.index_value for r in got] == pytest.approx([100, 100, *[100 * 2**0.5] * 4])
    assert market.market_price_index(history.limit(0)).count() == 0


def test_yield_counts_each_listed_auction_once(spark, monkeypatch):
    cursors = spark.createDataFrame([("p", "x"), ("q", "x"), ("r", "x")], "search_term string, last_id string")
    listed = [("p", a) for a in ("1", "1", "2", "3", "4", None)] + [("q", a) for a in ("2", "5")]
    results = spark.createDataFrame(listed, "search_term string, auction_id string")
    monkeypatch.setattr(search_yield, "RAW_COLUMNS", ["auction_id"])
    # Classification has tests of its own: here auctions 1, 2 and 9 are usable.
    monkeypatch.setattr(search_yield, "sellable_from_listings", lambda raw, *_, **__: raw.where("auction_id in ('1', '2', '9')").distinct())
    stored = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), ("9",)], "auction_id string")
    got = {tuple(r) for r in search_yield.saved_search_yield(cursors, results, stored, None, None).collect()}
    assert got == {("p", 4, 3, 2, 1), ("q", 2, 1, 1, 0), ("r", 0, 0, 0, 0)}
