"""Cleaning of scraped listing text: hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hammerprice.plans import jobs
from hammerprice.functions import fold_title
from hammerprice.operators import listings as ls

RAW = (
    "id bigint, auction_id string, title string, price string, bids int, tax string, auction_start string, "
    "auction_end string, auction_extension string, best_offer_accepted string, all_images string, "
    "categories string, condition string, flag string, scrape_time timestamp_ntz"
)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _row(i, aid, **kw):
    base = dict(
        id=i, auction_id=aid, title="t", price="10000円", bids=1, tax="（ 0 円）", auction_start="2023.03.04（土）21:07",
        auction_end="2023.03.04 21:07", auction_extension="なし", best_offer_accepted=None, all_images="a b",
        categories="{x,y}", condition="c", flag="false", scrape_time=dt.datetime(2023, 3, 5),
    )
    base.update(kw)
    return tuple(base.values())


def test_fold_title_keeps_kana_and_wide_punctuation(spark):
    df = spark.createDataFrame([("ｐｓａ１０ ab－1",)], "t string")
    assert df.select(fold_title("t")).first()[0] == "PSA10 AB－1"
    twice = df.select(fold_title(fold_title("t"))).first()[0]
    assert twice == "PSA10 AB－1"


def test_times_amounts_tax_and_flags(spark):
    raw = _raw(
        spark,
        [
            _row(1, "a", tax="（ 0 円）"),
            _row(2, "b", tax="（ 11000 円）", auction_extension="あり", best_offer_accepted="なし"),
            _row(3, "c", tax=None, auction_extension=None),
        ],
    )
    clean = {r.auction_id: r for r in ls.clean_listings(ls.current_listings(raw)).collect()}
    assert clean["a"].auction_start == dt.datetime(2023, 3, 4, 21, 7)
    assert (clean["a"].tax, clean["a"].final_price_yen) == (0, 10000)
    assert (clean["b"].tax, clean["b"].final_price_yen) == (1000, 11000)
    assert (clean["c"].tax, clean["c"].final_price_yen) == (None, None)
    assert (clean["b"].auction_extension, clean["b"].best_offer_accepted) == ("Yes", "No")
    assert (clean["a"].auction_extension, clean["a"].best_offer_accepted) == ("No", "Yes")
    assert clean["c"].auction_extension == "Yes"
    assert clean["a"].currency == "¥" and clean["a"].all_images == "a,b"


def test_digitless_amount_fails_or_is_set_aside(spark):
    raw = _raw(spark, [_row(1, "a", price="円")])
    with pytest.raises(Exception):
        ls.parse_amounts(raw).collect()
    row = ls.parse_amounts_lenient(raw).first()
    assert row.price is None and row.bad_amount is True


def test_smallest_id_wins_and_copies_collapse(spark):
    raw = _raw(spark, [_row(5, "a", title="later"), _row(2, "a", title="first"), _row(2, "a", title="first"), _row(3, "b")])
    current = {r.auction_id: (r.id, r.title) for r in ls.current_listings(raw).collect()}
    assert current == {"a": (2, "first"), "b": (3, "t")}


def test_validation_codes(spark):
    raw = _raw(spark, [_row(1, "a"), _row(1, "a"), _row(2, None, title="x" * 1001, categories=None)])
    got = {(r.id, r.auction_id): r.violations for r in ls.validate_listings(raw).collect()}
    assert got[(1, "a")] == ["duplicate_auction_id", "duplicate_id"]
    assert got[(2, None)] == ["auction_id_null", "categories_null", "title_too_long"]


def test_last_category_flag(spark):
    df = spark.createDataFrame([("{a,b【削除予定】}",), ("{a【削除予定】,b}",), (None,)], "categories string")
    assert [r.flag for r in ls.flag_deletion_category(df).collect()] == [True, False, None]


def test_incremental_slice_redoes_the_last_day(spark):
    target = spark.createDataFrame([(dt.datetime(2023, 3, 5, 14),)], "scrape_time timestamp_ntz")
    source = spark.createDataFrame(
        [(1, dt.datetime(2023, 3, 4, 23, 59)), (2, dt.datetime(2023, 3, 5)), (3, None)], "id int, scrape_time timestamp_ntz"
    )
    mark = ls.mark_of(target)
    assert [r.id for r in ls.incremental_slice(source, mark).collect()] == [2]
    assert ls.incremental_slice(source, None).count() == 3
    assert ls.high_water_mark(source.limit(0)).first() == (None, None)


def test_unused_columns_are_not_read(spark, small_dir):
    days = jobs.observed_sale_days(spark, small_dir)
    scan = next(line for line in days._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line)
    assert sorted(c.split(":")[0] for c in scan.split("struct<")[1].split(">")[0].split(",")) == ["auction_end", "auction_id", "id"]


def _shuffled_columns(df):
    """The names of all columns that the shuffles of ``df`` carry."""
    nodes, names = [df._jdf.queryExecution().executedPlan().initialPlan()], set()
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            names |= {node.output().apply(i).name() for i in range(node.output().size())}
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return names


def test_validation_shuffles_no_texts(spark):
    row = {c: None for c in ls.RAW_COLUMNS} | {"id": 1, "auction_id": "a", "title": "t"}
    types = {"id": "bigint", "bids": "int", "scrape_time": "timestamp_ntz"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ls.RAW_COLUMNS)
    raw = spark.createDataFrame([row, row | {"id": 2, "title": "t" * 1001}, row | {"id": 3, "all_images": "i", "categories": "{}"}], schema)
    marked = ls.validate_listings(raw)
    assert _shuffled_columns(marked).isdisjoint({"title", "all_images", "categories"})
    set_aside = {r.id: r for r in ls.quarantined(raw).collect()}
    assert set(set_aside) == {1, 2} and set_aside[2].title == "t" * 1001
    assert set_aside[2].violations == ["all_images_null", "categories_null", "duplicate_auction_id", "title_too_long"]
    assert {r.id: r.violations for r in marked.collect()}[3] == ["duplicate_auction_id"]
