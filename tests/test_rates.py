"""Gap-filled daily rates and exact dollar conversion."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hammerprice.operators import rates as rt

RATES = "date date, open decimal(12,6), high decimal(12,6), low decimal(12,6), close decimal(12,6)"


def _march(spark):
    rates = spark.createDataFrame(
        [(dt.date(2023, 3, d), Decimal(v), None, None, None) for d, v in ((2, 130), (3, 125), (6, 140))] * 2, RATES
    )
    days = spark.createDataFrame([(dt.date(2023, 3, d),) for d in (1, 2, 4, 6)], "sale_date date")
    return rates, days


def test_observed_mode_never_uses_a_rate_without_a_sale(spark):
    rates, days = _march(spark)
    got = {r.sale_date.day: r.usd_yen_rate for r in rt.daily_rates_observed(days, rates).collect()}
    assert got == {1: None, 2: Decimal("130"), 4: Decimal("130"), 6: Decimal("140")}


def test_asof_mode_uses_every_rate(spark):
    rates, days = _march(spark)
    got = {r.sale_date.day: r.usd_yen_rate for r in rt.daily_rates_asof(days, rates).collect()}
    assert got == {1: None, 2: Decimal("130"), 4: Decimal("125"), 6: Decimal("140")}


def test_gap_groups_share_the_label_of_the_last_rated_day(spark):
    rates, days = _march(spark)
    groups = {r.sale_date.day: r.gap_group for r in rt.rate_gap_groups(days, rt.rank_rate_dates(rates)).collect()}
    assert groups[1] == 0 and groups[4] == groups[2] and groups[6] > groups[4]


def test_conversion_rounds_half_up_to_cents(spark):
    clean = spark.createDataFrame(
        [("a", dt.datetime(2023, 3, 2, 10), 13000), ("b", dt.datetime(2023, 3, 6, 10), 13000), ("c", None, 13000), ("d", dt.datetime(2023, 3, 6), None)],
        "auction_id string, auction_end timestamp_ntz, final_price_yen bigint",
    )
    days = spark.createDataFrame([(dt.date(2023, 3, 2), Decimal(130)), (dt.date(2023, 3, 6), Decimal(140))], "sale_date date, usd_yen_rate decimal(12,6)")
    got = {r.auction_id: r.final_price_usd for r in rt.convert_currency(clean, days).collect()}
    assert got == {"a": Decimal("100.00"), "b": Decimal("92.86"), "c": None, "d": None}
    half = spark.createDataFrame([(1, Decimal("8"))], "y bigint, r decimal(12,6)")
    from hammerprice.functions import yen_to_usd

    assert half.select(yen_to_usd("y", "r")).first()[0] == Decimal("0.13")
