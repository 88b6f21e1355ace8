"""Exact medians: hand-worked cases, the month-end window and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from hammerprice.operators.medians import exact_median, month_range_median


def _median(values):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return None
    return (values[(n - 1) // 2] + values[n // 2]) / 2


def test_legacy_and_standard_median(spark):
    cases = {
        "a": [1, 2, 9],
        "b": [1, 2, 3, 4],
        "c": [1, 2, 3, None],
        "d": [1, None, None],
        "e": [1, 2, None, None],
        "f": [Decimal("1.01"), Decimal("1.02")],
    }
    rows = [(k, Decimal(v) if v is not None else None) for k, vs in cases.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    last = {r.g: r.median for r in exact_median(df, ["g"], "v", "last").collect()}
    ignore = {r.g: r.median for r in exact_median(df, ["g"], "v", "ignore").collect()}
    assert last == {
        "a": Decimal("2.000"),
        "b": Decimal("2.500"),
        "c": Decimal("2.500"),
        "d": None,
        "e": Decimal("2.000"),
        "f": Decimal("1.015"),
    }
    assert ignore["c"] == Decimal("2.000") and ignore["d"] == Decimal("1.000")


def test_month_range_median_counts_each_sale_once(spark):
    rows = [
        ("x", dt.datetime(2023, 1, 1), Decimal("1.00")),
        ("x", dt.datetime(2023, 4, 1), Decimal("2.00")),
        ("x", dt.datetime(2023, 5, 1), Decimal("9.00")),
    ]
    df = spark.createDataFrame(rows, "g string, month timestamp_ntz, v decimal(18,2)")
    got = {r.month.month: r.median for r in month_range_median(df, ["g"], "month", "v", 3, 3).collect()}
    assert got == {1: Decimal("1.500"), 4: Decimal("2.000"), 5: Decimal("5.500")}


def _shift(t: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(t.year * 12 + t.month - 1 + months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return t.replace(year=y, month=m, day=min(t.day, last))
