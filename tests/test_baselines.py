"""Monthly baselines, their fill and the outlier filter."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hammerprice.operators import baselines as bl

SALES = "auction_id string, card_id string, condition string, card_value int, auction_end timestamp_ntz, month timestamp_ntz, final_price_usd decimal(18,2)"


def _sale(aid, month, value, confidence):
    m = dt.datetime(*month, 1)
    return (aid, "X", "Mint", confidence, m, m, Decimal(value) if value is not None else None)


def test_baseline_fill_and_join(spark):
    sales = spark.createDataFrame(
        [
            _sale("dec", (2022, 12), "5", 50),
            _sale("jan", (2023, 1), "1.00", 100),
            _sale("apr", (2023, 4), "2.00", 100),
            _sale("may", (2023, 5), "9.00", 100),
            _sale("oct", (2023, 10), "3", 50),
        ],
        SALES,
    )
    base = {r.month.month: r.baseline for r in bl.monthly_baseline_median(sales).collect()}
    assert base == {1: Decimal("1.500"), 4: Decimal("2.000"), 5: Decimal("5.500")}
    filled = bl.filled_monthly_baselines(bl.observed_product_months(sales), bl.monthly_baseline_median(sales))
    got = {(r.month.year, r.month.month): r.baseline for r in filled.collect()}
    assert (2022, 12) not in got and got[(2023, 10)] == Decimal("5.500")
    joined = {r.auction_id for r in bl.attach_baseline(sales, filled).collect()}
    assert joined == {"jan", "apr", "may", "oct"}


def test_null_baseline_blocks_until_next_and_ignore_mode_fills(spark):
    sales = spark.createDataFrame(
        [_sale("jan", (2023, 1), "4", 100), _sale("sep", (2023, 9), None, 100), _sale("oct", (2023, 10), "7", 50)], SALES
    )
    observed = bl.observed_product_months(sales)
    legacy = {r.month.month for r in bl.filled_monthly_baselines(observed, bl.monthly_baseline_median(sales)).collect()}
    assert legacy == {1}
    ignoring = bl.filled_monthly_baselines(observed, bl.monthly_baseline_median(sales, nulls="ignore")).collect()
    assert {r.month.month: r.baseline for r in ignoring} == {1: Decimal("4.000"), 9: Decimal("4.000"), 10: Decimal("4.000")}


def test_outlier_filter_splits_at_the_threshold(spark):
    rows = [(f"s{i}", "X", "Mint", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), c, Decimal(v), Decimal("100"))
            for i, (c, v) in enumerate([(100, "19.99"), (100, "20.00"), (50, "39.99"), (50, "40.00")])]
    rows.append(("null", "X", "Mint", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), 100, None, Decimal("100")))
    df = spark.createDataFrame(
        rows,
        "auction_id string, card_id string, condition string, month timestamp_ntz, auction_end timestamp_ntz, card_value int, final_price_usd decimal(18,2), baseline decimal(18,3)",
    )
    below = sorted(str(r.final_price_usd) for r in bl.filter_by_baseline(df, "below").collect())
    above = sorted(str(r.final_price_usd) for r in bl.filter_by_baseline(df, "at_or_above").collect())
    assert below == ["19.99", "39.99"] and above == ["20.00", "40.00"]
