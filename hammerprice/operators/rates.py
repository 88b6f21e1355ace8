"""Daily yen-per-dollar rates for sale days, and dollar prices.

Every frame here has one row per calendar day, so its size is bounded by the
calendar (about 365 rows a year) whatever the number of listings; windows over
days without a partition key are therefore safe, and the day table is broadcast
to the listings after a counted size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions import parse_site_time, yen_to_usd
from hammerprice.operators.sizing import broadcast_if_small


def observed_sale_days(clean: DataFrame, end: str = "auction_end") -> DataFrame:
    """Distinct dates on which some listing ended; not a dense calendar."""
    return clean.select(F.to_date(end).alias("sale_date")).where(F.col("sale_date").isNotNull()).distinct()


def store_sale_days(raw: DataFrame, key: str = "auction_id", order: str = "id", end: str = "auction_end") -> DataFrame:
    """Sale days of the store view straight from raw rows, reading three columns.

    Equal to ``observed_sale_days(clean_listings(current_listings(raw)))``, but the
    per-auction ``min`` carries only the end text, so sizing the day table does
    not shuffle whole listings.
    """
    first = raw.groupBy(key).agg(F.min(F.struct(order, end)).alias("_f"))
    return observed_sale_days(first.select(parse_site_time(F.col(f"_f.{end}")).alias(end)), end)


def rank_rate_dates(rates: DataFrame) -> DataFrame:
    """Stored rates with identical repeated rows counted once, ranked by date from 1."""
    days = rates.select("date", "open").where(F.col("date").isNotNull()).distinct()
    return days.withColumn("rank", F.row_number().over(Window.orderBy("date")).cast("int"))


def rate_gap_groups(sale_days: DataFrame, ranked_rates: DataFrame) -> DataFrame:
    """Label sale days so a day without a rate shares the group of the last day with one.

    ``rate_rank`` is the date's rank among stored rates or 0; ``gap_group`` is its
    running sum over sale days in date order.
    """
    ranks = ranked_rates.select(F.col("date").alias("sale_date"), F.col("rank").alias("rate_rank"))
    joined = sale_days.join(ranks, "sale_date", "left").withColumn(
        "rate_rank", F.coalesce("rate_rank", F.lit(0)).cast("int")
    )
    running = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("gap_group", F.sum("rate_rank").over(running).cast("bigint"))


def daily_rates_observed(sale_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sale day's rate as the legacy pipeline fills it: from earlier sale days only.

    A day takes the open of the first day of its gap group, which is the latest
    sale day on or before it that has a stored rate.  A rate on a day with no sale
    is never used; group 0 (before the first rated sale day) stays null.
    """
    ranked = rank_rate_dates(rates)
    groups = rate_gap_groups(sale_days, ranked)
    opens = ranked.select(F.col("date").alias("sale_date"), "open")
    with_open = groups.join(opens, "sale_date", "left")
    in_group = Window.partitionBy("gap_group")
    rate = F.max(F.when(F.col("rate_rank") > 0, F.col("open"))).over(in_group)
    return with_open.select(
        "sale_date", F.when(F.col("gap_group") > 0, rate).cast("decimal(12,6)").alias("usd_yen_rate")
    )


def daily_rates_asof(sale_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sale day's rate as a true as-of lookup: the latest stored open on or before it.

    Rate days and sale days are merged into one day-ordered frame (rates before
    sales on the same day) and the last non-null open is carried forward.
    """
    rate_rows = (
        rates.where(F.col("date").isNotNull() & F.col("open").isNotNull())
        .groupBy("date")
        .agg(F.min("open").alias("open"))
        .select(F.col("date").alias("day"), F.lit(0).alias("kind"), "open")
    )
    sale_rows = sale_days.select(F.col("sale_date").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast("decimal(12,6)").alias("open"))
    running = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rate_rows.unionByName(sale_rows).withColumn("carried", F.last("open", ignorenulls=True).over(running))
    return merged.where(F.col("kind") == 1).select(
        F.col("day").alias("sale_date"), F.col("carried").cast("decimal(12,6)").alias("usd_yen_rate")
    )


def daily_rates(clean: DataFrame, rates: DataFrame, mode: str = "observed", days: DataFrame | None = None) -> DataFrame:
    """Daily rates for the sale days of ``clean`` (or the given ``days``) in
    ``observed`` or ``asof`` mode."""
    days = observed_sale_days(clean) if days is None else days
    if mode == "observed":
        return daily_rates_observed(days, rates)
    if mode == "asof":
        return daily_rates_asof(days, rates)
    raise ValueError(f"mode must be 'observed' or 'asof', not {mode!r}")


PRICED_COLUMNS = ["auction_id", "auction_end", "final_price_yen", "usd_yen_rate", "final_price_usd", "scrape_time"]


def convert_currency(clean: DataFrame, day_rates: DataFrame, end: str = "auction_end") -> DataFrame:
    """Attach the sale day's rate and the exact dollar price to every listing.

    A left join against the day table, broadcast after a counted size check, so
    the listings never shuffle.  Listings without a rate or an end keep null dollars.
    """
    days = broadcast_if_small(day_rates)
    joined = clean.withColumn("sale_date", F.to_date(end)).join(days, "sale_date", "left")
    return joined.withColumn("final_price_usd", yen_to_usd("final_price_yen", "usd_yen_rate")).drop("sale_date")


def priced_listings(clean: DataFrame, rates: DataFrame, mode: str = "observed") -> DataFrame:
    """Clean listings with their daily rate and dollar price, in the chosen rate mode."""
    return convert_currency(clean, daily_rates(clean, rates, mode)).select(*PRICED_COLUMNS)


# Reference SQL (DuckDB) for the sale days and the rate ranks.
OBSERVED_SALE_DAYS_SQL = """
SELECT DISTINCT CAST(end_ts AS DATE) AS sale_date
FROM (SELECT try_strptime(left(auction_end, 10) || ' ' || right(auction_end, 5), '%Y.%m.%d %H:%M') AS end_ts
      FROM (SELECT auction_id, min_by(auction_end, id) AS auction_end FROM auction_listings GROUP BY auction_id))
WHERE end_ts IS NOT NULL
"""

RANK_RATE_DATES_SQL = """
SELECT date, open, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank
FROM (SELECT DISTINCT date, open FROM yen_rates WHERE date IS NOT NULL)
"""

DAILY_RATES_ASOF_SQL = f"""
WITH days AS ({OBSERVED_SALE_DAYS_SQL}),
     r AS (SELECT date, min(open) AS open FROM yen_rates WHERE date IS NOT NULL AND open IS NOT NULL GROUP BY date)
SELECT days.sale_date, r.open AS usd_yen_rate FROM days ASOF LEFT JOIN r ON days.sale_date >= r.date
"""

RATE_GAP_GROUPS_SQL = f"""
WITH days AS ({OBSERVED_SALE_DAYS_SQL}), ranks AS ({RANK_RATE_DATES_SQL})
SELECT sale_date, CAST(coalesce(rank, 0) AS INTEGER) AS rate_rank,
       CAST(sum(coalesce(rank, 0)) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS gap_group
FROM days LEFT JOIN ranks ON days.sale_date = ranks.date
"""

DAILY_RATES_OBSERVED_SQL = f"""
WITH g AS ({RATE_GAP_GROUPS_SQL}), ranks AS ({RANK_RATE_DATES_SQL})
SELECT sale_date,
       CASE WHEN gap_group > 0 THEN max(CASE WHEN rate_rank > 0 THEN open END) OVER (PARTITION BY gap_group) END
         AS usd_yen_rate
FROM g LEFT JOIN ranks ON g.sale_date = ranks.date
"""
