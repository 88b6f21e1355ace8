"""The listing store as the transform sees it, and the cleaning of scraped text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions import (
    digits_amount,
    fold_title,
    has_no_digit,
    parse_site_time,
)

RAW_COLUMNS = [
    "id",
    "auction_id",
    "title",
    "price",
    "bids",
    "tax",
    "auction_start",
    "auction_end",
    "auction_extension",
    "best_offer_accepted",
    "all_images",
    "categories",
    "condition",
    "flag",
    "scrape_time",
]

CLEAN_COLUMNS = [
    "auction_id",
    "title",
    "auction_start",
    "auction_end",
    "bids",
    "price",
    "tax",
    "final_price_yen",
    "currency",
    "condition",
    "auction_extension",
    "best_offer_accepted",
    "categories",
    "flag",
    "scrape_time",
    "all_images",
]

NO_TOKEN = "なし"
DELETION_MARKER = "【削除予定】"
TITLE_MAX_CHARS = 1000


def current_listings(raw: DataFrame, key: str = "auction_id", order: str = "id") -> DataFrame:
    """One row per ``key``: the stored copy with the smallest ``order`` value wins.

    Each task keeps one candidate per key before the shuffle (a hot key costs one row
    per task, not all of its copies).  Every column is an aggregate of its own, so
    columns that a query does not use are neither read nor shuffled.  A null
    ``order`` comes first; whole repeated rows collapse to one.
    """
    others = [c for c in raw.columns if c not in (key, order)]
    first = F.struct(order)
    best = raw.groupBy(key).agg(*[F.min_by(c, first).alias(c) for c in (order, *others)])
    return best.select(*raw.columns)


def normalize_titles(df: DataFrame, col: str = "title") -> DataFrame:
    """Upper-case titles and fold full-width digits and capitals to ASCII."""
    return df.withColumn(col, fold_title(col))


def parse_listing_times(df: DataFrame, cols: tuple[str, ...] = ("auction_start", "auction_end")) -> DataFrame:
    """Parse site time texts into ``timestamp_ntz`` (first 10 and last 5 characters)."""
    return df.withColumns({c: parse_site_time(c) for c in cols})


def parse_amounts(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """``price`` and ``tax_raw`` as digits-only bigints (see ``digits_amount``)."""
    return df.withColumns(
        {"price": digits_amount("price", on_error), "tax_raw": digits_amount("tax", on_error)}
    )


def parse_amounts_lenient(df: DataFrame) -> DataFrame:
    """Like ``parse_amounts`` but a digitless text gives null and ``bad_amount`` true."""
    bad = has_no_digit("price") | has_no_digit("tax")
    return df.withColumns(
        {
            "price": digits_amount("price", "null"),
            "tax_raw": digits_amount("tax", "null"),
            "bad_amount": bad,
        }
    )


def derive_tax_total(df: DataFrame, price: str = "price", tax_raw: str = "tax_raw") -> DataFrame:
    """Split the scraped tax field, which holds 0 or the tax-inclusive total.

    0 gives tax 0 and a total equal to the price; another number ``t`` gives tax
    ``t - price`` and total ``t``; null gives two nulls.  Both columns are computed
    from the raw value in one projection.
    """
    t = F.col(tax_raw)
    p = F.col(price)
    return df.withColumns(
        {
            "tax": F.when(t.isNull(), F.lit(None).cast("bigint")).when(t == 0, F.lit(0).cast("bigint")).otherwise(t - p),
            "final_price_yen": F.when(t.isNull(), F.lit(None).cast("bigint")).when(t == 0, p).otherwise(t),
        }
    )


def decode_flags(
    df: DataFrame, cols: tuple[str, ...] = ("auction_extension", "best_offer_accepted"), no_token: str = NO_TOKEN
) -> DataFrame:
    """Exactly ``no_token`` gives ``No``; anything else, null included, gives ``Yes``."""
    return df.withColumns({c: F.when(F.col(c) == no_token, "No").otherwise("Yes") for c in cols})


def clean_listings(current: DataFrame, on_error: str = "fail") -> DataFrame:
    """Clean listings from the current store rows; row-local, no shuffle.

    Folded titles, parsed times, digit amounts split into tax and final yen price,
    decoded flags, the constant currency ``¥`` and commas between image URLs.
    """
    df = normalize_titles(current)
    df = parse_listing_times(df)
    df = parse_amounts(df, on_error)
    df = derive_tax_total(df)
    df = decode_flags(df)
    df = df.withColumns(
        {"currency": F.lit("¥"), "all_images": F.regexp_replace("all_images", " ", ",")}
    )
    return df.select(*CLEAN_COLUMNS)


def last_category_flag(categories: str = "categories", marker: str = DELETION_MARKER):
    """True when the last element of a brace list ``{a,b,...}`` contains ``marker``."""
    c = F.col(categories)
    inner = F.regexp_replace(F.regexp_replace(c, r"^\{", ""), r"\}\z", "")
    last = F.element_at(F.split(inner, ",", -1), -1)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(last.contains(marker))


def flag_deletion_category(df: DataFrame, categories: str = "categories", marker: str = DELETION_MARKER) -> DataFrame:
    """Boolean ``flag`` from the last category; carried along, never filtered on."""
    return df.withColumn("flag", last_category_flag(categories, marker))


QUARANTINE_CODES = ("all_images_null", "auction_id_null", "categories_null", "title_null", "title_too_long")


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys present in more than one row, with a marker column; grouped with partial counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(key, F.lit(True).alias(f"_dup_{key}"))
    )


def _own_violations(max_title_chars: int) -> Column:
    """The codes that a row earns by itself, whatever the other rows hold."""
    checks = {
        "all_images_null": F.col("all_images").isNull(),
        "auction_id_null": F.col("auction_id").isNull(),
        "categories_null": F.col("categories").isNull(),
        "title_null": F.col("title").isNull(),
        "title_too_long": F.coalesce(F.char_length("title") > max_title_chars, F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in QUARANTINE_CODES]))


def _with_repeats(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Complete the ``violations`` of ``rows`` with the keys that ``raw`` repeats."""
    flagged = rows.join(_repeated_keys(raw, "id"), "id", "left").join(
        _repeated_keys(raw, "auction_id"), "auction_id", "left"
    )
    repeats = F.array(*[F.when(F.col(f"_dup_{k}"), F.lit(f"duplicate_{k}")) for k in ("auction_id", "id")])
    violations = F.array_sort(F.concat("violations", F.array_compact(repeats)))
    return flagged.select(*[c for c in rows.columns if c != "violations"], violations.alias("violations"))


def validate_listings(raw: DataFrame, max_title_chars: int = TITLE_MAX_CHARS) -> DataFrame:
    """Label every scraped row with the store constraints it breaks: id, auction_id, violations.

    ``violations`` is the sorted array of codes: null values, a title over
    ``max_title_chars`` code points, and ids or auction ids used by more than one
    row of the whole table.  Each row is judged by itself first, so that only its
    keys and codes travel to the repeated keys, never its texts.
    """
    judged = raw.select("id", "auction_id", _own_violations(max_title_chars).alias("violations"))
    return _with_repeats(judged, raw)


def quarantined(raw: DataFrame, max_title_chars: int = TITLE_MAX_CHARS) -> DataFrame:
    """Whole rows with a null or length violation, to be set aside with all their codes."""
    judged = raw.withColumn("violations", _own_violations(max_title_chars))
    return _with_repeats(judged.where(F.size("violations") > 0), raw)


def high_water_mark(df: DataFrame, ts: str = "scrape_time") -> DataFrame:
    """Exactly one row: the largest non-null ``ts`` and its date (both null when none)."""
    return df.agg(F.max(ts).alias("max_scrape_time")).select(
        "max_scrape_time", F.to_date("max_scrape_time").alias("mark_date")
    )


def incremental_slice(source: DataFrame, mark_date, ts: str = "scrape_time") -> DataFrame:
    """Rows at or after midnight of ``mark_date`` so that day is redone.

    ``mark_date`` is a Python date (from ``high_water_mark``) so the filter is a
    literal that reaches the parquet scan.  A null mark is a first run: every row.
    """
    if mark_date is None:
        return source
    return source.where(F.col(ts) >= F.lit(mark_date).cast("timestamp_ntz"))


def mark_of(target: DataFrame, ts: str = "scrape_time"):
    """The date of the target's largest ``ts`` as a Python value (one scalar)."""
    return high_water_mark(target, ts).first()["mark_date"]


# Reference SQL (DuckDB, over the store tables as views) for the store view and
# the simple cleaning steps; tests compare the DataFrame operators with it.
CURRENT_LISTINGS_SQL = """
SELECT id, auction_id, title, price, bids, tax, auction_start, auction_end, auction_extension,
       best_offer_accepted, all_images, categories, condition, flag, scrape_time
FROM (SELECT *, row_number() OVER (PARTITION BY auction_id ORDER BY id) AS rn FROM auction_listings)
WHERE rn = 1
"""

DECODE_FLAGS_SQL = f"""
SELECT auction_id,
       CASE WHEN auction_extension = 'なし' THEN 'No' ELSE 'Yes' END AS auction_extension,
       CASE WHEN best_offer_accepted = 'なし' THEN 'No' ELSE 'Yes' END AS best_offer_accepted
FROM ({CURRENT_LISTINGS_SQL})
"""

PARSE_AMOUNTS_SQL = f"""
SELECT auction_id,
       CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price,
       CAST(regexp_replace(tax, '[^0-9]', '', 'g') AS BIGINT) AS tax_raw
FROM ({CURRENT_LISTINGS_SQL})
"""

DERIVE_TAX_TOTAL_SQL = f"""
SELECT auction_id, price,
       CASE WHEN tax_raw IS NULL THEN NULL WHEN tax_raw = 0 THEN 0 ELSE tax_raw - price END AS tax,
       CASE WHEN tax_raw IS NULL THEN NULL WHEN tax_raw = 0 THEN price ELSE tax_raw END AS final_price_yen
FROM ({PARSE_AMOUNTS_SQL})
"""

LISTING_HIGH_WATER_MARK_SQL = """
SELECT max(scrape_time) AS max_scrape_time, CAST(max(scrape_time) AS DATE) AS mark_date FROM auction_listings
"""

NORMALIZE_TITLES_SQL = f"""
SELECT auction_id,
       translate(upper(title), '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ',
                 '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS title
FROM ({CURRENT_LISTINGS_SQL})
"""

PARSE_LISTING_TIMES_SQL = f"""
SELECT auction_id,
       try_strptime(left(auction_start, 10) || ' ' || right(auction_start, 5), '%Y.%m.%d %H:%M') AS auction_start,
       try_strptime(left(auction_end, 10) || ' ' || right(auction_end, 5), '%Y.%m.%d %H:%M') AS auction_end
FROM ({CURRENT_LISTINGS_SQL})
"""

FLAG_DELETION_CATEGORY_SQL = f"""
SELECT auction_id,
       CASE WHEN categories IS NULL THEN NULL
            ELSE contains(list_last(string_split(regexp_replace(regexp_replace(categories, '^\\{{', ''), '\\}}$', ''), ',')),
                          '【削除予定】') END AS flag
FROM ({CURRENT_LISTINGS_SQL})
"""

VALIDATE_LISTINGS_SQL = """
SELECT id, auction_id, list_filter([
         CASE WHEN all_images IS NULL THEN 'all_images_null' END,
         CASE WHEN auction_id IS NULL THEN 'auction_id_null' END,
         CASE WHEN categories IS NULL THEN 'categories_null' END,
         CASE WHEN auction_id IS NOT NULL AND n_auction > 1 THEN 'duplicate_auction_id' END,
         CASE WHEN id IS NOT NULL AND n_id > 1 THEN 'duplicate_id' END,
         CASE WHEN title IS NULL THEN 'title_null' END,
         CASE WHEN length(title) > 1000 THEN 'title_too_long' END], lambda x: x IS NOT NULL) AS violations
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_id, count(*) OVER (PARTITION BY auction_id) AS n_auction
      FROM auction_listings)
"""
