"""Reading integer yen amounts from scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def has_no_digit(col: Column | str) -> Column:
    """True for a non-null text holding no ASCII digit; false otherwise (null included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & (_digits(c) == ""), F.lit(False))


def digits_amount(col: Column | str, on_error: str = "fail") -> Column:
    """Keep only ASCII digits and read them as a bigint.

    Signs, separators and decimal points are dropped with everything else.  A null
    text gives null.  A non-null text with no digit either fails the query
    (``on_error='fail'``, the store's behaviour) or gives null (``'null'``).
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = _digits(c)
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("amount text holds no digit: "), c))
        return F.when(c.isNull(), F.lit(None).cast("bigint")).when(digits == "", bad.cast("bigint")).otherwise(
            digits.cast("bigint")
        )
    if on_error == "null":
        return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))
    raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
