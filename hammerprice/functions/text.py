"""Text helpers for titles, search terms and brace-list literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits U+FF10..U+FF19 and capital letters U+FF21..U+FF3A, and the
# ASCII characters they fold to.  Nothing else is folded: kana, full-width
# punctuation and ideographic spaces are left alone.
FULL_WIDTH_DIGITS_AND_CAPITALS = "".join(chr(0xFF10 + i) for i in range(10)) + "".join(
    chr(0xFF21 + i) for i in range(26)
)
ASCII_DIGITS_AND_CAPITALS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_title(col: Column | str) -> Column:
    """Upper-case by Unicode case mapping, then fold full-width digits and capitals.

    Upper-casing first turns full-width small letters into full-width capitals, so
    the translate step only needs the capitals.  Idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.upper(c), FULL_WIDTH_DIGITS_AND_CAPITALS, ASCII_DIGITS_AND_CAPITALS)


def strip_unicode_space(col: Column | str) -> Column:
    """Remove Unicode white space (including U+3000 and tabs) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def brace_list_to_array(col: Column | str) -> Column:
    """Parse a brace-list literal such as ``{"A","B"}`` or ``{A,B}`` into an array.

    The outer braces are removed, the rest is split at commas and one pair of
    double quotes around an element is dropped.  ``{}`` gives an empty array and
    null stays null.  Case and spaces are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    inner = F.regexp_replace(F.regexp_replace(c, r"^\{", ""), r"\}\z", "")
    parts = F.transform(F.split(inner, ",", -1), lambda x: F.regexp_replace(x, r'(?s)^"(.*)"\z', "$1"))
    return F.when(c.isNull(), F.lit(None)).when(inner == "", F.array().cast("array<string>")).otherwise(parts)
