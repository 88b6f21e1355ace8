"""Size checks that guard every broadcast and every driver-side literal.

A side is broadcast, or collected into an expression, only after counting it; past
the bound the caller takes its shuffle-based path instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per calendar day for a century is 36,525 rows; day-level tables stay far below.
MAX_BROADCAST_ROWS = 2_000_000
# Dictionaries turned into literal expressions (tags, rules) stay small by nature.
MAX_LITERAL_ENTRIES = 5_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, never assumed)."""
    return df.limit(max_rows + 1).count() <= max_rows


def collect_bounded(df: DataFrame, max_rows: int):
    """The rows of ``df`` when there are at most ``max_rows`` of them, else None.

    One job: at most ``max_rows + 1`` rows ever reach the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size is within ``max_rows``.

    Past the bound the frame is returned unmarked, so the join shuffles both sides
    (and adaptive execution may still pick a broadcast from measured sizes).
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def computed_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns`` so that each is evaluated exactly once per row.

    The optimizer inlines projected expressions into later filters and projections
    (a filter on ``size(products)`` would re-run every tag regex inside each rule
    test).  Producing the columns from a one-row ``inline_outer`` generator keeps
    them as computed values: neither filters nor projections are pushed through a
    generator's output.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline_outer(F.array(row)))
