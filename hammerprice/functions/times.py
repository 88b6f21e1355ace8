"""Wall-clock time helpers.  Everything stays in ``timestamp_ntz`` or ``date`` so no
session time zone can shift a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SITE_TIME = r"^(\d{4})\.(\d{1,2})\.(\d{1,2}) (\d{1,2}):(\d{2})$"


def parse_site_time(col: Column | str) -> Column:
    """Read ``yyyy.MM.dd HH:mm`` from the first 10 and last 5 characters of a text.

    Text between the date and the time (a weekday mark such as ``（土）``) is
    ignored.  Null or unreadable text gives null; no time zone is applied.
    """
    c = F.col(col) if isinstance(col, str) else col
    canon = F.concat(F.left(c, F.lit(10)), F.lit(" "), F.right(c, F.lit(5)))
    part = [F.regexp_extract(canon, _SITE_TIME, i).try_cast("int") for i in range(1, 6)]
    return F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], F.lit(0))


def month_start(col: Column | str) -> Column:
    """The first instant of the calendar month of a timestamp, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "MM").cast("timestamp_ntz")


def shift_months(col: Column | str, months: int) -> Column:
    """Move a ``timestamp_ntz`` by whole calendar months, keeping the time of day.

    A day past the end of the target month is clamped to its last day, so a month
    back from 31 March is 28 or 29 February.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_ym_interval(F.lit(0), F.lit(months))
