"""Exact currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yen_to_usd(yen: Column | str, rate: Column | str) -> Column:
    """Yen divided by a yen-per-dollar rate, rounded half up to cents, exactly.

    The rate has six decimals, so ``cents = floor((2 * yen * 10^8 + m) / (2 * m))``
    with ``m`` the rate in millionths; the arithmetic is done in decimals, so no
    intermediate rounding can move a value across a half cent.  Null yen, a null
    rate or a rate that is not positive gives null.
    """
    y = F.col(yen) if isinstance(yen, str) else yen
    r = F.col(rate) if isinstance(rate, str) else rate
    micro = (r * F.lit(1000000)).cast("decimal(20,0)")
    numerator = y.cast("decimal(20,0)") * F.lit(200000000) + micro
    denominator = micro * F.lit(2)
    cents = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(20,0)")
    usd = (cents / F.lit(100)).cast("decimal(18,2)")
    return F.when(y.isNotNull() & (micro > 0), usd)
