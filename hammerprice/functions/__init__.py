"""Column-level helpers: every function takes and returns ``Column`` objects."""

from hammerprice.functions.text import (
    brace_list_to_array,
    fold_title,
    strip_unicode_space,
)
from hammerprice.functions.amounts import digits_amount, has_no_digit
from hammerprice.functions.times import (
    month_start,
    parse_site_time,
    shift_months,
)
from hammerprice.functions.money import yen_to_usd

__all__ = [
    "brace_list_to_array",
    "digits_amount",
    "fold_title",
    "has_no_digit",
    "month_start",
    "parse_site_time",
    "shift_months",
    "strip_unicode_space",
    "yen_to_usd",
]
