"""Column expressions: text normalization, money repair, calendar arithmetic and labels."""

from quayside.functions.text import (
    blank_to_null,
    col,
    is_ascii_blank,
    is_malformed_state,
    normalize_text,
    trim_spaces,
)
from quayside.functions.numeric import cap_at, floor_at_zero
from quayside.functions.dates import (
    calendar_day_diff,
    day_of_week_sunday_zero,
    elapsed_days,
)
from quayside.functions.labels import bucket_category, late_flag

__all__ = [
    "blank_to_null",
    "bucket_category",
    "calendar_day_diff",
    "cap_at",
    "col",
    "day_of_week_sunday_zero",
    "elapsed_days",
    "floor_at_zero",
    "is_ascii_blank",
    "is_malformed_state",
    "late_flag",
    "normalize_text",
    "trim_spaces",
]
