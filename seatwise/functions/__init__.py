"""Column-level building blocks shared by every job.

Each function maps Columns to a Column and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from seatwise.functions.keys import event_key, md5_parts, surrogate_key
from seatwise.functions.text import blank_to_null, is_blank, proper_case, upper_trim, trim_spaces
from seatwise.functions.dates import (
    OPEN_END,
    date_text,
    day_number,
    from_day_number,
    iso_date,
    open_end_date,
)
from seatwise.functions.casts import safe_factor, truthy

__all__ = [
    "OPEN_END",
    "blank_to_null",
    "date_text",
    "day_number",
    "event_key",
    "from_day_number",
    "is_blank",
    "iso_date",
    "md5_parts",
    "open_end_date",
    "proper_case",
    "safe_factor",
    "surrogate_key",
    "trim_spaces",
    "truthy",
    "upper_trim",
]
