"""Date parsing and interval helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentinel end of an open validity or assignment interval.
OPEN_END = dt.date(9999, 12, 31)

_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd`` text (real month and day), else NULL.

    The shape is checked first so that partial or padded values such as
    ``2026`` or ``' 2026-01-01'`` never parse.
    """
    return F.when(text.rlike(_ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def open_end_date(end_text: Column) -> Column:
    """End of an interval held as text: NULL or '' means open (9999-12-31)."""
    return F.when(end_text.isNull() | (end_text == F.lit("")), F.lit(OPEN_END)).otherwise(
        iso_date(end_text)
    )


def date_text(d: Column) -> Column:
    """Date rendered as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 as an int; safe to step past 9999-12-31."""
    return F.unix_date(d)


def from_day_number(n: Column) -> Column:
    """Inverse of :func:`day_number`."""
    return F.date_from_unix_date(n)
