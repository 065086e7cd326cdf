"""Surrogate and content-hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column) -> Column:
    return c.cast("string")


def surrogate_key(natural_key: Column, effective: Column) -> Column:
    """Lower-case hex MD5 of ``key + '-' + date``; a NULL part counts as ''.

    Dates render as ``yyyy-MM-dd``. ``concat_ws`` is avoided on purpose: it
    would drop the dash when a part is NULL.
    """
    return F.md5(
        F.concat(
            F.coalesce(_as_text(natural_key), F.lit("")),
            F.lit("-"),
            F.coalesce(_as_text(effective), F.lit("")),
        )
    )


def md5_parts(*parts: Column) -> Column:
    """MD5 hex of the parts joined by '-'; NULL if any part is NULL."""
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit("-"))
        joined.append(_as_text(p))
    return F.md5(F.concat(*joined))


def event_key(employee_id: Column, position_id: Column, hire_date: Column) -> Column:
    """Content hash of an initial-hire event: employee, seat and hire date."""
    return md5_parts(employee_id, position_id, hire_date)
