"""Entity browser operators: substring search, global text filter, pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def literal_contains(c: Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL never matches and
    ``%``/``_`` have no special meaning."""
    return F.coalesce(F.instr(c, F.lit(text)) > 0, F.lit(False))


def search(df: DataFrame, columns: Sequence[str], text: str, keep: Column, order: Sequence[str]) -> DataFrame:
    """Rows satisfying ``keep`` whose any of ``columns`` contains ``text``
    (an empty text keeps all), ordered by ``order``."""
    hit = F.lit(True) if text == "" else None
    if hit is None:
        for c in columns:
            t = literal_contains(F.col(c), text)
            hit = t if hit is None else hit | t
    return df.where(F.coalesce(keep, F.lit(False)) & hit).orderBy(*order)


def shown_text(c: Column, data_type: str) -> Column:
    """A value as the browser shows it: booleans as true/false, dates as
    yyyy-MM-dd, decimals with their scale."""
    if data_type == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def global_text_filter(df: DataFrame, text: str) -> DataFrame:
    """Rows where any shown non-NULL value contains ``text``, ignoring case."""
    needle = text.lower()
    hit = F.lit(False)
    for f in df.schema.fields:
        shown = shown_text(F.col(f.name), f.dataType.typeName())
        hit = hit | F.coalesce(F.instr(F.lower(shown), F.lit(needle)) > 0, F.lit(False))
    return df.where(hit)


def paginate(df: DataFrame, order: Sequence[str], page: int, size: int) -> DataFrame:
    """Page ``page`` (1-based) of ``size`` rows in a total order with NULLs
    first; ``row_no`` is the rank in the whole ordering.

    The ordering columns must form a unique key so pages never overlap.
    ``orderBy().offset().limit()`` is planned as a top-k: each partition
    keeps only its first ``page * size`` rows, so nothing is fully sorted.
    The page itself (at most ``size`` rows) is then numbered.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    first = (page - 1) * size
    rows = df.orderBy(*keys).offset(first).limit(size)
    w = Window.orderBy(*keys)
    return rows.withColumn("row_no", (F.row_number().over(w) + F.lit(first)).cast("bigint"))
