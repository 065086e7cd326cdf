"""Safe casts for values that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_factor(text: Column) -> Column:
    """Allocation share as decimal(3,2), rounded half up; NULL if unparsable
    or out of range (``'10.0'`` and ``'half'`` give NULL, ``'0.255'`` 0.26)."""
    return text.try_cast("decimal(3,2)")


def truthy(text: Column) -> Column:
    """A text flag is true only when it lower-cases to ``true``."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))
