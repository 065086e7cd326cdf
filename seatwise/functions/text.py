"""String cleaning used by the staging layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits, or a maximal run of
# anything else; together the tokens cover the whole string.
_TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START = r"^[\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only U+0020, as SQL TRIM does)."""
    return F.trim(_col(c))


def upper_trim(c: Column | str) -> Column:
    """Trim spaces and upper-case: the canonical form of ids and codes."""
    return F.upper(F.trim(_col(c)))


def proper_case(c: Column | str) -> Column:
    """Capitalise every run of letters or digits and keep all delimiters.

    ``o'brien-SMITH`` becomes ``O'Brien-Smith`` and ``(vp) eng`` becomes
    ``(Vp) Eng``. Spark's ``initcap`` only splits on spaces (``Ai/ml``), so the
    string is tokenised once and each word token is re-cased. NULL stays NULL
    and strings without words are returned unchanged.
    """
    s = _col(c)
    tokens = F.regexp_extract_all(s, F.lit(_TOKENS), 0)
    recased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(_WORD_START),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
        ).otherwise(t),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(recased, ""))


def is_blank(c: Column | str) -> Column:
    """True when NULL or only spaces."""
    x = _col(c)
    return x.isNull() | (F.trim(x) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when the value is NULL or only spaces."""
    x = F.trim(_col(c))
    return F.when(x == F.lit(""), F.lit(None).cast("string")).otherwise(x)
