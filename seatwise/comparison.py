"""Order-insensitive comparison of a Spark result with a SQL statement run
in DuckDB over the same Parquet tables (a test aid)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path


def duckdb_over(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalised_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Compare the multiset of rows of ``spark_df`` with the SQL result.

    Columns are matched by name; ``ignore`` names columns left out.
    """
    rel = con.sql(sql)
    sql_cols = [c for c in rel.columns]
    cols = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in cols if c not in sql_cols]
    if missing:
        return False, f"columns missing in SQL result: {missing}"
    extra = [c for c in sql_cols if c not in spark_df.columns and c not in ignore]
    if extra:
        return False, f"columns missing in Spark result: {extra}"
    got = normalised_rows(spark_df.select(*cols).collect())
    want = normalised_rows(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows match"
    only_got = got - want
    only_want = want - got
    msg = [f"spark={sum(got.values())} sql={sum(want.values())}"]
    msg += [f"  only spark: {r}" for r in list(only_got)[:5]]
    msg += [f"  only sql:   {r}" for r in list(only_want)[:5]]
    return False, "\n".join(msg)
