"""The column functions as SQL functions, for Spark SQL users.

``register_sql_functions(spark)`` creates session-scoped SQL functions whose
bodies are plain SQL expressions, so queries written in SQL use the same
keys and casing rules as the DataFrame jobs and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Name, parameters and SQL body of each function.
SQL_FUNCTIONS = {
    "surrogate_key": (
        "natural_key STRING, effective DATE",
        "md5(concat(coalesce(natural_key, ''), '-', coalesce(cast(effective AS STRING), '')))",
    ),
    "proper_case": (
        "s STRING",
        "CASE WHEN s IS NULL THEN NULL ELSE array_join(transform("
        "regexp_extract_all(s, '[\\\\p{L}\\\\p{N}]+|[^\\\\p{L}\\\\p{N}]+', 0), "
        "t -> CASE WHEN t RLIKE '^[\\\\p{L}\\\\p{N}]' THEN concat(upper(substring(t, 1, 1)), lower(substring(t, 2))) ELSE t END), '') END",
    ),
    "open_end_date": (
        "end_text STRING",
        "CASE WHEN end_text IS NULL OR end_text = '' THEN DATE'9999-12-31' "
        "WHEN end_text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(end_text, 'yyyy-MM-dd') END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    returns = {"surrogate_key": "STRING", "proper_case": "STRING", "open_end_date": "DATE"}
    for name, (params, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns[name]} RETURN {body}")
    return list(SQL_FUNCTIONS)
