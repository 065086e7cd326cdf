"""The warehouse's data tests and integrity reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions import upper_trim
from seatwise.operators import quality


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def _unique(df: DataFrame, column: str, name: str) -> DataFrame:
    return _count(quality.repeated_values(df, column), name)


def _not_null(df: DataFrame, column: str, name: str) -> DataFrame:
    return _count(quality.null_rows(df, column), name)


def _ordered(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    return _count(quality.violations(df, F.col(start) <= F.col(end)), name)


def gold_data_tests(dim_pos: DataFrame, dim_emp: DataFrame, bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """The eleven declarative tests of the gold model, with failing counts."""
    tests = [
        _unique(dim_pos, "position_sk", "unique_position_sk"),
        _not_null(dim_pos, "position_sk", "not_null_position_sk"),
        _not_null(dim_pos, "position_id", "not_null_position_id"),
        _ordered(dim_pos, "effective_start_date", "effective_end_date", "dates_ordered_position"),
        _unique(dim_emp, "employee_sk", "unique_employee_sk"),
        _not_null(dim_emp, "employee_sk", "not_null_employee_sk"),
        _not_null(dim_emp, "employee_id", "not_null_employee_id"),
        _ordered(dim_emp, "effective_start_date", "effective_end_date", "dates_ordered_employee"),
        _unique(fact, "event_id", "unique_event_id"),
        _not_null(fact, "event_id", "not_null_event_id"),
        _count(quality.repeated_combinations(bridge, ["position_sk", "employee_sk", "assignment_start"]),
               "unique_bridge_combination"),
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out.unionByName(t)
    return out.withColumn("passed", F.col("failures") == 0)


def check_unique_keys(dim_pos: DataFrame, dim_emp: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [("dim_position", dim_pos, "position_sk"), ("dim_employee", dim_emp, "employee_sk"),
             ("fact_position_occupancy_event", fact, "event_id")]
    out = None
    for table, df, col in parts:
        r = quality.repeated_values(df, col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences"
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_not_null_keys(dim_pos: DataFrame, dim_emp: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [("dim_position", dim_pos, "position_sk"), ("dim_position", dim_pos, "position_id"),
             ("dim_employee", dim_emp, "employee_sk"), ("dim_employee", dim_emp, "employee_id"),
             ("fact_position_occupancy_event", fact, "event_id")]
    out = None
    for table, df, col in parts:
        r = df.agg(F.sum(F.col(col).isNull().cast("long")).alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("null_rows"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_interval_order(dim_pos: DataFrame, dim_emp: DataFrame, bridge: DataFrame) -> DataFrame:
    parts = [("dim_position", dim_pos, "position_sk", "effective_start_date", "effective_end_date"),
             ("dim_employee", dim_emp, "employee_sk", "effective_start_date", "effective_end_date"),
             ("bridge_position_occupancy", bridge, "position_sk", "assignment_start", "assignment_end")]
    out = None
    for table, df, sk, s, e in parts:
        r = quality.violations(df, F.col(s) <= F.col(e)).select(
            F.lit(table).alias("table_name"), F.col(sk).alias("sk"), F.col(s).alias("start_date"), F.col(e).alias("end_date")
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_bridge_key_combination(bridge: DataFrame) -> DataFrame:
    return quality.repeated_combinations(bridge, ["position_sk", "employee_sk", "assignment_start"])


def check_single_current(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    out = None
    for table, (df, key) in dims.items():
        r = quality.several_current(df, key).select(F.lit(table).alias("table_name"), "natural_key", "current_rows")
        out = r if out is None else out.unionByName(r)
    return out


def check_no_version_overlap(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    out = None
    for table, (df, key) in dims.items():
        r = quality.overlapping_versions(df, key).select(F.lit(table).alias("table_name"), "natural_key", "overlapping_pairs")
        out = r if out is None else out.unionByName(r)
    return out


def check_relationships(stg_alloc: DataFrame, stg_roster: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame,
                        positions: DataFrame, departments: DataFrame) -> DataFrame:
    """Foreign keys pointing to no parent, per relationship."""
    rels: list[tuple[str, DataFrame, Column, DataFrame, Column]] = [
        ("allocation_employee", stg_alloc, F.col("employee_id"), dim_emp, F.col("employee_id")),
        ("allocation_position", stg_alloc, F.col("position_id"), dim_pos, F.col("position_id")),
        ("roster_position", stg_roster, F.col("position_id"), positions, upper_trim("position_id")),
        ("position_department", positions, upper_trim("department_id"), departments, F.col("department_id")),
    ]
    out = None
    for name, child, ck, parent, pk in rels:
        r = quality.orphans(child, ck, parent, pk).select(F.lit(name).alias("relationship"), "value", "child_rows")
        out = r if out is None else out.unionByName(r)
    return out


def check_roster_id_format(stg_roster: DataFrame, stg_alloc: DataFrame) -> DataFrame:
    """Roster ids not in canonical (trimmed, upper-case) form, and whether the
    canonical id would have matched an allocation."""
    raw = stg_roster.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("canonical", upper_trim("employee_id")).where(F.col("employee_id") != F.col("canonical"))
    alloc_ids = stg_alloc.select(F.col("employee_id").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    return raw.join(alloc_ids, F.col("canonical") == F.col("_a"), "left").select(
        "employee_id", "canonical", "row_count", F.col("_a").isNotNull().alias("matches_allocation")
    )
