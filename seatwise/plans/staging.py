"""Silver layer: conform raw extracts into typed, cleaned tables.

Every function is a pure ``DataFrame -> DataFrame`` projection. No row is
dropped or merged here; deduplication belongs to the models that need it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions import iso_date, proper_case, safe_factor, trim_spaces, upper_trim

#: ``YYYYMMDD`` stamp that every dropped snapshot carries in its file name.
DROP_STAMP = r"_([0-9]{8})[^/]*$"


def drop_stamp(source_file: Column) -> Column:
    """The eight-digit drop stamp of a snapshot file name, or NULL."""
    s = F.regexp_extract(source_file, DROP_STAMP, 1)
    return F.when(s != F.lit(""), s)


def latest_drop(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of the newest drop: those whose file has the greatest stamp.

    The maximum is a one-row aggregate joined back by broadcast, so the
    table is scanned twice but never funnelled through one task.
    """
    stamped = df.withColumn("_stamp", drop_stamp(F.col(file_col)))
    newest = stamped.agg(F.max("_stamp").alias("_newest"))
    return stamped.join(F.broadcast(newest), F.col("_stamp") == F.col("_newest")).drop("_stamp", "_newest")


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def stg_erp_roster(roster: DataFrame, run_ts: dt.datetime, *kept: str) -> DataFrame:
    """Silver roster: proper-cased names, upper-trimmed codes, and the columns
    named in ``kept`` as they are.

    ``employee_id`` is kept exactly as the roster wrote it, so dirty ids stay
    visible to the id-format check instead of being silently repaired.
    """
    return roster.select(
        F.col("employee_id"),
        trim_spaces(proper_case(F.col("employee_name"))).alias("employee_name"),
        upper_trim("employee_type").alias("employee_type"),
        upper_trim("position_id").alias("position_id"),
        trim_spaces("position_title").alias("position_title"),
        upper_trim("department_id").alias("department_id"),
        trim_spaces("department_name").alias("department_name"),
        trim_spaces("cost_center").alias("cost_center"),
        F.col("hire_date").cast("date").alias("hire_date"),
        F.col("termination_date"),
        F.col("source_system"),
        _ts(run_ts).alias("_loaded_at"),
        *kept,
    )


def stg_hr_allocations(allocations: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Silver assignments: conformed names, upper-trimmed ids, proper case."""
    return allocations.select(
        upper_trim("emp_id").alias("employee_id"),
        trim_spaces(proper_case(F.col("empname"))).alias("employee_name"),
        upper_trim("pos_id").alias("position_id"),
        trim_spaces(proper_case(F.col("postitle"))).alias("position_title"),
        upper_trim("dept_code").alias("department_id"),
        F.col("alloc_factor").cast("decimal(3,2)").alias("allocation_factor"),
        F.col("start_dt").cast("date").alias("assignment_start"),
        F.col("end_dt").alias("assignment_end"),
        _ts(run_ts).alias("_loaded_at"),
    )


def stg_contractor_tracking(contractors: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Contractors in the employee-assignment shape; the rate type is kept
    in ``employee_type`` as the original model does."""
    return contractors.select(
        upper_trim("contractor_id").alias("employee_id"),
        proper_case(trim_spaces("contractor_name")).alias("employee_name"),
        upper_trim("position_id").alias("position_id"),
        F.col("start_date").cast("date").alias("assignment_start"),
        F.col("end_date").alias("assignment_end"),
        F.col("rate_type").alias("employee_type"),
        _ts(run_ts).alias("_loaded_at"),
    )


def silver_contractor_tracking(contractors: DataFrame) -> DataFrame:
    """Later contractor conformance: values untouched, every row CONTRACTOR."""
    return contractors.select(
        F.col("contractor_id").alias("employee_id"),
        F.col("contractor_name").alias("employee_name"),
        F.col("position_id"),
        F.col("start_date").cast("date").alias("assignment_start"),
        F.col("end_date").alias("assignment_end"),
        F.lit("CONTRACTOR").alias("employee_type"),
    )


def stg_change_requests(requests: DataFrame) -> DataFrame:
    """Typed change requests: codes upper-trimmed, text trimmed, dates and
    the allocation share parsed safely (bad values become NULL)."""
    return requests.select(
        F.col("request_id"),
        upper_trim("change_type").alias("change_type"),
        upper_trim("change_reason").alias("change_reason"),
        upper_trim("position_id").alias("position_id"),
        upper_trim("employee_id").alias("employee_id"),
        trim_spaces("employee_name").alias("employee_name"),
        upper_trim("employee_type").alias("employee_type"),
        iso_date(F.col("effective_date")).alias("effective_date"),
        iso_date(F.col("request_date")).alias("request_date"),
        trim_spaces("requested_by").alias("requested_by"),
        trim_spaces("approved_by").alias("approved_by"),
        safe_factor(F.col("allocation_factor")).alias("allocation_factor"),
        trim_spaces("position_title").alias("position_title"),
        trim_spaces("department_id").alias("department_id"),
        trim_spaces("cost_center").alias("cost_center"),
        trim_spaces("notes").alias("notes"),
        F.col("inserted_at").cast("timestamp").alias("inserted_at"),
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
    )
