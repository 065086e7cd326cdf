"""Gold layer: dimensions, occupancy bridge, event fact and detail model."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions import OPEN_END, event_key, open_end_date, surrogate_key
from seatwise.operators.intervals import overlap_parts
from seatwise.settings import POSITION_START

POSITION_COLUMNS = [
    "position_sk", "position_id", "position_title", "department_id", "cost_center", "budgeted_salary_band",
    "is_manager_position", "manager_sk", "effective_start_date", "effective_end_date", "is_current", "source_system",
]
EMPLOYEE_COLUMNS = [
    "employee_sk", "employee_id", "employee_name", "employee_type", "hire_date", "termination_date",
    "is_current", "effective_start_date", "effective_end_date", "source_system",
]
FACT_COLUMNS = [
    "event_id", "position_id", "employee_sk", "change_type_sk", "requested_by", "approved_by", "event_timestamp",
    "effective_date", "requested_date", "change_reason_sk", "change_notes", "old_value", "new_value",
    "event_version", "superseded_by", "batch_id",
]
DETAIL_COLUMNS = [
    "position_id", "position_title", "cost_center", "department_id", "employee_id", "employee_name",
    "employee_type", "allocation_factor", "is_overlap", "change_type_sk", "effective_date",
]


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def batch_key(run_ts: dt.datetime) -> Column:
    """Id of one load: MD5 hex of the run timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(F.date_format(_ts(run_ts), "yyyy-MM-dd HH:mm:ss"))


def dim_department(departments: DataFrame) -> DataFrame:
    """Type 1 department dimension keyed by the department id."""
    return departments.select(
        F.col("department_id").alias("department_sk"),
        "department_id", "department_name", "division", "cost_center_lead",
        F.col("is_active").cast("boolean").alias("is_active"),
    )


def dim_position(stg_roster: DataFrame, run_ts: dt.datetime, effective_start: dt.date = POSITION_START) -> DataFrame:
    """Initial Type 2 position dimension from the positions the roster names.

    One version per distinct (id, title, department, cost centre); conflicting
    roster values therefore give several open versions of one id.
    """
    start = F.lit(effective_start)
    return (
        stg_roster.select("position_id", "position_title", "department_id", "cost_center")
        .distinct()
        .select(
            surrogate_key(F.col("position_id"), start).alias("position_sk"),
            "position_id", "position_title", "department_id", "cost_center",
            F.lit(None).cast("string").alias("budgeted_salary_band"),
            F.lit(False).alias("is_manager_position"),
            F.lit(None).cast("string").alias("manager_sk"),
            start.alias("effective_start_date"),
            F.lit(OPEN_END).alias("effective_end_date"),
            F.lit(True).alias("is_current"),
            F.lit("ERP").alias("source_system"),
            _ts(run_ts).alias("inserted_at"),
            _ts(run_ts).alias("_loaded_at"),
        )
    )


def dim_employee(stg_roster: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Initial Type 2 employee dimension, each version current from hire."""
    return (
        stg_roster.select("employee_id", "employee_name", "employee_type", "hire_date")
        .distinct()
        .select(
            surrogate_key(F.col("employee_id"), F.col("hire_date")).alias("employee_sk"),
            "employee_id", "employee_name", "employee_type", "hire_date",
            F.lit(None).cast("date").alias("termination_date"),
            F.lit(True).alias("is_current"),
            F.col("hire_date").alias("effective_start_date"),
            F.lit(OPEN_END).alias("effective_end_date"),
            F.lit("ERP").alias("source_system"),
            _ts(run_ts).alias("inserted_at"),
            _ts(run_ts).alias("_loaded_at"),
        )
    )


def current_keys(dim: DataFrame, natural_key: str, sk: str, *extra: str) -> DataFrame:
    """Current versions' natural and surrogate keys (for key lookups)."""
    return dim.where(F.col("is_current")).select(natural_key, sk, *extra)


def with_dimension_keys(allocations: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """Add the surrogate keys of the current versions, NULL when there is none."""
    pos = current_keys(dim_pos, "position_id", "position_sk")
    emp = current_keys(dim_emp, "employee_id", "employee_sk")
    return allocations.join(pos, "position_id", "left").join(emp, "employee_id", "left")


def allocation_intervals(stg_allocations: DataFrame) -> DataFrame:
    """Allocations as closed intervals, open ends on the last day there is."""
    return stg_allocations.select(
        "position_id", "employee_id", "assignment_start",
        open_end_date(F.col("assignment_end")).alias("assignment_end"),
        "allocation_factor",
    )


def bridge_position_occupancy(stg_allocations: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """One row per allocation and matching current dimension rows.

    Surrogate keys come from current versions by exact natural key (NULL when
    none). The overlap flag is decided on natural keys, so allocations to
    unknown employees still take part.
    """
    parts = overlap_parts(allocation_intervals(stg_allocations), end="assignment_end")
    return reduce(DataFrame.unionByName, (with_dimension_keys(part, dim_pos, dim_emp).select(
        "position_sk", "employee_sk", "assignment_start", "assignment_end", "allocation_factor", "is_overlap") for part in parts))


def fact_position_occupancy_event(
    stg_roster: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Initial NEW_HIRE events, one per full-time employee, seat and hire date.

    ``event_id`` hashes the content, so reloading the same roster yields the
    same ids. Of candidates sharing an id, the one with the smallest employee
    key stays as a whole; equal keys are told apart by seat and payload.
    """
    hires = stg_roster.where(F.col("employee_type") == "FULL-TIME").select(
        "employee_id", "position_id", "hire_date",
        event_key(F.col("employee_id"), F.col("position_id"), F.col("hire_date")).alias("event_id"),
    ).distinct()
    pos = current_keys(dim_pos, "position_id", "position_sk").select(
        F.col("position_id").alias("dim_position_id")
    ).distinct()
    emp = current_keys(dim_emp, "employee_id", "employee_sk")
    candidates = (
        hires.join(pos, hires["position_id"] == pos["dim_position_id"], "left")
        .join(emp, "employee_id", "left")
        .select(
            "event_id",
            F.col("dim_position_id").alias("position_id"),
            "employee_sk",
            F.col("hire_date").alias("effective_date"),
            F.to_json(
                F.struct(F.col("employee_id"), F.col("position_id")), {"ignoreNullFields": "false"}
            ).alias("new_value"),
        )
    )
    ranked = F.struct(
        F.isnull("employee_sk"), "employee_sk", F.isnull("position_id"), "position_id", "effective_date", "new_value")
    events = candidates.groupBy("event_id").agg(F.min(ranked).alias("first")).select("event_id", "first.*")
    return events.select(
        "event_id", "position_id", "employee_sk",
        F.lit("NEW_HIRE").alias("change_type_sk"),
        F.lit("system").alias("requested_by"),
        F.lit(None).cast("string").alias("approved_by"),
        _ts(run_ts).alias("event_timestamp"),
        "effective_date",
        F.col("effective_date").alias("requested_date"),
        F.lit(None).cast("string").alias("change_reason_sk"),
        F.lit("Initial load").alias("change_notes"),
        F.lit(None).cast("string").alias("old_value"),
        "new_value",
        F.lit(1).alias("event_version"),
        F.lit(None).cast("string").alias("superseded_by"),
        batch_key(run_ts).alias("batch_id"),
    )


def occupancy_core(dim_pos: DataFrame, bridge: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """Current positions left-joined to the bridge and to employees.

    This is the detail model before the event fan-out; every measure that
    does not slice by event columns is computed on it.
    """
    pos = dim_pos.where(F.col("is_current")).select(
        "position_sk", "position_id", "position_title", "cost_center", "department_id"
    )
    br = bridge.select("position_sk", "employee_sk", "allocation_factor", "is_overlap")
    emp = dim_emp.select("employee_sk", "employee_id", "employee_name", "employee_type")
    return pos.join(br, "position_sk", "left").join(emp, "employee_sk", "left")


def seat_occupants(seats: DataFrame, stays: DataFrame, held: DataFrame, people: DataFrame) -> DataFrame:
    """Seats with each of their occupants: the detail model's rows as far as
    distinct counts need them.

    ``seats`` are keyed by ``seat`` and ``people`` by ``person``; ``stays`` has
    both and ``is_overlap``, ``held`` every seat that occurs in it. Seats nobody
    held are added apart: an inner join can split a pooled seat over many
    tasks, an outer one cannot.
    """
    known = stays.where(F.col("seat").isNotNull()).join(people, "person", "left").drop("person")
    return seats.join(known, "seat").drop("seat").unionByName(
        seats.join(held, "seat", "left_anti").drop("seat"), allowMissingColumns=True)


def built_occupants(dim_pos: DataFrame, bridge: DataFrame, dim_emp: DataFrame, *columns: str) -> DataFrame:
    """:func:`seat_occupants` of a written bridge, with ``columns`` of the position."""
    return seat_occupants(
        dim_pos.where(F.col("is_current")).select(F.col("position_sk").alias("seat"), "position_id", *columns).distinct(),
        bridge.groupBy(F.col("position_sk").alias("seat"), F.col("employee_sk").alias("person")).agg(F.max("is_overlap").alias("is_overlap")),
        bridge.select(F.col("position_sk").alias("seat")).distinct(),
        dim_emp.select(F.col("employee_sk").alias("person"), "employee_id").distinct())


def position_details(dim_pos: DataFrame, bridge: DataFrame, dim_emp: DataFrame, fact: DataFrame) -> DataFrame:
    """The dashboard's detail model: positions, occupants, overlap, events.

    Rows fan out over allocations times hire events of the seat, as the
    dashboard model defines; measures must therefore be distinct counts.
    """
    events = fact.select("position_id", "change_type_sk", "effective_date")
    return occupancy_core(dim_pos, bridge, dim_emp).join(events, "position_id", "left").select(*DETAIL_COLUMNS)


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Daily calendar with day, week, month, quarter and period-end columns.

    Every day of the range is present. ``week_of_year`` counts Sunday-first
    weeks from 0 (the week holding the first Sunday is 1). Fiscal periods
    equal calendar periods.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    dow = F.weekday(d) + 1  # Monday = 1 ... Sunday = 7
    sunday_first = F.dayofweek(d)  # Sunday = 1 ... Saturday = 7
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_sk"),
        d,
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.floor((F.dayofyear(d) + 7 - sunday_first) / 7).cast("int").alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((d == F.last_day(d)) & F.month(d).isin(3, 6, 9, 12)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
    )
