"""Seat and headcount reports over the gold model and the allocations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import day_number, from_day_number, open_end_date, upper_trim
from seatwise.operators import intervals
from seatwise.operators.measures import approx_headcount, seat_measures, seat_measures_by_value
from seatwise.plans.model import WorkforceModel


def measures(model: WorkforceModel, by: list[str]) -> DataFrame:
    """The four measures sliced by position or employee columns."""
    return seat_measures(model.measure_rows(*by), by)


def measures_by_change_type(model: WorkforceModel) -> DataFrame:
    return seat_measures_by_value(model.measure_rows(), model.fact, "change_type_sk")


def measures_over_time(model: WorkforceModel, grain: str = "month") -> DataFrame:
    """Measures bucketed by ``grain`` (week, month, quarter, year) of the
    seat's hire-event dates; NULL dates form their own bucket."""
    column = f"{grain}_start"
    buckets = model.fact.select("position_id", F.date_trunc(grain, "effective_date").cast("date").alias(column))
    return seat_measures_by_value(model.measure_rows(), buckets, column)


def measures_by_month(model: WorkforceModel) -> DataFrame:
    """Measures bucketed by the month of the seat's hire events."""
    return measures_over_time(model, "month")


def approx_headcount_by_department(model: WorkforceModel) -> DataFrame:
    return approx_headcount(model.occupant_rows, ["department_id"])


def position_event_summary(model: WorkforceModel) -> DataFrame:
    """One row per seat and event value, with the seat's occupants counted.

    Occupants and events are aggregated per seat before they meet, so the
    result grows with seats and events and not with their product.
    """
    people = model.measure_rows().groupBy(F.col("position_id").alias("seat")).agg(
        F.count_distinct("employee_id").alias("occupants"),
        F.coalesce(F.max("is_overlap"), F.lit(False)).alias("double_filled"),
        F.max(F.col("employee_id").isNull()).alias("vacant"),
    )
    events = model.fact.groupBy("position_id", "change_type_sk", "effective_date").agg(F.count("*").alias("events"))
    seats = model.dim_position.where(F.col("is_current")).select("position_id", "position_title", "department_id", "cost_center").distinct()
    return seats.join(events, "position_id", "left").join(people, F.col("position_id").eqNullSafe(F.col("seat"))).select(
        "position_id", "position_title", "department_id", "cost_center", "change_type_sk", "effective_date",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "occupants", "double_filled", "vacant",
    )


def vacant_positions(model: WorkforceModel) -> DataFrame:
    """Seats counted as vacant, with the reason.

    ``no_allocation``: the seat has no bridge row at all; ``unknown_employee``:
    one of its allocations names an employee the roster does not know.
    """
    rows = model.occupant_rows.where(F.col("position_id").isNotNull())
    per_seat = rows.groupBy("position_id").agg(
        F.max(F.col("employee_id").isNull().cast("int")).alias("vacant"),
        F.max(F.col("is_overlap").isNotNull().cast("int")).alias("allocated"),
    )
    return per_seat.where(F.col("vacant") == 1).select(
        "position_id",
        F.when(F.col("allocated") == 1, F.lit("unknown_employee")).otherwise(F.lit("no_allocation")).alias("reason"),
    )


def double_fill_days(model: WorkforceModel, as_of: dt.date) -> DataFrame:
    return intervals.double_fill_days(model.usable_allocations, as_of)


def headcount_as_of(model: WorkforceModel, on_date: dt.date) -> DataFrame:
    """People and seats held on one day, per department of the allocation."""
    d = day_number(F.lit(on_date))
    held = model.usable_allocations.where((F.col("s") <= d) & (F.col("e") >= d))
    people = held.groupBy("department_id").agg(F.count_distinct("employee_id").alias("headcount"))
    seats = held.groupBy("department_id").agg(F.count_distinct("position_id").alias("filled_positions"))
    return people.join(seats, people["department_id"].eqNullSafe(seats["department_id"])).select(
        people["department_id"], F.col("headcount").cast("bigint"), F.col("filled_positions").cast("bigint")
    )


def _occupancy_segments(model: WorkforceModel, day_from: dt.date, day_to: dt.date) -> DataFrame:
    """Spans of a range in which a department's occupied seats and occupants
    stay the same, from seat islands and employee islands swept together."""
    lo, hi = day_number(F.lit(day_from)), day_number(F.lit(day_to))
    # Grouping and window partitioning treat a NULL department as one value.
    usable = model.usable_allocations.where((F.col("s") <= hi) & (F.col("e") >= lo)).select(
        "department_id", "position_id", "employee_id", F.greatest("s", lo).alias("s"), F.least("e", hi).alias("e"),
    )
    seat_islands = intervals.islands(usable, ["department_id", "position_id"])
    emp_islands = intervals.islands(usable, ["department_id", "employee_id"])
    events = (
        seat_islands.select("department_id", F.col("s").alias("day"), F.lit(1).alias("dp"), F.lit(0).alias("de"))
        .unionByName(seat_islands.select("department_id", (F.col("e") + 1).alias("day"), F.lit(-1).alias("dp"), F.lit(0).alias("de")))
        .unionByName(emp_islands.select("department_id", F.col("s").alias("day"), F.lit(0).alias("dp"), F.lit(1).alias("de")))
        .unionByName(emp_islands.select("department_id", (F.col("e") + 1).alias("day"), F.lit(0).alias("dp"), F.lit(-1).alias("de")))
    )
    per_day = events.groupBy("department_id", "day").agg(F.sum("dp").alias("dp"), F.sum("de").alias("de"))
    w = Window.partitionBy("department_id").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "department_id", from_day_number(F.col("day")).alias("first_day"),
        from_day_number(F.least(F.lead("day").over(w) - 1, hi)).alias("last_day"),
        F.sum("dp").over(running).cast("bigint").alias("occupied_positions"),
        F.sum("de").over(running).cast("bigint").alias("occupants"),
    ).where(F.col("occupied_positions") > 0)


def daily_occupancy_series(model: WorkforceModel, day_from: dt.date, day_to: dt.date) -> DataFrame:
    """Occupied seats and occupants per department for every day of a range."""
    return _occupancy_segments(model, day_from, day_to).select(
        F.explode(F.sequence("first_day", "last_day")).alias("on_day"), "department_id", "occupied_positions", "occupants")


def headcount_trend(model: WorkforceModel, day_from: dt.date, day_to: dt.date) -> DataFrame:
    """People and seats held per department on the last day of every month."""
    months = F.sequence(F.trunc("first_day", "month"), F.col("last_day"), F.expr("interval 1 month"))
    ends = _occupancy_segments(model, day_from, day_to).select("*", F.explode(months).alias("month"))
    ends = ends.withColumn("month_end", F.last_day("month")).where("month_end between first_day and last_day")
    return ends.select("month_end", "department_id", F.col("occupants").alias("headcount"),
                       F.col("occupied_positions").alias("filled_positions"))


def seat_vacancy_spans(model: WorkforceModel, window_from: dt.date, window_to: dt.date) -> DataFrame:
    seats = model.raw.positions.select(upper_trim("position_id").alias("position_id")).where(
        F.col("position_id").isNotNull()
    ).distinct()
    return intervals.vacancy_spans(seats, model.usable_allocations, window_from, window_to)


def contractor_overlaps(model: WorkforceModel) -> DataFrame:
    """Per contractor engagement, the allocations sharing its seat and days.

    Exact repeated allocations count once. An engagement without an end, or
    whose end precedes its start, has no day to share.
    """
    c = model.stg_contractor_tracking.where(
        F.col("position_id").isNotNull() & F.col("assignment_start").isNotNull()
    ).select(
        "employee_id", "position_id", "assignment_start",
        open_end_date(F.col("assignment_end")).alias("assignment_end"),
    )
    c = c.withColumn("qs", day_number(F.col("assignment_start"))).withColumn("qe", day_number(F.col("assignment_end")))
    dated = F.coalesce(F.col("qe") >= F.col("qs"), F.lit(False))
    counted = intervals.overlapping_counts(c.where(dated), model.usable_allocations.distinct())
    cols = ["employee_id", "position_id", "assignment_start", "assignment_end"]
    return counted.select(*cols, "overlapping").unionByName(
        c.where(~dated).select(*cols, F.lit(0).alias("overlapping"))
    ).select(*cols, F.col("overlapping").cast("bigint").alias("overlapping_allocations"))
