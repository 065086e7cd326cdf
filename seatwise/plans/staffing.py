"""Who moved, who left, and whether the source systems agree on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import OPEN_END, day_number, from_day_number, iso_date, open_end_date, surrogate_key, trim_spaces, upper_trim
from seatwise.operators.intervals import coverage_profile, islands


def occupancy_changes(usable: DataFrame) -> DataFrame:
    """Hires, exits and moves: the days on which the set of seats that a person
    holds differs from the day before.

    Each run of days in a seat adds the seat on its first day and drops it on the
    day after its last. Summed up per day these are the differences; the number
    of seats held before and after tells what kind of change it was.
    """
    held = islands(usable, ["employee_id", "position_id"])
    forever = (OPEN_END - dt.date(1970, 1, 1)).days
    steps = held.select("employee_id", F.col("s").alias("day"), F.col("position_id").alias("gained"), F.lit(None).cast("string").alias("left")).unionByName(
        held.where(F.col("e") < forever).select(
            "employee_id", (F.col("e") + 1).alias("day"), F.lit(None).cast("string").alias("gained"), F.col("position_id").alias("left")))
    days = steps.groupBy("employee_id", "day").agg(
        F.array_sort(F.collect_set("gained")).alias("positions_gained"), F.array_sort(F.collect_set("left")).alias("positions_left"))
    so_far = Window.partitionBy("employee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.size("positions_gained") - F.size("positions_left")
    counted = days.withColumn("after", F.sum(change).over(so_far)).withColumn("before", F.col("after") - change)
    kind = F.when(F.col("before") == 0, "NEW_HIRE").when(F.col("after") == 0, "EXIT").otherwise("TRANSITION")
    return counted.select("employee_id", from_day_number(F.col("day")).alias("effective_date"), kind.alias("change_type_sk"),
                          "positions_gained", "positions_left")


def contractor_exposure(engagements: DataFrame, usable: DataFrame, as_of: dt.date) -> DataFrame:
    """Contractor days on seats that someone was allocated to on the same day,
    per department of the allocation and rate type.

    ``engagements`` is the staged contractor tracking. Days are never listed:
    for every seat and department, the number of allocated days before a given
    day is looked up at both ends of each engagement.
    """
    limit = day_number(F.lit(as_of))
    worked = islands(
        engagements.where(F.col("position_id").isNotNull() & F.col("assignment_start").isNotNull()).select(
            "employee_id", "position_id", F.lower(trim_spaces("employee_type")).alias("rate_type"),
            day_number(F.col("assignment_start")).alias("s"),
            F.least(day_number(open_end_date(F.col("assignment_end"))), limit).alias("e")).where("s <= e"),
        ["employee_id", "position_id", "rate_type"])
    seat = ["position_id", "department_id"]
    allocated = islands(usable.select(*seat, "s", F.least("e", limit).alias("e")).where("s <= e"), seat)

    places = allocated.select(*seat).distinct()
    asked = worked.join(places, "position_id").select(
        *seat, "employee_id", "rate_type", "s", (F.col("e") + 1).alias("until"))
    points = asked.select(*seat, F.explode(F.array("s", "until")).alias("day")).distinct()
    before = Window.partitionBy(*seat).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    covered = coverage_profile(allocated, seat, points).select(
        *seat, "day", F.coalesce(F.sum(F.col("c") * (F.col("next_day") - F.col("day"))).over(before), F.lit(0)).alias("days"))

    def at(column: str) -> DataFrame:
        return covered.select(F.col("position_id").alias("p"), F.col("department_id").alias("d"), F.col("day").alias(column),
                              F.col("days").alias(f"days_at_{column}"))

    def looked_up(rows: DataFrame, column: str) -> DataFrame:
        known = at(column)
        return rows.join(known, (rows["position_id"] == known["p"]) & rows["department_id"].eqNullSafe(known["d"])
                         & (rows[column] == known[column])).drop("p", "d", known[column])

    exposed = looked_up(looked_up(asked, "s"), "until").withColumn("days", F.col("days_at_until") - F.col("days_at_s")).where("days > 0")
    return exposed.groupBy("department_id", "rate_type").agg(
        F.count_distinct("employee_id").alias("contractors"), F.sum("days").alias("engagement_days"))


def reconcile_seats(stg_roster: DataFrame, usable: DataFrame, on_date: DataFrame) -> DataFrame:
    """The seats of every person in the roster and in the allocations of one day.

    ``on_date`` has one row with the day as ``on_date``. People who had left by
    then count as having no seat in the roster.
    """
    day = F.broadcast(on_date)  # one row
    ended = F.coalesce(iso_date(F.col("termination_date")) < F.col("on_date"), F.lit(False))
    listed = stg_roster.join(day).where(~ended & F.col("position_id").isNotNull()).select(
        upper_trim("employee_id").alias("employee_id"), F.col("position_id").alias("listed"), F.lit(None).cast("string").alias("held"))
    held = usable.join(day).where(day_number(F.col("on_date")).between(F.col("s"), F.col("e"))).select(
        "employee_id", F.lit(None).cast("string").alias("listed"), F.col("position_id").alias("held"))
    people = listed.unionByName(held).where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.array_sort(F.collect_set("listed")).alias("roster_positions"), F.array_sort(F.collect_set("held")).alias("allocated_positions"))
    status = (
        F.when(F.col("roster_positions") == F.col("allocated_positions"), "match")
        .when(F.size("allocated_positions") == 0, "roster_only")
        .when(F.size("roster_positions") == 0, "allocation_only")
        .when(F.arrays_overlap("roster_positions", "allocated_positions"), "partial")
        .otherwise("different"))
    return people.withColumn("status", status)


STATE = ["employee_name", "employee_type", "hire_date", "termination_date"]


def employee_states(stg_roster: DataFrame) -> DataFrame:
    """One state per employee and ``drop_date`` of a staged roster; of several,
    the smallest, missing values first."""
    ended = stg_roster.withColumn("termination_date", iso_date(F.col("termination_date")))
    return ended.groupBy(upper_trim("employee_id").alias("employee_id"), "drop_date").agg(
        F.min(F.struct(*STATE)).alias("state"))


def employee_history(states: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type 2 history of the employees in ``states``, over any number of drops.

    A version begins with the first state and with each that differs from the
    one before. With ``history``, what earlier drops gave, only later drops are
    needed: its open versions stand in for everything before.
    """
    known = states.select("employee_id", "drop_date", "state")
    if history is not None:
        known = known.unionByName(history.where("is_current").select(
            "employee_id", F.col("effective_start_date").alias("drop_date"), F.struct(*STATE).alias("state")))
    in_order = Window.partitionBy("employee_id").orderBy("drop_date")
    begun = known.withColumns({"before": F.lag("state").over(in_order), "first": F.row_number().over(in_order) == 1}).where(
        F.col("first") | ~F.col("state").eqNullSafe(F.col("before")))
    end = F.date_sub(F.lead("drop_date").over(in_order), 1)
    versions = begun.select(
        surrogate_key(F.col("employee_id"), F.col("drop_date")).alias("employee_sk"), "employee_id", "state.*",
        F.col("drop_date").alias("effective_start_date"), F.coalesce(end, F.lit(OPEN_END)).alias("effective_end_date"), end.isNull().alias("is_current"))
    return versions if history is None else history.where("NOT is_current").select(*versions.columns).unionByName(versions)
