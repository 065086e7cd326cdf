"""The workforce model wired from raw extracts, as lazy DataFrames.

``WorkforceModel`` only composes plans; nothing runs until an action or a
publish. Every attribute is built once per model, so jobs that share a
layer share one plan for it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.intervals import overlap_parts, usable_allocations
from seatwise.plans import staging, warehouse
from seatwise.settings import CALENDAR_FROM, CALENDAR_TO, RUN_TS
from seatwise.sources.tables import RawTables


class WorkforceModel:
    def __init__(self, raw: RawTables, run_ts: dt.datetime = RUN_TS):
        self.raw = raw
        self.spark = raw.spark
        self.run_ts = run_ts

    def with_dimensions(self, position: DataFrame, employee: DataFrame, department: DataFrame) -> "WorkforceModel":
        """The same model on dimensions that are given instead of initial ones."""
        other = WorkforceModel(self.raw, self.run_ts)
        other.__dict__.update(dim_position=position, dim_employee=employee, dim_department=department)
        return other

    # silver -------------------------------------------------------------
    @cached_property
    def roster_drop(self) -> DataFrame:
        """Rows of the newest ERP roster drop."""
        return staging.latest_drop(self.raw.erp_roster)

    @cached_property
    def stg_erp_roster(self) -> DataFrame:
        return staging.stg_erp_roster(self.roster_drop, self.run_ts)

    @cached_property
    def stg_hr_allocations(self) -> DataFrame:
        return staging.stg_hr_allocations(self.raw.hr_allocations, self.run_ts)

    @cached_property
    def contractor_drop(self) -> DataFrame:
        return staging.latest_drop(self.raw.contractor_tracking)

    @cached_property
    def stg_contractor_tracking(self) -> DataFrame:
        return staging.stg_contractor_tracking(self.contractor_drop, self.run_ts)

    @cached_property
    def silver_contractor_tracking(self) -> DataFrame:
        return staging.silver_contractor_tracking(self.contractor_drop)

    @cached_property
    def stg_change_requests(self) -> DataFrame:
        return staging.stg_change_requests(self.raw.change_requests)

    @cached_property
    def usable_allocations(self) -> DataFrame:
        return usable_allocations(self.stg_hr_allocations)

    # gold ---------------------------------------------------------------
    @cached_property
    def dim_department(self) -> DataFrame:
        return warehouse.dim_department(self.raw.departments)

    @cached_property
    def dim_position(self) -> DataFrame:
        return warehouse.dim_position(self.stg_erp_roster, self.run_ts)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return warehouse.dim_employee(self.stg_erp_roster, self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark, CALENDAR_FROM, CALENDAR_TO)

    @cached_property
    def bridge(self) -> DataFrame:
        return warehouse.bridge_position_occupancy(self.stg_hr_allocations, self.dim_position, self.dim_employee)

    @cached_property
    def bridge_keys(self) -> DataFrame:
        """The bridge's rows without the overlap flag, for checks of its keys and dates."""
        return warehouse.with_dimension_keys(
            warehouse.allocation_intervals(self.stg_hr_allocations), self.dim_position, self.dim_employee
        ).select("position_sk", "employee_sk", "assignment_start", "assignment_end")

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_position_occupancy_event(
            self.stg_erp_roster, self.dim_position, self.dim_employee, self.run_ts
        )

    @cached_property
    def position_details(self) -> DataFrame:
        return warehouse.position_details(self.dim_position, self.bridge, self.dim_employee, self.fact)

    def measure_rows(self, *columns: str) -> DataFrame:
        """Rows of the detail model before the event fan-out, with ``position_id``,
        ``employee_id``, ``is_overlap`` and those of ``columns`` that are asked
        for: enough for every distinct measure.

        Allocations are reduced to pairs of seat and person by their ids, and
        surrogate keys are resolved between the dimensions alone.
        """
        of_person = [c for c in columns if c == "employee_type"]
        of_seat = [c for c in columns if c not in of_person]
        # A surrogate key has one id; only NULL and '' share theirs.
        seats = self.dim_position.where(F.col("is_current")).select(
            F.max("position_id").over(Window.partitionBy("position_sk")).alias("seat"), "position_id", *of_seat).distinct()
        current = warehouse.current_keys(self.dim_employee, "employee_id", "employee_sk").withColumnRenamed("employee_id", "person")
        people = current.distinct().join(
            self.dim_employee.select("employee_sk", "employee_id", *of_person).distinct(), "employee_sk").drop("employee_sk").distinct()
        stays = reduce(DataFrame.unionByName, (
            part.groupBy(F.col("position_id").alias("seat"), F.col("employee_id").alias("person")).agg(F.max("is_overlap").alias("is_overlap"))
            for part in overlap_parts(warehouse.allocation_intervals(self.stg_hr_allocations), end="assignment_end")))
        held = self.stg_hr_allocations.select(F.col("position_id").alias("seat")).distinct()
        return warehouse.seat_occupants(seats, stays, held, people)

    @cached_property
    def occupant_rows(self) -> DataFrame:
        """Distinct (position attributes, employee) rows of the detail model,
        for reports that do not ask which allocations overlap."""
        pairs = warehouse.with_dimension_keys(
            self.stg_hr_allocations.select("position_id", "employee_id").distinct(), self.dim_position, self.dim_employee
        ).select("position_sk", "employee_sk").distinct()
        core = warehouse.occupancy_core(
            self.dim_position, pairs.withColumns({"allocation_factor": F.lit(None), "is_overlap": F.lit(False)}), self.dim_employee)
        return core.select("position_id", "department_id", "employee_id", "is_overlap").distinct()
