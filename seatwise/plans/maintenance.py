"""Dimension maintenance from entity-request files, and history views."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import trim_spaces
from seatwise.operators import scd
from seatwise.plans import requests as rq
from seatwise.plans.model import WorkforceModel


class Maintenance:
    """Entity requests of one inbox applied to the initial dimensions."""

    def __init__(self, model: WorkforceModel):
        self.model = model
        self.raw = model.raw

    @cached_property
    def verdicts(self) -> DataFrame:
        return rq.validate_entity_request_files(self.raw.inbox_files, self.raw.entity_requests)

    @cached_property
    def folded(self) -> DataFrame:
        """Every request folded to one record, with whether its files passed.

        Kept, as the replay of each dimension reads it several times."""
        accepted_files = self.verdicts.where(F.col("status") == "accepted").select(F.col("path").alias("source_file"))
        rows = self.raw.entity_requests
        in_bad = (
            rows.join(accepted_files, "source_file", "left_anti")
            .select(trim_spaces("request_id").alias("b_rid"))
            .distinct()
            .withColumn("_in_bad_file", F.lit(True))
        )
        pivot = rq.pivot_entity_request_fields(rows)
        # The marker, not the key, tells a match: the key may itself be NULL.
        return pivot.join(in_bad, F.col("request_id").eqNullSafe(F.col("b_rid")), "left").select(
            pivot["*"], F.col("_in_bad_file").isNull().alias("file_ok")
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def applicable(self) -> DataFrame:
        """Approved requests whose every row lies in an accepted file."""
        return self.folded.where(F.col("file_ok") & F.col("approved"))

    def positions(self, operations=("CREATE", "UPDATE", "DEACTIVATE", "REACTIVATE"), start: DataFrame | None = None):
        dim = self.model.dim_position if start is None else start
        return scd.replay_type2(scd.POSITION_SPEC, dim, self.applicable, tuple(operations))

    def employees(self):
        return scd.replay_type2(scd.EMPLOYEE_SPEC, self.model.dim_employee, self.applicable)

    def departments(self):
        return scd.apply_department_requests(self.model.dim_department, self.applicable)

    @cached_property
    def _replays(self) -> tuple[tuple[DataFrame, DataFrame], ...]:
        """Versions and outcomes of positions, employees and departments, each from one replay."""
        return self.positions(), self.employees(), self.departments()

    @property
    def maintained_positions(self) -> DataFrame:
        return self._replays[0][0]

    @property
    def maintained_employees(self) -> DataFrame:
        return self._replays[1][0]

    @property
    def maintained_departments(self) -> DataFrame:
        return self._replays[2][0]

    def statuses(self, results: DataFrame) -> DataFrame:
        """Per distinct trimmed request id: invalid_file, pending, applied or
        no_change, given each applied request's replay outcome."""
        applied = results.groupBy("request_id").agg(F.max(F.col("outcome") == "applied").alias("applied"))
        f = self.folded.join(applied, self.folded["request_id"].eqNullSafe(applied["request_id"]), "left").drop(
            applied["request_id"]
        )
        status = (
            F.when(~F.col("file_ok"), F.lit("invalid_file"))
            .when(~F.col("approved"), F.lit("pending"))
            .when(F.coalesce(F.col("applied"), F.lit(False)), F.lit("applied"))
            .otherwise(F.lit("no_change"))
        )
        return f.select("request_id", "entity_type", "operation", status.alias("status"))

    def outcomes(self) -> DataFrame:
        positions, employees, departments = (outcomes for _, outcomes in self._replays)
        return self.statuses(positions.unionByName(employees).unionByName(departments))


def entity_history(positions: DataFrame, employees: DataFrame) -> DataFrame:
    """All versions of positions and employees in date order, labelled."""
    p = positions.select(
        F.lit("POSITION").alias("entity_type"), F.col("position_id").alias("entity_id"), F.col("position_sk").alias("sk"),
        F.col("position_title").alias("title"), "effective_start_date", "effective_end_date", "is_current",
    )
    e = employees.select(
        F.lit("EMPLOYEE").alias("entity_type"), F.col("employee_id").alias("entity_id"), F.col("employee_sk").alias("sk"),
        F.col("employee_name").alias("title"), "effective_start_date", "effective_end_date", "is_current",
    )
    w = Window.partitionBy("entity_type", "entity_id").orderBy(
        F.col("effective_start_date").asc_nulls_first(), F.col("sk").asc_nulls_first(),
        F.col("title").asc_nulls_first(), F.col("effective_end_date").asc_nulls_first(),
    )
    return p.unionByName(e).select(
        "entity_type", "entity_id", "sk", "title", "effective_start_date", "effective_end_date",
        F.when(F.col("is_current"), "Active").otherwise("Inactive").alias("status"),
        F.row_number().over(w).alias("version_no"),
    )


def history_of(history: DataFrame, chosen: DataFrame) -> DataFrame:
    """Versions of the chosen entities, with the columns of ``chosen``, which
    has one row per ``(entity_type, entity_id)``."""
    columns = [c for c in chosen.columns if c not in ("entity_type", "entity_id")]
    return history.join(chosen, ["entity_type", "entity_id"]).select(*history.columns, *columns)


def awaiting_approval(folded: DataFrame) -> DataFrame:
    """Positions and employees that pending requests name, with how many do
    and the earliest day one would take effect."""
    pending = folded.where(~F.col("approved") & F.col("entity_type").isin("POSITION", "EMPLOYEE"))
    return pending.groupBy("entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("pending_requests"), F.min("effective_date").alias("next_effective_date"))


def position_as_of(positions: DataFrame, on_date: dt.date) -> DataFrame:
    """The position versions valid on one day (both ends inclusive)."""
    d = F.lit(on_date)
    return positions.where((F.col("effective_start_date") <= d) & (F.col("effective_end_date") >= d)).select(
        "position_id", "position_sk", "position_title", "department_id", "cost_center", "is_current"
    )


__all__ = ["Maintenance", "entity_history", "position_as_of"]
