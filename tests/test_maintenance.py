"""Dimension maintenance and approximate measures on the small extracts."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.plans import maintenance, requests
from seatwise import jobs
from seatwise.plans.maintenance import Maintenance
from seatwise.plans.model import WorkforceModel
from seatwise.sources.tables import RawTables


def test_approx_headcount_within_five_percent(spark, small_dir):
    approx = {r.department_id: r.approx_headcount for r in jobs.approx_headcount_by_department(spark, small_dir).collect()}
    exact = {r.department_id: r.total_headcount for r in jobs.measures_by_department(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else abs(approx[k] - n) <= 0.05 * n


def test_untouched_versions_are_unchanged(spark, small_dir):
    model = WorkforceModel(RawTables(spark, small_dir))
    mt = Maintenance(model)
    touched = mt.applicable.where(F.col("entity_type") == "POSITION").select(F.col("entity_id").alias("position_id"))
    cols = mt.maintained_positions.columns
    before = model.dim_position.select(*cols).join(touched, "position_id", "left_anti")
    after = mt.maintained_positions.join(touched, "position_id", "left_anti").where(F.col("source_system") == "ERP")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_outcomes_cover_every_request(spark, small_dir):
    outcomes = jobs.entity_request_intake(spark, small_dir)
    ids = RawTables(spark, small_dir).entity_requests.select(F.trim("request_id").alias("r")).distinct().count()
    assert outcomes.count() == ids
    assert {r.status for r in outcomes.select("status").distinct().collect()} <= {"invalid_file", "pending", "applied", "no_change"}


def test_history_and_as_of_views(spark, small_dir):
    hist = jobs.entity_history(spark, small_dir)
    firsts = hist.where(F.col("version_no") == 1).count()
    assert firsts == hist.select("entity_type", "entity_id").distinct().count()
    as_of = jobs.position_as_of(spark, small_dir)
    assert as_of.where(~((F.col("position_sk").isNotNull()))).count() == 0
    closed = jobs.latest_closed_version(spark, small_dir)
    assert closed.groupBy("position_id").count().where("count > 1").count() == 0
    assert closed.where(F.col("is_current")).count() == 0


def test_history_of_entities_awaiting_approval(spark):
    requests = spark.createDataFrame(
        [("POSITION", "P1", False, dt.date(2026, 5, 1)), ("POSITION", "P1", False, None), ("POSITION", "P2", True, None),
         ("DEPARTMENT", "P3", False, None), ("EMPLOYEE", None, False, None)],
        "entity_type string, entity_id string, approved boolean, effective_date date")
    history = spark.createDataFrame(
        [("POSITION", "P1", 1), ("POSITION", "P1", 2), ("POSITION", "P2", 1), ("EMPLOYEE", "P1", 1), ("EMPLOYEE", None, 1)],
        "entity_type string, entity_id string, version_no int")
    found = maintenance.history_of(history, maintenance.awaiting_approval(requests)).collect()
    assert sorted(tuple(r) for r in found) == [("POSITION", "P1", n, 2, dt.date(2026, 5, 1)) for n in (1, 2)]


def test_requests_are_folded_once_for_all_dimensions(spark, small_dir):
    mt = Maintenance(WorkforceModel(RawTables(spark, small_dir)))
    assert mt.folded.storageLevel.useMemory and mt.folded.storageLevel.useDisk
    folded = requests.pivot_entity_request_fields(mt.raw.entity_requests)
    assert folded._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
