"""Jobs that publish tables: the warehouse build, inbox ingest, intakes and
incremental loads.

Every published table is a new version in a :class:`TableStore`; a build
publishes all its tables under one build version and switches to it at the
end, so readers see either the previous build or the new one as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.plans import checks, files, requests, staffing, staging, warehouse
from seatwise.plans.maintenance import Maintenance
from seatwise.plans.model import WorkforceModel
from seatwise.operators.measures import seat_measures
from seatwise.sources.store import TableStore


class Builds:
    """Whole-warehouse versions: each build is a store of its own, and the
    build log names the newest complete one."""

    def __init__(self, store: TableStore):
        self.store = store

    def current(self) -> TableStore | None:
        v = self.store.current_version("_builds")
        return None if v is None else TableStore(self.store.spark, f"{self.store.root}/builds/{v}")

    def begin(self) -> tuple[str, TableStore]:
        from seatwise.sources.store import _new_version

        v = _new_version()
        return v, TableStore(self.store.spark, f"{self.store.root}/builds/{v}")

    def commit(self, version: str) -> None:
        spark = self.store.spark
        spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            f"{self.store.root}/_builds/_versions"
        )


def build_warehouse(model: WorkforceModel, store: TableStore) -> tuple[DataFrame, TableStore]:
    """Rebuild the gold model from the raw extracts and publish it.

    Silver staging is published as temporary views; the calendar and the
    dimensions are written, the bridge is built from the written dimensions,
    the event fact is upserted on ``event_id`` from the previous build, the
    gold data tests are run and stored, and the build is switched in as a
    whole. Returns the per-department seat measures and the new build.
    """
    spark = model.spark
    for name in ("stg_erp_roster", "stg_hr_allocations", "stg_contractor_tracking"):
        getattr(model, name).createOrReplaceTempView(name)

    builds = Builds(store)
    previous = builds.current()
    version, build = builds.begin()
    build.publish("dim_date", model.dim_date)
    build.publish("dim_department", model.dim_department)
    dim_pos = build.publish("dim_position", model.dim_position)
    dim_emp = build.publish("dim_employee", model.dim_employee)
    bridge = build.publish(
        "bridge_position_occupancy", warehouse.bridge_position_occupancy(model.stg_hr_allocations, dim_pos, dim_emp)
    )
    events = warehouse.fact_position_occupancy_event(model.stg_erp_roster, dim_pos, dim_emp, model.run_ts)
    stored_fact = previous.read("fact_position_occupancy_event") if previous is not None else None
    fact = build.publish("fact_position_occupancy_event", requests.upsert_on(stored_fact, events, "event_id"))
    build.publish("gold_data_tests", checks.gold_data_tests(dim_pos, dim_emp, bridge, fact))
    builds.commit(version)
    return seat_measures(warehouse.built_occupants(dim_pos, bridge, dim_emp, "department_id"), ["department_id"]), build


def change_request_events(model: WorkforceModel, as_of: dt.date) -> DataFrame:
    """Events of approved, rule-passing change requests of accepted files."""
    raw = model.raw
    verdicts = requests.validate_change_request_files(raw.inbox_files, raw.change_requests, raw.change_types)
    staged = requests.accepted_rows(model.stg_change_requests, verdicts)
    checked = requests.change_request_rule_check(
        staged, model.dim_position, model.dim_employee, raw.change_types, raw.change_reasons, as_of)
    keys = requests.resolve_request_keys(staged, model.dim_position, model.dim_employee)
    return requests.apply_change_requests(staged, checked, keys, model.run_ts)


def ingest_snapshot_inbox(model: WorkforceModel, store: TableStore) -> DataFrame:
    """Route, validate and load the newest acceptable drop of each snapshot
    source; quarantine rejected files' rows and write the file ledger.

    A bronze table is replaced only when its target has an accepted file.
    """
    raw = model.raw
    listing = files.latest_listing(raw.inbox_files)
    verdicts = files.validate_snapshot_files(listing, raw.erp_roster, raw.contractor_tracking, raw.excel_cross_reference)
    ledger = store.publish("snapshot_ledger", files.snapshot_ledger(listing, verdicts))
    for target, table in (("erp_roster", raw.erp_roster), ("contractor_tracking", raw.contractor_tracking),
                          ("excel_cross_reference", raw.excel_cross_reference)):
        loaded = files.loaded_rows(table, ledger, target)
        if loaded.limit(1).count() > 0:
            store.publish(f"bronze_{target}", loaded)
        store.publish(f"quarantine_{target}", files.quarantined_rows(table, ledger, target))
    return ledger


def latest_snapshot(model: WorkforceModel, store: TableStore, target: str) -> DataFrame:
    """The bronze table of ``target`` after an inbox ingest."""
    ingest_snapshot_inbox(model, store)
    published = store.read(f"bronze_{target}")
    if published is None:
        table = getattr(model.raw, target)
        return files.loaded_rows(table, store.read("snapshot_ledger"), target)
    return published


def employee_history(model: WorkforceModel, store: TableStore) -> DataFrame:
    """Publish the Type 2 employee history of all accepted roster drops."""
    raw = model.raw
    listing = files.latest_listing(raw.inbox_files)
    verdicts = files.validate_snapshot_files(listing, raw.erp_roster, raw.contractor_tracking, raw.excel_cross_reference)
    accepted = files.snapshot_ledger(listing, verdicts).where(
        (F.col("target") == "erp_roster") & F.col("status").isin("loaded", "superseded"))
    drops = raw.erp_roster.join(accepted.select(F.col("path").alias("source_file"), "drop_date"), "source_file")
    staged = staging.stg_erp_roster(drops, model.run_ts, "drop_date")
    return store.publish("employee_history", staffing.employee_history(staffing.employee_states(staged)))


def change_request_intake(model: WorkforceModel, store: TableStore, as_of: dt.date) -> DataFrame:
    """Validate change-request files, quarantine rejected ones, stage and
    upsert requests, and upsert one event per applied request into the
    occupancy fact. Returns this intake's events."""
    raw = model.raw
    verdicts = requests.validate_change_request_files(raw.inbox_files, raw.change_requests, raw.change_types)
    store.publish("change_request_ledger", requests.file_disposition(verdicts, verdicts.limit(0)))
    store.publish("change_request_quarantine", requests.quarantine(raw.change_requests, verdicts))
    staged = requests.accepted_rows(staging.stg_change_requests(raw.change_requests), verdicts)
    store.publish("staged_change_requests", requests.upsert_on(
        store.read("staged_change_requests"), requests.newest_per_request(staged), "request_id"))
    checked = requests.change_request_rule_check(
        staged, model.dim_position, model.dim_employee, raw.change_types, raw.change_reasons, as_of)
    keys = requests.resolve_request_keys(staged, model.dim_position, model.dim_employee)
    events = store.publish("change_request_events", requests.apply_change_requests(staged, checked, keys, model.run_ts))
    store.upsert("fact_position_occupancy_event", events, "event_id")
    return events


def entity_request_intake(model: WorkforceModel, store: TableStore) -> DataFrame:
    """Validate entity-request files, fold and apply approved requests to the
    position, employee and department dimensions, and publish new versions.
    Returns each request's outcome."""
    mt = Maintenance(model)
    store.publish("entity_request_ledger", requests.file_disposition(mt.verdicts.limit(0), mt.verdicts))
    store.publish("entity_request_quarantine", requests.quarantine(model.raw.entity_requests, mt.verdicts))
    store.publish("entity_request_log", mt.folded.withColumn("fields", F.to_json("fields")))
    store.publish("dim_position", mt.maintained_positions)
    store.publish("dim_employee", mt.maintained_employees)
    store.publish("dim_department", mt.maintained_departments)
    return store.publish("entity_request_outcomes", mt.outcomes())


def fact_incremental_upsert(model: WorkforceModel, store: TableStore, as_of: dt.date) -> DataFrame:
    """Load the initial-hire events, then the change-request events, then
    both again, each as an upsert on ``event_id`` that records its batch.
    Returns the stored fact."""
    hires = model.fact
    changes = change_request_events(model, as_of)
    stored = None
    for batch in (hires, changes, hires, changes):
        stored = store.upsert("fact_position_occupancy_event", batch, "event_id")
    return stored


def change_request_high_water(model: WorkforceModel, store: TableStore, cutoff: dt.datetime) -> DataFrame:
    """Two incremental staging runs split at ``cutoff``: the second takes only
    rows loaded after the first run's high-water mark, and writes only these."""
    name, staged = "incremental_change_requests", model.stg_change_requests
    first = requests.newest_per_request(staged.where(F.col("inserted_at") < F.lit(cutoff).cast("timestamp")))
    after_first = store.upsert(name, first.withColumn("run", F.lit(1)), "request_id")
    second = requests.newest_per_request(requests.high_water_batch(staged, after_first))
    return store.upsert(name, second.withColumn("run", F.lit(2)), "request_id").select(*requests.HIGH_WATER_COLUMNS, "run")
