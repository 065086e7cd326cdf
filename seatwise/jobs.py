"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

A job reads the raw tables from ``data_dir`` (one ``<name>.parquet`` per
table), builds its plan with the default parameters of
:mod:`seatwise.settings`, and returns the resulting DataFrame. Jobs that
publish tables write them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import settings
from seatwise.operators import scd
from seatwise.operators import browse, intervals
from seatwise.plans import analytics, checks, dashboard, files, maintenance, nightly, publish, requests, staffing, staging
from seatwise.plans.maintenance import Maintenance
from seatwise.plans.model import WorkforceModel
from seatwise.sources import sinks
from seatwise.sources.store import TableStore
from seatwise.sources.tables import RawTables


def _model(spark: SparkSession, data_dir: str) -> WorkforceModel:
    return WorkforceModel(RawTables(spark, data_dir), settings.RUN_TS)


def _store(spark: SparkSession, data_dir: str, namespace: str) -> TableStore:
    return TableStore.for_inputs(spark, data_dir, namespace)


def _gold(spark: SparkSession, data_dir: str) -> TableStore:
    return _store(spark, data_dir, "gold")


# silver ------------------------------------------------------------------
def stg_erp_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver roster of the newest ERP drop."""
    return _model(spark, data_dir).stg_erp_roster


def stg_hr_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver HR allocations."""
    return _model(spark, data_dir).stg_hr_allocations


def stg_contractor_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest contractor drop in the employee-assignment shape."""
    return _model(spark, data_dir).stg_contractor_tracking


def silver_contractor_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest contractor drop, every contractor classed CONTRACTOR."""
    return _model(spark, data_dir).silver_contractor_tracking


def stg_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and cleaned change-request rows."""
    return _model(spark, data_dir).stg_change_requests


# gold --------------------------------------------------------------------
def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Type 1 department dimension."""
    return _gold(spark, data_dir).publish("dim_department", _model(spark, data_dir).dim_department)


def dim_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial Type 2 position dimension."""
    return _gold(spark, data_dir).publish("dim_position", _model(spark, data_dir).dim_position)


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial Type 2 employee dimension."""
    return _gold(spark, data_dir).publish("dim_employee", _model(spark, data_dir).dim_employee)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar."""
    return _model(spark, data_dir).dim_date


def bridge_position_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the position-employee occupancy bridge with the double-fill flag."""
    return _gold(spark, data_dir).publish("bridge_position_occupancy", _model(spark, data_dir).bridge)


def fact_position_occupancy_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial NEW_HIRE occupancy events into the stored fact."""
    store = _gold(spark, data_dir)
    events = store.publish("initial_occupancy_events", _model(spark, data_dir).fact)
    store.upsert("fact_position_occupancy_event", events, "event_id")
    return events


# measures ----------------------------------------------------------------
def position_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, double-filled, vacant and total seats over everything."""
    return analytics.measures(_model(spark, data_dir), [])


def measures_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures(_model(spark, data_dir), ["department_id"])


def measures_by_position_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures(_model(spark, data_dir), ["position_title"])


def measures_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures(_model(spark, data_dir), ["cost_center"])


def measures_by_employee_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures(_model(spark, data_dir), ["employee_type"])


def measures_by_department_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures(_model(spark, data_dir), ["department_id", "employee_type"])


def measures_by_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures_by_change_type(_model(spark, data_dir))


def measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.measures_by_month(_model(spark, data_dir))


def approx_headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_headcount_by_department(_model(spark, data_dir))


def vacant_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vacant_positions(_model(spark, data_dir))


def filtered_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard panels for a choice of departments and a range of dates."""
    m = _model(spark, data_dir)
    rows = m.measure_rows(*dashboard.SEAT_PANELS).persist(StorageLevel.MEMORY_AND_DISK)  # read by two aggregations
    return dashboard.panel_measures(rows, m.fact, settings.DASHBOARD)


# occupancy over time -----------------------------------------------------
def double_fill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.double_fill_days(_model(spark, data_dir), settings.OCCUPANCY_AS_OF)


def headcount_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.headcount_as_of(_model(spark, data_dir), settings.HEADCOUNT_ON)


def daily_occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_occupancy_series(_model(spark, data_dir), settings.SERIES_FROM, settings.SERIES_TO)


def seat_vacancy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seat_vacancy_spans(_model(spark, data_dir), settings.VACANCY_FROM, settings.OCCUPANCY_AS_OF)


def contractor_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.contractor_overlaps(_model(spark, data_dir))


def headcount_trend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.headcount_trend(_model(spark, data_dir), settings.TREND_FROM, settings.TREND_TO)


def seat_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.seat_turnover(_model(spark, data_dir).usable_allocations)


def overallocated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.overallocated_spans(_model(spark, data_dir).usable_allocations)


def occupancy_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hire, exit and move that the allocations imply."""
    return staffing.occupancy_changes(_model(spark, data_dir).usable_allocations)


def contractor_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractor days on seats that were allocated at the same time."""
    m = _model(spark, data_dir)
    return staffing.contractor_exposure(m.stg_contractor_tracking, m.usable_allocations, settings.OCCUPANCY_AS_OF)


def reconcile_roster_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether roster and allocations put each person in the same seats."""
    m = _model(spark, data_dir)
    newest = m.raw.erp_roster.agg(F.max(staging.drop_stamp(F.col("source_file"))).alias("stamp"))
    return staffing.reconcile_seats(m.stg_erp_roster, m.usable_allocations, newest.select(F.to_date("stamp", "yyyyMMdd").alias("on_date")))


def employee_history_from_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee history that all accepted roster drops give."""
    return publish.employee_history(_model(spark, data_dir), _store(spark, data_dir, "inbox"))


# inbox files -------------------------------------------------------------
def route_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load target and drop date of every listed inbox file."""
    raw = RawTables(spark, data_dir)
    return files.route_files(files.latest_listing(raw.inbox_files)).select(
        "path", "inbox", "name", "target", "drop_date", "modification_time"
    )


def validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per routed snapshot file."""
    raw = RawTables(spark, data_dir)
    return files.validate_snapshot_files(
        files.latest_listing(raw.inbox_files), raw.erp_roster, raw.contractor_tracking, raw.excel_cross_reference
    ).drop("drop_date")


def latest_crossref_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest workbook drop; one override record per position from it."""
    raw = RawTables(spark, data_dir)
    newest = files.newest_crossref(files.latest_listing(raw.inbox_files), raw.excel_cross_reference)
    return files.overrides(_store(spark, data_dir, "inbox").publish("bronze_excel_cross_reference", newest))


def positions_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position list with department cost centre and workbook overrides."""
    raw = RawTables(spark, data_dir)
    overrides = files.latest_crossref_overrides(files.latest_listing(raw.inbox_files), raw.excel_cross_reference)
    return files.positions_with_overrides(raw.positions, raw.departments, overrides)


# requests ----------------------------------------------------------------
def validate_change_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return requests.validate_change_request_files(raw.inbox_files, raw.change_requests, raw.change_types)


def validate_entity_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return requests.validate_entity_request_files(raw.inbox_files, raw.entity_requests)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return requests.pending_requests(raw.change_requests, raw.entity_requests)


def invalid_change_types(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return requests.invalid_change_types(raw.change_requests, raw.change_types)


def _accepted_staged(m: WorkforceModel) -> DataFrame:
    verdicts = requests.validate_change_request_files(m.raw.inbox_files, m.raw.change_requests, m.raw.change_types)
    return requests.accepted_rows(m.stg_change_requests, verdicts)


def change_request_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return requests.change_request_rule_check(
        _accepted_staged(m), m.dim_position, m.dim_employee, m.raw.change_types, m.raw.change_reasons,
        settings.REQUEST_AS_OF,
    )


def resolve_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return requests.resolve_request_keys(m.stg_change_requests, m.dim_position, m.dim_employee)


def apply_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the events of applied change requests to the occupancy fact."""
    store = _gold(spark, data_dir)
    events = store.publish("change_request_events", publish.change_request_events(_model(spark, data_dir), settings.REQUEST_AS_OF))
    store.upsert("fact_position_occupancy_event", events, "event_id")
    return events


def pivot_entity_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.pivot_entity_request_fields(RawTables(spark, data_dir).entity_requests)


# dimension maintenance ---------------------------------------------------
def _maintenance(spark: SparkSession, data_dir: str) -> Maintenance:
    return Maintenance(_model(spark, data_dir))


def scd2_position_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintenance(spark, data_dir).positions(("CREATE",))[0]


def scd2_position_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintenance(spark, data_dir).positions(("UPDATE",))[0]


def scd2_position_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintenance(spark, data_dir).positions(("DEACTIVATE",))[0]


def scd2_position_reactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    mt = _maintenance(spark, data_dir)
    deactivated = mt.positions(("DEACTIVATE",))[0]
    return mt.positions(("REACTIVATE",), start=deactivated)[0]


def apply_entity_requests_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the position dimension with all approved requests applied."""
    return _gold(spark, data_dir).publish("maintained_positions", _maintenance(spark, data_dir).maintained_positions)


def apply_entity_requests_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee dimension with all approved requests applied."""
    return _gold(spark, data_dir).publish("maintained_employees", _maintenance(spark, data_dir).maintained_employees)


def scd1_department_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the department dimension with all approved requests applied."""
    return _gold(spark, data_dir).publish("maintained_departments", _maintenance(spark, data_dir).maintained_departments)


def latest_closed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.latest_closed_versions(_maintenance(spark, data_dir).maintained_positions)


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    mt = _maintenance(spark, data_dir)
    return maintenance.entity_history(mt.maintained_positions, mt.maintained_employees)


def history_of_requested_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of the entities that pending requests would change."""
    mt = _maintenance(spark, data_dir)
    history = maintenance.entity_history(mt.maintained_positions, mt.maintained_employees)
    return maintenance.history_of(history, maintenance.awaiting_approval(mt.folded)).select(
        "entity_type", "entity_id", "version_no", "sk", "title", "effective_start_date", "effective_end_date", "status",
        "pending_requests", "next_effective_date")


def position_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.position_as_of(_maintenance(spark, data_dir).maintained_positions, settings.POSITION_ON)


# published builds and loads ----------------------------------------------
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the warehouse; returns the per-department measures."""
    measures, _ = publish.build_warehouse(_model(spark, data_dir), _store(spark, data_dir, "warehouse"))
    return measures


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly run; returns the figures of every department."""
    return nightly.nightly_refresh(_model(spark, data_dir), _store(spark, data_dir, "nightly"), settings.REQUEST_AS_OF)


def gold_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven declarative data tests of the gold tables."""
    m = _model(spark, data_dir)
    return checks.gold_data_tests(m.dim_position, m.dim_employee, m.bridge_keys, m.fact)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_unique_keys(m.dim_position, m.dim_employee, m.fact)


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_not_null_keys(m.dim_position, m.dim_employee, m.fact)


def check_interval_order(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_interval_order(m.dim_position, m.dim_employee, m.bridge_keys)


def check_bridge_key_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_bridge_key_combination(_model(spark, data_dir).bridge_keys)


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    mt = _maintenance(spark, data_dir)
    m = mt.model
    return checks.check_single_current({
        "dim_position": (m.dim_position, "position_id"),
        "dim_employee": (m.dim_employee, "employee_id"),
        "dim_position_maintained": (mt.maintained_positions, "position_id"),
        "dim_employee_maintained": (mt.maintained_employees, "employee_id"),
    })


def check_no_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    mt = _maintenance(spark, data_dir)
    return checks.check_no_version_overlap({
        "dim_position": (mt.maintained_positions, "position_id"),
        "dim_employee": (mt.maintained_employees, "employee_id"),
    })


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_relationships(
        m.stg_hr_allocations, m.stg_erp_roster, m.dim_position, m.dim_employee, m.raw.positions, m.raw.departments
    )


def check_roster_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_roster_id_format(m.stg_erp_roster, m.stg_hr_allocations)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the bronze loads and the gold build were published and are
    not empty."""
    m = _model(spark, data_dir)
    inbox = _store(spark, data_dir, "inbox")
    publish.ingest_snapshot_inbox(m, inbox)
    _, build = publish.build_warehouse(m, _store(spark, data_dir, "warehouse"))
    tables = [
        ("erp_roster", inbox, "bronze_erp_roster"),
        ("hr_allocations", None, None),
        ("contractor_tracking", inbox, "bronze_contractor_tracking"),
        ("dim_position", build, "dim_position"),
        ("dim_employee", build, "dim_employee"),
        ("bridge_position_occupancy", build, "bridge_position_occupancy"),
        ("fact_position_occupancy_event", build, "fact_position_occupancy_event"),
    ]
    out = None
    for name, store, stored in tables:
        df = m.raw.hr_allocations if store is None else store.read(stored)
        if df is None:
            r = spark.createDataFrame([(name, False, None)], "table_name string, table_exists boolean, row_count bigint")
        else:
            r = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("table_exists"), "row_count")
        out = r if out is None else out.unionByName(r)
    return out.withColumn("ok", F.col("table_exists") & F.coalesce(F.col("row_count") > 0, F.lit(False)))


def ingest_snapshot_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest acceptable drop of every snapshot source; the ledger."""
    return publish.ingest_snapshot_inbox(_model(spark, data_dir), _store(spark, data_dir, "inbox"))


def latest_roster_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.latest_snapshot(_model(spark, data_dir), _store(spark, data_dir, "inbox"), "erp_roster")


def latest_contractor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.latest_snapshot(_model(spark, data_dir), _store(spark, data_dir, "inbox"), "contractor_tracking")


def file_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposition of every request file; writes the ledger and quarantine."""
    raw = RawTables(spark, data_dir)
    cv = requests.validate_change_request_files(raw.inbox_files, raw.change_requests, raw.change_types)
    ev = requests.validate_entity_request_files(raw.inbox_files, raw.entity_requests)
    store = _store(spark, data_dir, "requests")
    ledger = store.publish("request_file_ledger", requests.file_disposition(cv, ev), partition_by=["disposition"])
    store.publish("change_request_quarantine", requests.quarantine(raw.change_requests, cv))
    store.publish("entity_request_quarantine", requests.quarantine(raw.entity_requests, ev))
    return ledger.select("path", "disposition", "quarantined_rows", "errors")


def dedupe_run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run key per request file; recorded in the run-key ledger."""
    raw = RawTables(spark, data_dir)
    store = _store(spark, data_dir, "requests")
    keys = files.run_keys(raw.inbox_files)
    return store.publish("run_keys", requests.upsert_on(store.read("run_keys"), keys, "run_key"))


def change_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.change_request_intake(_model(spark, data_dir), _store(spark, data_dir, "requests"), settings.REQUEST_AS_OF)


def entity_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.entity_request_intake(_model(spark, data_dir), _store(spark, data_dir, "maintenance"))


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, f"fact-{uuid.uuid4().hex[:8]}")
    return publish.fact_incremental_upsert(_model(spark, data_dir), store, settings.REQUEST_AS_OF)


def change_request_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, f"high-water-{uuid.uuid4().hex[:8]}")
    return publish.change_request_high_water(_model(spark, data_dir), store, settings.HIGH_WATER_CUTOFF)


# browsing and export -----------------------------------------------------
def search_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _model(spark, data_dir).dim_position
    keep = F.col("is_current") if settings.SEARCH_STATUS == "current" else ~F.col("is_current")
    return browse.search(dim, ["position_id", "position_title"], settings.SEARCH_POSITIONS, keep, ["position_id"]).select(
        "position_id", "position_sk", "position_title", "department_id", "cost_center",
        "effective_start_date", "effective_end_date", "is_current",
    )


def search_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _model(spark, data_dir).dim_employee
    keep = F.col("is_current") if settings.SEARCH_STATUS == "current" else ~F.col("is_current")
    return browse.search(dim, ["employee_id", "employee_name"], settings.SEARCH_EMPLOYEES, keep, ["employee_id"]).select(
        "employee_id", "employee_sk", "employee_name", "employee_type", "hire_date", "is_current"
    )


def search_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _model(spark, data_dir).dim_department
    keep = F.col("is_active") if settings.SEARCH_STATUS == "current" else ~F.col("is_active")
    return browse.search(dim, ["department_id", "department_name"], settings.SEARCH_DEPARTMENTS, keep, ["department_id"]).select(
        "department_id", "department_name", "division", "is_active"
    )


def paginate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _model(spark, data_dir).dim_position.where("is_current")
    order = ["position_id", "position_sk", "position_title", "department_id", "cost_center"]
    return browse.paginate(dim.select(*order), order, settings.PAGE, settings.PAGE_SIZE).select("row_no", *order)


def filter_position_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats and events that show the filter text in any column."""
    return browse.global_text_filter(analytics.position_event_summary(_model(spark, data_dir)), settings.GLOBAL_FILTER_TEXT)


def position_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every seat's events and occupants as JSON lines; the export read back."""
    summary = analytics.position_event_summary(_model(spark, data_dir))
    folder = sinks.export_json_lines(summary, _store(spark, data_dir, "exports"), "position_event_summary")
    return sinks.read_json_lines(spark, folder, summary.schema)
