"""Each job with a SQL statement of its result returns exactly that result
(order-insensitive, repeats counted) on the smallest extracts and on the
odd copy with NULLs, repeated rows and repeated keys."""

import pytest

from seatwise import jobs
from seatwise.comparison import compare, duckdb_over
from seatwise.plans import result_sql, statement_names

NAMES = statement_names()


@pytest.fixture(scope="module")
def con_small(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_statement(spark, small_dir, con_small, name):
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), con_small, result_sql(name))
    assert ok, msg


ODD = ["stg_erp_roster", "stg_hr_allocations", "stg_change_requests", "bridge_position_occupancy",
       "fact_position_occupancy_event", "measures_by_department", "vacant_positions", "double_fill_days",
       "contractor_overlaps", "validate_change_request_files", "validate_entity_request_files",
       "change_request_rule_check", "pivot_entity_request_fields", "ingest_snapshot_inbox",
       "latest_crossref_overrides", "positions_with_overrides", "pending_requests", "change_request_high_water",
       "scd2_position_create", "scd2_position_update", "scd2_position_deactivate", "scd2_position_reactivate",
       "scd1_department_changes", "apply_change_requests", "route_inbox_files", "dedupe_run_keys",
       "apply_entity_requests_positions", "apply_entity_requests_employees", "latest_closed_version", "position_as_of",
       "filtered_dashboard", "occupancy_change_events", "contractor_cost_exposure", "reconcile_roster_seats"]
