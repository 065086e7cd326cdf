"""Change and entity requests: validate files, stage, check rules, apply.

Change requests become occupancy events; entity requests (one row per
changed field) are folded into one record per request and maintain the
dimensions (see :mod:`seatwise.operators.scd`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions import is_blank, iso_date, trim_spaces, upper_trim
from seatwise.plans.files import header_columns, latest_listing
from seatwise.plans.warehouse import FACT_COLUMNS, batch_key, current_keys

#: Columns a change-request file must have.
CHANGE_REQUIRED = ["request_id", "request_date", "requested_by", "effective_date", "change_type", "position_id"]
#: Columns an entity-request file must have.
ENTITY_REQUIRED = ["request_id", "request_date", "requested_by", "effective_date", "entity_type", "operation"]
#: Allowed entity types and operations of entity requests.
ENTITY_TYPES = ["POSITION", "EMPLOYEE", "DEPARTMENT"]
OPERATIONS = ["CREATE", "UPDATE", "DEACTIVATE", "REACTIVATE"]
#: Allowed worker classifications.
EMPLOYEE_TYPES = ["FULL-TIME", "CONTRACTOR", "INTERN"]
#: Change types that may leave the employee empty.
NO_EMPLOYEE_TYPES = ["VACANCY", "TITLE_CHANGE", "SALARY_CHANGE", "LOCATION_CHANGE"]


def _sorted(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def _file_verdicts(listing: DataFrame, rows: DataFrame, inbox: str, required: list[str], row_checks: list[tuple[str, Column]]) -> DataFrame:
    """Whole-file verdicts: unreadable, then missing columns, then row checks
    (each a boolean row expression, true when the row breaks the rule)."""
    files = listing.where(F.col("inbox") == inbox).select("path", "length", "header")
    stats = rows.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.max(F.coalesce(expr, F.lit(False))).alias(f"_bad_{i}") for i, (_, expr) in enumerate(row_checks)],
    )
    j = files.join(stats, "path", "left")
    cols = header_columns(F.col("header"))
    missing = _sorted(F.array(*[F.when(~F.array_contains(cols, c), F.lit(f"missing_column:{c}")) for c in required]))
    row_errors = _sorted(
        F.array(*[F.when(F.coalesce(F.col(f"_bad_{i}"), F.lit(False)), F.lit(name)) for i, (name, _) in enumerate(row_checks)])
    )
    errors = (
        F.when(F.col("length") == 0, F.array(F.lit("unreadable")))
        .when(F.size(missing) > 0, missing)
        .otherwise(row_errors)
    )
    return j.select(
        "path",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.size(errors) == 0, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        errors.alias("errors"),
    )


def validate_change_request_files(inbox_files: DataFrame, requests: DataFrame, change_types: DataFrame) -> DataFrame:
    """Verdict per change-request file. One bad row rejects the whole file;
    a header-only file is accepted. Values are checked as written, before
    any cleaning, so ``new_hire`` is not a known change type."""
    codes = change_types.select(F.col("change_type_sk").alias("_code")).distinct()
    typed = requests.join(codes, F.col("change_type") == F.col("_code"), "left")
    checks = [(f"empty:{c}", F.col(c).isNull() | (F.col(c) == "")) for c in CHANGE_REQUIRED]
    checks.append(("invalid_change_type", F.col("_code").isNull()))
    checks.append(("malformed", F.col("_corrupt_record").isNotNull()))
    return _file_verdicts(latest_listing(inbox_files), typed, "change_requests", CHANGE_REQUIRED, checks)


def validate_entity_request_files(inbox_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Verdict per entity-request file: readable, required columns present,
    entity types and operations within their sets (exact, case-sensitive)."""
    checks = [
        ("invalid_entity_type", ~F.coalesce(F.col("entity_type").isin(*ENTITY_TYPES), F.lit(False))),
        ("invalid_operation", ~F.coalesce(F.col("operation").isin(*OPERATIONS), F.lit(False))),
    ]
    return _file_verdicts(latest_listing(inbox_files), requests, "entity_requests", ENTITY_REQUIRED, checks)


def file_disposition(change_verdicts: DataFrame, entity_verdicts: DataFrame) -> DataFrame:
    """Where each request file goes: failed (unreadable), rejected, approved
    (change requests) or archive (entity requests), and how many of its rows
    are quarantined."""
    def one(v: DataFrame, passed: str) -> DataFrame:
        failed = (F.size("errors") == 1) & (F.element_at("errors", 1) == "unreadable")
        disp = F.when(failed, F.lit("failed")).when(F.col("status") == "rejected", F.lit("rejected")).otherwise(F.lit(passed))
        return v.select(
            "path", disp.alias("disposition"),
            F.when(F.col("status") == "rejected", F.col("row_count")).otherwise(F.lit(0)).cast("bigint").alias("quarantined_rows"),
            "errors",
        )

    return one(change_verdicts, "approved").unionByName(one(entity_verdicts, "archive"))


def quarantine(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of rejected files, each with its file's errors."""
    bad = verdicts.where(F.col("status") == "rejected").select(F.col("path").alias("source_file"), F.col("errors").alias("file_errors"))
    return rows.join(bad, "source_file")


def accepted_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    ok = verdicts.where(F.col("status") == "accepted").select(F.col("path").alias("source_file"))
    return rows.join(ok, "source_file", "left_semi")


def pending_requests(change_requests: DataFrame, entity_requests: DataFrame) -> DataFrame:
    """Requests waiting for approval (approver NULL or blank), change and
    entity requests alike; file validity plays no part."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        p = df.where(is_blank(F.col("approved_by")))
        return p.groupBy(F.lit(kind).alias("kind"), trim_spaces("request_id").alias("request_id")).agg(
            F.min("source_file").alias("first_file"),
            F.min_by("effective_date", F.struct("source_file", "line_no")).alias("effective_date"),
            F.count(F.lit(1)).alias("pending_rows"),
        )

    return one(change_requests, "change").unionByName(one(entity_requests, "entity"))


def invalid_change_types(change_requests: DataFrame, change_types: DataFrame) -> DataFrame:
    """Observed raw change types outside the allowed codes, with row counts."""
    counts = change_requests.groupBy("change_type").agg(F.count(F.lit(1)).alias("row_count"))
    codes = change_types.select(F.col("change_type_sk").alias("change_type"))
    return counts.join(codes, "change_type", "left_anti")


def change_request_rule_check(
    staged: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame, change_types: DataFrame,
    change_reasons: DataFrame, as_of: dt.date,
) -> DataFrame:
    """Business rules per staged change request; ``failed_rules`` lists the
    broken ones. Rows repeated at the same file line count once."""
    rows = staged.dropDuplicates(["source_file", "line_no"])
    pos = current_keys(dim_pos, "position_id", "position_sk").select(F.col("position_id").alias("k_pos")).distinct()
    emp = current_keys(dim_emp, "employee_id", "employee_sk").select(F.col("employee_id").alias("k_emp")).distinct()
    types = change_types.select(F.col("change_type_sk").alias("k_type")).distinct()
    reasons = change_reasons.select(F.col("change_reason_sk").alias("k_reason")).distinct()
    dup = rows.where(F.col("request_id").isNotNull()).groupBy(F.col("request_id").alias("d_id")).agg(
        (F.count(F.lit(1)) > 1).alias("dup_id")
    )
    has_emp = F.col("employee_id").isNotNull() & (F.col("employee_id") != "")
    pairs = rows.where(has_emp & F.col("position_id").isNotNull()).groupBy(
        F.col("position_id").alias("c_pos"), F.col("employee_id").alias("c_emp")
    ).agg(F.count_distinct("request_id").alias("ids"))
    j = (
        rows.join(pos, F.col("position_id") == F.col("k_pos"), "left")
        .join(emp, F.col("employee_id") == F.col("k_emp"), "left")
        .join(types, F.col("change_type") == F.col("k_type"), "left")
        .join(reasons, F.col("change_reason") == F.col("k_reason"), "left")
        .join(dup, F.col("request_id") == F.col("d_id"), "left")
        .join(pairs, (F.col("position_id") == F.col("c_pos")) & (F.col("employee_id") == F.col("c_emp")), "left")
    )
    new_hire = F.coalesce(F.col("change_type") == "NEW_HIRE", F.lit(False))

    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    rules = [
        (~new_hire & F.col("k_pos").isNull(), "position_unknown"),
        (~new_hire & ((has_emp & F.col("k_emp").isNull())
                      | (~has_emp & ~F.coalesce(F.col("change_type").isin(*NO_EMPLOYEE_TYPES), F.lit(False))))
         , "employee_unknown"),
        (F.coalesce(F.col("dup_id"), F.lit(False)), "duplicate_request_id"),
        (F.col("effective_date").isNull() | (F.col("effective_date") < F.lit(as_of)), "effective_in_past"),
        (F.col("k_type").isNull(), "unknown_change_type"),
        (~empty("change_reason") & F.col("k_reason").isNull(), "unknown_reason"),
        (~empty("employee_type") & ~F.coalesce(F.col("employee_type").isin(*EMPLOYEE_TYPES), F.lit(False)), "bad_employee_type"),
        (F.col("request_id").isNotNull() & F.coalesce(F.col("ids") > 1, F.lit(False)), "conflicting_request"),
    ]
    failed = _sorted(F.array(*[F.when(cond, F.lit(name)) for cond, name in rules]))
    return j.select("request_id", "source_file", "line_no", failed.alias("failed_rules"), (F.size(failed) == 0).alias("passed"))


def resolve_request_keys(staged: DataFrame, dim_pos: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """Current position, department and employee keys of each staged request."""
    pos = current_keys(dim_pos, "position_id", "position_sk", "department_id").select(
        F.col("position_id").alias("p_id"), "position_sk", F.col("department_id").alias("department_sk")
    )
    emp = current_keys(dim_emp, "employee_id", "employee_sk").select(F.col("employee_id").alias("e_id"), "employee_sk")
    return (
        staged.join(pos, F.col("position_id") == F.col("p_id"), "left")
        .join(emp, F.col("employee_id") == F.col("e_id"), "left")
        .select("request_id", "source_file", "line_no", "position_id", "employee_id", "position_sk", "department_sk", "employee_sk")
    )


def apply_change_requests(
    staged: DataFrame, checks: DataFrame, keys: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """One occupancy event per approved request that passes every rule;
    ``event_id`` is the MD5 of the request id, so re-applying is harmless."""
    ok = checks.where("passed").select(F.col("source_file").alias("c_file"), F.col("line_no").alias("c_line"))
    rows = staged.dropDuplicates(["source_file", "line_no"]).join(
        ok, (F.col("source_file") == F.col("c_file")) & (F.col("line_no") == F.col("c_line")), "left_semi"
    ).where(~is_blank(F.col("approved_by")))
    emp_key = keys.groupBy(F.col("source_file").alias("k_file"), F.col("line_no").alias("k_line")).agg(
        F.min("employee_sk").alias("employee_sk")
    )
    j = rows.join(emp_key, (F.col("source_file") == F.col("k_file")) & (F.col("line_no") == F.col("k_line")), "left")
    payload = F.to_json(
        F.struct(
            "employee_id", "employee_name", "employee_type", "position_title", "department_id", "cost_center",
            F.col("allocation_factor").cast("string").alias("allocation_factor"),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.select(
        F.md5(F.col("request_id")).alias("event_id"),
        "position_id", "employee_sk",
        F.col("change_type").alias("change_type_sk"),
        "requested_by", "approved_by",
        F.lit(run_ts).cast("timestamp").alias("event_timestamp"),
        "effective_date",
        F.col("request_date").alias("requested_date"),
        F.when(F.col("change_reason") != "", F.col("change_reason")).alias("change_reason_sk"),
        F.col("notes").alias("change_notes"),
        F.lit(None).cast("string").alias("old_value"),
        payload.alias("new_value"),
        F.lit(1).alias("event_version"),
        F.lit(None).cast("string").alias("superseded_by"),
        batch_key(run_ts).alias("batch_id"),
    ).select(*FACT_COLUMNS)


def pivot_entity_request_fields(entity_requests: DataFrame) -> DataFrame:
    """One record per request from its one-row-per-field rows.

    Header values come from the request's first row in (file, line) order;
    ``fields`` maps each named field to the value of the last row naming it.
    Rows repeated at one file line are copies and count once, as first and last
    rows are not changed by them.
    """
    order = F.struct("source_file", "line_no")
    header = F.struct(
        upper_trim("entity_type").alias("entity_type"),
        upper_trim("operation").alias("operation"),
        trim_spaces("entity_id").alias("entity_id"),
        iso_date(F.col("effective_date")).alias("effective_date"),
        (~is_blank(F.col("approved_by"))).alias("approved"),
    )
    per_field = entity_requests.groupBy(trim_spaces("request_id").alias("request_id"), trim_spaces("field_name").alias("f")).agg(
        F.min(F.struct(order.alias("at"), header.alias("h"))).alias("first"), F.max_by("new_value", order).alias("v"))
    named = F.when(F.col("f") != "", F.struct("f", "v"))
    return per_field.groupBy("request_id").agg(F.min("first").alias("first"), F.map_from_entries(F.collect_list(named)).alias("fields")).select(
        "request_id", "first.h.entity_type", "first.h.operation", "first.h.entity_id", "first.h.effective_date", "first.h.approved", "fields")


HIGH_WATER_COLUMNS = [
    "request_id", "change_type", "change_reason", "position_id", "employee_id", "employee_name", "employee_type",
    "effective_date", "request_date", "requested_by", "approved_by", "allocation_factor", "notes", "inserted_at",
]


def newest_per_request(staged: DataFrame) -> DataFrame:
    """Within one load, the row with the greatest (load time, file, line) per request id."""
    order = F.struct("inserted_at", "source_file", "line_no")
    return staged.groupBy("request_id").agg(
        F.max_by(F.struct(*[c for c in HIGH_WATER_COLUMNS if c != "request_id"]), order).alias("r")
    ).select("request_id", "r.*")


def upsert_on(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` replace stored rows with an equal key (NULL equal to NULL)."""
    if stored is None:
        return batch
    keys = batch.select(F.col(key).alias("_k")).distinct()
    kept = stored.join(keys, F.col(key).eqNullSafe(F.col("_k")), "left_anti")
    return kept.unionByName(batch)


def high_water_batch(staged_source: DataFrame, mark: DataFrame | None) -> DataFrame:
    """Rows loaded strictly after the high-water mark (the greatest load time
    already staged); with no mark, every row. Late rows at or below the mark
    are skipped, as the incremental model defines."""
    if mark is None:
        return staged_source
    m = mark.agg(F.max("inserted_at").alias("_mark"))
    return staged_source.join(F.broadcast(m), F.col("_mark").isNull() | (F.col("inserted_at") > F.col("_mark"))).drop("_mark")
