"""Inbox files: routing by name, whole-file validation, latest-drop loads.

The inbox listing (one row per file seen: path, inbox, length, modification
time and first line) drives everything here. Verdicts are computed per file
with grouped aggregates over the rows that name the file, so no file's rows
are ever funnelled through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions import trim_spaces, upper_trim

#: Raw CSV header of each snapshot target, as the extract writes it.
SNAPSHOT_HEADERS = {
    "erp_roster": [
        "employee_id", "employee_name", "employee_type", "position_id", "position_title", "department_id",
        "department_name", "cost_center", "hire_date", "source_system", "termination_date", "employment_status",
    ],
    "contractor_tracking": ["position_id", "start_date", "contractor_id", "contractor_name", "end_date", "rate_type"],
}
#: Column whose trimmed, upper-cased value must be unique within a snapshot file.
SNAPSHOT_KEYS = {"erp_roster": "employee_id", "contractor_tracking": "contractor_id"}

#: File-name patterns of the inbox (matched case-sensitively on the name);
#: a snapshot name carries its drop date as eight digits.
SNAPSHOT_PATTERNS = {
    "erp_roster": r"^erp_roster_([0-9]{8}).*\.csv$",
    "contractor_tracking": r"^sharepoint_tracking_([0-9]{8}).*\.csv$",
    "excel_cross_reference": r"^excel_crossref_([0-9]{8}).*\.xlsx$",
}
#: The same snapshot sources when they arrive as Parquet files.
PARQUET_PATTERNS = {
    "erp_roster": r"^erp_roster_([0-9]{8}).*\.parquet$",
    "contractor_tracking": r"^sharepoint_tracking_([0-9]{8}).*\.parquet$",
}
REQUEST_PATTERNS = {
    "change_requests": r"^CR-.*\.csv$",
    "entity_requests": r"^ENT-.*\.csv$",
}


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def latest_listing(inbox_files: DataFrame) -> DataFrame:
    """One row per distinct path: its latest listing (greatest modification
    time). Listing a path twice never counts it twice."""
    latest = F.max_by(
        F.struct("inbox", "length", "modification_time", "header"), F.col("modification_time")
    )
    return inbox_files.groupBy("path").agg(latest.alias("l")).select(
        "path", "l.inbox", "l.length", "l.modification_time", "l.header"
    )


def route_files(listing: DataFrame, patterns: dict[str, str] = SNAPSHOT_PATTERNS) -> DataFrame:
    """Load target and drop date of each listed file, from its name.

    Names that match no pattern (``.tmp``, ``readme``) get NULL target.
    """
    name = file_name(F.col("path"))
    target = F.lit(None).cast("string")
    drop = F.lit(None).cast("date")
    for tgt, pattern in reversed(list(patterns.items())):
        stamp_date = F.try_to_date(F.regexp_extract(name, pattern, 1), "yyyyMMdd")
        hit = name.rlike(pattern) & stamp_date.isNotNull()
        target = F.when(hit, F.lit(tgt)).otherwise(target)
        drop = F.when(hit, stamp_date).otherwise(drop)
    for tgt, pattern in REQUEST_PATTERNS.items():
        target = F.when(target.isNull() & name.rlike(pattern), F.lit(tgt)).otherwise(target)
    return listing.select("path", "inbox", name.alias("name"), target.alias("target"), drop.alias("drop_date"),
                          "modification_time", "length", "header")


def header_columns(header: Column) -> Column:
    """Column names of a CSV header line (split on commas, spaces trimmed)."""
    return F.transform(F.split(F.coalesce(header, F.lit("")), ","), lambda c: F.trim(c))


def _sorted_errors(*conditions: tuple[Column, str]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in conditions])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def validate_snapshot_files(
    listing: DataFrame, roster: DataFrame, contractors: DataFrame, crossref: DataFrame,
    patterns: dict[str, str] = SNAPSHOT_PATTERNS,
) -> DataFrame:
    """Verdict per routed snapshot file: empty, no rows, missing columns,
    duplicate key (the last two for CSV targets only)."""
    routed = route_files(listing.where(F.col("inbox") == "snapshots"), patterns).where(
        F.col("target").isin(*patterns)
    )

    def keyed_stats(df: DataFrame, key: str | None, target: str) -> DataFrame:
        if key is None:
            return df.groupBy(F.col("source_file").alias("path")).agg(
                F.count(F.lit(1)).alias("row_count"), F.lit(False).alias("dup")
            ).withColumn("stat_target", F.lit(target))
        per_key = df.groupBy("source_file", upper_trim(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy(F.col("source_file").alias("path")).agg(
            F.sum("n").alias("row_count"),
            F.max(F.col("k").isNotNull() & (F.col("n") > 1)).alias("dup"),
        ).withColumn("stat_target", F.lit(target))

    stats = (
        keyed_stats(roster, SNAPSHOT_KEYS["erp_roster"], "erp_roster")
        .unionByName(keyed_stats(contractors, SNAPSHOT_KEYS["contractor_tracking"], "contractor_tracking"))
        .unionByName(keyed_stats(crossref, None, "excel_cross_reference"))
    )
    joined = routed.join(
        stats, (routed["path"] == stats["path"]) & (routed["target"] == stats["stat_target"]), "left"
    ).drop(stats["path"])
    cols = header_columns(F.col("header"))
    missing = F.lit(False)
    for tgt, required in SNAPSHOT_HEADERS.items():
        lacks = F.exists(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(cols, c))
        missing = F.when(F.col("target") == tgt, lacks).otherwise(missing)
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    empty = F.col("length") == 0
    errors = F.when(empty, F.array(F.lit("empty"))).otherwise(
        _sorted_errors(
            (rows == 0, "no_rows"),
            (missing, "missing_columns"),
            (F.coalesce(F.col("dup"), F.lit(False)), "duplicate_key"),
        )
    )
    return joined.select(
        "path", "target", rows.alias("row_count"), errors.alias("errors"), (F.size(errors) == 0).alias("accepted"),
        "drop_date",
    )


def snapshot_ledger(listing: DataFrame, verdicts: DataFrame, patterns: dict[str, str] = SNAPSHOT_PATTERNS) -> DataFrame:
    """Disposition of every snapshot file: loaded, superseded, rejected or
    ignored. Per target, all accepted files of the newest accepted drop load."""
    snaps = route_files(listing.where(F.col("inbox") == "snapshots"), patterns).select("path", "target", "drop_date")
    newest = verdicts.where("accepted").groupBy(F.col("target").alias("t")).agg(F.max("drop_date").alias("newest"))
    v = verdicts.select(F.col("path").alias("vp"), "accepted", F.col("errors").alias("verr"))
    j = snaps.join(v, F.col("path") == F.col("vp"), "left").join(newest, F.col("target") == F.col("t"), "left")
    routed = F.col("target").isin(*patterns)
    status = (
        F.when(~F.coalesce(routed, F.lit(False)), F.lit("ignored"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("drop_date") == F.col("newest"), F.lit("loaded"))
        .otherwise(F.lit("superseded"))
    )
    return j.select(
        "path",
        F.when(routed, F.col("target")).alias("target"),
        F.when(routed, F.col("drop_date")).alias("drop_date"),
        status.alias("status"),
        F.when(status == "rejected", F.col("verr")).otherwise(F.array().cast("array<string>")).alias("errors"),
    )


def loaded_rows(table: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Rows of ``table`` from the files the ledger loads for ``target``,
    with the file's drop date in front."""
    files = ledger.where((F.col("status") == "loaded") & (F.col("target") == target)).select(
        F.col("path").alias("source_file"), "drop_date"
    )
    rest = [c for c in table.columns if c != "source_file"]
    return table.join(files, "source_file").select("source_file", "drop_date", *rest)


def quarantined_rows(table: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Rows of ``table`` from rejected files, with the file's reasons."""
    files = ledger.where((F.col("status") == "rejected") & (F.col("target") == target)).select(
        F.col("path").alias("source_file"), "errors"
    )
    return table.join(files, "source_file")


def _override(c: Column) -> Column:
    v = F.trim(c)
    return F.when(v.isNotNull() & (v != ""), v)


def newest_crossref(listing: DataFrame, crossref: DataFrame) -> DataFrame:
    """Rows of the newest workbook drop."""
    routed = route_files(listing).where(
        (F.col("target") == "excel_cross_reference") & (F.col("length") > 0)
    )
    newest = routed.agg(F.max(F.date_format("drop_date", "yyyyMMdd")).alias("newest"))
    stamp = F.regexp_extract(F.col("source_file"), r"_([0-9]{8})[^/]*$", 1)
    return crossref.join(F.broadcast(newest), stamp == F.col("newest")).drop("newest")


def latest_crossref_overrides(listing: DataFrame, crossref: DataFrame) -> DataFrame:
    """One override record per position from the newest workbook drop."""
    return overrides(newest_crossref(listing, crossref))


def overrides(rows: DataFrame) -> DataFrame:
    """One override record per position from cross-reference rows.

    A value is an override only when not blank; for each column the override
    of the row with the greatest (file, sheet, row number) wins.
    """
    order = F.struct("source_file", "sheet_name", "row_number")
    aggs = []
    for c in ["position_title", "department_id", "cost_center"]:
        ov = _override(F.col(c))
        aggs.append(F.max_by(ov, F.when(ov.isNotNull(), order)).alias(c))
    return (
        rows.groupBy(upper_trim("position_id").alias("position_id"))
        .agg(*aggs)
        .where(F.col("position_title").isNotNull() | F.col("department_id").isNotNull() | F.col("cost_center").isNotNull())
    )


def positions_with_overrides(positions: DataFrame, departments: DataFrame, overrides: DataFrame) -> DataFrame:
    """Position list with its department's cost centre and workbook overrides.

    An id listed more than once takes the smallest (title, department) pair,
    NULLs first.
    """
    base = positions.groupBy(upper_trim("position_id").alias("position_id")).agg(
        F.min(F.struct("position_title", "department_id")).alias("b")
    ).select("position_id", F.col("b.position_title").alias("base_title"), upper_trim(F.col("b.department_id")).alias("base_dept"))
    depts = departments.select(F.col("department_id").alias("d_id"), trim_spaces("cost_center").alias("base_cc"))
    o = overrides.select(
        F.col("position_id").alias("o_id"), F.col("position_title").alias("o_title"),
        F.col("department_id").alias("o_dept"), F.col("cost_center").alias("o_cc"),
    )
    j = base.join(depts, F.col("base_dept") == F.col("d_id"), "left").join(o, F.col("position_id") == F.col("o_id"), "left")
    return j.select(
        "position_id",
        F.coalesce("o_title", "base_title").alias("position_title"),
        F.coalesce("o_dept", "base_dept").alias("department_id"),
        F.coalesce("o_cc", "base_cc").alias("cost_center"),
        (F.col("o_title").isNotNull() | F.col("o_dept").isNotNull() | F.col("o_cc").isNotNull()).alias("overridden"),
    ).where(F.col("position_id").isNotNull())


def run_keys(inbox_files: DataFrame) -> DataFrame:
    """Run key of each request file (``cr_`` or ``er_`` plus the file stem),
    so that a file name triggers processing at most once."""
    req = inbox_files.where(F.col("inbox").isin("change_requests", "entity_requests"))
    stem = F.regexp_replace(file_name(F.col("path")), r"\.[^.]*$", "")
    prefix = F.when(F.col("inbox") == "change_requests", F.lit("cr_")).otherwise(F.lit("er_"))
    keyed = req.select(F.concat(prefix, stem).alias("run_key"), "path", "modification_time")
    return keyed.groupBy("run_key").agg(
        F.min_by("path", F.struct("modification_time", "path")).alias("path"),
        F.min("modification_time").alias("first_seen"),
        F.count(F.lit(1)).alias("times_listed"),
    )
