"""Whole-file validation and snapshot loading on rows built here."""

import datetime as dt

from seatwise.plans import files, requests

CR_HEADER = ("request_id,request_date,requested_by,approved_by,effective_date,change_type,change_reason,position_id,"
             "employee_id,employee_name,employee_type,position_title,department_id,cost_center,allocation_factor,notes")
CR_COLS = CR_HEADER.split(",")
T0 = dt.datetime(2026, 12, 1, 8, 0, 0)


def listing(spark, rows):
    return spark.createDataFrame(rows, "path string, inbox string, length bigint, modification_time timestamp, header string")


def cr_rows(spark, rows):
    schema = ", ".join(f"{c} string" for c in CR_COLS) + ", source_file string, line_no int, inserted_at timestamp, _corrupt_record string"
    return spark.createDataFrame(rows, schema)


def cr(file, line, change_type="NEW_HIRE", position="POS-1", corrupt=None):
    values = {c: "" for c in CR_COLS}
    values.update(request_id=f"CR-{file}-{line}", request_date="2026-12-01", requested_by="planner", approved_by="lead",
                  effective_date="2027-01-15", change_type=change_type, position_id=position)
    return tuple(values[c] for c in CR_COLS) + (file, line, T0, corrupt)


def test_change_request_file_verdicts(spark):
    types = spark.createDataFrame([(t,) for t in ["NEW_HIRE", "EXIT"]], "change_type_sk string")
    lst = listing(spark, [
        ("ok.csv", "change_requests", 100, T0, CR_HEADER),
        ("lower.csv", "change_requests", 100, T0, CR_HEADER),
        ("empty_pos.csv", "change_requests", 100, T0, CR_HEADER),
        ("corrupt.csv", "change_requests", 100, T0, CR_HEADER),
        ("header_only.csv", "change_requests", 90, T0, CR_HEADER),
        ("zero.csv", "change_requests", 0, T0, None),
        ("no_requester.csv", "change_requests", 100, T0, CR_HEADER.replace("requested_by,", "")),
    ])
    rows = cr_rows(spark, [
        cr("ok.csv", 1), cr("ok.csv", 2, "EXIT"),
        cr("lower.csv", 1, "new_hire"),
        cr("empty_pos.csv", 1), cr("empty_pos.csv", 2, position=""),
        # Made-up malformed line: 17 fields under a 16-field header.
        cr("corrupt.csv", 1, corrupt="a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q"),
        cr("no_requester.csv", 1),
    ])
    got = {r.path: (r.status, r.errors, r.row_count) for r in requests.validate_change_request_files(lst, rows, types).collect()}
    assert got["ok.csv"] == ("accepted", [], 2)
    assert got["lower.csv"] == ("rejected", ["invalid_change_type"], 1)
    assert got["empty_pos.csv"] == ("rejected", ["empty:position_id"], 2)
    assert got["corrupt.csv"] == ("rejected", ["malformed"], 1)
    assert got["header_only.csv"] == ("accepted", [], 0)
    assert got["zero.csv"] == ("rejected", ["unreadable"], 0)
    assert got["no_requester.csv"] == ("rejected", ["missing_column:requested_by"], 1)
    disp = {r.path: (r.disposition, r.quarantined_rows) for r in requests.file_disposition(
        requests.validate_change_request_files(lst, rows, types),
        requests.validate_change_request_files(lst.limit(0), rows, types)).collect()}
    assert disp["zero.csv"] == ("failed", 0) and disp["empty_pos.csv"] == ("rejected", 2) and disp["ok.csv"] == ("approved", 0)


ROSTER_HEADER = ",".join(files.SNAPSHOT_HEADERS["erp_roster"])


def test_snapshot_ledger_loads_only_newest_accepted_drop(spark):
    lst = listing(spark, [
        ("in/erp_roster_20261201-0000.csv", "snapshots", 10, T0, ROSTER_HEADER),
        ("in/erp_roster_20261208-0000.csv", "snapshots", 10, T0, ROSTER_HEADER),
        ("in/erp_roster_20261215-0000.csv", "snapshots", 10, T0, ROSTER_HEADER),
        ("in/erp_roster_20261215-0001.csv", "snapshots", 0, T0, None),
        ("in/erp_roster_20261208-0001.csv", "snapshots", 10, T0, ROSTER_HEADER.replace(",cost_center", "")),
        ("in/erp_roster_20261301-0000.csv", "snapshots", 10, T0, ROSTER_HEADER),
        ("in/readme.txt", "snapshots", 10, T0, "Drop extracts here"),
    ])
    cols = files.SNAPSHOT_HEADERS["erp_roster"]
    schema = "source_file string, " + ", ".join(f"{c} string" for c in cols)

    def row(f, emp):
        return (f, emp) + tuple("" for _ in cols[1:])

    roster = spark.createDataFrame([
        row("in/erp_roster_20261201-0000.csv", "EMP-1"),
        row("in/erp_roster_20261208-0000.csv", "EMP-1"), row("in/erp_roster_20261208-0000.csv", "EMP-2"),
        row("in/erp_roster_20261215-0000.csv", "EMP-1"), row("in/erp_roster_20261215-0000.csv", "emp-1 "),
        row("in/erp_roster_20261208-0001.csv", "EMP-3"),
        row("in/erp_roster_20261301-0000.csv", "EMP-4"),
    ], schema)
    none = spark.createDataFrame([], "source_file string, contractor_id string")
    lst = files.latest_listing(lst)
    verdicts = files.validate_snapshot_files(lst, roster, none, none.select("source_file"))
    ledger = {r.path: (r.status, r.errors) for r in files.snapshot_ledger(lst, verdicts).collect()}
    assert ledger["in/erp_roster_20261215-0000.csv"] == ("rejected", ["duplicate_key"])
    assert ledger["in/erp_roster_20261215-0001.csv"] == ("rejected", ["empty"])
    assert ledger["in/erp_roster_20261208-0001.csv"] == ("rejected", ["missing_columns"])
    assert ledger["in/erp_roster_20261208-0000.csv"] == ("loaded", [])
    assert ledger["in/erp_roster_20261201-0000.csv"] == ("superseded", [])
    assert ledger["in/erp_roster_20261301-0000.csv"] == ("ignored", [])
    assert ledger["in/readme.txt"] == ("ignored", [])
    loaded = files.loaded_rows(roster, files.snapshot_ledger(lst, verdicts), "erp_roster")
    assert sorted(r.employee_id for r in loaded.collect()) == ["EMP-1", "EMP-2"]
