"""Type 2 and Type 1 maintenance from requests."""

import datetime as dt

from seatwise.operators import scd
from seatwise.plans.warehouse import POSITION_COLUMNS

D = dt.date
OPEN = D(9999, 12, 31)
REQ_SCHEMA = "request_id string, entity_type string, operation string, entity_id string, effective_date date, fields map<string,string>"


def initial(spark, rows):
    data = [(scd._sk(pid, D(2025, 1, 1)), pid, title, "DEPT-A", "CC-1", None, False, None, D(2025, 1, 1), OPEN, True, "ERP")
            for pid, title in rows]
    return spark.createDataFrame(data, scd.POSITION_SPEC.schema())


def run(spark, dim, reqs, ops=("CREATE", "UPDATE", "DEACTIVATE", "REACTIVATE")):
    r = spark.createDataFrame([(rid, "POSITION", op, eid, eff, fields) for rid, op, eid, eff, fields in reqs], REQ_SCHEMA)
    new_dim, outcomes = scd.replay_type2(scd.POSITION_SPEC, dim, r, ops)
    versions = sorted(
        ((v.position_id, v.position_title, v.effective_start_date, v.effective_end_date, v.is_current, v.source_system)
         for v in new_dim.collect()),
        key=lambda t: tuple((x is not None, x) for x in t),
    )
    return versions, {o.request_id: o.outcome for o in outcomes.collect()}


def test_update_deactivate_reactivate_history(spark):
    dim = initial(spark, [("P1", "T0"), ("P2", "Other")])
    versions, outcome = run(spark, dim, [
        ("R3", "REACTIVATE", "P1", D(2027, 1, 1), {}),
        ("R1", "UPDATE", "P1", D(2026, 7, 1), {"position_title": "T1"}),
        ("R2", "DEACTIVATE", "P1", D(2026, 9, 30), {}),
    ])
    assert [v for v in versions if v[0] == "P1"] == [
        ("P1", "T0", D(2025, 1, 1), D(2026, 6, 30), False, "ERP"),
        ("P1", "T1", D(2026, 7, 1), D(2026, 9, 30), False, "ENTITY_MGMT"),
        ("P1", "T1", D(2027, 1, 1), OPEN, True, "ENTITY_MGMT"),
    ]
    assert ("P2", "Other", D(2025, 1, 1), OPEN, True, "ERP") in versions
    assert outcome == {"R1": "applied", "R2": "applied", "R3": "applied"}


def test_same_day_requests_merge_and_update_then_deactivate_is_one_day(spark):
    dim = initial(spark, [("P1", "T0")])
    versions, _ = run(spark, dim, [
        ("R1", "UPDATE", "P1", D(2026, 3, 1), {"position_title": "A", "cost_center": "CC-9"}),
        ("R2", "UPDATE", "P1", D(2026, 3, 1), {"position_title": "B"}),
        ("R3", "UPDATE", "P1", D(2026, 5, 1), {"position_title": "C"}),
        ("R4", "DEACTIVATE", "P1", D(2026, 5, 1), {}),
    ])
    assert versions == [
        ("P1", "B", D(2026, 3, 1), D(2026, 4, 30), False, "ENTITY_MGMT"),
        ("P1", "C", D(2026, 5, 1), D(2026, 5, 1), False, "ENTITY_MGMT"),
        ("P1", "T0", D(2025, 1, 1), D(2026, 2, 28), False, "ERP"),
    ]


def test_skipped_requests_change_nothing(spark):
    dim = initial(spark, [("P1", "T0")])
    versions, outcome = run(spark, dim, [
        ("R1", "UPDATE", "P9", D(2026, 3, 1), {"position_title": "X"}),          # unknown id
        ("R2", "CREATE", "P1", D(2026, 3, 1), {"position_id": "P1"}),            # CREATE of a known id
        ("R3", "REACTIVATE", "P1", D(2026, 4, 1), {}),                           # already active
        ("R4", "UPDATE", "P1", D(2024, 6, 1), {"position_title": "early"}),      # before the first version
        ("R5", "UPDATE", "P1", D(2025, 1, 1), {"position_title": "same day"}),   # on the first version's start
    ])
    assert versions == [("P1", "T0", D(2025, 1, 1), OPEN, True, "ERP")]
    assert set(outcome.values()) == {"no_change"}


def test_create_defaults_null_field_and_deactivate_twice(spark):
    dim = initial(spark, [("P1", "T0")])
    versions, outcome = run(spark, dim, [
        ("R1", "CREATE", "", D(2026, 2, 1), {"position_id": " P7 ", "position_title": "New", "is_manager_position": "TRUE"}),
        ("R2", "CREATE", "", D(2026, 3, 1), {"position_id": "P7", "position_title": "Again"}),
        ("R3", "UPDATE", "P1", D(2026, 2, 1), {"position_title": None}),
        ("R4", "DEACTIVATE", "P1", D(2026, 6, 1), {}),
        ("R5", "DEACTIVATE", "P1", D(2026, 7, 1), {}),
    ])
    assert ("P7", "New", D(2026, 2, 1), OPEN, True, "ENTITY_MGMT") in versions
    assert ("P1", None, D(2026, 2, 1), D(2026, 6, 1), False, "ENTITY_MGMT") in versions
    assert outcome["R2"] == "no_change" and outcome["R5"] == "no_change"
    assert outcome["R1"] == outcome["R3"] == outcome["R4"] == "applied"


def test_several_open_initial_rows_close_together_and_carry_smallest(spark):
    dim = initial(spark, [("P1", "Zeta"), ("P1", "Alpha")])
    versions, _ = run(spark, dim, [("R1", "UPDATE", "P1", D(2026, 1, 1), {"cost_center": "CC-2"})])
    assert versions == [
        ("P1", "Alpha", D(2025, 1, 1), D(2025, 12, 31), False, "ERP"),
        ("P1", "Alpha", D(2026, 1, 1), OPEN, True, "ENTITY_MGMT"),
        ("P1", "Zeta", D(2025, 1, 1), D(2025, 12, 31), False, "ERP"),
    ]


def test_replay_is_order_independent_and_repeatable(spark):
    dim = initial(spark, [("P1", "T0")])
    reqs = [
        ("R1", "UPDATE", "P1", D(2026, 1, 1), {"position_title": "A"}),
        ("R2", "DEACTIVATE", "P1", D(2026, 2, 1), {}),
        ("R3", "REACTIVATE", "P1", D(2026, 3, 1), {}),
        ("R4", "UPDATE", "P1", D(2026, 4, 1), {"position_title": "B"}),
    ]
    first, _ = run(spark, dim, reqs)
    again, _ = run(spark, dim, list(reversed(reqs)))
    assert first == again
    # No two versions of one position overlap.
    spans = sorted((s, e) for _, _, s, e, _, _ in first)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert len(scd.POSITION_SPEC.columns) == len(POSITION_COLUMNS)


def test_entities_share_batches_and_a_long_history_spans_several(spark, monkeypatch):
    monkeypatch.setattr(scd, "_BATCH_ROWS", 7)
    dim = initial(spark, [(f"P{i:03d}", "T0") for i in range(60)])
    reqs = [(f"R{i:03d}", "UPDATE", f"P{i:03d}", D(2026, 1, 1), {"position_title": f"T{i}"}) for i in range(60)]
    reqs += [(f"L{i:03d}", "UPDATE", "P007", D(2026, 2, 1) + dt.timedelta(days=i), {"position_title": f"L{i}"}) for i in range(40)]
    versions, outcome = run(spark, dim, reqs)
    assert len(versions) == 60 * 2 + 40 and set(outcome.values()) == {"applied"} and len(outcome) == 100
    assert [v[1] for v in versions if v[4]] == ["L39" if i == 7 else f"T{i}" for i in range(60)]
    # A data frame for every entity would cost far more than its replay.
    requests = spark.createDataFrame([("R1", "POSITION", "UPDATE", "P001", D(2026, 5, 1), {})], REQ_SCHEMA)
    plan = scd.replay_type2(scd.POSITION_SPEC, dim, requests)[0]._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_department_type1_changes(spark):
    dim = spark.createDataFrame(
        [("D1", "D1", "Ops", "North", "Lee", True), ("D2", "D2", "Sales", None, None, False)],
        "department_sk string, department_id string, department_name string, division string, cost_center_lead string, is_active boolean",
    )
    reqs = spark.createDataFrame([
        ("R1", "DEPARTMENT", "UPDATE", "D1", D(2026, 1, 2), {"division": "South"}),
        ("R2", "DEPARTMENT", "UPDATE", "D1", D(2026, 1, 1), {"division": "East", "department_name": "Operations"}),
        ("R3", "DEPARTMENT", "REACTIVATE", "D2", D(2026, 1, 1), {}),
        ("R4", "DEPARTMENT", "CREATE", "", D(2026, 1, 1), {"department_id": "D3", "department_name": "New"}),
        ("R5", "DEPARTMENT", "UPDATE", "D9", D(2026, 1, 1), {"department_name": "Ghost"}),
        ("R6", "DEPARTMENT", "CREATE", "", D(2026, 1, 1), {"department_id": "D1"}),
        ("R7", "DEPARTMENT", "REACTIVATE", "D1", D(2026, 1, 3), {}),
        ("R8", "DEPARTMENT", "UPDATE", "D1", D(2026, 1, 4), {"cost_center": "CC-1"}),    # no column of a department
        ("R9", "DEPARTMENT", "UPDATE", "D1", D(2026, 1, 5), {"division": "South"}),      # the value it has by then
    ], REQ_SCHEMA)
    out, outcomes = scd.apply_department_requests(dim, reqs)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("D1", "D1", "Operations", "South", "Lee", True),
        ("D2", "D2", "Sales", None, None, True),
        ("D3", "D3", "New", "", "", True),
    ]
    o = {r.request_id: r.outcome for r in outcomes.collect()}
    assert o["R5"] == o["R6"] == o["R7"] == o["R8"] == o["R9"] == "no_change"
    assert o["R1"] == o["R2"] == o["R3"] == o["R4"] == "applied"


def test_employee_create_defaults_and_date_fields(spark):
    dim = spark.createDataFrame(
        [(scd._sk("E1", D(2020, 5, 1)), "E1", "Ann Lee", "INTERN", D(2020, 5, 1), None, D(2020, 5, 1), OPEN, True, "ERP")],
        scd.EMPLOYEE_SPEC.schema(),
    )
    reqs = spark.createDataFrame([
        ("R1", "EMPLOYEE", "CREATE", "", D(2026, 2, 1), {"employee_id": "E2"}),
        ("R2", "EMPLOYEE", "UPDATE", "E1", D(2026, 3, 1), {"employee_type": "FULL-TIME", "termination_date": "2026-13-01"}),
        ("R3", "EMPLOYEE", "UPDATE", "E1", D(2026, 4, 1), {"termination_date": "2026-12-31", "salary": "ignored"}),
    ], REQ_SCHEMA)
    new_dim, outcomes = scd.replay_type2(scd.EMPLOYEE_SPEC, dim, reqs)
    rows = {(r.employee_id, r.effective_start_date): r for r in new_dim.collect()}
    created = rows[("E2", D(2026, 2, 1))]
    assert (created.employee_name, created.employee_type, created.hire_date, created.termination_date) == (
        "", "FULL-TIME", D(2026, 2, 1), None)
    assert created.employee_sk == scd._sk("E2", D(2026, 2, 1)) and created.is_current
    assert rows[("E1", D(2020, 5, 1))].effective_end_date == D(2026, 2, 28)
    mid = rows[("E1", D(2026, 3, 1))]
    assert (mid.employee_type, mid.termination_date, mid.effective_end_date, mid.is_current) == (
        "FULL-TIME", None, D(2026, 3, 31), False)
    last = rows[("E1", D(2026, 4, 1))]
    assert (last.employee_name, last.employee_type, last.termination_date, last.is_current) == (
        "Ann Lee", "FULL-TIME", D(2026, 12, 31), True)
    assert {o.outcome for o in outcomes.collect()} == {"applied"}
