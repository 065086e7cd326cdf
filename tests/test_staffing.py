"""Dashboard panels and staffing reports on rows made here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seatwise.plans import staffing

D = dt.date


def brute_panels(rows, events, keep):
    """Panels from every pair of an occupant and an event of the seat."""
    found = {("total", None): []}
    for seat, title, cost, kind, dept, person, overlap in rows:
        for e in [e for e in events if e[0] == seat] or [(seat, None, None)]:
            values = {"position_title": title, "cost_center": cost, "employee_type": kind, "department_id": dept, "change_type_sk": e[1],
                      "month": e[2] and f"{e[2]:%Y-%m}", "total": None}
            if keep(values, e[2]):
                for panel, value in values.items():
                    found.setdefault((panel, value), []).append((seat, person, overlap))
    return {(*k, len({p for _, p, _ in v if p}), len({s for s, _, o in v if o and s}), len({s for s, p, _ in v if not p and s}),
             len({s for s, _, _ in v if s})) for k, v in found.items()}


def usable(spark, rows):
    """Stays in seats, given as days of 2026."""
    df = spark.createDataFrame(rows, "employee_id string, position_id string, department_id string, first string, last string")
    day = {c: F.unix_date(F.to_date(c)) for c in ("first", "last")}
    return df.select("employee_id", "position_id", "department_id", day["first"].alias("s"), day["last"].alias("e"))


def test_moves_are_differences_between_days(spark):
    rows = [("A", "P1", None, "2026-01-01", "2026-01-10"), ("A", "P1", None, "2026-01-11", "2026-01-20"),  # one stay
            ("A", "P2", None, "2026-01-21", "2026-01-31"), ("A", "P3", None, "2026-01-21", "2026-01-25"),
            ("A", "P1", None, "2026-03-01", "9999-12-31"), ("B", "P1", None, "2026-01-05", "2026-01-05")]
    found = [tuple(r) for r in staffing.occupancy_changes(usable(spark, rows + rows)).orderBy("employee_id", "effective_date").collect()]
    assert found == [
        ("A", D(2026, 1, 1), "NEW_HIRE", ["P1"], []), ("A", D(2026, 1, 21), "TRANSITION", ["P2", "P3"], ["P1"]),
        ("A", D(2026, 1, 26), "TRANSITION", [], ["P3"]), ("A", D(2026, 2, 1), "EXIT", [], ["P2"]), ("A", D(2026, 3, 1), "NEW_HIRE", ["P1"], []),
        ("B", D(2026, 1, 5), "NEW_HIRE", ["P1"], []), ("B", D(2026, 1, 6), "EXIT", [], ["P1"])]


def test_exposed_days_count_once(spark):
    engaged = spark.createDataFrame(
        [("K1", "P1", D(2026, 1, 1), "2026-01-10", " Hourly"), ("K1", "P1", D(2026, 1, 5), "2026-01-12", "hourly"),
         ("K2", "P1", D(2026, 1, 10), "", None), ("K3", "P2", D(2026, 1, 1), "2026-01-31", "daily"), ("K4", None, D(2026, 1, 1), "", "daily")],
        "employee_id string, position_id string, assignment_start date, assignment_end string, employee_type string")
    held = usable(spark, [("A", "P1", "D1", "2026-01-03", "2026-01-11"), ("B", "P1", "D1", "2026-01-08", "2026-01-11"),
                          ("C", "P1", None, "2026-01-31", "9999-12-31")])
    found = {tuple(r) for r in staffing.contractor_exposure(engaged, held, D(2026, 2, 1)).collect()}
    assert found == {("D1", "hourly", 1, 9), ("D1", None, 1, 2), (None, None, 1, 2)}


def test_drops_loaded_one_by_one_give_the_same_history(spark):
    rows = [("e1 ", 1, "Ann", "INTERN", None), ("E1", 1, "Ann", "FULL-TIME", None), ("E1", 3, "Ann", "FULL-TIME", ""), ("E1", 4, "Ann", "FULL-TIME", "2026-01-04"),
            ("E1", 5, "Ann", "FULL-TIME", "2026-01-04"), ("E2", 2, None, "INTERN", "soon"), ("E2", 5, None, "INTERN", None)]
    roster = spark.createDataFrame(
        [(e, D(2026, 1, d), n, k, D(2025, 1, 1), t) for e, d, n, k, t in rows],
        "employee_id string, drop_date date, employee_name string, employee_type string, hire_date date, termination_date string")
    states = staffing.employee_states(roster)
    at_once = {tuple(r) for r in staffing.employee_history(states).collect()}
    assert {(r[1], r[3], r[5], r[6].day, str(r[7]), r[8]) for r in at_once} == {
        ("E1", "FULL-TIME", None, 1, "2026-01-03", False), ("E1", "FULL-TIME", D(2026, 1, 4), 4, "9999-12-31", True),
        ("E2", "INTERN", None, 2, "9999-12-31", True)}
    history = None
    for day in range(1, 6):
        history = staffing.employee_history(states.where(F.col("drop_date") == D(2026, 1, day)), history)
    assert {tuple(r) for r in history.collect()} == at_once


def test_systems_are_compared_person_by_person(spark):
    roster = spark.createDataFrame(
        [(" a", "P1", ""), ("A", "P2", None), ("B", "P1", "2026-01-09"), ("C", "P1", "2026-01-10"), ("D", "P1", ""), ("E", None, "")],
        "employee_id string, position_id string, termination_date string")
    held = usable(spark, [("A", "P1", None, "2026-01-01", "2026-01-10"), ("B", "P1", None, "2026-01-10", "2026-01-10"),
                          ("C", "P1", None, "2026-01-01", "9999-12-31"), ("D", "P2", None, "2026-01-01", "9999-12-31"), ("E", "P9", None, "2026-01-01", "2026-01-09")])
    day = spark.createDataFrame([(D(2026, 1, 10),)], "on_date date")
    assert {r.employee_id: r.status for r in staffing.reconcile_seats(roster, held, day).collect()} == {
        "A": "partial", "B": "allocation_only", "C": "match", "D": "different"}
