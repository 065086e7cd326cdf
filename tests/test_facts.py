"""Occupancy events, headcount sketches and incremental loads on rows made here."""

import datetime as dt
import json

from seatwise.operators.measures import approx_headcount, seat_measures_by_value
from seatwise.plans.warehouse import fact_position_occupancy_event
from seatwise.sources.store import TableStore

RUN = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def test_event_without_id_is_one_real_candidate(spark):
    roster = spark.createDataFrame(
        [("E1", "P9", None), ("E2", "P1", None), ("E3", "P5", None)],
        "employee_id string, position_id string, hire_date date").selectExpr("*", "'FULL-TIME' as employee_type")
    positions = spark.createDataFrame([(f"P{i}", f"sk{i}", True) for i in (1, 5, 9)],
                                      "position_id string, position_sk string, is_current boolean")
    people = spark.createDataFrame([("E1", "b", True), ("E2", "c", True), ("E3", "a", True)],
                                   "employee_id string, employee_sk string, is_current boolean")
    (row,) = fact_position_occupancy_event(roster, positions, people, RUN).collect()
    assert (row.event_id, row.employee_sk, row.position_id) == (None, "a", "P5")
    assert json.loads(row.new_value) == {"employee_id": "E3", "position_id": "P5"}


def test_headcount_sketch_serves_groups_of_every_size(spark):
    sizes = {"none": 0, "small": 14, "medium": 6_000, "large": 50_000}
    rows = spark.createDataFrame([(k, None) for k in sizes], "department_id string, employee_id string")
    for k, n in sizes.items():
        rows = rows.union(spark.range(n).selectExpr(f"'{k}'", "concat('E', id)"))
    found = {r.department_id: r.approx_headcount for r in approx_headcount(rows, ["department_id"]).collect()}
    assert set(found) == set(sizes)
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in sizes.items())


def test_second_load_leaves_earlier_files_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.upsert("t", spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), "k")
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    merged = store.upsert("t", spark.createDataFrame([("b", 2), ("c", None)], "k string, v int"), "k")
    assert {tuple(r) for r in merged.collect()} == {("a", 1), ("b", 2), ("c", None)}
    assert before and all(f.stat().st_mtime_ns == t for f, t in before.items())

    earlier = set((tmp_path / "t").rglob("*.parquet"))
    assert {tuple(r) for r in store.merge("t", "k").collect()} == {("a", 1), ("b", 2), ("c", None)}
    opened = {f.removeprefix("file://") for f in store.newest("t", "k").inputFiles()}
    assert opened and not opened & {str(f) for f in earlier}
    after = store.upsert("t", spark.createDataFrame([("a", 3)], "k string, v int"), "k")
    assert {tuple(r) for r in after.collect()} == {("a", 3), ("b", 2), ("c", None)}


def test_pooled_seat_counts_once_in_each_of_many_months(spark):
    people = spark.range(500).selectExpr("'pool' as position_id", "concat('E', id) as employee_id", "true as is_overlap")
    alone = spark.createDataFrame([("desk", "E1", False), ("empty", None, None), (None, "X", False)],
                                  "position_id string, employee_id string, is_overlap boolean")
    months = spark.range(200).selectExpr("'pool' as position_id", "add_months(date'2010-01-01', int(id)) as month").union(
        spark.sql("select 'desk', date'2010-03-01' union all select 'pool', null"))
    found = seat_measures_by_value(people.union(alone), months, "month")
    rows = {str(r.month): tuple(r)[1:] for r in found.collect()}
    assert len(rows) == 201 and rows.pop("2010-03-01") == (500, 1, 0, 2)
    assert rows.pop("None") == (501, 1, 1, 2)
    assert set(rows.values()) == {(500, 1, 0, 1)}
