"""Interval sweeps against brute-force pairwise and day-by-day versions."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatwise.operators import intervals
from seatwise.operators.measures import seat_measures
from seatwise.plans import analytics
from seatwise.plans.model import WorkforceModel
from seatwise.sources.tables import RawTables

D = dt.date
OPEN = D(9999, 12, 31)


def brute_overlap(rows):
    out = []
    for g, m, s, e in rows:
        hit = False
        if g is not None and m is not None and s is not None and e is not None:
            for g2, m2, s2, e2 in rows:
                if g2 == g and m2 is not None and m2 != m and s2 is not None and e2 is not None and s2 <= e and e2 >= s:
                    hit = True
                    break
        out.append(hit)
    return out


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    base = D(2024, 1, 1)
    rows = []
    for _ in range(n):
        g = rnd.choice(["P1", "P1", "P1", "P2", "P3", None])
        m = rnd.choice(["A", "B", "C", "D", "E", None])
        s = base + dt.timedelta(days=rnd.randint(0, 120))
        kind = rnd.random()
        if kind < 0.1:
            e = OPEN
        elif kind < 0.2:
            e = s - dt.timedelta(days=rnd.randint(1, 20))  # reversed: end before start
        else:
            e = s + dt.timedelta(days=rnd.randint(0, 30))
        if rnd.random() < 0.03:
            s = None
        rows.append((g, m, s, e))
    rows += rows[:10]  # exact repeats
    return rows


def test_fixture_overlap_cases(spark):
    rows = [
        ("P1", "A", D(2024, 1, 1), D(2024, 3, 31)),
        ("P1", "B", D(2024, 3, 31), D(2024, 6, 30)),
        ("P1", "C", D(2024, 7, 1), OPEN),
        ("P2", "A", D(2024, 1, 1), OPEN),
        ("P2", "A", D(2024, 2, 1), D(2024, 2, 10)),
        ("P3", "D", D(2024, 1, 1), OPEN),
        ("P3", "X", D(2030, 1, 1), D(2030, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "position_id string, employee_id string, assignment_start date, assignment_end_date date")
    got = [r.is_overlap for r in intervals.with_overlap_flag(df).orderBy("position_id", "employee_id", "assignment_start").collect()]
    assert got == [True, True, False, False, False, True, True]


def test_overlap_matches_pairwise_definition(spark):
    for seed in range(3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, "position_id string, employee_id string, assignment_start date, assignment_end_date date")
        got = {}
        for r in intervals.with_overlap_flag(df).collect():
            got.setdefault((r.position_id, r.employee_id, r.assignment_start, r.assignment_end_date), set()).add(r.is_overlap)
        want = brute_overlap(rows)
        for row, w in zip(rows, want):
            assert got[row] == {w}, (seed, row)


@pytest.mark.parametrize("few", [0, 10**6])
def test_pooled_and_ordinary_seats_follow_the_same_rule(spark, monkeypatch, few):
    monkeypatch.setattr(intervals, "_FEW", few)
    rows = random_rows(7)
    df = spark.createDataFrame(rows, "position_id string, employee_id string, assignment_start date, assignment_end_date date")
    ordinary, pooled, seatless = (part.collect() for part in intervals.overlap_parts(df))
    assert (len(ordinary), len(pooled))[few == 0] == len(rows) - len(seatless)
    flags = {tuple(r)[:4]: r.is_overlap for r in ordinary + pooled + seatless}
    assert [flags[row] for row in rows] == brute_overlap(rows)


def test_ordinary_seats_are_shuffled_once(spark):
    df = spark.createDataFrame(random_rows(1), "position_id string, employee_id string, assignment_start date, assignment_end_date date")
    stays = intervals.overlap_parts(df)[0].groupBy("position_id", "employee_id").agg(F.max("is_overlap"))
    plan = stays._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one of them counts the rows of each seat


def _usable(spark, rows):
    df = spark.createDataFrame(
        [(m, None, g, None, "D1" if g != "P3" else None, None, s, "" if e == OPEN else e.isoformat()) for g, m, s, e in rows],
        "employee_id string, employee_name string, position_id string, position_title string, department_id string, "
        "allocation_factor decimal(3,2), assignment_start date, assignment_end string",
    )
    return intervals.usable_allocations(df)


def brute_days(rows, limit):
    """Per (position, day <= limit): set of employees covering it."""
    cover = {}
    for g, m, s, e in set(rows):
        if g is None or m is None or s is None or e < s:
            continue
        d = s
        while d <= min(e, limit):
            cover.setdefault((g, d), set()).add(m)
            d += dt.timedelta(days=1)
    return cover


def test_ordinary_seats_keep_their_number_of_tasks(spark):
    """Few bytes after compression are no reason to compare all seats in one task."""
    stays = spark.range(400).select(
        F.concat(F.lit("P"), F.col("id") % 100).alias("position_id"), F.concat(F.lit("E"), "id").alias("employee_id"),
        F.lit(dt.date(2024, 1, 1)).alias("assignment_start"), F.lit(dt.date(2024, 2, 1)).alias("assignment_end_date"))
    ordinary = intervals.overlap_parts(stays)[0]
    assert ordinary.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_measures_count_a_shared_seat_once(spark):
    """Also when its occupants are dealt out to several tasks."""
    rows = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, "P2").otherwise("P1").alias("position_id"), F.concat(F.lit("E"), F.col("id") % 50).alias("employee_id"),
        (F.col("id") == 1).alias("is_overlap"))
    assert tuple(seat_measures(rows).first()) == (50, 1, 0, 2)
    assert tuple(seat_measures(rows.limit(0)).first()) == (0, 0, 0, 0)


def test_double_fill_days_matches_day_by_day(spark):
    rows = random_rows(7)
    limit = D(2024, 4, 15)
    got = {r.position_id: r for r in intervals.double_fill_days(_usable(spark, rows), limit).collect()}
    cover = brute_days(rows, limit)
    seats = {g for g, m, s, e in rows if g and m and s and e >= s and s <= limit}
    assert set(got) == seats
    for g in seats:
        days = {d: len(v) for (p, d), v in cover.items() if p == g}
        doubles = sorted(d for d, n in days.items() if n >= 2)
        assert got[g].max_occupants == max(days.values())
        assert got[g].double_fill_days == len(doubles)
        assert got[g].first_double_fill == (doubles[0] if doubles else None)


def test_vacancy_spans_match_day_by_day(spark):
    rows = random_rows(11)
    lo, hi = D(2024, 1, 10), D(2024, 5, 1)
    seats = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P9",)], "position_id string")
    got = sorted((r.position_id, r.vacant_from, r.vacant_to, r.vacant_days)
                 for r in intervals.vacancy_spans(seats, _usable(spark, rows), lo, hi).collect())
    cover = brute_days(rows, hi)
    want = []
    for g in ["P1", "P2", "P3", "P9"]:
        run = None
        d = lo
        while d <= hi:
            empty = (g, d) not in cover
            if empty and run is None:
                run = d
            if not empty and run is not None:
                want.append((g, run, d - dt.timedelta(days=1), (d - run).days))
                run = None
            d += dt.timedelta(days=1)
        if run is not None:
            want.append((g, run, hi, (hi - run).days + 1))
    assert got == sorted(want)
    assert ("P9", lo, hi, (hi - lo).days + 1) in got


def test_overlapping_counts_match_pairwise(spark):
    rows = random_rows(5)
    usable = _usable(spark, rows)
    u_rows = [(r.position_id, r.s, r.e) for r in usable.collect()]
    rnd = random.Random(3)
    queries = [(rnd.choice(["P1", "P2", "P4"]), rnd.randint(19723, 19850)) for _ in range(60)]
    q = spark.createDataFrame([(g, s, s + rnd.randint(0, 40)) for g, s in queries], "position_id string, qs int, qe int")
    for r in intervals.overlapping_counts(q, usable).collect():
        want = sum(1 for g, s, e in u_rows if g == r.position_id and s <= r.qe and e >= r.qs)
        assert r.overlapping == want


def test_seat_turnover_matches_stint_by_stint(spark):
    rows = random_rows(13)
    rows += [("P8", "A", D(2024, 1, 1), D(2024, 1, 31)), ("P8", "A", D(2024, 2, 1), D(2024, 2, 9)),
             ("P8", "B", D(2024, 5, 1), OPEN), ("P9", "A", D(2024, 1, 1), OPEN)]
    usable = _usable(spark, rows)
    got = {r.position_id: tuple(r)[1:] for r in intervals.seat_turnover(usable).collect()}
    held = {}
    for r in usable.collect():
        held.setdefault((r.position_id, r.employee_id), []).append((r.s, r.e))
    stints = {}
    for (seat, person), spans in held.items():
        merged = []
        for s, e in sorted(spans):
            if merged and s <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        stints.setdefault(seat, []).extend((s, e, person) for s, e in merged)
    for seat, found in stints.items():
        found.sort()
        gaps = [max(0, b[0] - max(x[1] for x in found[:i + 1]) - 1)
                for i, (a, b) in enumerate(zip(found, found[1:])) if a[2] != b[2]]
        assert got[seat] == (len({p for _, _, p in found}), len(gaps), statistics.median(gaps) if gaps else None), seat
    assert set(got) == set(stints) and got["P8"] == (2, 1, 81.0)


def test_overallocated_spans(spark):
    day = lambda n: D(1970, 1, 1) + dt.timedelta(days=n)
    rows = [("A", "P1", 10, 20, "1.00"), ("A", "P1", 10, 20, "1.00"), ("A", "P2", 15, 30, "0.50"), ("A", "P3", 18, 18, "0.25"),
            ("A", "P4", 21, 25, "0.75"), ("A", "P5", 40, 50, None), ("B", "P1", 1, 9, "0.50"), ("B", "P2", 1, 9, "0.50")]
    df = spark.createDataFrame(rows, "employee_id string, position_id string, s int, e int, f string")
    found = intervals.overallocated_spans(df.withColumn("allocation_factor", F.col("f").cast("decimal(3,2)"))).collect()
    assert [tuple(r) for r in found] == [("A", day(15), day(25), Decimal("1.75"))]


def test_headcount_trend_agrees_with_single_days(spark, small_dir):
    model = WorkforceModel(RawTables(spark, small_dir))
    trend = analytics.headcount_trend(model, D(2023, 11, 15), D(2024, 3, 30)).collect()
    assert {r.month_end for r in trend} == {D(2023, 11, 30), D(2023, 12, 31), D(2024, 1, 31), D(2024, 2, 29)}
    single = {tuple(r) for r in analytics.headcount_as_of(model, D(2024, 2, 29)).collect()}
    assert {tuple(r)[1:] for r in trend if r.month_end == D(2024, 2, 29)} == single


def test_fixture_measures(spark):
    # Roster positions P1-P4 and employees A-D; X is an allocation to an
    # employee the roster does not know.
    rows = [
        ("P1", "A", True), ("P1", "B", True), ("P1", "C", False),
        ("P2", "A", False), ("P2", "A", False),
        ("P3", "D", True), ("P3", None, True),
        ("P4", None, None),
    ]
    df = spark.createDataFrame(rows, "position_id string, employee_id string, is_overlap boolean")
    r = seat_measures(df).collect()[0]
    assert (r.total_headcount, r.double_filled, r.vacant_seats, r.total_positions) == (4, 2, 2, 4)
    empty = seat_measures(df.where(F.lit(False))).collect()
    assert [tuple(x) for x in empty] == [(0, 0, 0, 0)]
