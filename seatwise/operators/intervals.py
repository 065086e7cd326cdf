"""Closed date intervals: coverage sweeps, islands and overlap detection.

Assignments are closed intervals ``[start, end]`` of days, both ends
included. Seat questions (who overlaps, how many hold a seat on a day, when
is a seat empty) are answered with sweeps instead of pairwise range joins:

1. every interval emits ``+1`` on its first day and ``-1`` on the day after
   its last day;
2. the events are summed per ``(key, day)`` - a partial aggregation, so a
   pooled seat holding millions of allocations shrinks to at most one row per
   distinct boundary day before anything is shuffled;
3. a running sum over days per key gives the coverage between boundaries.

Days are handled as int day numbers, so ``9999-12-31 + 1`` stays
representable. Step 3 is a window per key, but its input is bounded by the
number of distinct days, not by the number of intervals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions import day_number, from_day_number, open_end_date

_UNBOUNDED = Window.unboundedPreceding


def _day(d: dt.date) -> Column:
    return day_number(F.lit(d))


def usable_allocations(stg_allocations: DataFrame) -> DataFrame:
    """Staged allocations that describe a real stay in a seat.

    Keeps rows with a position, an employee and a start whose end (open when
    NULL or '') does not precede the start; repeated rows stay. Adds
    ``assignment_end_date`` and the int day numbers ``s`` and ``e``.
    """
    cols = [c for c in stg_allocations.columns if c != "_loaded_at"]
    end = open_end_date(F.col("assignment_end"))
    return (
        stg_allocations.select(*cols)
        .where(F.col("position_id").isNotNull() & F.col("employee_id").isNotNull() & F.col("assignment_start").isNotNull())
        .withColumn("assignment_end_date", end)
        .where(F.col("assignment_end_date").isNotNull() & (F.col("assignment_end_date") >= F.col("assignment_start")))
        .withColumn("s", day_number(F.col("assignment_start")))
        .withColumn("e", day_number(F.col("assignment_end_date")))
    )


def islands(intervals: DataFrame, keys: Sequence[str], s: str = "s", e: str = "e") -> DataFrame:
    """Maximal runs of days covered by at least one interval, per key.

    Overlapping and adjacent intervals of one key merge. Input rows need
    ``s <= e`` (int day numbers). Returns ``keys + [s, e]``.
    """
    keys = list(keys)
    events = intervals.select(*keys, F.col(s).alias("day"), F.lit(1).alias("d")).unionByName(
        intervals.select(*keys, (F.col(e) + 1).alias("day"), F.lit(-1).alias("d"))
    )
    per_day = events.groupBy(*keys, "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("day")
    profile = per_day.select(
        *keys,
        "day",
        F.sum("d").over(w.rowsBetween(_UNBOUNDED, 0)).alias("n"),
        F.lead("day").over(w).alias("next_day"),
    )
    prev_n = F.lag("n", 1, 0).over(w)
    flagged = profile.withColumn("starts", ((F.col("n") > 0) & (prev_n == 0)).cast("int"))
    numbered = flagged.withColumn("island", F.sum("starts").over(w.rowsBetween(_UNBOUNDED, 0)))
    return (
        numbered.where(F.col("n") > 0)
        .groupBy(*keys, "island")
        .agg(F.min("day").alias(s), (F.max("next_day") - 1).alias(e))
        .drop("island")
    )


def coverage_profile(
    intervals: DataFrame,
    keys: Sequence[str],
    points: DataFrame | None = None,
    s: str = "s",
    e: str = "e",
) -> DataFrame:
    """Number of covering intervals between boundary days, per key.

    Returns ``keys, day, next_day, c``: ``c`` intervals cover every day of
    ``[day, next_day - 1]`` (``next_day`` NULL after the last boundary, where
    ``c`` is 0). ``points`` (``keys + [day]``) adds boundaries without
    changing coverage, so that those days can be looked up by equality.
    """
    keys = list(keys)
    events = intervals.select(*keys, F.col(s).alias("day"), F.lit(1).alias("d")).unionByName(
        intervals.select(*keys, (F.col(e) + 1).alias("day"), F.lit(-1).alias("d"))
    )
    if points is not None:
        events = events.unionByName(points.select(*keys, "day", F.lit(0).alias("d")))
    per_day = events.groupBy(*keys, "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("day")
    return per_day.select(
        *keys,
        "day",
        F.lead("day").over(w).alias("next_day"),
        F.sum("d").over(w.rowsBetween(_UNBOUNDED, 0)).alias("c"),
    )


def distinct_member_profile(
    intervals: DataFrame, keys: Sequence[str], member: str, points: DataFrame | None = None
) -> DataFrame:
    """Coverage counted in distinct members (e.g. distinct employees per seat).

    Each member's intervals are merged into islands first, so a member
    holding a seat twice on one day counts once.
    """
    keys = list(keys)
    member_islands = islands(intervals, keys + [member])
    return coverage_profile(member_islands, keys, points)


def two_latest_ends(rows: DataFrame) -> DataFrame:
    """For each end day of a group's intervals: who stays longest of those that
    started by then.

    ``rows`` has ``g`` (group), ``m`` (member), ``s`` and ``e`` (start and end).
    Returns one row per distinct ``(g, e)``, its day as ``until``: the greatest
    end among rows starting on or before that day (``last_end``, held by
    ``last_member``) and the greatest end of any other member (``next_end``).

    At most two rows per group and day reach the running windows, however many
    intervals a pooled seat has. The runner-up is the greatest of all rows that
    lost to another member's, since a lead only passes to a greater end.
    """
    known = rows.where(F.col("g").isNotNull() & F.col("m").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    per_member = known.groupBy("g", F.col("s").alias("day"), "m").agg(F.max("e").alias("e"))
    longest = Window.partitionBy("g", "day").orderBy(F.col("e").desc(), "m")
    stays = per_member.withColumn("rank", F.row_number().over(longest)).where("rank <= 2").select(
        "g", "day", F.struct("e", "m").alias("stay"))
    read_at = known.select("g", F.col("e").alias("day")).distinct().withColumn("stay", F.lit(None).cast(stays.schema["stay"].dataType))

    in_order = Window.partitionBy("g").orderBy("day", F.isnull("stay"), "stay")
    so_far = in_order.rowsBetween(_UNBOUNDED, 0)
    led = stays.unionByName(read_at).withColumn("best", F.max("stay").over(so_far))
    lost = led.withColumn("lost", F.least("stay", F.lag("best").over(in_order)))
    lost = lost.withColumn("lost_end", F.when(F.col("lost.m") != F.col("best.m"), F.col("lost.e")))
    return lost.withColumn("next_end", F.max("lost_end").over(so_far)).where(F.isnull("stay")).select(
        "g", F.col("day").alias("until"), F.col("best.e").alias("last_end"), F.col("best.m").alias("last_member"), "next_end")


#: Rows of a group that are compared with one another directly.
_FEW = 200


def with_overlap_flag(
    rows: DataFrame,
    group: str = "position_id",
    member: str = "employee_id",
    start: str = "assignment_start",
    end: str = "assignment_end_date",
) -> DataFrame:
    """``rows`` with ``is_overlap``: whether another member shares a day.

    A row ``a`` overlaps when some row ``b`` has the same non-NULL ``group``,
    a different non-NULL ``member`` and ``b.start <= a.end and b.end >=
    a.start`` (one shared day counts, adjacent does not). Rows whose end
    precedes their start follow the same rule.
    """
    return reduce(DataFrame.unionByName, overlap_parts(rows, group, member, start, end))


def overlap_parts(rows: DataFrame, group: str = "position_id", member: str = "employee_id",
                  start: str = "assignment_start", end: str = "assignment_end_date") -> list[DataFrame]:
    """:func:`with_overlap_flag` in parts that have no group in common.

    The rows of an ordinary group meet in one task and are compared there, after
    a single shuffle; what follows per group needs no other. Pooled groups
    spread over many tasks by their days. Rows without a group come last.

    Ids compress well, so rows take many times the memory of their shuffled
    bytes. The number of tasks is therefore named: adaptive execution would merge
    them by bytes until their rows no longer fit in memory.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.where(F.col(group).isNotNull())
    pooled = F.broadcast(grouped.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") > _FEW).select(group))
    around = F.collect_list(F.struct(F.col(member).alias("m"), F.col(start).alias("s"), F.col(end).alias("e"))).over(
        Window.partitionBy(group))
    shares = F.exists(around, lambda o: (o["m"] != F.col(member)) & (o["s"] <= F.col(end)) & (o["e"] >= F.col(start)))
    return [
        grouped.join(pooled, group, "left_anti").repartition(tasks, group).select(*rows.columns, F.coalesce(shares, F.lit(False)).alias("is_overlap")),
        _pooled_overlap(grouped.join(pooled, group, "left_semi").select(*rows.columns), group, member, start, end),
        rows.where(F.col(group).isNull()).withColumn("is_overlap", F.lit(False)),
    ]


def _pooled_overlap(rows: DataFrame, group: str, member: str, start: str, end: str) -> DataFrame:
    """The overlap flag without comparing rows: of the other members' rows
    starting by a row's end, the greatest end reaches its start; see
    :func:`two_latest_ends`."""
    ends = two_latest_ends(rows.select(
        F.col(group).alias("g"), F.col(member).alias("m"), F.col(start).alias("s"), F.col(end).alias("e")))
    others_end = F.when(F.col("last_member") != F.col(member), F.col("last_end")).otherwise(F.col("next_end"))
    overlap = F.col(member).isNotNull() & (others_end >= F.col(start))
    joined = rows.join(ends, (F.col(group) == F.col("g")) & (F.col(end) == F.col("until")), "left")
    return joined.select(*(rows[c] for c in rows.columns), F.coalesce(overlap, F.lit(False)).alias("is_overlap"))


def double_fill_days(usable: DataFrame, as_of: dt.date) -> DataFrame:
    """Per seat: peak distinct holders, days with two or more, first such day.

    Only days up to ``as_of`` count; a seat is reported when one of its
    usable allocations starts on or before ``as_of``.
    """
    limit = _day(as_of)
    seats = usable.where(F.col("s") <= limit).select("position_id").distinct()
    profile = distinct_member_profile(usable.where(F.col("s") <= limit), ["position_id"], "employee_id")
    seg = profile.where(F.col("day") <= limit).select(
        "position_id",
        "day",
        "c",
        (F.least(F.coalesce(F.col("next_day") - 1, limit), limit) - F.col("day") + 1).alias("length"),
    )
    stats = seg.groupBy("position_id").agg(
        F.max("c").cast("bigint").alias("max_occupants"),
        F.sum(F.when(F.col("c") >= 2, F.col("length")).otherwise(0)).cast("bigint").alias("double_fill_days"),
        F.min(F.when(F.col("c") >= 2, F.col("day"))).alias("first_day"),
    )
    return seats.join(stats, "position_id", "left").select(
        "position_id",
        F.coalesce("max_occupants", F.lit(0).cast("bigint")).alias("max_occupants"),
        F.coalesce("double_fill_days", F.lit(0).cast("bigint")).alias("double_fill_days"),
        from_day_number(F.col("first_day")).alias("first_double_fill"),
    )


def vacancy_spans(seats: DataFrame, usable: DataFrame, window_from: dt.date, window_to: dt.date) -> DataFrame:
    """Maximal runs of days in ``[window_from, window_to]`` when nobody holds
    a listed seat. ``seats`` has one ``position_id`` per listed seat."""
    lo, hi = _day(window_from), _day(window_to)
    clipped = (
        usable.join(seats, "position_id", "left_semi")
        .where((F.col("s") <= hi) & (F.col("e") >= lo))
        .select("position_id", F.greatest("s", lo).alias("s"), F.least("e", hi).alias("e"))
    )
    bounds = seats.select("position_id", lo.alias("day")).unionByName(seats.select("position_id", (hi + 1).alias("day")))
    profile = coverage_profile(clipped, ["position_id"], bounds).where(F.col("day") <= hi)
    w = Window.partitionBy("position_id").orderBy("day")
    vacant = F.col("c") == 0
    changes = (vacant != F.coalesce(F.lag(vacant).over(w), ~vacant)).cast("int")
    runs = profile.withColumn("vacant", vacant).withColumn("run", F.sum(changes).over(w.rowsBetween(_UNBOUNDED, 0)))
    spans = (
        runs.where("vacant")
        .groupBy("position_id", "run")
        .agg(F.min("day").alias("f"), (F.max("next_day") - 1).alias("t"))
    )
    return spans.select(
        "position_id",
        from_day_number(F.col("f")).alias("vacant_from"),
        from_day_number(F.col("t")).alias("vacant_to"),
        (F.col("t") - F.col("f") + 1).cast("bigint").alias("vacant_days"),
    )


def seat_turnover(usable: DataFrame) -> DataFrame:
    """Per seat: distinct holders, changes of holder, and the median number of
    days the seat stood empty between them.

    A stint is a run of days on which one employee held the seat. Stints are
    compared with the one before them within short periods, and each period
    with the summary of those before it, so that a pooled seat's stints spread
    over many tasks.
    """
    stints = islands(usable, ["position_id", "employee_id"]).withColumn("period", F.floor(F.col("s") / 31))
    periods = stints.groupBy("position_id", "period").agg(
        F.max(F.struct("s", "e", "employee_id")).alias("last"), F.max("e").alias("until"))
    earlier = Window.partitionBy("position_id").orderBy("period")
    carried = periods.select(
        "position_id", "period", F.lag("last.employee_id").over(earlier).alias("carried_holder"),
        F.max("until").over(earlier.rowsBetween(_UNBOUNDED, -1)).alias("carried_until"))
    within = Window.partitionBy("position_id", "period").orderBy("s", "e", "employee_id")
    compared = stints.join(carried, ["position_id", "period"]).select(
        "position_id", "employee_id", "s",
        F.coalesce(F.lag("employee_id").over(within), "carried_holder").alias("previous"),
        F.greatest(F.max("e").over(within.rowsBetween(_UNBOUNDED, -1)), "carried_until").alias("until"))
    gap = F.when(F.col("previous") != F.col("employee_id"), F.greatest(F.col("s") - F.col("until") - 1, F.lit(0)))
    return compared.withColumn("gap", gap).groupBy("position_id").agg(
        F.count_distinct("employee_id").alias("holders"), F.count("gap").alias("holder_changes"),
        F.median("gap").alias("median_gap_days"))


def overallocated_spans(usable: DataFrame) -> DataFrame:
    """Runs of days on which an employee's shares add up to more than one job.

    Repeated allocations count once and a missing share adds nothing.
    """
    shares = usable.select("employee_id", "position_id", "s", "e", "allocation_factor").distinct()
    share = F.coalesce("allocation_factor", F.lit(0).cast("decimal(3,2)"))
    events = shares.select("employee_id", F.col("s").alias("day"), share.alias("d")).unionByName(
        shares.select("employee_id", (F.col("e") + 1).alias("day"), (-share).alias("d")))
    w = Window.partitionBy("employee_id").orderBy("day")
    load = events.groupBy("employee_id", "day").agg(F.sum("d").alias("d")).select(
        "employee_id", "day", F.lead("day").over(w).alias("next_day"), F.sum("d").over(w.rowsBetween(_UNBOUNDED, 0)).alias("load"))
    begins = (F.col("load") > 1) & (F.lag("load", 1, 0).over(w) <= 1)
    runs = load.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(w.rowsBetween(_UNBOUNDED, 0)))
    return runs.where("load > 1").groupBy("employee_id", "run").agg(
        F.min("day").alias("f"), F.max("next_day").alias("t"), F.max("load").alias("peak")
    ).select("employee_id", from_day_number(F.col("f")).alias("overallocated_from"),
             from_day_number(F.col("t") - 1).alias("overallocated_to"), F.col("peak").cast("decimal(13,2)").alias("peak_load"))


def overlapping_counts(queries: DataFrame, usable: DataFrame, key: str = "position_id") -> DataFrame:
    """For each query interval (``key, qs, qe`` as day numbers, ``qs <= qe``),
    how many usable intervals of its key share at least one day with it.

    Counted as ``#(start <= qe) - #(end < qs)`` from running start and end
    counts per key, looked up by equality at the query's days.
    """
    events = (
        usable.select(key, F.col("s").alias("day"), F.lit(1).alias("ds"), F.lit(0).alias("de"))
        .unionByName(usable.select(key, F.col("e").alias("day"), F.lit(0).alias("ds"), F.lit(1).alias("de")))
        .unionByName(queries.select(key, F.col("qe").alias("day"), F.lit(0).alias("ds"), F.lit(0).alias("de")))
        .unionByName(queries.select(key, (F.col("qs") - 1).alias("day"), F.lit(0).alias("ds"), F.lit(0).alias("de")))
    )
    per_day = events.groupBy(key, "day").agg(F.sum("ds").alias("ds"), F.sum("de").alias("de"))
    w = Window.partitionBy(key).orderBy("day").rowsBetween(_UNBOUNDED, 0)
    running = per_day.select(key, "day", F.sum("ds").over(w).alias("starts"), F.sum("de").over(w).alias("ends"))
    started = running.select(key, F.col("day").alias("qe"), "starts")
    ended = running.select(key, (F.col("day") + 1).alias("qs"), "ends")
    return queries.join(started, [key, "qe"], "left").join(ended, [key, "qs"], "left").withColumn(
        "overlapping", F.coalesce(F.col("starts"), F.lit(0)) - F.coalesce(F.col("ends"), F.lit(0))
    ).drop("starts", "ends")
