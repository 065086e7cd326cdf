"""The four seat measures of the dashboard, sliced by any columns.

* ``total_headcount``: distinct non-NULL ``employee_id``;
* ``double_filled``: distinct ``position_id`` having a row with ``is_overlap``;
* ``vacant_seats``: distinct ``position_id`` having a row with NULL ``employee_id``;
* ``total_positions``: distinct ``position_id``.

They are distinct counts, so every slice is recomputed from rows and never
summed from finer slices. Each row counts for its seat and for its employee, so
one aggregation per group and id serves all four, without an ``Expand`` for each.
Hardly any rows have a person in common before they are shuffled, so they are
dealt out first and aggregated once, in tasks that are small enough for memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["total_headcount", "double_filled", "vacant_seats", "total_positions"]


#: Values that share one number in :func:`seat_measures_by_value`.
_BITS = 63
#: Tasks that share the occupants of one seat in :func:`seat_measures`.
_SHARES = 4


def _seat_counts() -> list:
    known = F.col("position_id").isNotNull()
    return [F.count_if(known & F.col("overlap")).alias("double_filled"), F.count_if(known & F.col("vacant")).alias("vacant_seats"),
            F.count_if(known).alias("total_positions")]


def seat_measures(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four measures per distinct value of ``by`` (NULL its own group).

    ``rows`` needs ``position_id``, ``employee_id`` and ``is_overlap``. With
    no ``by`` the result is exactly one row.
    """
    text, no, all_of_it = F.lit(None).cast("string"), F.lit(False), F.lit(0).cast("bigint")
    seat = F.struct(F.col("position_id").alias("position_id"), text.alias("person"), F.pmod(F.xxhash64("employee_id"), F.lit(_SHARES)).alias("share"),
                    F.coalesce("is_overlap", no).alias("overlap"), F.col("employee_id").isNull().alias("vacant"))
    person = F.struct(text.alias("position_id"), F.col("employee_id").alias("person"), all_of_it.alias("share"), no.alias("overlap"), no.alias("vacant"))
    ids = [*by, "position_id", "person", "share"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(*by, F.inline(F.array(seat, person))).repartition(tasks, *ids).groupBy(*ids).agg(
        F.max("overlap").alias("overlap"), F.max("vacant").alias("vacant"))
    seats = found.groupBy(*by, "position_id").agg(
        F.count("person").alias("people"), F.max("overlap").alias("overlap"), F.max("vacant").alias("vacant"))
    return seats.groupBy(*by).agg(F.coalesce(F.sum("people"), F.lit(0)).cast("bigint").alias("total_headcount"), *_seat_counts())


def seat_measures_by_value(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The four measures per value of something a seat can have several of.

    ``values`` has ``position_id`` and ``column``; seats without any count under
    NULL. The values are numbered, and a set of them is held as bits of a few
    numbers. So a pooled seat's occupants are not repeated for each value, only
    the number of people with equal bits is.
    """
    values = values.select("position_id", column).distinct()
    numbers = values.select(column).where(F.col(column).isNotNull()).distinct().withColumn(
        "number", F.row_number().over(Window.orderBy(column)))
    numbered = values.join(F.broadcast(numbers), column, "left").withColumn("number", F.coalesce("number", F.lit(0)))
    of_seat = numbered.groupBy("position_id", F.floor(F.col("number") / _BITS).cast("int").alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, number % {_BITS})")).alias("bits"))
    people = rows.where(F.col("employee_id").isNotNull()).select("position_id", "employee_id").join(
        of_seat, "position_id", "left").groupBy("employee_id", F.coalesce("part", F.lit(0)).alias("part")).agg(
        F.bit_or(F.coalesce("bits", F.lit(1).cast("bigint"))).alias("bits"))
    alike = people.groupBy("part", "bits").agg(F.count("*").alias("n"))
    heads = alike.select("part", "bits", "n", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))).alias("bit")).where(
        F.expr("getbit(bits, bit) = 1")).groupBy((F.col("part") * _BITS + F.col("bit")).alias("number")).agg(F.sum("n").alias("heads"))

    seats = rows.groupBy("position_id").agg(
        F.max(F.coalesce("is_overlap", F.lit(False))).alias("overlap"), F.max(F.col("employee_id").isNull()).alias("vacant"))
    counts = seats.join(numbered, "position_id", "left").groupBy(F.coalesce("number", F.lit(0)).alias("number")).agg(
        F.first(column, ignorenulls=True).alias(column), *_seat_counts())
    return counts.join(heads, "number", "left").select(
        column, F.coalesce("heads", F.lit(0)).cast("bigint").alias("total_headcount"), *MEASURES[1:])


def approx_headcount(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimated distinct non-NULL ``employee_id`` per group.

    One HyperLogLog sketch per group; partial sketches merge across
    partitions, so any number of people costs one pass and a tiny shuffle.
    The standard error is below 1%; small groups come out exact.
    """
    sketch = F.hll_sketch_agg("employee_id", F.lit(14))
    return rows.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_headcount"))
