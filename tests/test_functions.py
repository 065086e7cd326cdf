import datetime as dt
import decimal

from pyspark.sql import functions as F

from seatwise.functions import iso_date, open_end_date, proper_case, safe_factor, surrogate_key
from seatwise.plans.warehouse import dim_date


def test_surrogate_key_values(spark):
    rows = spark.createDataFrame(
        [("POS-1001", dt.date(2025, 1, 1)), (None, None)], "k string, d date"
    ).select(surrogate_key(F.col("k"), F.col("d")).alias("sk")).collect()
    assert [r.sk for r in rows] == ["c6ac5802bb893c6ae4ebd13aa99f32fc", "336d5ebc5436534e61d16e63ddfca327"]


def test_proper_case_keeps_delimiters(spark):
    values = ["AI/ML", "o'brien-SMITH", "(vp) eng", "josé núñez", "---", "", None, "  padded  NAME "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.p for r in df.select(proper_case(F.col("s")).alias("p")).collect()]
    assert got == ["Ai/Ml", "O'Brien-Smith", "(Vp) Eng", "José Núñez", "---", "", None, "  Padded  Name "]


def test_safe_factor_and_dates(spark):
    df = spark.createDataFrame(
        [("10.0", "2026-13-45"), ("0.255", "15/01/2027"), ("", "2026-02-28"), ("half", "2026"), ("1.0", " 2026-01-01")],
        "f string, d string",
    )
    got = df.select(safe_factor(F.col("f")).alias("f"), iso_date(F.col("d")).alias("d")).collect()
    assert [r.f for r in got] == [None, decimal.Decimal("0.26"), None, None, decimal.Decimal("1.00")]
    assert [r.d for r in got] == [None, None, dt.date(2026, 2, 28), None, None]


def test_open_end(spark):
    df = spark.createDataFrame([("",), (None,), ("2024-03-31",)], "e string")
    got = [r.e for r in df.select(open_end_date(F.col("e")).alias("e")).collect()]
    assert got == [dt.date(9999, 12, 31), dt.date(9999, 12, 31), dt.date(2024, 3, 31)]


def test_calendar_is_complete_and_weeks_are_sunday_first(spark):
    cal = dim_date(spark, dt.date(2020, 1, 1), dt.date(2034, 12, 31))
    rows = cal.select("full_date", "week_of_year", "day_of_week", "is_weekend", "is_quarter_end").collect()
    assert len(rows) == 5479
    days = {r.full_date: r for r in rows}
    assert dt.date(2024, 12, 31) in days
    for d, r in days.items():
        assert r.week_of_year == int(d.strftime("%U"))
        assert r.day_of_week == d.isoweekday()
        assert r.is_weekend == (d.isoweekday() >= 6)
    assert days[dt.date(2026, 3, 31)].is_quarter_end and not days[dt.date(2026, 4, 30)].is_quarter_end
