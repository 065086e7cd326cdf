from seatwise.functions.sql import register_sql_functions


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT surrogate_key('POS-1001', DATE'2025-01-01') AS a, surrogate_key(NULL, NULL) AS b, "
        "proper_case('o''brien-SMITH (vp) eng') AS c, proper_case(NULL) AS d, open_end_date('') AS e, "
        "open_end_date('2026-13-45') AS f"
    ).first()
    assert row.a == "c6ac5802bb893c6ae4ebd13aa99f32fc"
    assert row.b == "336d5ebc5436534e61d16e63ddfca327"
    assert row.c == "O'Brien-Smith (Vp) Eng"
    assert row.d is None
    assert str(row.e) == "9999-12-31" and row.f is None
