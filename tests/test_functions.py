import datetime
from decimal import Decimal

from gatekeep.functions import (
    bag_key,
    cell_int,
    clock_window,
    name_key,
    parse_checkin,
    parse_checkin_sql,
    parse_price,
    parse_shift_bound,
    weekday_name,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_checkin_times(spark):
    got = one_col(
        spark,
        ["Jun 19, 2026 9:05 AM", "jun 19, 2026 9:05 pm", " Jun 19, 2026  9:05 AM ", "Jun 19, 2026 12:05 AM", "pending", None],
        parse_checkin,
    )
    assert got == [
        datetime.datetime(2026, 6, 19, 9, 5),
        datetime.datetime(2026, 6, 19, 21, 5),
        datetime.datetime(2026, 6, 19, 9, 5),
        datetime.datetime(2026, 6, 19, 0, 5),
        None,
        None,
    ]


def test_weekday(spark):
    got = one_col(spark, ["Jun 19, 2026 9:05 AM", None], lambda c: weekday_name(parse_checkin_sql(c)))
    assert got == ["friday", None]


def test_bag_keys(spark):
    got = one_col(spark, ["100123", " 100123 ", "100123.0", "7.00", "", "  ", None, "A-7"], bag_key)
    assert got == ["100123", "100123", "100123", "7", None, None, None, "A-7"]


def test_sheet_cells(spark):
    got = one_col(spark, ["12", " 12 ", "12.0", "12.5", "-3.9", "n/a", "", None, "1e3"], cell_int)
    assert got == [12, 12, 12, 12, -3, 0, 0, 0, 1000]


def test_prices(spark):
    got = one_col(spark, ["$1,250.00", " $95.00 ", "Free", "N/A", None, "$0.00"], parse_price)
    assert got == [Decimal("1250.00"), Decimal("95.00"), None, None, None, Decimal("0.00")]


def test_name_key_strips_unicode_space(spark):
    # U+00A0 and U+3000 are white space that Spark's trim() keeps.
    got = one_col(spark, [" Ana Z　", "ANA z"], name_key)
    assert got == ["ana z", "ana z"]


def test_shift_bounds_all_formats(spark):
    rows = [
        ("2026-06-19", "14:00"),
        ("6/19/2026", "2:00 PM"),
        ("Jun 19, 2026", "14:00:00"),
        ("2026-06-19", "later"),
        (None, "14:00"),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_shift_bound("d", "t")).collect()]
    want = datetime.datetime(2026, 6, 19, 14, 0)
    assert got == [want, want, want, None, None]


def test_clock_window_overnight_and_defaults(spark):
    rows = [
        ("2026-06-19", "22:00", "06:00"),
        ("2026-06-19", "later", "12:00"),
        ("2026-06-19", "09:00", "TBD"),
        ("someday", "09:00", "12:00"),
    ]
    df = spark.createDataFrame(rows, "d string, s string, e string")
    start, end = clock_window("d", "s", "e")
    got = [(r[0], r[1]) for r in df.select(start, end).collect()]
    d = datetime.datetime
    assert got == [
        (d(2026, 6, 19, 22, 0), d(2026, 6, 20, 6, 0)),
        (d(2026, 6, 19, 0, 0), d(2026, 6, 19, 12, 0)),
        (d(2026, 6, 19, 9, 0), d(2026, 6, 19, 23, 59)),
        (None, None),
    ]
