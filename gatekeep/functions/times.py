"""Time parsing rules.

All results are ``timestamp_ntz``: check-in and shift times are wall-clock
times at the venue.  Parsing goes through ``try_to_timestamp`` (lenient: a bad
cell is null) and a cast to NTZ; both steps use the session time zone, so the
wall-clock value survives unchanged.  Sessions configured by
:mod:`gatekeep.session` run in UTC, which has no daylight-saving gaps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekeep.config import CHECKIN_FORMAT, CLOCK_FORMAT, SHIFT_DATE_FORMATS, SHIFT_TIME_FORMATS
from gatekeep.functions.text import collapse_sql, sql_literal, strip_sql


def _try_ts(text: str, fmt: str) -> str:
    return f"CAST(try_to_timestamp({text}, {sql_literal(fmt)}) AS TIMESTAMP_NTZ)"


def parse_checkin_sql(e: str, fmt: str = CHECKIN_FORMAT) -> str:
    return _try_ts(collapse_sql(e), fmt)


def weekday_sql(ts: str) -> str:
    return f"lower(date_format({ts}, 'EEEE'))"


def parse_checkin(e: str, fmt: str = CHECKIN_FORMAT) -> Column:
    """'Jun 19, 2026 9:05 AM' -> timestamp; case and white-space runs ignored."""
    return F.expr(parse_checkin_sql(e, fmt))


def weekday_name(ts: str) -> Column:
    """Lower-case English weekday, e.g. 'friday'; null for a null time."""
    return F.expr(weekday_sql(ts))


def _bound_text_sql(date_cell: str, time_cell: str) -> str:
    return collapse_sql(f"concat({strip_sql(date_cell)}, ' ', {strip_sql(time_cell)})")


def _date_format_sql(date_cell: str) -> str:
    # '/' occurs only in M/d/yyyy and ',' only in MMM d, yyyy.
    d = strip_sql(date_cell)
    return f"(CASE WHEN instr({d}, '/') > 0 THEN 'M/d/yyyy' WHEN instr({d}, ',') > 0 THEN 'MMM d, yyyy' ELSE 'yyyy-M-d' END)"


def _time_format_sql(time_cell: str) -> str:
    # AM/PM occurs only in h:mm a, and two colons only in H:mm:ss.
    t = f"upper({strip_sql(time_cell)})"
    return (
        f"(CASE WHEN endswith({t}, 'AM') OR endswith({t}, 'PM') THEN 'h:mm a' "
        f"WHEN length({t}) - length(replace({t}, ':', '')) = 2 THEN 'H:mm:ss' ELSE 'H:mm' END)"
    )


def shift_bound_sql(
    date_cell: str,
    time_cell: str,
    date_formats: Iterable[str] = SHIFT_DATE_FORMATS,
    time_formats: Iterable[str] = SHIFT_TIME_FORMATS,
) -> str:
    """SQL text of a shift bound: the first (date, time) format pair that parses.

    With the default formats at most one pair can match a given text, and it
    is picked by cheap text tests, so each cell is parsed once with that
    format (a per-row format; shift rows are few) instead of up to nine
    times -- failed parses are costly, and nine parse branches would bloat
    every plan the expression is inlined into.
    """
    date_formats, time_formats = tuple(date_formats), tuple(time_formats)
    text = _bound_text_sql(date_cell, time_cell)
    if (date_formats, time_formats) == (SHIFT_DATE_FORMATS, SHIFT_TIME_FORMATS):
        fmt = f"concat({_date_format_sql(date_cell)}, ' ', {_time_format_sql(time_cell)})"
        parsed = f"CAST(try_to_timestamp({text}, {fmt}) AS TIMESTAMP_NTZ)"
    else:
        parsed = "coalesce(" + ", ".join(_try_ts(text, f"{d} {t}") for d in date_formats for t in time_formats) + ")"
    return f"(CASE WHEN {date_cell} IS NULL OR {time_cell} IS NULL THEN CAST(NULL AS TIMESTAMP_NTZ) ELSE {parsed} END)"


def parse_shift_bound(
    date_cell: str,
    time_cell: str,
    date_formats: Iterable[str] = SHIFT_DATE_FORMATS,
    time_formats: Iterable[str] = SHIFT_TIME_FORMATS,
) -> Column:
    """A shift bound from separate date and time-of-day cells: the first
    (date format, time format) pair that parses; null when none does."""
    return F.expr(shift_bound_sql(date_cell, time_cell, date_formats, time_formats))


def with_shift_bound(
    df: DataFrame,
    out: str,
    date_cell: str,
    time_cell: str,
    date_formats: Iterable[str] = SHIFT_DATE_FORMATS,
    time_formats: Iterable[str] = SHIFT_TIME_FORMATS,
) -> DataFrame:
    """Adds column ``out``: the bound parsed from ``date_cell`` and ``time_cell``."""
    return df.withColumn(out, parse_shift_bound(date_cell, time_cell, date_formats, time_formats))


def shift_date_sql(date_cell: str, date_formats: Iterable[str] = SHIFT_DATE_FORMATS) -> str:
    text = collapse_sql(date_cell)
    return "coalesce(" + ", ".join(f"to_date({_try_ts(text, d)})" for d in date_formats) + ")"


def parse_shift_date(date_cell: str, date_formats: Iterable[str] = SHIFT_DATE_FORMATS) -> Column:
    """A date cell in any accepted format, as a date; null when none parses."""
    return F.expr(shift_date_sql(date_cell, date_formats))


def clock_minutes_sql(cell: str, default: int, fmt: str = CLOCK_FORMAT) -> str:
    """Minutes after midnight of a clock-time cell; ``default`` when it does not parse."""
    t = _try_ts(strip_sql(cell), fmt)
    return f"coalesce(hour({t}) * 60 + minute({t}), {default})"


def clock_window_sql(
    date_cell: str,
    start_cell: str,
    end_cell: str,
    date_formats: Iterable[str] = SHIFT_DATE_FORMATS,
    clock_format: str = CLOCK_FORMAT,
) -> tuple[str, str]:
    day = f"CAST({shift_date_sql(date_cell, date_formats)} AS TIMESTAMP_NTZ)"
    start = f"({day} + make_dt_interval(0, 0, {clock_minutes_sql(start_cell, 0, clock_format)}))"
    end = f"({day} + make_dt_interval(0, 0, {clock_minutes_sql(end_cell, 23 * 60 + 59, clock_format)}))"
    end = f"(CASE WHEN {end} < {start} THEN {end} + INTERVAL 1 DAY ELSE {end} END)"
    return start, end


def clock_window(
    date_cell: str,
    start_cell: str,
    end_cell: str,
    date_formats: Iterable[str] = SHIFT_DATE_FORMATS,
    clock_format: str = CLOCK_FORMAT,
) -> tuple[Column, Column]:
    """Start and end of a shift given as two clock times on one date.

    A bad start reads as 00:00 and a bad end as 23:59; when the end is
    earlier than the start the shift runs past midnight and the end moves one
    day on.  Both are null when the date does not parse.
    """
    start, end = clock_window_sql(date_cell, start_cell, end_cell, date_formats, clock_format)
    return F.expr(start), F.expr(end)
