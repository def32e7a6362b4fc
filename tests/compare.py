"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = (
    "ticket_exports",
    "ticket_holders",
    "bag_prepack",
    "bag_counts",
    "bag_extras",
    "bag_adjustments",
    "count_corrections",
    "sheet_fetches",
    "category_rules",
)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return decimal.Decimal(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return decimal.Decimal(repr(round(v, 9)))
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Equal as multisets of rows, column by column in the Spark order."""
    cols, drows = duck_rows(tables_dir, sql)
    scols = spark_df.columns
    assert sorted(cols) == sorted(scols), (cols, scols)
    idx = [cols.index(c) for c in scols]
    d = as_bag([tuple(r[i] for i in idx) for r in drows])
    s = as_bag([tuple(r) for r in spark_df.collect()])
    if d != s:
        ds, ss = set(d), set(s)
        only_d = [r for r in d if r not in ss][:5]
        only_s = [r for r in s if r not in ds][:5]
        raise AssertionError(
            f"{len(s)} spark rows vs {len(d)} sql rows\nonly sql: {only_d}\nonly spark: {only_s}"
        )
    return len(s)
