"""Sorted tables read by row number."""

import os

from gatekeep.plans.reports import ledger_report
from gatekeep.sources.paging import numbered_rows, read_rows, write_in_order


def test_pages_follow_the_sort_order_and_read_only_their_files(spark, small, tmp_path):
    whole = [tuple(r) for r in ledger_report(spark, small).collect()]
    write_in_order(ledger_report(spark, small), f"{tmp_path}/t", rows_per_file=150)
    n = len(whole)
    for first, size in ((0, 40), (140, 20), (149, 152), (n - 5, 50), (n, 10), (0, n)):
        page = read_rows(spark, f"{tmp_path}/t", first, size)
        assert [tuple(r) for r in page.collect()] == whole[first : first + size]
        assert len(page.inputFiles()) <= size // 100 + 3 or first == n
    assert sum(name.endswith(".parquet") for name in os.listdir(tmp_path / "t" / "rows")) >= n // 150


def test_every_row_has_one_number(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 7).selectExpr("id % 3 k", "if(id % 2 = 0, null, id) v").orderBy("k", "v")
    write_in_order(rows, f"{tmp_path}/t", rows_per_file=64)
    got = numbered_rows(spark, f"{tmp_path}/t").orderBy("row_number").collect()
    assert [r.row_number for r in got] == list(range(5000))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_table_without_rows_has_no_page(spark, tmp_path):
    write_in_order(spark.range(0).orderBy("id"), f"{tmp_path}/t")
    assert read_rows(spark, f"{tmp_path}/t", 0, 10).collect() == []
    assert numbered_rows(spark, f"{tmp_path}/t").columns == ["id", "row_number"]
