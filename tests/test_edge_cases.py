"""Odd inputs with results written out by hand.  All rows are made up for the tests."""

import datetime
import json
import random
from gatekeep.operators import attribution, history, reports
from gatekeep.plans import reports as plans


def test_running_numbers_do_not_depend_on_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ledger = spark.range(120_000, numPartitions=7).selectExpr(
            "(id * 7919) % 120000 ticket_id",
            "timestamp_ntz'2026-06-19 10:00:00' + make_dt_interval(0, 0, id % 50) checkin_ts",
            "'Weekend' category",
        )
        rows = reports.cumulative_scans(ledger, ticket_block=10_000).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda r: r.running)
    assert [r.running for r in rows] == list(range(1, 120_001))
    keys = [(r.checkin_ts, r.ticket_id) for r in rows]
    assert keys == sorted(keys)


def test_exports_of_one_time_are_not_late_to_each_other(spark):
    rows = [("x_20260619_100000.csv", 1, "2026-06-19 11:00:00"), ("y_20260619_100000.csv", 1, "2026-06-19 10:30:00"),
            ("z_20260619_090000.csv", 1, "2026-06-19 10:45:00")]
    tickets = spark.createDataFrame(rows, "export_file string, ticket_id long, received string").selectExpr(
        "export_file", "ticket_id", "cast(received as timestamp_ntz) received_at", "'Active' status"
    )
    late = {r.export_file[0]: r.late for r in history.export_file_inventory(tickets).collect()}
    assert late == {"x": False, "y": False, "z": True}


def test_coverage_counts_rows(spark):
    ledger = spark.createDataFrame([("Ana",)] * 3 + [("Bo",), (None,)], "agent string")
    roster = spark.createDataFrame([("Ana",), ("Ana",)], "name string")
    assert tuple(attribution.attribution_coverage(ledger, roster).first()) == (3, 2)


def test_running_numbers_of_chosen_tickets(spark, small):
    every = plans.cumulative_scans(spark, small).where("category = 'Saturday'").orderBy("running").collect()
    chosen = plans.cumulative_scans(spark, small, categories=["Saturday"], by="ticket_name").orderBy("running").collect()
    assert [r.ticket_id for r in chosen] == [r.ticket_id for r in every] != []
    assert [r.running for r in chosen] == list(range(1, len(every) + 1))
    assert all("saturday" in r.ticket_name.lower() for r in chosen)
