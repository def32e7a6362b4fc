"""Reports whose row order is part of the result."""

from decimal import Decimal

import pytest

from gatekeep.config import ITEMS
from gatekeep.plans import audit, reports


@pytest.fixture(scope="module")
def tables_dir(small):
    return small


def _numeric_key(bag):
    try:
        return (0, Decimal(bag), bag)
    except Exception:
        return (1, Decimal(0), bag)


def test_ledger_report_descending_nulls_last(spark, tables_dir):
    rows = reports.ledger_report(spark, tables_dir).collect()
    timed = [r for r in rows if r.checkin_ts is not None]
    untimed = [r for r in rows if r.checkin_ts is None]
    assert rows == timed + untimed
    keys = [(r.checkin_ts, -r.ticket_id) for r in timed]
    assert keys == sorted(keys, reverse=True)
    ids = [r.ticket_id for r in untimed]
    assert ids == sorted(ids)


def test_ledger_report_ascending_by_agent(spark, tables_dir):
    rows = reports.ledger_report(spark, tables_dir, sort_by="agent", ascending=True).collect()
    keys = [(r.agent, r.ticket_id) for r in rows]
    assert keys == sorted(keys)


def test_matrices_newest_minute_first(spark, tables_dir):
    for job in (reports.checkin_matrix, reports.attributed_matrix):
        rows = job(spark, tables_dir).collect()
        keys = [(r.minute, r.agent) for r in rows]
        assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))


def test_facets_sorted(spark, tables_dir):
    rows = [(r.facet, r.value) for r in reports.facet_values(spark, tables_dir).collect()]
    assert rows == sorted(rows)


def test_breakdown_in_item_order(spark, tables_dir):
    labels = [label for label, _ in ITEMS]
    got = [r.item for r in audit.itemized_breakdown(spark, tables_dir).collect()]
    assert got == [x for x in labels if x in got]


def test_audit_ranked(spark, tables_dir):
    rows = audit.bag_audit(spark, tables_dir).collect()
    keys = [(-r.total_discrepancy, _numeric_key(r.bag)) for r in rows]
    assert keys == sorted(keys)


def test_scan_summary_shifts_then_catch_all(spark, tables_dir):
    rows = audit.scan_summary(spark, tables_dir).collect()
    off = [r.bounds == "Outside Scheduled Hours" for r in rows]
    assert off == sorted(off)
    shift_rows = [r for r in rows if r.bounds != "Outside Scheduled Hours"]
    keys = [(_numeric_key(r.bag), r.name) for r in shift_rows]
    assert keys == sorted(keys, key=lambda k: (k[0][0], k[0][1], k[1] or "", k[0][2]))


def test_running_numbers_ordered(spark, tables_dir):
    rows = reports.cumulative_scans(spark, tables_dir).orderBy("running").collect()
    assert [r.running for r in rows] == list(range(1, len(rows) + 1))
