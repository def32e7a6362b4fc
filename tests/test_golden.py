"""The hand-worked event of golden.py, with results worked out on paper."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gatekeep.operators import attribution as attr
from gatekeep.operators import reports as rep
from gatekeep.operators.audit import audit_inputs, bag_audit
from gatekeep.operators.ledger import load_category_rules, prepare_ledger

import golden


@pytest.fixture(scope="module")
def event(spark):
    d = golden.inputs(spark)
    d["ledger"] = prepare_ledger(d["tickets"], load_category_rules(d["rules"]))
    return d


def test_categories_first_match_wins(event):
    got = {r.ticket_id: r.category for r in event["ledger"].collect()}
    assert got[6] == "Meals"  # meals beats weekend
    assert got[5] == "Weekend"  # 'sunday' after 'sunday night'
    assert got[8] == "Unknown"  # no rule yields Kids
    assert got[10] == "All-Access"


def test_bag_audit(event):
    e = event
    audit = bag_audit(e["ledger"], e["prepack"], e["counts"], e["extras"], e["adjustments"], golden.CFG)
    assert audit.columns == ["bag", "total_discrepancy", "weekend", "saturday", "red_lot", "kids", "cash"]
    assert [tuple(r) for r in audit.collect()] == [
        ("1", 200, 0, 0, 0, 0, 200),
        ("4", 0, 0, 0, 0, 0, 0),
        ("10", 0, 0, 0, 0, -1, 0),
        ("99", 0, 0, 0, 0, 0, 0),
        ("2", -1, -2, 1, -2, 0, 0),
    ]


def test_scan_summary(event):
    _, scans, shifts = audit_inputs(event["ledger"], event["prepack"], golden.CFG)
    summary = attr.scan_summary(scans, shifts, golden.CFG)
    got = [tuple(r) for r in summary.drop("bounds").collect()]
    assert got == [
        ("1", "Ana", 2, 1, 0, 0, 0, Decimal("100.50")),
        ("2", "Ana", 0, 1, 1, 0, 0, Decimal("20.00")),
        ("10", "Bo", 1, 0, 0, 0, 1, Decimal("0.00")),
        ("99", "EXTRAS", 0, 0, 0, 0, 0, Decimal("0.00")),
        ("⚠️Ana", "Ana", 1, 0, 0, 0, 0, Decimal("0.00")),
        ("⚠️Bo", "Bo", 0, 1, 0, 0, 0, Decimal("0.00")),
    ]
    bounds = [r.bounds for r in summary.collect()]
    assert bounds[0] == "2026-08-21 09:00 - 2026-08-21 12:00"
    assert bounds[-1] == "Outside Scheduled Hours"


def test_scans_partition_into_matched_and_off_shift(event):
    _, scans, shifts = audit_inputs(event["ledger"], event["prepack"], golden.CFG)
    matched = attr.shift_matches(scans, shifts).select("ticket_id").distinct()
    off = attr.off_shift_scans(scans, shifts).select("ticket_id")
    m = {r.ticket_id for r in matched.collect()}
    o = [r.ticket_id for r in off.collect()]
    assert m == {1, 2, 3, 4, 6, 7, 8}
    assert sorted(o) == [5, 11]
    assert scans.count() == 9


def test_arrivals_by_bucket(event):
    got = sorted(
        (str(r.bucket_start), r.group_value, r.arrivals) for r in rep.arrivals_by_bucket(event["ledger"]).collect()
    )
    assert got == [
        ("2026-08-21 09:00:00", "Weekend", 3),
        ("2026-08-21 10:00:00", "Weekend", 1),
        ("2026-08-21 12:00:00", "Saturday", 1),
        ("2026-08-21 13:00:00", "Red Lot", 1),
        ("2026-08-21 18:00:00", "Weekend", 1),
        ("2026-08-21 23:30:00", "Meals", 1),
        ("2026-08-22 01:00:00", "Unknown", 1),
        ("2026-08-22 01:00:00", "Weekend", 1),
    ]


def test_cumulative_order(event):
    got = [r.ticket_id for r in rep.cumulative_scans(event["ledger"]).orderBy("running").collect()]
    assert got == [1, 2, 12, 9, 3, 4, 5, 6, 7, 8]


def test_coverage_and_matrices(event):
    roster, scans, _ = audit_inputs(event["ledger"], event["prepack"], golden.CFG)
    cov = attr.attribution_coverage(event["ledger"], roster).first()
    assert (cov.attributed, cov.unmatched) == (9, 3)
    assert rep.checkin_matrix(event["ledger"], golden.CFG).count() == 8
    assert rep.item_matrix(scans, golden.CFG).count() == 7


def test_ledger_kpis(event):
    ledger = event["ledger"]
    in_status = F.col("status") == "Checked In"
    got = rep.ledger_kpis(ledger, in_status, in_status & (F.col("agent") == "Ana")).first()
    assert tuple(got) == (12, 10, 5)
