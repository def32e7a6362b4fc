"""Properties that must hold on any tables: partitions, exact numbering,
idempotence, and equality with brute-force computations."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatekeep.operators import attribution as attr
from gatekeep.operators import history as hist
from gatekeep.operators import reports as rep
from gatekeep.operators import staffing
from gatekeep.operators.audit import audit_inputs
from gatekeep.plans import audit, history
from gatekeep.plans.common import latest_ledger, tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def env(request, spark, data_root):
    t = tables(spark, f"{data_root}/{request.param}")
    ledger = latest_ledger(t)
    roster, scans, shifts = audit_inputs(ledger, t.bag_prepack)
    return {"dir": f"{data_root}/{request.param}", "t": t, "ledger": ledger, "scans": scans, "shifts": shifts}


def test_matched_and_off_shift_partition_the_scans(env):
    scans, shifts = env["scans"], env["shifts"]
    matched = attr.shift_matches(scans, shifts).groupBy("ticket_id").agg(F.countDistinct("shift_id").alias("k"))
    n_scans = scans.count()
    n_off = attr.off_shift_scans(scans, shifts).count()
    copies = scans.groupBy("ticket_id").count()
    n_matched_rows = matched.join(copies, "ticket_id").agg(F.sum("count")).first()[0] or 0
    assert n_off + n_matched_rows == n_scans


def test_arrivals_sum_to_timed_rows(env):
    timed = env["ledger"].where(F.col("checkin_ts").isNotNull()).count()
    for width in (15, 30, 60):
        total = rep.arrivals_by_bucket(env["ledger"], width).agg(F.sum("arrivals")).first()[0] or 0
        assert total == timed


def test_running_numbers_are_exact(env):
    got = rep.cumulative_scans(env["ledger"]).toPandas().sort_values("running")
    assert list(got["running"]) == list(range(1, len(got) + 1))
    keys = list(zip(got["checkin_ts"], got["ticket_id"]))
    assert keys == sorted(keys)


def test_running_numbers_survive_repartitioning(env):
    shuffled = env["ledger"].repartition(7, "agent")
    got = rep.cumulative_scans(shuffled).toPandas().sort_values("running")
    want = rep.cumulative_scans(env["ledger"]).toPandas().sort_values("running")
    assert list(got["ticket_id"]) == list(want["ticket_id"])


def test_history_of_latest_export_equals_audit(spark, env):
    hist_rows = history.bag_audit_history(spark, env["dir"])
    latest = env["t"].ticket_exports.agg(F.max("export_file")).first()[0]
    a = sorted(tuple(r) for r in hist_rows.where(F.col("export_file") == latest).drop("export_file").collect())
    b = sorted(tuple(r) for r in audit.bag_audit(spark, env["dir"]).collect())
    assert a == b


def test_status_history_folds_export_by_export(spark, env):
    tickets = env["t"].ticket_exports
    batch = hist.ticket_status_history(tickets)
    _, versions = hist.versioned(tickets)
    order = [(r.export_file, r.export_time) for r in versions.orderBy("version_rank").collect()]
    state = spark.createDataFrame([], "ticket_id bigint, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for name, at in order:
        state = hist.merge_export_into_history(state, tickets.where(F.col("export_file") == name), at)
        state = state.cache()
    assert state.exceptAll(batch).count() == 0 and batch.exceptAll(state).count() == 0


def test_overlapping_shifts_brute_force(env):
    shifts = env["shifts"].select("name_key", "sheet_row", "start_ts", "end_ts").toPandas()
    got = staffing.overlapping_shifts(env["shifts"]).toPandas()
    pairs = set()
    for _, a in shifts.iterrows():
        for _, b in shifts.iterrows():
            if a.name_key == b.name_key and a.sheet_row < b.sheet_row and a.end_ts >= a.start_ts and b.end_ts >= b.start_ts:
                if a.start_ts <= b.end_ts and b.start_ts <= a.end_ts:
                    pairs.add((a.sheet_row, b.sheet_row))
    assert set(zip(got.sheet_row_a, got.sheet_row_b)) == pairs
    assert len(got) == len(pairs)


def test_scan_gaps_brute_force(env):
    ledger = env["ledger"]
    got = rep.scan_gap_quantiles(ledger).toPandas().set_index("agent_key")
    rows = (
        ledger.where(F.col("checkin_ts").isNotNull() & (F.col("agent") != "Not Checked In"))
        .select("agent_key", "checkin_ts")
        .toPandas()
    )
    for key, g in rows.groupby("agent_key"):
        ts = g["checkin_ts"].sort_values()
        if len(ts) < 2:
            assert key not in got.index
            continue
        gaps = sorted((ts.diff().dropna().dt.total_seconds() / 60).tolist())
        k = -(-len(gaps) // 2)
        assert got.loc[key, "scans"] == len(ts)
        assert got.loc[key, "median_gap"] == gaps[k - 1]


def test_peak_hours_brute_force(env):
    ledger = env["ledger"]
    got = rep.agent_hourly_scan_rates(ledger).toPandas().set_index("agent_key")
    rows = (
        ledger.where(F.col("checkin_ts").isNotNull() & (F.col("agent") != "Not Checked In"))
        .select("agent_key", "checkin_ts")
        .toPandas()
    )
    rows["hour"] = rows["checkin_ts"].dt.floor("h")
    for key, g in rows.groupby("agent_key"):
        per = g.groupby("hour").size()
        peak = per.max()
        assert got.loc[key, "scans"] == len(g)
        assert got.loc[key, "active_hours"] == len(per)
        assert got.loc[key, "peak_scans"] == peak
        assert pd.Timestamp(got.loc[key, "peak_hour"]) == per[per == peak].index.min()


def test_quantiles_within_one_percent(env):
    ledger = env["ledger"]
    got = rep.arrival_time_quantiles(ledger).toPandas().set_index("category")
    rows = ledger.where(F.col("checkin_ts").isNotNull()).select("category", "checkin_ts").toPandas()
    for cat, g in rows.groupby("category"):
        ts = sorted(g["checkin_ts"])
        n = len(ts)
        assert got.loc[cat, "rows"] == n
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = pd.Timestamp(got.loc[cat, col])
            ranks = [i + 1 for i, x in enumerate(ts) if pd.Timestamp(x) == v]
            assert ranks, (cat, col)
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_attendees_within_five_percent(env):
    ledger = env["ledger"]
    got = {r.checkin_date: r.attendees for r in rep.approx_distinct_attendees(ledger).collect()}
    exact = (
        ledger.where(
            (F.col("status") == "Checked In") & F.col("checkin_ts").isNotNull()
            & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        )
        .groupBy(F.to_date("checkin_ts").alias("d"))
        .agg(F.countDistinct(F.lower(F.trim("first_name")), F.lower(F.trim("last_name"))).alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(got[r.d] - r.n) <= 0.05 * r.n


def test_multi_shift_scans_brute_force(env):
    scans, shifts = env["scans"], env["shifts"]
    got = staffing.multi_shift_scans(scans, shifts).groupBy("ticket_id", "shifts").count().collect()
    per_scan = (
        attr.shift_matches(scans, shifts).groupBy("ticket_id", "shift_id").count()
        .groupBy("ticket_id").agg(F.count("*").alias("shifts"), F.first("count").alias("copies"))
        .where(F.col("shifts") >= 2).collect()
    )
    assert sorted((r.ticket_id, r.shifts, r["count"]) for r in got) == sorted(
        (r.ticket_id, r.shifts, r.copies) for r in per_scan
    )
