"""Jobs about people and their bags: who scanned when, what ran out, who a name may be."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from gatekeep.operators import names, staffing, stock
from gatekeep.operators.attribution import scan_assignment as assign_scans
from gatekeep.operators.attribution import shift_windows
from gatekeep.operators.audit import audit_inputs
from gatekeep.plans.common import latest_ledger, tables


def _assigned(spark: SparkSession, tables_dir: str):
    t = tables(spark, tables_dir)
    roster, scans, shifts = audit_inputs(latest_ledger(t), t.bag_prepack)
    return t, roster, assign_scans(scans, shifts)


def scan_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attributable scan with the one shift and bag that it counts for."""
    columns = "ticket_id", "agent", "checkin_ts", "category", "sheet_row", "bag", "gate", "shift_start_ts"
    return _assigned(spark, tables_dir)[2].select(*columns)


def bag_runout_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bag ran out of an item."""
    t, roster, assigned = _assigned(spark, tables_dir)
    return stock.runout_times(assigned, roster, t.bag_extras)


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much to pack per bag next time, from what this event's bags gave away."""
    _, roster, assigned = _assigned(spark, tables_dir)
    return stock.packing_plan(assigned, roster)


def shift_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each shift's holder began, paused and stopped scanning."""
    t = tables(spark, tables_dir)
    return staffing.shift_attendance(latest_ledger(t), shift_windows(t.bag_prepack))


def near_holder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For agents without a bag, the holders whose names are at most two typing errors away."""
    t = tables(spark, tables_dir)
    unmatched = staffing.unmatched_agents(latest_ledger(t), t.bag_prepack)
    return names.near_holders(unmatched.select("agent", "scans"), t.bag_prepack)


def gate_arrival_forecast(spark: SparkSession, tables_dir: str, day: datetime.date = datetime.date(2026, 6, 21)) -> DataFrame:
    """The scans to expect per gate and hour of a day, from the days before."""
    return staffing.gate_arrival_forecast(_assigned(spark, tables_dir)[2], day)
