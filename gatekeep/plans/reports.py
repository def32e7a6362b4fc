"""Ledger and staffing report jobs over the newest export."""

from __future__ import annotations

import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekeep.config import CHECKED_IN, KIOSK_AGENT
from gatekeep.functions import parse_checkin
from gatekeep.operators import reports as rep
from gatekeep.operators import staffing as staff
from gatekeep.operators.audit import audit_inputs
from gatekeep.operators.ledger import filter_ledger, ledger_view, select_values
from gatekeep.plans.common import latest_ledger, tables
from gatekeep.sources.snapshots import latest_snapshot


def prepare_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest export as the ledger."""
    return ledger_view(latest_ledger(tables(spark, tables_dir)))


def latest_ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the export with the greatest file-name stamp."""
    return latest_snapshot(tables(spark, tables_dir).ticket_exports)


def ledger_report(
    spark: SparkSession,
    tables_dir: str,
    categories=None,
    agents=None,
    statuses=("Checked In", "Refunded"),
    sort_by: str = "checkin_ts",
    ascending: bool = False,
) -> DataFrame:
    """Filtered ledger in display columns, sorted with nulls last."""
    ledger = filter_ledger(latest_ledger(tables(spark, tables_dir)), categories, agents, statuses)
    return rep.ledger_report(ledger, sort_by, ascending)


def arrivals_by_bucket(
    spark: SparkSession,
    tables_dir: str,
    width_minutes: int = 30,
    by: str = "category",
    categories=None,
    agents=None,
    statuses=None,
) -> DataFrame:
    """Arrivals per time bucket, of all tickets or the selected ones."""
    ledger = filter_ledger(latest_ledger(tables(spark, tables_dir)), categories, agents, statuses)
    return rep.arrivals_by_bucket(ledger, width_minutes, by)


def arrival_curves(
    spark: SparkSession,
    tables_dir: str,
    categories=("Weekend", "Saturday", "Sunday"),
    agents=None,
    statuses=(CHECKED_IN, "Refunded"),
    width_minutes: int = 15,
) -> DataFrame:
    """Arrivals and running totals per ticket name, for the selected tickets."""
    ledger = filter_ledger(latest_ledger(tables(spark, tables_dir)), categories, agents, statuses)
    return rep.arrival_curves(ledger, width_minutes)


def checkin_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.checkin_matrix(latest_ledger(tables(spark, tables_dir)))


def attributed_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix over attributable scans, any status."""
    t = tables(spark, tables_dir)
    _, scans, _ = audit_inputs(latest_ledger(t), t.bag_prepack)
    return rep.item_matrix(scans)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return rep.facet_values(latest_ledger(t), t.bag_prepack)


def ledger_kpis(
    spark: SparkSession,
    tables_dir: str,
    statuses=(CHECKED_IN,),
    agents=(KIOSK_AGENT,),
    categories=None,
) -> DataFrame:
    return selection_kpis(latest_ledger(tables(spark, tables_dir)), statuses, agents, categories)


def selection_kpis(ledger: DataFrame, statuses=(CHECKED_IN,), agents=(KIOSK_AGENT,), categories=None) -> DataFrame:
    """All rows of a ledger, those in the statuses, and those that pass every selection."""
    in_status = select_values(F.col("status"), statuses)
    in_all = in_status & select_values(F.col("agent"), agents) & select_values(F.col("category"), categories)
    return rep.ledger_kpis(ledger, in_status, in_all)


def cumulative_scans(
    spark: SparkSession, tables_dir: str, categories=None, agents=None, statuses=None, by: str = "category"
) -> DataFrame:
    """Numbered check-ins of all tickets or the selected ones, labelled by category or ticket name."""
    ledger = filter_ledger(latest_ledger(tables(spark, tables_dir)), categories, agents, statuses)
    return rep.cumulative_scans(ledger, by=by)


def checkins_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.checkins_by_weekday(latest_ledger(tables(spark, tables_dir)))


def cash_by_agent_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.cash_by_agent_day(latest_ledger(tables(spark, tables_dir)))


def agent_hourly_scan_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.agent_hourly_scan_rates(latest_ledger(tables(spark, tables_dir)))


def scan_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.scan_gap_quantiles(latest_ledger(tables(spark, tables_dir)))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.revenue_by_category(latest_ledger(tables(spark, tables_dir)))


def unknown_ticket_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.unknown_ticket_names(latest_ledger(tables(spark, tables_dir)))


def bad_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.bad_price_rows(latest_ledger(tables(spark, tables_dir)))


def refunded_but_scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.refunded_but_scanned(latest_ledger(tables(spark, tables_dir)))


def approx_distinct_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_distinct_attendees(latest_ledger(tables(spark, tables_dir)))


def arrival_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.arrival_time_quantiles(latest_ledger(tables(spark, tables_dir)))


def export_slice(
    spark: SparkSession,
    tables_dir: str,
    ticket_names=("Weekend Pass", "Saturday Only Pass"),
    statuses=(CHECKED_IN,),
    first_date: datetime.date = datetime.date(2026, 6, 19),
    last_date: datetime.date = datetime.date(2026, 6, 20),
    columns=("ticket_id", "ticket_name", "status", "checkin_text", "agent"),
) -> DataFrame:
    """Chosen ticket names, statuses and check-in dates of the newest export."""
    tickets = latest_snapshot(tables(spark, tables_dir).ticket_exports)
    day = F.to_date(parse_checkin("checkin_text"))
    cond = (
        select_values(F.col("ticket_name"), ticket_names)
        & select_values(F.col("status"), statuses)
        & day.between(F.lit(first_date), F.lit(last_date))
    )
    return tickets.where(F.coalesce(cond, F.lit(False))).select(*columns)


def unmatched_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return staff.unmatched_agents(latest_ledger(t), t.bag_prepack)


def agent_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return staff.agent_name_variants(latest_ledger(t), t.bag_prepack)


def _scans_and_shifts(spark, tables_dir):
    t = tables(spark, tables_dir)
    _, scans, shifts = audit_inputs(latest_ledger(t), t.bag_prepack)
    return scans, shifts


def gate_arrivals_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.gate_arrivals_by_bucket(*_scans_and_shifts(spark, tables_dir))


def gate_staff_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans per person on shift, per gate and hour."""
    return staff.gate_staff_load(*_scans_and_shifts(spark, tables_dir))


def off_shift_rate_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.off_shift_rate_by_agent(*_scans_and_shifts(spark, tables_dir))


def multi_shift_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.multi_shift_scans(*_scans_and_shifts(spark, tables_dir))


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping valid shifts of one person, over the whole packed sheet."""
    from gatekeep.operators.attribution import shift_windows

    return staff.overlapping_shifts(shift_windows(tables(spark, tables_dir).bag_prepack))


def bag_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.bag_labels(tables(spark, tables_dir).bag_prepack)


def filter_choice_counts(
    spark: SparkSession,
    tables_dir: str,
    selected=MappingProxyType({"category": ("Weekend", "Saturday"), "status": (CHECKED_IN,)}),
    time_range=("2026-06-19 06:00:00", "2026-06-20 06:00:00"),
) -> DataFrame:
    """How many ledger rows each further filter choice would show beside those ``selected``."""
    return rep.filter_choice_counts(rep.facet_counts(latest_ledger(tables(spark, tables_dir))), selected, time_range)
