"""Jobs over every export version: changes, status history, per-export reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatekeep.operators import history as hist
from gatekeep.operators.audit import bag_audit
from gatekeep.operators.ledger import prepare_ledger
from gatekeep.plans.common import rules_of, tables
from gatekeep.sources.snapshots import latest_export_name


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.snapshot_changes(tables(spark, tables_dir).ticket_exports)


def ticket_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.ticket_status_history(tables(spark, tables_dir).ticket_exports)


def new_checkins_per_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.new_checkins_per_export(tables(spark, tables_dir).ticket_exports)


def duplicate_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.duplicate_export_rows(tables(spark, tables_dir).ticket_exports)


def export_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.export_file_inventory(tables(spark, tables_dir).ticket_exports)


def kpis_per_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.kpis_per_export(tables(spark, tables_dir).ticket_exports)


def bag_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag audit of every export version, computed in one plan grouped by
    export file."""
    t = tables(spark, tables_dir)
    ledger = prepare_ledger(t.ticket_exports, rules_of(t))
    return bag_audit(
        ledger, t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments, by=("export_file",)
    )


def ticket_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket ever exported, as last seen."""
    t = tables(spark, tables_dir)
    known = hist.last_known_tickets(t.ticket_exports)
    return hist.ticket_register(known, latest_export_name(t.ticket_exports), rules_of(t))


def stock_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock left against tickets still to arrive, for every export."""
    t = tables(spark, tables_dir)
    return hist.stock_outlook(t.ticket_exports, rules_of(t), t.bag_prepack, t.bag_extras)


def ticket_transfer_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of attendee names, to find resold tickets."""
    return hist.ticket_transfer_chain(tables(spark, tables_dir).ticket_holders)
