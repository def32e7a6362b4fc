"""Shared plan pieces: session settings, tables, the latest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatekeep.operators.ledger import load_category_rules, prepare_ledger
from gatekeep.session import configure
from gatekeep.sources.snapshots import latest_snapshot
from gatekeep.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def rules_of(t: Tables):
    return load_category_rules(t.category_rules)


def latest_ledger(t: Tables) -> DataFrame:
    """The ledger of the newest export."""
    return prepare_ledger(latest_snapshot(t.ticket_exports), rules_of(t))
