"""Physical plans: no nested-loop or cartesian joins, and Python only where
sheet bodies are tokenised."""

import pytest

from gatekeep.operators.names import near_names
from gatekeep.plans import  reports

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_newest_export_filter_reaches_the_scan(spark, small):
    plan = executed_plan(spark, reports.prepare_ledger(spark, small))
    assert "PushedFilters: [IsNotNull(export_file), EqualTo(export_file," in plan


def test_shortened_names_are_never_broadcast(spark):
    """A few names have very many shortened forms, which Spark does not foresee."""
    table = spark.sql("values ('Ann'), ('Anne') as t(name)")
    plan = executed_plan(spark, near_names(table, table))
    assert "SortMergeJoin [rest" in plan and "BroadcastHashJoin [rest" not in plan
