"""Audit jobs: bag discrepancies, scan attribution and their roll-ups."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekeep.config import CASH_COLUMN, CHECKED_IN, DEFAULT
from gatekeep.operators import attribution as attr
from gatekeep.operators import audit as aud
from gatekeep.operators.ledger import filter_ledger
from gatekeep.operators.sheets import select_bags
from gatekeep.plans.common import latest_ledger, tables
from gatekeep.session import scratch_path


def bag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted, active bag: signed discrepancy per item and total."""
    t = tables(spark, tables_dir)
    return aud.bag_audit(latest_ledger(t), t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments)


def bag_audit_all_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over every packed or counted bag."""
    t = tables(spark, tables_dir)
    return aud.bag_audit(
        latest_ledger(t), t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments, all_bags=True
    )


def _scan_inputs(spark, tables_dir):
    t = tables(spark, tables_dir)
    ledger = latest_ledger(t)
    roster, scans, shifts = aud.audit_inputs(ledger, t.bag_prepack)
    return t, ledger, roster, scans, shifts


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans per valid shift and item, then off-shift scans per agent."""
    _, _, _, scans, shifts = _scan_inputs(spark, tables_dir)
    return attr.scan_summary(scans, shifts)


def off_shift_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributable scans outside all of the holder's valid shifts."""
    _, _, _, scans, shifts = _scan_inputs(spark, tables_dir)
    return attr.off_shift_scans(scans, shifts).select("ticket_id", "agent", "checkin_ts", "category")


def discrepancy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit in long form."""
    return aud.discrepancy_series(bag_audit(spark, tables_dir))


def attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows held by a roster agent, and the rest."""
    _, ledger, roster, _, _ = _scan_inputs(spark, tables_dir)
    return attr.attribution_coverage(ledger, roster)


def accounted_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the scan summary's item cells, and unexplained scans.

    Both totals come from one aggregate over a union of the summary cells
    and the scan rows, so no join of the two one-row results is needed.
    """
    _, _, _, scans, shifts = _scan_inputs(spark, tables_dir)
    summary = attr.scan_summary(scans, shifts)
    cells = None
    for c in DEFAULT.item_columns:
        term = F.col(c).cast("decimal(38,2)")
        cells = term if cells is None else cells + term
    parts = summary.select(cells.alias("g"), F.lit(0).alias("n")).unionByName(
        scans.select(F.lit(0).cast("decimal(38,2)").alias("g"), F.lit(1).alias("n"))
    )
    totals = parts.agg(
        F.coalesce(F.sum("g"), F.lit(0)).cast("decimal(38,2)").alias("grand_total"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
    )
    return totals.select(
        "grand_total",
        F.col("grand_total").cast("bigint").alias("grand_total_shown"),
        (F.col("n").cast("decimal(38,2)") - F.col("grand_total")).cast("decimal(38,2)").alias("unidentified"),
    )


def itemized_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item column sums of the scan summary that exceed zero."""
    _, _, _, scans, shifts = _scan_inputs(spark, tables_dir)
    summary = attr.scan_summary(scans, shifts)
    sums = summary.agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in DEFAULT.item_columns])
    order = {c: i for i, c in enumerate(DEFAULT.item_columns)}
    label = F.create_map(*[x for lab, col in DEFAULT.items for x in (F.lit(col), F.lit(lab))])
    pos = F.create_map(*[x for col, i in order.items() for x in (F.lit(col), F.lit(i))])
    long = sums.unpivot([], DEFAULT.item_columns, "col", "total")
    return (
        long.where(F.col("total") > 0)
        .select(label[F.col("col")].alias("item"), F.col("total").cast("bigint").alias("total"), pos[F.col("col")].alias("_pos"))
        .orderBy("_pos")
        .drop("_pos")
    )


def gate_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit roll-up per gate."""
    t = tables(spark, tables_dir)
    audit = aud.bag_audit(latest_ledger(t), t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments)
    return aud.gate_shortages(audit, t.bag_prepack)


def bag_audit_for_selection(
    spark: SparkSession,
    tables_dir: str,
    categories=None,
    agents=None,
    statuses=(CHECKED_IN,),
    bags=None,
    without_bags=tuple(str(n) for n in range(1, 13)),
) -> DataFrame:
    """The audit over the selected part of the ledger and the selected bags.

    ``None`` selects everything and an empty collection nothing.  By default
    checked-in tickets are audited, without the box office's bags 1 to 12.
    """
    t = tables(spark, tables_dir)
    ledger = filter_ledger(latest_ledger(t), categories, agents, statuses)
    prepack = select_bags(t.bag_prepack, bags, without=without_bags)
    return aud.bag_audit(ledger, prepack, t.bag_counts, t.bag_extras, t.bag_adjustments)


def cash_bag_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audited bag, the cash it should hold against the cash counted."""
    t = tables(spark, tables_dir)
    return aud.cash_reconciliation(latest_ledger(t), t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments)


def bag_audit_by_gate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit roll-up per gate and day, and per shift within the day."""
    return aud.audit_by_gate_day(bag_audit(spark, tables_dir), tables(spark, tables_dir).bag_prepack)


#: Other ways to count, each the default changed in one point.
RULES = {
    "latest_shift": replace(DEFAULT, latest_shift_only=True),
    "any_spelling": replace(DEFAULT, any_spelling=True),
    "without_cash": replace(DEFAULT, total_exempt=(*DEFAULT.total_exempt, CASH_COLUMN)),
    "cash_as_inflow": replace(DEFAULT, cash_as_inflow=True),
}


def audit_rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bag's audit total under every other rule beside the default one; null where a rule leaves the bag out."""
    t = tables(spark, tables_dir)
    ledger = latest_ledger(t)

    def totals(cfg, name: str) -> DataFrame:
        audit = aud.bag_audit(ledger, t.bag_prepack, t.bag_counts, t.bag_extras, t.bag_adjustments, cfg)
        return audit.select("bag", F.col("total_discrepancy").alias(name))

    folder = scratch_path(spark, "rule-effects")  # the default audit serves every rule
    totals(DEFAULT, "total_default").write.parquet(folder)
    default = spark.read.parquet(folder)
    effects = (
        default.join(totals(cfg, "total_rule"), "bag", "full_outer").select(F.lit(rule).alias("rule"), "*")
        for rule, cfg in RULES.items()
    )
    return reduce(DataFrame.unionByName, effects).withColumn("change", F.expr("total_rule - total_default"))
