"""Bag audit: does each bag hold what it should?

For every audited bag and item::

    discrepancy = counted + scanned + adjustment - packed - extras

A negative value is missing stock.  All inputs are reduced to one row per
canonical bag first (sheets by :func:`sheet_by_bag`, scans by
:func:`scanned_by_bag`), so the five-way alignment is a chain of equi-joins on
``bag`` over already hash-partitioned sides: no extra shuffle per join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.config import CASH_COLUMN, DEFAULT, RESERVE_HOLDER, AuditConfig
from gatekeep.functions import bag_sort_key, name_key, name_key_sql, shift_date_sql
from gatekeep.operators.attribution import (
    active_roster,
    attributable_scans,
    off_shift_scans,
    scanned_by_bag,
    shift_windows,
)
from gatekeep.operators.sheets import item_columns_of, sheet_by_bag
from gatekeep.operators.timeline import scans_by_shift


def audit_items(prepack: DataFrame, counts: DataFrame, adjustments: DataFrame, cfg: AuditConfig = DEFAULT) -> list[str]:
    """Items the audit covers: configured items present in the packed,
    counted and adjustment sheets, in configured order."""
    common = set(prepack.columns) & set(counts.columns) & set(adjustments.columns)
    return [c for c in cfg.item_columns if c in common]


def bag_discrepancies(
    bags: DataFrame,
    counted: DataFrame,
    scanned: DataFrame,
    adjustments: DataFrame,
    packed: DataFrame,
    extras: DataFrame,
    items: list[str],
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Align the five per-bag tables on ``bags`` (left joins, absent = 0) and
    compute the signed discrepancy per item.  ``scanned`` and ``packed`` are
    keyed by the ``by`` columns and bag; the other sheets by bag alone."""
    aligned = bags
    for prefix, df, keys in (
        ("c_", counted, ["bag"]),
        ("s_", scanned, [*by, "bag"]),
        ("a_", adjustments, ["bag"]),
        ("p_", packed, [*by, "bag"]),
        ("e_", extras, ["bag"]),
    ):
        side = df.selectExpr(*keys, *[f"`{c}` AS `{prefix}{c}`" for c in items])
        aligned = aligned.join(side, keys, "left")

    def v(prefix, c):
        return f"coalesce(`{prefix}{c}`, CAST(0 AS BIGINT))"

    return aligned.selectExpr(
        *by,
        "bag",
        *[f"{v('c_', c)} + {v('s_', c)} + {v('a_', c)} - {v('p_', c)} - {v('e_', c)} AS `{c}`" for c in items],
    )


def with_total(disc: DataFrame, items: list[str], cfg: AuditConfig = DEFAULT, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``total_discrepancy`` (second column): the signed sum of all items
    except the exempt ones.  Surpluses cancel shortages."""
    counted_items = [c for c in items if c not in cfg.total_exempt]
    total = " + ".join(["CAST(0 AS BIGINT)", *[f"`{c}`" for c in counted_items]])
    return disc.selectExpr(*by, "bag", f"{total} AS total_discrepancy", *[f"`{c}`" for c in items])


def rank_discrepancies(audit: DataFrame) -> DataFrame:
    """Largest surplus first, worst shortage last; ties by bag number, then text."""
    return audit.orderBy(
        F.col("total_discrepancy").desc(),
        bag_sort_key("bag").asc_nulls_last(),
        F.col("bag").asc(),
    )


def audit_inputs(ledger: DataFrame, prepack: DataFrame, cfg: AuditConfig = DEFAULT, by: tuple[str, ...] = ()):
    """Roster, scans and valid shifts of the audit, from one ledger (or one
    per ``by`` group)."""
    if cfg.any_spelling:
        ledger = ledger.withColumn("agent", F.col("agent_key"))
        prepack = prepack.withColumn("name", F.when(F.col("name") == RESERVE_HOLDER, F.col("name")).otherwise(name_key("name")))
    roster = active_roster(prepack, ledger, by)
    return roster, attributable_scans(ledger, prepack), shift_windows(roster, cfg)


def scan_side(
    ledger: DataFrame,
    prepack: DataFrame,
    cfg: AuditConfig = DEFAULT,
    all_bags: bool = False,
    by: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """The part of the audit that depends on the ledger: scanned items per
    bag, and the stock packed per bag of the active roster.  It does not
    depend on the counted, extras or adjustment sheets, so jobs that re-audit
    after sheet corrections compute it once.

    With ``all_bags`` the packed stock also has the bags off the roster; their
    holders made no scan.
    """
    roster, scans, shifts = audit_inputs(ledger, prepack, cfg, by)
    items = item_columns_of(prepack, cfg)
    packed = sheet_by_bag(roster, items, by=by)
    if all_bags:
        packed = packed.unionByName(sheet_by_bag(prepack, items).join(packed.select("bag"), "bag", "left_anti"))
    return scanned_by_bag(scans, shifts, cfg, by), packed


def audit_from_scans(
    scanned: DataFrame,
    packed: DataFrame,
    counts: DataFrame,
    extras: DataFrame,
    adjustments: DataFrame,
    cfg: AuditConfig = DEFAULT,
    all_bags: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The audit from a precomputed :func:`scan_side` and the other three sheets."""
    items = audit_items(packed, counts, adjustments, cfg)
    counted = sheet_by_bag(counts, items)
    bags = packed.select(*by, "bag")
    if all_bags:
        bags = bags.unionByName(counted.select("bag")).distinct()
    else:
        bags = bags.join(counted.select("bag"), "bag", "left_semi")
    disc = bag_discrepancies(
        bags, counted, scanned, sheet_by_bag(adjustments, items), packed, sheet_by_bag(extras, items), items, by
    )
    return with_total(disc, items, cfg, by)


def bag_audit(
    ledger: DataFrame,
    prepack: DataFrame,
    counts: DataFrame,
    extras: DataFrame,
    adjustments: DataFrame,
    cfg: AuditConfig = DEFAULT,
    all_bags: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Signed discrepancy per bag and item plus the total, in ranked order.

    By default a bag is audited when it is counted and on the active roster
    (its holder appears in the ledger, or it is a reserve bag).  With
    ``all_bags`` every bag that is packed or counted is audited.

    With ``by`` (for example ``("export_file",)`` over a ledger of every
    export) one audit is computed per group in the same plan, unsorted.
    """
    if all_bags and by:
        raise ValueError("all_bags audits one ledger; group by is not supported with it")
    scanned, packed = scan_side(ledger, prepack, cfg, all_bags, by)
    audit = audit_from_scans(scanned, packed, counts, extras, adjustments, cfg, all_bags, by)
    return audit if by else rank_discrepancies(audit)


def cash_reconciliation(
    ledger: DataFrame,
    prepack: DataFrame,
    counts: DataFrame,
    extras: DataFrame,
    adjustments: DataFrame,
    cfg: AuditConfig = DEFAULT,
) -> DataFrame:
    """Per audited bag: the cash it should hold after its shifts (packed, added
    and taken) against the cash counted and adjusted; a negative difference is
    missing money.  Takings keep their cents."""
    roster, scans, shifts = audit_inputs(ledger, prepack, cfg)
    taken = scans_by_shift(scans, shifts.where("bag is not null"), {"cash": "sum(cash)"}, carry="bag")
    return ledger.sparkSession.sql(
        """
        select bag, p.name holder, p.cash opening, coalesce(e.cash, 0) added,
            cast(coalesce(s.cash, 0) as decimal(28,2)) taken,
            cast(opening + added + taken as decimal(28,2)) expected,
            c.cash counted, coalesce(a.cash, 0) adjusted,
            cast(c.cash + coalesce(a.cash, 0) - expected as decimal(28,2)) difference
        from {packed} p join {counted} c using (bag) left join {extras} e using (bag)
            left join {adjustments} a using (bag)
            left join {taken} s using (bag)""",
        packed=sheet_by_bag(roster, [CASH_COLUMN], keep=("name",)),
        counted=sheet_by_bag(counts, [CASH_COLUMN]),
        extras=sheet_by_bag(extras, [CASH_COLUMN]),
        adjustments=sheet_by_bag(adjustments, [CASH_COLUMN]),
        taken=taken.where("bag is not null"),
    )


def discrepancy_series(audit: DataFrame) -> DataFrame:
    """The audit in long form: one row per bag and item column."""
    items = [c for c in audit.columns if c not in ("bag", "total_discrepancy")]
    return audit.unpivot("bag", items, "item", "value").select("bag", "item", F.col("value").cast("bigint"))


def gate_shortages(audit: DataFrame, prepack: DataFrame) -> DataFrame:
    """Audit rolled up per gate of the bag's first packed row."""
    gates = sheet_by_bag(prepack, [], keep=("gate",))
    return (
        audit.join(gates, "bag", "left")
        .groupBy("gate")
        .agg(
            F.count("*").alias("bags"),
            F.count_if(F.col("total_discrepancy") < 0).alias("short_bags"),
            F.sum("total_discrepancy").cast("bigint").alias("net"),
            F.coalesce(
                F.sum(F.when(F.col("total_discrepancy") < 0, F.col("total_discrepancy"))), F.lit(0)
            ).cast("bigint").alias("shortage"),
        )
    )


def audit_by_gate_day(audit: DataFrame, prepack: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Audit rolled up per gate and day (``level`` 'day'), and per shift within
    the day ('shift').  Gate, shift and day are those of the bag's first packed
    row; an overnight shift counts on the day it starts."""
    first = sheet_by_bag(prepack, [], keep=("gate", "shift", "start_date"))
    items = [c for c in audit.columns if c not in ("bag", "total_discrepancy")]
    rows = audit.join(first, "bag", "left").selectExpr(
        "*", f"{shift_date_sql('start_date', cfg.shift_date_formats)} event_day"
    )
    return audit.sparkSession.sql(
        f"""
        select if(grouping(shift) = 1, 'day', 'shift') level, gate, event_day, shift,
            count(*) bags, count_if(total_discrepancy < 0) short_bags, sum(total_discrepancy) net,
            sum(least(total_discrepancy, 0)) shortage, {", ".join(f"sum(`{c}`) `{c}`" for c in items)}
        from {{rows}} group by grouping sets ((gate, event_day), (gate, event_day, shift))""",
        rows=rows,
    )


def settlement(
    ledger: DataFrame,
    prepack: DataFrame,
    counts: DataFrame,
    extras: DataFrame,
    adjustments: DataFrame,
    cfg: AuditConfig = DEFAULT,
) -> DataFrame:
    """Per holder: bags out, missing and short, stock and cash missing, and cash taken outside all shifts.

    A bag belongs to the holder on its first row of the active roster.  Stock is
    the audit's total without cash; bags that were never counted count as
    ``uncounted`` and nowhere else.
    """
    sheets = (prepack, counts, extras, adjustments)
    roster, scans, shifts = audit_inputs(ledger, prepack, cfg)
    without_cash = replace(cfg, total_exempt=(*cfg.total_exempt, CASH_COLUMN))
    return ledger.sparkSession.sql(
        f"""
        with bags as (
            select {name_key_sql("name")} holder, bag, a.total_discrepancy stock, c.difference
            from {{roster}} left join {{audit}} a using (bag) left join {{cash}} c using (bag)),
        off as (select agent_key holder, sum(cash) cash from {{off}} group by agent_key)
        select holder, count(*) bags, count_if(stock is null) uncounted, count_if(stock < 0) short_bags,
            coalesce(sum(stock), 0) stock_difference, cast(coalesce(sum(difference), 0) as decimal(28,2)) cash_difference,
            cast(coalesce(any_value(off.cash), 0) as decimal(28,2)) off_shift_cash,
            (min(struct(stock, bag)) filter (where stock is not null)).bag worst_bag
        from bags left join off using (holder) group by holder""",
        roster=sheet_by_bag(roster, [], keep=("name",)),
        audit=bag_audit(ledger, *sheets, without_cash),
        cash=cash_reconciliation(ledger, *sheets, cfg),
        off=off_shift_scans(scans, shifts),
    )
