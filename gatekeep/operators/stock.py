"""What bags handed out against what they held, from scans given to one shift each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatekeep.config import CASH_COLUMN, DEFAULT, RESERVE_HOLDER, AuditConfig
from gatekeep.functions import sql_literal, strip_sql
from gatekeep.operators.sheets import sheet_by_bag


def _items(cfg: AuditConfig) -> dict[str, str]:
    """Column and label of the items that scans hand out."""
    return {column: label for label, column in cfg.items if column != CASH_COLUMN}


def handed_out(assigned: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Scans (``n``) per bag, item and check-in time; a scan's item is the one whose label its category equals."""
    labels = " ".join(f"when {sql_literal(label.lower())} then {sql_literal(c)}" for c, label in _items(cfg).items())
    items = assigned.selectExpr("bag", f"case lower({strip_sql('category')}) {labels} end item", "checkin_ts")
    return items.where("bag is not null and item is not null").groupBy("bag", "item", "checkin_ts").agg({"*": "count"}).withColumnRenamed("count(1)", "n")


def runout_times(assigned: DataFrame, roster: DataFrame, extras: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """When each bag gave away its last piece of an item, and how many scans came after.

    Stock is what was packed and what was added later.  Without any, the first
    scan finds the bag empty.
    """
    items = list(_items(cfg))
    long = lambda sheet, keep: sheet.unpivot(["bag", *keep], items, "item", "stock")
    return assigned.sparkSession.sql(
        """
        with sums as (select bag, item, checkin_ts, sum(n) over (partition by bag, item order by checkin_ts) so_far,
                sum(n) over (partition by bag, item) scans from {scans}),
        stocks as (select p.bag, p.item, p.name holder, p.gate, p.stock + coalesce(e.stock, 0) stock
            from {packed} p left join {added} e using (bag, item))
        select bag, item, holder, gate, stock, scans, min(checkin_ts) ran_out_at, scans - greatest(stock, 0) short_by
        from sums join stocks using (bag, item)
        where scans >= stock and so_far >= greatest(stock, 1) group by all""",
        scans=handed_out(assigned, cfg),
        packed=long(sheet_by_bag(roster, items, keep=("name", "gate")), ("name", "gate")),
        added=long(sheet_by_bag(extras, items), ()),
    )


def packing_plan(assigned: DataFrame, roster: DataFrame, share: float = 0.95, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Per gate, weekday, shift and item: what the bags held and gave away, and how much would be ``enough`` for ``share`` of them."""
    items = list(_items(cfg))
    bags = sheet_by_bag(roster.where(f"name <> {sql_literal(RESERVE_HOLDER)}"), items, keep=("gate", "day", "shift"))
    return assigned.sparkSession.sql(
        f"""
        select gate, lower({strip_sql("day")}) day, shift, item, count(*) bags, sum(packed) packed, sum(coalesce(n, 0)) used,
            max(coalesce(n, 0)) most_used,
            cast(percentile_disc({share}) within group (order by coalesce(n, 0)) as bigint) enough
        from {{bags}} left join (select bag, item, sum(n) n from {{scans}} group by bag, item) using (bag, item)
        group by gate, lower({strip_sql("day")}), shift, item""",
        bags=bags.unpivot(["bag", "gate", "day", "shift"], items, "item", "packed"),
        scans=handed_out(assigned, cfg),
    )
