"""The ledger: one export snapshot with parsed times, categories and money.

``prepare_ledger`` is a single projection over the ticket rows -- no join,
no shuffle -- so it fuses into the scan's code-generated stage.  The ticket
classifier is compiled from the rule table into one ``CASE WHEN`` chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekeep.config import (
    CASH_PAYMENT,
    NOT_CHECKED_IN,
    UNKNOWN_CATEGORY,
)
from gatekeep.functions import name_key_sql, parse_checkin_sql, price_sql, sql_literal, weekday_sql


@dataclass(frozen=True)
class CategoryRule:
    priority: int
    rule_id: int
    label: str
    needles: tuple[str, ...]


def load_category_rules(rules: DataFrame) -> list[CategoryRule]:
    """Read the classifier's rule table, lowest priority first.

    The rule table is configuration of a fixed size, so it is read once at
    plan time and compiled into an expression.
    """
    rows = (
        rules.select("priority", "rule_id", "label", "needles")
        .orderBy("priority", "rule_id")
        .collect()
    )
    return [
        CategoryRule(int(r.priority), int(r.rule_id), r.label, tuple(r.needles or ()))
        for r in rows
    ]


def category_sql(name: str, rules: list[CategoryRule], unknown: str = UNKNOWN_CATEGORY) -> str:
    """SQL text: label of the first rule (by priority) whose needles all occur
    in the lower-cased name; ``unknown`` when none does or the name is null."""
    if not rules:
        return sql_literal(unknown)
    branches = []
    for rule in rules:
        cond = " AND ".join(f"contains(lower({name}), {sql_literal(n)})" for n in rule.needles) or "TRUE"
        branches.append(f"WHEN {cond} THEN {sql_literal(rule.label)}")
    return f"coalesce(CASE {' '.join(branches)} ELSE {sql_literal(unknown)} END, {sql_literal(unknown)})"


def category_expr(name: str, rules: list[CategoryRule], unknown: str = UNKNOWN_CATEGORY) -> Column:
    return F.expr(category_sql(name, rules, unknown))


def categorize(tickets: DataFrame, rules: list[CategoryRule], name_col: str = "ticket_name") -> DataFrame:
    return tickets.withColumn("category", category_expr(name_col, rules))


# Columns of the ledger as reports see it.
LEDGER_COLUMNS = (
    "ticket_id",
    "status",
    "ticket_name",
    "first_name",
    "last_name",
    "payment_source",
    "agent",
    "agent_key",
    "checkin_ts",
    "checkin_day",
    "category",
    "price",
    "cash",
)


def prepare_ledger(tickets: DataFrame, rules: list[CategoryRule]) -> DataFrame:
    """Ticket rows plus parsed check-in time, weekday, agent key, category,
    price and cash.  Keeps every input column (raw texts stay available for
    reports that show them); one output row per input row.  One projection,
    so it fuses into the scan's code-generated stage."""
    base = {
        "agent": f"coalesce(agent, {sql_literal(NOT_CHECKED_IN)})",
        "checkin_ts": parse_checkin_sql("checkin_text"),
        "category": category_sql("ticket_name", rules),
        "price": price_sql("price_text"),
    }
    # Two projections: parsed values first, then what derives from them, so
    # no parse is repeated inside a later expression.
    kept = [f"`{c}`" for c in tickets.columns if c not in base]
    parsed = tickets.selectExpr(*kept, *[f"{e} AS {name}" for name, e in base.items()])
    return parsed.selectExpr(
        "*",
        f"{name_key_sql('agent')} AS agent_key",
        f"{weekday_sql('checkin_ts')} AS checkin_day",
        f"CAST(CASE WHEN payment_source = {sql_literal(CASH_PAYMENT)} AND price IS NOT NULL "
        f"THEN price ELSE 0 END AS DECIMAL(18,2)) AS cash",
    )


def ledger_view(ledger: DataFrame) -> DataFrame:
    """The ledger's published columns."""
    return ledger.select(*LEDGER_COLUMNS)


def select_values(c: Column, values) -> Column:
    """Filter predicate for one facet: ``None`` keeps all rows, an explicit
    collection keeps exact members (a null never matches), empty keeps none."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(*values), F.lit(False))


def filter_ledger(
    ledger: DataFrame,
    categories=None,
    agents=None,
    statuses=None,
    ticket_names=None,
    time_range=None,
) -> DataFrame:
    """Rows whose category (or ticket name), agent and status are all selected,
    and whose check-in time lies in ``time_range`` (first and last, both included)."""
    cond = (
        select_values(F.col("category"), categories)
        & select_values(F.col("agent"), agents)
        & select_values(F.col("status"), statuses)
        & select_values(F.col("ticket_name"), ticket_names)
    )
    if time_range is not None:
        first, last = (F.lit(t).cast("timestamp_ntz") for t in time_range)
        cond &= F.coalesce(F.col("checkin_ts").between(first, last), F.lit(False))
    return ledger.where(cond)
