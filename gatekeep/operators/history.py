"""Export history: what changed between snapshots, and per-export reports.

Every export repeats every ticket, so comparing versions is a join of each
export with its predecessor on (ticket, version number).  The version table
(one row per export file) is tiny and carries the order; the ticket rows are
only ever hash-partitioned on ticket_id, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatekeep.config import CASH_COLUMN, CHECKED_IN, DEFAULT, KIOSK_AGENT, NOT_CHECKED_IN, AuditConfig
from gatekeep.functions import collapse_sql, parse_checkin, sql_literal, strip_sql
from gatekeep.operators.ledger import CategoryRule, category_sql, prepare_ledger
from gatekeep.operators.sheets import sheet_by_bag
from gatekeep.sources.snapshots import export_stamp, export_versions, version_order

# Ticket fields whose change counts as a change of the ticket.
TRACKED_FIELDS = (
    "status",
    "ticket_name",
    "checkin_text",
    "agent",
    "price_text",
    "payment_source",
    "refunded_by",
    "refund_text",
)


#: Ticket rows that one task sorts, about; they take some 200 MB.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """How many tasks to deal ``rows`` ticket rows to: a power of two, so that it seldom changes as they grow."""
    return 1 << max(4, (rows // ROWS_PER_TASK).bit_length())


def versioned(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticket rows with exact copies removed and a ``version_rank``, versions)."""
    versions = export_versions(tickets)
    rows = tickets.dropDuplicates(["export_file", "ticket_id"]).join(
        versions.select("export_file", "version_rank", "export_time"), "export_file"
    )
    return rows, versions


def _same(a, b):
    return a.eqNullSafe(b)


def snapshot_changes(tickets: DataFrame) -> DataFrame:
    """Per export after the first: tickets added, removed or changed against
    the export before it (nulls compare equal; exact copies count once)."""
    rows, versions = versioned(tickets)
    cur = rows.select("ticket_id", "version_rank", *[F.col(c).alias(f"cur_{c}") for c in TRACKED_FIELDS], F.lit(True).alias("_cur"))
    prev = rows.select(
        "ticket_id",
        (F.col("version_rank") + 1).alias("version_rank"),
        *[F.col(c).alias(f"prev_{c}") for c in TRACKED_FIELDS],
        F.lit(True).alias("_prev"),
    )
    both = cur.join(prev, ["ticket_id", "version_rank"], "full_outer")
    differs = F.lit(False)
    for c in TRACKED_FIELDS:
        differs = differs | ~_same(F.col(f"cur_{c}"), F.col(f"prev_{c}"))
    change = (
        F.when(F.col("_cur").isNull(), F.lit("removed"))
        .when(F.col("_prev").isNull(), F.lit("added"))
        .when(differs, F.lit("changed"))
    )
    names = versions.select("version_rank", "export_file", "previous_file")
    return (
        both.select("ticket_id", "version_rank", change.alias("change"))
        .where(F.col("change").isNotNull() & (F.col("version_rank") > 1))
        .join(names, "version_rank")
        .select("export_file", "previous_file", "ticket_id", "change")
    )


def new_checkins_per_export(tickets: DataFrame) -> DataFrame:
    """Tickets whose check-in text first appears in each export (null or absent
    in the export before it; every checked-in ticket for the first export)."""
    rows, _ = versioned(tickets)
    cur = rows.where(F.col("checkin_text").isNotNull())
    prev = rows.where(F.col("checkin_text").isNotNull()).select(
        "ticket_id", (F.col("version_rank") + 1).alias("version_rank")
    )
    return cur.join(prev, ["ticket_id", "version_rank"], "left_anti").select(
        "export_file",
        "ticket_id",
        "agent",
        "checkin_text",
        parse_checkin("checkin_text").alias("checkin_ts"),
    )


def ticket_status_history(tickets: DataFrame) -> DataFrame:
    """Validity intervals of each ticket's status across exports.

    An interval starts at a ticket's first export, at a status change, or at
    a reappearance after an absence; it ends at the next export where the
    status differs or the ticket is missing (open when it lasts to the
    newest export).  The window is partitioned by ticket, and a ticket has at
    most one row per export, so no partition grows with the data.
    """
    rows, versions = versioned(tickets)
    w = Window.partitionBy("ticket_id").orderBy("version_rank")
    starts = (
        rows.select("ticket_id", "status", "version_rank", "export_time")
        .withColumn("_prev_rank", F.lag("version_rank").over(w))
        .withColumn("_prev_status", F.lag("status").over(w))
        .withColumn(
            "_start",
            (
                F.col("_prev_rank").isNull()
                | (F.col("_prev_rank") != F.col("version_rank") - 1)
                | ~_same(F.col("status"), F.col("_prev_status"))
            ).cast("int"),
        )
        .withColumn("_interval", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    intervals = starts.groupBy("ticket_id", "_interval").agg(
        F.first("status").alias("status"),
        F.min("export_time").alias("valid_from"),
        F.max("version_rank").alias("_last"),
    )
    ends = versions.select((F.col("version_rank") - 1).alias("_last"), F.col("export_time").alias("valid_to"))
    return intervals.join(ends, "_last", "left").select("ticket_id", "status", "valid_from", "valid_to")


def merge_export_into_history(history: DataFrame, export_rows: DataFrame, export_time) -> DataFrame:
    """Fold one newer export into a status history (slowly changing history).

    Open intervals whose ticket is missing from the export, or whose status
    differs, are closed at ``export_time``; tickets that are new, back, or
    changed open a new interval.  Closed intervals pass through unchanged.
    Folding the exports one by one in stamp order gives
    :func:`ticket_status_history`.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    now = export_rows.dropDuplicates(["ticket_id"]).select("ticket_id", F.col("status").alias("_new_status"), F.lit(True).alias("_present"))
    joined = open_.join(now, "ticket_id", "full_outer")
    stays = F.col("valid_from").isNotNull() & F.col("_present").isNotNull() & _same(F.col("status"), F.col("_new_status"))
    kept = joined.where(stays).select("ticket_id", "status", "valid_from", "valid_to")
    ended = joined.where(F.col("valid_from").isNotNull() & ~stays).select(
        "ticket_id", "status", "valid_from", F.lit(export_time).cast("timestamp_ntz").alias("valid_to")
    )
    opened = joined.where(F.col("_present").isNotNull() & ~stays).select(
        "ticket_id",
        F.col("_new_status").alias("status"),
        F.lit(export_time).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)


def duplicate_export_rows(tickets: DataFrame) -> DataFrame:
    return (
        tickets.groupBy("export_file", "ticket_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def export_file_inventory(tickets: DataFrame) -> DataFrame:
    """Per export file: arrival, rows, distinct tickets and check-ins, and
    whether a newer export (by stamp) had already landed."""
    per_ticket = tickets.groupBy("export_file", "ticket_id").agg(
        F.count("*").alias("_n"),
        F.min("received_at").alias("_received"),
        F.max((F.col("status") == CHECKED_IN).cast("int")).alias("_checked"),
    )
    per_file = per_ticket.groupBy("export_file").agg(
        F.min("_received").alias("received_at"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("*").alias("tickets"),
        F.count_if(F.col("_checked") == 1).alias("checked_in"),
    )
    # Ranks, so that files with the same stamp are not newer than each other.
    newer = Window.orderBy("_rank").rangeBetween(Window.unboundedPreceding, -1)
    return (
        per_file.withColumn("_stamp", export_stamp(F.col("export_file")))
        .withColumn("_rank", F.dense_rank().over(Window.orderBy(F.col("_stamp").desc())))
        .withColumn("_newer_min", F.min("received_at").over(newer))
        .select(
            "export_file",
            "received_at",
            "rows",
            "tickets",
            "checked_in",
            F.coalesce(F.col("_newer_min") < F.col("received_at"), F.lit(False)).alias("late"),
        )
    )


def kpis_per_export(tickets: DataFrame) -> DataFrame:
    agent = F.coalesce(F.col("agent"), F.lit(NOT_CHECKED_IN))
    return tickets.groupBy("export_file").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == CHECKED_IN).alias("checked_in"),
        F.count_if(F.col("status") == "Refunded").alias("refunded"),
        F.count_if(agent == KIOSK_AGENT).alias("kiosk"),
        F.count_if(F.col("agent").isNull()).alias("no_agent"),
    )


def last_known_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket: its columns in the newest export that shows it, and
    the ``first_file`` that did.

    The input may hold rows of an earlier result, so a kept table is brought up
    to date with ``last_known_tickets(kept.unionByName(export, allowMissingColumns=True))``,
    in any order of exports and with an export merged twice.
    """
    first = "coalesce(first_file, export_file)" if "first_file" in tickets.columns else "export_file"
    kept = [c for c in tickets.columns if c not in ("ticket_id", "first_file")]
    return (
        tickets.withColumn("_first", F.expr(first))
        .groupBy("ticket_id")
        .agg(
            F.min_by("_first", version_order(F.col("_first"))).alias("first_file"),
            F.max_by(F.struct(*kept), version_order(F.col("export_file"))).alias("_last"),
        )
        .select("ticket_id", "first_file", "_last.*")
    )


def merge_known_tickets(kept: DataFrame, exports: DataFrame) -> DataFrame:
    """:func:`last_known_tickets` of all exports so far, from those ``kept`` and the rows of further ones.

    Every ticket has one row on either side of the join, so where ``kept`` lies in
    buckets of ``ticket_id``, only the new exports are shuffled.  Exports may
    come in any order and twice.
    """
    new = last_known_tickets(exports)
    columns = [c for c in kept.columns if c not in ("ticket_id", "first_file")]
    joined = kept.selectExpr("ticket_id", "first_file _first", f"struct({', '.join(columns)}) _old").join(
        new.selectExpr("ticket_id", "first_file _again", f"struct({', '.join(columns)}) _new"), "ticket_id", "full_outer"
    )
    newer = version_order(F.col("_new.export_file")) >= version_order(F.col("_old.export_file"))
    earlier = F.col("_again").isNotNull() & (version_order(F.col("_again")) < version_order(F.col("_first")))
    last = F.when(F.col("_old").isNull() | newer, F.col("_new"))
    return joined.select(
        "ticket_id",
        F.when(F.col("_first").isNull() | earlier, F.col("_again")).otherwise(F.col("_first")).alias("first_file"),
        F.when(F.col("_new").isNull(), F.col("_old")).otherwise(F.coalesce(last, F.col("_old"))).alias("_last"),
    ).select("ticket_id", "first_file", "_last.*")


def ticket_register(known: DataFrame, newest: str | None, rules: list[CategoryRule]) -> DataFrame:
    """:func:`last_known_tickets` in ledger terms; ``gone`` marks tickets that
    the ``newest`` export no longer shows."""
    return prepare_ledger(known, rules).select(
        "ticket_id",
        "first_file",
        F.col("export_file").alias("last_file"),
        (F.col("export_file") != F.lit(newest)).alias("gone"),
        "status",
        "first_name",
        "last_name",
        "ticket_name",
        "category",
        "checkin_ts",
        "agent",
        "refunded_by",
        parse_checkin("refund_text").alias("refund_ts"),
        "cash",
    )


def stock_outlook(
    tickets: DataFrame, rules: list[CategoryRule], prepack: DataFrame, extras: DataFrame, cfg: AuditConfig = DEFAULT
) -> DataFrame:
    """Per export and item: stock left after the tickets checked in, against
    the tickets still to arrive; a negative surplus means the item runs out."""
    items = [(label, column) for label, column in cfg.items if column != CASH_COLUMN]
    columns = [column for _, column in items]
    stock = sheet_by_bag(prepack, columns).unionByName(sheet_by_bag(extras, columns))
    supply = stock.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns)).unpivot([], columns, "item", "supply")
    labels = ", ".join(f"{sql_literal(label.lower())}, {sql_literal(column)}" for label, column in items)
    states = tickets.selectExpr(
        "export_file",
        "ticket_id",
        f"map({labels})[lower({category_sql('ticket_name', rules)})] item",
        "checkin_text is not null arrived",
        f"checkin_text is null and coalesce(lower({strip_sql('status')}) <> 'refunded', true) expected",
    ).distinct()
    return tickets.sparkSession.sql(
        f"""
        with counts as (
            select export_file, item, count_if(arrived) handed_out, count_if(expected) outstanding
            from {{states}} group by export_file, item),
        lines as (select export_file, explode(map_values(map({labels}))) item from (select distinct export_file from counts))
        select export_file, item, supply, coalesce(handed_out, 0L) handed_out, supply - coalesce(handed_out, 0L) remaining,
            coalesce(outstanding, 0L) outstanding, supply - coalesce(handed_out, 0L) - coalesce(outstanding, 0L) surplus
        from lines join {{supply}} using (item) left join counts using (export_file, item)""",
        states=states,
        supply=supply,
    )


def ticket_transfer_chain(holders: DataFrame) -> DataFrame:
    """Every change of a ticket's attendee name between exports, numbered in
    order.  Exports without a name are passed over; letter case does not count.

    Both windows are per ticket, which has a few rows per export at most; a
    repeated row equals its predecessor and so makes no change.  The more rows
    there are, the more tasks sort them.
    """
    holders = holders.repartition(tasks_for(holders.count()), "ticket_id")
    name = collapse_sql("concat_ws(' ', holder_first_name, holder_last_name)")
    known = holders.selectExpr("ticket_id", "export_file", f"{name} to_name").where("to_name <> ''")
    in_order = Window.partitionBy("ticket_id").orderBy(version_order(F.col("export_file")))
    return (
        known.withColumn("previous_file", F.lag("export_file").over(in_order))
        .withColumn("from_name", F.lag("to_name").over(in_order))
        .where("lower(from_name) <> lower(to_name)")
        .withColumn("step", F.row_number().over(in_order).cast("bigint"))
        .select("ticket_id", "step", "previous_file", "export_file", "from_name", "to_name")
    )
