"""Ledger reports: arrivals, matrices, facets, counts and distributions.

Every report is an aggregate with a partial (map-side) stage, so a busy
agent or a busy minute never gathers its raw rows in one task.  Where an
order-dependent measure is needed (running numbers, gaps between scans) the
rows are first reduced to per-minute counts, whose number is bounded by the
length of the event rather than by the number of tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatekeep.config import (
    CASH_PAYMENT,
    CHECKED_IN,
    DEFAULT,
    NOT_CHECKED_IN,
    UNKNOWN_CATEGORY,
    AuditConfig,
)
from gatekeep.functions import bag_key, sql_literal, strip_ws

# Columns shown by the ledger table, in display order.
REPORT_COLUMNS = ("ticket_id", "status", "first_name", "last_name", "ticket_name", "category", "checkin_ts", "agent")

SORTABLE = ("checkin_ts", "agent", "ticket_name", "category")


def ledger_report(ledger: DataFrame, sort_by: str = "checkin_ts", ascending: bool = True) -> DataFrame:
    """Display columns sorted on one column, nulls last either way, ties by ticket_id."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    key = F.col(sort_by).asc_nulls_last() if ascending else F.col(sort_by).desc_nulls_last()
    return ledger.select(*REPORT_COLUMNS).orderBy(key, F.col("ticket_id").asc_nulls_last())


def minute_of(ts):
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def hour_of(ts):
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def bucket_start(ts, width_minutes: int):
    """Start of the fixed ``width_minutes`` bucket holding ``ts``, aligned to midnight."""
    if 1440 % width_minutes:
        raise ValueError("bucket width must divide a day")
    day = F.date_trunc("day", ts).cast("timestamp_ntz")
    minutes = F.hour(ts) * 60 + F.minute(ts)
    return day + F.make_dt_interval(F.lit(0), F.lit(0), F.floor(minutes / width_minutes).cast("int") * width_minutes)


def arrivals_by_bucket(ledger: DataFrame, width_minutes: int = 30, by: str = "category") -> DataFrame:
    """Timed rows per [start, start + width) bucket and category (or ticket name)."""
    if by not in ("category", "ticket_name"):
        raise ValueError("by must be 'category' or 'ticket_name'")
    if width_minutes not in (15, 30, 60):
        raise ValueError("width must be 15, 30 or 60 minutes")
    return (
        ledger.where(F.col("checkin_ts").isNotNull())
        .groupBy(bucket_start(F.col("checkin_ts"), width_minutes).alias("bucket_start"), F.col(by).alias("group_value"))
        .agg(F.count("*").alias("arrivals"))
    )


def item_matrix(rows: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Rows per (minute, agent), one exact-category count column per item,
    newest minute first (by time, not by the 12-hour label), ties by agent."""
    counts = [F.expr(f"count_if(category = {sql_literal(label)})").alias(col) for label, col in cfg.items]
    return (
        rows.where(F.col("checkin_ts").isNotNull())
        .groupBy(minute_of(F.col("checkin_ts")).alias("minute"), "agent")
        .agg(*counts)
        .select("minute", F.date_format("minute", "yyyy-MM-dd hh:mm a").alias("minute_label"), "agent", *cfg.item_columns)
        .orderBy(F.col("minute").desc(), F.col("agent").asc_nulls_last())
    )


def checkin_matrix(ledger: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """The matrix over all checked-in rows; ignores any ledger filter."""
    return item_matrix(ledger.where(F.col("status") == CHECKED_IN), cfg)


def facet_values(ledger: DataFrame, prepack: DataFrame) -> DataFrame:
    """Sorted distinct filter choices per facet (exact text)."""
    facets = ("category", "ticket_name", "agent", "status")
    per_ledger = ledger.select(*facets).unpivot([], list(facets), "facet", "value")
    bags = prepack.select(F.lit("bag").alias("facet"), bag_key("bag_number").alias("value"))
    return (
        per_ledger.unionByName(bags)
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("facet", "value")
    )


def ledger_kpis(ledger: DataFrame, in_status, in_all) -> DataFrame:
    """All rows, rows passing the status selection, rows passing every selection."""
    return ledger.agg(
        F.count("*").alias("total"),
        F.count_if(in_status).alias("in_status"),
        F.count_if(in_all).alias("filtered"),
    )


def cumulative_scans(ledger: DataFrame, ticket_block: int = 1 << 16, by: str = "category") -> DataFrame:
    """Timed rows numbered 1..N by (checkin_ts, ticket_id), with their category
    or ticket name (``by``), without gathering rows into one partition.

    Rows are counted per check-in time and block of ticket ids; the counts
    give each block's first number, and rows are numbered within their block.
    Neither depends on how the data is partitioned.  The only window without a
    key runs over the distinct check-in times, whole minutes of the event.
    """
    if by not in ("category", "ticket_name"):
        raise ValueError("by must be 'category' or 'ticket_name'")
    timed = ledger.where("checkin_ts is not null").selectExpr(
        "ticket_id", "checkin_ts", by, f"coalesce(ticket_id div {ticket_block}, {2**62}) block"
    )
    return ledger.sparkSession.sql(
        f"""
        with counts as (select checkin_ts, block, count(*) n from {{timed}} group by checkin_ts, block),
        times as (
            select checkin_ts, (sum(sum(n)) over (order by checkin_ts)) - sum(n) before
            from counts group by checkin_ts),
        starts as (
            select checkin_ts, block, before + (sum(n) over (partition by checkin_ts order by block)) - n before
            from counts join times using (checkin_ts))
        select before + row_number() over (partition by checkin_ts, block order by ticket_id) running,
            ticket_id, checkin_ts, {by}
        from {{timed}} join starts using (checkin_ts, block)""",
        timed=timed,
    )


def checkins_by_weekday(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where((F.col("status") == CHECKED_IN) & F.col("checkin_day").isNotNull())
        .groupBy("checkin_day", "category")
        .agg(F.count("*").alias("checkins"))
    )


def cash_by_agent_day(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where((F.col("status") == CHECKED_IN) & F.col("checkin_ts").isNotNull())
        .groupBy("agent_key", F.to_date("checkin_ts").alias("checkin_date"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("payment_source") == CASH_PAYMENT).alias("cash_tickets"),
            F.sum("cash").cast("decimal(28,2)").alias("cash_total"),
        )
    )


def _agent_scans(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("checkin_ts").isNotNull() & (F.col("agent") != NOT_CHECKED_IN))


def agent_hourly_scan_rates(ledger: DataFrame) -> DataFrame:
    """Per agent key: scans, active hours, the busiest hour and its count.
    Two aggregation levels, both with map-side partial aggregation."""
    per_hour = _agent_scans(ledger).groupBy("agent_key", hour_of(F.col("checkin_ts")).alias("hour")).agg(
        F.count("*").alias("n")
    )
    return per_hour.groupBy("agent_key").agg(
        F.sum("n").cast("bigint").alias("scans"),
        F.count("*").alias("active_hours"),
        F.max("n").alias("peak_scans"),
        F.min_by(F.col("hour"), F.struct((-F.col("n")).alias("neg"), F.col("hour").alias("h"))).alias("peak_hour"),
    )


def scan_gap_quantiles(ledger: DataFrame) -> DataFrame:
    """Median minutes between consecutive scans per agent key.

    Scans are first counted per (agent, minute); c scans in one minute give
    c-1 gaps of 0, and consecutive busy minutes give one gap each.  The
    ordered window therefore runs over distinct minutes per agent (bounded by
    the event's length), never over raw scans, so a hot agent stays cheap.
    The median is the exact gap at rank ceil(n/2) of the n gaps.
    """
    per_minute = _agent_scans(ledger).groupBy("agent_key", minute_of(F.col("checkin_ts")).alias("minute")).agg(
        F.count("*").alias("c")
    )
    w = Window.partitionBy("agent_key").orderBy("minute")
    stepped = per_minute.withColumn(
        "step", (F.unix_micros(F.col("minute").cast("timestamp")) - F.lag(F.unix_micros(F.col("minute").cast("timestamp"))).over(w)) / 60_000_000.0
    )
    zeros = stepped.groupBy("agent_key").agg(
        F.sum(F.col("c") - 1).alias("w"), F.sum("c").alias("scans")
    )
    gaps = (
        stepped.where(F.col("step").isNotNull())
        .groupBy("agent_key", F.col("step").alias("gap"))
        .agg(F.count("*").alias("w"))
        .unionByName(zeros.where(F.col("w") > 0).select("agent_key", F.lit(0.0).alias("gap"), "w"))
        .groupBy("agent_key", "gap")
        .agg(F.sum("w").alias("w"))
    )
    cw = Window.partitionBy("agent_key").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    ranked = gaps.withColumn("cum", F.sum("w").over(cw)).withColumn("n", F.sum("w").over(Window.partitionBy("agent_key")))
    median = (
        ranked.where(F.col("cum") >= F.ceil(F.col("n") / 2))
        .groupBy("agent_key")
        .agg(F.min("gap").alias("median_gap"))
    )
    return (
        zeros.where(F.col("scans") >= 2)
        .join(median, "agent_key")
        .select("agent_key", F.col("scans").cast("bigint"), F.col("median_gap").cast("double"))
    )


def revenue_by_category(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("category", "payment_source").agg(
        F.count("*").alias("tickets"),
        F.count("price").alias("priced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("cash"), F.lit(0)).cast("decimal(28,2)").alias("cash"),
    )


def unknown_ticket_names(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("category") == UNKNOWN_CATEGORY)
        .groupBy("ticket_name")
        .agg(F.count("*").alias("tickets"), F.count_if(F.col("status") == CHECKED_IN).alias("checked_in"))
    )


def bad_price_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("price_text").isNotNull() & F.col("price").isNull()).select(
        "ticket_id", "price_text", "payment_source"
    )


def refunded_but_scanned(ledger: DataFrame) -> DataFrame:
    """Refunded tickets that carry a check-in; exact copies once."""
    return (
        ledger.where((F.lower(strip_ws("status")) == "refunded") & F.col("checkin_text").isNotNull())
        .select("ticket_id", "ticket_name", "agent", "checkin_ts", "refunded_by", "price")
        .dropDuplicates(["ticket_id"])
    )


def approx_distinct_attendees(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct (first, last) name pairs checked in per day, by HyperLogLog++."""
    who = F.concat_ws("\u0000", F.lower(strip_ws("first_name")), F.lower(strip_ws("last_name")))
    return (
        ledger.where(
            (F.col("status") == CHECKED_IN)
            & F.col("checkin_ts").isNotNull()
            & F.col("first_name").isNotNull()
            & F.col("last_name").isNotNull()
        )
        .groupBy(F.to_date("checkin_ts").alias("checkin_date"))
        .agg(F.approx_count_distinct(who, rsd).cast("double").alias("attendees"))
    )


def arrival_time_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile check-in times per category
    (Greenwald-Khanna sketch; rank error at most 1/accuracy of the rows)."""
    micros = F.unix_micros(F.col("checkin_ts").cast("timestamp"))
    q = F.percentile_approx(micros, [0.1, 0.5, 0.9], accuracy)

    def back(i):
        return F.timestamp_micros(F.col("q")[i]).cast("timestamp_ntz")

    return (
        ledger.where(F.col("checkin_ts").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select("category", "rows", back(0).alias("p10"), back(1).alias("p50"), back(2).alias("p90"))
    )


def arrival_curves(ledger: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Arrivals per bucket and ticket name, with the total of that name and of
    all names up to the bucket's end.

    Rows are counted first; the running sums go over buckets, whose number
    depends on the length of the event only.
    """
    return ledger.sparkSession.sql(
        """
        with totals as (
            select bucket_start, sum(sum(arrivals)) over (order by bucket_start) running_total
            from {arrivals} group by bucket_start)
        select bucket_start, group_value ticket_name, arrivals,
            sum(arrivals) over (partition by group_value order by bucket_start) name_total, running_total
        from {arrivals} join totals using (bucket_start)""",
        arrivals=arrivals_by_bucket(ledger, width_minutes, "ticket_name"),
    )


def facet_counts(ledger: DataFrame) -> DataFrame:
    """Ledger rows (``n``) per combination of filter values and check-in time.
    Kept as a table, it answers every selection without the ledger."""
    return ledger.groupBy("category", "ticket_name", "agent", "status", "checkin_ts").agg(F.count("*").alias("n"))


def filter_choice_counts(counts: DataFrame, selected: dict[str, tuple[str, ...]], time_range=None) -> DataFrame:
    """Per filter column and value, how many rows it would show: those in the
    time range that pass the sets chosen for the other columns.

    ``counts`` is :func:`facet_counts`; a column without an entry in
    ``selected`` lets everything pass, an empty entry nothing.  Every
    combination is turned into one row per column, so one pass serves all.
    """
    facets = ("category", "ticket_name", "agent", "status")
    within = "true"
    if time_range is not None:
        within = "coalesce(checkin_ts between timestamp_ntz'{}' and timestamp_ntz'{}', false)".format(*time_range)

    def passes(c: str) -> str:
        if c not in selected:
            return "true"
        return f"coalesce({c} in ({', '.join(map(sql_literal, selected[c]))}), false)" if selected[c] else "false"

    rows = ", ".join(f"struct('{c}' facet, {c} value, {passes(c)} selected)" for c in facets)
    others = " and ".join(f"(choice.facet = '{c}' or {passes(c)})" for c in facets)
    each = counts.selectExpr("*", f"explode(array({rows})) choice")
    return each.where("choice.value is not null").groupBy("choice.facet", "choice.value", "choice.selected").agg(
        F.expr(f"sum(if({within} and {others}, n, 0L))").alias("row_count")
    )
