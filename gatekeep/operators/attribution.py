"""Attributing scans to bags: roster, shift windows, totals and the interval join.

A scan belongs to a shift when the agent's key equals the holder's name key
and the check-in time lies in the closed shift window.  Totals per shift come
from running totals on each person's time line and pair nothing.  Where the
pairs themselves are wanted, windows are cut into calendar days and the join
runs as an equi-join on (name key, day) with the time test as a residual
predicate, which spreads a busy agent's scans over one key per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.config import (
    CASH_COLUMN,
    DEFAULT,
    OFF_SHIFT_BOUNDS,
    OFF_SHIFT_PREFIX,
    RESERVE_HOLDER,
    AuditConfig,
)
from gatekeep.functions import bag_key, bag_sort_key, name_key, sql_literal, strip_sql, strip_ws, with_shift_bound

from gatekeep.operators.timeline import latest_shifts, scans_by_shift


def active_roster(prepack: DataFrame, ledger: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Packed bag rows whose holder is an agent in the ledger (exact text), or
    the reserve holder.

    With ``by`` (for example ``("export_file",)``) the roster is built per
    value of those ledger columns, and each roster row carries them.  The
    distinct agents are a small partial aggregate; joining on a unique key
    repeats no packed row within one ``by`` group.
    """
    agents = ledger.select(*by, F.col("agent").alias("name")).distinct()
    if not by:
        hit = agents.withColumn("_in_ledger", F.lit(True))
        return (
            prepack.join(hit, "name", "left")
            .where(F.col("_in_ledger") | (F.col("name") == RESERVE_HOLDER))
            .drop("_in_ledger")
        )
    # The reserve holder is active in every group: add it as one more agent
    # per group, so reserve bags join each group through the same equi-join.
    reserve = ledger.select(*by).distinct().withColumn("name", F.lit(RESERVE_HOLDER))
    return prepack.join(agents.unionByName(reserve).distinct(), "name", "inner")


def attributable_scans(ledger: DataFrame, prepack: DataFrame) -> DataFrame:
    """Ledger rows whose agent exactly equals a holder in the packed sheet
    (left semi join).  Such a holder is on the active roster by definition, so
    the ledger need not be read again to find out."""
    return ledger.join(prepack.select(F.col("name").alias("agent")).distinct(), "agent", "left_semi")


def scan_counts(scans: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Scans counted (``n``), with their cash summed, per agent, check-in time
    and category.

    Check-in times are whole minutes, so the rows that go into the join with
    the shifts are bounded by the length of the event and not by the number of
    tickets, and a busy agent's scans are counted where they are read.
    """
    return scans.groupBy(*by, "agent", "agent_key", "checkin_ts", "category").agg(
        F.count("*").alias("n"), F.sum("cash").alias("cash")
    )


def shift_windows(roster: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Valid shifts: a non-blank holder and two parseable bounds.

    Adds ``shift_id`` (the sheet row), ``bag`` (canonical key), ``bag_text``
    (the trimmed cell), ``name_key``,
    ``start_ts``, ``end_ts`` and ``bounds``, the raw
    '<start_date> <shift_start> - <end_date> <shift_end>' label.  An inverted
    window stays and matches nothing.
    """
    bounds = F.concat_ws(
        " ",
        F.coalesce(F.col("start_date"), F.lit("nan")),
        F.coalesce(F.col("shift_start"), F.lit("nan")),
        F.lit("-"),
        F.coalesce(F.col("end_date"), F.lit("nan")),
        F.coalesce(F.col("shift_end"), F.lit("nan")),
    )
    timed = with_shift_bound(roster, "start_ts", "start_date", "shift_start", cfg.shift_date_formats, cfg.shift_time_formats)
    timed = with_shift_bound(timed, "end_ts", "end_date", "shift_end", cfg.shift_date_formats, cfg.shift_time_formats)
    return (
        timed.where(
            F.col("name").isNotNull()
            & (strip_ws("name") != "")
            & F.col("start_ts").isNotNull()
            & F.col("end_ts").isNotNull()
        )
        .withColumn("shift_id", F.col("sheet_row"))
        .withColumn("bag", bag_key("bag_number"))
        .withColumn("bag_text", strip_ws("bag_number"))
        .withColumn("name_key", name_key("name"))
        .withColumn("bounds", bounds)
    )


def shift_matches(scans: DataFrame, shifts: DataFrame, carry: tuple[str, ...] = ("shift_id",)) -> DataFrame:
    """(scan, shift) pairs: scan columns plus the shift's ``carry`` columns.  A
    scan inside two touching or overlapping shifts pairs with both; a null
    time pairs with none.

    Shifts are cut into the days on which their holder scanned, so a mistyped
    end date adds none."""
    timed = scans.where(F.col("checkin_ts").isNotNull()).withColumn("_day", F.to_date("checkin_ts"))
    return scans.sparkSession.sql(
        f"""
        with days as (
            select d.agent_key _person, d._day, s.start_ts _start, s.end_ts _end, {", ".join(f"s.`{c}`" for c in carry)}
            from {{shifts}} s join (select distinct agent_key, _day from {{scans}}) d
            on s.name_key = d.agent_key and d._day between to_date(s.start_ts) and to_date(s.end_ts))
        select {", ".join(f"scan.`{c}`" for c in scans.columns)}, {", ".join(f"days.`{c}`" for c in carry)}
        from {{scans}} scan join days
        on scan.agent_key = _person and scan._day = days._day and scan.checkin_ts between _start and _end""",
        scans=timed,
        shifts=shifts,
    )


def off_shift_scans(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Scans that fall in none of the holder's valid shifts, null check-in
    times included.  With :func:`shift_matches` these partition the scans."""
    return latest_shifts(scans, shifts).where("shift_id is null").select(scans.columns)


def scan_assignment(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every scan with the one shift that it belongs to, so that nothing
    handed out counts twice: the latest-starting of those it lies in.  The
    shift's columns are null for scans outside all shifts."""
    given = shifts.selectExpr("shift_id", "sheet_row", "bag", "gate", "start_ts shift_start_ts")
    return latest_shifts(scans, shifts).join(given, "shift_id", "left").drop("shift_id")


def item_counts(cfg: AuditConfig) -> dict[str, str]:
    """SQL of an aggregate over scans for each item: the scans whose trimmed
    category equals the label ignoring case; the cash item sums cash instead."""
    category = f"lower({strip_sql('category')})"
    return {
        column: "sum(cash)" if column == CASH_COLUMN else f"count_if({category} = {sql_literal(label.lower())})"
        for label, column in cfg.items
    }


def scan_summary(scans: DataFrame, shifts: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Per valid shift: bag, holder, bounds and matched scans per item (cash as
    a sum); then one catch-all row per agent for scans outside every shift,
    whose cash is 0.  Rows come in bag-number order (ties by name), catch-all
    rows last.

    One pass: the time line gives each shift its scans and each agent those
    outside all shifts (see :func:`~gatekeep.operators.timeline.scans_by_shift`).
    """
    cols = cfg.item_columns
    per_key = scans_by_shift(scans, shifts, item_counts(cfg))
    per_shift = per_key.where(F.col("shift_id").isNotNull()).drop("off_agent")
    shift_rows = shifts.select("shift_id", "bag_text", "name", "bounds").join(per_shift, "shift_id", "left")
    def typed(c):
        return "DECIMAL(18,2)" if c == CASH_COLUMN else "BIGINT"

    shift_rows = shift_rows.selectExpr(
        "bag_text AS bag",
        "name",
        "bounds",
        *[f"CAST(coalesce(`{c}`, 0) AS {typed(c)}) AS `{c}`" for c in cols],
        "0 AS _section",
    )
    off_rows = per_key.where(F.col("shift_id").isNull()).selectExpr(
        f"concat({sql_literal(OFF_SHIFT_PREFIX)}, off_agent) AS bag",
        "off_agent AS name",
        f"{sql_literal(OFF_SHIFT_BOUNDS)} AS bounds",
        *[
            (f"CAST(0 AS DECIMAL(18,2)) AS `{c}`" if c == CASH_COLUMN else f"CAST(`{c}` AS BIGINT) AS `{c}`")
            for c in cols
        ],
        "1 AS _section",
    )
    return (
        shift_rows.unionByName(off_rows)
        .orderBy(
            "_section",
            bag_sort_key("bag").asc_nulls_last(),
            F.col("name").asc_nulls_last(),
            F.col("bag").asc_nulls_last(),
        )
        .drop("_section")
    )


def scanned_by_bag(
    scans: DataFrame, shifts: DataFrame, cfg: AuditConfig = DEFAULT, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per canonical bag (and ``by`` group): matched scans per item over all
    the bag's shifts; cash summed, then truncated to whole dollars."""
    if cfg.latest_shift_only:
        if by:
            raise ValueError("scans are given to one shift over one ledger only")
        values = (f"{value} `{c}`" for c, value in item_counts(cfg).items())
        agg = scan_assignment(scans, shifts).groupBy("bag").agg(*map(F.expr, values))
    else:
        agg = scans_by_shift(scans, shifts.where("bag is not null"), item_counts(cfg), carry="bag", by=by)
    signs = {CASH_COLUMN: "-"} if cfg.cash_as_inflow else {}
    return agg.where("bag is not null").selectExpr(
        *by, "bag", *[f"{signs.get(c, '')}try_cast(`{c}` AS BIGINT) AS `{c}`" for c in cfg.item_columns]
    )


def attribution_coverage(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """One row: ledger rows whose agent is a roster holder, and all others."""
    holders = roster.select(F.col("name").alias("agent")).distinct().withColumn("_held", F.lit(True))
    per_agent = ledger.groupBy("agent").agg(F.count("*").alias("_n"))  # a busy agent joins as one row
    return per_agent.join(holders, "agent", "left").selectExpr(
        "coalesce(sum(if(_held, _n, 0)), 0) attributed", "coalesce(sum(if(_held, 0, _n)), 0) unmatched"
    )
