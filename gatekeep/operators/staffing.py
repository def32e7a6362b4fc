"""Who scanned where: name matching, shift overlaps and per-agent shares.

These reports explain the audit's attribution: which agents never match a
bag holder, which shifts overlap (so one scan counts twice), and how much of
each agent's work falls outside their shifts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekeep.config import NOT_CHECKED_IN, RESERVE_HOLDER
from gatekeep.functions import name_key
from gatekeep.operators.attribution import off_shift_scans, scan_counts, shift_matches
from gatekeep.operators.reports import hour_of
from gatekeep.operators.sheets import sheet_by_bag


def unmatched_agents(ledger: DataFrame, prepack: DataFrame) -> DataFrame:
    """Ledger agents equal to no holder name, with the holder name that
    matches only after ignoring case and padding (smallest such name)."""
    names = prepack.select(F.col("name").alias("agent")).where(F.col("agent").isNotNull()).distinct()
    near = (
        prepack.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("agent_key"))
        .agg(F.min("name").alias("near_name"))
    )
    per_agent = (
        ledger.where(F.col("agent") != NOT_CHECKED_IN)
        .join(names, "agent", "left_anti")
        .groupBy("agent", "agent_key")
        .agg(F.count("*").alias("scans"))
    )
    return per_agent.join(near, "agent_key", "left").select("agent", "scans", "near_name")


def agent_name_variants(ledger: DataFrame, prepack: DataFrame) -> DataFrame:
    """Name keys typed in two or more ways across the ledger and the bag sheet.
    Rows are first reduced per (key, spelling, source), so a hot name costs
    one partial aggregate."""
    ledger_names = (
        ledger.where(F.col("agent") != NOT_CHECKED_IN)
        .groupBy(F.col("agent_key").alias("name_key"), F.col("agent").alias("raw"))
        .agg(F.count("*").alias("ledger_rows"))
        .withColumn("bag_rows", F.lit(0).cast("bigint"))
    )
    bag_names = (
        prepack.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("name_key"), F.col("name").alias("raw"))
        .agg(F.count("*").alias("bag_rows"))
        .withColumn("ledger_rows", F.lit(0).cast("bigint"))
    )
    return (
        ledger_names.unionByName(bag_names)
        .groupBy("name_key")
        .agg(
            F.count_distinct("raw").alias("spellings"),
            F.sum("ledger_rows").cast("bigint").alias("ledger_rows"),
            F.sum("bag_rows").cast("bigint").alias("bag_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def gate_arrivals_by_bucket(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """(scan, shift) matches per gate of the shift and hour of the scan."""
    return (
        shift_matches(scans, shifts, carry=("shift_id", "gate"))
        .groupBy("gate", hour_of(F.col("checkin_ts")).alias("bucket_start"))
        .agg(F.count("*").alias("scans"))
    )


def off_shift_rate_by_agent(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    total = scans.groupBy("agent").agg(F.count("*").alias("scans"))
    off = off_shift_scans(scans, shifts).groupBy("agent").agg(F.count("*").alias("off_shift"))
    return (
        total.join(off, "agent", "left")
        .select(
            "agent",
            "scans",
            F.coalesce(F.col("off_shift"), F.lit(0)).cast("bigint").alias("off_shift"),
        )
        .withColumn("rate", (F.col("off_shift") / F.col("scans")).cast("double"))
    )


def multi_shift_scans(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Scan rows matching two or more shifts; repeated rows stay.

    Each scan row gets its own id before the join, so matches are grouped
    per row (a group is at most the shifts of one scan) and repeated rows
    come out as themselves -- no group of copies is gathered or re-emitted
    by one task, however many copies there are.
    """
    tagged = scans.withColumn("_row", F.monotonically_increasing_id())
    return (
        shift_matches(tagged, shifts)
        .groupBy("_row", "ticket_id", "agent", "checkin_ts")
        .agg(F.count_distinct("shift_id").alias("shifts"))
        .where(F.col("shifts") >= 2)
        .drop("_row")
    )


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Pairs of a person's valid shifts whose windows overlap or touch.

    Both sides are cut into the calendar days they cover and joined on
    (name key, day), so only shifts sharing a day are compared; each pair is
    kept once, on the day its overlap begins.
    """
    base = shifts.where(F.col("end_ts") >= F.col("start_ts")).select(
        "name_key", "sheet_row", "start_ts", "end_ts",
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day"),
    )
    a = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns])
    b = base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns])
    overlap_start = F.greatest("start_ts_a", "start_ts_b")
    cond = (
        (F.col("name_key_a") == F.col("name_key_b"))
        & (F.col("day_a") == F.col("day_b"))
        & (F.col("sheet_row_a") < F.col("sheet_row_b"))
        & (F.col("start_ts_a") <= F.col("end_ts_b"))
        & (F.col("start_ts_b") <= F.col("end_ts_a"))
        & (F.col("day_a") == F.to_date(overlap_start))
    )
    return a.join(b, cond).select(
        F.col("name_key_a").alias("name_key"),
        "sheet_row_a",
        "sheet_row_b",
        overlap_start.alias("overlap_start"),
        F.least("end_ts_a", "end_ts_b").alias("overlap_end"),
    )


def bag_labels(prepack: DataFrame) -> DataFrame:
    """'<bag> <name>: <shift_start> <start_date> - <shift_end> <end_date>'
    from each bag's first sheet row; a null cell reads 'nan'."""
    cells = ("name", "shift_start", "start_date", "shift_end", "end_date")
    first = sheet_by_bag(prepack, [], keep=cells)

    def cell(c):
        return F.coalesce(F.col(c), F.lit("nan"))

    label = F.concat(
        F.col("bag"), F.lit(" "), cell("name"), F.lit(": "), cell("shift_start"), F.lit(" "), cell("start_date"),
        F.lit(" - "), cell("shift_end"), F.lit(" "), cell("end_date"),
    )
    return first.select("bag", label.alias("label"))


def bag_gate(prepack: DataFrame) -> DataFrame:
    """Gate of each bag's first packed row."""
    return sheet_by_bag(prepack, [], keep=("gate",))



def gate_staff_load(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per gate and clock hour: people on shift, those of them without a scan
    there in that hour, and scans per person; reserve bags are left out.

    Shifts are cut to the hours between the first and the last scan, so a
    mistyped end date adds no hours.
    """
    staffed = shifts.where(F.col("name") != RESERVE_HOLDER)
    return scans.sparkSession.sql(
        """
        with matched as (
            select gate, name_key, cast(date_trunc('hour', checkin_ts) as timestamp_ntz) hour_start, sum(n) scans
            from {matches} group by all),
        present as (
            select gate, name_key,
                greatest(cast(date_trunc('hour', start_ts) as timestamp_ntz), (select min(hour_start) from matched)) first,
                least(cast(date_trunc('hour', end_ts - interval 1 microsecond) as timestamp_ntz),
                    (select max(hour_start) from matched)) last
            from {shifts} where start_ts < end_ts and exists (select 1 from matched)),
        people as (
            select gate, name_key, hour_start, scans, false on_shift from matched
            union all
            select gate, name_key, explode(sequence(first, last, interval 1 hour)), 0L, true
            from present where first <= last),
        per_person as (
            select gate, name_key, hour_start, sum(scans) scans, bool_or(on_shift) on_shift from people group by all)
        select gate, hour_start, count_if(on_shift) staff, count_if(on_shift and scans = 0) idle, sum(scans) scans,
            sum(scans) / nullif(count_if(on_shift), 0) scans_per_staff
        from per_person group by gate, hour_start""",
        matches=shift_matches(scan_counts(scans), staffed, carry=("gate", "name_key")),
        shifts=staffed.select("gate", "name_key", "start_ts", "end_ts"),
    )


def shift_attendance(ledger: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift: its holder's scans, how long after its start and before its end they lie, and the longest pause.

    Only distinct check-in times are paired with shifts, so a busy holder's rows
    are no more than the shift's minutes.  A shift without scans is one pause.
    """
    times = ledger.groupBy("agent_key", "checkin_ts").agg(F.count("*").alias("n"))
    staffed = shifts.where((F.col("name") != RESERVE_HOLDER) & (F.col("start_ts") < F.col("end_ts")))
    return ledger.sparkSession.sql(
        """
        with pauses as (
            select *, timestampdiff(minute, lag(checkin_ts, 1, start_ts) over (partition by sheet_row order by checkin_ts), checkin_ts) pause
            from {matches}),
        seen as (
            select sheet_row, sum(n) scans, min(checkin_ts) first_scan, max(checkin_ts) last_scan, max(pause) pause
            from pauses group by sheet_row)
        select sheet_row, bag, name, gate, start_ts, end_ts, coalesce(scans, 0) scans, first_scan, last_scan,
            timestampdiff(minute, start_ts, first_scan) late_minutes, timestampdiff(minute, last_scan, end_ts) early_minutes,
            greatest(pause, timestampdiff(minute, coalesce(last_scan, start_ts), end_ts)) longest_pause
        from {shifts} left join seen using (sheet_row)""",
        matches=shift_matches(times, staffed, carry=("sheet_row", "start_ts")),
        shifts=staffed,
    )


def gate_arrival_forecast(assigned: DataFrame, day: datetime.date) -> DataFrame:
    """Scans to expect per gate and hour of ``day``: the average of that hour over
    the days since the first scan, beside the ``actual`` ones.

    ``assigned`` are scans with the gate of their shift.  Only those before
    ``day`` count for the forecast; a gate without any has none.
    """
    hours = assigned.where("gate is not null and checkin_ts is not null").groupBy("gate", hour_of(F.col("checkin_ts")).alias("at"))
    return assigned.sparkSession.sql(
        """
        with earlier as (
            select gate, hour(at) hour, sum(n) n from {hours} where at < :day group by gate, hour(at)),
        days as (select datediff(:day, min(to_date(at))) n from {hours} where at < :day),
        slots as (select gate, hour from (select distinct gate from earlier) lateral view explode(sequence(0, 23)) as hour)
        select s.gate, cast(:day as timestamp_ntz) + make_dt_interval(0, s.hour) hour_start,
            coalesce(e.n, 0) / (select n from days) forecast, coalesce(a.n, 0) actual
        from slots s left join earlier e on e.gate = s.gate and e.hour = s.hour
        left join {hours} a on a.gate = s.gate and a.at = cast(:day as timestamp_ntz) + make_dt_interval(0, s.hour)""",
        hours=hours.agg(F.count("*").alias("n")),
        args={"day": day},
    )
