"""Scans and shifts on one time line per person.

A shift's scans are the running total at its end less the one before its start, so
no scan is ever paired with a shift: the work is one sort of scans and shift bounds,
whether shifts last an hour or, by a mistyped date, a thousand years.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

_ASSIGNED = "agent_key string, checkin_ts timestamp_ntz, shift_id long"


def scans_by_shift(
    scans: DataFrame, shifts: DataFrame, values: dict[str, str], carry: str = "shift_id", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per shift, the sums of ``values`` over its holder's scans from start to end, both included.

    ``values`` names aggregates over scans, such as ``{"n": "count(*)"}``.  Rows are
    per ``carry`` column of the shifts (several shifts add up) and value of the
    ``by`` columns.  A scan in several shifts counts in each.  Scans in none, those
    without a time included, are summed per agent, in rows with ``off_agent`` set.

    Scans are added up per agent and check-in time first.  These are whole
    minutes, so a busy agent's line is no longer than the event.
    """
    groups, each = "".join(f"`{c}`, " for c in by), lambda form: ", ".join(form.format(c) for c in values)
    return scans.sparkSession.sql(
        f"""
        with counted as (
            select {groups} agent, agent_key, checkin_ts, {", ".join(f"{v} `{c}`" for c, v in values.items())}
            from {{scans}} group by {groups} agent, agent_key, checkin_ts),
        line as (
            select {groups} agent_key person, checkin_ts at, 1 place, 0 opened, agent, null carried, {each("`{0}`")}
            from counted
            union all
            select {groups} name_key, bound.at, bound.place, bound.opened, null, carried, {each("null")}
            from (select {groups} name_key, {carry} carried, explode(array(
                    struct(start_ts at, 0 place, 1 opened), struct(end_ts at, 2 place, -1 opened))) bound
                from {{shifts}} where start_ts <= end_ts)),
        running as (
            select *, sum(opened) over so_far open_shifts, {each("sum(`{0}`) over so_far `{0} so far`")}
            from line
            window so_far as (partition by {groups} person order by at, place rows unbounded preceding))
        select {groups} carried `{carry}`, agent off_agent,
            {each("sum(case place when 0 then -`{0} so far` when 1 then `{0}` else `{0} so far` end) `{0}`")}
        from running where place <> 1 or open_shifts = 0
        group by {groups} carried, agent""",
        scans=scans,
        shifts=shifts,
    )


def latest_shifts(scans: DataFrame, shifts: DataFrame) -> DataFrame:
    """``scans`` with the ``shift_id`` of the one shift that each belongs to: of those it lies in, the one that starts last.

    Among equal starts the lowest ``shift_id`` counts; it is null for scans in no
    shift.  Shift starts and the distinct check-in times of a person are merged in
    order of time, with the shifts still open in a heap.
    """
    people = scans.sparkSession.sql(
        """
        select distinct agent_key, checkin_ts, 1 place, cast(null as long) shift_id, cast(null as timestamp_ntz) end_ts
        from {scans} where checkin_ts is not null
        union all
        select name_key, start_ts, 0, shift_id, end_ts from {shifts} where start_ts <= end_ts""",
        scans=scans,
        shifts=shifts,
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        person, open_shifts = None, []
        for batch in batches:
            ends = batch.column("end_ts").cast(pa.int64()).to_pylist()
            times = batch.column("checkin_ts").cast(pa.int64()).to_pylist()
            rows, found = [], []
            for i, (name, shift) in enumerate(zip(batch.column("agent_key").to_pylist(), batch.column("shift_id").to_pylist())):
                if name != person:
                    person, open_shifts = name, []
                if shift is not None:
                    heappush(open_shifts, (-times[i], shift, ends[i]))
                    continue
                while open_shifts and open_shifts[0][2] < times[i]:
                    heappop(open_shifts)
                if open_shifts:
                    rows.append(i)
                    found.append(open_shifts[0][1])
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = [taken.column("agent_key"), taken.column("checkin_ts"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["agent_key", "checkin_ts", "shift_id"])

    merged = people.repartition("agent_key").sortWithinPartitions("agent_key", "checkin_ts", "place")
    return scans.join(merged.mapInArrow(assign, _ASSIGNED), ["agent_key", "checkin_ts"], "left")
