"""Scans on a person's time line, and names with typing errors, against plain loops."""

import datetime
import random

from pyspark.sql import functions as F

from gatekeep.operators.names import near_names
from gatekeep.operators.timeline import latest_shifts, scans_by_shift

START = datetime.datetime(2026, 6, 19, 8)
SHIFTS = "shift_id long, name_key string, start_ts timestamp_ntz, end_ts timestamp_ntz"
SCANS = "agent string, agent_key string, checkin_ts timestamp_ntz, cash int"


def event(seed, longest):
    """Made-up scans and shifts of three people; some shifts overlap, touch or end before they start."""
    rng = random.Random(seed)
    minute = lambda upto: START + datetime.timedelta(minutes=rng.randrange(upto))
    shifts = [(i, rng.choice("abc"), a := minute(300), a + datetime.timedelta(minutes=rng.randrange(-20, longest))) for i in range(25)]
    people = [(x, rng.choice([x, x.upper()])) for x in rng.choices("abcd", k=300)]
    return shifts, [(agent, key, None if rng.random() < 0.05 else minute(400), rng.randrange(9)) for key, agent in people]


def test_totals_equal_those_of_pairs(spark):
    for longest in (60, 4_000_000):  # minutes; the second is a mistyped end date
        shifts, scans = event(longest, longest)
        found = scans_by_shift(
            spark.createDataFrame(scans, SCANS), spark.createDataFrame(shifts, SHIFTS), {"n": "count(*)", "cash": "sum(cash)"}
        ).collect()
        inside = lambda scan, shift: scan[1] == shift[1] and scan[2] is not None and shift[2] <= scan[2] <= shift[3]
        for shift in shifts:
            own = [s[3] for s in scans if inside(s, shift)]
            (row,) = [r for r in found if r.shift_id == shift[0]] or [None] if own or shift[2] <= shift[3] else [None]
            assert (row.n or 0, row.cash or 0) == (len(own), sum(own)) if row else not own
        off = [s for s in scans if not any(inside(s, x) for x in shifts)]
        assert {r.off_agent: (r.n, r.cash) for r in found if r.shift_id is None} == {
            agent: (sum(s[0] == agent for s in off), sum(s[3] for s in off if s[0] == agent)) for agent in {s[0] for s in off}
        }


def test_each_scan_belongs_to_the_latest_start(spark):
    shifts, scans = event(5, 200)
    rows = latest_shifts(spark.createDataFrame(scans, SCANS), spark.createDataFrame(shifts, SHIFTS)).collect()
    assert len(rows) == len(scans)
    for row in rows:
        open_shifts = [(-s[2].timestamp(), s[0]) for s in shifts if row.checkin_ts and s[1] == row.agent_key and s[2] <= row.checkin_ts <= s[3]]
        assert row.shift_id == (min(open_shifts)[1] if open_shifts else None)


def errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_near_names_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("aéB 🎪", k=rng.randrange(1, 7))).strip() for _ in range(120)} | {"a", " A ", "Zoë  Q"})
    form = lambda name: " ".join(name.lower().split())
    table = spark.createDataFrame([(n,) for n in [*names, None, names[0]]], "name string")
    found = [tuple(r) for r in near_names(table, table.where(F.length("name") > 1)).collect()]
    expected = {(a, b, errors(form(a), form(b))) for a in names for b in names if len(b) > 1 and errors(form(a), form(b)) <= 2}
    assert len(found) == len(set(found)) and set(found) == expected
