"""Plain-SQL statements of what the jobs return, for checking them.

Each constant is one DuckDB query over the event's tables registered as views
under their table names.  They restate the business rules row by row without
any of the distributed plan's choices (no day buckets, no partial
aggregates), so a test can run both on the same small tables and compare.
"""

from __future__ import annotations

from gatekeep.config import CASH_COLUMN, ITEMS, TOTAL_EXEMPT

# White space as Unicode defines it (what Python's str.strip removes).
_WS = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(e: str) -> str:
    return f"regexp_replace({_strip(e)}, '{_WS}+', ' ', 'g')"


def _cell_int(e: str) -> str:
    return f"coalesce(CAST(trunc(try_cast({_strip(e)} AS DECIMAL(38,10))) AS BIGINT), 0)"


def _bag_key(e: str) -> str:
    k = f"regexp_replace({_strip(e)}, '^(-?[0-9]+)\\.0+$', '\\1')"
    return f"nullif({k}, '')"


_DATE_FMTS = ("%Y-%m-%d", "%m/%d/%Y", "%b %d, %Y")
_TIME_FMTS = ("%H:%M", "%H:%M:%S", "%I:%M %p")


def _bound(d: str, t: str) -> str:
    text = _collapse(f"{_strip(d)} || ' ' || {_strip(t)}")
    tries = ", ".join(f"try_strptime({text}, '{df} {tf}')" for df in _DATE_FMTS for tf in _TIME_FMTS)
    return f"coalesce({tries})"


_ITEM_COLS = [c for _, c in ITEMS]

LATEST_TICKETS_CTE = r"""
latest AS (
  SELECT * FROM ticket_exports
  WHERE export_file = (
    SELECT arg_max(export_file, regexp_extract(export_file, '(\d{8}_\d{6})', 1) || '|' || export_file)
    FROM ticket_exports)
)"""

LEDGER_CTE = (
    LATEST_TICKETS_CTE
    + f""",
numbered AS (SELECT *, row_number() OVER () AS rid FROM latest),
cat AS (
  SELECT n.rid, arg_min(r.label, r.priority * 1000000 + r.rule_id) AS category
  FROM numbered n JOIN category_rules r
    ON list_bool_and(list_transform(r.needles, lambda x: contains(lower(n.ticket_name), x)))
  GROUP BY n.rid
),
ledger0 AS (
  SELECT n.*,
    coalesce(n.agent, 'Not Checked In') AS agent_n,
    try_strptime({_collapse('n.checkin_text')}, '%b %d, %Y %I:%M %p') AS checkin_ts,
    coalesce(c.category, 'Unknown') AS category,
    try_cast({_strip("replace(replace(n.price_text, '$', ''), ',', '')")} AS DECIMAL(18,2)) AS price
  FROM numbered n LEFT JOIN cat c ON n.rid = c.rid
),
ledger AS (
  SELECT rid, ticket_id, status, ticket_name, first_name, last_name, payment_source,
    agent_n AS agent, lower({_strip('agent_n')}) AS agent_key, checkin_ts,
    lower(dayname(checkin_ts)) AS checkin_day, category, price,
    CASE WHEN payment_source = 'Cash payment' AND price IS NOT NULL THEN price ELSE 0 END::DECIMAL(18,2) AS cash,
    checkin_text, price_text, refunded_by
  FROM ledger0
)"""
)

SHIFTS_CTE = f""",
roster AS (
  SELECT * FROM bag_prepack
  WHERE name IN (SELECT agent FROM ledger) OR name = 'EXTRAS'
),
scans AS (SELECT * FROM ledger WHERE agent IN (SELECT name FROM roster)),
shifts AS (
  SELECT * FROM (
    SELECT sheet_row AS shift_id, {_bag_key('bag_number')} AS bag, {_strip('bag_number')} AS bag_text,
      name, lower({_strip('name')}) AS name_key, gate,
      {_bound('start_date', 'shift_start')} AS start_ts, {_bound('end_date', 'shift_end')} AS end_ts,
      start_date || ' ' || shift_start || ' - ' || end_date || ' ' || shift_end AS bounds
    FROM roster
    WHERE name IS NOT NULL AND {_strip('name')} <> '')
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
),
matches AS (
  SELECT s.*, sh.shift_id, sh.bag AS shift_bag, sh.gate AS shift_gate
  FROM scans s JOIN shifts sh
    ON s.agent_key = sh.name_key AND s.checkin_ts BETWEEN sh.start_ts AND sh.end_ts
)"""


def _item_aggs(prefix_cash_trunc: bool) -> str:
    parts = []
    for label, col in ITEMS:
        if col == CASH_COLUMN:
            e = "sum(cash)"
            parts.append(f"CAST(trunc({e}) AS BIGINT) AS {col}" if prefix_cash_trunc else f"{e} AS {col}")
        else:
            parts.append(f"CAST(count_if(lower({_strip('category')}) = '{label.lower()}') AS BIGINT) AS {col}")
    return ",\n    ".join(parts)


# The audit covers the items present in the packed, counted and adjustment sheets.
_AUDIT_ITEMS = [c for c in _ITEM_COLS if c != "meals"]


def _sheet(table: str, items: list[str], present: list[str]) -> str:
    cols = ", ".join(
        f"arg_min({_cell_int(c) if c in present else '0'}, sheet_row) AS {c}" for c in items
    )
    return f"SELECT {_bag_key('bag_number')} AS bag, {cols} FROM {table} WHERE {_bag_key('bag_number')} IS NOT NULL GROUP BY 1"


def _audit_sql(all_bags: bool) -> str:
    items = _AUDIT_ITEMS
    scope = (
        "bags AS (SELECT bag FROM packed UNION SELECT bag FROM counted)"
        if all_bags
        else "bags AS (SELECT bag FROM counted WHERE bag IN (SELECT bag FROM roster_packed))"
    )
    diff = ",\n    ".join(
        f"coalesce(c.{i},0) + coalesce(s.{i},0) + coalesce(a.{i},0) - coalesce(p.{i},0) - coalesce(e.{i},0) AS {i}"
        for i in items
    )
    total = " + ".join(i for i in items if i not in TOTAL_EXEMPT)
    return f"""WITH {LEDGER_CTE}{SHIFTS_CTE},
counted AS ({_sheet('bag_counts', items, items)}),
roster_packed AS ({_sheet('roster', items, items)}),
packed AS (
  SELECT * FROM roster_packed
  UNION ALL SELECT * FROM ({_sheet('bag_prepack', items, items)}) WHERE bag NOT IN (SELECT bag FROM roster_packed)),
extra AS ({_sheet('bag_extras', items, items)}),
adjust AS ({_sheet('bag_adjustments', items, items)}),
scanned AS (
  SELECT shift_bag AS bag,
    {_item_aggs(True)}
  FROM matches WHERE shift_bag IS NOT NULL GROUP BY 1
),
{scope},
disc AS (
  SELECT b.bag,
    {diff}
  FROM bags b
  LEFT JOIN counted c ON b.bag = c.bag LEFT JOIN scanned s ON b.bag = s.bag
  LEFT JOIN adjust a ON b.bag = a.bag LEFT JOIN packed p ON b.bag = p.bag
  LEFT JOIN extra e ON b.bag = e.bag
)
SELECT bag, CAST({total} AS BIGINT) AS total_discrepancy, {", ".join(items)} FROM disc"""


BAG_AUDIT_SQL = _audit_sql(False)
BAG_AUDIT_ALL_BAGS_SQL = _audit_sql(True)

SCAN_SUMMARY_SQL = f"""WITH {LEDGER_CTE}{SHIFTS_CTE},
per_shift AS (SELECT shift_id, {_item_aggs(False)} FROM matches GROUP BY 1),
off AS (
  SELECT * FROM scans s WHERE NOT EXISTS (
    SELECT 1 FROM shifts sh WHERE s.agent_key = sh.name_key AND s.checkin_ts BETWEEN sh.start_ts AND sh.end_ts)
),
off_rows AS (SELECT agent, {_item_aggs(False)} FROM off GROUP BY 1)
SELECT sh.bag_text AS bag, sh.name, sh.bounds,
  {", ".join(f"CAST(coalesce(p.{c}, 0) AS {'DECIMAL(18,2)' if c == CASH_COLUMN else 'BIGINT'}) AS {c}" for c in _ITEM_COLS)}
FROM shifts sh LEFT JOIN per_shift p ON sh.shift_id = p.shift_id
UNION ALL
SELECT '⚠️' || agent, agent, 'Outside Scheduled Hours',
  {", ".join(f"CAST(0 AS DECIMAL(18,2)) AS {c}" if c == CASH_COLUMN else c for c in _ITEM_COLS)}
FROM off_rows"""

PREPARE_LEDGER_SQL = f"""WITH {LEDGER_CTE}
SELECT ticket_id, status, ticket_name, first_name, last_name, payment_source, agent, agent_key,
  checkin_ts, checkin_day, category, price, cash FROM ledger"""

OFF_SHIFT_SCANS_SQL = f"""WITH {LEDGER_CTE}{SHIFTS_CTE}
SELECT ticket_id, agent, checkin_ts, category FROM scans s WHERE NOT EXISTS (
  SELECT 1 FROM shifts sh WHERE s.agent_key = sh.name_key AND s.checkin_ts BETWEEN sh.start_ts AND sh.end_ts)"""

LATE_CORRECTIONS_SQL = """SELECT a.seq, a.received_at, CAST(count(*) AS BIGINT) AS overtaken_by
FROM count_corrections a JOIN count_corrections b ON b.seq > a.seq AND b.received_at < a.received_at
GROUP BY 1, 2"""


def _with(*ctes: str) -> str:
    return "WITH " + "".join(ctes)


_LEDGER = _with(LEDGER_CTE)
_SCANS = _with(LEDGER_CTE, SHIFTS_CTE)

_ITEM_LABELS = [(label, col) for label, col in ITEMS]


def _exact_item_counts() -> str:
    return ", ".join(f"CAST(count_if(category = '{label}') AS BIGINT) AS {col}" for label, col in _ITEM_LABELS)


def _bucket(ts: str, width: int) -> str:
    return (
        f"(date_trunc('day', {ts}) + to_minutes(CAST(floor((hour({ts}) * 60 + minute({ts})) / {width}) * {width} AS BIGINT)))"
    )


LATEST_TICKET_SNAPSHOT_SQL = f"WITH {LATEST_TICKETS_CTE} SELECT * FROM latest"

LEDGER_REPORT_SQL = f"""{_LEDGER}
SELECT ticket_id, status, first_name, last_name, ticket_name, category, checkin_ts, agent FROM ledger
WHERE status IN ('Checked In', 'Refunded')"""

PAGE_LEDGER_SQL = f"""{_LEDGER}, placed AS (
  SELECT ticket_id, checkin_ts, row_number() OVER (ORDER BY checkin_ts DESC NULLS LAST, ticket_id) - 1 AS place
  FROM ledger WHERE status IN ('Checked In', 'Refunded'))
SELECT place // 100 + 1 AS page, count(*) AS n_rows, arg_min(ticket_id, place) AS first_ticket_id,
  arg_max(ticket_id, place) AS last_ticket_id, arg_min_null(checkin_ts, place) AS first_checkin,
  arg_max_null(checkin_ts, place) AS last_checkin
FROM placed GROUP BY 1"""

ARRIVALS_BY_BUCKET_SQL = f"""{_LEDGER}
SELECT {_bucket('checkin_ts', 30)} AS bucket_start, category AS group_value, count(*) AS arrivals
FROM ledger WHERE checkin_ts IS NOT NULL GROUP BY 1, 2"""

_MATRIX = """SELECT date_trunc('minute', checkin_ts) AS minute,
  strftime(date_trunc('minute', checkin_ts), '%Y-%m-%d %I:%M %p') AS minute_label, agent, {counts}
FROM {source} WHERE checkin_ts IS NOT NULL {extra} GROUP BY 1, 2, 3"""

CHECKIN_MATRIX_SQL = f"{_LEDGER}\n" + _MATRIX.format(
    counts=_exact_item_counts(), source="ledger", extra="AND status = 'Checked In'"
)
ATTRIBUTED_MATRIX_SQL = f"{_SCANS}\n" + _MATRIX.format(counts=_exact_item_counts(), source="scans", extra="")

EXPORT_SLICE_SQL = f"""WITH {LATEST_TICKETS_CTE}
SELECT ticket_id, ticket_name, status, checkin_text, agent FROM latest
WHERE ticket_name IN ('Weekend Pass', 'Saturday Only Pass') AND status IN ('Checked In')
  AND CAST(try_strptime({_collapse('checkin_text')}, '%b %d, %Y %I:%M %p') AS DATE)
      BETWEEN DATE '2026-06-19' AND DATE '2026-06-20'"""

FACET_VALUES_SQL = f"""{_LEDGER}
SELECT DISTINCT facet, value FROM (
  SELECT 'category' AS facet, category AS value FROM ledger
  UNION ALL SELECT 'ticket_name', ticket_name FROM ledger
  UNION ALL SELECT 'agent', agent FROM ledger
  UNION ALL SELECT 'status', status FROM ledger
  UNION ALL SELECT 'bag', {_bag_key('bag_number')} FROM bag_prepack
) WHERE value IS NOT NULL"""

LEDGER_KPIS_SQL = f"""{_LEDGER}
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(coalesce(status = 'Checked In', false)) AS BIGINT) AS in_status,
  CAST(count_if(coalesce(status = 'Checked In' AND agent = 'Box Office Kiosk', false)) AS BIGINT) AS filtered
FROM ledger"""

ATTRIBUTION_COVERAGE_SQL = f"""{_SCANS}
SELECT CAST(count_if(agent IN (SELECT name FROM roster)) AS BIGINT) AS attributed,
  CAST(count_if(agent NOT IN (SELECT name FROM roster WHERE name IS NOT NULL)) AS BIGINT) AS unmatched
FROM ledger"""

_SUMMARY_ITEMS = " + ".join(f"CAST({c} AS DECIMAL(38,2))" for c in _ITEM_COLS)

ACCOUNTED_TOTALS_SQL = f"""WITH summary AS ({SCAN_SUMMARY_SQL}),
n AS ({_SCANS} SELECT count(*) AS n FROM scans)
SELECT CAST(sum({_SUMMARY_ITEMS}) AS DECIMAL(38,2)) AS grand_total,
  CAST(trunc(sum({_SUMMARY_ITEMS})) AS BIGINT) AS grand_total_shown,
  CAST((SELECT n FROM n) - sum({_SUMMARY_ITEMS}) AS DECIMAL(38,2)) AS unidentified
FROM summary"""

ITEMIZED_BREAKDOWN_SQL = f"""WITH summary AS ({SCAN_SUMMARY_SQL}),
sums AS (SELECT {", ".join(f"sum({c}) AS {c}" for c in _ITEM_COLS)} FROM summary),
long AS ({" UNION ALL ".join(f"SELECT '{label}' AS item, CAST({col} AS DECIMAL(38,2)) AS total FROM sums" for label, col in _ITEM_LABELS)})
SELECT item, CAST(trunc(total) AS BIGINT) AS total FROM long WHERE total > 0"""

DISCREPANCY_SERIES_SQL = f"""WITH audit AS ({BAG_AUDIT_SQL})
{" UNION ALL ".join(f"SELECT bag, '{c}' AS item, {c} AS value FROM audit" for c in _AUDIT_ITEMS)}"""

CUMULATIVE_SCANS_SQL = f"""{_LEDGER}
SELECT row_number() OVER (ORDER BY checkin_ts, ticket_id) AS running, ticket_id, checkin_ts, category
FROM ledger WHERE checkin_ts IS NOT NULL"""

REFUNDED_BUT_SCANNED_SQL = f"""{_LEDGER}
SELECT DISTINCT ticket_id, ticket_name, agent, checkin_ts, refunded_by, price FROM ledger
WHERE lower({_strip('status')}) = 'refunded' AND checkin_text IS NOT NULL"""

UNKNOWN_TICKET_NAMES_SQL = f"""{_LEDGER}
SELECT ticket_name, CAST(count(*) AS BIGINT) AS tickets, CAST(count_if(coalesce(status = 'Checked In', false)) AS BIGINT) AS checked_in
FROM ledger WHERE category = 'Unknown' GROUP BY 1"""

BAD_PRICE_ROWS_SQL = f"""{_LEDGER}
SELECT ticket_id, price_text, payment_source FROM ledger WHERE price_text IS NOT NULL AND price IS NULL"""

_ALL_SHIFTS_CTE = f"""all_shifts AS (
  SELECT * FROM (
    SELECT sheet_row, lower({_strip('name')}) AS name_key,
      {_bound('start_date', 'shift_start')} AS start_ts, {_bound('end_date', 'shift_end')} AS end_ts
    FROM bag_prepack WHERE name IS NOT NULL AND {_strip('name')} <> '')
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
)"""

OVERLAPPING_SHIFTS_SQL = f"""WITH {_ALL_SHIFTS_CTE}
SELECT a.name_key, a.sheet_row AS sheet_row_a, b.sheet_row AS sheet_row_b,
  greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM all_shifts a JOIN all_shifts b ON a.name_key = b.name_key AND a.sheet_row < b.sheet_row
WHERE a.end_ts >= a.start_ts AND b.end_ts >= b.start_ts AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts"""

MULTI_SHIFT_SCANS_SQL = f"""{_SCANS}
SELECT ticket_id, agent, checkin_ts, CAST(count(*) AS BIGINT) AS shifts FROM matches
GROUP BY rid, ticket_id, agent, checkin_ts HAVING count(*) >= 2"""

GATE_SHORTAGES_SQL = f"""WITH audit AS ({BAG_AUDIT_SQL}),
gates AS (SELECT {_bag_key('bag_number')} AS bag, arg_min(gate, sheet_row) AS gate FROM bag_prepack
          WHERE {_bag_key('bag_number')} IS NOT NULL GROUP BY 1)
SELECT g.gate, CAST(count(*) AS BIGINT) AS bags, CAST(count_if(total_discrepancy < 0) AS BIGINT) AS short_bags,
  CAST(sum(total_discrepancy) AS BIGINT) AS net,
  CAST(coalesce(sum(CASE WHEN total_discrepancy < 0 THEN total_discrepancy END), 0) AS BIGINT) AS shortage
FROM audit a LEFT JOIN gates g ON a.bag = g.bag GROUP BY g.gate"""

CASH_BY_AGENT_DAY_SQL = f"""{_LEDGER}
SELECT agent_key, CAST(checkin_ts AS DATE) AS checkin_date, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count_if(coalesce(payment_source = 'Cash payment', false)) AS BIGINT) AS cash_tickets, CAST(sum(cash) AS DECIMAL(28,2)) AS cash_total
FROM ledger WHERE status = 'Checked In' AND checkin_ts IS NOT NULL GROUP BY 1, 2"""

AGENT_HOURLY_SCAN_RATES_SQL = f"""{_LEDGER},
per_hour AS (SELECT agent_key, date_trunc('hour', checkin_ts) AS hour, count(*) AS n FROM ledger
             WHERE checkin_ts IS NOT NULL AND agent <> 'Not Checked In' GROUP BY 1, 2)
SELECT agent_key, CAST(sum(n) AS BIGINT) AS scans, CAST(count(*) AS BIGINT) AS active_hours,
  CAST(max(n) AS BIGINT) AS peak_scans, min(hour) FILTER (WHERE n = peak) AS peak_hour
FROM (SELECT *, max(n) OVER (PARTITION BY agent_key) AS peak FROM per_hour) GROUP BY 1"""

UNMATCHED_AGENTS_SQL = f"""{_LEDGER},
near AS (SELECT lower({_strip('name')}) AS k, min(name) AS near_name FROM bag_prepack WHERE name IS NOT NULL GROUP BY 1)
SELECT agent, CAST(count(*) AS BIGINT) AS scans, any_value(near_name) AS near_name
FROM ledger l LEFT JOIN near ON l.agent_key = near.k
WHERE agent <> 'Not Checked In' AND agent NOT IN (SELECT name FROM bag_prepack WHERE name IS NOT NULL)
GROUP BY agent"""

CHECKINS_BY_WEEKDAY_SQL = f"""{_LEDGER}
SELECT checkin_day, category, CAST(count(*) AS BIGINT) AS checkins FROM ledger
WHERE status = 'Checked In' AND checkin_day IS NOT NULL GROUP BY 1, 2"""

GATE_ARRIVALS_BY_BUCKET_SQL = f"""{_SCANS}
SELECT shift_gate AS gate, date_trunc('hour', checkin_ts) AS bucket_start, CAST(count(*) AS BIGINT) AS scans
FROM matches GROUP BY 1, 2"""

OFF_SHIFT_RATE_BY_AGENT_SQL = f"""WITH off AS ({OFF_SHIFT_SCANS_SQL}),
off_n AS (SELECT agent, count(*) AS n FROM off GROUP BY 1),
all_n AS ({_SCANS} SELECT agent, count(*) AS n FROM scans GROUP BY 1)
SELECT a.agent, CAST(a.n AS BIGINT) AS scans, CAST(coalesce(o.n, 0) AS BIGINT) AS off_shift,
  CAST(coalesce(o.n, 0) AS DOUBLE) / a.n AS rate
FROM all_n a LEFT JOIN off_n o ON a.agent = o.agent"""

REVENUE_BY_CATEGORY_SQL = f"""{_LEDGER}
SELECT category, payment_source, CAST(count(*) AS BIGINT) AS tickets, CAST(count(price) AS BIGINT) AS priced,
  CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(sum(cash), 0) AS DECIMAL(28,2)) AS cash
FROM ledger GROUP BY 1, 2"""

_STAMP = r"regexp_extract(export_file, '(\d{8}_\d{6})', 1)"

EXPORT_FILE_INVENTORY_SQL = f"""WITH files AS (
  SELECT export_file, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets,
    CAST(count(DISTINCT ticket_id) FILTER (WHERE status = 'Checked In') AS BIGINT) AS checked_in,
    {_STAMP} AS stamp
  FROM ticket_exports GROUP BY export_file)
SELECT f.export_file, f.received_at, f.rows, f.tickets, f.checked_in,
  EXISTS (SELECT 1 FROM files g WHERE g.stamp > f.stamp AND g.received_at < f.received_at) AS late
FROM files f"""

AGENT_NAME_VARIANTS_SQL = f"""{_LEDGER},
names AS (
  SELECT agent_key AS name_key, agent AS raw, 1 AS from_ledger FROM ledger WHERE agent <> 'Not Checked In'
  UNION ALL SELECT lower({_strip('name')}), name, 0 FROM bag_prepack WHERE name IS NOT NULL)
SELECT name_key, CAST(count(DISTINCT raw) AS BIGINT) AS spellings,
  CAST(sum(from_ledger) AS BIGINT) AS ledger_rows, CAST(sum(1 - from_ledger) AS BIGINT) AS bag_rows
FROM names GROUP BY 1 HAVING count(DISTINCT raw) >= 2"""

KPIS_PER_EXPORT_SQL = """SELECT export_file, CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(coalesce(status = 'Checked In', false)) AS BIGINT) AS checked_in,
  CAST(count_if(coalesce(status = 'Refunded', false)) AS BIGINT) AS refunded,
  CAST(count_if(coalesce(agent, 'Not Checked In') = 'Box Office Kiosk') AS BIGINT) AS kiosk,
  CAST(count_if(agent IS NULL) AS BIGINT) AS no_agent
FROM ticket_exports GROUP BY 1"""

DUPLICATE_EXPORT_ROWS_SQL = """SELECT export_file, ticket_id, CAST(count(*) AS BIGINT) AS copies
FROM ticket_exports GROUP BY 1, 2 HAVING count(*) >= 2"""

_VERSIONS_CTE = f"""versions AS (
  SELECT export_file, {_STAMP} AS stamp, strptime({_STAMP}, '%Y%m%d_%H%M%S') AS export_time,
    row_number() OVER (ORDER BY {_STAMP}, export_file) AS rank
  FROM (SELECT DISTINCT export_file FROM ticket_exports)),
tv AS (SELECT DISTINCT t.*, v.rank, v.export_time FROM ticket_exports t JOIN versions v USING (export_file))"""

_TRACKED = ("status", "ticket_name", "checkin_text", "agent", "price_text", "payment_source", "refunded_by", "refund_text")

SNAPSHOT_CHANGES_SQL = f"""WITH {_VERSIONS_CTE},
pairs AS (
  SELECT v.export_file, p.export_file AS previous_file, v.rank FROM versions v JOIN versions p ON p.rank = v.rank - 1)
SELECT pr.export_file, pr.previous_file, c.ticket_id, 'added' AS change
FROM pairs pr JOIN tv c ON c.rank = pr.rank
WHERE NOT EXISTS (SELECT 1 FROM tv o WHERE o.rank = pr.rank - 1 AND o.ticket_id = c.ticket_id)
UNION ALL
SELECT pr.export_file, pr.previous_file, o.ticket_id, 'removed'
FROM pairs pr JOIN tv o ON o.rank = pr.rank - 1
WHERE NOT EXISTS (SELECT 1 FROM tv c WHERE c.rank = pr.rank AND c.ticket_id = o.ticket_id)
UNION ALL
SELECT pr.export_file, pr.previous_file, c.ticket_id, 'changed'
FROM pairs pr JOIN tv c ON c.rank = pr.rank JOIN tv o ON o.rank = pr.rank - 1 AND o.ticket_id = c.ticket_id
WHERE {" OR ".join(f"c.{f} IS DISTINCT FROM o.{f}" for f in _TRACKED)}"""

NEW_CHECKINS_PER_EXPORT_SQL = f"""WITH {_VERSIONS_CTE}
SELECT c.export_file, c.ticket_id, c.agent, c.checkin_text,
  try_strptime({_collapse('c.checkin_text')}, '%b %d, %Y %I:%M %p') AS checkin_ts
FROM tv c WHERE c.checkin_text IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM tv p WHERE p.rank = c.rank - 1 AND p.ticket_id = c.ticket_id AND p.checkin_text IS NOT NULL)"""

TICKET_STATUS_HISTORY_SQL = f"""WITH {_VERSIONS_CTE},
marked AS (
  SELECT ticket_id, status, rank, export_time,
    CASE WHEN lag(rank) OVER w IS NULL OR lag(rank) OVER w <> rank - 1
           OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS start
  FROM tv WINDOW w AS (PARTITION BY ticket_id ORDER BY rank)),
grouped AS (SELECT *, sum(start) OVER (PARTITION BY ticket_id ORDER BY rank) AS grp FROM marked),
intervals AS (SELECT ticket_id, any_value(status) AS status, min(export_time) AS valid_from, max(rank) AS last
              FROM grouped GROUP BY ticket_id, grp)
SELECT i.ticket_id, i.status, i.valid_from, v.export_time AS valid_to
FROM intervals i LEFT JOIN versions v ON v.rank = i.last + 1"""

BAG_LABELS_SQL = f"""SELECT bag, bag || ' ' || coalesce(name, 'nan') || ': ' || coalesce(shift_start, 'nan') || ' ' ||
  coalesce(start_date, 'nan') || ' - ' || coalesce(shift_end, 'nan') || ' ' || coalesce(end_date, 'nan') AS label
FROM (SELECT {_bag_key('bag_number')} AS bag, arg_min(name, sheet_row) AS name, arg_min(shift_start, sheet_row) AS shift_start,
  arg_min(start_date, sheet_row) AS start_date, arg_min(shift_end, sheet_row) AS shift_end,
  arg_min(end_date, sheet_row) AS end_date, min(sheet_row) AS first_row
  FROM bag_prepack WHERE {_bag_key('bag_number')} IS NOT NULL GROUP BY 1)"""

_SHEETS = {
    "bag_prepack": _ITEM_COLS,
    "bag_counts": _ITEM_COLS,
    "bag_extras": _ITEM_COLS,
    "bag_adjustments": [c for c in _ITEM_COLS if c != "meals"],
}


def _anomalies(table: str, col: str) -> str:
    num = f"try_cast({_strip(col)} AS DECIMAL(38,10))"
    blank = f"({col} IS NULL OR {_strip(col)} = '')"
    return (
        f"SELECT '{table}' AS sheet, '{col}' AS item, CAST(count_if({blank}) AS BIGINT) AS blank, "
        f"CAST(count_if(NOT {blank} AND {num} IS NULL) AS BIGINT) AS non_numeric, "
        f"CAST(count_if({num} IS NOT NULL AND {num} <> trunc({num})) AS BIGINT) AS fractional, "
        f"CAST(count_if({num} < 0) AS BIGINT) AS negative FROM {table}"
    )


SHEET_CELL_ANOMALIES_SQL = " UNION ALL ".join(_anomalies(t, c) for t, cols in _SHEETS.items() for c in cols)


def _conflicts(table: str, cols: list[str]) -> str:
    cells = ", ".join(_cell_int(c) for c in cols)
    return f"""SELECT '{table}' AS sheet, bag, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT raw) AS BIGINT) AS raw_forms, count(DISTINCT cells) > 1 AS conflicting
FROM (SELECT {_bag_key('bag_number')} AS bag, bag_number AS raw, row({cells}) AS cells FROM {table})
GROUP BY bag HAVING count(*) >= 2 OR bool_or(raw IS DISTINCT FROM bag) OR bag IS NULL"""


BAG_KEY_CONFLICTS_SQL = " UNION ALL ".join(_conflicts(t, c) for t, c in _SHEETS.items())

_CLOCK = "try_strptime({c}, '%H:%M')"


def _clock_minutes(cell: str, default: int) -> str:
    t = f"try_strptime({_strip(cell)}, '%H:%M')"
    return f"coalesce(hour({t}) * 60 + minute({t}), {default})"


def _shift_date(cell: str) -> str:
    text = _collapse(cell)
    return "coalesce(" + ", ".join(f"CAST(try_strptime({text}, '{d}') AS DATE)" for d in _DATE_FMTS) + ")"


ALLOCATION_EXPORT_SQL = f"""{_LEDGER},
win AS (
  SELECT *, CASE WHEN e < s THEN e + INTERVAL 1 DAY ELSE e END AS end_ts, s AS start_ts FROM (
    SELECT sheet_row, bag_number, gate, name, day, shift_start, shift_end, lower({_strip('name')}) AS name_key,
      CAST({_shift_date('start_date')} AS TIMESTAMP) + to_minutes({_clock_minutes('shift_start', 0)}) AS s,
      CAST({_shift_date('start_date')} AS TIMESTAMP) + to_minutes({_clock_minutes('shift_end', 23 * 60 + 59)}) AS e
    FROM bag_prepack)),
hits AS (
  SELECT w.sheet_row, l.ticket_name FROM win w JOIN ledger l
    ON l.agent_key = w.name_key AND l.checkin_ts BETWEEN w.start_ts AND w.end_ts
  WHERE l.status = 'Checked In' AND l.checkin_ts IS NOT NULL),
counts AS (
  SELECT sheet_row, {", ".join(f"count_if(contains(lower({_strip('ticket_name')}), '{label.lower()}')) AS {col}" for label, col in _ITEM_LABELS)}
  FROM hits GROUP BY 1)
SELECT coalesce(w.bag_number, 'N/A') AS bag, coalesce(w.gate, 'N/A') AS gate, coalesce(w.name, 'N/A') AS staff,
  coalesce(w.shift_start, 'nan') || ' - ' || coalesce(w.shift_end, 'nan') AS shift_window, coalesce(w.day, 'N/A') AS day,
  {", ".join(f"CAST(coalesce(c.{col}, 0) AS BIGINT) AS {col}" for _, col in _ITEM_LABELS)}
FROM win w LEFT JOIN counts c ON w.sheet_row = c.sheet_row"""

SCAN_GAP_QUANTILES_SQL = f"""{_LEDGER},
rows_ AS (SELECT agent_key, checkin_ts FROM ledger WHERE checkin_ts IS NOT NULL AND agent <> 'Not Checked In'),
gaps AS (
  SELECT agent_key, date_diff('minute', lag(checkin_ts) OVER (PARTITION BY agent_key ORDER BY checkin_ts), checkin_ts) AS gap
  FROM rows_),
ranked AS (
  SELECT agent_key, gap, row_number() OVER (PARTITION BY agent_key ORDER BY gap) AS r,
    count(*) OVER (PARTITION BY agent_key) AS n
  FROM gaps WHERE gap IS NOT NULL)
SELECT agent_key, CAST(n + 1 AS BIGINT) AS scans, CAST(gap AS DOUBLE) AS median_gap
FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)"""

REFRESH_ON_SNAPSHOT_SQL = f"""WITH {LATEST_TICKETS_CTE}, v AS (SELECT DISTINCT export_file FROM latest),
arrivals AS ({ARRIVALS_BY_BUCKET_SQL})
SELECT (SELECT export_file FROM v) AS version, * FROM arrivals"""

CORRECTION_DEDUPE_STREAM_SQL = """SELECT min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS copies
FROM count_corrections GROUP BY payload"""

STREAMING_ARRIVALS_SQL = f"""WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM ticket_exports),
cat AS (
  SELECT n.rid, arg_min(r.label, r.priority * 1000000 + r.rule_id) AS category
  FROM numbered n JOIN category_rules r
    ON list_bool_and(list_transform(r.needles, lambda x: contains(lower(n.ticket_name), x)))
  GROUP BY n.rid),
parsed AS (
  SELECT n.ticket_id, {_STAMP} || '|' || n.export_file AS version,
    try_strptime({_collapse('n.checkin_text')}, '%b %d, %Y %I:%M %p') AS checkin_ts, coalesce(c.category, 'Unknown') AS category
  FROM numbered n LEFT JOIN cat c ON n.rid = c.rid),
first AS (
  SELECT ticket_id, arg_min(checkin_ts, version) AS checkin_ts, arg_min(category, version) AS category
  FROM parsed WHERE checkin_ts IS NOT NULL GROUP BY 1)
SELECT {_bucket('checkin_ts', 30)} AS bucket_start, category, CAST(count(*) AS BIGINT) AS arrivals FROM first GROUP BY 1, 2"""


def _editable_labels(locked: tuple[str, ...], sheet_cols: list[str]) -> str:
    labels = [lab for lab, col in ITEMS if col in sheet_cols and not any(x in lab.lower() for x in locked)]
    return "[" + ", ".join(f"'{lab}'" for lab in labels) + "]"


_LOCKED = ("first", "upgrades", "meals")
_ALL_COLS = _ITEM_COLS
_ADJ_COLS = [c for c in _ITEM_COLS if c != "meals"]

VALIDATE_CORRECTIONS_SQL = f"""WITH c AS (
  SELECT seq, payload, coalesce(json_valid(payload), false) AS valid FROM count_corrections),
o AS (SELECT *, valid AND json_type(CASE WHEN valid THEN payload END) = 'OBJECT' AS is_obj FROM c),
p AS (
  SELECT seq, payload, is_obj,
    CASE WHEN is_obj AND json_type(payload, '$.worksheet') IN ('UBIGINT', 'BIGINT') THEN
      CASE CAST(json_extract(payload, '$.worksheet') AS BIGINT)
        WHEN 41002773 THEN 'Counted' WHEN 90221554 THEN 'Extras' WHEN 67734019 THEN 'Auditor' END END AS destination,
    CASE WHEN is_obj THEN {_bag_key("json_extract_string(payload, '$.bag_number')")} END AS bag,
    CASE WHEN is_obj THEN list_filter(json_keys(payload), lambda k: starts_with(k, 'ticket_')) END AS tkeys
  FROM o),
keys AS (
  SELECT DISTINCT 'Counted' AS destination, {_bag_key('bag_number')} AS bag FROM bag_counts
  UNION SELECT DISTINCT 'Extras', {_bag_key('bag_number')} FROM bag_extras
  UNION SELECT DISTINCT 'Auditor', {_bag_key('bag_number')} FROM bag_adjustments),
checked AS (
  SELECT p.*, k.bag IS NOT NULL AS known,
    CASE p.destination WHEN 'Counted' THEN {_editable_labels(_LOCKED, _ALL_COLS)}
      WHEN 'Extras' THEN {_editable_labels(_LOCKED, _ALL_COLS)} ELSE {_editable_labels((), _ADJ_COLS)} END AS editable,
    CASE p.destination WHEN 'Counted' THEN 0 ELSE -100 END AS minimum
  FROM p LEFT JOIN keys k ON p.destination = k.destination AND p.bag = k.bag)
SELECT seq, destination, bag,
  reason IS NULL AS ok, reason
FROM (
  SELECT seq, destination, bag,
    CASE WHEN NOT is_obj THEN 'bad json'
      WHEN destination IS NULL THEN 'unknown worksheet'
      WHEN NOT known THEN 'unknown bag'
      WHEN len(list_filter(tkeys, lambda k: NOT list_contains(editable, substr(k, 8)))) > 0 THEN 'item not editable'
      WHEN len(list_filter(tkeys, lambda k: json_type(payload, '$."' || k || '"') NOT IN ('UBIGINT', 'BIGINT'))) > 0
        THEN 'not an integer'
      WHEN len(list_filter(tkeys, lambda k: CAST(json_extract(payload, '$."' || k || '"') AS BIGINT) < minimum)) > 0
        THEN 'below minimum'
    END AS reason
  FROM checked)"""


def _sheet_long(table: str, destination: str, cols: list[str]) -> str:
    wide = _sheet(table, cols, cols)
    parts = " UNION ALL ".join(f"SELECT '{destination}' AS destination, bag, '{c}' AS item, {c} AS value FROM w" for c in cols)
    return f"(WITH w AS ({wide}) {parts})"


_LABEL_TO_COL = "CASE " + " ".join(f"WHEN lab = '{lab}' THEN '{col}'" for lab, col in ITEMS) + " END"

APPLY_CORRECTIONS_SQL = f"""WITH v AS ({VALIDATE_CORRECTIONS_SQL}),
okc AS (SELECT c.seq, v.destination, v.bag, c.payload FROM v JOIN count_corrections c ON v.seq = c.seq WHERE v.ok),
entries AS (
  SELECT destination, bag, seq, substr(k, 8) AS lab, CAST(json_extract(payload, '$."' || k || '"') AS BIGINT) AS value
  FROM okc, unnest(list_filter(json_keys(payload), lambda k: starts_with(k, 'ticket_'))) AS t(k)),
latest AS (
  SELECT destination, bag, {_LABEL_TO_COL} AS item, arg_max(value, seq) AS value FROM entries GROUP BY 1, 2, 3),
cells AS (
  SELECT * FROM {_sheet_long('bag_counts', 'Counted', _ALL_COLS)}
  UNION ALL SELECT * FROM {_sheet_long('bag_extras', 'Extras', _ALL_COLS)}
  UNION ALL SELECT * FROM {_sheet_long('bag_adjustments', 'Auditor', _ADJ_COLS)})
SELECT c.destination, c.bag, c.item, CAST(coalesce(l.value, c.value) AS BIGINT) AS value
FROM cells c LEFT JOIN latest l ON c.destination = l.destination AND c.bag = l.bag AND c.item = l.item"""


# The audit of checked-in tickets without the bags 1 to 12.
BAG_AUDIT_FOR_SELECTION_SQL = BAG_AUDIT_SQL.replace(
    "numbered AS (SELECT *, row_number() OVER () AS rid FROM latest)",
    "numbered AS (SELECT *, row_number() OVER () AS rid FROM latest WHERE status = 'Checked In')",
).replace(
    "SELECT * FROM bag_prepack\n  WHERE name IN (SELECT agent FROM ledger) OR name = 'EXTRAS'",
    f"SELECT * FROM bag_prepack\n  WHERE (name IN (SELECT agent FROM ledger) OR name = 'EXTRAS')\n"
    f"    AND {_bag_key('bag_number')} NOT IN ({', '.join(repr(str(n)) for n in range(1, 13))})",
)

CASH_BAG_RECONCILIATION_SQL = f"""WITH audit AS ({BAG_AUDIT_SQL}),
roster_rows AS (SELECT arg_min(coalesce(name, ''), sheet_row) AS holder, {_bag_key('bag_number')} AS bag,
    arg_min({_cell_int('cash')}, sheet_row) AS opening
  FROM bag_prepack WHERE name = 'EXTRAS' OR name IN (
    SELECT coalesce(agent, 'Not Checked In') FROM ticket_exports
    WHERE export_file = (SELECT arg_max(export_file, {_STAMP}) FROM ticket_exports))
  GROUP BY 2),
e AS ({_sheet('bag_extras', ['cash'], ['cash'])}), c AS ({_sheet('bag_counts', ['cash'], ['cash'])}),
a AS ({_sheet('bag_adjustments', ['cash'], ['cash'])}),
s AS (WITH {LEDGER_CTE}{SHIFTS_CTE} SELECT shift_bag AS bag, sum(cash) AS cash FROM matches GROUP BY 1)
SELECT bag, holder, opening, coalesce(e.cash, 0) AS added, coalesce(s.cash, 0) AS taken,
  opening + coalesce(e.cash, 0) + coalesce(s.cash, 0) AS expected, c.cash AS counted, coalesce(a.cash, 0) AS adjusted,
  c.cash + coalesce(a.cash, 0) - opening - coalesce(e.cash, 0) - coalesce(s.cash, 0) AS difference
FROM audit JOIN roster_rows USING (bag) JOIN c USING (bag) LEFT JOIN e USING (bag) LEFT JOIN a USING (bag)
  LEFT JOIN s USING (bag)"""

_FIRST_ROW = f"""SELECT {_bag_key('bag_number')} AS bag, unnest(arg_min({{'gate': gate, 'shift': shift,
    'event_day': coalesce({', '.join(f"try_strptime({_collapse('start_date')}, '{f}')" for f in _DATE_FMTS)})::DATE}}, sheet_row))
  FROM bag_prepack GROUP BY 1"""
_ROLL_UP = """count(*) AS bags, count_if(total_discrepancy < 0) AS short_bags, sum(total_discrepancy) AS net,
  sum(least(total_discrepancy, 0)) AS shortage, """ + ", ".join(f"sum({c}) AS {c}" for c in _AUDIT_ITEMS)

BAG_AUDIT_BY_GATE_DAY_SQL = f"""WITH audit AS ({BAG_AUDIT_SQL}),
rows AS (SELECT * FROM audit LEFT JOIN ({_FIRST_ROW}) USING (bag))
SELECT 'day' AS level, gate, event_day, NULL AS shift, {_ROLL_UP} FROM rows GROUP BY gate, event_day
UNION ALL SELECT 'shift', gate, event_day, shift, {_ROLL_UP} FROM rows GROUP BY gate, event_day, shift"""

GATE_STAFF_LOAD_SQL = f"""{_SCANS},
m AS (SELECT shift_gate AS gate, agent_key, date_trunc('hour', checkin_ts) AS h FROM matches
  JOIN shifts USING (shift_id) WHERE name <> 'EXTRAS'),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM m),
staffed AS (SELECT DISTINCT gate, name_key, h FROM shifts JOIN hours
  ON start_ts < end_ts AND start_ts < h + INTERVAL 1 HOUR AND end_ts > h WHERE name <> 'EXTRAS'),
slots AS (SELECT gate, h FROM m UNION SELECT gate, h FROM staffed)
SELECT *, scans / nullif(staff, 0) AS scans_per_staff FROM (
SELECT gate, h AS hour_start,
  (SELECT count(*) FROM staffed s WHERE s.h = o.h AND s.gate IS NOT DISTINCT FROM o.gate) AS staff,
  (SELECT count(*) FROM staffed s WHERE s.h = o.h AND s.gate IS NOT DISTINCT FROM o.gate AND NOT EXISTS (
     SELECT 1 FROM m WHERE m.h = s.h AND m.gate IS NOT DISTINCT FROM s.gate AND m.agent_key = s.name_key)) AS idle,
  (SELECT count(*) FROM m WHERE m.h = o.h AND m.gate IS NOT DISTINCT FROM o.gate) AS scans
FROM slots o)"""

ARRIVAL_CURVES_SQL = f"""{_LEDGER},
b AS (SELECT time_bucket(INTERVAL 15 MINUTE, checkin_ts) AS t, ticket_name FROM ledger
  WHERE checkin_ts IS NOT NULL AND category IN ('Weekend', 'Saturday', 'Sunday') AND status IN ('Checked In', 'Refunded'))
SELECT t AS bucket_start, ticket_name, count(*) AS arrivals,
  (SELECT count(*) FROM b x WHERE x.t <= b.t AND x.ticket_name IS NOT DISTINCT FROM b.ticket_name) AS name_total,
  (SELECT count(*) FROM b x WHERE x.t <= b.t) AS running_total
FROM b GROUP BY t, ticket_name"""

# The ledger of the rows that show each ticket last.
_LAST_SEEN = LEDGER_CTE.replace(LATEST_TICKETS_CTE, f"""
latest AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ticket_exports
  QUALIFY {_STAMP} = max({_STAMP}) OVER (PARTITION BY ticket_id))""").replace(
    "checkin_text, price_text, refunded_by", "checkin_text, refund_text, refunded_by, export_file"
)
TICKET_REGISTER_SQL = f"""WITH {_LAST_SEEN}
SELECT ticket_id, first_file, export_file AS last_file, export_file <> (SELECT max_by(export_file, {_STAMP}) FROM ticket_exports) AS gone,
  status, first_name, last_name, ticket_name, category, checkin_ts, agent, refunded_by,
  try_strptime({_collapse('refund_text')}, '%b %d, %Y %I:%M %p') AS refund_ts, cash
FROM ledger JOIN (SELECT ticket_id, min_by(export_file, {_STAMP}) AS first_file FROM ticket_exports GROUP BY 1) USING (ticket_id)"""

_STOCK_ITEMS = [(label, c) for label, c in ITEMS if c != CASH_COLUMN]
_EVERY_EXPORT = LEDGER_CTE.replace(
    LATEST_TICKETS_CTE, "latest AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ticket_exports)"
).replace("checkin_text, price_text", "checkin_text, export_file")
STOCK_OUTLOOK_SQL = f"""WITH {_EVERY_EXPORT},
items AS (SELECT unnest({[label.lower() for label, _ in _STOCK_ITEMS]}) AS label, unnest({[c for _, c in _STOCK_ITEMS]}) AS item),
stock AS (UNPIVOT (
  {_sheet('bag_prepack', [c for _, c in _STOCK_ITEMS], [c for _, c in _STOCK_ITEMS])}
  UNION ALL {_sheet('bag_extras', [c for _, c in _STOCK_ITEMS], [c for _, c in _STOCK_ITEMS])}
) ON {', '.join(c for _, c in _STOCK_ITEMS)} INTO NAME item VALUE v),
supplies AS (SELECT item, sum(v) AS supply FROM stock GROUP BY 1)
SELECT f.export_file, item, any_value(supply) AS supply, count(checkin_text) AS handed_out,
  any_value(supply) - count(checkin_text) AS remaining,
  count_if(ticket_id IS NOT NULL AND checkin_text IS NULL AND coalesce(lower({_strip('status')}) <> 'refunded', true)) AS outstanding,
  any_value(supply) - count(checkin_text)
    - count_if(ticket_id IS NOT NULL AND checkin_text IS NULL AND coalesce(lower({_strip('status')}) <> 'refunded', true)) AS surplus
FROM (SELECT DISTINCT export_file FROM ticket_exports) f CROSS JOIN items JOIN supplies USING (item)
  LEFT JOIN ledger l ON l.export_file = f.export_file AND lower(l.category) = label GROUP BY 1, 2"""

TICKET_TRANSFER_CHAIN_SQL = f"""WITH named AS (
  SELECT DISTINCT ticket_id, export_file, {_STAMP} AS stamp,
    {_collapse("concat_ws(' ', holder_first_name, holder_last_name)")} AS to_name FROM ticket_holders),
steps AS (SELECT *, lag(export_file) OVER w AS previous_file, lag(to_name) OVER w AS from_name
  FROM named WHERE to_name <> '' WINDOW w AS (PARTITION BY ticket_id ORDER BY stamp))
SELECT ticket_id, row_number() OVER (PARTITION BY ticket_id ORDER BY stamp) AS step, previous_file, export_file, from_name, to_name
FROM steps WHERE lower(from_name) <> lower(to_name)"""

_ASSIGNED_CTE = """,
best AS (SELECT m.rid, arg_min(sh.shift_id, (-epoch_us(sh.start_ts), sh.shift_id)) AS shift_id
         FROM matches m JOIN shifts sh ON sh.shift_id = m.shift_id GROUP BY 1),
assigned AS (SELECT s.*, sh.shift_id AS sheet_row, sh.bag, sh.gate, sh.start_ts AS shift_start_ts
             FROM scans s LEFT JOIN best b ON s.rid = b.rid LEFT JOIN shifts sh ON sh.shift_id = b.shift_id)"""

SCAN_ASSIGNMENT_SQL = f"""{_SCANS}{_ASSIGNED_CTE}
SELECT ticket_id, agent, checkin_ts, category, sheet_row, bag, gate, shift_start_ts FROM assigned"""

_HANDED_OUT = [(label, col) for label, col in ITEMS if col != CASH_COLUMN]
_ITEM_OF = "CASE lower(" + _strip("category") + ") " + " ".join(f"WHEN '{la.lower()}' THEN '{c}'" for la, c in _HANDED_OUT) + " END"


def _long(table: str, where: str, *keep: str) -> str:
    """A sheet's first row per bag, with one row for each item."""
    first = f"SELECT *, {_bag_key('bag_number')} AS bag FROM {table} WHERE {where} AND {_bag_key('bag_number')} IS NOT NULL"
    first = f"SELECT * FROM ({first}) QUALIFY row_number() OVER (PARTITION BY bag ORDER BY sheet_row) = 1"
    kept = "".join(f"{c}, " for c in keep)
    return " UNION ALL ".join(f"SELECT bag, {kept}'{c}' AS item, {_cell_int(c)} AS stock FROM ({first})" for _, c in _HANDED_OUT)


BAG_RUNOUT_TIMES_SQL = f"""{_SCANS}{_ASSIGNED_CTE},
given AS (SELECT *, row_number() OVER (PARTITION BY bag, item ORDER BY checkin_ts) AS nth, count(*) OVER (PARTITION BY bag, item) AS n
          FROM (SELECT bag, {_ITEM_OF} AS item, checkin_ts FROM assigned) WHERE bag IS NOT NULL AND item IS NOT NULL),
stocks AS (SELECT p.bag, p.item, p.name, p.gate, p.stock + coalesce(e.stock, 0) AS stock
           FROM ({_long('roster', 'true', 'name', 'gate')}) p LEFT JOIN ({_long('bag_extras', 'true')}) e ON p.bag = e.bag AND p.item = e.item)
SELECT s.bag, s.item, s.name AS holder, s.gate, s.stock, g.n AS scans, g.checkin_ts AS ran_out_at, g.n - greatest(s.stock, 0) AS short_by
FROM stocks s JOIN given g ON s.bag = g.bag AND s.item = g.item AND g.nth = greatest(s.stock, 1)"""

PACKING_PLAN_SQL = f"""{_SCANS}{_ASSIGNED_CTE},
used AS (SELECT bag, {_ITEM_OF} AS item, count(*) AS n FROM assigned GROUP BY 1, 2),
bags AS (SELECT p.*, coalesce(u.n, 0) AS n, row_number() OVER w AS nth, count(*) OVER (PARTITION BY gate, lower({_strip('day')}), shift, p.item) AS size
         FROM ({_long('roster', "name <> 'EXTRAS'", 'gate', 'day', 'shift')}) p LEFT JOIN used u ON p.bag = u.bag AND p.item = u.item
         WINDOW w AS (PARTITION BY gate, lower({_strip('day')}), shift, p.item ORDER BY coalesce(u.n, 0)))
SELECT gate, lower({_strip('day')}) AS day, shift, item, count(*) AS bags, sum(stock) AS packed, sum(n) AS used, max(n) AS most_used,
  min(n) FILTER (WHERE 100 * nth >= 95 * size) AS enough
FROM bags GROUP BY 1, 2, 3, 4"""

SHIFT_ATTENDANCE_SQL = f"""{_LEDGER},
held AS (SELECT sheet_row, {_bag_key('bag_number')} AS bag, name, gate, lower({_strip('name')}) AS person,
           {_bound('start_date', 'shift_start')} AS start_ts, {_bound('end_date', 'shift_end')} AS end_ts
         FROM bag_prepack WHERE name <> 'EXTRAS' AND {_strip('name')} <> ''),
points AS (SELECT h.sheet_row, l.checkin_ts AS moment, 1 AS n FROM held h JOIN ledger l ON l.agent_key = h.person AND l.checkin_ts BETWEEN start_ts AND end_ts
           UNION ALL SELECT sheet_row, unnest([start_ts, end_ts]), 0 FROM held WHERE start_ts < end_ts),
pauses AS (SELECT *, moment - lag(moment) OVER (PARTITION BY sheet_row ORDER BY moment) AS pause FROM points)
SELECT h.sheet_row, bag, name, gate, start_ts, end_ts, CAST(sum(n) AS BIGINT) AS scans,
  min(moment) FILTER (WHERE n = 1) AS first_scan, max(moment) FILTER (WHERE n = 1) AS last_scan,
  date_sub('minute', start_ts, min(moment) FILTER (WHERE n = 1)) AS late_minutes, date_sub('minute', max(moment) FILTER (WHERE n = 1), end_ts) AS early_minutes,
  CAST(floor(epoch(max(pause)) / 60) AS BIGINT) AS longest_pause
FROM held h JOIN pauses p ON h.sheet_row = p.sheet_row WHERE start_ts < end_ts GROUP BY 1, 2, 3, 4, 5, 6"""

_CHOSEN = {"category": "category IN ('Weekend', 'Saturday')", "ticket_name": "true", "agent": "true", "status": "status = 'Checked In'"}
_IN_RANGE = "checkin_ts BETWEEN TIMESTAMP '2026-06-19 06:00:00' AND TIMESTAMP '2026-06-20 06:00:00'"
FILTER_CHOICE_COUNTS_SQL = f"{_LEDGER}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS facet, {c} AS value, bool_or({chosen}) AS selected, count_if(coalesce({_IN_RANGE} AND "
    + " AND ".join(x for k, x in _CHOSEN.items() if k != c)
    + f", false)) AS row_count FROM ledger WHERE {c} IS NOT NULL GROUP BY {c}"
    for c, chosen in _CHOSEN.items()
)

GATE_ARRIVAL_FORECAST_SQL = f"""{_SCANS}{_ASSIGNED_CTE},
placed AS (SELECT gate, checkin_ts AS t FROM assigned WHERE gate IS NOT NULL),
early AS (SELECT * FROM placed WHERE t < DATE '2026-06-21'),
slots AS (SELECT DISTINCT gate, unnest(range(24)) AS h FROM early)
SELECT gate, TIMESTAMP '2026-06-21' + to_hours(h) AS hour_start,
  (SELECT count(*) FROM early e WHERE e.gate = s.gate AND hour(t) = h) / (SELECT date_diff('day', min(t)::DATE, DATE '2026-06-21') FROM early) AS forecast,
  (SELECT count(*) FROM placed p WHERE p.gate = s.gate AND date_trunc('hour', t) = TIMESTAMP '2026-06-21' + to_hours(h)) AS actual
FROM slots s"""
