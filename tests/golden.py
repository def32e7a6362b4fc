"""A hand-worked event small enough to check by reading.

All names, tickets and bags here are made up for the tests.  Item list:
Weekend, Saturday, Red Lot, Kids, Meals, Cash.
"""

from __future__ import annotations

from gatekeep.config import AuditConfig

ITEMS = (
    ("Weekend", "weekend"),
    ("Saturday", "saturday"),
    ("Red Lot", "red_lot"),
    ("Kids", "kids"),
    ("Meals", "meals"),
    ("Cash", "cash"),
)
CFG = AuditConfig(items=ITEMS)

EXPORT = "attendee_tickets_20260822_060000.csv"

# ticket_id, status, ticket_name, checkin_text, agent, price_text, payment_source
TICKETS = [
    (1, "Checked In", "Weekend Pass", "Aug 21, 2026 9:00 AM", "Ana", "$100.00", "Credit card"),
    (2, "Checked In", "Weekend Pass", "Aug 21, 2026 9:00 AM", "Ana", "$100.50", "Cash payment"),
    (3, "Checked In", "Saturday Only", "Aug 21, 2026 12:00 PM", "Ana", "$60.00", "Credit card"),
    (4, "Checked In", "Red Lot Parking", "Aug 21, 2026 1:05 PM", "Ana", "$20.00", "Cash payment"),
    (5, "Checked In", "Sunday Pass", "Aug 21, 2026 6:00 PM", "Ana", "$40.00", "Cash payment"),
    (6, "Checked In", "Weekend Meals", "Aug 21, 2026 11:30 PM", "Bo", "$45.00", "Credit card"),
    (7, "Refunded", "Weekend Pass", "Aug 22, 2026 1:00 AM", "Bo", "$100.00", "Credit card"),
    (8, "Checked In", "Kids Pass", "Aug 22, 2026 1:10 AM", "Bo", "$0.00", "Credit card"),
    (9, "Checked In", "Weekend Pass", "Aug 21, 2026 10:00 AM", "ANA", "$100.00", "Credit card"),
    (10, "Active", "All-Access", None, None, "$1,250.00", "Credit card"),
    (11, "Checked In", "Saturday Only", "pending", "Bo", "$60.00", "Credit card"),
    (12, "Checked In", "Weekend Pass", "Aug 21, 2026 9:20 AM", "Cy", "$100.00", "Credit card"),
]

# priority, label, needles: the classifier, first match wins.
RULES = [
    (10, "Meals", ["meals"]),
    (20, "Weekend", ["weekend"]),
    (30, "Vendor Parking", ["vendor", "sticker"]),
    (40, "Green Lot", ["green lot"]),
    (50, "Blue Lot", ["blue lot"]),
    (60, "Purple Lot", ["purple lot"]),
    (70, "Orange Lot", ["orange lot"]),
    (80, "Red Lot", ["red lot"]),
    (90, "Multiguest Parking", ["multicolor"]),
    (100, "Guest Parking", ["white"]),
    (110, "All-Access", ["all access"]),
    (120, "All-Access", ["all-access"]),
    (130, "Saturday", ["saturday only"]),
    (140, "Sunday", ["sunday night"]),
    (150, "Weekend", ["sunday"]),
    (160, "Upgrades", ["upgrade"]),
    (170, "First Flush", ["first flush"]),
]

PREPACK_COLUMNS = [
    "sheet_row", "bag_number", "gate", "name", "day", "shift", "start_date", "shift_start", "end_date", "shift_end",
    "weekend", "saturday", "red_lot", "kids", "meals", "cash",
]
PREPACK = [
    (2, "1", "North", "Ana", "Friday", "A", "2026-08-21", "09:00", "2026-08-21", "12:00", "10", "5", "4", "3", "0", "50"),
    (3, "2", "North", "Ana", "Friday", "B", "2026-08-21", "12:00", "2026-08-21", "15:00", "10", "5", "4", "3", "0", "50"),
    (4, "3", "South", "Di", "Friday", "A", "2026-08-21", "09:00", "2026-08-21", "12:00", "10", "5", "4", "3", "0", "50"),
    (5, "4", "South", "Bo", "Saturday", "A", "2026-08-22", "later", "2026-08-22", "12:00", "5", "0", "0", "0", "0", "0"),
    (6, "10", "South", "Bo", "Friday", "C", "2026-08-21", "22:00", "2026-08-22", "02:00", "10", "5", "", "3", "2", "50"),
    (7, "99", "North", "EXTRAS", "Friday", "A", "2026-08-21", "00:00", "2026-08-22", "23:59", "100", "0", "0", "0", "0", "0"),
]

COUNTS_COLUMNS = ["sheet_row", "bag_number", "notes", "weekend", "saturday", "red_lot", "kids", "meals", "cash"]
COUNTS = [
    (2, "1", "", "8", "4", "4", "3", "0", "150"),
    (3, "2", "", "18", "5", "1", "3", "0", "30"),
    (4, "3", "", "0", "0", "0", "0", "0", "0"),
    (5, "4", "", "5", "0", "0", "0", "0", "0"),
    (6, "10", "recount", "8", "5", "", "2", "1", "50"),
    (7, "99", "", "90", "0", "0", "0", "0", "0"),
]
EXTRAS = [
    (2, "2", "top-up", "10", "0", "0", "0", "0", "0"),
    (3, "99", "to bag 2", "-10", "0", "0", "0", "0", "0"),
]
ADJUSTMENTS_COLUMNS = ["sheet_row", "bag_number", "notes", "weekend", "saturday", "red_lot", "kids", "cash"]
ADJUSTMENTS = [(2, "10", "damaged band", "1", "0", "0", "0", "0")]


def tickets_df(spark):
    rows = [
        (tid, EXPORT, status, name, checkin, agent, price, pay, None, None, None, None)
        for tid, status, name, checkin, agent, price, pay in TICKETS
    ]
    schema = (
        "ticket_id bigint, export_file string, status string, ticket_name string, checkin_text string, "
        "agent string, price_text string, payment_source string, first_name string, last_name string, "
        "refunded_by string, refund_text string"
    )
    return spark.createDataFrame(rows, schema)


def rules_df(spark):
    return spark.createDataFrame(
        [(i + 1, p, label, needles) for i, (p, label, needles) in enumerate(RULES)],
        "rule_id bigint, priority int, label string, needles array<string>",
    )


def sheet_df(spark, columns, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'sheet_row' else 'string'}" for c in columns)
    return spark.createDataFrame(rows, schema)


def inputs(spark):
    return {
        "tickets": tickets_df(spark),
        "rules": rules_df(spark),
        "prepack": sheet_df(spark, PREPACK_COLUMNS, PREPACK),
        "counts": sheet_df(spark, COUNTS_COLUMNS, COUNTS),
        "extras": sheet_df(spark, COUNTS_COLUMNS, EXTRAS),
        "adjustments": sheet_df(spark, ADJUSTMENTS_COLUMNS, ADJUSTMENTS),
    }
