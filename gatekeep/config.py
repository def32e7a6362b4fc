"""Fixed business settings: the item list, sheet rules and text conventions.

Everything here is data the operators are parameterised by.  Callers with a
different event (other items, other worksheets) build their own
:class:`AuditConfig` and pass it down; nothing in the operators hard-codes an
item or a sheet.
"""

from __future__ import annotations

from dataclasses import dataclass


# Items tracked in every bag, in display order: (label used for matching and
# in correction payloads, column name in the sheets and reports).
ITEMS: tuple[tuple[str, str], ...] = (
    ("Weekend", "weekend"),
    ("Saturday", "saturday"),
    ("Sunday", "sunday"),
    ("Kids", "kids"),
    ("Meals", "meals"),
    ("Upgrades", "upgrades"),
    ("First Flush", "first_flush"),
    ("All-Access", "all_access"),
    ("Red Lot", "red_lot"),
    ("Green Lot", "green_lot"),
    ("Blue Lot", "blue_lot"),
    ("Purple Lot", "purple_lot"),
    ("Orange Lot", "orange_lot"),
    ("Guest Parking", "guest_parking"),
    ("Multiguest Parking", "multiguest_parking"),
    ("Vendor Parking", "vendor_parking"),
    ("Cash", "cash"),
)

# The item whose scanned value is the sum of cash taken rather than a count.
CASH_COLUMN = "cash"

# Items left out of a bag's total discrepancy.
TOTAL_EXEMPT = ("red_lot", "kids")

# Cell texts that mean "no value" in exports and fetched sheets.
NULL_TOKENS = ("N/A", "NA", "n/a", "null", "NULL", "NaN", "nan", "#N/A", "None")

# Status and payment values the business rules name.
CHECKED_IN = "Checked In"
CASH_PAYMENT = "Cash payment"
NOT_CHECKED_IN = "Not Checked In"
RESERVE_HOLDER = "EXTRAS"
KIOSK_AGENT = "Box Office Kiosk"
UNKNOWN_CATEGORY = "Unknown"
OFF_SHIFT_BOUNDS = "Outside Scheduled Hours"
OFF_SHIFT_PREFIX = "⚠️"
NOT_ASSIGNED = "Not assigned"
DEFAULT_COUNTER = "Please fill in"

# Check-in time as the vendor writes it, e.g. "Jun 19, 2026 9:05 AM".
CHECKIN_FORMAT = "MMM d, yyyy h:mm a"

# Accepted date and time-of-day cell formats for shift bounds.
SHIFT_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "MMM d, yyyy")
SHIFT_TIME_FORMATS = ("H:mm", "H:mm:ss", "h:mm a")

# Clock format of shift cells on the allocation report.
CLOCK_FORMAT = "HH:mm"

# Export file names carry their export time as yyyyMMdd_HHmmss.
EXPORT_STAMP_PATTERN = r"(\d{8}_\d{6})"
EXPORT_STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Vendor CSV header label -> ticket column name.
EXPORT_HEADERS: tuple[tuple[str, str], ...] = (
    ("ID", "ticket_id"),
    ("Order ID", "order_id"),
    ("Confirmation code", "conf_code"),
    ("Status", "status"),
    ("Ticket name", "ticket_name"),
    ("Check-in time", "checkin_text"),
    ("Check-in by", "agent"),
    ("Price", "price_text"),
    ("Payment source", "payment_source"),
    ("Attendee first name", "first_name"),
    ("Attendee last name", "last_name"),
    ("Refunded by", "refunded_by"),
    ("Refund date", "refund_text"),
)


@dataclass(frozen=True)
class Destination:
    """A sheet that accepts count corrections."""

    name: str
    table: str
    worksheet: int
    minimum: int
    # Case-blind substrings of item labels this sheet may not edit.
    locked: tuple[str, ...] = ()


# Sheets that accept corrections, with the worksheet number a payload names.
DESTINATIONS: tuple[Destination, ...] = (
    Destination("Counted", "bag_counts", 41002773, 0, ("first", "upgrades", "meals")),
    Destination("Extras", "bag_extras", 90221554, -100, ("first", "upgrades", "meals")),
    Destination("Auditor", "bag_adjustments", 67734019, -100, ()),
)

# The four inventory sheets, by table name.
SHEET_TABLES = ("bag_prepack", "bag_counts", "bag_extras", "bag_adjustments")

# The same sheets in that order, by the tab name that fetched bodies carry.
SHEET_TABS = ("prepack", "counted", "extras", "auditor")

# Columns of the sheets that say whose bag it is and when it was out.
SHIFT_COLUMNS = ("bag_number", "name", "start_date", "shift_start", "end_date", "shift_end")

# Items without a column in the auditor's sheet, and so never audited.
UNAUDITED = ("meals",)


@dataclass(frozen=True)
class AuditConfig:
    items: tuple[tuple[str, str], ...] = ITEMS
    total_exempt: tuple[str, ...] = TOTAL_EXEMPT
    destinations: tuple[Destination, ...] = DESTINATIONS
    shift_date_formats: tuple[str, ...] = SHIFT_DATE_FORMATS
    shift_time_formats: tuple[str, ...] = SHIFT_TIME_FORMATS
    # Other ways to count.  A scan in several shifts counts for the latest-starting one only:
    latest_shift_only: bool = False
    # Agents and holders are the same person whatever the case and padding of their names:
    any_spelling: bool = False
    # Cash taken raises what a bag should hold, instead of counting as stock handed out:
    cash_as_inflow: bool = False

    @property
    def item_columns(self) -> list[str]:
        return [c for _, c in self.items]

    def label_of(self, column: str) -> str:
        for label, col in self.items:
            if col == column:
                return label
        raise KeyError(column)

    def destination(self, name: str) -> Destination:
        for d in self.destinations:
            if d.name == name:
                return d
        raise KeyError(name)


DEFAULT = AuditConfig()


def check_item_columns(items: tuple[tuple[str, str], ...]) -> None:
    """Column names of items must be unique, or reports would merge items."""
    cols = [c for _, c in items]
    if len(set(cols)) != len(cols):
        raise ValueError(f"item column names collide: {cols}")


check_item_columns(ITEMS)
