"""Business constants shared by the cleaning rules, the reports and the controls."""

from datetime import date

# Default reporting dates: the extract date and the last day of the invoice feed.
AS_OF = date(2026, 8, 15)
FEED_AS_OF = date(2026, 10, 14)

# Payment models train on data known before this date and score invoices dated on or after it.
LEARNING_CUTOFF = date(2026, 2, 15)

# Default range of the date dimension, inclusive.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Sentinel end date for current SCD2 versions.
OPEN_END = date(9999, 12, 31)

FISCAL_YEAR_FIRST_MONTH = 4

# Control thresholds.
DUPLICATE_WINDOW_DAYS = 3
MATCH_TOLERANCE_PCT = 5
CORE_SPEND_PCT = 80
IMPLAUSIBLE_DAYS_TO_PAY = 365

# Allowed values for each categorical column, in canonical spelling. Other values map to UNKNOWN.
UNKNOWN = "Unknown"
VOCABULARIES = {
    "category": (
        "Raw Materials",
        "IT Services",
        "Logistics",
        "Office Supplies",
        "Consulting",
    ),
    "region": ("North America", "EMEA", "APAC", "LATAM"),
    "po_status": ("Open", "Closed", "Cancelled", "Partially Received"),
    "status": ("Paid", "Unpaid"),
    "payment_method": ("ACH", "Wire Transfer", "Check", "Corporate Card"),
}

# Days until an invoice is due under each standard payment term.
TERM_DAYS = {"NET15": 15, "NET30": 30, "NET45": 45, "NET60": 60, "2/10 NET30": 30}

# Fallback exchange rates to USD, used when a delivery has no FX rate file.
DEFAULT_FX_RATES = {"USD": "1.00", "EUR": "1.08", "GBP": "1.27", "CAD": "0.74"}
