"""Business constants shared across jobs."""

from datetime import datetime, timezone

# Timestamp of the full export, and the default for the predefined queries.
# No result depends on the system clock, so reruns are reproducible.
EXPORT_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)
EXPORT_DATE = EXPORT_TIME.date()

# Codes of Brazil's 26 states and its federal district.
STATE_CODES = tuple(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)

# The two order statuses checked by business rules, and all statuses of orders that will never be delivered.
DELIVERED = "delivered"
CANCELLED = "cancelled"
ABANDONED = (CANCELLED, "canceled", "unavailable")

# An order counts as fully paid when the amounts owed and paid differ by no more than this.
TOLERANCE_CENTS = 1

# A returning customer is inactive once their last order is older than this.
INACTIVE_AFTER_DAYS = 90
