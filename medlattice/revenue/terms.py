"""Claim-level billing constants and column expressions shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import zero_if_null
from medlattice.functions.columns import ColumnOrName, as_column, is_true

PAID = "Paid"
DENIED = "Denied"
PENDING = "Pending"
STATUSES = (PAID, DENIED, PENDING)

# The hospital's code lists.
DEPARTMENTS = (
    "ICU",
    "Surgery",
    "Emergency",
    "Med/Surg",
    "Cardiology",
    "Oncology",
    "Pediatrics",
)
SERVICE_LINES = ("Inpatient", "Outpatient", "Observation", "Imaging", "Laboratory")
PAYER_TYPES = ("Commercial", "Medicare", "Medicaid", "Self-Pay")

# Denial reasons that the hospital could have prevented before submitting the claim.
PREVENTABLE_REASONS = (
    "Incomplete Documentation",
    "Missing Pre-Authorization",
    "Timely Filing",
)

# Inclusive upper bounds, in days, of the accounts receivable (AR) age buckets. Older claims are stale.
AGE_BUCKET_EDGES = (30, 60, 90, 120)
STALE_AFTER_DAYS = AGE_BUCKET_EDGES[-1]
UNKNOWN_AGE_BUCKET = "Unknown"

# Duplicate detection key: claims that match on all of these columns bill the same service.
SERVICE_KEY = ("patient_id", "payer_id", "service_date", "billed_amount")


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def is_denied() -> Column:
    return has_status(DENIED)


def is_appealed() -> Column:
    return is_denied() & F.col("appeal_outcome").isin("Won", "Lost")


def is_won_on_appeal() -> Column:
    return is_denied() & (F.col("appeal_outcome") == "Won")


def balance() -> Column:
    """Return billed minus paid, treating nulls as 0."""
    return zero_if_null("billed_amount") - zero_if_null("paid_amount")


def shortfall() -> Column:
    """Return allowed minus paid, which for a denial is the amount at risk. Negative for an overpayment."""
    return zero_if_null("allowed_amount") - zero_if_null("paid_amount")


def is_underpaid() -> Column:
    return has_status(PAID) & (shortfall() > 0)


def is_open() -> Column:
    """Return whether the claim is still in AR, i.e. not paid in full."""
    return ~is_true(has_status(PAID) & (shortfall() <= 0))


def is_undecided() -> Column:
    return has_status(PENDING) & F.col("decided_date").isNull()


def service_month() -> Column:
    return F.trunc("service_date", "month").alias("service_month")


def age_bucket_labels(edges: Sequence[int] = AGE_BUCKET_EDGES) -> list[str]:
    """Return the age bucket labels, e.g. ``0-30 days`` through ``120+ days``."""
    lower_bounds = [0, *[edge + 1 for edge in edges]]
    return [
        *[f"{lower}-{upper} days" for lower, upper in zip(lower_bounds, edges)],
        f"{edges[-1]}+ days",
    ]


def age_bucket(
    days: ColumnOrName = "days_in_ar",
    edges: Sequence[int] = AGE_BUCKET_EDGES,
    unknown: str | None = UNKNOWN_AGE_BUCKET,
) -> Column:
    """Map an age in days to its bucket label. Upper bounds are inclusive; negative ages go in the first bucket."""
    days = as_column(days)
    *bounded_labels, overflow_label = age_bucket_labels(edges)
    bucket = F.when(days.isNull(), unknown)
    for edge, label in zip(edges, bounded_labels):
        bucket = bucket.when(days <= edge, label)
    return bucket.otherwise(overflow_label).alias("age_bucket")
