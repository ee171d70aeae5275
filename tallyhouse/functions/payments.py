"""Payment timeliness and receivables aging."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.tiers import first_match, up_to

# Inclusive upper bounds in days.
AGING_BUCKETS = {
    "CURRENT": 0,
    "1-30": 30,
    "31-60": 60,
    "61-90": 90,
    "91-120": 120,
    "121-150": 150,
    "151-180": 180,
    "181-360": 360,
}
OLDEST_BUCKET = "361+"
CYCLE_RATINGS = {"EXCELLENT": 30, "GOOD": 60, "FAIR": 90}
DELINQUENCY_BUCKETS = {
    "CURRENT": 0,
    "DELINQUENT_1_30": 30,
    "DELINQUENT_31_60": 60,
    "DELINQUENT_61_90": 90,
}
PAID_BUCKETS = {
    "EARLY": -7,
    "ON_TIME": 0,
    "LATE_1_30": 30,
    "LATE_31_60": 60,
    "LATE_61_90": 90,
}
UNPAID_BUCKETS = {
    "UNPAID_CURRENT": 0,
    "UNPAID_1_30": 30,
    "UNPAID_31_60": 60,
    "UNPAID_61_90": 90,
}


def days_past_due(paid_on: ColumnOrName, due_on: ColumnOrName, as_of: date) -> Column:
    """Return the days from the due date to the payment date, or to ``as_of`` if unpaid."""
    return F.datediff(F.coalesce(paid_on, F.lit(as_of)), due_on)


def payment_timing(paid_on: ColumnOrName, due_on: ColumnOrName, as_of: date) -> Column:
    """Classify paid items as ON_TIME or LATE, and unpaid items as OVERDUE or CURRENT."""
    paid_on = as_column(paid_on)
    due_on = as_column(due_on)
    return first_match(
        {
            "ON_TIME": paid_on <= due_on,
            "LATE": paid_on > due_on,
            "OVERDUE": due_on < as_of,
        },
        "CURRENT",
    )


def timing_bucket(paid_on: ColumnOrName, days_late: ColumnOrName) -> Column:
    """Return a more granular ``payment_timing``. A null ``days_late`` (no due date) maps to NOT_INVOICED."""
    return (
        F.when(as_column(days_late).isNull(), "NOT_INVOICED")
        .when(
            as_column(paid_on).isNull(),
            up_to(days_late, UNPAID_BUCKETS, "UNPAID_90_PLUS"),
        )
        .otherwise(up_to(days_late, PAID_BUCKETS, "LATE_90_PLUS"))
    )


def is_at_risk(
    paid_on: ColumnOrName, days_late: ColumnOrName, grace_days: int = 60
) -> Column:
    """Check whether an item is unpaid and more than ``grace_days`` past due."""
    return as_column(paid_on).isNull() & (as_column(days_late) > grace_days)


def cycle_rating(days_to_cash: ColumnOrName) -> Column:
    return up_to(days_to_cash, CYCLE_RATINGS, "POOR")


def delinquency_bucket(days_late: ColumnOrName) -> Column:
    return up_to(days_late, DELINQUENCY_BUCKETS, "DELINQUENT_90_PLUS")


def aging_bucket(days_late: ColumnOrName) -> Column:
    """Return the ledger aging bucket. A null age maps to the oldest bucket to keep provisions conservative."""
    return up_to(days_late, AGING_BUCKETS, OLDEST_BUCKET)
