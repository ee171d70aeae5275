"""Feed freshness checks. Age is measured in hour boundaries crossed, so a 10:59 load is one hour old at 11:00."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.dates import instant, count_time_boundaries
from tallyhouse.functions.tiers import above, up_to
from tallyhouse.operators.frames import union_labelled
from tallyhouse.sources.feeds import Feeds


class FreshnessPolicy(NamedTuple):
    """A feed's load timestamp column and its warning and staleness thresholds, in hours."""

    loaded_at: str
    warn_after: int = 24
    stale_after: int = 48


FRESHNESS_POLICIES = {
    "sales_orders": FreshnessPolicy("created_date"),
    "invoices": FreshnessPolicy("created_date"),
    "payments": FreshnessPolicy("created_date"),
    "receivables": FreshnessPolicy("load_ts"),
    "customer_master": FreshnessPolicy("load_ts", warn_after=48, stale_after=72),
}
FUND_FRESHNESS_POLICIES = {
    "holdings": FreshnessPolicy("created_ts"),
    "fund_transactions": FreshnessPolicy("created_ts"),
    "market_rates": FreshnessPolicy("created_ts"),
}
ALERT_HOURS = {"CRITICAL": 72, "HIGH": 48, "MEDIUM": 24}
OVERDUE_HOURS = {"CRITICAL": 48, "HIGH": 36, "MEDIUM": 24}


def check_feed_freshness(
    df: DataFrame,
    loaded_at: str,
    now: datetime,
    warn_after: int = 24,
    error_after: int = 48,
) -> DataFrame:
    """Return a one-row freshness summary with status PASS, WARN or ERROR. A feed that was never loaded is an ERROR."""
    status = up_to(
        "hours_since_load", {"PASS": warn_after, "WARN": error_after}, "ERROR"
    )
    return df.agg(*_load_metrics(loaded_at, now)).withColumn("status", status)


def freshness_by_system(
    feeds: Feeds,
    now: datetime,
    policies: Mapping[str, FreshnessPolicy] = FRESHNESS_POLICIES,
) -> DataFrame:
    """Check freshness per feed and source system, since one system can be stale while the overall feed looks fresh."""
    hours_since_load = F.col("hours_since_load")
    feed_name = F.col("table_name")
    statuses = [
        F.when(
            feed_name == name,
            up_to(
                hours_since_load,
                {"FRESH": policy.warn_after, "WARNING": policy.stale_after},
                "STALE",
            ),
        )
        for name, policy in policies.items()
    ]
    return (
        _group_load_times(feeds, policies)
        .agg(*_load_metrics("loaded_at", now))
        .withColumns(
            {
                "freshness_status": F.coalesce(*statuses),
                "alert_severity": above(hours_since_load, ALERT_HOURS),
            }
        )
    )


def check_missing_loads(feeds: Feeds, now: datetime) -> DataFrame:
    """Count the days with a load in the last week and rate how overdue the next load is, per feed and source system."""
    age_in_days = F.datediff(F.lit(now.date()), "loaded_at")
    hours_since_load = count_time_boundaries("hour", F.max("loaded_at"), instant(now))
    return _group_load_times(feeds, FRESHNESS_POLICIES).agg(
        hours_since_load.alias("hours_since_load"),
        F.count_distinct(F.when(age_in_days.between(0, 6), age_in_days)).alias(
            "load_days_last_week"
        ),
        above(hours_since_load, OVERDUE_HOURS).alias("severity"),
    )


def _group_load_times(
    feeds: Feeds, policies: Mapping[str, FreshnessPolicy]
) -> GroupedData:
    load_times = {
        name: feeds[name].select(
            "source_system", F.col(policy.loaded_at).alias("loaded_at")
        )
        for name, policy in policies.items()
    }
    return union_labelled("table_name", load_times).groupBy(
        "table_name", "source_system"
    )


def _load_metrics(loaded_at: str, now: datetime) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.max(loaded_at).alias("last_load"),
        count_time_boundaries("hour", F.max(loaded_at), instant(now)).alias(
            "hours_since_load"
        ),
    ]
