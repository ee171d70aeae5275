"""On-call triage: urgent alerts from all monitors, with their age and priority."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    days_before,
    instant,
    in_date_range,
    count_time_boundaries,
)
from tallyhouse.functions.keys import composite_key
from tallyhouse.functions.tiers import URGENT_SEVERITIES, above, first_match
from tallyhouse.operators import loads
from tallyhouse.operators.frames import union_labelled
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import Warehouse

ALERT_LOG = "alert_log"
OPEN_MINUTES = {"OVER_24H": 1_440, "OVER_4H": 240, "OVER_1H": 60}
COST_DAYS = 3


def active_alerts(
    regressions: DataFrame,
    model_failures: DataFrame,
    freshness: DataFrame,
    issues: DataFrame,
    daily_cost: DataFrame,
    warehouse_alerts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return CRITICAL and HIGH alerts as of the end of the business day. Alerts without a timestamp count as new."""
    now = instant(datetime.combine(as_of, time(23, 59, 59)))

    def to_alerts(
        df: DataFrame,
        affected_object: Column,
        template: str,
        *columns: str,
        since: Column = now,
    ) -> DataFrame:
        description = F.format_string(template, *columns).alias("description")
        return df.select(
            "severity",
            affected_object.alias("affected_object"),
            since.alias("triggered_at"),
            description,
        )

    model = F.col("model_name")
    source = composite_key("table_name", "source_system")
    failures = model_failures.where(in_date_range("failure_time", None, as_of))
    sources = freshness.withColumnRenamed("alert_severity", "severity")
    costs = daily_cost.where(
        F.col("usage_date").between(days_before(as_of, COST_DAYS), as_of)
    )
    alerts_by_category = {
        "PERFORMANCE": to_alerts(
            regressions,
            model,
            "Takes %.1f s, was %.1f s",
            "recent_seconds",
            "baseline_seconds",
        ),
        "MODEL_FAILURE": to_alerts(
            failures,
            model,
            "Failed %d times in a week",
            "failures_last_7_days",
            since=F.col("failure_time"),
        ),
        "STALE_SOURCE": to_alerts(
            sources, source, "Last delivered %d hours ago", "hours_since_load"
        ),
        "DATA_INTEGRITY": to_alerts(
            issues, F.col("subject"), "%s in %d rows", "issue_type", "affected_rows"
        ),
        "COST_ANOMALY": to_alerts(
            costs,
            F.col("warehouse_name"),
            "Cost %.0f percent more than usual",
            "variance_pct",
        ),
        "WAREHOUSE": to_alerts(
            warehouse_alerts,
            F.col("entity"),
            "%s at %.1f",
            "alert_type",
            "metric_value",
            since=F.col("observed_at"),
        ),
    }
    category = F.col("category")
    is_critical = F.col("severity") == "CRITICAL"
    priorities = {
        "P0": is_critical & category.isin("MODEL_FAILURE", "DATA_INTEGRITY"),
        "P1": is_critical | category.isin("MODEL_FAILURE", "PERFORMANCE"),
    }
    minutes_open = count_time_boundaries("minute", "triggered_at", now)
    return (
        union_labelled("category", alerts_by_category)
        .where(F.col("severity").isin(*URGENT_SEVERITIES))
        .withColumns(
            {
                "minutes_open": minutes_open,
                "age_status": above(minutes_open, OPEN_MINUTES, "RECENT"),
                "priority": first_match(priorities, "P2"),
            }
        )
    )


def log_alerts(alerts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append any alerts to the alert log as unacknowledged, and return them without ``description``.

    The write is idempotent: a run's alerts are published atomically, so a retry with the same run ID appends nothing.
    """
    alerts = materialize(alerts, "active-alerts")
    table = warehouse.table(
        ALERT_LOG, partition_by=loads.date_partitions("triggered_at")
    )
    is_retry = (
        table.exists()
        and not table.read()
        .where(F.col("load_run_id") == warehouse.run.run_id)
        .isEmpty()
    )
    if not is_retry and not alerts.isEmpty():
        loads.append(
            table,
            warehouse.stamp(
                alerts.withColumn("is_acknowledged", F.lit(False)), ALERT_LOG
            ),
        )
    return alerts.drop("description")
