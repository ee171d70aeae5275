"""Warehouse, security, storage, task and contention alerts, with a combined alert list and a scorecard.

Each category's evaluator returns its rule violations as ``alert_type``, ``entity``, ``observed_at``, ``record_id``,
``metric_value`` and ``severity``. Rules that share an input are evaluated in a single projection, and records after
the business date are ignored.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import close_of_day, days_before, instant, in_date_range
from tallyhouse.functions.numbers import GIB, or_zero, round_float_noise
from tallyhouse.functions.text import qualify_name
from tallyhouse.functions.tiers import (
    SEVERITIES,
    above,
    first_match,
    priority,
    up_to,
    max_severity,
)
from tallyhouse.operators.frames import union_all, union_labelled
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.monitoring import access, capacity, runs, storage
from tallyhouse.plans.monitoring.statements import (
    filter_by_start_date,
    with_locked_table,
)
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.files import materialize
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.warehouse import Warehouse

ALERTS = "infrastructure_alerts"
SCORECARD = "infrastructure_scorecard"
CATEGORIES = ("WAREHOUSE", "SECURITY", "STORAGE", "TASK", "CONTENTION")
# Scorecard status, determined by the priority of the most severe alert.
STATUS_BY_PRIORITY = {"CRITICAL": 1, "WARNING": 2, "ATTENTION": 3}

UTILIZATION_PCT = {"CRITICAL": 90, "HIGH": 80, "MEDIUM": 75}
UNDERUSED_PCT, UNDERUSED_STATEMENTS = 10, 10
QUEUE_SECONDS = {"CRITICAL": 30, "HIGH": 15, "MEDIUM": 10}
FAILED_LOGINS = {"CRITICAL": 10, "HIGH": 5, "MEDIUM": 3}
OFF_HOURS_STATEMENTS = {"MEDIUM": 5}
GROWTH_GB_PER_DAY = {"CRITICAL": 5, "HIGH": 1, "MEDIUM": 0.5}
PROJECTED_COST_USD = {"HIGH": 100, "MEDIUM": 50}
TABLE_GB = {"HIGH": 50, "MEDIUM": 10}
TASK_FAILURES = {"CRITICAL": 5, "HIGH": 2, "MEDIUM": 0}
TASK_SECONDS = {"HIGH": 600, "MEDIUM": 300}
CONCURRENT_STATEMENTS = {"CRITICAL": 100, "HIGH": 50, "MEDIUM": 40}
LONG_WAIT_SECONDS = 30
REMOTE_SPILL_GB = {"CRITICAL": 1}
WEEK_DAYS = 7
CURRENT_SIZE_DAYS = 3
SATURATION_HOURS = 6

RECOMMENDATIONS = {
    "HIGH_UTILIZATION": "Nearly saturated; scale it up",
    "LOW_UTILIZATION": "Barely used; scale it down",
    "HIGH_QUEUE_TIME": "Statements queue; add a cluster",
    "MULTIPLE_FAILED_LOGINS": "Logins keep failing; check the account",
    "OFF_HOURS_ACCESS": "Worked at night; confirm it",
    "DESTRUCTIVE_OPERATION": "Dropped or deleted data; confirm it",
    "RAPID_GROWTH": "Grows fast; check retention",
    "HIGH_COST_PROJECTION": "Will be costly; archive",
    "LARGE_TABLE": "Large; partition it",
    "TASK_FAILURE": "Failed this week; check its models",
    "SLOW_TASK": "Takes long; tune it or give it more compute",
    "STALE_STREAM": "Has lost changes; make it anew",
    "STREAM_WARNING": "Changes are lost unless it is read",
    "HIGH_CONCURRENCY": "Bursts; spread the schedules",
    "REMOTE_SPILL": "Spills remotely; scale it up",
    "LONG_WAIT_TIME": "Waited long; add capacity",
    "LOCK_CONTENTION": "Writers block each other; serialize them",
}


class _Rule(NamedTuple):
    """An alert rule's entity, metric and severity expressions. Severity is null when the rule doesn't fire."""

    entity: ColumnOrName
    value: ColumnOrName
    severity: Column


def publish(feeds: Feeds, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Write the alert list and scorecard, and return the alerts with their category scores, ordered by priority."""
    weekly_statements = with_locked_table(
        filter_by_start_date(
            feeds["query_history"], days_before(as_of, WEEK_DAYS), as_of
        )
    )
    log = materialize(
        weekly_statements.drop("query_text", "error_message"), "statements"
    )
    recent = filter_last_two_days(log, as_of)
    load_metrics = (
        capacity.aggregate_hourly_usage(recent),
        capacity.hourly_pressure(recent),
        capacity.daily_contention(recent),
    )
    alerts = warehouse.publish(ALERTS, alert_list(feeds, log, *load_metrics, as_of))
    scores = warehouse.publish(SCORECARD, scorecard(alerts))
    return lookup(alerts, scores, ["category"]).orderBy(
        "priority", "category", "alert_name", "subject"
    )


def alert_list(
    feeds: Feeds,
    log: DataFrame,
    usage: DataFrame,
    pressure: DataFrame,
    contention: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate violations into one alert per rule and subject. A missing optional feed produces no alerts."""
    category_violations = (
        evaluate_warehouse_rules(usage, pressure, as_of),
        evaluate_security_rules(feeds.or_empty("login_history"), log, as_of),
        evaluate_storage_rules(
            feeds.or_empty("storage_daily"), feeds.or_empty("table_inventory"), as_of
        ),
        evaluate_task_rules(
            feeds["build_runs"], feeds.or_empty("change_streams"), as_of
        ),
        evaluate_contention_rules(log, pressure, contention, as_of),
    )
    violations = union_labelled("category", dict(zip(CATEGORIES, category_violations)))
    alerts = violations.groupBy(
        "category",
        F.col("alert_type").alias("alert_name"),
        F.col("entity").alias("subject"),
    ).agg(
        max_severity("severity").alias("severity"),
        F.count("*").alias("hit_count"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.max("observed_at").alias("last_observed"),
    )
    recommendation = F.map_from_arrays(
        F.lit(list(RECOMMENDATIONS)), F.lit(list(RECOMMENDATIONS.values()))
    )[F.col("alert_name")]
    return alerts.select(
        priority("severity").alias("priority"), "*", recommendation.alias("message")
    )


def scorecard(alerts: DataFrame) -> DataFrame:
    """Return alert counts by severity, category status and overall status for each category, even if it has no alerts."""
    severity_counts = {
        f"{level.lower()}_alerts": F.count_if(F.col("severity") == level)
        for level in SEVERITIES
    }
    category_stats = alerts.groupBy("category").agg(
        F.min("priority").alias("top"),
        *[count.alias(name) for name, count in severity_counts.items()],
    )
    categories = literal_rows(
        alerts.sparkSession, [(name,) for name in CATEGORIES], "category string"
    )
    return (
        lookup(categories, category_stats, ["category"])
        .fillna(0, list(severity_counts))
        .select(
            "category",
            *severity_counts,
            up_to("top", STATUS_BY_PRIORITY, "HEALTHY").alias("category_status"),
            up_to(
                F.min("top").over(Window.partitionBy()), STATUS_BY_PRIORITY, "HEALTHY"
            ).alias("overall_status"),
        )
    )


def filter_last_two_days(statements: DataFrame, as_of: date) -> DataFrame:
    """Keep statements started on ``as_of`` or the day before, the lookback window of the hourly and daily rules."""
    return filter_by_start_date(statements, days_before(as_of, 1), as_of)


def evaluate_warehouse_rules(
    usage: DataFrame, pressure: DataFrame, as_of: date
) -> DataFrame:
    """Flag hours with high utilization this evening, low utilization today, or high queue time since yesterday."""
    entity_col = "warehouse_name"
    utilization = F.col("utilization_pct")
    queue_seconds = F.col("minute_queue_seconds")
    is_evening = F.col("hour_start") > instant(
        close_of_day(as_of) - timedelta(hours=SATURATION_HOURS)
    )
    is_underused = (utilization < UNDERUSED_PCT) & (
        F.col("query_count") > UNDERUSED_STATEMENTS
    )
    utilization_violations = _evaluate_rules(
        usage.where(in_date_range("hour_start", as_of, as_of)),
        "hour_start",
        HIGH_UTILIZATION=_Rule(
            entity_col,
            utilization,
            F.when(is_evening, above(utilization, UTILIZATION_PCT)),
        ),
        LOW_UTILIZATION=_Rule(entity_col, utilization, F.when(is_underused, "LOW")),
    )
    recent_pressure = pressure.where(
        in_date_range("hour_start", days_before(as_of, 1), as_of)
    )
    queue_rule = _Rule(
        entity_col,
        queue_seconds,
        above(round_float_noise(queue_seconds), QUEUE_SECONDS),
    )
    return utilization_violations.union(
        _evaluate_rules(recent_pressure, "hour_start", HIGH_QUEUE_TIME=queue_rule)
    )


def evaluate_security_rules(
    logins: DataFrame, statements: DataFrame, as_of: date
) -> DataFrame:
    """Flag today's repeated login failures and off-hours access, and the past week's destructive statements."""

    def count_by_user(df: DataFrame, timestamp_col: str) -> DataFrame:
        todays_events = df.where(in_date_range(timestamp_col, as_of, as_of))
        return todays_events.groupBy("user_name").agg(
            F.count("*").alias("count"), F.max(timestamp_col).alias("latest")
        )

    failed_logins = count_by_user(
        logins.where(~F.col("is_success")).dropDuplicates(["login_id", "login_time"]),
        "login_time",
    )
    off_hours_access = count_by_user(
        statements.where(access.is_off_hours()), "start_time"
    )
    weekly_statements = filter_by_start_date(
        statements, days_before(as_of, WEEK_DAYS), as_of
    )
    query_type = F.col("query_type")
    severity = first_match(
        {
            "CRITICAL": query_type.startswith("DROP"),
            "HIGH": query_type.isin("DELETE", "TRUNCATE_TABLE"),
        }
    )
    return union_all(
        [
            _evaluate_rules(
                failed_logins,
                "latest",
                MULTIPLE_FAILED_LOGINS=_build_threshold_rule(
                    "user_name", "count", FAILED_LOGINS
                ),
            ),
            _evaluate_rules(
                off_hours_access,
                "latest",
                OFF_HOURS_ACCESS=_build_threshold_rule(
                    "user_name", "count", OFF_HOURS_STATEMENTS
                ),
            ),
            _evaluate_rules(
                weekly_statements,
                "start_time",
                "query_id",
                DESTRUCTIVE_OPERATION=_Rule("user_name", F.lit(1), severity),
            ),
        ]
    )


def evaluate_storage_rules(
    volume_readings: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Flag large tables, and recently measured databases with rapid growth or a high projected cost a year ahead."""
    usage_date = F.col("usage_date")
    size = F.col("size_bytes")
    previous_size = F.lag(size).over(
        Window.partitionBy("database_name").orderBy(usage_date)
    )
    daily_sizes = storage.database_sizes(
        volume_readings.where(usage_date <= as_of)
    ).withColumn("rise", or_zero(size - previous_size))
    database_stats = (
        daily_sizes.where(usage_date >= days_before(as_of, storage.TREND_DAYS))
        .groupBy("database_name")
        .agg(
            (F.sum("rise") / F.count("*") / GIB).alias("growth_gb"),
            (
                F.max(F.when(usage_date >= days_before(as_of, CURRENT_SIZE_DAYS), size))
                / GIB
            ).alias("current_gb"),
        )
    )
    projected_cost = storage.monthly_cost(
        F.col("current_gb") + F.col("growth_gb") * max(storage.FORECAST_DAYS)
    )
    database_violations = _evaluate_rules(
        database_stats.dropna(subset=["current_gb"]),
        RAPID_GROWTH=_build_threshold_rule(
            "database_name", "growth_gb", GROWTH_GB_PER_DAY
        ),
        HIGH_COST_PROJECTION=_build_threshold_rule(
            "database_name", projected_cost, PROJECTED_COST_USD
        ),
    )
    large_table_rule = _build_threshold_rule(
        qualify_name("table_name"), size / GIB, TABLE_GB
    )
    return database_violations.union(
        _evaluate_rules(
            storage.filter_base_tables(inventory),
            record_id="table_id",
            LARGE_TABLE=large_table_rule,
        )
    )


def evaluate_task_rules(
    build_runs: DataFrame, change_streams: DataFrame, as_of: date
) -> DataFrame:
    """Flag the past week's failed or slow tasks, and change streams that are stale or may go stale within a day."""
    task_runs = runs.get_task_runs(
        build_runs.where(
            in_date_range("scheduled_time", days_before(as_of, WEEK_DAYS), as_of)
        )
    )
    task_stats = task_runs.groupBy("task_name").agg(
        F.count_if(F.col("run_status").isin(*runs.RUN_FAILURE_STATUSES)).alias(
            "failed_runs"
        ),
        F.avg("duration_seconds").alias("avg_seconds"),
        F.max("scheduled_time").alias("latest"),
    )
    task_violations = _evaluate_rules(
        task_stats,
        "latest",
        TASK_FAILURE=_build_threshold_rule("task_name", "failed_runs", TASK_FAILURES),
        SLOW_TASK=_build_threshold_rule("task_name", "avg_seconds", TASK_SECONDS),
    )
    is_stale = F.col("is_stale").eqNullSafe(True)
    hours_until_stale = or_zero("hours_until_stale")
    is_expiring = ~is_stale & (hours_until_stale < runs.STREAM_WARNING_HOURS)
    stream_violations = _evaluate_rules(
        runs.compute_stream_staleness(change_streams, close_of_day(as_of)),
        record_id="stream_id",
        STALE_STREAM=_Rule("stream_name", F.lit(0), F.when(is_stale, "CRITICAL")),
        STREAM_WARNING=_Rule(
            "stream_name", hours_until_stale, F.when(is_expiring, "HIGH")
        ),
    )
    return task_violations.union(stream_violations)


def evaluate_contention_rules(
    statements: DataFrame, pressure: DataFrame, contention: DataFrame, as_of: date
) -> DataFrame:
    """Flag high concurrency and remote spill since yesterday, and today's long queue and lock waits.

    ``statements`` must include ``locked_table``. Time queued for repair counts toward the long-wait threshold but not
    toward severity, since more capacity wouldn't have reduced it.
    """

    def build_wait_rule(
        entity: str, wait_seconds: Column, contention_seconds: Column
    ) -> _Rule:
        severity = above(contention_seconds, capacity.WAIT_SECONDS, "LOW")
        return _Rule(
            entity, wait_seconds, F.when(wait_seconds > LONG_WAIT_SECONDS, severity)
        )

    recent_pressure = pressure.where(
        in_date_range("hour_start", days_before(as_of, 1), as_of)
    )
    recent_contention = contention.where(
        F.col("query_date").between(days_before(as_of, 1), as_of)
    )
    spill_rule = _build_threshold_rule(
        "warehouse_name", F.col("remote_spill_bytes") / GIB, REMOTE_SPILL_GB
    )
    queued_ms = F.col("queued_overload_time") + F.col("queued_provisioning_time")
    blocked_seconds = F.col("transaction_blocked_time") / 1000
    wait_violations = _evaluate_rules(
        filter_by_start_date(statements, as_of, as_of),
        "start_time",
        "query_id",
        LONG_WAIT_TIME=build_wait_rule(
            "query_id",
            (queued_ms + F.col("queued_repair_time")) / 1000,
            queued_ms / 1000,
        ),
        LOCK_CONTENTION=build_wait_rule(
            "locked_table", blocked_seconds, blocked_seconds
        ),
    )
    concurrency_rule = _build_threshold_rule(
        "warehouse_name", "peak_started", CONCURRENT_STATEMENTS
    )
    concurrency_violations = _evaluate_rules(
        recent_pressure, "hour_start", HIGH_CONCURRENCY=concurrency_rule
    )
    return union_all(
        [
            concurrency_violations,
            _evaluate_rules(recent_contention, "query_date", REMOTE_SPILL=spill_rule),
            wait_violations,
        ]
    )


def _build_threshold_rule(
    entity: ColumnOrName, value: ColumnOrName, thresholds: Mapping[str, float]
) -> _Rule:
    return _Rule(entity, value, above(value, thresholds))


def _evaluate_rules(
    df: DataFrame,
    observed_at: str | None = None,
    record_id: str | None = None,
    **rules: _Rule,
) -> DataFrame:
    rule_results = [
        F.struct(
            F.lit(name).alias("alert_type"),
            as_column(rule.entity).alias("entity"),
            as_column(observed_at or F.lit(None))
            .cast("timestamp_ntz")
            .alias("observed_at"),
            as_column(record_id or F.lit(None)).cast("string").alias("record_id"),
            as_column(rule.value).cast("double").alias("metric_value"),
            rule.severity.alias("severity"),
        )
        for name, rule in rules.items()
    ]
    return df.select(F.inline(F.array(*rule_results))).dropna(subset=["severity"])
