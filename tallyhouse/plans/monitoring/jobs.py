"""Scheduled monitoring jobs that archive logs, raise alerts and refresh dashboard tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import close_of_day, days_before
from tallyhouse.functions.tiers import priority
from tallyhouse.operators.alerts import AlertHistory, AlertRule, summarize_resolutions
from tallyhouse.operators.audit import AuditLog
from tallyhouse.operators.builds import build
from tallyhouse.plans.monitoring import (
    capacity,
    cost,
    coverage,
    infrastructure,
    log_files,
    mart,
    performance,
    reports,
    rules,
    slowdowns,
    statements,
    triage,
)
from tallyhouse.plans.quality import reports as quality
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds, read_feed
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import Run, Warehouse


def run_log_archive(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
    mode: log_files.ArchiveMode = "ALL",
) -> DataFrame:
    """Archive each run in the build logs once, and return the archive without the raw log text."""
    logs = log_files.extract_logs(read_feed(spark, source_dir, "build_runs"))
    return log_files.archive(logs, Warehouse(spark, target_dir, run), mode).drop(
        "section"
    )


def archive_log_folder(
    warehouse: Warehouse, log_dir: str, mode: log_files.ArchiveMode = "ALL"
) -> DataFrame:
    """Archive runs like ``run_log_archive``, reading a folder of plain-text logs instead of the run feed."""
    return log_files.archive(
        log_files.read_log_folder(warehouse.spark, log_dir), warehouse, mode
    ).drop("section")


def cost_performance_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Evaluate the cost and performance rules, and record each alert that fires."""
    query_history = read_feed(spark, source_dir, "query_history")
    builds = materialize(
        statements.extract_model_builds(query_history).drop(
            "query_id", "node_id", "names_read"
        ),
        "builds",
    )
    usage = capacity.aggregate_hourly_usage(
        statements.filter_started_since(query_history, as_of)
    )
    model_costs = materialize(performance.model_costs(builds), "model-costs")
    regressions = slowdowns.regressions(builds, as_of)
    alert_rules = [
        *rules.build_cost_rules(cost.daily_cost(query_history), model_costs, as_of),
        *rules.build_performance_rules(
            query_history, usage, model_costs, regressions, as_of
        ),
    ]
    return _record(alert_rules, Warehouse(spark, target_dir, run), as_of)


def quality_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Evaluate the schema drift, test coverage and data integrity rules, and record each alert that fires."""
    query_history = read_feed(spark, source_dir, "query_history")
    alert_rules = rules.quality_rules(
        statements.schema_changes(query_history),
        coverage.model_coverage(
            statements.extract_model_builds(query_history),
            statements.extract_data_tests(query_history),
        ),
        quality.integrity_issue_list(spark, source_dir, as_of),
        as_of,
    )
    return _record(alert_rules, Warehouse(spark, target_dir, run), as_of)


def infrastructure_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Write the warehouse, security, storage, task and contention alerts and their scorecard, and return them joined."""
    return infrastructure.publish(
        Feeds(spark, source_dir), Warehouse(spark, target_dir, run), as_of
    )


def active_alert_triage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """List urgent alerts with their age and priority for on-call triage, and add them to the alert log."""
    query_history = read_feed(spark, source_dir, "query_history")
    recent_builds = statements.extract_model_builds(
        statements.filter_started_since(query_history, days_before(as_of, 14))
    )
    builds = materialize(recent_builds.drop("node_id", "names_read"), "builds")
    alerts = triage.active_alerts(
        slowdowns.regressions(builds, as_of),
        performance.get_failure_alerts(builds, as_of),
        quality.source_freshness(spark, source_dir, as_of),
        quality.integrity_issue_list(spark, source_dir, as_of),
        cost.daily_cost(query_history),
        reports.warehouse_alerts(spark, source_dir, as_of),
        as_of,
    )
    return triage.log_alerts(alerts, Warehouse(spark, target_dir, run))


def monitoring_mart_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Refresh all monitoring dashboard tables, and return each table's build status and row count."""
    warehouse = Warehouse(spark, target_dir, run)
    build(warehouse, mart.PROJECT, mart.models(Feeds(spark, source_dir), as_of))
    audit_records = (
        AuditLog(warehouse, mart.PROJECT)
        .models()
        .where(F.col("run_id") == warehouse.run.run_id)
    )
    return audit_records.select("model_name", "status", "row_count")


def unresolved_alerts(warehouse: Warehouse) -> DataFrame:
    """List the unresolved alerts, most severe first."""
    columns = (
        "alert_id",
        "severity",
        "status",
        "triggered_at",
        "alert_name",
        "message",
        "subject_count",
    )
    return AlertHistory(warehouse).unresolved().select(*columns)


def alert_subjects(warehouse: Warehouse, alert_id: str) -> DataFrame:
    """List the objects affected by an alert, with their violation counts and min and max metric values."""
    subjects = (
        AlertHistory(warehouse).subjects.read().where(F.col("alert_id") == alert_id)
    )
    return subjects.select("subject", "severity", "hit_count", "min_value", "max_value")


def alert_history_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize alert counts, resolved counts and time to resolution by day, category and severity."""
    alert_date = F.to_date("triggered_at").alias("alert_date")
    return summarize_resolutions(
        AlertHistory(warehouse).table.read(), alert_date, "category", "severity"
    )


def acknowledge_alert(warehouse: Warehouse, alert_id: str, user: str) -> DataFrame:
    """Mark an alert as acknowledged by ``user``, and return the unresolved alerts."""
    AlertHistory(warehouse).acknowledge(alert_id, user, warehouse.run.started_at)
    return unresolved_alerts(warehouse)


def resolve_alert(warehouse: Warehouse, alert_id: str) -> DataFrame:
    """Mark an alert as resolved, and return the remaining unresolved alerts."""
    AlertHistory(warehouse).resolve(alert_id, warehouse.run.started_at)
    return unresolved_alerts(warehouse)


def _record(
    alert_rules: list[AlertRule], warehouse: Warehouse, as_of: date
) -> DataFrame:
    history = AlertHistory(warehouse)
    alerts = history.with_affected_objects(
        history.record(alert_rules, close_of_day(as_of))
    ).orderBy(priority("severity"))
    return alerts.select("alert_name", "severity", "hit_count", "affected_objects")
