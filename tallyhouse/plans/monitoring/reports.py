"""Monitoring reports, computed directly from a source directory.

Where supported, ``since`` and ``until`` define an inclusive date range. By default, the full query history is used.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import close_of_day, days_before
from tallyhouse.functions.text import qualify_name
from tallyhouse.plans.monitoring import (
    access,
    capacity,
    cost,
    coverage,
    failures,
    infrastructure,
    lineage,
    log_files,
    occupancy,
    overview,
    performance,
    runs,
    slowdowns,
    statements,
    storage,
)
from tallyhouse.plans.quality import reports as quality
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds, read_feed
from tallyhouse.sources.files import materialize


def model_executions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the model builds in the query history, each with its target model."""
    return _read_model_builds(spark, source_dir).drop("elapsed_ms", "names_read")


def execution_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each build's execution order, start offset and remaining build count within its day."""
    return performance.timeline(_read_model_builds(spark, source_dir))


def daily_execution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize daily build volume, success rate and runtime, with week-over-week changes."""
    return performance.by_day(_read_model_builds(spark, source_dir))


def weekly_execution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize weekly model count, runtime and failures, with week-over-week changes."""
    return performance.summarize_by_week(_read_model_builds(spark, source_dir))


def executions_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize successful builds by hour of day."""
    return performance.summarize_by_hour_of_day(_read_model_builds(spark, source_dir))


def build_sla_compliance(
    spark: SparkSession, source_dir: str, sla_seconds: int = performance.SLA_SECONDS
) -> DataFrame:
    """Report daily build SLA compliance and the average overage of violations."""
    return performance.compute_sla_compliance(
        _read_model_builds(spark, source_dir), sla_seconds
    )


def model_cost_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank models by build cost, with their performance tier and load efficiency."""
    return performance.rank_costs(
        performance.model_costs(_read_model_builds(spark, source_dir))
    )


def costliest_models(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """List the most expensive models to build, with their share of total model cost."""
    return performance.get_costliest_models(
        performance.model_costs(_read_model_builds(spark, source_dir)), count
    )


def model_runtime_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram of build runtimes, with the cumulative percentage per bucket."""
    return performance.compute_runtime_histogram(_read_model_builds(spark, source_dir))


def model_regressions(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Detect models whose recent runtime has regressed from their baseline week."""
    return slowdowns.regressions(_read_model_builds(spark, source_dir), as_of)


def model_sudden_slowdowns(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Detect models with a runtime spike or SLA violation in the last four hours of the day."""
    return slowdowns.detect_sudden_slowdowns(
        _read_model_builds(spark, source_dir), close_of_day(as_of)
    )


def model_build_outliers(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Detect recent builds whose runtime is a high outlier for their model."""
    return slowdowns.detect_outliers(_read_model_builds(spark, source_dir), as_of)


def model_performance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model's daily runtime with its moving average and historical baseline."""
    return slowdowns.daily_trend(_read_model_builds(spark, source_dir))


def model_health(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Assign each model a health status and tuning priority based on runtime, efficiency and latest trend."""
    builds = statements.extract_model_builds(
        _read_query_history(spark, source_dir, since, until)
    )
    builds = materialize(builds.drop("query_id", "node_id", "names_read"), "builds")
    return slowdowns.assess_model_health(
        performance.model_costs(builds), slowdowns.daily_trend(builds)
    )


def model_failure_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List failed builds from the last seven days, with a severity based on the model's failure count."""
    return performance.get_failure_alerts(_read_model_builds(spark, source_dir), as_of)


def data_test_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize data test pass rates and recurring failures by test type and day."""
    return coverage.daily_health(_read_data_tests(spark, source_dir))


def critical_test_failures(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List failed and errored data tests, with a severity based on the test type's data quality impact."""
    return coverage.classify_test_failures(_read_data_tests(spark, source_dir), as_of)


def data_test_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize data test pass rate and runtime by test type."""
    return coverage.summarize_by_test_type(_read_data_tests(spark, source_dir))


def recurring_test_failures(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List data tests that failed on multiple days in the last two weeks."""
    return coverage.find_recurring_failures(_read_data_tests(spark, source_dir), as_of)


def data_test_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report data test coverage and test health for each built model."""
    return coverage.model_coverage(
        _read_model_builds(spark, source_dir), _read_data_tests(spark, source_dir)
    )


def model_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each model's direct upstream tables."""
    return lineage.direct_sources(_read_model_builds(spark, source_dir))


def model_lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each model's direct and transitive upstream sources, with their lineage depth."""
    return lineage.find_upstream_sources(model_dependencies(spark, source_dir))


def build_critical_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each build run's critical path and the slack of non-critical models."""
    return lineage.compute_run_schedules(
        _read_build_runs(spark, source_dir), model_dependencies(spark, source_dir)
    )


def build_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each model is on the critical path and its share of run duration."""
    return lineage.find_bottlenecks(build_critical_path(spark, source_dir))


def error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List failed statements with their error category and affected object."""
    detail_cols = (
        "message_preview",
        "lacks_privileges",
        "role_name",
        "warehouse_size",
        "total_elapsed_time",
    )
    return _read_errors(spark, source_dir).drop(*detail_cols)


def build_failure_details(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List failed builds with their model and error, classified by recency."""
    return failures.failed_builds(
        _read_model_builds(spark, source_dir),
        _read_errors(spark, source_dir),
        close_of_day(as_of),
    )


def error_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily error rate over a date spine, with rolling statistics and spike flags."""
    return failures.daily_trend(_read_query_history(spark, source_dir))


def error_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize errors by schema: share of total, impact, error codes and most common category."""
    return failures.by_schema(_read_errors(spark, source_dir))


def error_categories(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Summarize each error category's impact and share of all errors."""
    return failures.summarize_by_category(
        statements.errors(_read_query_history(spark, source_dir, since, until))
    )


def error_cost_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize errors and wasted compute cost by day and category."""
    return failures.compute_wasted_cost(_read_errors(spark, source_dir))


def error_hourly_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count errors per hour and flag spikes."""
    return failures.detect_hourly_spikes(_read_errors(spark, source_dir))


def user_error_rates(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compute the statement error rate by user and role."""
    return failures.summarize_by_user(
        _read_query_history(spark, source_dir, since, until)
    )


def access_denials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize access-denied errors by role and schema, with a suggested remediation."""
    return failures.summarize_access_denials(_read_errors(spark, source_dir))


def recurring_errors(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """List the most frequent errors, with their impact, time span and severity."""
    return failures.most_frequent(_read_errors(spark, source_dir), count)


def error_templates(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Group errors by message template, combining messages that differ only in identifiers and numbers."""
    return failures.summarize_by_template(
        _read_query_history(spark, source_dir, since, until)
    )


def error_code_patterns(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    code_categories: Mapping[str, str] = failures.CODE_CATEGORIES,
) -> DataFrame:
    """Classify repeated error codes from the last seven days as single-day spikes, frequent or recurring."""
    recent_history = _read_query_history(
        spark, source_dir, days_before(as_of, 7), as_of
    )
    return failures.find_error_patterns(
        statements.errors(recent_history, code_categories, failures.UNCODED_CATEGORIES)
    )


def ddl_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List DDL statements with the affected object and change severity."""
    return statements.schema_changes(_read_query_history(spark, source_dir)).drop(
        "new_name"
    )


def access_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize daily access by user and role, flagging destructive, off-hours and high-volume activity."""
    return access.daily_access(_read_query_history(spark, source_dir))


def role_usage(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize each role's usage and most recent activity."""
    return access.summarize_role_usage(
        _read_query_history(spark, source_dir), close_of_day(as_of)
    )


def login_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize daily logins and failures per user from the ``login_history`` feed."""
    return access.aggregate_daily_logins(_read_logins(spark, source_dir))


def failed_login_threats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect repeated failed logins per user or IP address in the ``login_history`` feed."""
    return access.detect_login_threats(_read_logins(spark, source_dir))


def warehouse_cost_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily cost per warehouse, flagging deviations from its moving average."""
    return cost.daily_cost(_read_query_history(spark, source_dir))


def platform_cost_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily and month-to-date cost across all warehouses, flagging spikes."""
    return cost.compute_platform_cost(warehouse_cost_daily(spark, source_dir))


def warehouse_cost_monthly(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report monthly cost with its month-over-month change, budget status and month-end projection."""
    return cost.monthly_cost(warehouse_cost_daily(spark, source_dir), as_of)


def long_running_statements(
    spark: SparkSession, source_dir: str, count: int = 100
) -> DataFrame:
    """List the slowest successful statements, with their severity and main bottleneck."""
    return capacity.get_slowest_statements(
        _read_query_history(spark, source_dir), count
    )


def warehouse_load_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report hourly utilization, queueing and concurrency per warehouse."""
    return capacity.hourly_load(_read_query_history(spark, source_dir))


def warehouse_sizing(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Recommend whether each warehouse should scale up, scale down or keep its current size."""
    return capacity.recommend_sizing(
        capacity.aggregate_hourly_usage(
            _read_query_history(spark, source_dir, since, until)
        )
    )


def warehouse_true_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact peak and average statement concurrency per warehouse and hour."""
    return occupancy.compute_hourly_concurrency(_read_query_history(spark, source_dir))


def warehouse_busy_sessions(
    spark: SparkSession,
    source_dir: str,
    suspend_after_seconds: int = occupancy.SUSPEND_AFTER_SECONDS,
) -> DataFrame:
    """Sessionize warehouse activity, with each session's resume time, suspend time and idle duration."""
    return occupancy.compute_busy_sessions(
        _read_query_history(spark, source_dir), suspend_after_seconds
    )


def warehouse_suspend_trade_off(
    spark: SparkSession,
    source_dir: str,
    choices: Sequence[int] = occupancy.SUSPEND_TIMEOUT_OPTIONS,
) -> DataFrame:
    """Compare resume count and idle time per warehouse across candidate auto-suspend timeouts (in seconds)."""
    return occupancy.simulate_suspend_timeouts(
        _read_query_history(spark, source_dir), choices
    )


def warehouse_scaling_events(
    spark: SparkSession,
    source_dir: str,
    suspend_after_seconds: int = occupancy.SUSPEND_AFTER_SECONDS,
) -> DataFrame:
    """Infer warehouse resume, suspend and resize events and their reasons from the query history."""
    return occupancy.derive_scaling_events(
        _read_query_history(spark, source_dir), suspend_after_seconds
    )


def warehouse_scaling_daily(
    spark: SparkSession,
    source_dir: str,
    suspend_after_seconds: int = occupancy.SUSPEND_AFTER_SECONDS,
) -> DataFrame:
    """Summarize daily resize, suspend and resume events per warehouse, as inferred from the query history."""
    return capacity.aggregate_daily_scaling(
        warehouse_scaling_events(spark, source_dir, suspend_after_seconds)
    )


def blocked_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """List statements that queued for over five seconds, with the cause."""
    return capacity.get_blocked_statements(_read_query_history(spark, source_dir))


def lock_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """List statements that waited over five seconds for a lock, with the locked table."""
    return capacity.lock_waits(_read_query_history(spark, source_dir))


def warehouse_chargeback(
    spark: SparkSession,
    source_dir: str,
    payers: Sequence[str] = ("user_name",),
    suspend_after_seconds: int = occupancy.SUSPEND_AFTER_SECONDS,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Allocate warehouse cost to payers (users by default), splitting concurrent usage and including idle time."""
    return occupancy.compute_chargeback(
        _read_query_history(spark, source_dir, since, until),
        payers,
        suspend_after_seconds,
    )


def lock_wait_blockers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each lock wait, count concurrent writes to the same table and infer the most likely lock holder."""
    return occupancy.infer_lock_holders(_read_query_history(spark, source_dir))


def warehouse_contention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize daily blocked statements, lock waits and disk spill per warehouse."""
    return capacity.daily_contention(_read_query_history(spark, source_dir))


def approx_compile_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize daily compilation times, with approximate percentiles."""
    return capacity.aggregate_daily_compilation(_read_query_history(spark, source_dir))


def run_audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each build run from its model log, alongside the counts parsed from its log file."""
    build_runs = _read_build_runs(spark, source_dir)
    return runs.audit(
        runs.summarize_runs(build_runs), log_files.parse_runs_from_feed(build_runs)
    )


def daily_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize build runs by day, with their outcomes and average duration."""
    return runs.summarize_by_day(
        runs.summarize_runs(_read_build_runs(spark, source_dir))
    )


def run_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the recovery time from each failed run to its project's next successful build."""
    return runs.compute_recovery_times(
        runs.summarize_runs(_read_build_runs(spark, source_dir))
    )


def restart_history(
    spark: SparkSession,
    source_dir: str,
    full_build_models: int = runs.FULL_BUILD_MODELS,
) -> DataFrame:
    """Classify past runs as selective retries or full builds, with their executed and failed models."""
    return runs.classify_restarts(
        _read_build_runs(spark, source_dir), full_build_models
    )


def batch_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each batch ID recorded on stored rows to its model, run, outcome and volume."""
    return runs.get_model_batches(_read_build_runs(spark, source_dir))


def model_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate model log entries by project, environment and model."""
    log_entries = runs.model_log(_read_build_runs(spark, source_dir))
    return runs.aggregate_model_log(
        log_entries, "project_name", "environment", "model_name"
    )


def load_pattern_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize reliability and throughput by layer and materialization."""
    return runs.aggregate_model_log(
        runs.model_log(_read_build_runs(spark, source_dir)),
        "layer_name",
        "materialization",
    )


def retry_decisions(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Determine whether each project's next build is a selective retry or a full build."""
    return runs.plan_next_builds(
        runs.get_latest_runs(_read_build_runs(spark, source_dir), as_of)
    )


def retry_model_set(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Expand each selective retry into its failed models and all their downstream dependents."""
    retries = runs.get_latest_runs(_read_build_runs(spark, source_dir), as_of).where(
        F.col("decision") == "RETRY"
    )
    return lineage.find_models_to_retry(retries, model_dependencies(spark, source_dir))


def task_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List scheduled runs with their status, duration and schedule lag."""
    return runs.get_task_runs(_read_build_runs(spark, source_dir))


def task_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each scheduled task's reliability, duration, schedule lag and position in its dependency chain."""
    return runs.summarize_by_task(
        runs.get_task_runs(_read_build_runs(spark, source_dir))
    )


def task_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each task's root task and depth in its dependency chain."""
    return runs.resolve_task_chains(task_performance(spark, source_dir))


def change_stream_staleness(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Identify stale or nearly stale streams in the ``change_streams`` feed."""
    return runs.compute_stream_staleness(
        read_feed(spark, source_dir, "change_streams"), close_of_day(as_of)
    )


def compute_rule_resolution(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Resolve each model's target warehouse from the active rules."""
    return runs.assign_warehouses(
        _read_build_runs(spark, source_dir),
        read_feed(spark, source_dir, "reference_data"),
        as_of,
    )


def table_activity(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the time since each existing table's last build, flagging tables never written by a build."""
    return storage.table_activity(
        statements.schema_changes(_read_query_history(spark, source_dir)),
        _read_model_builds(spark, source_dir),
        as_of,
    )


def orphan_table_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List catalog tables not built or altered for over 30 days, with their storage usage."""
    return storage.find_orphan_tables(
        read_feed(spark, source_dir, "table_inventory"),
        _read_model_builds(spark, source_dir),
        as_of,
    )


def table_size_pareto(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank tables in the ``table_inventory`` feed by size, with their cumulative share of storage."""
    tables = read_feed(spark, source_dir, "table_inventory").withColumn(
        "table_name", qualify_name("table_name")
    )
    return storage.size_pareto(
        tables.withColumnRenamed("last_altered", "last_built"), as_of
    )


def storage_size_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize table count, storage and cost by size tier from the ``table_inventory`` feed."""
    return storage.summarize_by_size_tier(
        read_feed(spark, source_dir, "table_inventory")
    )


def storage_growth_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily size, growth and cost per database from the ``storage_daily`` feed."""
    return storage.daily_growth(
        storage.database_sizes(read_feed(spark, source_dir, "storage_daily"))
    )


def storage_growth_forecast(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Forecast each database's storage 30, 90 and 365 days ahead from the ``storage_daily`` feed."""
    return storage.forecast_storage(
        storage.database_sizes(read_feed(spark, source_dir, "storage_daily")), as_of
    )


def warehouse_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return alerts for recent hours in which a warehouse was overloaded, queueing or underutilized."""
    query_history = infrastructure.filter_last_two_days(
        _read_query_history(spark, source_dir), as_of
    )
    alerts = infrastructure.evaluate_warehouse_rules(
        capacity.aggregate_hourly_usage(query_history),
        capacity.hourly_pressure(query_history),
        as_of,
    )
    return alerts.drop("record_id")


def security_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return alerts for repeated failed logins, off-hours activity and destructive statements.

    Login and off-hours checks cover the business date; destructive statement checks cover the past week.
    """
    return infrastructure.evaluate_security_rules(
        read_feed(spark, source_dir, "login_history"),
        _read_query_history(spark, source_dir),
        as_of,
    )


def storage_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return alerts for rapid database growth, high projected storage cost and large tables."""
    feeds = Feeds(spark, source_dir)
    return infrastructure.evaluate_storage_rules(
        feeds["storage_daily"], feeds["table_inventory"], as_of
    ).drop("observed_at")


def task_stream_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return alerts for failing or slow scheduled tasks and stale or nearly stale change streams."""
    return infrastructure.evaluate_task_rules(
        _read_build_runs(spark, source_dir),
        read_feed(spark, source_dir, "change_streams"),
        as_of,
    )


def contention_alerts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return alerts for recent concurrency peaks, long queue times, lock waits and remote spill."""
    query_history = statements.with_locked_table(
        infrastructure.filter_last_two_days(
            _read_query_history(spark, source_dir), as_of
        )
    )
    return infrastructure.evaluate_contention_rules(
        query_history,
        capacity.hourly_pressure(query_history),
        capacity.daily_contention(query_history),
        as_of,
    )


def reliability_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily trends in error rate and data test pass rate, with a quality gate."""
    return overview.reliability(
        _read_query_history(spark, source_dir), _read_data_tests(spark, source_dir)
    )


def observability_kpi_grid(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return seven KPIs covering cost, performance, schema changes, test coverage and data integrity."""
    build_timings = _read_model_builds(spark, source_dir).select(
        "model_name", "status", "start_time", "elapsed_ms"
    )
    builds = materialize(build_timings, "builds")
    return overview.kpi_grid(
        warehouse_cost_daily(spark, source_dir),
        slowdowns.regressions(builds, as_of),
        capacity.aggregate_hourly_usage(
            _read_query_history(spark, source_dir, as_of, as_of)
        ),
        ddl_change_log(spark, source_dir),
        coverage.model_coverage(builds, _read_data_tests(spark, source_dir)),
        quality.integrity_issue_list(spark, source_dir, as_of),
        as_of,
    )


def platform_daily_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a daily health status based on failed builds and test pass rate."""
    return overview.summarize_daily_health(
        _read_model_builds(spark, source_dir), _read_data_tests(spark, source_dir)
    )


def platform_key_figures(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return one row of dashboard KPIs: activity on the business date, recent schema changes and cost."""
    query_history = _read_query_history(spark, source_dir)
    builds = statements.extract_model_builds(query_history)
    tests = statements.extract_data_tests(query_history)
    return overview.compute_kpis(
        query_history, builds, tests, cost.daily_cost(query_history), as_of
    )


def platform_health_score(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the platform health score and status from regressions, failing models and stale sources."""
    builds = _read_model_builds(spark, source_dir)
    return overview.health_score(
        slowdowns.regressions(builds, as_of),
        performance.failing_models(builds, as_of),
        quality.source_freshness(spark, source_dir, as_of),
    )


def platform_health_breakdown(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Break down the health score by finding type, with counts and points deducted."""
    return overview.build_health_breakdown(
        platform_health_score(spark, source_dir, as_of)
    )


def _read_query_history(
    spark: SparkSession,
    source_dir: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    return statements.filter_by_start_date(
        read_feed(spark, source_dir, "query_history"), since, until
    )


def _read_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "login_history").dropDuplicates(["login_id"])


def _read_build_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "build_runs")


def _read_model_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    return statements.extract_model_builds(_read_query_history(spark, source_dir))


def _read_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return statements.extract_data_tests(_read_query_history(spark, source_dir))


def _read_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return statements.errors(_read_query_history(spark, source_dir))
