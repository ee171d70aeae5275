"""Model definitions for the monitoring dashboard tables.

With nested views, every dashboard would rescan all query text and rejoin all orders. Instead, the query history is
scanned once, each expensive input is materialized once, and all other tables are derived from those results.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import close_of_day
from tallyhouse.operators.alerts import aggregate_by_subject, add_rule_metadata
from tallyhouse.operators.builds import Model, full_refresh_model
from tallyhouse.plans.monitoring import (
    access,
    capacity,
    cost,
    coverage,
    failures,
    infrastructure,
    lineage,
    log_files,
    overview,
    performance,
    rules,
    runs,
    slowdowns,
    statements,
)
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.quality import freshness, integrity, layers, scorecard
from tallyhouse.sources.feeds import Feeds

PROJECT = "monitoring"
BUILDS = "model_executions"
TESTS = "data_test_runs"
ERRORS = "error_log"
MART = "checked_reconciliation"
LOG = "classified_statements"
CHANGES = "ddl_change_log"
HOURS = "warehouse_load_hourly"
PRESSURE = "warehouse_pressure_hourly"
CONTENTION = "warehouse_contention"


def models(feeds: Feeds, as_of: date) -> list[Model]:
    model_factories = (
        _define_feed_models,
        _define_log_models,
        _define_shared_input_models,
        _define_summary_models,
    )
    return [model for factory in model_factories for model in factory(feeds, as_of)]


def _define_feed_models(feeds: Feeds, as_of: date) -> list[Model]:
    build_runs = feeds["build_runs"]
    end_of_day = close_of_day(as_of)
    return [
        full_refresh_model(
            LOG, lambda: statements.classify_statements(feeds["query_history"])
        ),
        full_refresh_model(MART, lambda: integrity.build_mart_for_checks(feeds, as_of)),
        full_refresh_model(
            "run_audit_summary",
            lambda: runs.audit(
                runs.summarize_runs(build_runs),
                log_files.parse_runs_from_feed(build_runs),
            ),
        ),
        full_refresh_model(
            "task_performance",
            lambda: runs.summarize_by_task(runs.get_task_runs(build_runs)),
        ),
        full_refresh_model(
            "source_freshness", lambda: freshness.freshness_by_system(feeds, end_of_day)
        ),
        full_refresh_model(
            "foreign_key_orphans", lambda: integrity.check_referential_integrity(feeds)
        ),
    ]


def _define_log_models(feeds: Feeds, as_of: date) -> list[Model]:
    kind_by_table = {BUILDS: "build", TESTS: "test", ERRORS: "error", CHANGES: "change"}
    build_alert_list = partial(infrastructure.alert_list, feeds, as_of=as_of)
    return [
        *[
            full_refresh_model(name, partial(statements.of_kind, kind=kind), LOG)
            for name, kind in kind_by_table.items()
        ],
        full_refresh_model(HOURS, capacity.hourly_load, LOG),
        full_refresh_model(PRESSURE, capacity.hourly_pressure, LOG),
        full_refresh_model(CONTENTION, capacity.daily_contention, LOG),
        full_refresh_model("error_trend", failures.daily_trend, LOG),
        full_refresh_model("access_patterns", access.daily_access, LOG),
        full_refresh_model("warehouse_cost_daily", cost.daily_cost, LOG),
        full_refresh_model("reliability_trend", overview.reliability, LOG, TESTS),
        full_refresh_model(
            infrastructure.ALERTS, build_alert_list, LOG, HOURS, PRESSURE, CONTENTION
        ),
    ]


def _define_shared_input_models(feeds: Feeds, as_of: date) -> list[Model]:
    staged_documents = staging.deduplicate_documents(
        feeds, staging.history_start(as_of)
    )
    return [
        full_refresh_model("key_integrity", partial(integrity.check_keys, feeds), MART),
        full_refresh_model(
            "layer_reconciliation",
            partial(layers.check_layers, feeds, staged_documents),
            MART,
        ),
        full_refresh_model("null_rate_profile", integrity.check_nulls, MART),
        full_refresh_model(
            "data_test_coverage", coverage.model_coverage, BUILDS, TESTS
        ),
        full_refresh_model(
            "model_cost_ranking",
            lambda builds: performance.rank_costs(performance.model_costs(builds)),
            BUILDS,
        ),
        full_refresh_model(
            "model_regressions", partial(slowdowns.regressions, as_of=as_of), BUILDS
        ),
        full_refresh_model(
            "failing_models", partial(performance.failing_models, as_of=as_of), BUILDS
        ),
        full_refresh_model("model_performance_trend", slowdowns.daily_trend, BUILDS),
        full_refresh_model("daily_execution_summary", performance.by_day, BUILDS),
        full_refresh_model("model_dependencies", lineage.direct_sources, BUILDS),
        full_refresh_model("data_test_health", coverage.daily_health, TESTS),
        full_refresh_model("error_hotspots", failures.by_schema, ERRORS),
        full_refresh_model(
            "recurring_errors", partial(failures.most_frequent, count=20), ERRORS
        ),
        full_refresh_model(
            "warehouse_cost_monthly",
            partial(cost.monthly_cost, as_of=as_of),
            "warehouse_cost_daily",
        ),
    ]


def _define_summary_models(feeds: Feeds, as_of: date) -> list[Model]:
    def build_current_alerts(
        log: DataFrame,
        hourly_load: DataFrame,
        daily_costs: DataFrame,
        model_costs: DataFrame,
        regressions: DataFrame,
        *quality_dfs: DataFrame
    ) -> DataFrame:
        alert_rules = [
            *rules.build_cost_rules(daily_costs, model_costs, as_of),
            *rules.build_performance_rules(
                log, hourly_load, model_costs, regressions, as_of
            ),
            *rules.quality_rules(*quality_dfs, as_of),
        ]
        return add_rule_metadata(aggregate_by_subject(alert_rules), alert_rules)

    mart_check_tables = ("null_rate_profile", "layer_reconciliation")
    cost_performance_tables = (
        "warehouse_cost_daily",
        "model_cost_ranking",
        "model_regressions",
    )
    quality_tables = (CHANGES, "data_test_coverage", "integrity_issue_list")
    build_kpi_grid = partial(overview.kpi_grid, as_of=as_of)
    return [
        full_refresh_model(
            "integrity_issue_list",
            scorecard.issue_list,
            "key_integrity",
            "foreign_key_orphans",
            *mart_check_tables
        ),
        full_refresh_model(
            "data_quality_scorecard",
            scorecard.score,
            "key_integrity",
            *mart_check_tables
        ),
        full_refresh_model(
            "health_score",
            overview.health_score,
            "model_regressions",
            "failing_models",
            "source_freshness",
        ),
        full_refresh_model(
            infrastructure.SCORECARD, infrastructure.scorecard, infrastructure.ALERTS
        ),
        full_refresh_model(
            "current_alerts",
            build_current_alerts,
            LOG,
            HOURS,
            *cost_performance_tables,
            *quality_tables
        ),
        full_refresh_model(
            "observability_kpi_grid",
            build_kpi_grid,
            "warehouse_cost_daily",
            "model_regressions",
            HOURS,
            *quality_tables
        ),
    ]
