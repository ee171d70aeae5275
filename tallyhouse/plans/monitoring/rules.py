"""Alert rules for cost, performance and data quality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before, instant
from tallyhouse.functions.numbers import round_float_noise
from tallyhouse.functions.tiers import (
    URGENT_SEVERITIES,
    first_match,
    get_urgent_thresholds,
)
from tallyhouse.operators.alerts import AlertRule, Watch
from tallyhouse.plans.monitoring import capacity, cost, performance, slowdowns
from tallyhouse.plans.monitoring.statements import filter_started_since, succeeded

MONTH_COST_USD = {"CRITICAL": 200, "HIGH": 150, "MEDIUM": 100}
MODEL_COST_USD = {"CRITICAL": 20, "HIGH": 10, "MEDIUM": 5}
MODEL_SECONDS = {"CRITICAL": 600, "HIGH": 300}
COST_RISE_PCT = get_urgent_thresholds(cost.COST_RISE_PCT)
QUEUE_SECONDS = get_urgent_thresholds(capacity.QUEUE_SECONDS)
STATEMENT_MS = get_urgent_thresholds(capacity.LONG_STATEMENT_SEVERITY_MS)


def build_cost_rules(
    daily_cost: DataFrame, model_costs: DataFrame, as_of: date
) -> list[AlertRule]:
    is_spike = (F.col("usage_date") >= days_before(as_of, 1)) & F.col("severity").isin(
        *URGENT_SEVERITIES
    )
    spikes = Watch("COST", daily_cost, "warehouse_name").where(is_spike)
    monthly_cost = cost.monthly_cost(daily_cost, as_of).withColumn(
        "total_cost_usd", round_float_noise(F.col("total_cost_usd"))
    )
    current_month = Watch("COST", monthly_cost).where(
        F.col("usage_month") == as_of.replace(day=1)
    )
    models = Watch("COST", model_costs, "model_name")
    return [
        spikes.each(
            "cost_spike",
            "severity",
            "Warehouses cost far more than usual",
            "variance_pct",
            **COST_RISE_PCT
        ),
        current_month.above(
            "monthly_budget",
            "total_cost_usd",
            MONTH_COST_USD,
            "This month's cost is near or over budget",
        ),
        models.above(
            "high_cost_model", "cost_usd", MODEL_COST_USD, "Models are costly to build"
        ),
    ]


def build_performance_rules(
    statements: DataFrame,
    usage: DataFrame,
    model_costs: DataFrame,
    regressions: DataFrame,
    as_of: date,
) -> list[AlertRule]:
    recent_statements = filter_started_since(statements, as_of)
    hourly_usage = Watch("PERFORMANCE", usage, "warehouse_name").where(
        F.col("hour_start") >= instant(as_of)
    )
    successful_statements = Watch(
        "PERFORMANCE", recent_statements.where(succeeded()), "query_id"
    )
    models = Watch("PERFORMANCE", model_costs, "model_name")
    urgent_regressions = Watch("PERFORMANCE", regressions, "model_name").where(
        F.col("severity").isin(*URGENT_SEVERITIES)
    )
    return [
        hourly_usage.above(
            "queue_time",
            "avg_queue_seconds",
            QUEUE_SECONDS,
            "Statements queued for long today",
        ),
        successful_statements.above(
            "long_statement",
            "total_elapsed_time",
            STATEMENT_MS,
            "Statements ran for long today",
        ),
        models.above(
            "slow_model", "avg_seconds", MODEL_SECONDS, "Models take long to build"
        ),
        urgent_regressions.each(
            "model_regression",
            "severity",
            "Models build much more slowly than in their baseline week",
            "percent_slower",
            percent_slower=slowdowns.REGRESSION_PCT,
            standard_deviations=2,
        ),
        models.where(F.col("efficiency") == "INEFFICIENT").each(
            "inefficient_load",
            F.lit("MEDIUM"),
            "Models write few rows for the time that they take",
            "rows_per_second",
            rows_per_second=min(performance.EFFICIENCY_ROWS_PER_SECOND.values()),
        ),
    ]


def quality_rules(
    schema_changes: DataFrame, coverage: DataFrame, issues: DataFrame, as_of: date
) -> list[AlertRule]:
    is_drift = (F.col("change_time") >= instant(as_of)) & (F.col("severity") != "LOW")
    coverage_severity = first_match(
        {
            "HIGH": F.col("test_health") == "FAILING",
            "MEDIUM": F.col("coverage_status") == "NO_TESTS",
        }
    )
    changes = Watch("SCHEMA", schema_changes, "affected_object").where(is_drift)
    models = Watch("TESTS", coverage, "model_name").where(coverage_severity.isNotNull())
    urgent_issues = Watch("INTEGRITY", issues, "subject").where(
        F.col("severity").isin(*URGENT_SEVERITIES)
    )
    return [
        changes.each(
            "schema_drift",
            "severity",
            "Objects were altered or dropped today",
            None,
            changes=0,
        ),
        models.each(
            "test_coverage",
            coverage_severity,
            "Models have failing or no tests",
            "failed_tests",
            failed=0,
            min_tests=1,
        ),
        urgent_issues.each(
            "data_integrity",
            "severity",
            "Keys, links or row counts are off",
            "affected_rows",
            issues=0,
        ),
    ]
