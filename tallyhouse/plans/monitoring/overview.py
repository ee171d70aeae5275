"""Platform overview: health score, daily health status and trends, and KPIs for the business date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before, in_date_range
from tallyhouse.functions.numbers import exceeds, or_zero, pct
from tallyhouse.functions.tiers import URGENT_SEVERITIES, at_least, first_match
from tallyhouse.operators.frames import combine_summaries
from tallyhouse.operators.series import trailing_rows_window
from tallyhouse.plans.monitoring.coverage import count_outcome
from tallyhouse.plans.monitoring.statements import (
    DDL_TYPES,
    failed,
    start_date,
    filter_by_start_date,
)

# Daily health status -> (maximum failed builds, minimum test pass rate in percent).
DAILY_HEALTH_THRESHOLDS = {"EXCELLENT": (0, 95), "GOOD": (1, 90), "WARNING": (3, 80)}
QUALITY_GATE_PCT = {"EXCELLENT": 98, "GOOD": 95, "ACCEPTABLE": 90}
STABLE_PASS_RATE_POINTS = 2
# Points deducted from the health score per finding.
HEALTH_PENALTIES = {
    "critical_regressions": 15,
    "high_regressions": 8,
    "critical_failing_models": 20,
    "high_failing_models": 10,
    "critical_stale_sources": 10,
    "high_stale_sources": 5,
}


def health_score(
    regressions: DataFrame, failing_models: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Return one row with urgent finding counts by type, the health score (100 minus penalties) and a status."""

    def count_urgent_findings(
        findings: DataFrame, severity_col: str, finding_type: str
    ) -> DataFrame:
        counts = [
            F.count_if(F.col(severity_col) == level).alias(
                f"{level.lower()}_{finding_type}"
            )
            for level in URGENT_SEVERITIES
        ]
        return findings.agg(*counts)

    def has_findings(*count_cols: str) -> Column:
        return sum(map(F.col, count_cols)) > 0

    counts = combine_summaries(
        count_urgent_findings(regressions, "severity", "regressions"),
        count_urgent_findings(failing_models, "severity", "failing_models"),
        count_urgent_findings(freshness, "alert_severity", "stale_sources"),
    )
    penalty = sum(F.col(name) * points for name, points in HEALTH_PENALTIES.items())
    status_conditions = {
        "CRITICAL": has_findings("critical_failing_models", "critical_stale_sources"),
        "WARNING": has_findings("critical_regressions"),
        "ATTENTION": has_findings("high_failing_models"),
    }
    return counts.withColumns(
        {
            "health_score": F.greatest(100 - penalty, F.lit(0)),
            "health_status": first_match(status_conditions, "HEALTHY"),
        }
    )


def build_health_breakdown(score: DataFrame) -> DataFrame:
    """Unpivot the ``health_score`` result into one row per finding type, with the points deducted."""
    points = F.create_map(
        *[F.lit(item) for pair in HEALTH_PENALTIES.items() for item in pair]
    )[F.col("finding")]
    findings = score.unpivot([], list(HEALTH_PENALTIES), "finding", "finding_count")
    return findings.withColumns(
        {
            "points_lost": F.col("finding_count") * points,
            "status": F.when(F.col("finding_count") > 0, "ACTION_NEEDED").otherwise(
                "OK"
            ),
        }
    )


def summarize_daily_health(builds: DataFrame, tests: DataFrame) -> DataFrame:
    """Aggregate builds and tests by day and assign a health status. Days without tests are rated on builds only."""
    report_date = start_date("report_date")
    daily_builds = builds.groupBy(report_date).agg(*_build_measures())
    daily_tests = tests.groupBy(report_date).agg(*_test_measures())
    joined = daily_builds.join(daily_tests, "report_date", "full")
    status_conditions = {
        status: (F.col("failed_builds") <= max_failures)
        & (F.coalesce("test_pass_rate_pct", F.lit(100)) >= min_pass_rate)
        for status, (max_failures, min_pass_rate) in DAILY_HEALTH_THRESHOLDS.items()
    }
    daily_metrics = joined.fillna(
        0, ["builds", "failed_builds", "tests", "failed_tests"]
    )
    return daily_metrics.withColumn(
        "day_health", first_match(status_conditions, "NEEDS_ATTENTION")
    )


def reliability(statements: DataFrame, tests: DataFrame) -> DataFrame:
    """Compute reliability trends for each day with statements.

    The error rate is compared with the previous day, and the test pass rate with its 7-day moving average.
    """
    log_date = start_date("log_date")
    pass_rate = F.col("passed_pct")
    moving_avg = F.col("pass_rate_7day_avg")
    error_rates = statements.groupBy(log_date).agg(
        pct(F.count_if(failed()), F.count("*")).alias("error_rate_pct")
    )
    rate_change = F.col("error_rate_pct") - F.lag("error_rate_pct").over(
        Window.orderBy("log_date")
    )
    outcome_rates = {
        f"{name.lower()}_pct": pct(count_outcome(name), F.count("*"))
        for name in ("PASSED", "FAILED", "ERRORED")
    }
    daily_tests = tests.groupBy(log_date).agg(
        F.count("*").alias("total_tests"),
        *[rate.alias(name) for name, rate in outcome_rates.items()],
    )
    daily_tests = daily_tests.withColumn(
        "pass_rate_7day_avg", F.avg(pass_rate).over(trailing_rows_window(7, "log_date"))
    )
    trend_conditions = {
        "IMPROVING": exceeds(pass_rate, moving_avg + STABLE_PASS_RATE_POINTS),
        "DECLINING": exceeds(moving_avg - STABLE_PASS_RATE_POINTS, pass_rate),
        "STABLE": pass_rate.isNotNull(),
    }
    return error_rates.join(daily_tests, "log_date", "left").select(
        *error_rates.columns,
        first_match(
            {"INCREASING": rate_change > 0, "DECREASING": rate_change < 0}, "STABLE"
        ).alias("error_direction"),
        or_zero("total_tests").alias("total_tests"),
        *outcome_rates,
        moving_avg,
        first_match(trend_conditions).alias("test_direction"),
        at_least(pass_rate, QUALITY_GATE_PCT | {"BELOW_STANDARD": 0}).alias(
            "quality_gate"
        ),
    )


def compute_kpis(
    statements: DataFrame,
    builds: DataFrame,
    tests: DataFrame,
    daily_cost: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row of KPIs: builds, tests, errors and queue time on ``as_of``, 7-day schema changes, and cost."""
    is_today = in_date_range("start_time", as_of, as_of)
    return combine_summaries(
        builds.where(is_today).agg(*_build_measures()),
        tests.where(is_today).agg(*_test_measures()),
        filter_by_start_date(statements, days_before(as_of, 7), as_of).agg(
            F.count_if(is_today & failed()).alias("errors"),
            (F.avg(F.when(is_today, F.col("queued_overload_time"))) / 1000).alias(
                "avg_queue_seconds"
            ),
            F.count_if(F.col("query_type").isin(*DDL_TYPES)).alias("schema_changes_7d"),
        ),
        _sum_recent_cost(daily_cost, as_of).toDF(
            "yesterday_cost_usd", "month_to_date_cost_usd"
        ),
    )


def kpi_grid(
    daily_cost: DataFrame,
    regressions: DataFrame,
    usage: DataFrame,
    schema_changes: DataFrame,
    coverage: DataFrame,
    issues: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row with the top-level KPIs from each input report."""
    urgent_count = F.count_if(F.col("severity").isin(*URGENT_SEVERITIES))
    recent_changes = schema_changes.where(
        in_date_range("change_time", days_before(as_of, 7), as_of)
    )
    return combine_summaries(
        _sum_recent_cost(daily_cost, as_of).toDF("yesterday_cost_usd", "mtd_cost_usd"),
        regressions.agg(urgent_count.alias("urgent_regressions")),
        usage.where(in_date_range("hour_start", as_of, as_of)).agg(
            F.avg("avg_queue_seconds").alias("avg_queue_seconds_24h")
        ),
        recent_changes.agg(F.count("*").alias("schema_changes_7d")),
        coverage.agg(
            F.count_if(F.col("coverage_status") == "NO_TESTS").alias(
                "models_without_tests"
            )
        ),
        issues.agg(urgent_count.alias("integrity_issues")),
    )


def _sum_recent_cost(daily_cost: DataFrame, as_of: date) -> DataFrame:
    usage_date = F.col("usage_date")
    cost = F.col("cost_usd")
    period_filters = usage_date == days_before(as_of, 1), usage_date.between(
        as_of.replace(day=1), as_of
    )
    return daily_cost.agg(
        *[F.sum(F.when(in_period, cost)) for in_period in period_filters]
    )


def _build_measures() -> list[Column]:
    return [
        F.count("*").alias("builds"),
        F.count_if(F.col("status") == "FAIL").alias("failed_builds"),
    ]


def _test_measures() -> list[Column]:
    return [
        F.count("*").alias("tests"),
        count_outcome("FAILED").alias("failed_tests"),
        pct(count_outcome("PASSED"), F.count("*")).alias("test_pass_rate_pct"),
    ]
