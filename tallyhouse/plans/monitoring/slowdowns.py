"""Detects model performance regressions against each model's historical baseline."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before, instant
from tallyhouse.functions.numbers import pct_change, exceeds, pct, round_float_noise
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.series import trailing_rows_window
from tallyhouse.plans.monitoring.performance import (
    SLA_SECONDS,
    filter_successful_model_builds,
)
from tallyhouse.plans.monitoring.statements import (
    start_date,
    filter_by_start_date,
    filter_started_since,
)

REGRESSION_PCT = 20
STDDEV_THRESHOLDS = {"CRITICAL": 3, "HIGH": 2, "MEDIUM": 1}
OUTLIER_PCT = 50
TUNING_PRIORITY_SECONDS = {"HIGH": 3_600, "MEDIUM": 600}


def regressions(builds: DataFrame, as_of: date) -> DataFrame:
    """Return models whose mean runtime since yesterday exceeds their baseline by more than ``REGRESSION_PCT``.

    The baseline is the week before last. Severity is based on the number of standard deviations above it.
    """
    comparison = _compare_to_baseline(builds, as_of, since=days_before(as_of, 1))
    severity = first_match(
        {
            label: _exceeds_baseline(num_stddevs)
            for label, num_stddevs in STDDEV_THRESHOLDS.items()
        },
        "LOW",
    )
    is_slower = exceeds(
        F.col("recent_seconds"), F.col("baseline_seconds") * (1 + REGRESSION_PCT / 100)
    )
    return comparison.where(is_slower).withColumn("severity", severity)


def detect_sudden_slowdowns(
    builds: DataFrame, now: datetime, lookback_hours: int = 4
) -> DataFrame:
    """Detect intraday slowdowns: recent mean runtime above the SLA or over two standard deviations above baseline."""
    comparison = _compare_to_baseline(
        filter_by_start_date(builds, None, now.date()),
        now.date(),
        since=now - timedelta(hours=lookback_hours),
    )
    over_sla = F.col("recent_seconds") > SLA_SECONDS
    pct_slower = round_float_noise(F.col("percent_slower"))
    severities = {
        "CRITICAL": over_sla & (pct_slower > 50),
        "HIGH": pct_slower > 100,
        "MEDIUM": pct_slower > 50,
    }
    slow_models = comparison.where(
        F.isnotnull("baseline_stddev") & (over_sla | _exceeds_baseline(2))
    )
    return slow_models.drop("baseline_stddev").withColumn(
        "severity", first_match(severities, "LOW")
    )


def detect_outliers(builds: DataFrame, as_of: date) -> DataFrame:
    """Return builds since yesterday that exceeded their model's two-week mean runtime by more than ``OUTLIER_PCT``."""
    history = filter_by_start_date(
        filter_successful_model_builds(builds), days_before(as_of, 14), as_of
    )
    baseline = history.groupBy("model_name").agg(
        F.avg("elapsed_ms").alias("mean"), F.stddev("elapsed_ms").alias("spread")
    )
    excess_ms = F.col("elapsed_ms") - F.col("mean")
    z_score = F.try_divide(excess_ms, "spread")
    with_baseline = lookup(
        filter_started_since(history, days_before(as_of, 1)), baseline, ["model_name"]
    )
    return with_baseline.where(excess_ms * 100 > F.col("mean") * OUTLIER_PCT).select(
        "query_id",
        "model_name",
        "start_time",
        "runtime_seconds",
        (F.col("mean") / 1000).alias("avg_seconds"),
        z_score.alias("z_score"),
        above(z_score, {"CRITICAL": 3, "HIGH": 2}, "MEDIUM").alias("severity"),
    )


def daily_trend(builds: DataFrame) -> DataFrame:
    """Compare each model's daily runtime with its averages over the last seven build days and the previous seven."""
    daily = (
        filter_successful_model_builds(builds)
        .groupBy("model_name", start_date("run_date"))
        .agg(
            F.count("*").alias("run_count"),
            (F.avg("elapsed_ms") / 1000).alias("avg_seconds"),
        )
    )
    seconds = F.col("avg_seconds")
    moving_avg = F.col("moving_avg")
    trends = {
        "DEGRADED": exceeds(seconds, moving_avg * 1.5),
        "SLOWING": exceeds(seconds, moving_avg * 1.2),
        "IMPROVED": exceeds(moving_avg * 0.8, seconds),
    }
    return (
        daily.withColumn(
            "moving_avg",
            F.avg(seconds).over(trailing_rows_window(7, "run_date", "model_name")),
        )
        .withColumn(
            "baseline_avg",
            F.avg(seconds).over(
                trailing_rows_window(7, "run_date", "model_name", skip=7)
            ),
        )
        .withColumns(
            {
                "pct_of_baseline": pct(seconds, "baseline_avg"),
                "trend": first_match(trends, "STABLE"),
            }
        )
    )


def assess_model_health(costs: DataFrame, trend: DataFrame) -> DataFrame:
    """Derive each model's health status and tuning priority from its cost profile and latest trend."""
    latest_trends = trend.groupBy("model_name").agg(
        F.max_by("trend", "run_date").alias("latest_trend")
    )
    health_statuses = {
        "DEGRADING": F.col("latest_trend") == "DEGRADED",
        "SLOW": F.col("performance_tier") == "CRITICAL",
        "INEFFICIENT": F.col("efficiency") == "INEFFICIENT",
        "HEALTHY": F.col("performance_tier") == "FAST",
    }
    return costs.join(latest_trends, "model_name").select(
        "model_name",
        "run_count",
        "avg_seconds",
        (F.col("cost_usd") / F.col("run_count")).alias("cost_per_run_usd"),
        F.try_divide(F.col("cost_usd") * 1000, "total_rows").alias(
            "cost_per_1k_rows_usd"
        ),
        "latest_trend",
        first_match(health_statuses, "NORMAL").alias("health"),
        above("total_seconds", TUNING_PRIORITY_SECONDS, "LOW").alias("tuning_priority"),
    )


def _compare_to_baseline(
    builds: DataFrame, as_of: date, since: date | datetime
) -> DataFrame:
    """Compare each model's mean runtime from ``since`` onward with its mean and stddev 14 to 7 days before ``as_of``."""
    start = F.col("start_time")
    elapsed = F.col("elapsed_ms")
    in_baseline = start.between(
        instant(days_before(as_of, 14)), instant(days_before(as_of, 7))
    )
    is_recent = start >= instant(since)
    baseline_ms = F.avg(F.when(in_baseline, elapsed))
    recent_ms = F.avg(F.when(is_recent, elapsed))
    return (
        filter_successful_model_builds(builds.where(in_baseline | is_recent))
        .groupBy("model_name")
        .agg(
            (baseline_ms / 1000).alias("baseline_seconds"),
            (F.stddev(F.when(in_baseline, elapsed)) / 1000).alias("baseline_stddev"),
            (recent_ms / 1000).alias("recent_seconds"),
            F.count_if(is_recent).alias("recent_runs"),
            pct_change(recent_ms, baseline_ms).alias("percent_slower"),
        )
    )


def _exceeds_baseline(num_stddevs: int) -> Column:
    return exceeds(
        F.col("recent_seconds"),
        F.col("baseline_seconds") + F.col("baseline_stddev") * num_stddevs,
    )
