"""Model build volume and performance metrics.

Durations are summed as integer milliseconds so that totals do not depend on row order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MS_PER_HOUR, to_time_units, days_before
from tallyhouse.functions.numbers import pct_change, pct
from tallyhouse.functions.tiers import above, at_least, below
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import magnitude_band, rank_rows, get_top_n
from tallyhouse.operators.series import trailing_days_window
from tallyhouse.plans.monitoring.cost import USD_PER_CREDIT
from tallyhouse.plans.monitoring.statements import start_date, filter_started_since
from tallyhouse.sources.files import materialize

COST_TIERS_USD = {"HIGH": 10, "MODERATE": 5, "LOW": 1}
SPEED_TIERS_SECONDS = {"CRITICAL": 300, "SLOW": 60, "MODERATE": 10}
EFFICIENCY_ROWS_PER_SECOND = {
    "HIGHLY_EFFICIENT": 50_000,
    "EFFICIENT": 10_000,
    "MODERATE": 1_000,
    "SLOW": 100,
}
RUNTIME_LIMITS_SECONDS = (1, 5, 10, 30, 60, 300)
FAILURE_COUNTS = {"CRITICAL": 5, "HIGH": 3}
SLA_SECONDS = 300


def filter_successful_builds(builds: DataFrame) -> DataFrame:
    return builds.where(F.col("status") == "SUCCESS")


def filter_successful_model_builds(builds: DataFrame) -> DataFrame:
    """Return successful builds with a non-null model name."""
    return filter_successful_builds(builds).dropna(subset=["model_name"])


def timeline(builds: DataFrame) -> DataFrame:
    """Rank builds by start time within each day.

    Ranking is bucketed by start second, so only builds within the same second need to be sorted in a single task.
    """
    columns = ["query_id", "run_date", "model_name", "status", "start_time"]
    dated_builds = materialize(
        builds.select("*", start_date("run_date")).select(columns), "timeline"
    )
    start_second = to_time_units("second", "start_time")
    return rank_rows(
        dated_builds,
        "start_time",
        start_second,
        within=["run_date"],
        ties_by=["query_id"],
    ).select(
        *columns,
        F.col("row_position").alias("execution_order"),
        (start_second - F.col("first_band")).alias("start_offset_seconds"),
        (F.col("group_rows") - F.col("row_rank") + 1).alias("builds_remaining"),
    )


def by_day(builds: DataFrame) -> DataFrame:
    """Aggregate build volume, success rate and runtime by day, with week-over-week changes."""
    success_count = F.count_if(F.col("status") == "SUCCESS")
    daily = builds.groupBy(start_date("execution_date")).agg(
        F.count_distinct("model_name").alias("models_run"),
        success_count.alias("successful_builds"),
        F.count_if(F.col("status") == "FAIL").alias("failed_builds"),
        pct(success_count, F.count("*")).alias("success_rate_pct"),
        (F.sum("elapsed_ms") / 60_000).alias("total_minutes"),
        (F.avg("elapsed_ms") / 1000).alias("avg_seconds"),
        (F.max("elapsed_ms") / 1000).alias("max_seconds"),
        F.sum("rows_affected").alias("total_rows"),
    )

    def week_over_week_pct(measure: str) -> Column:
        return pct_change(
            measure,
            F.max(measure).over(trailing_days_window(1, "execution_date", skip=7)),
        )

    return daily.withColumns(
        {
            "minutes_change_pct": week_over_week_pct("total_minutes"),
            "failures_change_pct": week_over_week_pct("failed_builds"),
        }
    )


def summarize_by_week(builds: DataFrame) -> DataFrame:
    """Aggregate model count, runtime and failures by week (starting Monday), with week-over-week changes."""
    measures = {
        "models": F.count_distinct("model_name"),
        "minutes": F.sum("elapsed_ms") / 60_000,
        "failures": F.count_if(F.col("status") == "FAIL"),
    }
    builds_by_week = builds.groupBy(
        F.trunc(F.to_date("start_time"), "week").alias("week_start")
    )
    previous_week_window = trailing_days_window(1, "week_start", skip=7)
    return builds_by_week.agg(
        *[measure.alias(name) for name, measure in measures.items()]
    ).withColumns(
        {
            f"{name}_change_pct": pct_change(
                name, F.max(name).over(previous_week_window)
            )
            for name in measures
        }
    )


def summarize_by_hour_of_day(builds: DataFrame) -> DataFrame:
    """Aggregate successful builds by hour of day to help identify off-peak hours."""
    return (
        filter_successful_builds(builds)
        .groupBy(F.hour("start_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("build_count"),
            F.count_distinct("model_name").alias("models_run"),
            (F.avg("elapsed_ms") / 1000).alias("avg_seconds"),
            (F.sum("elapsed_ms") / 60_000).alias("total_minutes"),
        )
    )


def compute_sla_compliance(builds: DataFrame, sla_seconds: int) -> DataFrame:
    """Compute daily SLA compliance for successful builds. A runtime over twice the SLA is a critical violation."""
    overage_pct = pct_change("elapsed_ms", F.lit(sla_seconds * 1000))
    return (
        filter_successful_builds(builds)
        .groupBy(start_date("run_date"))
        .agg(
            F.count("*").alias("build_count"),
            F.count_if(overage_pct > 0).alias("violations"),
            F.count_if(overage_pct > 100).alias("critical_violations"),
            pct(F.count_if(overage_pct <= 0), F.count("*")).alias("compliance_pct"),
            F.avg(F.when(overage_pct > 0, overage_pct)).alias("avg_overage_pct"),
        )
    )


def model_costs(builds: DataFrame) -> DataFrame:
    """Compute runtime, cost and throughput per model. Cost assumes one credit per hour, regardless of warehouse."""
    avg_seconds = F.avg("elapsed_ms") / 1000
    avg_rows = F.avg("rows_affected")
    cost = F.sum("elapsed_ms") * USD_PER_CREDIT / MS_PER_HOUR
    throughput = F.when(
        (avg_rows > 0) & (avg_seconds > 0),
        F.try_divide(avg_rows * 1000, F.avg("elapsed_ms")),
    )
    efficiency = F.when(
        throughput.isNotNull(),
        above(throughput, EFFICIENCY_ROWS_PER_SECOND, "INEFFICIENT"),
    )
    return (
        filter_successful_model_builds(builds)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("run_count"),
            (F.sum("elapsed_ms") / 1000).alias("total_seconds"),
            avg_seconds.alias("avg_seconds"),
            (F.max("elapsed_ms") / 1000).alias("max_seconds"),
            cost.alias("cost_usd"),
            above(cost, COST_TIERS_USD, "MINIMAL").alias("cost_tier"),
            above(avg_seconds, SPEED_TIERS_SECONDS, "FAST").alias("performance_tier"),
            F.sum("rows_affected").alias("total_rows"),
            throughput.alias("rows_per_second"),
            efficiency.alias("efficiency"),
        )
    )


def rank_costs(costs: DataFrame) -> DataFrame:
    """Insert ``cost_rank`` after ``cost_usd``. Models with equal total runtime share a rank."""
    costs = materialize(costs, "model-costs")
    runtime_desc = -F.col("total_seconds")
    columns = costs.columns
    columns.insert(columns.index("cost_usd") + 1, F.col("row_rank").alias("cost_rank"))
    return rank_rows(costs, runtime_desc, magnitude_band(runtime_desc)).select(columns)


def get_costliest_models(costs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` models by cost, with their individual and cumulative share of total model cost."""
    costs = materialize(
        costs.select("model_name", "total_seconds", "cost_usd"), "model-costs"
    )
    cost_shares = costs.withColumn(
        "share_pct", pct("cost_usd", costs.agg(F.sum("cost_usd")).scalar())
    )
    top_models = get_top_n(
        cost_shares, [F.desc("total_seconds"), F.asc("model_name")], count, "cost_rank"
    )
    return top_models.withColumn(
        "cumulative_pct", F.sum("share_pct").over(Window.orderBy("cost_rank"))
    )


def compute_runtime_histogram(builds: DataFrame) -> DataFrame:
    """Bucket successful builds by runtime, with the cumulative percentage at each bucket's upper bound."""
    upper_bounds = dict(enumerate(RUNTIME_LIMITS_SECONDS, start=1))
    bucket = below("runtime_seconds", upper_bounds, len(upper_bounds) + 1).alias(
        "bucket_order"
    )
    total_builds = F.sum("count").over(Window.partitionBy())
    return (
        filter_successful_builds(builds)
        .groupBy(bucket)
        .count()
        .select(
            "bucket_order",
            F.try_element_at(F.lit(list(RUNTIME_LIMITS_SECONDS)), "bucket_order").alias(
                "limit_seconds"
            ),
            F.col("count").alias("build_count"),
            pct("count", total_builds).alias("share_pct"),
            pct(
                F.sum("count").over(Window.orderBy("bucket_order")), total_builds
            ).alias("within_limit_pct"),
        )
    )


def get_recent_failures(builds: DataFrame, as_of: date) -> DataFrame:
    """Return failed builds from the last seven days that have a non-null model name."""
    return (
        filter_started_since(builds, days_before(as_of, 7))
        .where(F.col("status") == "FAIL")
        .dropna(subset=["model_name"])
    )


def failing_models(builds: DataFrame, as_of: date) -> DataFrame:
    """Return one row per model that failed in the last seven days, with a severity based on its failure count."""
    failure_counts = (
        get_recent_failures(builds, as_of)
        .groupBy("model_name")
        .agg(F.count("*").alias("failures_last_7_days"))
    )
    return failure_counts.withColumn(
        "severity", at_least("failures_last_7_days", FAILURE_COUNTS, "MEDIUM")
    )


def get_failure_alerts(builds: DataFrame, as_of: date) -> DataFrame:
    """Return each recent failure with its model's failure count and severity."""
    failures = get_recent_failures(builds, as_of).select(
        "query_id",
        "model_name",
        "schema_name",
        "warehouse_name",
        F.col("start_time").alias("failure_time"),
    )
    return lookup(failures, failing_models(builds, as_of), ["model_name"])
