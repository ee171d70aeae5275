"""Statement failure analysis: error trends, breakdowns and recurring patterns."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MS_PER_HOUR,
    hour_start,
    instant,
    count_time_boundaries,
)
from tallyhouse.functions.numbers import exceeds, pct, pct_of_total_rows
from tallyhouse.functions.text import concat_distinct, message_template
from tallyhouse.functions.tiers import above, below, first_match, up_to
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.operators.series import fill_missing_days, trailing_rows_window
from tallyhouse.plans.monitoring.cost import USD_PER_CREDIT, sum_credits_used
from tallyhouse.plans.monitoring.statements import (
    ERROR_CATEGORIES,
    failed,
    start_date,
    filter_by_start_date,
)

DAILY_ERRORS = {"ERROR_FREE": 1, "LOW": 5, "MODERATE": 20, "HIGH": 50}
SCHEMA_ERRORS = {"CRITICAL": 100, "HIGH": 50, "MODERATE": 20}
CATEGORY_ERRORS = {"CRITICAL": 100, "HIGH": 50, "MEDIUM": 10}
USER_ERRORS = {"HIGH": 100, "ELEVATED": 50, "MODERATE": 20}
WASTED_HOURS = {"HIGH": 10, "MODERATE": 1, "LOW": 0.1}
SPIKE_DEVIATIONS = {"CRITICAL": 3, "SIGNIFICANT": 2, "ELEVATED": 1}
FAILURE_AGE_HOURS = {"CRITICAL": 1, "HIGH": 6, "MEDIUM": 24}
ELEVATED_RATE_PCT = 5
PATTERN_OCCURRENCES = {"CRITICAL": 50, "HIGH": 20, "MEDIUM": 5, "LOW": 2}
FREQUENT_PER_DAY = 10
# Error categories by error code LIKE pattern, with fallback keywords for errors whose code doesn't match.
CODE_CATEGORIES = {
    "41001%": "SYNTAX_ERROR",
    "41002%": "OBJECT_NOT_FOUND",
    "42%": "ACCESS_DENIED",
    "41003%": "INVALID_ARGUMENT",
}
UNCODED_CATEGORIES = {
    "TIMEOUT": ["timeout"],
    "RESOURCE_LIMIT": ["memory"],
    "CONSTRAINT_VIOLATION": ["duplicate"],
    "NULL_CONSTRAINT": ["null"],
}


def daily_trend(statements: DataFrame) -> DataFrame:
    """Compare the daily error rate with its 7-day rolling average, including days with no activity."""
    daily_counts = statements.groupBy(start_date("log_date")).agg(
        F.count("*").alias("total_queries"), F.count_if(failed()).alias("error_count")
    )
    error_rate = pct("error_count", "total_queries")
    rolling_avg = F.avg(error_rate).over(trailing_rows_window(7, "log_date"))
    trend_rules = {
        "ANOMALY": exceeds(error_rate, rolling_avg * 2),
        "SPIKE": exceeds(error_rate, rolling_avg * 1.5),
        "ELEVATED": error_rate > ELEVATED_RATE_PCT,
    }
    return fill_missing_days(daily_counts, "log_date").withColumns(
        {
            "error_rate_pct": error_rate,
            "rate_7day_avg": rolling_avg,
            "rate_30day_stddev": F.stddev(error_rate).over(
                trailing_rows_window(30, "log_date")
            ),
            "trend_status": first_match(trend_rules, "NORMAL"),
            "day_status": below("error_count", DAILY_ERRORS, "CRITICAL"),
        }
    )


def by_schema(errors: DataFrame) -> DataFrame:
    """Summarize errors per schema: share of total, affected users, error codes and most common category."""
    # Negate the counts so the smallest struct is the most frequent category, with ties broken alphabetically.
    top_category = F.least(
        *[
            F.struct(
                (-F.count_if(F.col("error_category") == name)).alias("negated"),
                F.lit(name).alias("name"),
            )
            for name in (*ERROR_CATEGORIES, "OTHER")
        ]
    )
    schema_stats = errors.groupBy("schema_name").agg(
        F.count("*").alias("error_count"),
        F.count_distinct("user_name").alias("affected_users"),
        F.min("error_time").alias("first_error"),
        F.max("error_time").alias("last_error"),
        top_category.alias("top"),
        concat_distinct("error_code").alias("error_codes"),
    )
    return schema_stats.select(
        "schema_name",
        "error_count",
        pct("error_count", errors.groupBy().count().scalar()).alias("share_pct"),
        "affected_users",
        "first_error",
        "last_error",
        F.col("top.name").alias("top_category"),
        (-F.col("top.negated")).alias("top_category_count"),
        "error_codes",
        above("error_count", SCHEMA_ERRORS, "HEALTHY").alias("schema_health"),
    )


def summarize_by_category(errors: DataFrame) -> DataFrame:
    """Summarize errors per category: share of total and the number of affected users, schemas and days."""
    return errors.groupBy("error_category").agg(
        F.count("*").alias("error_count"),
        pct_of_total_rows().alias("share_pct"),
        F.count_distinct("user_name").alias("affected_users"),
        F.count_distinct("schema_name").alias("affected_schemas"),
        F.count_distinct(F.to_date("error_time")).alias("days_with_errors"),
        F.max("error_time").alias("last_error"),
        above(F.count("*"), CATEGORY_ERRORS, "LOW").alias("severity"),
    )


def compute_wasted_cost(errors: DataFrame) -> DataFrame:
    """Estimate the compute time and cost of failed statements per day and error category."""
    wasted_hours = F.sum("total_elapsed_time") / MS_PER_HOUR
    return errors.groupBy(
        F.to_date("error_time").alias("error_date"), "error_category"
    ).agg(
        F.count("*").alias("error_count"),
        F.count_distinct("affected_object").alias("affected_objects"),
        concat_distinct("error_code").alias("error_codes"),
        wasted_hours.alias("wasted_hours"),
        (sum_credits_used() * USD_PER_CREDIT).alias("wasted_cost_usd"),
        above(wasted_hours, WASTED_HOURS, "MINIMAL").alias("cost_impact"),
    )


def detect_hourly_spikes(errors: DataFrame) -> DataFrame:
    """Detect spikes in hourly error counts by z-score. Hours without errors are excluded from the baseline."""
    hourly_counts = errors.groupBy(hour_start("error_time").alias("hour_start")).agg(
        F.count("*").alias("error_count"),
        F.count_distinct("user_name").alias("affected_users"),
        concat_distinct("error_category").alias("error_categories"),
    )
    count = F.col("error_count")
    global_window = Window.partitionBy()
    z_score = F.try_divide(
        count - F.avg(count).over(global_window), F.stddev(count).over(global_window)
    )
    return hourly_counts.withColumns(
        {"z_score": z_score, "spike_status": above(z_score, SPIKE_DEVIATIONS, "NORMAL")}
    )


def failed_builds(builds: DataFrame, errors: DataFrame, now: datetime) -> DataFrame:
    """Return failed builds up to and including the date of ``now``, with their error details.

    Recent failures are more urgent because their tables are more likely to still be stale.
    """
    age_hours = count_time_boundaries("hour", "error_time", instant(now))
    failures = (
        filter_by_start_date(builds, None, now.date())
        .where(F.col("status") == "FAIL")
        .select("query_id", "model_name")
    )
    return failures.join(errors, "query_id").select(
        *failures.columns,
        "error_time",
        "error_code",
        "error_category",
        "affected_object",
        up_to(age_hours, FAILURE_AGE_HOURS, "LOW").alias("urgency"),
    )


def summarize_by_user(statements: DataFrame) -> DataFrame:
    """Summarize error counts and rates per user and role."""
    return statements.groupBy("user_name", "role_name").agg(
        F.count("*").alias("total_queries"),
        F.count_if(failed()).alias("error_count"),
        pct(F.count_if(failed()), F.count("*")).alias("error_rate_pct"),
        F.max(F.when(failed(), F.col("start_time"))).alias("last_error"),
        F.max("start_time").alias("last_activity"),
        above(F.count_if(failed()), USER_ERRORS, "LOW").alias("error_level"),
    )


def summarize_access_denials(errors: DataFrame) -> DataFrame:
    """Summarize access denials per role, schema and suggested remediation (grant privileges or check ownership)."""
    remediation = F.when(F.col("lacks_privileges"), "GRANT").otherwise(
        "CHECK_OWNERSHIP"
    )
    denials = errors.where(F.col("error_category") == "ACCESS_DENIED")
    return denials.groupBy("role_name", "schema_name", remediation.alias("remedy")).agg(
        F.count("*").alias("denials"),
        F.count_distinct("user_name").alias("affected_users"),
        F.max("error_time").alias("last_denial"),
    )


def most_frequent(errors: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most frequent errors. Severity is highest when many occurrences all fall within a week."""
    group_keys = ["error_code", "error_category", "message_preview"]
    occurrences = F.count("*")
    span_days = F.datediff(F.max("error_time"), F.min("error_time"))
    severity_rules = {
        "CRITICAL": (occurrences >= 10) & (span_days <= 7),
        "HIGH": occurrences >= 5,
        "MEDIUM": occurrences >= 2,
    }
    error_stats = errors.groupBy(group_keys).agg(
        occurrences.alias("occurrence_count"),
        F.count_distinct("affected_object").alias("affected_objects"),
        F.min("error_time").alias("first_occurrence"),
        F.max("error_time").alias("last_occurrence"),
        span_days.alias("span_days"),
        first_match(severity_rules, "LOW").alias("severity"),
    )
    return get_top_n(
        error_stats,
        [F.desc("occurrence_count"), *map(F.asc_nulls_last, group_keys)],
        count,
        "error_rank",
    )


def find_error_patterns(errors: DataFrame) -> DataFrame:
    """Return errors that occurred more than twice, classified as SPIKE (single day), FREQUENT or RECURRING."""
    occurrences = F.count("*")
    days_affected = F.count_distinct(F.to_date("error_time"))
    pattern_rules = {
        "SPIKE": days_affected == 1,
        "FREQUENT": occurrences > days_affected * FREQUENT_PER_DAY,
    }
    renamed_errors = errors.withColumnsRenamed(
        {"error_category": "code_category", "message_preview": "error_pattern"}
    )
    return (
        renamed_errors.groupBy("code_category", "error_code", "error_pattern")
        .agg(
            occurrences.alias("occurrence_count"),
            days_affected.alias("days_affected"),
            F.count_distinct("user_name").alias("users_affected"),
            F.min("error_time").alias("first_seen"),
            F.max("error_time").alias("last_seen"),
            above(occurrences, PATTERN_OCCURRENCES).alias("priority"),
            first_match(pattern_rules, "RECURRING").alias("pattern_type"),
        )
        .dropna(subset=["priority"])
    )


def summarize_by_template(statements: DataFrame) -> DataFrame:
    """Group failed statements by the template of their full message, with the most frequent message as an example.

    Pre-aggregating by message and user means a burst of identical errors is templated only once per user. A template
    depends only on its message, so it is stable when the log is repartitioned or appended to.
    """
    count = F.col("count")
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    message_counts = (
        statements.where(failed())
        .groupBy("error_message", "user_name")
        .agg(
            F.count("*").alias("count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )
    dims = ("error_message", "user_name")
    grouped_counts = (
        message_counts.withColumn("template", message_template("error_message"))
        .groupingSets([["template", dim] for dim in dims], "template", *dims)
        .agg(
            F.when(F.grouping("error_message") == 0, F.sum(count)).alias("count"),
            F.min(first_seen).alias("first_seen"),
            F.max(last_seen).alias("last_seen"),
        )
    )
    return grouped_counts.groupBy("template").agg(
        F.sum(count).alias("occurrence_count"),
        F.count("error_message").alias("distinct_messages"),
        F.count("user_name").alias("users_affected"),
        F.min(first_seen).alias("first_seen"),
        F.max(last_seen).alias("last_seen"),
        F.min_by(
            "error_message", F.when(count > 0, F.struct(-count, "error_message"))
        ).alias("example_message"),
    )
