"""Data test results and test coverage per model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import close_of_day, days_before, instant
from tallyhouse.functions.numbers import or_zero, pct
from tallyhouse.functions.tiers import at_least, first_match, up_to
from tallyhouse.operators.series import trailing_days_window, trailing_rows_window
from tallyhouse.plans.monitoring.performance import filter_successful_model_builds
from tallyhouse.plans.monitoring.statements import start_date, filter_by_start_date
from tallyhouse.sources.files import materialize

FAILURE_DAYS = {"CRITICAL": 7, "HIGH": 4, "MEDIUM": 2}
PASS_RATE_PCT = {"EXCELLENT": 100, "GOOD": 95, "FAIR": 90}
COVERAGE_TESTS = {"NO_TESTS": 0, "LOW": 1, "MODERATE": 4}
# Failure severity and alert description for each test type.
FAILURE_SEVERITIES = {
    "unique": ("CRITICAL", "Keys may repeat, so joins on them multiply rows"),
    "not_null": ("CRITICAL", "Required values may be missing"),
    "relationships": ("HIGH", "References may find no parent, so joins lose rows"),
    "accepted_values": ("MEDIUM", "Codes may lie outside their list"),
    "generic": ("MEDIUM", "Rows may break a business rule"),
}


def count_outcome(outcome: str) -> Column:
    return F.count_if(F.col("outcome") == outcome)


def daily_health(tests: DataFrame) -> DataFrame:
    """Aggregate outcomes per test type and day, with severity based on days with failures in the last two weeks."""
    daily_counts = tests.groupBy("test_type", start_date("test_date")).agg(
        F.count("*").alias("total_tests"),
        count_outcome("PASSED").alias("passed"),
        count_outcome("FAILED").alias("failed"),
        count_outcome("ERRORED").alias("errored"),
    )
    pass_rate = pct("passed", "total_tests")
    failure_days = F.count_if(F.col("failed") > 0).over(
        trailing_days_window(15, "test_date", "test_type")
    )
    return daily_counts.withColumns(
        {
            "pass_rate_pct": pass_rate,
            "pass_rate_7day_avg": F.avg(pass_rate).over(
                trailing_rows_window(7, "test_date", "test_type")
            ),
            "failure_days": failure_days,
            "severity": at_least(failure_days, FAILURE_DAYS),
        }
    )


def summarize_by_test_type(tests: DataFrame) -> DataFrame:
    """Summarize outcomes and run times per test type."""
    pass_rate = pct(count_outcome("PASSED"), F.count("*"))
    return tests.groupBy("test_type").agg(
        F.count("*").alias("total_tests"),
        count_outcome("FAILED").alias("failed"),
        count_outcome("ERRORED").alias("errored"),
        pass_rate.alias("pass_rate_pct"),
        (F.avg("elapsed_ms") / 1000).alias("avg_seconds"),
        F.max("start_time").alias("last_run"),
        at_least(pass_rate, PASS_RATE_PCT, "POOR").alias("health"),
    )


def find_recurring_failures(tests: DataFrame, as_of: date) -> DataFrame:
    """Return tests, grouped by type and table, that failed on multiple days in the last two weeks."""
    failures = filter_by_start_date(tests, days_before(as_of, 14), as_of).where(
        F.col("outcome") == "FAILED"
    )
    failure_date = F.to_date("start_time")
    return (
        failures.groupBy("test_type", "tested_table")
        .agg(
            F.count("*").alias("total_failures"),
            F.count_distinct(failure_date).alias("failure_days"),
            F.min(failure_date).alias("first_failure"),
            F.max(failure_date).alias("last_failure"),
            at_least(F.count_distinct(failure_date), FAILURE_DAYS).alias("severity"),
        )
        .dropna(subset=["severity"])
    )


def classify_test_failures(tests: DataFrame, as_of: date) -> DataFrame:
    """Assign a severity to each failed or errored test based on its type.

    Tests that started in the last hour of ``as_of`` or later are marked active.
    """
    severity_map = F.create_map(
        *[
            F.lit(item)
            for test_type, details in FAILURE_SEVERITIES.items()
            for item in (test_type, list(details))
        ]
    )
    return tests.where(F.col("outcome").isin("FAILED", "ERRORED")).select(
        "query_id",
        F.col("start_time").alias("test_time"),
        "test_type",
        "tested_table",
        "outcome",
        "failing_rows",
        severity_map[F.col("test_type")][0].alias("severity"),
        (F.col("start_time") >= instant(close_of_day(as_of))).alias("is_active"),
        severity_map[F.col("test_type")][1].alias("alert_description"),
    )


def model_coverage(builds: DataFrame, tests: DataFrame) -> DataFrame:
    """Compute test coverage per built model. A test covers a model if its table name contains the model name.

    To avoid a quadratic cross join of models and tables, each distinct table name is exploded into substrings,
    limited to the lengths of the model names, which are then equi-joined to the model names.
    """
    models = materialize(
        filter_successful_model_builds(builds).select("model_name").distinct(), "models"
    )
    name_lengths = models.agg(F.collect_set(F.length("model_name"))).scalar()
    count_exprs = {
        "test_count": F.count("*"),
        "passed_tests": count_outcome("PASSED"),
        "failed_tests": count_outcome("FAILED"),
    }
    table_stats = tests.groupBy("tested_table").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max("start_time").alias("last_test_run")
    )

    # Table names are ASCII, so slice them as bytes to avoid scanning from the start for each character offset.
    name_bytes = F.col("name_bytes")
    length = F.col("length")
    positions = F.sequence(F.lit(1), F.length(name_bytes) - length + 1)
    substrings = F.array_distinct(
        F.transform(
            positions, lambda start: name_bytes.substr(start, length).cast("string")
        )
    )
    model_stats = (
        table_stats.withColumns(
            {
                "name_bytes": F.col("tested_table").cast("binary"),
                "lengths": name_lengths,
            }
        )
        .withColumn("length", F.explode("lengths"))
        .withColumn(
            "model_name", F.explode(F.when(length <= F.length(name_bytes), substrings))
        )
        .where(~F.col("model_name").contains("."))
        .join(models, "model_name", "left_semi")
        .groupBy("model_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.max("last_test_run").alias("last_test_run")
        )
    )
    health_rules = {
        "FAILING": F.col("failed_tests") > 0,
        "PASSING": F.col("test_count") > 0,
    }
    return (
        models.join(model_stats, "model_name", "left")
        .withColumns({name: or_zero(name) for name in count_exprs})
        .withColumn("coverage_status", up_to("test_count", COVERAGE_TESTS, "GOOD"))
        .withColumn("test_health", first_match(health_rules))
    )
