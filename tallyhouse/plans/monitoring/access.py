"""Warehouse access auditing: user activity, role usage and failed logins."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import instant, count_time_boundaries
from tallyhouse.functions.numbers import pct
from tallyhouse.functions.text import concat_distinct
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.monitoring.statements import start_date

WORKING_HOURS = (6, 22)
HIGH_VOLUME_QUERIES = 1_000
IDLE_HOURS = {"INACTIVE": 7 * 24, "LOW_ACTIVITY": 24}
MAX_USER_FAILURES = 5
MAX_ADDRESS_FAILURES = 10


def is_off_hours() -> Column:
    return ~F.hour("start_time").between(*WORKING_HOURS)


def permission_level() -> Column:
    """Infer a role's permission level from its name."""
    role = F.col("role_name")
    return first_match(
        {"ADMIN": role.contains("ADMIN"), "DEVELOPER": role.rlike("DEVELOPER|WRITE")},
        "READ_ONLY",
    )


def daily_access(statements: DataFrame) -> DataFrame:
    """Aggregate and classify query activity per day, user and role."""
    daily_activity = statements.groupBy(
        start_date("access_date"), "user_name", "role_name"
    ).agg(
        F.count("*").alias("query_count"),
        concat_distinct("query_type").alias("query_types"),
        F.count_distinct("database_name", "schema_name").alias("schemas_accessed"),
        F.sum("bytes_scanned").alias("bytes_scanned"),
        F.min("start_time").alias("first_access"),
        F.max("start_time").alias("last_access"),
        F.bool_or(is_off_hours()).alias("off_hours"),
    )
    query_types = F.col("query_types")
    pattern_rules = {
        "DESTRUCTIVE": query_types.rlike("DELETE|DROP"),
        "WRITE": query_types.rlike("UPDATE|INSERT|MERGE"),
    }
    flag_rules = {
        "OFF_HOURS": F.col("off_hours"),
        "HIGH_VOLUME": F.col("query_count") > HIGH_VOLUME_QUERIES,
    }
    return daily_activity.withColumns(
        {
            "access_pattern": first_match(pattern_rules, "READ_ONLY"),
            "activity_flag": first_match(flag_rules, "NORMAL"),
            "permission_level": permission_level(),
        }
    ).drop("off_hours")


def summarize_role_usage(statements: DataFrame, now: datetime) -> DataFrame:
    """Summarize usage and last activity per role to identify privileges that can be revoked."""
    idle_hours = count_time_boundaries("hour", F.max("start_time"), instant(now))
    return statements.groupBy("role_name").agg(
        F.count("*").alias("total_queries"),
        F.count_distinct("user_name").alias("unique_users"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
        F.count_distinct("database_name", "schema_name").alias("schemas_accessed"),
        F.max("start_time").alias("last_activity"),
        above(idle_hours, IDLE_HOURS, "ACTIVE").alias("activity_status"),
        permission_level().alias("permission_level"),
    )


def aggregate_daily_logins(logins: DataFrame) -> DataFrame:
    """Count login attempts and failures per user and day."""
    failure_count = F.count_if(~F.col("is_success"))
    status_thresholds = {"HIGH_FAILURES": MAX_USER_FAILURES, "HAS_FAILURES": 0}
    return logins.groupBy(F.to_date("login_time").alias("login_date"), "user_name").agg(
        F.count("*").alias("login_count"),
        failure_count.alias("failed_logins"),
        pct(failure_count, F.count("*")).alias("failure_rate_pct"),
        F.count_distinct("client_address").alias("addresses"),
        above(failure_count, status_thresholds, "ALL_SUCCESSFUL").alias("login_status"),
    )


def detect_login_threats(logins: DataFrame) -> DataFrame:
    """Classify each failed login by the daily failure counts for its user and client address.

    The counts are aggregated and joined back to avoid skew: a window would send all rows from an attack to one task.
    """
    failures = logins.where(~F.col("is_success")).select(
        "login_id",
        "user_name",
        "client_address",
        F.to_date("login_time").alias("failure_date"),
    )
    enriched = failures
    for key_col, count_col in {
        "user_name": "user_failures",
        "client_address": "address_failures",
    }.items():
        keys = ["failure_date", key_col]
        enriched = lookup(
            enriched,
            failures.groupBy(keys).agg(F.count("*").alias(count_col)),
            keys,
            nulls_match=True,
        )
    threat_rules = {
        "MULTIPLE_FAILURES": F.col("user_failures") > MAX_USER_FAILURES,
        "ADDRESS_ATTACK": F.col("address_failures") > MAX_ADDRESS_FAILURES,
    }
    return enriched.withColumn(
        "threat_indicator", first_match(threat_rules, "SINGLE_FAILURE")
    )
