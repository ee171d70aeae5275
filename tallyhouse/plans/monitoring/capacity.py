"""Capacity metrics for compute warehouses: load, queueing, lock waits, spill and slow statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MS_PER_HOUR, hour_start
from tallyhouse.functions.numbers import GIB, or_zero, pct
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.plans.monitoring.statements import (
    start_date,
    succeeded,
    with_locked_table,
)

QUEUE_TIME_COLUMNS = {
    "OVERLOAD": "queued_overload_time",
    "PROVISIONING": "queued_provisioning_time",
    "REPAIR": "queued_repair_time",
}
WAIT_SECONDS = {"CRITICAL": 60, "HIGH": 30, "MEDIUM": 10}
SCALING_EVENTS = ("SCALE_UP", "SCALE_DOWN", "SUSPEND", "RESUME")
BLOCKED_THRESHOLD_MS = 5_000
LONG_STATEMENT_MS = 60_000
LONG_STATEMENT_SEVERITY_MS = {"CRITICAL": 600_000, "HIGH": 300_000, "MEDIUM": 120_000}
QUEUE_SECONDS = {"CRITICAL": 30, "HIGH": 10, "WARNING": 5, "MODERATE": 0}
COMPILE_MS = {"CRITICAL": 10_000, "HIGH": 5_000, "WARNING": 2_000}
QUERY_PREVIEW_LENGTH = 500
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
_WAREHOUSE_HOUR_KEY = ["warehouse_name", "hour_start"]


def filter_warehouse_statements(statements: DataFrame) -> DataFrame:
    """Exclude statements that did not use a compute warehouse, such as metadata queries."""
    return statements.where(F.col("warehouse_name").isNotNull())


def wait_ms() -> Column:
    """Return a statement's total wait time across all queues, in milliseconds."""
    return sum(map(or_zero, QUEUE_TIME_COLUMNS.values()))


def is_blocked() -> Column:
    return F.greatest(*QUEUE_TIME_COLUMNS.values()) > BLOCKED_THRESHOLD_MS


def get_slowest_statements(statements: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` slowest successful statements that took over a minute, each with its bottleneck."""
    elapsed_ms = F.col("total_elapsed_time")
    execution_ms = F.col("execution_time")
    bottleneck_rules = {
        "QUEUE": F.col("queued_overload_time") * 100 > execution_ms * 20,
        "COMPILATION": F.col("compilation_time") * 100 > execution_ms * 30,
    }
    slow_statements = statements.where(
        succeeded() & (elapsed_ms > LONG_STATEMENT_MS)
    ).select(
        "query_id",
        "start_time",
        "user_name",
        "warehouse_name",
        elapsed_ms,
        above(elapsed_ms, LONG_STATEMENT_SEVERITY_MS, "LOW").alias("severity"),
        first_match(bottleneck_rules, "EXECUTION").alias("bottleneck"),
        F.substring("query_text", 1, QUERY_PREVIEW_LENGTH).alias("query_preview"),
    )
    ranked = get_top_n(
        slow_statements, [elapsed_ms.desc(), F.asc("query_id")], count, "slow_rank"
    )
    return ranked.select("query_id", "slow_rank", *slow_statements.columns[1:])


def get_blocked_statements(statements: DataFrame) -> DataFrame:
    """Return statements whose longest queue wait exceeds ``BLOCKED_THRESHOLD_MS``, labeled with that queue type."""
    max_queue_ms = F.greatest(*QUEUE_TIME_COLUMNS.values())
    return statements.where(is_blocked()).select(
        "query_id",
        "start_time",
        "user_name",
        "warehouse_name",
        (wait_ms() / 1000).alias("wait_seconds"),
        pct(wait_ms(), "total_elapsed_time").alias("wait_pct"),
        first_match(
            {
                name: F.col(column) == max_queue_ms
                for name, column in QUEUE_TIME_COLUMNS.items()
            }
        ).alias("wait_type"),
        above(wait_ms() / 1000, WAIT_SECONDS, "LOW").alias("severity"),
    )


def lock_waits(statements: DataFrame) -> DataFrame:
    """Return statements whose lock wait exceeds ``BLOCKED_THRESHOLD_MS``, each with its target table."""
    lock_wait_ms = F.col("transaction_blocked_time")
    return (
        with_locked_table(statements)
        .where(lock_wait_ms > BLOCKED_THRESHOLD_MS)
        .select(
            "query_id",
            "start_time",
            "user_name",
            "warehouse_name",
            F.col("locked_table").alias("affected_table"),
            (lock_wait_ms / 1000).alias("wait_seconds"),
            pct(lock_wait_ms, "total_elapsed_time").alias("wait_pct"),
            above(lock_wait_ms / 1000, WAIT_SECONDS, "LOW").alias("severity"),
        )
    )


def aggregate_hourly_usage(statements: DataFrame) -> DataFrame:
    """Aggregate utilization and queueing per warehouse and hour, attributing each statement fully to its start hour."""
    elapsed_ms = F.col("total_elapsed_time")
    queue_ms = F.col("queued_overload_time")
    return (
        _get_successful_with_hour(statements)
        .groupBy(_WAREHOUSE_HOUR_KEY)
        .agg(
            F.count("*").alias("query_count"),
            F.count_distinct("user_name").alias("unique_users"),
            pct(F.sum(elapsed_ms), F.lit(MS_PER_HOUR)).alias("utilization_pct"),
            (F.avg(queue_ms) / 1000).alias("avg_queue_seconds"),
            F.count_if(queue_ms > BLOCKED_THRESHOLD_MS).alias("queued_queries"),
            pct(F.sum(queue_ms), F.sum(elapsed_ms)).alias("queue_impact_pct"),
        )
    )


def hourly_load(statements: DataFrame) -> DataFrame:
    """Compute usage, concurrency (statements started per minute) and exact p95 queue time per warehouse and hour.

    Grouping sets count each hour's statements by minute, user and queue time in a single scan, and all metrics derive
    from those aggregates. The percentile stores one frequency per distinct queue time, regardless of statement count.
    """
    successful = _get_successful_with_hour(statements).select(
        *_WAREHOUSE_HOUR_KEY,
        F.minute("start_time").alias("minute"),
        "user_name",
        F.col("queued_overload_time").alias("wait"),
        "total_elapsed_time",
    )
    dims = ("minute", "user_name", "wait")
    counts = successful.groupingSets(
        [[*_WAREHOUSE_HOUR_KEY, dim] for dim in dims], *_WAREHOUSE_HOUR_KEY, *dims
    ).agg(F.count("*").alias("count"), F.sum("total_elapsed_time").alias("elapsed"))
    count = F.col("count")
    queue_ms = F.col("wait")
    is_minute_group = F.col("minute").isNotNull()
    avg_queue_seconds = (
        F.sum(queue_ms * count) / F.sum(F.when(queue_ms.isNotNull(), count)) / 1000
    )
    return counts.groupBy(_WAREHOUSE_HOUR_KEY).agg(
        F.sum(F.when(is_minute_group, count)).alias("query_count"),
        F.count("user_name").alias("unique_users"),
        pct(F.sum(F.when(is_minute_group, F.col("elapsed"))), F.lit(MS_PER_HOUR)).alias(
            "utilization_pct"
        ),
        avg_queue_seconds.alias("avg_queue_seconds"),
        (F.percentile(queue_ms, 0.95, count) / 1000).alias("p95_queue_seconds"),
        F.sum(F.when(queue_ms > BLOCKED_THRESHOLD_MS, count).otherwise(0)).alias(
            "queued_queries"
        ),
        above(avg_queue_seconds, QUEUE_SECONDS, "HEALTHY").alias("queue_status"),
        F.max(F.when(is_minute_group, count)).alias("peak_concurrent"),
        F.percentile(F.when(is_minute_group, count), 0.95).alias("p95_concurrent"),
    )


def hourly_pressure(statements: DataFrame) -> DataFrame:
    """Compute peak starts per minute and the mean of per-minute average queue times for each warehouse and hour.

    Includes statements of any status.
    """
    warehouse_statements = filter_warehouse_statements(statements).withColumn(
        "hour_start", hour_start("start_time")
    )
    minute_stats = warehouse_statements.groupBy(
        *_WAREHOUSE_HOUR_KEY, F.minute("start_time")
    ).agg(F.count("*").alias("count"), F.avg("queued_overload_time").alias("wait"))
    return minute_stats.groupBy(_WAREHOUSE_HOUR_KEY).agg(
        F.max("count").alias("peak_started"),
        (F.avg("wait") / 1000).alias("minute_queue_seconds"),
    )


def recommend_sizing(hourly_usage: DataFrame) -> DataFrame:
    """Recommend a sizing action for each warehouse based on how many active hours were congested or nearly idle."""
    query_count = F.col("query_count")
    utilization = F.col("utilization_pct")
    congested_hours = F.count_if(
        (query_count > 100) & (F.col("avg_queue_seconds") * 1000 > BLOCKED_THRESHOLD_MS)
    )
    idle_hours = F.count_if((query_count < 10) & (utilization < 10))
    sizing_rules = {
        "SCALE_UP": congested_hours > 0,
        "SCALE_DOWN": idle_hours * 2 > F.count("*"),
    }
    return hourly_usage.groupBy("warehouse_name").agg(
        F.count("*").alias("active_hours"),
        F.avg(utilization).alias("avg_utilization_pct"),
        F.avg("queue_impact_pct").alias("avg_queue_impact_pct"),
        F.count_if(utilization > 80).alias("busy_hours"),
        congested_hours.alias("congested_hours"),
        idle_hours.alias("idle_hours"),
        first_match(sizing_rules, "KEEP").alias("advice"),
    )


def aggregate_daily_scaling(events: DataFrame) -> DataFrame:
    """Count resize, suspend, resume and queue-triggered events per warehouse and day."""
    return events.groupBy(
        "warehouse_name", F.to_date("event_time").alias("event_date")
    ).agg(
        *[
            F.count_if(F.col("event_name") == name).alias(f"{name.lower()}_events")
            for name in SCALING_EVENTS
        ],
        F.count_if(F.col("event_reason") == "QUERY_QUEUED").alias("caused_by_queues"),
    )


def daily_contention(statements: DataFrame) -> DataFrame:
    """Aggregate queue waits, lock waits and spill per warehouse and day."""
    lock_wait_ms = or_zero("transaction_blocked_time")
    local_spill = or_zero("bytes_spilled_to_local_storage")
    remote_spill = or_zero("bytes_spilled_to_remote_storage")
    spill_rate = pct(F.count_if((local_spill > 0) | (remote_spill > 0)), F.count("*"))
    status_rules = {
        "CRITICAL": F.sum(remote_spill) > 10 * GIB,
        "HIGH": F.sum(local_spill) > 50 * GIB,
        "MEDIUM": spill_rate > 20,
    }
    return (
        filter_warehouse_statements(statements)
        .groupBy("warehouse_name", start_date("query_date"))
        .agg(
            F.count("*").alias("total_queries"),
            F.count_if(is_blocked()).alias("blocked_queries"),
            F.sum(wait_ms()).alias("wait_ms"),
            F.count_if(lock_wait_ms > BLOCKED_THRESHOLD_MS).alias("lock_waits"),
            F.max(lock_wait_ms).alias("max_lock_ms"),
            F.sum(local_spill).alias("local_spill_bytes"),
            F.sum(remote_spill).alias("remote_spill_bytes"),
            spill_rate.alias("spill_rate_pct"),
            first_match(status_rules, "HEALTHY").alias("spill_status"),
        )
    )


def aggregate_daily_compilation(statements: DataFrame) -> DataFrame:
    """Aggregate compilation times per day. Percentiles use a bounded-size sketch; all other metrics are exact."""
    compile_ms = F.col("compilation_time")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    approx_percentiles = F.percentile_approx(
        compile_ms, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        statements.where(succeeded() & compile_ms.isNotNull())
        .groupBy(start_date("query_date"))
        .agg(
            F.count("*").alias("query_count"),
            F.avg(compile_ms).alias("avg_compile_ms"),
            F.count_if(compile_ms > BLOCKED_THRESHOLD_MS).alias("slow_compiles"),
            above(F.avg(compile_ms), COMPILE_MS, "HEALTHY").alias("compile_health"),
            *[
                approx_percentiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def _get_successful_with_hour(statements: DataFrame) -> DataFrame:
    return (
        filter_warehouse_statements(statements)
        .where(succeeded())
        .withColumn("hour_start", hour_start("start_time"))
    )
