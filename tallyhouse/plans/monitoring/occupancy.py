"""Warehouse sessions, concurrency, chargeback and lock holders, derived from statement execution intervals.

An interval begins at the statement's start time and lasts for its elapsed time, with negative values clamped to 0.
Statements are included regardless of status.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    as_column,
    prevent_filter_pushdown,
)
from tallyhouse.functions.dates import MICROS_PER_SECOND, from_micros, to_micros
from tallyhouse.functions.numbers import or_zero, pct
from tallyhouse.functions.text import ascii_lower
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators import intervals
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sweeps import Running, with_running_aggregates
from tallyhouse.plans.monitoring.capacity import (
    BLOCKED_THRESHOLD_MS,
    filter_warehouse_statements,
)
from tallyhouse.plans.monitoring.cost import CREDITS_PER_HOUR
from tallyhouse.plans.monitoring.statements import dml_target_table
from tallyhouse.sources.files import materialize

SUSPEND_AFTER_SECONDS = 60
SUSPEND_TIMEOUT_OPTIONS = (10, 30, 60, 120, 300, 600)
PEAK_RUNNING = {"VERY_HIGH": 100, "HIGH": 50, "MODERATE": 20}
_WAREHOUSE_KEY = ["warehouse_name"]


def with_run_interval(statements: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds."""
    start = to_micros("start_time")
    return statements.withColumns(
        {
            "start": start,
            "end": start + F.greatest("total_elapsed_time", F.lit(0)) * 1000,
        }
    )


def compute_busy_sessions(
    statements: DataFrame, suspend_after_seconds: int
) -> DataFrame:
    """Return one row per warehouse session, from resume to auto-suspend after ``suspend_after_seconds`` of inactivity."""
    timeout_us = suspend_after_seconds * MICROS_PER_SECOND
    suspended_at_us = F.col("end") + timeout_us
    return intervals.sessionize(
        _get_warehouse_intervals(statements), _WAREHOUSE_KEY, timeout_us
    ).select(
        "warehouse_name",
        from_micros("start").alias("resumed_at"),
        from_micros(suspended_at_us).alias("suspended_at"),
        F.col("count").alias("statement_count"),
        _micros_to_seconds("busy").alias("busy_seconds"),
        _micros_to_seconds(suspended_at_us - F.col("start") - F.col("busy")).alias(
            "idle_seconds"
        ),
    )


def simulate_suspend_timeouts(
    statements: DataFrame, timeouts: Sequence[int]
) -> DataFrame:
    """Simulate each warehouse's resume count and idle time for each auto-suspend timeout, given in seconds.

    All timeouts are evaluated against the same gaps between statements, so the log needs only one pass.
    """
    timeout_us = F.col("suspend_after_seconds").cast("bigint") * MICROS_PER_SECOND
    gap = F.col("gap")
    start_gaps = intervals.compute_start_gaps(
        _get_warehouse_intervals(statements), _WAREHOUSE_KEY
    )
    # The first start has a null gap and contributes a full timeout, accounting for the last session's trailing idle time.
    idle_us = F.sum(F.least(gap, timeout_us))
    busy_us = F.sum("busy")
    gaps_by_timeout = start_gaps.withColumn(
        "suspend_after_seconds", F.explode(F.lit(sorted(set(timeouts))))
    )
    return gaps_by_timeout.groupBy("warehouse_name", "suspend_after_seconds").agg(
        F.count_if(gap.isNull() | (gap > timeout_us)).alias("resume_count"),
        _micros_to_seconds(busy_us).alias("busy_seconds"),
        _micros_to_seconds(idle_us).alias("idle_seconds"),
        pct(idle_us, idle_us + busy_us).alias("idle_pct"),
    )


def derive_scaling_events(
    statements: DataFrame, suspend_after_seconds: int
) -> DataFrame:
    """Derive RESUME and SUSPEND events from sessions, and SCALE_UP and SCALE_DOWN from size changes between statements.

    Resize detection ignores statements with an unknown warehouse size, and uses the largest size when start times tie.
    SUSPEND has the reason IDLE. SCALE_UP has the reason QUERY_QUEUED if a statement at the previous start time was
    queued due to overload.
    """
    stack_expr = "stack(2, resumed_at, 'RESUME', NULL, suspended_at, 'SUSPEND', 'IDLE')"
    session_events = compute_busy_sessions(
        statements, suspend_after_seconds
    ).selectExpr(
        "warehouse_name", f"{stack_expr} AS (event_time, event_name, event_reason)"
    )
    size = first_match(
        {
            credits: F.col("warehouse_size") == name
            for name, credits in CREDITS_PER_HOUR.items()
        }
    )
    sizes_by_start = (
        _get_warehouse_intervals(statements)
        .where(size.isNotNull())
        .groupBy("warehouse_name", "start")
        .agg(
            F.max(size).alias("size"),
            F.bool_or(F.col("queued_overload_time") > 0).alias("queued"),
        )
    )
    size_delta = F.col("size") - F.col("previous.size")
    sizes_with_previous = with_running_aggregates(
        sizes_by_start,
        _WAREHOUSE_KEY,
        "start",
        previous=Running("max", F.struct("start", "size", "queued")),
    )
    resize_events = sizes_with_previous.where(size_delta != 0).select(
        "warehouse_name",
        from_micros("start").alias("event_time"),
        F.when(size_delta > 0, "SCALE_UP").otherwise("SCALE_DOWN").alias("event_name"),
        F.when((size_delta > 0) & F.col("previous.queued"), "QUERY_QUEUED").alias(
            "event_reason"
        ),
    )
    return session_events.unionByName(resize_events)


def compute_hourly_concurrency(statements: DataFrame) -> DataFrame:
    """Compute the exact peak and time-weighted mean statement concurrency per warehouse and clock hour."""
    return intervals.compute_concurrency(
        _get_warehouse_intervals(statements),
        _WAREHOUSE_KEY,
        period=3600 * MICROS_PER_SECOND,
    ).select(
        "warehouse_name",
        from_micros("period_start").alias("hour_start"),
        F.col("count").alias("statement_count"),
        F.col("peak").alias("peak_running"),
        from_micros("peak_at").alias("peak_at"),
        F.col("mean").alias("avg_running"),
        above("peak", PEAK_RUNNING, "NORMAL").alias("concurrency_status"),
    )


def compute_chargeback(
    statements: DataFrame, payer_cols: Sequence[str], suspend_after_seconds: int
) -> DataFrame:
    """Allocate each warehouse's total uptime to the payers identified by ``payer_cols``.

    Summing elapsed times would double-count overlapping statements and leave idle time unallocated. Instead,
    concurrent statements split the time they overlap, and idle time is prorated by busy time, or by statement count
    if total busy time is zero. A null payer is treated as its own group.
    """
    shares = intervals.allocate_time_shares(
        _get_warehouse_intervals(statements), _WAREHOUSE_KEY, payer_cols
    )
    totals = (
        compute_busy_sessions(statements, suspend_after_seconds)
        .groupBy(*_WAREHOUSE_KEY)
        .agg(
            *[
                F.sum(name).alias(f"all_{name}")
                for name in ("statement_count", "busy_seconds", "idle_seconds")
            ]
        )
    )
    busy_seconds = _micros_to_seconds("share")
    allocation_ratio = F.coalesce(
        F.try_divide(busy_seconds, "all_busy_seconds"),
        F.col("count") / F.col("all_statement_count"),
    )
    idle_seconds = allocation_ratio * F.col("all_idle_seconds")
    return lookup(shares, totals, _WAREHOUSE_KEY).select(
        "warehouse_name",
        *payer_cols,
        F.col("count").alias("statement_count"),
        _micros_to_seconds("length").alias("elapsed_seconds"),
        busy_seconds.alias("busy_seconds"),
        idle_seconds.alias("idle_seconds"),
        (busy_seconds + idle_seconds).alias("charged_seconds"),
        (100 * allocation_ratio).alias("charged_pct"),
    )


def infer_lock_holders(statements: DataFrame) -> DataFrame:
    """Return each lock wait above the threshold, with its table's concurrent writer count and likely lock holder.

    The log doesn't record when during execution a statement was blocked, so the writer with the longest overlap is
    assumed to hold the lock. Tables are matched on schema and table name, since writers may omit the database.
    """
    is_blocked = F.col("blocked_ms") > BLOCKED_THRESHOLD_MS
    statement_targets = with_run_interval(statements).select(
        F.struct("query_id", "user_name").alias("statement"),
        "start",
        "end",
        F.col("transaction_blocked_time").alias("blocked_ms"),
        prevent_filter_pushdown(
            ascii_lower(F.substring_index(dml_target_table(), ".", -2))
        ).alias("target_table"),
    )
    candidates = materialize(
        statement_targets.where(is_blocked | F.col("target_table").isNotNull()),
        "writers",
    )
    lock_waits = candidates.where(is_blocked)
    writers = candidates.dropna(subset=["target_table"])
    longest_overlaps = intervals.find_longest_overlaps(
        writers, ["target_table"], "statement", wanted=is_blocked
    )
    return lock_waits.join(longest_overlaps, "statement", "left").select(
        "statement.query_id",
        from_micros("start").alias("start_time"),
        "statement.user_name",
        "target_table",
        "blocked_ms",
        or_zero("count").alias("rival_count"),
        F.col("partner.query_id").alias("holder_query_id"),
        F.col("partner.user_name").alias("holder_user"),
        _micros_to_seconds("overlap").alias("overlap_seconds"),
    )


def _get_warehouse_intervals(statements: DataFrame) -> DataFrame:
    return with_run_interval(filter_warehouse_statements(statements))


def _micros_to_seconds(micros: ColumnOrName) -> Column:
    return as_column(micros) / MICROS_PER_SECOND
