"""Load and queueing metrics per compute warehouse, over sliding windows that are published once when they close.

A statement is windowed by its start time but logged when it ends. Stream time is therefore the latest end time seen,
and a window closes when stream time passes the window's end plus a delay. Open windows are held in Spark's state store
as per-minute aggregates and evicted when they close. Late statements are written to a separate table.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    from_micros,
    floor_to_multiple,
    to_micros,
)
from tallyhouse.functions.tiers import above
from tallyhouse.operators import loads
from tallyhouse.operators.frames import combine_summaries, union_all
from tallyhouse.plans.monitoring.capacity import filter_warehouse_statements
from tallyhouse.plans.monitoring.occupancy import with_run_interval
from tallyhouse.sources.files import create_text_file
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Landing, append_idempotent, start_with_batch_id

CLOSED = "sliding_warehouse_load"
LATE = "sliding_load_late_statements"
PEAK_MINUTE_QUERIES = {"HIGH": 50, "MODERATE": 20, "NORMAL": 5}
DEFAULT_LOAD_LEVEL = "LOW"
_WINDOW_KEY = ("warehouse_name", "window_start")
_MINUTE_SUM_COLUMNS = ("started", "queued", "queue_ms", "measured")


@dataclass(frozen=True)
class SlidingWindowSpec:
    """End-exclusive windows of ``length`` seconds that start every ``slide`` and close ``delay`` seconds after ending."""

    length: int = 300
    slide: int = 60
    delay: int = 300

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.delay < 0:
            raise ValueError(
                "the slide must be positive and at most the length, and the delay can't be negative"
            )

    @property
    def open_micros(self) -> int:
        return (self.length + self.delay) * MICROS_PER_SECOND

    def holding(self, statements: DataFrame) -> DataFrame:
        """Explode each statement into one row per window containing its start, adding ``closes_at`` in microseconds."""
        start = F.col("start")
        slide_micros = self.slide * MICROS_PER_SECOND
        first_window_start = (
            floor_to_multiple(start - self.length * MICROS_PER_SECOND, slide_micros)
            + slide_micros
        )
        close_times = F.sequence(
            first_window_start + self.open_micros,
            start + self.open_micros,
            F.lit(slide_micros),
        )
        return statements.withColumn("closes_at", F.explode(close_times))

    def last_closing(self, stream_time: Column) -> Column:
        return (
            floor_to_multiple(
                stream_time - self.open_micros, self.slide * MICROS_PER_SECOND
            )
            + self.open_micros
        )


def stream_sliding_load(
    landing: Landing,
    warehouse: Warehouse,
    window_seconds: int = SlidingWindowSpec.length,
    slide_seconds: int = SlidingWindowSpec.slide,
    delay_seconds: int = SlidingWindowSpec.delay,
) -> StreamingQuery:
    """Publish each window's metrics once, when stream time passes its close time.

    A statement is late for a window if it ends at or after the close time. If batches arrive in end-time order, this is
    the only cause of lateness and results are independent of batching. An out-of-order statement is also late for any
    of its windows that have already been published.
    """
    spark = warehouse.spark
    windows = SlidingWindowSpec(window_seconds, slide_seconds, delay_seconds)
    if (
        saved_spec := warehouse.table(CLOSED).notes().get("windows", str(windows))
    ) != str(windows):
        raise ValueError(
            f"the saved progress is for {saved_spec}; other windows need another target"
        )
    query_history = with_run_interval(landing.read(spark, "query_history"))
    statements = filter_warehouse_statements(query_history).select(
        "query_id", "warehouse_name", "start", "end", "queued_overload_time"
    )
    manual_watermarks = spark.readStream.text(f"{_watermark_dir(warehouse)}/*.txt")
    stream_times = query_history.select("end").union(
        manual_watermarks.select(to_micros(F.col("value").cast("timestamp_ntz")))
    )
    combined = union_all(
        [statements, _aggregate_closed_windows(statements, stream_times, windows)]
    )
    return start_with_batch_id(
        combined, partial(publish_windows, windows=windows), landing, warehouse, CLOSED
    )


def close_sliding_load(
    landing: Landing,
    warehouse: Warehouse,
    complete_through: date | None = None,
    window_seconds: int = SlidingWindowSpec.length,
    slide_seconds: int = SlidingWindowSpec.slide,
    delay_seconds: int = SlidingWindowSpec.delay,
) -> StreamingQuery:
    """Process available files, then advance the watermark to flush open windows.

    Flushes the windows due to close by the end of ``complete_through``, or all windows if it is omitted.
    The stream must not be running.
    """
    run_available_now = partial(
        stream_sliding_load,
        replace(landing, interval=None),
        warehouse,
        window_seconds,
        slide_seconds,
        delay_seconds,
    )
    run_available_now().awaitTermination()
    watermark = datetime.combine(
        complete_through + timedelta(days=1) if complete_through else date.max, time()
    )
    create_text_file(
        warehouse.spark,
        _watermark_dir(warehouse),
        f"{uuid4().hex}.txt",
        watermark.isoformat(),
    )
    return run_available_now()


def publish_windows(
    batch: DataFrame,
    batch_number: int,
    warehouse: Warehouse,
    windows: SlidingWindowSpec,
) -> None:
    """Write a micro-batch's late statements and closed-window metrics.

    The batch contains incoming statements plus the per-minute aggregates of newly closed windows. The latest close time
    is committed with the windows, which are written last, so a replay marks the same statements as late.
    """
    closed_table = warehouse.table(CLOSED)
    late_table = warehouse.table(LATE)
    prev_closed_through = int(closed_table.notes().get("closed_through", 0))
    with loads.cached(batch):
        statement_count, closed_through = batch.agg(
            F.count("start"), F.max("closes_at")
        ).first()
        if statement_count or not late_table.exists():
            windowed = windows.holding(batch.dropna(subset=["start"]))
            late_statements = windowed.where(
                F.col("closes_at") <= F.greatest("end", F.lit(prev_closed_through))
            ).select(
                "warehouse_name",
                _window_start(windows),
                "query_id",
                from_micros("start").alias("start_time"),
                from_micros("end").alias("ended_at"),
                "queued_overload_time",
            )
            append_idempotent(
                late_table, warehouse.stamp(late_statements, LATE), batch_number
            )
        if closed_through or not closed_table.exists():
            metrics = _compute_window_metrics(
                batch.dropna(subset=["closes_at", "warehouse_name"]).select(
                    "*", _window_start(windows)
                )
            )
            metadata = {
                "closed_through": str(closed_through or prev_closed_through),
                "windows": str(windows),
            }
            append_idempotent(
                closed_table, warehouse.stamp(metrics, CLOSED), batch_number, **metadata
            )


def sliding_load_windows(warehouse: Warehouse) -> DataFrame:
    """Return the published windows with their late statement counts, plus windows that have only late statements."""
    late_counts = (
        warehouse.read(LATE).groupBy(*_WINDOW_KEY).agg(F.count("*").alias("late_count"))
    )
    count_defaults = dict.fromkeys(
        ("query_count", "queued_queries", "peak_minute_queries", "late_count"), 0
    )
    published = warehouse.read(CLOSED).drop("minutes")
    return combine_summaries(published, late_counts, by=_WINDOW_KEY).fillna(
        count_defaults | {"concurrency_status": DEFAULT_LOAD_LEVEL}
    )


def revised_load_windows(warehouse: Warehouse) -> DataFrame:
    """Return the windows that have late statements, with metrics recomputed to include them.

    Slow statements are the ones that arrive late, so published windows understate the queueing that matters most. Each
    window stores its per-minute aggregates, so the revised peak and mean are exact without rescanning the query history.
    Published rows are not modified.
    """
    late_totals = _aggregate_by_minute(
        warehouse.read(LATE).withColumn("start", to_micros("start_time")), *_WINDOW_KEY
    )
    published = (
        warehouse.read(CLOSED)
        .join(late_totals, list(_WINDOW_KEY), "left_semi")
        .select(*_WINDOW_KEY, F.inline("minutes"))
    )
    combined = union_all([published, late_totals.withColumn("late", F.col("started"))])
    minute_totals = combined.groupBy(*_WINDOW_KEY, "minute").agg(
        *[F.sum(name).alias(name) for name in (*_MINUTE_SUM_COLUMNS, "late")]
    )
    return _compute_window_metrics(
        minute_totals, F.sum("late").alias("late_count")
    ).drop("minutes")


def _aggregate_closed_windows(
    statements: DataFrame, stream_times: DataFrame, windows: SlidingWindowSpec
) -> DataFrame:
    """Aggregate each window's on-time statements by minute, emitting the results when the window closes.

    Spark emits a group when the watermark reaches its event time, so the close time is used as the event time. However,
    the watermark must track stream time, and open windows close later than that. Each stream time therefore adds two
    heartbeat rows with a null warehouse. One is ahead of all open windows, at the latest close time plus the watermark
    delay, which pins the watermark to that close time. The other is at that close time, and its emission signals how
    far windows have closed.
    """
    watermark_delay = windows.length + windows.delay + windows.slide
    last_close = windows.last_closing(F.col("end"))
    heartbeats = stream_times.select(
        F.explode(
            F.array(last_close, last_close + watermark_delay * MICROS_PER_SECOND)
        ).alias("closes_at")
    )
    on_time = windows.holding(statements).where(F.col("end") < F.col("closes_at"))
    events = union_all([on_time, heartbeats.dropna()]).withColumn(
        "closes_at", F.timestamp_micros("closes_at")
    )
    minute_totals = _aggregate_by_minute(
        events.withWatermark("closes_at", f"{watermark_delay} seconds"),
        "warehouse_name",
        "closes_at",
    )
    return minute_totals.withColumn("closes_at", F.unix_micros("closes_at"))


def _aggregate_by_minute(statements: DataFrame, *group_columns: str) -> DataFrame:
    queue_time = F.col("queued_overload_time")
    return statements.groupBy(
        *group_columns,
        floor_to_multiple("start", 60 * MICROS_PER_SECOND).alias("minute"),
    ).agg(
        F.count("*").alias("started"),
        F.count_if(queue_time > 0).alias("queued"),
        F.sum(queue_time).alias("queue_ms"),
        F.count(queue_time).alias("measured"),
    )


def _compute_window_metrics(minute_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    return minute_totals.groupBy(*_WINDOW_KEY).agg(
        F.sum("started").alias("query_count"),
        F.sum("queued").alias("queued_queries"),
        F.max("started").alias("peak_minute_queries"),
        (F.try_divide(F.sum("queue_ms"), F.sum("measured")) / 1000).alias(
            "avg_queue_seconds"
        ),
        above(F.max("started"), PEAK_MINUTE_QUERIES, DEFAULT_LOAD_LEVEL).alias(
            "concurrency_status"
        ),
        F.sort_array(F.collect_list(F.struct("minute", *_MINUTE_SUM_COLUMNS))).alias(
            "minutes"
        ),
        *extra_aggs,
    )


def _window_start(windows: SlidingWindowSpec) -> Column:
    return from_micros(F.col("closes_at") - windows.open_micros).alias("window_start")


def _watermark_dir(warehouse: Warehouse) -> str:
    """Return the directory of manual watermarks: timestamps up to which the query history is declared complete."""
    return f"{warehouse.folder}/progress/{CLOSED}_clock"
