"""Sessionization, concurrency, time allocation and overlap detection for grouped intervals.

Intervals are half-open: [``start``, ``end``). Both bounds are integers, usually microseconds, with ``end >= start``.
All operations use a sweep line over time bands instead of a self-join. The work stays linear regardless of interval
length or overlap, and large groups are distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import floor_to_multiple
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.sweeps import BAND_MICROS, Running, with_running_aggregates
from tallyhouse.sources.files import materialize

_FRACTIONAL_TIME_TYPE = "decimal(25,6)"


def compute_start_gaps(
    df: DataFrame, by: Sequence[str], band: int = BAND_MICROS
) -> DataFrame:
    """Return one row per group and ``start``, with the interval ``count`` and latest ``end``.

    ``gap`` is the idle time before that start, or null for the first in a group. ``busy`` is the time these intervals
    cover that no earlier interval covers.
    """
    starts_df = df.groupBy(*by, "start").agg(
        F.max("end").alias("end"), F.count("*").alias("count")
    )
    start = F.col("start")
    prev_max_end = F.col("reach")
    return with_running_aggregates(
        starts_df, by, "start", band=band, reach=Running("max", "end")
    ).select(
        *starts_df.columns,
        (F.greatest(start, prev_max_end) - prev_max_end).alias("gap"),
        (F.greatest("end", prev_max_end) - F.greatest(start, prev_max_end)).alias(
            "busy"
        ),
    )


def sessionize(
    df: DataFrame, by: Sequence[str], max_gap: int, band: int = BAND_MICROS
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` apart into sessions, including zero-length intervals.

    Each session has a ``start``, an ``end``, an interval ``count`` and the ``busy`` time its intervals cover.
    """
    session_start = F.when(
        F.col("gap").isNull() | (F.col("gap") > max_gap), F.col("start")
    )
    starts_df = materialize(
        compute_start_gaps(df, by, band)
        .withColumn("opened", session_start)
        .drop("gap"),
        "starts",
    )
    sessionized_df = with_running_aggregates(
        starts_df, by, "start", band=band, last_opened=Running("max", "opened")
    )
    return sessionized_df.groupBy(
        *by, F.coalesce("opened", "last_opened").alias("start")
    ).agg(
        F.max("end").alias("end"),
        F.sum("count").alias("count"),
        F.sum("busy").alias("busy"),
    )


def compute_concurrency_segments(
    df: DataFrame, by: Sequence[str], band: int = BAND_MICROS
) -> DataFrame:
    """Return the segments [``since``, ``until``) over which the set of active intervals is constant and non-empty.

    ``running`` counts the active intervals, and ``started`` counts those that start at ``since``.
    """
    deltas_df = (
        _explode_boundaries(df, *by)
        .groupBy(*by, F.col("time").alias("since"))
        .agg(
            F.count_if("opens").alias("started"),
            F.sum(F.when(F.col("opens"), 1).otherwise(-1)).alias("change"),
        )
    )
    aggregates = {
        "before": Running("sum", "change"),
        "until": Running("min", "since", backward=True),
    }
    segments_df = with_running_aggregates(
        deltas_df, by, "since", band=band, **aggregates
    ).withColumn("running", F.col("before") + F.col("change"))
    return segments_df.where(F.col("running") > 0).select(
        *by, "since", "until", "running", "started"
    )


def compute_concurrency(
    df: DataFrame, by: Sequence[str], period: int, band: int = BAND_MICROS
) -> DataFrame:
    """Return concurrency statistics for each group and ``period_start`` with at least one active interval.

    ``count`` is the number of intervals active in the period, ``peak`` is the maximum concurrency, ``peak_at`` is when
    that peak is first reached, and ``mean`` is the time-weighted average concurrency over the whole period.
    """
    since = F.col("since")
    until = F.col("until")
    running = F.col("running")
    period_start = F.col("period_start")
    periods = F.explode(
        F.sequence(floor_to_multiple(since, period), until - 1, F.lit(period))
    )
    clipped_start = F.greatest(since, period_start)
    clipped_end = F.least(until, period_start + period)
    return (
        compute_concurrency_segments(df, by, band)
        .withColumn("period_start", periods)
        .groupBy(*by, "period_start")
        .agg(
            F.sum(
                F.when(since <= period_start, running).otherwise(F.col("started"))
            ).alias("count"),
            F.max(running).alias("peak"),
            F.min_by(clipped_start, F.struct(-running, clipped_start)).alias("peak_at"),
            (F.sum(running * (clipped_end - clipped_start)) / period).alias("mean"),
        )
    )


def allocate_time_shares(
    df: DataFrame, by: Sequence[str], owner_cols: Sequence[str], band: int = BAND_MICROS
) -> DataFrame:
    """Return the interval ``count``, total ``length`` and allocated time ``share`` for each group and owner.

    Time is split equally among concurrent intervals, so a group's shares sum to its busy time. A cumulative sum tracks
    the time allocated per active interval, and an interval's share is the value at its end minus the value at its
    start. Using decimals avoids precision loss as the sum grows and makes results independent of row order.
    """
    segment_share = (F.col("until") - F.col("since")).cast(
        _FRACTIONAL_TIME_TYPE
    ) / F.col("running")
    increments_df = compute_concurrency_segments(df, by, band).select(
        *by,
        F.col("until").alias("time"),
        F.lit(False).alias("reads"),
        segment_share.cast(_FRACTIONAL_TIME_TYPE).alias("earned"),
    )
    boundaries_df = df.select(
        *by, *owner_cols, F.expr("stack(2, start, -1, end, 1) AS (time, sign)")
    )
    owner_events_df = boundaries_df.groupBy(*by, *owner_cols, "time").agg(
        F.sum("sign").alias("sign"),
        F.count_if(F.col("sign") < 0).alias("count"),
        F.lit(True).alias("reads"),
    )
    events_df = materialize(union_all([increments_df, owner_events_df]), "meter")
    cumulative_df = with_running_aggregates(
        events_df, by, "time", ties=["reads"], band=band, meter=Running("sum", "earned")
    )
    return (
        cumulative_df.where("reads")
        .groupBy(*by, *owner_cols)
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.col("sign") * F.col("time").cast(_FRACTIONAL_TIME_TYPE))
            .cast("bigint")
            .alias("length"),
            F.sum(F.col("sign") * F.col("meter")).cast("double").alias("share"),
        )
    )


def find_longest_overlaps(
    df: DataFrame,
    by: Sequence[str],
    id_col: str,
    wanted: Column,
    band: int = BAND_MICROS,
) -> DataFrame:
    """Return the overlap ``count``, longest ``overlap`` and its ``partner`` for each positive-length interval matching
    ``wanted``. The last two are null if nothing overlaps. Ties are broken by earliest start, then smallest ID.

    ``id_col`` must be unique, and may be a struct with additional fields.

    The count is the number of other intervals that start before this one ends, minus those that end by its start.
    To find the partner, define an interval's leader as the earlier interval with the latest end. If an interval is
    contained in an earlier one, its partner is the earliest-starting interval that ends after it. Otherwise it ends
    after all earlier intervals, so its partner is either its leader or an interval it leads. This gives three candidate
    pairs per interval, whereas a self-join would produce one per overlap.
    """
    span = F.struct("start", F.col(id_col).alias("name"), "end", wanted.alias("wanted"))
    is_start = F.col("opens")
    current = F.col("own")
    other = F.col("other")
    events_df = with_running_aggregates(
        _explode_boundaries(df.withColumn("span", span), *by, "span"),
        by,
        "time",
        ties=["opens", "span"],
        band=band,
        started=Running("sum", is_start.cast("int")),
        ended=Running("sum", (~is_start).cast("int")),
        leader=Running("min", F.when(is_start, F.struct(-F.col("span.end"), "span"))),
        outlasting=Running("min", F.when(~is_start, F.col("span")), backward=True),
    )

    def build_candidate(
        condition: Column, current_col: str, other_col: str, count: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.col(current_col).alias("own"),
                F.col(other_col).alias("other"),
                count.alias("count"),
            ),
        )

    candidates = F.array(
        build_candidate(is_start, "span", "leader.span", -F.col("ended")),
        build_candidate(is_start, "leader.span", "span", F.lit(0)),
        build_candidate(~is_start, "span", "outlasting", F.col("started") - 1),
    )
    overlap = F.least(current["end"], other["end"]) - F.greatest(
        current["start"], other["start"]
    )
    best = F.min(
        F.when(
            other.isNotNull() & (overlap > 0),
            F.struct((-overlap).alias("shortness"), "other"),
        )
    )
    return (
        events_df.select(F.inline(candidates))
        .where(current["wanted"])
        .groupBy(current["name"].alias(id_col))
        .agg(
            F.sum("count").alias("count"),
            best["other"]["name"].alias("partner"),
            (-best["shortness"]).alias("overlap"),
        )
    )


def _explode_boundaries(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode each positive-length interval into start and end events at ``time``, with ``opens`` true for starts."""
    events = [
        F.struct(F.col(c).alias("time"), F.lit(c == "start").alias("opens"))
        for c in ("start", "end")
    ]
    return df.where(F.col("end") > F.col("start")).select(
        *passthrough_cols, F.inline(F.array(*events))
    )
