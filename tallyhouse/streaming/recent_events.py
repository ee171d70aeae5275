"""Streaming load of the order-to-cash event log, deduplicated within a watermark.

Duplicates are detected in Spark's state store, which evicts an event some days after the watermark passes it. Batches
never read the log, so their cost is independent of its size. The trade-off is that an event behind the watermark can't
be distinguished from a duplicate. Spark would drop it silently; here it goes to a quarantine table.

Rows arrive with two metadata columns: the ``delivery`` number, and ``delivered_through``, the last day that it covers.
A delivery should land atomically. If it is split across batches no data is lost, but its first part advances the
watermark for the rest.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.tiers import first_match
from tallyhouse.operators import loads
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.o2c.events import EVENT_KEY, build_document_events
from tallyhouse.settings import BUSINESS_DATE, RELOAD_DAYS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Landing, append_idempotent, start_with_batch_id

EVENT_LOG = "recent_event_log"
SET_ASIDE = "recent_events_set_aside"
DELIVERY_METADATA_SCHEMA = "delivery int, delivered_through date"
LOGGED = "LOGGED"
_METADATA_COLUMNS = ("delivery", "delivered_through")


def stream_recent_events(
    landing: Landing,
    warehouse: Warehouse,
    as_of: date = BUSINESS_DATE,
    delay_days: int = RELOAD_DAYS,
) -> StreamingQuery:
    """Log each event once, and quarantine late or future-dated events.

    A delivery's watermark is ``delay_days`` before the latest event logged by earlier deliveries. An event dated after
    its delivery's last day is FUTURE: it neither advances the watermark nor enters the state store, so it is logged if
    redelivered on time. An event dated before the watermark is LATE, even if it has already been logged.
    """
    spark = warehouse.spark
    start_date = staging.history_start(as_of)
    events = build_document_events(
        staging.conform_orders(
            landing.read_whole(spark, "sales_orders", DELIVERY_METADATA_SCHEMA),
            start_date,
            *_METADATA_COLUMNS,
        ),
        staging.conform_invoices(
            landing.read_whole(spark, "invoices", DELIVERY_METADATA_SCHEMA),
            start_date,
            *_METADATA_COLUMNS,
        ),
        staging.conform_payments(
            landing.read_whole(spark, "payments", DELIVERY_METADATA_SCHEMA),
            start_date,
            *_METADATA_COLUMNS,
        ),
        *_METADATA_COLUMNS,
    ).fillna(0, "delivery")
    # Spark treats a row exactly on the watermark as late. The extra second keeps the boundary day open.
    new_keys = (
        events.where(~_is_future())
        .withColumn(
            "event_time",
            F.timestamp_seconds(F.unix_date("event_date").cast("bigint") * 86_400),
        )
        .withWatermark("event_time", f"{delay_days} days 1 second")
        .dropDuplicatesWithinWatermark(list(EVENT_KEY))
        .select(*EVENT_KEY, F.lit(True).alias("unseen"))
    )
    events_and_keys = events.withColumn("unseen", F.lit(False)).unionByName(
        new_keys, allowMissingColumns=True
    )
    return start_with_batch_id(
        events_and_keys,
        partial(sort_events, delay_days=delay_days),
        landing,
        warehouse,
        EVENT_LOG,
    )


def sort_events(
    batch: DataFrame, batch_number: int, warehouse: Warehouse, delay_days: int
) -> None:
    """Route a micro-batch's events to the log or the quarantine table.

    The batch contains all incoming events plus the keys that are new to the state store, flagged ``unseen``. The latest
    logged event date is committed with the log, which is written last, so a replay classifies events identically.
    """
    event_log = warehouse.table(EVENT_LOG)
    with loads.cached(batch):
        incoming = batch.where(~F.col("unseen"))
        # A delivery's latest non-future event is either logged, or no later than an already logged event.
        delivery_max_dates = (
            incoming.groupBy("delivery")
            .agg(F.max(F.when(~_is_future(), F.col("event_date"))))
            .collect()
        )
        if not delivery_max_dates and event_log.exists():
            return
        latest_date, prior_date_entries = (
            date.fromisoformat(event_log.notes().get("latest_event", str(date.min))),
            [],
        )
        for delivery, max_date in sorted(delivery_max_dates):
            prior_date_entries += [F.lit(delivery), F.lit(str(latest_date))]
            latest_date = max(latest_date, max_date or latest_date)
        lag_days = F.datediff(
            F.create_map(*prior_date_entries).cast("map<int, date>")[F.col("delivery")],
            "event_date",
        )
        outcome = first_match(
            {
                "FUTURE": _is_future(),
                "LATE": lag_days > delay_days,
                LOGGED: ~F.col("unseen"),
            }
        )
        classified = batch.withColumn("outcome", outcome)

        quarantined = (
            classified.where(F.col("outcome") != LOGGED)
            .drop("unseen")
            .dropDuplicates([*EVENT_KEY, "delivery"])
        )
        append_idempotent(
            warehouse.table(SET_ASIDE),
            warehouse.stamp(quarantined, SET_ASIDE),
            batch_number,
        )
        append_idempotent(
            event_log,
            warehouse.stamp(_deduplicate_new_events(classified), EVENT_LOG),
            batch_number,
            latest_event=str(latest_date),
        )


def event_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all logged and quarantined events, each with its source delivery."""
    return warehouse.read(EVENT_LOG).unionByName(warehouse.read(SET_ASIDE))


def unlogged_events(warehouse: Warehouse, as_of: date = BUSINESS_DATE) -> DataFrame:
    """Return the distinct quarantined events through ``as_of`` that are missing from the log, for backfilling.

    Many quarantined rows are duplicates of logged events that the stream can no longer detect. Backfilling the rest
    completes the log. Each is returned with its first ``delivery`` and the ``outcome`` it had then. Only the log's
    keys are read, and they are first reduced to the quarantined keys with a semi join.
    """
    quarantined = warehouse.read(SET_ASIDE).where(F.col("event_date") <= as_of)
    join_keys = list(EVENT_KEY)
    logged_keys = (
        warehouse.read(EVENT_LOG)
        .select(*join_keys)
        .join(quarantined, join_keys, "left_semi")
    )
    first_record = F.min_by(F.struct(*quarantined.drop(*join_keys).columns), "delivery")
    return (
        quarantined.join(logged_keys, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(first_record.alias("first"))
        .select(*join_keys, "first.*")
    )


def _deduplicate_new_events(classified: DataFrame) -> DataFrame:
    """Return one row per new event, taken from its first on-time delivery."""
    payload = F.struct(*classified.drop(*EVENT_KEY, "unseen").columns)
    first_record = F.min_by(
        payload, F.when(F.col("outcome") == LOGGED, F.col("delivery"))
    )
    by_event = classified.groupBy(*EVENT_KEY).agg(
        F.bool_or("unseen").alias("unseen"), first_record.alias("first")
    )
    return by_event.where(F.col("unseen") & F.col("first").isNotNull()).select(
        *EVENT_KEY, "first.*"
    )


def _is_future() -> Column:
    return F.coalesce(F.col("event_date") > F.col("delivered_through"), F.lit(False))
