"""Combines orders, invoices and payments into a single event log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import mean, total
from tallyhouse.operators.frames import union_all

# Lines of the same document share an event_id, so this composite key identifies an event instead.
EVENT_KEY = ("source_system", "event_type", "entity_id", "line_number")


def build_document_events(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one event per conformed or staged row, keeping ``extra_columns``. Only order events have a customer ID."""

    def to_events(
        df: DataFrame,
        event_type: str,
        prefix: str,
        line_number: Column,
        customer_id: Column,
    ) -> DataFrame:
        return df.select(
            "source_system",
            F.lit(event_type).alias("event_type"),
            F.col(f"{prefix}_id").alias("entity_id"),
            line_number.cast("bigint").alias("line_number"),
            surrogate_key("source_system", f"{prefix}_id", F.lit(event_type)).alias(
                "event_id"
            ),
            F.col(f"{prefix}_date").alias("event_date"),
            F.col(f"{prefix}_amount").alias("event_amount"),
            F.col(f"{prefix}_status").alias("event_status"),
            customer_id.cast("string").alias("customer_id"),
            *extra_columns,
        )

    return union_all(
        [
            to_events(
                orders,
                "ORDER_CREATED",
                "order",
                F.col("order_line"),
                F.col("customer_id"),
            ),
            to_events(
                invoices,
                "INVOICE_CREATED",
                "invoice",
                F.col("invoice_line"),
                F.lit(None),
            ),
            to_events(payments, "PAYMENT_RECEIVED", "payment", F.lit(0), F.lit(None)),
        ]
    )


def daily_timeline(events: DataFrame) -> DataFrame:
    """Aggregate events by type and date, with a cumulative count per type."""
    daily = events.groupBy("event_type", "event_date").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("source_system", "entity_id").alias("unique_entities"),
        F.count_distinct("source_system", "customer_id").alias("unique_customers"),
        total("event_amount").alias("total_amount"),
    )
    cumulative_window = Window.partitionBy("event_type").orderBy("event_date")
    return daily.withColumn(
        "cumulative_events", F.sum("event_count").over(cumulative_window)
    )


def summarize_by_source(events: DataFrame) -> DataFrame:
    """Summarize event volume and date range by event type and source system."""
    return events.groupBy("event_type", "source_system").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("entity_id").alias("unique_entities"),
        F.count_distinct("customer_id").alias("unique_customers"),
        total("event_amount").alias("total_amount"),
        mean("event_amount").alias("avg_amount"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count_distinct("event_date").alias("active_days"),
    )
