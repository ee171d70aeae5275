"""Reconciliation across warehouse layers to verify that source data reaches the marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import count_time_boundaries
from tallyhouse.functions.numbers import or_zero, pct, sum_or_zero
from tallyhouse.functions.tiers import below, first_match
from tallyhouse.operators.frames import (
    combine_summaries,
    union_with_placeholders,
    union_all,
    union_labelled,
)
from tallyhouse.plans.o2c.reconciliation import NOT_INVOICED, NOT_PAID
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import Warehouse

# Maps each entity to its feed name and column prefix.
ENTITIES = {
    "orders": ("sales_orders", "order"),
    "invoices": ("invoices", "invoice"),
    "payments": ("payments", "payment"),
}
LAYERS = ("source", "staging", "mart")
STORED_LAYERS = (
    "staged_orders",
    "staged_invoices",
    "staged_payments",
    "o2c_reconciliation",
    "o2c_customer_summary",
)
VARIANCE_PCT = {"MINOR": 1, "MODERATE": 5}


def check_layers(
    feeds: Feeds, staged: tuple[DataFrame, DataFrame, DataFrame], mart: DataFrame
) -> DataFrame:
    """Reconcile order, invoice and payment row counts and amounts across source, staging and the deduplicated mart."""
    amounts_by_entity, document_structs = {}, []
    for (entity, (feed, prefix)), staged_df in zip(ENTITIES.items(), staged):
        key = F.col(f"{prefix}_key").alias("key")
        amount = F.col(f"{prefix}_amount").alias("amount")
        source_amounts = feeds[feed].select(
            F.col(f"{prefix}_amount_lcl").alias("amount")
        )
        amounts_by_entity[entity] = union_labelled(
            "layer", {"source": source_amounts, "staging": staged_df.select(amount)}
        )
        document_structs.append(F.struct(F.lit(entity).alias("entity"), key, amount))
    mart_documents = (
        mart.select(F.inline(F.array(*document_structs)))
        .where(~F.col("key").isin(NOT_INVOICED, NOT_PAID))
        .distinct()
    )

    layer_filters = {layer: F.col("layer") == layer for layer in LAYERS}
    totals = (
        union_all(
            [
                union_with_placeholders("entity", amounts_by_entity),
                mart_documents.withColumn("layer", F.lit("mart")),
            ]
        )
        .groupBy("entity")
        .agg(
            *[
                F.count_if(in_layer).alias(f"{layer}_rows")
                for layer, in_layer in layer_filters.items()
            ],
            *[
                sum_or_zero(F.when(in_layer, F.col("amount"))).alias(f"{layer}_amount")
                for layer, in_layer in layer_filters.items()
            ],
        )
    )
    variance = F.col("staging_rows") - F.col("source_rows")
    variance_pct = pct(variance, "source_rows")
    status = F.when(variance == 0, "MATCHED").otherwise(
        below(F.abs(variance_pct), VARIANCE_PCT, "SIGNIFICANT")
    )
    return totals.withColumns(
        {
            "row_variance": variance,
            "variance_pct": variance_pct,
            "completeness_pct": pct("mart_rows", "source_rows"),
            "consistency_status": status,
        }
    )


def compute_layer_lag(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Compute the row count, document count and lag behind the source for each entity and stored layer.

    ``lag_days`` compares the latest business dates, which the customer summary only tracks for orders.
    ``hours_behind`` is the time from the layer's last load to the source's last load, or 0 if no newer data arrived.
    """
    mart, summary = (warehouse.table(name).read() for name in STORED_LAYERS[-2:])

    def compute_metrics(
        df: DataFrame,
        document_count: Column,
        date_column: ColumnOrName,
        loaded_at: str = "loaded_at",
    ) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            or_zero(document_count).alias("document_count"),
            F.max(date_column).cast("date").alias("latest_record"),
            F.max(loaded_at).alias("last_load"),
        )

    def summarize_layers(entity: str, feed: str, prefix: str) -> DataFrame:
        key = F.col(f"{prefix}_key")
        date_column = f"{prefix}_date"
        entity_count = F.col(f"total_{entity}")
        summary_date = (
            f"last_{date_column}"
            if f"last_{date_column}" in summary.columns
            else F.lit(None)
        )
        metrics_by_layer = {
            "source": compute_metrics(
                feeds[feed], F.count("*"), date_column, "created_date"
            ),
            "staging": compute_metrics(
                warehouse.table(f"staged_{entity}").read(), F.count("*"), date_column
            ),
            "mart": compute_metrics(
                mart.where(~key.isin(NOT_INVOICED, NOT_PAID)),
                F.count_distinct(key),
                date_column,
            ),
            "summary": compute_metrics(
                summary.where(entity_count > 0), F.sum(entity_count), summary_date
            ),
        }
        return union_labelled("layer", metrics_by_layer)

    def get_source_metric(name: str) -> Column:
        return F.max(F.when(F.col("layer") == "source", F.col(name))).over(
            Window.partitionBy("entity")
        )

    lag_hours = count_time_boundaries(
        "hour", "last_load", get_source_metric("last_load")
    )
    return union_labelled(
        "entity",
        {
            entity: summarize_layers(entity, *config)
            for entity, config in ENTITIES.items()
        },
    ).withColumns(
        {
            "lag_days": F.datediff(get_source_metric("latest_record"), "latest_record"),
            "hours_behind": F.when(lag_hours < 0, 0).otherwise(lag_hours),
        }
    )


def compare_key_counts(
    keys_by_subject: Mapping[str, tuple[DataFrame, DataFrame]], tolerance_pct: int = 1
) -> DataFrame:
    """Compare distinct key counts for each subject, given a (source, mart) pair of DataFrames of its key columns."""

    def count_keys(subject: str, layer: str, keys_df: DataFrame) -> DataFrame:
        return keys_df.agg(
            F.lit(subject).alias("subject"),
            F.count("*").alias(f"{layer}_rows"),
            F.count_distinct(*keys_df.columns).alias(f"{layer}_keys"),
        )

    key_counts = combine_summaries(
        *[
            count_keys(subject, "source", source)
            for subject, (source, _) in keys_by_subject.items()
        ],
        *[
            count_keys(subject, "mart", mart)
            for subject, (_, mart) in keys_by_subject.items()
        ],
        by=["subject"],
    )
    key_difference = F.col("source_keys") - F.col("mart_keys")
    status_conditions = {
        "RECONCILED": key_difference == 0,
        "WITHIN_TOLERANCE": F.abs(key_difference) * 100
        <= F.col("source_keys") * tolerance_pct,
    }
    return key_counts.withColumns(
        {
            "key_difference": key_difference,
            "key_status": first_match(status_conditions, "MISMATCH"),
        }
    )
