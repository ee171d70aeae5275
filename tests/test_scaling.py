"""Test that plans scale when broadcast joins are unavailable and one skewed key holds a third of the rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.skew import crowded_keys, fits_one_task
from tallyhouse.plans.assets.reports import latest_holdings
from tallyhouse.plans.monitoring.reports import model_regressions, warehouse_cost_daily
from tallyhouse.plans.o2c import staging
from tallyhouse.plans.o2c.reconciliation import MART_KEY, join_order_documents
from tallyhouse.plans.o2c.reports import o2c_cycle_analysis
from tallyhouse.sources.feeds import Feeds
from tests.making import (
    make_df,
    invoice,
    order,
    payment,
    collect_sorted_rows,
    make_source_feeds,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SINCE = date(2023, 6, 26)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("nulls_match, expected", [(False, None), (True, "of null")])
def test_lookup_matches_null_keys_only_when_enabled(nulls_match, expected):
    dimension_df = make_df("k int, v string", (1, "one"), (None, "of null"))
    result_df = joins.lookup(
        make_df("k int", (1,), (2,), (None,)), dimension_df, ["k"], nulls_match
    )
    assert collect_sorted_rows(result_df) == [(1, "one"), (2, None), (None, expected)]


def test_lookup_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).withColumn(
        "k", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    dimension_df = spark.range(500).groupBy(F.col("id").alias("k")).count()
    result_df = (
        joins.lookup(fact_df, dimension_df, ["k"])
        .groupBy("k")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert sum(row[1] for row in result_df.collect()) == sum(range(60_000))
    assert "skew=true" in get_executed_plan(result_df)


def test_salting_spreads_skewed_orders_and_invoices_without_changing_mart(
    tmp_path, shrink_tasks, configure
):
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order(f"O{n}") for n in range(6)],
        invoices=[
            *[invoice(f"I{n}", "O0") for n in range(60)],
            invoice("big", "O1"),
            invoice("orphan", None),
        ],
        payments=[
            payment(f"P{invoice_id}{n}", invoice_id)
            for invoice_id in ("big", "orphan", None)
            for n in range(60)
        ],
    )
    configure(
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    unsalted_rows = collect_sorted_rows(
        join_order_documents(*staging.deduplicate_documents(feeds, SINCE)), *MART_KEY
    )

    shrink_tasks(20)
    configure({"spark.sql.shuffle.partitions": "40"})
    salted_df = join_order_documents(
        *staging.deduplicate_documents(feeds, SINCE)
    ).withColumn("task", F.spark_partition_id())
    salted_rows = collect_sorted_rows(salted_df, *MART_KEY, "task")
    assert [row[:3] for row in salted_rows] == unsalted_rows and len(
        unsalted_rows
    ) == 124
    for skewed_key in ("S|O0|1", "S|O1|1"):
        assert (
            len(
                {
                    partition_id
                    for order_key, _, _, partition_id in salted_rows
                    if order_key == skewed_key
                }
            )
            > 10
        )


def test_salted_join_spreads_any_number_of_skewed_keys(spark, shrink_tasks, configure):
    shrink_tasks(10)
    configure(
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    parent_df = spark.range(1_300, numPartitions=2).toDF("key")
    child_df = spark.range(1_200 * 60, numPartitions=2).withColumn(
        "key", F.col("id") % 1_200
    )
    joined_df = joins.salted_left_join(
        parent_df, child_df, "key", ["id"], crowded_keys(child_df, "key", "id")
    )
    grouped_by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    actual = collect_sorted_rows(
        grouped_by_key.agg(
            F.count("*"), F.count_distinct("id"), F.count_distinct("task") > 1
        )
    )
    assert actual == [
        (key, 60, 60, True) if key < 1_200 else (key, 1, 0, False)
        for key in range(1_300)
    ]


def test_join_order_documents_reuses_deduplication_shuffles(
    spark, small_dir, configure
):
    configure(NO_BROADCAST)
    assert (
        get_executed_plan(
            join_order_documents(
                *staging.deduplicate_documents(Feeds(spark, small_dir), SINCE)
            )
        ).count("Exchange")
        == 5
    )


@pytest.mark.parametrize(
    "report, pushed, unread",
    [
        (
            o2c_cycle_analysis,
            "GreaterThanOrEqual(order_date,2023-06-26)",
            "material_description",
        ),
        (warehouse_cost_daily, "EqualTo(execution_status,SUCCESS)", "query_text"),
        (
            model_regressions,
            "GreaterThanOrEqual(start_time,2025-06-25",
            "error_message",
        ),
        (latest_holdings, "EqualTo(holding_date,", "cost_price"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, configure, report, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(report(spark, small_dir))
    assert pushed in plan and unread not in plan


def test_skew_detection_is_skipped_only_for_known_small_sources(
    spark, tmp_path, shrink_tasks
):
    feeds = make_source_feeds(tmp_path, invoices=[invoice("i", "a")])
    staged_df = staging.stage_invoices(
        feeds["invoices"], feeds["reference_data"], SINCE
    )
    assert fits_one_task(staged_df)
    assert not fits_one_task(
        staged_df.join(spark.range(10**9).toDF("invoice_line"), "invoice_line")
    )
    assert not fits_one_task(spark.createDataFrame([(1,)], "of_unknown_size int"))
    shrink_tasks(10)
    assert not fits_one_task(staged_df)
