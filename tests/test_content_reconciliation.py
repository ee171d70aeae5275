import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import loads
from tallyhouse.operators.checksums import differing_buckets, find_mismatched_keys
from tallyhouse.plans.o2c.loads import MERGED_MART, merge_reconciliation
from tallyhouse.plans.quality.contents import (
    read_applied_repairs,
    diff_rows,
    repair_table,
)
from tallyhouse.plans.quality.jobs import (
    o2c_content_reconciliation,
    o2c_mart_repair,
    o2c_mart_repairs,
)
from tallyhouse.sources.warehouse import Run
from tests.making import (
    make_df,
    invoice,
    order,
    payment,
    collect_sorted_rows,
    make_source_feeds,
)

SCHEMA = "key int, b string, a string"


@pytest.mark.parametrize("bucket_bits", [(), (1,), (3, 30)])
def test_checksum_diff_matches_reference_implementation(bucket_bits):
    rng, values = random.Random(7), [None, "", "x"]
    left = {key: tuple(rng.choices(values, k=2)) for key in range(300)}
    right = {
        key: left[key] if rng.random() < 0.8 else tuple(rng.choices(values, k=2))
        for key in range(10, 300)
    }
    right[300] = (None, None)

    def diff_columns(key: int) -> list[str]:
        return sorted(
            name
            for name, old, new in zip("ba", left.get(key, ()), right.get(key, ()))
            if old != new
        )

    expected = [
        (k, left.get(k), right.get(k), diff_columns(k))
        for k in left | right
        if left.get(k) != right.get(k)
    ]
    input_dfs = [
        make_df(SCHEMA, *[(key, *row) for key, row in side.items()])
        for side in (left, right)
    ]
    diff_df = find_mismatched_keys(
        input_dfs[0], input_dfs[1].repartition(3), ["key"], ["b", "a"], bucket_bits
    )
    assert (
        collect_sorted_rows(diff_df, "key", "left", "right", "changed_columns")
        == expected
    )


def test_detects_differences_that_cancel_out_in_aggregates():
    target_rows = [
        (1, "x", None),
        (2, "p", "q"),
        (3, "r", "s"),
        (4, "", ""),
        (6, "t", "t"),
        (6, "t", "t"),
        (None, "u", ""),
    ]
    source_rows = [
        (1, None, "x"),
        (2, "r", "s"),
        (3, "p", "q"),
        (5, "", ""),
        (6, "t", "t"),
        (None, "u", ""),
    ]
    diff_df = diff_rows(
        make_df(SCHEMA, *target_rows),
        make_df(SCHEMA, *source_rows),
        ["key"],
        ["a", "b"],
    )
    expected_diff_types = [
        "CHANGED",
        "CHANGED",
        "CHANGED",
        "EXTRA",
        "MISSING",
        "REPEATED",
    ]
    assert collect_sorted_rows(diff_df, "key", "difference") == list(
        enumerate(expected_diff_types, 1)
    )


def test_detects_change_in_any_row_with_duplicate_key():
    shared_rows = [
        (1, "z", "z"),
        (2, "p", "q"),
        (2, "r", "s"),
        (3, "z", "z"),
        (3, "a", "z"),
    ]
    target = [*shared_rows, (1, "b", "old"), (3, "z", "z")]
    source = [*shared_rows, (1, "b", "new"), (3, "a", "z")]
    assert collect_sorted_rows(
        diff_rows(
            make_df(SCHEMA, *target), make_df(SCHEMA, *source), ["key"], ["b", "a"]
        )
    ) == [
        (1, "CHANGED", ["a"], ("b", "old"), ("b", "new")),
        (3, "CHANGED", ["b"], ("z", "z"), ("a", "z")),
    ]


def test_flags_only_buckets_with_mismatched_rows(spark):
    df = spark.range(50_000).withColumn("value", F.col("id") % 7)
    modified_df = df.withColumn(
        "value", F.when(F.col("id") != 4_711, F.col("value"))
    ).where("id != 9")
    assert differing_buckets(df, modified_df, ["id"], bits=10).count() == 2
    diff_df = find_mismatched_keys(df, df.orderBy(F.desc("id")), ["id"], ["value"])
    assert (
        diff_df.collect() == []
        and "Exchange" not in diff_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reconciliation_reports_stale_rows_without_modifying_mart(
    spark, tmp_path, warehouse
):
    invoices = [invoice("i", "paid since")]
    orders = [order("same"), order("paid since")]
    initial_feeds = make_source_feeds(
        tmp_path, sales_orders=[*orders, order("corrected")], invoices=invoices
    )
    merge_reconciliation(initial_feeds, warehouse)
    assert (
        o2c_content_reconciliation(
            spark, initial_feeds.source_dir, warehouse.folder
        ).collect()
        == []
    )

    orders.append(order("corrected", "2025-06-02", None))
    updated_feeds = make_source_feeds(
        tmp_path,
        sales_orders=orders,
        invoices=invoices,
        payments=[payment("p", "i", amount="70")],
    )
    assert collect_sorted_rows(
        o2c_content_reconciliation(
            spark, updated_feeds.source_dir, warehouse.folder
        ).drop("invoice_key")
    ) == [
        (
            "S|corrected|1",
            "NOT_PAID",
            "CHANGED",
            ["order_amount", "order_date"],
            "0.00",
            "0.00",
        ),
        ("S|paid since|1", "NOT_PAID", "EXTRA", [], "100.00", None),
        ("S|paid since|1", "S|p", "MISSING", [], None, "30.00"),
    ]
    assert warehouse.table(MERGED_MART).last_version() == 1


def test_repair_changes_only_mismatched_rows_and_preserves_expired_orders(
    spark, tmp_path, warehouse
):
    invoices = [invoice("i", "paid since")]
    unchanged = [order("same"), order("paid since"), order("expired", "2023-07-01")]
    stale = [
        order("corrected", "2024-03-01"),
        order("misdated", "2023-07-01"),
        order("cancelled"),
    ]
    merge_reconciliation(
        make_source_feeds(
            tmp_path, sales_orders=[*unchanged, *stale], invoices=invoices
        ),
        warehouse,
    )
    orders = [*unchanged, order("corrected", "2024-03-01", "70"), order("misdated")]
    source_dir = make_source_feeds(
        tmp_path, sales_orders=orders, invoices=invoices, payments=[payment("p", "i")]
    ).source_dir

    # By this date the history window starts in a different year, so stored rows map to different partition labels
    # than the ones they were written under.
    for run_id in "second", "third":
        mart_df = o2c_mart_repair(
            spark, source_dir, warehouse.folder, date(2026, 1, 15), Run(run_id)
        )
    assert collect_sorted_rows(
        mart_df,
        "order_key",
        "payment_key",
        "order_date",
        "order_amount",
        "created_run",
        "load_run_id",
    ) == [
        ("S|corrected|1", "NOT_PAID", "2024-03-01", "70.00", "first", "second"),
        ("S|expired|1", "NOT_PAID", "2023-07-01", "100.00", "first", "first"),
        ("S|misdated|1", "NOT_PAID", "2025-06-01", "100.00", "first", "second"),
        ("S|paid since|1", "S|p", "2025-06-01", "100.00", "second", "second"),
        ("S|same|1", "NOT_PAID", "2025-06-01", "100.00", "first", "first"),
    ]
    assert warehouse.table(MERGED_MART).last_version() == 2
    assert collect_sorted_rows(
        o2c_mart_repairs(warehouse),
        "repair_id",
        "order_key",
        "difference",
        "stored.order_amount",
    ) == [
        (1, "S|cancelled|1", "EXTRA", "100.00"),
        (1, "S|corrected|1", "CHANGED", "100.00"),
        (1, "S|misdated|1", "MISSING", None),
        (1, "S|paid since|1", "EXTRA", "100.00"),
        (1, "S|paid since|1", "MISSING", None),
    ]


def test_failed_repair_is_not_logged_and_retry_does_not_rewrite_earlier_partitions(
    warehouse, monkeypatch
):
    def make_audited_df(*rows: tuple):
        return warehouse.stamp_created(
            make_df("key int, day date, value string", *rows), "t"
        )

    def raise_os_error(*_, **__):
        raise OSError("power cut")

    table = warehouse.table("t", partition_by=loads.date_partitions("day"))
    unchanged_row = (1, "2025-01-01", "x")
    duplicate_row = (2, "2025-02-01", "y")
    table.append(
        make_audited_df(
            unchanged_row, duplicate_row, duplicate_row, (None, "2025-02-02", "old")
        )
    )
    january_files = set(table.read(["2025-01-31"]).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(table, "replace", raise_os_error)
        repair_table(
            table, make_audited_df(unchanged_row), ["key"], "day", date(2025, 1, 1)
        )
    assert read_applied_repairs(table).collect() == [] and table.last_version() == 1

    source_rows = [unchanged_row, duplicate_row, (None, "2025-02-02", None)]
    repair_table(table, make_audited_df(*source_rows), ["key"], "day", date(2025, 1, 1))
    assert collect_sorted_rows(
        table.read(), "key", "day", "value"
    ) == source_rows and january_files < set(table.read().inputFiles())
    logged_repairs = collect_sorted_rows(
        read_applied_repairs(table), "repair_id", "key", "difference"
    )
    assert logged_repairs == [(1, 2, "REPEATED"), (1, None, "CHANGED")]
