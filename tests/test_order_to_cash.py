from datetime import date

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.o2c import loads, reports
from tallyhouse.plans.o2c.reconciliation import reconcile_feeds
from tallyhouse.sources.warehouse import Run
from tests.making import invoice, order, payment, collect_sorted_rows, make_source_feeds


def test_reconciliation_handles_duplicates_orphans_and_nulls(tmp_path):
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[
            *[order("split")] * 2,
            order("unbilled", amount=None),
            order("old", "2023-06-25"),
            order("zero"),
        ],
        invoices=[
            invoice("a", "split", amount="60", payment_terms_code="N0"),
            invoice("b", "split", "2025-05-01", "40", payment_terms_code="n0"),
            invoice("c", "zero", invoice_line=0),
            invoice("orphan", None),
        ],
        payments=[
            *[payment("1", "a", "2025-06-02", "50")] * 2,
            payment("2", "a", amount="5", cleared_flag=None),
            payment("3", "c", invoice_line=None),
            payment("4", "orphan"),
        ],
        reference_data=[
            {
                "ref_kind": "TERMS",
                "source_system": "S",
                "ref_code": "N0",
                "payment_terms_days": 0,
            }
        ],
    )
    mart = reconcile_feeds(feeds, date(2025, 6, 26))
    columns = (
        "invoice_key",
        "payment_key",
        "outstanding_amount",
        "reconciliation_status",
        "payment_timing",
    )
    assert collect_sorted_rows(mart, *columns) == [
        ("NOT_INVOICED", "NOT_PAID", None, "NOT_INVOICED", "CURRENT"),
        ("S|a|1", "S|1", "10.00", "CLOSED", "ON_TIME"),
        ("S|a|1", "S|2", "55.00", "OPEN", "LATE"),
        ("S|b|1", "NOT_PAID", "40.00", "NOT_PAID", "OVERDUE"),
        ("S|c|0", "S|3", "0.00", "CLOSED", "ON_TIME"),
    ]


def test_merge_preserves_order_columns_creation_metadata_and_unmatched_rows(
    tmp_path, warehouse
):
    initial_feeds = make_source_feeds(
        tmp_path, sales_orders=[order("a"), order("b")], invoices=[invoice("i", "a")]
    )
    updated_feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order("a", amount="1"), order("b")],
        invoices=[invoice("i", "a", amount="70"), invoice("j", "b")],
    )
    loads.merge_reconciliation(initial_feeds, warehouse)
    mart = loads.merge_reconciliation(updated_feeds, warehouse.for_run(Run("second")))
    mart = mart.withColumn("updated", F.col("loaded_at") > F.col("created_at"))
    columns = (
        "invoice_key",
        "order_amount",
        "outstanding_amount",
        "created_run",
        "load_run_id",
        "updated",
    )
    assert collect_sorted_rows(mart, *columns) == [
        ("NOT_INVOICED", "100.00", "0.00", "first", "first", False),
        ("S|i|1", "100.00", "70.00", "first", "second", True),
        ("S|j|1", "100.00", "100.00", "second", "second", False),
    ]


def test_append_loads_only_events_after_high_water_mark_by_default(tmp_path, warehouse):
    orders = [
        order("a", "2025-06-10"),
        order("same day", "2025-06-10"),
        order("late"),
        order("new", "2025-06-11"),
    ]
    loads.append_events(make_source_feeds(tmp_path, sales_orders=orders[:1]), warehouse)
    for run_id in ("second", "third"):
        events = loads.append_events(
            make_source_feeds(tmp_path, sales_orders=orders),
            warehouse.for_run(Run(run_id)),
        )
        assert collect_sorted_rows(events, "entity_id", "load_run_id") == [
            ("a", "first"),
            ("new", "second"),
        ]

    events = loads.append_events(
        make_source_feeds(tmp_path, sales_orders=orders), warehouse, keep_late=True
    )
    assert collect_sorted_rows(events, "entity_id") == [
        ("a",),
        ("late",),
        ("new",),
        ("same day",),
    ]


def test_reload_daily_fact_reports_load_status_per_day(tmp_path, warehouse):
    orders = [
        order("a", "2025-06-22"),
        order("b", "2025-06-23"),
        order("late", "2025-06-22"),
        order("c", "2025-06-26"),
    ]
    loads.reload_daily_fact(
        make_source_feeds(tmp_path, sales_orders=orders[:2]), warehouse
    )
    feeds = make_source_feeds(
        tmp_path, sales_orders=orders, invoices=[invoice("i", "b", "2025-06-24")]
    )
    fact = loads.reload_daily_fact(feeds, warehouse.for_run(Run("second")))
    assert collect_sorted_rows(fact, "order_key", "invoice_status", "load_run_id") == [
        ("S|a|1", "NOT_INVOICED", "first"),
        ("S|b|1", "INVOICED", "second"),
        ("S|c|1", "NOT_INVOICED", "second"),
    ]
    changes = collect_sorted_rows(
        warehouse.read("o2c_daily_fact_changes"), "order_date", "load_status"
    )
    assert changes == [
        ("2025-06-22", "UNCHANGED"),
        ("2025-06-23", "RELOADED"),
        ("2025-06-26", "NEW"),
    ]


def test_reloading_one_source_system_leaves_others_unchanged(tmp_path, warehouse):
    def make_feeds(amount: str, *order_ids: str):
        orders = [
            order(order_id, amount=amount, source_system=system)
            for system in "ST"
            for order_id in order_ids
        ]
        return make_source_feeds(tmp_path, sales_orders=orders)

    loads.reload_orders(make_feeds("1", "a"), warehouse)
    loads.reload_orders(
        make_feeds("2", "a"), warehouse.for_run(Run("second")), reload_source="T"
    )
    fact = loads.reload_orders(
        make_feeds("3", "a", "b"), warehouse.for_run(Run("third"))
    )
    assert collect_sorted_rows(fact, "order_key", "order_amount", "load_run_id") == [
        ("S|a|1", "1.00", "first"),
        ("S|b|1", "3.00", "third"),
        ("T|a|1", "2.00", "second"),
        ("T|b|1", "3.00", "third"),
    ]


def test_merge_does_not_rewrite_files_for_orders_before_staging_window(
    tmp_path, warehouse
):
    feeds = make_source_feeds(
        tmp_path, sales_orders=[order("old", "2022-12-31"), order("new", "2024-01-01")]
    )
    initial_files = set(
        loads.merge_reconciliation(feeds, warehouse, date(2024, 6, 1)).inputFiles()
    )
    mart = loads.merge_reconciliation(feeds, warehouse.for_run(Run("second")))
    assert collect_sorted_rows(mart, "order_key", "load_run_id") == [
        ("S|new|1", "second"),
        ("S|old|1", "first"),
    ]
    assert len(initial_files.intersection(mart.inputFiles())) == 1


def test_order_aging_out_of_staging_window_is_rewritten_once(tmp_path, warehouse):
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order("left", "2023-06-24"), order("first", "2023-06-26")],
    )
    loads.merge_reconciliation(feeds, warehouse, date(2025, 6, 24))
    rewritten_files = set(
        loads.merge_reconciliation(
            feeds, warehouse.for_run(Run("second")), date(2025, 6, 25)
        ).inputFiles()
    )
    mart = loads.merge_reconciliation(feeds, warehouse.for_run(Run("third")))
    assert collect_sorted_rows(mart, "order_key", "load_run_id") == [
        ("S|first|1", "third"),
        ("S|left|1", "first"),
    ]
    assert len(rewritten_files.intersection(mart.inputFiles())) == 1


def test_backfill_merge_matches_orders_that_aged_out_of_staging_window(
    tmp_path, warehouse
):
    order_dates = {
        "a": "2022-12-31",
        "b": "2023-01-01",
        "c": "2023-12-31",
        "d": "2031-01-01",
    }
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order(order_id, day) for order_id, day in order_dates.items()],
    )
    for run_number, as_of in enumerate(
        [date(2024, 6, 1), date(2025, 6, 26), date(2026, 1, 1), date(2024, 12, 31)]
    ):
        mart = loads.merge_reconciliation(
            feeds, warehouse.for_run(Run(f"run {run_number}")), as_of
        )
    assert collect_sorted_rows(mart, "order_key", "created_run", "load_run_id") == [
        (f"S|{order_id}|1", "run 0", "run 3") for order_id in order_dates
    ]


def test_open_aging_counts_invoice_with_multiple_uncleared_payments_once(
    spark, tmp_path
):
    payments = [
        payment(payment_id, "i", amount="30", cleared_flag=False) for payment_id in "12"
    ]
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order("a")],
        invoices=[invoice("i", "a")],
        payments=payments,
    )
    assert collect_sorted_rows(reports.o2c_open_aging(spark, feeds.source_dir)) == [
        ("CURRENT", 1, "40.00", 40.0)
    ]


def test_backlog_counts_distinct_uninvoiced_order_lines_per_source_system(
    spark, tmp_path
):
    orders = [
        order("billed"),
        *[order("open")] * 2,
        order("may", "2025-05-31"),
        order("billed", source_system="T"),
    ]
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=orders,
        invoices=[invoice("a", "billed"), invoice("orphan", None)],
    )
    backlog = reports.o2c_unbilled_backlog(spark, feeds.source_dir)
    result = collect_sorted_rows(
        backlog, "source_system", "order_month", "orders_without_invoice"
    )
    assert result == [
        ("S", "2025-05-01", 1),
        ("S", "2025-06-01", 1),
        ("T", "2025-06-01", 1),
    ]


def test_uncleared_payment_stays_open_and_is_excluded_from_cycle_trend(spark, tmp_path):
    cleared_dates = {"a": "2025-06-03", "b": "2025-06-04", "c": "2025-06-11"}
    payments = [
        *(payment(key, key, day) for key, day in cleared_dates.items()),
        payment("d", "d", cleared_flag=False),
    ]
    orders = [order(key) for key in "abcd"]
    invoices = [invoice(key, key) for key in "abcd"]
    source_dir = make_source_feeds(
        tmp_path, sales_orders=orders, invoices=invoices, payments=payments
    ).source_dir
    assert collect_sorted_rows(reports.o2c_cycle_trend(spark, source_dir)) == [
        ("2025-06-01", 3, 5.0, 3.0, pytest.approx(8.6))
    ]
    statuses = collect_sorted_rows(
        reports.o2c_collection_status(spark, source_dir),
        "reconciliation_status",
        "row_count",
        "share_pct",
    )
    assert statuses == [("CLOSED", 3, 75.0), ("OPEN", 1, 25.0)]
