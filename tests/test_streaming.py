import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.o2c.reconciliation import reconcile_feeds
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import cashflows, events, monitor, reconciliation
from tallyhouse.streaming.runner import Landing
from tests.making import (
    write_feed_file,
    invoice,
    order,
    payment,
    collect_sorted_rows,
    make_source_feeds,
    statement,
    make_transaction,
)


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def arrive(tmp_path):
    return lambda feed, *rows: write_feed_file(tmp_path / "landing" / feed, feed, *rows)


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Crash a stream right after its first write, before the checkpoint is committed, then restart it."""

    def run(start_stream) -> None:
        original_replace = Table.replace

        def replace_then_fail(*args, **kwargs):
            original_replace(*args, **kwargs)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "replace", replace_then_fail)
            start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run


def test_late_and_duplicate_events_are_logged_exactly_once(
    landing, warehouse, arrive, crash_then_resume
):
    arrive(
        "sales_orders",
        order("a"),
        order("a"),
        order("a", order_line=2),
        order("undated", None),
    )
    arrive("invoices")
    arrive("payments", payment("a", None))
    events.stream_events(landing, warehouse).awaitTermination()

    arrive(
        "sales_orders",
        order("a"),
        order("late", "2023-06-26"),
        order("too old", "2023-06-25"),
    )
    arrive("invoices", invoice("a", "a"))
    crash_then_resume(lambda: events.stream_events(landing, warehouse))
    assert collect_sorted_rows(
        warehouse.read(events.EVENT_LOG), "event_type", "entity_id", "line_number"
    ) == [
        ("INVOICE_CREATED", "a", 1),
        ("ORDER_CREATED", "a", 1),
        ("ORDER_CREATED", "a", 2),
        ("ORDER_CREATED", "late", 1),
        ("PAYMENT_RECEIVED", "a", 0),
    ]


def test_streaming_reconciliation_matches_batch(
    tmp_path, landing, warehouse, arrive, crash_then_resume
):
    payments = [
        payment("1", "i", amount="30"),
        payment("2", "i", cleared_flag=False),
        payment("3", "unknown"),
    ]
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order("a"), order("b"), order("earlier", "2025-01-01")],
        invoices=[invoice("i", "a"), invoice("j", "a")],
        payments=payments,
    )
    arrive("payments", payments[0], payments[0])
    arrive("payments", payments[2])
    reconciliation.stream_payments(landing, feeds, warehouse).awaitTermination()
    mart = warehouse.table(reconciliation.MART_TABLE)
    unchanged_partitions = ["unbilled-2025-01-31", "paid-2025-06-30"]
    original_files = set(mart.read(unchanged_partitions).inputFiles())
    arrive("payments", *payments)
    crash_then_resume(lambda: reconciliation.stream_payments(landing, feeds, warehouse))

    assert collect_sorted_rows(
        warehouse.read(reconciliation.MART_TABLE)
    ) == collect_sorted_rows(reconcile_feeds(feeds, BUSINESS_DATE))
    assert len(original_files) == 2 and original_files < set(mart.read().inputFiles())


def test_payment_batch_reads_only_matching_invoice_buckets(
    tmp_path, landing, warehouse, arrive, monkeypatch
):
    invoices = [
        invoice(f"INV{number}", "a")
        for number in (1_000_001, 1_000_002, 2_000_001, 3_000_001)
    ]
    feeds = make_source_feeds(
        tmp_path, sales_orders=[order("a"), order("b")], invoices=invoices
    )
    scans = []
    original_read = Table.read

    def read_spy(table: Table, partitions=None):
        if table.path.endswith(reconciliation.UNPAID):
            scans.append(
                collect_sorted_rows(original_read(table, partitions), "invoice_key")
            )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", read_spy)
    arrive("payments", payment("1", "INV1000002"))
    reconciliation.stream_payments(landing, feeds, warehouse).awaitTermination()
    assert scans[1:] == [[("S|INV1000001|1",), ("S|INV1000002|1",)]]
    assert (
        warehouse.read(reconciliation.MART_TABLE)
        .where("reconciliation_status = 'CLOSED'")
        .count()
        == 1
    )


def test_cashflows_deduplicate_transactions_and_hold_late_ones_for_backfill(
    tmp_path, landing, warehouse, arrive, crash_then_resume
):
    feeds = make_source_feeds(tmp_path)
    on_time_txn = make_transaction(
        "1", "2025-06-01", amount="-10", created_ts="2025-06-04 23:59"
    )
    arrive(
        "fund_transactions",
        on_time_txn,
        make_transaction("other day", "2025-06-02", amount=None),
    )
    cashflows.stream_cashflows(landing, feeds, warehouse).awaitTermination()

    late_txn = make_transaction("2", "2025-06-01", created_ts="2025-06-05 00:00")
    arrive(
        "fund_transactions",
        on_time_txn,
        late_txn,
        late_txn,
        make_transaction("3", "2025-06-01", "SELL", "4"),
    )
    crash_then_resume(lambda: cashflows.stream_cashflows(landing, feeds, warehouse))
    assert collect_sorted_rows(warehouse.read(cashflows.CASHFLOWS)) == [
        ("2025-06-01", "A", 2, 1, "10.00", "4.00", "6.00"),
        ("2025-06-02", "A", 1, 0, "0.00", "0.00", "0.00"),
    ]
    assert collect_sorted_rows(
        cashflows.awaiting_backfill(warehouse), "transaction_id"
    ) == [("2",)]


def test_late_statement_updates_its_window(
    landing, warehouse, arrive, crash_then_resume
):
    arrive(
        "query_history",
        statement("1", at="2025-06-01 10:59", queued_overload_time=1_000),
        statement("2"),
    )
    query = monitor.stream_warehouse_load(landing, warehouse)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    other_partition_files = (
        warehouse.table(monitor.WINDOWS_TABLE).read(["2025-06-26"]).inputFiles()
    )

    late_statement = statement(
        "3", at="2025-06-01 10:00", execution_status="FAIL", queued_overload_time=21_000
    )
    arrive("query_history", late_statement, statement("4", warehouse_name=None))
    crash_then_resume(lambda: monitor.stream_warehouse_load(landing, warehouse))
    assert collect_sorted_rows(monitor.read_windows(warehouse)) == [
        ("W", "2025-06-01 10:00:00", 2, 1, 2000, 11.0, 21_000, "HIGH"),
        ("W", "2025-06-26 10:00:00", 1, 0, 1000, None, None, None),
    ]
    assert (
        warehouse.table(monitor.WINDOWS_TABLE).read(["2025-06-26"]).inputFiles()
        == other_partition_files
        != []
    )
