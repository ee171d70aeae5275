import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.tables import Table
from tallyhouse.streaming import recent_events, sliding_load
from tallyhouse.streaming.runner import Landing
from tests.comparing import assert_same_rows
from tests.making import write_feed_file, invoice, order, collect_sorted_rows, statement

TEN_AM = datetime(2025, 6, 26, 10)


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path / "landing"))


@pytest.fixture
def send(tmp_path):
    def write_delivery(
        delivery_number: int,
        delivered_through: str,
        orders: list[dict],
        invoices: list[dict] = (),
    ) -> None:
        metadata = {"delivery": delivery_number, "delivered_through": delivered_through}
        for feed, rows in (
            ("sales_orders", orders),
            ("invoices", invoices),
            ("payments", []),
        ):
            rows_with_metadata = [row | metadata for row in rows]
            write_feed_file(
                tmp_path / "landing" / feed,
                feed,
                *rows_with_metadata,
                stamps=recent_events.DELIVERY_METADATA_SCHEMA,
            )

    return write_delivery


@pytest.fixture
def log(tmp_path):
    """Write a query history file from (query ID, start offset, duration[, extra columns]) tuples, with times in seconds."""

    def write_statements(*rows: tuple) -> None:
        statements = [
            statement(
                query_id,
                at=str(TEN_AM + timedelta(seconds=start_offset)),
                total_elapsed_time=duration * 1000,
                **dict(*extra_columns),
            )
            for query_id, start_offset, duration, *extra_columns in rows
        ]
        write_feed_file(
            tmp_path / "landing" / "query_history", "query_history", *statements
        )

    return write_statements


def run(query) -> dict:
    """Wait for the streaming query to finish and return its retained and evicted state row counts."""
    query.awaitTermination()
    state_metrics = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.stateOperators
    ]
    return {
        "held": state_metrics[-1].numRowsTotal,
        "removed": sum(metrics.numRowsRemoved for metrics in state_metrics),
    }


def crash_after_writing(table_name: str, start_stream, monkeypatch) -> None:
    original_replace = Table.replace

    def replace_then_fail(table: Table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if table.path.endswith(table_name):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "replace", replace_then_fail)
        start_stream().awaitTermination()


def make_june_order(order_id: str, day: int) -> dict:
    return order(order_id, f"2025-06-{day:02}")


DELIVERIES = [
    (
        1,
        "2025-06-10",
        [
            make_june_order("old", 1),
            make_june_order("edge", 7),
            make_june_order("new", 10),
            make_june_order("new", 10),
            *[make_june_order("early", 12)] * 2,
        ],
    ),
    (
        2,
        "2025-06-20",
        [
            make_june_order("old", 1),
            make_june_order("edge", 7),
            make_june_order("on the mark", 7),
            make_june_order("late", 6),
            make_june_order("early", 12),
        ],
    ),
    (
        3,
        "2025-06-26",
        [
            make_june_order("edge", 7),
            make_june_order("new", 10),
            make_june_order("early", 12),
            make_june_order("last", 26),
            make_june_order("far", 30),
        ],
    ),
]
EXPECTED_OUTCOMES = [
    (1, "early", "FUTURE"),
    (1, "edge", "LOGGED"),
    (1, "new", "LOGGED"),
    (1, "old", "LOGGED"),
    (2, "early", "LOGGED"),
    (2, "late", "LATE"),
    (2, "old", "LATE"),
    (2, "on the mark", "LOGGED"),
    (3, "edge", "LATE"),
    (3, "far", "FUTURE"),
    (3, "last", "LOGGED"),
]


def test_events_are_classified_once_across_crashes_and_expired_state_is_evicted(
    landing, warehouse, send, monkeypatch
):
    def start_stream():
        return recent_events.stream_recent_events(landing, warehouse)

    send(*DELIVERIES[0])
    assert run(start_stream()) == {"held": 2, "removed": 1}
    send(*DELIVERIES[1])
    crash_after_writing(recent_events.SET_ASIDE, start_stream, monkeypatch)
    assert run(start_stream())["held"] == 4
    send(*DELIVERIES[2])
    crash_after_writing(recent_events.EVENT_LOG, start_stream, monkeypatch)
    assert run(start_stream()) == {"held": 1, "removed": 4}

    assert (
        collect_sorted_rows(
            recent_events.event_outcomes(warehouse), "delivery", "entity_id", "outcome"
        )
        == EXPECTED_OUTCOMES
    )
    assert collect_sorted_rows(
        warehouse.read(recent_events.EVENT_LOG).select("outcome").distinct()
    ) == [("LOGGED",)]


def test_backlogged_deliveries_match_sequential_processing(landing, warehouse, send):
    for delivery in reversed(DELIVERIES):
        send(*delivery)
    send(4, "2025-06-26", [], [invoice("last", "last", "2025-06-23")])
    run(recent_events.stream_recent_events(landing, warehouse))
    actual = collect_sorted_rows(
        recent_events.event_outcomes(warehouse), "delivery", "entity_id", "outcome"
    )
    assert actual == [*EXPECTED_OUTCOMES, (4, "last", "LOGGED")]


def test_backfill_events_are_deduplicated_and_exclude_logged_and_future_events(
    landing, warehouse, send
):
    def collect_unlogged_events(day: int) -> list[tuple]:
        events_df = recent_events.unlogged_events(warehouse, date(2025, 6, day))
        return collect_sorted_rows(events_df, "delivery", "entity_id", "outcome")

    for delivery in *DELIVERIES, (
        4,
        "2025-06-26",
        [make_june_order("late", 6), make_june_order("far", 30)],
    ):
        send(*delivery)
    run(recent_events.stream_recent_events(landing, warehouse))
    assert collect_unlogged_events(29) == [(2, "late", "LATE")]
    assert collect_unlogged_events(30) == [(2, "late", "LATE"), (3, "far", "FUTURE")]


def test_window_is_emitted_exactly_once_when_watermark_reaches_its_end(
    landing, warehouse, log
):
    def collect_closed_windows() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(sliding_load.CLOSED).selectExpr(
                "minute(window_start)", "query_count"
            )
        )

    def start_stream():
        return sliding_load.stream_sliding_load(landing, warehouse, 120, 60, 60)

    log(("first", 70, 1), ("just in time", 119, 60))
    run(start_stream())
    assert collect_closed_windows() == []

    log(
        ("no compute, but it moves the clock", 180, 0, {"warehouse_name": None}),
        ("slow", 100, 80),
    )
    assert run(start_stream())["removed"] > 0
    assert collect_closed_windows() == [(0, 2)]
    original_files = warehouse.read(sliding_load.CLOSED).inputFiles()

    log(("delivered out of order", 61, 1))
    assert (
        run(
            sliding_load.close_sliding_load(
                landing, warehouse, date(2025, 6, 26), 120, 60, 60
            )
        )["held"]
        == 1
    )
    assert collect_closed_windows() == [(0, 2), (1, 4)]
    assert set(original_files) < set(warehouse.read(sliding_load.CLOSED).inputFiles())
    late_df = warehouse.read(sliding_load.LATE).selectExpr(
        "minute(window_start)", "query_id"
    )
    assert collect_sorted_rows(late_df) == [(0, "delivered out of order"), (0, "slow")]
    with pytest.raises(ValueError, match="other windows"):
        sliding_load.stream_sliding_load(landing, warehouse)


def test_sliding_windows_match_python_reference_across_batches_and_crashes(
    landing, warehouse, log, monkeypatch
):
    rng = random.Random(9)
    window_length = 200
    slide = 45
    delay = 70
    start_stream = partial(
        sliding_load.stream_sliding_load,
        landing,
        warehouse,
        window_length,
        slide,
        delay,
    )
    rows = [
        (str(n), rng.randrange(900), rng.choice([-5, 0, 9, 70, 150, 400]))
        for n in range(120)
    ]
    rows.sort(key=lambda row: row[1] + max(row[2], 0))
    extra_values = {
        query_id: (rng.choice("VWW"), rng.choice([None, 0, 1_500]))
        for query_id, *_ in rows
    }
    for batch_start, crash_table in (
        (0, sliding_load.LATE),
        (40, sliding_load.CLOSED),
        (80, None),
    ):
        columns = ("warehouse_name", "queued_overload_time")
        log(
            *[
                (*row, zip(columns, extra_values[row[0]]))
                for row in rows[batch_start : batch_start + 40]
            ]
        )
        if crash_table:
            crash_after_writing(crash_table, start_stream, monkeypatch)
    run(
        sliding_load.close_sliding_load(
            landing, warehouse, None, window_length, slide, delay
        )
    )

    rows_by_window, expected = defaultdict(list), []
    for query_id, start_offset, duration in rows:
        for window_start in range(-5 * slide, start_offset + 1, slide):
            if start_offset < window_start + window_length:
                is_on_time = (
                    start_offset + max(duration, 0)
                    < window_start + window_length + delay
                )
                rows_by_window[extra_values[query_id][0], window_start].append(
                    (is_on_time, start_offset // 60, extra_values[query_id][1])
                )
    for (name, window_start), window_rows in rows_by_window.items():
        waits = [
            wait
            for is_on_time, _, wait in window_rows
            if is_on_time and wait is not None
        ]
        counts_by_minute = Counter(
            minute for is_on_time, minute, _ in window_rows if is_on_time
        )
        peak = max(counts_by_minute.values(), default=0)
        mean_wait = sum(waits) / len(waits) / 1000 if waits else None
        metrics = (
            counts_by_minute.total(),
            len(waits) - waits.count(0),
            peak,
            mean_wait,
            "NORMAL" if peak > 5 else "LOW",
        )
        expected.append(
            (
                name,
                TEN_AM + timedelta(seconds=window_start),
                *metrics,
                len(window_rows) - counts_by_minute.total(),
            )
        )
    assert_same_rows(sliding_load.sliding_load_windows(warehouse).collect(), expected)

    expected_revised = []
    for (name, window_start), window_rows in rows_by_window.items():
        if late_count := sum(not is_on_time for is_on_time, *_ in window_rows):
            waits = [wait for *_, wait in window_rows if wait is not None]
            peak = max(Counter(minute for _, minute, _ in window_rows).values())
            metrics = (
                len(window_rows),
                len(waits) - waits.count(0),
                peak,
                sum(waits) / len(waits) / 1000 if waits else None,
            )
            expected_revised.append(
                (
                    name,
                    TEN_AM + timedelta(seconds=window_start),
                    *metrics,
                    "NORMAL" if peak > 5 else "LOW",
                    late_count,
                )
            )
    assert 0 < len(expected_revised) < len(expected)
    assert_same_rows(
        sliding_load.revised_load_windows(warehouse).collect(), expected_revised
    )
