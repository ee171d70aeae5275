from tallyhouse.functions.dates import from_micros, to_micros
from tallyhouse.plans.monitoring import occupancy
from tests.making import feed, make_df, collect_sorted_rows, statement


def make_timed_statement(
    name: str, at: str, seconds: float, text: str = "select 1", **overrides
) -> dict:
    return statement(
        name,
        text,
        f"2025-06-25 {at}",
        total_elapsed_time=round(seconds * 1000),
        **overrides,
    )


def test_microsecond_conversion_is_independent_of_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = ["1969-12-31 23:59:59.999999", "2025-03-09 02:30:00.000001"]
    result = make_df("at timestamp_ntz", *zip(timestamps)).select(
        from_micros(to_micros("at")), to_micros("at")
    )
    assert collect_sorted_rows(result) == list(
        zip(timestamps, [-1, 1_741_487_400_000_001])
    )


def test_sessions_span_gap_equal_to_timeout_and_cross_midnight():
    history = feed(
        "query_history",
        make_timed_statement("long", "23:40", 600),
        make_timed_statement("inside", "23:41", 5, execution_status="FAIL"),
        make_timed_statement("on the limit", "23:51", 30),
        make_timed_statement("beyond it", "23:52:30.000001", -4),
        make_timed_statement("overnight", "23:59:50", 20),
        make_timed_statement("no compute", "23:53", 600, warehouse_name=None),
    )
    assert collect_sorted_rows(occupancy.compute_busy_sessions(history, 60)) == [
        ("W", "2025-06-25 23:40:00", "2025-06-25 23:52:30", 3, 630.0, 120.0),
        ("W", "2025-06-25 23:52:30.000001", "2025-06-25 23:53:30.000001", 1, 0.0, 60.0),
        ("W", "2025-06-25 23:59:50", "2025-06-26 00:01:10", 1, 20.0, 60.0),
    ]


def test_longer_suspend_timeout_reduces_resumes_and_increases_idle_time():
    history = feed(
        "query_history",
        make_timed_statement("a", "10:00", 20),
        make_timed_statement("b", "10:01", 20),
        make_timed_statement("c", "12:00", 30),
    )
    assert collect_sorted_rows(
        occupancy.simulate_suspend_timeouts(history, [10, 45])
    ) == [
        ("W", 10, 3, 70.0, 30.0, 30.0),
        ("W", 45, 2, 70.0, 130.0, 65.0),
    ]


def test_scaling_events_are_derived_from_warehouse_sizes_of_consecutive_statements():
    history = feed(
        "query_history",
        make_timed_statement(
            "a", "10:00", 3_000, warehouse_size="Small", queued_overload_time=5
        ),
        make_timed_statement("unknown size", "10:05", 1),
        make_timed_statement("b", "10:20", 1, warehouse_size="Large"),
        make_timed_statement("same time", "10:20", 1, warehouse_size="Small"),
        make_timed_statement("c", "10:30", 1, warehouse_size="2X-Large"),
        make_timed_statement("d", "10:40", 1, warehouse_size="X-Small"),
    )
    assert collect_sorted_rows(
        occupancy.derive_scaling_events(history, 60),
        "event_time",
        "event_name",
        "event_reason",
    ) == [
        ("2025-06-25 10:00:00", "RESUME", None),
        ("2025-06-25 10:20:00", "SCALE_UP", "QUERY_QUEUED"),
        ("2025-06-25 10:30:00", "SCALE_UP", None),
        ("2025-06-25 10:40:00", "SCALE_DOWN", None),
        ("2025-06-25 10:51:00", "SUSPEND", "IDLE"),
    ]


def test_hourly_concurrency_counts_all_spanned_hours_and_treats_end_time_as_exclusive():
    burst = [
        make_timed_statement(f"burst {number}", "13:10", 36) for number in range(21)
    ]
    queries = [
        make_timed_statement("long", "10:30", 5_400),
        make_timed_statement("next", "12:00", 900),
        make_timed_statement("short", "10:45", 900),
        make_timed_statement("none", "09:00", 0),
    ]
    assert collect_sorted_rows(
        occupancy.compute_hourly_concurrency(
            feed("query_history", *queries, *burst)
        ).drop("warehouse_name")
    ) == [
        ("2025-06-25 10:00:00", 2, 2, "2025-06-25 10:45:00", 0.75, "NORMAL"),
        ("2025-06-25 11:00:00", 1, 1, "2025-06-25 11:00:00", 1.0, "NORMAL"),
        ("2025-06-25 12:00:00", 1, 1, "2025-06-25 12:00:00", 0.25, "NORMAL"),
        ("2025-06-25 13:00:00", 21, 21, "2025-06-25 13:10:00", 0.21, "MODERATE"),
    ]


def test_lock_holder_is_same_table_writer_with_longest_overlap():
    blocked = {"transaction_blocked_time": 5_001}
    history = feed(
        "query_history",
        make_timed_statement(
            "waiter", "10:00", 60, "UPDATE db.Sales.Orders SET x = 1", **blocked
        ),
        make_timed_statement(
            "brief",
            "09:59:55",
            10,
            "delete  from sales.orders",
            transaction_blocked_time=5_000,
        ),
        make_timed_statement(
            "tied later",
            "10:00:30",
            90,
            "insert into other.sales.orders values (1)",
            warehouse_name=None,
        ),
        make_timed_statement(
            "tied first", "10:00:10", 30, "merge\ninto SALES.ORDERS", user_name="ada"
        ),
        make_timed_statement("touching", "10:01", 500, "update sales.orders"),
        make_timed_statement("reader", "10:00", 60, "select * from sales.orders"),
        make_timed_statement("other table", "10:00", 60, "update orders", **blocked),
        make_timed_statement(
            "no length", "10:00:20", 0, "update sales.orders", **blocked
        ),
        make_timed_statement("no table", "10:00", 60, None, **blocked),
    )
    assert collect_sorted_rows(
        occupancy.infer_lock_holders(history).drop(
            "start_time", "user_name", "blocked_ms"
        )
    ) == [
        ("no length", "sales.orders", 0, None, None, None),
        ("no table", None, 0, None, None, None),
        ("other table", "orders", 0, None, None, None),
        ("waiter", "sales.orders", 3, "tied first", "ada", 30.0),
    ]


def test_chargeback_splits_concurrent_time_and_prorates_idle_time():
    history = feed(
        "query_history",
        make_timed_statement("long", "10:00", 40, role_name="loader"),
        make_timed_statement("beside it", "10:00:20", 20, role_name=None),
        make_timed_statement(
            "no compute", "10:00", 600, role_name="loader", warehouse_name=None
        ),
        *(
            make_timed_statement(
                f"instant {n}", "11:00", -n, role_name=role, warehouse_name="X"
            )
            for n, role in enumerate("aaab")
        ),
    )
    assert collect_sorted_rows(
        occupancy.compute_chargeback(history, ["role_name"], 60)
    ) == [
        ("W", "loader", 1, 40.0, 30.0, 45.0, 75.0, 75.0),
        ("W", None, 1, 20.0, 10.0, 15.0, 25.0, 25.0),
        ("X", "a", 3, 0.0, 0.0, 45.0, 45.0, 75.0),
        ("X", "b", 1, 0.0, 0.0, 15.0, 15.0, 25.0),
    ]
