"""Check alert metrics and KPI reports against hand-calculated values."""

from datetime import date

import pytest

from tallyhouse.functions.numbers import GIB
from tallyhouse.plans.monitoring import overview, reports, triage
from tallyhouse.sources.warehouse import Run
from tests.making import make_df, collect_sorted_rows, make_source_feeds, statement

TODAY = date(2025, 6, 26)


def test_kpi_grid_aggregates_each_metric_over_its_own_time_window():
    days = (
        "2025-05-31",
        "2025-06-01",
        "2025-06-25",
        "2025-06-25",
        "2025-06-26",
        "2025-06-27",
    )
    hours = (
        "2025-06-25 23:00",
        "2025-06-26 00:00",
        "2025-06-26 12:00",
        "2025-06-26 23:00",
        "2025-06-27 00:00",
    )
    change_times = (
        "2025-06-18 23:59",
        "2025-06-19 00:00",
        "2025-06-26 23:59",
        "2025-06-27 00:00",
    )
    inputs = (
        make_df(
            "usage_date date, cost_usd double",
            *zip(days, (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)),
        ),
        make_df("severity string", *zip(("CRITICAL", "HIGH", "HIGH", "MEDIUM"))),
        make_df(
            "hour_start timestamp_ntz, avg_queue_seconds double",
            *zip(hours, (90.0, 1.0, None, 4.0, 90.0)),
        ),
        make_df("change_time timestamp_ntz", *zip(change_times)),
        make_df("coverage_status string", *zip(["NO_TESTS"] * 4 + ["LOW"])),
        make_df("severity string", *zip(("CRITICAL", "MEDIUM", "LOW"))),
    )
    assert collect_sorted_rows(overview.kpi_grid(*inputs, TODAY)) == [
        (12.0, 30.0, 3, 2.5, 2, 4, 1)
    ]
    assert collect_sorted_rows(
        overview.kpi_grid(*[df.limit(0) for df in inputs], TODAY)
    ) == [(None, None, 0, None, 0, 0, 0)]


def test_security_alerts_report_count_timestamp_and_query_id(spark, tmp_path):
    # The login records are synthetic.
    failed_logins = [
        {"login_id": n, "login_time": f"2025-06-26 09:0{n}", "is_success": False}
        for n in range(6)
    ]
    night_queries = [
        statement(str(n), at=f"2025-06-26 0{n}:30", user_name="owl") for n in range(8)
    ]
    truncate_query = statement(
        "wipe", at="2025-06-19 00:00", user_name="ada", query_type="TRUNCATE_TABLE"
    )
    feeds = make_source_feeds(
        tmp_path,
        login_history=failed_logins * 2,
        query_history=[*night_queries, truncate_query],
    )
    assert collect_sorted_rows(reports.security_alerts(spark, feeds.source_dir)) == [
        ("DESTRUCTIVE_OPERATION", "ada", "2025-06-19 00:00:00", "wipe", 1.0, "HIGH"),
        ("MULTIPLE_FAILED_LOGINS", None, "2025-06-26 09:05:00", None, 6.0, "HIGH"),
        ("OFF_HOURS_ACCESS", "owl", "2025-06-26 05:30:00", None, 6.0, "MEDIUM"),
    ]


def test_storage_alerts_report_growth_projected_cost_and_size(spark, tmp_path):
    size_by_date = {"2025-06-24": 0, "2025-06-26": 16 * GIB}
    usage_rows = [
        {"database_name": "db", "usage_date": day, "size_bytes": size}
        for day, size in size_by_date.items()
    ]
    table = {
        "table_id": 7,
        "database_name": "db",
        "schema_name": "s",
        "table_name": "t",
        "table_type": "BASE TABLE",
    }
    feeds = make_source_feeds(
        tmp_path,
        storage_daily=usage_rows,
        table_inventory=[table | {"size_bytes": 50 * GIB}],
    )
    assert collect_sorted_rows(reports.storage_alerts(spark, feeds.source_dir)) == [
        (
            "HIGH_COST_PROJECTION",
            "db",
            None,
            pytest.approx((16 + 365 * 8) * 23 / 1024),
            "MEDIUM",
        ),
        ("LARGE_TABLE", "db.s.t", "7", 50.0, "MEDIUM"),
        ("RAPID_GROWTH", "db", None, 8.0, "CRITICAL"),
    ]


def test_task_and_stream_alerts_report_failures_duration_and_hours_until_stale(
    spark, tmp_path
):
    def make_task_run(day: str, minutes: int, status: str = "FAIL") -> dict:
        start_times = dict.fromkeys(
            ("scheduled_time", "run_started_at"), f"{day} 01:00"
        )
        base_row = {
            "run_id": day,
            "project_name": "p",
            "task_name": "nightly",
            "run_ended_at": f"{day} 01:{minutes}",
        }
        return (
            base_row | start_times | {"models": [{"model_name": "m", "status": status}]}
        )

    runs = [
        make_task_run("2025-06-18", 59),
        make_task_run("2025-06-19", 11),
        make_task_run("2025-06-26", 11, "SUCCESS"),
    ]
    namespace = {"database_name": "db", "schema_name": "s"}
    streams = [
        namespace | {"stream_id": 1, "stream_name": "lost", "is_stale": True},
        namespace
        | {"stream_id": 2, "stream_name": "overdue", "stale_after": "2025-06-26 20:59"},
    ]
    feeds = make_source_feeds(tmp_path, build_runs=runs, change_streams=streams)
    assert collect_sorted_rows(reports.task_stream_alerts(spark, feeds.source_dir)) == [
        ("SLOW_TASK", "nightly", "2025-06-26 01:00:00", None, 660.0, "HIGH"),
        ("STALE_STREAM", "db.s.lost", None, "1", 0.0, "CRITICAL"),
        ("STREAM_WARNING", "db.s.overdue", None, "2", -3.0, "HIGH"),
        ("TASK_FAILURE", "nightly", "2025-06-26 01:00:00", None, 1.0, "MEDIUM"),
    ]


def test_triage_covers_every_category_and_logging_is_idempotent_per_run(warehouse):
    severity_ddl = "severity string"
    alerts_df = triage.active_alerts(
        make_df(
            f"{severity_ddl}, model_name string, recent_seconds double, baseline_seconds double",
            ("HIGH", "m", 9.0, 3.0),
        ),
        make_df(
            f"{severity_ddl}, model_name string, failure_time timestamp_ntz, failures_last_7_days long",
            ("CRITICAL", "n", "2025-06-26 19:00", 5),
        ),
        make_df(
            "alert_severity string, table_name string, source_system string, hours_since_load long",
            ("HIGH", "t", "S", 50),
        ),
        make_df(
            f"{severity_ddl}, subject string, issue_type string, affected_rows long",
            ("CRITICAL", "orders", "NULL_KEYS", 2),
            ("MEDIUM", "orders", "ORPHANS", 1),
        ),
        make_df(
            f"{severity_ddl}, warehouse_name string, usage_date date, variance_pct double",
            ("CRITICAL", "V", "2025-06-23", 120.0),
            ("CRITICAL", "V", "2025-06-22", 130.0),
        ),
        make_df(
            f"{severity_ddl}, entity string, alert_type string, metric_value double, observed_at timestamp_ntz",
            ("HIGH", "W", "HIGH_UTILIZATION", 85.0, "2025-06-26 22:00"),
        ),
        TODAY,
    )
    assert collect_sorted_rows(
        alerts_df,
        "category",
        "affected_object",
        "description",
        "minutes_open",
        "age_status",
        "priority",
    ) == [
        ("COST_ANOMALY", "V", "Cost 120 percent more than usual", 0, "RECENT", "P1"),
        ("DATA_INTEGRITY", "orders", "NULL_KEYS in 2 rows", 0, "RECENT", "P0"),
        ("MODEL_FAILURE", "n", "Failed 5 times in a week", 299, "OVER_4H", "P0"),
        ("PERFORMANCE", "m", "Takes 9.0 s, was 3.0 s", 0, "RECENT", "P1"),
        ("STALE_SOURCE", "t|S", "Last delivered 50 hours ago", 0, "RECENT", "P2"),
        ("WAREHOUSE", "W", "HIGH_UTILIZATION at 85.0", 119, "OVER_1H", "P2"),
    ]
    for run_id in "ten", "eleven", "ten":
        triage.log_alerts(alerts_df, warehouse.for_run(Run(run_id)))
    run_counts_df = (
        warehouse.table(triage.ALERT_LOG).read().groupBy("load_run_id").count()
    )
    assert collect_sorted_rows(run_counts_df) == [("eleven", 6), ("ten", 6)]
