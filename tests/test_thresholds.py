"""Boundary tests for monitoring report thresholds, using small synthetic inputs and hand-calculated results."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from tallyhouse.functions.numbers import GIB
from tallyhouse.plans.monitoring import jobs, reports, triage
from tests.making import collect_sorted_rows, make_source_feeds, statement

TOMORROW = "2025-06-27 00:00"
DATA_TEST_SQL = "select 1 from s.t /* data_test */"
_ids = count()


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given query history rows and any additional feeds."""

    def run_report(report_fn, *history: dict, feeds: dict | None = None, **options):
        return report_fn(
            spark,
            make_source_feeds(
                tmp_path, query_history=list(history), **feeds or {}
            ).source_dir,
            **options,
        )

    return run_report


def make_statements(
    num_rows: int = 1, at: str = "2025-06-26 10:00", text: str = "select 1", **columns
) -> list[dict]:
    return [statement(f"q{next(_ids)}", text, at, **columns) for _ in range(num_rows)]


def failures(
    num_rows: int = 1, at: str = "2025-06-26 10:00", text: str = "select 1", **columns
) -> list[dict]:
    return make_statements(num_rows, at, text, execution_status="FAIL", **columns)


def builds(model: str, at: str, *durations_seconds: float, **columns) -> list[dict]:
    text = f"insert into s.{model}"
    return [
        make_statements(
            1, at, text, total_elapsed_time=round(seconds * 1000), **columns
        )[0]
        for seconds in durations_seconds
    ]


def make_build_run(
    run_id: str, *model_statuses: tuple, at: str = "2025-06-26 01:00", **columns
) -> dict:
    models = [{"model_name": name, "status": status} for name, status in model_statuses]
    timestamps = dict.fromkeys(("scheduled_time", "run_started_at", "run_ended_at"), at)
    return (
        {"run_id": run_id, "project_name": "p", "models": models} | timestamps | columns
    )


def test_sudden_slowdowns_assign_severity_and_exclude_future_builds(report):
    evening_durations = {"same": 200, "half": 300, "over_sla": 301, "late": 200}
    history = [
        row
        for model in evening_durations
        for row in builds(model, "2025-06-15 10:00", 200, 200)
    ]
    history += [
        row
        for model, seconds in evening_durations.items()
        for row in builds(model, "2025-06-26 19:00", seconds)
    ]
    history += [
        *builds("late", TOMORROW, 999),
        *builds("same", "2025-06-26 18:59", 999),
    ]
    actual = collect_sorted_rows(report(reports.model_sudden_slowdowns, *history))
    assert actual == [
        ("half", 200.0, 300.0, 1, 50.0, "LOW"),
        ("over_sla", 200.0, 301.0, 1, 50.5, "CRITICAL"),
    ]


def test_outliers_exceed_150_pct_of_average_runtime_as_of_business_date(report):
    history = [
        *builds("limit", "2025-06-26 10:00", 1, 3),
        *builds("beyond", "2025-06-26 10:00", 1, 1, 4),
    ]
    result_df = report(
        reports.model_build_outliers, *history, *builds("beyond", TOMORROW, 99)
    )
    assert collect_sorted_rows(
        result_df, "model_name", "runtime_seconds", "avg_seconds"
    ) == [("beyond", 4.0, 2.0)]


def test_build_failures_assign_urgency_by_age_and_exclude_future_builds(report):
    timestamps = (
        "2025-06-25 22:59",
        "2025-06-25 23:00",
        "2025-06-26 17:00",
        "2025-06-26 22:00",
        TOMORROW,
    )
    result_df = report(
        reports.build_failure_details,
        *[failures(1, at, "insert into s.m")[0] for at in timestamps],
    )
    assert [
        urgency
        for _, urgency in collect_sorted_rows(result_df, "error_time", "urgency")
    ] == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_recurring_test_failures_use_14_day_lookback(report):
    timestamps = ("2025-06-11 23:59", "2025-06-12 00:00", "2025-06-26 23:59", TOMORROW)
    result_df = report(
        reports.recurring_test_failures,
        *[
            make_statements(1, at, DATA_TEST_SQL, rows_produced=1)[0]
            for at in timestamps
        ],
    )
    assert collect_sorted_rows(result_df) == [
        ("generic", "s.t", 2, 2, "2025-06-12", "2025-06-26", "MEDIUM")
    ]


def test_platform_kpis_are_scoped_to_business_date(report):
    timestamps = (
        "2025-06-09 23:59",
        "2025-06-10 00:00",
        "2025-06-10 23:59",
        "2025-06-11 00:00",
    )
    history = [
        failures(1, at, "create or replace table s.m", query_type="CREATE_TABLE")[0]
        for at in timestamps
    ]
    result_df = report(reports.platform_key_figures, *history, as_of=date(2025, 6, 10))
    assert collect_sorted_rows(result_df, "builds", "errors", "schema_changes_7d") == [
        (2, 2, 3)
    ]


def test_date_range_filter_applies_before_severity_is_assigned(report):
    history = [*failures(20), *failures(1, "2025-06-25 23:59"), *failures(1, TOMORROW)]
    date_range = dict.fromkeys(("since", "until"), date(2025, 6, 26))
    assert collect_sorted_rows(
        report(reports.user_error_rates, *history), "error_count", "error_level"
    ) == [(22, "MODERATE")]
    assert collect_sorted_rows(
        report(reports.user_error_rates, *history, **date_range),
        "error_count",
        "error_level",
    ) == [(20, "LOW")]
    assert collect_sorted_rows(
        report(reports.error_categories, *history[10:], **date_range),
        "error_count",
        "severity",
    ) == [(10, "LOW")]


def test_access_denial_remedy_uses_full_error_message(report):
    denials = failures(
        error_message=f"access denied {'.' * 300} insufficient privileges"
    )
    assert collect_sorted_rows(report(reports.access_denials, *denials), "remedy") == [
        ("GRANT",)
    ]


def test_table_activity_tracks_qualified_names_across_renames_and_drops(report):
    ddl_events = [
        ("05-01", "CREATE", "create table s.orders"),
        ("05-01", "CREATE", "create table dev.orders"),
        ("06-21", "DROP", "drop table dev.orders"),
        ("06-21", "RENAME", "alter table s.a rename to b"),
        ("06-22", "RENAME", "alter table S.B rename to t.c"),
        ("06-21", "DROP", "drop table s.again"),
        ("06-26", "CREATE", "create table s.again"),
        ("05-27", "CREATE", "create table s.young"),
        ("05-26", "CREATE", "create table s.old"),
        ("06-27", "DROP", "drop table s.old"),
    ]
    history = [
        make_statements(1, f"2025-{day} 10:00", text, query_type=f"{operation}_TABLE")[
            0
        ]
        for day, operation, text in ddl_events
    ]
    history += [
        builds(model, "2025-06-20 10:00", 1)[0] for model in ("orders", "a", "again")
    ]
    assert collect_sorted_rows(
        report(reports.table_activity, *history),
        "table_name",
        "days_inactive",
        "activity_status",
    ) == [
        ("s.again", 0, "ACTIVE"),
        ("s.old", 31, "ORPHAN"),
        ("s.orders", 6, "ACTIVE"),
        ("s.young", 30, "AGING"),
        ("t.c", 6, "ACTIVE"),
    ]


def test_task_chains_resolve_deep_roots_and_flag_cycles(report):
    predecessors = {f"t{n}": f"t{n - 1}" for n in range(1, 20)}
    predecessors |= {"a": "b", "b": "a", "tail": "a", "self": "self", "lone": None}
    runs = [
        make_build_run(task, task_name=task, after_task=predecessor)
        for task, predecessor in predecessors.items()
    ]
    actual = collect_sorted_rows(
        report(reports.task_chains, feeds={"build_runs": runs}).drop("predecessor_task")
    )
    cyclic_rows = [(task, None, None, True) for task in ("a", "b", "tail", "self")]
    assert set(actual) == {
        *[(f"t{n}", "t0", n, False) for n in range(1, 20)],
        *cyclic_rows,
        ("lone", "lone", 0, False),
    }


def test_cost_performance_alerts_do_not_fire_at_thresholds(report):
    history = [
        *make_statements(
            1, "2025-06-25 10:00", warehouse_name="half more", total_elapsed_time=1_000
        ),
        *make_statements(
            warehouse_name="half more",
            total_elapsed_time=3_000,
            queued_overload_time=10_000,
        ),
        *builds("five_dollars", "2025-06-26 10:00", *[300] * 20, rows_produced=30_001),
        *make_statements(
            1,
            "2025-06-01 10:00",
            warehouse_name="rest of the budget",
            total_elapsed_time=113_996_000,
        ),
    ]
    assert collect_sorted_rows(report(jobs.cost_performance_alerts, *history)) == []


def test_cost_performance_alerts_use_lower_severity_at_thresholds(report):
    history = [
        *make_statements(
            1, "2025-06-24 10:00", warehouse_name="doubled", total_elapsed_time=0
        ),
        statement(
            "long",
            warehouse_name="doubled",
            total_elapsed_time=600_000,
            queued_overload_time=30_000,
        ),
        *builds("ten_dollars", "2025-06-02 10:00", *[600] * 20, rows_produced=60_000),
        *make_statements(1, "2025-06-01 10:00", total_elapsed_time=167_400_000),
    ]
    assert collect_sorted_rows(report(jobs.cost_performance_alerts, *history)) == [
        ("cost_spike", "HIGH", 1, ["doubled"]),
        ("high_cost_model", "MEDIUM", 1, ["ten_dollars"]),
        ("inefficient_load", "MEDIUM", 1, ["ten_dollars"]),
        ("long_statement", "HIGH", 1, ["long"]),
        ("monthly_budget", "MEDIUM", 1, []),
        ("queue_time", "HIGH", 1, ["doubled"]),
        ("slow_model", "HIGH", 1, ["ten_dollars"]),
    ]


def test_queue_time_is_mean_of_per_minute_averages_regardless_of_status(report):
    history = [
        *make_statements(9, queued_overload_time=0),
        *failures(1, "2025-06-26 10:01", queued_overload_time=30_000),
    ]
    history += [
        make_statements(1, at, total_elapsed_time=3_240_000)[0]
        for at in ("2025-06-26 17:59", "2025-06-26 18:00", TOMORROW)
    ]
    assert collect_sorted_rows(report(reports.warehouse_alerts, *history)) == [
        ("HIGH_QUEUE_TIME", "W", "2025-06-26 10:00:00", 15.0, "MEDIUM"),
        ("HIGH_UTILIZATION", "W", "2025-06-26 18:00:00", 90.0, "HIGH"),
    ]


def test_repair_time_counts_toward_wait_time_but_not_severity(report):
    queue_times = {"queued_overload_time": 5_000, "queued_provisioning_time": 5_000}
    history = [
        statement(str(repair_ms), queued_repair_time=repair_ms, **queue_times)
        for repair_ms in (20_000, 90_000, None)
    ]
    result_df = report(
        reports.contention_alerts,
        *history,
        *make_statements(bytes_spilled_to_remote_storage=GIB),
    )
    assert collect_sorted_rows(result_df, "entity", "metric_value", "severity") == [
        ("90000", 100.0, "LOW")
    ]


def test_catalog_tables_are_orphaned_or_stale_after_30_days(report):
    last_altered = {
        "BUILT": None,
        "limit": "2025-05-27 00:00",
        "never": "2025-05-26 23:59",
        "unknown": None,
    }
    tables = [
        {"table_name": name, "last_altered": at, "table_type": "BASE TABLE"}
        for name, at in last_altered.items()
    ]
    history = [*builds("built", "2025-05-01 10:00", 1), *builds("never", TOMORROW, 1)]
    result_df = report(
        reports.orphan_table_alerts, *history, feeds={"table_inventory": tables}
    )
    assert collect_sorted_rows(
        result_df, "table_name", "days_inactive", "severity"
    ) == [("BUILT", 56, "LOW"), ("never", 31, "MEDIUM")]


def test_reliability_trend_compares_with_previous_day_and_week(report):
    def make_data_tests(day: int, passed: int, failed: int) -> list[dict]:
        at = f"2025-06-{day} 10:00"
        return [
            *make_statements(passed, at, DATA_TEST_SQL, rows_produced=0),
            *make_statements(failed, at, DATA_TEST_SQL, rows_produced=1),
        ]

    history = [
        *make_data_tests(10, 9, 1),
        *failures(1, "2025-06-12 10:00"),
        *make_data_tests(20, 47, 3),
        *make_data_tests(21, 1, 0),
    ]
    trend_df = report(reports.reliability_trend, *history)
    actual = collect_sorted_rows(
        trend_df, "log_date", "error_direction", "test_direction", "quality_gate"
    )
    assert [row[1:] for row in actual] == [
        ("STABLE", "STABLE", "ACCEPTABLE"),
        ("INCREASING", None, None),
        ("DECREASING", "STABLE", "ACCEPTABLE"),
        ("STABLE", "IMPROVING", "EXCELLENT"),
    ]


def test_error_patterns_are_classified_as_spike_frequent_or_recurring(report):
    counts_by_code = {"42x": (3, 0), "41001": (19, 1), "9": (20, 1), "rare": (1, 1)}
    history = [
        row
        for code, daily_counts in counts_by_code.items()
        for num_errors, at in zip(
            daily_counts, ("2025-06-26 10:00", "2025-06-19 00:00")
        )
        for row in failures(num_errors, at, error_code=code, error_message="Timeout")
    ]
    assert collect_sorted_rows(
        report(reports.error_code_patterns, *history),
        "code_category",
        "priority",
        "pattern_type",
    ) == [
        ("ACCESS_DENIED", "LOW", "SPIKE"),
        ("SYNTAX_ERROR", "MEDIUM", "RECURRING"),
        ("TIMEOUT", "HIGH", "FREQUENT"),
    ]


def test_retry_sequence_spans_full_builds_and_batch_tracking_keeps_first_entry(report):
    full_build = make_build_run("b", *[(f"m{n}", "SUCCESS") for n in range(10)])
    feeds = {
        "build_runs": [
            make_build_run("a", ("x", "FAIL"), ("B", "SUCCESS"), ("x", "SUCCESS")),
            full_build,
            make_build_run("c"),
        ]
    }
    restarts_df = report(reports.restart_history, feeds=feeds)
    assert collect_sorted_rows(
        restarts_df, "run_id", "run_type", "failed_models", "retry_sequence"
    ) == [
        ("a", "SELECTIVE_RETRY", "x", 1),
        ("b", "FULL_BUILD", None, 1),
        ("c", "SELECTIVE_RETRY", None, 2),
    ]
    batches_df = report(reports.batch_tracking, feeds=feeds).where("run_id = 'a'")
    assert collect_sorted_rows(batches_df, "model_name", "model_status") == [
        ("B", "SUCCESS"),
        ("x", "FAIL"),
    ]


def test_triage_computes_age_and_logs_urgent_alerts(report, warehouse):
    timestamps = ("2025-06-25 23:58", "2025-06-26 19:59", "2025-06-26 22:59", TOMORROW)
    history = [failures(1, at, "insert into s.m")[0] for at in timestamps]
    alerts_df = report(jobs.active_alert_triage, *history, target_dir=warehouse.folder)
    actual = collect_sorted_rows(alerts_df, "minutes_open", "age_status", "priority")
    assert actual == [
        (60, "RECENT", "P1"),
        (240, "OVER_1H", "P1"),
        (1441, "OVER_24H", "P1"),
    ]
    triage.log_alerts(alerts_df.limit(0), warehouse)
    logged_alerts = collect_sorted_rows(
        warehouse.read(triage.ALERT_LOG), "description", "is_acknowledged"
    )
    assert (
        logged_alerts == [("Failed 4 times in a week", False)] * 3
        and warehouse.table(triage.ALERT_LOG).last_version() == 1
    )


def test_weekly_summary_starts_on_monday_and_compares_only_consecutive_weeks(report):
    history = [
        *builds("a", "2025-06-02 10:00", 60),
        *builds("a", "2025-06-15 23:59", 90),
    ]
    history += [
        *builds("b", "2025-06-09 00:00", 30, execution_status="FAIL"),
        *builds("a", "2025-06-23 10:00", 60),
    ]
    result_df = report(reports.weekly_execution_summary, *history)
    assert collect_sorted_rows(
        result_df, "week_start", "models", "minutes", "failures", "minutes_change_pct"
    ) == [
        ("2025-06-02", 1, 1.0, 0, None),
        ("2025-06-09", 2, 2.0, 1, 100.0),
        ("2025-06-23", 1, 1.0, 0, None),
    ]


def test_executions_by_hour_aggregates_successful_builds_across_days(report):
    history = [
        *builds("a", "2025-06-25 10:00", 30),
        *builds("b", "2025-06-26 10:59", 90),
    ]
    history += [
        *builds("a", "2025-06-26 11:00", 6),
        *builds("b", "2025-06-26 11:00", 99, execution_status="FAIL"),
    ]
    assert collect_sorted_rows(report(reports.executions_by_hour, *history)) == [
        (10, 2, 2, 60.0, 2.0),
        (11, 1, 1, 6.0, 0.1),
    ]


def test_sla_breach_and_critical_thresholds_are_exclusive(report):
    result_df = report(
        reports.build_sla_compliance,
        *builds("m", "2025-06-26 10:00", 300, 450, 600, 750),
    )
    assert collect_sorted_rows(result_df) == [("2025-06-26", 4, 3, 1, 25.0, 100.0)]


def test_costliest_models_break_ties_by_name_and_report_share_of_total_cost(report):
    durations = {"c": 1_200, "b": 1_200, "a": 2_400}
    history = [
        row
        for model, seconds in durations.items()
        for row in builds(model, "2025-06-26 10:00", seconds)
    ]
    actual = collect_sorted_rows(
        report(reports.costliest_models, *history, count=2),
        "model_name",
        "cost_usd",
        "cumulative_pct",
    )
    assert actual == [("a", 2.0, 50.0), ("b", 1.0, 75.0)]


def test_model_is_degrading_or_slow_only_above_thresholds(report):
    latest_durations = {"rising": 4, "trend_limit": 3, "slow": 301, "speed_limit": 300}
    history = [
        row
        for model, seconds in latest_durations.items()
        for row in builds(model, "2025-06-26 10:00", seconds)
    ]
    history += [
        *builds("rising", "2025-06-25 10:00", 1),
        *builds("trend_limit", "2025-06-25 10:00", 1),
    ]
    actual = dict(
        collect_sorted_rows(
            report(reports.model_health, *history), "model_name", "health"
        )
    )
    assert actual == {
        "rising": "DEGRADING",
        "trend_limit": "HEALTHY",
        "slow": "SLOW",
        "speed_limit": "NORMAL",
    }


def test_errored_data_test_lowers_pass_rate(report):
    history = [
        *make_statements(2, text=DATA_TEST_SQL, rows_produced=0),
        *make_statements(text=DATA_TEST_SQL, rows_produced=1),
        *failures(text=DATA_TEST_SQL),
    ]
    actual = collect_sorted_rows(
        report(reports.data_test_summary, *history),
        "total_tests",
        "failed",
        "errored",
        "pass_rate_pct",
    )
    assert actual == [(4, 1, 1, 50.0)]


def test_wasted_compute_is_priced_by_warehouse_size(report):
    failure_columns = {"total_elapsed_time": 900_000, "error_message": "Syntax error"}
    history = [
        *failures(warehouse_size="Medium", **failure_columns),
        *failures(**failure_columns),
        *make_statements(total_elapsed_time=900_000),
    ]
    actual = collect_sorted_rows(
        report(reports.error_cost_daily, *history),
        "error_category",
        "wasted_hours",
        "wasted_cost_usd",
    )
    assert actual == [("SYNTAX_ERROR", 0.5, 3.75)]


def test_role_is_low_activity_after_one_day_and_inactive_after_one_week(report):
    last_used = {
        "a": "2025-06-25 23:00",
        "b": "2025-06-25 22:59",
        "c": "2025-06-19 23:00",
        "d": "2025-06-19 22:59",
    }
    history = [
        row
        for role, at in last_used.items()
        for row in make_statements(at=at, role_name=role)
    ]
    actual = dict(
        collect_sorted_rows(
            report(reports.role_usage, *history), "role_name", "activity_status"
        )
    )
    assert actual == {
        "a": "ACTIVE",
        "b": "LOW_ACTIVITY",
        "c": "LOW_ACTIVITY",
        "d": "INACTIVE",
    }


def test_cost_at_two_stddevs_is_not_a_spike_and_month_to_date_resets(report):
    days = ("2025-05-30", "2025-05-31", "2025-06-01", "2025-06-02")
    history = [
        row
        for hours, day in enumerate(days, 1)
        for row in make_statements(at=day, total_elapsed_time=hours * 3_600_000)
    ]
    actual = collect_sorted_rows(
        report(reports.platform_cost_daily, *history),
        "cost_usd",
        "month_to_date_usd",
        "is_spike",
    )
    assert actual == [
        (3.0, 3.0, False),
        (6.0, 9.0, False),
        (9.0, 9.0, True),
        (12.0, 21.0, False),
    ]


def test_warehouse_sizing_load_and_queue_thresholds_are_exclusive(report):
    hourly_loads = {
        "congested": (101, 5_001),
        "few": (100, 5_001),
        "quick": (101, 5_000),
        "idle": (9, 0),
        "used": (10, 0),
    }
    history = [
        row
        for name, (n, ms) in hourly_loads.items()
        for row in make_statements(n, warehouse_name=name, queued_overload_time=ms)
    ]
    actual = dict(
        collect_sorted_rows(
            report(reports.warehouse_sizing, *history), "warehouse_name", "advice"
        )
    )
    assert actual == {
        "congested": "SCALE_UP",
        "few": "KEEP",
        "quick": "KEEP",
        "idle": "SCALE_DOWN",
        "used": "KEEP",
    }


def test_blocked_statements_filter_per_queue_and_assign_severity_by_total_wait(report):
    history = make_statements(
        queued_overload_time=5_000, queued_provisioning_time=5_000
    )
    history += make_statements(
        queued_overload_time=4_000,
        queued_provisioning_time=7_000,
        total_elapsed_time=22_000,
    )
    history += make_statements(queued_repair_time=60_000, total_elapsed_time=60_000)
    actual = collect_sorted_rows(
        report(reports.blocked_statements, *history),
        "wait_seconds",
        "wait_pct",
        "wait_type",
        "severity",
    )
    assert actual == [
        (11.0, 50.0, "PROVISIONING", "MEDIUM"),
        (60.0, 100.0, "REPAIR", "HIGH"),
    ]


def test_lock_waits_over_five_seconds_report_affected_table(report):
    sql_by_wait_ms = {
        5_000: "update brief set x = 1",
        30_000: "delete from wanted",
        30_001: "select 1",
    }
    history = [
        row
        for ms, text in sql_by_wait_ms.items()
        for row in make_statements(text=text, transaction_blocked_time=ms)
    ]
    actual = dict(
        collect_sorted_rows(
            report(reports.lock_waits, *history), "affected_table", "severity"
        )
    )
    assert actual == {"wanted": "MEDIUM", "Unknown": "HIGH"}


def test_run_summary_excludes_unfinished_runs_from_outcomes_and_deduplicates_entries(
    report,
):
    runs = [
        make_build_run(
            "good", ("a", "SUCCESS"), ("a", "SUCCESS"), run_ended_at="2025-06-26 01:01"
        ),
        make_build_run(
            "bad", ("a", "ERROR"), ("b", "SKIPPED"), run_ended_at="2025-06-26 01:02"
        ),
        make_build_run("unfinished", ("a", "FAIL"), run_ended_at=None),
    ]
    result_df = report(reports.daily_run_summary, feeds={"build_runs": runs})
    assert collect_sorted_rows(result_df) == [("2025-06-26", 3, 1, 1, 4, 2, 90.0)]


def test_recovery_requires_later_success_in_same_project(report):
    runs = [
        make_build_run("failed", ("a", "FAIL")),
        make_build_run(
            "elsewhere", ("a", "SUCCESS"), at="2025-06-26 01:30", project_name="other"
        ),
        make_build_run("mended", ("a", "SUCCESS"), at="2025-06-26 03:00"),
        make_build_run("still_failed", ("a", "ERROR"), at="2025-06-26 04:00"),
    ]
    result_df = report(reports.run_recovery, feeds={"build_runs": runs})
    assert collect_sorted_rows(result_df, "run_id", "minutes_to_recover") == [
        ("failed", 120),
        ("still_failed", None),
    ]


@pytest.mark.parametrize(
    "function", [reports.model_run_history, reports.load_pattern_efficiency]
)
def test_failed_builds_lower_success_rate_but_not_throughput(report, function):
    start = datetime(2025, 6, 26)
    successful_build, failed_build = (
        {
            "status": status,
            "started_at": start,
            "ended_at": start + timedelta(seconds=seconds),
            "rows_affected": 100,
        }
        for status, seconds in (("SUCCESS", 4), ("FAIL", 60))
    )
    runs = [
        make_build_run("logged_twice", models=[successful_build, successful_build]),
        make_build_run("failed", models=[failed_build]),
    ]
    result_df = report(function, feeds={"build_runs": runs})
    assert collect_sorted_rows(
        result_df, "total_builds", "success_rate_pct", "rows_per_second"
    ) == [(2, 50.0, 25.0)]


def test_task_duration_and_lag_are_measured_from_scheduled_time(report):
    timestamps = {
        "scheduled_time": "2025-06-26 00:59",
        "run_ended_at": "2025-06-26 01:02",
    }
    runs = [
        make_build_run("by_hand"),
        make_build_run("nightly", ("a", "FAIL"), task_name="t", **timestamps),
    ]
    result_df = report(reports.task_run_history, feeds={"build_runs": runs})
    assert collect_sorted_rows(
        result_df, "run_id", "run_status", "duration_seconds", "lag_seconds"
    ) == [("nightly", "FAILED", 180, 60)]


def test_daily_health_is_worst_of_build_and_test_health(report):
    history = [
        *make_statements(19, "2025-06-23", DATA_TEST_SQL, rows_produced=0),
        *make_statements(1, "2025-06-23", DATA_TEST_SQL, rows_produced=1),
    ]
    history += [
        *make_statements(9, "2025-06-24", DATA_TEST_SQL, rows_produced=0),
        *make_statements(1, "2025-06-24", DATA_TEST_SQL, rows_produced=1),
    ]
    history += [
        *failures(3, "2025-06-25", "insert into s.m"),
        *failures(4, "2025-06-26", "insert into s.m"),
    ]
    actual = collect_sorted_rows(
        report(reports.platform_daily_health, *history), "report_date", "day_health"
    )
    assert [health for _, health in actual] == [
        "EXCELLENT",
        "GOOD",
        "WARNING",
        "NEEDS_ATTENTION",
    ]


def test_login_summary_flags_six_failures_as_high_and_ignores_duplicates(report):
    attempts = [*[("five", False)] * 5, *[("six", False)] * 6, ("none", True)]
    logins = [
        {
            "login_id": login_id,
            "login_time": "2025-06-26 10:00",
            "user_name": user,
            "is_success": is_success,
        }
        for login_id, (user, is_success) in enumerate(attempts)
    ]
    result_df = report(
        reports.login_summary, feeds={"login_history": [*logins, logins[0]]}
    )
    statuses = dict(collect_sorted_rows(result_df, "failed_logins", "login_status"))
    assert statuses == {0: "ALL_SUCCESSFUL", 5: "HAS_FAILURES", 6: "HIGH_FAILURES"}


def test_storage_growth_uses_previous_non_null_reading_and_deduplicates_volumes(report):
    readings = [
        (20, 1, GIB),
        (20, 1, GIB),
        (20, 2, GIB),
        (21, 1, None),
        (22, 1, 6 * GIB),
        (23, 1, 5 * GIB),
    ]
    rows = [
        {"usage_date": f"2025-06-{day}", "volume_id": volume, "size_bytes": size}
        for day, volume, size in readings
    ]
    result_df = report(reports.storage_growth_daily, feeds={"storage_daily": rows})
    assert collect_sorted_rows(
        result_df, "usage_date", "size_gb", "growth_gb", "growth_7day_avg_gb"
    ) == [
        ("2025-06-20", 2.0, None, None),
        ("2025-06-22", 6.0, 4.0, 4.0),
        ("2025-06-23", 5.0, -1.0, 1.5),
    ]


def test_size_tier_upper_bounds_are_inclusive(report):
    tables = [
        {"size_bytes": size}
        for size in (None, 100 * 2**20, GIB, GIB + 1, 10 * GIB, 10 * GIB + 1)
    ]
    result_df = report(reports.storage_size_tiers, feeds={"table_inventory": tables})
    assert dict(collect_sorted_rows(result_df, "size_tier", "table_count")) == {
        "TINY": 2,
        "SMALL": 1,
        "MEDIUM": 2,
        "LARGE": 1,
    }


def test_change_stream_is_stale_by_flag_or_timestamp_and_expiring_in_final_24_hours(
    report,
):
    streams = [
        {"stream_id": 1, "stale_after": "2025-06-26 23:00", "is_stale": False},
        {"stream_id": 2, "stale_after": "2025-07-26 00:00", "is_stale": True},
        {"stream_id": 3, "stale_after": "2025-06-27 22:59"},
        {"stream_id": 4, "stale_after": "2025-06-27 23:00"},
        {"stream_id": 5},
        {"stream_id": 6, "is_stale": True, "deleted_at": "2025-06-01 00:00"},
    ]
    result_df = report(
        reports.change_stream_staleness, feeds={"change_streams": streams}
    )
    statuses = dict(collect_sorted_rows(result_df, "stream_id", "stream_status"))
    assert statuses == {
        1: "STALE",
        2: "STALE",
        3: "EXPIRING",
        4: "HEALTHY",
        5: "UNKNOWN",
    }
