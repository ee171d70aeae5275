"""The statements, messages and log files in these tests are synthetic, and some are intentionally malformed."""

from datetime import date

import pytest

from tallyhouse.functions.numbers import GIB
from tallyhouse.plans.monitoring import (
    access,
    capacity,
    coverage,
    lineage,
    log_files,
    performance,
    runs,
    slowdowns,
    statements,
    storage,
)
from tallyhouse.plans.monitoring.jobs import monitoring_mart_refresh
from tests.making import feed, make_df, collect_sorted_rows, statement

TODAY = date(2025, 6, 26)
RUN_A, RUN_B = "a" * 36, "b" * 36


def make_query_history(*query_texts: str | None, **overrides):
    return feed(
        "query_history",
        *[
            statement(f"{n:02}", text, **overrides)
            for n, text in enumerate(query_texts)
        ],
    )


def collect_by_query_id(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(df, "query_id", *columns)]


def header(run_id: str) -> str:
    return f"{'=' * 30} 06:00:00.1 | {run_id} {'=' * 30}"


def test_model_builds_are_extracted_from_anywhere_in_query_text():
    builds = {
        "CREATE\nOR REPLACE transient TABLE\tDb.S.Orders as select 1": (
            "Db.S.Orders",
            "orders",
        ),
        "/*" + "x" * 100_000 + "*/ merge into s.late using y": ("s.late", "late"),
        "insert into s.first select * from timetable second": ("second", "second"),
        'create or replace view "quoted"': (None, None),
        "insert into s. values (1)": ("s.", None),
        "delete from s.t": (None, None),
    }
    non_builds = ("create table s.t", "into insert", "İnsert into s.t", "", None)
    assert collect_by_query_id(
        statements.extract_model_builds(make_query_history(*builds, *non_builds)),
        "node_id",
        "model_name",
    ) == list(builds.values())


def test_direct_sources_match_whole_keywords_and_qualified_names_excluding_self_references():
    text = "insert into s.m select valid_from s.no FROM\nS.A join b.a join plain from join s.b join s.m join s."
    result = lineage.direct_sources(
        statements.extract_model_builds(make_query_history(text, text))
    )
    assert collect_sorted_rows(
        result, "source_name", "statement_count", "source_count"
    ) == [("a", 2, 2), ("b", 2, 2)]


def test_coverage_counts_data_test_once_per_model_matching_table_name_substring():
    build_queries = [
        f"insert into s.{name}"
        for name in ("ab", "ab_ab", "b_a", "core", "a_b", "ab_ab_long")
    ]
    history = make_query_history(
        *build_queries,
        "select count(*) from CORE.ab_ab where x is not null",
        "select 1 from ab /* data_test */",
    )
    result = coverage.model_coverage(
        statements.extract_model_builds(history), statements.extract_data_tests(history)
    )
    expected = {"ab": 1, "ab_ab": 1, "b_a": 1, "core": 1, "a_b": 0, "ab_ab_long": 0}
    assert dict(collect_sorted_rows(result, "model_name", "test_count")) == expected


def test_coverage_matches_model_at_end_of_long_table_name():
    history = make_query_history(
        "insert into s.needle", f"select 1 from s.{'x' * 100_000}needle /* data_test */"
    )
    result = coverage.model_coverage(
        statements.extract_model_builds(history), statements.extract_data_tests(history)
    )
    assert collect_sorted_rows(result, "model_name", "test_count") == [("needle", 1)]


def test_errors_use_first_matching_category():
    cases = {
        "SYNTAX ERROR: out of memory": ("SYNTAX_ERROR", "Unknown"),
        "exceeded its\ntime": ("TIMEOUT", "Unknown"),
        "time was exceeded": ("OTHER", "Unknown"),
        "Object '' or object\n'My Table' broke the forecast": (
            "TYPE_CONVERSION",
            "My Table",
        ),
        None: ("OTHER", "Unknown"),
    }
    failed_queries = [
        statement(str(n), None, execution_status="FAIL", error_message=text)
        for n, text in enumerate(cases)
    ]
    errors = statements.errors(feed("query_history", *failed_queries))
    assert collect_by_query_id(errors, "error_category", "affected_object") == list(
        cases.values()
    )


def test_known_error_code_takes_precedence_over_message():
    failed_queries = [
        statement(
            code, execution_status="FAIL", error_code=code, error_message="timeout"
        )
        for code in "12"
    ]
    errors = statements.errors(
        feed("query_history", *failed_queries), {"2%": "ACCESS_DENIED"}
    )
    assert collect_by_query_id(errors, "error_category") == [
        ("TIMEOUT",),
        ("ACCESS_DENIED",),
    ]


def test_scaling_events_are_counted_by_type_and_reason():
    event_types = [
        ("SCALE_UP", "QUERY_QUEUED"),
        ("SCALE_UP", "USER"),
        ("SUSPEND", None),
        (None, None),
    ]
    schema = "warehouse_name string, event_time timestamp_ntz, event_name string, event_reason string"
    events = make_df(
        schema, *[("W", "2025-06-26 10:00", *event_type) for event_type in event_types]
    )
    assert collect_sorted_rows(capacity.aggregate_daily_scaling(events)) == [
        ("W", "2025-06-26", 2, 0, 1, 0, 1)
    ]


def test_schema_changes_skip_if_exists_clause():
    cases = {
        "alter table IF\nEXISTS s.T drop\ncolumn c": ("s.T", "HIGH"),
        "alter table iffy add column c": ("iffy", "MEDIUM"),
        None: ("UNKNOWN", "MEDIUM"),
    }
    result = statements.schema_changes(
        make_query_history(*cases, query_type="ALTER_TABLE")
    )
    assert collect_by_query_id(result, "affected_object", "severity") == list(
        cases.values()
    )


def test_builds_with_same_start_time_have_equal_remaining_count():
    start_times = [
        "2025-06-26 10:00:00.9",
        "2025-06-26 10:00:01.1",
        "2025-06-26 10:00:01.1",
        "2025-06-27 00:00",
    ]
    history = feed(
        "query_history",
        *[
            statement(str(n), "insert into s.t", start)
            for n, start in enumerate(start_times)
        ],
    )
    timeline = performance.timeline(statements.extract_model_builds(history))
    result = collect_by_query_id(
        timeline, "execution_order", "start_offset_seconds", "builds_remaining"
    )
    assert result == [(1, 0, 3), (2, 1, 2), (3, 1, 2), (1, 0, 1)]


def test_build_exactly_20_percent_slower_is_not_a_regression():
    durations_by_start = {
        "2025-06-19 00:00": (3000, 3000),
        "2025-06-19 00:01": (1, 1),
        "2025-06-25 00:00": (3600, 3601),
    }
    queries = [
        statement(
            f"{model}{start}",
            f"insert into s.{model}",
            start,
            total_elapsed_time=elapsed,
        )
        for start, durations in durations_by_start.items()
        for model, elapsed in zip(("on_the_limit", "beyond_it"), durations)
    ]
    regressions = slowdowns.regressions(
        statements.extract_model_builds(feed("query_history", *queries)), TODAY
    )
    assert collect_sorted_rows(
        regressions, "model_name", "baseline_stddev", "severity"
    ) == [("beyond_it", None, "LOW")]


@pytest.fixture
def logs():
    full_section = f"{header(RUN_A)}\n[WARN ] ü\nsaw {header(RUN_B)}\n[Error] boom\r\n[error  ] no\ntarget='prod' \n\n"
    return make_df(
        "log_name string, log_text string",
        ("both", f"preamble [error]\n{full_section}{header(RUN_B)}"),
        ("cut off", full_section[:130]),
        ("carriage return", f"{header('c' * 36)}\r\ntext"),
        ("blank", " \n"),
        ("absent", None),
    )


def test_archive_deduplicates_runs_keeping_longest_section(logs, warehouse):
    columns = (
        "run_id",
        "line_count",
        "error_count",
        "warning_count",
        "first_error",
        "environment",
        "log_status",
    )
    for _ in range(2):
        assert collect_sorted_rows(log_files.archive(logs, warehouse), *columns) == [
            (RUN_A, 6, 1, 1, "[Error] boom\r", "prod", "FAILED"),
            (RUN_B, 1, 0, 0, None, "unknown", "SUCCESS"),
        ]
    unreadable_logs = collect_sorted_rows(warehouse.read(log_files.UNREADABLE))
    assert unreadable_logs == [
        ("absent", "EMPTY"),
        ("blank", "EMPTY"),
        ("carriage return", "NO_HEADER"),
    ]


def test_latest_mode_returns_last_section_of_each_file(spark, tmp_path):
    (tmp_path / "build.log").write_text(f"{header(RUN_A)}\nold\n{header(RUN_B)}\nnew\n")
    latest = log_files.split_log_sections(
        log_files.read_log_folder(spark, str(tmp_path)), "LATEST"
    )
    assert collect_sorted_rows(latest) == [(RUN_B, f"{header(RUN_B)}\nnew")]


def run(
    project: str,
    run_id: str,
    entries: list | None,
    started: str = "2025-06-26 06:00",
    **overrides,
) -> dict:
    models = entries and [
        entry and {"model_name": entry[0], "status": entry[1]} for entry in entries
    ]
    timestamps = {"run_started_at": started, "run_ended_at": "2025-06-26 07:00"}
    return (
        {"project_name": project, "run_id": run_id, "models": models}
        | timestamps
        | overrides
    )


def test_summarize_runs_handles_duplicate_and_null_model_entries():
    entries = [
        ("a", "SUCCESS"),
        ("a", "SUCCESS"),
        ("a", "ERROR"),
        None,
        (None, None),
        (None, None),
    ]
    build_runs = feed(
        "build_runs",
        run("p", "1", entries),
        run("p", "2", None),
        run("p", "3", [], run_ended_at=None),
    )
    assert collect_sorted_rows(
        runs.summarize_runs(build_runs),
        "run_id",
        "run_status",
        "models_run",
        "models_failed",
    ) == [
        ("1", "ERROR", 3, 1),
        ("2", "SUCCESS", 0, 0),
        ("3", "RUNNING", 0, 0),
    ]


def test_latest_run_is_retried_only_if_named_model_failed_today():
    build_runs = feed(
        "build_runs",
        run("fresh", "1", [("x", "SUCCESS")]),
        run(
            "fresh",
            "2",
            [("b", "FAIL"), ("B", "ERROR"), ("b", "FAIL"), ("c", "SKIPPED")],
        ),
        run("nameless", "3", [(None, "FAIL")]),
        run("old", "4", [("b", "FAIL")], started="2025-06-25 23:59"),
    )
    selectors = collect_sorted_rows(
        runs.plan_next_builds(runs.get_latest_runs(build_runs, TODAY)),
        "project_name",
        "selector",
    )
    assert selectors == [("fresh", "B+ b+"), ("nameless", None), ("old", None)]


def test_assign_warehouses_uses_effective_rule_with_lowest_priority_value():
    def make_rule(code: str, priority: int | None, **overrides) -> dict:
        defaults = {
            "ref_kind": "COMPUTE_RULE",
            "source_system": "GLOBAL",
            "is_active": True,
        }
        return (
            defaults
            | {"ref_code": code, "priority": priority, "warehouse_name": code.upper()}
            | overrides
        )

    rules = feed(
        "reference_data",
        make_rule("p", None),
        make_rule("a", 9),
        make_rule("b", 1, effective_to="2025-06-25"),
    )
    build_runs = feed(
        "build_runs",
        run("p", "1", [("a", None), ("b", None)]),
        run("q", "2", [("b", None)]),
    )
    assignments = collect_sorted_rows(
        runs.assign_warehouses(build_runs, rules, TODAY),
        "project_name",
        "model_name",
        "warehouse_name",
    )
    assert assignments == [("p", "a", "A"), ("p", "b", "P"), ("q", "b", "WH_FALLBACK")]


def test_failed_logins_are_counted_per_user_and_address_including_nulls():
    # These login attempts are synthetic test data.
    attempts = (
        [(None, f"host{n}") for n in range(6)]
        + [(f"user{n}", None) for n in range(11)]
        + [("lone", "home")]
    )
    logins = [
        {
            "user_name": user,
            "client_address": address,
            "login_time": "2025-06-26 10:00",
            "is_success": is_success,
        }
        for user, address in attempts
        for is_success in (False, True)
    ]
    threats = (
        access.detect_login_threats(feed("login_history", *logins))
        .groupBy("threat_indicator")
        .count()
    )
    assert collect_sorted_rows(threats) == [
        ("ADDRESS_ATTACK", 11),
        ("MULTIPLE_FAILURES", 6),
        ("SINGLE_FAILURE", 1),
    ]
    daily_logins = collect_sorted_rows(
        access.aggregate_daily_logins(feed("login_history", *logins))
    )
    assert daily_logins[-1] == ("2025-06-26", None, 12, 6, 50.0, 6, "HIGH_FAILURES")


def test_equal_size_tables_have_same_rank_but_different_cumulative_pct():
    sizes = {"b": 25, "a": 25, "large": 40, "small": 10, "view": None}
    inventory = make_df(
        "table_name string, size_bytes bigint, last_built timestamp_ntz", *sizes.items()
    )
    ranked = collect_sorted_rows(
        storage.size_pareto(inventory, TODAY),
        "size_rank",
        "table_name",
        "cumulative_pct",
    )
    assert ranked == [
        (1, "large", 40.0),
        (2, "a", 65.0),
        (2, "b", 90.0),
        (4, "small", 100.0),
    ]


def test_storage_forecast_uses_only_recent_growth():
    sizes = {
        "2025-01-01": 0,
        "2025-05-26": 100,
        "2025-05-27": 101,
        "2025-05-28": 104,
        "2025-06-27": 999,
    }
    usage_rows = [
        {"database_name": "db", "usage_date": day, "size_bytes": gb * GIB}
        for day, gb in sizes.items()
    ]
    forecast = storage.forecast_storage(feed("storage_daily", *usage_rows), TODAY)
    assert collect_sorted_rows(
        forecast, "current_gb", "forecast_30d_gb", "growth_status"
    ) == [(104.0, 164.0, "RAPID")]
