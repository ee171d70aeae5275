import json
from datetime import datetime, timedelta

import pytest

from tallyhouse.functions.numbers import GIB
from tallyhouse.operators.alerts import AlertHistory, Watch, summarize_resolutions
from tallyhouse.plans.monitoring import infrastructure
from tests.making import make_df, collect_sorted_rows, make_source_feeds, statement

NOW = datetime(2025, 6, 26, 23)


@pytest.fixture
def rules():
    monitor = Watch(
        "COST",
        make_df(
            "name string, usd int", ("b", 11), ("a", 6), ("a", 7), (None, 6), ("c", 5)
        ),
        "name",
    )
    return [
        monitor.above("noticeable", "usd", {"MEDIUM": 10}, "Noticeable"),
        monitor.above("dear", "usd", {"HIGH": 10, "MEDIUM": 5}, "Too dear"),
        monitor.above("ruinous", "usd", {"CRITICAL": 100}, "Ruinous"),
    ]


def test_triggered_rule_is_recorded_once_with_highest_severity_and_details(
    warehouse, rules
):
    history = AlertHistory(warehouse)
    history.record(rules, NOW)
    alerts_df = history.with_affected_objects(history.record(rules, NOW))
    assert collect_sorted_rows(history.subjects.read(), "subject", "hit_count") == [
        ("a", 2),
        ("b", 1),
        ("b", 1),
        (None, 1),
    ]
    assert collect_sorted_rows(
        alerts_df, "alert_name", "severity", "hit_count", "affected_objects", "status"
    ) == [
        ("dear", "HIGH", 4, ["a", "b"], "OPEN"),
        ("noticeable", "MEDIUM", 1, ["b"], "OPEN"),
    ]
    most_severe = history.unresolved().first()
    assert most_severe.message == "Too dear (4 found)"
    assert json.loads(most_severe.condition_value) == {
        "hit_count": 4,
        "measure": "usd",
        "min": 6,
        "max": 11,
    }
    assert json.loads(most_severe.threshold_value) == {"HIGH": 10, "MEDIUM": 5}


def test_alerts_are_acknowledged_and_resolved(warehouse, rules):
    history = AlertHistory(warehouse)
    alert_ids = dict(
        collect_sorted_rows(history.record(rules, NOW), "alert_name", "alert_id")
    )
    history.acknowledge(alert_ids["noticeable"], "on call", NOW)
    history.resolve(alert_ids["dear"], NOW + timedelta(minutes=45))
    assert collect_sorted_rows(history.unresolved(), "alert_name", "status") == [
        ("noticeable", "ACKNOWLEDGED")
    ]
    assert collect_sorted_rows(
        summarize_resolutions(history.table.read(), "category")
    ) == [("COST", 2, 1, 1, 50.0, 45.0, 45)]
    with pytest.raises(KeyError):
        history.resolve("no such alert", NOW)


def test_every_infrastructure_rule_triggers_on_its_condition(tmp_path, warehouse):
    def make_queries(count: int, name: str, at: str, **overrides) -> list[dict]:
        return [
            statement(
                f"{name}{n}", at=at, warehouse_name=name, user_name=name, **overrides
            )
            for n in range(count)
        ]

    queue_times = {
        "queued_overload_time": 61_000,
        "queued_provisioning_time": 0,
        "queued_repair_time": 0,
    }
    failed_login = {
        "user_name": "guess",
        "is_success": False,
        "login_time": "2025-06-26 09:00",
    }
    failing_run = {
        "project_name": "p",
        "task_name": "nightly",
        "models": [{"model_name": "m", "status": "FAIL"}],
    }
    failing_run |= {
        "scheduled_time": "2025-06-26 01:00",
        "run_started_at": "2025-06-26 01:00",
    }
    feeds = make_source_feeds(
        tmp_path,
        query_history=[
            *make_queries(
                1,
                "busy",
                "2025-06-26 20:00",
                total_elapsed_time=3_000_000,
                **queue_times,
            ),
            *make_queries(51, "burst", "2025-06-26 03:00"),
            *make_queries(
                1, "spill", "2025-06-26 12:00", bytes_spilled_to_remote_storage=2 * GIB
            ),
            *make_queries(
                1,
                "lock",
                "2025-06-26 12:00",
                query_text="update s.t set a = 1",
                transaction_blocked_time=31_000,
            ),
            *make_queries(1, "dropper", "2025-06-21 12:00", query_type="DROP_TABLE"),
            *make_queries(
                1,
                "long ago",
                "2025-06-01 12:00",
                query_type="DROP_TABLE",
                queued_overload_time=99_000,
            ),
            *make_queries(
                51,
                "tomorrow",
                "2025-06-27 00:00",
                query_type="DROP_TABLE",
                **queue_times,
            ),
        ],
        # The login records are synthetic.
        login_history=[failed_login | {"login_id": n % 4} for n in range(8)],
        table_inventory=[
            {"table_name": "huge", "size_bytes": 51 * GIB, "table_type": "BASE TABLE"},
            {"table_name": "ok", "size_bytes": 10 * GIB, "table_type": "BASE TABLE"},
        ],
        storage_daily=[
            {"database_name": "db", "usage_date": "2025-06-25", "size_bytes": 0},
            {"database_name": "db", "usage_date": "2025-06-26", "size_bytes": 13 * GIB},
        ],
        change_streams=[
            {"stream_name": "lost", "is_stale": True},
            {"stream_name": "soon", "stale_after": "2025-06-27 22:59"},
            {"stream_name": "safe", "stale_after": "2025-06-27 23:00"},
        ],
        build_runs=[failing_run | {"run_id": "r", "run_ended_at": "2025-06-26 01:06"}],
    )
    alerts_df = infrastructure.publish(feeds, warehouse, NOW.date())
    assert [(a.severity, a.alert_name, a.subject) for a in alerts_df.collect()] == [
        ("CRITICAL", "LONG_WAIT_TIME", "busy0"),
        ("CRITICAL", "REMOTE_SPILL", "spill"),
        ("CRITICAL", "DESTRUCTIVE_OPERATION", "dropper"),
        ("CRITICAL", "RAPID_GROWTH", "db"),
        ("CRITICAL", "STALE_STREAM", "lost"),
        ("CRITICAL", "HIGH_QUEUE_TIME", "busy"),
        ("HIGH", "HIGH_CONCURRENCY", "burst"),
        ("HIGH", "LOCK_CONTENTION", "s.t"),
        ("HIGH", "LARGE_TABLE", "huge"),
        ("HIGH", "STREAM_WARNING", "soon"),
        ("HIGH", "HIGH_UTILIZATION", "busy"),
        ("MEDIUM", "MULTIPLE_FAILED_LOGINS", "guess"),
        ("MEDIUM", "OFF_HOURS_ACCESS", "burst"),
        ("MEDIUM", "HIGH_COST_PROJECTION", "db"),
        ("MEDIUM", "SLOW_TASK", "nightly"),
        ("MEDIUM", "TASK_FAILURE", "nightly"),
        ("LOW", "LOW_UTILIZATION", "burst"),
    ]
    assert ("TASK", 1, 1, 2, 0, "CRITICAL", "CRITICAL") in collect_sorted_rows(
        warehouse.read(infrastructure.SCORECARD)
    )


def test_scorecard_is_healthy_when_no_alerts_trigger(tmp_path, warehouse):
    feeds = make_source_feeds(tmp_path, query_history=[statement("q")])
    assert infrastructure.publish(feeds, warehouse, NOW.date()).isEmpty()
    assert (
        collect_sorted_rows(warehouse.read(infrastructure.SCORECARD), "overall_status")
        == [("HEALTHY",)] * 5
    )
