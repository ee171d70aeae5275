import random
from datetime import datetime, timedelta
from functools import cache
from itertools import product

from tallyhouse.operators.schedules import compute_critical_paths
from tallyhouse.plans.monitoring import lineage
from tests.making import feed, make_df, collect_sorted_rows

TASKS = "graph string, task string, duration long"
LINKS = "graph string, task string, needs string"


def reference_schedule(
    graph_id: str, durations: dict[str, int], edges: list[tuple[str, str]]
) -> list[tuple]:
    edges = {
        (task, upstream)
        for task, upstream in edges
        if task != upstream and durations.keys() >= {task, upstream}
    }
    reachable = set(edges)
    for via, task, upstream in product(durations, repeat=3):
        if {(task, via), (via, upstream)} <= reachable:
            reachable.add((task, upstream))

    @cache
    def get_longest_path(task: str, direction: int) -> int:
        neighbors = [
            edge[1 - direction]
            for edge in edges
            if edge[direction] == task and edge[::-1] not in reachable
        ]
        return max(
            (
                get_longest_path(neighbor, direction) + durations[neighbor]
                for neighbor in neighbors
            ),
            default=0,
        )

    critical_path = max(
        get_longest_path(task, 0) + duration for task, duration in durations.items()
    )
    slack = {
        task: critical_path
        - get_longest_path(task, 0)
        - duration
        - get_longest_path(task, 1)
        for task, duration in durations.items()
    }
    return [
        (
            graph_id,
            t,
            duration,
            (t, t) in reachable,
            get_longest_path(t, 0),
            critical_path,
            slack[t],
        )
        for t, duration in durations.items()
    ]


def test_schedules_match_reference_with_cycles_self_loops_and_unknown_tasks():
    rng, task_rows, edge_rows, expected = (
        random.Random(6),
        [],
        [("no tasks", "0", "1")],
        [],
    )
    for graph_id in map(str, range(150)):
        durations = {str(task): rng.randrange(6) for task in range(rng.randint(1, 9))}
        edges = [
            (str(rng.randrange(10)), str(rng.randrange(10)))
            for _ in range(rng.randrange(25))
        ]
        task_rows += [(graph_id, *task_duration) for task_duration in durations.items()]
        edge_rows += [(graph_id, *edge) for edge in edges]
        expected += reference_schedule(graph_id, durations, edges)
    assert collect_sorted_rows(
        compute_critical_paths(make_df(TASKS, *task_rows), make_df(LINKS, *edge_rows))
    ) == sorted(expected)
    assert any(on_cycle for _, _, _, on_cycle, *_ in expected)


def test_critical_path_handles_long_dependency_chains(spark):
    chain_df = spark.range(30_000).selectExpr(
        "'g' graph", "string(id) task", "2L duration", "string(id - 1) needs"
    )
    matches_expected = "earliest_start = 2 * bigint(task) AND slack = 0 AND critical_path = 60000 AND NOT on_cycle"
    assert (
        compute_critical_paths(chain_df, chain_df).where(matches_expected).count()
        == 30_000
    )


def test_run_schedule_uses_only_its_own_models_matched_case_insensitively():
    def make_model_run(model_name: str | None, duration_seconds: int | None) -> dict:
        start = datetime(2025, 6, 1)
        return {
            "model_name": model_name,
            "started_at": start,
            "ended_at": duration_seconds
            and start + timedelta(seconds=duration_seconds),
        }

    full_run_models = [
        make_model_run("Stage", 2),
        make_model_run("mart", 5),
        make_model_run("mart", 99),
        make_model_run("side", 1),
        make_model_run("report", -3),
        None,
    ]
    runs_df = feed(
        "build_runs",
        {"run_id": "full", "models": full_run_models},
        {
            "run_id": "gap",
            "models": [
                make_model_run("stage", 2),
                make_model_run("report", None),
                make_model_run(None, 9),
            ],
        },
        {"run_id": "empty"},
    )
    dependencies = [
        ("mart", "stage"),
        ("side", "stage"),
        ("report", "mart"),
        ("report", "side"),
        ("stage", "raw"),
    ]
    schedules_df = lineage.compute_run_schedules(
        runs_df, make_df("model_name string, source_name string", *dependencies)
    )
    assert collect_sorted_rows(
        schedules_df,
        "run_id",
        "model_name",
        "earliest_start_us",
        "slack_us",
        "is_critical",
    ) == [
        ("full", "Stage", 0, 0, True),
        ("full", "mart", 2_000_000, 0, True),
        ("full", "report", 7_000_000, 0, True),
        ("full", "side", 2_000_000, 4_000_000, False),
        ("gap", "report", 0, 2_000_000, False),
        ("gap", "stage", 0, 0, True),
    ]
    assert collect_sorted_rows(
        lineage.find_bottlenecks(schedules_df).where("model_name IN ('mart', 'report')")
    ) == [
        ("mart", 1, 1, 0, 5.0, 500 / 7, 0.0),
        ("report", 2, 1, 0, 0.0, 0.0, 1.0),
    ]
