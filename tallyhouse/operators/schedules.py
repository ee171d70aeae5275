"""Critical path analysis for many task graphs, such as build runs.

Spark groups the tasks and dependencies by graph. Within a graph, one pass detects cycles and two more compute the
longest paths, so the work is linear regardless of depth. Iterative relaxation with joins would shuffle all graphs once
per level of the deepest one. Each graph must fit in the memory of a single Spark task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.workers import ship_package

_SCHEDULE_SCHEMA = """graph string, task string, duration bigint, on_cycle boolean, earliest_start bigint,
    critical_path bigint, slack bigint"""
_TASKS_PER_BATCH = 10_000


def compute_critical_paths(
    tasks_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Schedule tasks (``graph``, ``task``, ``duration``) as early as their dependencies allow.

    A dependency (``graph``, ``task``, ``needs``) applies only if it links two distinct tasks in that graph. Tasks in a
    cycle are flagged ``on_cycle``, and dependencies within a strongly connected component are ignored. Parallelism is
    unlimited. Each task gets its ``earliest_start``, its graph's ``critical_path`` length, and its ``slack``: how much
    longer it could run without extending the critical path. Durations must be non-null and non-negative.
    """
    combined_df = union_all(
        [
            tasks_df.select("graph", F.struct("task", "duration").alias("timed")),
            dependencies_df.select("graph", F.struct("task", "needs").alias("link")),
        ]
    )
    graphs_df = combined_df.groupBy("graph").agg(
        F.collect_list("timed").alias("tasks"), F.collect_set("link").alias("links")
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCHEDULE_SCHEMA))

    def schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for graph_count, graph in enumerate(batch.to_struct_array(), 1):
                rows.extend(_schedule_graph(**graph.as_py()))
                if rows and (
                    len(rows) >= _TASKS_PER_BATCH or graph_count == len(batch)
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows = []

    ship_package(tasks_df.sparkSession)
    return graphs_df.mapInArrow(schedule_batches, _SCHEDULE_SCHEMA)


def _schedule_graph(
    graph: str, tasks: list[dict], links: list[dict]
) -> Iterator[tuple]:
    durations = {task["task"]: task["duration"] for task in tasks}
    predecessors, successors = ({task: [] for task in durations} for _ in range(2))
    for link in links:
        if link["task"] in durations and link["needs"] in durations:
            predecessors[link["task"]].append(link["needs"])
            successors[link["needs"]].append(link["task"])
    components = _find_strongly_connected_components(successors, predecessors)
    earliest_start = _compute_longest_paths(components, predecessors, durations)
    remaining_time = _compute_longest_paths(components[::-1], successors, durations)
    path_lengths = {
        task: earliest_start[task] + duration + remaining_time[task]
        for task, duration in durations.items()
    }
    max_length = max(path_lengths.values(), default=0)
    for component in components:
        for task in component:
            yield graph, task, durations[task], len(component) > 1, earliest_start[
                task
            ], max_length, max_length - path_lengths[task]


def _find_strongly_connected_components(
    successors: dict[str, list[str]], predecessors: dict[str, list[str]]
) -> list[list[str]]:
    """Return the strongly connected components in topological order, using Kosaraju's algorithm."""
    postorder = []
    unassigned = set()
    stack = [(None, iter(successors))]
    while stack:
        for task in stack[-1][1]:
            if task not in unassigned:
                unassigned.add(task)
                stack.append((task, iter(successors[task])))
                break
        else:
            postorder.append(stack.pop()[0])
    components = []
    for root in reversed(postorder[:-1]):
        if root in unassigned:
            unassigned.remove(root)
            components.append([root])
            for task in components[-1]:
                reached = unassigned.intersection(predecessors[task])
                unassigned -= reached
                components[-1].extend(reached)
    return components


def _compute_longest_paths(
    components: list[list[str]],
    predecessors: dict[str, list[str]],
    durations: dict[str, int],
) -> dict:
    """Return the duration of the longest path leading up to each task, ignoring edges within a component."""
    path_lengths = {}
    for component in components:
        path_lengths |= {
            task: max(
                (
                    path_lengths[pred] + durations[pred]
                    for pred in predecessors[task]
                    if pred in path_lengths
                ),
                default=0,
            )
            for task in component
        }
    return path_lengths
