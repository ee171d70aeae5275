"""Shortest paths over an edge list (``source``, ``target``) and root lookup for parent chains. Both allow cycles.

Each iteration is materialized to the shared work directory to truncate lineage, so query plans stay small and losing
an executor recomputes at most one iteration.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators import skew
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import salted_inner_join, lookup
from tallyhouse.sources.files import materialize

HOPS_PER_STEP = 3
# Compact the search results after this many steps so the query plan doesn't grow with search depth.
_MAX_UNIONED_STEPS = 8


def transitive_closure(edges_df: DataFrame) -> DataFrame:
    """Return all reachable (``source``, ``target``) pairs of distinct nodes with their shortest-path ``distance``.

    Uses path doubling: any shortest path longer than the current maximum distance is a shortest path of exactly that
    length followed by another shortest path. A chain of 1,000 nodes takes ten iterations.
    """
    closure_df = new_paths_df = materialize(
        _simplify_edges(edges_df).withColumn("distance", F.lit(1)), "closure"
    )
    # The number of source-target pairs bounds the paths through any node, so small graphs can skip skew detection.
    max_paths = math.prod(
        closure_df.agg(
            F.approx_count_distinct("source"), F.approx_count_distinct("target")
        ).first()
    )
    may_be_skewed = max_paths > skew.ROWS_PER_TASK
    max_distance = 1
    while True:
        prefixes_df = new_paths_df.where(F.col("distance") == max_distance).select(
            "source", F.col("target").alias("via")
        )
        suffixes_df = closure_df.withColumnRenamed("source", "via")
        if may_be_skewed:
            paths_df = salted_inner_join(prefixes_df, suffixes_df, "via", "source")
        else:
            paths_df = (
                None if prefixes_df.isEmpty() else prefixes_df.join(suffixes_df, "via")
            )
        if paths_df is None:
            return closure_df
        extended_df = (
            paths_df.where(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min("distance") + max_distance).alias("distance"))
            .join(closure_df, ["source", "target"], "left_anti")
        )
        new_paths_df = materialize(extended_df, "closure")
        closure_df = closure_df.unionByName(new_paths_df)
        max_distance = 2 * max_distance


def find_reachable_nodes(seeds_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the nodes reachable from each origin and their ``distance``, using breadth-first search.

    Seeds (``origin``, ``node``) have distance 0. Unlike ``transitive_closure``, this only visits nodes reachable from
    the seeds.
    """
    edges_df = materialize(_simplify_edges(edges_df), "edges")
    step_dfs = [
        materialize(
            seeds_df.select("origin", "node")
            .distinct()
            .withColumn("distance", F.lit(0)),
            "search",
        )
    ]
    for depth in count(step=HOPS_PER_STEP):
        if len(step_dfs) == _MAX_UNIONED_STEPS:
            step_dfs = [materialize(union_all(step_dfs), "search")]
        visited_df = union_all(step_dfs)
        frontier_df = step_dfs[-1].where(F.col("distance") == depth)
        if frontier_df.isEmpty():
            return visited_df
        hop_dfs = []
        for distance in range(depth + 1, depth + HOPS_PER_STEP + 1):
            neighbours_df = frontier_df.withColumnRenamed("node", "source").join(
                edges_df, "source"
            )
            frontier_df = neighbours_df.select(
                "origin", F.col("target").alias("node")
            ).distinct()
            hop_dfs.append(frontier_df.withColumn("distance", F.lit(distance)))
        shortest_df = (
            union_all(hop_dfs)
            .groupBy("origin", "node")
            .agg(F.min("distance").alias("distance"))
        )
        step_dfs.append(
            materialize(
                shortest_df.join(visited_df, ["origin", "node"], "left_anti"), "search"
            )
        )


def find_chain_roots(links_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one nullable ``parent`` per node.

    A parent with no row of its own is a root. ``root`` and ``depth`` are null for nodes that lead into a cycle. Uses
    pointer jumping with one row per node, so a chain of 1,000 nodes takes ten iterations.
    """
    ancestor = F.coalesce("parent", "node").alias("root")
    has_parent = F.col("parent").isNotNull()
    state_df = links_df.select(
        "node",
        ancestor,
        has_parent.cast("bigint").alias("depth"),
        has_parent.alias("climbing"),
    )
    unresolved_count = None
    while True:
        state_df = materialize(state_df, "ancestors")
        previous_count = unresolved_count
        unresolved_count = state_df.where("climbing").count()
        # Each iteration resolves a node if any can still reach a root, so an unchanged count means only cycles remain.
        if unresolved_count in (0, previous_count):
            return state_df.select(
                "node",
                *[
                    F.when(~F.col("climbing"), F.col(c)).alias(c)
                    for c in ("root", "depth")
                ]
            )
        state_df = lookup(
            state_df, state_df.toDF("root", "further", "distance", "goes_on"), ["root"]
        ).select(
            "node",
            F.coalesce("further", "root").alias("root"),
            (F.col("depth") + or_zero("distance")).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("climbing"),
        )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
