"""Near-duplicate embedding detection by range search in a robust-pruned graph built on overlapping cluster shards.

1. Identical vectors are deduplicated into one node, and nodes are assigned to overlapping cells of bounded size. Each
   cell is one shard, except that a large group of near-duplicates is split into several, with each pair of shards
   compared in a tile. Pairs of shards in the group's core, where all nodes are known to link, are skipped, so the work
   on a dense group is linear in its size.
2. Each shard builds its own graph, and each node's adjacency lists are merged.
3. Every node searches the merged graph in each of its shards: greedily from medoids, then expanding through all nodes
   in range. Near neighbours from its other shards are included as a halo, so searches cross cell boundaries.
4. Every link is verified in double precision. For large groups, tasks emit counts and spanning links, not all pairs.
5. Recall is audited against brute force, and the search is retried with wider settings if it is too low.

Each materialized step stores a vector once, in its original precision. It is replicated per cell only as task input.
"""

import logging
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import shard_search
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.recall_audit import Audit, Recall
from tallyhouse.llm.vector_cells import (
    CELL_KEYS,
    CellSettings,
    assign_overlapping_cells,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.session import changed_settings
from tallyhouse.sources.files import materialize

_MAX_OVERLAP = 32


@dataclass(frozen=True)
class GraphSettings:
    """Settings for sharding, the per-shard node ``degree`` after pruning, and the greedy search's ``beam`` width.

    The audit collects and broadcasts ``audit_rows`` nodes and ``audit_probes`` probes, and nothing else is collected.
    An ``exact`` search skips clustering and starts from every node, so its cost is quadratic in the rows per label.
    """

    cells: CellSettings = CellSettings()
    degree: int = 12
    beam: int = 4
    audit_rows: int = 1_000
    audit_probes: int = 400
    min_recall: float = 0.95
    exact: bool = False

    def widened(self) -> "GraphSettings":
        """Return a copy with double the overlap and beam width, switching to exact search past the maximum overlap."""
        cells = replace(self.cells, overlap=2 * self.cells.overlap)
        return replace(
            self, cells=cells, beam=2 * self.beam, exact=cells.overlap > _MAX_OVERLAP
        )


@dataclass(frozen=True)
class EmbeddingGroups:
    """The result ``rows``, their audited ``recall``, and the ``settings`` that achieved it."""

    rows: DataFrame
    recall: Recall
    settings: GraphSettings


def group_similar_embeddings(
    vectors: DataFrame, threshold: float, settings: GraphSettings = GraphSettings()
) -> EmbeddingGroups:
    """Group rows (``vec_id``, ``embedding``, ``label``) by cosine similarity, within each label and vector length.

    ``rows`` has one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest reachable id) and ``kept``. Every link has a similarity of at least ``threshold``.
    The search is widened until the audited recall reaches ``min_recall``.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or has a null or non-finite
    component. Duplicate rows link to each other; rows that share only their id are linked independently. Empty input
    gives no rows, and other columns are ignored.
    """
    keyed = _add_dedup_keys(vectors)
    # Every step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
    with changed_settings(
        vectors.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        nodes = _build_nodes(keyed)
        audit = Audit.of(nodes, threshold, settings.audit_rows, settings.audit_probes)
        search_nodes = nodes.select(audit.probes.columns).union(audit.probes)
        while True:
            links = materialize(
                _search_graph(
                    _build_search_graph(search_nodes, threshold, settings),
                    threshold,
                    settings,
                ),
                "found-links",
            )
            counts = materialize(_count_links(links), "link-counts")
            recall = audit.recall(counts)
            logging.getLogger(__name__).info("%s with %s", recall, settings)
            if recall.lowest >= settings.min_recall or settings.exact:
                break
            settings = settings.widened()
    components = connected_components(links.where(~F.col("single")))
    return EmbeddingGroups(
        _join_results_to_rows(keyed, nodes, counts, components), recall, settings
    )


def _add_dedup_keys(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector``, the blocking key ``block``, and a ``content`` hash (null for invalid rows)."""
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>"),
        "label",
    )
    is_valid = F.expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    block = F.concat_ws("|", F.size("embedding"), F.col("label").cast("string")).cast(
        "binary"
    )
    digest = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(seed), block, "embedding") for seed in range(2))),
    )
    return typed.select(
        "vec_id",
        F.col("embedding").alias("vector"),
        block.alias("block"),
        digest.alias("content"),
    )


def _build_nodes(keyed: DataFrame) -> DataFrame:
    """Deduplicate vectors within each block. ``node`` is ``first_id``, or a hash if other vectors share that id."""
    grouped = keyed.dropna(subset=["content"]).groupBy("content", "block", "vector")
    deduped = materialize(
        grouped.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vectors",
    )
    duplicate_ids = materialize(
        deduped.groupBy("first_id").count().where(F.col("count") > 1), "shared-ids"
    )
    node_id = F.when(F.isnull("count"), F.col("first_id")).otherwise(
        F.xxhash64("content")
    )
    return (
        lookup(deduped, duplicate_ids, ["first_id"])
        .withColumn("node", node_id)
        .drop("count")
    )


def _build_search_graph(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Add each node's merged adjacency lists, its shard placements (``places``) and its ``core`` placement, if any."""
    degree = settings.degree
    cell_settings = (
        replace(settings.cells, fan_out=1) if settings.exact else settings.cells
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        return shard_search.build_adjacency(shard.sort_by("node"), threshold, degree)

    shards = assign_overlapping_cells(nodes, threshold, cell_settings).groupBy(
        *CELL_KEYS, "part"
    )
    adjacency = (
        shards.applyInArrow(build_shard_graph, shard_search.ADJACENCY_SCHEMA)
        .groupBy("node")
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
                for name in ("neighbours", "near")
            ),
            F.bool_or("crowded").alias("crowded"),
            F.collect_list(F.struct(*shard_search.PLACEMENT_COLUMNS)).alias("places"),
        )
    )
    core_placement = F.get(
        F.filter("places", lambda placement: placement.part < placement.core_parts), 0
    )
    return materialize(
        nodes.join(adjacency, "node").withColumn("core", core_placement), "graph"
    )


def _search_graph(
    graph: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    beam_width = None if settings.exact else settings.beam

    def search(key: tuple, tile: pa.Table) -> pa.Table:
        _, cell, *parts = (value.as_py() for value in key)
        return shard_search.search_tile(
            tile.sort_by("node"), cell, tuple(parts), threshold, beam_width
        )

    links = (
        _build_tiles(graph)
        .groupBy(*CELL_KEYS, "low", "high")
        .applyInArrow(search, shard_search.SEARCH_RESULT_SCHEMA)
    )
    return links.unionByName(_get_cross_shard_core_links(graph))


def _build_tiles(graph: DataFrame) -> DataFrame:
    """Build each search task's input: one shard with its halo, or the shards ``low`` and ``high`` of one cell."""
    graph = graph.withColumn("cells", F.when(F.col("crowded"), F.col("places.cell")))
    members = graph.select("*", F.inline("places")).drop("places")
    halo_keys = members.select(
        *CELL_KEYS, F.col("part").alias("other"), F.explode("near").alias("node")
    ).distinct()
    halo = halo_keys.join(graph, ["block", "node"]).where(
        ~F.array_contains("places.cell", F.col("cell"))
    )
    core_targets = "transform(sequence(core_parts - 1, parts - 1), other -> if(other < core_parts, part, other))"
    pairs = members.selectExpr(
        "*",
        f"explode(if(part < core_parts, {core_targets}, sequence(0, parts - 1))) AS other",
    )
    tiles = union_all(
        [
            pairs.drop("near", "parts", "core_parts"),
            halo.drop("neighbours", "near", "places"),
        ]
    )
    return tiles.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    ).drop("other")


def _get_cross_shard_core_links(graph: DataFrame) -> DataFrame:
    """Return ``SEARCH_RESULT_SCHEMA`` rows linking each core node to all rows in the other shards of its core.

    Audit probes get a self-loop, so they never connect components.
    """
    members = graph.dropna(subset=["core"]).select("block", "node", "copies", "core.*")
    is_data = F.col("copies") > 0
    shard_stats = members.groupBy(*CELL_KEYS, "part").agg(
        F.sum("copies").alias("in_shard"),
        F.min(F.when(is_data, F.col("node"))).alias("first"),
    )
    core_stats = shard_stats.groupBy(*CELL_KEYS).agg(
        F.sum("in_shard").alias("in_core"), F.min("first").alias("root")
    )
    return lookup(
        members, lookup(shard_stats, core_stats, CELL_KEYS), [*CELL_KEYS, "part"]
    ).select(
        "node",
        (F.col("in_core") - F.col("in_shard")).alias("n_links"),
        F.when(is_data, F.col("root")).otherwise(F.col("node")).alias("parent"),
        F.lit(0).alias("parent_links"),
        F.lit(False).alias("single"),
    )


def _count_links(links: DataFrame) -> DataFrame:
    """Count each node's links to rows with a different vector, deduplicating ``single`` links across shards."""
    endpoints = F.array(
        F.struct("node", "n_links"),
        F.expr("struct(parent AS node, parent_links AS n_links)"),
    )
    deduped = (
        links.where("single")
        .select(F.sort_array(endpoints).alias("ends"))
        .distinct()
        .select(F.inline("ends"))
    )
    subtotals = links.where(~F.col("single")).select("node", "n_links")
    return (
        subtotals.union(deduped)
        .where(F.col("n_links") > 0)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _join_results_to_rows(
    keyed: DataFrame, nodes: DataFrame, counts: DataFrame, components: DataFrame
) -> DataFrame:
    linked = nodes.join(counts, "node", "left").where(
        (F.col("copies") > 1) | F.isnotnull("n_links")
    )
    linked = linked.join(components, "node", "left").withColumn(
        "root", F.coalesce("component_id", "node")
    )
    min_ids = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    component_id = F.coalesce("smallest_id", "vec_id")
    return lookup(
        keyed.select("vec_id", "content"),
        lookup(linked, min_ids, ["root"]),
        ["content"],
    ).select(
        "vec_id",
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
