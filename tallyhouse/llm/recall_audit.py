"""Measure the recall of a similarity search on a bounded set of query vectors.

The queries are a hash sample of the nodes, plus synthetic probes: copies of additional nodes, rotated to cosines evenly
spaced between the threshold and 1. A probe is searched like a node but represents no input row. The audit therefore
includes hard-to-find links even if the table has none, and its cost is linear in the table size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import chunk_row_indices
from tallyhouse.llm.tasks import map_batches
from tallyhouse.llm.vector_cells import normalize_rows, to_unit_vectors
from tallyhouse.sources.files import materialize

# For each limit, recall is averaged over the queries with at most that many true neighbours.
_NEIGHBOUR_LIMITS = (1, 4, 32, 256, math.inf)


@dataclass(frozen=True)
class Recall:
    """Recall over the queries' ``true_links``. Both metrics are 1 if there are no true links.

    ``pooled`` is the micro-average, in which the many easy links of a large group can mask missed isolated pairs.
    ``by_query`` is the macro-average, over all linked queries or over those with few neighbours, whichever is lowest.
    """

    pooled: float
    by_query: float
    true_links: int

    @property
    def lowest(self) -> float:
        return min(self.pooled, self.by_query)


@dataclass(frozen=True)
class Audit:
    """The ``probes`` to search along with the nodes, and the brute-force ground ``truth`` for all queries."""

    probes: DataFrame
    truth: DataFrame

    @classmethod
    def of(
        cls, nodes: DataFrame, threshold: float, n_sampled: int, n_probes: int
    ) -> "Audit":
        """Build an audit from nodes with ``block``, ``node``, ``vector`` and a ``copies`` count (0 for a probe)."""
        sample_key = F.xxhash64("node", F.lit("audit"))
        sample = (
            nodes.select("block", "node", "vector", sample_key.alias("lot"))
            .orderBy("lot")
            .limit(n_sampled + n_probes)
        )
        sample = sample.toArrow()
        originals = sample.slice(max(len(sample) - n_probes, 0))
        rotated = pa.array(
            _rotate_vectors(originals["vector"].combine_chunks(), threshold),
            sample["vector"].type,
        )
        queries = sample.drop_columns("lot").slice(0, n_sampled)
        probes = pa.table(
            [originals["block"], originals["lot"], rotated], schema=queries.schema
        )
        ground_truth = _true_links(
            pa.concat_tables([queries, probes]), nodes, threshold
        )
        probes_df = materialize(
            nodes.sparkSession.createDataFrame(probes).coalesce(1), "probes"
        )
        return cls(probes_df.withColumn("copies", F.lit(0)), ground_truth)

    def recall(self, link_counts: DataFrame) -> Recall:
        """Compute recall from each ``node``'s ``n_links``. The search has no false positives, so counts suffice."""
        true_links = F.col("true_links")
        n_found = F.least(F.coalesce("n_links", F.lit(0)), true_links)
        recalls = [
            F.avg(F.when(F.col("neighbours") <= limit, n_found / true_links))
            for limit in _NEIGHBOUR_LIMITS
        ]
        joined = self.truth.join(link_counts, "node", "left")
        metrics = joined.agg(
            F.sum(n_found) / F.sum(true_links), F.least(*recalls), F.sum(true_links)
        ).first()
        return Recall(*metrics) if metrics[-1] else Recall(1.0, 1.0, 0)


def _rotate_vectors(vectors: pa.ListArray, threshold: float) -> list[list[float]]:
    rng, rotated = np.random.default_rng(0), []
    for i in range(len(vectors)):
        original = to_unit_vectors(vectors[i : i + 1])
        cosine = 1 - (1 - threshold) * (i + 0.5) / len(vectors)
        noise = rng.normal(size=original.shape)
        orthogonal = normalize_rows(noise - (noise @ original.T) * original)
        rotated.append(
            (cosine * original + math.sqrt(max(1 - cosine**2, 0)) * orthogonal)[
                0
            ].tolist()
        )
    return rotated


def _true_links(queries: pa.Table, nodes: DataFrame, threshold: float) -> DataFrame:
    """Count by brute force each linked query ``node``'s ``neighbours`` and the rows they represent (``true_links``)."""
    queries_bc = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        blocks = set(queries_bc.value["block"].to_pylist())
        for batch in batches:
            for block in blocks.intersection(batch["block"].unique().to_pylist()):
                block_queries, block_nodes = (
                    table.filter(pc.equal(table["block"], block))
                    for table in (queries_bc.value, batch)
                )
                query_vectors = to_unit_vectors(block_queries["vector"])
                vectors = to_unit_vectors(block_nodes["vector"])
                query_ids = block_queries["node"].to_numpy()
                for idx in chunk_row_indices(len(query_vectors), len(vectors)):
                    linked = (query_vectors[idx] @ vectors.T >= threshold) & (
                        query_ids[idx, None] != block_nodes["node"].to_numpy()
                    )
                    has_link = linked.any(axis=1)
                    yield query_ids[idx[has_link]], linked[has_link].sum(
                        axis=1
                    ), linked[has_link] @ block_nodes["copies"].to_numpy()

    counts = map_batches(
        nodes, count_links, "node long, neighbours long, true_links long"
    ).groupBy("node")
    links = materialize(
        counts.agg(*(F.sum(name).alias(name) for name in ("neighbours", "true_links"))),
        "true-links",
    )
    queries_bc.destroy()
    return links
