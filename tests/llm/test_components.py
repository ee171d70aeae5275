import random
from itertools import chain, pairwise

from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import reference_connected_components


def test_components_match_reference_for_paths_stars_and_duplicate_edges_across_partitions(
    spark,
):
    rng = random.Random(8)
    edges = [
        *pairwise(range(120)),
        *pairwise(rng.sample(range(1_000, 1_120), 120)),
        *((9_999, node) for node in range(2_000, 2_100)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)),
        *[(5_001, 5_000), (5_000, 5_001), (7_000, 7_000)] * 20,
    ]
    rng.shuffle(edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 1)], EDGE_SCHEMA).coalesce(3)
    ).collect()
    expected = reference_connected_components(chain.from_iterable(edges), edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
