"""Tests for connected components."""

import random
from itertools import pairwise

from shelfcast.llm.components import connected_components
from tests.llm.graphs import label_connected_components


def test_matches_reference_on_paths_stars_self_loops_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(-40, 0)),
        *((999, leaf) for leaf in range(500, 900)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(170)),
        (2000, 2000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).collect()
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
