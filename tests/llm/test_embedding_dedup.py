"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np

from shelfcast.llm.embedding_dedup import (
    CollisionSearchConfig,
    count_collisions,
    find_embedding_components,
    compute_projection_windows,
)
from shelfcast.llm.queries import similar_embeddings
from tests.llm.corpus import with_clashing_columns
from tests.llm.graphs import label_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(noise - np.vecdot(noise, vectors)[..., None] * vectors)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_dedup(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, components[n], n == components[n])
        for n in components
    ]


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), SCHEMA)


def test_collision_counts_match_projections_within_window():
    projections = np.random.default_rng(0).integers(0, 30, (9, 300)).astype(float)
    in_window = np.abs(projections[:, :, None] - projections[:, None, :]) <= 4
    assert (
        count_collisions(*compute_projection_windows(projections, 4))
        == in_window.sum(axis=0)
    ).all()


def test_links_are_counted_once_across_layouts_and_blocks(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((400, 32)))
    chain = [base[0]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.95, rng))
    cluster = rotate_to_cosine(np.tile(base[1], (300, 1)), 0.99, rng)
    duplicates = np.tile(base[2], (200, 1))
    matches = rotate_to_cosine(base[2:80], 0.95, rng)
    non_matches = rotate_to_cosine(base[80:160], 0.9299, rng)
    vectors = np.vstack([base, chain, cluster, duplicates, matches * 7, non_matches])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    result_df = find_embedding_components(
        table(spark, vectors, labels), CollisionSearchConfig(cell_size=50)
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors, labels)


def test_recall_at_threshold_matches_configured_miss_rate(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((2000, 64)))
    vectors_df = table(
        spark,
        np.vstack([base, rotate_to_cosine(base, 0.9301, rng)]),
        np.zeros(4000, int),
    )
    result_df = find_embedding_components(
        vectors_df, CollisionSearchConfig(miss=0.02, cell_size=500)
    )
    assert result_df.filter("n_links = 1").count() >= 0.975 * 4000


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    valid = [1.0, 2.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, valid, None),
        (31, valid, None),
        (32, [1.0, 2.0, 0.0], 0),
        (33, valid, 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(5, valid, 0), (5, valid, 0), (None, valid, 0), (6, [1e200, 2e200], 0)]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "digest", "node", "kept"
    )
    linked = [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (6, 3, 5, False)]
    assert Counter(find_embedding_components(vectors_df).collect()) == Counter(
        singletons + linked
    )


def test_empty_table(spark):
    assert find_embedding_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, medium_folder):
    rows = (
        spark.read.parquet(f"{medium_folder}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    expected = [
        (rows[n].vec_id, n_links, rows[component].vec_id, is_kept)
        for n, n_links, component, is_kept in brute_force_dedup(vectors, labels)
    ]
    assert sorted(similar_embeddings(spark, medium_folder).collect()) == expected
