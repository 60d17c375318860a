"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfcast.llm.queries import near_duplicates
from shelfcast.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.llm.graphs import label_connected_components


def brute_force_clusters(texts):
    """Map each text's index to the smallest index in its near-duplicate cluster."""
    shingle_counts = {}
    for text in set(texts):
        words = words_of(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        key: 1 + math.log(1.01 / (n / len(shingle_counts) + 0.01))
        for key, n in doc_freq.items()
    }
    weights = [
        {key: n * idf[key] for key, n in shingle_counts[text].items()} for text in texts
    ]
    totals = [sum(doc_weights.values()) for doc_weights in weights]

    def weighted_jaccard(a, b):
        intersection = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b]
        )
        return intersection / (totals[a] + totals[b] - intersection)

    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if weighted_jaccard(*pair) >= 0.8
    ]
    return label_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize("n_shingles", [3, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**64, n_shingles, dtype=np.uint64)
    weights_a, weights_b = rng.lognormal(1, 0.7, (2, n_shingles))
    sampler = WeightedMinHashSampler(n_bands=400)
    collision_rate = (
        sampler.sample(shingles, weights_a) == sampler.sample(shingles, weights_b)
    ).mean()
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.035)


def test_clusters_match_brute_force(spark):
    generator = ZipfTextGenerator()
    original = generator.text(300)
    boilerplate = generator.text(150)
    long_text = generator.text(30_000)
    chain = [generator.text(300)]
    for _ in range(25):
        chain.append(generator.edit(chain[-1], 4))
    texts = [
        *(generator.edit(original, n_edits) for n_edits in [*range(12)] * 3),
        *chain[::-1],
        *(f"{boilerplate} {generator.text(40)}" for _ in range(30)),
        *(generator.text(100) for _ in range(100)),
        *[long_text, generator.edit(long_text, 50), long_text[:9000]],
        *[
            original.upper().replace(" ", "\n"),
            "two words",
            "two  words",
            "other words",
            "",
            " ",
        ],
    ]
    rows = cluster_near_duplicates(documents(spark, texts)).collect()
    expected = brute_force_clusters(texts)
    sizes = Counter(expected.values())
    assert sorted(rows) == [
        (n, cluster_id, sizes[cluster_id], n == cluster_id)
        for n, cluster_id in expected.items()
    ]
    assert sizes[36] == len(chain) and 10 < sizes[0] < 36


def test_idf_weighting_does_not_split_large_cluster(spark):
    generator = ZipfTextGenerator()
    original = generator.text(150)
    texts = [generator.edit(original, 1) for _ in range(200)] + [
        f"other {n}" for n in range(10_000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert clusters_df.filter("class_size = 200 AND doc_id < 200").count() == 200


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    generator = ZipfTextGenerator()
    text_a = generator.text(300)
    text_b = generator.text(300)
    null_id_text = generator.text(50)
    texts = [
        text_a,
        text_a,
        text_a,
        generator.edit(text_a, 1),
        text_b,
        null_id_text,
        null_id_text,
        None,
        "",
    ]
    docs = documents(spark, texts, ids=[None, 4, 4, 7, 4, None, None, 8, 9])
    deduped_df = drop_near_duplicates(
        with_clashing_columns(docs, "digest", "key", "row", "node")
    )
    assert Counter(
        (row.doc_id, row.text, row.key) for row in deduped_df.collect()
    ) == Counter(
        [
            (4, text_a, "extra"),
            (4, text_b, "extra"),
            (None, null_id_text, "extra"),
            (8, None, "extra"),
        ]
    )


def test_clusters_sharing_buckets_stay_connected_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.near_duplicates._LOAD_PER_MEMBER", 400_000)
    generator = ZipfTextGenerator()
    original = generator.text(600)
    variants = [generator.edit(original, 5) for _ in range(12)]
    texts = [generator.edit(variant, 1) for variant in variants * 5]
    expected = brute_force_clusters(texts)
    rows = cluster_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert 5 < len(set(expected.values())) <= 12


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_folder):
    docs = (
        spark.read.parquet(f"{small_folder}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_clusters([doc.text or "" for doc in docs])
    actual = {
        row.doc_id: row.class_id
        for row in near_duplicates(spark, small_folder).collect()
    }
    assert actual == {
        docs[n].doc_id: docs[min_index].doc_id for n, min_index in expected.items()
    }
