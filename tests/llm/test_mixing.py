"""Tests for source mixing against an iterative cap-and-redistribute reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from shelfcast.llm.queries import source_mix
from tests.llm.corpus import documents, with_clashing_columns, words_of


def expected_allocations(sizes, weights, budget, max_epochs=3):
    targets = dict.fromkeys(sizes, 0)
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        remaining_budget = budget - sum(
            targets[source] for source in sizes if source not in uncapped
        )
        scale = remaining_budget / sum(weights[source] for source in uncapped)
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        targets |= {
            source: min(scale * weights[source], caps[source]) for source in uncapped
        }
        over_cap = {
            source for source in uncapped if scale * weights[source] > caps[source]
        }
        if not over_cap:
            break
        uncapped -= over_cap
    return targets


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rng = random.Random(0)
    counts = {"big": 600, "small": 9, "middling": 80, None: 150, "unlisted": 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["w\t" * rng.randint(1, 60) for _ in sources]
    texts[:5] = ["w " * 9000, None, "", "twin", "twin"]
    ids = [0, None, None, 3, 3, *range(5, len(texts) + 1)]
    docs = documents(spark, [*texts, " \n"], ids, sources=[*sources, "blank"])
    docs = with_clashing_columns(docs, "size", "key", "draw", "row", "gap", "target")
    weights = {
        "big": 1.0,
        "small": 9.0,
        "middling": 0.6,
        None: 0.3,
        "blank": 2.0,
        "absent": 4.0,
    }

    mixed_df = mix_sources(docs, make_weights_df(spark, weights))
    rows = mixed_df.collect()
    sizes = totals(rows, "size")
    targets = expected_allocations(sizes, weights, sum(sizes.values()))
    assert len(rows) == len(ids) and rows[0].gap == rows[0]["odd.name"] == "extra"
    assert [targets[name] / sizes[name] for name in ("small", "middling")] == [3, 3]
    for row in rows:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    for source, sampled_size in totals(rows, "taken").items():
        assert abs(sampled_size - targets[source]) <= 30
    assert totals(explode_copies(mixed_df).collect(), "size") == totals(rows, "taken")
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    repartitioned_df = mix_sources(docs.repartition(7), make_weights_df(spark, weights))
    assert Counter(repartitioned_df.collect()) == Counter(rows)
    reseeded_df = mix_sources(docs, make_weights_df(spark, weights), seed=1)
    assert Counter(reseeded_df.collect()) != Counter(rows)


def test_budget_above_all_caps_repeats_documents_for_max_epochs(spark):
    docs = documents(spark, ["abc", "de", None], sources=["a", "b", "b"])
    weights_df = make_weights_df(spark, {"a": 1.0, "b": 7.0})
    mixed_df = mix_sources(
        docs, weights_df, max_epochs=2, budget_share=9, size=col("n_chars")
    )
    assert sorted((row.doc_id, row.taken) for row in mixed_df.collect()) == [
        (0, 6),
        (1, 4),
        (2, 0),
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￮", "a", "Z", "a"]
    weights_df = assign_cyclic_weights(
        documents(spark, [""] * 6, sources=sources), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == {"Z": 5, "a": 2, "￮": 1, "😀": 5, None: 2}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).count() == 0


def test_query_samples_each_source_close_to_target_size(spark, medium_folder):
    rows = source_mix(spark, medium_folder).collect()
    sizes = totals(rows, "size")
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = expected_allocations(sizes, weights, sum(sizes.values()))
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(totals(rows, "taken")) == pytest.approx(targets, rel=0.05)
