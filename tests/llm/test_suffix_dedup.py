"""Tests for substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.suffix_dedup import find_equal_suffixes, remove_repeated_substrings
from tests.llm.corpus import ZipfTextGenerator, documents, with_clashing_columns


def brute_force_dedup(texts, length):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[start : start + length]
        for content in contents
        for start in range(len(content) - length + 1)
    )
    for content in contents:
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def assert_matches_reference(spark, texts, length, ids=None, **options):
    ids = ids or list(range(len(texts)))
    rows = remove_repeated_substrings(
        documents(spark, texts, ids), length, **options
    ).collect()
    actual = [
        (row.doc_id, (tuple(map(tuple, row.removed_spans)), row.kept_bytes))
        for row in rows
    ]
    assert Counter(actual) == Counter(zip(ids, brute_force_dedup(texts, length)))
    assert all(row.kept_text == row.kept_bytes.decode(errors="ignore") for row in rows)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 30]), max_size=30),
    st.integers(1, 90),
)
def test_radix_sort_orders_and_groups_repeated_windows(parts, depth):
    content = b"".join(parts) + b"z" * depth
    starts = np.arange(len(content) - depth + 1)
    matches, is_group_start = find_equal_suffixes(
        np.frombuffer(content, np.uint8), starts, starts * 0, depth
    )

    def get_window(start):
        return content[start : start + depth]

    groups = [
        list(group) for _, group in groupby(sorted(starts, key=get_window), get_window)
    ]
    actual = [
        group.tolist()
        for group in np.split(matches, np.flatnonzero(is_group_start))[1:]
    ]
    assert actual == [group for group in groups if len(group) > 1]


def test_handles_repeated_passages_duplicates_and_edge_case_rows(spark):
    generator = ZipfTextGenerator(lang="de")
    passage = generator.text(200)
    short_passage = "é" + "".join(map(str, range(169)))
    duplicate = generator.text(90)
    assert len(short_passage.encode()) == 399
    texts = [
        f"{generator.text(50)} {passage} {generator.text(30)}",
        passage + generator.text(40),
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"{short_passage}!",
        f"{short_passage}!?",
        duplicate,
        duplicate,
        generator.edit(passage, 2),
        passage[:200],
        passage[200:420],
        "a" * 400,
        "b" * 401,
        "start " + "xyz" * 3000 + " end",
        generator.text(40_000) + passage,
        None,
        "",
        "short",
        "short",
    ]
    assert_matches_reference(
        spark, texts, 400, ids=[None, None, 2, 2, 4, 4, 6, 6, *range(8, len(texts))]
    )


def test_splitting_skewed_buckets_does_not_change_result(spark):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 50)))

    boilerplate = "".join(rng.choices("klmnop", k=55))
    texts = [
        generate_noise() + boilerplate[rng.randint(0, 9) :] + generate_noise()
        for _ in range(120)
    ]
    assert_matches_reference(spark, [*texts, *[texts[0]] * 30], 60, runs_per_sort=8)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_clashing_columns(
        documents(spark, ["q" * 500]),
        "doc",
        "row",
        "spans",
        "cut",
        "content",
        "kept_text",
    )
    row = remove_repeated_substrings(docs).first()
    assert (row.doc, row.row, row.spans, row["odd.name"]) == ("extra",) * 4
    assert row.kept_text == ""


def test_empty_table_and_invalid_min_length(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_length=7)


def test_query_matches_brute_force(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet").collect()
    expected = set()
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 400)
    ):
        n_bytes = len((doc.text or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add(
            (doc.doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert set(repeated_passages(spark, small_folder).collect()) == expected
