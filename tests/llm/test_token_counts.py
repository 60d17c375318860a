"""Tests for the per-word caching encoder and length histogram against full-text tokenization."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import token_counts
from shelfcast.llm.queries import token_length_histogram
from shelfcast.llm.tokenizing import CachingEncoder
from tests.llm.corpus import ZipfTextGenerator, documents, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r.,'!aZ7é漢😀\x00\x1c\x85\xa0",
    *"\N{OGHAM SPACE MARK}\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *["  ", "'s", "'ll", "word", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str(), max_words=40)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text())
)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, encode, texts):
    assert forgetful_encoder.by_words
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )
    assert (
        forgetful_encoder.count(pa.array(texts, pa.string())) == np.diff(offsets)
    ).all()


def test_other_tokenizers_fall_back_to_full_text_encoding():
    encoder = CachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    ids, _ = encoder.encode(pa.array(["Hello,  World.", ""]))
    assert not encoder.by_words
    assert (
        ids.tolist()
        == encoder.tokenizer.encode("Hello,  World.", add_special_tokens=False).ids
    )


def test_computes_totals_quantiles_and_truncation_from_histogram(spark, encode):
    generator = ZipfTextGenerator()
    texts = [
        *(generator.text(n) for n in [1, 5, 9, 40, 30_000]),
        None,
        "",
        "same",
        "same",
        "same",
    ]
    docs = documents(spark, texts, ids=[None, *range(6), 9, 9, 9])
    histogram = token_counts.length_histogram(
        with_clashing_columns(docs, "n_tokens", "_range")
    )
    lengths = np.sort([len(encode(text)) for text in texts])

    assert set(histogram.collect()) == {
        (
            length,
            (lengths == length).sum(),
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
            np.minimum(lengths, length).sum(),
            (lengths <= length).mean(),
        )
        for length in lengths
    }
    assert token_counts.corpus_totals(histogram).first() == (
        10,
        lengths.sum(),
        lengths.max(),
    )
    quantiles = dict(
        token_counts.length_quantiles(histogram, [0, 0.2, 0.21, 0.9, 1]).collect()
    )
    assert quantiles == {0: 0, 0.2: 0, 0.21: lengths[2], 0.9: lengths[8], 1: lengths[9]}
    limits = [*range(30), 1024, 10**9]
    assert set(token_counts.truncated_totals(histogram, limits).collect()) == {
        (
            n,
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    }


def test_empty_table(spark):
    histogram = token_counts.length_histogram(documents(spark, []))
    assert histogram.count() == 0
    assert token_counts.corpus_totals(histogram).first() == (0, 0, 0)


def test_query_counts_every_document(spark, small_folder, encode):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet").collect()
    rows = token_length_histogram(spark, small_folder).collect()
    lengths = [row.n_tokens for row in rows for _ in range(row.n_documents)]
    assert sorted(lengths) == sorted(len(encode(doc.text)) for doc in docs)
