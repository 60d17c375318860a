"""Tests for quality metrics and perplexity against brute force, and filtering against labels."""

import math
import re
from collections import Counter
from statistics import quantiles

import pytest

from shelfcast.llm import frames, hash_tables, kneser_ney, quality
from shelfcast.llm.kneser_ney import keys_to_score
from shelfcast.llm.quality import QualityRules, assess_quality, filter_quality
from shelfcast.llm.queries import document_quality
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)


def measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def extract_ngrams(text, order):
    tokens = [""] * (order - 1) + text.split() + [""]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


def adjusted_counts(ngram_counts, order):
    counts_by_order = [ngram_counts]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    return counts_by_order


def discounts_of(counts):
    n = Counter(counts.values())
    if all(n[k] for k in (1, 2, 3, 4)):
        ratio = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, *kneser_ney.FALLBACK_DISCOUNTS]


def brute_force_perplexities(texts, order):
    """Compute leave-one-out perplexities, rebuilding counts per token with fixed discounts."""
    ngram_counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(text, order)
    )
    discounts = list(map(discounts_of, adjusted_counts(ngram_counts, order)))

    def log_probability(ngram):
        counts_by_order = adjusted_counts(ngram_counts - Counter([ngram]), order)
        probability = 1 / (len(counts_by_order[0]) + 1)
        for length, (counts, discount) in enumerate(
            zip(counts_by_order, discounts), start=1
        ):
            suffix = ngram[-length:]
            if context_counts := [
                count for other, count in counts.items() if other[:-1] == suffix[:-1]
            ]:
                backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
                discounted_count = counts[suffix] - discount[min(counts[suffix], 3)]
                probability = (discounted_count + backoff_mass * probability) / sum(
                    context_counts
                )
        return math.log(probability)

    log_probs = [
        list(map(log_probability, extract_ngrams(text, order))) for text in texts
    ]
    return [math.exp(-sum(row) / len(row)) for row in log_probs]


@pytest.mark.parametrize("order", [2, 3])
def test_perplexity_matches_per_language_kneser_ney_across_shards_and_batches(
    spark, monkeypatch, order
):
    monkeypatch.setattr(frames, "_LEAST_WAVE_BYTES", 5000)
    monkeypatch.setattr(hash_tables, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 1500)
    generator = ZipfTextGenerator(n_words=150)
    english = [generator.text(n) for n in range(1, 45)]
    unknown_lang = [generator.text(30), "alone"]
    docs = documents(
        spark, english + unknown_lang, langs=["en"] * len(english) + [None] * 2
    )
    rows = assess_quality(docs, QualityRules(order=order)).orderBy("doc_id").collect()
    expected = [
        p
        for texts in (english, unknown_lang)
        for p in brute_force_perplexities(texts, order)
    ]
    assert [row.perplexity for row in rows] == pytest.approx(expected)


def test_drops_low_quality_text_and_keeps_prose_with_edge_case_rows(spark):
    generator = ZipfTextGenerator()
    de_generator = ZipfTextGenerator(lang="de")
    line = generator.text(9)
    filler = " ".join(generator.random.choices(generator.vocabulary[:6], k=200))
    prose = [
        *(generator.text(100 + n) for n in range(300)),
        *[generator.text(150)] * 3,
        generator.text(40_000),
        *[generator.text(60)] * 1000,
        f"{line}\n \n \n{line}\n{line}\r\n{generator.text(400)} <é#>\xa0x",
    ]
    low_quality = [
        de_generator.text(200),
        "again " * 50,
        "| " * 30,
        generator.text(19),
        "",
        None,
    ]
    low_quality += [filler, *[generator.text(200).replace(" ", " | ")] * 40]
    ids = [None, *range(299), 7, 7, 7, *range(400, 1402 + len(low_quality))]
    docs = documents(spark, prose + low_quality, ids)
    docs = with_clashing_columns(docs, "language", "doc", "block", "kept", "row")

    rows = assess_quality(docs).collect()
    assert Counter(row[:8] for row in rows) == Counter(
        (doc_id, *measures(text), text in prose)
        for doc_id, text in zip(ids, prose + low_quality)
    )
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(prose)


@pytest.mark.parametrize("crowded", ["en", "de"])
def test_perplexity_bands_tolerate_one_third_near_duplicates(spark, crowded):
    generators = {"en": ZipfTextGenerator(), "de": ZipfTextGenerator(lang="de")}
    sizes = {"en": 900, "de": 100}
    prose = [
        (generators[lang].text(200), lang) for lang in sizes for _ in range(sizes[lang])
    ]
    # The low-quality texts and near-duplicate edits are synthetic.
    low_quality = [
        (generators[lang].text(200).replace(" ", " | ", 40), lang) for lang in sizes
    ]
    original = generators[crowded].text(200)
    near_duplicates = [
        (generators[crowded].edit(original, 1 + n % 8), crowded) for n in range(500)
    ]
    texts, langs = zip(*prose, *low_quality, *near_duplicates)

    rows = (
        assess_quality(documents(spark, texts, langs=langs)).orderBy("doc_id").collect()
    )
    assert [row.kept for row in rows] == [True] * 1000 + [False] * 2 + [True] * 500
    baseline_rows = [row for row in rows[:1000] if row.lang == crowded]
    _, median, upper_quartile = quantiles(
        math.log(row.perplexity) for row in baseline_rows
    )
    band_width = QualityRules().upper_deviations * (upper_quartile - median) / 0.6745
    assert math.log(baseline_rows[0].upper_band) - median == pytest.approx(
        band_width, rel=0.15
    )


def test_lower_band_rejects_keyword_stuffing_and_keeps_duplicated_prose(spark):
    generator = ZipfTextGenerator()
    original = generator.text(200)
    duplicates = [generator.text(200)] * 50 + [
        generator.edit(original, 2) for _ in range(50)
    ]
    # Synthetic examples of keyword stuffing and word repetition.
    keywords = [generator.vocabulary[n : n + 8] for n in (500, 600, 700, 700, 700)]
    low_quality = [
        " ".join(generator.random.choices(words, k=300)) for words in keywords
    ]
    low_quality += [low_quality[0]] * 20 + [
        " ".join(f"{word} " * 7 for word in generator.vocabulary[900:930])
    ]
    texts = low_quality + duplicates + [generator.text(200) for _ in range(300)]

    rows = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in rows)
    assert all(
        row.perplexity < row.lower_band for row in rows[: len(low_quality + duplicates)]
    )
    assert [row.kept for row in rows] == [text not in low_quality for text in texts]


def test_upper_band_rejects_wrong_language_and_keeps_foreign_quotation(spark):
    generator = ZipfTextGenerator()
    de_generator = ZipfTextGenerator(lang="de")
    prose = [generator.text(200) for _ in range(300)] + [
        f"{generator.text(190)} {de_generator.text(10)}"
    ]
    # Synthetic texts labelled with the wrong language.
    mislabelled = [de_generator.text(n_words) for n_words in (20, 22, 24, 200)]
    rows = (
        assess_quality(documents(spark, prose + mislabelled))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed or row.n_symbols for row in rows)
    assert [row.kept for row in rows] == [True] * len(prose) + [False] * len(
        mislabelled
    )


def test_rows_with_same_id_are_spread_across_blocks(spark, monkeypatch):
    def keys_to_score_with_size_limit(block, order):
        if len(block) > 100:
            raise MemoryError(f"A block of {len(block)} rows")
        return keys_to_score(block, order)

    monkeypatch.setattr(hash_tables, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(quality, "keys_to_score", keys_to_score_with_size_limit)
    generator = ZipfTextGenerator()
    texts = (
        [generator.text(30)] * 300
        + [generator.text(40) for _ in range(300)]
        + [None] * 300
    )
    rows = assess_quality(documents(spark, texts, ids=[1] * 900)).collect()
    assert Counter(row.n_words for row in rows) == {30: 300, 40: 300, 0: 300}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_table_or_blank_texts(spark, texts):
    rows = assess_quality(documents(spark, texts)).collect()
    assert [(row.kept, row.perplexity) for row in rows] == [(False, None)] * len(texts)


def test_query_agrees_with_held_out_labels(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    rows = document_quality(spark, medium_folder).join(labels_df, "doc_id").collect()
    high_quality_kept = [
        row.kept for row in rows if row.quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if not row.quality]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.15 * len(low_quality_kept)
