"""Quality filtering with length and repetition rules, followed by per-language perplexity bounds.

Under a language model trained on the corpus itself, unusually high perplexity indicates garbled,
keyword-stuffed or wrong-language text, and unusually low perplexity indicates filler. Both bounds
are relative to the language's median, so almost nothing is dropped from a clean corpus.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    median,
    min_by,
    octet_length,
    percentile,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import GOLDEN_RATIO_64
from shelfcast.llm.frames import store, materialize_and_clean_up, text_or_empty
from shelfcast.llm.hash_tables import FetchFn, map_with_lookups
from shelfcast.llm.kneser_ney import (
    SYMBOLS,
    fit_kneser_ney,
    keys_to_score,
    language_code,
    compute_log_perplexities,
)
from shelfcast.llm.words import WHITE_SPACE, RaggedHashes, hash_windows, hash_words
from shelfcast.operators.distribution import broadcast_if_small

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SCORING_PASSES = 6
# Per-row overhead added to the text size. Caps the row count of a block of empty texts.
_BYTES_PER_ROW = 64
# Whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
# The upper quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745
# MinHash signature length and shingle size (in words) for near-duplicate detection.
_N_MINHASHES = 16
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` may fall
    in ``repeat_window``-word windows that repeat within the document. Its log perplexity under an
    n-gram model of the given ``order`` may be up to ``upper_deviations`` robust standard deviations
    above its language's median and ``lower_deviations`` below. The bounds widen for documents
    shorter than the median, since a mean over fewer tokens has higher variance.

    Having many duplicates also lowers perplexity without implying low quality, so a document is
    exempt from the lower bound if its ``own_perplexity`` is within the same margin of that metric's
    median. ``own_perplexity`` reflects only the document's word choice and its internally repeated
    n-grams. Languages with fewer than ``min_documents`` documents have no bounds. Exact and near
    duplicates count as one document, both toward that minimum and when computing the bounds.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    order: int = 2
    upper_deviations: float = 5.0
    lower_deviations: float = 5.0
    min_documents: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``docs``.

    The columns are ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``lang``, ``perplexity``,
    ``unigram_perplexity``, ``lower_band``, ``upper_band`` and ``own_perplexity``. The perplexity
    bounds are inclusive.

    A null text has no words and is rejected. A text without tokens has a null perplexity and is
    also rejected. A null ``lang`` is treated as a separate language. A null ``doc_id`` stays null.
    Duplicate rows are each counted and get the same result.
    """
    score_columns = [
        "perplexity",
        "unigram_perplexity",
        "lower_band",
        "upper_band",
        "own_perplexity",
    ]
    return _score_and_apply_rules(docs, rules).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "lang", *score_columns
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    rejected_keys = store(
        _score_and_apply_rules(docs, rules)
        .filter(~col("kept"))
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), _row_key())
    return keyed_docs.join(rejected_keys, "doc", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a join key from id, text and language. Rows with equal keys get the same result."""
    version = xxhash64(text_or_empty(), "lang").alias("version")
    return struct(col("doc_id").cast("long").alias("id"), version).alias("doc")


def _score_and_apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    score = col("log_perplexity")
    own_score = col("own_log_perplexity")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored = materialize_and_clean_up(docs.sparkSession, lambda: _score(docs, rules))
    scored = scored.withColumn(
        "base_failed", (n_words < rules.min_words) | too_repetitive
    )

    # Exact quantiles keep a count per distinct value, so round to limit the cardinality.
    quartiles = percentile(F.round(score, 3), [0.5, 0.75])
    language_stats = store(
        _deduplicate_scores(scored.filter(~col("base_failed") & score.isNotNull()))
        .groupBy("language")
        .agg(
            count("*").alias("n_documents"),
            quartiles[0].alias("median"),
            ((quartiles[1] - quartiles[0] + 0.001) / _QUARTILE_Z_SCORE).alias(
                "deviation"
            ),
            median(F.round(own_score, 3)).alias("uncopied_median"),
            median("n_tokens").alias("usual_tokens"),
        )
        .filter(col("n_documents") >= rules.min_documents)
    )
    length_factor = sqrt(greatest(try_divide("usual_tokens", "n_tokens"), lit(1)))
    lower_bound = (
        col("median") - rules.lower_deviations * col("deviation") * length_factor
    )
    upper_bound = (
        col("median") + rules.upper_deviations * col("deviation") * length_factor
    )
    # A large duplicate cluster makes the two scores diverge, so compare each to its own median.
    is_exempt = own_score - col("uncopied_median") >= lower_bound - col("median")
    within_bounds = (score <= upper_bound) & ((score >= lower_bound) | is_exempt)
    return scored.join(
        broadcast_if_small(language_stats), "language", "left"
    ).withColumns(
        {
            "kept": ~col("base_failed")
            & score.isNotNull()
            & coalesce(within_bounds, lit(True)),
            "perplexity": exp(score),
            "unigram_perplexity": exp("unigram_log_perplexity"),
            "own_perplexity": exp("own_log_perplexity"),
            "lower_band": exp(lower_bound),
            "upper_band": exp(upper_bound),
        }
    )


def _deduplicate_scores(scored: DataFrame) -> DataFrame:
    """Return ``language``, ``n_tokens`` and log perplexities once per near-duplicate cluster.

    Each MinHash value is assigned to the text with the lowest ``version`` that has it, and a text
    is kept if it is assigned most of its own values. A single MinHash is not enough: any duplicate
    whose edit happens to contain the minimum shingle would count separately, and a large cluster
    has hundreds of those.
    """
    score_columns = ["n_tokens", "log_perplexity", "own_log_perplexity"]
    return (
        scored.select(
            "language",
            "doc.version",
            *score_columns,
            explode("min_hashes").alias("hash"),
        )
        .groupBy("language", "hash")
        .agg(
            *(
                min_by(name, "version").alias(name)
                for name in ["version", *score_columns]
            )
        )
        .groupBy("language", "version", *score_columns)
        .count()
        .filter(2 * col("count") > _N_MINHASHES)
    )


def _score(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the quality metrics and perplexities of every row.

    Duplicates of a row would all land in the same block and cause skew, so any duplicates are
    dropped before scoring and the scores are joined back afterwards.
    """
    texts = docs.select(
        _row_key(), "lang", language_code(), text_or_empty().alias("text")
    )
    n_bytes, n_duplicates = (
        texts.groupBy("doc")
        .agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW).alias("size"),
            count("*").alias("n"),
        )
        .agg(zeroifnull(F.sum("size")), F.sum(col("n") - 1))
        .first()
    )
    model = fit_kneser_ney(docs, rules.order, n_bytes)
    distinct_texts = texts.distinct() if n_duplicates else texts
    metrics_schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    scored = map_with_lookups(
        distinct_texts.join(broadcast_if_small(store(model.languages)), "language"),
        model.tables,
        partial(keys_to_score, order=rules.order),
        partial(_score_block, rules=rules),
        "doc struct<id: long, version: long>, lang string, language int, min_hashes array<long>,"
        f" {metrics_schema}, n_tokens long, log_perplexity double, unigram_log_perplexity double,"
        " own_log_perplexity double",
        deal_by=col("doc"),
        n_bytes=n_bytes,
        max_waves=_SCORING_PASSES,
    ).withColumn("doc_id", col("doc.id"))
    return texts.select("doc").join(scored, "doc") if n_duplicates else scored


def _score_block(block: pa.Table, fetch: FetchFn, rules: QualityRules) -> pa.Table:
    scores = compute_log_perplexities(block, fetch, rules.order)
    words = hash_words(block["text"])
    windows = hash_windows(words, rules.repeat_window)
    contents = block["text"].cast(pa.binary()).to_pylist()
    return pa.table(
        {
            "doc": block["doc"].cast(
                pa.struct({"id": pa.int64(), "version": pa.int64()})
            ),
            "lang": block["lang"],
            "language": block["language"],
            "min_hashes": _compute_minhashes(words),
            "n_words": words.lengths,
            "word_chars": [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in contents
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in contents
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in contents],
            "n_repeat_words": [
                _count_repeated_words(windows.values[start:end], rules.repeat_window)
                for start, end in pairwise(windows.bounds)
            ],
            "n_tokens": scores.n_tokens,
            "log_perplexity": pa.array(
                scores.log_perplexity, mask=scores.n_tokens == 0
            ),
            "unigram_log_perplexity": scores.unigram_log_perplexity,
            "own_log_perplexity": scores.own_log_perplexity,
        }
    )


def _compute_minhashes(words: RaggedHashes) -> pa.Array:
    """Compute each text's MinHash signature: its minimum shingle hash under each permutation."""
    shingles, offsets = hash_windows(words, _SHINGLE_WORDS, pad=True)
    min_hashes = []
    for _ in range(_N_MINHASHES):
        shingles *= GOLDEN_RATIO_64
        min_hashes.append(np.minimum.reduceat(shingles, offsets[:-1]))
    return pa.array(
        np.stack(min_hashes, axis=1).view(np.int64).tolist(), pa.list_(pa.int64())
    )


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(window_hashes: np.ndarray, size: int) -> int:
    """Count the words covered by windows that occur more than once in the text."""
    sorted_hashes = np.sort(window_hashes)
    if not (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        return 0
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(counts[inverse] > 1)
    return size + int(np.minimum(np.diff(starts), size).sum())
