"""Per-language n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is trained on every document without size-based pruning, so it is stored as sharded
sorted hash arrays, one table per n-gram length. Counting runs from the highest order down: each
distinct n-gram increments the continuation count of its suffix and adds its count to the statistics
of its context. Highest-order singletons are counted but do not need a table entry.

A token is the 32-bit hash of a lowercased word with surrounding punctuation stripped. Tokens that
contain markup symbols are treated as out of vocabulary: they are excluded from the n-grams and
scored as unknown words, so that frequent junk cannot receive a high probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    col,
    collect_list,
    flatten,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_blobs,
    mix64,
    numbers,
    concat_ranges,
    run_lengths,
)
from shelfcast.llm.frames import (
    run_in_passes,
    compute_partition_count,
    materialize_and_clean_up,
    text_or_empty,
    compute_pass_count,
)
from shelfcast.llm.hash_tables import (
    BLOCK_BYTES,
    FetchFn,
    ShardedHashTable,
    partition_by_shard,
    assign_shards,
)
from shelfcast.llm.words import WHITE_SPACE, hash_words

# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
SYMBOLS = b"#*$%&|<>"
# Penalty for an unknown word, in nats: roughly the cost of encoding seven arbitrary bytes.
UNKNOWN_WORD_COST = 40.0

_SEPARATORS = WHITE_SPACE + b'.,;:"()'
_COUNTING_PASSES = 4

# Each shard emits three kinds of rows: its hash table ``entry``, the input records for the next
# lower order (``shorter``), and a ``summary`` per language.
_COUNTS_SCHEMA = (
    "kind string, shard int, keys binary, languages binary, words binary, values binary,"
    " language int, summary array<double>"
)
# Summary layout: total count, number of distinct n-grams, and number of n-grams with counts 1 to 4.
_SUMMARY_WIDTH = 6
# Lower-order n-gram layout: its count, followed by its statistics as a context: the total count of
# its continuations and the number of them with a count of 1, 2 and 3+.
_STATISTICS_WIDTH = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """One hash table per n-gram length, starting at 1, and smoothing ``constants`` per ``language``.

    The constants hold five values per length: the total count, the number of distinct n-grams, and
    the three discounts. A final value holds the total unigram discount mass.
    """

    tables: list[ShardedHashTable]
    languages: DataFrame


class _NGrams(NamedTuple):
    """N-grams of the same length, each with a language, a row of words and a row of values."""

    languages: np.ndarray
    words: np.ndarray
    values: np.ndarray


class PerplexityScores(NamedTuple):
    """Per-text token count and mean negative log probabilities, which include the end-of-text marker.

    ``log_perplexity`` uses the full model. ``unigram_log_perplexity`` uses only unigram continuation
    counts (distinct contexts rather than occurrences), so duplicating a text does not make it more
    likely. ``own_log_perplexity`` is like the unigram score, but allows the full model for n-grams
    repeated within the text. It therefore drops with keyword stuffing and repetition, but is barely
    affected by duplicate documents.
    """

    n_tokens: np.ndarray
    log_perplexity: np.ndarray
    unigram_log_perplexity: np.ndarray
    own_log_perplexity: np.ndarray


def language_code() -> Column:
    """Hash ``lang`` to the model's integer language id. Null is treated as its own language."""
    return F.hash("lang").alias("language")


def fit_kneser_ney(docs: DataFrame, order: int, n_bytes: int) -> KneserNeyModel:
    """Fit the model on n-grams of up to ``order`` tokens. ``n_bytes`` is the total size of the texts."""
    if order < 2:
        raise ValueError("The order must be at least 2")
    texts = docs.select(language_code(), text_or_empty().alias("text"))
    n_shards = compute_partition_count(n_bytes, BLOCK_BYTES)
    n_passes = compute_pass_count(n_bytes, _COUNTING_PASSES)
    ngram_counts = materialize_and_clean_up(
        docs.sparkSession, lambda: _count_ngrams(texts, order, n_shards, n_passes)
    )
    entries = ngram_counts.filter(col("kind") == "entry")
    tables = [
        ShardedHashTable(
            entries.filter(col("length") == length),
            n_shards,
            _get_value_width(length, order),
        )
        for length in range(1, order + 1)
    ]
    return KneserNeyModel(
        tables,
        _estimate_smoothing_constants(ngram_counts.filter(col("kind") == "summary")),
    )


def keys_to_score(block: pa.Table, order: int) -> list[np.ndarray]:
    """Return the keys that ``compute_log_perplexities`` looks up in each of the model's tables."""
    return _TokenBatch(block, order).keys


def compute_log_perplexities(
    block: pa.Table, fetch: FetchFn, order: int
) -> PerplexityScores:
    """Score a block of texts with ``language`` and ``constants`` columns.

    The texts are part of the training data, so scoring is leave-one-out: each token's own occurrence
    is excluded from the counts. Otherwise any unique text, however garbled, would score as likely.
    """
    tokens = _TokenBatch(block, order)
    positions = tokens.predicted
    doc_indices = np.repeat(np.arange(len(block)), tokens.lengths + 1)
    constants = numbers(pc.list_flatten(block["constants"])).reshape(len(block), -1)
    constants_by_length = constants[:, :-1].reshape(len(block), order, -1)

    keys = tokens.keys
    count = np.maximum(fetch(order - 1, keys[-1])[positions, 0], 1).astype(float)
    held_out = np.ones(len(positions))
    probability = np.zeros(len(positions))
    remaining_mass = np.ones(len(positions))
    for length in range(order, 0, -1):
        discounts = np.pad(constants_by_length[:, length - 1, 2:], ((0, 0), (1, 0)))
        if length > 1:
            lower_order = fetch(length - 2, keys[length - 2])
            total = lower_order[positions - 1, 1] - held_out
            discount_mass = sum(
                lower_order[positions - 1, 1 + n] * discounts[:, n][doc_indices]
                for n in (1, 2, 3)
            )
        else:
            total = constants_by_length[:, 0, 0][doc_indices] - held_out
            discount_mass = constants[:, -1][doc_indices]
        discount = discounts[doc_indices, np.minimum(count - held_out, 3).astype(int)]
        discount_mass += (
            discount - discounts[doc_indices, np.minimum(count, 3).astype(int)]
        )
        discounted_prob = (count - held_out - discount) / np.maximum(total, 1)
        backoff_weight = np.where(total > 0, discount_mass / np.maximum(total, 1), 1)
        probability += remaining_mass * discounted_prob
        remaining_mass *= backoff_weight
        held_out *= count == 1
        count = lower_order[positions, 0].astype(float)
    uniform = 1 / (constants_by_length[:, 0, 1][doc_indices] - held_out + 1)
    n_tokens = tokens.lengths + tokens.n_unknown

    def to_log_perplexity(probabilities: np.ndarray) -> np.ndarray:
        known_log_prob = np.bincount(doc_indices, np.log(probabilities))
        return (tokens.n_unknown * UNKNOWN_WORD_COST - known_log_prob) / (n_tokens + 1)

    full_prob = probability + remaining_mass * uniform
    unigram_prob = discounted_prob + backoff_weight * uniform
    is_repeated = _mark_duplicate_keys(
        keys[-1][positions] + doc_indices.astype(np.uint64) * GOLDEN_RATIO_64
    )
    return PerplexityScores(
        n_tokens,
        to_log_perplexity(full_prob),
        to_log_perplexity(unigram_prob),
        to_log_perplexity(np.maximum(unigram_prob, full_prob * is_repeated)),
    )


class _TokenBatch:
    """Tokens for a batch of texts, with each text padded by boundary markers (zeros)."""

    def __init__(self, texts: pa.Table | pa.RecordBatch, order: int):
        words = hash_words(pc.utf8_lower(texts["text"]), _SEPARATORS, barred=SYMBOLS)
        known_indices = np.flatnonzero(words.values)
        self.order = order
        self.lengths = np.diff(np.searchsorted(known_indices, words.bounds))
        self.n_unknown = words.lengths - self.lengths
        offsets = lengths_to_offsets(self.lengths + order)
        starts = offsets[:-1] + order - 1
        self.words = np.zeros(offsets[-1], np.uint32)
        self.words[concat_ranges(starts, self.lengths)] = (
            words.values[known_indices] >> 32
        )
        self.languages = np.repeat(numbers(texts["language"]), self.lengths + order)
        self.predicted = concat_ranges(starts, self.lengths + 1)

    @property
    def keys(self) -> list[np.ndarray]:
        """Hash keys of the n-grams ending at each position, one array per n-gram length."""
        shifted = [np.roll(self.words, lag) for lag in reversed(range(self.order))]
        return [
            _hash_ngrams(self.languages, shifted[-length:])
            for length in range(1, self.order + 1)
        ]

    def longest_grams(self) -> _NGrams:
        """Return one highest-order n-gram per predicted token."""
        positions = self.predicted
        words = np.stack(
            [self.words[positions - lag] for lag in reversed(range(self.order))], axis=1
        )
        return _NGrams(
            self.languages[positions], words, np.ones((len(positions), 1), np.float32)
        )


def _get_value_width(length: int, order: int) -> int:
    return 1 if length == order else _STATISTICS_WIDTH


def _hash_ngrams(
    languages: np.ndarray, columns: list[np.ndarray] | np.ndarray
) -> np.ndarray:
    return reduce(
        lambda keys, words: mix64(keys + words),
        columns,
        languages.astype("u8") * GOLDEN_RATIO_64,
    )


def _mark_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    sort_indices = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[sort_indices]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[sort_indices[pair_starts]] = is_duplicate[
        sort_indices[pair_starts + 1]
    ] = True
    return is_duplicate


def _aggregate_ngrams(
    ngrams: _NGrams, keys: np.ndarray | None = None
) -> tuple[np.ndarray, _NGrams]:
    """Group n-grams by key and sum their values. Return the sorted keys and their n-grams."""
    keys = _hash_ngrams(ngrams.languages, ngrams.words.T) if keys is None else keys
    sort_indices = np.argsort(keys)
    starts, lengths = run_lengths(keys[sort_indices])
    group_ids = np.repeat(np.arange(len(starts)), lengths)
    first_rows = sort_indices[starts]
    sums = [
        np.bincount(group_ids, column)
        for column in ngrams.values.take(sort_indices, axis=0).T
    ]
    values = np.stack(sums, axis=1).astype(np.float32)
    return keys[first_rows], _NGrams(
        ngrams.languages[first_rows], ngrams.words.take(first_rows, axis=0), values
    )


def _count_ngrams(
    texts: DataFrame, order: int, n_shards: int, n_passes: int
) -> DataFrame:
    """Compute the entries and summaries for every ``length``. Each pass counts a subset of the shards."""

    def count_pass(
        pass_index: int, length: int, higher_order: DataFrame | None
    ) -> DataFrame:
        if higher_order is None:
            records = texts.mapInArrow(
                partial(
                    _extract_ngrams,
                    order=order,
                    n_shards=n_shards,
                    wave=(pass_index, n_passes),
                ),
                "shard int, languages binary, words binary, values binary",
            )
        else:
            is_pass_input = (col("kind") == "shorter") & (
                col("shard") % n_passes == pass_index
            )
            records = higher_order.filter(is_pass_input).select(
                "shard", *_NGrams._fields
            )
        return records.groupBy("shard").applyInArrow(
            lambda shard: _count_shard(shard, length, order, n_shards), _COUNTS_SCHEMA
        )

    counts_by_length, counts = [], None
    for length in range(order, 0, -1):
        counts = run_in_passes(
            n_passes, partial(count_pass, length=length, higher_order=counts)
        )
        counts_by_length.append(
            counts.filter(col("kind") != "shorter").withColumn("length", lit(length))
        )
    return reduce(DataFrame.unionByName, counts_by_length).drop("languages", "words")


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int, wave: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    pass_index, n_passes = wave
    for batch in batches:
        ngrams = _TokenBatch(batch, order).longest_grams()
        keys = _hash_ngrams(ngrams.languages, ngrams.words.T)
        pass_rows = np.flatnonzero(
            assign_shards(keys, n_shards) % n_passes == pass_index
        )
        keys, ngrams = _aggregate_ngrams(
            _NGrams(*(column.take(pass_rows, axis=0) for column in ngrams)),
            keys[pass_rows],
        )
        yield from partition_by_shard(keys, n_shards, **ngrams._asdict()).to_batches()


def _count_shard(records: pa.Table, length: int, order: int, n_shards: int) -> pa.Table:
    keys, ngrams = _aggregate_ngrams(
        _NGrams(
            from_blobs(records["languages"], np.int32)[0],
            from_blobs(records["words"], np.uint32)[0].reshape(-1, length),
            from_blobs(records["values"], np.float32)[0].reshape(
                -1, _get_value_width(length, order)
            ),
        )
    )
    should_store = (ngrams.values[:, 0] > 1) | (length < order)
    tables_by_kind = {
        "entry": partition_by_shard(
            keys[should_store],
            n_shards,
            keys=keys[should_store],
            values=ngrams.values[should_store],
        ),
        "summary": _summarise_counts(ngrams),
    }
    propagated_rows = np.flatnonzero((ngrams.values[:, 0] > 0) & (length > 1))
    keys, lower_order = _aggregate_ngrams(
        _derive_lower_order_stats(
            _NGrams(*(column.take(propagated_rows, axis=0) for column in ngrams))
        )
    )
    tables_by_kind["shorter"] = partition_by_shard(
        keys, n_shards, **lower_order._asdict()
    )
    return pa.concat_tables(
        [
            table.append_column("kind", pa.repeat(kind, len(table)))
            for kind, table in tables_by_kind.items()
        ],
        promote_options="default",
    )


def _derive_lower_order_stats(ngrams: _NGrams) -> _NGrams:
    """Compute each distinct n-gram's contribution to the statistics of its suffix and its context."""
    count = ngrams.values[:, 0]
    values = np.zeros((2, len(count), _STATISTICS_WIDTH), np.float32)
    values[0, :, 0] = 1
    values[1, :, 1:] = np.stack([count, count == 1, count == 2, count > 2], axis=1)
    words = np.concatenate([ngrams.words[:, 1:], ngrams.words[:, :-1]])
    return _NGrams(
        np.tile(ngrams.languages, 2), words, values.reshape(-1, _STATISTICS_WIDTH)
    )


def _summarise_counts(ngrams: _NGrams) -> pa.Table:
    languages, group_ids = np.unique(ngrams.languages, return_inverse=True)
    count = ngrams.values[:, 0]
    terms = [count, count > 0, *(count == n for n in (1, 2, 3, 4))]
    sums = np.stack([np.bincount(group_ids, term) for term in terms], axis=1)
    return pa.table({"language": languages, "summary": sums.tolist()})


def _estimate_smoothing_constants(summaries: DataFrame) -> DataFrame:
    """Build each language's ``constants``, estimating the discounts from the counts of counts."""
    total, n_grams, *n = (
        F.sum(col("summary")[index]) for index in range(_SUMMARY_WIDTH)
    )
    ratio = try_divide(n[0], n[0] + 2 * n[1])
    estimates = [k - (k + 1) * ratio * try_divide(n[k], n[k - 1]) for k in (1, 2, 3)]
    is_valid = (least(*n) > 0) & (least(*estimates) > 0)
    discounts = [
        when(is_valid, estimate).otherwise(fallback)
        for estimate, fallback in zip(estimates, FALLBACK_DISCOUNTS)
    ]
    discount_mass = (
        discounts[0] * n[0]
        + discounts[1] * n[1]
        + discounts[2] * (n_grams - n[0] - n[1])
    )
    stats_by_length = array_sort(
        collect_list(struct("length", "constants", "reserved"))
    )
    constants = array_append(
        flatten(stats_by_length["constants"]), stats_by_length[0]["reserved"]
    )
    return (
        summaries.groupBy("language", "length")
        .agg(
            array(total, n_grams, *discounts).alias("constants"),
            discount_mass.alias("reserved"),
        )
        .groupBy("language")
        .agg(constants.alias("constants"))
    )
