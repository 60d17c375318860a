"""Exact token statistics for a corpus, all derived from one histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram is always
small. Persist it to compute statistics for any context limit without tokenizing again.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfcast.llm.frames import store, text_or_empty
from shelfcast.llm.tokenizing import broadcast_encoder
from shelfcast.operators.ordering import add_running_totals


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts))

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with reverse cumulative totals.

    ``n_documents`` counts documents of exactly that length. ``documents_from`` counts those of at
    least that length, and ``tokens_from`` is their total token count. ``truncated_tokens`` is the
    corpus size if every document is truncated to that length, and ``share_within`` is the fraction
    of documents that fit without truncation.

    Only ``text`` is read. Every row is counted, including duplicates; a null or empty text has
    length 0. An empty input produces an empty histogram.
    """
    lengths = count_tokens(docs.select("text"), tokenizer_path)
    bins = store(lengths.groupBy("n_tokens").agg(count("*").alias("n_documents")))
    length = col("n_tokens")
    doc_count = col("n_documents")
    total_docs, total_tokens = bins.agg(
        F.sum(doc_count), F.sum(doc_count * length)
    ).first()
    running_totals = add_running_totals(
        bins,
        [length.desc()],
        {"documents_from": doc_count, "tokens_from": doc_count * length},
    )
    tokens_lost = col("tokens_from") - length * col("documents_from")
    n_within_limit = (total_docs or 0) - col("documents_from") + doc_count
    return running_totals.withColumns(
        {
            "truncated_tokens": (total_tokens or 0) - tokens_lost,
            "share_within": n_within_limit / (total_docs or 1),
        }
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of ``n_documents``, ``n_tokens`` and ``longest`` length; zeros if empty."""
    return histogram.agg(
        zeroifnull(F.max("documents_from")).alias("n_documents"),
        zeroifnull(F.max("tokens_from")).alias("n_tokens"),
        zeroifnull(F.max("n_tokens")).alias("longest"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given fraction (``share``) of documents."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Shares must lie between 0 and 1")
    total_docs = corpus_totals(histogram).first().n_documents
    quantile_specs = [
        struct(
            lit(float(probability)).alias("share"),
            lit(int((1 - Decimal(str(probability))) * total_docs))
            .cast("long")
            .alias("may_exceed"),
        )
        for probability in probabilities
    ]
    return (
        histogram.select("*", inline(array(*quantile_specs)))
        .filter(col("documents_from") - col("n_documents") <= col("may_exceed"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    n_truncated_docs = zeroifnull(F.max(when(exceeds_limit, col("documents_from"))))
    tokens_lost = (
        zeroifnull(F.max(when(exceeds_limit, col("tokens_from"))))
        - limit * n_truncated_docs
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            n_truncated_docs.alias("documents_cut"),
            (F.max("tokens_from") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )
