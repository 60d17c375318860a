"""Predefined corpus jobs. Each takes a session and a data directory and returns one DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfcast.llm.embedding_dedup import find_embedding_components
from shelfcast.llm.frames import store, text_or_empty, tune_for_corpora
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from shelfcast.llm.near_duplicates import cluster_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import assess_quality
from shelfcast.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from shelfcast.llm.suffix_dedup import remove_repeated_substrings
from shelfcast.llm.token_counts import length_histogram
from shelfcast.sources.parquet import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Tune the session for text workloads and read a Parquet table from the data directory."""
    return read_table(tune_for_corpora(spark), f"{data_dir}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated substrings of 400+ bytes and hash the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles at weighted similarity 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with the corpus size when truncated to each length."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and perplexity metrics and its filter result."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(serialize_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's edges and connected component within its label at cosine 0.93."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a corpus-sized mix over three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = store(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), size=col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of every chunk."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
