"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last return documents. ``run`` materializes each stage's output in the shared checkpoint
directory and passes that table to the next stage. Usage::

    python corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.frames import materialize_and_clean_up, tune_for_corpora
from shelfcast.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import filter_quality
from shelfcast.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.session import build_session
from shelfcast.workspace import scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their language's perplexity range.

    Null and empty texts are dropped. Nulls in other columns are allowed, and duplicate rows are
    kept or dropped together.
    """
    return filter_quality(_prepare_stage_input(spark, docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one row, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(_prepare_stage_input(spark, docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``.

    No rows are dropped. A null text stays null, with a null length.
    """
    redacted = redact_secrets(_prepare_stage_input(spark, docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights of 5, 2, 1, capped at three epochs.

    Copies keep their ``doc_id``. A null source sorts last, and texts without words are dropped.
    """
    docs = _prepare_stage_input(spark, docs)
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return explode_copies(mixed).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into sequences of 1,024 tokens."""
    return pack_documents(_prepare_stage_input(spark, docs))


PIPELINE_STAGES = [
    ("quality_rules", reject_junk),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output."""

    def apply_stages() -> DataFrame:
        df = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in PIPELINE_STAGES:
            df = materialize_and_clean_up(spark, partial(stage, spark, df, sf_dir))
        return df

    return materialize_and_clean_up(spark, apply_stages)


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tune the session, since a stage may run standalone, and drop any extra columns."""
    tune_for_corpora(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
