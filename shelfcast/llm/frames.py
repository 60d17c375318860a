"""Column expressions and materialization helpers shared by the operators."""

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfcast.session import TUNING_SETTINGS, apply_tuning
from shelfcast.workspace import materialize, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python tasks allocate several batch-sized arrays, so keep Arrow batches of text small.
CORPUS_TUNING = {**TUNING_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_WAVE_BYTES = 24 * 2**20


def tune_for_corpora(spark: SparkSession) -> SparkSession:
    """Apply the ``CORPUS_TUNING`` settings that are not already set on the session."""
    return apply_tuning(spark, CORPUS_TUNING)


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(name, lit(""))


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    )


def compute_partition_count(total_size: float, partition_size: float) -> int:
    """Return the number of partitions needed for ``total_size``, with a minimum of one."""
    return max(math.ceil(total_size / partition_size), 1)


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate table and have Spark delete its upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection, so an operator's peak disk
    usage would be the sum of all its steps instead of the largest one.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, compute())


def compute_pass_count(n_bytes: int, max_passes: int) -> int:
    """Return the number of passes for a corpus, keeping each large enough to justify a job."""
    return min(compute_partition_count(n_bytes, _LEAST_WAVE_BYTES), max_passes)


def run_in_passes(n_passes: int, wave: Callable[[int], DataFrame]) -> DataFrame:
    """Materialize passes sequentially to limit shuffle disk usage, then union the results.

    More passes trade extra input scans for lower peak disk usage and never change the result.
    """
    return reduce(
        DataFrame.unionByName,
        [store(wave(pass_index)) for pass_index in range(n_passes)],
    )
