"""Load analysis input tables from a data folder.

Each analysis is a standalone job that may receive any SparkSession, so these helpers also apply
the library's performance settings wherever the session has not already configured them.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import apply_tuning, ensure_min_shuffle_partitions
from shelfcast.sources import files, inputs

# 4 MiB of Parquet holds up to about one million daily rows.
BYTES_PER_PARTITION = 4 * 2**20


def tune_session_for_table(
    spark: SparkSession,
    folder: str,
    name: str,
    bytes_per_partition: int = BYTES_PER_PARTITION,
) -> SparkSession:
    """Apply the library's settings and ensure enough shuffle partitions for the table's size."""
    n_bytes = files.size_of(spark, inputs.table_path(folder, name))
    ensure_min_shuffle_partitions(spark, math.ceil(n_bytes / bytes_per_partition))
    return apply_tuning(spark)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Tune the session for a table and load it."""
    return inputs.load(tune_session_for_table(spark, folder, name), folder, name)


def prepare_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Tune the session for a table and return its path, for jobs that read their own input."""
    tune_session_for_table(spark, folder, name)
    return inputs.table_path(folder, name)
