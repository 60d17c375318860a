"""Data distribution helpers: size-checked broadcasts, salted joins and repartitioning by group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from shelfcast.columns import SERIES_KEY

MAX_BROADCAST_ROWS = 100_000
N_SALTS = 16
TASKS_PER_CORE = 4


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. It should be cheap to count."""
    return broadcast(df) if df.count() <= max_rows else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting a small key set to avoid a shuffle."""
    return df.join(broadcast_if_small(keys), keys.columns, "left_semi").select(
        *df.columns
    )


def salted_join_to_series(
    series: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join a lookup table with one row per item or store to the matching series.

    One item or store may account for a large share of all series, so the join key is salted. This
    also gives each side its own shuffle, which Spark needs to split a skewed partition further.
    """
    salted = series.withColumn("_salt", pmod(F.hash(*SERIES_KEY), lit(N_SALTS)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(N_SALTS - 1))))
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")


def repartition_by_group(
    df: DataFrame, group_columns: Sequence[str], n_groups: int, max_groups_per_task: int
) -> DataFrame:
    """Repartition by group for work that is compute-heavy relative to its data size.

    Uses enough partitions to keep all cores busy and to make a failed task cheap to retry.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_groups, TASKS_PER_CORE * n_cores),
        math.ceil(n_groups / max_groups_per_task),
        1,
    )
    return df.repartition(n_partitions, *group_columns)
