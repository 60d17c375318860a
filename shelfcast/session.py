"""Spark settings for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every expression slows down plans with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect performance only, never results.
TUNING_SETTINGS = {
    # Whole-stage codegen over an 80-column feature matrix generates a method too large for the JVM
    # to compile, making a simple scan ten times slower.
    "spark.sql.codegen.maxFields": "40",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A panel row takes about six bytes in Parquet, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # The same row is 20x larger in a hash table. These two settings keep each task near a million
    # rows; with Spark's defaults, deduplication exceeds memory and uses sort-based aggregation.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Tracks the partition count last set by the library, to distinguish it from a user override.
_MANAGED_PARTITIONS_KEY = "shelfcast.shuffleWidth"


def apply_tuning(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the initial shuffle partition count to ``min_partitions`` unless the user has set it.

    Spark coalesces small partitions of an aggregation or window but never splits large ones, so
    with a fixed partition count the rows per task grow with the table.
    """
    current_partitions = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    is_managed = current_partitions is None or current_partitions == spark.conf.get(
        _MANAGED_PARTITIONS_KEY, None
    )
    if is_managed and min_partitions > int(
        current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for key in (INITIAL_PARTITIONS_KEY, _MANAGED_PARTITIONS_KEY):
            spark.conf.set(key, str(min_partitions))


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("shelfcast")
    return apply_tuning(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
