"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark decodes thousands of rows per batch, but a batch never spans row groups. Small row groups
# keep batches within memory for tables where each row holds an entire model or series.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 2**20)}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared folder."""
    folder = _scope_folder.get() or get_shared_folder(spark).rstrip("/")
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a temporary folder that is deleted when the block exits.

    Write or collect results inside the block, since they may depend on those tables.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, and downstream queries benefit from column
    pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**SMALL_ROW_GROUPS, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
