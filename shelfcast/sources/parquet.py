"""Read and write Parquet tables, the interchange format between jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import check_replaceable
from shelfcast.sources.schemas import Schema, conform_to_schema
from shelfcast.workspace import run_concurrently


@contextmanager
def expecting(path: str) -> Iterator[None]:
    """Re-raise Spark's missing-input errors as ``FileNotFoundError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No data at {path}") from error
        raise


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table, conforming it to ``schema`` if one is given."""
    with expecting(path):
        df = spark.read.parquet(path)
    return df if schema is None else conform_to_schema(df, schema, path)


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``output_dir/<name>`` and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))
