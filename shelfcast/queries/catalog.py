"""Registry of built-in analyses, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    exploration,
    features,
    forecasting,
    ingest,
    modelling,
    quality,
    replays,
)
from shelfcast.sources.parquet import write_table

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        quality,
        exploration,
        features,
        modelling,
        forecasting,
        replays,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def analyse(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run the named analysis on a data folder, writing the result to ``output`` if given."""
    if name not in ANALYSES:
        raise ValueError(
            f"Unknown analysis {name}; choose from {', '.join(sorted(ANALYSES))}"
        )
    result = ANALYSES[name](spark, folder)
    return result if output is None else write_table(result, output)
