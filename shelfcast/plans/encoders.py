"""Fit and apply per-series encoders, saved as a standalone table for externally stored models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import EVENT_COLUMN, ROW_KEY, SERIES_CATEGORICAL_COLUMNS
from shelfcast.operators.cleaning import fill_events
from shelfcast.operators.encoding import apply_series_encoders, fit_series_encoders
from shelfcast.operators.rows import deduplicate_days, filter_date_range
from shelfcast.sources.inputs import read_history
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.schemas import MODEL_INPUT

CATEGORIES = [*SERIES_CATEGORICAL_COLUMNS, EVENT_COLUMN]


def _read_days(spark: SparkSession, history: str, *extra_columns: str) -> DataFrame:
    schema = {
        name: MODEL_INPUT[name] for name in (*ROW_KEY, *CATEGORIES, *extra_columns)
    }
    return fill_events(deduplicate_days(read_history(spark, history, schema)))


def fit_encoders(
    spark: SparkSession, history: str, encoders: str, cutoff: date | None = None
) -> DataFrame:
    """Fit each series' encoders on its history through ``cutoff`` and save them, keyed by series."""
    days = filter_date_range(_read_days(spark, history, "sales"), until=cutoff)
    return write_table(fit_series_encoders(days), encoders)


def apply_encoders(
    spark: SparkSession, history: str, encoders: str, after: date | None = None
) -> DataFrame:
    """Encode daily rows with their series' saved encoders. The sales column is not required."""
    days = filter_date_range(_read_days(spark, history), after=after)
    return apply_series_encoders(days, read_table(spark, encoders)).drop(*CATEGORIES)
