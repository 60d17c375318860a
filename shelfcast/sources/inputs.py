"""Readers for job inputs that detect the storage format from the location."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import ROW_KEY
from shelfcast.functions.values import all_not_null
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.parquet import read_table
from shelfcast.sources.revised_table import VersionedTable
from shelfcast.sources.sqlite import list_tables, read_database_table

logger = logging.getLogger(__name__)

DATABASE_SUFFIXES = (".db", ".sqlite", ".sqlite3")

TABLE_SCHEMAS = {
    "calendar_days": schemas.CALENDAR,
    "sell_prices": schemas.PRICES,
    "daily_panel": schemas.PANEL,
    "training_history": schemas.RESEARCH_INPUT,
    "sales_feed": schemas.SALES_REPORTS,
    "forecast_lines": schemas.TEXT_LINES,
    "forecast_log": schemas.FORECAST_LOG,
    "series_models": schemas.MODELS,
}

# Fallback names that a source database may use for two of the raw tables.
DATABASE_TABLE_NAMES = {"calendar_days": "calendar", "sales_wide": "sales"}


def table_path(folder: str, table_name: str) -> str:
    """Return the Parquet path of a table in a data folder."""
    return f"{folder}/{table_name}.parquet"


def load(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a named table from a folder of Parquet tables or from a SQLite file."""
    if location.endswith(DATABASE_SUFFIXES):
        source_table = (
            table_name
            if table_name in list_tables(location)
            else DATABASE_TABLE_NAMES.get(table_name, table_name)
        )
        df = read_database_table(spark, location, source_table)
    else:
        df = read_table(spark, table_path(location, table_name))
    is_wide = table_name == "sales_wide"
    schema = (
        schemas.wide_sales_schema(df.columns) if is_wide else TABLE_SCHEMAS[table_name]
    )
    return schemas.conform_to_schema(df, schema, f"{table_name} in {location}")


def read_history(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema = schemas.MODEL_INPUT,
    multiline: bool = False,
) -> DataFrame:
    """Read daily history, warning that rows with a null store, item or date are dropped downstream.

    ``path`` is a CSV file or folder ending in ``.csv`` or ``.csv.gz``, the output of a job that
    maintains a versioned panel, or a Parquet table. ``multiline`` allows line breaks inside quoted
    fields, but makes files non-splittable, so each is read by a single task.
    """
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        df = read_csv(spark, path, schema, multiline=multiline)
    elif (versioned_table := VersionedTable(spark, f"{path}/panel")).revision() >= 0:
        df = schemas.conform_to_schema(versioned_table.read(), schema, path)
    else:
        df = read_table(spark, path, schema)
    if n_null_key_rows := df.filter(~all_not_null(ROW_KEY)).count():
        logger.warning(
            "%d rows of %s lack a store, item or date and are left out",
            n_null_key_rows,
            path,
        )
    return df
