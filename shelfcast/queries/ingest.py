"""Ingestion queries for raw tables, input files and sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import ROW_KEY, SERIES_KEY
from shelfcast.operators import ordering, raw_tables, rows
from shelfcast.operators.exploration import mean_sales_by
from shelfcast.operators.profiling import table_extent
from shelfcast.plans import ingest
from shelfcast.queries.data_folder import load, prepare_table_path
from shelfcast.queries.periods import TRAINING_END, VALIDATION_END
from shelfcast.session import apply_tuning
from shelfcast.workspace import new_scratch_path


def _union_splits(splits: dict[str | None, DataFrame]) -> DataFrame:
    return rows.union_all(
        [
            df.withColumn("split", lit(name).cast("string"))
            for name, df in splits.items()
        ]
    )


def _load_dated_sales(spark: SparkSession, folder: str) -> DataFrame:
    sales = raw_tables.unpivot_sales(load(spark, folder, "sales_wide"), distinct=True)
    return raw_tables.join_calendar(sales, load(spark, folder, "calendar_days"))


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten data quality checks on the raw tables and count the violations of each."""
    tables = [load(spark, folder, name) for name in ingest.RAW_TABLES]
    return raw_tables.validate_raw_tables(*tables)


def unpivot_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide sales table to one row per input series and day."""
    return raw_tables.unpivot_sales(load(spark, folder, "sales_wide"))


def join_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Join deduplicated daily sales to the calendar on the day code to add the date and week."""
    return _load_dated_sales(spark, folder).select(
        *SERIES_KEY, "d", "sales", "date", "wm_yr_wk"
    )


def join_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily sales in long format to their weekly shelf prices."""
    prices = load(spark, folder, "sell_prices")
    sales_with_prices = raw_tables.join_prices(join_calendar(spark, folder), prices)
    return sales_with_prices.select(*SERIES_KEY, "d", "sales", "wm_yr_wk", "sell_price")


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily panel from the raw tables; undated rows have a null ``split``."""
    apply_tuning(spark)
    splits = ingest.build_panel(
        spark, folder, new_scratch_path(spark, "panel"), TRAINING_END
    )
    undated = splits.pop("undated")
    return _union_splits({**splits, None: undated})


def weekday_sales_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean training-period sales per item and weekday without building the panel."""
    training, _ = rows.temporal_split(_load_dated_sales(spark, folder), TRAINING_END)
    return mean_sales_by(training, "weekday")


def sorted_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten panel rows by series, week and day code to spot-check the price join."""
    sort_columns = ["wm_yr_wk", "d", "date"]
    panel = load(spark, folder, "daily_panel").select(
        *SERIES_KEY, *sort_columns, "sell_price"
    )
    return ordering.sorted_preview(panel, sort_columns).drop("date")


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the size, date range and total sales of the training and validation splits."""
    panel = rows.deduplicate_days(load(spark, folder, "daily_panel"), ["sales"])
    training, validation = rows.temporal_split(panel, TRAINING_END, VALIDATION_END)
    return _union_splits(
        {"training": table_extent(training), "validation": table_extent(validation)}
    )


def split_to_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the model input columns to training and validation CSV files and read them back."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    output_path = new_scratch_path(spark, "csv")
    return _union_splits(
        ingest.export_csv_splits(
            spark, panel_path, output_path, TRAINING_END, VALIDATION_END
        )
    )


def read_forecast_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid lines of the forecast input files and quarantine the malformed ones."""
    lines = load(spark, folder, "forecast_lines")
    return ingest.accept_lines(lines, new_scratch_path(spark, "quarantine"))


def upsert_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the end-of-day reports into the panel and return each row with its merge action."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    reports_path = prepare_table_path(spark, folder, "sales_feed")
    calendar_path = prepare_table_path(spark, folder, "calendar_days")
    output_path = new_scratch_path(spark, "merged-panel")
    merged = ingest.merge_reports(
        spark, panel_path, reports_path, calendar_path, output_path, keep_undated=True
    )
    return merged.select(*ROW_KEY, "sales", "sell_price", "report_id", "action")
