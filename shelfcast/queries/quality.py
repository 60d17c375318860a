"""Profiling and cleaning queries for the daily panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import (
    POOLED_CATEGORICAL_COLUMNS,
    SECOND_EVENT_COLUMNS,
    SERIES_KEY,
)
from shelfcast.operators import cleaning, profiling, rows, series, sketches
from shelfcast.plans.research import clean_stage
from shelfcast.queries.data_folder import load, prepare_table_path
from shelfcast.queries.periods import TRAINING_END, VALIDATION_END
from shelfcast.workspace import new_scratch_path

MEASURES = ["sales", "sell_price"]


def _load_panel(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "daily_panel")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column's type, null count and cardinality to decide which to drop or impute."""
    return profiling.profile_columns(_load_panel(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column. This check is cheap enough to run after every load."""
    return profiling.null_counts(_load_panel(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts per column to cheaply detect constants and identifiers."""
    return sketches.approx_distinct_counts(_load_panel(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows per store, comparing all columns except the date."""
    return profiling.duplicate_count(
        _load_panel(spark, folder), by="store_id", ignore=["date"]
    )


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and relative frequency of each category to identify rare ones."""
    categorical_columns = [
        *SERIES_KEY,
        *POOLED_CATEGORICAL_COLUMNS,
        *SECOND_EVENT_COLUMNS,
    ]
    return profiling.category_frequencies(
        _load_panel(spark, folder), categorical_columns
    )


def event_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the two event name columns to check whether the second adds information."""
    return profiling.crosstab(
        _load_panel(spark, folder), "event_name_1", "event_name_2"
    )


def days_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct days per year to detect incomplete years."""
    return profiling.days_per_year(_load_panel(spark, folder))


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List the final year's dates with no training rows, flagging those in the validation split."""
    training, validation = rows.temporal_split(_load_panel(spark, folder), TRAINING_END)
    year_start = VALIDATION_END.replace(month=1, day=1)
    missing = profiling.missing_dates(training, year_start, VALIDATION_END)
    validation_dates = validation.select(
        "date", lit(True).alias("in_validation")
    ).distinct()
    return missing.join(validation_dates, "date", "left").fillna(False)


def series_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing date ranges within each series."""
    return series.date_gaps(rows.deduplicate_days(_load_panel(spark, folder), []))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics for the numeric columns."""
    return profiling.numeric_summary(
        _load_panel(spark, folder), ["wm_yr_wk", *MEASURES]
    )


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of each item's daily sales."""
    return sketches.approx_sales_quantiles(_load_panel(spark, folder))


def null_prices_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count null prices by item and, separately, by number of units sold."""
    return profiling.null_prices_by_group(
        _load_panel(spark, folder), ["item_id", "sales"]
    )


def price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each item's prices after imputation to check that none came from another item."""
    return cleaning.summarise_price_levels(
        rows.deduplicate_days(_load_panel(spark, folder), ["sell_price"])
    )


def sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Impute prices, then find sales and prices over four standard deviations from their mean."""
    panel = cleaning.fill_prices(
        rows.deduplicate_days(_load_panel(spark, folder), MEASURES)
    )
    return profiling.sigma_outliers(panel, MEASURES)


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each outlier value to assess the long tail."""
    return profiling.outlier_counts(sigma_outliers(spark, folder))


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine model input columns with missing events and prices imputed."""
    return cleaning.clean_panel(_load_panel(spark, folder))


def quality_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning stage and return the cleaned research panel."""
    output_path = new_scratch_path(spark, "quality")
    return clean_stage(
        spark, prepare_table_path(spark, folder, "daily_panel"), output_path
    )["cleaned"]
