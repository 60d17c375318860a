"""Forecast log operators: select the latest forecasts and compare them with actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    max_by,
    when,
)

from shelfcast.columns import ROW_KEY
from shelfcast.functions import errors
from shelfcast.functions.values import (
    is_finite,
    series_label,
    split_series_label,
    truncate_to_units,
)
from shelfcast.operators.distribution import broadcast_if_small
from shelfcast.operators.exploration import hierarchy_members
from shelfcast.operators.rows import get_latest_by_key

FORECAST_KEY = ["series", "date"]
FORECAST_LEVELS = ("store_id", "dept_id", "item_id")


def get_valid_forecasts(log: DataFrame) -> DataFrame:
    """Return the forecasts with a finite prediction, truncated to whole units."""
    return log.filter(is_finite("prediction")).withColumn(
        "prediction", truncate_to_units("prediction")
    )


def newest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued forecast for each series and date."""
    return get_latest_by_key(forecasts, FORECAST_KEY, ["issued_at"])


def get_latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest valid forecast per series and date, with the number issued across runs."""
    latest = (
        get_valid_forecasts(log)
        .groupBy(*FORECAST_KEY)
        .agg(
            count_distinct("issued_at").alias("n_issued"),
            max_by("step", "issued_at").alias("step"),
            max_by("prediction", "issued_at").alias("prediction"),
        )
    )
    return latest.select(
        *FORECAST_KEY, *split_series_label("series"), "n_issued", "step", "prediction"
    )


def join_forecasts(
    days: DataFrame, forecasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to forecasts on series label and date. Labels are constructed, never parsed."""
    return days.withColumn("series", series_label()).join(forecasts, FORECAST_KEY, how)


def apply_predictions(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Overwrite sales with the forecast where one exists, and flag those rows.

    ``forecasts`` is either a forecast job's output or a log of runs, in which case the latest
    valid forecast is used.
    """
    if "issued_at" in forecasts.columns:
        joined = join_forecasts(
            days, newest_forecasts(get_valid_forecasts(forecasts)), "left"
        )
    else:
        joined = days.join(forecasts.select(*ROW_KEY, "prediction"), ROW_KEY, "left")
    overwritten = joined.withColumn("sales", coalesce("prediction", "sales"))
    return overwritten.select(*days.columns, isnotnull("prediction").alias("predicted"))


def _get_actuals_on_forecast_dates(days: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows with non-null sales on forecast dates.

    The log only spans weeks, so this filter keeps most of the history out of the shuffle.
    """
    dates = broadcast_if_small(log.select("date").distinct())
    return days.filter(isnotnull("sales")).join(dates, "date", "left_semi")


def errors_by_horizon(days: DataFrame, log: DataFrame) -> DataFrame:
    """Compute error metrics for all valid forecasts, grouped by horizon step (days ahead)."""
    joined = join_forecasts(
        _get_actuals_on_forecast_dates(days, log), get_valid_forecasts(log).distinct()
    )
    return joined.groupBy("step").agg(
        count("*").alias("n_forecasts"),
        errors.mae().alias("mae"),
        errors.bias().alias("bias"),
        errors.mape().alias("mape"),
        avg(when(col("sales") != 0, errors.percentage_error())).alias("mape_selling"),
    )


def forecast_hierarchy(
    days: DataFrame, log: DataFrame, levels: Sequence[str] = FORECAST_LEVELS
) -> DataFrame:
    """Roll up the latest forecasts and actual sales per date to each level and the grand total."""
    joined = join_forecasts(
        _get_actuals_on_forecast_dates(days, log),
        newest_forecasts(get_valid_forecasts(log)),
    )
    return (
        joined.select("date", "sales", "prediction", hierarchy_members(levels))
        .groupBy("level", "member", "date")
        .agg(
            count("*").alias("n_series"),
            F.sum("prediction").alias("forecast"),
            F.sum("sales").alias("actual"),
            F.sum(errors.absolute_error()).alias("abs_error"),
        )
    )
