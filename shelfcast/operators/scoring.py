"""Scoring with the stored models: one-step predictions, recursive forecasts and error metrics.

Every job here is the same operation with different *origins*, the rows from which a forecast
starts. Each series is packed into one row with an array of its days, so its model is joined and
sent to Python once rather than once per day.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    date_add,
    element_at,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from shelfcast.columns import (
    EVENT_COLUMN,
    ROW_KEY,
    SERIES_KEY,
    SERIES_CATEGORICAL_COLUMNS,
)
from shelfcast.feature_names import PRICE_LAGS, WARM_UP_ROWS
from shelfcast.functions import errors
from shelfcast.functions.values import truncate_to_units
from shelfcast.functions.windows import ordered_series_window
from shelfcast.kernels.recursion import forecast_batch
from shelfcast.operators.cleaning import clean_recent, fill_events
from shelfcast.operators.distribution import broadcast_if_small
from shelfcast.operators.rows import latest_rows
from shelfcast.workspace import materialize

HORIZON = 8

DAY_FIELDS = ["date", "sales", "sell_price", *SERIES_CATEGORICAL_COLUMNS, EVENT_COLUMN]
_STEP_SCHEMA = (
    "origin date, date date, step int, sales long, sales_lag_1 long, model_value double"
)


def pack_series(
    days: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Collect each series into one row with a ``days`` array sorted by date.

    The array's length is bounded by the calendar.
    """
    day_struct = struct("date", *(name for name in fields if name != "date"))
    return days.groupBy(*within, *SERIES_KEY).agg(
        sort_array(collect_list(day_struct)).alias("days")
    )


def _trim_to_forecast_windows(series: DataFrame, horizon: int) -> DataFrame:
    """Slice ``days`` to the range that the forecasts need and shift ``origins`` to match."""
    offset = col("skipped")
    length = greatest(array_max("origins") + horizon - offset, lit(0))
    trimmed = {
        "days": F.slice("days", offset + 1, length),
        "origins": transform("origins", lambda origin: origin - offset),
    }
    start_index = greatest(array_min("origins") - WARM_UP_ROWS, lit(0))
    return (
        series.withColumn("skipped", start_index).withColumns(trimmed).drop("skipped")
    )


def forecast_from_origins(
    series: DataFrame, models: DataFrame, origins: Column, horizon: int
) -> DataFrame:
    """Forecast ``horizon`` rows from each of the zero-based positions ``origins`` in ``days``.

    Each prediction, truncated to whole units, replaces its row's sales in that origin's later
    steps. Series without a model and origins with an incomplete history produce no rows. The other
    columns of ``series`` must be strings and are passed through.
    """
    key = [name for name in series.columns if name != "days"]
    # Never broadcast the model store: it grows with the series count and is many times larger
    # in memory than on disk.
    trees = models.select(*SERIES_KEY, "base", "encodings", "nodes").hint("merge")
    scoring_input = _trim_to_forecast_windows(
        series.withColumn("origins", origins), horizon
    ).join(trees, SERIES_KEY)

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from forecast_batch(batch, key, horizon)

    schema = ", ".join([*(f"{name} string" for name in key), _STEP_SCHEMA])
    return scoring_input.mapInArrow(forecast_partition, schema).withColumn(
        "prediction", truncate_to_units("model_value")
    )


def is_scorable() -> Column:
    """Check whether a cleaned row has sales and all the inputs for its history features."""
    n_sales = count("sales").over(ordered_series_window().rowsBetween(-WARM_UP_ROWS, 0))
    n_prices = count("sell_price").over(
        ordered_series_window().rowsBetween(-PRICE_LAGS, -1)
    )
    return (n_sales == WARM_UP_ROWS + 1) & (n_prices == PRICE_LAGS)


def _positions_where(predicate: Callable[[Column, Column], Column]) -> Column:
    return array_compact(
        transform("days", lambda day, index: when(predicate(day, index), index))
    )


def score_days(
    cleaned: DataFrame, models: DataFrame, after: date | None = None
) -> DataFrame:
    """Predict each day with non-null sales from its actual history, optionally ``after`` a date."""

    def should_score(day: Column, _: Column) -> Column:
        has_sales = day["sales"].isNotNull()
        return has_sales if after is None else has_sales & (day["date"] > after)

    series = pack_series(cleaned, DAY_FIELDS)
    scored = forecast_from_origins(
        series, models, _positions_where(should_score), horizon=1
    )
    return scored.drop("origin", "step")


def forecast_recursive(
    cleaned: DataFrame,
    models: DataFrame,
    horizon: int = HORIZON,
    within: Sequence[str] = (),
) -> DataFrame:
    """Use each series' first 15 rows as history and forecast the next ``horizon`` rows."""
    series = pack_series(cleaned, DAY_FIELDS, within)
    forecasts = forecast_from_origins(series, models, array(lit(WARM_UP_ROWS)), horizon)
    return forecasts.select(*within, *ROW_KEY, "step", "sales", "prediction")


def _last_date() -> Column:
    return element_at("days", -1)["date"]


def recent_days() -> Column:
    """Return the trailing days of a packed series that its next forecast depends on."""
    return F.slice(
        "days", greatest(size("days") - WARM_UP_ROWS + 1, lit(1)), WARM_UP_ROWS
    )


def forecast_following_day(
    series: DataFrame, calendar: DataFrame, models: DataFrame
) -> DataFrame:
    """Forecast the day after each packed series' last date, if that day is in the calendar."""
    attributes = [*SERIES_CATEGORICAL_COLUMNS, EVENT_COLUMN]

    def build_day_struct(day_date: Column, sales: Column, price: Column) -> Column:
        fields = [
            day_date.alias("date"),
            sales.alias("sales"),
            price.alias("sell_price"),
        ]
        return struct(*fields, *attributes)

    # Only the forecast day's calendar attributes are read, so the history rows reuse them.
    history = transform(
        recent_days(), lambda day: build_day_struct(day.date, day.sales, day.sell_price)
    )
    next_day = build_day_struct(
        col("date"), lit(None).cast("long"), lit(None).cast("double")
    )
    extended = (
        series.withColumn("date", date_add(_last_date(), 1))
        .join(
            broadcast_if_small(fill_events(calendar.select("date", *attributes))),
            "date",
        )
        .withColumn("days", concat(history, array(next_day)))
        .select(*series.columns)
    )
    forecasts = forecast_from_origins(
        extended, models, array(lit(WARM_UP_ROWS)), horizon=1
    )
    return forecasts.select(*series.drop("days").columns, "date", "prediction")


def forecast_next_day(
    panel: DataFrame, calendar: DataFrame, models: DataFrame
) -> DataFrame:
    """Forecast the day after the panel's last date for the series that have a row on that date.

    The panel does not need to be cleaned first; only the last 15 rows of those series are cleaned.
    """
    latest_date = panel.agg(F.max("date")).first()[0] or date.max
    columns = [*ROW_KEY, "sales", "sell_price"]
    recent = clean_recent(
        panel, latest_date - timedelta(days=1), WARM_UP_ROWS - 1, columns
    )
    return forecast_following_day(
        pack_series(recent, ["sales", "sell_price"]), calendar, models
    )


def backtest_recursive(
    cleaned: DataFrame, models: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Backtest from each series' first row of every month and report errors by month and step."""

    def is_first_in_month(day: Column, index: Column) -> Column:
        return get("days", index - 1)["date"] < trunc(day["date"], "month")

    series = pack_series(cleaned, DAY_FIELDS)
    return (
        forecast_from_origins(
            series, models, _positions_where(is_first_in_month), horizon
        )
        .filter(isnotnull("sales"))
        .groupBy(trunc("origin", "month").alias("origin_month"), "step")
        .agg(
            count("*").alias("n_forecasts"),
            errors.mae().alias("mae"),
            errors.bias().alias("bias"),
        )
    )


def holdout_errors(scored: DataFrame) -> DataFrame:
    """Compute per-series errors from ``score_days`` and compare with a naive lag-1 baseline."""
    per_series = scored.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"),
        errors.mae().alias("mae"),
        errors.mape().alias("mape"),
        errors.mae("sales_lag_1").alias("naive_mae"),
    )
    return per_series.withColumn("beats_naive", col("mae") < col("naive_mae"))


def evaluate_first_day(cleaned: DataFrame, models: DataFrame) -> DataFrame:
    """Return the predictions for the earliest scorable date, with the overall ``mae`` on each row."""
    modelled = materialize(
        cleaned.join(models.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    )
    scorable_date = when(is_scorable(), col("date")).alias("date")
    first_date = modelled.select(scorable_date).agg(F.min("date")).first()[0]
    input_days = latest_rows(
        modelled.filter(col("date") <= first_date), WARM_UP_ROWS + 1
    )
    series = pack_series(input_days, DAY_FIELDS)
    origin = array(lit(WARM_UP_ROWS))
    scored = forecast_from_origins(
        series.filter(_last_date() == first_date), models, origin, horizon=1
    )
    scored = materialize(scored.select(*ROW_KEY, "sales", "prediction"))
    return scored.withColumn("mae", scored.agg(errors.mae()).scalar())
