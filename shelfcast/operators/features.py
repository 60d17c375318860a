"""History features: lags, rolling statistics and stockout flags."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from shelfcast import feature_names as names
from shelfcast.columns import SERIES_KEY
from shelfcast.functions.windows import ordered_series_window, series_row_number


def add_lags(days: DataFrame, column: str, n_lags: int) -> DataFrame:
    """Add lags of ``column`` at offsets of 1 to ``n_lags`` rows within each series."""
    window = ordered_series_window()
    lags = enumerate(names.lag_names(column, n_lags), start=1)
    return days.withColumns(
        {name: F.lag(column, lag).over(window) for lag, name in lags}
    )


def _add_rolling_from_lags(
    lagged: DataFrame, column: str, max_window_size: int
) -> DataFrame:
    """Derive rolling statistics from lag columns, which is far cheaper than one window frame each.

    A sum is null if any of its lags is null, so it also detects incomplete windows.
    """
    lags = names.lag_names(column, max_window_size)
    templates = {
        "minm": "if({total} IS NULL, NULL, least({listed}))",
        "mm": "({total}) / {span}",
        "maxm": "if({total} IS NULL, NULL, greatest({listed}))",
    }
    rolling_exprs = [
        templates[statistic].format(
            total=" + ".join(lags[:span]), listed=", ".join(lags[:span]), span=span
        )
        + f" AS {name}"
        for statistic in names.ROLLING_STATISTICS
        for span, name in enumerate(
            names.rolling_names(column, statistic, max_window_size), start=2
        )
    ]
    return lagged.selectExpr("*", *rolling_exprs)


def add_rolling_statistics(
    days: DataFrame, column: str, max_window_size: int
) -> DataFrame:
    """Add the rolling minimum, mean and maximum over the previous 2 to ``max_window_size`` rows.

    A statistic is null if its window is incomplete or contains a null.
    """
    temp_columns = [
        name
        for name in names.lag_names(column, max_window_size)
        if name not in days.columns
    ]
    return _add_rolling_from_lags(
        add_lags(days, column, max_window_size), column, max_window_size
    ).drop(*temp_columns)


def add_stockout_flags(
    days: DataFrame, lengths: Sequence[int] = names.STOCKOUT_LENGTHS
) -> DataFrame:
    """Add a 0/1 flag per length, set if the row ends that many consecutive zero-sales rows."""
    running_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_reset_row = F.max(when(col("sales") == 0, 0).otherwise(col("_row"))).over(
        running_window
    )
    runs = days.withColumn("_row", series_row_number()).withColumn(
        "_zeros", col("_row") - last_reset_row
    )
    flags = {names.stockout_name(n): (col("_zeros") >= n).cast("int") for n in lengths}
    return runs.withColumns(flags).drop("_row", "_zeros")


def build_feature_matrix(
    cleaned: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Build the matrix of rows with sales and all 67 history features, sorting each series once.

    The current day's price and stockout flags are excluded; the flags would leak the target.

    If the matrix is read several times, pass ``store`` to persist the lags. The other two thirds
    of the features are derived from them row by row, which is cheaper than writing and reading them.
    """
    sales_lags = names.lag_names("sales", names.SALES_LAGS)
    price_lags = names.lag_names("sell_price", names.PRICE_LAGS)
    lagged = add_lags(
        add_lags(cleaned, "sales", names.SALES_LAGS), "sell_price", names.PRICE_LAGS
    )
    complete = lagged.dropna(subset=["sales", *sales_lags, *price_lags])
    complete = complete if store is None else store(complete)
    flags = {
        name: expr(" AND ".join(f"{lag} = 0" for lag in sales_lags[:length])).cast(
            "int"
        )
        for name, length in zip(names.LAGGED_STOCKOUT_FEATURES, names.STOCKOUT_LENGTHS)
    }
    features = _add_rolling_from_lags(complete, "sales", names.SALES_LAGS).withColumns(
        flags
    )
    return features.select(*cleaned.drop("sell_price").columns, *names.HISTORY_FEATURES)


def compute_feature_coverage(cleaned: DataFrame) -> DataFrame:
    """Count rows per series that ``build_feature_matrix`` keeps or drops, by first drop reason."""
    history_count = count("sales").over(
        ordered_series_window().rowsBetween(-names.WARM_UP_ROWS, -1)
    )
    status_conditions = {
        "n_warm_up": series_row_number() <= names.WARM_UP_ROWS,
        "n_no_price": isnull("sell_price"),
        "n_null_target": isnull("sales"),
        "n_null_history": history_count < names.WARM_UP_ROWS,
        "n_usable": lit(True),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in status_conditions.items())
    )
    return (
        cleaned.withColumn("fate", status)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            *(count_if(col("fate") == name).alias(name) for name in status_conditions),
        )
    )
