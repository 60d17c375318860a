"""Helpers for deduplicating, filtering, splitting and joining DataFrames."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct
from pyspark.sql.types import NumericType

from shelfcast.columns import ROW_KEY, SERIES_KEY
from shelfcast.functions.values import all_not_null, cast_to_strings
from shelfcast.functions.windows import recency, series_window
from shelfcast.operators.distribution import filter_by_keys
from shelfcast.workspace import materialize


def deduplicate_days(
    panel: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per series and date, with the key and ``columns`` (all columns by default).

    Rows with the same key are assumed to be exact duplicates. They are deduplicated map-side, so
    even a heavily duplicated row is shuffled only once per task. Rows with a null key column belong
    to no series and are dropped; ``sources.inputs.read_history`` reports their count.
    """
    selected_columns = panel.columns if columns is None else columns
    value_columns = [name for name in selected_columns if name not in ROW_KEY]
    return (
        panel.filter(all_not_null(ROW_KEY)).select(*ROW_KEY, *value_columns).distinct()
    )


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, dropping rows with a null key column.

    Tied rows must be exact duplicates. This uses an aggregation rather than a window, so skewed
    keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    grouped = df.filter(all_not_null(key)).groupBy(*key)
    if len(order) == 1:
        # Avoiding structs keeps the aggregation hash-based.
        latest = grouped.agg(
            *(max_by(name, order[0]).alias(name) for name in value_columns)
        )
    else:
        latest_struct = max_by(struct(*value_columns), struct(*order)).alias("winner")
        latest = grouped.agg(latest_struct).select(*key, "winner.*")
    return latest.select(*df.columns)


def filter_series(
    df: DataFrame, store_id: str | None = None, item_id: str | None = None
) -> DataFrame:
    """Filter to one store, one item or one series."""
    for column, value in zip(SERIES_KEY, (store_id, item_id)):
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def filter_date_range(
    df: DataFrame, after: date | None = None, until: date | None = None
) -> DataFrame:
    """Filter to rows where ``after < date <= until``. Both bounds are optional."""
    if after is not None:
        df = df.filter(col("date") > after)
    return df if until is None else df.filter(col("date") <= until)


def temporal_split(
    df: DataFrame, cutoff: date, end: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows through ``cutoff`` and validation rows after it, through ``end``."""
    return filter_date_range(df, until=cutoff), filter_date_range(
        df, after=cutoff, until=end
    )


def _earliest_date(df: DataFrame) -> Column:
    return df.agg(F.min("date")).scalar()


def keep_earliest_day(df: DataFrame) -> DataFrame:
    """Keep only the rows on the earliest date."""
    return df.filter(col("date") == _earliest_date(df))


def drop_earliest_day(df: DataFrame) -> DataFrame:
    """Drop the rows on the earliest date."""
    return df.filter(col("date") > _earliest_date(df))


def drop_earliest_days(df: DataFrame, n_days: int) -> DataFrame:
    """Drop the rows on the earliest ``n_days`` distinct dates."""
    dates_to_drop = df.select("date").distinct().orderBy("date").limit(n_days)
    return df.filter(col("date") > dates_to_drop.agg(F.max("date")).scalar())


def latest_rows(days: DataFrame, n_rows: int = 100) -> DataFrame:
    """Return the latest ``n_rows`` rows per series, numbered newest first in ``recency``."""
    return days.withColumn("recency", recency()).filter(col("recency") <= n_rows)


def get_days_with_lookback(
    panel: DataFrame, columns: Sequence[str], after: date, n_lookback: int
) -> DataFrame:
    """Return deduplicated rows later than ``after``, plus their series' ``n_lookback`` prior rows.

    Nearly all series have those rows within ``2 * n_lookback`` days. Older history is searched only
    for the remaining series, which handles long gaps without shuffling most of the panel.
    """
    start = after - timedelta(days=2 * n_lookback)
    recent = materialize(
        deduplicate_days(filter_date_range(panel, after=start), columns)
    )
    n_after = count_if(col("date") > after)
    lacks_history = (n_after > 0) & (count("*") - n_after < n_lookback)
    incomplete_keys = (
        recent.groupBy(*SERIES_KEY)
        .agg(lacks_history.alias("is_short"))
        .filter("is_short")
        .select(*SERIES_KEY)
    )
    older = deduplicate_days(
        filter_by_keys(filter_date_range(panel, until=start), incomplete_keys), columns
    )
    n_after = n_after.over(series_window())
    return (
        recent.unionByName(older)
        .withColumn("is_needed", (n_after > 0) & (recency() <= n_after + n_lookback))
        .filter("is_needed")
        .drop("is_needed")
    )


def cast_to_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric labels, such as months, to strings so they are treated as categorical."""
    return df.withColumns(cast_to_strings(columns))


def split_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the columns into a categorical and a numeric DataFrame, both with the row key."""
    fields = [field for field in df.schema if field.name not in ROW_KEY]
    numeric = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    categorical = [field.name for field in fields if field.name not in numeric]
    return df.select(*ROW_KEY, *categorical), df.select(*ROW_KEY, *numeric)


def join_on_row_key(*dfs: DataFrame) -> DataFrame:
    """Inner-join DataFrames on the row key, keeping the first of any columns with the same name."""

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        existing_columns = set(left.columns) - set(ROW_KEY)
        return left.join(right.drop(*existing_columns), ROW_KEY)

    return reduce(join_pair, dfs)


def filter_rows_with_features(target: DataFrame, features: DataFrame) -> DataFrame:
    """Keep the target rows whose row key exists in ``features``."""
    return target.join(features.select(*ROW_KEY), ROW_KEY, "left_semi")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
