"""Impute missing events and prices.

Stores record no price for a week without sales, although the item had one. Forward filling fails
for a series that starts with no sales, so the item's modal (most frequent) price is used instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.columns import (
    FIRST_EVENT_COLUMNS,
    NO_EVENT,
    ROW_KEY,
    SECOND_EVENT_COLUMNS,
    SERIES_KEY,
)
from shelfcast.feature_names import WARM_UP_ROWS
from shelfcast.functions.values import all_not_null
from shelfcast.operators.distribution import salted_join_to_series, filter_by_keys
from shelfcast.operators.rows import (
    cast_to_categorical,
    get_days_with_lookback,
    deduplicate_days,
)
from shelfcast.sources.schemas import MODEL_INPUT
from shelfcast.workspace import materialize

RESEARCH_EXCLUDED_COLUMNS = ["state_id", "cat_id", "dept_id", *SECOND_EVENT_COLUMNS]
NUMERIC_CATEGORICAL_COLUMNS = ["year", "month", "wday"]


def fill_events(df: DataFrame, label: str = NO_EVENT) -> DataFrame:
    """Replace nulls with ``label`` in whichever ``FIRST_EVENT_COLUMNS`` are present."""
    event_columns = [name for name in FIRST_EVENT_COLUMNS if name in df.columns]
    return df.withColumns({name: coalesce(name, lit(label)) for name in event_columns})


def price_counts(days: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Count rows per item and price, including null prices."""
    return days.groupBy(*group_columns, "item_id", "sell_price").agg(
        count("*").alias("n_rows")
    )


def usual_prices(counts: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return each item's modal price from ``price_counts``: lowest on ties, null if it has none."""
    sort_key = struct(-col("n_rows"), "sell_price")
    mode = F.min(when(isnotnull("sell_price"), sort_key))
    return counts.groupBy(*group_columns, "item_id").agg(
        mode["sell_price"].alias("usual_price")
    )


def fill_prices(days: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Fill null prices with the item's modal price across all stores, per ``group_columns``.

    Modal prices are joined through a lookup table with one row per series that has null prices.
    This avoids skew by distributing a widely sold item across its stores, and downstream window
    functions reuse the join's partitioning.
    """
    return _apply_fill_prices(
        days,
        usual_prices(price_counts(days, group_columns), group_columns),
        group_columns,
    )


def _get_series_fill_prices(
    df: DataFrame, modal_prices: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    series_to_fill = (
        df.filter(isnull("sell_price")).select(*group_columns, *SERIES_KEY).distinct()
    )
    return salted_join_to_series(
        series_to_fill, modal_prices, [*group_columns, "item_id"]
    )


def _coalesce_prices(days: DataFrame) -> DataFrame:
    return days.withColumn("sell_price", coalesce("sell_price", "usual_price"))


def _apply_fill_prices(
    days: DataFrame, modal_prices: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    joined = days.join(
        _get_series_fill_prices(days, modal_prices, group_columns),
        [*group_columns, *SERIES_KEY],
        "left",
    )
    return _coalesce_prices(joined).select(*days.columns)


def clean_panel(
    panel: DataFrame, columns: Sequence[str] = tuple(MODEL_INPUT)
) -> DataFrame:
    """Deduplicate to one row per series and date, fill events and prices, and select ``columns``.

    Each series is collected into a set of days whose size is bounded by the calendar. That single
    shuffle removes duplicates, is reused for counting and filling prices, and leaves the rows
    partitioned for per-series window functions.
    """
    day = struct("date", *(name for name in columns if name not in ROW_KEY))
    series = panel.filter(all_not_null(ROW_KEY)).groupBy(*SERIES_KEY)
    series = series.agg(collect_set(day).alias("days"))
    prices = series.select("item_id", explode("days.sell_price").alias("sell_price"))
    price_lookup = _get_series_fill_prices(panel, usual_prices(price_counts(prices)))
    days = series.join(price_lookup, SERIES_KEY, "left").select(
        *SERIES_KEY, "usual_price", inline("days")
    )
    return fill_events(_coalesce_prices(days)).select(*columns)


def _clean_panel_subset(days: DataFrame, panel: DataFrame) -> DataFrame:
    """Fill events and prices in ``days``; read the full panel only for items with null prices."""
    items_to_fill = days.filter(isnull("sell_price")).select("item_id").distinct()
    modal_prices = usual_prices(
        price_counts(
            deduplicate_days(filter_by_keys(panel, items_to_fill), ["sell_price"])
        )
    )
    return fill_events(_apply_fill_prices(days, modal_prices))


def clean_series(
    panel: DataFrame, series: DataFrame, columns: Sequence[str] = tuple(MODEL_INPUT)
) -> DataFrame:
    """Return the ``clean_panel`` rows for ``series``. Prices are still imputed from all stores."""
    days = materialize(
        deduplicate_days(filter_by_keys(panel, series.select(*SERIES_KEY)), columns)
    )
    return _clean_panel_subset(days, panel).select(*columns)


def clean_recent(
    panel: DataFrame,
    after: date,
    lookback_rows: int = WARM_UP_ROWS,
    columns: Sequence[str] = tuple(MODEL_INPUT),
) -> DataFrame:
    """Return the ``clean_panel`` rows later than ``after``, plus a lookback for their series.

    The lookback holds up to ``lookback_rows`` earlier rows per series. Prices are still imputed
    from the full history, which is read only for items with null prices.
    """
    days = materialize(get_days_with_lookback(panel, columns, after, lookback_rows))
    return _clean_panel_subset(days, panel).select(*columns)


def clean_for_research(panel: DataFrame) -> DataFrame:
    """Clean the panel, drop uninformative columns and cast numeric categoricals to strings."""
    columns = [name for name in panel.columns if name not in RESEARCH_EXCLUDED_COLUMNS]
    return cast_to_categorical(clean_panel(panel, columns), NUMERIC_CATEGORICAL_COLUMNS)


def summarise_price_levels(days: DataFrame) -> DataFrame:
    """Count total and imputed rows per item and price after imputation."""
    counts = price_counts(days)
    n_filled = when(isnull("sell_price"), col("n_rows")).otherwise(0)
    return (
        counts.join(usual_prices(counts), "item_id")
        .withColumns(
            {"n_filled": n_filled, "sell_price": coalesce("sell_price", "usual_price")}
        )
        .filter(isnotnull("sell_price"))
        .groupBy("item_id", "sell_price")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled"))
    )
