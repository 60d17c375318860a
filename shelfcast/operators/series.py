"""Per-series profiling: lifetimes, date gaps, stockouts and intermittency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    shiftleft,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.feature_names import STOCKOUT_LENGTHS
from shelfcast.functions.values import series_label
from shelfcast.functions.windows import ordered_series_window, run_id
from shelfcast.operators.day_blocks import bitmap_to_dates, build_day_bitmaps
from shelfcast.operators.distribution import salted_join_to_series
from shelfcast.operators.rows import filter_series
from shelfcast.workspace import materialize


def series_catalog(days: DataFrame) -> DataFrame:
    """Return each series' label, date range, row count and total sales."""
    return days.groupBy(*SERIES_KEY).agg(
        series_label().alias("series"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_days"),
        F.sum("sales").alias("total_sales"),
    )


def series_history(
    days: DataFrame, store_id: str | None = None, item_id: str | None = None
) -> DataFrame:
    """Return the rows for a store, an item or both, defaulting to the best-selling series."""
    if store_id is not None or item_id is not None:
        return filter_series(days, store_id, item_id)
    totals = days.groupBy(*SERIES_KEY).agg(zeroifnull(F.sum("sales")).alias("total"))
    top_series = totals.orderBy(desc("total"), *SERIES_KEY).limit(1)
    return days.join(broadcast(top_series), SERIES_KEY, "left_semi")


def date_gaps(days: DataFrame) -> DataFrame:
    """Find the missing date ranges within each series. Gaps shift all row-based features."""
    bitmap = col("present")
    start_dates, end_dates = (
        bitmap_to_dates(bitmap.bitwiseAND(bitwise_not(shift(bitmap, 1))))
        for shift in (shiftleft, shiftrightunsigned)
    )
    range_bounds = inline(arrays_zip(start_dates, end_dates)).alias(
        "first_date", "last_date"
    )
    contiguous_ranges = build_day_bitmaps(days).select(*SERIES_KEY, range_bounds)
    previous_end = lag("last_date").over(ordered_series_window("first_date"))
    gaps = contiguous_ranges.select(
        *SERIES_KEY,
        date_add(previous_end, 1).alias("gap_start"),
        date_sub("first_date", 1).alias("gap_end"),
    )
    n_days = datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("n_days", n_days).filter(col("n_days") > 0)


def product_lifetimes(panel: DataFrame) -> DataFrame:
    """Compare each series' first and last sale dates with those of its store and item."""
    first_sale = F.min("first_sale")
    last_sale = F.max("last_sale")
    series = materialize(
        panel.filter(col("sales") > 0)
        .groupBy(*SERIES_KEY)
        .agg(F.min("date").alias("first_sale"), F.max("date").alias("last_sale"))
    )
    stores = series.groupBy("store_id").agg(
        first_sale.alias("store_first"), last_sale.alias("store_last")
    )
    items = series.groupBy("item_id").agg(first_sale.alias("item_first"))
    joined = salted_join_to_series(
        salted_join_to_series(series, stores, ["store_id"]), items, ["item_id"]
    )
    return joined.select(
        *series.columns,
        datediff("first_sale", "store_first").alias("days_after_store"),
        datediff("first_sale", "item_first").alias("days_after_item"),
        datediff("store_last", "last_sale").alias("days_silent"),
    )


def stock_break_spells(days: DataFrame) -> DataFrame:
    """Find the runs of consecutive zero-sales rows that are long enough to count as stockouts."""
    has_zero_sales = col("sales") == 0
    with_run_ids = days.select(
        "*",
        run_id(has_zero_sales).alias("run"),
        isnull(lag("date").over(ordered_series_window())).alias("is_first"),
        isnull(lead("date").over(ordered_series_window())).alias("is_last"),
    )
    thresholds_met = [when(count("*") >= length, length) for length in STOCKOUT_LENGTHS]
    return (
        with_run_ids.filter(has_zero_sales)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_rows"),
            greatest(*thresholds_met).alias("severity"),
            bool_or("is_first").alias("at_start"),
            bool_or("is_last").alias("at_end"),
        )
        .filter(isnotnull("severity"))
        .drop("run")
    )


def intermittency_profile(days: DataFrame) -> DataFrame:
    """Compute each series' demand frequency and demand size variability."""
    demand_size = when(col("sales") > 0, col("sales"))
    n_days = count("sales")
    n_selling = count(demand_size)
    return days.groupBy(*SERIES_KEY).agg(
        n_days.alias("n_days"),
        n_selling.alias("n_selling"),
        try_divide(count_if(col("sales") == 0), n_days).alias("zero_share"),
        try_divide(n_days, n_selling).alias("mean_interval"),
        avg(demand_size).alias("mean_size"),
        (stddev_pop(demand_size) / avg(demand_size)).alias("size_cv"),
    )
