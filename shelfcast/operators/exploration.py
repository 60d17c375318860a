"""Aggregations for exploratory charts: trends, seasonality and product assortment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.columns import ALL, FIRST_EVENT_COLUMNS, NO_EVENT, SERIES_KEY, UNKNOWN
from shelfcast.functions.values import cast_to_strings, stack_columns
from shelfcast.operators.cleaning import fill_events
from shelfcast.operators.ordering import add_running_totals, get_top_n
from shelfcast.operators.rows import union_all

HIERARCHY_LEVELS = ["state_id", "store_id", "cat_id", "dept_id", "item_id"]
SEASONALITY_COLUMNS = ["month", "weekday"]


def sales_trend(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum sales per date, optionally also grouping by columns such as store or item."""
    return days.groupBy(*by, "date").agg(F.sum("sales").alias("total_sales"))


def price_trend(days: DataFrame) -> DataFrame:
    """Compute the unweighted mean price across stores for each item and date."""
    return days.groupBy("item_id", "date").agg(avg("sell_price").alias("mean_price"))


def mean_sales_by(days: DataFrame, category: str) -> DataFrame:
    """Compute each item's mean daily sales per value of a categorical calendar column."""
    return days.groupBy("item_id", category).agg(
        count("sales").alias("n_values"), avg("sales").alias("mean_sales")
    )


def aggregate_item_days(days: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Pre-aggregate sales and prices by item, date and calendar categories for all item reports."""
    return days.groupBy("item_id", "date", *categories).agg(
        F.sum("sales").alias("sales"),
        count("sales").alias("n_sales"),
        F.sum("sell_price").alias("prices"),
        count("sell_price").alias("n_prices"),
    )


def compute_item_means(
    daily_totals: DataFrame, categories: Sequence[str]
) -> dict[str, DataFrame]:
    """Derive ``price_trend`` and each category's ``mean_sales_by`` from ``aggregate_item_days``."""
    mean_price = try_divide(F.sum("prices"), F.sum("n_prices")).alias("mean_price")
    mean_sales = try_divide(F.sum("sales"), F.sum("n_sales")).alias("mean_sales")
    n_values = F.sum("n_sales").alias("n_values")
    return {
        "price_trend": daily_totals.groupBy("item_id", "date").agg(mean_price),
        **{
            name: daily_totals.groupBy("item_id", name).agg(n_values, mean_sales)
            for name in categories
        },
    }


def _compute_category_means(
    days: DataFrame, columns: Sequence[str], variable_column: str, value_column: str
) -> DataFrame:
    return (
        days.filter(isnotnull("sales"))
        .groupBy("item_id", *columns)
        .agg(count("*").alias("n_rows"), F.sum("sales").alias("total"))
        .select(
            "item_id",
            "n_rows",
            "total",
            stack_columns(cast_to_strings(columns), variable_column, value_column),
        )
        .groupBy("item_id", variable_column, value_column)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
        .withColumn("mean_sales", col("total") / col("n_rows"))
    )


def item_seasonality(days: DataFrame) -> DataFrame:
    """Compute each item's mean sales by month and by weekday, and the ratio to its overall mean."""
    window = Window.partitionBy("item_id", "season")
    overall_mean = F.sum("total").over(window) / F.sum("n_rows").over(window)
    means = _compute_category_means(days, SEASONALITY_COLUMNS, "season", "bucket")
    return means.withColumn(
        "seasonal_index", try_divide("mean_sales", overall_mean)
    ).drop("total")


def event_effects(days: DataFrame) -> DataFrame:
    """Compute each item's mean sales per event and event type, and the lift over non-event days."""
    non_event_mean = when(col("event") == NO_EVENT, col("mean_sales"))
    baseline = F.max(non_event_mean).over(Window.partitionBy("item_id", "variable"))
    means = _compute_category_means(
        fill_events(days), FIRST_EVENT_COLUMNS, "variable", "event"
    )
    return means.withColumn("lift", try_divide("mean_sales", baseline)).drop("total")


def hierarchy_members(levels: Sequence[str]) -> Column:
    """Explode a row into ``(level, member)`` pairs for the grand total and each of ``levels``."""
    members = {level: coalesce(level, lit(UNKNOWN)) for level in levels}
    return stack_columns({"total": lit(ALL), **members}, "level", "member")


def sales_hierarchy(days: DataFrame) -> DataFrame:
    """Roll up monthly sales and series counts to every level of the store and product hierarchy.

    Rows are pre-aggregated by series and month before being exploded across the levels.
    """
    monthly_sales = days.groupBy(*HIERARCHY_LEVELS, "year", "month").agg(
        F.sum("sales").alias("sales")
    )
    return (
        monthly_sales.select(
            *SERIES_KEY, "year", "month", "sales", hierarchy_members(HIERARCHY_LEVELS)
        )
        .groupBy("level", "member", "year", "month")
        .agg(
            zeroifnull(F.sum("sales")).alias("total_sales"),
            count_distinct(*SERIES_KEY).alias("n_series"),
        )
    )


def _compute_item_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("item_id").agg(zeroifnull(F.sum("sales")).alias("total_sales"))


def _sales_rank_order() -> list[Column]:
    return [desc("total_sales"), asc("item_id")]


def sales_long_tail(days: DataFrame) -> DataFrame:
    """Rank all items by sales volume and compute their individual and cumulative shares."""
    ranked = add_running_totals(
        _compute_item_totals(days),
        _sales_rank_order(),
        {"items_so_far": lit(1), "sales_so_far": col("total_sales")},
    )
    grand_total = ranked.agg(F.sum("total_sales")).scalar()
    return ranked.select(
        "item_id",
        "total_sales",
        (col("items_so_far") - 1).alias("ranking"),
        try_divide("total_sales", grand_total).alias("share"),
        try_divide("sales_so_far", grand_total).alias("cumulative_share"),
    )


def pivot_top_items(days: DataFrame, n_items: int = 10) -> DataFrame:
    """Pivot daily sales to a column per top item. ``item_1`` is the best seller; gaps are null."""
    top_items = get_top_n(
        _compute_item_totals(days), _sales_rank_order(), n_items
    ).select("item_id", concat(lit("item_"), col("ranking") + 1).alias("heading"))
    labelled = days.join(broadcast(top_items), "item_id", "left")
    return (
        labelled.groupBy("date")
        .pivot("heading", _build_item_headings(n_items))
        .agg(F.sum("sales"))
    )


def _build_item_headings(n_items: int) -> list[str]:
    return [f"item_{position}" for position in range(1, n_items + 1)]


def build_sheet_legend(items: DataFrame, items_per_sheet: int) -> DataFrame:
    """Assign each item a ``sheet`` and ``heading`` in ID order, plus its sheet's ``first_item``."""
    numbered = add_running_totals(
        items.select("item_id").distinct(), ["item_id"], {"n": lit(1)}
    )
    item_index = col("n") - 1
    return numbered.select(
        "item_id",
        floor(item_index / items_per_sheet).cast("int").alias("sheet"),
        concat(lit("item_"), item_index % items_per_sheet + 1).alias("heading"),
    ).withColumn("first_item", F.min("item_id").over(Window.partitionBy("sheet")))


def pivot_sheets(
    reports: Mapping[str, DataFrame], legend: DataFrame, items_per_sheet: int
) -> DataFrame:
    """Pivot items into columns, paginated into sheets to keep the column count fixed.

    Each report must have three columns, in order: the item, a bucket such as a date, and the value.
    """

    def normalize_report(name: str, report: DataFrame) -> DataFrame:
        renamed = report.toDF("item_id", "bucket", "value")
        return renamed.withColumns({"report": lit(name), **cast_to_strings(["bucket"])})

    return (
        union_all([normalize_report(name, report) for name, report in reports.items()])
        .join(legend, "item_id")
        .groupBy("report", "sheet", "bucket", "first_item")
        .agg(
            *(
                F.max(when(col("heading") == heading, col("value"))).alias(heading)
                for heading in _build_item_headings(items_per_sheet)
            )
        )
    )
