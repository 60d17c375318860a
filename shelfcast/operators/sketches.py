"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from shelfcast.columns import ALL, SERIES_KEY, UNKNOWN
from shelfcast.functions.values import all_not_null, stack_columns

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 10_000
SALES_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def _hash_columns(*columns: str) -> Column:
    """Hash columns of any type into a single numeric sketch input, or null if any is null."""
    return when(all_not_null(columns), xxhash64(*columns))


def _distinct_sketch(*columns: str) -> Column:
    return hll_sketch_agg(_hash_columns(*columns), SKETCH_BITS)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""
    # Hash in a generator so it is compiled; inside this many sketches it would be interpreted.
    hashes = struct(*(_hash_columns(name).alias(name) for name in df.columns))
    hashed = df.select(inline(array(hashes)))
    column_stats = {
        name: struct(
            count(name).alias("n_values"),
            hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for name in df.columns
    }
    return hashed.agg(stack_columns(column_stats, "column_name", "figures")).select(
        "column_name", "figures.*"
    )


def approx_sales_quantiles(
    panel: DataFrame, group_column: str = "item_id"
) -> DataFrame:
    """Compute the exact minimum and maximum and approximate quantiles of daily sales per group."""
    quantiles = percentile_approx(
        "sales", list(SALES_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        panel.filter(isnotnull("sales"))
        .groupBy(group_column)
        .agg(
            count("*").alias("n_values"),
            F.min("sales").alias("min_sales"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SALES_QUANTILES)
            ),
            F.max("sales").alias("max_sales"),
        )
    )


def approx_selling_series(panel: DataFrame) -> DataFrame:
    """Estimate distinct series and items with sales per department, by month, year and overall.

    Only the monthly sketches are built from rows; longer periods are unions of those sketches.
    """
    monthly_sketches = (
        panel.filter(col("sales") > 0)
        .groupBy(
            coalesce("dept_id", lit(UNKNOWN)).alias("dept_id"),
            trunc("date", "month").alias("month"),
        )
        .agg(
            _distinct_sketch(*SERIES_KEY).alias("series"),
            _distinct_sketch("item_id").alias("items"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit(ALL)
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("dept_id", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
        )
    )
