"""Test data cleaning, profiling and approximate aggregations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from shelfcast.operators import cleaning, ordering, sketches
from shelfcast.queries import exploration, quality
from shelfcast.queries.quality_sql import PROFILE_COLUMNS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    make_series_rows,
    collect_sorted_tuples,
)

FOLDER_FIXTURES = ["medium_folder", "awkward_folder"]


def test_imputes_missing_price_with_lowest_mode_across_stores(spark):
    store_s_rows = make_series_rows([1, 1, 0], prices=[3.0, 3.0, None])
    store_t_rows = make_series_rows([1, 1], store="T", prices=1.0)
    unpriced_rows = make_series_rows([0], item="J", prices=None)
    panel_df = make_dataframe(spark, store_s_rows * 5 + store_t_rows + unpriced_rows)
    cleaned_df = cleaning.clean_panel(panel_df)

    assert collect_sorted_tuples(
        cleaned_df.where("sales = 0"), "item_id", "sell_price"
    ) == [("I", 1.0), ("J", None)]
    assert_same_rows(cleaning.clean_panel(cleaned_df), cleaned_df)


def test_running_totals_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).withColumn("side", col("id") % 3)
    totals_df = ordering.add_running_totals(
        df, [desc("id")], {"total": col("id")}, ["side"]
    )
    assert {row.id: row.total for row in totals_df.collect()} == {
        row_id: sum(range(row_id, 1000, 3)) for row_id in range(1000)
    }


def test_history_can_be_filtered_by_store_item_or_both(spark, awkward_folder):
    def count_series(**filters):
        history_df = exploration.best_series_history(spark, awkward_folder, **filters)
        return history_df.select("store_id", "item_id").distinct().count()

    assert count_series(store_id="B") == 2
    assert count_series(item_id="STAPLE_1") == 3
    assert count_series(store_id="aa_000001", item_id="STAPLE_1") == 1


@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_profiles = {
        row["column_name"]: row for row in run_sql(folder, PROFILE_COLUMNS).to_pylist()
    }
    estimates = quality.approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == len(exact_profiles)
    for name, n_values, estimate in estimates:
        assert n_values == exact_profiles[name]["n_values"]
        assert estimate == pytest.approx(exact_profiles[name]["n_distinct"], rel=0.05)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    (row,) = sketches.approx_distinct_counts(spark.range(500_000)).collect()
    assert row.approx_distinct == pytest.approx(500_000, rel=0.03)


@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    panel = run_sql(
        folder, "SELECT item_id, sales FROM daily_panel WHERE sales IS NOT NULL"
    )
    sales_by_item = {
        item: np.sort(sales)
        for item, sales in panel.to_pandas().groupby("item_id")["sales"]
    }
    estimates = quality.approx_sales_quantiles(spark, folder).collect()
    assert len(estimates) == len(sales_by_item)
    for row in estimates:
        values = sales_by_item[row.item_id]
        rank_tolerance = 0.001 * len(values) + 1
        assert (row.n_values, row.min_sales, row.max_sales) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in sketches.SALES_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= rank_tolerance


@pytest.mark.parametrize("tables", FOLDER_FIXTURES)
def test_selling_series_estimates_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    positive_sales_rows = run_sql(
        folder, "SELECT * FROM daily_panel WHERE sales > 0"
    ).to_pylist()
    series_by_group = {}
    for row in positive_sales_rows:
        for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all"):
            series_keys = series_by_group.setdefault(
                (row["dept_id"] or "unknown", period), set()
            )
            series_keys.add((row["store_id"], row["item_id"]))
    estimates = exploration.approx_selling_series(spark, folder).collect()
    assert len(estimates) == len(series_by_group)
    for department, period, n_series, n_items in estimates:
        series_keys = series_by_group[department, period]
        assert n_series == pytest.approx(len(series_keys), rel=0.05)
        assert n_items == pytest.approx(
            len({item for _, item in series_keys}), rel=0.05
        )
