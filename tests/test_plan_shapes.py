"""Test physical plan properties that matter when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.operators import promotions
from shelfcast.operators.distribution import broadcast_if_small, salted_join_to_series
from shelfcast.queries import exploration, features
from shelfcast.sources.inputs import load


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_all_history_features_share_one_window(large, small_folder):
    plan = get_physical_plan(features.feature_matrix(large, small_folder))
    window_to_join = plan[plan.index("Window") : plan.index("SortMergeJoin")]
    assert plan.count("Window [") == 1 and "Exchange" not in window_to_join


def test_price_imputation_reuses_deduplication_shuffle(large, small_folder):
    assert "ReusedExchange" in get_physical_plan(
        features.feature_matrix(large, small_folder)
    )


def test_partial_deduplication_runs_before_first_shuffle(large, small_folder):
    plan = get_physical_plan(features.lag_features(large, small_folder))
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]


def test_scan_prunes_unused_columns(large, small_folder):
    plan = get_physical_plan(exploration.sales_trend(large, small_folder))
    assert (
        "ReadSchema: struct<date:date,store_id:string,item_id:string,sales:bigint>"
        in plan
    )


def test_lookup_table_is_broadcast_only_within_row_limit(large):
    df, lookup_df = large.range(1000), large.range(10)
    assert "Broadcast" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_salted_join_spreads_skewed_key_across_partitions(large):
    series_df = large.range(4000).select(
        F.hex("id").alias("store_id"), lit("I").alias("item_id")
    )
    joined_df = salted_join_to_series(
        series_df, series_df.groupBy("item_id").count(), ["item_id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 2


def test_uplift_does_not_broadcast_per_series_tables(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(promotions, "materialize", lambda df: df)
    plan = get_physical_plan(exploration.promotion_uplift(spark, awkward_folder))
    assert set(re.findall(r"(\w+Join) \[store_id", plan)) == {"SortMergeJoin"}


def test_price_features_scan_panel_once_without_joins(large, awkward_folder):
    plan = get_physical_plan(features.price_features(large, awkward_folder))
    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and "ReusedExchange" not in plan
    )
