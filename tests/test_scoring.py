"""Tests for scoring and recursive forecasting with hand-written models."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from shelfcast.columns import ROW_KEY
from shelfcast.operators import scoring
from shelfcast.operators.cleaning import clean_panel, clean_recent
from shelfcast.operators.forecast_log import apply_predictions
from shelfcast.sources.model_store import load_models, save_models
from shelfcast.sources.schemas import MODELS
from shelfcast.workspace import materialize
from tests.support import (
    column,
    date_at_offset,
    make_dataframe,
    make_model_row,
    write_table,
    make_series_rows,
    make_stump_nodes,
    collect_sorted_tuples,
)

# The stump outputs sum to the previous day's sales, for sales from 0 to 30.
LAG_1_MODEL_NODES = [
    node
    for n in range(30)
    for node in make_stump_nodes("sales_lag_1", n, 0.0, 1.0, tree=n)
]


def forecast(spark, sales, model):
    cleaned_df = clean_panel(make_dataframe(spark, make_series_rows(sales)))
    return column(
        scoring.forecast_recursive(cleaned_df, make_dataframe(spark, [model], MODELS)),
        "prediction",
    )


def test_recursive_forecast_feeds_back_truncated_predictions(spark):
    sales = [10] * 15 + [None, 999, 0, None, 5, 5, 5, 5, 5, 5]
    assert forecast(spark, sales, make_model_row(LAG_1_MODEL_NODES, base=1.9)) == list(
        range(11, 19)
    )


def test_predicted_zeros_set_stock_break_flag(spark):
    model = make_model_row(make_stump_nodes("stock_break_3_lag_1", 0.5, -0.9, -1.7))
    assert forecast(spark, [4] * 20, model) == [0, 0, 0, -1, 0]


@pytest.mark.parametrize("sales", [[1] * 15, [None] + [1] * 22])
def test_incomplete_history_produces_no_forecast(spark, sales):
    assert forecast(spark, sales, make_model_row(LAG_1_MODEL_NODES)) == []


def test_model_without_trees_predicts_base_score(spark):
    assert forecast(spark, [1] * 17, make_model_row([], base=2.7)) == [2, 2]


def test_unknown_feature_raises_error(spark):
    with pytest.raises(Exception, match="unknown feature 'sales_lag_16'"):
        forecast(
            spark,
            [1] * 17,
            make_model_row(make_stump_nodes("sales_lag_16", 0, 0.0, 1.0)),
        )


def test_recursive_forecast_matches_stepwise_scoring(spark):
    nodes = make_stump_nodes("sales_mm_3", 4.5, 6.5, 1.25) + make_stump_nodes(
        "sales_maxm_2", 5, 2.0, -0.5, tree=1
    )
    models_df = make_dataframe(spark, [make_model_row(nodes)], MODELS)
    panel_df = cleaned_df = materialize(
        clean_panel(make_dataframe(spark, make_series_rows([3, 9, 1] * 6)))
    )
    for day_offset in (15, 16, 17):
        scored_df = scoring.score_days(panel_df, models_df).filter(
            col("date") == date_at_offset(day_offset)
        )
        panel_df = materialize(apply_predictions(panel_df, scored_df).drop("predicted"))
    stepwise_df = panel_df.filter(col("date") >= date_at_offset(15)).withColumnRenamed(
        "sales", "prediction"
    )
    recursive_df = scoring.forecast_recursive(cleaned_df, models_df)
    assert collect_sorted_tuples(
        recursive_df, *ROW_KEY, "prediction"
    ) == collect_sorted_tuples(stepwise_df, *ROW_KEY, "prediction")


def test_clean_recent_keeps_only_rows_needed_for_scoring_across_gaps(spark):
    contiguous_rows = make_series_rows(
        [1] * 300, prices=[4.0] * 200 + [9.0] * 99 + [None]
    )
    rows_with_gap = make_series_rows([2] * 40, item="J") + make_series_rows(
        [3] * 5, item="J", start=date_at_offset(295)
    )
    panel_df = make_dataframe(
        spark,
        contiguous_rows * 2 + rows_with_gap + make_series_rows([5] * 290, item="ended"),
    )

    recent_df = clean_recent(panel_df, after=date_at_offset(297))
    expected_offsets = {"I": range(283, 300), "J": [*range(28, 40), *range(295, 300)]}
    assert set(collect_sorted_tuples(recent_df, "item_id", "date")) == {
        (item, date_at_offset(day_offset))
        for item, day_offsets in expected_offsets.items()
        for day_offset in day_offsets
    }
    assert recent_df.exceptAll(clean_panel(panel_df)).isEmpty()


def test_evaluation_collects_only_warm_up_plus_one_day_per_series(spark, monkeypatch):
    series_lengths = []
    original_forecast = scoring.forecast_from_origins

    def forecast_spy(series, *args, **kwargs):
        series_lengths.extend(len(row.days) for row in series.collect())
        return original_forecast(series, *args, **kwargs)

    monkeypatch.setattr(scoring, "forecast_from_origins", forecast_spy)
    rows = make_series_rows([1] * 9 + [None] + [2] * 90) + make_series_rows(
        [1] * 99, item="no model"
    )
    models_df = make_dataframe(spark, [make_model_row(LAG_1_MODEL_NODES)], MODELS)
    evaluation_df = scoring.evaluate_first_day(
        clean_panel(make_dataframe(spark, rows)), models_df
    )
    assert collect_sorted_tuples(evaluation_df) == [
        ("S", "I", date_at_offset(25), 2, 2, 0.0)
    ] and series_lengths == [16]
    assert scoring.evaluate_first_day(
        clean_panel(make_dataframe(spark, rows[:20])), models_df
    ).isEmpty()


def test_failed_save_preserves_previous_models(spark, tmp_path):
    models_df = load_models(
        spark,
        write_table(tmp_path / "old.parquet", [make_model_row([], base=1.0)], MODELS),
    )
    model_store_path = str(tmp_path / "store")
    save_models(models_df, model_store_path)
    with pytest.raises(Exception, match="disk full"):
        save_models(
            models_df.withColumn("base", raise_error("disk full").cast("double")),
            model_store_path,
        )
    assert collect_sorted_tuples(load_models(spark, model_store_path), "base") == [
        (1.0,)
    ]
    assert collect_sorted_tuples(
        save_models(models_df.withColumn("base", lit(2.0)), model_store_path), "base"
    ) == [(2.0,)]
