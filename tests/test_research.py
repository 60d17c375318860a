"""Test the research pipeline stages and resuming interrupted runs."""

import shutil

import numpy as np
import pytest

from shelfcast.columns import ROW_KEY
from shelfcast.feature_names import HISTORY_FEATURES
from shelfcast.operators.features import build_feature_matrix
from shelfcast.plans import research
from shelfcast.queries.exploration_sql import PRICE_TREND, WEEKDAY_SEASONALITY
from shelfcast.queries.modelling_sql import RUN_RESEARCH_STAGES
from shelfcast.queries.periods import TRAINING_END
from shelfcast.sources.schemas import PANEL
from shelfcast.workspace import materialize
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_dataframe,
    run_sql,
    write_table,
    make_series_rows,
)


def test_failed_run_resumes_from_incomplete_stage(
    spark, awkward_folder, tmp_path, monkeypatch
):
    source_dir = shutil.copytree(awkward_folder, tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    args = (spark, str(source_dir), output_dir, TRAINING_END)

    def failing_stage(*_):
        write_table(
            f"{output_dir}/features/encoded/part-0.parquet", make_series_rows([1])
        )
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(research, "feature_stage", failing_stage)
        research.run_stages(*args)
    with pytest.raises(FileNotFoundError, match="features has not finished"):
        research.run_stages(*args, only="preselection")
    assert research.run_stages(*args) == ["features", "preselection"]
    assert_same_rows(
        research.stage_overview(spark, output_dir),
        run_sql(source_dir, RUN_RESEARCH_STAGES),
    )
    assert research.run_stages(*args) == []

    (source_dir / "sell_prices.parquet").touch()
    assert research.run_stages(*args, only="quality") == []
    assert research.run_stages(*args, only="setup") == ["setup"]
    assert research.run_stages(*args, only="quality") == ["quality"]


def test_exploration_reads_split_outputs_of_cleaning_stage(
    spark, awkward_folder, tmp_path
):
    cleaned_dir = str(tmp_path / "quality")
    research.clean_stage(spark, f"{awkward_folder}/daily_panel.parquet", cleaned_dir)
    reports = research.explore(spark, cleaned_dir, str(tmp_path / "reports"))

    assert sorted(path.name for path in (tmp_path / "reports").iterdir()) == sorted(
        reports
    )
    assert_same_rows(reports["price_trend"], run_sql(awkward_folder, PRICE_TREND))
    assert_same_rows(reports["weekday"], run_sql(awkward_folder, WEEKDAY_SEASONALITY))


def test_try_models_fits_on_saved_features_and_matching_targets(spark, tmp_path):
    sales = np.resize([1, 1, 1, 1, 9, 20, 20], 300).tolist()
    lengths = {"long": 290, "barely": 25, "short": 24}
    feature_rows = [
        row
        for item, n_rows in lengths.items()
        for row in make_series_rows(sales[:n_rows], item=item)
    ]
    target_rows = [
        row for item in lengths for row in make_series_rows(sales, item=item)
    ]
    features_path = write_table(
        tmp_path / "x.parquet", feature_rows, {c: PANEL[c] for c in [*ROW_KEY, "wday"]}
    )
    targets_path = write_table(
        tmp_path / "y.parquet", target_rows, {c: PANEL[c] for c in [*ROW_KEY, "sales"]}
    )

    predictions = research.try_models(spark, features_path, targets_path).toPandas()
    assert predictions.groupby("item_id").size().to_dict() == {
        "long": 100,
        "barely": 25,
    }
    long_series = research.try_models(
        spark, features_path, targets_path, "S", "long"
    ).toPandas()
    assert sorted(long_series["date"]) == [
        date_at_offset(offset) for offset in range(190, 290)
    ]
    assert (
        long_series["sales"] - long_series["prediction"]
    ).abs().max() <= 1 and long_series["cv_mae"].max() < 0.01


def test_research_matrix_materializes_lags_and_derives_other_features(
    spark, monkeypatch
):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(research, "materialize", materialize_spy)
    cleaned_df = make_dataframe(
        spark, make_series_rows([*range(20), None, *[0] * 18, -1, 7, 3])
    )
    columns = [*ROW_KEY, "sales", *HISTORY_FEATURES]
    matrix_df = research.build_research_matrix(cleaned_df)
    assert_same_rows(
        matrix_df.select(*columns), build_feature_matrix(cleaned_df).select(*columns)
    )
    assert (
        "sales_lag_15" in materialized_columns
        and "sales_mm_15" not in materialized_columns
    )
