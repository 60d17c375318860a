"""Test the invariants of the modelling analyses using their production settings."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from shelfcast.columns import SERIES_KEY
from shelfcast.feature_names import HISTORY_FEATURES
from shelfcast.queries import modelling
from shelfcast.queries.periods import TRAINING_END, VALIDATION_END
from shelfcast.queries.shared_sql import (
    DAYS,
    LATEST_REPORTS,
    fill_prices_sql,
    score_rows_sql,
    add_history_sql,
)
from tests.support import run_sql

ANALYSES = [
    "compare_selectors",
    "permutation_importance",
    "train_pooled_model",
    "recursive_feature_elimination",
    "preselect_features",
    "research_models",
    "tune_series_models",
    "search_fold_scores",
    "retrain_models",
    "train_missing_models",
    "merge_and_retrain",
    "retrain_and_forecast",
]
HISTORY_SQL = DAYS.replace("daily_panel", "training_history")
MERGED_SQL = f"""
SELECT store_id, item_id, date, if(report_id IS NULL, p.sales, r.sales) AS sales,
       if(report_id IS NULL, p.sell_price, r.sell_price) AS sell_price,
       coalesce(p.month, c.month) AS month, coalesce(p.wday, c.wday) AS wday,
       coalesce(p.weekday, c.weekday) AS weekday,
       if(p.d IS NULL, c.event_name_1, p.event_name_1) AS event_name_1
FROM ({DAYS}) p FULL JOIN ({LATEST_REPORTS}) r USING (store_id, item_id, date)
LEFT JOIN (SELECT * REPLACE (date::DATE AS date) FROM calendar_days) c USING (date)
WHERE p.d IS NOT NULL OR c.d IS NOT NULL
"""


def build_feature_rows_sql(panel_sql):
    return f"""
    SELECT * FROM ({add_history_sql(fill_prices_sql(panel_sql))})
    WHERE sales IS NOT NULL AND list_count(past_sales) = 15 AND list_count(past_prices) = 7
    """


@pytest.fixture(scope="module")
def result(spark, small_folder):
    """Yield a result lookup by analysis name. Analyses run concurrently because small fits mostly wait."""

    def run_analysis(name):
        return getattr(modelling, name)(spark, small_folder).toPandas()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {name: pool.submit(run_analysis, name) for name in ANALYSES}
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def history(small_folder):
    return (
        run_sql(small_folder, build_feature_rows_sql(HISTORY_SQL))
        .to_pandas()
        .sort_values("date")
    )


@pytest.fixture(scope="module")
def training(small_folder):
    train_sql = f"SELECT * FROM ({HISTORY_SQL}) WHERE date <= '{TRAINING_END}'"
    return (
        run_sql(small_folder, build_feature_rows_sql(train_sql))
        .to_pandas()
        .sort_values("date")
        .groupby(SERIES_KEY)
    )


@pytest.mark.parametrize(
    ("name", "n_selected"), [("preselect_features", 72), ("permutation_importance", 66)]
)
def test_rankings_select_top_features_by_importance(result, name, n_selected):
    ranked = result(name).sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert (
        set(ranked["feature"]) > set(HISTORY_FEATURES)
        and ranked["importance"].notna().all()
    )
    assert ranked["ranking"].tolist() == list(range(len(ranked)))
    assert (ranked["selected"] == (ranked["ranking"] < n_selected)).all()


def test_rfe_halves_feature_count_without_losing_accuracy(result, history):
    rfe_result = result("recursive_feature_elimination")
    rmse_by_round = rfe_result.groupby("dropped_round")["train_rmse"].first()
    (final_rmse,) = rfe_result["train_rmse"][rfe_result["kept"]].unique()
    assert rfe_result["kept"].sum() == len(rfe_result) // 2
    assert (rfe_result["kept"] == rfe_result["dropped_round"].isna()).all()
    assert len(rmse_by_round) >= 2 and rmse_by_round.index.tolist() == list(
        range(1, len(rmse_by_round) + 1)
    )
    assert final_rmse <= rmse_by_round[1] + 0.05 * history["sales"].std()


def test_selector_comparison_matches_individual_selectors(result):
    comparison = result("compare_selectors").set_index("feature")
    permutation_result = result("permutation_importance").set_index("feature")
    rfe_result = result("recursive_feature_elimination").set_index("feature")
    assert (
        comparison["by_permutation"].to_dict()
        == permutation_result["selected"].to_dict()
    )
    assert comparison["by_elimination"].to_dict() == rfe_result["kept"].to_dict()
    assert (
        comparison["by_mutual_information"].sum() == 72
        and permutation_result["mae_rise"].max() > 0
    )


def test_pooled_model_predicts_all_holdout_rows(result, history):
    holdout = history[history["date"] > TRAINING_END]
    joined = result("train_pooled_model").merge(holdout, how="outer")
    assert len(joined) == len(holdout) and np.isfinite(joined["prediction"]).all()
    model_error = joined["sales"] - joined["prediction"]
    baseline_error = joined["sales"] - joined["sales"].mean()
    assert model_error.abs().mean() < baseline_error.abs().mean()


def test_research_models_returns_last_100_fitted_days(result, history):
    eligible_rows = history.groupby(SERIES_KEY).filter(lambda series: len(series) > 24)
    latest_rows = eligible_rows.groupby(SERIES_KEY).tail(100)
    joined = result("research_models").merge(latest_rows, how="outer")
    assert len(joined) == len(latest_rows) and joined[
        ["prediction", "cv_mae"]
    ].notna().all(axis=None)


def test_retraining_reports_all_series_and_has_low_training_error(result, training):
    report = result("retrain_models").set_index(SERIES_KEY)
    trained = report[report["status"] == "trained"]
    assert report["n_rows"][report["n_rows"] > 0].to_dict() == training.size().to_dict()
    assert trained.index.equals(report.index[report["n_rows"] > 40])
    assert (trained["n_features"] == 70).all() and trained["cv_mae"].notna().all()
    assert (trained["train_rmse"] <= trained["sales_std"]).all()
    long_series = trained[trained["n_rows"] > 500]
    assert 0 < long_series["train_rmse"].sum() <= long_series["sales_std"].sum() / 2


def test_only_series_without_a_model_are_trained(result, small_folder):
    report = result("train_missing_models").set_index(SERIES_KEY)
    existing_models = run_sql(
        small_folder, "SELECT store_id, item_id FROM series_models"
    ).to_pandas()
    added_models = report[report["action"] == "added"]
    assert set(report.index[report["action"] == "kept"]) == set(
        existing_models.set_index(SERIES_KEY).index
    )
    assert added_models.index.equals(report.index[report["n_rows"] > 40])
    assert (added_models["train_rmse"] <= added_models["sales_std"]).all()


def test_retrains_models_worse_than_naive_baseline_on_new_data(result, small_folder):
    features_sql = build_feature_rows_sql(MERGED_SQL)
    new_rows_sql = f"SELECT * FROM ({features_sql}) WHERE date > (SELECT max(date) FROM daily_panel)"
    expected = run_sql(
        small_folder,
        f"""SELECT store_id, item_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_new, 0) AS n_new,
                   old_mae, naive_mae
            FROM series_models
            NATURAL LEFT JOIN (
                SELECT store_id, item_id, count(*) AS n_rows FROM ({features_sql}) GROUP BY ALL)
            NATURAL LEFT JOIN (
                SELECT store_id, item_id, count(*) AS n_new,
                       avg(abs(sales - prediction)) AS old_mae,
                       avg(abs(sales - past_sales[1])) AS naive_mae
                FROM ({score_rows_sql(new_rows_sql)}) GROUP BY ALL)""",
    )
    expected = expected.to_pandas().set_index(SERIES_KEY).sort_index()
    report = result("merge_and_retrain").set_index(SERIES_KEY).sort_index()
    np.testing.assert_allclose(report[expected.columns], expected)
    needs_retraining = (report["n_rows"] > 40) & (
        report["old_mae"] > report["naive_mae"]
    )
    assert (
        needs_retraining.any()
        and ((report["action"] == "retrained") == needs_retraining).all()
    )
    assert ((report["train_rmse"] <= report["sales_std"]) == needs_retraining).all()


def test_retrain_and_forecast_covers_last_days_of_validation_period(result):
    forecast = result("retrain_and_forecast").sort_values("date")
    assert (forecast.groupby(SERIES_KEY).cumcount() + 1 == forecast["step"]).all()
    assert forecast["step"].max() == 8 and forecast["date"].max() == VALIDATION_END
