"""Feature selection and model training queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import selection, training
from shelfcast.operators.cleaning import clean_panel
from shelfcast.operators.rows import temporal_split
from shelfcast.plans import forecasting, research, retraining
from shelfcast.queries.data_folder import (
    load,
    prepare_table_path,
    tune_session_for_table,
)
from shelfcast.queries.features import encoded_matrix
from shelfcast.queries.periods import FORECAST_HISTORY_START, TRAINING_END
from shelfcast.workspace import materialize, run_concurrently, new_scratch_path

HISTORY_TABLE = "training_history"

# Each cell of the wide sales table takes just over a byte but unpivots into a full daily row.
WIDE_BYTES_PER_PARTITION = 2**20


def preselect_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the research features by mutual information and save the top 72 with the target."""
    return research.save_selection(
        encoded_matrix(spark, folder), new_scratch_path(spark, "selection")
    )


def recursive_feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Select half of the research features by RFE and report when the rest were eliminated."""
    return selection.eliminate_features(
        encoded_matrix(spark, folder, HISTORY_TABLE)
    ).drop("ranking")


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the research features by permutation importance in a pooled model."""
    return selection.rank_by_permutation(encoded_matrix(spark, folder, HISTORY_TABLE))


def compare_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three feature selectors on one matrix and report their selections and agreement."""
    matrix = materialize(encoded_matrix(spark, folder, HISTORY_TABLE))
    selectors = [partial(selector, matrix) for selector in selection.SELECTORS.values()]
    rankings = run_concurrently(spark, *selectors)
    return selection.compare_selections(dict(zip(selection.SELECTORS, rankings)))


def select_features_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each series' candidate features by mutual information over the training period."""
    history, _ = temporal_split(load(spark, folder, HISTORY_TABLE), TRAINING_END)
    training_set = training.training_set(materialize(clean_panel(history)))
    return training.rank_series_features(training_set.rows, training_set.recipes)


def research_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-series models on the pooled feature selection and return the last 100 fitted days."""
    output_path = new_scratch_path(spark, "selection")
    research.save_selection(encoded_matrix(spark, folder, HISTORY_TABLE), output_path)
    return research.try_models(spark, f"{output_path}/x", f"{output_path}/y")


def run_research_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four research stages on the raw tables and summarise each output table."""
    output_path = new_scratch_path(spark, "research")
    tune_session_for_table(spark, folder, "sales_wide", WIDE_BYTES_PER_PARTITION)
    research.run_stages(spark, folder, output_path, TRAINING_END)
    return research.stage_overview(spark, output_path)


def train_pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model on all series and return its one-day-ahead validation predictions."""
    return research.predict_pooled_holdout(
        load(spark, folder, HISTORY_TABLE), TRAINING_END
    )


def train_series_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model per series and return the one-day-ahead validation predictions."""
    history_path = prepare_table_path(spark, folder, HISTORY_TABLE)
    models_path = new_scratch_path(spark, "models")
    return retraining.train_with_holdout(spark, history_path, models_path, TRAINING_END)


def tune_series_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate three hyperparameter candidates per series, then refit and save the best."""
    history_path = prepare_table_path(spark, folder, HISTORY_TABLE)
    models_path = new_scratch_path(spark, "models")
    return retraining.tune(spark, history_path, models_path, TRAINING_END)


def search_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hyperparameter candidate's per-fold errors, with their mean, spread and rank."""
    return retraining.search_scores(
        spark, prepare_table_path(spark, folder, HISTORY_TABLE), TRAINING_END
    )


def retrain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run production retraining and return a report with one row per series."""
    history_path = prepare_table_path(spark, folder, HISTORY_TABLE)
    models_path = new_scratch_path(spark, "models")
    return retraining.retrain(spark, history_path, models_path, TRAINING_END)


def train_missing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the model store and report which models were kept, added or could not be trained."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    models_path = prepare_table_path(spark, folder, "series_models")
    return retraining.train_missing(
        spark, panel_path, models_path, new_scratch_path(spark, "models")
    )


def merge_and_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate stored models on newly reported days and report which were retrained as a result."""
    table_names = ("daily_panel", "sales_feed", "calendar_days", "series_models")
    input_paths = [prepare_table_path(spark, folder, name) for name in table_names]
    return retraining.merge_and_retrain(
        spark, *input_paths, new_scratch_path(spark, "refresh")
    )


def retrain_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the models and recursively forecast the last eight days of the year."""
    history_path = prepare_table_path(spark, folder, HISTORY_TABLE)
    output_path = new_scratch_path(spark, "cycle")
    return forecasting.retrain_and_forecast(
        spark, history_path, output_path, TRAINING_END, FORECAST_HISTORY_START
    )
