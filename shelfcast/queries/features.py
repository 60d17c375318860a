"""Analyses for feature engineering, encoding and cross-validation splits."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import POOLED_CATEGORICAL_COLUMNS
from shelfcast.feature_names import PRICE_LAGS, SALES_LAGS
from shelfcast.functions.values import series_label
from shelfcast.operators import encoding, features, folds, prices
from shelfcast.operators.cleaning import clean_panel, fill_events, fill_prices
from shelfcast.operators.rows import deduplicate_days, temporal_split
from shelfcast.plans.encoders import apply_encoders, fit_encoders
from shelfcast.plans.research import build_research_matrix
from shelfcast.queries.data_folder import load, prepare_table_path
from shelfcast.queries.periods import TRAINING_END
from shelfcast.sources.parquet import write_table
from shelfcast.sources.schemas import RESEARCH_INPUT
from shelfcast.workspace import new_scratch_path


def _load_days(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return fill_events(deduplicate_days(load(spark, folder, "daily_panel"), columns))


def stock_break_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rows with stockout flags for zero sales over the last 3, 7 and 15 rows."""
    return features.add_stockout_flags(_load_days(spark, folder, "sales"))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return 15 sales lags and 7 price lags for each daily row, including warm-up rows."""
    lagged_df = features.add_lags(
        _load_days(spark, folder, "sales", "sell_price"), "sales", SALES_LAGS
    )
    return features.add_lags(lagged_df, "sell_price", PRICE_LAGS).drop(
        "sales", "sell_price"
    )


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling minimum, mean and maximum of sales over the preceding 2 to 15 rows."""
    return features.add_rolling_statistics(
        _load_days(spark, folder, "sales"), "sales", SALES_LAGS
    ).drop("sales")


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return promotion, price change and price level features for each panel row."""
    return prices.price_features(_load_days(spark, folder, "sell_price"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the production matrix: series label, categoricals, sales and 67 history features."""
    matrix = features.build_feature_matrix(
        clean_panel(load(spark, folder, "daily_panel"))
    )
    return matrix.select(series_label().alias("series"), "*")


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each series' usable feature rows and its excluded rows by reason."""
    return features.compute_feature_coverage(
        fill_prices(_load_days(spark, folder, "sales", "sell_price"))
    )


def encoded_matrix(
    spark: SparkSession, folder: str, table: str = "daily_panel"
) -> DataFrame:
    """Build the research matrix: history features with pooled target encodings and indicators."""
    return build_research_matrix(
        clean_panel(load(spark, folder, table), list(RESEARCH_INPUT))
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the validation rows using a vocabulary saved from the training period."""
    train_df, validation_df = temporal_split(
        _load_days(spark, folder, *POOLED_CATEGORICAL_COLUMNS), TRAINING_END
    )
    fitted_vocabulary = encoding.fit_vocabulary(train_df, POOLED_CATEGORICAL_COLUMNS)
    vocabulary = write_table(fitted_vocabulary, new_scratch_path(spark, "vocabulary"))
    encoded_df = encoding.add_one_hot_code(
        validation_df, vocabulary, POOLED_CATEGORICAL_COLUMNS
    )
    return encoded_df.drop(*POOLED_CATEGORICAL_COLUMNS)


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the pooled target encoder; categories unseen in training get the prior."""
    train_df, validation_df = temporal_split(
        load(spark, folder, "daily_panel"), TRAINING_END
    )
    deduped_df = deduplicate_days(train_df, ["sales", *POOLED_CATEGORICAL_COLUMNS])
    combined_df = deduped_df.unionByName(
        validation_df.select(*POOLED_CATEGORICAL_COLUMNS), allowMissingColumns=True
    )
    encoder = encoding.fit_target_encoder(
        fill_events(combined_df), POOLED_CATEGORICAL_COLUMNS
    )
    return write_table(encoder, new_scratch_path(spark, "target-encoder"))


def encode_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save per-series encoders on the training period, then encode the validation rows."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    encoders_path = new_scratch_path(spark, "encoders")
    fit_encoders(spark, panel_path, encoders_path, cutoff=TRAINING_END)
    return apply_encoders(spark, panel_path, encoders_path, after=TRAINING_END)


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return five expanding-window folds of eight test rows for each series with enough history."""
    return folds.fold_layout(_load_days(spark, folder, "sales"))


def baseline_fold_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validated error of four baseline forecasts per series."""
    return folds.baseline_fold_errors(_load_days(spark, folder, "sales"))
