"""Test history features, encoders and cross-validation folds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import feature_names as names
from shelfcast.columns import POOLED_CATEGORICAL_COLUMNS, ROW_KEY
from shelfcast.operators import encoding, features
from shelfcast.operators.cleaning import clean_panel, fill_events
from shelfcast.queries.features import encoded_matrix
from shelfcast.queries.features_sql import FEATURE_MATRIX
from shelfcast.queries.shared_sql import CLEANED
from shelfcast.sources.parquet import read_table, write_table
from tests.support import (
    column,
    date_at_offset,
    make_dataframe,
    run_sql,
    make_series_rows,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("sales", "flags"),
    [
        ([0, 0, 0, 5, 0, 0, 0, 0], [0, 0, 1, 0, 0, 0, 1, 1]),
        ([0, None, 0, 0, 0, -1], [0, 0, 0, 0, 1, 0]),
    ],
)
def test_stockout_flag_requires_consecutive_zero_sales(spark, sales, flags):
    flagged_df = features.add_stockout_flags(
        make_dataframe(spark, make_series_rows(sales)), [3]
    )
    assert column(flagged_df, "stock_break_3") == flags


def test_lags_and_rolling_statistics_exclude_current_row(spark):
    lagged_df = features.add_lags(
        make_dataframe(spark, make_series_rows([4, 2, 6, 8, 1])), "sales", 2
    )
    rolling_df = features.add_rolling_statistics(lagged_df, "sales", 3)
    assert "sales_lag_3" not in rolling_df.columns
    assert column(rolling_df, "sales_lag_2") == [None, None, 4, 2, 6]
    assert column(rolling_df, "sales_minm_3") == [None, None, None, 2, 2]
    assert column(rolling_df, "sales_mm_3") == [None, None, None, 4, 16 / 3]
    assert column(rolling_df, "sales_maxm_3") == [None, None, None, 6, 8]


def test_feature_matrix_requires_fifteen_prior_rows(spark):
    panel_df = make_dataframe(
        spark, make_series_rows([1] * 15, item="short") + make_series_rows([1] * 16)
    )
    matrix_df = features.build_feature_matrix(clean_panel(panel_df))
    assert len(names.HISTORY_FEATURES) == 67 and "sell_price" not in matrix_df.columns
    assert collect_sorted_tuples(matrix_df, "item_id", "date") == [
        ("I", date_at_offset(15))
    ]


def test_one_hot_encoding_preserves_case_and_special_characters_after_reload(
    spark, tmp_path
):
    categories = ["Fair", "fair", "St. Ode", "St, Ode", "`x`", "星"]
    events_df = spark.createDataFrame(
        [(name,) for name in [*categories, "unseen"]], "event string"
    )
    fitted_df = encoding.fit_vocabulary(events_df.where("event != 'unseen'"), ["event"])
    vocabulary_df = write_table(fitted_df, str(tmp_path / "vocabulary"))
    write_table(
        encoding.add_indicators(events_df, vocabulary_df, ["event"]),
        str(tmp_path / "encoded"),
    )

    encoded_df = read_table(spark, str(tmp_path / "encoded"))
    columns = encoding.get_feature_columns(encoded_df.drop("event"))
    assert list(columns) == [f"event_{name}" for name in sorted(categories)]
    for row in encoded_df.collect():
        active_features = [feature for feature, name in columns.items() if row[name]]
        assert active_features == (
            [f"event_{row.event}"] if row.event in categories else []
        )


def test_one_hot_encoding_rejects_high_cardinality_column(spark):
    df = spark.range(encoding.MAX_CATEGORIES + 1)
    with pytest.raises(ValueError, match="too many"):
        encoding.add_indicators(df, encoding.fit_vocabulary(df, ["id"]), ["id"])


def test_target_encoding_shrinks_halfway_to_global_mean_at_100_rows(spark):
    train_df = spark.createDataFrame(
        [("A", 10), ("B", 0)] * 100, "kind string, sales long"
    )
    encoder = encoding.fit_target_encoder(train_df, ["kind"])
    input_df = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "kind string")
    encoded_df = encoding.add_target_encodings(input_df, encoder, ["kind"])
    assert collect_sorted_tuples(encoded_df) == [
        ("A", 7.5),
        ("B", 2.5),
        ("C", 5.0),
        (None, 5.0),
    ]


def test_saved_encoders_are_applied_per_series(spark, tmp_path):
    panel_df = fill_events(
        make_dataframe(
            spark, make_series_rows([1] * 9) + make_series_rows([100] * 9, item="J")
        )
    )
    encoders_df = write_table(
        encoding.fit_series_encoders(panel_df), str(tmp_path / "encoders")
    )
    encoded_df = encoding.apply_series_encoders(panel_df.drop("sales"), encoders_df)
    actual_df = encoded_df.select("item_id", F.round("wday_te", 9)).distinct()
    assert collect_sorted_tuples(actual_df) == [("I", 1.0), ("J", 100.0)]


def test_encoded_matrix_matches_pandas_reference(spark, awkward_folder):
    categories_sql = (
        f"SELECT store_id, item_id, date, year, event_type_1 FROM ({CLEANED})"
    )
    reference = run_sql(
        awkward_folder, f"FROM ({FEATURE_MATRIX}) NATURAL JOIN ({categories_sql})"
    )
    reference = reference.to_pandas().sort_values(ROW_KEY, ignore_index=True)
    expected = {name: reference[name] for name in names.HISTORY_FEATURES}
    for variable in POOLED_CATEGORICAL_COLUMNS:
        groups = reference.groupby(variable)["sales"]
        weight = 1 / (1 + np.exp(-(groups.transform("size") - 100) / 10))
        smoothed_mean = (
            weight * groups.transform("mean") + (1 - weight) * reference["sales"].mean()
        )
        expected[f"{variable}_te"] = smoothed_mean
        expected |= {
            f"{variable}_{value}": reference[variable] == value
            for value in groups.groups
        }

    matrix_df = encoded_matrix(spark, awkward_folder)
    columns = encoding.get_feature_columns(matrix_df)
    actual = matrix_df.toPandas().sort_values(ROW_KEY)
    assert columns.keys() == expected.keys()
    for feature, values in expected.items():
        np.testing.assert_allclose(actual[columns[feature]], values, err_msg=feature)
