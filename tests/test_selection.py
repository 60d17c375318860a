"""Tests for pooled models and feature selection."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators.encoding import get_feature_columns
from shelfcast.plans import research
from shelfcast.sources.inputs import load
from shelfcast.sources.parquet import read_table
from shelfcast.workspace import materialize
from tests.support import assert_same_rows, date_at_offset, collect_sorted_tuples

N_ROWS = 2000


@pytest.fixture(scope="module")
def planted():
    """Generate synthetic sales that depend only on ``level`` and ``promoted``."""
    rng = np.random.default_rng(2)
    level = rng.gamma(2, 4, N_ROWS).round(1)
    promoted = rng.integers(0, 2, N_ROWS)
    sales = rng.poisson(level + 12 * promoted)
    sales[:3] = [-2, 80, 95]
    key_columns = {
        "store_id": "S",
        "item_id": "I",
        "date": [date_at_offset(n) for n in range(N_ROWS)],
    }
    uninformative_features = {"constant": 0.1, "noise": rng.normal(size=N_ROWS)}
    return pd.DataFrame(
        {
            **key_columns,
            "sales": sales,
            **uninformative_features,
            "level": level,
            "promoted": promoted,
        }
    )


@pytest.fixture(scope="module")
def matrix(spark, planted):
    return materialize(spark.createDataFrame(planted))


def test_selection_writes_top_features_in_rank_order(spark, matrix, tmp_path):
    ranking_df = research.save_selection(matrix, str(tmp_path), keep=2)
    selected_features = [
        feature
        for _, feature in collect_sorted_tuples(
            ranking_df.where("selected"), "ranking", "feature"
        )
    ]
    features_df, target_df = (read_table(spark, str(tmp_path / name)) for name in "xy")

    assert set(selected_features) == {"level", "promoted"}
    assert_same_rows(
        features_df, matrix.select("store_id", "item_id", "date", *selected_features)
    )
    assert_same_rows(target_df, matrix.select("store_id", "item_id", "date", "sales"))
    with pytest.raises(ValueError, match="Unknown selector"):
        research.save_selection(matrix, str(tmp_path), selector="guess")
