"""Test cleaning only the subset of series that a job needs."""

from shelfcast.operators import cleaning
from shelfcast.sources.schemas import MODELS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    write_table,
    make_series_rows,
    collect_sorted_tuples,
)

ROWS = [
    *make_series_rows([1, 2, 3], store="S", prices=4.0),
    *make_series_rows([0, 1], store="New", prices=[None, 2.0]) * 5,
    *make_series_rows([0], store="New", item="Unpriced", prices=[None]),
]


def test_price_imputation_uses_stores_outside_subset(spark):
    panel_df = make_dataframe(spark, ROWS)
    subset_df = cleaning.clean_series(panel_df, panel_df.filter("store_id = 'New'"))
    assert collect_sorted_tuples(subset_df, "sell_price") == [(2.0,), (4.0,), (None,)]
    assert_same_rows(
        subset_df, cleaning.clean_panel(panel_df).filter("store_id = 'New'")
    )
