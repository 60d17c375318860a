"""Test building, exporting and updating the panel, and parsing input lines."""

import sqlite3
from contextlib import closing
from datetime import date, datetime

import pandas as pd
import pytest

from shelfcast.operators import input_lines, rows
from shelfcast.sources.inputs import read_history
from shelfcast.sources.schemas import CALENDAR, PANEL, SALES_REPORTS, TEXT_LINES
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_dataframe,
    write_table,
    make_series_rows,
)

CUTOFF = date(2015, 11, 30)


@pytest.fixture
def database(tmp_path):
    """Create a SQLite database with two items over three days; the calendar omits the last day."""
    dimensions = {"store_id": "S", "dept_id": "D", "cat_id": "C", "state_id": "X"}
    events = dict.fromkeys(
        ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
    )
    tables = {
        "sales": {"id": ["a", "b"], "item_id": ["A", "B"], **dimensions}
        | {"d_1": [10, 5], "d_2": [15, 8], "d_3": [1, 2]},
        "calendar": {
            "d": ["d_1", "d_2"],
            "date": ["2015-11-30", "2015-12-01"],
            **events,
        }
        | {"wm_yr_wk": [48, 49], "year": 2015, "month": [11, 12], "wday": [1, 2]}
        | {"weekday": ["Monday", "Tuesday"]},
        "sell_prices": {"store_id": "S", "item_id": ["A", "B", "A"], "wm_yr_wk": 48}
        | {"sell_price": [1.0, 5.99, 9.99]},
    }
    with closing(sqlite3.connect(tmp_path / "raw.db")) as connection:
        for name, columns in tables.items():
            pd.DataFrame(columns).to_sql(name, connection)
    return str(tmp_path / "raw.db")


def test_temporal_split_includes_cutoff_in_training_and_end_date_in_validation(spark):
    panel_df = make_dataframe(
        spark, make_series_rows([1] * 70, start=date(2015, 11, 1))
    )
    train_df, validation_df = rows.temporal_split(panel_df, CUTOFF, date(2015, 12, 31))
    assert (train_df.count(), validation_df.count()) == (30, 31)


def test_split_by_type_and_join_round_trip(spark):
    panel_df = make_dataframe(
        spark, make_series_rows([3, None, 5]) + make_series_rows([7], item="J")
    )
    categorical_df, numeric_df = rows.split_by_type(
        rows.cast_to_categorical(panel_df, ["month"])
    )
    assert "month" in categorical_df.columns and "sales" in numeric_df.columns
    assert_same_rows(
        rows.join_on_row_key(numeric_df, panel_df, categorical_df).select(*PANEL),
        panel_df,
    )
    assert (
        rows.filter_rows_with_features(
            numeric_df, categorical_df.where("item_id = 'J'")
        ).count()
        == 1
    )


def report(report_id, day_offset, sales, price=None):
    key = {"store_id": "S", "item_id": "I", "date": date_at_offset(day_offset)}
    metadata = {"report_id": report_id, "received_at": datetime(2015, 3, 1)}
    return {**key, **metadata, "sales": sales, "sell_price": price}


def test_read_history_logs_null_keys_and_preserves_session_config(
    spark, tmp_path, caplog
):
    path = write_table(
        tmp_path / "panel.parquet",
        make_series_rows([1]) + make_series_rows([2, 3], store=None),
    )
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_history(session, path)
    assert "2 rows of" in caplog.text
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_validate_lines_reports_rejection_reasons(spark, separator):
    # Synthetic input, including deliberately malformed lines.
    expected_reasons = {
        '2016-02-29;S;I;"a;""b""";03;-1.50;1; x ;0': None,
        '2016-02-29;S;I;"' + '""' * 20_000 + '";;;;;': None,
        '2016-02-29;S;I;a"b;3;1;1;x;0': "stray quote",
        "2016-02-29;S;I;;3;1;1;x": "wrong number of fields",
        "2015-02-29;S;I;;3;1;1;x;0": "malformed date",
        "2016-02-29;S;I;;3;1,5;1;x;0": "malformed sell_price",
        "2016-02-29;S;I;;3;1;1;x;1234567890": "malformed sales",
        '2016-02-29;S;"";;3;1;1;x;0': "missing item_id",
    }
    lines = [line.replace(";", separator) for line in ["header", "", *expected_reasons]]
    line_records = [
        {"file_name": "f", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    validated_df = input_lines.validate_lines(
        make_dataframe(spark, line_records, TEXT_LINES), separator
    )
    actual = validated_df.orderBy("line_no").collect()

    assert [row.reason for row in actual] == list(expected_reasons.values())
    first_row = actual[0]
    assert first_row.event_name_1 == f'a{separator}"b"'
    assert (first_row.month, first_row.sell_price, first_row.weekday) == (
        3,
        -1.5,
        " x ",
    )
    assert actual[1].event_name_1 == '"' * 20_000
