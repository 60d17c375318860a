"""Tests that shuffle partition count, rather than partition size, grows with table size."""

import re

import pytest

from shelfcast.plans import research
from shelfcast.queries import features, ingest, modelling
from shelfcast.session import INITIAL_PARTITIONS_KEY, ensure_min_shuffle_partitions
from shelfcast.sources import files, schemas
from tests.support import write_table, make_series_rows
from tests.test_plan_shapes import get_physical_plan


@pytest.fixture
def large_folder(tmp_path, monkeypatch):
    """Return a directory containing a small panel whose size is mocked as 100 MiB."""
    write_table(tmp_path / "daily_panel.parquet", make_series_rows([1, 0, 2]))
    monkeypatch.setattr(
        files, "size_of", lambda spark, path: 100 * 2**20, raising=False
    )
    return str(tmp_path)


def get_shuffle_partition_counts(df):
    return set(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def test_size_of_sums_file_sizes_recursively(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "one").write_bytes(bytes(30))
    (tmp_path / "inner" / "two").write_bytes(bytes(12))
    paths = (tmp_path, tmp_path / "one", tmp_path / "absent")
    assert [files.size_of(spark, str(path)) for path in paths] == [42, 30, 0]


def test_shuffle_partitions_never_decrease_and_respect_user_override(spark):
    session = spark.newSession()
    partition_counts = []
    for n_partitions in (1, 30, 20, 40):
        ensure_min_shuffle_partitions(session, n_partitions)
        partition_counts.append(session.conf.get(INITIAL_PARTITIONS_KEY, None))
    assert partition_counts == [None, "30", "30", "40"]
    session.conf.set(INITIAL_PARTITIONS_KEY, "12")
    ensure_min_shuffle_partitions(session, 50)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "12"


def test_stock_break_flags_use_more_partitions_for_large_panel(spark, large_folder):
    assert get_shuffle_partition_counts(
        features.stock_break_flags(spark.newSession(), large_folder)
    ) == {25}


def test_rolling_features_use_more_partitions_for_large_panel(spark, large_folder):
    assert get_shuffle_partition_counts(
        features.rolling_features(spark.newSession(), large_folder)
    ) == {25}


def test_encoding_uses_more_partitions_for_large_panel(spark, large_folder):
    assert get_shuffle_partition_counts(
        features.encode_fit_apply(spark.newSession(), large_folder)
    ) == {25}


def test_small_upsert_does_not_reduce_shuffle_partitions_for_large_panel(
    spark, tmp_path, monkeypatch
):
    panel_path = write_table(
        tmp_path / "daily_panel.parquet", make_series_rows([1, 0, 2])
    )
    write_table(
        tmp_path / "calendar_days.parquet",
        make_series_rows([1, 0, 2]),
        schemas.CALENDAR,
    )
    reports = [{**row, "report_id": 1} for row in make_series_rows([5])]
    write_table(tmp_path / "sales_feed.parquet", reports, schemas.SALES_REPORTS)
    monkeypatch.setattr(
        files, "size_of", lambda _, path: 100 * 2**20 if path == panel_path else 1
    )
    session = spark.newSession()
    merged_df = ingest.upsert_panel(session, str(tmp_path))
    assert sorted(row.sales for row in merged_df.collect()) == [0, 2, 5]
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "25"


def test_research_stages_size_shuffles_for_unpivoted_sales(
    spark, large_folder, monkeypatch
):
    partition_counts = []

    def record_partition_count(session, *_):
        partition_counts.append(session.conf.get(INITIAL_PARTITIONS_KEY, None))

    monkeypatch.setattr(research, "run_stages", record_partition_count)
    monkeypatch.setattr(research, "stage_overview", record_partition_count)
    modelling.run_research_stages(spark.newSession(), large_folder)
    assert partition_counts == ["100", "100"]
