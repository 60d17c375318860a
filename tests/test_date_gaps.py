"""Test that block-based date gap detection is independent of block boundaries."""

import itertools
from datetime import date

import numpy as np

from shelfcast.operators.rows import deduplicate_days
from shelfcast.operators.series import date_gaps
from tests.support import (
    date_at_offset,
    make_dataframe,
    make_series_rows,
    collect_sorted_tuples,
)
from tests.test_plan_shapes import get_physical_plan

EPOCH = date(1970, 1, 1)


def test_detects_gaps_at_and_across_block_boundaries(spark):
    offsets_by_item = {
        "complete": list(range(-130, 130)),
        "edges": [-129, -65, -64, -1, 1, 62, 63, 128, 191, 192, 500],
        "scattered": (
            np.flatnonzero(np.random.default_rng(0).random(400) < 0.6) - 200
        ).tolist(),
        "single": [63],
    }
    rows = [
        {"store_id": "S", "item_id": item, "date": date_at_offset(offset, EPOCH)}
        for item, offsets in offsets_by_item.items()
        for offset in offsets
    ]
    expected = [
        (
            "S",
            item,
            date_at_offset(before + 1, EPOCH),
            date_at_offset(after - 1, EPOCH),
            after - before - 1,
        )
        for item, offsets in offsets_by_item.items()
        for before, after in itertools.pairwise(offsets)
        if after - before > 1
    ]
    gaps_df = date_gaps(deduplicate_days(make_dataframe(spark, rows * 2), []))
    assert collect_sorted_tuples(gaps_df) == sorted(expected, key=repr)


def test_daily_rows_are_neither_sorted_nor_shuffled(spark):
    plan = get_physical_plan(
        date_gaps(deduplicate_days(make_dataframe(spark, make_series_rows([1, 2])), []))
    )
    shuffle_and_sort_nodes = [
        line for line in plan.splitlines() if "Exchange" in line or "Sort [" in line
    ]
    assert shuffle_and_sort_nodes and not any(
        "item_id, date" in line for line in shuffle_and_sort_nodes
    )
