"""Helpers for building small test tables and comparing results."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import MODEL_INPUT, PANEL

START_DATE = date(2015, 1, 5)

_NODE_TYPE = pa.struct(
    dict(
        tree="int32", node="int32", feature="string", threshold="double", value="double"
    )
)
_ENCODING_TYPE = pa.struct(
    {"variable": "string", "category": "string", "value": "double"}
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARRAY_COLUMN_TYPES = {
    "nodes": pa.list_(_NODE_TYPE),
    "encodings": pa.list_(_ENCODING_TYPE),
}


def date_at_offset(offset, start=START_DATE):
    return start + timedelta(days=offset)


def make_calendar_row(calendar_date, **events):
    day_index = (calendar_date - date(2013, 1, 7)).days
    return {
        "date": calendar_date,
        "d": f"d_{day_index}",
        "wm_yr_wk": 11000 + day_index // 7,
        "year": calendar_date.year,
        "month": calendar_date.month,
        "wday": calendar_date.isoweekday(),
        "weekday": calendar_date.strftime("%A"),
        **events,
    }


def make_series_rows(sales, store="S", item="I", prices=2.5, start=START_DATE):
    """Build panel rows for one series on consecutive days."""
    prices = prices if isinstance(prices, list) else [prices] * len(sales)
    key = {"store_id": store, "item_id": item}
    return [
        {
            **key,
            **make_calendar_row(date_at_offset(offset, start)),
            "sales": units,
            "sell_price": price,
        }
        for offset, (units, price) in enumerate(zip(sales, prices, strict=True))
    ]


def make_stump_nodes(feature, threshold, left_value, right_value, tree=0):
    return [
        {"tree": tree, "node": 1, "feature": feature, "threshold": threshold},
        {"tree": tree, "node": 2, "value": left_value},
        {"tree": tree, "node": 3, "value": right_value},
    ]


def make_model_row(nodes, base=0.0, encodings=(), store="S", item="I"):
    return {
        "series": f"{store}_{item}",
        "store_id": store,
        "item_id": item,
        "base": base,
        "encodings": list(encodings),
        "nodes": nodes,
    }


def make_arrow_table(rows, schema=PANEL):
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    types = {
        name: _ARROW_TYPES.get(dtype) or _ARRAY_COLUMN_TYPES[name]
        for name, dtype in schema.items()
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def make_dataframe(spark, rows, schema=PANEL):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(path, rows, schema=PANEL):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_input_file(path, rows, *extra_lines, separator=";"):
    """Write panel rows as a model input file with a header."""
    fields = [
        MODEL_INPUT,
        *([str(row.get(name, "")) for name in MODEL_INPUT] for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([*map(separator.join, fields), *extra_lines]))
    return str(path)


def column(df, name, order="date"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def run_sql(folder, query):
    """Run a DuckDB query with the folder's Parquet tables available as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that tables match, ignoring row order and allowing a small floating-point tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def estimate_noisy_mutual_information(x, y, n_draws=5):
    """Return the KSG mutual information estimate from all pairwise distances, averaged over noise draws."""
    rng = np.random.default_rng(0)
    harmonic = np.concatenate([[0, 0], np.cumsum(1 / np.arange(1, len(x) + 1))])
    estimates = []
    for _ in range(n_draws):
        jittered = (
            v / (np.std(v) or 1) + 1e-10 * rng.standard_normal(len(v)) for v in (x, y)
        )
        dx, dy = (np.abs(values[:, None] - values) for values in jittered)
        radius = np.partition(np.maximum(dx, dy), 3)[:, [3]]
        marginal_term = sum(
            harmonic[(distances < radius).sum(axis=1)].mean() for distances in (dx, dy)
        )
        estimates.append(harmonic[len(x)] + harmonic[3] - marginal_term)
    return max(0.0, np.mean(estimates))
