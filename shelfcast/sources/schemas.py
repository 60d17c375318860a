"""Table schemas, defined as mappings from column name to Spark SQL type."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.values import quote_identifier

Schema = Mapping[str, str]

_DAY_COLUMN = re.compile(r"d_[0-9]+")

DAY_ATTRIBUTES = {
    "year": "int",
    "month": "int",
    "wday": "int",
    "weekday": "string",
    "event_name_1": "string",
    "event_type_1": "string",
    "event_name_2": "string",
    "event_type_2": "string",
}

CALENDAR = {"d": "string", "date": "date", "wm_yr_wk": "bigint", **DAY_ATTRIBUTES}

SERIES_ATTRIBUTES = {
    "item_id": "string",
    "store_id": "string",
    "dept_id": "string",
    "cat_id": "string",
    "state_id": "string",
}

PRICES = {
    "index": "bigint",
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}

PANEL = {
    "date": "date",
    "state_id": "string",
    "store_id": "string",
    "dept_id": "string",
    "cat_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "d": "string",
    "sales": "bigint",
    "sell_price": "double",
    **DAY_ATTRIBUTES,
}

# The nine columns required for production training and scoring, in file order.
MODEL_INPUT = {
    "date": "date",
    "store_id": "string",
    "item_id": "string",
    "event_name_1": "string",
    "month": "int",
    "sell_price": "double",
    "wday": "int",
    "weekday": "string",
    "sales": "bigint",
}

RESEARCH_INPUT = {**MODEL_INPUT, "year": "int", "event_type_1": "string"}

SALES_REPORTS = {
    "report_id": "bigint",
    "received_at": "timestamp_ntz",
    "store_id": "string",
    "item_id": "string",
    "date": "date",
    "sales": "bigint",
    "sell_price": "double",
    "note": "string",
}

TEXT_LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}

FORECAST_LOG = {
    "series": "string",
    "date": "date",
    "issued_at": "timestamp_ntz",
    "step": "int",
    "prediction": "double",
}

MODELS = {
    "series": "string",
    "store_id": "string",
    "item_id": "string",
    "base": "double",
    "encodings": "array<struct<variable:string,category:string,value:double>>",
    "nodes": "array<struct<tree:int,node:int,feature:string,threshold:double,value:double>>",
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def day_columns(columns: Iterable[str]) -> list[str]:
    """Return the day columns (``d_1``, ``d_2``, ...) of a wide sales table, in any position."""
    return [name for name in columns if _DAY_COLUMN.fullmatch(name)]


def wide_sales_schema(columns: Iterable[str]) -> Schema:
    """Build the schema of a wide sales table from the day columns it contains."""
    day_cols = day_columns(columns)
    if not day_cols:
        raise SchemaError("The wide sales table has no day columns (d_1, d_2, ...)")
    return {**SERIES_ATTRIBUTES, **dict.fromkeys(day_cols, "bigint")}


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str = "The table"
) -> DataFrame:
    """Select the schema's columns by name, cast them and replace NaN with null."""
    actual_types = dict(df.dtypes)
    missing_cols = [name for name in schema if name not in actual_types]
    if missing_cols:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing_cols)}")

    def build_expression(name: str, dtype: str) -> str:
        column = quote_identifier(name)
        expr = column if actual_types[name] == dtype else f"CAST({column} AS {dtype})"
        if dtype == "double":
            expr = f"nanvl({expr}, NULL)"
        return column if expr == column else f"{expr} AS {column}"

    return df.selectExpr(
        *(build_expression(name, dtype) for name, dtype in schema.items())
    )
