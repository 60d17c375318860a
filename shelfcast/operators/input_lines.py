"""Parse and validate the lines of forecast input files into typed rows.

Spark's CSV reader accepts stray quotes and loosely formatted numbers and cannot report which line
is invalid, so the lines are validated with column expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from shelfcast.columns import ROW_KEY
from shelfcast.operators.cleaning import fill_events, fill_prices
from shelfcast.operators.distribution import broadcast_if_small
from shelfcast.operators.rows import get_latest_by_key
from shelfcast.sources.schemas import MODEL_INPUT

LINE_KEY = ["file_name", "line_no"]

# The regex that a field of each data type must match.
FIELD_FORMATS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]{1,9}(\.[0-9]+)?",
}


def _split_fields(line_column: str, separator: str) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            "The separator must be one character other than the double quote"
        )
    escaped_sep = f"\\x{{{ord(separator):x}}}"
    field = f'"[^"]*+(?:""[^"]*+)*+"|[^"{escaped_sep}]*+'
    return regexp_extract_all(
        concat(line_column, lit(separator)), lit(f"\\G({field}){escaped_sep}"), 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return raw_value
    return when(
        raw_value.rlike(f"\\A{FIELD_FORMATS[data_type]}\\z"),
        raw_value.try_cast(data_type),
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that downstream steps do not re-evaluate it."""
    return explode(array(expr))


def read_headers(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Return each file's ``header`` and the field layout it defines.

    ``n_fields`` is the expected field count, and ``places`` holds the indices of the nine required
    columns. ``at_fault`` lists the required columns that do not appear exactly once in the header,
    or all of them if the header is missing or malformed.
    """
    header_lines = lines.filter(col("line_no") == 1).withColumnRenamed("line", "header")
    is_well_formed = array_join("fields", separator) == col("header")
    header_names = when(is_well_formed, transform("fields", _unquote_field)).otherwise(
        array()
    )
    required = lit(list(MODEL_INPUT))

    def is_missing_or_duplicated(name: Column) -> Column:
        return size(F.filter("names", lambda header_name: header_name == name)) != 1

    return (
        lines.select("file_name")
        .distinct()
        .join(header_lines, "file_name", "left")
        .withColumn("fields", _split_fields("header", separator))
        .withColumn("names", header_names)
        .select(
            "file_name",
            "header",
            size("names").alias("n_fields"),
            transform(required, lambda name: array_position("names", name) - 1).alias(
                "places"
            ),
            F.filter(required, is_missing_or_duplicated).alias("at_fault"),
        )
    )


def validate_lines(
    lines: DataFrame, separator: str = ";", headers: DataFrame | None = None
) -> DataFrame:
    """Parse each data line into typed fields and add a rejection ``reason``, null if it is valid.

    Field positions come from ``headers``, the output of ``read_headers``. Without it, a line must
    contain exactly the nine required fields in ``MODEL_INPUT`` order.
    """
    positions, n_fields, has_valid_header = (
        range(len(MODEL_INPUT)),
        len(MODEL_INPUT),
        lit(True),
    )
    if headers is not None:
        lines = lines.join(broadcast_if_small(headers.drop("header")), "file_name")
        positions = [col("places")[index].cast("int") for index in positions]
        n_fields = col("n_fields")
        has_valid_header = size("at_fault") == 0
    raw_values = {
        name: get("texts", index) for index, name in zip(positions, MODEL_INPUT)
    }
    rejection_rules = {
        "unusable header": ~has_valid_header,
        "stray quote": array_join("fields", separator) != col("line"),
        "wrong number of fields": size("fields") != n_fields,
        **{
            f"malformed {name}": isnull(name) & raw_values[name].isNotNull()
            for name, data_type in MODEL_INPUT.items()
            if data_type in FIELD_FORMATS
        },
        **{f"missing {name}": isnull(name) for name in ROW_KEY},
    }
    reason = coalesce(
        *(when(condition, message) for message, condition in rejection_rules.items())
    )
    return (
        lines.filter((col("line_no") != 1) & (col("line") != ""))
        .withColumn("fields", _evaluate_once(_split_fields("line", separator)))
        .withColumn("texts", _evaluate_once(transform("fields", _unquote_field)))
        .withColumns(
            {
                name: _parse_field(raw_values[name], data_type)
                for name, data_type in MODEL_INPUT.items()
            }
        )
        .withColumn("reason", reason)
        .drop("fields", "texts", "n_fields", "places", "at_fault")
    )


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, with their source file and line number."""
    return validated.filter(isnull("reason")).select(*LINE_KEY, *MODEL_INPUT)


def get_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason."""
    return validated.filter(isnotnull("reason")).select(*LINE_KEY, "reason", "line")


def deduplicate_lines(valid_lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the last line per series and date in each ``within`` group."""
    return get_latest_by_key(valid_lines, [*within, *ROW_KEY], LINE_KEY).select(
        *within, *MODEL_INPUT
    )


def clean_lines(deduplicated: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Turn deduplicated lines into model input, filling events and prices per ``within`` group."""
    return fill_events(fill_prices(deduplicated, within))
