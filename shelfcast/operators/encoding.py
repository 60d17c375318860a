"""One-hot and target encoders. Fitted encoders are DataFrames, saved like any other table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    expr,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    overlay,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from shelfcast.columns import (
    EVENT_COLUMN,
    POOLED_CATEGORICAL_COLUMNS,
    ROW_KEY,
    SERIES_KEY,
    SERIES_CATEGORICAL_COLUMNS,
)
from shelfcast.feature_names import target_encoding_name
from shelfcast.functions.values import cast_to_strings, quote_identifier, stack_columns

# The category mean gets half the weight at HALF_WEIGHT_ROWS rows; SMOOTHING controls how
# gradually the weight increases (Micci-Barreca, 2001).
HALF_WEIGHT_ROWS = 100
SMOOTHING = 10

# Each category becomes a column, so by default a higher cardinality is treated as an error.
MAX_CATEGORIES = 5_000

EncoderEntries = dict[str, list[Row]]


def smoothed_mean(n: Column, mean: Column, prior: Column) -> Column:
    """Shrink a category mean toward the prior, with more shrinkage for smaller row counts."""
    weight = 1 / (1 + exp((HALF_WEIGHT_ROWS - n) / SMOOTHING))
    return weight * mean + (1 - weight) * prior


def _stack_categories(variables: Sequence[str]) -> Column:
    return stack_columns(cast_to_strings(variables), "variable", "category")


def _aggregate_category_sales(
    days: DataFrame, variables: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Count and sum sales per category, pre-aggregating by category combination to unpivot less."""
    return (
        days.groupBy(*within, *variables)
        .agg(count("sales").alias("n"), F.sum("sales").alias("total"))
        .select(*within, "n", "total", _stack_categories(variables))
        .groupBy(*within, "variable", "category")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def fit_vocabulary(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the distinct categories of each variable."""
    return (
        df.select(*variables).distinct().select(_stack_categories(variables)).distinct()
    )


def fit_target_encoder(days: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute smoothed mean sales per category across all series.

    A category with only null sales gets the prior. The result lists every category, so it also
    serves as a one-hot vocabulary.
    """
    window = Window.partitionBy("variable")
    means = _aggregate_category_sales(days, variables, within=[]).select(
        "variable",
        "category",
        "n",
        try_divide("total", "n").alias("mean_sales"),
        try_divide(F.sum("total").over(window), F.sum("n").over(window)).alias("prior"),
    )
    value = smoothed_mean(col("n"), col("mean_sales"), col("prior"))
    return means.withColumn("value", coalesce(value, "prior"))


def _collect_encoder_entries(
    encoder: DataFrame, variables: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> EncoderEntries:
    """Collect each variable's entries in category order; capped because each becomes a column."""
    entries = encoder.filter(isnotnull("category")).limit(max_categories + 1).collect()
    if len(entries) > max_categories:
        raise ValueError(
            f"More than {max_categories} categories are too many to encode as columns"
        )
    entries.sort(key=lambda entry: entry.category)
    return {
        name: [entry for entry in entries if entry.variable == name]
        for name in variables
    }


def _literal_array(values: Sequence, element_type: str) -> Column:
    return lit(list(values)).cast(f"array<{element_type}>")


def _add_category_indices(df: DataFrame, entries: EncoderEntries) -> DataFrame:
    """Precompute a 1-based category index ``_<variable>`` per variable, or 0 if unseen."""
    indices = {}
    for variable, category in cast_to_strings(entries).items():
        vocabulary = _literal_array(
            [entry.category for entry in entries[variable]], "string"
        )
        indices[f"_{variable}"] = coalesce(
            array_position(vocabulary, category).cast("int"), lit(0)
        )
    return df.withColumns(indices)


def _make_unique_column_name(feature: str, used_names: set[str]) -> str:
    base_name = name = re.sub(r"\W", "_", feature)
    suffix = 1
    while name.casefold() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.casefold())
    return name


def _build_indicator_columns(
    entries: EncoderEntries, other_columns: Sequence[str]
) -> list[Column]:
    used_names = {name.casefold() for name in other_columns}
    indicators = []
    for variable, variable_entries in entries.items():
        for index, entry in enumerate(variable_entries, start=1):
            feature = f"{variable}_{entry.category}"
            name = _make_unique_column_name(feature, used_names)
            indicator = expr(f"int({quote_identifier('_' + variable)} = {index})")
            indicators.append(indicator.alias(name, metadata={"feature": feature}))
    return indicators


def _build_target_encoding_columns(entries: EncoderEntries) -> list[Column]:
    encodings = []
    for variable, variable_entries in entries.items():
        lookup = [
            variable_entries[0].prior if variable_entries else None,
            *(entry.value for entry in variable_entries),
        ]
        value = get(_literal_array(lookup, "double"), f"_{variable}")
        encodings.append(value.alias(target_encoding_name(variable)))
    return encodings


def add_indicators(
    df: DataFrame,
    vocabulary: DataFrame,
    variables: Sequence[str],
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Add a 0/1 indicator column per category; unseen categories are encoded as all zeros.

    Column names are sanitized because they are case-insensitive and awkward with dots or spaces.
    The original ``<variable>_<category>`` is stored as metadata for ``get_feature_columns``.
    Like the other pooled encoders, raises ``ValueError`` above ``max_categories`` in total.
    """
    entries = _collect_encoder_entries(vocabulary, variables, max_categories)
    return _add_category_indices(df, entries).select(
        *df.columns, *_build_indicator_columns(entries, df.columns)
    )


def add_target_encodings(
    df: DataFrame,
    encoder: DataFrame,
    variables: Sequence[str],
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Add ``<variable>_te`` columns; an unseen category gets the prior."""
    entries = _collect_encoder_entries(encoder, variables, max_categories)
    return _add_category_indices(df, entries).select(
        *df.columns, *_build_target_encoding_columns(entries)
    )


def encode_matrix(
    matrix: DataFrame,
    encoder: DataFrame,
    variables: Sequence[str] = tuple(POOLED_CATEGORICAL_COLUMNS),
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Replace a feature matrix's categorical columns with target encodings and indicators."""
    entries = _collect_encoder_entries(encoder, variables, max_categories)
    passthrough_columns = [name for name in matrix.columns if name not in variables]
    indicators = _build_indicator_columns(
        entries, [*passthrough_columns, *map(target_encoding_name, variables)]
    )
    return _add_category_indices(matrix, entries).select(
        *passthrough_columns, *_build_target_encoding_columns(entries), *indicators
    )


def get_calendar_columns(matrix: DataFrame) -> list[str]:
    """Return the columns of an encoded matrix that depend only on the date."""
    encodings = set(map(target_encoding_name, POOLED_CATEGORICAL_COLUMNS))
    indicators = {field.name for field in matrix.schema if "feature" in field.metadata}
    return [name for name in matrix.columns if name in encodings | indicators]


def _one_hot_digits(index: Column, n_categories: Column) -> Column:
    zeros = repeat(lit("0"), n_categories)
    return when(index > 0, overlay(zeros, lit("1"), index.cast("int"))).otherwise(zeros)


def add_one_hot_code(
    df: DataFrame, vocabulary: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Add all indicators as the bit string ``one_hot``, plus a count of unseen categories."""
    entries = _collect_encoder_entries(vocabulary, variables)
    bit_strings = [
        _one_hot_digits(col(f"_{name}"), lit(len(variable_entries)))
        for name, variable_entries in entries.items()
    ]
    n_unseen = sum((col(f"_{name}") == 0).cast("int") for name in variables)
    return _add_category_indices(df, entries).select(
        *df.columns, concat(*bit_strings).alias("one_hot"), n_unseen.alias("n_unseen")
    )


def get_feature_columns(matrix: DataFrame) -> dict[str, str]:
    """Map each original feature name to its column name in an encoded matrix."""
    return {
        field.metadata.get("feature", field.name): field.name
        for field in matrix.schema
        if field.name not in (*ROW_KEY, "sales")
    }


def fit_series_encoders(days: DataFrame) -> DataFrame:
    """Fit per-series encoders on rows with non-null sales, returning one row per series.

    ``base`` is the series' mean sales, ``encodings`` its smoothed means by month and weekday, and
    ``events`` its sorted event vocabulary. Both array sizes are bounded by the calendar.
    """
    training_days = days.filter(isnotnull("sales")).repartition(*SERIES_KEY)
    is_event = col("variable") == EVENT_COLUMN
    n_rows = F.sum(when(is_event, col("n")))
    category_stats = struct("variable", "category", "n", "total")
    series = (
        _aggregate_category_sales(
            training_days,
            [*SERIES_CATEGORICAL_COLUMNS, EVENT_COLUMN],
            within=SERIES_KEY,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum(when(is_event, col("total"))) / n_rows).alias("base"),
            sort_array(collect_list(when(~is_event, category_stats))).alias(
                "encodings"
            ),
            sort_array(collect_list(when(is_event, col("category")))).alias("events"),
        )
    )

    def compute_encoding(entry: Column) -> Column:
        value = smoothed_mean(entry["n"], entry["total"] / entry["n"], col("base"))
        return entry.withField("value", value).dropFields("n", "total")

    return series.withColumn("encodings", transform("encodings", compute_encoding))


def _encoding_map(variable: str) -> Column:
    variable_entries = F.filter(
        "encodings", lambda entry: entry["variable"] == variable
    )
    return map_from_arrays(variable_entries["category"], variable_entries["value"])


def apply_series_encoders(days: DataFrame, encoders: DataFrame) -> DataFrame:
    """Add per-series target encodings and ``event_one_hot``; ``sales`` is not required.

    Series without an encoder are dropped. ``encoders`` may also be a model store.
    """
    lookups = encoders.select(
        *SERIES_KEY,
        "base",
        "events",
        *(
            _encoding_map(name).alias(target_encoding_name(name))
            for name in SERIES_CATEGORICAL_COLUMNS
        ),
    )
    columns = {
        target_encoding_name(name): coalesce(
            try_element_at(target_encoding_name(name), category), "base"
        )
        for name, category in cast_to_strings(SERIES_CATEGORICAL_COLUMNS).items()
    }
    event_index = array_position("events", col(EVENT_COLUMN))
    columns["event_one_hot"] = _one_hot_digits(event_index, size("events"))
    return days.join(lookups, SERIES_KEY).withColumns(columns).drop("base", "events")
