"""Research pipeline: cleaning, EDA, feature engineering, feature selection and model experiments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfcast.columns import FIRST_EVENT_COLUMNS, POOLED_CATEGORICAL_COLUMNS, ROW_KEY
from shelfcast.operators import exploration, selection, training
from shelfcast.operators.cleaning import clean_for_research, clean_panel
from shelfcast.operators.encoding import (
    encode_matrix,
    get_feature_columns,
    fit_target_encoder,
)
from shelfcast.operators.features import build_feature_matrix
from shelfcast.operators.folds import RESEARCH_FOLDS, Folds
from shelfcast.operators.pooled_model import PooledSettings, fit_pooled_model
from shelfcast.operators.profiling import table_extent, value_counts
from shelfcast.operators.rows import (
    join_on_row_key,
    union_all,
    filter_series,
    filter_date_range,
    filter_rows_with_features,
    split_by_type,
    temporal_split,
)
from shelfcast.plans.ingest import RAW_TABLES, build_panel
from shelfcast.plans.resume import is_whole, run_once
from shelfcast.sources import files
from shelfcast.sources.inputs import DATABASE_SUFFIXES, read_history, table_path
from shelfcast.sources.parquet import read_table, write_table, write_tables
from shelfcast.sources.schemas import PANEL, RESEARCH_INPUT, conform_to_schema
from shelfcast.workspace import materialize, run_concurrently

COLUMN_GROUPS = ("categorical", "numeric")

# Output tables by stage, in execution order. A stage's first table is the next stage's input.
STAGE_OUTPUTS = {
    "setup": ("training", "validation"),
    "quality": ("cleaned", *COLUMN_GROUPS),
    "features": ("encoded",),
    "preselection": ("x", "y"),
}

PREVIEW_DAYS = 100
EXPLORED_CATEGORIES = [*exploration.SEASONALITY_COLUMNS, *FIRST_EVENT_COLUMNS]


def clean_stage(spark: SparkSession, panel: str, output: str) -> dict[str, DataFrame]:
    """Write the ``cleaned`` panel and its ``categorical`` and ``numeric`` column groups."""
    cleaned = write_table(
        clean_for_research(read_table(spark, panel, PANEL)), f"{output}/cleaned"
    )
    return {
        "cleaned": cleaned,
        **write_tables(dict(zip(COLUMN_GROUPS, split_by_type(cleaned))), output),
    }


def _read_exploration_input(spark: SparkSession, source: str) -> DataFrame:
    group_paths = [f"{source}/{name}" for name in COLUMN_GROUPS]
    if all(files.exists(spark, path) for path in group_paths):
        return conform_to_schema(
            join_on_row_key(*(read_table(spark, path) for path in group_paths)),
            RESEARCH_INPUT,
        )
    return clean_panel(
        read_history(spark, source, RESEARCH_INPUT), list(RESEARCH_INPUT)
    )


def explore(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Write all EDA tables. ``source`` is a panel path or the cleaning stage's output folder."""
    daily_df = materialize(_read_exploration_input(spark, source))
    # Omit the store from the grouping key so each task pre-aggregates to about one row per date.
    date_totals = daily_df.groupBy("date", *POOLED_CATEGORICAL_COLUMNS).agg(
        F.sum("sales").alias("sales"), count("*").alias("n_rows")
    )
    by_date, by_item = run_concurrently(
        spark,
        partial(materialize, date_totals),
        partial(
            materialize, exploration.aggregate_item_days(daily_df, EXPLORED_CATEGORIES)
        ),
    )
    calendar_counts = value_counts(by_date, POOLED_CATEGORICAL_COLUMNS, weight="n_rows")
    reports = {
        "counts": value_counts(daily_df, ["store_id"]).unionByName(calendar_counts),
        "sales_trend": exploration.sales_trend(by_date),
        "sales_by_item": exploration.sales_trend(by_item, ["item_id"]),
        "store_sales_trend": exploration.sales_trend(daily_df, ["store_id"]),
        "store_sales_by_item": daily_df.select(
            *ROW_KEY, daily_df["sales"].alias("total_sales")
        ),
        **exploration.compute_item_means(by_item, EXPLORED_CATEGORIES),
    }
    return write_tables(reports, output)


def pivot_items(
    spark: SparkSession, source: str, output: str, per_sheet: int = 10
) -> dict[str, DataFrame]:
    """Pivot mean prices and sales by item and write the ``sheets`` and ``legend`` tables."""
    daily_df = _read_exploration_input(spark, source)
    item_totals = materialize(
        exploration.aggregate_item_days(daily_df, EXPLORED_CATEGORIES)
    )
    legend = write_table(
        exploration.build_sheet_legend(item_totals, per_sheet), f"{output}/legend"
    )
    item_means = exploration.compute_item_means(item_totals, EXPLORED_CATEGORIES)
    reports = {name: report.drop("n_values") for name, report in item_means.items()}
    sheets = write_table(
        exploration.pivot_sheets(reports, legend, per_sheet), f"{output}/sheets"
    )
    return {"sheets": sheets, "legend": legend}


def build_research_matrix(
    cleaned: DataFrame, fit_until: date | None = None
) -> DataFrame:
    """Build history features, indicators and target encodings, pooling encoders over all series.

    Encoders are fitted on rows up to ``fit_until``, or on all rows if it is None.
    """
    matrix = build_feature_matrix(cleaned.select(*RESEARCH_INPUT), store=materialize)
    train_df = filter_date_range(matrix, until=fit_until)
    return encode_matrix(
        matrix, fit_target_encoder(train_df, POOLED_CATEGORICAL_COLUMNS)
    )


def feature_stage(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Build the research matrix from a cleaned panel and write it as ``encoded``."""
    matrix = build_research_matrix(read_table(spark, cleaned, RESEARCH_INPUT))
    return write_table(matrix, f"{output}/encoded")


def save_selection(
    encoded_df: DataFrame,
    output: str,
    keep: int | None = None,
    selector: str = "mutual_information",
) -> DataFrame:
    """Write the selected features as ``x`` and sales as ``y``; return the feature ranking."""
    if selector not in selection.SELECTORS:
        raise ValueError(
            f"Unknown selector {selector}; choose from {list(selection.SELECTORS)}"
        )
    rank_features = selection.SELECTORS[selector]
    ranked_df = (
        rank_features(encoded_df) if keep is None else rank_features(encoded_df, keep)
    )
    ranking = write_table(ranked_df, f"{output}/ranking")
    selected = selection.selected_columns(encoded_df, ranking)
    tables = {
        "x": encoded_df.select(*ROW_KEY, *selected),
        "y": encoded_df.select(*ROW_KEY, "sales"),
    }
    write_tables(tables, output)
    return ranking


def preselect_stage(
    spark: SparkSession,
    matrix: str,
    output: str,
    keep: int | None = None,
    selector: str = "mutual_information",
) -> DataFrame:
    """Select features from a saved matrix, using the selector's default if ``keep`` is None."""
    return save_selection(read_table(spark, matrix), output, keep, selector)


def run_stages(
    spark: SparkSession, source: str, output: str, cutoff: date, only: str | None = None
) -> list[str]:
    """Run all stages from ingestion to feature selection, or ``only`` one; return those that ran.

    Stages already completed for the same input are skipped, so an interrupted run can be resumed.
    """
    if only is not None and only not in STAGE_OUTPUTS:
        raise ValueError(
            f"Unknown stage {only}; choose from {', '.join(STAGE_OUTPUTS)}"
        )
    is_database = source.endswith(DATABASE_SUFFIXES)
    inputs = (
        [source] if is_database else [table_path(source, name) for name in RAW_TABLES]
    )
    jobs = (
        partial(build_panel, cutoff=cutoff),
        clean_stage,
        feature_stage,
        preselect_stage,
    )
    executed_stages = []
    for (stage, tables), job in zip(STAGE_OUTPUTS.items(), jobs):
        outputs = [f"{output}/{stage}/{name}" for name in tables]
        run_stage = partial(job, spark, source, f"{output}/{stage}")
        marker_path = f"{output}/{stage}/_finished"
        if only in (None, stage):
            if run_once(spark, run_stage, marker_path, inputs, outputs, str(cutoff)):
                executed_stages.append(stage)
        elif not is_whole(spark, marker_path, outputs):
            raise FileNotFoundError(
                f"Stage {stage} has not finished, so {only} cannot run"
            )
        if stage == only:
            break
        source, inputs = outputs[0], outputs[:1]
    return executed_stages


def stage_overview(spark: SparkSession, output: str) -> DataFrame:
    """Summarise every table that ``run_stages`` has written to ``output``."""
    return union_all(
        [
            table_extent(read_table(spark, f"{output}/{stage}/{name}")).select(
                lit(stage).alias("stage"), lit(name).alias("output"), "*"
            )
            for stage, tables in STAGE_OUTPUTS.items()
            for name in tables
        ]
    )


def fit_per_series_models(df: DataFrame, folds: Folds = RESEARCH_FOLDS) -> DataFrame:
    """Cross-validate and fit each series on shared features; return its latest fitted values."""
    features = list(get_feature_columns(df).values())
    df, model_specs = training.with_shared_features(
        df, features, min_rows=folds.n_test_rows + 1
    )
    return training.fitted_values(df, model_specs, PREVIEW_DAYS, folds)


def try_models(
    spark: SparkSession,
    features: str,
    target: str,
    store_id: str | None = None,
    item_id: str | None = None,
) -> DataFrame:
    """Fit per-series models on the saved ``x`` and ``y``, optionally filtered by store and item."""
    x = filter_series(read_table(spark, features), store_id, item_id)
    y = filter_series(read_table(spark, target), store_id, item_id)
    return fit_per_series_models(join_on_row_key(x, filter_rows_with_features(y, x)))


def predict_pooled_holdout(
    history: DataFrame, cutoff: date, settings: PooledSettings = PooledSettings()
) -> DataFrame:
    """Fit a pooled model on all series up to ``cutoff`` and predict the holdout one day ahead."""
    matrix = build_research_matrix(
        clean_panel(history, list(RESEARCH_INPUT)), fit_until=cutoff
    )
    train_df, holdout_df = temporal_split(matrix, cutoff)
    return fit_pooled_model(train_df, get_feature_columns(matrix), settings).predict(
        holdout_df
    )
