"""The model store: a table with one row per series.

Each row stores a series' trees together with its encoders, so the two always stay in sync.

``base``
    The base prediction, also used as the default encoding for unseen categories.
``encodings``
    The target encoding of each month, weekday number and weekday name.
``nodes``
    The nodes of all trees. Node ``n`` routes a row to ``2n`` if its feature value is at most the
    threshold and to ``2n + 1`` otherwise. A node with a null feature is a leaf, whose value is
    added to ``base``.
``features``, ``events``
    The ordered input features and the event vocabulary used in training. Neither is required for
    scoring, and imported models may omit them.

Saving writes a new revision alongside the current one and then switches to it, so an interrupted
write always leaves the store consistent. A plain Parquet table of models can also be loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from shelfcast.functions.values import series_label
from shelfcast.sources.files import check_replaceable
from shelfcast.sources.parquet import read_table
from shelfcast.sources.revised_table import SUBFOLDERS, VersionedTable
from shelfcast.sources.schemas import MODELS, conform_to_schema

_FIT_METADATA_SCHEMA = {"features": "array<string>", "events": "array<string>"}


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load models from a versioned store or a plain Parquet table."""
    versioned_table = VersionedTable(spark, path)
    try:
        models = (
            versioned_table.read()
            if versioned_table.revision() >= 0
            else read_table(spark, path)
        )
    except FileNotFoundError as error:
        raise FileNotFoundError(f"No trained models at {path}") from error
    missing_columns = {
        name: lit(None) for name in _FIT_METADATA_SCHEMA if name not in models.columns
    }
    return conform_to_schema(
        models.withColumns(missing_columns), {**MODELS, **_FIT_METADATA_SCHEMA}, path
    )


def check_model_location(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than an existing store."""
    check_replaceable(spark, path, also=SUBFOLDERS)


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Overwrite the store with ``models`` and return the reloaded table."""
    spark = models.sparkSession
    check_model_location(spark, path)
    labelled_models = models.withColumn("series", series_label())
    VersionedTable(spark, path).replace(
        labelled_models.select(*MODELS, *_FIT_METADATA_SCHEMA)
    )
    return load_models(spark, path)


def compute_store_version(models: DataFrame) -> str:
    """Return a content hash of all model columns that affect predictions."""
    return str(models.agg(bit_xor(xxhash64(*MODELS))).first()[0])
