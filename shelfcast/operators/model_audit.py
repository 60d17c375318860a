"""Summary statistics for the models in the model store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    size,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.ordering import rank_by


def model_sizes(models: DataFrame) -> DataFrame:
    """Count each model's trees, leaves, split features and encoded categories."""
    split_features = array_compact("nodes.feature")
    return models.select(
        *SERIES_KEY,
        "base",
        size(array_distinct("nodes.tree")).alias("n_trees"),
        (size("nodes") - size(split_features)).alias("n_leaves"),
        size(array_distinct(split_features)).alias("n_features"),
        size("encodings").alias("n_encodings"),
    )


def feature_usage(models: DataFrame) -> DataFrame:
    """Rank the features used by the stored models by their number of splits."""
    per_model = (
        models.select("series", inline("nodes"))
        .filter(isnotnull("feature"))
        .groupBy("feature", "series")
        .agg(count("*").alias("n_splits"), count_if(col("node") == 1).alias("n_roots"))
    )
    usage = per_model.groupBy("feature").agg(
        F.sum("n_splits").alias("n_splits"),
        F.sum("n_roots").alias("n_root_splits"),
        count("*").alias("n_models"),
    )
    return rank_by(usage, [desc("n_splits"), "feature"])
