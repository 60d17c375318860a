"""Read text files with line numbers."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from shelfcast.sources.files import qualify_path
from shelfcast.sources.parquet import expecting
from shelfcast.workspace import materialize

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_lines(
    spark: SparkSession, location: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a file, or a folder recursively, into one ``(file_name, line_no, line)`` row per line.

    ``files`` restricts the read to those paths. File names are relative to the folder and line
    numbers start at 1. Large files are still split across tasks: each task numbers the lines in
    its own block, and the line counts of the preceding blocks are then added as an offset.
    """
    input_paths = [location] if files is None else files
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in input_paths]
    with expecting(location):
        text_df = spark.read.text(escaped_paths, recursiveFileLookup=True)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    path = regexp_replace(path, "^([^:]+):///", "$1:/")
    rel_path = substr(path, lit(len(qualify_path(spark, location)) + 2))
    lines_df = materialize(
        text_df.select(
            coalesce(nullif(rel_path, lit("")), "_metadata.file_name").alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "block", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )
