"""Read SQLite tables in parallel, partitioned by rowid range.

The database file must be on a file system that is mounted on every executor.
"""

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

CELLS_PER_TASK = 2_000_000
CELLS_PER_BATCH = 200_000

# Order matters: SQLite derives type affinity from the first of these found in the declared type.
_SQLITE_TO_ARROW_TYPES = {
    "INT": pa.int64(),
    "CHAR": pa.string(),
    "CLOB": pa.string(),
    "TEXT": pa.string(),
    "BLOB": pa.binary(),
    "REAL": pa.float64(),
    "FLOA": pa.float64(),
    "DOUB": pa.float64(),
    "NUM": pa.float64(),
    "DEC": pa.float64(),
    "BOOL": pa.int64(),
}


def to_local_path(location: str) -> Path:
    """Resolve a plain path or ``file:`` URI to an absolute local path."""
    if "://" in location and not location.startswith("file:"):
        raise ValueError(
            f"SQLite can only open files on a mounted file system, not {location}"
        )
    return Path(location.removeprefix("file:")).resolve()


def quote_identifier(name: str) -> str:
    """Quote a table or column name for SQLite."""
    return '"' + name.replace('"', '""') + '"'


def _connect(db_path: Path) -> closing[sqlite3.Connection]:
    if not db_path.is_file():
        raise FileNotFoundError(f"No database file at {db_path}")
    return closing(sqlite3.connect(f"{db_path.as_uri()}?mode=ro", uri=True))


def _arrow_type(sql_type: str) -> pa.DataType:
    matches = (
        dtype
        for name, dtype in _SQLITE_TO_ARROW_TYPES.items()
        if name in sql_type.upper()
    )
    return next(matches, pa.string())


def _build_select_expression(field: pa.Field) -> str:
    column = quote_identifier(field.name)
    return f"CAST({column} AS TEXT)" if field.type == pa.string() else column


def list_tables(location: str) -> list[str]:
    """Return the sorted table names, excluding SQLite's internal tables."""
    with _connect(to_local_path(location)) as connection:
        cursor = connection.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
        return sorted(name for (name,) in cursor if not name.startswith("sqlite_"))


def read_database_table(
    spark: SparkSession, location: str, table: str, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Read all columns of a SQLite table into a DataFrame."""
    db_path = to_local_path(location)
    source = quote_identifier(table)
    with _connect(db_path) as connection:
        columns = connection.execute(
            "SELECT name, type FROM pragma_table_info(?)", [table]
        )
        schema = pa.schema(
            [(name, _arrow_type(sql_type)) for name, sql_type in columns]
        )
        if not schema.names:
            raise FileNotFoundError(f"No table {table} in {db_path}")
        min_rowid, max_rowid = connection.execute(
            f"SELECT (SELECT min(_rowid_) FROM {source}), (SELECT max(_rowid_) FROM {source})"
        ).fetchone()

    rowid_span = 0 if min_rowid is None else max_rowid - min_rowid + 1
    # Rowids can be sparse, so cap the estimate at the file size (at least one byte per cell).
    n_tasks = math.ceil(
        min(rowid_span * len(schema), db_path.stat().st_size) / cells_per_task
    )
    query = f"SELECT {', '.join(map(_build_select_expression, schema))} FROM {source} WHERE _rowid_ BETWEEN ? AND ?"

    def read_rowid_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _connect(db_path) as connection:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                start, stop = (
                    min_rowid + rowid_span * i // n_tasks
                    for i in (task_id, task_id + 1)
                )
                cursor = connection.execute(query, [start, stop - 1])
                while rows := cursor.fetchmany(
                    math.ceil(CELLS_PER_BATCH / len(schema))
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    tasks_df = spark.range(n_tasks, numPartitions=max(n_tasks, 1))
    return tasks_df.mapInArrow(read_rowid_ranges, from_arrow_schema(schema))


def read_database(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read every table, dropping the ``index`` column that a pandas export adds."""
    return {
        table: read_database_table(spark, location, table).drop("index")
        for table in list_tables(location)
    }
