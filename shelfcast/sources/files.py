"""Hadoop FileSystem helpers for folders and small marker files."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERNS = ("part-*", "_SUCCESS", "_temporary", ".*.crc")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count folder entries matching a glob such as ``*.json`` without fetching them into Python."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return len(file_system.listStatus(hadoop_path, glob_filter))


def size_of(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder tree, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def check_replaceable(spark: SparkSession, path: str, also: Sequence[str] = ()) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous Spark output.

    ``also`` lists additional entry names or glob patterns to allow.
    """
    allowed_glob = "{" + ",".join([*_SPARK_OUTPUT_PATTERNS, *also]) + "}"
    if count_files(spark, path, allowed_glob) < count_files(spark, path, "*"):
        raise FileExistsError(
            f"{path} holds files that are not an earlier result; choose another"
        )


class OwnedFolder:
    """A uniquely named folder that only the instance that created it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent``, yield its path and delete it on exit."""
    folder = OwnedFolder(spark, parent, "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a new file by renaming a temporary one, so readers never see a partial write."""
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, target_path = _resolve(spark, f"{folder}/{name}")
    if file_system.exists(target_path) or not file_system.rename(
        _resolve(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")
