"""Versioned Parquet tables with atomic partition overwrites."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc
from pyspark.sql.types import StructType

from shelfcast.columns import ALL
from shelfcast.sources import files
from shelfcast.workspace import SMALL_ROW_GROUPS

SUBFOLDERS = ("data", "index")


class VersionedTable:
    """A single-writer table partitioned by period: the week or month of a date ``column``.

    Each revision writes its changed partitions to a new folder, then commits a small index file
    that maps every partition to its location. Files are never overwritten, so a failed job leaves
    the previous revision intact. Without a ``column`` the table has a single partition.

    Folders written by this instance are deleted once neither of the last two revisions references
    them. Folders from earlier runs are not deleted; ``unused_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str | None = None,
        period: str = "week",
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self.period = period
        self._written: list[files.OwnedFolder] = []

    def revision(self) -> int:
        """Return the latest revision number, or -1 if nothing has been committed."""
        index = self._index()
        return -1 if index is None else index["revision"]

    def label(self) -> str | None:
        """Return the label the writer gave the latest revision, such as an input version."""
        return (self._index() or {}).get("label")

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
        return [period for (period,) in df.select(self._period()).distinct().collect()]

    def periods(self) -> list[str]:
        """Return the non-empty periods in sorted order."""
        return sorted((self._index() or {}).get("periods", ()))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the latest revision, optionally pruned to the given periods."""
        index = self._index()
        if index is None:
            raise FileNotFoundError(f"No table at {self.path}")
        schema = StructType.fromJson(index["schema"])
        partition_paths = [
            f"{self.path}/{folder}"
            for period, folder in index["periods"].items()
            if periods is None or period in periods
        ]
        return self.spark.read.schema(schema).parquet(*partition_paths)

    def with_stored(
        self, df: DataFrame, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with any stored rows for ``periods``, projected to the columns of ``df``."""
        if self.revision() < 0:
            return df
        return self.read(periods).select(*df.columns).unionByName(df)

    def replace(
        self,
        df: DataFrame,
        revision: int | None = None,
        periods_to_clear: Collection[str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``periods_to_clear``.

        Committing the latest ``revision`` and ``label`` again is a no-op, so replaying a batch is
        idempotent.
        """
        latest = self._index() or {"revision": -1, "periods": {}}
        revision = latest["revision"] + 1 if revision is None else revision
        if revision < latest["revision"]:
            raise ValueError(f"{self.path} is already at revision {latest['revision']}")
        if (revision, label) == (latest["revision"], latest.get("label")):
            return
        folder = files.OwnedFolder(self.spark, f"{self.path}/data", str(revision))
        self._written.append(folder)
        output_df = df.withColumn("period", self._period())
        if self.column:
            # Rebalance to avoid small files; otherwise every task writes a file for every period.
            output_df = output_df.hint("rebalance", "period")
        writer = output_df.write.mode("append").options(**SMALL_ROW_GROUPS)
        writer.partitionBy("period").parquet(folder.path)

        retained_periods = (
            latest["periods"].keys() - set(periods_to_clear) if self.column else ()
        )
        locations = {period: latest["periods"][period] for period in retained_periods}
        locations.update(self._periods_in(f"data/{folder.name}"))
        schema = df.schema.jsonValue()
        index = {
            "revision": revision,
            "label": label,
            "schema": schema,
            "periods": locations,
        }
        name = f"{self._n_indexes() + 1}.json"
        files.write_text_atomically(
            self.spark, f"{self.path}/index", name, json.dumps(index)
        )
        self._expire(in_use=[*locations.values(), *latest["periods"].values()])

    def unused_folders(self) -> list[str]:
        """List superseded partition folders that a retention policy can delete."""
        latest_revision = self.revision()
        if latest_revision < 0:
            return []
        in_use = set(self._index()["periods"].values())
        return sorted(
            f"{self.path}/{folder}"
            for name in files.list_names(self.spark, f"{self.path}/data")
            if int(name.partition("-")[0]) <= latest_revision
            for folder in self._periods_in(f"data/{name}").values()
            if folder not in in_use
        )

    def _expire(self, in_use: Collection[str]) -> None:
        referenced_names = {location.split("/")[1] for location in in_use}
        for folder in [
            folder for folder in self._written if folder.name not in referenced_names
        ]:
            folder.remove()
            self._written.remove(folder)

    def _period(self) -> Column:
        if self.column is None:
            return lit(ALL)
        return trunc(col(self.column).cast("date"), self.period).cast("string")

    def _periods_in(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix("period="): f"{folder}/{name}"
            for name in names
            if name.startswith("period=")
        }

    def _n_indexes(self) -> int:
        return files.count_files(self.spark, f"{self.path}/index", "*.json")

    def _index(self) -> dict | None:
        if latest := self._n_indexes():
            return json.loads(
                files.read_text(self.spark, f"{self.path}/index/{latest}.json")
            )
        return None


class BucketedTable(VersionedTable):
    """A versioned table partitioned into hash buckets of a key, for state with no date column."""

    def __init__(self, spark: SparkSession, path: str, key: str, n_buckets: int):
        super().__init__(spark, path, key)
        self.n_buckets = n_buckets

    def _period(self) -> Column:
        return pmod(F.hash(self.column), lit(self.n_buckets)).cast("string")
