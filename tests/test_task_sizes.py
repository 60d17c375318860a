"""Tests that task count, rather than task size, grows with panel size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfcast.session import apply_tuning


def get_max_rows_per_task(df):
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    return partition_sizes_df.agg(F.max("count")).first()[0]


def test_task_size_is_bounded_for_large_table_with_low_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    sales = np.random.default_rng(0).integers(0, 2**62, 3_000_000)
    pq.write_table(
        pa.table({"sales": sales}), tmp_path / "sales.parquet", row_group_size=100_000
    )

    sales_df = apply_tuning(session).read.parquet(str(tmp_path / "sales.parquet"))
    assert get_max_rows_per_task(sales_df) < 1_600_000
    assert get_max_rows_per_task(sales_df.distinct()) < 1_600_000
