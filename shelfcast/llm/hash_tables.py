"""Sharded tables of sorted hashes that scale with the corpus, with batched document lookups.

An n-gram statistics table is too large to broadcast, and joining one row per word to it would cost
many times the corpus size. Instead, the table is partitioned by hash range into *shards*, each a
single row with a sorted key array, and documents are hash-partitioned into *blocks*. A block sends
each shard its distinct keys as one array and receives the values in the same order. A word that
appears in every document therefore costs only one entry per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.llm.arrays import mark_run_starts, from_blobs, run_lengths, to_blobs
from shelfcast.llm.frames import (
    run_in_passes,
    compute_partition_count,
    compute_pass_count,
)

BLOCK_BYTES = 4 * 2**20

# Takes a table index and the keys requested from that table; returns one row of values per key.
FetchFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardedHashTable:
    """Rows of ``shard``, sorted 64-bit ``keys`` and ``values`` (``width`` float32s per key)."""

    shards: DataFrame
    n_shards: int
    width: int


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each key to a shard by hash range, preserving key order."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def partition_by_shard(
    sorted_keys: np.ndarray, n_shards: int, /, **columns: np.ndarray
) -> pa.Table:
    """Return one row per non-empty ``shard``, with its slice of each column as a blob."""
    shards = assign_shards(sorted_keys, n_shards)
    starts, _ = run_lengths(shards)
    offsets = np.append(starts, len(shards))
    blobs = {name: to_blobs(values, offsets) for name, values in columns.items()}
    return pa.table({"shard": shards[starts], **blobs})


def map_with_lookups(
    docs_df: DataFrame,
    tables: Sequence[ShardedHashTable],
    extract_keys: Callable[[pa.Table], Sequence[np.ndarray]],
    map_block: Callable[[pa.Table, FetchFn], pa.Table],
    schema: str,
    *,
    deal_by: Column,
    n_bytes: int,
    max_waves: int,
) -> DataFrame:
    """Map each block of ``docs_df`` to result rows using values looked up in ``tables``.

    ``extract_keys`` returns a block's lookup keys for each table. ``map_block`` receives the block
    and a function that fetches the values for those same keys; missing keys return zeros.
    ``n_bytes`` is the total text size.
    """
    n_passes = compute_pass_count(n_bytes, max_waves)
    n_blocks = n_passes * compute_partition_count(n_bytes / n_passes, BLOCK_BYTES)
    partitioned_df = docs_df.withColumn("block", pmod(xxhash64(deal_by), lit(n_blocks)))
    widths = [table.width for table in tables]
    shard_dfs = [
        table.shards.select(lit(table_index).alias("table"), "shard", "keys", "values")
        for table_index, table in enumerate(tables)
    ]
    shards_df = reduce(DataFrame.unionByName, shard_dfs)
    shard_counts = [table.n_shards for table in tables]

    def build_requests(block: pa.Table) -> pa.Table:
        requests = []
        for table_index, keys in enumerate(map(np.sort, extract_keys(block))):
            keys = keys[mark_run_starts(keys)]
            rows = partition_by_shard(keys, shard_counts[table_index], keys=keys)
            rows = rows.append_column(
                "table", pa.repeat(pa.scalar(table_index, pa.int32()), len(rows))
            )
            requests.append(
                rows.append_column("block", pa.repeat(block["block"][0], len(rows)))
            )
        return pa.concat_tables(requests)

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        def fetch(table_index: int, keys: np.ndarray) -> np.ndarray:
            blobs = responses.filter(pc.equal(responses["table"], table_index)).sort_by(
                "shard"
            )["values"]
            values = from_blobs(blobs, np.float32)[0].reshape(-1, widths[table_index])
            return values.take(np.unique(keys, return_inverse=True)[1], axis=0)

        return map_block(block, fetch)

    def build_pass(pass_index: int) -> DataFrame:
        by_block = partitioned_df.filter(col("block") % n_passes == pass_index).groupBy(
            "block"
        )
        responses_df = (
            by_block.applyInArrow(
                build_requests, "shard int, keys binary, table int, block long"
            )
            .groupBy("table", "shard")
            .cogroup(shards_df.groupBy("table", "shard"))
            .applyInArrow(
                lambda requests, shard: _probe_shard(requests, shard, widths),
                "block long, table int, shard int, values binary",
            )
        )
        return by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
            apply_responses, schema
        )

    return run_in_passes(n_passes, build_pass)


def _probe_shard(
    requests: pa.Table, shard: pa.Table, widths: Sequence[int]
) -> pa.Table:
    """Find the requested keys in a shard by binary search."""
    requested_keys, offsets = from_blobs(requests["keys"], np.uint64)
    keys, _ = from_blobs(shard["keys"], np.uint64)
    width = widths[(requests if len(requests) else shard)["table"][0].as_py()]
    values = np.zeros((len(requested_keys), width), np.float32)
    if len(keys):
        positions = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
        hits = np.flatnonzero(keys[positions] == requested_keys)
        values[hits] = from_blobs(shard["values"], np.float32)[0].reshape(-1, width)[
            positions[hits]
        ]
    routing_columns = requests.select(["block", "table", "shard"])
    return routing_columns.append_column("values", to_blobs(values, offsets))
