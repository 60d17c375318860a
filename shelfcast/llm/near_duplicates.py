"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

A shingle is five consecutive lowercased words. Its weight in a text is its term frequency times its
inverse document frequency over the whole corpus, so boilerplate contributes less to similarity than
rare shared content. Texts that share an LSH bucket in any band are candidate pairs, and are linked
if their exact weighted Jaccard similarity reaches the threshold.

Three optimizations prune comparisons without losing any links. Exact duplicates collapse into one
node. A text's *slack*, the ratio of its unique shingle weight to its shared shingle weight, gives
an upper bound on its similarity to any other text. Finally, each bucket's members are first
compared with a single pivot, after which only members still in different clusters are compared
pairwise. These comparisons run in bounded blocks within tasks, which return the clusters to merge
rather than pairs of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    to_matrix,
    numbers,
    lengths_to_row_indices,
    concat_ranges,
    run_lengths,
    to_blobs,
)
from shelfcast.llm.components import connected_components, add_component_roots
from shelfcast.llm.frames import (
    compute_partition_count,
    store,
    materialize_and_clean_up,
    text_or_empty,
)
from shelfcast.llm.hash_tables import (
    BLOCK_BYTES,
    FetchFn,
    ShardedHashTable,
    map_with_lookups,
    partition_by_shard,
)
from shelfcast.llm.weighted_minhash import WeightedMinHashSampler, shared_weight
from shelfcast.llm.words import RaggedHashes, hash_windows, hash_words

_LOOKUP_PASSES = 3
# Fixed overhead in bytes added to each member's shingle size, which also bounds the members per block.
_LOAD_PER_MEMBER = 8192
_ROUNDING_TOLERANCE = 1e-9
_SKETCH_SCHEMA = "node long, total double, slack double, buckets array<long>, keys binary, weights binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are near-duplicates.

    A shingle that occurs in a fraction p of the distinct texts has the inverse document frequency
    1 + ln((1 + smoothing) / (p + smoothing)). Without smoothing, the few edits in a near-duplicate
    would outweigh the shared content, increasingly so as the number of duplicates grows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.01
    sampler: WeightedMinHashSampler = WeightedMinHashSampler()

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and a shingle have at least one word"
            )

    def inverse_frequency(self, doc_fraction: np.ndarray) -> np.ndarray:
        """Return the smoothed IDF of shingles that occur in the given fractions of the texts."""
        return 1 + np.log((1 + self.smoothing) / (doc_fraction + self.smoothing))


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs``.

    A cluster is a connected component of linked documents. Its ``class_id`` is its smallest
    ``doc_id``, and that document is marked ``kept``.

    Null text is treated as empty. A text shorter than a shingle becomes a single shingle, so all
    texts without words form one cluster. Null ids sort last. If several texts in a cluster share
    the smallest id, the smallest digest breaks the tie; duplicates of that row are all marked kept.
    """
    clusters = _cluster_distinct_texts(docs, likeness)
    is_kept = col("is_keeper") & col("doc_id").eqNullSafe(col("class_id"))
    return (
        docs.select("doc_id", _text_digest())
        .join(clusters, "digest")
        .select("doc_id", "class_id", "class_size", is_kept.alias("kept"))
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    representatives = _cluster_distinct_texts(docs, likeness).filter("is_keeper")
    representatives = representatives.select(
        struct(col("class_id").alias("doc_id"), "digest").alias("key")
    )
    return (
        docs.select(
            struct("*").alias("row"), struct("doc_id", _text_digest()).alias("key")
        )
        .dropDuplicates(["key"])
        .join(representatives, "key")
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _cluster_distinct_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``is_keeper`` for each distinct text."""

    def build_clusters() -> DataFrame:
        texts = store(
            docs.groupBy(text_or_empty().alias("text"))
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .select("*", _text_digest(), octet_length("text").alias("n_bytes"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_similarity_components(
            _sketch_texts(texts, likeness), likeness.threshold
        )
        nodes = store(add_component_roots(texts.drop("text", "n_bytes"), components))
        sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
        clusters = nodes.groupBy("root").agg(
            F.min(sort_key).alias("keeper"), F.sum("copies").alias("class_size")
        )
        return nodes.join(store(clusters), "root").select(
            "digest",
            col("keeper.first_id").alias("class_id"),
            "class_size",
            (col("keeper.digest") == col("digest")).alias("is_keeper"),
        )

    return materialize_and_clean_up(docs.sparkSession, build_clusters)


def _hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> RaggedHashes:
    return hash_windows(hash_words(pc.utf8_lower(texts)), shingle_size, pad=True)


def _count_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[RaggedHashes, np.ndarray]:
    """Return each text's distinct shingles, sorted by hash, and their term frequencies."""
    shingles = _hash_shingles(texts, shingle_size)
    for row in np.split(shingles.values, shingles.bounds[1:-1]):
        row.sort()
    starts, counts = run_lengths(
        shingles.values, lengths_to_row_indices(shingles.lengths)
    )
    return (
        RaggedHashes(shingles.values[starts], np.searchsorted(starts, shingles.bounds)),
        counts,
    )


def _compute_document_frequencies(
    texts: DataFrame, n_bytes: int, shingle_size: int
) -> ShardedHashTable:
    """Count the texts containing each shingle. Shingles that occur in only one text are omitted."""
    n_shards = compute_partition_count(n_bytes, BLOCK_BYTES)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(
                _count_shingles(batch["text"], shingle_size)[0].values,
                return_counts=True,
            )
            partial_counts = partition_by_shard(
                keys, n_shards, keys=keys, values=counts.astype(np.float32)
            )
            yield from partial_counts.to_batches()

    def merge_counts(shard: pa.Table) -> pa.Table:
        keys, group_ids = np.unique(
            from_blobs(shard["keys"], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(group_ids, from_blobs(shard["values"], np.float32)[0])
        keys = keys[counts > 1]
        counts = counts[counts > 1]
        return partition_by_shard(
            keys, n_shards, keys=keys, values=counts.astype(np.float32)
        )

    schema = "shard int, keys binary, values binary"
    batch_counts = texts.select("text").mapInArrow(count_per_batch, schema)
    return ShardedHashTable(
        store(batch_counts.groupBy("shard").applyInArrow(merge_counts, schema)),
        n_shards,
        width=1,
    )


def _sketch_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the LSH buckets and shared shingles of every text that can reach the threshold."""
    n_texts, n_bytes = texts.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    return map_with_lookups(
        texts.select("node", "text"),
        [_compute_document_frequencies(texts, n_bytes, likeness.shingle_words)],
        lambda block: [_hash_shingles(block["text"], likeness.shingle_words).values],
        partial(_sketch_block, n_texts=n_texts, likeness=likeness),
        _SKETCH_SCHEMA,
        deal_by=col("node"),
        n_bytes=n_bytes,
        max_waves=_LOOKUP_PASSES,
    )


def _sketch_block(
    block: pa.Table, fetch: FetchFn, n_texts: int, likeness: SimilarityConfig
) -> pa.Table:
    (keys, offsets), counts = _count_shingles(block["text"], likeness.shingle_words)
    doc_frequency = np.maximum(fetch(0, keys)[:, 0], 1)
    weights = (counts * likeness.inverse_frequency(doc_frequency / n_texts)).astype(
        np.float32
    )
    is_shared = doc_frequency > 1
    totals = np.add.reduceat(weights, offsets[:-1], dtype=float)
    shared_totals = np.add.reduceat(weights * is_shared, offsets[:-1], dtype=float)
    can_link = shared_totals >= (likeness.threshold - _ROUNDING_TOLERANCE) * totals

    rows = np.flatnonzero(can_link)
    row_slices = [slice(offsets[row], offsets[row + 1]) for row in rows]
    should_store = is_shared & np.repeat(can_link, np.diff(offsets))
    stored_offsets = lengths_to_offsets(
        np.add.reduceat(should_store, offsets[:-1], dtype=np.int64)[rows]
    )
    buckets = [
        likeness.sampler.buckets(keys[row_slice], weights[row_slice])
        for row_slice in row_slices
    ]
    return pa.table(
        {
            "node": block["node"].take(rows),
            "total": totals[rows],
            "slack": totals[rows] / shared_totals[rows] - 1,
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
            "keys": to_blobs(keys[should_store], stored_offsets),
            "weights": to_blobs(weights[should_store], stored_offsets),
        }
    )


def _find_similarity_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Find the connected components formed by pairs that share a bucket and reach the threshold."""
    is_link = col("similarity") >= threshold - _ROUNDING_TOLERANCE
    estimated_bytes = (length("keys") + _LOAD_PER_MEMBER).alias("load")
    members = sketches.select("node", "slack", estimated_bytes, "buckets")
    members = members.select("*", posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )
    pivots = store(
        members.groupBy("bucket")
        .agg(
            F.min(struct("slack", "node")).alias("pivot"), count("*").alias("n_members")
        )
        .filter(col("n_members") > 1)
        .select(
            "bucket",
            col("pivot.node").alias("other"),
            col("pivot.slack").alias("least"),
        )
    )
    candidates = store(
        members.join(pivots, "bucket")
        .filter(col("node") != col("other"))
        .filter(col("slack") + col("least") <= _max_slack(threshold))
        .drop("least")
    )
    pivot_similarities = store(_compute_pair_similarities(candidates, sketches))
    clusters = connected_components(
        pivot_similarities.filter(is_link).select("node", "other")
    )

    clustered_members = store(
        add_component_roots(
            candidates.join(pivot_similarities, ["node", "other"]), clusters
        )
    )
    multi_cluster_buckets = store(_find_multi_cluster_buckets(clustered_members))
    if multi_cluster_buckets.isEmpty():
        return clusters
    cluster_links = _find_cluster_links(
        clustered_members.join(multi_cluster_buckets, "bucket"), sketches, threshold
    )
    return connected_components(clusters.union(cluster_links))


def _max_slack(threshold: float) -> float:
    """Return the largest slack sum a linked pair can have, given similarity <= 1 / (1 + slack sum)."""
    return 1 / threshold - 1 + _ROUNDING_TOLERANCE


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Find buckets with multiple clusters, keeping the earliest band among those with identical members.

    The largest cluster, ``main``, needs ``n_inner`` blocks; the others together need ``n_outer``.
    """
    clusters = members.groupBy("bucket", "band", "root").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("cast")
    )
    largest = F.max(struct("load", "root"))
    plan = struct(
        "band",
        "bucket",
        largest["root"].alias("main"),
        ceil(largest["load"] / BLOCK_BYTES).alias("n_inner"),
        ceil((F.sum("load") - largest["load"]) / BLOCK_BYTES).alias("n_outer"),
    )
    return (
        clusters.groupBy("bucket", "band")
        .agg(plan.alias("plan"), bit_xor("cast").alias("cast"))
        .filter(col("plan.n_outer") > 0)
        .groupBy("cast")
        .agg(F.min("plan").alias("plan"))
        .select("plan.*")
        .drop("band")
    )


def _find_cluster_links(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Find linked clusters by comparing blocks pairwise, skipping pairs within the main cluster."""
    n_main_blocks = col("n_inner")
    n_other_blocks = col("n_outer")
    node_hash = xxhash64("node")
    is_main = col("root") == col("main")
    block = when(is_main, n_other_blocks + pmod(node_hash, n_main_blocks)).otherwise(
        pmod(node_hash, n_other_blocks)
    )
    n_paired_blocks = when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return (
        members.join(sketches.drop("slack"), "node")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda tile: _link_clusters_in_tile(tile, threshold), "node long, root long"
        )
    )


def _link_clusters_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare members of different clusters, either within one block or between two blocks.

    A pair is pruned if its slacks or its distances to the pivot (triangle inequality) rule out a
    link, or if it shares a bucket in an earlier band and is therefore handled there.
    """
    tile = tile.sort_by("block")
    keys, offsets = from_blobs(tile["keys"], np.uint64)
    weights = from_blobs(tile["weights"], np.float32)[0]
    lengths = np.diff(offsets)
    shingle_ids = np.unique(keys, return_inverse=True)[1]
    dense_weights = np.zeros(len(keys), np.float32)
    totals, slack, pivot_similarity = (
        numbers(tile[name]) for name in ("total", "slack", "similarity")
    )
    earlier_buckets = to_matrix(tile["buckets"])[:, : tile["band"][0].as_py()]
    n_queries = int((numbers(tile["block"]) == numbers(tile["low"])).sum())
    within_block = tile["low"][0] == tile["high"][0]

    roots = numbers(tile["root"]).copy()
    for row in range(n_queries):
        candidates = np.arange(row + 1 if within_block else n_queries, len(tile))
        candidates = candidates[
            (roots[candidates] != roots[row])
            & (slack[candidates] + slack[row] <= _max_slack(threshold))
            & (
                np.abs(pivot_similarity[candidates] - pivot_similarity[row])
                <= 1 - threshold + _ROUNDING_TOLERANCE
            )
        ]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        query_slice = slice(offsets[row], offsets[row + 1])
        candidate_entries = concat_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingle_ids[query_slice]] = weights[query_slice]
        overlaps = np.minimum(
            dense_weights[shingle_ids[candidate_entries]], weights[candidate_entries]
        )
        dense_weights[shingle_ids[query_slice]] = 0
        intersection = np.add.reduceat(
            overlaps, lengths_to_offsets(lengths[candidates])[:-1], dtype=float
        )
        linked = candidates[
            intersection / (totals[row] + totals[candidates] - intersection)
            >= threshold - _ROUNDING_TOLERANCE
        ]
        roots[np.isin(roots, roots[linked])] = roots[row]
    merged = np.flatnonzero(roots != numbers(tile["root"]))
    return pa.table({"node": tile["root"].take(merged), "root": roots[merged]})


def _compute_pair_similarities(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each distinct (``node``, ``other``) pair."""
    vectors = sketches.select("node", struct("total", "keys", "weights"))
    intersection_weight = arrow_udf(_compute_intersection_weights, "double")(
        concat("own.keys", "theirs.keys"), concat("own.weights", "theirs.weights")
    )
    union_weight = col("own.total") + col("theirs.total") - col("both")
    return (
        pairs.select("node", "other")
        .distinct()
        .join(vectors.toDF("node", "own"), "node")
        .join(vectors.toDF("other", "theirs"), "other")
        .withColumn("both", intersection_weight)
        .select("node", "other", (col("both") / union_weight).alias("similarity"))
    )


def _compute_intersection_weights(keys: pa.Array, weights: pa.Array) -> pa.Array:
    keys, offsets = from_blobs(keys, np.uint64)
    weights, _ = from_blobs(weights, np.float32)
    rows = np.split(keys, offsets)[1:-1], np.split(weights, offsets)[1:-1]
    return pa.array(map(shared_weight, *rows), pa.float64())
