"""Embedding near-duplicate detection by LSH collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide on a projection if one lies in the window centred on the other. The collision probability
depends only on their distance, which gives a minimum collision count that a pair at the threshold
reaches with high probability. Only these candidate pairs are verified by exact cosine similarity.

A window covers a fixed fraction of the vectors, so collision counting alone would be quadratic per
label. Large labels are therefore partitioned into *cells* (LSH buckets) by random hyperplanes, with
as many independent *layouts* (hash tables) as the target recall requires. Oversized cells, such as
dense clusters, are split into blocks that are compared pairwise. Each task returns link counts and
a spanning forest, never the full list of pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.arrays import to_matrix, numbers
from shelfcast.llm.components import connected_components, add_component_roots
from shelfcast.llm.frames import (
    run_in_passes,
    store,
    materialize_and_clean_up,
    compute_pass_count,
)
from shelfcast.operators.distribution import broadcast_if_small

_QUERIES_PER_BATCH = 128
_PAIRS_PER_BATCH = 4096
_LINK_RESULT_SCHEMA = "node long, anchor long, n_links long"
_CELL_KEY = ["space", "layout", "cell"]


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    ``miss`` bounds the false negative rate for pairs with cosine similarity exactly ``threshold``.
    It is split evenly between bucketing and collision counting; more similar pairs are missed far
    less often. ``window`` is the window half-width as a multiple of the distance at the threshold.
    Cells hold at most ``cell_size`` vectors on average.
    """

    threshold: float = 0.93
    miss: float = 0.001
    n_projections: int = 40
    window: float = 1.5
    cell_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "threshold and miss must be in (0, 1), and n_projections in 1 to 255"
            )

    @property
    def reach(self) -> float:
        """Half-width of a collision window."""
        return self.window * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        """Highest collision cutoff that misses at most ``miss / 2`` of pairs at the threshold."""
        n = self.n_projections
        p = math.erf(self.window / math.sqrt(2))
        cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(cdf, self.miss / 2, side="right"))

    def n_layouts(self, n_planes: int) -> int:
        """Return the number of layouts needed for a pair at the threshold to share some cell."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss / 2) / math.log1p(-p_same_cell))
            if n_planes
            else 1
        )

    def directions(self, dimension: int, count: int, purpose: int) -> np.ndarray:
        """Return random directions as columns, seeded so that every task gets the same ones."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimension, count)
        )


def find_embedding_components(
    vectors_df: DataFrame, config: CollisionSearchConfig = CollisionSearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum ``vec_id`` in the row's connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``).

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different lengths are not compared. Duplicate rows link to
    each other. A row with a null ``vec_id`` is linked normally but is never kept.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    digest = array(*(xxhash64(lit(salt), "label", embedding) for salt in (0, 1)))
    hashed_df = vectors_df.select(
        "vec_id", "label", embedding, when(is_valid, digest).alias("digest")
    )
    linked_df = materialize_and_clean_up(
        vectors_df.sparkSession, lambda: _link_distinct_vectors(hashed_df, config)
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return hashed_df.join(linked_df, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _link_distinct_vectors(
    hashed_df: DataFrame, config: CollisionSearchConfig
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct valid vector."""
    nodes_df = store(
        hashed_df.filter(col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimension": size("embedding")}
        )
    )
    links_df = _search_cells(nodes_df, config)
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    members_df = add_component_roots(
        nodes_df.select("node", "digest", "first_id", "copies").join(
            degrees_df, "node", "left"
        ),
        connected_components(links_df.select("node", "anchor")),
    )
    members_df = store(members_df)
    component_ids_df = store(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    n_links = zeroifnull("n_others") + col("copies") - 1
    return members_df.join(component_ids_df, "root").select(
        "digest", n_links.alias("n_links"), "component_id"
    )


def _search_cells(nodes_df: DataFrame, config: CollisionSearchConfig) -> DataFrame:
    """Search each cell, returning ``node``, its per-task ``n_links`` and a connected ``anchor``."""
    n_planes = greatest(ceil(log2(col("count") / config.cell_size)), lit(0))
    spaces_df = store(
        nodes_df.groupBy("label", "dimension")
        .count()
        .withColumns({"n_planes": n_planes, "space": monotonically_increasing_id()})
    )
    size_stats = spaces_df.agg(
        F.max("n_planes"), F.sum(4 * col("count") * col("dimension"))
    ).first()
    n_layouts = config.n_layouts(size_stats[0] or 0)
    n_passes = compute_pass_count(n_layouts * (size_stats[1] or 0), n_layouts)

    @arrow_udf("array<long>")
    def assign_cells_udf(embeddings: pa.Array, plane_counts: pa.Array) -> pa.Array:
        return _assign_cells(embeddings, numbers(plane_counts), config)

    bucketed_df = store(
        nodes_df.join(broadcast_if_small(spaces_df), ["label", "dimension"]).select(
            "space",
            "node",
            "copies",
            "embedding",
            assign_cells_udf("embedding", "n_planes").alias("cells"),
        )
    )
    by_cell = bucketed_df.select(
        "space", posexplode("cells").alias("layout", "cell")
    ).groupBy(*_CELL_KEY)
    skewed_cells_df = by_cell.agg(
        ceil(F.count("*") / (2 * config.cell_size)).alias("n_blocks")
    )
    skewed_cells_df = broadcast_if_small(
        store(skewed_cells_df.filter(col("n_blocks") > 1))
    )
    n_blocks = coalesce("n_blocks", lit(1))
    pair_cols = ("block", "partner")

    def build_pass(pass_index: int) -> DataFrame:
        layouts = lit(list(range(pass_index, n_layouts, n_passes)))
        return (
            bucketed_df.withColumn(
                "layout", explode(F.filter(layouts, lambda n: n < size("cells")))
            )
            .withColumn("cell", get("cells", "layout"))
            .join(skewed_cells_df, _CELL_KEY, "left")
            .withColumn("block", pmod(xxhash64("node"), n_blocks))
            .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
            .withColumns({"low": least(*pair_cols), "high": greatest(*pair_cols)})
            .groupBy(*_CELL_KEY, "low", "high")
            .applyInArrow(lambda tile: _link_tile(tile, config), _LINK_RESULT_SCHEMA)
        )

    return run_in_passes(n_passes, build_pass)


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(embeddings).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    embeddings: pa.Array, plane_counts: np.ndarray, config: CollisionSearchConfig
) -> pa.Array:
    """Return each vector's cell in every layout, encoded as one sign bit per hyperplane."""
    dimensions = numbers(embeddings.value_lengths())
    cells = [None] * len(plane_counts)
    for dimension, n_planes in set(zip(dimensions.tolist(), plane_counts.tolist())):
        rows = np.flatnonzero((dimensions == dimension) & (plane_counts == n_planes))
        n_layouts = config.n_layouts(n_planes)
        normals = config.directions(dimension, n_layouts * n_planes, purpose=0)
        sign_bits = _normalize_vectors(embeddings.take(rows)) @ normals > 0
        codes = sign_bits.reshape(len(rows), n_layouts, n_planes) @ (
            1 << np.arange(n_planes)
        )
        for row, code in zip(rows, codes):
            cells[row] = code
    return pa.array(cells, pa.list_(pa.int64()))


def _link_tile(tile: pa.Table, config: CollisionSearchConfig) -> pa.Table:
    """Link near-duplicate vectors within one block or between two blocks.

    A pair that shares a cell in several layouts is counted only in the first of them.
    """
    tile = tile.sort_by("block")
    vectors = _normalize_vectors(tile["embedding"])
    copies = numbers(tile["copies"])
    earlier_cells = to_matrix(tile["cells"])[:, : tile["layout"][0].as_py()]
    n_queries = int((numbers(tile["block"]) == numbers(tile["low"])).sum())
    within_block = tile["low"][0] == tile["high"][0]

    projections = (
        vectors @ config.directions(vectors.shape[1], config.n_projections, 1)
    ).T
    ranks, starts, widths = compute_projection_windows(projections, config.reach)
    min_collisions = config.least_collisions
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, n_queries, _QUERIES_PER_BATCH):
        batch = slice(start, min(start + _QUERIES_PER_BATCH, n_queries))
        candidate_start = start if within_block else n_queries
        counts = count_collisions(
            ranks[:, candidate_start:], starts[:, batch], widths[:, batch]
        )
        queries, candidates = np.nonzero(counts >= min_collisions)
        queries = queries + start
        candidates = candidates + candidate_start
        is_new = (queries < candidates) & (
            earlier_cells[queries] != earlier_cells[candidates]
        ).all(axis=1)
        queries, candidates = _filter_pairs_by_cosine(
            vectors, queries[is_new], candidates[is_new], config.threshold
        )
        np.add.at(n_links, queries, copies[candidates])
        np.add.at(n_links, candidates, copies[queries])
        roots = _union_components(roots, queries, candidates)
    nodes = numbers(tile["node"])
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[linked],
            "anchor": nodes[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def compute_projection_windows(
    projections: np.ndarray, half_width: float
) -> np.ndarray:
    """Return the rank, window start rank and window size for each projection and vector."""
    windows = np.empty(
        (3, *projections.shape), np.min_scalar_type(projections.shape[1])
    )
    for values, ranks, starts, widths in zip(projections, *windows):
        order = np.argsort(values)
        sorted_values = values[order]
        start_ranks = np.searchsorted(sorted_values, sorted_values - half_width)
        ranks[order], starts[order] = np.arange(len(order)), start_ranks
        widths[order] = (
            np.searchsorted(sorted_values, sorted_values + half_width, side="right")
            - start_ranks
        )
    return windows


def count_collisions(
    ranks: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Count the projections on which each vector falls within each query's window."""
    counts = np.zeros((starts.shape[1], ranks.shape[1]), np.uint8)
    for rank, start, width in zip(ranks, starts, widths):
        # Ranks below the window start wrap around to large unsigned values and fail the check.
        counts += (rank - start[:, None] < width[:, None]).view(np.uint8)
    return counts


def _filter_pairs_by_cosine(
    vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    is_match = np.zeros(len(queries), bool)
    for start in range(0, len(queries), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        is_match[batch] = (
            np.vecdot(vectors[queries[batch]], vectors[candidates[batch]]) >= threshold
        )
    return queries[is_match], candidates[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges (union-find), using the minimum row index as the root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots
