"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by their remaining capacity (gap), and places each piece to minimize the sum of the
squared counts. This keeps gaps of every size available for later pieces.

All lengths are known in advance here, which allows two improvements over the online algorithm:
pieces are placed longest first, and a new sequence is opened only when no gap fits. Pieces are
hash-partitioned into shards, so each shard has the same length distribution as the corpus and is
packed by a single task.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    numbers,
    lengths_to_row_indices,
    concat_ranges,
)
from shelfcast.llm.frames import compute_partition_count, store, text_or_empty
from shelfcast.llm.tokenizing import broadcast_encoder

PIECES_PER_SHARD = 50_000

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, version long"
)
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "version"]


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_token_id: int = 2,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of ``capacity`` tokens.

    Each document is encoded as the token ids of its ``text`` followed by ``eos_token_id``. Only
    documents longer than a sequence are split; all pieces except possibly the first are full-length.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the
    document), ``length``, ``ids_crc32`` (checksum of its little-endian 32-bit ids), ``sequence_id``,
    ``offset`` (contiguous from 0), and ``ids`` if ``with_ids`` is set. The result does not depend on
    row order or partitioning: pieces of equal length are placed in ``doc_id`` order.

    A null or empty text is encoded as just ``eos_token_id``. Every row is packed, including
    duplicates and rows with a null ``doc_id``, which stays null.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    pieces = store(
        _split_into_pieces(docs, capacity, eos_token_id, tokenizer_path, with_ids)
    )
    n_shards = compute_partition_count(pieces.count(), pieces_per_shard)
    layout = (
        _assign_piece_shards(pieces, n_shards)
        .repartition(n_shards * 4, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )
    if with_ids:
        join_key = struct(*_PIECE_COLUMNS).alias("key")
        token_ids = pieces.select(join_key, "ids").dropDuplicates(["key"])
        layout = layout.select("*", join_key).join(token_ids, "key").drop("key")
    return layout.drop("version")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed using ``with_ids=True`` into one row per ``sequence_id``.

    ``input_ids`` holds the tokens. ``doc_ids`` and ``lengths`` list the pieces, for attention masks.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return the sequence index and offset of each.

    Among the gaps that fit a piece, choose the one that minimizes the sum of squared counts,
    breaking ties by the smallest gap.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Half the increase in the sum from adding a sequence with each gap. Full sequences do not count.
    cost = np.full(capacity, 0.5)
    cost[0] = 0
    # Half the decrease in the sum from removing a sequence with each gap; -inf if there is none.
    gain = np.full(capacity, -np.inf)

    def update_cost_and_gain(gap: int) -> None:
        count = len(open_by_gap[gap])
        cost[gap], gain[gap] = count + 0.5, count - 0.5 if count else -np.inf

    sequences, offsets, n_sequences = [], [], 0
    for length in lengths.tolist():
        deltas = cost[: capacity - length] - gain[length:]
        if len(deltas) and deltas[remaining := int(deltas.argmin())] < np.inf:
            sequence = open_by_gap[remaining + length].pop()
            update_cost_and_gain(remaining + length)
        else:
            sequence = n_sequences
            remaining = capacity - length
            n_sequences += 1
        if remaining:
            open_by_gap[remaining].append(sequence)
            update_cost_and_gain(remaining)
        sequences.append(sequence)
        offsets.append(capacity - remaining - length)
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def _split_into_pieces(
    docs: DataFrame,
    capacity: int,
    eos_token_id: int,
    tokenizer_path: str | None,
    with_ids: bool,
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
                "<i4"
            )
            doc_lengths = np.diff(doc_offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = lengths_to_row_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            ends = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            piece_offsets = lengths_to_offsets(ends - starts)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids_crc32": np.fromiter(
                    map(zlib.crc32, np.split(token_ids, piece_offsets[1:-1])), np.int64
                ),
                "version": batch["version"].take(doc_indices),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), token_ids
                )
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _assign_piece_shards(pieces: DataFrame, n_shards: int) -> DataFrame:
    """Assign each piece a ``shard`` by hash, spreading the ``copies`` of duplicates round-robin."""
    n_copies, salt = col("count"), col("turn")
    salts = F.sequence(lit(0), least(n_copies, lit(n_shards)) - 1)
    return (
        pieces.groupBy(*_PIECE_COLUMNS)
        .count()
        .withColumn("turn", explode(salts))
        .select(
            *_PIECE_COLUMNS,
            pmod(F.hash(*_PIECE_COLUMNS) + salt, lit(n_shards)).alias("shard"),
            ceil((n_copies - salt) / n_shards).alias("copies"),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS),
    ]
    shard = shard.sort_by(sort_keys)
    shard = shard.take(lengths_to_row_indices(numbers(shard["copies"])))
    sequences, offsets = pack_by_sum_of_squares(numbers(shard["length"]), capacity)
    return (
        shard.select(_PIECE_COLUMNS)
        .append_column(
            "sequence_id", pa.array((numbers(shard["shard"]) << 32) + sequences)
        )
        .append_column("offset", pa.array(offsets))
    )
