"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

A *window* is the ``min_length`` bytes starting at a given offset in a document. Suffixes are sorted
to that depth with a most-significant-digit (MSD) radix sort; the groups that remain tied are
exactly the repeated windows. Matches are decided by comparing bytes, never hashes.

Shuffling one row per suffix would move many times the corpus size. The leading digit, which Spark
uses to partition suffixes into buckets, is therefore chosen so that adjacent windows share it: it
is the hash of the window's *core*, a quarter-length substring at a content-defined position (a
minimizer). Equal windows have equal cores and land in the same bucket. A *run* of about 150
adjacent windows is shuffled as one row, and a run that is alone in its bucket is already sorted and
skips the shuffle.

A skewed bucket that is too large for one task, such as one for licence boilerplate, is salted into
parts that are sorted separately. Each part emits one copy of each distinct window, and these are
repartitioned in the next pass using longer cores.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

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
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_ragged_bytes,
    mark_run_starts,
    mix64,
    numbers,
    sliding_byte_view,
    lengths_to_row_indices,
    slice_by_bytes,
    concat_ranges,
    run_lengths,
    rebatch_by_group,
)
from shelfcast.llm.frames import document_key, store, text_or_empty

RUNS_PER_SORT = 256
SHORTEST_WINDOW = 8

_MAX_RUN_LENGTH = 1024
_DIGIT_BYTES = 40
_CHUNK_BYTES = 2**18
_LOCATION_SCHEMA = "doc struct<id: long, version: long>, origin long"
_REMOVAL_RESULT_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, runs_per_sort: int = RUNS_PER_SORT
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are compared as UTF-8. Matches never cross document boundaries, but may occur within one
    document and may overlap. All occurrences are removed, and all are found in the original input.

    Adds ``removed_spans`` (the merged removed ranges as byte offsets, end exclusive),
    ``kept_bytes`` (the remaining bytes) and ``kept_text`` (those bytes decoded, dropping partial
    characters).

    A null text is treated as empty, and a text shorter than ``min_length`` is unchanged. Every row
    counts as an occurrence, including duplicate rows and rows with a null or non-unique ``doc_id``.
    ``runs_per_sort`` limits how much one task sorts at once and does not affect the result.
    """
    spans = find_repeated_spans(docs, min_length, runs_per_sort)
    spans = spans.groupBy("doc").agg(collect_set(struct("start", "end")).alias("spans"))
    text = text_or_empty("row.text")
    affected_text = when(col("spans").isNotNull(), text.cast("binary"))
    row = (
        col("row")
        .withField("removed_spans", coalesce("cut.removed_spans", array()))
        .withField("kept_bytes", coalesce("cut.kept_bytes", text.cast("binary")))
        .withField("kept_text", coalesce("cut.kept_text", text))
    )
    return (
        docs.select(struct("*").alias("row"), document_key().alias("doc"))
        .join(spans, "doc", "left")
        .withColumn(
            "cut",
            arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(affected_text, "spans"),
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 400, runs_per_sort: int = RUNS_PER_SORT
) -> DataFrame:
    """Return byte spans (``doc``, ``start``, ``end``) of repeated windows. Spans may overlap."""
    if min_length < SHORTEST_WINDOW or runs_per_sort < 2:
        raise ValueError(
            f"min_length must be at least {SHORTEST_WINDOW} and runs_per_sort 2"
        )
    segments = docs.filter(octet_length("text") >= min_length).select(
        document_key().alias("doc"),
        lit(0).cast("long").alias("origin"),
        col("text").cast("binary").alias("content"),
    )
    core = max(min_length // 4, SHORTEST_WINDOW)
    spans_by_pass = []
    while True:
        results = store(
            _sort_buckets(segments, min_length, core, runs_per_sort, len(spans_by_pass))
        )
        spans_by_pass.append(results.filter(col("content").isNull()))
        segments = results.filter(col("content").isNotNull()).drop("end")
        if segments.isEmpty():
            spans = reduce(DataFrame.unionByName, spans_by_pass)
            return spans.select("doc", col("origin").alias("start"), "end")
        core = min_length - (min_length - core) // 20


def find_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """MSD radix sort the suffixes of each bucket by their first ``depth`` bytes.

    Suffixes in the same bucket must be contiguous. Each pass reorders only the groups that its
    digit splits, then drops singleton groups. Returns the remaining suffixes in sorted order and a
    mask marking the start of each group of equal suffixes.
    """
    width = min(_DIGIT_BYTES, depth)
    digits = sliding_byte_view(data, f"S{width}")
    word_bytes = math.gcd(width, 8)
    starts, is_group_start = _drop_singleton_groups(starts, mark_run_starts(buckets))
    for offset in _digit_offsets(depth, width):
        digit = digits[offset:][starts]
        words = digit.view(f"u{word_bytes}").reshape(-1, width // word_bytes)
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(len(starts) + 1, bool)
        is_split[group_ids[mark_run_starts(*words.T) & ~is_group_start]] = True
        split_indices = np.flatnonzero(is_split[group_ids])
        order = split_indices[
            np.lexsort((digit[split_indices], group_ids[split_indices]))
        ]
        starts[split_indices] = starts[order]
        is_group_start[split_indices] |= mark_run_starts(digit[order])
        starts, is_group_start = _drop_singleton_groups(starts, is_group_start)
    return starts, is_group_start


def _drop_singleton_groups(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[keep_mask], is_group_start[keep_mask]


def _sort_buckets(
    segments: DataFrame, window: int, core: int, runs_per_sort: int, pass_idx: int
) -> DataFrame:
    """Partition the windows of the text segments into buckets and sort each bucket.

    Output rows with null ``content`` are repeated spans; the rest are segments for the next pass.
    """
    runs = store(
        segments.mapInArrow(
            partial(_find_runs, window=window, core=core),
            f"{_LOCATION_SCHEMA}, first int, n_windows int, bucket long, n_cores int",
        )
    )
    buckets = store(
        runs.groupBy("bucket")
        .agg(count("*").alias("n_runs"), F.sum("n_cores").alias("n_cores"))
        .filter(col("n_cores") > 1)
        .select("bucket", ceil(col("n_runs") / runs_per_sort).alias("n_parts"))
    )
    salt = pmod(xxhash64("doc", "origin", "first", lit(pass_idx)), "n_parts")
    run = struct(
        "first",
        "n_windows",
        xxhash64("bucket", salt).alias("part"),
        (col("n_parts") > 1).alias("is_split"),
    )
    runs_by_segment = runs.join(buckets, "bucket").groupBy("doc", "origin")
    return (
        segments.join(
            runs_by_segment.agg(collect_set(run).alias("runs")), ["doc", "origin"]
        )
        .mapInArrow(
            partial(_extract_runs, window=window),
            f"{_LOCATION_SCHEMA}, part long, is_split boolean, content binary",
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_sort_bucket_partitions, window=window, core=core),
            f"{_LOCATION_SCHEMA}, end long, content binary",
        )
    )


def _digit_offsets(length: int, width: int) -> list[int]:
    """Return the offsets of the radix digits covering ``length`` bytes. The last may overlap."""
    return [*range(0, length - width, width), length - width]


def _find_minimizer_positions(data: np.ndarray, n_candidates: int) -> np.ndarray:
    """For each offset, locate the leftmost lowest-ranked 8-gram in ``n_candidates`` positions."""
    digits = sliding_byte_view(data, "<u8")
    ranks = np.zeros(-(-len(digits) // n_candidates) * n_candidates, np.uint64)
    np.multiply(digits, GOLDEN_RATIO_64, out=ranks[: len(digits)])
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    blocks = ranks.reshape(-1, n_candidates)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(ranks) - n_candidates + 1], prefix_min[n_candidates - 1 :]
    ).astype(np.uint32)


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, core: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of adjacent windows with equal cores; ``n_cores`` counts the core positions."""
    for batch in _split_batches(batches):
        data, row_offsets = to_ragged_bytes(batch["content"])
        core_positions = _find_minimizer_positions(data, window - core + 1)
        stops = row_offsets[1:] - window + 1
        is_boundary = np.append(mark_run_starts(core_positions[: stops[-1]]), True)
        is_boundary[row_offsets[:-1]] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(row_offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < stops[row_indices]
        row_indices = row_indices[in_bounds]
        run_starts = boundaries[:-1][in_bounds]
        run_sizes = np.diff(boundaries)[in_bounds]

        digits = sliding_byte_view(data, "<u8")
        bucket = np.zeros(len(run_starts), np.uint64)
        for offset in _digit_offsets(core, 8):
            bucket = mix64(
                bucket + digits[core_positions[run_starts] + offset] + GOLDEN_RATIO_64
            )

        # Merge runs in periodic text, where the core shifts every period but keeps the same bytes.
        merged_starts, n_cores = run_lengths(row_indices, bucket)
        run_sizes = np.add.reduceat(run_sizes, merged_starts)
        n_chunks = -(-run_sizes // _MAX_RUN_LENGTH)
        run_indices = lengths_to_row_indices(n_chunks)
        chunk_offsets = concat_ranges(0, n_chunks) * _MAX_RUN_LENGTH
        row_indices = row_indices[merged_starts][run_indices]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "origin": batch["origin"].take(row_indices),
                "first": (
                    run_starts[merged_starts][run_indices]
                    + chunk_offsets
                    - row_offsets[row_indices]
                ).astype(np.int32),
                "n_windows": np.minimum(
                    run_sizes[run_indices] - chunk_offsets, _MAX_RUN_LENGTH
                ).astype(np.int32),
                "bucket": bucket[merged_starts][run_indices].view(np.int64),
                "n_cores": n_cores[run_indices].astype(np.int32),
            }
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the per-byte working arrays fit in the CPU cache."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["content"], _CHUNK_BYTES)
    )


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    byte_slices = map(slice, starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[byte_slice] for byte_slice in byte_slices], pa.binary())


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``runs`` into one row per run, with the bytes its windows cover."""
    for batch in _split_batches(batches):
        data, row_offsets = to_ragged_bytes(batch["content"])
        row_indices = lengths_to_row_indices(numbers(batch["runs"].value_lengths()))
        run_starts, n_windows, part_ids, is_split = batch["runs"].flatten().flatten()
        run_starts = numbers(run_starts)
        lengths = numbers(n_windows) + window - 1
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "origin": numbers(batch["origin"])[row_indices] + run_starts,
                "part": part_ids,
                "is_split": is_split,
                "content": _extract_byte_slices(
                    data, row_offsets[row_indices] + run_starts, lengths
                ),
            }
        )


def _sort_bucket_partitions(
    batches: Iterator[pa.RecordBatch], window: int, core: int
) -> Iterator[pa.RecordBatch]:
    """Sort the windows in each part of a bucket, first by core offset and then by their bytes.

    Byte-identical runs are deduplicated so that only one representative is sorted.
    """
    for runs in rebatch_by_group(_split_batches(batches), "part"):
        data, row_offsets = to_ragged_bytes(runs["content"])
        n_windows = np.diff(row_offsets) - window + 1
        part_ids = np.cumsum(mark_run_starts(numbers(runs["part"])))
        content_ids = numbers(runs["content"].dictionary_encode().indices)
        _, unique_runs, inverse, counts = np.unique(
            part_ids * len(runs) + content_ids,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        suffixes = concat_ranges(row_offsets[unique_runs], n_windows[unique_runs])
        suffix_to_run = np.repeat(unique_runs, n_windows[unique_runs])
        core_offsets = (
            _find_minimizer_positions(data, window - core + 1)[suffixes] - suffixes
        )
        sort_keys = part_ids[suffix_to_run] * window - core_offsets
        order = np.argsort(sort_keys, kind="stable")
        equal_suffixes, is_group_start = find_equal_suffixes(
            data, suffixes[order], sort_keys[order], window
        )

        repeated_mask = np.zeros(len(data), bool)
        duplicate_runs = np.flatnonzero(counts[inverse] > 1)
        repeated_mask[
            concat_ranges(row_offsets[duplicate_runs], n_windows[duplicate_runs])
        ] = repeated_mask[equal_suffixes] = True
        yield _merge_marked_windows(runs, repeated_mask, window, with_content=False)

        next_pass_mask = np.zeros(len(data), bool)
        next_pass_mask[suffixes[numbers(runs["is_split"])[suffix_to_run]]] = True
        next_pass_mask[equal_suffixes[~is_group_start]] = False
        yield _merge_marked_windows(runs, next_pass_mask, window, with_content=True)


def _merge_marked_windows(
    runs: pa.RecordBatch, mask: np.ndarray, window: int, with_content: bool
) -> pa.RecordBatch:
    """Merge consecutive marked windows into segments. ``mask`` has one entry per byte."""
    data, row_offsets = to_ragged_bytes(runs["content"])
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2] + window - 1
    row_indices = np.searchsorted(row_offsets, starts, side="right") - 1
    origins = numbers(runs["origin"])[row_indices] + starts - row_offsets[row_indices]
    null_content = pa.nulls(len(starts), pa.binary())
    return pa.record_batch(
        {
            "doc": runs["doc"].take(row_indices),
            "origin": origins,
            "end": origins + lengths,
            "content": (
                _extract_byte_slices(data, starts, lengths)
                if with_content
                else null_content
            ),
        }
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each document's spans. Returns null for documents without spans."""
    row_offsets = lengths_to_offsets(numbers(spans.value_lengths().fill_null(0)))
    all_starts, all_ends = map(numbers, spans.flatten().flatten())
    results = [None] * len(spans)
    for row_idx in np.flatnonzero(np.diff(row_offsets)):
        row_slice = slice(row_offsets[row_idx], row_offsets[row_idx + 1])
        starts, ends = np.sort(all_starts[row_slice]), np.sort(all_ends[row_slice])
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)].tolist()
        ends = ends[np.append(has_gap, True)].tolist()
        content = contents[row_idx].as_py()
        kept_bytes = b"".join(
            content[start:end] for start, end in zip([0, *ends], [*starts, None])
        )
        results[row_idx] = (
            list(zip(starts, ends)),
            kept_bytes,
            kept_bytes.decode(errors="ignore"),
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "removed_spans": pa.list_(span_type),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
    return pa.array(results, pa.struct(fields))
