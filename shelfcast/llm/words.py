"""Compute 64-bit hashes of the words and n-grams in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_ragged_bytes,
    mix64,
    sliding_byte_view,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class RaggedHashes(NamedTuple):
    """A ragged array of hashes with one row per text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)


def hash_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    barred: bytes = b"",
) -> RaggedHashes:
    """Split texts on ``separators``, which must include the space character, and hash each word.

    Words containing any of the ``barred`` bytes hash to 0.
    """
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " " * 8, "")
    data, text_offsets = to_ragged_bytes(padded)
    in_word = _classify_bytes(
        data, bytes(byte not in separators for byte in range(256))
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    hashes = _hash_runs(data, starts, lengths)
    if barred:
        positions = np.flatnonzero(
            _classify_bytes(data, bytes(byte in barred for byte in range(256)))
        )
        hashes[np.searchsorted(starts, positions, side="right") - 1] = 0
    return RaggedHashes(hashes, np.searchsorted(starts, text_offsets))


def hash_windows(words: RaggedHashes, size: int, pad: bool = False) -> RaggedHashes:
    """Hash every sliding window (n-gram) of ``size`` words in each text.

    A shorter text yields no windows, or a single zero-padded window if ``pad`` is set.
    """
    if pad:
        pad_lengths = np.maximum(size - words.lengths, 0)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
        words = RaggedHashes(padded, lengths_to_offsets(words.lengths + pad_lengths))
    n_windows = max(len(words.values) - size + 1, 0)
    hashes = np.ones(n_windows, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[offset : offset + n_windows]
    lengths = np.maximum(words.lengths - size + 1, 0)
    return RaggedHashes(
        mix64(hashes[concat_ranges(words.bounds[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte run in 8-byte chunks; most words fit in a single chunk."""
    chunks = sliding_byte_view(data, "<u8")
    heads = chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_runs = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_runs] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    run_indices = np.repeat(long_runs, n_tail_chunks)
    tails = (
        chunks[starts[run_indices] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[run_indices] - offsets, 8)]
    )
    tails = mix64(mix64(tails) + offsets.view(np.uint64))
    hashes[long_runs] = mix64(
        hashes[long_runs]
        + np.add.reduceat(tails, lengths_to_offsets(n_tail_chunks)[:-1])
    )
    return hashes
