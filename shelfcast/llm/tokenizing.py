"""Encode texts as token IDs using a ``tokenizers`` file."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    numbers,
    concat_ranges,
    to_blobs,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 800_000

_WORDS_PER_CALL = 2_000


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer so that each Python worker reuses one ``CachingEncoder``.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(
        CachingEncoder(file.read_text(encoding="utf-8"))
    )


class CachingEncoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)`` using a word cache.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split into words
    and only cache misses are tokenized, which is several times faster. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self.definition = definition
        self.max_words = max_words
        self.by_words = _respects_word_boundaries(json.loads(definition))
        self.words = pa.array([], pa.binary())
        self.ids = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a ragged array of ``(ids, offsets)``."""
        if not self.by_words:
            ids, lengths = self._ask(texts, per_call=1)
            return ids, lengths_to_offsets(lengths)
        cache_indices, word_offsets = self._recall(texts)
        lengths = self.lengths[cache_indices]
        ids = self.ids[
            concat_ranges(lengths_to_offsets(self.lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[word_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.by_words:
            return self._ask(texts, per_call=1)[1]
        cache_indices, word_offsets = self._recall(texts)
        return np.diff(lengths_to_offsets(self.lengths[cache_indices])[word_offsets])

    def _recall(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the per-text offsets."""
        if len(self.words) > self.max_words:
            # Frequent words tend to be cached early, so evict the newer entries.
            self.words = self.words[: self.max_words // 2]
            self.lengths = self.lengths[: len(self.words)]
            self.ids = self.ids[: self.lengths.sum()]
        data, text_offsets = to_ragged_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        encoded = pa.concat_arrays(
            [self.words, to_blobs(data, boundaries)]
        ).dictionary_encode()
        n_cached, self.words = len(self.words), encoded.dictionary
        ids, lengths = self._ask(
            self.words[n_cached:].cast(pa.string()), _WORDS_PER_CALL
        )
        self.ids, self.lengths = np.append(self.ids, ids), np.append(
            self.lengths, lengths
        )
        return numbers(encoded.indices)[n_cached:], np.searchsorted(
            boundaries, text_offsets
        )

    def _ask(self, texts: pa.Array, per_call: int) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), per_call):
            batch = (
                texts[start : start + per_call].to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(lengths, np.int64)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token spans, including the text boundaries.

    A word boundary falls before a space or line feed that follows a non-whitespace character, and
    before a comma or period that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lower = before | 0x20
    follows_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & follows_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in added_tokens
        )
    )
