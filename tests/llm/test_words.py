"""Test that word and window hashes are equal if and only if their words are equal."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.words import hash_windows, hash_words
from tests.llm.corpus import words_of

FRAGMENTS = st.sampled_from([*" \n\v\0aé\xa0", "abcdefgh", "hgfedcba"])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), max_size=6)


def assert_one_to_one(rows, hashes):
    assert hashes.lengths.tolist() == [len(row) for row in rows]
    items = [item for row in rows for item in row]
    assert (
        len(set(items))
        == len(set(hashes.values))
        == len(set(zip(items, hashes.values)))
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.booleans())
def test_word_and_window_hashes_are_one_to_one(texts, pad):
    words = list(map(words_of, texts))
    hashes = hash_words(pa.array(texts, pa.string()))
    assert_one_to_one(words, hashes)
    windows = [
        [tuple(row[n : n + 3]) for n in range(max(len(row) - 2, pad))] for row in words
    ]
    assert_one_to_one(windows, hash_windows(hashes, 3, pad))
