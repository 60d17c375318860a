"""Tests for sequence packing: brute-force placement checks and document round trips."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
)
from shelfcast.llm.queries import packed_pieces
from tests.llm.corpus import ZipfTextGenerator, documents, with_clashing_columns


def expected_pieces(docs, encode, capacity):
    for doc in docs:
        token_ids = [*encode(doc.text), 2]
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4"))
            yield doc.doc_id, piece_index, start, end - start, checksum


def assert_no_gaps(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []

    def score_placement(sequence, length):
        new_gaps = [
            gap - length * (index == sequence) for index, gap in enumerate(gaps)
        ]
        return (
            sum(count**2 for gap, count in Counter(new_gaps).items() if gap),
            gaps[sequence],
        )

    for length, sequence, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), 12)
    ):
        scores = [
            score_placement(index, length)
            for index, gap in enumerate(gaps)
            if gap >= length
        ]
        if scores:
            assert score_placement(sequence, length) == min(scores)
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def test_sequences_preserve_all_tokens_across_shards(spark, encode):
    generator = ZipfTextGenerator(lang="de")
    texts = [
        *(generator.text(n) for n in range(60)),
        generator.text(5000),
        "a" + " a" * 62,
        None,
    ]
    docs = documents(
        spark, [*texts, *["again"] * 90], ids=[None, *range(62), *[7] * 90]
    )
    docs = with_clashing_columns(docs, "piece", "length", "shard", "version", "ids")
    packed_df = pack_documents(docs, capacity=64, with_ids=True, pieces_per_shard=150)
    pieces = packed_df.collect()

    expected = Counter(expected_pieces(docs.collect(), encode, 64))
    assert Counter(piece[:5] for piece in pieces) == expected
    assert_no_gaps(pieces, 64)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7}) > 2
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(np.array(token_ids, "<u4")) == piece.ids_crc32
    repartitioned_df = pack_documents(
        docs.repartition(5), capacity=64, pieces_per_shard=150
    )
    assert set(repartitioned_df.collect()) == {piece[:7] for piece in pieces}


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_query_sequence_count_is_near_optimal(spark, medium_folder, encode):
    docs = spark.read.parquet(f"{medium_folder}/documents.parquet").collect()
    pieces = packed_pieces(spark, medium_folder).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        expected_pieces(docs, encode, 1024)
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 1024)
    assert assert_no_gaps(pieces, 1024) <= 1.01 * min_sequences
