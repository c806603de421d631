import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scrubline.llm import jobs
from scrubline.llm.packing import (
    GapFiller,
    assemble_sequences,
    pack_pieces,
    shortest_pack_first,
)
from scrubline.llm.tables import load_documents
from scrubline.llm.tokens import Encoder, default_tokenizer_file, token_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + capacity
            ].tobytes()


def assert_each_token_in_one_piece(tokenizer, rows, manifest):
    bytes_by_doc = {
        doc_id: token_bytes
        for doc_id, _, _, token_bytes in expected_pieces(tokenizer, rows, 2**31)
    }
    tokens_seen = Counter()
    for piece in sorted(manifest):
        token_bytes = bytes_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(token_bytes) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        tokens_seen[piece.doc_id] += piece.length
    assert tokens_seen == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in bytes_by_doc.items()
    }


def sequence_sizes(pieces, capacity):
    """Assert that sequence IDs and offsets are contiguous and sizes are within capacity, then return the sizes."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    rng = random.Random(1)
    fragments = [
        *"aZ9.,!' \n\t\r\xa0\x1c é😀",
        "  ",
        "'s",
        "'ll",
        "word",
        "...",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoder = Encoder(tokenizer)
    for batch_slice in (
        slice(texts.index(""), texts.index("") + 1),
        slice(900),
        slice(900, None),
        slice(None),
    ):
        token_ids, offsets = encoder.encode(pa.array(texts)[batch_slice])
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected[batch_slice]


def test_each_length_is_assigned_to_the_shortest_packs():
    assert shortest_pack_first({7: 2, 5: 1, 3: 2, 2: 1}, 10) == [
        ((7, 3), 1),
        ((7, 2), 1),
        ((5, 3), 1),
    ]
    assert shortest_pack_first({3: 3 * 10**12}, 10) == [((3, 3, 3), 10**12)]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)))
def test_plan_packs_every_piece_with_bounded_pattern_count(histogram):
    plan = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern, count in plan:
        assert sum(pattern) <= 64
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30)), st.integers(0, 64))
def test_gap_filling_assigns_each_token_once_and_bounds_padding(histogram, max_gap):
    plan = shortest_pack_first(histogram, 64)
    filler = GapFiller(plan, 64, max_gap)
    sizes = Counter()
    for planned_id, pattern in enumerate(
        pattern for pattern, count in plan for _ in range(count)
    ):
        for position, length in enumerate(pattern):
            tokens_seen = 0
            for sequence_id, offset, part_start, part_length in filler.parts(
                planned_id, sum(pattern[:position]), length
            ):
                assert (offset, part_start) == (
                    sizes[sequence_id],
                    tokens_seen,
                ) and 0 < part_length <= 64 - offset
                sizes[sequence_id] += part_length
                tokens_seen += part_length
            assert tokens_seen == length
    assert sorted(sizes) == list(range(filler.sequences))
    assert sum(64 - size for size in sizes.values() if 64 - size > max_gap) < 64


def test_sample_is_fully_packed_with_little_padding(spark, sample_dir, tokenizer):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert_each_token_in_one_piece(
        tokenizer, load_documents(spark, sample_dir).collect(), pieces
    )
    assert np.mean(sequence_sizes(pieces, 1024)) > 0.99 * 1024
    assert np.mean([piece.start % 1024 > 0 for piece in pieces]) < 0.05


def test_documents_just_over_half_capacity_use_minimum_sequence_count(
    spark, tokenizer, either_route
):
    rows = [
        (
            doc_id,
            "".join(f" {(doc_id + word) % 100}" for word in range(512 + doc_id % 9)),
        )
        for doc_id in range(101)
    ]
    pieces = jobs.packing_manifest(make_documents(spark, rows)).collect()
    assert_each_token_in_one_piece(tokenizer, rows, pieces)
    sizes = sequence_sizes(pieces, 1024)
    assert len(sizes) == -(-sum(sizes) // 1024) == 51


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer, as_if_large):
    packed_df = pack_pieces(
        with_conflicting_columns(token_pieces(make_edge_case_documents(spark), 48)), 48
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 48).collect()
    }
    sequence_sizes(pieces, 48)

    def read_token_bytes(piece):
        return sequences[piece.sequence_id].token_ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]

    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(read_token_bytes(piece)))
        for piece in pieces
    )
    assert actual == Counter(expected_pieces(tokenizer, EDGE_CASE_ROWS, 48))
    assert {piece["rank"] for piece in pieces} == {"extra"}


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [(0, 0, 2, b"aaaabbbb"), (1, 2, 1, b"eeee"), (1, 0, 2, b"ccccdddd")]
    packed_df = create_dataframe(
        spark, rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    assert sorted(assemble_sequences(packed_df, 4, pad_id=1).collect()) == [
        (0, 2, [2], b"aaaabbbb"),
        (1, 3, [2, 1], b"ccccddddeeee\1\0\0\0"),
    ]


@pytest.mark.parametrize("max_gap", [None, 0])
def test_pieces_with_invalid_length_get_null_sequence_id(spark, max_gap):
    rows = [
        (1, 0, 9, b"abcd" * 9),
        (2, 0, None, None),
        (3, 0, 0, b""),
        (4, 0, 8, b"abcd" * 8),
    ]
    pieces_df = create_dataframe(
        spark, rows, "doc_id long, start long, length long, token_ids binary"
    )
    packed = sorted(
        pack_pieces(with_conflicting_columns(pieces_df), 8, max_gap).collect()
    )
    assert [row.sequence_id for row in packed] == [None, None, None, 0]
    assert [row[:4] for row in packed] == rows


def test_empty_input_returns_no_pieces(spark):
    assert jobs.packing_manifest(make_documents(spark, [])).collect() == []
