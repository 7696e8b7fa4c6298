"""Tests for sequence packing: lossless round trips and best-fit placement."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skuloom.llm import queries
from skuloom.llm.corpus import read_documents
from skuloom.llm.kernels.windows import TASK_SHIFT, SequencePacker, Piece
from skuloom.llm.packing import pack_documents, explode_pieces
from skuloom.llm.tokenizer import TokenizerFile
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    plain_tokenizer,
    generate_prose,
    make_documents,
)
from tests.support import assert_scalable, rows, stored


def expected_token_ids(text):
    return np.array(
        [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def validate_sequence_lengths(pieces, records, capacity):
    """Assert that every token is in exactly one piece and sequences have no gaps; return sorted sequence lengths."""
    encoded = [
        (record["doc_id"], expected_token_ids(record["text"])) for record in records
    ]
    token_ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    remaining_counts = {
        key: np.full(key[1], n)
        for key, n in Counter((doc_id, len(ids)) for doc_id, ids in encoded).items()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(rows(pieces), key=lambda piece: piece["offset"]):
        key, span = (piece["doc_id"], piece["doc_tokens"]), slice(
            piece["start"], piece["start"] + piece["length"]
        )
        assert piece["length"] > 0 and piece["ids_crc32"] == crc32(
            token_ids_by_doc[key][span]
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        remaining_counts[key][span] -= 1
    assert not any(counts.any() for counts in remaining_counts.values())
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def pack_lengths(packer, *lengths):
    closed_windows = list(
        packer.pack(
            Piece(0, length, 0, length, bytes(4 * length)) for length in lengths
        )
    )
    return [
        [[piece.length for piece in window.pieces] for window in windows]
        for windows in (closed_windows, packer.open)
    ]


@pytest.fixture
def tokenizer():
    return TokenizerFile.named(queries.TOKENIZER_NAME)


def test_places_piece_in_best_fit_window_and_closes_fullest():
    assert pack_lengths(SequencePacker(10, 2, max_padding=10), 5, 7, 2) == [
        [],
        [[7, 2], [5]],
    ]
    assert pack_lengths(SequencePacker(10, 2, max_padding=10), 5, 7, 2, 8) == [
        [[7, 2]],
        [[8], [5]],
    ]
    assert pack_lengths(SequencePacker(10, 2, max_padding=10), 26, 4) == [
        [[10], [10], [6, 4]],
        [],
    ]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    assert pack_lengths(SequencePacker(10, 2, max_padding=1), 6, 7, 6) == [
        [[7, 3]],
        [[6, 3]],
    ]


def best_fit(lengths, capacity, max_open, max_padding):
    """Return the piece lengths in the closed and open windows, using a brute-force best-fit search."""
    closed_windows, open_windows = [], []

    def pop_fullest(candidates):
        return (
            open_windows.pop(max(candidates, key=lambda i: sum(open_windows[i])))
            if candidates
            else []
        )

    for length in lengths:
        closed_windows += [[capacity]] * (length // capacity)
        if not (remainder := length % capacity):
            continue
        if len(open_windows) == max_open and all(
            sum(window) + remainder > capacity for window in open_windows
        ):
            closed_windows.append(fullest := pop_fullest(range(max_open)))
            if capacity - sum(fullest) > max_padding:
                fullest.append(capacity - sum(fullest))
                remainder -= fullest[-1]
        window = [
            *pop_fullest(
                [
                    i
                    for i, window in enumerate(open_windows)
                    if sum(window) + remainder <= capacity
                ]
            ),
            remainder,
        ]
        (closed_windows if sum(window) == capacity else open_windows).append(window)
    return [closed_windows, sorted(open_windows, key=sum, reverse=True)]


@given(st.lists(st.integers(1, 45), max_size=60), st.integers(1, 5), st.integers(0, 20))
def test_placements_match_brute_force_best_fit(lengths, max_open, max_padding):
    assert pack_lengths(
        SequencePacker(20, max_open, max_padding), *lengths
    ) == best_fit(lengths, 20, max_open, max_padding)


def test_edge_case_rows_round_trip(spark, tokenizer):
    sequences_df = pack_documents(
        documents(spark, make_edge_case_documents()), tokenizer, end_id=1
    )
    assert validate_sequence_lengths(
        explode_pieces(sequences_df), make_edge_case_documents(), 2048
    ) == sorted(row.n_tokens for row in sequences_df.collect())


def test_splits_only_long_documents_when_padding_is_unlimited(spark, tokenizer):
    records = make_documents(
        *(
            generate_prose(seed, random.Random(seed).randint(0, 60))
            for seed in range(300)
        )
    )
    sequences_df = pack_documents(
        documents(spark, records).repartition(40), tokenizer, 1, 128, 2, max_padding=128
    )
    pieces = rows(explode_pieces(sequences_df))
    validate_sequence_lengths(pieces, records, 128)
    assert all(piece["start"] % 128 == 0 for piece in pieces)


def test_documents_just_over_half_capacity_respect_max_padding(spark, tokenizer):
    records = make_documents(*["a" + " a" * 34] * 200)
    sequences_df = pack_documents(
        documents(spark, records),
        tokenizer,
        1,
        capacity=64,
        open_windows=4,
        max_padding=2,
    )
    assert validate_sequence_lengths(explode_pieces(sequences_df), records, 64)[1] >= 62


def test_query_packs_all_documents_with_bounded_padding(spark, tiny_dir):
    pieces_df = assert_scalable(queries.packed_pieces(spark, tiny_dir))
    assert (
        validate_sequence_lengths(pieces_df, stored(tiny_dir, "documents"), 2048)[1]
        >= 2040
    )


def test_query_closed_windows_match_brute_force_best_fit(spark, data_dir):
    lengths_by_task = defaultdict(list)
    lengths_by_sequence = defaultdict(list)
    for row in rows(
        read_documents(spark, data_dir).selectExpr(
            "spark_partition_id() AS task", "text"
        )
    ):
        lengths_by_task[row["task"]].append(len(expected_token_ids(row["text"])))
    for piece in sorted(
        rows(queries.packed_pieces(spark, data_dir)), key=lambda piece: piece["offset"]
    ):
        lengths_by_sequence[piece["sequence_id"]].append(piece["length"])
    for task, lengths in lengths_by_task.items():
        closed_windows, _ = best_fit(lengths, 2048, 128, 8)
        assert [
            lengths_by_sequence[(task << TASK_SHIFT) + i]
            for i in range(len(closed_windows) + 1)
        ] == [*closed_windows, []]
