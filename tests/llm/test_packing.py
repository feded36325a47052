"""Test sequence packing against a sequential reference and by round-tripping token IDs."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.corpus import get_tokenizer_path
from quotemill.llm.packing import (
    pack_sequences,
    plan_packing,
    sequences,
    tokenize_into_pieces,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_random_words,
    read_table_rows,
)
from tests.llm.test_token_counts import library_encoder
from tests.support import collect_sorted_rows


def encode_with_eos(text):
    return [*library_encoder(queries.PACKING_TOKENIZER)(text or ""), 1]


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if length <= capacity - bins[-1]),
            default=0,
        ):
            large_lengths.remove(paired_length)
            bins[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (load for load in bins if load + length <= capacity), default=0
        ):
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) rows, asserting that there are no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(counts):
    placements = [
        (step.first + sequence, step.offset + slot * step.length, step.length)
        for step in plan_packing(counts, 30)
        for sequence in range(step.sequences)
        for slot in range(step.each)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert get_sequence_lengths(placements) == pack_sequentially(
        list(Counter(counts).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 4096).tolist(), 1)
    )
    plan = plan_packing(counts, 4096)
    assert (
        sum(step.each * step.sequences for step in plan) == sum(counts.values())
        and len(plan) < 20_000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, generated):
    result = queries.packed_pieces(spark, generated)
    expected = []
    for row in read_table_rows(generated, "documents"):
        ids = np.array(encode_with_eos(row["text"]), "<u4")
        for piece, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    piece * 4096,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert collect_sorted_rows(
        result, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(result, "sequence_id", "offset", "length")
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "twice"),
        (5, "twice"),
    ]
    rows.append((6, " ".join(generate_random_words(5000, 1))))
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), capacity=16, end_id=1
    )
    unpacked = Counter()
    for sequence in sequences(pack_sequences(pack_sequences(pieces, 20), 16)).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 16
        unpacked.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    encoded_docs = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    assert unpacked == Counter(
        (doc_id, tuple(ids[start : start + 16]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 16)
    )
