"""Pack tokenized documents into few training sequences, splitting only documents that exceed the sequence capacity.

A sequence fits at most two pieces longer than a third of its capacity, so these large pieces are paired greedily: the
longest with the longest that still fits. The remaining pieces are packed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram over ranges of identically
filled sequences, and its size depends only on the capacity. Each piece's placement is then derived from its row index
in descending length order. The result matches packing the whole corpus at once, regardless of partitioning.
"""

import struct
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from quotemill.llm.ordering import with_row_index
from quotemill.llm.vocabulary import SharedVocabulary
from quotemill.session import checkpointed

_ID_BYTES = 4

# A Python dict doubles its hash table at 699,051 entries. Staying just below that makes the best use of worker memory.
_CACHE_SIZE = 690_000


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    cache_size: int = _CACHE_SIZE,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens (the last may be shorter).

    Output columns: ``doc_id``, zero-based ``piece``, ``start`` offset within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``. Every row
    is treated as a document, including duplicates and rows with null ids. Other input columns are ignored.
    """
    shared_vocabulary = SharedVocabulary(
        docs.sparkSession, tokenizer_path, _pack_token_ids, cache_size
    )
    end_id_bytes = _pack_token_ids([end_id])
    step = capacity * _ID_BYTES

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = shared_vocabulary.open()
        for batch in batches:
            row_offset = 0
            for pre_tokens in vocabulary.pre_tokens(batch["text"]):
                encodings = pa.array(cache.get(pre_tokens.distinct), pa.large_binary())
                stream = pa.BufferReader(
                    encodings.take(pre_tokens.sequence).buffers()[2] or b""
                )
                sizes = pre_tokens.totals(
                    pc.binary_length(encodings).to_numpy()
                ).tolist()
                encoded_docs = (stream.read(size) + end_id_bytes for size in sizes)
                pieces = [
                    [ids[i : i + step] for i in range(0, len(ids), step)]
                    for ids in encoded_docs
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(sizes)),
                        "pieces": pa.array(pieces),
                    }
                )
                row_offset += len(sizes)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<binary>"
    )
    return (
        docs.select("doc_id", "text")
        .mapInArrow(tokenize, schema)
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


class Placement(NamedTuple):
    """Assignment of pieces of one ``length`` to ``sequences`` consecutive sequences, starting at id ``first``.

    Every sequence in the range receives ``each`` pieces, starting at token ``offset``.
    """

    length: int
    each: int
    offset: int
    first: int
    sequences: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


def _pair_large_pieces(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield the lengths of one or two large pieces that share a sequence, and the number of such sequences."""
    remaining = dict(counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        num_candidates = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_candidates)
        group = (longest, lengths[num_fitting - 1]) if num_fitting else (longest,)
        num_sequences = min(
            remaining[length] // group.count(length) for length in group
        )
        yield group, num_sequences
        for length in group:
            remaining[length] -= num_sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths and return them in descending length order."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan, ranges, next_id = [], [], 0
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    for group, num_sequences in _pair_large_pieces(large_counts, capacity):
        plan += [
            Placement(length, 1, sum(group[:i]), next_id, num_sequences)
            for i, length in enumerate(group)
        ]
        insort(ranges, _SequenceRange(capacity - sum(group), next_id, num_sequences))
        next_id += num_sequences

    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            best_fit_index = bisect_left(ranges, (length,))
            if best_fit_index < len(ranges):
                target = ranges.pop(best_fit_index)
            else:
                target = _SequenceRange(
                    capacity, next_id, max(1, remaining // (capacity // length))
                )
                next_id += target.sequences
            # After receiving a piece, a sequence remains the best fit as long as another piece of that length fits.
            per_sequence = min(target.gap // length, remaining)
            num_filled = min(target.sequences, remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    per_sequence,
                    capacity - target.gap,
                    target.first,
                    num_filled,
                )
            )
            insort(
                ranges,
                _SequenceRange(
                    target.gap - per_sequence * length, target.first, num_filled
                ),
            )
            if num_filled < target.sequences:
                insort(
                    ranges,
                    _SequenceRange(
                        target.gap,
                        target.first + num_filled,
                        target.sequences - num_filled,
                    ),
                )
            remaining -= per_sequence * num_filled
    return sorted(plan, key=lambda placement: -placement.length)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed through,
    and existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered by a hash of
    their id, which also spreads out adjacent documents. Duplicate rows are all packed. Empty input returns no rows.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy("length").agg(F.count("*")).collect())
    plan = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(plan)

    @arrow_udf("sequence_id long, offset long")
    def get_placement(positions: pa.Array) -> pa.Array:
        length, per_sequence, offset, first_id, num_sequences = broadcast_plan.value.T
        starts = np.cumsum(per_sequence * num_sequences) - per_sequence * num_sequences
        plan_index = np.searchsorted(starts, positions.to_numpy(), side="right") - 1
        sequence_index, slot = np.divmod(
            positions.to_numpy() - starts[plan_index], per_sequence[plan_index]
        )
        arrays = [
            first_id[plan_index] + sequence_index,
            offset[plan_index] + slot * length[plan_index],
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    keyed_df = pieces.select(
        F.struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("lot")
    )
    indexed_df = with_row_index(keyed_df, [desc("length"), "lot"], "position")
    return indexed_df.select("row", get_placement("position").alias("place")).select(
        "row.*", "place.*"
    )


def sequences(packed_df: DataFrame) -> DataFrame:
    """Assemble packed pieces into one row per ``sequence_id``, with the concatenated ``ids`` and the per-piece
    ``doc_ids`` and ``offsets`` used to build attention masks. Each group's size is bounded by the sequence capacity.
    """
    sorted_pieces = array_sort(collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
