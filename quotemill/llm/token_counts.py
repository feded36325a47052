"""Exact, map-side token counting using a two-tier lookup of pre-token lengths.

The first tier is a compact hash table of frequent pre-tokens, broadcast to all workers. The second is a per-worker
cache that encodes pre-tokens on a miss. Both are only optimizations: the counts always match the tokenizer's.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from quotemill.llm.vocabulary import SharedVocabulary

# Each slot takes ten bytes, and the load factor is at most 0.5.
_SLOT_DTYPE = np.dtype([("fingerprint", np.uint64), ("length", np.int16)])
_NOT_FOUND = -1
_MAX_TABLE_PRE_TOKEN_BYTES = 64
_SAMPLING_TASKS = 4


def fingerprints(pre_tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pre_tokens), np.uint64, len(pre_tokens)
    )


def build_length_table(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build an open-addressing hash table that maps distinct fingerprints to lengths, using linear probing."""
    table = np.full(2 * len(keys) + 1, np.array((0, _NOT_FOUND), _SLOT_DTYPE))
    slots = (keys % np.uint64(len(table))).astype(np.int64)
    while len(keys):
        _, first_indices = np.unique(slots, return_index=True)
        to_insert = first_indices[table["length"][slots[first_indices]] == _NOT_FOUND]
        table["fingerprint"][slots[to_insert]], table["length"][slots[to_insert]] = (
            keys[to_insert],
            lengths[to_insert],
        )
        keys, lengths, slots = (
            np.delete(array, to_insert)
            for array in (keys, lengths, (slots + 1) % len(table))
        )
    return table


def look_up_lengths(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the length stored in ``table`` for each fingerprint, or -1 if it is not found."""
    lengths = np.full(len(keys), _NOT_FOUND)
    pending = np.arange(len(keys))
    slots = (keys % np.uint64(len(table))).astype(np.int64)
    while len(pending):
        slot_lengths = table["length"][slots]
        is_match = table["fingerprint"][slots] == keys[pending]
        lengths[pending[is_match]] = slot_lengths[is_match]
        is_collision = ~is_match & (slot_lengths != _NOT_FOUND)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(table)
    return lengths


def _build_frequent_length_table(
    docs: DataFrame, shared_vocab: SharedVocabulary, sample_size: int, table_size: int
) -> np.ndarray:
    """Build the first-tier table from a sample. A fixed number of tasks each emit up to ``table_size`` pre-tokens."""

    def find_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, cache), counts = shared_vocab.open(), Counter()
        for chunk in (
            chunk for batch in batches for chunk in vocabulary.pre_tokens(batch["text"])
        ):
            chunk_counts = zip(
                chunk.distinct, np.bincount(chunk.sequence).tolist(), strict=True
            )
            counts.update(
                {
                    word: count
                    for word, count in chunk_counts
                    if len(word) <= _MAX_TABLE_PRE_TOKEN_BYTES
                }
            )
            if len(counts) > 2 * table_size:
                counts = Counter(dict(counts.most_common(table_size)))
        frequent_words = [
            word for word, count in counts.most_common(table_size) if count > 1
        ]
        yield pa.record_batch(
            {
                "key": fingerprints(frequent_words).view(np.int64),
                "length": pa.array(cache.get(frequent_words), pa.int16()),
                "count": pa.array(
                    [counts[word] for word in frequent_words], pa.int64()
                ),
            }
        )

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    candidates = sample.repartition(_SAMPLING_TASKS).mapInArrow(
        find_frequent, "key long, length short, count long"
    )
    total_counts = (
        candidates.toArrow().group_by(["key", "length"]).aggregate([("count", "sum")])
    )
    most_frequent = total_counts.sort_by([("count_sum", "descending")])[:table_size]
    return build_length_table(
        most_frequent["key"].to_numpy().view(np.uint64),
        most_frequent["length"].to_numpy(),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sample_size: int = 4096,
    table_size: int = 1 << 17,
    cache_size: int = 600_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``, matching the tokenizer library.

    No BOS or EOS token is added, and special-token strings in a text get the library's default handling.
    The broadcast table holds at most ``table_size`` pre-tokens, at 20 bytes each, sampled from about ``sample_size``
    documents. Each worker caches at most ``cache_size`` more.

    A null or empty text has 0 bytes and 0 tokens. Each input row produces one output row, including rows with null or
    duplicate ids, so empty input returns no rows. Other columns are ignored.
    """
    shared_vocab = SharedVocabulary(docs.sparkSession, tokenizer_path, len, cache_size)
    table = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_length_table(docs, shared_vocab, sample_size, table_size)
    )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        (vocabulary, cache), counts = shared_vocab.open(), [np.empty(0, np.int64)]
        for chunk in vocabulary.pre_tokens(texts):
            lengths = look_up_lengths(table.value, fingerprints(chunk.distinct))
            miss_indices = np.flatnonzero(lengths == _NOT_FOUND)
            lengths[miss_indices] = cache.get(
                [chunk.distinct[i] for i in miss_indices.tolist()]
            )
            counts.append(chunk.totals(lengths))
        return pa.array(np.concatenate(counts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )
