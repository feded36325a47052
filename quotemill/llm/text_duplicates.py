"""Near-duplicate text detection: LSH on min-max signatures finds candidates, and exact Jaccard similarity verifies them.

1. Each document is reduced to a digest of its shingle set and its LSH band buckets. Documents with identical sets are
   deduplicated to one canonical document.
2. Each document that shares a bucket is compared with its *hub*, the best-connected document in any of its buckets,
   and with other documents assigned to that hub. This resolves nearly all buckets at a cost linear in their size.
3. Buckets whose documents are still neither connected nor compared get an exhaustive, tiled comparison. The largest
   component in a bucket is only compared with the remaining documents.
4. If the remaining documents exceed one block, the cost would be quadratic. These *contested* buckets are processed
   last, after an exact upper bound on the overlap has pruned documents that only share boilerplate.

No candidate pair is dropped, regardless of bucket size, and candidate pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.batches import to_list_array, split_batches
from quotemill.llm.links import find_local_components
from quotemill.llm.shingles import MinMaxHashing, intersection_sizes, shingle_set
from quotemill.operators.components import component_roots
from quotemill.operators.groups import broadcast_if_small, lookup_join
from quotemill.operators.tiles import get_tile_pairs, map_groups, map_tiles
from quotemill.session import checkpointed

_LINK_SCHEMA = "doc_id long, root long"
_SETS_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate text detection.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. A pair exactly at the threshold shares no bucket with a probability of about ``miss_rate``. A
    comparison block holds about ``block_size`` short documents, or fewer long ones.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_size: int = 512
    seed: int = 0


def _as_ratio(threshold: float) -> tuple[int, int]:
    """Return the threshold's numerator and denominator. Integer arithmetic keeps comparisons at the threshold exact."""
    return Fraction(threshold).limit_denominator().as_integer_ratio()


def _block_weight() -> Column:
    """Return a document's weight toward the block size, based on its shingle count."""
    return 1 + floor(col("n_shingles") / 1024)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per id with ``n_rows`` and the ``digest``, ``n_shingles`` and ``buckets`` of its shingle set."""
    hasher = MinMaxHashing.sized_for(config.threshold, config.miss_rate, config.seed)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            digests, sizes = [], []
            signatures = np.zeros(
                (len(batch), 2 * len(hasher.multipliers)), dtype=np.uint32
            )
            for i, text in enumerate(batch["text"]):
                shingles = shingle_set(text.as_py(), config.shingle_words)
                digests.append(xxhash.xxh3_128_digest(shingles))
                sizes.append(len(shingles))
                if len(shingles):
                    signatures[i] = hasher.signature(shingles)
            columns = [
                batch["doc_id"],
                digests,
                sizes,
                to_list_array(hasher.band_keys(signatures)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "n_shingles", "buckets"]
            )

    return (
        texts.mapInArrow(
            sketch_batches,
            "doc_id long, digest binary, n_shingles long, buckets array<long>",
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            F.max(struct("n_shingles", "digest", "buckets")).alias("sketch"),
        )
        .select("doc_id", "n_rows", "sketch.*")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id among documents with the same non-empty shingle set."""
    duplicate_groups = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = lookup_join(sketches, duplicate_groups, ["digest"], spread_by=["doc_id"])
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _shared_bucket_entries(canonical_docs: DataFrame) -> DataFrame:
    """Return the entries of multi-document buckets. ``reach`` is the total size of a document's shared buckets."""
    entries = canonical_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    return (
        lookup_join(entries, shared_buckets, ["bucket"], spread_by=["doc_id"])
        .filter(col("count").isNotNull())
        .select(
            "bucket",
            "doc_id",
            "n_shingles",
            F.sum("count").over(Window.partitionBy("doc_id")).alias("reach"),
        )
    )


def _assign_hub_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign each document a ``hub`` and a ``circle``, a salted key that splits the hub's documents into blocks."""
    hubs = (
        entries.groupBy("bucket")
        .agg(F.max(struct("reach", "doc_id")).alias("best"))
        .select(
            "bucket",
            col("best.reach").alias("hub_reach"),
            col("best.doc_id").alias("hub"),
        )
    )
    hub_members = checkpointed(
        lookup_join(entries, hubs, ["bucket"], spread_by=["doc_id"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.max(struct("hub_reach", "hub"))["hub"].alias("hub"))
    )
    block_counts = hub_members.groupBy("hub").agg(
        ceil(F.sum(_block_weight()) / block_size).alias("parts")
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    joined = lookup_join(
        hub_members,
        block_counts.filter(col("parts") > 1),
        ["hub"],
        spread_by=["doc_id"],
    )
    return joined.select("doc_id", "hub", xxhash64("hub", salt).alias("circle"))


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the candidates only. Recomputing is cheaper than storing them for every document."""

    @arrow_udf("size long, digest binary, shingles binary")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (shingle_set(text.as_py(), shingle_words) for text in batch)
        result_type = pa.struct(
            {"size": pa.int64(), "digest": pa.binary(), "shingles": pa.binary()}
        )
        return pa.array(
            [(len(s), xxhash.xxh3_128_digest(s), s.tobytes()) for s in shingle_sets],
            result_type,
        )

    return (
        texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
        .repartition("doc_id")
        .select("doc_id", compute_shingles("text").alias("set"))
        .groupBy("doc_id")
        .agg(F.max("set")["shingles"].alias("shingles"))
    )


def _verify_pairs(
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    threshold: float,
) -> pa.RecordBatch | None:
    """Check the Jaccard similarity of the selected pairs using integer arithmetic.

    Map each linked document to the smallest id in its local connected component.
    """
    if not pair_mask.any():
        return None
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in batch["shingles"]
    ]
    sizes = np.array([len(s) for s in shingle_sets])
    intersection = intersection_sizes(shingle_sets, left, right)
    union, (numerator, denominator) = sizes[left, None] + sizes[
        right
    ] - intersection, _as_ratio(threshold)
    a, b = np.nonzero(pair_mask & (intersection * denominator >= union * numerator))
    ids = batch["doc_id"].to_numpy()
    roots = find_local_components(ids, left[a], right[b])
    return pa.record_batch({"doc_id": ids[ids != roots], "root": roots[ids != roots]})


def _find_links_in_hub_blocks(
    hub_blocks: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def verify_block(block: pa.RecordBatch) -> pa.RecordBatch | None:
        indices = np.arange(len(block))
        return _verify_pairs(
            block, indices, indices, indices[:, None] < indices, threshold
        )

    members = hub_blocks.select(
        "circle", explode(array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    return map_groups(
        members.join(shingle_sets, "doc_id"), ["circle"], verify_block, _LINK_SCHEMA
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add or replace each document's ``component``, based on the links found so far."""
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _unresolved_bucket_entries(
    entries: DataFrame, hub_blocks: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return the entries of buckets that may contain undetected links, with ``component`` and ``is_contested``.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    members = entries.join(_with_components(hub_blocks, roots), "doc_id")
    members = checkpointed(
        members.select("bucket", "doc_id", "n_shingles", "circle", "component")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.min("circle").alias("first_circle"),
        F.max("circle").alias("last_circle"),
        F.sum(_block_weight()).alias("load"),
        bit_xor(xxhash64("doc_id")).alias("ids"),
    )
    is_unresolved = (count("*") > 1) & (F.min("first_circle") < F.max("last_circle"))
    is_contested = F.sum("load") - F.max("load") > block_size
    membership_key = struct(F.min("component"), F.sum("load"), bit_xor("ids"))
    unresolved = (
        component_stats.groupBy("bucket")
        .agg(
            is_unresolved.alias("is_open"),
            is_contested.alias("is_contested"),
            membership_key.alias("membership"),
        )
        .filter("is_open")
        .groupBy("is_contested", "membership")
        .agg(F.min("bucket").alias("bucket"))
        .drop("membership")
    )
    return lookup_join(
        members.drop("circle"), unresolved, ["bucket"], spread_by=["doc_id"]
    ).dropna(subset="is_contested")


def _count_cross_component_shingles(members: DataFrame) -> DataFrame:
    """Count each document's ``shingles`` that also occur in another ``component`` of ``members``, as ``exposed``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SETS_PER_BATCH):
            sets = [
                np.frombuffer(shingles.as_buffer(), np.int64)
                for shingles in batch["shingles"]
            ]
            row_indices = np.repeat(np.arange(len(batch)), [len(s) for s in sets])
            yield batch.select(["doc_id", "component"]).take(row_indices).append_column(
                "shingle", np.concatenate(sets)
            )

    exploded = members.mapInArrow(
        explode_shingles, "doc_id long, component long, shingle long"
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_spread")
    )
    joined = lookup_join(
        exploded, shingle_flags.filter("is_spread"), ["shingle"], spread_by=["doc_id"]
    )
    return joined.groupBy("doc_id").agg(count("is_spread").alias("exposed"))


def _filter_candidate_entries(
    entries: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep entries that may still gain a link, and add ``side``. Entries with the same ``side`` need no comparison.

    A document's cross-component shingle count is an upper bound on its overlap with any other component. At threshold
    ``t``, a link requires an overlap of at least a fraction ``t`` of each document and ``2t / (1 + t)`` of the shorter
    one (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Documents below the first bound
    are pruned, and those below the second share a single ``side``. The rest use their component id as their ``side``.
    """
    entries = checkpointed(entries)
    members = (
        entries.select("doc_id", "component").distinct().join(shingle_sets, "doc_id")
    )
    (numerator, denominator), max_overlap, size = (
        _as_ratio(threshold),
        col("exposed"),
        col("n_shingles"),
    )
    has_low_overlap = max_overlap * (denominator + numerator) < 2 * size * numerator
    return checkpointed(
        entries.join(_count_cross_component_shingles(members), "doc_id")
        .filter(max_overlap * denominator >= size * numerator)
        .withColumn(
            "side",
            when(has_low_overlap, "distinctive").otherwise(
                col("component").cast("string")
            ),
        )
        .drop("exposed")
    )


def _merge_components(
    roots: DataFrame,
    entries: DataFrame,
    group_col: str,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare each bucket's entries across different ``group_col`` values, and return the updated ``roots``."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        (left, right, pair_mask), component = (
            get_tile_pairs(tile),
            tile["component"].to_numpy(),
        )
        return _verify_pairs(
            tile,
            left,
            right,
            pair_mask & (component[left, None] != component[right]),
            config.threshold,
        )

    links = map_tiles(
        entries,
        ["bucket"],
        "doc_id",
        verify_tile,
        _LINK_SCHEMA,
        config.block_size,
        _block_weight(),
        group_col,
        shingle_sets,
    )
    return component_roots(roots.union(links), "node", "root")


def text_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components, and mark the smallest id in each as kept.

    The result has one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``kept``, and ``n_rows`` (the number of input rows with that id). A text with fewer words than the shingle size
    forms a single shingle. A text that is null or has no words has no shingles or links, and is kept. Similarity is
    computed over the full text, and the threshold is inclusive.

    Rows with a null id are dropped. Rows that share an id are treated as one document, using their largest shingle
    set. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and up to 1")
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).filter(
        col("doc_id").isNotNull()
    )
    sketches = _with_canonical_ids(checkpointed(_compute_sketches(texts, config)))
    canonical_docs = sketches.filter(
        (col("doc_id") == col("original")) & (col("n_shingles") > 0)
    )
    entries = checkpointed(_shared_bucket_entries(canonical_docs))

    hub_blocks = _assign_hub_blocks(entries, config.block_size)
    shingle_sets = checkpointed(
        _compute_candidate_shingles(texts, hub_blocks, config.shingle_words)
    )
    roots = component_roots(
        _find_links_in_hub_blocks(hub_blocks, shingle_sets, config.threshold),
        "doc_id",
        "root",
    )
    unresolved = _unresolved_bucket_entries(
        entries, hub_blocks, roots, config.block_size
    )
    roots = _merge_components(
        roots,
        unresolved.filter(~col("is_contested")),
        "component",
        shingle_sets,
        config,
    )
    if not (contested := unresolved.filter("is_contested")).isEmpty():
        candidates = _filter_candidate_entries(
            _with_components(contested, roots), shingle_sets, config.threshold
        )
        roots = _merge_components(roots, candidates, "side", shingle_sets, config)

    roots = roots.withColumnRenamed("node", "original")
    component = coalesce("root", "original")
    return lookup_join(
        sketches.drop("buckets", "digest"), roots, ["original"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_text_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`text_duplicates` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one with the longest text. Rows with a null id cannot be grouped and
    are all kept.
    """
    duplicates = checkpointed(
        text_duplicates(docs, config).filter(~col("kept") | (col("n_rows") > 1))
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    longest_row = max_by(struct("*"), struct(length("text"), "text"))
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )
