"""Test Hilbert curve ordering, shard balance and data skipping."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, exp, pmod, sha2, when, xxhash64

from quotemill.llm import queries
from quotemill.llm.ordering import with_row_index, with_exclusive_prefix_sum
from quotemill.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.support import DOCUMENTS_SCHEMA, make_df, read_table_rows
from tests.support import collect_sorted_rows


def assert_shards_follow_curve_order(sharded_df, num_shards):
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    sizes = Counter(shard for shard, *_ in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(num_shards)]) <= 1
    assert [index for *_, index in rows] == sorted(index for *_, index in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(grid.T, bits)
    assert sorted(index) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_query_assigns_all_documents_to_16_balanced_shards(spark, generated):
    result = queries.hilbert_shards(spark, generated)
    docs = read_table_rows(generated, "documents")
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in docs
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    assert set(collect_sorted_rows(result, "law", "grown_shard")) == {("rows", None)}
    assert_shards_follow_curve_order(result, 16)


def test_filter_on_either_skewed_dimension_prunes_most_shards(
    spark, tmp_path, planned_tasks
):
    weight = exp(pmod(xxhash64("id"), 500) / 20)
    site = sha2((col("id") % 300).cast("string"), 256)
    df = spark.range(4000).select(
        col("id").alias("doc_id"), weight.alias("weight"), site.alias("site")
    )
    write_shards(assign_shards(df, ["weight", "site"], 16), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *df.columns) == collect_sorted_rows(df)
    assert_shards_follow_curve_order(written_df, 16)
    bounds = shard_bounds(written_df, ["weight", "site"]).collect()
    probes = df.head(100)
    for name in ("weight", "site"):
        shards_scanned = [
            sum(
                stats[f"min_{name}"] <= probe[name] <= stats[f"max_{name}"]
                for stats in bounds
            )
            for probe in probes
        ]
        assert np.mean(shards_scanned) < 7


def test_nulls_ties_and_duplicates_get_unique_slots_regardless_of_partitioning(spark):
    rows = [(None, None, None, None, None)] * 2 + [
        (n // 2, "z" * 10**n, "en", "web", 5) for n in range(7)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "rating", when(col("doc_id") > 1, float("nan")).otherwise(1)
    )
    dimensions = ["lang", "n_chars", "rating"]
    sharded_df, repartitioned_df = (
        assign_shards(df, dimensions, 16) for df in (docs, docs.repartition(5))
    )
    assert_shards_follow_curve_order(sharded_df, 16)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "position"
    ) == collect_sorted_rows(docs, "doc_id", "text", "position")
    assert collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(repartitioned_df, "doc_id", "shard", "slot")


def test_row_index_and_prefix_sum_continue_across_range_partitions(
    spark, planned_tasks
):
    df = spark.range(1000).repartition(7)
    assert collect_sorted_rows(with_row_index(df, [desc("id")], "place")) == [
        (n, 999 - n) for n in range(1000)
    ]
    assert collect_sorted_rows(
        with_exclusive_prefix_sum(df, ["id"], "id", "before")
    ) == [(n, n * (n - 1) // 2) for n in range(1000)]
