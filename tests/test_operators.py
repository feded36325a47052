"""Test that skew-resistant operators match plain window or brute-force results and spread hot keys across partitions."""

import random
import threading
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    least,
    lit,
    median,
    nullif,
    pmod,
    rank,
    repeat,
    spark_partition_id,
    when,
)

from quotemill.operators.components import component_roots
from quotemill.operators.groups import (
    SaltedGroups,
    semi_join,
    fits_broadcast,
    lookup_join,
)
from quotemill.operators.ranking import (
    quantile_boundaries,
    with_median,
    with_rank_stats,
)
from quotemill.operators.sequences import with_previous
from quotemill.operators.series import all_correlations, change_series
from quotemill.operators.tiles import get_tile_pairs, map_tiles
from quotemill.operators.versions import current_rows
from quotemill.schemas import SNAPSHOT_KEY, VERSION_ORDER
from quotemill.session import run_concurrently, with_setting
from quotemill.sources import dataset
from tests.support import day, make_df, collect_sorted_rows, make_snapshot

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where 90% of rows are in group 0 and half of all rows share one value."""
    row_id = col("id")
    hashed_value = pmod(F.hash("id"), lit(2000)) - 100
    return spark.range(ROW_COUNT).select(
        row_id,
        when(row_id % 10 > 0, 0).otherwise(row_id % 70).alias("group"),
        when(row_id % 4 < 2, 500)
        .otherwise(hashed_value)
        .cast("decimal(20,2)")
        .alias("value"),
    )


def get_max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize("cuts", [None, [], [500.0], [-1e9, 3.5, 499.0, 1e9]])
def test_rank_stats_match_window_for_any_boundaries(skewed, cuts):
    cuts = quantile_boundaries(skewed, "value") if cuts is None else cuts
    group_window = Window.partitionBy("group")
    desc_window = group_window.orderBy(desc("value"))
    totals = [
        agg.over(window)
        for window in (desc_window, group_window)
        for agg in (count("*"), F.sum("value"))
    ]
    expected_df = skewed.select("*", rank().over(desc_window) - 1, *totals)
    assert collect_sorted_rows(
        with_rank_stats(skewed, ["group"], "value", cuts, ["id"])
    ) == collect_sorted_rows(expected_df)


def test_rank_stats_spread_hot_key_and_hot_value_across_partitions(
    skewed, planned_tasks
):
    ranked_df = with_rank_stats(
        skewed, ["group"], "value", quantile_boundaries(skewed, "value"), ["id"]
    )
    assert get_max_partition_rows(ranked_df) < ROW_COUNT / 3


def test_median_matches_builtin_aggregate(skewed):
    df = skewed.withColumn("group", col("id") % 1301)
    medians_df = with_median(df, ["group"], "value", "median", ["id"]).select(
        "id", col("median").cast("double")
    )
    assert collect_sorted_rows(medians_df) == collect_sorted_rows(
        df.select("id", median("value").over(Window.partitionBy("group")))
    )


@pytest.mark.parametrize("slot_width", [1, 2, 3, 100, ROW_COUNT])
def test_with_previous_matches_lag_for_any_bucket_width(skewed, slot_width):
    df = skewed.withColumn("value", nullif("value", lit(500)))
    lagged_df = with_previous(
        df, ["group"], "id", floor(col("id") / slot_width), {"before": "value"}
    )
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        df.select("*", lag("value").over(Window.partitionBy("group").orderBy("id")))
    )


def test_with_previous_spreads_hot_key_across_partitions(skewed, planned_tasks):
    assert (
        get_max_partition_rows(
            with_previous(
                skewed, ["group"], "id", floor(col("id") / 100), {"before": "id"}
            )
        )
        < ROW_COUNT / 3
    )


def test_salted_groups_match_window_and_spread_hot_key_across_partitions(
    skewed, planned_tasks
):
    joined_df = SaltedGroups(skewed.sparkSession, ["group"], ["id"]).with_values(
        skewed, F.sum("value").alias("total")
    )
    assert collect_sorted_rows(joined_df, "id", "total") == collect_sorted_rows(
        skewed, "id", F.sum("value").over(Window.partitionBy("group"))
    )
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 3


def test_salts_match_when_shuffle_partitions_increase_between_aggregation_and_join(
    spark, skewed
):
    groups = SaltedGroups(spark, ["group"], ["id"])
    counts_df = groups.agg(skewed, count("*"))
    with with_setting(spark, "spark.sql.shuffle.partitions", "999"):
        joined_df = groups.join(skewed, counts_df)
    assert joined_df.count() == ROW_COUNT


def test_fits_broadcast_accounts_for_row_count_and_string_size(spark):
    assert fits_broadcast(spark.range(10), limit_bytes=1000)
    assert not fits_broadcast(spark.range(1000), limit_bytes=1000)
    assert not fits_broadcast(
        spark.range(10).select(repeat(lit("x"), 200).alias("text")), limit_bytes=1000
    )


@pytest.mark.parametrize("column", VERSION_ORDER)
def test_current_rows_selects_same_version_with_column_projection(
    spark, awkward, column
):
    history_df = dataset.history(spark, awkward)
    assert collect_sorted_rows(current_rows(history_df, column)) == collect_sorted_rows(
        current_rows(history_df), *SNAPSHOT_KEY, column
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:100]
    star = nodes[100:390]
    cycle = nodes[390:399]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star * 2),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (nodes[399], nodes[399]),
    ]
    edges_df = spark.createDataFrame(
        pa.table({"a": [a for a, _ in edges], "b": [b for _, b in edges]})
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    roots_df = component_roots(edges_df, "a", "b")
    assert collect_sorted_rows(roots_df) == sorted(expected)
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )


@pytest.mark.parametrize("block_size", [4, 500])
def test_tiles_cover_every_pair_once(spark, block_size):
    rng = np.random.default_rng(3)
    changes = pd.DataFrame(
        rng.normal(0, 5, (40, 21)).round(4), columns=[f"a{n:02}" for n in range(21)]
    )
    changes = changes.mask(rng.random(changes.shape) < 0.2)
    changes["a00"] = 0.1
    changes["a01"] = [0.1] * 39 + [900]
    changes["a02"] = 1e6 + changes["a03"]
    rows = [
        make_snapshot(asset_id, day(offset), change=round(value, 8))
        for (offset, asset_id), value in changes.stack().items()
    ]

    series_df = change_series(
        make_df(spark, "asset_history", rows), [day(offset) for offset in range(40)]
    )
    pairs = collect_sorted_rows(
        all_correlations(series_df, days=40, min_days=25, block_size=block_size)
    )

    overlaps = {
        (a, b): changes[[a, b]].dropna() for a in changes for b in changes if a < b
    }
    assert [pair[:3] for pair in pairs] == [
        (*asset_ids, len(overlap))
        for asset_ids, overlap in overlaps.items()
        if len(overlap) >= 25
    ]
    for a, b, _, correlation in pairs:
        overlap = overlaps[a, b]
        assert correlation == (
            pytest.approx(overlap[a].corr(overlap[b]), abs=1e-9)
            if overlap.nunique().min() > 1
            else None
        )


def test_tiles_are_bounded_and_cover_all_bucket_pairs_except_within_clique(spark):
    def build_pairs(tile):
        (left, right, pair_mask), ids = get_tile_pairs(tile), tile["id"].to_numpy()
        a, b = (
            ids[side[indices]]
            for side, indices in zip((left, right), np.nonzero(pair_mask), strict=True)
        )
        return pa.record_batch(
            {
                "a": np.minimum(a, b),
                "b": np.maximum(a, b),
                "rows": np.full(len(a), len(tile)),
            }
        )

    bucket = when(col("id") < 300, 0).when(col("id") < 400, 1).otherwise(2)
    entries_df = spark.range(403).withColumns(
        {"bucket": bucket, "clique": when(col("id") >= 50, 7)}
    )
    with with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        pairs_df = map_tiles(
            entries_df,
            ["bucket"],
            "id",
            build_pairs,
            "a long, b long, rows long",
            size=20,
            clique="clique",
        )
        pairs = collect_sorted_rows(pairs_df)
    hot_bucket_pairs = [(a, b) for a in range(50) for b in range(a + 1, 300)]
    assert [pair[:2] for pair in pairs] == [
        *hot_bucket_pairs,
        (400, 401),
        (400, 402),
        (401, 402),
    ]
    assert max(tile_size for *_, tile_size in pairs) < 70


def test_lookup_and_semi_joins_return_same_rows_with_and_without_broadcast(
    spark, request
):
    df = spark.range(100).withColumn(
        "key", when(col("id") > 0, least(col("id"), lit(3)))
    )
    lookup_df = spark.createDataFrame(
        [(None, "null"), (1, "rare"), (3, "hot"), (4, "unused")],
        "key long, label string",
    )
    for _ in ("broadcast", "shuffled"):
        labels = collect_sorted_rows(
            lookup_join(df, lookup_df, ["key"], spread_by=["id"]), "id", "label"
        )
        assert labels == list(enumerate([None, "rare", None, *["hot"] * 97]))
        assert [
            row[0] for row in collect_sorted_rows(semi_join(df, lookup_df, ["key"]))
        ] == [0, 1, *range(3, 100)]
        request.getfixturevalue("nothing_fits_broadcast")


def test_lookup_join_spreads_hot_key_when_table_is_too_large_to_broadcast(
    spark, planned_tasks, nothing_fits_broadcast
):
    df = spark.range(9000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(9000).select(
        col("id").cast("int").alias("key"), lit(True).alias("found")
    )
    partition_counts_df = (
        lookup_join(df, lookup_df, ["key"], spread_by=["id"])
        .where("found")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2250


def test_concurrent_jobs_overlap_inherit_job_tags_and_all_finish_before_error_is_raised(
    spark,
):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)
    counts = []

    def get_job_tags():
        start_barrier.wait()
        return sc.getJobTags()

    sc.addJobTag("nightly")
    try:
        assert all(
            "nightly" in tags
            for tags in run_concurrently(spark, get_job_tags, get_job_tags)
        )
    finally:
        sc.removeJobTag("nightly")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
