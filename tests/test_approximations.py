"""Test that approximate reports match brute-force results within their stated error bounds."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    format_string,
    lit,
    pmod,
    when,
)

from quotemill.analytics import queries, relations, sketches
from quotemill.analytics.sql import ALL_COMOVING_PAIRS
from quotemill.models.sql import CURRENT_ROWS
from tests.support import (
    BASE_DATE,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
    write_dataset,
)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dataset):
    samples = {}
    for row in run_sql(CURRENT_ROWS, any_dataset).to_pylist():
        for period in (str(row["load_date"]), str(row["load_date"])[:7], "all"):
            for metric in ("market_cap", "price_usd", "change_24h"):
                if row[metric] is not None:
                    samples.setdefault((period, metric), []).append(float(row[metric]))

    estimates = collect_sorted_rows(queries.approx_market_quantiles(spark, any_dataset))
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in sorted(samples) for pct in sketches.PERCENTILES
    ]
    for period, metric, pct, count, estimate in estimates:
        values = np.array(samples[period, metric])
        assert count == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * count + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * count - 1
    assert (
        np.diff(
            np.reshape([row[4] for row in estimates], (-1, len(sketches.PERCENTILES)))
        )
        >= 0
    ).all()


def assert_distinct_counts(estimates, quotes):
    assert [row[:2] for row in estimates] == sorted(
        Counter(load_date for load_date, _ in quotes).items()
    )
    for window_end, _, *counts in estimates:
        for estimate, days in zip(counts, (1, 7, 10_000), strict=True):
            window_start = window_end - timedelta(days=days - 1)
            exact = len(
                {
                    asset_id
                    for load_date, asset_id in quotes
                    if window_start <= load_date <= window_end
                }
                - {None}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_heavy_hitters(estimates, ids):
    exact = Counter(asset_id for asset_id in ids if asset_id is not None)
    total = exact.total()
    reported = [asset_id for asset_id, _, _ in estimates]
    assert len(reported) == len(set(reported)) and {
        asset_id for asset_id in exact if exact[asset_id] >= 0.005 * total
    } <= set(reported)
    for asset_id, estimate, total_rows in estimates:
        assert (
            exact[asset_id] >= 0.004 * total
            and abs(estimate - exact[asset_id]) <= 0.001 * total
            and total_rows == total
        )


def test_distinct_counts_and_heavy_hitters_are_within_error_bounds(spark, any_dataset):
    quotes = [
        tuple(row.values())
        for row in run_sql(
            "SELECT load_date, id FROM raw_assets", any_dataset
        ).to_pylist()
    ]
    assert_distinct_counts(
        collect_sorted_rows(queries.approx_distinct_assets(spark, any_dataset)), quotes
    )
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_busiest_assets(spark, any_dataset)),
        [asset_id for _, asset_id in quotes],
    )


@pytest.fixture(scope="module")
def crowded_feed(spark):
    """A feed with cardinality far above sketch capacity, and frequent IDs above and below the reporting threshold."""
    row_id = col("id")
    bucket = pmod(F.hash("id"), lit(10_000))
    asset_id = (
        when(bucket < 3000, "flood")
        .when(bucket < 3053, "busy")
        .when(bucket < 3091, "calm")
    )
    return spark.range(300_000).select(
        date_add(lit(BASE_DATE), (row_id % 5 * 2).cast("int")).alias("load_date"),
        asset_id.when(bucket < 9900, row_id.cast("string")).alias("id"),
    )


def test_finds_heavy_hitters_with_more_ids_than_counters(crowded_feed):
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_frequent_assets(crowded_feed)),
        crowded_feed.toArrow()["id"].to_pylist(),
    )


def test_saturated_sketches_stay_accurate_and_ignore_duplicates_and_order(
    lake, crowded_feed
):
    sketch_table = sketches.get_asset_sketch_table(lake)
    sketches.store_asset_sketches(crowded_feed, sketch_table)
    baseline = collect_sorted_rows(
        sketches.estimate_distinct_assets(sketch_table.read())
    )
    assert_distinct_counts(baseline, collect_sorted_rows(crowded_feed))

    recent_df = crowded_feed.filter(col("load_date") > day(3))
    sketches.store_asset_sketches(
        recent_df.union(recent_df).repartition(1), sketch_table
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            sketches.estimate_distinct_assets(sketch_table.read())
        )
    ] == [row[2:] for row in baseline]


def assert_finds_comoving_pairs(spark, data_dir):
    expected_pairs = [
        tuple(row.values()) for row in run_sql(ALL_COMOVING_PAIRS, data_dir).to_pylist()
    ]
    ground_truth = {pair[:3]: pair[3] for pair in expected_pairs}
    actual_pairs = collect_sorted_rows(queries.approx_comoving_pairs(spark, data_dir))
    assert (
        len({pair[:2] for pair in actual_pairs})
        == len(actual_pairs)
        >= 0.9 * len(ground_truth)
    )
    assert all(
        pair[3] == pytest.approx(ground_truth[pair[:3]], abs=1e-9)
        for pair in actual_pairs
    )
    return len(ground_truth)


def test_comoving_pairs(spark, any_dataset):
    assert_finds_comoving_pairs(spark, any_dataset)


@pytest.mark.parametrize("gaps", ["none", "staggered lives", "scattered days"])
def test_comoving_pairs_near_the_threshold_are_found_despite_gaps(
    spark, tmp_path, gaps
):
    rng, rows = np.random.default_rng(11), []
    for index in range(150):
        original = rng.normal(0, 4, 120)
        copy = 3 + 2 * (original + rng.normal(0, 1.1, 120))
        if gaps == "staggered lives":
            original[92:], copy[:30], original[3] = np.nan, np.nan, 500
        if gaps == "scattered days":
            copy[rng.random(120) < 0.3] = np.nan
        for asset_id, series in (
            (f"original-{index}", original),
            (f"copy-{index}", copy),
        ):
            observed_days = np.flatnonzero(~np.isnan(series)).tolist()
            rows += [
                make_snapshot(asset_id, day(n), change=f"{series[n]:.6f}")
                for n in observed_days
            ]
    rows += [
        make_snapshot(asset_id, day(n), change="0.1")
        for asset_id in ("peg", "other-peg")
        for n in range(120)
    ]
    assert (
        assert_finds_comoving_pairs(spark, write_dataset(tmp_path, asset_history=rows))
        > 100
    )


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize(
    ("oddity", "days"),
    [("every fourth day", 365), ("spikes in the gaps", 89), ("a common spike", 89)],
)
def test_finds_pairs_with_gaps_or_outliers_among_complete_series(
    spark, oddity, days, seed
):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, 4, (1500, days))
    originals = returns[:100]
    copies = returns[100:200]
    copies[:] = originals + rng.normal(0, 0.9, copies.shape)
    for original, copy in zip(originals, copies, strict=True):
        spike_days = rng.choice(days, 2, replace=False)
        if oddity == "every fourth day":
            copy[np.arange(days) % 4 != spike_days[0] % 4] = np.nan
        elif oddity == "spikes in the gaps":
            original[spike_days], copy[spike_days] = 150, np.nan
        else:
            copy[:] = rng.normal(0, 4, days)
            original[spike_days[0]] = copy[spike_days[0]] = 300
    asset_indices, offsets = np.nonzero(~np.isnan(returns))
    history = spark.createDataFrame(
        pa.table(
            {
                "n": asset_indices,
                "offset": offsets,
                "x": returns[asset_indices, offsets],
            }
        )
    ).select(
        format_string("a%04d", "n").alias("asset_id"),
        date_add(lit(day(0)), col("offset").cast("int")).alias("load_date"),
        col("x").cast("decimal(18,8)").alias("change_24h"),
        *[lit(1).alias(name) for name in ("load_datetime", "market_cap", "price_usd")],
    )
    pairs = relations.find_comoving_pairs(history, seed=seed).collect()
    correlations = {
        (int(a[1:]), int(b[1:])): correlation for a, b, _, correlation in pairs
    }
    assert sum((index, index + 100) in correlations for index in range(100)) >= 95
    for pair, correlation in correlations.items():
        pair_returns = returns[list(pair)]
        assert (
            0.95
            <= correlation
            == pytest.approx(
                np.corrcoef(pair_returns[:, ~np.isnan(pair_returns.sum(axis=0))])[0, 1]
            )
        )


def test_identical_series_spanning_multiple_tiles_yield_each_pair_once(spark):
    rows = [
        make_snapshot(f"copy-{index}", day(n), change=n * n % 17)
        for index in range(520)
        for n in range(60)
    ]
    pairs = relations.find_comoving_pairs(make_df(spark, "asset_history", rows))
    assert (
        pairs.agg(F.count("*"), count_distinct("asset_a", "asset_b")).first()
        == (520 * 519 // 2,) * 2
    )


def test_top_asset_correlations_match_with_and_without_broadcast(spark, monkeypatch):
    rows = [
        make_snapshot(f"a{n}", day(d), change=(n + 2) * d % 7, rank=40 * n)
        for n in range(4)
        for d in range(20)
    ]
    history = make_df(spark, "asset_history", rows)
    broadcast_rows = collect_sorted_rows(
        relations.compute_top_asset_correlations(history)
    )
    monkeypatch.setattr(relations, "fits_broadcast", lambda df: False)
    assert (
        len(broadcast_rows) == 3
        and collect_sorted_rows(relations.compute_top_asset_correlations(history))
        == broadcast_rows
    )
