"""Test reports against hand-calculated results on per-test synthetic data, including many boundary cases."""

import random
from datetime import date
from decimal import Decimal

import pytest

from quotemill.analytics import (
    assets,
    indices,
    intraday,
    lineage,
    market,
    queries,
    relations,
)
from quotemill.functions.times import HOUR_MS
from quotemill.learning.queries import learned_quote_anomalies
from quotemill.sources.lake import Lake
from tests.support import (
    BASE_DATE,
    MIDNIGHT_MS,
    EXTREME_TIMESTAMP_QUOTES,
    day,
    make_df,
    make_quote,
    collect_sorted_rows,
    make_snapshot,
    write_dataset,
)


def history(spark, rows):
    return make_df(spark, "asset_history", rows)


def raw(spark, rows):
    return make_df(spark, "raw_assets", rows)


def test_lineage_follows_long_rename_chain_and_ignores_blank_labels(spark):
    asset_ids = [f"id-{i:02}" for i in random.Random(4).sample(range(40), 40)]
    rows = [
        make_snapshot(asset_id, day(n), name=f"NAME {n}")
        for n, asset_id in enumerate(asset_ids)
    ]
    rows += [
        make_snapshot(asset_id, day(n + 1), name=f" Name {n + 1}")
        for n, asset_id in enumerate(asset_ids)
    ]
    rows += [
        make_snapshot(asset_id, day(5), symbol=" ")
        for asset_id in (asset_ids[0], "loner")
    ]
    expected = [
        (asset_id, "id-00", 40, BASE_DATE) for asset_id in sorted(asset_ids)
    ] + [("loner", "loner", 1, day(5))]
    assert (
        collect_sorted_rows(lineage.resolve_asset_lineages(history(spark, rows)))
        == expected
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    prices = ["0.3", "0.1", "0.3", "0.9", "0.3"]
    result = assets.compute_max_drawdown(
        history(
            spark, [make_snapshot("a", day(n), price) for n, price in enumerate(prices)]
        )
    )
    assert collect_sorted_rows(result) == [
        ("a", pytest.approx(200 / 3), BASE_DATE, day(1), day(2))
    ]


def test_return_exactly_one_point_from_reported_change_is_within_tolerance(spark):
    observations = [("0.3", None), ("0.333", "10"), ("0.36963", "9.99999999")]
    rows = [
        make_snapshot("a", day(n), price, change=change)
        for n, (price, change) in enumerate(observations)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            assets.compute_daily_returns(history(spark, rows))
        )
    ] == [None, False, True]


def test_excess_weight_is_redistributed_until_all_weights_are_within_cap(spark):
    rows = [make_snapshot(f"a{n:02}", cap=2**n) for n in range(12)]
    rows += [make_snapshot(asset_id, day(1), cap=ord(asset_id)) for asset_id in "ab"]
    weights = [
        row[-1]
        for row in collect_sorted_rows(
            indices.compute_capped_weights(history(spark, rows))
        )
    ]
    assert weights == pytest.approx([0.1 / 7, 0.2 / 7, 0.4 / 7] + [0.1] * 9 + [0.5] * 2)


def test_equal_market_caps_show_no_concentration(spark):
    result = market.compute_concentration(
        history(spark, [make_snapshot(f"a{n}") for n in range(20)])
    )
    assert collect_sorted_rows(result) == [
        (BASE_DATE, 20, pytest.approx(0.05), 0, pytest.approx(0.5), 18)
    ]


def test_btc_quote_is_valid_for_exactly_one_hour_regardless_of_asset_id(spark):
    rows = [make_quote(None, "4", symbol="BTC", ms=10)] + [
        make_quote("a", ms=ms) for ms in (9, 10, HOUR_MS + 10, HOUR_MS + 11)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(intraday.convert_prices_to_btc(raw(spark, rows)))
    ] == [None, 0.25, 0.25, None]


def test_brief_intra_hour_price_change_ends_stale_price_run(spark):
    offsets_ms = [0, 6 * HOUR_MS + 1, 6 * HOUR_MS + 3, 12 * HOUR_MS]
    rows = [
        make_quote(asset_id, ms=ms)
        for asset_id in ("frozen", "moved")
        for ms in offsets_ms
    ]
    rows += [
        make_quote("moved", "2", ms=6 * HOUR_MS + 2),
        make_quote("frozen", "n/a", ms=6 * HOUR_MS + 2),
    ]
    assert collect_sorted_rows(intraday.find_stale_price_runs(raw(spark, rows))) == [
        ("frozen", MIDNIGHT_MS, MIDNIGHT_MS + offsets_ms[-1], 1, 4)
    ]


def test_outlier_must_strictly_exceed_both_thresholds(spark):
    prices_by_asset = {
        "beyond": ["10", "10", "12.00000001"],
        "at-a-fifth": ["10", "10", "12"],
        "at-ten-deviations": ["9", "10", "20"],
        "too-few": ["1", "100"],
    }
    rows = [
        make_quote(asset_id, price, ms=n)
        for asset_id, prices in prices_by_asset.items()
        for n, price in enumerate(prices)
    ]
    outliers = collect_sorted_rows(intraday.find_price_outliers(raw(spark, rows * 2)))
    assert outliers == [("beyond", MIDNIGHT_MS + 2, Decimal("12.00000001"), 10, 0)]


def test_return_tolerance_is_independent_of_price_magnitude(spark):
    observations = [
        (exponent, n, price * 10**exponent)
        for exponent in range(18)
        for n, price in enumerate([100, 107])
    ]
    rows = [
        make_snapshot(f"a{exponent:02}", day(n), price, change=6)
        for exponent, n, price in observations
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            assets.compute_daily_returns(history(spark, rows))
        )
    ] == [None, False] * 18


def test_reports_handle_extreme_int64_timestamps(spark, lake, tmp_path, monkeypatch):
    in_range_quotes = [
        make_quote("a", price, ms=hour * HOUR_MS)
        for hour, price in ((0, "1"), (6, "1"), (18, "5"))
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_assets=in_range_quotes + EXTREME_TIMESTAMP_QUOTES,
        asset_history=[make_snapshot("a", day(-1))],
    )
    monkeypatch.setattr(Lake, "scratch", lambda session: lake)
    assert collect_sorted_rows(queries.time_weighted_prices(spark, data_dir)) == [
        ("a", BASE_DATE, 3, 24 * HOUR_MS, 2)
    ]
    quarantined = collect_sorted_rows(
        lake.untimely_quotes("time_weighted_prices").read(), "api_timestamp", "reason"
    )
    assert quarantined == [
        (row["api_timestamp"], "time_out_of_range") for row in EXTREME_TIMESTAMP_QUOTES
    ]
    assert collect_sorted_rows(
        queries.price_outliers(spark, data_dir), "price_usd"
    ) == [(5,)]
    assert collect_sorted_rows(
        queries.frozen_price_runs(spark, data_dir), "first_timestamp", "tick_count"
    ) == [(-(2**63), 3)]
    assert len(collect_sorted_rows(queries.prices_in_btc(spark, data_dir))) == 6
    assert len(collect_sorted_rows(learned_quote_anomalies(spark, data_dir))) == 6


def test_trailing_performance_uses_as_of_prices_and_earliest_all_time_high_date(spark):
    prices = {-40: 200, -31: 50, -20: 200, -7: 80, -6: 90, 0: 100}
    rows = [
        make_snapshot("a", day(offset), price) for offset, price in prices.items()
    ] + [make_snapshot("delisted", day(-1))]
    assert collect_sorted_rows(
        assets.compute_trailing_performance(history(spark, rows))
    ) == [("a", 100, 25, 100, None, 200, day(-40), 50)]


def test_rolling_windows_count_calendar_days_not_rows(spark):
    observations = {-30: (1000, 50), -29: (1, 1), -7: (2, None), -6: (3, 3), 0: (6, 5)}
    rows = [
        make_snapshot("a", day(offset), price, change=change)
        for offset, (price, change) in observations.items()
    ]
    stats = collect_sorted_rows(assets.compute_rolling_stats(history(spark, rows)))
    assert stats[0][2:] == (1000, 1000, 1, 1000, 1000, None) and stats[-1][2:] == (
        4.5,
        3,
        4,
        1,
        6,
        2,
    )


def test_weekly_candle_starts_on_monday_and_can_span_two_months(spark):
    sunday = date(2024, 1, 28)
    monday = date(2024, 1, 29)
    month_start = date(2024, 2, 1)
    observations = {
        sunday: (5, 1),
        monday: (3, None),
        date(2024, 1, 31): (9, 4),
        month_start: (2, 7),
    }
    rows = [
        make_snapshot("a", load_date, price, cap=10 * price, rank=rank)
        for load_date, (price, rank) in observations.items()
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            assets.build_period_candles(history(spark, rows))
        )
    ] == [
        ("month", date(2024, 1, 1), 5, 9, 3, 9, 90, 1, 3),
        ("month", month_start, 2, 2, 2, 2, 20, 7, 1),
        ("week", date(2024, 1, 22), 5, 5, 5, 5, 50, 1, 1),
        ("week", monday, 3, 9, 2, 2, 20, 4, 3),
    ]


def test_streak_ends_on_date_gap_zero_change_or_null_change(spark):
    changes = {
        0: 1,
        1: 2,
        2: 3,
        4: 1,
        5: 1,
        6: 0,
        7: -1,
        8: -1,
        9: None,
        10: -1,
        11: -2,
        12: -4,
    }
    rows = [
        make_snapshot("a", day(offset), change=change)
        for offset, change in changes.items()
    ]
    assert collect_sorted_rows(assets.find_movement_streaks(history(spark, rows))) == [
        ("a", BASE_DATE, day(2), "up", 3, 6, False),
        ("a", day(10), day(12), "down", 3, -7, True),
    ]


def test_emas_start_at_first_price_and_apply_smoothing_factor(spark):
    rows = [
        make_snapshot("a", day(3 * n), price) for n, price in enumerate([100, 451, 438])
    ]
    first, second, third = (
        row[2:]
        for row in collect_sorted_rows(
            assets.compute_trend_indicators(history(spark, rows))
        )
    )
    assert first == (100, 100, None) and second == pytest.approx((154, 126, 100))
    assert third == pytest.approx((154 + 568 / 13, 126 + 624 / 27, 100 * 351 / 365))


def test_beta_uses_largest_asset_with_benchmark_symbol(spark):
    changes_by_asset = {
        "btc": [1, 2, 3],
        "copycat": [9, 0, 9],
        "flat": [4, 4, 4],
        "inverse": [5, 3, 1],
        "loose": [1, 3, 2],
    }
    rows = [
        make_snapshot(
            asset_id,
            day(n),
            cap=9 if asset_id == "btc" else 1,
            change=change,
            symbol="BTC" if asset_id < "d" else "X",
        )
        for asset_id, changes in changes_by_asset.items()
        for n, change in enumerate(changes)
    ]
    betas = [
        row[2:]
        for row in collect_sorted_rows(
            relations.compute_betas(history(spark, rows), min_days=3)
        )
    ]
    assert betas == [
        pytest.approx(pair)
        for pair in [(1, 1), (0, 0), (0, None), (-2, -1), (0.5, 0.5)]
    ]


def test_cohort_retention_counts_assets_returning_after_empty_week(spark):
    rows = [
        make_snapshot(asset_id, day(offset))
        for asset_id, offset in [("a", 0), ("b", 4), ("a", 14), ("c", 5), ("c", 5)]
    ]
    assert collect_sorted_rows(
        market.compute_cohort_retention(history(spark, rows))
    ) == [
        (day(-2), 0, 2, 2, 1),
        (day(-2), 1, 2, 0, 0),
        (day(-2), 2, 2, 1, 0.5),
        (day(5), 0, 1, 1, 1),
        (day(5), 1, 1, 0, 0),
    ]


def test_rank_changes_compare_consecutive_snapshots_and_include_entries_and_exits(
    spark,
):
    ranks = {
        "drops": (10, 11),
        "stays": (11, 50),
        "leaves": (101, None),
        "enters": (None, 51),
    }
    rows = [
        make_snapshot(asset_id, day(5 * n), rank=rank)
        for asset_id in ranks
        for n, rank in enumerate(ranks[asset_id])
        if rank
    ]
    assert collect_sorted_rows(
        market.find_rank_category_changes(history(spark, rows))
    ) == [
        ("drops", day(5), BASE_DATE, "Top_10", "Top_50", 10, 11),
        ("enters", day(5), BASE_DATE, "Absent", "Top_100", None, 51),
        ("leaves", day(5), BASE_DATE, "Other", "Absent", 101, None),
    ]


def test_time_weighted_price_weights_each_tick_until_next_tick_or_midnight(spark):
    rows = [
        make_quote("a", price, ms=hour * HOUR_MS)
        for hour, price in [(12, "1"), (12, "2"), (21, "10"), (47, "7")]
    ]
    assert collect_sorted_rows(intraday.time_weighted_prices(raw(spark, rows))) == [
        ("a", BASE_DATE, 2, 12 * HOUR_MS, (9 * 2 + 3 * 10) / 12),
        ("a", day(1), 1, HOUR_MS, 7),
    ]


def test_total_cap_change_is_attributed_to_price_supply_listings_and_delistings(spark):
    rows = [
        make_snapshot("a", BASE_DATE, 2, 800),
        make_snapshot("gone", BASE_DATE, 1, 200),
    ]
    rows += [make_snapshot("a", day(1), 3, 1250), make_snapshot("new", day(1), 1, 100)]
    ((load_date, total_cap, *attribution),) = collect_sorted_rows(
        indices.compute_cap_attribution(history(spark, rows))
    )
    assert (load_date, total_cap) == (day(1), 1350) and attribution == pytest.approx(
        [35, 40, 5, 10, -20]
    )
