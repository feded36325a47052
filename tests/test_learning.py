"""Validate fitted models against NumPy reference results on the full dataset, or by their accuracy on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from quotemill.learning import anomalies, factors, forecasts, queries, segments
from quotemill.models.sql import CURRENT_ROWS
from quotemill.sources import dataset
from tests.support import (
    day,
    make_df,
    make_quote,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
)

EXAMPLES_SQL = f"""
    WITH moves AS (FROM ({CURRENT_ROWS}) WHERE change_24h IS NOT NULL)
    SELECT today.asset_id, today.load_date, abs(today.change_24h)::DOUBLE AS move,
        avg(abs(past.change_24h)) FILTER (today.load_date - past.load_date < 7) AS week,
        avg(abs(past.change_24h)) AS month, next.change_24h::DOUBLE AS next_change,
        next.load_date > (SELECT max(load_date) - 14 FROM asset_history) AS held_out
    FROM moves today
    JOIN moves next ON next.asset_id = today.asset_id AND next.load_date = today.load_date + 1
    JOIN moves past ON past.asset_id = today.asset_id AND today.load_date - past.load_date BETWEEN 0 AND 29
    GROUP BY ALL ORDER BY 1, 2"""

KEY_COLUMNS = ["asset_id", "load_date"]


def load_train_test_split(data_dir):
    examples = run_sql(EXAMPLES_SQL, data_dir).to_pandas()
    return examples[~examples.held_out], examples[examples.held_out].reset_index(
        drop=True
    )


def to_sorted_pandas(df):
    return (
        df.toArrow().sort_by([(name, "ascending") for name in KEY_COLUMNS]).to_pandas()
    )


def build_design_matrix(examples):
    return np.c_[np.ones(len(examples)), examples[["move", "week", "month"]]]


def fit_least_squares(examples):
    return np.linalg.lstsq(build_design_matrix(examples), examples.next_change.abs())[0]


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def make_history_df(spark, **changes):
    rows = [
        make_snapshot(asset_id, day(n), change=value)
        for asset_id, series in changes.items()
        for n, value in enumerate(series)
    ]
    return make_df(spark, "asset_history", rows)


def test_factors_match_leading_eigenvectors(spark, any_dataset):
    result = queries.market_factors(spark, any_dataset).toArrow().to_pandas()
    current_rows = run_sql(
        f"SELECT * REPLACE (change_24h::DOUBLE AS change_24h) FROM ({CURRENT_ROWS})",
        any_dataset,
    )
    changes = (
        current_rows.to_pandas()
        .pivot(index="asset_id", columns="load_date", values="change_24h")
        .fillna(0)
        .to_numpy()
    )
    assert len(result) == 3 * changes.shape[1]
    if len(result):
        gram = changes.T @ changes
        scores = result.pivot(
            index="load_date", columns="factor", values="score"
        ).to_numpy()
        eigenvalues = np.linalg.svd(changes, compute_uv=False)[:3] ** 2
        assert np.allclose(
            result.groupby("factor").explained_share.first(),
            eigenvalues / (changes**2).sum(),
        )
        assert np.allclose(scores.T @ scores, np.eye(3)) and np.allclose(
            gram @ scores, scores * eigenvalues, atol=1e-6
        )


def test_factor_count_is_capped_by_date_count_and_zero_without_changes(spark):
    assert collect_sorted_rows(
        factors.compute_market_factors(make_history_df(spark, a=[3, 4])), "factor"
    ) == [(1,), (1,), (2,), (2,)]
    assert factors.compute_market_factors(
        make_history_df(spark, a=[0, None, 0])
    ).isEmpty()


def test_cluster_features_match_sql_and_clusters_have_low_inertia(spark, any_dataset):
    feature_cols = ["mean_change", "volatility", "log_market_cap"]
    expected = run_sql(
        f"""SELECT asset_id, avg(change_24h), stddev_samp(change_24h), ln(avg(market_cap)) FROM ({CURRENT_ROWS})
        WHERE change_24h IS NOT NULL AND market_cap > 0 GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""",
        any_dataset,
    ).to_pandas()
    result = (
        queries.asset_behaviour_clusters(spark, any_dataset)
        .toArrow()
        .sort_by("asset_id")
        .to_pandas()
    )
    assert list(result.asset_id) == list(expected.asset_id) and np.allclose(
        result[feature_cols], expected.iloc[:, 1:]
    )
    assert result.cluster_id.between(0, 4).all()
    if len(result) >= 100:
        standardized = (result[feature_cols] - result[feature_cols].mean()) / result[
            feature_cols
        ].std(ddof=0)
        centroids = standardized.groupby(result.cluster_id).mean()
        squared_distances = (
            (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (
            centroids.index[squared_distances.argmin(axis=1)] == result.cluster_id
        ).mean() >= 0.9
        assert (
            (standardized.to_numpy() - centroids.loc[result.cluster_id].to_numpy()) ** 2
        ).sum() <= 0.55 * standardized.size


@pytest.mark.parametrize(("change", "together"), [(0.1, True), (0.2, False)])
def test_clustering_handles_fewer_assets_than_clusters_and_constant_features(
    spark, change, together
):
    profiles_df = segments.build_behaviour_profiles(
        make_history_df(spark, a=[0.1] * 20, b=[change] * 23, too_young=[1] * 19)
    )
    (_, cluster_a), (_, cluster_b) = collect_sorted_rows(
        segments.segment_assets(profiles_df), "asset_id", "cluster_id"
    )
    assert (cluster_a == cluster_b) is together


def test_move_forecast_matches_least_squares_fit(spark, any_dataset, tmp_path):
    training, held_out = load_train_test_split(any_dataset)
    result = to_sorted_pandas(
        queries.volatility_forecast(spark, any_dataset, str(tmp_path / "model"))
    )
    assert result[KEY_COLUMNS].equals(held_out[KEY_COLUMNS])
    if len(result):
        coefficients = fit_least_squares(training)
        assert np.allclose(result.actual_move.astype(float), held_out.next_change.abs())
        assert np.allclose(
            result.forecast_move,
            build_design_matrix(held_out) @ coefficients,
            rtol=1e-9,
        )
        loaded_model = forecasts.LinearModel.load(spark, str(tmp_path / "model"))
        assert np.allclose(
            [loaded_model.intercept, *loaded_model.weights.values()], coefficients
        )


@pytest.mark.parametrize(
    "changes",
    [
        {"constant": [0.1, -0.1] * 30},
        {"no_training": [1, 5, 2, 7, 3]},
        {
            asset_id: [(seed * n * n + n) % 11 for n in range(22)]
            for seed, asset_id in enumerate(["week", "equals", "month"])
        },
    ],
)
def test_forecast_is_null_when_design_matrix_is_rank_deficient(spark, changes):
    examples_df = forecasts.build_move_examples(make_history_df(spark, **changes))
    model = forecasts.fit_move_size_model(examples_df.where(~col("held_out")))
    assert set(
        collect_sorted_rows(examples_df.where("held_out"), model.response())
    ) == {(None,)}


def test_every_held_out_example_gets_a_probability(spark, any_dataset):
    _, held_out = load_train_test_split(any_dataset)
    result = to_sorted_pandas(queries.strong_move_model(spark, any_dataset))
    assert (
        result[KEY_COLUMNS].equals(held_out[KEY_COLUMNS])
        and result.probability.between(0, 1).all()
    )
    assert list(result.is_strong) == list(
        (held_out.next_change > 10) | (held_out.next_change <= -10)
    )


def test_strong_move_model_beats_baselines_and_reproduces_scores_after_reload(
    spark, generated, tmp_path
):
    training, held_out = load_train_test_split(generated)
    result = to_sorted_pandas(
        queries.strong_move_model(spark, generated, str(tmp_path / "model"))
    )
    base_rate = ((training.next_change > 10) | (training.next_change <= -10)).mean()
    assert compute_roc_auc(result.probability, result.is_strong) >= compute_roc_auc(
        held_out.move, result.is_strong
    )
    assert ((result.probability - result.is_strong) ** 2).mean() <= (
        (base_rate - result.is_strong) ** 2
    ).mean()

    as_of_date = result.load_date.max() - timedelta(days=5)
    features_df = forecasts.build_move_features(
        dataset.history(spark, generated).where(col("load_date") <= as_of_date)
    )
    loaded_model = forecasts.LinearModel.load(spark, str(tmp_path / "model"))
    rescored_df = forecasts.with_strong_move_probability(
        features_df.where(col("load_date") == as_of_date), loaded_model
    )
    merged = result.merge(to_sorted_pandas(rescored_df), on=KEY_COLUMNS)
    assert len(merged) > 50 and np.allclose(merged.probability_x, merged.probability_y)


def test_probability_is_small_and_constant_without_strong_moves(spark):
    examples_df = forecasts.build_move_examples(
        make_history_df(spark, a=[1, -2, 3] * 20)
    )
    scored_df = forecasts.with_strong_move_probability(
        examples_df, forecasts.fit_strong_move_model(examples_df)
    )
    ((probability,),) = set(collect_sorted_rows(scored_df, "probability"))
    assert 0 < probability < 0.02


def test_outlook_scores_latest_date_with_model_trained_on_all_examples(
    spark, any_dataset
):
    latest_features = run_sql(
        f"""SELECT asset_id, max(load_date) AS load_date, avg(size) FILTER (age = 0) AS move,
            avg(size) FILTER (age < 7) AS week, avg(size) FILTER (age < 30) AS month
        FROM (SELECT *, abs(change_24h) AS size, max(load_date) OVER () - load_date AS age FROM ({CURRENT_ROWS}))
        GROUP BY 1 HAVING move IS NOT NULL ORDER BY 1""",
        any_dataset,
    ).to_pandas()
    result = to_sorted_pandas(queries.next_day_outlook(spark, any_dataset))
    assert (
        result[KEY_COLUMNS].equals(latest_features[KEY_COLUMNS])
        and result.strong_move_probability.between(0, 1).all()
    )
    if len(result):
        assert np.allclose(
            result.forecast_move,
            build_design_matrix(latest_features)
            @ fit_least_squares(pd.concat(load_train_test_split(any_dataset))),
        )


def test_every_raw_quote_is_scored(spark, any_dataset):
    scored = queries.learned_quote_anomalies(spark, any_dataset).toArrow().to_pandas()
    assert scored.copies.sum() == run_sql("FROM raw_assets", any_dataset).num_rows
    assert np.isfinite(scored.anomaly_score).all() and scored.is_anomaly.equals(
        scored.main_signal.notna()
    )


def test_model_trained_on_earlier_quotes_detects_and_labels_injected_anomalies(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    base_prices = {f"a{i}": 10 ** rng.uniform(-3, 4) for i in range(40)}

    def make_synthetic_quote(
        asset_id, hour, price=1.0, cap=1.0, supply=1.0, volume=1.0, change=0.0
    ):
        price_usd = base_prices[asset_id] * np.exp(rng.normal(0, 0.01)) * price
        supply_units = 1e9 * supply
        volume_usd = price_usd * supply_units * np.exp(rng.normal(-3, 0.5)) * volume
        values = [
            f"{value:.8f}"
            for value in (
                price_usd,
                price_usd * supply_units * cap,
                rng.normal(0, 1) + change,
            )
        ]
        return make_quote(
            asset_id,
            *values,
            ms=hour * 3_600_000,
            supply=f"{supply_units:.0f}",
            volumeusd24hr=f"{volume_usd:.2f}",
        )

    past_rows = [
        make_snapshot(
            asset_id,
            day(-n),
            f"{base_price:.8f}",
            f"{base_price * 1e9:.2f}",
            f"{rng.normal(0, 3):.4f}",
        )
        for asset_id, base_price in base_prices.items()
        for n in range(1, 30)
    ]
    history_df = make_df(spark, "asset_history", past_rows)
    train_quotes = [
        make_synthetic_quote(asset_id, hour)
        for asset_id in base_prices
        for hour in range(24)
    ] + [make_synthetic_quote("a0", 1, cap=1e6)]
    anomalies.NormalQuotes.fit(
        anomalies.compute_quote_signals(
            make_df(spark, "raw_assets", train_quotes), history_df
        )
    ).save(spark, str(tmp_path / "model"))

    injected_anomalies = {
        ("a1", "price_spike"): {"price": 1.5},
        ("a2", "cap_mismatch"): {"cap": 1.3},
        ("a3", "supply_shift"): {"supply": 2.0},
        ("a4", "turnover"): {"volume": 5000.0},
        ("a5", "change_spike"): {"change": 40.0},
    }
    test_quotes = [
        make_synthetic_quote(asset_id, hour)
        for asset_id in base_prices
        for hour in range(24, 47)
    ]
    test_quotes += [
        make_synthetic_quote(asset_id, 47, **overrides)
        for (asset_id, _), overrides in injected_anomalies.items()
    ] + [make_quote("a6", "n/a")]
    signals_df = anomalies.compute_quote_signals(
        make_df(spark, "raw_assets", test_quotes), history_df
    )
    scored_df = anomalies.NormalQuotes.load(spark, str(tmp_path / "model")).score(
        signals_df
    )
    detected = dict(
        collect_sorted_rows(scored_df.where("is_anomaly"), "asset_id", "main_signal")
    )
    assert detected.pop("a1") in ("price_spike", "price_drift")
    assert detected == dict(list(injected_anomalies)[1:]) | {"a6": "unusable_values"}
    assert scored_df.where("is_anomaly").count() == 6


def test_stale_price_is_flagged_unless_pegged_and_signals_have_no_lookahead(spark):
    rng = np.random.default_rng(3)
    volatilities = {"frozen": 3, "pegged": 0.02, **{f"a{i}": 3 for i in range(5)}}
    changes = {
        asset_id: rng.normal(0, stddev, 29).round(4)
        for asset_id, stddev in volatilities.items()
    }
    past_rows = [
        make_snapshot(asset_id, day(-n), change=change)
        for asset_id in volatilities
        for n, change in enumerate(changes[asset_id], 1)
    ]
    future_rows = [
        make_snapshot(asset_id, day(n), price=50, change=90)
        for asset_id in volatilities
        for n in (1, 9)
    ]

    def make_price(asset_id, hour):
        return (
            "1"
            if asset_id == "pegged" or (asset_id == "frozen" and 18 <= hour <= 30)
            else f"{rng.normal(1, 0.01):.8f}"
        )

    quotes = [
        make_quote(asset_id, make_price(asset_id, hour), ms=hour * 3_600_000)
        for asset_id in volatilities
        for hour in range(0, 48, 2)
    ]
    raw_df = make_df(spark, "raw_assets", quotes)
    signals_df = anomalies.compute_quote_signals(
        raw_df, make_df(spark, "asset_history", past_rows)
    )
    flagged_df = (
        anomalies.NormalQuotes.fit(signals_df).score(signals_df).where("is_anomaly")
    )
    assert (
        collect_sorted_rows(flagged_df, "asset_id", "main_signal")
        == [("frozen", "frozen_price")] * 7
    )
    assert collect_sorted_rows(
        anomalies.compute_quote_signals(
            raw_df, make_df(spark, "asset_history", past_rows + future_rows)
        )
    ) == collect_sorted_rows(signals_df)
