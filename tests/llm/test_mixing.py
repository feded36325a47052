"""Test raking (iterative proportional fitting) by comparing expected and sampled token shares with their targets."""

import numpy as np
import pandas as pd
import pytest

from quotemill.llm import queries
from quotemill.llm.mixing import (
    sample_mixture,
    fit_mixture,
    rake,
    compute_tempered_targets,
    with_keyword_topics,
)
from tests.llm.support import DOCUMENTS_SCHEMA, make_df, make_documents_df
from tests.support import collect_sorted_rows

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def compute_token_shares(pdf, dimension, weight_col):
    token_counts = (
        (pdf.n_tokens * pdf[weight_col]).groupby(pdf[dimension].fillna("null")).sum()
    )
    return (token_counts / token_counts.sum()).to_dict()


@pytest.fixture(scope="module")
def skewed(spark):
    """Build profiles with correlated source, language and topic, so independent weighting would miss the targets."""
    rng, size = np.random.default_rng(1), 40_000
    source = rng.choice(["web", "books", "code"], size, p=[0.7, 0.2, 0.1])
    lang = np.where(rng.random(size) < np.where(source == "web", 0.5, 0.9), "en", "de")
    topic = np.where(rng.random(size) < np.where(lang == "en", 0.3, 0.7), "art", None)
    columns = {
        "source": source,
        "lang": lang,
        "topic": topic,
        "n_tokens": rng.integers(1, 200, size),
    }
    return spark.createDataFrame(pd.DataFrame({"doc_id": np.arange(size), **columns}))


def test_expected_and_sampled_marginals_match_all_targets(skewed):
    targets = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.7, "de": 0.3},
        "topic": {"art": 0.5},
    }
    result_pdf = sample_mixture(
        skewed, fit_mixture(skewed, targets, keep_share=0.3)
    ).toPandas()
    assert result_pdf.probability.between(0, 1).all()
    assert (result_pdf.n_tokens * result_pdf.probability).sum() == pytest.approx(
        0.3 * result_pdf.n_tokens.sum()
    )
    for dimension, expected in {**targets, "topic": {"art": 0.5, "null": 0.5}}.items():
        assert compute_token_shares(
            result_pdf, dimension, "probability"
        ) == pytest.approx(expected, abs=1e-5)
        assert compute_token_shares(result_pdf, dimension, "kept") == pytest.approx(
            expected, abs=0.015
        )


def test_fully_samples_scarce_source_skips_missing_and_drops_untargeted(skewed):
    mixture = fit_mixture(
        skewed, {"source": {"code": 0.5, "web": 0.3, "absent": 0.2}}, keep_share=0.5
    )
    result_pdf = sample_mixture(skewed, mixture).toPandas()
    sampling_rates = result_pdf.groupby("source").kept.mean()
    assert (sampling_rates["code"], sampling_rates["books"]) == (1, 0)
    assert (result_pdf.n_tokens * result_pdf.probability).sum() == pytest.approx(
        0.5 * result_pdf.n_tokens.sum()
    )
    assert collect_sorted_rows(
        sample_mixture(skewed.repartition(3), mixture), "doc_id", "kept"
    ) == list(zip(result_pdf.doc_id, result_pdf.kept))


def test_warns_on_conflicting_targets(skewed):
    correlated_df = skewed.withColumn("topic", skewed.lang)
    with pytest.warns(UserWarning, match="contradict"):
        assert (
            fit_mixture(
                correlated_df,
                {"lang": {"en": 0.8}, "topic": {"en": 0.2}},
                keep_share=0.1,
            ).miss
            > 0.5
        )


def test_raking_preserves_odds_ratio():
    cells = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    token_counts = np.array([400.0, 100, 100, 100])
    (row_log_weights, column_log_weights), _ = rake(
        cells, token_counts, [np.array([0.5, 0.5])] * 2, budget=60
    )
    assert token_counts * np.exp(
        row_log_weights[cells[0]] + column_log_weights[cells[1]]
    ) == pytest.approx([20, 10, 10, 20], rel=1e-4)


def test_tempered_targets_weight_every_value_with_tokens_including_null(spark):
    rows = [("a", 64), ("b", 16), ("c", 3), (None, 1), ("d", 0), ("e", None)]
    docs_df = spark.createDataFrame(rows, "source string, n_tokens long")
    weights = dict(compute_tempered_targets(docs_df, ["source"])["source"].collect())
    assert weights == pytest.approx({"a": 8, "b": 4, "c": 3**0.5, None: 1})


def test_many_small_sources_get_individual_target_shares(spark):
    rows = [(n, f"site{n}", "en", "art", 100 if n else 50_000) for n in range(1001)]
    result_df = queries.sample_balanced_mix(
        spark.createDataFrame(rows, PROFILES_SCHEMA)
    )
    scale_factor = 75_000 / (50_000**0.5 + 1000 * 100**0.5)
    expected = [scale_factor / row[-1] ** 0.5 for row in rows]
    assert [
        row[1] for row in collect_sorted_rows(result_df, "doc_id", "probability")
    ] == pytest.approx(expected, abs=1e-5)


def test_distributed_raking_matches_in_memory_probabilities(
    spark, request, monkeypatch
):
    sources = [None, "", *(f"site{n}" for n in range(148))]
    rows = [
        (n, sources[n // 3], ("en", "de", "fr")[n % 3], None, 10 + n * n)
        for n in range(450)
    ]
    docs_df = spark.createDataFrame(pd.DataFrame(rows), PROFILES_SCHEMA)
    targets = {
        **compute_tempered_targets(docs_df, ["source"]),
        "lang": {"en": 0.5, "de": 0.5},
    }

    def compute_probabilities():
        return [
            row[1]
            for row in collect_sorted_rows(
                sample_mixture(docs_df, fit_mixture(docs_df, targets, 0.1)),
                "doc_id",
                "probability",
            )
        ]

    in_memory_probabilities = compute_probabilities()
    assert min(in_memory_probabilities) == 0 and max(
        in_memory_probabilities
    ) == pytest.approx(1)
    request.getfixturevalue("nothing_fits_broadcast")
    monkeypatch.delattr("quotemill.llm.mixing.rake")
    assert compute_probabilities() == pytest.approx(in_memory_probabilities, abs=1e-9)


def test_raked_mixture_shares_are_proportional_to_sqrt_of_token_count(spark, generated):
    result_pdf = queries.raked_mixture(spark, generated).toPandas().assign(whole=1)
    assert (
        result_pdf.doc_id.is_unique
        and len(result_pdf) == 1000
        and 0.3 < result_pdf.kept.mean() < 0.7
    )
    for dimension in ("source", "lang"):
        sqrt_shares = {
            value: share**0.5
            for value, share in compute_token_shares(
                result_pdf, dimension, "whole"
            ).items()
        }
        expected = {
            value: sqrt_share / sum(sqrt_shares.values())
            for value, sqrt_share in sqrt_shares.items()
        }
        assert compute_token_shares(
            result_pdf, dimension, "probability"
        ) == pytest.approx(expected, abs=1e-3)


def test_assigns_topic_from_most_frequent_long_word_in_full_text(spark):
    texts = [
        None,
        "",
        "no long word",
        "harbour",
        "Harbour mountain",
        "mountain " * 50_000 + "harbour " * 50_001,
    ]
    profiles_df = with_keyword_topics(make_documents_df(spark, texts), topics=97)
    profiles = [
        row[1:]
        for row in collect_sorted_rows(profiles_df, "doc_id", "n_tokens", "topic")
    ]
    harbour_topic = profiles[3][1]
    assert harbour_topic and profiles == [
        (0, None),
        (0, None),
        (3, None),
        (1, harbour_topic),
        (2, harbour_topic),
        (100_001, harbour_topic),
    ]


def test_assigns_probability_to_null_and_duplicate_rows(spark):
    rows = [(None, None, None, None, None)] * 2 + [
        (1, "some words", None, None, None)
    ] * 2
    result_df = queries.sample_balanced_mix(
        with_keyword_topics(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    result_rows = collect_sorted_rows(result_df, "doc_id", "probability", "kept")
    assert [row[1] for row in result_rows] == pytest.approx([0.5] * 4) and len(
        set(result_rows)
    ) == 2
