"""Test near-duplicate text detection against an all-pairs comparison."""

import random

import numpy as np
import pytest

from quotemill.llm import queries, sql
from quotemill.llm.shingles import MinMaxHashing, intersection_sizes, shingle_set
from quotemill.llm.text_duplicates import (
    SimilarityConfig,
    drop_text_duplicates,
    text_duplicates,
)
from quotemill.operators.tiles import get_tile_pairs, map_tiles
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_equals_sql,
    make_document,
    make_df,
    generate_random_words,
    write_table,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def planted():
    """Documents with exact duplicates, near-threshold edits, a chain, a shared passage, threshold ties and edge cases."""
    rng, original, passage, long_text = random.Random(1), *(
        generate_random_words(n, n) for n in (150, 80, 400)
    )

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    texts = [original] * 40 + [
        replace_random_words(original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [long_text[start : start + 104] for start in range(0, 290, 7)]
    texts += [
        passage + generate_random_words(rng.randint(4, 30), f"tail {n}")
        for n in range(80)
    ]
    for seed in range(40):
        words = generate_random_words(104, f"tie {seed}")
        texts += [words, words[: 88 + seed % 2]]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\x0bTWO ",
        "one two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 9,
    ]
    texts = [*map(" ".join, texts), *edge_cases, "x x x x x"]
    rng.shuffle(texts)
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, -5)]


def test_minmax_dedup_matches_sql_on_generated_documents(spark, generated):
    assert_equals_sql(
        queries.minmax_dedup(spark, generated),
        sql.TEXT_DUPLICATES,
        generated,
        "documents",
    )


def test_finds_all_duplicates_with_small_blocks_and_salted_joins(
    spark, planted, tmp_path, nothing_fits_broadcast
):
    result = text_duplicates(
        make_df(spark, DOCUMENTS_SCHEMA, planted), SimilarityConfig(0.85, block_size=8)
    ).drop("n_rows")
    assert_equals_sql(
        result,
        sql.TEXT_DUPLICATES,
        write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, planted),
        "documents",
    )


def generate_templated_documents(template_length, suffix_lengths):
    template = generate_random_words(template_length, f"template {template_length}")
    return [
        template + generate_random_words(size, f"tail {template_length} {n}")
        for n, size in enumerate(suffix_lengths)
    ]


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_count = spark.sparkContext.accumulator(0)

    def map_tiles_spy(entries, keys, member, compare, *args, **kwargs):
        def count_and_compare(tile):
            pair_count.add(int(get_tile_pairs(tile)[2].sum()))
            return compare(tile)

        return map_tiles(entries, keys, member, count_and_compare, *args, **kwargs)

    monkeypatch.setattr("quotemill.llm.text_duplicates.map_tiles", map_tiles_spy)
    texts = [
        words + edit
        for words in generate_templated_documents(104, [14, 20, 30] * 100)
        for edit in ([], ["edited"])
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
    )
    result = text_duplicates(docs, SimilarityConfig(0.8, block_size=64))
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(len(texts))
    ]
    assert pair_count.value < 10 * len(texts)


def test_overlap_bounds_are_inclusive(spark, tmp_path):
    """At threshold 0.85, two texts sharing 34 shingles match with 3 extra shingles each, or with 0 and 6."""
    texts = generate_templated_documents(
        38, [3, 3, *[4, 5, 6, 7] * 15]
    ) + generate_templated_documents(72, [0, 12, *[13, 14] * 30])
    rows = [
        make_document(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]
    result = text_duplicates(
        make_df(spark, DOCUMENTS_SCHEMA, rows), SimilarityConfig(0.85, block_size=4)
    ).drop("n_rows")
    assert collect_sorted_rows(result.filter("NOT kept"), "doc_id", "component_id") == [
        (1, 0),
        (63, 62),
    ]
    assert_equals_sql(
        result,
        sql.TEXT_DUPLICATES,
        write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows),
        "documents",
    )


def test_dedup_keeps_one_row_per_group_and_compares_long_texts_in_full(spark):
    prefix, suffix_a, suffix_b = (
        " ".join(generate_random_words(40_000, seed)) for seed in range(3)
    )
    rows = [
        (1, f"{prefix} {suffix_a}"),
        (2, f"{prefix} {suffix_b}"),
        (3, f"{prefix} {suffix_a} more"),
    ]
    rows += [
        (4, "twice"),
        (4, "twice"),
        (5, "twice"),
        (5, "twice"),
        (6, None),
        (6, "has text"),
        (None, "twice"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    deduped_df = drop_text_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "twice"),
        *rows[:2],
        (4, "twice"),
        (6, "has text"),
    ]


def test_minmax_signatures_are_unbiased_with_lower_variance_than_minhash():
    words = generate_random_words(12, 1)
    shingles_a, shingles_b = (
        shingle_set(" ".join(part).encode(), 5) for part in (words[:10], words[2:])
    )
    hashers = [MinMaxHashing.sized_for(0.5, 0.01, seed) for seed in range(6000)]
    agreement = np.array(
        [
            hasher.signature(shingles_a) == hasher.signature(shingles_b)
            for hasher in hashers
        ]
    )
    assert agreement.shape[1] == 2 * len(hashers[0].multipliers)
    assert agreement.mean() == pytest.approx(4 / 8, abs=0.01)
    assert agreement.mean(axis=1).var() < 0.95 * 0.5 * 0.5 / agreement.shape[1]


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(9000, size=size, dtype=np.uint64))
        for size in (1, 5000, 7000, 300, 6000)
    ]
    expected = [
        [len(np.intersect1d(sets[a], sets[b])) for b in (2, 3, 4)] for a in (0, 1)
    ]
    assert (
        intersection_sizes(sets, np.array([0, 1]), np.array([2, 3, 4])).tolist()
        == expected
    )
