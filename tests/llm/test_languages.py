"""Test language identification, measuring accuracy on documents held out from dictionary training."""

import zlib

import numpy as np
import pytest

from quotemill.llm import corpus, queries
from quotemill.llm.languages import fit_dictionaries, identify_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_document,
    make_df,
    read_table_rows,
    make_documents_df,
    write_table,
)
from tests.support import collect_sorted_rows


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def judged(spark, generated):
    return collect_by_id(queries.language_id(spark, generated))


def test_held_out_predictions_have_high_accuracy_and_low_rejection_rate(
    generated, judged
):
    rows = read_table_rows(generated, "documents")
    assert {doc_id: row.held_out for doc_id, row in judged.items()} == {
        row["doc_id"]: is_held_out(row) for row in rows
    }
    held_out = [
        (row["lang"], judged[row["doc_id"]]) for row in rows if is_held_out(row)
    ]
    assert (
        np.mean([prediction.lang_pred == lang for lang, prediction in held_out]) >= 0.98
    )
    assert np.mean([prediction.rejected for _, prediction in held_out]) <= 0.02
    assert all(0 <= row.score <= 1 for row in judged.values())


def test_predictions_ignore_sources_and_held_out_labels(
    spark, generated, judged, tmp_path
):
    rows = read_table_rows(generated, "documents")[::-1]
    relabelled_rows = [
        make_document(
            row["doc_id"], row["text"], "xx" if is_held_out(row) else row["lang"], None
        )
        for row in rows
    ]
    assert (
        collect_by_id(
            queries.language_id(
                spark,
                write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, relabelled_rows),
            )
        )
        == judged
    )


def test_classifies_full_text_and_rejects_low_confidence_predictions(spark, generated):
    dictionaries = fit_dictionaries(
        corpus.read_documents(spark, generated), sample_size=50, dictionary_bytes=20_000
    )
    assert next(iter(dictionaries)) == "en" and all(
        len(content) <= 20_000 for content in dictionaries.values()
    )
    rows = read_table_rows(generated, "documents")
    english, german = (
        " ".join(row["text"] for row in rows if row["lang"] == lang)
        for lang in ("en", "de")
    )
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "Совсем другой язык и другое письмо",
        english[:30_000] + german,
        german.upper(),
    ]
    docs_df = make_documents_df(spark, texts)
    predictions = collect_sorted_rows(
        identify_languages(docs_df.union(docs_df), dictionaries),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert [row[1:] for row in predictions[::2]] == [("und", True)] * 3 + [
        ("en", True)
    ] + [("de", False)] * 2
    assert predictions[::2] == predictions[1::2]


def test_tie_resolves_to_more_frequent_language_and_is_rejected(spark):
    text = "the very same words in both"
    rows = [
        make_document(1, text, "zz"),
        make_document(None, text, "zz"),
        make_document(2, text, "aa"),
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *rows,
            make_document(3, text, None),
            make_document(4, "?", "bb"),
            make_document(5, None, "cc"),
        ],
    )
    dictionaries = fit_dictionaries(docs_df)
    assert list(dictionaries) == ["zz", "aa"]
    predictions = collect_sorted_rows(
        identify_languages(docs_df, dictionaries), "lang_pred", "margin", "rejected"
    )
    assert predictions == [("und", 0, True)] * 2 + [("zz", 0, True)] * 4
    assert set(
        collect_sorted_rows(identify_languages(docs_df, {}), "lang_pred", "score")
    ) == {("und", 0)}
