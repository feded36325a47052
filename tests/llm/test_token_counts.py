"""Test pre-token lookups against full-text encoding by the tokenizer libraries."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.corpus import get_tokenizer_path
from quotemill.llm.token_counts import count_tokens, build_length_table, look_up_lengths
from quotemill.llm.vocabulary import EncodingCache, Vocabulary
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    get_executed_plan,
    make_df,
    generate_random_words,
    read_table_rows,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0▁.,!'\"<|=-_(1Σİßé語😀",
    *map(chr, (0x301, 0x338, 0x2003, 0x3000, 0xFEFF, 0xFFFD)),
    *(
        "  ",
        "a",
        "The",
        "it's",
        "'ll",
        "s",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
    ),
]


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def opened(name):
    vocabulary = Vocabulary.load(get_tokenizer_path(name))
    return vocabulary, vocabulary.encoder()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    vocabulary, encode = opened(name)
    (pre_tokens,) = vocabulary.pre_tokens(pa.array(texts))
    encodings = encode(pre_tokens.distinct)
    for text, indices in zip(
        texts, np.split(pre_tokens.sequence, pre_tokens.bounds[1:-1]), strict=True
    ):
        assert [
            token for index in indices for token in encodings[index]
        ] == library_encoder(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_tokenization_splits_words_and_punctuation(name):
    (pre_tokens,) = opened(name)[0].pre_tokens(pa.array(["Well, café au lait.\nNext"]))
    assert [word.decode().strip(" ") for word in pre_tokens.distinct] == [
        "Well",
        ",",
        "café",
        "au",
        "lait",
        ".",
        "\nNext",
    ]


def test_text_is_not_split_when_tokens_can_span_words(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "unsplit.json"))
    (pre_tokens,) = Vocabulary.load(str(tmp_path / "unsplit.json")).pre_tokens(
        pa.array(["one two.", None])
    )
    assert pre_tokens.distinct == [b"one two."] and pre_tokens.bounds.tolist() == [
        0,
        1,
        1,
    ]


def test_token_counts_match_library_without_shuffle(spark, generated):
    counts = [
        (row, len(library_encoder(TOKENIZER_FILES[0])(row["text"])))
        for row in read_table_rows(generated, "documents")
    ]
    result = queries.token_counts(spark, generated)
    assert collect_sorted_rows(result) == sorted(
        (row["doc_id"], len(row["text"].encode()), n, n > 4096) for row, n in counts
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_are_exact_with_small_lookup_table_and_cache(spark, name):
    long_text = " ".join(generate_random_words(3000, 1) * 20)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, "z" * 20_000),
        (6, "a<s>"),
        (6, "a<s>"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            count_tokens(docs, get_tokenizer_path(name), table_size=500, cache_size=100)
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_length_table_matches_only_stored_keys(size):
    keys = np.random.default_rng(0).permutation(20_000).astype(np.uint64) << np.uint64(
        20
    )
    table = build_length_table(keys[:size], np.arange(size) % 70)
    assert look_up_lengths(table, keys).tolist() == [
        *(np.arange(size) % 70),
        *[-1] * (len(keys) - size),
    ]
    assert table.nbytes <= 20 * size + 10


def test_full_cache_retains_earliest_entries():
    encoded_words = []
    length_cache = EncodingCache(
        lambda words: encoded_words.extend(words) or [list(word) for word in words],
        len,
        capacity=8,
    )
    words = [b"x" * size for size in range(1, 21)]
    assert length_cache.get(words) == list(range(1, 21)) and len(length_cache) <= 8
    assert length_cache.get(words[:3]) == [1, 2, 3] and encoded_words == words
