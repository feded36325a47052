"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is assigned the language whose
dictionary compresses it best, and the prediction is rejected if the margin over the runner-up is too small.
"""

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm.lots import hash_to_uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)
_CONTROLS_TO_SPACES = bytes.maketrans(bytes(range(ord(" "))), b" " * ord(" "))
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_MAX_WORD_BYTES = 48

# Compress texts in blocks. Otherwise a long text would act as its own dictionary and shrink the margin.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4

# Incompressible blocks are stored raw, at the same size for every language. Padding makes every block compressible.
_PADDING = b"\0" * 64


def _normalize_text(text: str) -> bytes:
    return (
        b" "
        + text.lower().encode().translate(_CONTROLS_TO_SPACES, _IGNORED_BYTES)
        + b" "
    )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words of each text. Long tokens, as in scripts without spaces, are split into chunks."""
    step = _MAX_WORD_BYTES
    for batch in batches:
        token_sets = (
            set(_normalize_text(text.as_py()).split()) for text in batch["text"]
        )
        words = [
            list(
                {
                    token[i : i + step]
                    for token in tokens
                    for i in range(0, len(token), step)
                }
            )
            for tokens in token_sets
        ]
        yield pa.record_batch(
            {"lang": batch["lang"], "words": pa.array(words, pa.list_(pa.binary()))}
        )


def fit_dictionaries(
    docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 64 << 10
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` in ``docs``, most frequent language first, from at most ``sample_size`` full
    texts per language. Words are ranked by document frequency, so a single repetitive text has little effect.

    Rows with a null ``lang`` or ``text`` are ignored, and languages with no words are omitted.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").isNotNull())
    lang_counts = (
        labelled.groupBy("lang")
        .agg(count("*").alias("texts"))
        .orderBy(desc("texts"), "lang")
    )
    count_by_lang = dict(lang_counts.head(MAX_LANGUAGES + 1))
    if len(count_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, and each costs a compression of every text"
        )
    if not count_by_lang:
        return {}

    # Downsample each language to about twice the sample size first, so exact sampling does not sort the whole corpus.
    fractions = create_map(
        *[
            lit(item)
            for lang, n in count_by_lang.items()
            for item in (lang, 2 * sample_size / n)
        ]
    )
    lang_window = Window.partitionBy("lang")
    sample = (
        labelled.select(
            "lang",
            make_valid_utf8("text").alias("text"),
            hash_to_uniform("language sample", "doc_id").alias("lot"),
        )
        .filter(col("lot") < fractions[col("lang")])
        .withColumn("place", row_number().over(lang_window.orderBy("lot", "text")))
        .filter(col("place") <= sample_size)
    )
    frequency_window = lang_window.orderBy(desc("count"), xxhash64("word"))
    vocabulary = (
        sample.mapInArrow(_extract_distinct_words, "lang string, words array<binary>")
        .select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("depth", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("depth") < dictionary_bytes)
        .groupBy("lang")
        # Matches near the end of a dictionary have the shortest offsets, so put the most frequent words last.
        .agg(sort_array(collect_list(struct("depth", "word")), asc=False)["word"])
    )
    words_by_lang = dict(vocabulary.collect())
    return {
        lang: b" ".join([b"", *words_by_lang[lang], b""])
        for lang in count_by_lang
        if lang in words_by_lang
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use the same parameters for all languages so that compressed sizes are comparable.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=64 << 10,
        min_match=_MIN_MATCH_LENGTH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str | None,
    languages: Sequence[str],
    compressors: Sequence[zstandard.ZstdCompressor],
) -> tuple[str, float, float]:
    """Return ``(language, score, margin)``. ``compressors`` holds one per language, then a no-dictionary baseline."""
    if not languages or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, 0.0
    data = _normalize_text(text)
    blocks = [
        data[offset : offset + _BLOCK_BYTES] + _PADDING
        for offset in range(0, len(data), _BLOCK_BYTES)
    ]
    sizes = np.array(
        [sum(map(len, map(compressor.compress, blocks))) for compressor in compressors]
    )
    best = sizes[:-1].argmin()
    odds = np.exp2(sizes.min() - sizes)
    return (
        languages[best],
        odds[best] / odds.sum(),
        max(0.0, 1 - sizes[best] / np.delete(sizes, best).min()),
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add a language prediction to each row, based only on its full ``text``. Requires no shuffle.

    ``lang_pred`` is the language that compresses the text best; ties go to the earlier dictionary. ``margin`` is the
    fraction of bytes saved relative to the runner-up. ``rejected`` is true if the margin is below ``min_margin``, as
    it is for ties, evenly mixed texts and unknown scripts. ``score`` is a confidence from 0 to 1, where each extra
    compressed byte halves a language's odds.

    The prediction is ``und`` with score and margin 0 if the text is null or has no letters, or if there are no
    dictionaries. Duplicate rows are preserved, empty input yields empty output, and existing columns with any of the
    four output names are replaced.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, margin double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = list(broadcast_dicts.value)
        compressors = [
            _build_compressor(content)
            for content in (*broadcast_dicts.value.values(), b" ")
        ]
        for texts in batches:
            yield pa.array(
                [
                    _predict_language(text.as_py(), languages, compressors)
                    for text in texts
                ],
                _PREDICTION_TYPE,
            )

    input_docs = docs.drop(*_PREDICTION_TYPE.names, "rejected")
    # Mark the UDF nondeterministic so that a downstream filter on the prediction does not evaluate it again.
    prediction = predict_udf.asNondeterministic()(make_valid_utf8("text"))
    scored_docs = input_docs.select(
        struct("*").alias("row"), prediction.alias("verdict")
    )
    return scored_docs.select(
        "row.*", "verdict.*", (col("verdict.margin") < min_margin).alias("rejected")
    )
