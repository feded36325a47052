"""Queries that run each corpus operator on a full table in a dataset directory, using production parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from quotemill.llm import corpus, credentials, languages, mixing, packing
from quotemill.llm.extraction import extract_main_text
from quotemill.llm.neighbours import find_nearest_neighbours
from quotemill.llm.sharding import assign_shards
from quotemill.llm.text_duplicates import SimilarityConfig, text_duplicates
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.vector_duplicates import vector_duplicates
from quotemill.session import checkpointed

CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MIXING_DIMENSIONS = ("source", "lang", "topic")


def _format_spans(rules: Sequence[credentials.Rule]) -> Column:
    """Aggregate the spans matching ``rules`` as comma-separated ``kind:start:end``, sorted by start, then rule order."""
    rule_position = array_position(lit([rule.kind for rule in rules]), col("kind"))
    span = struct(
        "start", rule_position, concat_ws(":", "kind", "start", "end").alias("label")
    )
    return array_join(
        array_sort(collect_list(when(rule_position > 0, span)))["label"], ","
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials.

    Returns strong match counts by kind, a digest of the strong spans, and all spans, including linked weak matches.
    """
    docs = corpus.read_documents(spark, data_dir)
    count_exprs = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind)
        for rule in credentials.STRONG_RULES
    }
    matches_df = (
        credentials.find_credentials(docs)
        .groupBy("document")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            _format_spans(credentials.STRONG_RULES).alias("base"),
            _format_spans(credentials.RULES).alias("spans"),
            count_if("weak").alias("n_linked"),
        )
    )
    return (
        docs.select("doc_id", credentials.document_key().alias("document"))
        .join(matches_df, "document", "left")
        .fillna(
            {**dict.fromkeys([*count_exprs, "n_linked"], 0), "base": "", "spans": ""}
        )
        .select(
            "doc_id",
            *count_exprs,
            sha2("base", 256).alias("base_sha256"),
            "spans",
            "n_linked",
        )
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = corpus.read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, queries=vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings that share a label and have a cosine similarity of at least 0.93."""
    return vector_duplicates(
        corpus.read_embeddings(spark, data_dir), threshold=0.93, within="label"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        corpus.read_documents(spark, data_dir),
        corpus.get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and size.

    ``grown_shard`` is always null, because adding a shard would move every shard boundary on the Hilbert curve.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("long") + 1
    checksum = crc32(text_bytes)
    docs = corpus.read_documents(spark, data_dir)
    metadata_df = checkpointed(
        docs.select(
            "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    return assign_shards(metadata_df, ["lang", "source", "size"], shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "lang",
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each crawled page."""
    return extract_main_text(corpus.read_pages(spark, data_dir))


def _token_pieces(docs: DataFrame) -> DataFrame:
    return packing.tokenize_into_pieces(
        docs,
        corpus.get_tokenizer_path(PACKING_TOKENIZER),
        CONTEXT_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in a context-length sequence, with a checksum of its token ids."""
    return packing.pack_sequences(
        _token_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        CONTEXT_TOKENS,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by :func:`packing_layout`, returning one row per sequence with its token ids."""
    return packing.sequences(
        packing.pack_sequences(_token_pieces(docs), CONTEXT_TOKENS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return packing_layout(corpus.read_documents(spark, data_dir))


def sample_balanced_mix(profiled_df: DataFrame) -> DataFrame:
    """Sample half of the tokens, weighting each source, language and topic by the square root of its token count."""
    totals = checkpointed(mixing.compute_token_totals(profiled_df, MIXING_DIMENSIONS))
    targets = mixing.compute_tempered_targets(totals, MIXING_DIMENSIONS, power=0.5)
    return mixing.sample_mixture(
        profiled_df, mixing.fit_mixture(totals, targets, keep_share=0.5)
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability in a balanced mix, and whether it was sampled."""
    profiled_df = mixing.with_keyword_topics(corpus.read_documents(spark, data_dir))
    return sample_balanced_mix(
        checkpointed(profiled_df.select("doc_id", *MIXING_DIMENSIONS, "n_tokens"))
    )


def minmax_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return text_duplicates(
        corpus.read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    ).drop("n_rows")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted with a quarter of the documents held out."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = corpus.read_documents(spark, data_dir)
    dictionaries = languages.fit_dictionaries(docs.filter(~is_held_out))
    predictions_df = languages.identify_languages(
        docs.select("doc_id", "text"), dictionaries
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )
