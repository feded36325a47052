"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. Columns outside the
``documents`` schema are ignored, and every stage but the last returns that schema. Empty input produces empty output.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quotemill.llm.corpus import DOCUMENT_COLUMNS, read_documents
from quotemill.llm.credentials import mask_credentials
from quotemill.llm.languages import fit_dictionaries, identify_languages
from quotemill.llm.mixing import with_keyword_topics
from quotemill.llm.queries import (
    sample_balanced_mix,
    packing_layout,
    training_sequences,
)
from quotemill.llm.text_duplicates import drop_text_duplicates
from quotemill.session import scratch_path
from quotemill.sources.files import Location

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents, drop rejected rows, and set ``lang`` to the prediction.

    Texts that are null, empty, have no letters or tie between languages are dropped. If no document is labelled, there
    is no training data and all rows are returned unchanged. Duplicate rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    accepted_df = identify_languages(docs, dictionaries).filter(~col("rejected"))
    return accepted_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts with a similarity of at least 0.8, keeping the lowest id per group and one copy of each row.

    Texts without words and rows with a null id are not grouped and are retained.
    """
    return drop_text_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` (null for null text). All rows are preserved, including duplicates."""
    return mask_credentials(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents totalling half of the tokens, balanced by source, language and topic.

    A null source, language or topic is treated as its own category. Duplicate rows are kept or dropped together.
    """
    mixture_df = sample_balanced_mix(
        with_keyword_topics(docs.select(*DOCUMENT_COLUMNS))
    )
    return mixture_df.filter("kept").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence. A null or empty text yields only the end-of-document id."""
    return packing_layout(docs)


def assemble_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack documents as in :func:`pack_sequences` and return the assembled sequences: ``sequence_id``, ``ids`` as
    little-endian unsigned 32-bit integers, and the ``doc_ids`` and ``offsets`` of their pieces.
    """
    return training_sequences(docs)


def _claim_work_dir(work_location: Location, dataset_url: str) -> None:
    """Bind a work directory to one dataset, so that a later run cannot resume from another dataset's stage outputs."""
    if not (marker := work_location / "_dataset").exists():
        marker.write_text(dataset_url)
    elif (existing_url := marker.read_text()) != dataset_url:
        raise ValueError(
            f"{work_location.path} holds the stages of {existing_url}, not of {dataset_url}"
        )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on a dataset's documents. Each output is written to ``work_dir`` and read back, so losing an
    executor recomputes at most part of one stage. ``work_dir`` defaults to a new directory in the shared scratch space.

    Rerunning with the same ``work_dir`` resumes after the last completed stage; the dataset must not change between
    runs. A stage is identified by its name and those of the preceding stages. Each attempt writes to its own table, and
    a success marker records which attempt completed, so no data is ever moved or deleted.
    """
    work_location = Location(spark, work_dir or scratch_path(spark, "corpus"))
    _claim_work_dir(work_location, Location(spark, data_dir).url())
    docs = read_documents(spark, data_dir)
    stage_names = []
    for name, stage in stages:
        stage_names.append(name)
        if not (
            success_marker := work_location / "_finished" / "+".join(stage_names)
        ).exists():
            attempt_dir = f"{len(stage_names)}-{name}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, data_dir).write.parquet(
                (work_location / attempt_dir).path
            )
            success_marker.write_text(attempt_dir)
        output_location = work_location / success_marker.read_text()
        log.info("the result of stage %s is in %s", name, output_location.path)
        docs = spark.read.parquet(output_location.path)
    return docs
