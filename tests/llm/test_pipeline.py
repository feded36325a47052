"""Test the pipeline end to end, and every query and stage on empty or null input."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from quotemill.llm import stages
from quotemill.llm.__main__ import QUERIES, parse_args, run
from quotemill.llm.corpus import DOCUMENT_COLUMNS
from quotemill.llm.credentials import MASK
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    PAGES_SCHEMA,
    collect_by_id,
    make_document,
    make_df,
    read_table_rows,
    write_table,
)
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_packing import encode_with_eos
from tests.support import collect_sorted_rows


def write_id_only_dataset(data_dir, ids):
    """Write input tables in which every column except the ID is null."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        write_table(
            data_dir,
            name,
            schema,
            [(row_id, *[None] * (len(schema) - 1)) for row_id in ids],
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(
    spark, generated, tmp_path, monkeypatch
):
    rows = [
        make_document(row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_table_rows(generated, "documents")
    ]
    _, prose, *_ = max(rows, key=lambda row: len(set(row[1].split())))
    injected = {
        2000: None,
        2001: "1 2 3",
        2002: "Совсем другой язык",
        2003: prose,
        2004: f"{prose} and a little more",
    }
    data_dir = write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        rows + [make_document(*row) for row in injected.items()],
    )
    inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, input_dir):
            assert docs.columns == list(DOCUMENT_COLUMNS)
            inputs.append(collect_by_id(docs))
            return stage(session, docs, input_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir)
    raw, filtered, deduped, masked, mixed = inputs

    assert injected.keys() & filtered.keys() == {2003, 2004} and len(
        filtered
    ) > 0.98 * len(raw)
    assert deduped.keys() < filtered.keys() - injected.keys()
    assert (
        len({row.text for row in deduped.values()})
        == len(deduped)
        > 0.8 * len(filtered)
    )
    ids_with_secrets = {
        doc_id for doc_id, row in deduped.items() if find_strong_spans(row.text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in deduped if masked[doc_id] != deduped[doc_id]
    }
    assert all(
        MASK in masked[doc_id].text and not find_strong_spans(masked[doc_id].text)
        for doc_id in ids_with_secrets
    )
    assert all(row.n_chars == len(row.text) for row in masked.values())
    assert mixed.items() < masked.items() and 0.4 < len(mixed) / len(masked) < 0.65
    token_counts = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(encode_with_eos(row.text)) for doc_id, row in mixed.items()
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_id_only_dataset(tmp_path, range(10))
    work_dir = str(tmp_path / "work")
    calls = []

    def make_filter_stage(name, condition):
        return name, lambda session, docs, input_dir: calls.append(name) or docs.filter(
            condition
        )

    even_id_stage = make_filter_stage("even", "doc_id % 2 = 0")
    large_id_stage = make_filter_stage("large", "doc_id > 4")
    with pytest.raises(Exception, match="storage is gone"):
        stages.run_stages(
            spark,
            data_dir,
            [
                even_id_stage,
                make_filter_stage("large", "raise_error('storage is gone') IS NULL"),
            ],
            work_dir,
        )
    assert collect_sorted_rows(
        stages.run_stages(spark, data_dir, [even_id_stage, large_id_stage], work_dir),
        "doc_id",
    ) == [(6,), (8,)]
    assert calls == ["even", "large", "large"]

    empty_result = stages.run_stages(
        spark, data_dir, [make_filter_stage("none", "false"), large_id_stage], work_dir
    )
    assert empty_result.collect() == [] and empty_result.columns == list(
        DOCUMENT_COLUMNS
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        stages.run_stages(spark, str(tmp_path / "other"), [even_id_stage], work_dir)


def test_assembled_sequences_match_packing_layout(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(n, "some words " * (n * 400) or None) for n in range(8)],
    )
    pieces = [
        (doc_id, row.sequence_id, offset, zlib.crc32(ids))
        for row in stages.assemble_sequences(spark, docs, "").collect()
        for doc_id, offset, ids in zip(
            row.doc_ids,
            row.offsets,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    layout = stages.pack_sequences(spark, docs, "")
    assert sorted(pieces) == collect_sorted_rows(
        layout, "doc_id", "sequence_id", "offset", "ids_crc32"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_nulls_duplicates_and_invalid_utf8(
    spark, name, stage
):
    assert stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), "").collect() == []
    rows = [
        (None,) * 5,
        (None,) * 5,
        make_document(1, "", None),
        *[make_document(2, "many words " * 50_000, None)] * 2,
    ]
    # Simulate corruption by appending an invalid UTF-8 byte to the long texts.
    corrupted = concat(
        "text", when(col("doc_id") == 2, lit(b"\xff").cast("string")).otherwise("")
    )
    result = stage(
        spark, make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("text", corrupted), ""
    )
    allowed_row_counts = {
        "near_dedup": {4},
        "source_mixing": set(range(6)),
        "packing": {3 + 2 * 25},
    }
    assert len(result.collect()) in allowed_row_counts.get(name, {5})
    assert stage is stages.pack_sequences or result.columns == list(DOCUMENT_COLUMNS)


@pytest.mark.parametrize("ids", [[], [0, 1]], ids=["empty", "nulls"])
@pytest.mark.parametrize("name", QUERIES)
def test_cli_command_handles_empty_and_id_only_tables(spark, tmp_path, name, ids):
    run(
        spark,
        parse_args(
            [
                name,
                "--data",
                write_id_only_dataset(tmp_path, ids),
                "--output",
                str(tmp_path / "result"),
            ]
        ),
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert sorted(row[0] for row in result.collect()) == (
        [] if name == "forest_neighbours" else ids
    )
