"""Shared test helpers: builders for small corpora and brute-force reference implementations."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from quotemill.sources.lake import table_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "address bucket component_id copies count curve_index digest document end ids kept key kind lang_pred leaves "
    "length lot margin n_links n_shingles n_tokens offset piece position probability rank rejected rest root row run "
    "scope score sequence_id shard size slot start topic verdict"
).split()


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from the rows, adding CONFLICTING_COLUMN_NAMES to expose column name collisions."""
    return spark.createDataFrame(make_arrow_table(schema, rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
    )


def make_documents_df(spark, texts):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    )


def write_table(data_dir, name, schema, rows):
    pq.write_table(make_arrow_table(schema, rows), table_path(data_dir, name))
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_equals_sql(df, sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    sort_key = expected.column_names[0]
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def find_connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in ids}


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
