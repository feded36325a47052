"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.sources.dataset import INPUT_SCHEMAS
from quotemill.sources.lake import table_path

BASE_DATE = date(2024, 1, 10)
BASE_LOAD_TIME = datetime(2024, 1, 11, 9)
MIDNIGHT_MS = 1_704_844_800_000


def day(offset):
    return BASE_DATE + timedelta(days=offset)


def _to_decimal(value):
    return None if value is None else Decimal(str(value))


def make_snapshot(
    asset_id,
    on=BASE_DATE,
    price=1,
    cap=100,
    change=0,
    rank=1,
    symbol="SYM",
    name="Name",
    at=BASE_LOAD_TIME,
):
    """Build a snapshot row for the core or history table."""
    return {
        "asset_id": asset_id,
        "symbol": symbol,
        "asset_name": name,
        "rank": rank,
        "price_usd": _to_decimal(price),
        "change_24h": _to_decimal(change),
        "market_cap": _to_decimal(cap),
        "load_datetime": at,
        "load_date": on,
    }


def make_quote(
    asset_id,
    price="1",
    cap="100",
    change="0",
    rank="1",
    symbol="SYM",
    ms=0,
    on=BASE_DATE,
    at=BASE_LOAD_TIME,
    **overrides,
):
    """Build a raw quote row timestamped ``ms`` milliseconds after the start of ``BASE_DATE``."""
    return {
        "id": asset_id,
        "symbol": symbol,
        "name": "Name",
        "rank": rank,
        "priceusd": price,
        "changepercent24hr": change,
        "marketcapusd": cap,
        "api_timestamp": MIDNIGHT_MS + ms,
        "load_date": on,
        "load_datetime": str(at),
        **overrides,
    }


# Synthetic corrupt timestamps: the int64 minimum, a value in nanoseconds, and the int64 maximum.
EXTREME_TIMESTAMP_QUOTES = [
    make_quote("a", change="12", ms=ms - MIDNIGHT_MS)
    for ms in (-(2**63), MIDNIGHT_MS * 10**6, 2**63 - 1)
]


def make_api_asset(asset_id, price="1", cap="100", **overrides):
    """Build an asset record in the API response format."""
    return {"id": asset_id, "symbol": asset_id.upper(), "name": "Name", "rank": "1"} | {
        "priceUsd": price,
        "changePercent24Hr": "0",
        "marketCapUsd": cap,
        **overrides,
    }


def make_response_body(*assets, timestamp=MIDNIGHT_MS):
    """Build the JSON body of an API response."""
    return json.dumps({"timestamp": timestamp, "data": assets})


def responses(*bodies, on=BASE_DATE, at=BASE_LOAD_TIME, first_id=0):
    """Build the response rows for a single ingestion run."""
    return [
        {"response_id": response_id, "load_date": on, "load_datetime": at, "body": body}
        for response_id, body in enumerate(bodies, first_id)
    ]


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_SCHEMAS[table])


def write_dataset(folder, files=1, **tables):
    """Write each input table as ``files`` Parquet files and return the dataset path. Omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        path = Path(table_path(folder, table))
        path.mkdir(parents=True)
        for file_index in range(files):
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])[file_index::files]),
                path / f"{file_index}.parquet",
            )
    return str(folder)


def data_files(table):
    """Return the relative paths of a table's Parquet files, excluding hidden top-level directories."""
    paths = (
        path.relative_to(table.path)
        for path in Path(table.path).rglob("part-*.parquet")
    )
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in non_float_indices
        ],
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as tuples sorted by its non-float columns, nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result, comparing floats to nine significant digits."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    pairs = zip(_to_sorted_rows(actual), _to_sorted_rows(expected), strict=True)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in pairs
        if not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches[:3], f"{len(mismatches)} rows differ"
