"""Validate landed API responses and flatten them into raw rows."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    create_map,
    exists,
    explode,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    reverse,
    size,
    struct,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from quotemill.functions.json_text import (
    is_json_object,
    is_nested,
    mark_values,
    marked,
    read_json,
    unmark_value,
)
from quotemill.functions.times import format_timestamp
from quotemill.operators.dates import join_by_date
from quotemill.schemas import ASSET_FIELDS, LONG, TEXT, raw_schema, schema

ACCEPTED = "accepted"


def is_accepted() -> Column:
    """Return whether a response passed validation."""
    return col("verdict") == ACCEPTED


def with_verdicts(
    responses_df: DataFrame, extra_fields: Sequence[str] = (), all_fields: bool = False
) -> DataFrame:
    """Add a validation ``verdict`` to every response, plus ``api_timestamp`` and ``assets`` for accepted ones.

    The first matching verdict applies: 'malformed' if the body is not a single JSON object, 'no_data' if
    ``data`` is not an array of objects, 'no_timestamp' if ``timestamp`` is not an unquoted 64-bit integer,
    'empty_data' if the array is empty, otherwise 'accepted'.

    Assets keep the :func:`mark_values` encoding for :func:`raw_rows`. Each is a struct of the standard fields and
    ``extra_fields``, or a map of every field if ``all_fields`` is set.
    """
    asset_schema = schema(
        **dict.fromkeys(map(marked, (*ASSET_FIELDS, *extra_fields)), TEXT)
    )
    data_field = {
        marked("data"): ArrayType(MapType(TEXT, TEXT) if all_fields else asset_schema)
    }
    body = col("body")
    assets = col("assets")
    timestamp = col("api_timestamp")
    verdict = (
        when(~is_json_object(body), "malformed")
        .when(
            assets.isNull() | exists(assets, lambda element: element.isNull()),
            "no_data",
        )
        .when(timestamp.isNull(), "no_timestamp")
        .when(size(assets) == 0, "empty_data")
        .otherwise(ACCEPTED)
    )
    parsed_columns = {
        "api_timestamp": read_json(body, schema(timestamp=LONG))["timestamp"],
        "assets": read_json(mark_values(body), schema(**data_field))[marked("data")],
    }
    return (
        responses_df.withColumns(parsed_columns)
        .withColumn("verdict", verdict)
        .withColumns({name: when(is_accepted(), col(name)) for name in parsed_columns})
    )


def select_latest_runs(validated_df: DataFrame) -> DataFrame:
    """Return the responses of each load date's latest run with an accepted response, superseding earlier runs."""
    latest_runs_df = (
        validated_df.filter(is_accepted())
        .groupBy("load_date")
        .agg(F.max("load_datetime").alias("newest_run"))
    )
    return (
        join_by_date(validated_df, latest_runs_df)
        .filter(col("load_datetime") == col("newest_run"))
        .drop("newest_run")
    )


def _deduplicate_keys(asset: Column) -> Column:
    """Deduplicate the keys of a parsed JSON object, keeping the last value for each."""
    reversed_keys = reverse(map_keys(asset))
    entries = F.filter(
        reverse(map_entries(asset)),
        lambda e, i: array_position(reversed_keys, e["key"]) == i + 1,
    )
    return when(
        size(array_distinct(reversed_keys)) < size(asset), map_from_entries(entries)
    ).otherwise(asset)


def _other_fields(asset: Column, known_fields: Sequence[str]) -> Column:
    """Return a map of non-null fields that have no column or are nested, as a column cannot tell JSON from text."""

    def to_value_struct(_: Column, value: Column) -> Column:
        text = unmark_value(value)
        nested = is_nested(value)
        return struct(
            when(~nested, text).alias("text"), when(nested, text).alias("json")
        )

    other_fields = map_filter(
        asset,
        lambda key, value: value.isNotNull()
        & (~key.isin(known_fields) | is_nested(value)),
    )
    return transform_keys(
        transform_values(other_fields, to_value_struct),
        lambda key, _: unmark_value(key),
    )


def raw_rows(
    validated_df: DataFrame,
    extra_fields: Sequence[str] = (),
    all_fields: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode accepted responses into one raw row per asset, appending the response columns listed in ``keep``.

    ``extra_fields`` and ``all_fields`` must match the arguments passed to :func:`with_verdicts`.
    """
    known_fields = [marked(name) for name in (*ASSET_FIELDS, *extra_fields)]
    asset = col("asset")
    exploded_df = validated_df.select("*", posexplode("assets").alias("place", "asset"))
    columns = [unmark_value(asset[name]) for name in known_fields]
    columns += ["api_timestamp", "load_date", format_timestamp(col("load_datetime"))]
    if all_fields:
        exploded_df = exploded_df.withColumn("asset", _deduplicate_keys(asset))
        columns += ["response_id", col("place") + 1, _other_fields(asset, known_fields)]
    return exploded_df.select(*columns, *keep).toDF(
        *raw_schema(extra_fields, all_fields).names, *keep
    )


def explode_field_values(
    raw_df: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Unpivot raw rows built with ``all_fields`` into one row per asset and non-null field, using API field names.

    Objects and arrays populate ``json_value``; all other values populate ``text_value``.
    """
    other_fields = col("other_fields")
    entries = [
        (
            lit(name),
            struct(
                col(f"`{name.lower()}`").alias("text"),
                lit(None).cast(TEXT).alias("json"),
            ),
        )
        for name in (*ASSET_FIELDS, *extra_fields)
    ]
    scalar_fields = map_filter(
        create_map(*chain.from_iterable(entries)),
        lambda name, value: value["text"].isNotNull()
        & ~map_contains_key(other_fields, name),
    )
    return raw_df.select(
        "*",
        explode(map_concat(scalar_fields, other_fields)).alias(
            "field_name", "field_value"
        ),
    ).select(
        "response_id",
        "position",
        "field_name",
        "load_date",
        col("field_value.text").alias("text_value"),
        col("field_value.json").alias("json_value"),
    )
