"""Data quality audits for the price API feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    when,
)

from quotemill.functions.json_text import (
    mark_values,
    marked,
    get_marked_type,
    read_json,
    unmark_value,
)
from quotemill.models.quotes import parse_quotes
from quotemill.models.responses import is_accepted, with_verdicts
from quotemill.operators.dates import join_by_date
from quotemill.session import checkpointed


def with_asset_counts(validated_df: DataFrame) -> DataFrame:
    """Replace the ``assets`` array with ``asset_count``, which is null for rejected responses."""
    return validated_df.withColumn("asset_count", array_size("assets")).drop("assets")


def _key_and_type(field: Column) -> Column:
    return struct(
        field["key"].alias("key"), get_marked_type(field["value"]).alias("type")
    )


def field_drift(responses_df: DataFrame) -> DataFrame:
    """Report schema drift: counts per load date, asset field and JSON type, with each field/type's first-seen date.

    Assets are parsed as maps, so their fields need not be known in advance. Each asset also emits one null sentinel
    entry, so the assets per date are counted in the same scan of the response bodies.
    """
    data_key = marked("data")
    assets = read_json(
        mark_values(col("body")), f"{data_key} array<map<string,string>>"
    )[data_key]
    field_types = transform(map_entries("asset"), _key_and_type)
    counts_df = checkpointed(
        with_verdicts(responses_df)
        .select("load_date", explode(when(is_accepted(), assets)).alias("asset"))
        .select(
            "load_date", inline(concat(array_distinct(field_types), array(lit(None))))
        )
        .groupBy(
            "load_date",
            unmark_value(col("key")).alias("field_name"),
            col("type").alias("json_type"),
        )
        .agg(count("*").alias("occurrences"))
    )
    is_field = col("field_name").isNotNull()
    asset_counts_df = counts_df.filter(~is_field).select(
        "load_date", col("occurrences").alias("element_count")
    )
    first_seen = F.min("load_date").over(Window.partitionBy("field_name", "json_type"))
    return join_by_date(counts_df.filter(is_field), asset_counts_df).withColumn(
        "first_seen", first_seen
    )


def fetch_runs(responses_df: DataFrame) -> DataFrame:
    """Count total, rejected and redelivered responses per fetch run, and flag the runs retained in the raw layer.

    ``asset_rows`` is the number of raw rows the run writes if retained, including redelivered pages.
    """
    pages_df = (
        with_asset_counts(with_verdicts(responses_df))
        .groupBy("load_date", "load_datetime", sha2("body", 256), "asset_count")
        .agg(count("*").alias("copies"))
    )
    copies = col("copies")
    accepted = col("asset_count").isNotNull()
    runs_df = pages_df.groupBy("load_date", "load_datetime").agg(
        F.sum(copies).alias("responses"),
        F.sum(when(accepted, 0).otherwise(copies)).alias("rejected"),
        F.sum(when(accepted, copies - 1).otherwise(0)).alias("redelivered"),
        F.sum(when(accepted, copies * col("asset_count")).otherwise(0)).alias(
            "asset_rows"
        ),
    )
    runs_df = checkpointed(runs_df)
    latest_runs_df = (
        runs_df.filter(col("asset_rows") > 0)
        .groupBy("load_date")
        .agg(F.max("load_datetime").alias("newest_run"))
    )
    is_kept = col("load_datetime").eqNullSafe(col("newest_run"))
    return join_by_date(runs_df, latest_runs_df, "left").select(
        *runs_df.columns, is_kept.alias("is_kept")
    )


def count_invalid_values(raw_df: DataFrame) -> DataFrame:
    """Count missing and unparseable values per load date and numeric field.

    Cleaning rejects quotes with an invalid price or market cap, but silently nulls an invalid rank or 24h change.
    """
    parsed_df = parse_quotes(raw_df.withColumn("rank_text", col("rank")))
    source_columns = {
        "rank": "rank_text",
        "price_usd": "priceusd",
        "change_24h": "changepercent24hr",
        "market_cap": "marketcapusd",
    }
    field_counts = [
        struct(
            lit(field).alias("field_name"),
            count("*").alias("row_count"),
            (count("*") - count(source_column)).alias("missing"),
            (count(source_column) - count(field)).alias("unreadable"),
        )
        for field, source_column in source_columns.items()
    ]
    return (
        parsed_df.groupBy("load_date")
        .agg(array(*field_counts).alias("fields"))
        .select("load_date", inline("fields"))
    )
