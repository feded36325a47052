"""Single-pass, bounded-memory approximate statistics based on mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from quotemill.operators.dates import cumulative_date_window
from quotemill.operators.versions import current_rows
from quotemill.schemas import DATE, LONG, schema
from quotemill.sources.lake import Lake
from quotemill.sources.table import PartitionedTable, partition_by_month

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
_METRICS = ("market_cap", "price_usd", "change_24h")

# 2^14 hashes per sketch: exact up to that many assets, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14

# With 8,000 counters, the error in an estimated count is below 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 8000
_MERGE_GROUPS = 64


def estimate_market_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of market cap, price and 24-hour change per date, per month and overall.

    The relative rank error is at most ``1 / accuracy``.
    """
    day, month = col("load_date"), col("month")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(metric, probabilities, accuracy).alias("estimates"),
        )
        for metric in _METRICS
    ]
    time_span = coalesce(
        day.cast("string"), substring(month.cast("string"), 1, 7), lit("all")
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        current_rows(history, *_METRICS)
        .select(
            day,
            trunc(day, "month").alias("month"),
            *[col(metric).cast("double") for metric in _METRICS],
        )
        .rollup(month, day)
        .agg(array(*summaries).alias("summaries"))
        .select(time_span.alias("time_span"), inline("summaries"))
        .select(
            "time_span",
            "metric",
            "value_count",
            explode(percentile_map).alias("pct", "estimate"),
        )
        .select("time_span", "metric", "pct", "value_count", "estimate")
    )


def get_asset_sketch_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores one sketch of asset IDs per load date."""
    table_schema = schema(load_date=DATE, row_count=LONG, sketch=BinaryType())
    return lake.partitioned(
        "asset_sketches", table_schema, partition_by_month("load_month", "load_date")
    )


def store_asset_sketches(raw_quotes: DataFrame, table: PartitionedTable) -> None:
    """Upsert a theta sketch of asset IDs for each load date in ``raw_quotes``, leaving other dates unchanged.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    """
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    sketches = raw_quotes.groupBy("load_date").agg(
        count("*").alias("row_count"),
        theta_sketch_agg(id_hash, _SKETCH_BITS).alias("sketch"),
    )
    table.upsert(sketches, ["load_date"])


def estimate_distinct_assets(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct asset counts using only the stored sketches."""
    sketch_union = theta_union_agg("sketch", _SKETCH_BITS)
    windows = {
        "assets_day": cumulative_date_window().rangeBetween(0, 0),
        "assets_7d": cumulative_date_window().rangeBetween(-6, 0),
        "assets_to_date": cumulative_date_window(),
    }
    estimates = [
        theta_sketch_estimate(sketch_union.over(window)).alias(name)
        for name, window in windows.items()
    ]
    return sketches.select("load_date", "row_count", *estimates)


def _call_approx_top_k(operation: str, *args: Column) -> Column:
    return call_function(f"approx_top_k_{operation}", *args)


def find_frequent_assets(raw_quotes: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the asset IDs estimated to account for at least ``min_share`` of the rows with a non-null ID.

    The default is midway between 0.4% and 0.5%, leaving a margin on each side that exceeds the estimation error.
    Per-partition sketches are merged in groups first to bound the number of inputs to the final merge.
    """
    max_items_tracked = lit(_MAX_ITEMS_TRACKED)
    max_results = lit(int(2 / min_share))
    partial_sketches = (
        raw_quotes.filter(col("id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            _call_approx_top_k("accumulate", col("id"), max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy(lit("feed")).agg(
        _call_approx_top_k("combine", col("sketch"), max_items_tracked).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = inline(
        _call_approx_top_k("estimate", col("sketch"), max_results)
    ).alias("asset_id", "row_estimate")
    return merged.select(estimates, "total_rows").filter(
        col("row_estimate") >= min_share * col("total_rows")
    )
