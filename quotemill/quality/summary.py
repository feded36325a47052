"""Reconcile a stored daily summary with its source history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    isnotnull,
    max_by,
    struct,
    when,
)

from quotemill.models.summary import daily_summary
from quotemill.schemas import DAILY_SUMMARY

MEASURES = tuple(
    name for name in DAILY_SUMMARY.names if name not in ("load_date", "load_datetime")
)


def find_summary_discrepancies(
    summary_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the dates whose summary row is 'missing', 'orphaned' (date not in the history) or 'stale'.

    A row is stale if any measure differs from its recomputed value (null-safe comparison), regardless of refresh time.
    Stored rows are deduplicated per date by latest ``load_datetime``, then highest ``refresh_id`` if present.
    """
    version = struct(
        *[
            name
            for name in ("load_datetime", "refresh_id")
            if name in summary_df.columns
        ]
    )
    stored_df = summary_df.groupBy("load_date").agg(
        max_by(struct(*MEASURES), version).alias("stored"),
        F.max("load_datetime").alias("refreshed_at"),
    )
    expected_df = daily_summary(history_df).select(
        "load_date", struct(*MEASURES).alias("expected")
    )
    latest_loads_df = history_df.groupBy("load_date").agg(
        F.max("load_datetime").alias("last_loaded_at")
    )

    stored = col("stored")
    expected = col("expected")
    status = col("status")
    discrepancy = (
        when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphaned")
        .when(stored != expected, "stale")
    )
    differing_measures = [
        when((status == "stale") & ~stored[name].eqNullSafe(expected[name]), name)
        for name in MEASURES
    ]
    return (
        expected_df.join(latest_loads_df, "load_date")
        .join(stored_df, "load_date", "full")
        .withColumn("status", discrepancy)
        .filter(status.isNotNull())
        .select(
            "load_date",
            status,
            array_sort(F.filter(array(*differing_measures), isnotnull)).alias(
                "differing_measures"
            ),
            stored["total_assets"].alias("stored_assets"),
            expected["total_assets"].alias("expected_assets"),
            stored["total_market_cap"].alias("stored_market_cap"),
            expected["total_market_cap"].alias("expected_market_cap"),
            "refreshed_at",
            "last_loaded_at",
        )
    )
