"""Daily market-wide reports. The data may be skewed by date, so no date is sorted in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from quotemill.functions.exact import (
    exact_mean,
    percent_of,
    safe_divide,
    integer_divide,
)
from quotemill.functions.labels import movement_category, rank_category
from quotemill.functions.times import week_start
from quotemill.models.quotes import is_valid
from quotemill.operators.dates import (
    asset_range_window,
    asset_window,
    join_by_date,
    latest_date,
    filter_latest_date,
    cumulative_date_window,
    snapshot_calendar,
)
from quotemill.operators.ranking import quantile_boundaries, with_rank_stats
from quotemill.operators.versions import current_rows
from quotemill.schemas import CHANGE

ABSENT = "Absent"


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the current rows for the latest load date."""
    return current_rows(filter_latest_date(history))


def _rank_by_market_cap(current: DataFrame, history: DataFrame) -> DataFrame:
    return with_rank_stats(
        current,
        ["load_date"],
        "market_cap",
        quantile_boundaries(history, "market_cap"),
        ["asset_id"],
    )


def compute_daily_shares(history: DataFrame) -> DataFrame:
    """Compute each asset's daily market share and the cumulative share of all assets with an equal or larger cap."""
    return _rank_by_market_cap(current_rows(history, "market_cap"), history).select(
        "load_date",
        "asset_id",
        "market_cap",
        percent_of(col("market_cap"), col("group_sum")).alias("market_share_pct"),
        percent_of(col("sum_through"), col("group_sum")).alias("cumulative_share_pct"),
    )


def compute_concentration(history: DataFrame) -> DataFrame:
    """Compute the daily Herfindahl-Hirschman index, Gini coefficient, top-10 share and asset count for a 90% share.

    Assets tied on market cap split their rank range evenly, so the result does not depend on their order.
    """
    cap = col("market_cap")
    total = col("group_sum")
    asset_count = col("group_rows")
    rows_above = col("rows_above")
    rows_through = col("rows_through")
    share = safe_divide(cap, total)
    top_10_fraction = greatest(least(rows_through, lit(10)) - rows_above, lit(0)) / (
        rows_through - rows_above
    )
    scaled_excess = 10 * col("sum_through") - 9 * total
    crosses_threshold = (scaled_excess >= 0) & (
        scaled_excess < 10 * cap * (rows_through - rows_above)
    )
    assets_needed = rows_through - integer_divide(scaled_excess, 10 * cap)
    valid_rows = (
        current_rows(history, "market_cap", "price_usd")
        .filter(is_valid())
        .drop("price_usd")
    )
    return (
        _rank_by_market_cap(valid_rows, history)
        .groupBy("load_date")
        .agg(
            count("*").alias("asset_count"),
            F.sum(share * share).alias("hhi"),
            F.sum(
                share * (asset_count - rows_above - rows_through) / asset_count
            ).alias("gini"),
            F.sum(share * top_10_fraction).alias("top_10_share"),
            F.min(when(crosses_threshold, assets_needed)).alias("assets_for_90_pct"),
        )
    )


def get_top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers for each date. Spark applies the limit per task before the shuffle."""
    change = col("change_24h")
    rank_window = Window.partitionBy("load_date", "side").orderBy(
        F.abs(change).desc(), "asset_id"
    )
    detail_cols = ("symbol", "price_usd", "change_24h", "market_cap")
    return (
        current_rows(history, *detail_cols)
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .select(
            "load_date",
            "side",
            row_number().over(rank_window).alias("place"),
            "asset_id",
            *detail_cols
        )
        .filter(col("place") <= top_n)
    )


def compute_category_breakdown(history: DataFrame) -> DataFrame:
    """Aggregate each date by rank category and movement category, with subtotals labelled 'All'."""
    day = col("load_date")
    tier = col("rank_category")
    movement = col("price_movement_category")
    labelled = current_rows(history, "market_cap", "change_24h", "rank").withColumns(
        {
            "rank_category": rank_category(col("rank")),
            "price_movement_category": movement_category(col("change_24h")),
        }
    )
    return (
        labelled.groupingSets(
            [[day, tier, movement], [day, tier], [day, movement], [day]],
            day,
            tier,
            movement,
        )
        .agg(
            count("*").alias("asset_count"),
            F.sum("market_cap").alias("total_market_cap"),
            exact_mean(col("change_24h"), CHANGE).alias("avg_change_24h"),
        )
        .fillna("All", ["rank_category", "price_movement_category"])
    )


def compute_breadth(history: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute daily counts of advancers, decliners, new highs and new lows, and the advance-decline line."""
    price = col("price_usd")
    change = col("change_24h")
    lookback_window = asset_range_window(-lookback_days, -1)
    advance_decline_line = F.sum(col("growing_count") - col("declining_count")).over(
        cumulative_date_window()
    )
    return (
        current_rows(history, "price_usd", "change_24h")
        .withColumns(
            {
                "high": F.max(price).over(lookback_window),
                "low": F.min(price).over(lookback_window),
            }
        )
        .groupBy("load_date")
        .agg(
            count_if(change > 0).alias("growing_count"),
            count_if(change < 0).alias("declining_count"),
            count_if(price > col("high")).alias("new_highs"),
            count_if(price < col("low")).alias("new_lows"),
        )
        .withColumn("advance_decline_line", advance_decline_line)
        .select(
            "load_date",
            "growing_count",
            "declining_count",
            "advance_decline_line",
            "new_highs",
            "new_lows",
        )
    )


def find_rank_category_changes(history: DataFrame) -> DataFrame:
    """Find assets whose rank category changed since the previous snapshot, including market entries and exits.

    Each row emits an incoming transition, plus an exit if the asset is missing from the next snapshot.
    """
    window = asset_window()
    rank = col("rank")
    null_rank = lit(None).cast("int")
    ranks = join_by_date(
        current_rows(history, "rank"), snapshot_calendar(history)
    ).withColumns(
        {
            "was_listed": lag("load_date").over(window) == col("previous_date"),
            "earlier_rank": lag(rank).over(window),
            "leaves": ~lead("load_date").over(window).eqNullSafe(col("next_date")),
        }
    )
    was_listed = col("was_listed")
    prev_rank = col("earlier_rank")
    incoming_event = struct(
        "load_date",
        "previous_date",
        when(was_listed, rank_category(prev_rank))
        .otherwise(ABSENT)
        .alias("from_category"),
        rank_category(rank).alias("to_category"),
        when(was_listed, prev_rank).alias("from_rank"),
        rank.alias("to_rank"),
    )
    exit_event = struct(
        col("next_date").alias("load_date"),
        col("load_date").alias("previous_date"),
        rank_category(rank).alias("from_category"),
        lit(ABSENT).alias("to_category"),
        rank.alias("from_rank"),
        null_rank.alias("to_rank"),
    )
    transitions = ranks.select(
        "asset_id", inline(array(incoming_event, when(col("leaves"), exit_event)))
    )
    return transitions.filter(
        col("previous_date").isNotNull() & (col("from_category") != col("to_category"))
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Group assets into cohorts by first-seen week and compute the fraction quoted in each subsequent week."""
    asset_weeks = history.groupBy("asset_id").agg(
        collect_set(week_start(col("load_date"))).alias("weeks")
    )
    cohort_activity = (
        asset_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("active"))
        .withColumn("last_day", latest_date(history))
    )
    week_spine = posexplode(sequence("cohort_week", "last_day", expr("INTERVAL 7 DAY")))
    return (
        cohort_activity.select(
            "cohort_week", "active", week_spine.alias("weeks_since", "week")
        )
        .select(
            "cohort_week",
            "weeks_since",
            try_element_at("active", col("cohort_week")).alias("cohort_size"),
            coalesce(try_element_at("active", col("week")), lit(0)).alias(
                "active_assets"
            ),
        )
        .withColumn("survival", col("active_assets") / col("cohort_size"))
    )
