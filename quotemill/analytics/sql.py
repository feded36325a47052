"""Independent DuckDB SQL reference implementations of the reports, used by the tests to verify the Spark jobs."""

import string

from quotemill.models import sql as models
from quotemill.models.sql import CURRENT_ROWS, TICKS

_POSITIVE_ROWS = f"FROM ({CURRENT_ROWS}) WHERE price_usd > 0 AND market_cap > 0"
_LATEST_DATE = "(SELECT max(load_date) FROM asset_history)"
_ASSET_WINDOW = "WINDOW timeline AS (PARTITION BY asset_id ORDER BY load_date)"


def _trailing_window_sql(start_days_ago: int, end_days_ago: int = 0) -> str:
    return f"(timeline RANGE BETWEEN INTERVAL {start_days_ago} DAYS PRECEDING AND INTERVAL {end_days_ago} DAYS PRECEDING)"


def _normalize_label_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '')"


LATEST_SNAPSHOT = f"SELECT * FROM ({CURRENT_ROWS}) WHERE load_date = {_LATEST_DATE}"

DAILY_SHARES = f"""
    SELECT load_date, asset_id, market_cap, {models.percent("market_cap", "total")} AS market_share_pct,
        {models.percent("running", "total")} AS cumulative_share_pct
    FROM (SELECT *, sum(market_cap) OVER (PARTITION BY load_date) AS total,
              sum(market_cap) OVER (PARTITION BY load_date ORDER BY market_cap DESC) AS running
          FROM ({CURRENT_ROWS}))"""

TOP_MOVERS = f"""
    SELECT load_date, if(change_24h > 0, 'gainer', 'loser') AS side,
        row_number() OVER (PARTITION BY load_date, side ORDER BY abs(change_24h) DESC, asset_id)::INT AS place,
        asset_id, symbol, price_usd, change_24h, market_cap
    FROM ({CURRENT_ROWS}) WHERE change_24h <> 0 QUALIFY place <= 10"""

CATEGORY_BREAKDOWN = f"""
    SELECT load_date, coalesce(size, 'All') AS rank_category, coalesce(movement, 'All') AS price_movement_category,
        count(*) AS asset_count, sum(market_cap) AS total_market_cap,
        {models.mean("change_24h", 18, 8)} AS avg_change_24h
    FROM (SELECT *, {models.rank_category("rank")} AS size, {models.movement_category("change_24h")} AS movement
          FROM ({CURRENT_ROWS}))
    GROUP BY load_date, CUBE (size, movement)"""

BREADTH = f"""
    WITH compared AS (
        SELECT *, max(price_usd) OVER {_trailing_window_sql(30, 1)} AS high, min(price_usd) OVER {_trailing_window_sql(30, 1)} AS low
        FROM ({CURRENT_ROWS}) {_ASSET_WINDOW})
    SELECT load_date, count(*) FILTER (change_24h > 0) AS growing_count,
        count(*) FILTER (change_24h < 0) AS declining_count,
        sum(growing_count - declining_count) OVER (ORDER BY load_date)::BIGINT AS advance_decline_line,
        count(*) FILTER (price_usd > high) AS new_highs, count(*) FILTER (price_usd < low) AS new_lows
    FROM compared GROUP BY load_date"""

CONCENTRATION = f"""
    WITH placed AS (
        SELECT load_date, market_cap, count(*) OVER whole AS n, sum(market_cap) OVER whole AS total,
            row_number() OVER down AS place, sum(market_cap) OVER down AS running
        FROM ({_POSITIVE_ROWS})
        WINDOW whole AS (PARTITION BY load_date), down AS (PARTITION BY load_date ORDER BY market_cap DESC, asset_id))
    SELECT load_date, count(*) AS asset_count, sum((market_cap / total) ** 2) AS hhi,
        sum((n + 1 - 2 * place) * market_cap) / (n * total) AS gini,
        sum(market_cap) FILTER (place <= 10) / total AS top_10_share,
        min(place) FILTER (10 * running >= 9 * total) AS assets_for_90_pct
    FROM placed GROUP BY load_date, n, total"""

RANK_CATEGORY_CHANGES = f"""
    WITH grid AS (
        SELECT asset_id, load_date, rank, if(price_usd IS NULL, 'Absent', {models.rank_category("rank")}) AS category
        FROM (SELECT asset_id, unnest((SELECT list(DISTINCT load_date) FROM asset_history)) AS load_date
              FROM asset_history GROUP BY asset_id)
        LEFT JOIN ({CURRENT_ROWS}) USING (asset_id, load_date))
    SELECT asset_id, load_date, lag(load_date) OVER timeline AS previous_date,
        lag(category) OVER timeline AS from_category, category AS to_category,
        lag(rank) OVER timeline AS from_rank, rank AS to_rank
    FROM grid {_ASSET_WINDOW} QUALIFY from_category <> to_category"""

LISTING_COHORTS = f"""
    WITH seen AS (
        SELECT *, min(week) OVER (PARTITION BY asset_id) AS cohort_week
        FROM (SELECT DISTINCT asset_id, date_trunc('week', load_date)::DATE AS week FROM asset_history)),
    cohorts AS (
        SELECT cohort_week, count(DISTINCT asset_id) AS cohort_size,
            unnest(generate_series(0, ({_LATEST_DATE} - cohort_week) // 7))::INT AS weeks_since
        FROM seen GROUP BY cohort_week)
    SELECT cohorts.cohort_week, weeks_since, cohort_size, count(asset_id) AS active_assets,
        active_assets / cohort_size AS survival
    FROM cohorts LEFT JOIN seen ON seen.cohort_week = cohorts.cohort_week AND week - seen.cohort_week = 7 * weeks_since
    GROUP BY 1, 2, 3"""

CAP_WEIGHTED_INDEX = f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY load_date) AS day FROM ({_POSITIVE_ROWS})),
    links AS (
        SELECT today.load_date, count(earlier.asset_id) AS member_count,
            coalesce(sum(today.price_usd / earlier.price_usd * earlier.market_cap) / sum(earlier.market_cap), 1)
                AS growth_factor
        FROM numbered today LEFT JOIN numbered earlier
            ON earlier.asset_id = today.asset_id AND earlier.day = today.day - 1
        GROUP BY today.load_date)
    SELECT *, 1000 * product(growth_factor) OVER (ORDER BY load_date) AS index_level FROM links"""

CAP_ATTRIBUTION = f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY load_date) AS day FROM ({_POSITIVE_ROWS})),
    earlier AS (SELECT asset_id, day + 1 AS day, price_usd AS old_price, market_cap AS old_cap FROM numbered)
    SELECT max(load_date) AS load_date, sum(market_cap) AS total_market_cap,
        100 * (sum(market_cap) - sum(old_cap)) / sum(old_cap) AS change_pct,
        100 * coalesce(sum(old_cap / old_price * (price_usd - old_price)), 0) / sum(old_cap) AS from_prices_pct,
        100 * coalesce(sum(market_cap - old_cap / old_price * price_usd), 0) / sum(old_cap) AS from_supply_pct,
        100 * sum(if(old_cap IS NULL, market_cap, 0)) / sum(old_cap) AS from_listings_pct,
        100 * sum(if(market_cap IS NULL, -old_cap, 0)) / sum(old_cap) AS from_delistings_pct
    FROM numbered FULL JOIN earlier USING (asset_id, day)
    GROUP BY day HAVING count(market_cap) > 0 AND count(old_cap) > 0"""

CAPPED_WEIGHTS = f"""
    WITH RECURSIVE weights AS (
        SELECT load_date, asset_id, market_cap / sum(market_cap) OVER (PARTITION BY load_date) AS raw_weight,
            count(*) OVER (PARTITION BY load_date) AS n
        FROM ({_POSITIVE_ROWS})),
    passes AS (
        SELECT DISTINCT load_date, 1::DOUBLE AS scale, 0 AS pass FROM weights WHERE n > 10
        UNION ALL
        SELECT load_date, greatest(scale, (1 - 0.1 * count(*) FILTER (scale * raw_weight > 0.1))
            / sum(raw_weight) FILTER (scale * raw_weight <= 0.1)), pass + 1
        FROM passes JOIN weights USING (load_date) WHERE pass < 10 GROUP BY load_date, scale, pass)
    SELECT load_date, asset_id, raw_weight, if(n <= 10, 1 / n, least(0.1, scale * raw_weight)) AS capped_weight
    FROM weights LEFT JOIN (FROM passes WHERE pass = 10) USING (load_date)"""

DAILY_RETURNS = f"""
    SELECT asset_id, load_date, price_usd, lag(price_usd) OVER timeline AS previous_price,
        (load_date - lag(load_date) OVER timeline)::INT AS gap_days,
        100 * (price_usd - previous_price) / nullif(previous_price, 0) AS return_pct,
        CASE WHEN gap_days <> 1 OR previous_price = 0 THEN NULL
             WHEN abs(abs(return_pct - change_24h) - 1) > 1e-6 THEN abs(return_pct - change_24h) > 1
             ELSE abs(100 * (price_usd - previous_price) - change_24h * previous_price) > abs(previous_price)
        END AS disagrees
    FROM ({CURRENT_ROWS}) {_ASSET_WINDOW}"""

_TRAILING_RETURNS = ", ".join(
    f"100 * (latest / nullif(arg_max(price, load_date) FILTER (age >= {days}), 0) - 1) AS return_{days}d_pct"
    for days in (7, 30, 90)
)

TRAILING_PERFORMANCE = f"""
    WITH prices AS (
        SELECT asset_id, load_date, price_usd AS price, {_LATEST_DATE} - load_date AS age FROM ({CURRENT_ROWS}))
    SELECT asset_id, latest AS price_usd, {_TRAILING_RETURNS}, max(price) AS record_price,
        first(load_date ORDER BY price DESC, load_date) AS record_date,
        100 * (record_price - latest) / nullif(record_price, 0) AS below_record_pct
    FROM prices JOIN (SELECT asset_id, price AS latest FROM prices WHERE age = 0) USING (asset_id)
    GROUP BY asset_id, latest"""

ROLLING_STATS = f"""
    SELECT asset_id, load_date, avg(price_usd) OVER {_trailing_window_sql(6)} AS avg_price_7d,
        avg(price_usd) OVER {_trailing_window_sql(29)} AS avg_price_30d, count(*) OVER {_trailing_window_sql(29)} AS days_30d,
        min(price_usd) OVER {_trailing_window_sql(29)} AS low_30d, max(price_usd) OVER {_trailing_window_sql(29)} AS high_30d,
        stddev_samp(change_24h) OVER {_trailing_window_sql(29)} AS volatility_30d
    FROM ({CURRENT_ROWS}) {_ASSET_WINDOW}"""

PERIOD_CANDLES = f"""
    SELECT asset_id, grain, date_trunc(grain, load_date)::DATE AS period_start,
        arg_min(price_usd, load_date) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
        arg_max(price_usd, load_date) AS close_price, arg_max(market_cap, load_date) AS close_market_cap,
        min(rank) AS best_rank, count(*) AS day_count
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({CURRENT_ROWS})) GROUP BY ALL"""

MAX_DRAWDOWN = f"""
    WITH prices AS (
        SELECT asset_id, load_date, price_usd, max(price_usd) OVER timeline AS peak
        FROM ({_POSITIVE_ROWS}) {_ASSET_WINDOW}),
    troughs AS (
        SELECT asset_id, load_date AS trough_date, peak AS top, 100 * (peak - price_usd) / peak AS fall
        FROM prices WHERE price_usd < peak
        QUALIFY row_number() OVER (PARTITION BY asset_id
            ORDER BY {models.unscaled_value("price_usd", 8)} / {models.unscaled_value("peak", 8)}, load_date) = 1)
    SELECT asset_id, coalesce(fall, 0) AS max_drawdown_pct, min(load_date) FILTER (price_usd = top) AS peak_date,
        trough_date, min(load_date) FILTER (load_date > trough_date AND price_usd >= top) AS recovery_date
    FROM prices LEFT JOIN troughs USING (asset_id) GROUP BY asset_id, fall, trough_date"""

MOVEMENT_STREAKS = f"""
    WITH marked AS (
        SELECT *, (lag(load_date) OVER timeline = load_date - 1
            AND sign(lag(change_24h) OVER timeline) = sign(change_24h)) IS NOT TRUE AS is_start
        FROM ({CURRENT_ROWS}) {_ASSET_WINDOW}),
    numbered AS (SELECT *, max(load_date) FILTER (is_start) OVER timeline AS start_date FROM marked {_ASSET_WINDOW})
    SELECT asset_id, start_date, max(load_date) AS end_date, if(min(change_24h) > 0, 'up', 'down') AS direction,
        count(*) AS day_count, sum(change_24h)::DECIMAL(28, 8) AS change_sum, end_date = {_LATEST_DATE} AS is_ongoing
    FROM numbered WHERE change_24h <> 0 GROUP BY asset_id, start_date HAVING count(*) >= 3"""

FILLED_CALENDAR = f"""
    WITH days AS (
        SELECT asset_id, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS calendar_date
        FROM asset_history GROUP BY asset_id)
    SELECT days.asset_id, calendar_date, load_date AS source_date, price_usd, market_cap,
        load_date < calendar_date AS is_filled
    FROM days ASOF JOIN ({CURRENT_ROWS}) known ON known.asset_id = days.asset_id AND calendar_date >= load_date"""

LABEL_PERIODS = f"""
    WITH marked AS (
        SELECT *, [symbol, asset_name] IS DISTINCT FROM lag([symbol, asset_name]) OVER timeline AS is_start
        FROM ({CURRENT_ROWS}) {_ASSET_WINDOW}),
    numbered AS (SELECT *, count(*) FILTER (is_start) OVER timeline::INT AS version_no FROM marked {_ASSET_WINDOW})
    SELECT asset_id, version_no, symbol, asset_name, min(load_date) AS valid_from,
        lead(valid_from) OVER (PARTITION BY asset_id ORDER BY version_no) AS valid_to, count(*) AS days_seen
    FROM numbered GROUP BY asset_id, version_no, symbol, asset_name"""

SMOOTHED_TREND = f"""
    WITH RECURSIVE prices AS (
        SELECT asset_id, load_date, price_usd::DOUBLE AS price, row_number() OVER timeline AS day,
            (price_usd - lag(price_usd) OVER timeline)::DOUBLE AS step
        FROM ({CURRENT_ROWS}) {_ASSET_WINDOW}),
    trend AS (
        SELECT asset_id, load_date, day, price AS ema_12, price AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
        FROM prices WHERE day = 1
        UNION ALL
        SELECT prices.asset_id, prices.load_date, prices.day, ema_12 + (price - ema_12) * 2 / 13,
            ema_26 + (price - ema_26) * 2 / 27, (13 * gain + greatest(step, 0)) / 14,
            (13 * loss + greatest(-step, 0)) / 14
        FROM trend JOIN prices ON prices.asset_id = trend.asset_id AND prices.day = trend.day + 1)
    SELECT asset_id, load_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM trend"""

BETAS = f"""
    WITH assets AS ({CURRENT_ROWS}),
    market AS (
        SELECT load_date, first(change_24h ORDER BY market_cap DESC, asset_id) AS benchmark
        FROM assets WHERE symbol = 'BTC' GROUP BY load_date)
    SELECT asset_id, count(*) AS day_count,
        CASE WHEN min(benchmark) < max(benchmark) THEN regr_slope(change_24h, benchmark) END AS beta,
        CASE WHEN min(benchmark) < max(benchmark) AND min(change_24h) < max(change_24h)
             THEN corr(change_24h, benchmark) END AS correlation
    FROM assets JOIN market USING (load_date) WHERE change_24h IS NOT NULL AND benchmark IS NOT NULL
    GROUP BY asset_id HAVING count(*) >= 20"""


def _build_correlations_sql(asset_ids_sql: str, min_days: int) -> str:
    return f"""
    WITH changes AS (FROM ({CURRENT_ROWS}) WHERE change_24h IS NOT NULL AND asset_id IN ({asset_ids_sql}))
    SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS day_count,
        CASE WHEN min(a.change_24h) < max(a.change_24h) AND min(b.change_24h) < max(b.change_24h)
             THEN corr(a.change_24h, b.change_24h) END AS correlation
    FROM changes a JOIN changes b ON a.load_date = b.load_date AND a.asset_id < b.asset_id
    GROUP BY asset_a, asset_b HAVING count(*) >= {min_days}"""


TOP_CORRELATIONS = _build_correlations_sql(
    f"SELECT asset_id FROM ({LATEST_SNAPSHOT}) WHERE rank <= 100", 20
)

ALL_COMOVING_PAIRS = f"FROM ({_build_correlations_sql('SELECT asset_id FROM asset_history', 60)}) WHERE correlation >= 0.95"

LINEAGES = f"""
    WITH RECURSIVE labels AS (
        SELECT DISTINCT asset_id, {_normalize_label_sql("symbol")} AS symbol, {_normalize_label_sql("asset_name")} AS name FROM asset_history),
    links AS (
        SELECT DISTINCT a.asset_id AS relative, b.asset_id AS further FROM labels a JOIN labels b USING (symbol, name)),
    reach AS (
        SELECT asset_id, asset_id AS relative FROM labels
        UNION SELECT asset_id, further FROM reach JOIN links USING (relative))
    SELECT asset_id, min(relative) AS lineage_id, count(*) AS lineage_size, min(first_date) AS lineage_first_date
    FROM reach
    JOIN (SELECT asset_id AS relative, min(load_date) AS first_date FROM asset_history GROUP BY 1) USING (relative)
    GROUP BY asset_id"""

TURNOVER = f"""
    WITH quotes AS (
        SELECT *, {models.parse_decimal("volumeusd24hr", 38, 2)} AS reported, if(reported >= 0, reported, NULL) AS volume
        FROM ({models.ASSET_QUOTES})
        QUALIFY row_number() OVER (
            PARTITION BY id, load_date ORDER BY api_timestamp DESC, market_cap DESC, volume DESC, rank DESC) = 1)
    SELECT load_date, {models.rank_category("rank")} AS rank_category, count(*) AS asset_count,
        count(volume) AS assets_with_volume, sum(volume) AS total_volume,
        sum(market_cap) FILTER (volume IS NOT NULL) AS total_market_cap, total_volume / total_market_cap AS turnover
    FROM quotes GROUP BY load_date, rank_category"""

_DATED_TICKS = f"SELECT *, epoch_ms(api_timestamp)::DATE AS quote_date FROM ({TICKS})"

TIME_WEIGHTED_PRICES = f"""
    WITH held AS (
        SELECT *, coalesce(lead(api_timestamp) OVER (PARTITION BY asset_id, quote_date ORDER BY api_timestamp),
            epoch_ms((quote_date + 1)::TIMESTAMP)) - api_timestamp AS held_ms
        FROM ({_DATED_TICKS}))
    SELECT asset_id, quote_date, count(*) AS tick_count, sum(held_ms)::BIGINT AS covered_ms,
        sum(price_usd::DOUBLE * held_ms) / covered_ms AS weighted_price
    FROM held GROUP BY asset_id, quote_date"""

PRICES_IN_BTC = f"""
    WITH btc AS (
        SELECT api_timestamp AS quoted_at, max(price_usd) AS price FROM ({models.TYPED_QUOTES})
        WHERE is_valid AND symbol = 'BTC' GROUP BY ALL)
    SELECT asset_id, api_timestamp, price_usd,
        if(api_timestamp - quoted_at <= 3600000, quoted_at, NULL) AS btc_timestamp,
        if(btc_timestamp IS NULL, NULL, price) AS btc_price_usd, price_usd / btc_price_usd AS price_btc
    FROM ({TICKS}) ASOF LEFT JOIN btc ON api_timestamp >= quoted_at"""

STALE_PRICE_RUNS = f"""
    WITH marked AS (
        SELECT *, price_usd IS DISTINCT FROM lag(price_usd) OVER (PARTITION BY asset_id ORDER BY api_timestamp) AS moved
        FROM ({TICKS})),
    numbered AS (
        SELECT *, max(api_timestamp) FILTER (moved) OVER (PARTITION BY asset_id ORDER BY api_timestamp) AS since
        FROM marked)
    SELECT asset_id, since AS first_timestamp, max(api_timestamp) AS last_timestamp, price_usd, count(*) AS tick_count
    FROM numbered GROUP BY ALL HAVING tick_count >= 3 AND last_timestamp - since >= 12 * 3600000"""

PRICE_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(price_usd::DECIMAL(34, 10)) OVER day AS middle, abs(price_usd - middle) AS distance
        FROM ({_DATED_TICKS}) WINDOW day AS (PARTITION BY asset_id, quote_date) QUALIFY count(*) OVER day >= 3),
    spread AS (SELECT *, median(distance) OVER (PARTITION BY asset_id, quote_date) AS deviation FROM centred)
    SELECT asset_id, api_timestamp, price_usd, middle::DOUBLE AS median_price, deviation::DOUBLE AS median_deviation
    FROM spread WHERE distance > 10 * deviation AND 5 * distance > middle"""
