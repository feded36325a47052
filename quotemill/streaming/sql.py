"""DuckDB batch queries that give tests the expected output of each streaming job once all input is processed."""

from quotemill.models import sql as models

STREAMED_RAW_ROWS = models.raw_rows_sql(
    f"SELECT DISTINCT * FROM ({models.ACCEPTED_RESPONSES})"
)

PRICE_BOARD = f"""
    SELECT asset_id, symbol, api_timestamp, price_usd, change_24h, market_cap,
        min(api_timestamp) OVER (PARTITION BY asset_id) AS first_timestamp
    FROM ({models.ASSET_QUOTES})
    QUALIFY row_number() OVER (PARTITION BY asset_id
        ORDER BY api_timestamp DESC, price_usd DESC, market_cap DESC, change_24h DESC, symbol DESC) = 1"""

HOURLY_CANDLES = f"""
    SELECT asset_id, date_trunc('hour', epoch_ms(api_timestamp)) AS hour_start,
        arg_min(price_usd, api_timestamp) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
        arg_max(price_usd, api_timestamp) AS close_price, count(*) AS tick_count
    FROM ({models.TICKS}) GROUP BY ALL"""

QUOTES_AGAINST_HISTORY = f"""
    WITH last_prices AS (
        SELECT asset_id, load_date AS history_date, price_usd AS history_price FROM asset_history
        QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY load_date DESC, {models.NEWEST_FIRST}) = 1)
    SELECT DISTINCT asset_id, api_timestamp, price_usd, history_date, history_price,
        100 * (price_usd - history_price) / nullif(history_price, 0) AS move_pct, history_date IS NULL AS is_new_asset
    FROM ({models.ASSET_QUOTES}) LEFT JOIN last_prices USING (asset_id)"""

QUALITY_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, quoted_at) - to_minutes(minutes_back) AS window_start,
        count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (load_datetime > quoted_at + INTERVAL 1 HOUR) AS late_rows,
        invalid_rows > 0.05 * row_count AS is_alert
    FROM (SELECT *, epoch_ms(api_timestamp) AS quoted_at, unnest([0, 15, 30, 45]) AS minutes_back
          FROM ({models.TYPED_QUOTES}))
    GROUP BY window_start"""

FEED_SESSIONS = """
    WITH marked AS (
        SELECT *, api_timestamp - lag(api_timestamp) OVER (PARTITION BY id ORDER BY api_timestamp) AS gap
        FROM (SELECT DISTINCT id, api_timestamp FROM raw_assets WHERE id IS NOT NULL)),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 7 * 3600000) OVER (PARTITION BY id ORDER BY api_timestamp) AS pauses
        FROM marked)
    SELECT id AS asset_id, min(api_timestamp) AS first_timestamp, max(api_timestamp) AS last_timestamp,
        count(*) AS quote_count
    FROM numbered GROUP BY id, pauses"""

MOVE_ALERTS = f"""
    SELECT *, {models.movement_category("change_24h")} AS price_movement_category,
        lag(price_movement_category) OVER (PARTITION BY asset_id ORDER BY api_timestamp) AS previous_category
    FROM (SELECT asset_id, api_timestamp, max(change_24h) AS change_24h FROM ({models.ASSET_QUOTES})
          WHERE change_24h IS NOT NULL GROUP BY ALL)
    QUALIFY price_movement_category LIKE 'Strong%' AND price_movement_category IS DISTINCT FROM previous_category"""
