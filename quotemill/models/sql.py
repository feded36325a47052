"""Independent reference implementation of the models in DuckDB SQL, used by the tests to verify the Spark jobs.

The queries read the tables of a dataset directory by name. They favour readability over scalability.
"""

from quotemill.schemas import ASSET_FIELDS, TOP_ASSETS

NEWEST_FIRST = """load_datetime DESC NULLS LAST, market_cap DESC, price_usd DESC, change_24h DESC NULLS LAST,
    rank DESC NULLS LAST, symbol DESC NULLS LAST, asset_name DESC NULLS LAST"""


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides two integers, rounds half away from zero, and multiplies by ``10**-scale``."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif(({divisor})::HUGEINT, 0)"
    quotient = f"sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"(({quotient})::DECIMAL(38, 0) * {10**-scale:.{scale}f})"


def unscaled_value(value: str, scale: int) -> str:
    """Build SQL that converts a decimal with the given ``scale`` to its unscaled integer value."""
    return f"(({value})::DECIMAL(38, {scale}) * {10**scale})::HUGEINT"


def percent(part: str, total: str) -> str:
    return f"{rounded_quotient(unscaled_value(part, 2) + ' * 10000', unscaled_value(total, 2), 2)}::DECIMAL(18, 2)"


def mean(column: str, precision: int, scale: int) -> str:
    return f"{rounded_quotient(f'sum({unscaled_value(column, scale)})', f'count({column})', scale)}::DECIMAL({precision}, {scale})"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN CASE WHEN abs(try_cast({text} AS DOUBLE)) < 1e-{scale + 1} THEN 0
                  ELSE try_cast(trim({text}) AS DECIMAL({precision}, {scale})) END END"""


def rank_category(rank: str) -> str:
    return f"""CASE WHEN {rank} <= 10 THEN 'Top_10' WHEN {rank} <= 50 THEN 'Top_50'
        WHEN {rank} <= 100 THEN 'Top_100' ELSE 'Other' END"""


def movement_category(change: str) -> str:
    return f"""CASE WHEN {change} > 10 THEN 'Strong_Growth' WHEN {change} > 0 THEN 'Growth'
        WHEN {change} > -10 THEN 'Decline' ELSE 'Strong_Decline' END"""


def current_rows_sql(snapshots_query: str) -> str:
    return f"""
    SELECT * FROM ({snapshots_query})
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY {NEWEST_FIRST}) = 1"""


def typed_quotes_sql(raw_query: str) -> str:
    return f"""
    SELECT * REPLACE (
            CASE WHEN regexp_full_match(rank, ' *[+-]?[0-9]+ *') THEN try_cast(trim(rank) AS INT) END AS rank,
            try_cast(load_datetime AS TIMESTAMP) AS load_datetime),
        id AS asset_id, name AS asset_name,
        {parse_decimal("priceusd", 28, 8)} AS price_usd,
        {parse_decimal("changepercent24hr", 18, 8)} AS change_24h,
        {parse_decimal("marketcapusd", 38, 2)} AS market_cap,
        coalesce(price_usd > 0 AND market_cap > 0, false) AS is_valid
    FROM ({raw_query})"""


def core_rows_sql(raw_query: str) -> str:
    return current_rows_sql(f"""
    SELECT asset_id, symbol, asset_name, rank, price_usd, change_24h, market_cap, load_datetime, load_date
    FROM ({typed_quotes_sql(raw_query)}) WHERE is_valid""")


def daily_summary_sql(current_query: str) -> str:
    return f"""
    SELECT load_date, count(*) AS total_assets, sum(market_cap) AS total_market_cap,
        {mean("market_cap", 38, 2)} AS avg_market_cap, {mean("price_usd", 28, 8)} AS avg_price,
        max(price_usd) AS max_price, min(price_usd) AS min_price, {mean("change_24h", 18, 8)} AS avg_change_24h,
        count(*) FILTER (change_24h > 0) AS growing_count, count(*) FILTER (change_24h < 0) AS declining_count,
        count(*) FILTER (rank <= 10) AS top_10_count, count(*) FILTER (rank <= 50) AS top_50_count,
        count(change_24h) FILTER (movement = 'Strong_Growth') AS strong_growth_count,
        count(change_24h) FILTER (movement = 'Growth') AS growth_count,
        count(change_24h) FILTER (movement = 'Decline') AS decline_count,
        count(change_24h) FILTER (movement = 'Strong_Decline') AS strong_decline_count
    FROM (SELECT *, {movement_category("change_24h")} AS movement FROM ({current_query}))
    GROUP BY load_date"""


def staged_assets_sql(current_query: str) -> str:
    return f"""
    SELECT * RENAME (rank AS market_rank, change_24h AS price_change_24h_pct, load_datetime AS loaded_at)
    FROM ({current_query})"""


def enriched_assets_sql(current_query: str, share_window: str = "") -> str:
    product = f"{unscaled_value('price_usd', 8)} * {unscaled_value('price_change_24h_pct', 8)}"
    return f"""
    SELECT * EXCLUDE (total), {percent("market_cap", "total")} AS market_share_pct,
        {rank_category("market_rank")} AS rank_category,
        {movement_category("price_change_24h_pct")} AS price_movement_category,
        {rounded_quotient(product, str(10**16), 2)} AS price_change_usd
    FROM (SELECT *, sum(market_cap) OVER ({share_window}) AS total FROM ({staged_assets_sql(current_query)}))"""


def top_assets_sql(current_query: str) -> str:
    return f"SELECT {', '.join(TOP_ASSETS.names)} FROM ({enriched_assets_sql(current_query)}) WHERE market_rank <= 100"


def _build_overview_sql(current_query: str, dominance_caps_query: str) -> str:
    return f"""
    WITH assets AS ({current_query}),
    days AS (
        SELECT load_date, sum(market_cap) AS total, {mean("change_24h", 18, 8)} AS avg_change_24h,
            first(symbol ORDER BY price_usd DESC, symbol) AS highest_price_symbol,
            first(symbol ORDER BY change_24h DESC, symbol) FILTER (change_24h IS NOT NULL) AS top_gainer_symbol,
            first(symbol ORDER BY change_24h, symbol) FILTER (change_24h IS NOT NULL) AS top_loser_symbol,
            CASE WHEN sum(change_24h - 5) > 0 THEN 'Very Bullish' WHEN sum(change_24h) > 0 THEN 'Bullish'
                 WHEN sum(change_24h + 5) > 0 THEN 'Bearish' ELSE 'Very Bearish' END AS market_sentiment
        FROM assets GROUP BY load_date)
    SELECT load_date, total AS total_market_cap, {percent("btc", "total")} AS btc_dominance_pct,
        {percent("eth", "total")} AS eth_dominance_pct, days.* EXCLUDE (load_date, total)
    FROM days JOIN ({dominance_caps_query}) USING (load_date)"""


def market_overview_sql(current_query: str) -> str:
    latest_caps_query = """
    SELECT load_date, one.market_cap AS btc, other.market_cap AS eth
    FROM assets one JOIN assets other USING (load_date)
    WHERE one.symbol = 'BTC' AND other.symbol = 'ETH' AND load_date = (SELECT max(load_date) FROM assets)"""
    return _build_overview_sql(current_query, latest_caps_query)


def raw_rows_sql(accepted_query: str) -> str:
    fields = ", ".join(
        f"asset ->> '$.{name}' AS {name.lower()}" for name in ASSET_FIELDS
    )
    return rf"""
    SELECT {fields}, api_timestamp, load_date, strftime(load_datetime, '%Y-%m-%d %H:%M:%S') AS load_datetime
    FROM (SELECT *, unnest(regexp_replace(body, '([a-z]": *)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g') -> '$.data[*]')
              AS asset
          FROM ({accepted_query}))"""


CURRENT_ROWS = current_rows_sql("FROM asset_history")

TYPED_QUOTES = typed_quotes_sql("FROM raw_assets")

ASSET_QUOTES = f"SELECT * FROM ({TYPED_QUOTES}) WHERE is_valid AND asset_id IS NOT NULL"

TICKS = f"SELECT asset_id, api_timestamp, max(price_usd) AS price_usd FROM ({ASSET_QUOTES}) GROUP BY ALL"

VALIDATED_RESPONSES = """
    SELECT *, try_cast(document ->> '$.timestamp' AS BIGINT) AS api_timestamp,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY'
                  OR NOT list_has_all(['OBJECT'], json_type(document, '$.data[*]')) THEN 'no_data'
             WHEN api_timestamp IS NULL OR json_type(document, '$.timestamp') NOT LIKE '%BIGINT' THEN 'no_timestamp'
             WHEN json_array_length(document, '$.data') = 0 THEN 'empty_data'
             ELSE 'accepted' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)"""

ACCEPTED_RESPONSES = f"""
    SELECT load_date, load_datetime, document AS body, api_timestamp FROM ({VALIDATED_RESPONSES})
    WHERE verdict = 'accepted'"""

INGESTED_ROWS = raw_rows_sql(
    f"SELECT * FROM ({ACCEPTED_RESPONSES}) QUALIFY load_datetime = max(load_datetime) OVER (PARTITION BY load_date)"
)

CORE_ROWS = core_rows_sql("FROM raw_assets")

DAILY_SUMMARY = daily_summary_sql(CURRENT_ROWS)

STAGED_ASSETS = staged_assets_sql(CURRENT_ROWS)

ENRICHED_ASSETS = enriched_assets_sql(CURRENT_ROWS)

ENRICHED_ASSETS_BY_DAY = enriched_assets_sql(CURRENT_ROWS, "PARTITION BY load_date")

TOP_RANKED_ASSETS = top_assets_sql(CURRENT_ROWS)

MARKET_OVERVIEW = market_overview_sql(CURRENT_ROWS)

_MAX_DOMINANCE_CAPS = """
    SELECT load_date, max(market_cap) FILTER (symbol = 'BTC') AS btc, max(market_cap) FILTER (symbol = 'ETH') AS eth
    FROM assets GROUP BY load_date"""

MARKET_OVERVIEW_BY_DAY = _build_overview_sql(CURRENT_ROWS, _MAX_DOMINANCE_CAPS)
