"""Independent DuckDB reference queries for the checks and audits, used by the tests to verify the Spark jobs."""

import string

from quotemill.models import sql as models
from quotemill.models.sql import CURRENT_ROWS
from quotemill.quality.summary import MEASURES

_STAGED_FAILURE_CONDITIONS = {
    **{
        ("not_null", column): f"{column} IS NULL"
        for column in "asset_id symbol asset_name market_rank price_usd market_cap load_date loaded_at".split()
    },
    ("accepted_range", "market_rank"): "market_rank < 1",
    ("accepted_range", "price_usd"): "price_usd <= 0",
    ("accepted_range", "market_cap"): "market_cap <= 0",
}


def _required_column_conditions(
    kind: str, column: str, condition: str
) -> dict[tuple[str, str], str]:
    return {
        ("not_null", column): f"{column} IS NULL",
        (kind, column): f"NOT ({column} {condition})",
    }


_ENRICHED_FAILURE_CONDITIONS = (
    _required_column_conditions(
        "accepted_values",
        "rank_category",
        "IN ('Top_10', 'Top_50', 'Top_100', 'Other')",
    )
    | _required_column_conditions(
        "accepted_values",
        "price_movement_category",
        "IN ('Strong_Growth', 'Growth', 'Decline', 'Strong_Decline')",
    )
    | _required_column_conditions(
        "accepted_range", "market_share_pct", "BETWEEN 0 AND 100"
    )
)

_FAILURE_CONDITIONS = {
    "staged": _STAGED_FAILURE_CONDITIONS,
    "enriched": _ENRICHED_FAILURE_CONDITIONS,
    "top_assets": _ENRICHED_FAILURE_CONDITIONS
    | _required_column_conditions("accepted_range", "market_rank", "BETWEEN 1 AND 100"),
    "market_overview": _required_column_conditions(
        "accepted_range", "total_market_cap", "> 0"
    )
    | _required_column_conditions(
        "accepted_range", "btc_dominance_pct", "BETWEEN 0 AND 100"
    )
    | _required_column_conditions(
        "accepted_range", "eth_dominance_pct", "BETWEEN 0 AND 100"
    )
    | _required_column_conditions(
        "accepted_values",
        "market_sentiment",
        "IN ('Very Bullish', 'Bullish', 'Bearish', 'Very Bearish')",
    ),
}

_FAILURE_COUNTS = " UNION ALL ".join(
    f"SELECT '{model}', '{kind}', '{column}', count(*) FROM {model} WHERE {condition}"
    for model, conditions in _FAILURE_CONDITIONS.items()
    for (kind, column), condition in conditions.items()
)

CHECK_REPORT = f"""
    WITH staged AS ({models.STAGED_ASSETS}), enriched AS ({models.ENRICHED_ASSETS}),
        top_assets AS ({models.TOP_RANKED_ASSETS}), market_overview AS ({models.MARKET_OVERVIEW})
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'staged' AS model, 'unique' AS check_kind, 'asset_id,load_date' AS column_name, count(*) AS failures
        FROM (SELECT 1 FROM staged GROUP BY asset_id, load_date HAVING count(*) > 1)
        UNION ALL {_FAILURE_COUNTS})"""

STAGING_VIOLATIONS = f"WITH staged AS ({models.STAGED_ASSETS}) " + " UNION ALL ".join(
    f"SELECT asset_id, load_date, '{kind}' AS check_kind, '{column}' AS column_name, loaded_at FROM staged WHERE {condition}"
    for (kind, column), condition in _STAGED_FAILURE_CONDITIONS.items()
)

DECLARED_RULE_OUTCOMES = """
    WITH stored AS (
        SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
        FROM (SELECT 'asset_history' AS target_table, * FROM asset_history
              UNION ALL SELECT 'core_assets', * FROM core_assets)),
    cells AS (FROM stored UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no, target_table))))),
    tested AS (
        SELECT rules.*, list(value ORDER BY name) AS cell_values, cell_values[1] AS cell,
            try_cast(cell AS DECIMAL(38, 8)) AS amount
        FROM quality_rules rules JOIN cells USING (target_table)
        WHERE list_contains(target_columns, name) GROUP BY row_no, 1, 2, 3, 4, 5, 6, 7, 8),
    faults AS (
        SELECT rule_id FROM tested WHERE rule_kind = 'unique' GROUP BY rule_id, cell_values HAVING count(*) > 1
        UNION ALL
        SELECT rule_id FROM tested WHERE CASE rule_kind
            WHEN 'not_null' THEN cell IS NULL
            WHEN 'accepted_values' THEN cell IS NOT NULL AND list_contains(allowed_values, cell) IS NOT TRUE
            WHEN 'accepted_range' THEN amount < min_value OR amount > max_value
                OR (NOT is_inclusive AND amount IN (min_value, max_value)) END),
    validated AS (
        SELECT *, ['asset_id', 'symbol', 'asset_name'] AS texts,
            ['rank', 'price_usd', 'change_24h', 'market_cap'] AS amounts,
            texts || amounts || ['load_datetime', 'load_date'] AS every_column,
            target_table IN ('asset_history', 'core_assets') AND list_count(target_columns) = len(target_columns)
            AND (len(target_columns) = 1 OR rule_kind = 'unique' AND len(target_columns) > 1)
            AND list_has_all(CASE rule_kind WHEN 'accepted_values' THEN texts WHEN 'accepted_range' THEN amounts
                WHEN 'not_null' THEN every_column WHEN 'unique' THEN every_column END, target_columns) AS is_sound
        FROM quality_rules)
    SELECT rule_id, target_table, rule_kind,
        CASE WHEN is_sound THEN (SELECT count(*) FROM faults WHERE faults.rule_id = validated.rule_id) END AS failures,
        CASE WHEN is_sound IS NOT TRUE THEN 'error' WHEN rule_id IN (FROM faults) THEN 'fail' ELSE 'pass' END AS outcome
    FROM validated"""

RESPONSE_VERDICTS = f"""
    SELECT response_id, load_date, verdict,
        CASE WHEN verdict = 'accepted' THEN json_array_length(document, '$.data')::INT END AS asset_count,
        CASE WHEN verdict = 'accepted' THEN api_timestamp END AS api_timestamp
    FROM ({models.VALIDATED_RESPONSES})"""

FIELD_DRIFT = f"""
    WITH assets AS (
        SELECT load_date, asset, count(*) OVER (PARTITION BY load_date) AS element_count
        FROM (SELECT load_date, unnest(body -> '$.data[*]') AS asset FROM ({models.ACCEPTED_RESPONSES}))),
    fields AS (
        SELECT *, unnest(json_keys(asset)) AS field_name, lower(unnest(json_type(asset, '$.*'))) AS kind FROM assets)
    SELECT load_date, field_name,
        CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('boolean', 'null', 'object', 'array') THEN kind
             ELSE 'number' END AS json_type,
        count(*) AS occurrences, element_count, min(load_date) OVER (PARTITION BY field_name, json_type) AS first_seen
    FROM fields GROUP BY load_date, field_name, json_type, element_count"""

FETCH_RUNS = f"""
    SELECT load_date, load_datetime, count(*) AS responses, count(*) FILTER (verdict <> 'accepted') AS rejected,
        responses - rejected - count(DISTINCT body) FILTER (verdict = 'accepted') AS redelivered,
        sum(if(verdict = 'accepted', json_array_length(document, '$.data'), 0))::BIGINT AS asset_rows,
        asset_rows > 0 AND row_number() OVER (PARTITION BY load_date, asset_rows > 0 ORDER BY load_datetime DESC) = 1
            AS is_kept
    FROM ({models.VALIDATED_RESPONSES}) GROUP BY load_date, load_datetime"""

INVALID_VALUE_COUNTS = f"""
    SELECT load_date, field_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS missing,
        count(text) FILTER (is_lost) AS unreadable
    FROM (SELECT load_date, unnest(['rank', 'price_usd', 'change_24h', 'market_cap']) AS field_name,
              unnest([rank_text, priceusd, changepercent24hr, marketcapusd]) AS text,
              unnest([rank IS NULL, price_usd IS NULL, change_24h IS NULL, market_cap IS NULL]) AS is_lost
          FROM ({models.typed_quotes_sql("SELECT *, rank AS rank_text FROM raw_assets")}))
    GROUP BY load_date, field_name"""

ROW_COUNTS = f"""
    SELECT load_date, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
        count(*) FILTER (is_valid) AS valid_rows,
        valid_rows - count(DISTINCT [id]) FILTER (is_valid) AS superseded_rows,
        valid_rows - superseded_rows AS core_rows
    FROM ({models.TYPED_QUOTES}) GROUP BY load_date"""

REJECTED_QUOTES = f"""
    SELECT id, load_date, as_received AS load_datetime, api_timestamp, priceusd, marketcapusd,
        CASE WHEN priceusd IS NULL THEN 'price_missing' WHEN price_usd IS NULL THEN 'price_unreadable'
             WHEN price_usd <= 0 THEN 'price_not_positive' WHEN marketcapusd IS NULL THEN 'cap_missing'
             WHEN market_cap IS NULL THEN 'cap_unreadable' ELSE 'cap_not_positive' END AS reason
    FROM ({models.typed_quotes_sql("SELECT *, load_datetime AS as_received FROM raw_assets")}) WHERE NOT is_valid"""

DUPLICATE_KEYS = """
    SELECT asset_id, load_date, count(*) AS stored_rows, count(DISTINCT stored) AS distinct_rows,
        count(DISTINCT load_datetime) AS versions, min(load_datetime) AS first_loaded_at,
        max(load_datetime) AS last_loaded_at, distinct_rows > versions AS has_conflict
    FROM asset_history stored GROUP BY asset_id, load_date HAVING count(*) > 1"""

RECONCILIATION = f"""
    WITH ours AS (FROM core_assets WHERE asset_id IS NOT NULL),
    theirs AS (FROM ({CURRENT_ROWS}) WHERE load_date IN (SELECT load_date FROM core_assets))
    SELECT asset_id, load_date,
        CASE WHEN theirs.asset_id IS NULL THEN 'core_only' WHEN ours.asset_id IS NULL THEN 'history_only'
             WHEN ours.load_datetime > theirs.load_datetime THEN 'core_newer'
             WHEN ours.load_datetime < theirs.load_datetime THEN 'history_newer'
             WHEN ours IS NOT DISTINCT FROM theirs THEN 'same' ELSE 'conflict' END AS status,
        ours.load_datetime AS core_loaded_at, theirs.load_datetime AS history_loaded_at,
        ours.market_cap - theirs.market_cap AS market_cap_delta
    FROM ours FULL JOIN theirs USING (asset_id, load_date)"""

HISTORY_AS_OF = f"""
    SELECT *, (asset_id, load_date) IN (
        SELECT asset_id, load_date FROM asset_history WHERE load_datetime > '2024-01-16 11:00:00') AS revised_later
    FROM ({models.current_rows_sql("FROM asset_history WHERE load_datetime <= '2024-01-16 11:00:00'")})"""

REVISIONS = f"""
    WITH versions AS (
        FROM asset_history
        QUALIFY row_number() OVER (PARTITION BY asset_id, load_date, load_datetime ORDER BY {models.NEWEST_FIRST}) = 1)
    SELECT asset_id, load_date, load_datetime, lag(load_datetime) OVER loads AS previous_loaded_at,
        price_usd - lag(price_usd) OVER loads AS price_delta,
        market_cap - lag(market_cap) OVER loads AS market_cap_delta,
        rank IS DISTINCT FROM lag(rank) OVER loads AS rank_changed
    FROM versions WINDOW loads AS (PARTITION BY asset_id, load_date ORDER BY load_datetime)
    QUALIFY previous_loaded_at IS NOT NULL"""

LOAD_CALENDAR = """
    WITH calendar AS (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
        FROM asset_history),
    counted AS (
        SELECT load_date, count(asset_id) AS stored_rows, count(DISTINCT asset_id) AS asset_count,
            count(DISTINCT load_datetime) AS load_count, (max(load_datetime)::DATE - load_date)::INT AS lag_days
        FROM calendar LEFT JOIN asset_history USING (load_date) GROUP BY load_date)
    SELECT *, CASE WHEN stored_rows = 0 THEN 'missing'
        WHEN asset_count < 0.8 * lag(nullif(asset_count, 0) IGNORE NULLS) OVER (ORDER BY load_date) THEN 'partial'
        ELSE 'complete' END AS coverage
    FROM counted"""

SYMBOL_COLLISIONS = f"""
    SELECT load_date,
        translate(trim(symbol, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS symbol_key,
        count(*) AS asset_count, count(DISTINCT symbol) AS spellings, sum(market_cap) AS total_market_cap,
        first(asset_id ORDER BY market_cap DESC, asset_id) AS leading_asset_id
    FROM ({CURRENT_ROWS}) WHERE symbol_key <> '' GROUP BY ALL HAVING count(*) > 1"""

RANK_AUDIT = f"""
    SELECT asset_id, load_date, rank AS reported_rank,
        rank() OVER (PARTITION BY load_date ORDER BY market_cap DESC) AS cap_rank, rank - cap_rank AS rank_gap,
        nullif(count(rank) OVER (PARTITION BY load_date, rank), 0) AS rank_holders
    FROM ({CURRENT_ROWS})"""

_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM expected.{name} THEN '{name}' END"
    for name in sorted(MEASURES)
)

SUMMARY_DISCREPANCIES = f"""
    WITH expected AS ({models.daily_summary_sql(models.current_rows_sql("FROM archive_history"))}),
    loads AS (SELECT load_date, max(load_datetime) AS last_loaded_at FROM archive_history GROUP BY ALL),
    stored AS (
        FROM archive_summary
        QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY load_datetime DESC, refresh_id DESC) = 1)
    FROM (
        SELECT load_date,
            CASE WHEN refresh_id IS NULL THEN 'missing' WHEN last_loaded_at IS NULL THEN 'orphaned' ELSE 'stale' END
                AS status,
            [name FOR name IN [{_MISMATCHED_COLUMNS}] IF name IS NOT NULL AND status = 'stale'] AS differing_measures,
            stored.total_assets AS stored_assets, expected.total_assets AS expected_assets,
            stored.total_market_cap AS stored_market_cap, expected.total_market_cap AS expected_market_cap,
            stored.load_datetime AS refreshed_at, last_loaded_at
        FROM expected JOIN loads USING (load_date) FULL JOIN stored USING (load_date))
    WHERE status <> 'stale' OR len(differing_measures) > 0"""
