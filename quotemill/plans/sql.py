"""Independent DuckDB SQL reference queries that the tests use to verify batch job output."""

from quotemill.models import sql as models


def _loaded_history_sql(core_sql: str) -> str:
    return models.current_rows_sql(
        f"FROM asset_history UNION ALL FROM ({core_sql}) WHERE asset_id IS NOT NULL"
    )


def _describe_model_sql(
    model: str, kind: str, model_sql: str, market_cap_col: str
) -> str:
    return f"""
    SELECT '{model}' AS model, '{kind}' AS kind, count(*) AS row_count, max(load_date) AS latest_date,
        sum({market_cap_col}) AS market_cap_sum
    FROM ({model_sql})"""


def _describe_all_models_sql(current_sql: str, last_build_sql: str) -> str:
    """Build the model statistics query. Views use the current rows; tables use the rows as of their last build."""
    return " UNION ALL ".join(
        [
            _describe_model_sql(
                "staged", "view", models.staged_assets_sql(current_sql), "market_cap"
            ),
            _describe_model_sql(
                "enriched",
                "view",
                models.enriched_assets_sql(current_sql),
                "market_cap",
            ),
            _describe_model_sql(
                "daily_summary",
                "view",
                models.daily_summary_sql(current_sql),
                "total_market_cap",
            ),
            _describe_model_sql(
                "top_assets",
                "table",
                models.top_assets_sql(last_build_sql),
                "market_cap",
            ),
            _describe_model_sql(
                "market_overview",
                "table",
                models.market_overview_sql(last_build_sql),
                "total_market_cap",
            ),
        ]
    )


_FETCHED_CORE = models.core_rows_sql(models.INGESTED_ROWS)

LOADED_HISTORY = _loaded_history_sql("FROM core_assets")

SUMMARY_AFTER_LOAD = models.daily_summary_sql(LOADED_HISTORY)

TOP_ASSETS_AFTER_DAILY_RUN = models.top_assets_sql(_loaded_history_sql(_FETCHED_CORE))

SUMMARY_AFTER_DAILY_RUN = models.daily_summary_sql(_loaded_history_sql(_FETCHED_CORE))

PUBLISHED_MODELS = _describe_all_models_sql(models.CURRENT_ROWS, models.CURRENT_ROWS)

SERVED_MODELS = " UNION ALL ".join(
    f"SELECT '{phase}' AS phase, * EXCLUDE (kind) FROM ({stats_sql})"
    for phase, stats_sql in {
        "published": PUBLISHED_MODELS,
        "loaded": _describe_all_models_sql(LOADED_HISTORY, models.CURRENT_ROWS),
        "rebuilt": _describe_all_models_sql(LOADED_HISTORY, LOADED_HISTORY),
    }.items()
)

ROLLBACK_REPORT = f"""
    WITH marked AS (SELECT *, load_datetime = max(load_datetime) OVER () AS is_withdrawn FROM asset_history),
    lost AS (SELECT asset_id, load_date, count(*) AS withdrawn_rows FROM marked WHERE is_withdrawn GROUP BY ALL),
    remaining AS ({models.current_rows_sql("FROM marked WHERE NOT is_withdrawn")})
    SELECT asset_id, load_date, withdrawn_rows,
        CASE WHEN load_datetime IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
        symbol, asset_name, rank, price_usd, change_24h, market_cap, load_datetime, total_assets, total_market_cap
    FROM lost LEFT JOIN remaining USING (asset_id, load_date)
    LEFT JOIN ({models.daily_summary_sql("FROM remaining")}) USING (load_date)"""

CORE_AFTER_REFETCH = f"""
    WITH fetched AS ({_FETCHED_CORE})
    FROM fetched UNION ALL FROM ({models.CORE_ROWS}) WHERE load_date NOT IN (SELECT load_date FROM fetched)"""

BACKFILL_REPORT = f"""
    WITH held AS (SELECT asset_id, load_date, max(load_datetime) AS version FROM asset_history GROUP BY ALL),
    offered AS (
        FROM ({models.CORE_ROWS}) LEFT JOIN held USING (asset_id, load_date) WHERE asset_id IS NOT NULL),
    afterwards AS ({_loaded_history_sql(models.CORE_ROWS)})
    SELECT day AS load_date,
        (SELECT count(*) FROM offered WHERE load_date = day AND version IS NULL) AS inserted,
        (SELECT count(*) FROM offered WHERE load_date = day AND load_datetime > version) AS updated,
        (SELECT count(*) FROM offered WHERE load_date = day AND load_datetime <= version) AS not_newer,
        (SELECT count(*) FROM afterwards WHERE load_date = day) AS current_rows,
        (SELECT sum(market_cap) FROM afterwards WHERE load_date = day) AS total_market_cap
    FROM (SELECT DISTINCT load_date AS day FROM raw_assets)"""

COMPACTION_REPORT = f"""
    SELECT strftime(load_date, '%Y%m')::INT AS load_month, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
        count(DISTINCT load_date) AS date_count, sum(market_cap) AS market_cap_sum
    FROM ({models.CURRENT_ROWS})
    JOIN (SELECT asset_id, load_date, count(*) AS copies FROM asset_history GROUP BY ALL) USING (asset_id, load_date)
    GROUP BY load_month"""

EXPORTED_SNAPSHOT = "SELECT * FROM core_assets WHERE load_date = (SELECT max(load_date) FROM core_assets)"
