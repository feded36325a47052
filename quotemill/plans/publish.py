"""Jobs that publish the five reporting models and run data quality checks on them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quotemill.models.marts import (
    enriched_assets,
    sort_for_report,
    market_overview,
    staged_assets,
    top_assets,
)
from quotemill.plans.warehouse import rebuild_summary
from quotemill.quality.assertions import MODEL_ASSERTIONS
from quotemill.quality.checks import run_checks
from quotemill.session import run_concurrently
from quotemill.sources.lake import Lake

MODEL_KINDS = {
    "staged": "view",
    "enriched": "view",
    "daily_summary": "view",
    "top_assets": "table",
    "market_overview": "table",
}


def _publish(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def publish_staged(history: DataFrame) -> DataFrame:
    """Publish and return the ``staged`` view."""
    return _publish("staged", staged_assets(history))


def publish_enriched(staged: DataFrame) -> DataFrame:
    """Publish and return the ``enriched`` view."""
    return _publish("enriched", enriched_assets(staged))


def publish_summary(lake: Lake) -> DataFrame:
    """Publish and return the ``daily_summary`` view over the stored summary."""
    return _publish("daily_summary", lake.daily_summary.read())


def publish_top_assets(enriched: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``top_assets`` table and return it in report order."""
    lake.top_assets.replace(top_assets(enriched))
    return _publish("top_assets", sort_for_report(lake.top_assets.read()))


def publish_overview(history: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``market_overview`` table and return it."""
    lake.market_overview.replace(market_overview(history))
    return _publish("market_overview", lake.market_overview.read())


def _publish_all(
    history: DataFrame, lake: Lake, recent: DataFrame
) -> dict[str, DataFrame]:
    """Publish all five models and return them by name.

    The stored summary must be up to date, and ``recent`` must be a subset of ``history`` covering its latest date.
    """
    staged = publish_staged(history)
    summary = publish_summary(lake)
    top_ranked, overview = run_concurrently(
        lake.spark,
        lambda: publish_top_assets(
            enriched_assets(staged_assets(history), summary=summary), lake
        ),
        lambda: publish_overview(recent, lake),
    )
    return {
        "staged": staged,
        "enriched": publish_enriched(staged),
        "daily_summary": summary,
        "top_assets": top_ranked,
        "market_overview": overview,
    }


def publish_models(history: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Build all five models from ``history`` in dependency order and register them as temporary views."""
    rebuild_summary(history, lake)
    return _publish_all(history, lake, recent=history)


def publish_lake(lake: Lake) -> dict[str, DataFrame]:
    """Publish the models from the lake's history table, assuming every load has refreshed the summary."""
    return _publish_all(lake.history.read(), lake, lake.history.read_newest())


def describe_models(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per published model with its row count, latest date and total market cap."""
    model_stats = [
        df.agg(
            lit(name).alias("model"),
            lit(MODEL_KINDS[name]).alias("kind"),
            count("*").alias("row_count"),
            F.max("load_date").alias("latest_date"),
            F.sum(
                "market_cap" if "market_cap" in df.columns else "total_market_cap"
            ).alias("market_cap_sum"),
        )
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, model_stats)


def check_models(
    history: DataFrame, lake: Lake, summary: DataFrame | None = None
) -> DataFrame:
    """Run all assertions on the views over ``history`` and the report tables, then save and return the results.

    If provided, ``summary`` supplies the market share denominator and must be up to date.
    """
    staged = staged_assets(history)
    models = {
        "staged": staged,
        "enriched": enriched_assets(staged, summary=summary),
        "top_assets": lake.top_assets.read(),
        "market_overview": lake.market_overview.read(),
    }
    lake.check_report.replace(run_checks(models, MODEL_ASSERTIONS))
    return lake.check_report.read()
