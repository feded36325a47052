"""Run checks and audits on a dataset directory. Quarantined rows are written to a scratch lake in shared storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import marts, quotes
from quotemill.plans.clean import quarantine_quotes
from quotemill.plans.ingest import quarantine_responses, validate_for_storage
from quotemill.quality import feed, summary
from quotemill.quality.assertions import MODEL_ASSERTIONS
from quotemill.quality.checks import list_violations, run_checks
from quotemill.quality.declared import run_declared_rules
from quotemill.session import checkpointed
from quotemill.sources import dataset
from quotemill.sources.lake import Lake


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for all 34 assertions on the models built from the history table, before publishing."""
    staged_df = marts.staged_assets(dataset.history(spark, data_dir))
    enriched_df = marts.enriched_assets(staged_df)
    models = {
        "staged": staged_df,
        "enriched": enriched_df,
        "top_assets": marts.top_assets(enriched_df),
        "market_overview": marts.market_overview(
            dataset.read_recent_history(spark, data_dir)
        ),
    }
    return run_checks(models, MODEL_ASSERTIONS)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail row-level assertions, once per failed assertion."""
    violations_df = list_violations(
        marts.staged_assets(dataset.history(spark, data_dir)),
        MODEL_ASSERTIONS["staged"],
    )
    return violations_df.select(
        "asset_id", "load_date", "check_kind", "column_name", "loaded_at"
    )


def declared_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every user-defined rule against the history and core tables."""
    tables = {
        "asset_history": dataset.history(spark, data_dir),
        "core_assets": dataset.core(spark, data_dir),
    }
    return run_declared_rules(dataset.rules(spark, data_dir), tables)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response and quarantine the rejected ones."""
    lake = Lake.scratch(spark)
    validated_df = checkpointed(
        feed.with_asset_counts(
            validate_for_storage(dataset.responses(spark, data_dir), lake)
        )
    )
    quarantine_responses(validated_df, lake)
    return validated_df.select(
        "response_id", "load_date", "verdict", "asset_count", "api_timestamp"
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each date's raw row count into rejected, superseded and retained rows."""
    return quotes.row_counts(quotes.aggregate_quotes(dataset.raw(spark, data_dir)))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw quotes that cleaning drops and return them with their rejection reasons."""
    lake = Lake.scratch(spark)
    quarantine_quotes(dataset.raw(spark, data_dir), lake)
    return lake.rejected_quotes.read()


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the asset fields and JSON types returned by the API on each date."""
    return feed.field_drift(dataset.responses(spark, data_dir))


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response counts per fetch run and which run the raw layer retains for each date."""
    return feed.fetch_runs(dataset.responses(spark, data_dir))


def raw_value_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable numbers per date and field, including those that cleaning silently nulls."""
    return feed.count_invalid_values(dataset.raw(spark, data_dir))


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which the archived daily summary is stale, missing or orphaned."""
    return summary.find_summary_discrepancies(*dataset.read_archive(spark, data_dir))
