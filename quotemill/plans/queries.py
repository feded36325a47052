"""Entry points that run the batch jobs end to end on a dataset directory.

Each function uses a scratch lake in the cluster's shared directory, leaves the dataset unmodified, and returns the
job's stored or published output.
"""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill.models.marts import enriched_assets, sort_for_report, staged_assets
from quotemill.models.responses import explode_field_values
from quotemill.operators.dates import collect_distinct_dates
from quotemill.plans import clean, daily, ingest, publish, repair, serving, warehouse
from quotemill.session import checkpointed, scratch_path
from quotemill.sources import dataset
from quotemill.sources.external import FORMAT_SETTING, OPTION_PREFIX, ExternalTable
from quotemill.sources.lake import Lake


def ingest_raw_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed date and return the raw layer."""
    lake = Lake.scratch(spark)
    ingest.ingest(dataset.responses(spark, data_dir), lake)
    return lake.raw.read()


def retain_all_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API fields, including unknown ones, and return the raw layer as one row per asset and field."""
    lake = Lake.scratch(spark, dataset.REPORTED_FIELDS, all_fields=True)
    ingest.ingest(dataset.responses(spark, data_dir), lake)
    return explode_field_values(lake.raw.read(), lake.extra_fields)


def clean_core_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw date and return the core layer."""
    lake = Lake.scratch(spark)
    clean.clean(dataset.raw(spark, data_dir), lake)
    return lake.core.read()


def load_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every core date into the existing history and return its current rows."""
    lake = Lake.scratch(spark)
    lake.history.append(dataset.history(spark, data_dir))
    warehouse.load(dataset.core(spark, data_dir), lake)
    return spark.table(warehouse.CURRENT_VIEW)


def build_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full history and return the published summary."""
    lake = Lake.scratch(spark)
    warehouse.rebuild_summary(dataset.history(spark, data_dir), lake)
    return publish.publish_summary(lake)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load core into the history, refresh the summary for the loaded dates only, and return the full summary."""
    lake = Lake.scratch(spark)
    core = dataset.core(spark, data_dir)
    warehouse.import_history(dataset.history(spark, data_dir), lake)
    warehouse.load_and_summarise(core, lake, collect_distinct_dates(core))
    return lake.daily_summary.read()


def stage_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current history rows with reporting column names."""
    return publish.publish_staged(dataset.history(spark, data_dir))


def enrich_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged rows with market share, categories and dollar change."""
    return publish.publish_enriched(stage_assets(spark, data_dir))


def enrich_assets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched rows with market share computed per date, so shares do not shrink as the history grows."""
    return enriched_assets(
        staged_assets(dataset.history(spark, data_dir)), share_scope="day"
    )


def build_top_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of assets ranked in the top 100 on each date."""
    enriched = enriched_assets(staged_assets(dataset.history(spark, data_dir)))
    return publish.publish_top_assets(enriched, Lake.scratch(spark))


def build_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market overview for the latest date."""
    return publish.publish_overview(
        dataset.read_recent_history(spark, data_dir), Lake.scratch(spark)
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five models and return summary statistics for each published model."""
    return publish.describe_models(
        publish.publish_models(dataset.history(spark, data_dir), Lake.scratch(spark))
    )


def serve_catalog_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the models in a catalog and return statistics read by another session after publish, load and rebuild."""
    # Use a unique namespace and location to avoid modifying models that are in use.
    namespace = f"{serving.DEFAULT_NAMESPACE}_{uuid.uuid4().hex}"
    settings = {
        serving.NAMESPACE_SETTING: namespace,
        serving.LOCATION_SETTING: scratch_path(spark, "lake"),
    }
    catalog = serving.ModelCatalog.from_settings(spark, settings)
    reader = spark.newSession()

    def capture_stats(phase: str) -> DataFrame:
        models = {
            model: serving.read_model(reader, f"{namespace}.{model}")
            for model in publish.MODEL_KINDS
        }
        return checkpointed(
            publish.describe_models(models)
            .select(lit(phase).alias("phase"), "*")
            .drop("kind")
        )

    warehouse.import_history(dataset.history(spark, data_dir), catalog.lake)
    catalog.publish()
    stats_after_publish = capture_stats("published")
    core = dataset.core(spark, data_dir)
    warehouse.load_and_summarise(core, catalog.lake, collect_distinct_dates(core))
    stats_after_load = capture_stats("loaded")
    catalog.publish()
    return stats_after_publish.union(stats_after_load).union(capture_stats("rebuilt"))


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for every landed date against the existing history and return the top-assets report."""
    lake = Lake.scratch(spark)
    responses = dataset.responses(spark, data_dir)
    warehouse.import_history(dataset.history(spark, data_dir), lake)
    daily.run_daily(responses, lake, collect_distinct_dates(responses))
    return sort_for_report(lake.top_assets.read())


def resume_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a daily run after the load stage, resume it using only the lake's stored state, and return the summary."""
    lake = Lake.scratch(spark)
    responses = dataset.responses(spark, data_dir)
    warehouse.import_history(dataset.history(spark, data_dir), lake)
    daily.run_daily(
        responses, lake, collect_distinct_dates(responses), stop_after="load"
    )

    reopened_lake = Lake(spark, lake.root)
    daily.resume_daily(reopened_lake)
    return reopened_lake.daily_summary.read().drop("load_datetime")


def rerun_fetched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fetched dates in the existing raw and core layers and return the core layer."""
    lake = Lake.scratch(spark)
    lake.raw.append(dataset.raw(spark, data_dir))
    clean.clean(lake.raw.read(), lake)
    repair.refetch(dataset.responses(spark, data_dir), lake)
    return lake.core.read()


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all raw dates into the existing history and report the changes per date."""
    lake = Lake.scratch(spark)
    lake.history.append(dataset.history(spark, data_dir))
    raw = dataset.raw(spark, data_dir)
    dates = collect_distinct_dates(raw) or [date.today()]
    return repair.backfill(raw, lake, first=dates[0], last=dates[-1])


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest history load and report on each affected key."""
    lake = Lake.scratch(spark)
    history = dataset.history(spark, data_dir)
    warehouse.import_history(history, lake)
    return repair.roll_back(
        lake, loaded_at=history.agg(F.max("load_datetime")).first()[0] or datetime.max
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every monthly history partition and report row counts before and after."""
    lake = Lake.scratch(spark)
    lake.history.append(dataset.history(spark, data_dir))
    return warehouse.compact(lake)


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest core date to a new ORC table and return the table's contents."""
    core = dataset.core(spark, data_dir)
    target = ExternalTable.from_settings(
        {FORMAT_SETTING: "orc", f"{OPTION_PREFIX}path": scratch_path(spark, "export")}
    )
    warehouse.export_snapshot(
        core, max(collect_distinct_dates(core), default=date.today()), target
    )
    return target.read(spark)
