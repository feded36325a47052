"""Catalog registration of the five models so that other sessions can query them.

The views read the lake's directories by path, so each query lists the files again and picks up new loads. The two
reports are external tables over directories that each rebuild overwrites. Catalog entries last for the lifetime of
the application with Spark's in-memory catalog, and persist with a metastore.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.exact import percent_of
from quotemill.models.marts import REPORTING_NAMES, row_measures
from quotemill.plans.publish import publish_lake
from quotemill.schemas import SNAPSHOT_KEY, SNAPSHOTS, VERSION_ORDER
from quotemill.sources.files import Location
from quotemill.sources.lake import Lake
from quotemill.sources.swaps import STAGING
from quotemill.sources.table import Table

NAMESPACE_SETTING = "spark.quotemill.catalog.namespace"
LOCATION_SETTING = "spark.quotemill.catalog.location"
DEFAULT_NAMESPACE = "quotemill"


def _path_table_reference(table: Table) -> str:
    """Return a path-based SQL table reference, adding a Parquet schema file so the table is readable when empty."""
    if not (schema_file := table.location / "_common_metadata").exists():
        with (table.location / STAGING).work_folder() as staging:
            table.spark.createDataFrame([], table.schema).limit(0).write.parquet(
                (temp_dir := staging / "schema").path
            )
            (temp_dir / min(temp_dir.sizes())).rename(schema_file)
    return "parquet.`{}`".format(table.location.url().replace("`", "``"))


def _select_list(projection: DataFrame) -> str:
    """Render the expressions of a ``select`` as SQL, since the catalog stores views only as SQL text."""
    expressions = projection._jdf.queryExecution().analyzed().expressions()
    return ", ".join(
        expressions.apply(index).sql() for index in range(expressions.size())
    )


@dataclass(frozen=True)
class ModelCatalog:
    """Exposes the models in ``lake`` as ``<namespace>.<model>``."""

    lake: Lake
    namespace: str = DEFAULT_NAMESPACE

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", self.namespace, re.ASCII):
            raise ValueError(f"{self.namespace!r} is not the name of a namespace")

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Mapping[str, str]
    ) -> "ModelCatalog":
        """Create a catalog for the lake at ``LOCATION_SETTING``, using the namespace in ``NAMESPACE_SETTING``."""
        return cls(
            Lake(spark, settings[LOCATION_SETTING]),
            settings.get(NAMESPACE_SETTING, DEFAULT_NAMESPACE),
        )

    def name_of(self, model: str) -> str:
        return f"{self.namespace}.{model}"

    def publish(self) -> None:
        """Rebuild both report tables and register all models. The previous reports remain readable on failure."""
        publish_lake(self.lake)
        self.register()

    def register(self) -> None:
        """Register the lake's models in the catalog. No rows are written, so this is cheap for any new application."""
        lake, spark = self.lake, self.lake.spark
        namespace_url = Location(spark, f"{lake.root}/catalog").url()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {{home}}",
            home=namespace_url,
        )
        self._view("staged", self._staged_sql())
        self._view("enriched", self._enriched_sql())
        summary = lake.daily_summary
        self._view(
            "daily_summary",
            f"SELECT {', '.join(summary.schema.names)} FROM {_path_table_reference(summary)}",
        )
        for model, table in {
            "top_assets": lake.top_assets,
            "market_overview": lake.market_overview,
        }.items():
            name = self.name_of(model)
            table_url = table.location.url()
            if spark.catalog.tableExists(name):
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=table_url
                )
            else:
                spark.catalog.createTable(name, table_url, "parquet", table.schema)

    def _view(self, model: str, definition: str) -> None:
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(model)} AS {definition}"
        )

    def _staged_sql(self) -> str:
        key_cols = ", ".join(SNAPSHOT_KEY)
        order_cols = ", ".join(VERSION_ORDER)
        latest_sql = f"SELECT {key_cols}, max(struct({order_cols})) AS greatest FROM {_path_table_reference(self.lake.history)} GROUP BY {key_cols}"
        columns = ", ".join(
            f"{name} AS {REPORTING_NAMES.get(name, name)}" for name in SNAPSHOTS.names
        )
        return (
            f"SELECT {columns} FROM (SELECT {key_cols}, greatest.* FROM ({latest_sql}))"
        )

    def _enriched_sql(self) -> str:
        staged = self.name_of("staged")
        with_total_sql = f"(SELECT *, (SELECT sum(market_cap) FROM {staged}) AS total FROM {staged}) AS assets"
        assets = self.lake.spark.sql(f"SELECT * FROM {with_total_sql}").alias("assets")
        derived_cols = {
            "market_share_pct": percent_of(col("market_cap"), col("total")),
            **row_measures(),
        }
        columns = [
            *assets.columns[:-1],
            *[expr.alias(name) for name, expr in derived_cols.items()],
        ]
        return f"SELECT {_select_list(assets.select(*columns))} FROM {with_total_sql}"


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Read a model from any session that shares the catalog. The table is refreshed first because the session may
    have cached a stale file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
