"""Data lake layout: table definitions with their partitioning and sort order."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.session import scratch_path
from quotemill.sources.files import Location
from quotemill.sources.table import (
    PartitionedTable,
    PartitionSpec,
    Table,
    partition_by_date,
    partition_by_month,
)

_SNAPSHOT_ORDER = ("load_date", "asset_id")


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


class Lake:
    """The data lake tables under a single root directory.

    ``extra_fields`` lists additional asset fields to store as columns in the raw table. With ``all_fields``, the
    remaining fields are stored in a map column, so a new source field changes neither the schema nor old partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extra_fields: Sequence[str] = (),
        all_fields: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.extra_fields = tuple(extra_fields)
        self.all_fields = all_fields

        daily = partition_by_date("load_date")
        monthly = partition_by_month("load_month", "load_date")
        self.raw = self.partitioned(
            "raw_assets", schemas.raw_schema(extra_fields, all_fields), daily
        )
        self.core = self.partitioned(
            "core_assets", schemas.SNAPSHOTS, daily, _SNAPSHOT_ORDER
        )
        self.history = self.partitioned(
            "asset_history", schemas.SNAPSHOTS, monthly, _SNAPSHOT_ORDER
        )
        self.daily_summary = self.partitioned(
            "daily_summary", schemas.DAILY_SUMMARY, monthly
        )
        self.rejected_responses = self.partitioned(
            "rejected_responses", schemas.REJECTED_RESPONSES, daily
        )
        self.rejected_quotes = self.partitioned(
            "rejected_quotes", schemas.REJECTED_QUOTES, daily, ["load_date", "id"]
        )
        self.top_assets = self.table("top_assets", schemas.TOP_ASSETS)
        self.market_overview = self.table("market_overview", schemas.MARKET_OVERVIEW)
        self.asset_labels = self.table("asset_labels", schemas.ASSET_LABELS)
        self.check_report = self.table("check_report", schemas.CHECK_REPORT)
        self.run_log = Location(spark, f"{self.root}/run_log")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        extra_fields: Sequence[str] = (),
        all_fields: bool = False,
    ) -> "Lake":
        """Return a new, empty lake in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"), extra_fields, all_fields)

    def untimely_quotes(self, job_name: str) -> PartitionedTable:
        """Return the quarantine table for quotes whose timestamp is out of range for the given job's output."""
        return self.partitioned(
            f"untimely_quotes/{job_name}",
            schemas.REJECTED_QUOTES,
            partition_by_date("load_date"),
        )

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, table_path(self.root, name), schema)

    def partitioned(
        self,
        name: str,
        schema: StructType,
        partition_spec: PartitionSpec,
        sort_columns: Sequence[str] = (),
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            table_path(self.root, name),
            schema,
            partition_spec,
            sort_columns,
        )
