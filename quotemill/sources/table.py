"""Fixed-schema Parquet tables and the write operations available to jobs.

Plain Parquet has no transactions, so a table supports only one writer at a time. Overwrites are staged next to the
existing data and then swapped in, so they can read from the table itself, and a failure leaves either the old rows or
the new ones.
"""

import re
import secrets
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from quotemill.functions.times import filing_date, month_number
from quotemill.operators.dates import Dates
from quotemill.operators.groups import semi_join
from quotemill.schemas import DATE, INT
from quotemill.session import checkpointed
from quotemill.sources.files import Location, is_data
from quotemill.sources.swaps import STAGING, Swap, move_data_files

# Column added by ``located`` that holds each row's file path, relative to the table root.
STORED_IN = "stored_in"


@dataclass(frozen=True)
class PartitionSpec:
    """Defines a table's partition column ``name`` and how it is derived from the ``source`` column."""

    name: str
    data_type: DataType
    source: str
    derive: Callable[[Column], Column]

    def value(self) -> Column:
        return self.derive(col(self.source)).cast(self.data_type)


def partition_by_date(column: str) -> PartitionSpec:
    """Partition by the value of a date column."""
    return PartitionSpec(column, DATE, column, lambda day: day)


def partition_by_day(name: str, timestamp_column: str) -> PartitionSpec:
    """Partition by the calendar day of a timestamp column."""
    return PartitionSpec(
        name, DATE, timestamp_column, lambda timestamp: timestamp.cast(DATE)
    )


def partition_by_utc_date(name: str, epoch_ms_column: str) -> PartitionSpec:
    """Partition by the UTC date of an epoch-millisecond column."""
    return PartitionSpec(name, DATE, epoch_ms_column, filing_date)


def partition_by_month(name: str, column: str) -> PartitionSpec:
    """Partition by the calendar month of a date or timestamp column."""
    return PartitionSpec(name, INT, column, month_number)


def partition_by_hash(column: str, num_shards: int) -> PartitionSpec:
    """Hash-partition into a fixed number of shards, for tables with no date to partition by."""
    return PartitionSpec(
        "shard", INT, column, lambda key: pmod(xxhash64(key), lit(num_shards))
    )


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        return self.location.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.location.make_folder()

    def recover(self) -> None:
        """Complete any pending swaps. Every write calls this first. Recovery moves files, so a job that reads from
        and writes to the same table must call it before reading."""
        for swap in Swap.unfinished(self.location):
            swap.finish()

    def read(self) -> DataFrame:
        """Read all rows. Fails if the table has not been created."""
        return self._visible().to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows. A unique attempt ID prevents the write from committing leftover output of a killed job."""
        self.recover()
        attempt_id = secrets.randbelow(2**31)
        self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, commit_dir: Location) -> None:
        """Append rows idempotently, keyed on ``commit_dir``, a directory on the same file system as the table.

        Files are staged in that directory, so a retry after a failure moves only the remaining files.
        """
        self.recover()
        if not (written_dir := commit_dir / "written").exists():
            self._writer(df).parquet(
                (attempt_dir := commit_dir / uuid.uuid4().hex).path
            )
            attempt_dir.rename(written_dir)
        self.create()
        move_data_files(written_dir, self.location)
        self.spark.catalog.refreshByPath(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.recover()
        self._exchange(
            df, lambda staged_names: list(filter(is_data, self.location.names()))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        missing_columns = [name for name in self.schema.names if name not in df.columns]
        if missing_columns:
            raise ValueError(f"rows for {self.path} lack the columns {missing_columns}")
        return df.to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _file(self) -> Column:
        return col("_metadata.file_name")

    def _visible(self) -> DataFrame:
        """Return the table's rows as if all pending swaps had been applied."""
        df = self._scan(self.path)
        for swap in Swap.unfinished(self.location):
            replaced_paths = swap.outgoing()
            file_path = self._file()
            is_replaced = file_path.isin(replaced_paths) | substring_index(
                file_path, "/", 1
            ).isin(replaced_paths)
            df = df.filter(~is_replaced).unionByName(self._scan(swap.incoming.path))
        return df

    def _exchange(
        self, df: DataFrame, get_replaced_paths: Callable[[list[str]], Sequence[str]]
    ) -> None:
        """Stage ``df`` and swap it in. ``get_replaced_paths`` maps the staged entry names to the paths to replace."""
        with (self.location / STAGING).work_folder() as staging_dir:
            swap = Swap(self.location, staging_dir)
            self._writer(df).parquet(swap.incoming.path)
            swap.bind(get_replaced_paths(swap.incoming.names()))
            swap.finish()
        self.spark.catalog.refreshByPath(self.path)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A partitioned table, which lets jobs read and write only the partitions they need.

    If ``order`` is set, each write is range-partitioned on those columns into evenly sized, sorted files.
    """

    partitioning: PartitionSpec
    order: Sequence[str] = ()

    def partitions(self) -> list[str]:
        """Return the existing partition values in ascending order."""
        parents = [
            self.location,
            *(swap.incoming for swap in Swap.unfinished(self.location)),
        ]
        prefix = self._folder_name("")
        values = {
            name.removeprefix(prefix)
            for parent in parents
            for name in parent.names()
            if name.startswith(prefix)
        }
        return sorted(values, key=lambda value: (len(value), value))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return sorted(
            row[0]
            for row in df.select(self.partitioning.value().cast("string"))
            .distinct()
            .collect()
        )

    def read(self, dates: Dates = None) -> DataFrame:
        """Read all rows, or only those whose partition source column is in ``dates``, pruning other partitions."""
        if dates is None:
            return super().read()
        partitions = [self.partitioning.derive(lit(day)) for day in dates]
        return self._read_where(self._folder().isin(partitions)).filter(
            col(self.partitioning.source).isin(list(dates))
        )

    def read_partitions(self, partitions: Iterable[object]) -> DataFrame:
        """Read the given partitions."""
        return self._read_where(self._in_folders(partitions))

    def read_newest(self) -> DataFrame:
        """Read the latest non-empty partition, or all rows if there is none (e.g. in an unpartitioned file)."""
        for partition in reversed(self.partitions()):
            if not (df := self.read_partitions([partition])).isEmpty():
                return df
        return self.read()

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in their partitions. Appending only these is idempotent.

        ``keys`` must include the partition source column, so files outside its min/max range in ``df`` can be skipped.
        """
        if not self.partitions():
            return df
        source_col = col(self.partitioning.source)
        partition_col = self.partitioning.value().cast("string")
        partitions, min_value, max_value = df.agg(
            collect_set(partition_col), F.min(source_col), F.max(source_col)
        ).first()
        existing_df = self.read_partitions(partitions).filter(
            source_col.between(min_value, max_value)
        )
        return df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.rewrite(df, [])

    def rewrite(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the partitions present in ``df``, and drop any of ``partitions`` that receive no rows."""
        self.recover()
        partition_dirs = set(map(self._folder_name, partitions))
        self._exchange(
            df,
            lambda staged_names: sorted(
                filter(
                    is_data, {*partition_dirs, *staged_names} & {*self.location.names()}
                )
            ),
        )

    def located(self, partitions: Iterable[object]) -> DataFrame:
        """Read the given partitions with each row's file path in ``stored_in``, for use with :meth:`amend`."""
        self.recover()
        df = self._scan(self.path).filter(self._in_folders(partitions))
        return df.select(*self.schema.names, self._file().alias(STORED_IN))

    def located_since(self, start_date: date) -> DataFrame:
        """Read the date partitions on or after ``start_date``, with each row's file path."""
        return self.located(
            partition for partition in self.partitions() if partition >= str(start_date)
        )

    def amend(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the rows in ``old_df``, read via :meth:`located`, with ``new_df``. Neither may contain duplicates.

        Uses copy-on-write: rows present in both count as unchanged, so only files with a removed row are rewritten.
        """
        row_struct = struct(*self.schema.names).alias("row")
        file_path = col(STORED_IN)
        joined_df = old_df.select(row_struct, file_path).join(
            self._conform(new_df).select(row_struct, lit(True).alias("is_new")),
            "row",
            "full",
        )
        changes_df = checkpointed(
            joined_df.filter(file_path.isNull() | col("is_new").isNull())
        )
        change_count, affected_files = changes_df.agg(
            count("*"), collect_set(file_path)
        ).first()
        output_df = changes_df.filter(file_path.isNull()).select("row")
        if affected_files:
            partitions, file_names = zip(
                *(
                    path.removeprefix(self._folder_name("")).split("/")
                    for path in affected_files
                ),
                strict=True,
            )
            existing_df = (
                self._scan(self.path)
                .filter(self._in_folders(partitions))
                .filter(super()._file().isin(*file_names))
            )
            deleted_df = changes_df.filter(file_path.isNotNull())
            output_df = output_df.union(
                existing_df.filter(self._file().isin(affected_files))
                .select(row_struct)
                .join(deleted_df, "row", "left_anti")
            )
        if change_count:
            self._exchange(
                output_df.select("row.*"), lambda staged_names: affected_files
            )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows that match ``updates_df`` on ``keys`` with ``merge_fn(matched_df, updates_df)``.

        If the table has no partitions yet, ``updates_df`` is appended as is.
        """
        if not self.partitions():
            self.append(updates_df)
            return
        updates_df = checkpointed(updates_df)
        matched_df = semi_join(
            self.located(self.partitions_of(updates_df)), updates_df, keys
        )
        self.amend(matched_df, merge_fn(matched_df.drop(STORED_IN), updates_df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing any existing rows with the same keys. ``df`` must be unique on ``keys``."""
        self.merge(df, keys, lambda matched_df, updates_df: updates_df)

    def outgrown(self, max_writes: int = 64) -> list[str]:
        """Return partitions to compact: over twice the size of their largest write, or with over ``max_writes`` writes.

        Compacting only these limits write amplification: bytes rewritten stay proportional to bytes appended.
        """
        self.recover()
        partitions_to_compact = []
        for partition in self.partitions():
            bytes_by_write = Counter()
            for file_name, size in (
                (self.location / self._folder_name(partition)).sizes().items()
            ):
                bytes_by_write[
                    re.sub(r"^part-\d+-|[.-]c\d+\..*", "", file_name)
                ] += size
            if len(bytes_by_write) > max_writes or bytes_by_write.total() > 2 * max(
                bytes_by_write.values(), default=0
            ):
                partitions_to_compact.append(partition)
        return partitions_to_compact

    def _folder(self) -> Column:
        return col(self.partitioning.name)

    def _folder_name(self, value: object) -> str:
        return f"{self.partitioning.name}={value}"

    def _in_folders(self, partitions: Iterable[object]) -> Column:
        return (
            self._folder()
            .cast("string")
            .isin([str(partition) for partition in partitions])
        )

    def _file(self) -> Column:
        return concat(
            lit(self._folder_name("")),
            self._folder().cast("string"),
            lit("/"),
            super()._file(),
        )

    def _scan(self, path: str) -> DataFrame:
        data_fields = [
            field for field in self.schema if field.name != self.partitioning.name
        ]
        partition_field = StructField(
            self.partitioning.name, self.partitioning.data_type
        )
        return self.spark.read.schema(
            StructType([*data_fields, partition_field])
        ).parquet(path)

    def _read_where(self, partition_filter: Column) -> DataFrame:
        return self._visible().filter(partition_filter).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_column = self.partitioning.name
        df = self._conform(df).withColumn(partition_column, self.partitioning.value())
        if self.order:
            # Range partitioning splits large dates; the input partition ID as the last key splits even identical rows.
            repartitioned_df = df.repartitionByRange(*self.order, spark_partition_id())
            df = repartitioned_df.sortWithinPartitions(partition_column, *self.order)
        return df.write.partitionBy(partition_column)
