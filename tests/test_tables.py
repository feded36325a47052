"""Tests for table write modes: which data they modify or preserve, and how they recover from interruptions."""

import itertools
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from quotemill.schemas import SNAPSHOTS
from quotemill.session import scratch_path, shared_folder
from quotemill.sources.files import Location
from quotemill.sources.swaps import Swap
from quotemill.sources.table import PartitionedTable, Table
from tests.support import (
    BASE_DATE,
    make_arrow_table,
    data_files,
    day,
    make_df,
    collect_sorted_rows,
    make_snapshot,
)


def make_snapshots_df(spark, *keys):
    return make_df(
        spark,
        "core_assets",
        [make_snapshot(asset_id, day(offset)) for asset_id, offset in keys],
    )


def collect_keys(table):
    return [
        (asset_id, (dt - BASE_DATE).days)
        for asset_id, dt in collect_sorted_rows(table.read(), "asset_id", "load_date")
    ]


def test_create_initializes_empty_table_and_preserves_existing_data(spark, lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lake.history.read()
    lake.history.create()
    assert lake.history.read().schema == SNAPSHOTS and collect_keys(lake.history) == []
    lake.history.append(make_snapshots_df(spark, ("a", 0)))
    lake.history.create()
    assert collect_keys(lake.history) == [("a", 0)]


def test_append_rejects_missing_column(spark, lake):
    with pytest.raises(ValueError, match="market_cap"):
        lake.history.append(make_snapshots_df(spark, ("a", 0)).drop("market_cap"))


def test_replace_partitions_preserves_files_in_other_partitions(spark, lake):
    lake.core.append(make_snapshots_df(spark, ("a", 0), ("a", 1)))
    untouched_files = {path for path in data_files(lake.core) if str(day(0)) in path}
    lake.core.replace_partitions(make_snapshots_df(spark, ("b", 1)))
    assert collect_keys(lake.core) == [("a", 0), ("b", 1)]
    assert untouched_files and untouched_files < data_files(lake.core)


def test_read_by_date_prunes_other_month_partitions(spark, lake):
    lake.history.append(make_snapshots_df(spark, ("a", 0), ("a", 1), ("a", 40)))
    for path in Path(lake.history.path).glob("load_month=202402/*.parquet"):
        path.write_text("made-up damage that fails any reader")
    assert collect_sorted_rows(lake.history.read([day(1)]), "load_date") == [(day(1),)]


def test_history_is_partitioned_by_month_and_sorted_within_files(spark, lake):
    lake.history.append(
        make_snapshots_df(
            spark, *[(asset_id, offset) for asset_id in "cab" for offset in (1, 40, 0)]
        )
    )
    assert lake.history.partitions() == ["202401", "202402"]
    for path in data_files(lake.history):
        arrow_table = pq.ParquetFile(Path(lake.history.path, path)).read(
            ["load_date", "asset_id"]
        )
        assert arrow_table == arrow_table.sort_by(
            [("load_date", "ascending"), ("asset_id", "ascending")]
        )


def test_rewrite_can_read_target_table_and_clears_partitions_without_rows(spark, lake):
    lake.core.append(make_snapshots_df(spark, ("a", 0), ("a", 1), ("b", 1), ("b", 2)))
    lake.core.rewrite(
        lake.core.read([day(1), day(2)]).filter("asset_id = 'a'"), [day(1), day(2)]
    )
    assert collect_keys(lake.core) == [("a", 0), ("a", 1)]
    assert not list(Path(lake.core.path).glob("_staged/*"))


def test_rewrite_failure_during_staging_leaves_table_unchanged(spark, lake):
    lake.core.append(make_snapshots_df(spark, ("a", 0)))
    with pytest.raises(Exception, match="stopped"):
        lake.core.rewrite(
            lake.core.read().withColumn("symbol", raise_error("stopped")), [day(0)]
        )
    lake.core.append(make_snapshots_df(spark, ("b", 0)))
    assert collect_keys(lake.core) == [("a", 0), ("b", 0)]


def run_with_rename_failure(monkeypatch, fail_at, write_fn):
    """Run a write with a failure injected at rename `fail_at` (zero-based) and return whether it was triggered."""
    original_rename = Location.rename
    call_counter = itertools.count()

    def failing_rename(source, target):
        if next(call_counter) == fail_at:
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "rename", failing_rename)
        try:
            write_fn()
        except InterruptedError:
            return True
    return False


@pytest.mark.parametrize("renames_done", range(5))
def test_rewrite_interrupted_at_any_rename_loses_no_data(
    spark, lake, monkeypatch, renames_done
):
    lake.core.append(make_snapshots_df(spark, ("a", 0), ("a", 1), ("b", 1), ("b", 2)))
    filtered_df = lake.core.read([day(1), day(2)]).filter("asset_id = 'a'")
    assert run_with_rename_failure(
        monkeypatch,
        renames_done,
        lambda: lake.core.rewrite(filtered_df, [day(1), day(2)]),
    )
    expected = [("a", 0), ("a", 1)] + ([] if renames_done else [("b", 1), ("b", 2)])
    assert collect_keys(lake.core) == expected and str(day(1)) in lake.core.partitions()

    lake.core.append(make_snapshots_df(spark, ("c", 1)))
    lake.core.append(make_snapshots_df(spark, ("d", 2)))
    assert collect_keys(lake.core) == [*expected, ("c", 1), ("d", 2)]


def test_replace_keeps_old_rows_on_staging_failure_and_new_rows_on_interrupted_swap(
    spark, lake, monkeypatch
):
    report = lake.table("report", SNAPSHOTS)
    report.replace(make_snapshots_df(spark, ("old", 0)))
    with pytest.raises(Exception, match="stopped"):
        report.replace(
            make_snapshots_df(spark, ("new", 0))
            .repartition(2)
            .withColumn("symbol", raise_error("stopped"))
        )
    assert (
        collect_keys(report) == [("old", 0)]
        and spark.read.parquet(report.path).count() == 1
    )

    for renames_done in (1, 2, 3):
        new_df = make_snapshots_df(spark, ("new", renames_done))
        assert run_with_rename_failure(
            monkeypatch, renames_done, partial(report.replace, new_df)
        )
        assert collect_keys(report) == [("new", renames_done)]
        report.recover()


def test_swap_writes_rows_once_and_retires_replaced_files(spark, lake, monkeypatch):
    lake.core.append(make_snapshots_df(spark, ("a", 0)))
    replaced_files = data_files(lake.core)
    writes = []
    original_writer = PartitionedTable._writer
    monkeypatch.setattr(
        PartitionedTable,
        "_writer",
        lambda table, df: writes.append(df) or original_writer(table, df),
    )
    lake.core.rewrite(lake.core.read(), [BASE_DATE])
    (retired_dir,) = Path(lake.core.path).glob("_retired/*")
    assert (
        len(writes) == 1
        and data_files(Table(spark, str(retired_dir), SNAPSHOTS)) == replaced_files
    )


@pytest.mark.parametrize("renames_done", range(4))
def test_append_once_is_idempotent_when_interrupted_at_any_rename(
    spark, lake, monkeypatch, renames_done
):
    lake.core.append(make_snapshots_df(spark, ("a", 0)))
    commit_marker = Location(spark, f"{lake.root}/receipt")
    append = partial(
        lake.core.append_once,
        make_snapshots_df(spark, ("a", 0), ("b", 1)),
        commit_marker,
    )
    assert run_with_rename_failure(monkeypatch, renames_done, append) == (
        renames_done < 3
    )
    append()
    assert collect_keys(lake.core) == [("a", 0), ("a", 0), ("b", 1)]


def test_upsert_rewrites_only_files_with_changed_rows(spark, lake):
    lake.core.append(make_snapshots_df(spark, ("a", 0), (None, 0)))
    untouched_files = data_files(lake.core)
    lake.core.append(make_snapshots_df(spark, ("b", 0), ("c", 0)))
    updates_df = make_df(
        spark, "core_assets", [make_snapshot(None), make_snapshot("b", cap=5)]
    )
    lake.core.upsert(updates_df, ["asset_id"])
    assert collect_sorted_rows(lake.core.read(), "asset_id", "market_cap") == [
        (None, 100),
        ("a", 100),
        ("b", 5),
        ("c", 100),
    ]
    files_after_upsert = data_files(lake.core)
    lake.core.upsert(updates_df, ["asset_id"])
    assert untouched_files < files_after_upsert == data_files(lake.core)


def test_partially_deleted_staging_dir_is_not_reapplied(spark, lake, monkeypatch):
    original_finish = Swap.finish

    def fail_during_cleanup(swap):
        original_finish(swap)
        Path(swap.incoming.path).with_name("_APPLIED").unlink()
        raise OSError("stopped")

    lake.core.append(make_snapshots_df(spark, ("a", 0)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Swap, "finish", fail_during_cleanup)
        lake.core.upsert(make_snapshots_df(spark, ("b", 0)), ["asset_id"])
    assert collect_keys(lake.core) == [("a", 0), ("b", 0)]


@pytest.mark.parametrize(
    "write", [PartitionedTable.append, PartitionedTable.replace_partitions]
)
def test_write_does_not_commit_orphaned_files_from_killed_job(spark, lake, write):
    orphaned_dir = Path(
        lake.history.path, "_temporary/0/task_1_0001_m_000000/load_month=202401"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("asset_history", [make_snapshot("ghost")]),
        orphaned_dir / "part-0.parquet",
    )
    write(lake.history, make_snapshots_df(spark, ("a", 0)))
    assert collect_keys(lake.history) == [("a", 0)]


def test_upsert_replaces_only_rows_with_matching_keys(spark, lake):
    table = replace(lake.history, order=())
    table.upsert(make_snapshots_df(spark, ("a", 0), ("a", 1), ("a", 40)), ["load_date"])
    table.upsert(make_snapshots_df(spark, ("b", 1), ("b", 80)), ["load_date"])
    assert collect_keys(table) == [("a", 0), ("a", 40), ("b", 1), ("b", 80)]


def test_partitions_sort_chronologically_with_far_future_dates(spark, lake):
    lake.core.append(
        make_df(
            spark,
            "core_assets",
            [make_snapshot("a", date.max), make_snapshot("a", BASE_DATE)],
        )
    )
    assert lake.core.partitions() == [str(BASE_DATE), str(date.max)]


def make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession with the given master and checkpoint directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert scratch_path(cluster_session, "x").startswith("hdfs:///shared/x-")
    assert scratch_path(cluster_session, "x") != scratch_path(cluster_session, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))
