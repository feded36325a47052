"""End-to-end CLI tests, from synthetic landing files to exit codes."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import quotemill
from quotemill import cli
from quotemill.plans.ingest import IngestError
from quotemill.plans.publish import MODEL_KINDS
from quotemill.sources.lake import table_path
from quotemill.sources.landing import session_now
from tests.support import (
    BASE_DATE,
    make_api_asset,
    day,
    make_response_body,
    responses,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture
def call(spark, lake):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([*map(str, args), "--lake", lake.root])
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "page-1.json").write_text(
        make_response_body(
            make_api_asset("btc", cap="600", volumeUsd24Hr="60"),
            make_api_asset("eth", cap="400"),
        )
    )
    return landing_dir


def test_stages_run_individually(spark, lake, call, landing, tmp_path):
    assert (
        call(
            "ingest",
            "--landing",
            landing,
            "--date",
            BASE_DATE,
            "--strict",
            "--keep-field",
            "volumeUsd24Hr",
        )
        == 0
    )
    assert (
        call("clean", "--date", BASE_DATE)
        == call("load", "--date", BASE_DATE)
        == call("publish")
        == call("check")
        == 0
    )
    assert collect_sorted_rows(
        lake.market_overview.read(), "load_date", "btc_dominance_pct"
    ) == [(BASE_DATE, 60)]

    assert (
        call("quarantine", "--date", BASE_DATE) == 0
        and lake.rejected_quotes.read().isEmpty()
    )
    assert (
        call("backfill", "--first", BASE_DATE, "--last", day(1))
        == call("compact", "--month", 202401)
        == 0
    )
    assert lake.history.read().count() == 2
    assert (
        call("query", "turnover_by_rank_category", "--output", tmp_path / "turnover")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "turnover")), "turnover"
    ) == [(0.1,)]
    assert call("sketch", "--date", BASE_DATE, "--output", tmp_path / "assets") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "assets"))) == [
        (BASE_DATE, 2, 2, 2, 2)
    ]
    assert (
        call("train", "--models", tmp_path / "models")
        == call("forecast", "--models", tmp_path / "models")
        == 0
    )
    assert call("stream", "board", "--source", lake.raw.path) == 0
    assert spark.read.parquet(table_path(lake.root, "price_board")).count() == 2


def test_default_run_retains_all_fields_registers_models_and_supports_rollback(
    spark, lake, call, landing, tmp_path
):
    (landing / "page-2.json").write_text(
        make_response_body(make_api_asset("new", rank="200", neverSeen=1.5))
    )
    assert (
        call("daily", "--landing", landing, "--date", BASE_DATE) == call("audit") == 0
    )
    assert (
        call("query", "turnover_by_rank_category", "--output", tmp_path / "turnover")
        == 0
    )
    turnover_df = spark.read.parquet(str(tmp_path / "turnover"))
    assert collect_sorted_rows(turnover_df, "rank_category", "turnover") == [
        ("Other", None),
        ("Top_10", 0.1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lake.raw.path), "other_fields.neverSeen.text"
    ) == [(None,), (None,), ("1.5",)]

    reader_session = spark.newSession()
    assert (
        call(
            "rollback",
            "--loaded-at",
            reader_session.table("quotemill.staged").first().loaded_at,
        )
        == call("audit")
        == 0
    )
    assert all(
        reader_session.table(f"quotemill.{model}").isEmpty() for model in MODEL_KINDS
    )


def test_streaming_ingest_retains_volume_and_extra_fields(spark, lake, call, tmp_path):
    data_dir = write_dataset(
        tmp_path / "in",
        api_responses=responses(
            make_response_body(make_api_asset("a", volumeUsd24Hr="6", chain="x"))
        ),
    )
    assert (
        call(
            "stream",
            "ingest",
            "--source",
            table_path(data_dir, "api_responses"),
            "--keep-field",
            "chain",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(lake.raw.path), "volumeusd24hr", "chain"
    ) == [("6", "x")]


def test_load_date_defaults_to_today(spark, lake, call, landing):
    start_date = session_now(spark).date()
    call("refetch", "--landing", landing)
    assert lake.core.partitions() in (
        [str(start_date)],
        [str(session_now(spark).date())],
    )


def test_missing_date_or_rejected_response_in_strict_mode_raises(call, landing):
    (landing / "page-2.json").write_text("<html></html>")
    with pytest.raises(IngestError):
        call("daily", "--landing", landing, "--strict")
    for stage in ("clean", "load"):
        with pytest.raises(LookupError, match=str(BASE_DATE)):
            call(stage, "--date", BASE_DATE)


def test_rules_and_export_use_external_configuration(
    spark, lake, call, awkward, tmp_path
):
    assert call("adopt", "--history", table_path(awkward, "asset_history")) == 0
    assert (
        call("rules", "--rules", table_path(awkward, "quality_rules"))
        == cli.CHECKS_FAILED
    )

    call(
        "refetch",
        "--responses",
        table_path(awkward, "api_responses"),
        "--date",
        BASE_DATE,
    )
    spark.conf.set("spark.quotemill.export.format", "json")
    spark.conf.set("spark.quotemill.export.option.path", str(tmp_path / "export"))
    assert call("export", "--date", BASE_DATE) == 0
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "export")), "asset_id"
    ) == [("asset-0",), ("btc",)]


def test_new_process_resumes_run_and_reports_failed_checks_in_exit_code(
    lake, call, landing, tmp_path
):
    (landing / "page-2.json").write_text(
        make_response_body(make_api_asset("unranked", rank=None))
    )
    assert (
        call("daily", "--landing", landing, "--date", BASE_DATE, "--stop-after", "load")
        == 0
    )
    result = subprocess.run(
        [sys.executable, "-m", "quotemill", "resume", "--lake", lake.root],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(quotemill.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == cli.CHECKS_FAILED and "market_rank" in result.stderr
    assert collect_sorted_rows(lake.daily_summary.read(), "total_assets") == [(3,)]
