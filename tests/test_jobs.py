"""Test batch job reruns, corrections, failures and restarts on small synthetic data lakes."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from quotemill.models import marts
from quotemill.models.sql import VALIDATED_RESPONSES
from quotemill.operators.versions import current_rows
from quotemill.plans import daily, publish, queries, repair, serving, warehouse
from quotemill.plans.clean import CleanReport, clean, quarantine_quotes
from quotemill.plans.ingest import IngestError, IngestReport, ingest
from quotemill.quality.summary import find_summary_discrepancies
from quotemill.sources import dataset
from quotemill.sources.external import ExternalTable
from quotemill.sources.lake import Lake
from quotemill.sources.landing import read_landed_files
from quotemill.sources.table import Table
from tests.support import (
    BASE_DATE,
    BASE_LOAD_TIME,
    make_api_asset,
    data_files,
    day,
    make_df,
    make_response_body,
    make_quote,
    responses,
    collect_sorted_rows,
    run_sql,
    make_snapshot,
    write_dataset,
)

LATER_LOAD_TIME = BASE_LOAD_TIME + timedelta(hours=1)


@pytest.fixture
def fetch(spark):
    return lambda *bodies, **kwargs: make_df(
        spark, "api_responses", responses(*bodies, **kwargs)
    )


def test_ingest_quarantine_is_idempotent_and_retains_earlier_runs(lake, fetch):
    first_batch_df = fetch(make_response_body(make_api_asset("a")), "<html>")
    assert (
        ingest(first_batch_df, lake)
        == ingest(first_batch_df, lake)
        == IngestReport(accepted=1, rejected=1, fetched_dates=[BASE_DATE])
    )
    ingest(
        fetch(
            make_response_body(make_api_asset("b")),
            make_response_body(),
            at=LATER_LOAD_TIME,
        ),
        lake,
    )
    assert collect_sorted_rows(lake.raw.read(), "id") == [("b",)]
    quarantined = collect_sorted_rows(lake.rejected_responses.read(), "body", "verdict")
    assert quarantined == [
        ("<html>", "malformed"),
        (make_response_body(), "empty_data"),
    ]


@pytest.mark.parametrize(
    ("bodies", "dates", "message"),
    [
        (
            [make_response_body(make_api_asset("b")), "{}"],
            None,
            "1 responses were rejected",
        ),
        ([], None, "no response was accepted"),
        (
            [make_response_body(make_api_asset("b"))],
            [BASE_DATE, day(1)],
            f"no response was accepted for {day(1)}",
        ),
    ],
)
def test_strict_ingest_fails_before_writing_raw(lake, fetch, bodies, dates, message):
    ingest(
        fetch(make_response_body(make_api_asset("a"))), lake, [BASE_DATE], strict=True
    )
    with pytest.raises(IngestError, match=message):
        ingest(fetch(*bodies, at=LATER_LOAD_TIME), lake, dates, strict=True)
    assert collect_sorted_rows(lake.raw.read(), "id") == [("a",)]


def test_raw_retains_configured_extra_fields(spark, tmp_path, fetch):
    lake = Lake(
        spark, str(tmp_path), extra_fields=["volumeUsd24Hr", "chain.id", "absent"]
    )
    ingest(
        fetch(
            make_response_body(
                make_api_asset(
                    "a", volumeUsd24Hr=12.5, ignored="x", **{"chain.id": "7"}
                )
            )
        ),
        lake,
    )
    assert lake.raw.read().columns[7:10] == ["volumeusd24hr", "chain.id", "absent"]
    assert lake.raw.read().first()[7:10] == ("12.5", "7", None)
    with pytest.raises(ValueError, match="repeat a column"):
        Lake(spark, str(tmp_path), extra_fields=["PriceUSD"])


def test_nested_values_preserve_numeric_literals(spark, tmp_path, fetch):
    lake = Lake(spark, str(tmp_path), ["tokens"])
    nested_json = '{"x":1.50,"s":["1.50s",-0,1E+400,true,null]}'
    ingest(
        fetch(
            make_response_body(
                make_api_asset("a", name="?", tokens="?", rank=False)
            ).replace('"?"', nested_json)
        ),
        lake,
    )
    assert collect_sorted_rows(lake.raw.read(), "name", "tokens", "rank") == [
        (nested_json, nested_json, "false")
    ]


def assert_retains_all_fields(spark, data_dir):
    def parse_json(text):
        return json.loads(text, parse_int=str.encode, parse_float=str.encode)

    def to_stored_value(value):
        if isinstance(value, list | dict):
            return None, value
        return {bytes: bytes.decode, bool: json.dumps, str: str}[type(value)](
            value
        ), None

    latest_accepted_sql = f"""FROM ({VALIDATED_RESPONSES}) WHERE verdict = 'accepted'
        QUALIFY load_datetime = max(load_datetime) OVER (PARTITION BY load_date) ORDER BY response_id"""
    stored_rows = collect_sorted_rows(queries.retain_all_raw_fields(spark, data_dir))
    assert [(*row[:5], row[5] and parse_json(row[5])) for row in stored_rows] == [
        (
            response["response_id"],
            position,
            name,
            response["load_date"],
            *to_stored_value(value),
        )
        for response in run_sql(latest_accepted_sql, data_dir).to_pylist()
        for position, asset in enumerate(parse_json(response["body"])["data"], 1)
        for name, value in sorted(asset.items())
        if value is not None
    ]


def test_raw_retains_every_field(spark, any_dataset):
    assert_retains_all_fields(spark, any_dataset)


def test_raw_retains_fields_with_duplicate_keys_unusual_names_and_schema_drift(
    spark, tmp_path
):
    # Synthetic edge-case assets.
    first_assets = r'{"id":"a","ID":"b","id":7,"x":1,"x":null,"":"s","a.b`":"{\"x\":1}","supply":[1.10],"\u00e9":-0.0}'
    second_assets = '{},{"x":{"y":[12345678901234567890.123456789e-400,"s"]},"supply":true,"name":null}'
    bodies = [
        f'{{"timestamp":1,"data":[{assets}]}}'
        for assets in (first_assets, second_assets)
    ]
    response_rows = responses(bodies[0], bodies[0]) + responses(
        bodies[1], on=day(1), first_id=2
    )
    assert_retains_all_fields(
        spark, write_dataset(tmp_path, api_responses=response_rows)
    )


def test_unquoted_price_keeps_full_precision_from_landing_to_core(
    spark, lake, tmp_path
):
    price = "12345678901234567.12345678"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "page-1.json").write_text(
        json.dumps(
            {"data": [make_api_asset("a", "?")], "timestamp": 1}, indent=2
        ).replace('"?"', price)
    )
    ingest(
        read_landed_files(spark, str(tmp_path / "in"), BASE_DATE, LATER_LOAD_TIME), lake
    )
    clean(lake.raw.read(), lake)
    assert collect_sorted_rows(
        lake.core.read(), "price_usd", "load_date", "load_datetime"
    ) == [(Decimal(price), BASE_DATE, LATER_LOAD_TIME)]


def test_ingest_rejects_zero_byte_file(spark, lake, tmp_path):
    landing_dir = tmp_path / "in" / "09 o'clock"
    landing_dir.mkdir(parents=True)
    (landing_dir / "page 1%.json").write_text(make_response_body(make_api_asset("a")))
    (landing_dir / "page 2%.json").touch()
    report = ingest(read_landed_files(spark, str(tmp_path / "in"), BASE_DATE), lake)
    assert report == IngestReport(accepted=1, rejected=1, fetched_dates=[BASE_DATE])


def test_clean_reads_and_overwrites_only_requested_dates(spark, lake):
    clean(
        make_df(spark, "raw_assets", [make_quote("old"), make_quote("old", on=day(1))]),
        lake,
    )
    raw_df = make_df(
        spark,
        "raw_assets",
        [
            make_quote("new"),
            make_quote("new"),
            make_quote("bad", "0"),
            make_quote("new", on=day(1)),
        ],
    )
    assert clean(raw_df, lake, [BASE_DATE]) == CleanReport(
        3, 2, 1, cleaned_dates=[BASE_DATE], dates_without_valid_rows=[]
    )
    assert collect_sorted_rows(lake.core.read(), "load_date", "asset_id") == [
        (BASE_DATE, "new"),
        (day(1), "old"),
    ]


def test_quote_quarantine_is_cleared_for_corrected_date(spark, lake):
    quarantine_quotes(
        make_df(
            spark, "raw_assets", [make_quote("a", "x"), make_quote("b", "x", on=day(1))]
        ),
        lake,
    )
    quarantine_quotes(make_df(spark, "raw_assets", [make_quote("a")]), lake)
    assert collect_sorted_rows(lake.rejected_quotes.read(), "id") == [("b",)]


def test_refetch_without_valid_quotes_preserves_core_and_reports_date(lake, fetch):
    repair.refetch(fetch(make_response_body(make_api_asset("good"))), lake)
    report = repair.refetch(
        fetch(make_response_body(make_api_asset("bad", cap=None)), at=LATER_LOAD_TIME),
        lake,
    )
    assert report.dates_without_valid_rows == [BASE_DATE]
    assert collect_sorted_rows(lake.raw.read(), "id") == [("bad",)]
    assert collect_sorted_rows(lake.core.read(), "asset_id") == [("good",)]


def test_partial_duplicate_and_out_of_order_loads_produce_one_complete_summary_row(
    spark, lake
):
    batches = [
        [make_snapshot("a", cap=7, at=LATER_LOAD_TIME)],
        [make_snapshot("a"), make_snapshot("b"), make_snapshot(None)],
        [make_snapshot("b")],
    ]
    for batch in batches:
        warehouse.load(
            make_df(spark, "core_assets", [*batch, make_snapshot("other", day(1))]),
            lake,
            [BASE_DATE],
        )
        warehouse.refresh_summary(lake, [BASE_DATE])
    assert collect_sorted_rows(
        spark.table(warehouse.CURRENT_VIEW), "asset_id", "market_cap"
    ) == [("a", 7), ("b", 100)]
    assert collect_sorted_rows(
        lake.daily_summary.read(), "load_date", "total_assets", "total_market_cap"
    ) == [(BASE_DATE, 2, 107)]


def test_refresh_summary_leaves_other_dates_unchanged(spark, lake):
    dates = [BASE_DATE, day(1), day(40)]
    warehouse.load(
        make_df(
            spark, "core_assets", [make_snapshot("a", load_date) for load_date in dates]
        ),
        lake,
    )
    warehouse.refresh_summary(lake, dates, at=BASE_LOAD_TIME)
    warehouse.load(
        make_df(
            spark, "core_assets", [make_snapshot("b", load_date) for load_date in dates]
        ),
        lake,
    )
    warehouse.refresh_summary(lake, [day(1)], at=LATER_LOAD_TIME)
    summary = collect_sorted_rows(
        lake.daily_summary.read(), "load_date", "total_assets", "load_datetime"
    )
    assert summary == [
        (BASE_DATE, 1, BASE_LOAD_TIME),
        (day(1), 2, LATER_LOAD_TIME),
        (day(40), 1, BASE_LOAD_TIME),
    ]


def test_backfill_respects_date_range_and_is_idempotent(spark, lake):
    lake.history.append(
        make_df(
            spark, "asset_history", [make_snapshot("known"), make_snapshot("only-here")]
        )
    )
    quotes = [
        make_quote("known", at=LATER_LOAD_TIME),
        make_quote("new"),
        make_quote("bad", "x", on=day(1)),
        make_quote("outside", on=day(2)),
    ]
    raw_df = make_df(spark, "raw_assets", quotes)
    empty_date_row = (day(1), 0, 0, 0, 0, None)
    assert collect_sorted_rows(repair.backfill(raw_df, lake, BASE_DATE, day(1))) == [
        (BASE_DATE, 1, 1, 0, 3, 300),
        empty_date_row,
    ]
    assert collect_sorted_rows(repair.backfill(raw_df, lake, BASE_DATE, day(1))) == [
        (BASE_DATE, 0, 0, 2, 3, 300),
        empty_date_row,
    ]
    assert lake.core.partitions() == [str(BASE_DATE)]


def test_compaction_preserves_current_rows_and_other_month_partitions(spark, lake):
    versions = [
        make_snapshot("a", load_date, at=load_time)
        for load_date in (BASE_DATE, day(40))
        for load_time in (BASE_LOAD_TIME, LATER_LOAD_TIME, LATER_LOAD_TIME)
    ]
    lake.history.append(
        make_df(spark, "asset_history", [*versions, make_snapshot("a", day(1))])
    )
    rows_before = collect_sorted_rows(current_rows(lake.history.read()))
    february_files = {path for path in data_files(lake.history) if "=202402" in path}

    assert collect_sorted_rows(warehouse.compact(lake, [202401])) == [
        (202401, 4, 2, 2, 200)
    ]
    assert collect_sorted_rows(warehouse.compact(lake, [202401])) == [
        (202401, 2, 2, 2, 200)
    ]
    assert collect_sorted_rows(current_rows(lake.history.read())) == rows_before
    assert february_files and february_files < data_files(lake.history)


def test_republishing_replaces_every_model(spark, lake):
    for load_date in (day(1), BASE_DATE):
        snapshots = [
            make_snapshot("btc", load_date, symbol="BTC"),
            make_snapshot("eth", load_date, symbol="ETH"),
        ]
        publish.publish_models(make_df(spark, "asset_history", snapshots), lake)
    for model in publish.MODEL_KINDS:
        assert collect_sorted_rows(
            spark.sql(f"SELECT DISTINCT load_date FROM {model}")
        ) == [(BASE_DATE,)]


def test_export_appends_and_reads_secrets_from_environment(spark, tmp_path):
    settings = {
        "spark.quotemill.export.format": "orc",
        "spark.quotemill.export.option.path": str(tmp_path / "out"),
    }
    # Dummy password, used only in this test.
    target = ExternalTable.from_settings(
        settings, {"QUOTEMILL_EXPORT_PASSWORD": "made-up", "HOME": "/home"}
    )
    assert target.options == {
        "path": str(tmp_path / "out"),
        "password": "made-up",
    } and "made-up" not in repr(target)

    edge_case_row = make_snapshot(
        None,
        name="Ünï\t" * 500,
        price="0.00000001",
        at=datetime(2024, 3, 10, 2, 30, 0, 7),
    )
    core_df = make_df(
        spark,
        "core_assets",
        [edge_case_row, make_snapshot("a", day(1)), make_snapshot("a", day(2))],
    )
    for load_date in (BASE_DATE, day(1)):
        warehouse.export_snapshot(core_df, load_date, target)
    assert collect_sorted_rows(target.read(spark)) == collect_sorted_rows(core_df)[:2]


@pytest.fixture(scope="module")
def landed(spark):
    """Return API responses for four load dates.

    Two dates are valid (the first is fetched twice), one has no valid quotes and one has no accepted responses.
    """
    response_rows = [
        *responses(
            make_response_body(make_api_asset("btc", cap="1"), make_api_asset("gone"))
        ),
        *responses(
            make_response_body(
                make_api_asset("btc", cap="600"), make_api_asset("eth", cap="400")
            ),
            at=LATER_LOAD_TIME,
            first_id=1,
        ),
        *responses(
            make_response_body(
                make_api_asset("btc", cap="700"), make_api_asset("eth", cap="300")
            ),
            on=day(1),
            first_id=2,
        ),
        *responses(
            make_response_body(make_api_asset("btc", "n/a")), on=day(2), first_id=3
        ),
        *responses("", on=day(3), first_id=4),
    ]
    return make_df(spark, "api_responses", response_rows)


DATES = [day(offset) for offset in range(4)]


def collect_lake_contents(lake):
    tables = [
        lake.raw,
        lake.core,
        lake.rejected_responses,
        lake.top_assets,
        lake.market_overview,
        lake.check_report,
    ]
    warehouse_dfs = [
        lake.history.read(),
        lake.daily_summary.read().drop("load_datetime"),
    ]
    return [
        collect_sorted_rows(df)
        for df in [table.read() for table in tables] + warehouse_dfs
    ]


@pytest.fixture(scope="module")
def undisturbed(spark, landed, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("undisturbed")))
    daily.run_daily(landed, lake, DATES)
    assert collect_sorted_rows(
        lake.market_overview.read(), "load_date", "btc_dominance_pct"
    ) == [(day(1), 70)]
    assert collect_sorted_rows(lake.check_report.read(), "passed") == [(True,)] * 34
    return collect_lake_contents(lake)


def test_single_date_runs_are_order_independent_and_idempotent(
    lake, landed, undisturbed
):
    for load_date in (day(3), day(1), BASE_DATE, day(2), day(1)):
        daily.run_daily(landed, lake, [load_date])
    assert collect_lake_contents(lake) == undisturbed


def test_resuming_after_failure_at_end_of_each_stage_matches_uninterrupted_run(
    spark, lake, landed, undisturbed, monkeypatch
):
    def fail_after(step_fn):
        def run_then_fail(*args, **kwargs):
            step_fn(*args, **kwargs)
            raise OSError("stopped")

        return run_then_fail

    steps = ["clean", "load", "refresh_summary", "publish_lake", "check_models"]
    downstream_tables = [
        lake.history,
        lake.daily_summary,
        lake.top_assets,
        lake.check_report,
    ]
    for step_index, step in enumerate(steps):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(daily, step, fail_after(getattr(daily, step)))
            (
                daily.resume_daily(lake)
                if step_index
                else daily.run_daily(landed, lake, DATES)
            )
        assert [run.stages_done for run in daily.unfinished_runs(lake)] == [
            step_index + 1
        ]
        assert not any(table.exists() for table in downstream_tables[step_index:])

    assert len(daily.resume_daily(Lake(spark, lake.root))) == 1
    assert collect_lake_contents(lake) == undisturbed
    assert daily.resume_daily(lake) == []


def test_refetch_without_valid_quotes_loads_nothing_and_shuffles_history_once(
    lake, fetch, monkeypatch
):
    repair.refetch(
        fetch(make_response_body(make_api_asset("btc"), make_api_asset("eth"))), lake
    )
    plan_leaves, original_replace = {}, Table.replace

    def replace_spy(table, df):
        plan_leaves[table.path] = (
            df._jdf.queryExecution().optimizedPlan().collectLeaves()
        )
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    daily.run_daily(
        fetch(make_response_body(make_api_asset("btc", "n/a")), at=LATER_LOAD_TIME),
        lake,
        [BASE_DATE],
        stop_after="clean",
    )
    daily.resume_daily(lake)
    assert lake.core.read().count() == 2 and lake.history.read().isEmpty()
    for table, expected_uncached_inputs in (
        (lake.top_assets, 0),
        (lake.check_report, 2),
    ):
        leaf_names = [
            plan_leaves[table.path].apply(i).nodeName()
            for i in range(plan_leaves[table.path].size())
        ]
        assert (
            len(leaf_names) - leaf_names.count("InMemoryRelation")
            == expected_uncached_inputs
        )


@pytest.mark.parametrize("stops_before", ["refresh_summary", "publish_lake"])
def test_retried_rollback_fully_reverts_load_and_is_idempotent(
    spark, lake, tmp_path, monkeypatch, stops_before
):
    def populate_lake(target_lake, rows):
        warehouse.import_history(make_df(spark, "asset_history", rows), target_lake)
        publish.publish_lake(target_lake)
        return [
            target_lake.history,
            target_lake.daily_summary,
            target_lake.top_assets,
            target_lake.market_overview,
        ]

    valid_rows = [
        make_snapshot(symbol, load_date, symbol=symbol)
        for symbol in ("BTC", "ETH")
        for load_date in (day(-40), BASE_DATE)
    ]
    bad_load_rows = [make_snapshot("BTC", cap=9, at=LATER_LOAD_TIME)] * 2 + [
        make_snapshot("new", day(40), at=LATER_LOAD_TIME)
    ]
    tables = populate_lake(lake, valid_rows + bad_load_rows)
    expected_tables = populate_lake(Lake(spark, str(tmp_path / "never")), valid_rows)
    december_files = {path for path in data_files(lake.history) if "=202312" in path}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(repair, stops_before, lambda *args: 1 / 0)
        repair.roll_back(lake, LATER_LOAD_TIME)

    report_df = repair.roll_back(lake, LATER_LOAD_TIME).select(
        "asset_id", "withdrawn_rows", "outcome", "market_cap", "total_assets"
    )
    assert collect_sorted_rows(report_df) == [
        ("BTC", 2, "restored", 100, 2),
        ("new", 1, "removed", None, None),
    ]
    for table, expected_table in zip(tables, expected_tables, strict=True):
        assert collect_sorted_rows(
            table.read().drop("load_datetime")
        ) == collect_sorted_rows(expected_table.read().drop("load_datetime"))
    files_before_rerun = list(map(data_files, tables))
    assert (
        repair.roll_back(lake, LATER_LOAD_TIME).count() == 2
        and list(map(data_files, tables)) == files_before_rerun
        and december_files < files_before_rerun[0]
    )


def test_catalog_models_stay_readable_from_another_session_after_load_and_failed_rebuild(
    spark, lake, awkward, monkeypatch
):
    settings = {
        serving.NAMESPACE_SETTING: "served",
        serving.LOCATION_SETTING: lake.root,
    }
    catalog = serving.ModelCatalog.from_settings(spark, settings)
    reader_session = spark.newSession()
    warehouse.import_history(dataset.history(spark, awkward), lake)
    catalog.publish()
    published_rows = {
        model: collect_sorted_rows(reader_session.table(f"served.{model}"))
        for model in publish.MODEL_KINDS
    }
    table_types = {
        table.name: table.tableType
        for table in reader_session.catalog.listTables("served")
    }
    assert table_types == {
        model: "VIEW" if kind == "view" else "EXTERNAL"
        for model, kind in publish.MODEL_KINDS.items()
    }

    warehouse.load_and_summarise(
        make_df(spark, "core_assets", [make_snapshot("new", day(400))]),
        lake,
        [day(400)],
    )
    enriched_df = marts.enriched_assets(marts.staged_assets(lake.history.read()))
    assert (
        collect_sorted_rows(reader_session.table("served.enriched"))
        == collect_sorted_rows(enriched_df)
        != published_rows["enriched"]
    )
    assert reader_session.table("served.enriched").dtypes == enriched_df.dtypes
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            publish,
            "top_assets",
            lambda df: df.withColumn("symbol", raise_error("stopped")),
        )
        catalog.publish()
    assert (
        collect_sorted_rows(reader_session.table("served.top_assets"))
        == published_rows["top_assets"]
    )
    catalog.publish()
    assert (
        reader_session.table("served.top_assets").count()
        == len(published_rows["top_assets"]) + 1
    )


def test_audit_passes_up_to_date_summary_and_reports_discrepancies_after_skipped_refresh(
    spark, lake
):
    warehouse.import_history(
        make_df(
            spark,
            "asset_history",
            [make_snapshot("a", day(n), change=None) for n in range(3)],
        ),
        lake,
    )
    assert find_summary_discrepancies(
        lake.daily_summary.read(), lake.history.read()
    ).isEmpty()
    reloaded_rows = [
        make_snapshot("a", rank=11, change=None, at=LATER_LOAD_TIME),
        make_snapshot("a", day(3)),
    ]
    warehouse.load(make_df(spark, "core_assets", reloaded_rows), lake)
    discrepancies_df = find_summary_discrepancies(
        lake.daily_summary.read(), lake.history.read([BASE_DATE, day(1), day(3)])
    )
    assert collect_sorted_rows(
        discrepancies_df, "load_date", "status", "differing_measures"
    ) == [
        (BASE_DATE, "stale", ["top_10_count"]),
        (day(2), "orphaned", []),
        (day(3), "missing", []),
    ]
