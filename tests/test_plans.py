"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from quotemill.analytics import queries as analytics
from quotemill.models.quotes import valid_quotes
from quotemill.plans import queries as jobs
from quotemill.quality import queries as quality
from quotemill.sources import dataset
from quotemill.sources.table import Table
from tests.support import day, make_df, collect_sorted_rows, make_snapshot


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        jobs.enrich_assets,
        quality.run_quality_checks,
        analytics.daily_market_share,
        analytics.capped_index_weights,
        analytics.trailing_performance,
        analytics.rank_category_changes,
        analytics.prices_in_btc,
        analytics.top_asset_correlations,
        analytics.smoothed_price_trend,
    ],
)
def test_plan_has_only_equi_joins_and_no_row_at_a_time_python_udfs(
    spark, generated, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        plan_of(query(spark, generated)),
    )


def test_full_history_shares_are_computed_without_window(spark, generated, plan_of):
    assert "Window" not in plan_of(jobs.enrich_assets(spark, generated))


def test_version_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, generated, plan_of
):
    plan = plan_of(analytics.max_drawdown(spark, generated))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "partial_max(struct(load_datetime" in plan and not re.search(
        "symbol|asset_name|rank|change_24h", read_schema
    )


def test_top_movers_are_limited_before_shuffle(spark, generated, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(analytics.top_movers_by_day(spark, generated)),
    )


def test_latest_date_filter_is_pushed_down_to_scan(spark, generated, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(load_date",
        plan_of(analytics.latest_snapshot(spark, generated)),
    )


def test_price_is_parsed_in_single_plan_node(spark, generated, plan_of):
    plan = plan_of(valid_quotes(dataset.raw(spark, generated)))
    assert sum("RLIKE(priceusd" in line for line in plan.splitlines()) == 1


def test_latest_date_lake_scan_is_pruned_to_latest_non_empty_month_partition(
    spark, lake, plan_of, monkeypatch
):
    rows = [
        make_snapshot(symbol, day(offset), symbol=symbol)
        for symbol in ("BTC", "ETH")
        for offset in (-40, 0, 39, 40)
    ]
    lake.history.append(make_df(spark, "asset_history", rows))
    (lake.history.location / "load_month=202403").make_folder()
    latest_df = analytics.latest_snapshot(spark, lake.root)
    overview_dfs = []
    monkeypatch.setattr(
        Table, "replace", lambda table, df: table.create() or overview_dfs.append(df)
    )
    jobs.build_market_overview(spark, lake.root)
    for result in (latest_df, *overview_dfs):
        partition_filters = re.findall(
            r"PartitionFilters: .*load_month.*202402", plan := plan_of(result)
        )
        assert len(partition_filters) == plan.count("ReadSchema") and set(
            collect_sorted_rows(result, "load_date")
        ) == {(day(40),)}
