"""Compare queries that have exact results with their SQL definitions on generated, edge-case and empty tables."""

import pytest

from quotemill.analytics import queries as analytics
from quotemill.models import sql as models_sql
from quotemill.plans import queries as jobs
from quotemill.plans import sql as jobs_sql
from quotemill.quality import queries as quality
from tests.support import assert_matches_sql

REPORT_MODULES = (analytics.__name__, quality.__name__)

TIMESTAMPED_SUMMARIES = {
    jobs.build_daily_summary: models_sql.DAILY_SUMMARY,
    jobs.refresh_daily_summary: jobs_sql.SUMMARY_AFTER_LOAD,
}


@pytest.mark.parametrize("query", TIMESTAMPED_SUMMARIES)
def test_summary_matches_sql_and_has_load_timestamp(spark, any_dataset, query):
    summary_df = query(spark, any_dataset)
    assert summary_df.filter("load_datetime IS NULL").isEmpty()
    assert_matches_sql(
        summary_df.drop("load_datetime"), TIMESTAMPED_SUMMARIES[query], any_dataset
    )
