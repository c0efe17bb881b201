"""Reports against independent DuckDB statements of the same result."""

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from viewpulse.plans import reports

CASES = {
    "engagement_by_title": (reports.engagement_by_title, reports.ENGAGEMENT_BY_TITLE_SQL, False),
    "top_videos": (reports.top_videos, reports.TOP_VIDEOS_SQL, True),
    "average_engagement": (reports.average_engagement, reports.AVERAGE_ENGAGEMENT_SQL, False),
    "engagement_by_upload_date": (reports.engagement_by_upload_date,
                                  reports.ENGAGEMENT_BY_UPLOAD_DATE_SQL, False),
    "engagement_series": (reports.engagement_series, reports.ENGAGEMENT_SERIES_SQL, True),
    "live_top10": (reports.live_top10, reports.LIVE_TOP10_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql), ordered)
