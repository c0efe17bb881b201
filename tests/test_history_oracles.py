"""History queries against independent DuckDB statements of the same result."""

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from viewpulse.plans import history

CASES = {
    "observation_count": (history.observation_count, history.OBSERVATION_COUNT_SQL, False),
    "platform_options": (history.platform_options, history.PLATFORM_OPTIONS_SQL, False),
    "upload_date_bounds": (history.upload_date_bounds, history.UPLOAD_DATE_BOUNDS_SQL, False),
    "history_replay_dedup": (history.history_replay_dedup, history.HISTORY_REPLAY_DEDUP_SQL, False),
    "history_compaction": (history.history_compaction, history.HISTORY_COMPACTION_SQL, False),
    "upload_date_validation": (history.upload_date_validation, history.UPLOAD_DATE_VALIDATION_SQL, False),
    "unloadable_history_rows": (history.unloadable_history_rows, history.UNLOADABLE_HISTORY_ROWS_SQL, False),
    "latest_day_rows": (history.latest_day_rows, history.LATEST_DAY_ROWS_SQL, False),
    "trailing_days_rows": (history.trailing_days_rows, history.TRAILING_DAYS_ROWS_SQL, False),
    "most_viewed_by_period": (history.most_viewed_by_period, history.MOST_VIEWED_BY_PERIOD_SQL, False),
    "headline_labels": (history.headline_labels, history.HEADLINE_LABELS_SQL, False),
    "explore_history": (history.explore_history, history.EXPLORE_HISTORY_SQL, False),
    "explore_history_filtered": (history.explore_history_filtered, history.EXPLORE_HISTORY_FILTERED_SQL, False),
    "leaderboard_rebuild": (history.leaderboard_rebuild, history.LEADERBOARD_REBUILD_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql, ordered = CASES[name]
    actual = spark_rows(query(spark, root))
    expected = duck_rows(duck_for(root), sql)
    assert_same_rows(actual, expected, ordered)


def test_explorer_order(spark, root):
    rows = history.explore_history(spark, root).collect()
    views = [r["views"] for r in rows]
    assert views == sorted(views, reverse=True)


def test_compaction_rerun_replaces_output(spark, root):
    import tempfile
    from viewpulse.sources.tables import read_table
    from viewpulse.sources.versioned import VersionedTable
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="compact-"), history.COMPACTED)
    source = read_table(spark, root, "history_rows")
    history.write_compacted(source, table)
    history.write_compacted(source, table)
    stored = table.read()
    assert stored.count() == source.select("seq").distinct().count()
    null_months = stored.where("upload_month IS NULL").count()
    assert null_months == stored.where("upload_date IS NULL").count()
