"""Titles, growth, activity, lookups and totals of videos against DuckDB and rows worked out by hand."""

import datetime as dt
import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tests.test_reliability import history
from viewpulse import schemas
from viewpulse.plans import growth, lookup, reports, titles
from viewpulse.plans.history import explore
from viewpulse.plans.warehouse import integrity_violations

CASES = {
    "title_versions": (titles.title_versions, titles.TITLE_VERSIONS_SQL),
    "chart_run_growth": (growth.chart_run_growth, growth.CHART_RUN_GROWTH_SQL),
    "poll_snapshots": (growth.poll_snapshots, growth.POLL_SNAPSHOTS_SQL),
    "message_chart_runs": (growth.message_chart_runs, growth.MESSAGE_CHART_RUNS_SQL),
    "history_lookup": (lookup.history_lookup, lookup.HISTORY_LOOKUP_SQL),
    "engagement_cube": (reports.engagement_cube, reports.ENGAGEMENT_CUBE_SQL),
}
T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql))


def test_forecast_beats_the_last_count(spark, root, duck_for):
    predicted = {row["seq"]: row["predicted_views"] for row in growth.view_forecast(spark, root).collect()}
    judged = duck_for(root).execute("""
        WITH h AS (SELECT DISTINCT seq, id, "timestamp" AS t, view_count AS v FROM history_rows WHERE id IS NOT NULL AND view_count <> 0),
        split AS (SELECT max(t) - INTERVAL 7 DAY AS s FROM h),
        known AS (SELECT id, arg_max(v, (t, seq)) AS last FROM h, split WHERE t < s GROUP BY id)
        SELECT seq, v, last FROM h JOIN known USING (id), split WHERE t >= s""").fetchall()
    assert predicted.keys() == {seq for seq, _, _ in judged} and judged

    def error(guesses):
        return sum(abs(guess - v) / abs(v) for guess, (_, v, _) in zip(guesses, judged)) / len(judged)

    assert error([predicted[seq] for seq, _, _ in judged]) <= max(0.05, error([last for _, _, last in judged]) / 2)


def topic(spark, messages):
    """Messages made up for the test, as (id, title, minutes after the start, views)."""
    rows = [(0, n, T0, None, json.dumps({
        "id": video, "title": title, "view_count": views,
        "extraction_date": (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")}).encode())
        for n, (video, title, minutes, views) in enumerate(messages)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_a_title_that_returns_is_a_new_version(spark):
    records = topic(spark, [("a", "one", 0, 1), ("a", "two", 130, 1), ("a", "one", 200, 1), ("a", "two", 130, 1),
                            ("a", "one", 90, 1), ("a", None, 150, 1), (None, "x", 1, 1), ("b", "One", 5, 1)])
    rows = titles.versions_of_titles(records).collect()
    minutes = lambda at: at and (at - T0).total_seconds() / 60
    assert sorted((r["id"], r["version"], r["title"], minutes(r["valid_from"]), minutes(r["valid_to"])) for r in rows) == [
        ("a", 1, "one", 0, 130), ("a", 2, "two", 130, 200), ("a", 3, "one", 200, None), ("b", 1, "One", 5, None)]


def test_growth_counts_from_entry_to_exit(spark):
    charts = [(0, 60, "a"), (1, 120, "ab"), (2, 180, "b"), (3, 240, "a")]
    polls = spark.createDataFrame([(n, "US", T0 + dt.timedelta(minutes=at), 200, json.dumps({"items": [{"id": i} for i in ids]}))
                                   for n, at, ids in charts], schemas.TRENDING_POLLS)
    records = topic(spark, [("a", "t", 10, 100), ("a", "t", 60, 150), ("a", "t", 179, 190), ("a", "t", 179, 190),
                            ("a", "t", 180, 500), ("a", "t", 181, 0), ("a", "t", 9999, 700)])
    rows = growth.growth_of_runs(polls, records).collect()
    assert sorted((r["id"], r["first_poll_id"], *r[3:]) for r in rows) == [
        ("a", 0, 2, 100, 190, 90), ("a", 3, 1, 500, 700, 200), ("b", 1, 0, None, None, None)]


def test_lookup_opens_only_the_folders_of_its_videos(spark):
    path = tempfile.mkdtemp(prefix="lookup-") + "/history"
    rows = [{"seq": n, "id": f"v{n % 50}", "timestamp": T0, "view_count": n} for n in range(500)]
    lookup.store_for_lookup(history(spark, [*rows, rows[7], {"seq": 900, "id": None}]), path)
    found = lookup.find_videos(spark, path, ["v7", "v7", None, "absent"])
    assert sorted(r["seq"] for r in found.collect()) == list(range(7, 500, 50))
    # A lookup that opened any other file would fail on these.
    own = {row[0] for row in lookup.find_videos(spark, path, ["v7"]).select(F.input_file_name()).distinct().collect()}
    others = [file for file in glob.glob(f"{path}/bucket=*/*.parquet") if not any(name.endswith(file) for name in own)]
    for file in others:
        with open(file, "wb") as broken:
            broken.write(b"made unreadable by the test")
    assert len(others) > 20 and lookup.find_videos(spark, path, ["v7"]).count() == 10
    assert lookup.find_videos(spark, path, [None]).count() == 0


def test_sums_beyond_64_bits_are_null(spark):
    fact = spark.createDataFrame([(n, 1, 1, 1, 0, 0, 0, 5 * 10**18) for n in range(2)], schemas.FACT_ENGAGEMENT)
    videos = spark.createDataFrame([(1, "a", "A", None, None)], schemas.DIM_VIDEO)
    dates = spark.createDataFrame([(1, dt.date(2026, 1, 2), 2, 1, 2026)], schemas.DIM_DATE)
    platforms = spark.createDataFrame([(1, None)], schemas.DIM_PLATFORM)
    assert reports.engagement_by_title_of(fact, videos).collect() == [("A", None, 2)]
    assert reports.engagement_by_date_of(fact, dates).collect() == [(dt.date(2026, 1, 2), None)]
    cube = reports.engagement_cube_of(fact, dates, platforms).collect()
    assert len(cube) == 8 and all((r["facts"], r["total_engagement"], r["platform"]) == (2, None, None) for r in cube)


def test_a_date_range_needs_both_ends(spark):
    days = [dt.date(2026, 1, n) for n in (1, 2, 3)]
    rows = spark.createDataFrame([(n, "t", "p", n, 0, 0, day) for n, day in enumerate([*days, None])],
                                 "seq long, title string, platform string, view_count long, like_count long, "
                                 "comment_count long, parsed_date date")
    views = lambda *ends: sorted(r["views"] for r in explore(rows, *ends).collect())
    assert views() == views(days[1]) == views(None, days[1]) == [0, 1, 2, 3]
    assert views(days[1], days[2]) == [1, 2]


def test_audit_counts_every_violating_row(spark):
    fact = [(1, 1, 1, 1), (1, 1, 1, 1), (None, 9, None, 1), (2, 1, 2, 2)]
    tables = {
        "dim_video": spark.createDataFrame([(1, "a", "A", None, None), (1, "a", "B", None, None), (2, None, "C", None, None),
                                            (3, None, "C", None, None)], schemas.DIM_VIDEO),
        "dim_date": spark.createDataFrame([(1, dt.date(2026, 1, 1), 1, 1, 2026)], schemas.DIM_DATE),
        "dim_platform": spark.createDataFrame([(1, "p"), (2, "p"), (None, None)], schemas.DIM_PLATFORM),
        "fact_engagement": spark.createDataFrame([(*keys, 1, 1, 1, 1) for keys in fact], schemas.FACT_ENGAGEMENT)}
    found = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in integrity_violations(tables).collect()}
    assert found == {
        ("dim_video", "video_key", "primary"): 2, ("dim_date", "date_key", "primary"): 0,
        ("dim_platform", "platform_key", "primary"): 1, ("fact_engagement", "fact_key", "primary"): 3,
        ("dim_video", "id", "unique"): 2, ("dim_date", "date", "unique"): 0, ("dim_platform", "platform", "unique"): 2,
        ("fact_engagement", "video_key", "foreign"): 1, ("fact_engagement", "date_key", "foreign"): 2,
        ("fact_engagement", "platform_key", "foreign"): 0,
        ("fact_engagement", "video_key,date_key,platform_key", "unique"): 2}
