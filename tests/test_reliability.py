"""Hand-worked cases: damaged input, failed reads, the driver's clock and zone, streams that end."""

import datetime as dt
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.functions.dates import parse_event_time, parse_upload_date
from viewpulse.functions.durations import duration_seconds
from viewpulse.functions.json_fields import field_value, is_json_object, json_text, parse_message
from viewpulse.plans import reports, warehouse
from viewpulse.sources.tables import read_if_present
from viewpulse.sources.versioned import VersionedTable
from viewpulse.sources.warehouse import Warehouse
from viewpulse.streaming import leaderboard
from viewpulse.streaming.consumer import wait_for_either


def column(spark, texts, expression):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["v"] for r in df.select("i", expression(F.col("t")).alias("v")).orderBy("i").collect()]


def test_only_whole_json_objects_are_messages(spark):
    texts = ['{"id":"x"}', ' {"id":"x"} ', '{"id":"x"} junk', '{"id":"x"}{"id":"y"}', '{"id":"x"}] z', '{"id":"x"},"#end"',
             '[{"id":"x"}]', '"x"', "", None, "{oops"]
    ids = column(spark, texts, lambda t: json_text(field_value(parse_message(t), "id")))
    assert ids == ["x", "x"] + [None] * 9
    objects = column(spark, texts, lambda t: F.coalesce(is_json_object(t, parse_message(t)), F.lit(False)))
    assert objects == [True, True] + [False] * 9


def test_times_dates_and_durations(spark):
    times = column(spark, ["2026-03-01T12:00:00Z", "T12:00:00", "12:00", "2026-02-30T00:00:00Z", None], parse_event_time)
    assert times == [dt.datetime(2026, 3, 1, 12), None, None, None, None]
    dates = column(spark, ["2026-01-05", "2026-01-05T10:00:00Z", "01/05/2026", "2026-01-05Tjunk", "2026-01-05\n"], parse_upload_date)
    assert dates == [dt.date(2026, 1, 5)] * 3 + [None, None]
    assert column(spark, ["PT1M", "PT1M\n", "60\n", "60"], duration_seconds) == [60, None, None, 60]


def test_only_a_missing_path_is_an_empty_table(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none", schemas.RANKING_BOARD) is None
    with pytest.raises(Exception) as failure:
        read_if_present(spark, "nosuchstore://x/y", schemas.RANKING_BOARD)
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"


def test_versions_follow_the_last_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    names = [table.write(spark.range(n)) for n in range(1, 12)]
    assert names == sorted(names) and table.read().count() == 11


def test_board_stores_changes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leaderboard, "COMPACT_EVERY", 3)
    table = leaderboard.board_table(spark, str(tmp_path))
    minute = [dt.datetime(2026, 3, 1, 12, n) for n in range(5)]
    batches = [[("a", minute[1], 5), ("b", minute[1], 9)], [("a", minute[2], 3)], [("a", minute[1], 7), (None, minute[4], 1)],
               [("c", minute[0], None), ("b", minute[1], 8)], [("b", minute[1], 8)]]
    folders = []
    for batch in batches:
        leaderboard.merge_peaks(table, spark.createDataFrame(batch, schemas.RANKING_BOARD))
        folders.append(len(table.current_paths()))
    assert folders == [1, 2, 1, 2, 3]
    found = sorted(tuple(r) for r in leaderboard.current_board(table).select("title", "window_start", "score").collect())
    assert found == [("a", minute[2], 3), ("b", minute[1], 9)]


def test_either_stream_ends_the_pair_and_others_do_not(spark, tmp_path):
    def start(name, failing=False):
        rows = spark.readStream.format("rate").load()
        rows = rows.select(F.raise_error(F.lit("made to fail"))) if failing else rows
        return rows.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/{name}").start()

    start("other").stop()
    one, two = start("one"), start("two", failing=True)
    began = time.time()
    with pytest.raises(Exception, match="made to fail"):
        wait_for_either(one, two)
    assert not one.isActive and time.time() - began < 60


HISTORY = {"title": "t", "platform": "p", "view_count": 1, "like_count": 0, "dislike_count": 0, "comment_count": 0,
           "retention": 50, "engagement_score": 1}


def history(spark, rows):
    full = [tuple({**HISTORY, **row}.get(name) for name in schemas.HISTORY_ROWS.fieldNames()) for row in rows]
    return spark.createDataFrame(full, schemas.HISTORY_ROWS)


def test_a_failed_strict_load_leaves_nothing(spark, tmp_path):
    now = dt.datetime(2026, 2, 1)
    rows = history(spark, [{"seq": 1, "id": "a", "upload_date": "2026-01-05", "timestamp": now},
                           {"seq": 2, "id": "b", "upload_date": "junk", "timestamp": now}])
    store = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="unparsable upload date"):
        warehouse.load_warehouse(store, warehouse.stored_history(rows), strict=True)
    assert all(store.read(name).count() == 0 for name in schemas.WAREHOUSE_TABLES)


def test_daily_loads_do_not_depend_on_the_zone_of_the_driver(spark, tmp_path, monkeypatch):
    times = [f"2026-02-0{day} {hour}:30:00" for day in (1, 2) for hour in ("00", "04", "23")]
    rows = history(spark, [{"seq": n, "id": f"v{n}", "upload_date": "2026-01-05"} for n in range(6)])
    stamps = F.array(*map(F.lit, times))
    rows.withColumn("timestamp", stamps[F.col("seq").cast("int")].cast("timestamp")).write.parquet(f"{tmp_path}/history_rows.parquet")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = {r["id"] for r in warehouse.warehouse_daily_loads(spark, str(tmp_path)).collect()}
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == {f"v{n}" for n in range(6)}


def test_equal_scores_rank_by_title_backwards(spark, tmp_path):
    board = [(t, dt.datetime(2026, 3, 1), 5) for t in "ba"] + [("c", dt.datetime(2026, 3, 1), 9)]
    spark.createDataFrame(board, schemas.RANKING_BOARD).write.parquet(f"{tmp_path}/ranking_board.parquet")
    assert [r["title"] for r in reports.live_top10(spark, str(tmp_path)).collect()] == ["c", "b", "a"]
