"""Operators against brute-force answers on small built inputs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from viewpulse import schemas
from viewpulse.operators.dedup import redelivered_copies
from viewpulse.operators.keys import earliest_per_key, with_sequence_keys
from viewpulse.operators.ordered import running_max_before
from viewpulse.operators.peaks import latest_per_title, top_entries, window_peaks

T0 = dt.datetime(2024, 4, 1, 10, 0, 0)


def s(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_sequence_keys_follow_key_order(spark):
    random.seed(7)
    ids = [f"id{random.randrange(10**6):07d}" for _ in range(3000)]
    ids = sorted(set(ids))
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id string").repartition(7)
    keyed = with_sequence_keys(df, ["id"], F.lit(100).cast("bigint"), "key")
    got = sorted((r["id"], r["key"]) for r in keyed.collect())
    assert got == [(i, 101 + n) for n, i in enumerate(ids)]


def test_earliest_per_key_picks_first_by_order(spark):
    rows = [("a", T0, 2, "second"), ("a", T0, 1, "first"), ("a", T0 + dt.timedelta(seconds=1), 0, "late"),
            ("b", T0, 5, "only"), (None, T0, 0, "null key")]
    df = spark.createDataFrame(rows, "id string, ts timestamp, seq long, title string")
    got = {r["id"]: r["title"] for r in earliest_per_key(df, ["id"], [F.col("ts"), F.col("seq")], ["title"]).collect()}
    assert got == {"a": "first", "b": "only", None: "null key"}


def test_running_max_before_matches_brute_force(spark):
    random.seed(3)
    rows = []
    for part in range(3):
        for off in range(200):
            value = None if random.random() < 0.2 else random.randrange(1000)
            rows.append((part, off, value))
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {(r["p"], r["o"]): r["m"] for r in running_max_before(df, "p", "o", "v", "m", block_size=16).collect()}
    for part in range(3):
        best = None
        for off in range(200):
            assert got[(part, off)] == best
            v = rows[part * 200 + off][2]
            if v is not None:
                best = v if best is None else max(best, v)


def test_redelivered_copies(spark):
    # Made-up payloads: exact repeats, a spacing variant and a null value.
    values = [b'{"a": 1}', b'{"a":1}', b'{"a": 1}', None, b'x', b'{"a": 1}', b'x']
    rows = [(i % 2, i, T0, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = sorted(tuple(r) for r in redelivered_copies(df).collect())
    expected = {}
    for p, o, _, _, v in rows:
        if v is not None:
            first, n = expected.get(v, ((p, o), 0))
            expected[v] = (min(first, (p, o)), n + 1)
    assert got == sorted((f[0], f[1], n) for f, n in expected.values())


def _observations(spark, rows):
    return spark.createDataFrame(rows, "event_time timestamp, id string, title string, engagement_score long")


def test_leaderboard_keeps_latest_window_and_shared_titles(spark):
    rows = [(s(10), "a", "Alpha", 1160), (s(40), "a", "Alpha", 1380), (s(65), "a", "Alpha", 1200),
            (s(30), "c", "Gamma", 9600), (s(60), "d", "Gamma", 9700), (s(20), "b", "Beta", 5100),
            (s(80), "b", "Beta 2", 5105), (s(15), "f", None, 100), (None, "g", "Eta", 400)]
    board = latest_per_title(window_peaks(_observations(spark, rows)))
    got = {r["title"]: (r["window_start"], r["score"]) for r in board.collect()}
    assert got == {"Alpha": (s(60), 1200), "Gamma": (s(60), 9700), "Beta": (s(0), 5100),
                   "Beta 2": (s(60), 5105)}
    top = [(r["rank"], r["title"]) for r in top_entries(board, 2).collect()]
    assert top == [(1, "Gamma"), (2, "Beta 2")]


def test_leaderboard_merge_is_idempotent(spark):
    previous = spark.createDataFrame([("Alpha", s(-600), 5), ("Old", s(-600), 7)], schemas.RANKING_BOARD)
    peaks = window_peaks(_observations(spark, [(s(5), "a", "Alpha", 3)]))
    once = latest_per_title(peaks, previous)
    twice = latest_per_title(peaks, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["title"]: r["score"] for r in once.collect()} == {"Alpha": 3, "Old": 7}


def _polls(spark, bodies):
    rows = [(i, "US", T0, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TRENDING_POLLS)
