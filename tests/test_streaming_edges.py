"""Late data under the two-minute watermark, and publishing to a sorted set."""

import datetime as dt
import glob
import json
import os
import tempfile
import time


from viewpulse import schemas
from viewpulse.sources.sorted_set import publish_scores
from viewpulse.streaming.leaderboard import board_table

T0 = dt.datetime(2024, 4, 1, 10, 0, 0)


def _value(key, seconds, score):
    # Made-up message whose score is the view count (other counters 0) plus 100.
    ts = T0 + dt.timedelta(seconds=seconds)
    return json.dumps({"id": key, "title": key, "view_count": score - 100,
                       "extraction_date": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}).encode()


BATCHES = [
    [("a", 10, 100), ("a", 40, 300), ("b", 20, 200)],
    [("a", 50, 250), ("a", 65, 150)],
    [("b", 300, 220)],
    [("b", 330, 210)],
    [("a", 55, 999), ("a", 225, 160)],
]


class FolderSortedSet:
    """A stand-in sorted-set client that records each write as a file."""

    def __init__(self, folder):
        self.folder = folder

    def zadd(self, key, mapping):
        path = os.path.join(self.folder, f"{key}-{os.getpid()}-{time.time_ns()}.json")
        with open(path, "w") as f:
            json.dump(mapping, f)


def test_publish_sends_one_score_per_title(spark):
    folder = tempfile.mkdtemp(prefix="zset-")
    rows = [(T0, T0 + dt.timedelta(minutes=1), "a", "A", 5),
            (T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2), "a", "A", 3),
            (T0, T0 + dt.timedelta(minutes=1), "b", "B", 9),
            (T0, T0 + dt.timedelta(minutes=1), "c", None, 1)]
    peaks = spark.createDataFrame(rows, schemas.WINDOW_PEAKS).repartition(3)
    publish_scores(peaks, lambda: FolderSortedSet(folder), key="board")
    sent = {}
    for path in glob.glob(os.path.join(folder, "board-*.json")):
        with open(path) as f:
            for title, score in json.load(f).items():
                assert title not in sent
                sent[title] = score
    assert sent == {"A": 3, "B": 9}
