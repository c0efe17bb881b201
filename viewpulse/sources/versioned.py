"""Tables replaced as a whole, with readers that never see a partial write.

Every write produces a complete new version in its own folder; only after
the data is committed does a one-row entry enter the table's commit log.
Readers take the newest version in the log, so a failed or running write
is invisible, and a rerun replaces the output instead of adding to it.
Nothing is deleted: old versions stay until an operator removes them.
This assumes one writer per table at a time.

A version may also hold only changes to the version before it.  Reading
then gives the last complete version together with the changes since; the
caller knows how to merge them.

Layout under the table root: ``versions/<version>/`` holds the data and
``commits/`` the log.  Versions are numbered from the last commit on, so
their order doesn't depend on any clock.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.sources.tables import read_if_present

_COMMIT = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("changes", T.IntegerType()),
])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = (), changes_only: bool = False) -> str:
        """Write ``df`` as the new current version, or as changes to it; returns the version name."""
        now = dt.datetime.now(dt.timezone.utc)
        last = self._last_commit()
        number = int(last["version"].split("-")[0]) + 1 if last else 1
        version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/versions/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        changes = self.pending_changes(last) + 1 if changes_only else 0
        entry = self.spark.createDataFrame([(version, path, now.replace(tzinfo=None), changes)], _COMMIT)
        entry.coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def _last_commit(self) -> Row | None:
        log = read_if_present(self.spark, self._commits, _COMMIT)
        return None if log is None else log.orderBy(F.desc("version")).first()

    def version(self) -> str | None:
        """The name of the newest version; None before the first write."""
        last = self._last_commit()
        return last["version"] if last else None

    def pending_changes(self, last: Row | None = None) -> int:
        """How many versions since the last complete one hold only changes."""
        last = last or self._last_commit()
        return (last["changes"] or 0) if last else 0

    def current_paths(self) -> list[str]:
        """Folders of the last complete version and of the changes since, newest first."""
        last = self._last_commit()
        if last is None:
            return []
        log = read_if_present(self.spark, self._commits, _COMMIT)
        newest = log.orderBy(F.desc("version")).limit(self.pending_changes(last) + 1)
        return [row["path"] for row in newest.collect()]

    def read(self) -> DataFrame | None:
        """The rows of the current version and its changes; None before the first write."""
        paths = self.current_paths()
        if not paths:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)
