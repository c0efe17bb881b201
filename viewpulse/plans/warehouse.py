"""Loading history into the star schema and auditing it.

A load adds new videos, dates and platforms, then new facts, each through
an anti-join on its natural key, and never updates a stored row.  A fact is
one frozen snapshot per (video, upload date, platform): the earliest
qualifying observation.  New surrogate keys continue from the current
maximum in natural-key order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse import schemas
from viewpulse.functions.dates import parse_upload_date
from viewpulse.plans.topic import sql_upload_date
from viewpulse.operators.keys import absent_rows, earliest_per_key, next_key, with_sequence_keys
from viewpulse.session import scratch_path, use_utc
from viewpulse.sources.tables import read_if_present, read_table, table_path
from viewpulse.sources.warehouse import Warehouse

SNAPSHOT_VALUES = ["view_count", "like_count", "comment_count", "engagement_score"]
FACT_KEYS = ["video_key", "date_key", "platform_key"]


@dataclass
class Observations:
    """History prepared for a load: typed upload dates and a snapshot order.

    ``rows`` has ``id, title, platform, country, duration, upload_date``
    (a date), the snapshot values and the raw date text ``upload_text``
    (null when the source was typed already); ``order`` ranks snapshots,
    earliest first.
    """
    rows: DataFrame
    order: list[Column]


def stored_history(history_rows: DataFrame) -> Observations:
    """Stored history: raw upload-date text, earliest by (timestamp, seq)."""
    rows = history_rows.select(
        "id", "title", "platform", "country", "duration", *SNAPSHOT_VALUES, "timestamp", "seq",
        F.col("upload_date").alias("upload_text"),
        parse_upload_date(F.col("upload_date")).alias("upload_date"))
    return Observations(rows, [F.col("timestamp"), F.col("seq")])


def streamed_history(history: DataFrame) -> Observations:
    """History written by the stream: typed dates, earliest by event time.

    Rows without an event time come last, then topic position decides.
    """
    rows = history.select(
        "id", "title", "platform", "country", "duration", *SNAPSHOT_VALUES,
        "event_time", "partition", "offset", F.lit(None).cast("string").alias("upload_text"),
        "upload_date")
    order = [F.col("event_time").isNull(), F.col("event_time"), F.col("partition"), F.col("offset")]
    return Observations(rows, order)


def condensed(obs: Observations, strict: bool = False) -> Observations:
    """One row per (id, upload date, platform), nulls included: the earliest.

    This is the only pass over history that a load makes; every warehouse
    table follows from it, since the earliest row of an id is also the
    earliest of its group here.  With ``strict`` a date text that does not
    parse fails the pass, before anything is stored.
    """
    rows = obs.rows
    if strict:
        rows = rows.withColumn("upload_date", F.coalesce(
            "upload_date", parse_upload_date(F.col("upload_text"), strict=True)))
    order = {f"order_{i}": column for i, column in enumerate(obs.order)}
    firsts = earliest_per_key(rows.withColumns(order), ["id", "upload_date", "platform"], [],
                              [*order, *SNAPSHOT_VALUES, "title", "country", "duration"])
    return Observations(firsts.checkpoint(), [F.col(name) for name in order])


def load_dim_video(wh: Warehouse, obs: Observations) -> DataFrame:
    """New videos: the earliest row per id supplies title, country, duration."""
    existing = wh.read("dim_video")
    firsts = earliest_per_key(obs.rows.where(F.col("id").isNotNull()), ["id"], obs.order,
                              ["title", "country", "duration"])
    new = with_sequence_keys(absent_rows(firsts, existing, ["id"]), ["id"],
                             next_key(existing, "video_key"), "video_key")
    return wh.append("dim_video", new)


def load_dim_date(wh: Warehouse, obs: Observations) -> DataFrame:
    """New observed upload dates with day, month and year (no calendar fill)."""
    existing = wh.read("dim_date")
    candidates = obs.rows.select(F.col("upload_date").alias("date")).where(
        F.col("date").isNotNull()).distinct()
    new = with_sequence_keys(absent_rows(candidates, existing, ["date"]), ["date"],
                             next_key(existing, "date_key"), "date_key")
    new = new.withColumns({"day": F.dayofmonth("date"), "month": F.month("date"),
                           "year": F.year("date")})
    return wh.append("dim_date", new)


def load_dim_platform(wh: Warehouse, obs: Observations) -> DataFrame:
    """New platform texts, compared exactly."""
    existing = wh.read("dim_platform")
    candidates = obs.rows.select("platform").where(F.col("platform").isNotNull()).distinct()
    new = with_sequence_keys(absent_rows(candidates, existing, ["platform"]), ["platform"],
                             next_key(existing, "platform_key"), "platform_key")
    return wh.append("dim_platform", new)


def snapshots(obs: Observations) -> DataFrame:
    """One snapshot per (id, upload date, platform) of qualifying rows."""
    qualifying = obs.rows.where(F.col("id").isNotNull() & F.col("platform").isNotNull()
                                & F.col("upload_date").isNotNull())
    return earliest_per_key(qualifying, ["id", "upload_date", "platform"], obs.order,
                            SNAPSHOT_VALUES)


def resolve_keys(facts: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach surrogate keys by exact id, date and platform.

    The date dimension has one row per calendar day, so it is broadcast;
    the video and platform sides are left to the planner (and AQE), as the
    video dimension grows with the data.
    """
    videos = wh.read("dim_video").where(F.col("id").isNotNull()).select("id", "video_key")
    dates = wh.read("dim_date").select(F.col("date").alias("upload_date"), "date_key")
    platforms = wh.read("dim_platform").where(F.col("platform").isNotNull()).select(
        "platform", "platform_key")
    return (facts.join(videos, "id").join(F.broadcast(dates), "upload_date")
            .join(platforms, "platform"))


def load_facts(wh: Warehouse, obs: Observations) -> DataFrame:
    """New facts: snapshots whose key triple is not stored yet."""
    existing = wh.read("fact_engagement")
    keyed = resolve_keys(snapshots(obs), wh).select(*FACT_KEYS, *SNAPSHOT_VALUES)
    new = with_sequence_keys(absent_rows(keyed, existing, FACT_KEYS), FACT_KEYS,
                             next_key(existing, "fact_key"), "fact_key")
    return wh.append("fact_engagement", new)


def load_warehouse(wh: Warehouse, obs: Observations, strict: bool = False) -> dict[str, DataFrame]:
    """Dimensions first, then facts; returns the rows each table gained.

    History is read and parsed once; a strict load that meets a bad date
    fails there and leaves nothing behind.
    """
    wh.create()
    obs = condensed(obs, strict)
    added = {
        "dim_date": load_dim_date(wh, obs),
        "dim_video": load_dim_video(wh, obs),
        "dim_platform": load_dim_platform(wh, obs),
    }
    added["fact_engagement"] = load_facts(wh, obs)
    return added


def _with_is_new(wh: Warehouse, name: str, added: DataFrame, key: str) -> DataFrame:
    return wh.read(name).withColumn("is_new", _numbered_since(added, key))


def _numbered_since(added: DataFrame, key: str) -> Column:
    """Whether a row came with ``added`` or later; new keys continue from the largest."""
    return F.coalesce(F.col(key) >= added.agg(F.min(key)).scalar(), F.lit(False))


def _existing_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, scratch_path(spark, label), base=root)


def _stored(spark: SparkSession, root: str) -> Observations:
    return stored_history(read_history(spark, table_path(root, "history_rows")))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Stored history, or an empty table when ``path`` does not exist yet."""
    found = read_if_present(spark, path, schemas.HISTORY_ROWS)
    return spark.createDataFrame([], schemas.HISTORY_ROWS) if found is None else found


def dim_video_load(spark: SparkSession, root: str) -> DataFrame:
    """The video dimension after adding the videos of history."""
    wh = _existing_warehouse(spark, root, "dim_video_load")
    wh.create()
    added = load_dim_video(wh, _stored(spark, root))
    return _with_is_new(wh, "dim_video", added, "video_key").select(
        *schemas.DIM_VIDEO.fieldNames(), "is_new")


def dim_date_load(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension after adding the observed upload dates of history."""
    wh = _existing_warehouse(spark, root, "dim_date_load")
    wh.create()
    added = load_dim_date(wh, _stored(spark, root))
    return _with_is_new(wh, "dim_date", added, "date_key").select(
        *schemas.DIM_DATE.fieldNames(), "is_new")


def dim_platform_load(spark: SparkSession, root: str) -> DataFrame:
    """The platform dimension after adding the platforms of history."""
    wh = _existing_warehouse(spark, root, "dim_platform_load")
    wh.create()
    added = load_dim_platform(wh, _stored(spark, root))
    return _with_is_new(wh, "dim_platform", added, "platform_key").select(
        *schemas.DIM_PLATFORM.fieldNames(), "is_new")


def warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of history into the existing warehouse; the fact table after it."""
    wh = _existing_warehouse(spark, root, "warehouse_job")
    added = load_warehouse(wh, _stored(spark, root))
    return _with_is_new(wh, "fact_engagement", added["fact_engagement"], "fact_key").select(
        *schemas.FACT_ENGAGEMENT.fieldNames(), "is_new")


def warehouse_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Load the same history twice; every warehouse row and which load added it.

    ``added_by`` is 0 for rows stored before, 1 or 2 for the first or second
    load.  A load only inserts what is absent, so the second adds nothing.
    """
    wh = _existing_warehouse(spark, root, "warehouse_rerun")
    first, second = (load_warehouse(wh, _stored(spark, root)) for _ in range(2))
    triple = F.concat_ws(",", *FACT_KEYS)
    tables = {
        "dim_video": ("video_key", F.col("id")),
        "dim_date": ("date_key", F.col("date").cast("string")),
        "dim_platform": ("platform_key", F.col("platform")),
        "fact_engagement": ("fact_key", triple),
    }
    parts = []
    for name, (key, natural) in tables.items():
        added_by = F.when(_numbered_since(second[name], key), 2).when(
            _numbered_since(first[name], key), 1).otherwise(0)
        parts.append(wh.read(name).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
            natural.alias("natural_key"), added_by.alias("added_by")))
    return reduce(DataFrame.unionByName, parts)


def facts_with_natural_keys(wh: Warehouse) -> DataFrame:
    """Every fact with its video id, upload date and platform text."""
    facts = wh.read("fact_engagement")
    videos = wh.read("dim_video").select("video_key", "id")
    dates = wh.read("dim_date").select("date_key", F.col("date").alias("upload_date"))
    platforms = wh.read("dim_platform").select("platform_key", "platform")
    return (facts.join(videos, "video_key", "left").join(F.broadcast(dates), "date_key", "left")
            .join(platforms, "platform_key", "left"))


FIRST_LOAD_COLUMNS = ["fact_key", "id", "upload_date", "platform", "video_key", "date_key",
                      "platform_key", "view_count", "like_count", "comment_count", "engagement_score"]


def first_load(spark: SparkSession, obs: Observations, label: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, label))
    load_warehouse(wh, obs)
    return facts_with_natural_keys(wh).select(*FIRST_LOAD_COLUMNS)


def warehouse_first_load(spark: SparkSession, root: str) -> DataFrame:
    """The star schema built from history into an empty warehouse (its facts)."""
    use_utc(spark)
    return first_load(spark, _stored(spark, root), "warehouse_first_load")


DAILY_COLUMNS = ["fact_key", "id", "upload_date", "platform", "view_count", "like_count",
                 "comment_count", "engagement_score"]


def warehouse_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """History loaded in daily slices of its time stamp, oldest first.

    This is the schedule of a daily loader: one full load per UTC day of
    ``timestamp``, each seeing the warehouse the previous one left.
    """
    wh = _existing_warehouse(spark, root, "warehouse_daily_loads")
    history = read_history(spark, table_path(root, "history_rows"))
    days = [r[0] for r in history.select(F.to_date("timestamp").alias("d")).distinct()
            .orderBy("d").collect()]
    for d in days:
        # As text, the bounds are in the session's zone (UTC), whatever the driver's is.
        start, end = (F.lit(str(day)).cast("timestamp") for day in (d, d + dt.timedelta(days=1)))
        day = (F.col("timestamp") >= start) & (F.col("timestamp") < end)
        load_warehouse(wh, stored_history(history.where(day)))
    return facts_with_natural_keys(wh).select(*DAILY_COLUMNS)


# --- Integrity audit -----------------------------------------------------

_AUDIT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def _duplicate_rows(table: DataFrame, cols: list[str], nulls_violate: bool) -> DataFrame:
    counted = table.groupBy(*cols).agg(F.count("*").alias("_n"))
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | F.col(c).isNull()
    violating = (F.col("_n") > 1) & ~has_null
    if nulls_violate:
        violating = violating | has_null
    return counted.agg(F.coalesce(F.sum(F.when(violating, F.col("_n"))), F.lit(0)).alias("violations"))


def _orphans(fact: DataFrame, col: str, dim: DataFrame, key: str) -> DataFrame:
    missing = fact.select(col).join(dim.select(F.col(key).alias(col)), col, "left_anti")
    return missing.agg(F.count("*").alias("violations"))


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows violating each primary, unique and foreign key of the warehouse."""
    fact = tables["fact_engagement"]
    checks: list[tuple[str, str, str, DataFrame]] = []
    for name, key in (("dim_video", "video_key"), ("dim_date", "date_key"),
                      ("dim_platform", "platform_key"), ("fact_engagement", "fact_key")):
        checks.append((name, key, "primary", _duplicate_rows(tables[name], [key], True)))
    for name, col in (("dim_video", "id"), ("dim_date", "date"), ("dim_platform", "platform")):
        checks.append((name, col, "unique", _duplicate_rows(tables[name], [col], False)))
    for col, dim in (("video_key", "dim_video"), ("date_key", "dim_date"),
                     ("platform_key", "dim_platform")):
        checks.append(("fact_engagement", col, "foreign", _orphans(fact, col, tables[dim], col)))
    checks.append(("fact_engagement", ",".join(FACT_KEYS), "unique",
                   _duplicate_rows(fact, FACT_KEYS, False)))
    out = None
    for table, column, rule, result in checks:
        row = result.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                            F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the warehouse keys: violating rows per rule, zero included."""
    tables = {name: read_table(spark, root, name) for name in schemas.WAREHOUSE_TABLES}
    return integrity_violations(tables)


# --- Oracle SQL (DuckDB) -------------------------------------------------

def _history_cte() -> str:
    return f"""h AS (SELECT *, {sql_upload_date('upload_date')} AS parsed_date FROM history_rows),
new_video AS (
  SELECT id, arg_min_null(title, ("timestamp", seq)) AS title, arg_min_null(country, ("timestamp", seq)) AS country,
         arg_min_null(duration, ("timestamp", seq)) AS duration
  FROM h WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dim_video WHERE id IS NOT NULL) GROUP BY id
),
all_video AS (
  SELECT video_key, id, title, country, duration, false AS is_new FROM dim_video
  UNION ALL
  SELECT (SELECT coalesce(max(video_key), 0) FROM dim_video) + row_number() OVER (ORDER BY id),
         id, title, country, duration, true FROM new_video
),
new_date AS (
  SELECT DISTINCT parsed_date AS date FROM h
  WHERE parsed_date IS NOT NULL AND parsed_date NOT IN (SELECT date FROM dim_date)
),
all_date AS (
  SELECT date_key, date, day, month, year, false AS is_new FROM dim_date
  UNION ALL
  SELECT (SELECT coalesce(max(date_key), 0) FROM dim_date) + row_number() OVER (ORDER BY date),
         date, CAST(day(date) AS INTEGER), CAST(month(date) AS INTEGER), CAST(year(date) AS INTEGER), true
  FROM new_date
),
new_platform AS (
  SELECT DISTINCT platform FROM h
  WHERE platform IS NOT NULL AND platform NOT IN (SELECT platform FROM dim_platform WHERE platform IS NOT NULL)
),
all_platform AS (
  SELECT platform_key, platform, false AS is_new FROM dim_platform
  UNION ALL
  SELECT (SELECT coalesce(max(platform_key), 0) FROM dim_platform) + row_number() OVER (ORDER BY platform),
         platform, true FROM new_platform
),
snap AS (
  SELECT id, parsed_date, platform,
         arg_min_null(view_count, ("timestamp", seq)) AS view_count, arg_min_null(like_count, ("timestamp", seq)) AS like_count,
         arg_min_null(comment_count, ("timestamp", seq)) AS comment_count,
         arg_min_null(engagement_score, ("timestamp", seq)) AS engagement_score
  FROM h WHERE id IS NOT NULL AND platform IS NOT NULL AND parsed_date IS NOT NULL
  GROUP BY id, parsed_date, platform
),
keyed AS (
  SELECT v.video_key, d.date_key, p.platform_key, s.view_count, s.like_count, s.comment_count, s.engagement_score
  FROM snap s JOIN all_video v ON v.id = s.id JOIN all_date d ON d.date = s.parsed_date
  JOIN all_platform p ON p.platform = s.platform
),
new_fact AS (
  SELECT k.* FROM keyed k ANTI JOIN fact_engagement f USING (video_key, date_key, platform_key)
),
all_fact AS (
  SELECT fact_key, video_key, date_key, platform_key, view_count, like_count, comment_count,
         engagement_score, false AS is_new FROM fact_engagement
  UNION ALL
  SELECT (SELECT coalesce(max(fact_key), 0) FROM fact_engagement)
           + row_number() OVER (ORDER BY video_key, date_key, platform_key),
         video_key, date_key, platform_key, view_count, like_count, comment_count, engagement_score, true
  FROM new_fact
)"""


DIM_VIDEO_LOAD_SQL = f"WITH {_history_cte()} SELECT * FROM all_video"
DIM_DATE_LOAD_SQL = f"WITH {_history_cte()} SELECT * FROM all_date"
DIM_PLATFORM_LOAD_SQL = f"WITH {_history_cte()} SELECT * FROM all_platform"
WAREHOUSE_JOB_SQL = f"WITH {_history_cte()} SELECT * FROM all_fact"

WAREHOUSE_FIRST_LOAD_SQL = f"""
WITH h AS (SELECT *, {sql_upload_date('upload_date')} AS parsed_date FROM history_rows),
snap AS (
  SELECT id, parsed_date, platform,
         arg_min_null(view_count, ("timestamp", seq)) AS view_count, arg_min_null(like_count, ("timestamp", seq)) AS like_count,
         arg_min_null(comment_count, ("timestamp", seq)) AS comment_count,
         arg_min_null(engagement_score, ("timestamp", seq)) AS engagement_score
  FROM h WHERE id IS NOT NULL AND platform IS NOT NULL AND parsed_date IS NOT NULL
  GROUP BY id, parsed_date, platform
),
v AS (SELECT id, row_number() OVER (ORDER BY id) AS video_key FROM (SELECT DISTINCT id FROM h WHERE id IS NOT NULL)),
d AS (SELECT parsed_date, row_number() OVER (ORDER BY parsed_date) AS date_key
      FROM (SELECT DISTINCT parsed_date FROM h WHERE parsed_date IS NOT NULL)),
p AS (SELECT platform, row_number() OVER (ORDER BY platform) AS platform_key
      FROM (SELECT DISTINCT platform FROM h WHERE platform IS NOT NULL))
SELECT row_number() OVER (ORDER BY v.video_key, d.date_key, p.platform_key) AS fact_key,
       s.id, s.parsed_date AS upload_date, s.platform, v.video_key, d.date_key, p.platform_key,
       s.view_count, s.like_count, s.comment_count, s.engagement_score
FROM snap s JOIN v USING (id) JOIN d USING (parsed_date) JOIN p USING (platform)
"""

INTEGRITY_AUDIT_SQL = """
WITH
pk(table_name, column_name, k) AS (
  SELECT 'dim_video', 'video_key', video_key FROM dim_video
  UNION ALL SELECT 'dim_date', 'date_key', date_key FROM dim_date
  UNION ALL SELECT 'dim_platform', 'platform_key', platform_key FROM dim_platform
  UNION ALL SELECT 'fact_engagement', 'fact_key', fact_key FROM fact_engagement
),
pk_counts AS (SELECT table_name, column_name, k, count(*) OVER (PARTITION BY table_name, k) AS n FROM pk),
primary_rules AS (
  SELECT table_name, column_name, 'primary' AS rule,
         count(*) FILTER (WHERE k IS NULL OR n > 1) AS violations
  FROM pk_counts GROUP BY table_name, column_name
),
uq(table_name, column_name, k) AS (
  SELECT 'dim_video', 'id', id FROM dim_video
  UNION ALL SELECT 'dim_date', 'date', CAST(date AS VARCHAR) FROM dim_date
  UNION ALL SELECT 'dim_platform', 'platform', platform FROM dim_platform
  UNION ALL SELECT 'fact_engagement', 'video_key,date_key,platform_key',
                   CASE WHEN video_key IS NOT NULL AND date_key IS NOT NULL AND platform_key IS NOT NULL
                        THEN video_key || ',' || date_key || ',' || platform_key END FROM fact_engagement
),
uq_counts AS (SELECT table_name, column_name, k, count(*) OVER (PARTITION BY table_name, k) AS n FROM uq),
unique_rules AS (
  SELECT table_name, column_name, 'unique' AS rule,
         count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS violations
  FROM uq_counts GROUP BY table_name, column_name
),
foreign_rules AS (
  SELECT 'fact_engagement' AS table_name, 'video_key' AS column_name, 'foreign' AS rule,
         count(*) FILTER (WHERE video_key IS NULL OR video_key NOT IN (SELECT video_key FROM dim_video WHERE video_key IS NOT NULL)) AS violations
  FROM fact_engagement
  UNION ALL
  SELECT 'fact_engagement', 'date_key', 'foreign',
         count(*) FILTER (WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL))
  FROM fact_engagement
  UNION ALL
  SELECT 'fact_engagement', 'platform_key', 'foreign',
         count(*) FILTER (WHERE platform_key IS NULL OR platform_key NOT IN (SELECT platform_key FROM dim_platform WHERE platform_key IS NOT NULL))
  FROM fact_engagement
)
SELECT * FROM primary_rules UNION ALL SELECT * FROM unique_rules UNION ALL SELECT * FROM foreign_rules
"""
