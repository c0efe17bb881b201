"""Warehouse loads: reruns add nothing, keys never change, the audit is clean."""

import tempfile

from pyspark.sql import functions as F

from viewpulse.plans.warehouse import (
    integrity_violations, load_warehouse, read_history, stored_history, warehouse_daily_loads,
    warehouse_job,
)
from viewpulse.sources.tables import table_path
from viewpulse.sources.warehouse import Warehouse

TABLES = ("dim_video", "dim_date", "dim_platform", "fact_engagement")


def _snapshot(wh):
    return {name: sorted(map(tuple, wh.read(name).collect()), key=repr) for name in TABLES}


def test_second_load_adds_nothing(spark, root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    obs = stored_history(read_history(spark, table_path(root, "history_rows")))
    load_warehouse(wh, obs)
    before = _snapshot(wh)
    added = load_warehouse(wh, obs)
    assert all(df.count() == 0 for df in added.values())
    assert _snapshot(wh) == before
    audit = integrity_violations({name: wh.read(name) for name in TABLES})
    assert audit.where(F.col("violations") > 0).count() == 0


def test_existing_rows_keep_their_keys(spark, root):
    loaded = warehouse_job(spark, root).where(~F.col("is_new")).drop("is_new")
    stored = spark.read.parquet(table_path(root, "fact_engagement"))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, stored.collect()))


def test_interrupted_load_completes_on_rerun(spark, root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    obs = stored_history(read_history(spark, table_path(root, "history_rows")))
    wh.create()
    from viewpulse.plans.warehouse import load_dim_video
    load_dim_video(wh, obs)
    load_warehouse(wh, obs)
    expected = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    load_warehouse(expected, obs)
    assert _snapshot(wh) == _snapshot(expected)


def test_missing_history_loads_nothing(spark, root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    empty = stored_history(read_history(spark, "/nonexistent/history_rows.parquet"))
    added = load_warehouse(wh, empty)
    assert all(df.count() == 0 for df in added.values())


def test_daily_loads_end_with_the_single_load_facts(spark, root):
    natural = ["id", "upload_date", "platform", "view_count", "like_count", "comment_count",
               "engagement_score"]
    daily = warehouse_daily_loads(spark, root).select(*natural)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    load_warehouse(wh, stored_history(read_history(spark, table_path(root, "history_rows"))))
    from viewpulse.plans.warehouse import facts_with_natural_keys
    single = facts_with_natural_keys(wh).select(*natural)
    assert sorted(map(tuple, daily.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_strict_load_fails_on_unparsable_dates(spark, root):
    import pytest
    from pyspark.errors import PySparkException
    from viewpulse.plans.history import upload_date_validation
    history = read_history(spark, table_path(root, "history_rows"))
    assert upload_date_validation(spark, root).count() > 0
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root)
    with pytest.raises(PySparkException):
        load_warehouse(wh, stored_history(history), strict=True)
    clean = history.where(F.col("upload_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
                          & F.col("upload_date").substr(6, 2).isin("01", "03"))
    load_warehouse(Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), base=root),
                   stored_history(clean), strict=True)
