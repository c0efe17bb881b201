"""Warehouse loads against independent DuckDB statements of the same result."""

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from viewpulse.plans import warehouse

CASES = {
    "dim_video_load": (warehouse.dim_video_load, warehouse.DIM_VIDEO_LOAD_SQL),
    "dim_date_load": (warehouse.dim_date_load, warehouse.DIM_DATE_LOAD_SQL),
    "dim_platform_load": (warehouse.dim_platform_load, warehouse.DIM_PLATFORM_LOAD_SQL),
    "warehouse_job": (warehouse.warehouse_job, warehouse.WAREHOUSE_JOB_SQL),
    "warehouse_first_load": (warehouse.warehouse_first_load, warehouse.WAREHOUSE_FIRST_LOAD_SQL),
    "integrity_audit": (warehouse.integrity_audit, warehouse.INTEGRITY_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, root, duck_for, name):
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(duck_for(root), sql))
