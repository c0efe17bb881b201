"""Jobs that pass over their input once and derive several tables from it."""
from viewpulse.plans.warehouse import warehouse_job, warehouse_rerun


def test_second_load_adds_nothing(spark, root):
    rows = warehouse_rerun(spark, root).collect()
    assert {r["added_by"] for r in rows} == {0, 1}
    facts = {r["row_key"]: r["added_by"] for r in rows if r["table_name"] == "fact_engagement"}
    assert facts == {r["fact_key"]: int(r["is_new"]) for r in warehouse_job(spark, root).collect()}
