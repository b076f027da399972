"""Physical plans: filters reach the scan, unused columns are pruned, no Python on default paths."""

from __future__ import annotations

from eventmart.jobs.common import flat_log
from eventmart.operators.customers import customer_demographic
from eventmart.operators.orders import cancellations_by_age, order_completion


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_completion_pushes_type_filter_and_prunes(spark, tiny):
    plan = _plan(order_completion(flat_log(spark, tiny)))
    assert "PushedFilters: [In(type, [order_accepted,order_fulfilled])]" in plan
    assert "ReadSchema: struct<aggregate_id:string,type:string,timestamp:string>" in plan


def test_cancellations_read_only_type_and_birthdate(spark, tiny):
    plan = _plan(cancellations_by_age(flat_log(spark, tiny), "2025-01-01"))
    assert "EqualTo(type,order_cancelled)" in plan
    assert "ReadSchema: struct<type:string,data:struct<birthdate:string>>" in plan


def test_default_paths_stay_in_the_jvm(spark, tiny):
    flat = flat_log(spark, tiny)
    for df in (order_completion(flat), customer_demographic(flat, "2025-01-01", "2025-01-01 00:00:00")):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
