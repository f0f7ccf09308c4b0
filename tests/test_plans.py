"""Plan checks: no cartesian product, nested-loop join or row-at-a-time Python
UDF in any batch job, and filters reach the Parquet scan."""

import inspect

import pytest

from resinbook import jobs

BATCH_JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                    if not n.startswith("_") and f.__module__ == jobs.__name__ and not n.startswith("stream_"))
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_row_udf(spark, tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, tiny))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_filters_and_pruning_reach_the_scan(spark, tiny):
    df = jobs.invoice_overdue(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(due_date), IsNotNull(balance_due)" in plan
    assert "ReadSchema: struct<id:bigint,invoice_number:string,status:string,due_date:date,balance_due:decimal(15,2)>" \
        in plan
