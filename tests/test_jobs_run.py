"""Every job runs over the small snapshot with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from resinbook import jobs

JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and f.__module__ == jobs.__name__)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    assert len(df.columns) > 0
    assert rows is not None


def test_change_job_writes_published_run(spark, tiny, tmp_path):
    from resinbook.sources.sinks import latest_published
    jobs.payment_posting(spark, tiny, target=str(tmp_path))
    run = latest_published(str(tmp_path))
    assert run is not None
    assert sorted(os.listdir(run)) == ["_PUBLISHED", "invoice_payments.parquet", "invoices.parquet",
                                       "rejects.parquet"]
    paid = spark.read.parquet(os.path.join(run, "invoice_payments.parquet"))
    accepted = jobs.payment_posting(spark, tiny).filter("accepted").count()
    before = spark.read.parquet(os.path.join(tiny, "invoice_payments.parquet")).count()
    assert paid.count() == before + accepted
