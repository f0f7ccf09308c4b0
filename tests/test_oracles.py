"""Each job with a SQL statement of its result matches DuckDB, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from resinbook import jobs
from resinbook.oracles import ORACLE_SQL
from tests.compare import diff, duck


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, snapshot, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], snapshot)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    extra, missing = diff(got, want)
    assert not extra and not missing, f"{name}: spark-only {extra}; sql-only {missing}"
