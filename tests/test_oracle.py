"""Every query that SQL can state is compared with its reference SQL, on the regular and the odd tables."""

import pytest

from tagtide.plans import jobs, stream_jobs
from tagtide.plans.oracle import oracle_queries
from tests.compare import assert_same, duck

SQL = oracle_queries()
JOBS = {name: getattr(m, name) for m in (jobs, stream_jobs,) for name in SQL if hasattr(m, name)}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), SQL[name])
