"""Each job agrees with the plain-SQL statement of its result, run on DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, data_root
from feedlab.plans import activity_jobs, audience_jobs, experiment_jobs, kpi_jobs, monitoring_jobs, quality_jobs
from feedlab.plans.sql import available, load_sql
from feedlab.streaming import jobs as stream_jobs

MODULES = (activity_jobs, audience_jobs, kpi_jobs, experiment_jobs, monitoring_jobs, quality_jobs, stream_jobs)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), load_sql(name), sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_on_odd_rows(spark, name):
    """The same on the small copy with nulls, repeated rows and repeated keys."""
    odd = data_root() / "odd"
    if not (odd / "feed_actions.parquet").exists():
        pytest.skip("no odd-row tables")
    assert_same(job(name)(spark, str(odd)), load_sql(name), str(odd))


@pytest.mark.parametrize("name", available("without_message"))
def test_job_matches_sql_apart_from_message(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert df.where("message IS NULL OR length(message) = 0").count() == 0
    assert_same(df.drop("message"), load_sql(name, "without_message"), sf001)
