"""Compare job output row by row against the reference SQL query, for every job that has one."""

from __future__ import annotations

import pytest

from starloom.catalog import discover_jobs
from starloom.crosscheck import crosscheck_sql
from tests.comparison import assert_matches_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in discover_jobs().items()
        if crosscheck_sql(job)
    ],
)

_JOBS_REQUIRING_CSV = {"scan_csv_files", "publish_csv_messages", "csv_to_star_load"}


@parametrize_sql_jobs
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), crosscheck_sql(job), sample_dir)


@parametrize_sql_jobs
def test_job_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, thin_slices, job
):
    assert_matches_sql(job(spark, awkward_dir), crosscheck_sql(job), awkward_dir)
