"""Row-by-row tests of SQL-expressible jobs against their reference queries."""

from __future__ import annotations

import pytest

from starloom.crosscheck import crosscheck_sql
from starloom.llm.jobs import (
    duplicate_embeddings,
    near_duplicate_groups,
    repeated_passage_report,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "job", [duplicate_embeddings, near_duplicate_groups, repeated_passage_report]
)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), crosscheck_sql(job), sample_dir)
