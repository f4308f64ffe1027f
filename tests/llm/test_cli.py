"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from starloom.llm.cli import JOBS, main
from starloom.llm.jobs import mixed_corpus
from tests.comparison import assert_same_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_full_result_and_fails_if_output_exists(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "mixed")
    main(["mixed_corpus", sample_dir, "--output", output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["mixed_corpus", sample_dir, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path).collect(),
        mixed_corpus(spark, sample_dir).collect(),
    )
