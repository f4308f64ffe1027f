"""Command-line interface for the corpus jobs: `python -m starloom.llm <job> <tables> [--output <folder>]`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import jobs
from starloom.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_report,
    jobs.personal_data_report,
    jobs.mixed_corpus,
    jobs.piece_segmentations,
    jobs.token_file_index,
    jobs.chat_examples,
    jobs.duplicate_embeddings,
    jobs.nearest_embeddings,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="folder of the corpus's Parquet tables")
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing its start",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a whole corpus."""
    args = _build_parser().parse_args(argv)
    result = args.job(SparkSession.getActiveSession() or build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
