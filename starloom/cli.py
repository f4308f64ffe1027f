"""The command line: `starloom <command> [--setting value ...]`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import discover_jobs
from starloom.ingest.export import export_star
from starloom.ingest.publisher import publish
from starloom.plans.backfill import backfill
from starloom.plans.load import BadMessageError
from starloom.plans.migration import copy_to_database
from starloom.plans.repair import add_missing_members
from starloom.plans.retention import move_sales_to_archive
from starloom.plans.setup import take_over
from starloom.quality.integrity import UnsoundStarError, validate_star_integrity
from starloom.schema import REJECTED_SALES, SALE_RECORDS, STAR_TABLES
from starloom.session import build_session
from starloom.settings import ENVIRONMENT_PREFIX, Settings, SettingsError
from starloom.sinks.database import StarDatabase
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import open_tables
from starloom.streaming import monitors, revisions
from starloom.streaming.archive import start_archiver
from starloom.streaming.end_to_end import run_once
from starloom.streaming.progress import load_progress
from starloom.streaming.star_load import start_star_load
from starloom.streaming.watch_folder import start_publisher

# The live views that need nothing but the topic.
VIEWS = {
    "throughput": monitors.start_throughput_monitor,
    "sessions": monitors.start_session_monitor,
    "lateness": monitors.start_lateness_monitor,
    "daily-revenue": revisions.start_daily_revenue,
    "prices": revisions.start_price_tracker,
    "corrections": revisions.start_correction_tracker,
}


def _setup(spark: SparkSession, settings: Settings, stored_star: str | None) -> None:
    """Create the star's tables at the target unless they exist."""
    star = settings.open_target(spark)
    if stored_star and isinstance(star, StarDatabase):
        copy_to_database(open_tables(spark, stored_star), star)
    elif stored_star:
        take_over(star, open_tables(spark, stored_star))
    star.create([*STAR_TABLES, REJECTED_SALES])


def _publish(spark: SparkSession, settings: Settings) -> None:
    """Send every record of the CSV files to the topic as a JSON message."""
    print(
        f"published {publish(settings.open_csv_source(spark), settings.open_topic(spark))} messages"
    )


def _watch(spark: SparkSession, settings: Settings) -> None:
    """Publish the CSV files that no earlier run has published."""
    start_publisher(spark, settings).wait()


def _load(spark: SparkSession, settings: Settings) -> None:
    """Stream the topic into the star."""
    start_star_load(spark, settings).wait()


def _flow(spark: SparkSession, settings: Settings) -> None:
    """Publish, load and check in one go."""
    run_once(spark, settings)


def _backfill(spark: SparkSession, settings: Settings, records: str) -> None:
    """Merge a Parquet table of landed records into the star in one commit."""
    star = settings.open_target(spark)
    star.create([*STAR_TABLES, REJECTED_SALES])
    _show_result(backfill(spark.read.schema(SALE_RECORDS.ddl).parquet(records), star))


def _archive(spark: SparkSession, settings: Settings) -> None:
    """Write every message of the topic to the target exactly once."""
    start_archiver(spark, settings).wait()


def _view(spark: SparkSession, settings: Settings, view: str) -> None:
    """Keep a live view of the topic at the target."""
    VIEWS[view](spark, settings).wait()


def _newcomers(spark: SparkSession, settings: Settings, star: str) -> None:
    """Keep, at the target, the members that the topic names and a star lacks."""
    monitors.start_new_member_monitor(spark, settings, open_tables(spark, star)).wait()


def _progress(spark: SparkSession, settings: Settings) -> None:
    """Show the load's latest commits and its backlog."""
    _show_result(
        load_progress(settings.open_target(spark), settings.open_topic(spark)).orderBy(
            "commit_num", ascending=False
        )
    )


def _check(spark: SparkSession, settings: Settings) -> None:
    """Fail if a key of the star repeats or a fact names a missing member."""
    validate_star_integrity(settings.open_target(spark).snapshot())
    print("the star is sound")


def _repair(spark: SparkSession, settings: Settings) -> None:
    """Add a placeholder for every member that a fact names and the star lacks."""
    add_missing_members(settings.open_target(spark))


def _compact(spark: SparkSession, settings: Settings) -> None:
    """Merge each table into one Parquet folder, and list the folders that are no longer needed."""
    star = settings.open_folder(spark)
    star.compact([*STAR_TABLES, REJECTED_SALES], whole=True)
    for folder in star.obsolete_layers():
        print(folder)


def _retire(
    spark: SparkSession, settings: Settings, archive: str, before: date
) -> None:
    """Move the sales before a date, and the members that only they need, to an archive star."""
    move_sales_to_archive(
        settings.open_folder(spark), TableFolder(spark, archive), before
    )


def _export(spark: SparkSession, settings: Settings, folder: str) -> None:
    """Write the star as CSV files that `publish` accepts."""
    export_star(settings.open_target(spark).snapshot(), folder)


def _job(
    spark: SparkSession,
    settings: Settings,
    job: str,
    tables: str | None,
    output: str | None,
) -> None:
    """Run a report, check, model or drill by name."""
    result = discover_jobs()[job](spark, tables or settings.target)
    if output:
        result.write.parquet(output)
    else:
        _show_result(result)


def _show_result(result: DataFrame) -> None:
    result.show(truncate=60)


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_settings_parser() -> argparse.ArgumentParser:
    """One option per setting. Secrets come from the environment only, so that no process list shows them."""
    parser = argparse.ArgumentParser(add_help=False)
    options = parser.add_argument_group(
        "settings", f"Each may also be set as {ENVIRONMENT_PREFIX}<NAME>."
    )
    for setting in fields(Settings):
        if setting.repr:
            default = f" (default: {setting.default})" if setting.default else ""
            options.add_argument(
                f"--{setting.name.replace('_', '-')}",
                help=setting.metadata["help"] + default,
            )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load sale records into a star schema with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    settings = _build_settings_parser()

    def command(
        run: Callable, parents: Sequence[argparse.ArgumentParser] = (settings,)
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        summary = _docstring_summary(run)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_setup).add_argument(
        "--stored-star", help="folder of star tables whose rows to take over"
    )
    for run in (
        _publish,
        _watch,
        _load,
        _flow,
        _archive,
        _progress,
        _check,
        _repair,
        _compact,
    ):
        command(run)
    command(_backfill).add_argument(
        "records", help="Parquet table with file_name, row_num and the 50 fields"
    )
    command(_export).add_argument("folder", help="folder for the CSV files")
    retire = command(_retire)
    retire.add_argument("archive", help="folder of the archive star")
    retire.add_argument(
        "before",
        type=date.fromisoformat,
        help="the first day to keep, such as 2022-01-01",
    )
    command(_view).add_argument("view", choices=VIEWS)
    command(_newcomers).add_argument(
        "star", help="folder of the star whose members are known"
    )

    named_jobs = command(_job, parents=()).add_subparsers(
        dest="job", required=True, metavar="name"
    )
    for name, job in sorted(discover_jobs().items()):
        added = named_jobs.add_parser(
            name, help=_docstring_summary(job), description=job.__doc__
        )
        added.add_argument(
            "tables",
            nargs="?",
            help="folder of the tables to read; by default the load's target",
        )
        added.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing its start",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if the data stopped it, and 2 if the settings did."""
    arguments = vars(_build_parser().parse_args(argv))
    run = arguments.pop("run")
    given = {
        setting.name: arguments.pop(setting.name, None) for setting in fields(Settings)
    }
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        settings = Settings.from_environment(**given)
        run(SparkSession.getActiveSession() or build_session(), settings, **arguments)
    except (
        SettingsError,
        BadMessageError,
        FileNotFoundError,
        UnsoundStarError,
    ) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 2 if isinstance(error, SettingsError) else 1
    return 0
