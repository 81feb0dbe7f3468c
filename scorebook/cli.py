"""The command line. It exits with 0 on success, 1 if a job or check fails, 2 on bad syntax."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorebook.catalog import JOB_GROUPS, JOBS, STREAMS
from scorebook.errors import ConfigurationError, ScorebookError
from scorebook.plans.loads.history import read_pitching_as_of
from scorebook.plans.reports.editions import publish_edition
from scorebook.plans.reports.report import Outcome
from scorebook.plans.reports.run import REPORTS, run_reports
from scorebook.quality.checks import check
from scorebook.quality.declarations import load_contract
from scorebook.session import build_session
from scorebook.sinks.destinations import Bucket
from scorebook.sinks.failures import writing_to
from scorebook.sinks.parquet_tables import write_table
from scorebook.sources.database import Database
from scorebook.sources.tables import SCHEMAS, Overlay, Source, read_parquet
from scorebook.workspace import temporary_workspace

logger = logging.getLogger("scorebook")

# Secrets come from the environment, which keeps them out of process lists and shell histories.
DB_PASSWORD_ENV_VAR = "SCOREBOOK_DB_PASSWORD"
ACCESS_KEY_ENV_VAR = "SCOREBOOK_ACCESS_KEY"
SECRET_KEY_ENV_VAR = "SCOREBOOK_SECRET_KEY"

# Options of the `job` subcommand, forwarded to jobs that have a parameter of the same name.
JOB_OPTIONS = {
    "output_dir": (str, "where a job that writes keeps its tables"),
    "declarations": (str, "a JSON file to use in place of the built-in declarations"),
    "season": (int, "the season that a snapshot reloads"),
    "table": (str, "the table to export"),
    "share": (float, "the share of players to sample"),
    "seed": (int, "the seed of the sample"),
}

SAVE_HELP = "a new Parquet folder for the result; else its top is printed"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        print(_format_catalog())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    with build_session(dict(options.conf)) as spark:
        return execute(spark, options)


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command in the given session, then clean up its intermediate tables."""
    try:
        with temporary_workspace(spark):
            return 0 if options.run(spark, options) else 1
    except ScorebookError as error:
        logger.error("%s", error)
        return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Every subcommand except `list` sets `run` to its handler."""
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs and streams")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--conf", help="a Spark setting", **_key_value_option_kwargs("NAME=VALUE")
        )
        subparser.set_defaults(run=handler)
        return subparser

    reports_parser = add_command(
        "reports", _run_reports, "check and publish the four reports"
    )
    _add_source_options(reports_parser, required=True)
    destination_group = reports_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--output-dir", help="a folder that gets one CSV file per report"
    )
    destination_group.add_argument(
        "--bucket", help="a location that gets one CSV folder per report"
    )
    reports_parser.add_argument(
        "--endpoint", help="the address of the bucket's S3-compatible service"
    )
    reports_parser.add_argument("--only", choices=[report.name for report in REPORTS])
    reports_parser.add_argument("--declarations", help=JOB_OPTIONS["declarations"][1])

    edition_parser = add_command(
        "edition", _run_edition, "merge all deliveries and republish the reports"
    )
    _add_source_options(edition_parser, required=True)
    edition_parser.add_argument(
        "--output-dir", required=True, help="keeps merged tables and movements"
    )
    edition_parser.add_argument(
        "--reports-dir", help="holds the report files; else <output-dir>/reports"
    )

    job_parser = add_command("job", _run_job, "run one load, audit, analysis or model")
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command 'list'"
    )
    _add_source_options(job_parser, required=True)
    job_parser.add_argument("--save", help=SAVE_HELP)
    for name, (option_type, help_text) in JOB_OPTIONS.items():
        job_parser.add_argument(
            f"--{name.replace('_', '-')}", type=option_type, help=help_text
        )

    as_of_parser = add_command(
        "as-of", _run_as_of, "read the pitching table as it was at some moment"
    )
    as_of_parser.add_argument(
        "history_dir", help="the output folder of pitching_version_history"
    )
    as_of_parser.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2017-06-01T12:00"
    )
    as_of_parser.add_argument("--save", help=SAVE_HELP)

    stream_parser = add_command(
        "stream", _run_stream, "keep a result current as files arrive"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="has a folder of Parquet files per table"
    )
    stream_parser.add_argument(
        "--output-dir", required=True, help="gets the output and the checkpoints"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    _add_source_options(stream_parser, required=False)

    check_parser = add_command(
        "check", _run_check, "hold a Parquet table against a declaration"
    )
    check_parser.add_argument("path")
    check_parser.add_argument("name", help="the name of the declaration")
    check_parser.add_argument("--declarations", help=JOB_OPTIONS["declarations"][1])
    return parser


def _add_source_options(parser: argparse.ArgumentParser, required: bool) -> None:
    group = parser.add_argument_group(
        "source", f"A password goes in {DB_PASSWORD_ENV_VAR}."
    )
    group.add_argument(
        "--source", required=required, help="a folder of tables, or a JDBC URL"
    )
    group.add_argument(
        "--use",
        help="read a table from elsewhere",
        **_key_value_option_kwargs("TABLE=PATH"),
    )
    group.add_argument("--db-user", help="the name to log in with")
    group.add_argument(
        "--db-partitions", type=int, default=8, help="connections per table"
    )
    group.add_argument(
        "--db-split",
        help="a number that divides a table among the connections, in place of the season",
        **_key_value_option_kwargs("TABLE=SQL"),
    )
    group.add_argument(
        "--db-option", help="a JDBC option", **_key_value_option_kwargs("NAME=VALUE")
    )


def _key_value_option_kwargs(metavar: str) -> dict[str, Any]:
    """Return the `add_argument` kwargs for a repeatable key=value option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected {metavar}, not {text!r}")
        return name, value

    return {
        "type": parse_key_value,
        "action": "append",
        "default": [],
        "metavar": metavar,
    }


def _source(options: argparse.Namespace) -> Source:
    if options.source is None:
        raise ConfigurationError(f"{options.name} needs --source")
    path_overrides = dict(options.use)
    if unknown_tables := sorted(path_overrides.keys() - SCHEMAS.keys()):
        raise ConfigurationError(
            f"There is no source table {' or '.join(unknown_tables)}"
        )
    base_source = (
        _build_database(options)
        if options.source.startswith("jdbc:")
        else options.source
    )
    return Overlay(base_source, path_overrides)


def _build_database(options: argparse.Namespace) -> Database:
    return Database(
        options.source,
        user=options.db_user,
        password=os.environ.get(DB_PASSWORD_ENV_VAR),
        partitions=options.db_partitions,
        table_splits=dict(options.db_split),
        options=dict(options.db_option),
    )


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> bool:
    destination = options.output_dir or Bucket(
        options.bucket,
        options.endpoint,
        os.environ.get(ACCESS_KEY_ENV_VAR),
        os.environ.get(SECRET_KEY_ENV_VAR),
    )
    selected = [report for report in REPORTS if options.only in (None, report.name)]
    outcomes = run_reports(
        spark, _source(options), destination, selected, options.declarations
    )
    return _print_outcomes(outcomes)


def _run_edition(spark: SparkSession, options: argparse.Namespace) -> bool:
    edition = publish_edition(
        spark, _source(options), options.output_dir, options.reports_dir
    )
    summary_df = edition.movements.groupBy("report", "movement").count()
    summary_df.orderBy("report", "movement").show(truncate=False)
    return _print_outcomes(edition.outcomes)


def _print_outcomes(outcomes: Sequence[Outcome]) -> bool:
    """Print each report's status and return whether all were published."""
    for outcome in outcomes:
        print(f"{outcome.report:26} {outcome.status:15} {outcome.path or ''}".rstrip())
    return all(outcome.published for outcome in outcomes)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> bool:
    job = JOBS[options.name]
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: vars(options)[name]
        for name in JOB_OPTIONS
        if vars(options)[name] is not None
    }
    if unsupported_options := sorted(kwargs.keys() - job_params.keys()):
        raise ConfigurationError(
            f"{options.name} takes no {' or '.join(unsupported_options)}"
        )
    if "output_dir" in job_params and "output_dir" not in kwargs:
        raise ConfigurationError(f"{options.name} writes tables and needs --output-dir")
    _save_or_show(job(spark, _source(options), **kwargs), options.save)
    return True


def _run_as_of(spark: SparkSession, options: argparse.Namespace) -> bool:
    _save_or_show(
        read_pitching_as_of(spark, options.history_dir, options.moment), options.save
    )
    return True


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        with writing_to(path):
            write_table(df, path)
    else:
        df.show(truncate=40)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    job = STREAMS[options.name]
    kwargs = (
        {"source": _source(options)}
        if "source" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.inbox, options.output_dir, **kwargs).run(options.interval)
    return True


def _run_check(spark: SparkSession, options: argparse.Namespace) -> bool:
    contract = load_contract(options.name, options.declarations)
    result = check(read_parquet(spark, options.path), contract)
    print(result)
    return result.passed


def _format_catalog() -> str:
    groups = {
        title: {job.__name__: job for job in jobs} for title, jobs in JOB_GROUPS.items()
    }
    lines = []
    for title, jobs in {**groups, "Streams": STREAMS}.items():
        lines.append(title)
        for name, job in jobs.items():
            lines.append(f"  {name:29} {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)
