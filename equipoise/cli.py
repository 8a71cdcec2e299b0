"""The command line: update a store, query it, or run any job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from equipoise.calendars import Calendar, parse_date
from equipoise.catalog import JOBS, Job
from equipoise.operators.index.carry import LookbackExhaustedError
from equipoise.plans.index.jobs import backfill
from equipoise.scope import DEFAULT_DATES, IndexRules, Scope
from equipoise.session import submitted_or_local_session
from equipoise.sources.dated_table import RulesMismatchError
from equipoise.sources.store import REPORT_FORMATS, IndexStore, StoreLayout

log = logging.getLogger("equipoise")

Settings = TypeVar("Settings", IndexRules, StoreLayout)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.command(submitted_or_local_session(), options)
    except (LookbackExhaustedError, RulesMismatchError) as error:
        log.error("%s", error)
        return 1
    if options.sort:
        result = result.orderBy(*options.sort)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)
    return 0


def _run_update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    summary = backfill(
        spark,
        options.data_dir,
        options.start,
        options.end,
        options.store_dir,
        rules=_build_settings(IndexRules, options),
        report_format=options.report_format,
        layout=_build_settings(StoreLayout, options),
    )
    return summary.orderBy("date", ascending=False)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    IndexStore(
        spark, options.store_dir, layout=_build_settings(StoreLayout, options)
    ).create_views()
    return spark.sql(options.query)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    builders = {
        "rules": partial(_build_settings, IndexRules),
        "layout": partial(_build_settings, StoreLayout),
        "scope": _build_scope,
    }
    job_kwargs = {
        name: builders[name](options) if name in builders else getattr(options, name)
        for name in list(inspect.signature(job).parameters)[1:]
    }
    return job(spark, **job_kwargs)


def _build_settings(kind: type[Settings], options: argparse.Namespace) -> Settings:
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def _build_scope(options: argparse.Namespace) -> Scope:
    dates = Calendar.between(options.start, options.end)
    return Scope(dates, _build_settings(IndexRules, options), options.known_before)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output.add_argument("--sort", nargs="+", metavar="COLUMN", help="order the result")
    output.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="equipoise", description=__doc__)
    commands = parser.add_subparsers(required=True)

    update = commands.add_parser(
        "update", parents=[output], help="load dates, refresh reports"
    )
    update.add_argument("data_dir", help="folder of the landed tables")
    update.add_argument("store_dir", help="folder of the store; created if missing")
    for bound in ("start", "end"):
        update.add_argument(
            bound, nargs="?", type=parse_date, help="YYYY-MM-DD; default: today"
        )
    update.add_argument(
        "--report-format", choices=REPORT_FORMATS, default=REPORT_FORMATS[0]
    )
    _add_settings(update, IndexRules)
    _add_settings(update, StoreLayout)
    update.set_defaults(command=_run_update)

    sql = commands.add_parser(
        "sql", parents=[output], help="query the stored tables by name"
    )
    sql.add_argument("store_dir")
    sql.add_argument("query")
    _add_settings(sql, StoreLayout)
    sql.set_defaults(command=_run_sql)

    run = commands.add_parser("run", help="run any job")
    run.set_defaults(command=_run_job)
    job_subparsers = run.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name,
            parents=[output],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(job_parser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Derive CLI arguments from the job's signature so the two stay in sync."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "scope":
            _add_option(parser, "start", DEFAULT_DATES.first)
            _add_option(parser, "end", DEFAULT_DATES.last)
            parser.add_argument("--known-before", type=datetime.fromisoformat)
        if name in ("scope", "rules"):
            _add_settings(parser, IndexRules)
        elif name == "layout":
            _add_settings(parser, StoreLayout)
        elif parameter.default is parameter.empty:
            parser.add_argument(name)
        else:
            _add_option(parser, name, parameter.default)


def _add_settings(parser: argparse.ArgumentParser, kind: type[Settings]) -> None:
    for field in fields(kind):
        _add_option(parser, field.name, field.default)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option whose type is inferred from its default value."""
    is_list = isinstance(default, tuple)
    sample_value = default[0] if is_list else default
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type={int: int, float: float, date: parse_date}.get(type(sample_value), str),
        nargs="+" if is_list else None,
        default=default,
        help="default: %(default)s",
    )
