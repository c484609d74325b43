"""Command-line interface: ``python -m skylift JOB --data-dir FOLDER [options]``.

Each job's options are derived from its function's keyword-only parameters.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from skylift.clock import local_now
from skylift.plans.ingest.weather_job import RunFailedError
from skylift.registry import Job, all_jobs
from skylift.session import build_session
from skylift.sources.warehouse import DEFAULT_DATABASE, Warehouse

logger = logging.getLogger(__name__)

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Callable: pkgutil.resolve_name,
}

_OPTION_HELP = {
    "as_of": "last day that counts",
    "cities": "comma-separated names of configured cities",
    "connections": "most requests under way at once; unset, one per core",
    "connector": "calls the marketing tools; given as package.module:function",
    "days": "number of days",
    "dry_run": "preview the records and write nothing",
    "files_per_batch": "most landed files per batch; unset, all",
    "now": "current local time",
    "today": "day of the run",
    "transport": "replaces the HTTPS call; given as package.module:function",
    "warehouse": "folder of the output tables; unset, a new scratch folder",
}


def _iter_parameters(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield each option's name, type and default.

    Defaults for ``now``, ``today`` and ``as_of`` come from the current local time.
    """
    now = local_now().replace(microsecond=0)
    time_defaults = {
        "now": now,
        "today": now.date(),
        "as_of": now.date() - timedelta(1),
    }
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            hint = hints[name]
            type_ = (
                typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
            )
            yield name, typing.get_origin(type_) or type_, time_defaults.get(
                name, parameter.default
            )


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = _OPTION_HELP.get(name, "")
    if type_ is Warehouse:
        parser.add_argument(flag, help=help_text)
        _add_option(parser, "database", str, DEFAULT_DATABASE)
    elif dataclasses.is_dataclass(type_):
        for field, field_type in typing.get_type_hints(type_).items():
            _add_option(parser, field, field_type, getattr(default, field))
    elif type_ is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        parser.add_argument(
            flag,
            type=_PARSERS.get(type_, type_),
            default=default,
            required=default is inspect.Parameter.empty,
            help=(
                help_text
                if default is None or type_ is Callable
                else f"{help_text} [{default}]"
            ),
        )


def _resolve_option(
    spark: SparkSession, args: argparse.Namespace, name: str, type_: type
) -> object:
    if type_ is Warehouse:
        return (
            Warehouse(spark, args.warehouse, args.database) if args.warehouse else None
        )
    if dataclasses.is_dataclass(type_):
        return type_(
            *(getattr(args, field.name) for field in dataclasses.fields(type_))
        )
    return getattr(args, name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skylift", description="Weather and marketing data jobs."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job).replace("``", "'")
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", help="new folder for the result (default: show it)"
        )
        for parameter in _iter_parameters(job):
            _add_option(command, *parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skylift").setLevel(logging.INFO)
    spark, job = build_session(), all_jobs()[args.job]
    options = {
        name: _resolve_option(spark, args, name, type_)
        for name, type_, _ in _iter_parameters(job)
    }
    try:
        result = job(spark, args.data_dir, **options)
    except RunFailedError as exc:
        logger.error("%s", exc)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0
