"""CLI: ``clubstats JOB --data-dir ... [--out-dir ...]``. Each job's options are derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubstats.challenge import SUMMER_2023, Challenge
from clubstats.plans import (
    activities,
    configured,
    estimates,
    feed,
    histories,
    leaderboards,
    live,
    members,
    networks,
    reports,
    sync,
)
from clubstats.session import build_session
from clubstats.sources.inputs import read_settings_file
from clubstats.sources.store import Store

JOB_MODULES = (
    sync,
    configured,
    activities,
    feed,
    members,
    leaderboards,
    histories,
    reports,
    networks,
    estimates,
    live,
)

# Job parameters exposed as CLI options of the same name.
OPTIONS = {
    "activity_types": {"nargs": "+", "metavar": "TYPE"},
    "config_ids": {"nargs": "+", "type": int, "metavar": "ID"},
    "days": {"nargs": "+", "type": date.fromisoformat, "metavar": "DAY"},
    "top": {"type": int},
    "every_visit": {
        "action": "store_true",
        "help": "merge members from every visit, not only the latest",
    },
    "write_sheets": {
        "action": "store_true",
        "help": "overwrite the dashboards' sheets before logging the run",
    },
    "count_by_club": {
        "action": "store_true",
        "help": "record with the log where each club's captured rows went",
    },
    "as_stored": {"action": "store_true", "help": "don't merge new captures first"},
    "statement": {"metavar": "SQL"},
    "club_id": {},
    "club_name": {},
    "club_activity_type": {},
    "club_location": {},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    spark = build_session(f"clubstats {args.job}")
    if "challenge" in job_params:
        try:
            job_kwargs["challenge"] = _build_challenge(spark, args)
        except ValueError as exc:
            parser.error(str(exc))

    result_df = job(spark, **job_kwargs)
    if args.save_as:
        result_df = Store(spark, args.out_dir).publish(args.save_as, result_df)
    result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clubstats", description="Sports-club activity analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables or files"
        )
        subparser.add_argument(
            "--out-dir",
            help="folder of the store (default: a new one below spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also publish the result in the store under this name",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="number of result rows to print",
        )
        job_params = inspect.signature(job).parameters
        if "challenge" in job_params:
            _add_challenge_options(subparser)
        for param_name, option_kwargs in OPTIONS.items():
            if param_name in job_params:
                subparser.add_argument(
                    f"--{param_name.replace('_', '-')}", **option_kwargs
                )
    return parser


def _add_challenge_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("challenge")
    default_help = "default: %(default)s"
    group.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=SUMMER_2023.first_day,
        help=default_help,
    )
    group.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=SUMMER_2023.last_day,
        help=default_help,
    )
    group.add_argument("--time-zone", default=SUMMER_2023.time_zone, help=default_help)
    group.add_argument(
        "--clubs", nargs="+", metavar="ID", help="default: every captured club"
    )
    group.add_argument(
        "--skip-activities",
        action="store_true",
        help="let a scheduled run leave activities alone",
    )
    group.add_argument(
        "--settings",
        metavar="FILE",
        help="an INI file to use instead of the options above",
    )
    group.add_argument(
        "--whole-last-day",
        action="store_true",
        help="count activities after 00:00 of the last day",
    )


def _build_challenge(spark: SparkSession, args: argparse.Namespace) -> Challenge:
    if args.settings:
        challenge = read_settings_file(spark, args.settings)
    else:
        clubs = tuple(args.clubs) if args.clubs else None
        challenge = Challenge(
            args.first_day,
            args.last_day,
            args.time_zone,
            clubs,
            not args.skip_activities,
        )
    if getattr(args, "activity_types", None):
        challenge = replace(challenge, activity_types=tuple(args.activity_types))
    return replace(challenge, whole_last_day=args.whole_last_day)
