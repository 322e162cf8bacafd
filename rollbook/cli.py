"""Command-line interface with one subcommand per job. Options are derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from decimal import InvalidOperation

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.jobs import (
    corrections,
    imports,
    log_replay,
    maintenance,
    streams,
    views,
    workflows,
)
from rollbook.jobs.requests import JOBS
from rollbook.policy import Policy
from rollbook.queries import all_queries, run_query
from rollbook.session import build_session

COMMANDS: dict[str, Callable] = {
    **{name: job.run for name, job in JOBS.items()},
    "open-term": workflows.open_term,
    "intake": workflows.run_intake,
    "restructure": workflows.restructure,
    "replay-log": log_replay.replay_log,
    "load-extract": imports.load_extract,
    "append-extract": imports.append_extract,
    "screen-extract": imports.screen_extract,
    "upsert-students": imports.upsert_students,
    "edit-records": corrections.edit_records,
    "delete-records": corrections.delete_records,
    "backload": maintenance.backload_enrollments,
    "merge": maintenance.merge_enrollments,
    "repair-credits": maintenance.repair_credit_totals,
    "repair-counters": maintenance.repair_counters,
    "prune-offerings": maintenance.prune_offerings,
    "rewrite": maintenance.rewrite_snapshot,
    "unused-folders": maintenance.list_unused_folders,
    "check": maintenance.check_snapshot,
    "follow-requests": streams.follow_requests,
    "follow-reports": streams.follow_reports,
    "follow-credit-totals": streams.follow_credit_totals,
    "sql": views.run_sql,
    "query": run_query,
}


def parse_policy(text: str) -> Policy:
    """Parse comma-separated ``name=value`` pairs into a policy. Omitted fields keep their defaults."""
    converters = {field.name: field.type for field in fields(Policy)}
    converters |= {
        name: {"true": True, "false": False}.__getitem__
        for name, type_ in converters.items()
        if type_ is bool
    }
    try:
        return Policy(
            **{
                name: converters[name](value)
                for name, value in (pair.split("=") for pair in text.split(","))
            }
        )
    except (KeyError, ValueError, InvalidOperation):
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE pairs with names from {', '.join(converters)}"
        ) from None


def build_parser() -> argparse.ArgumentParser:
    option_overrides = {
        "policy": {"type": parse_policy, "metavar": "NAME=VALUE,..."},
        "version": {"type": int},
        "keep": {"type": int},
        "job": {"choices": list(JOBS)},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Academic records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, entry_point in COMMANDS.items():
        description = inspect.getdoc(JOBS[name].decide if name in JOBS else entry_point)
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        signature = inspect.signature(entry_point)
        _spark, *parameters = signature.parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **option_overrides.get(parameter.name, {}),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write all rows as Parquet instead of showing some",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    entry_point = COMMANDS[arguments.pop("command")]
    save_path = arguments.pop("save", None)
    result = entry_point(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(f"The newest version is {result.version}.")
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
