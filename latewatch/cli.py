"""The CLI. Each job and query becomes a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import get_args

from latewatch.commands import COMMANDS
from latewatch.plans.catalog import QUERIES
from latewatch.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Iterable[Callable] = COMMANDS,
    queries: Iterable[Callable] = QUERIES.values(),
) -> None:
    args = vars(build_parser(jobs, queries).parse_args(argv))
    run = args.pop("run")
    output = args.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latewatch").setLevel(logging.INFO)

    result = run(build_session(f"latewatch {run.__name__}"), **args)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=40)


def build_parser(
    jobs: Iterable[Callable], queries: Iterable[Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "latewatch", description="Find unusual transit delays."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        _add_command(subparsers.add_parser, job.__name__.replace("_", "-"), job)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries:
        subparser = _add_command(query_subparsers.add_parser, query.__name__, query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; by default it is shown"
        )
    return parser


def _add_command(
    add_parser: Callable, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = add_parser(
        name, description=description, help=description.replace("%", "%%")
    )
    parser.set_defaults(run=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
            )
    return parser


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if choices := get_args(annotation):
        kwargs = {"choices": choices}
    else:
        kwargs = {"type": date.fromisoformat if annotation is date else annotation}
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    help_text = f"default: {parameter.default}" if parameter.default else None
    return {**kwargs, "default": parameter.default, "help": help_text}
