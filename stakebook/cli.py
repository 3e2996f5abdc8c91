"""Command-line interface: one subcommand per query, with options derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stakebook.catalog import COMMANDS
from stakebook.errors import NotSettledError, OutputConflictError, UnreadableTextError
from stakebook.session import build_session
from stakebook.sources import files
from stakebook.sources.register import Register
from stakebook.sources.schemas import LengthLimits
from stakebook.sources.versions import draft_of
from stakebook.streaming.runner import TriggerConfig

_COMMON_PARAMETERS = ("spark", "source", "output_dir", "pace")
_EXPECTED_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    NotSettledError,
    OutputConflictError,
    UnreadableTextError,
)


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _COMMON_PARAMETERS
    ]


def _accepts_parameter(query: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stakebook", description="Run a job on a share register."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in sorted(COMMANDS.items()):
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("--input", required=True, help="folder of the register")
        command.add_argument(
            "--incoming", help="folder of the feeds, if they are not in the input"
        )
        command.add_argument(
            "--version", type=int, help="of the input; default: the newest"
        )
        if _accepts_parameter(query, "output_dir"):
            command.add_argument("--output", required=True, help="folder to publish in")
        else:
            command.add_argument(
                "--output", help="new folder for the result, as Parquet"
            )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for limit, default in LengthLimits()._asdict().items():
            flag = f"--max-{limit.replace('_', '-')}"
            command.add_argument(
                flag, type=int, default=default, help="default: %(default)s"
            )
        if _accepts_parameter(query, "pace"):
            command.add_argument(
                "--every", help="keep polling at this interval, e.g. '1 minute'"
            )
            command.add_argument("--files-per-batch", type=int)
        for option in _get_query_options(query):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if option.default is None else type(option.default),
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def _run(args: argparse.Namespace) -> None:
    query = COMMANDS[args.query]
    spark = build_session()
    limits = LengthLimits(args.max_id_length, args.max_name_length)
    register = Register.read(
        spark, args.input, args.incoming, args.version
    ).with_limits(limits)
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    if _accepts_parameter(query, "pace"):
        options["pace"] = TriggerConfig(args.every, args.files_per_batch)

    if _accepts_parameter(query, "output_dir"):
        result = query(spark, register, output_dir=args.output, **options)
    elif args.output:
        output_path = files.qualify_path(spark, args.output)
        with draft_of(spark, output_path) as staging_path:
            query(spark, register, **options).write.parquet(staging_path)
        result = spark.read.parquet(output_path)
    else:
        result = query(spark, register, **options)
    if args.show:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query or job, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("stakebook").setLevel(logging.INFO)
    try:
        _run(args)
    except _EXPECTED_ERRORS as error:
        print(f"stakebook: {error}", file=sys.stderr)
        return 1
    return 0
