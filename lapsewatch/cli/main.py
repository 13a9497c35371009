"""Build the argument parser from the command functions and dispatch the requested subcommand.

Each function's name becomes the subcommand and its docstring becomes the help text. Every
parameter after `spark` becomes an option, which is required unless the parameter has a default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lapsewatch.cli import batch, models, reports, streams
from lapsewatch.cli.options import OPTIONS, name_and_value
from lapsewatch.session import build_session

MAX_DISPLAY_ROWS = 50


def _add_command(subparsers: argparse.Action, command: Callable) -> None:
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        has_default = parameter.default is not parameter.empty
        option_kwargs = (
            {"default": parameter.default} if has_default else {"required": True}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **OPTIONS[name], **option_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "lapsewatch",
        description="Subscriber churn features, models and monitoring on Spark.",
    )
    parser.add_argument(
        "--conf",
        type=name_and_value,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, models, streams, reports):
        for command in module.COMMANDS:
            _add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf") or ())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    result = command(
        build_session(f"lapsewatch {command.__name__}", spark_conf), **options
    )
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
