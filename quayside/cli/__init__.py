"""Command-line interface. Run ``python -m quayside <command>``, or pass the same entry point to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from quayside.cli import loading, reporting
from quayside.cli.arguments import ARGUMENTS
from quayside.errors import JobError
from quayside.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors are reported without a traceback."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        for result in args.run(build_session(args.master), args) or ():
            if isinstance(result, DataFrame):
                result.show(args.rows, truncate=False)
            else:
                print(result)
    except (JobError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Customs-import analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default as spark-submit sets it",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for handler, arg_names in (loading.COMMANDS | reporting.COMMANDS).items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser
