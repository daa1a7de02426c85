"""Command-line interface for running jobs: ``python -m tidetable <job> ...``.

Exits with status 1 if a job fails, or 3 if it leaves folders that require manual deletion.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidetable.cli import raw_layer, streams, tables
from tidetable.cli.options import IncompleteJobError, Job
from tidetable.session import build_session

logger = logging.getLogger(__name__)

FAILED, INCOMPLETE = 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidetable").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"tidetable {args.job}"
        )
        if (result_df := args.run(spark, args)) is not None:
            result_df.show(args.rows, truncate=False)
    except IncompleteJobError as exc:
        logger.error("%s is incomplete: %s", args.job, exc)
        return INCOMPLETE
    except Exception:
        logger.exception("%s failed", args.job)
        return FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidetable", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    members = [
        *vars(streams).values(),
        *vars(tables).values(),
        *vars(raw_layer).values(),
    ]
    for name, handler, options in (
        member for member in members if isinstance(member, Job)
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of a result to print"
        )
        subparser.set_defaults(run=handler)
    return parser
