"""Run the clickstream jobs and queries. The Spark master and configuration come from `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickweir import catalog
from clickweir.cli import batch, reading, streams, upkeep
from clickweir.cli.options import OPTIONS, Invocation
from clickweir.runtime import SESSION_SETTINGS

COMMANDS = {**streams.commands, **batch.commands, **reading.commands, **upkeep.commands}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            flag, kwargs = (
                (option, OPTIONS[option]) if isinstance(option, str) else option
            )
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickweir").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    )
    result_df = COMMANDS[args.command].handler(Invocation(spark, args), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
