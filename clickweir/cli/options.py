"""Shared CLI options and helpers that resolve them to tables, message logs and streaming jobs."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.clock import BATCH_INTERVAL, LOOKBACK_WINDOW, STATE_TIMEOUT
from clickweir.schemas import HIT_SCHEMA
from clickweir.sources.kafka import KafkaLog
from clickweir.sources.message_log import DEFAULT_TOPIC, FolderLog, MessageLog
from clickweir.storage.external import cassandra_table
from clickweir.storage.keyed import KeyedTable, Table, TableSpec
from clickweir.storage.partitioned import PartitionedTable, open_activity_archive
from clickweir.storage.periods import MergeSpec, PeriodTable
from clickweir.storage.serving import ServingSchema
from clickweir.streaming.job import StreamJob

type Handler = Callable[["Invocation", argparse.Namespace], DataFrame | None]
# Either a flag from OPTIONS or a (flag, kwargs) pair for `add_argument`.
type Option = str | tuple[str, dict[str, Any]]


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet for each table",
    },
    "--hits": {"required": True, "help": "Parquet file or folder of recorded hits"},
    "--log": {
        "required": True,
        "help": "folder of messages, or kafka://HOST:PORT/TOPIC[,...]",
    },
    "--folders": {
        "required": True,
        "nargs": "+",
        "help": "folders of tab-separated log files",
    },
    "--products": {
        "required": True,
        "help": "product master: a text file with one brand,name to a line",
    },
    "--archive": {"required": True, "help": "folder of the activity archive"},
    "--new-archive": {"required": True, "help": "folder for the rewritten archive"},
    "--serving": {
        "required": True,
        "help": "folder of the serving schema, or cassandra://HOST/KEYSPACE",
    },
    "--checkpoint": {"required": True, "help": "folder from which the job restarts"},
    "--ledger": {"required": True, "help": "folder that records the finished slices"},
    "--work": {"required": True, "help": "folder for the tables that the job writes"},
    "--load": {"metavar": "DATA", "help": "data set whose saved views are loaded"},
    "--topic": {"default": DEFAULT_TOPIC, "help": "default: %(default)s"},
    "--publication": {
        "required": True,
        "help": "name for these hits; a rerun must use the same",
    },
    "--product": {
        "required": True,
        "help": "the product's whole line in the master file",
    },
    "--interval": {
        "type": seconds,
        "default": BATCH_INTERVAL,
        "help": "seconds between batches (default: 4)",
    },
    "--drain": {"action": "store_true", "help": "process what has arrived, then end"},
    "--from-beginning": {
        "action": "store_true",
        "help": "with an empty archive, don't skip to the log's end",
    },
    "--horizon": {
        "type": hours,
        "help": "count only hits that arrive within so many hours; list the others",
    },
    "--timeout": {
        "type": minutes,
        "default": STATE_TIMEOUT,
        "help": "minutes to wait for a key (default: 120)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone (default: now)",
    },
    "--look-back": {
        "type": hours,
        "default": LOOKBACK_WINDOW,
        "help": "hours that are still open (default: 6)",
    },
    "--start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time, included",
    },
    "--end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time, excluded",
    },
    "--upsert": {
        "action": "store_true",
        "help": "write even if the tables already hold rows",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
}
RESULT_OPTIONS = ("--show", "--output")
STREAM_OPTIONS = ("--checkpoint", "--interval", "--drain")
LOOKBACK_OPTIONS = ("--as-of", "--look-back")


class Command(NamedTuple):
    handler: Handler
    options: Sequence[Option]


class CommandRegistry(dict[str, Command]):
    """Registry of subcommands, keyed by name."""

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Register a handler. Its docstring is the help text, and any DataFrame it returns is the output."""

        def register(handler: Handler) -> Handler:
            self[name] = Command(handler, options)
            return handler

        return register


@dataclass(frozen=True)
class Invocation:
    """Command context that opens the sources, tables and jobs specified by the parsed arguments."""

    spark: SparkSession
    args: argparse.Namespace

    def log(self) -> MessageLog:
        uri = self.args.log
        return (
            KafkaLog.from_url(self.spark, uri)
            if uri.startswith("kafka://")
            else FolderLog(self.spark, uri)
        )

    def hits(self) -> DataFrame:
        return self.spark.read.schema(HIT_SCHEMA).parquet(self.args.hits)

    def archive(self) -> PartitionedTable:
        return open_activity_archive(self.spark, self.args.archive)

    def job(self) -> StreamJob:
        return StreamJob(
            self.spark, self.args.checkpoint, self.args.interval, self.args.drain
        )

    def serving(self, spec: TableSpec) -> Table:
        uri = self.args.serving
        if uri.startswith("cassandra://"):
            return cassandra_table(self.spark, uri, spec)
        return ServingSchema(self.spark, uri).table(spec)

    def work_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable.inside(self.spark, self.args.work, spec)

    def work_periods(self, merge_spec: MergeSpec) -> PeriodTable:
        return PeriodTable(self.spark, self.args.work, merge_spec)
