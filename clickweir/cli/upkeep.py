"""Maintenance commands that create, validate and repair the serving tables and the archive."""

import json
from datetime import datetime

from clickweir.cli.options import (
    LOOKBACK_OPTIONS,
    RESULT_OPTIONS,
    CommandRegistry,
    Invocation,
)
from clickweir.plans.archive_batches import audit_offsets, remove_replays
from clickweir.plans.archive_quality import repair_archive
from clickweir.plans.batch_layer import DAILY_VIEWS
from clickweir.plans.compaction import closed_hours, compact
from clickweir.plans.erasure import erase_visitors
from clickweir.plans.input_checks import reconcile_with_log
from clickweir.plans.log_replay import compute_consumer_lag
from clickweir.plans.quarantine import QUARANTINE, find_rejected_messages
from clickweir.plans.retention import (
    RETENTION_DAYS,
    expire,
    history,
    open_summary_table,
)
from clickweir.schemas import ERASURE_REQUEST_SCHEMA
from clickweir.serving.handover import hand_over
from clickweir.serving.loading import rebuild_serving_schema
from clickweir.sources.datasets import read_table
from clickweir.sources.offsets import (
    get_archive_offsets,
    read_archived_ranges,
    save_resume_offsets,
)
from clickweir.storage.external import cassandra_ddl
from clickweir.storage.partitioned import PartitionedTable, open_activity_archive
from clickweir.storage.serving import (
    BATCH_ACTIVITY,
    SPEED_ACTIVITY,
    TABLES,
    VIEWS,
    ServingSchema,
)

commands = CommandRegistry()

_SERVING_OPTION = (
    "--serving",
    {"required": True, "help": "folder of the serving schema"},
)
_SUMMARY_OPTION = (
    "--summary",
    {"required": True, "help": "folder for the daily totals of expired activity"},
)
_KEEP_DAYS_OPTION = (
    "--keep-days",
    {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "dates to keep (default: %(default)s)",
    },
)
_REQUESTS_OPTION = (
    "--requests",
    {"required": True, "help": "Parquet file or folder of erasure requests"},
)
_AS_OF_OPTION = (
    "--as-of",
    {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time of the batch run",
    },
)


def _create_target_archive(run: Invocation) -> PartitionedTable:
    """Create the target archive with the source's resume offsets, even if rows have expired or been erased."""
    target_archive = open_activity_archive(run.spark, run.args.new_archive)
    save_resume_offsets(target_archive, read_archived_ranges(run.archive()))
    return target_archive


@commands.add("create-serving", _SERVING_OPTION, "--load", *RESULT_OPTIONS)
def create_serving(run, args):
    """Drop and recreate the serving tables, and read them back."""
    saved_views = {
        spec.name: read_table(run.spark, args.load, spec.name)
        for spec in VIEWS
        if args.load
    }
    return rebuild_serving_schema(ServingSchema(run.spark, args.serving), saved_views)


@commands.add("cassandra-ddl")
def print_ddl(run, args):
    """Print the CQL that creates the serving tables in a Cassandra keyspace."""
    print("\n".join(map(cassandra_ddl, (*TABLES, *DAILY_VIEWS))))


@commands.add("compact-serving", _SERVING_OPTION)
def compact_serving(run, args):
    """Compact each serving view and print the superseded directories."""
    tables = ServingSchema(run.spark, args.serving).tables()
    for spec in VIEWS:
        tables[spec.name].compact()
    print("\n".join(path for table in tables.values() for path in table.superseded()))


@commands.add("compact", "--archive", *LOOKBACK_OPTIONS)
def compact_archive(run, args):
    """Compact small files in the archive partitions for closed hours."""
    print(
        f"rewrote {compact(run.archive(), closed_hours(args.as_of, args.look_back))} folders"
    )


@commands.add("hand-over", _SERVING_OPTION, _AS_OF_OPTION)
def hand_over_closed_hours(run, args):
    """Delete speed view rows superseded by the batch view after a batch run."""
    hand_over(run.serving(SPEED_ACTIVITY), run.serving(BATCH_ACTIVITY), args.as_of)


@commands.add("expire", "--archive", _SUMMARY_OPTION, "--as-of", _KEEP_DAYS_OPTION)
def expire_archive(run, args):
    """Remove archive partitions past the retention period, preserving their daily totals."""
    expired_count = expire(
        run.archive(),
        open_summary_table(run.spark, args.summary),
        args.as_of,
        args.keep_days,
    )
    print(f"expired {expired_count} folders")


@commands.add("daily-history", "--archive", _SUMMARY_OPTION, *RESULT_OPTIONS)
def daily_history(run, args):
    """Show daily totals per product, including expired days."""
    return history(run.archive(), open_summary_table(run.spark, args.summary))


@commands.add(
    "erase", _REQUESTS_OPTION, "--archive", _SERVING_OPTION, "--work", *RESULT_OPTIONS
)
def erase(run, args):
    """Remove visitors from the archive and the views. Stop the speed layer first, and give it a new checkpoint."""
    requests_df = run.spark.read.schema(ERASURE_REQUEST_SCHEMA).parquet(args.requests)
    return erase_visitors(
        requests_df, run.archive(), list(map(run.serving, VIEWS)), args.work
    )


@commands.add("offsets", "--archive")
def offsets(run, args):
    """Print the archive's end offsets as JSON, for use as a stream's starting offsets."""
    print(json.dumps(get_archive_offsets(run.archive()), sort_keys=True))


@commands.add("lag", "--archive", "--log", *RESULT_OPTIONS)
def lag(run, args):
    """Show the archive's consumer lag for each log partition."""
    return compute_consumer_lag(read_archived_ranges(run.archive()), run.log().read())


@commands.add("audit", "--archive", *RESULT_OPTIONS)
def audit(run, args):
    """List archived batches with offset gaps, overlapping ranges or duplicate writes."""
    return audit_offsets(run.archive().read())


@commands.add("reconcile", "--archive", "--log", *RESULT_OPTIONS)
def reconcile(run, args):
    """Reconcile the archive row by row against the messages retained in the log."""
    return reconcile_with_log(run.archive().read(), run.log().read())


@commands.add("remove-replays", "--archive", "--new-archive", *RESULT_OPTIONS)
def without_replays(run, args):
    """Write a new archive without the duplicate rows caused by restarts."""
    return remove_replays(run.archive().read(), _create_target_archive(run))


@commands.add("repair", "--archive", "--new-archive", *RESULT_OPTIONS)
def repair(run, args):
    """Write a new archive, repairing rows written by a legacy consumer."""
    return repair_archive(run.archive().read(), _create_target_archive(run))


@commands.add("quarantine", "--log", "--work", *RESULT_OPTIONS)
def quarantine(run, args):
    """Upsert invalid log messages into the `quarantine` keyed table and count them by rejection reason."""
    table = run.work_table(QUARANTINE)
    table.upsert(find_rejected_messages(run.log().read()), unique=True)
    return table.read().groupBy("reason").count()
