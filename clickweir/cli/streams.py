"""Commands that publish hits and run the speed layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from clickweir.cli.options import (
    RESULT_OPTIONS,
    STREAM_OPTIONS,
    CommandRegistry,
    Invocation,
)
from clickweir.functions.weblog import parse_lines
from clickweir.plans.two_layer import publish_hits
from clickweir.schemas import HIT_SCHEMA
from clickweir.sources.files import read_lines, stream_lines, stream_parquet
from clickweir.sources.offsets import read_archived_ranges
from clickweir.storage.serving import SPEED_ACTIVITY
from clickweir.streaming.conversions import (
    open_conversion_table,
    start_conversion_matching,
)
from clickweir.streaming.distinct import (
    VISITOR_ESTIMATES,
    start_deduplicated_counts,
    visitor_estimates,
)
from clickweir.streaming.expiry import (
    LIVE_TOTALS,
    build_key_session_spec,
    open_snapshot_table,
    start_idle_timeout_counts,
    start_wall_clock_snapshots,
    with_expiry,
)
from clickweir.streaming.inputs import union_line_streams
from clickweir.streaming.partitions import (
    PARTITION_TRAFFIC,
    SHOP_TOPICS,
    build_partition_report,
    start_partition_monitoring,
)
from clickweir.streaming.restarts import resume_speed_layer
from clickweir.streaming.speed_layer import start_hourly_counts
from clickweir.streaming.totals import (
    BRAND_TOTALS,
    EXPOSURE,
    ON_TIME_TOTALS,
    start_brand_totals,
    start_hour_finalization,
    start_exposure_snapshots,
    start_totals_log,
    totals_log,
)
from clickweir.streaming.windows import (
    live_activity,
    product_windows,
    sliding_counts,
    visitor_sessions,
    visitor_spans,
)

commands = CommandRegistry()

# Readers for the output that each `stream-...` command writes to its work directory.
LIVE_VIEWS = {
    "exposure": lambda run: run.work_table(EXPOSURE).read(),
    "totals-log": lambda run: run.work_periods(totals_log()).read(),
    "closed-hours": lambda run: run.work_table(ON_TIME_TOTALS).read(),
    "idle-timeout": lambda run: with_expiry(
        run.work_periods(build_key_session_spec()).read(), run.args.timeout
    ),
    "snapshots": lambda run: run.work_table(LIVE_TOTALS).read(),
    "deduplicated": lambda run: run.work_table(SPEED_ACTIVITY).read(),
    "visitors": lambda run: run.work_table(VISITOR_ESTIMATES).read(),
    "brands": lambda run: run.work_table(BRAND_TOTALS).read(),
    "sliding": lambda run: run.work_periods(product_windows()).read(),
    "sessions": lambda run: run.work_periods(visitor_sessions()).read(),
}


def _read_hit_stream(run: Invocation) -> DataFrame:
    return stream_parquet(run.spark, run.args.hits, HIT_SCHEMA)


@commands.add("publish", "--hits", "--log", "--topic", "--publication")
def publish(run, args):
    """Encode recorded hits as log lines and publish them."""
    publish_hits(run.hits(), run.log(), args.publication, args.topic)


@commands.add(
    "speed-layer",
    "--log",
    "--archive",
    "--serving",
    *STREAM_OPTIONS,
    "--from-beginning",
    "--horizon",
)
def speed_layer(run, args):
    """Archive activity from the message log and continuously update the speed view."""
    skip_before = None if args.from_beginning else datetime.now(UTC)
    resume_speed_layer(
        run.job(),
        run.log(),
        run.archive(),
        run.serving(SPEED_ACTIVITY),
        skip_before,
        args.horizon,
    )


@commands.add("text-stream", "--folders", "--serving", *STREAM_OPTIONS)
def text_stream(run, args):
    """Update the speed view from log files as they arrive."""
    lines_df = union_line_streams(
        *(stream_lines(run.spark, input_dir) for input_dir in args.folders)
    )
    with run.job() as job:
        start_hourly_counts(job, lines_df, run.serving(SPEED_ACTIVITY))


@commands.add("tail", "--log", *STREAM_OPTIONS, "--show")
def tail(run, args):
    """Print the first hits of each micro-batch from the message log."""
    with run.job() as job:
        job.show("hits", parse_lines(run.log().stream()), args.show)


@commands.add("stream-exposure", "--log", "--work", *STREAM_OPTIONS)
def stream_exposure(run, args):
    """Maintain the ratio of page views to purchases per product and hour."""
    with run.job() as job:
        start_exposure_snapshots(job, run.log().stream(), run.work_table(EXPOSURE))


@commands.add("stream-totals-log", "--log", "--work", *STREAM_OPTIONS)
def stream_totals_log(run, args):
    """Log the running totals of the keys updated in each batch interval."""
    with run.job() as job:
        start_totals_log(job, run.log().stream(), run.work_periods(totals_log()))


@commands.add("stream-closed-hours", "--log", "--work", *STREAM_OPTIONS, "--timeout")
def stream_closed(run, args):
    """Finalize hourly counts after the timeout and write late-arriving hits to `late_activity`."""
    totals_table = run.work_table(ON_TIME_TOTALS)
    late_dir = f"{args.work}/late_activity"
    with run.job() as job:
        start_hour_finalization(
            job, run.log().stream(), totals_table, late_dir, args.timeout
        )


@commands.add("stream-idle-timeout", "--log", "--work", *STREAM_OPTIONS, "--timeout")
def stream_idle_timeout(run, args):
    """Maintain per-key counts that reset after an idle timeout, measured in arrival time."""
    with run.job() as job:
        start_idle_timeout_counts(
            job,
            run.log().stream(),
            run.work_periods(build_key_session_spec(args.timeout)),
            args.timeout,
        )


@commands.add("stream-snapshots", "--log", "--work", *STREAM_OPTIONS, "--timeout")
def stream_snapshots(run, args):
    """Publish a snapshot of all active keys on each trigger, evicting idle keys after a processing-time timeout."""
    with run.job() as job:
        start_wall_clock_snapshots(
            job,
            run.log().stream(),
            open_snapshot_table(run.spark, args.work),
            args.timeout,
        )


@commands.add("stream-deduplicated", "--log", "--work", *STREAM_OPTIONS)
def stream_deduplicated(run, args):
    """Maintain activity counts, deduplicating redelivered messages."""
    with run.job() as job:
        start_deduplicated_counts(
            job, run.log().stream(), run.work_table(SPEED_ACTIVITY)
        )


@commands.add("stream-visitors", "--log", "--work", *STREAM_OPTIONS)
def stream_visitors(run, args):
    """Maintain approximate distinct visitor counts per product and hour."""
    with run.job() as job:
        job.upsert(
            "estimates",
            visitor_estimates(run.log().stream()),
            run.work_table(VISITOR_ESTIMATES),
        )


@commands.add("stream-brands", "--hits", "--products", "--work", *STREAM_OPTIONS)
def stream_brands(run, args):
    """Maintain counts per brand and hour, looking up brands in the product master."""
    with run.job() as job:
        start_brand_totals(
            job,
            _read_hit_stream(run),
            read_lines(run.spark, args.products),
            run.work_table(BRAND_TOTALS),
        )


@commands.add("stream-sliding", "--hits", "--work", *STREAM_OPTIONS)
def stream_sliding(run, args):
    """Maintain per-product counts over a 28-second sliding window."""
    with run.job() as job:
        job.fold(
            _read_hit_stream(run), sliding_counts, run.work_periods(product_windows())
        )


@commands.add("stream-sessions", "--hits", "--work", *STREAM_OPTIONS)
def stream_sessions(run, args):
    """Sessionize the hit stream by visitor."""
    with run.job() as job:
        job.fold(
            _read_hit_stream(run), visitor_spans, run.work_periods(visitor_sessions())
        )


@commands.add("stream-conversions", "--hits", "--work", *STREAM_OPTIONS)
def stream_conversions(run, args):
    """Match cart additions to purchases and append the pairs to the `conversions` Parquet directory."""
    with run.job() as job:
        start_conversion_matching(
            job,
            _read_hit_stream(run),
            open_conversion_table(run.spark, f"{args.work}/conversions"),
        )


@commands.add(
    "live", ("view", {"choices": LIVE_VIEWS}), "--work", "--timeout", *RESULT_OPTIONS
)
def live(run, args):
    """Read the current output of a `stream-...` command."""
    return LIVE_VIEWS[args.view](run)


@commands.add("live-activity", "--work", "--as-of", *RESULT_OPTIONS)
def last_window(run, args):
    """Show each product's counts in the last window of stream-sliding that has ended."""
    return live_activity(
        run.work_periods(product_windows()), args.as_of or datetime.now(UTC)
    )


@commands.add(
    "stream-partitions",
    "--log",
    "--work",
    *STREAM_OPTIONS,
    ("--topics", {"nargs": "+", "default": SHOP_TOPICS}),
)
def stream_partitions(run, args):
    """Maintain hourly message counts per log partition."""
    with run.job() as job:
        start_partition_monitoring(
            job, run.log(), args.topics, run.work_table(PARTITION_TRAFFIC)
        )


@commands.add("partitions", "--work", "--archive", *RESULT_OPTIONS)
def partitions(run, args):
    """Show the added, vanished, silent and overloaded partitions that stream-partitions has seen."""
    return build_partition_report(
        run.work_table(PARTITION_TRAFFIC).read(), read_archived_ranges(run.archive())
    )
