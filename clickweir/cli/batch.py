"""Commands that run the batch layer."""

from functools import partial

from clickweir import catalog
from clickweir.cli.options import LOOKBACK_OPTIONS, RESULT_OPTIONS, CommandRegistry
from clickweir.functions.clock import to_epoch_ms
from clickweir.plans.backfill import backfill
from clickweir.plans.batch_layer import (
    DAILY_VIEWS,
    publish_views,
    get_lookback_range,
    run_daily_batch,
    run_text_batch,
    upsert_to_tables,
)
from clickweir.plans.late_hours import late_hours
from clickweir.plans.two_layer import run_both_layers
from clickweir.runtime import cached
from clickweir.sources.masters import PRODUCTS, build_product_master, read_master_file
from clickweir.storage.external import cassandra_table
from clickweir.storage.serving import BATCH_ACTIVITY, BATCH_VIEWS

commands = CommandRegistry()

_DAILY_STORE_OPTION = (
    "--store",
    {
        "help": "cassandra://HOST/KEYSPACE for the two keyed tables (default: the work folder)"
    },
)


@commands.add("refresh", "--archive", "--serving", *LOOKBACK_OPTIONS)
def refresh(run, args):
    """Recompute both batch views over the lookback window."""
    publish_views(
        run.archive().read(get_lookback_range(args.as_of, args.look_back)),
        *map(run.serving, BATCH_VIEWS),
    )


@commands.add(
    "daily-batch",
    "--archive",
    "--work",
    _DAILY_STORE_OPTION,
    *LOOKBACK_OPTIONS,
    "--upsert",
    *RESULT_OPTIONS,
)
def daily_batch(run, args):
    """Publish and score recent activity per product and date, with dates shifted by one month."""
    open_table = (
        partial(cassandra_table, run.spark, args.store)
        if args.store
        else run.work_table
    )
    activity_df = run.archive().read(get_lookback_range(args.as_of, args.look_back))
    history_path = f"{args.work}/activity_history"
    return run_daily_batch(
        activity_df,
        *map(open_table, DAILY_VIEWS),
        history_path,
        args.as_of,
        args.look_back,
        args.upsert,
    )


@commands.add("text-batch", "--folders", "--serving")
def text_batch(run, args):
    """Compute both batch views from log files."""
    run_text_batch(run.spark, args.folders, *map(run.serving, BATCH_VIEWS))


@commands.add(
    "backfill",
    "--archive",
    "--serving",
    "--ledger",
    "--start",
    "--end",
    *RESULT_OPTIONS,
)
def catch_up(run, args):
    """Backfill missed batch runs. Rerun with the same ledger to resume after an interruption."""
    activity_df = run.archive().read(
        range(to_epoch_ms(args.start), to_epoch_ms(args.end))
    )
    return backfill(
        activity_df, run.serving(BATCH_ACTIVITY), args.ledger, args.start, args.end
    )


@commands.add("late-hours", "--archive", "--log", "--serving")
def recompute_late_hours(run, args):
    """Recompute both batch views for past hours affected by unarchived late-arriving messages."""
    with cached(late_hours(run.archive(), run.log().read())) as corrections_df:
        upsert_to_tables(corrections_df, *map(run.serving, BATCH_VIEWS))


@commands.add("both-layers", "--hits", "--work", *LOOKBACK_OPTIONS, *RESULT_OPTIONS)
def both_layers(run, args):
    """Publish recorded hits and process them through the speed, batch and serving layers."""
    return run_both_layers(run.hits(), args.work, args.as_of, args.look_back)


@commands.add("load-products", "--products", "--work")
def load_products(run, args):
    """Load the product master file into the `products` keyed table."""
    run.work_table(PRODUCTS).replace_all(
        build_product_master(read_master_file(run.spark, args.products)), unique=True
    )


@commands.add(
    "query",
    ("name", {"choices": catalog.queries(), "metavar": "NAME"}),
    "--data",
    *RESULT_OPTIONS,
)
def query(run, args):
    """Run a named query on a dataset. Use the `list` command to see the available queries."""
    return catalog.queries()[args.name](run.spark, args.data)
