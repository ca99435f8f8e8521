"""Commands that read the serving tables."""

from clickweir.cli.options import RESULT_OPTIONS, CommandRegistry
from clickweir.functions.hits import register_cart_score
from clickweir.serving.layers import (
    find_layer_mismatches,
    build_merged_view,
    join_layers_by_product,
)
from clickweir.serving.lookups import get_product_history
from clickweir.storage.serving import BATCH_ACTIVITY, SPEED_ACTIVITY, VIEWS

commands = CommandRegistry()


@commands.add("view", "--serving", *RESULT_OPTIONS)
def view(run, args):
    """Merge the speed and batch views, giving batch rows precedence."""
    return build_merged_view(*(run.serving(spec).read() for spec in VIEWS))


@commands.add("pairs", "--serving", *RESULT_OPTIONS)
def pairs(run, args):
    """Join the speed and batch views on product."""
    return join_layers_by_product(
        run.serving(SPEED_ACTIVITY).read(), run.serving(BATCH_ACTIVITY).read()
    )


@commands.add("compare-layers", "--serving", *RESULT_OPTIONS)
def compare_layers(run, args):
    """List mismatches between the speed and batch views by product and hour."""
    return find_layer_mismatches(
        run.serving(SPEED_ACTIVITY).read(), run.serving(BATCH_ACTIVITY).read()
    )


@commands.add("history", "--serving", "--product", *RESULT_OPTIONS)
def history(run, args):
    """List a product's hourly activity from the batch view, newest first."""
    return get_product_history(run.serving(BATCH_ACTIVITY).read(), args.product)


@commands.add("sql", ("statement", {}), "--archive", "--serving", *RESULT_OPTIONS)
def sql(run, args):
    """Run Spark SQL on the serving views and the archive (as `activity`), with the `cart_score` function available."""
    run.archive().read().createOrReplaceTempView("activity")
    for spec in VIEWS:
        run.serving(spec).read().createOrReplaceTempView(spec.name)
    register_cart_score(run.spark)
    return run.spark.sql(args.statement)
