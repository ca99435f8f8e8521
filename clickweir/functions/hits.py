"""Action types, predicates, aggregates and ratio metrics for clickstream hits."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"
ACTIONS = (PURCHASE, ADD_TO_CART, PAGE_VIEW)

# Referrer value for navigation between pages within the shop.
INTERNAL = "Internal"


def all_non_empty(*col_names: str) -> Column:
    """Check that all the given string columns are non-null and non-empty. The result is never null."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) != "") for name in col_names)
    )


def is_action(*actions: str) -> Column:
    """Check whether the `action` column exactly matches one of the given actions."""
    return F.col("action").isin(*actions)


def action_counts(among: Column | None = None) -> list[Column]:
    """Return count aggregates for purchases, cart additions and page views, optionally filtered by `among`."""
    return [
        F.count_if(
            is_action(action) if among is None else is_action(action) & among
        ).alias(f"{action}_count")
        for action in ACTIONS
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def unique_visitors() -> Column:
    """Return the exact count of distinct non-null visitors.

    Spark shuffles by grouping key and visitor first, so a hot key is spread across all tasks.
    """
    return F.count_distinct("visitor").alias("unique_visitors")


def visitor_sketch() -> Column:
    """Build a mergeable HyperLogLog sketch of visitors (at most 16 KB, 0.8% standard error).

    Visitors are hashed first because the sketch ignores empty strings. They must not be null.
    """
    return F.hll_sketch_agg(F.xxhash64("visitor"), 14)


def _safe_int_div_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} div nullif({denominator}, 0), 0L)"


def cart_score() -> Column:
    """Return cart additions per page view (integer division), or 0 if there are no page views or a count is null."""
    return F.expr(_safe_int_div_sql("add_to_cart_count", "page_view_count")).alias(
        "score"
    )


def under_exposed() -> Column:
    """Return page views per purchase (integer division), or 0 if there are no purchases."""
    return F.expr(_safe_int_div_sql("page_view_count", "purchase_count")).alias(
        "under_exposed"
    )


def register_cart_score(spark: SparkSession) -> None:
    """Register `cart_score(page_views, cart_additions)` as a SQL UDF. Spark inlines it into the query plan."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cart_score(page_views BIGINT, cart_additions BIGINT) "
        f"RETURNS BIGINT RETURN {_safe_int_div_sql('cart_additions', 'page_views')}"
    )
