"""Conversion reports: the purchase funnel and abandoned carts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import CONVERSION_WINDOW, to_epoch_ms
from clickweir.functions.hits import (
    ACTIONS,
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    all_non_empty,
    is_action,
    sum_columns,
)
from clickweir.operators.joins import lookup_join, skew_join
from clickweir.runtime import materialize
from clickweir.schemas import VISITOR_PRODUCT_KEY
from clickweir.sources.datasets import HITS_AS_OF, read_table

_SHOPPING_SQL = (
    "(SELECT DISTINCT * FROM site_hits WHERE visitor <> '' AND product <> '')"
)


def _action_timestamp(action: str) -> Column:
    return F.when(is_action(action), F.col("ts_ms"))


def funnel(hits: DataFrame) -> DataFrame:
    """Count the visitors per product who reach each funnel step in order: view, add to cart, purchase.

    A visitor converts if and only if one of their cart additions falls between their first view and last
    purchase. The first and last additions almost always determine this, so no event history needs sorting.
    The other additions are looked up only in the ambiguous case where those two fall on opposite sides of that range.
    """
    funnel_hits = hits.filter(all_non_empty(*VISITOR_PRODUCT_KEY) & is_action(*ACTIONS))
    step_times = funnel_hits.groupBy(*VISITOR_PRODUCT_KEY).agg(
        F.min(_action_timestamp(PAGE_VIEW)).alias("first_view"),
        F.min(_action_timestamp(ADD_TO_CART)).alias("first_cart"),
        F.max(_action_timestamp(ADD_TO_CART)).alias("last_cart"),
        F.max(_action_timestamp(PURCHASE)).alias("last_purchase"),
    )
    first_view, first_cart, last_cart, last_purchase = map(
        F.col, step_times.columns[len(VISITOR_PRODUCT_KEY) :]
    )
    converted = first_cart.between(first_view, last_purchase) | last_cart.between(
        first_view, last_purchase
    )
    is_ambiguous = (
        (first_cart < first_view)
        & (first_view <= last_purchase)
        & (last_purchase < last_cart)
    )
    # Aggregate unambiguous visitors per product, and keep a separate row for each ambiguous visitor.
    lookup_cols = (
        F.when(is_ambiguous, F.col(name)).alias(name)
        for name in ("visitor", "first_view", "last_purchase")
    )
    counts = (
        step_times.filter(first_view.isNotNull())
        .select(
            "product",
            *lookup_cols,
            (last_cart >= first_view).alias("carted"),
            converted.alias("bought"),
        )
        .groupBy(*VISITOR_PRODUCT_KEY, first_view, last_purchase)
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count_if("bought").alias("buyers"),
        )
    )
    counts = materialize(counts, "funnel")
    cart_hits = funnel_hits.filter(is_action(ADD_TO_CART)).select(
        *VISITOR_PRODUCT_KEY, "ts_ms"
    )
    additional_buyers = (
        lookup_join(
            cart_hits, counts.filter(F.col("visitor").isNotNull()), VISITOR_PRODUCT_KEY
        )
        .filter(F.col("ts_ms").between(first_view, last_purchase))
        .groupBy("product")
        .agg(F.count_distinct("visitor").alias("buyers"))
    )
    combined_counts = counts.unionByName(additional_buyers, allowMissingColumns=True)
    return combined_counts.groupBy("product").agg(
        *sum_columns("viewers", "carters", "buyers")
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct visitors at each step of each product's view, cart and purchase funnel."""
    return funnel(read_table(spark, data_dir, "site_hits"))


PRODUCT_FUNNEL_SQL = f"""
WITH hits AS {_SHOPPING_SQL},
viewed AS (SELECT visitor, product, min(ts_ms) AS viewed_ms FROM hits WHERE action = 'page_view' GROUP BY ALL),
carted AS (
    SELECT visitor, product, min(ts_ms) AS carted_ms FROM hits JOIN viewed USING (visitor, product)
    WHERE action = 'add_to_cart' AND ts_ms >= viewed_ms GROUP BY ALL),
bought AS (
    SELECT visitor, product, min(ts_ms) AS bought_ms FROM hits JOIN carted USING (visitor, product)
    WHERE action = 'purchase' AND ts_ms >= carted_ms GROUP BY ALL)
SELECT product, count(*) AS viewers, count(carted_ms) AS carters, count(bought_ms) AS buyers
FROM viewed LEFT JOIN carted USING (visitor, product) LEFT JOIN bought USING (visitor, product) GROUP BY ALL
"""


def open_carts(
    hits: DataFrame, as_of: datetime, min_age: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Summarize cart additions with no later purchase, where the latest addition is at least `min_age` old."""
    shopping_hits = hits.filter(all_non_empty(*VISITOR_PRODUCT_KEY))
    last_purchases = (
        shopping_hits.filter(is_action(PURCHASE))
        .groupBy(*VISITOR_PRODUCT_KEY)
        .agg(F.max("ts_ms").alias("last_purchase"))
    )
    cart_hits = shopping_hits.filter(is_action(ADD_TO_CART)).select(
        *VISITOR_PRODUCT_KEY, "hit_id", "ts_ms"
    )
    return (
        skew_join(cart_hits, last_purchases, VISITOR_PRODUCT_KEY, "left")
        .filter(
            F.col("last_purchase").isNull() | (F.col("ts_ms") > F.col("last_purchase"))
        )
        .groupBy(*VISITOR_PRODUCT_KEY)
        .agg(
            F.count_distinct("hit_id").alias("open_carts"),
            F.min("ts_ms").alias("first_cart_ms"),
            F.max("ts_ms").alias("last_cart_ms"),
        )
        .filter(F.col("last_cart_ms") <= to_epoch_ms(as_of - min_age))
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime = HITS_AS_OF
) -> DataFrame:
    """Report products that visitors last added to the cart at least two hours before `as_of` and have not bought since."""
    return open_carts(read_table(spark, data_dir, "site_hits"), as_of)


ABANDONED_CARTS_SQL = f"""
WITH hits AS {_SHOPPING_SQL}
SELECT visitor, product, count(*) AS open_carts, min(ts_ms) AS first_cart_ms, max(ts_ms) AS last_cart_ms
FROM (FROM hits WHERE action = 'add_to_cart') c
ANTI JOIN (FROM hits WHERE action = 'purchase') p
    ON p.visitor = c.visitor AND p.product = c.product AND p.ts_ms >= c.ts_ms
GROUP BY visitor, product HAVING last_cart_ms <= 1677708000000
"""
