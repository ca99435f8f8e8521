"""Item-to-item recommendations based on product co-occurrence in browsing histories.

The model is a sparse table of directed link strengths between products. Co-occurrences are counted
within a context window over each visitor's history, so the cost is linear in the history's length.
Within this module a product is identified by its `item` index, which is its popularity rank.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import to_epoch_ms
from clickweir.functions.hits import ADD_TO_CART, PURCHASE, all_non_empty, is_action
from clickweir.functions.numbers import floor_div
from clickweir.operators.joins import hot_keys, lookup_join
from clickweir.operators.ordering import (
    top_per_group,
    with_global_row_number,
    with_range_blocks,
    with_prefix_sum,
)
from clickweir.operators.windows import window_by_key
from clickweir.runtime import materialize, shuffle_width
from clickweir.sources.datasets import HITS_AS_OF, read_table

_ITEMS_PER_TASK = 10_000


@dataclass(frozen=True)
class LinkModelConfig:
    """Hyperparameters of the product link model.

    Products co-occur if they are at most `context` positions apart in a history. A link needs co-occurrences
    from `min_together` visitors and a strength of `min_strength`; anything less is treated as noise.
    `prior_visitors` shrinks the link strengths of products with few visitors. `popularity_weight` is the
    baseline score of the most popular product, without any links.
    """

    context: int = 8
    min_together: int = 2
    min_strength: float = 0.05
    prior_visitors: float = 15
    popularity_weight: float = 0.3


DEFAULT_MODEL_CONFIG = LinkModelConfig()


def _with_following_items(interactions: DataFrame, context_size: int) -> DataFrame:
    """Return each history entry as `own`, with the next `context_size` entries as `following`.

    Long histories are split across tasks in chronological chunks. Each chunk overlaps the start of the next,
    so the result does not depend on the chunk boundaries.
    """
    order_by = ["first_ms", "item"]
    chunk_size = max(_ITEMS_PER_TASK, context_size)
    blocked = with_range_blocks(
        interactions, hot_keys(interactions, ["visitor"]), order_by
    )
    numbered = with_prefix_sum(
        blocked, "place", F.lit(1), ["visitor"], order_by, F.col("block")
    )
    primary_chunk = floor_div(F.col("place"), chunk_size)
    overlap_chunk = floor_div(F.col("place") - context_size, chunk_size)
    chunks = numbered.withColumn(
        "stretch",
        F.explode(F.sequence(F.greatest(overlap_chunk, F.lit(0)), primary_chunk)),
    )
    current_item = F.struct("item", "audience")
    window = window_by_key("visitor", "stretch").orderBy("place")
    following = F.array(
        *(
            F.lead(current_item, offset).over(window)
            for offset in range(1, context_size + 1)
        )
    )
    in_primary_chunk = (F.col("stretch") == primary_chunk).alias("at_home")
    return chunks.select(
        current_item.alias("own"), following.alias("following"), in_primary_chunk
    ).filter("at_home")


def compute_product_links(
    interactions: DataFrame, config: LinkModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Compute the link `strength` from `item` to `candidate`: their smoothed co-occurrence rate per item visitor."""
    strength = F.col("together") / (F.col("audience") + config.prior_visitors)
    return (
        _with_following_items(interactions, config.context)
        .select("own", F.explode("following").alias("near"))
        .filter(F.col("near").isNotNull())
        .select(F.least("own", "near").alias("a"), F.greatest("own", "near").alias("b"))
        .selectExpr(
            "a.item AS a",
            "a.audience AS a_audience",
            "b.item AS b",
            "b.audience AS b_audience",
        )
        .groupBy("a", "a_audience", "b", "b_audience")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= config.min_together)
        .selectExpr(
            "together",
            "stack(2, a, a_audience, b, b, b_audience, a) AS (item, audience, candidate)",
        )
        .select("item", "candidate", strength.alias("strength"))
        .filter(F.col("strength") >= config.min_strength)
    )


def get_popular_candidates(
    interactions: DataFrame, num_items: int, top_k: int, weight: float
) -> DataFrame:
    """Return enough of the most popular items per visitor that `top_k` remain once seen items are excluded."""
    num_candidates = F.least(F.count("*") + top_k, F.lit(num_items))
    chunks = (
        interactions.groupBy("visitor")
        .agg(num_candidates.alias("needed"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "needed", F.lit(_ITEMS_PER_TASK)))
        )
        .repartition(shuffle_width(interactions.sparkSession), "visitor", "first")
    )
    item = F.explode(
        F.sequence("first", F.least("needed", F.col("first") + (_ITEMS_PER_TASK - 1)))
    )
    return chunks.select("visitor", item.alias("item")).withColumn(
        "score", weight / F.col("item")
    )


def recommend(
    hits: DataFrame, top_k: int = 10, config: LinkModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return each visitor's `top_k` unseen products. Purchases and cart additions are weighted above views."""
    weight = (
        F.when(is_action(PURCHASE), 1.5)
        .when(is_action(ADD_TO_CART), 1.25)
        .otherwise(1.0)
    )
    seen = hits.filter(all_non_empty("visitor", "product")).groupBy(
        "visitor", "product"
    )
    seen = materialize(
        seen.agg(F.min("ts_ms").alias("first_ms"), F.max(weight).alias("weight")),
        "seen",
    )
    audiences = seen.groupBy("product").agg(F.count("*").alias("audience"))
    items = with_global_row_number(
        audiences, [F.desc("audience"), "product"]
    ).withColumnRenamed("place", "item")
    interactions = materialize(
        lookup_join(seen, items, ["product"]).drop("product"), "interests"
    )

    link_scores = lookup_join(
        interactions,
        materialize(compute_product_links(interactions, config), "links"),
        ["item"],
    ).select(
        "visitor",
        F.col("candidate").alias("item"),
        (F.col("weight") * F.col("strength")).alias("score"),
    )
    # Union in the seen products with a null score so they can be filtered out without an anti join.
    scores = (
        link_scores.unionByName(
            get_popular_candidates(
                interactions, items.count(), top_k, config.popularity_weight
            )
        )
        .unionByName(interactions.select("visitor", "item"), allowMissingColumns=True)
        .groupBy("visitor", "item")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            F.bool_or(F.col("score").isNull()).alias("known"),
        )
        .filter(~F.col("known"))
    )
    top_items = materialize(
        top_per_group(scores, ["visitor"], [F.desc("score"), "item"], top_k), "best"
    )
    return lookup_join(top_items, items, ["item"]).select(
        "visitor", "place", "product", "score"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HITS_AS_OF - timedelta(days=3),
) -> DataFrame:
    """Recommend ten unseen products per visitor, training on the hits before the cutoff."""
    return recommend(
        read_table(spark, data_dir, "site_hits").filter(
            F.col("ts_ms") < to_epoch_ms(cutoff)
        )
    )
