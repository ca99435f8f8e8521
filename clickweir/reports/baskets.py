"""Market basket analysis: top co-purchased products and product affinity groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.hits import ADD_TO_CART, PURCHASE, all_non_empty, is_action
from clickweir.operators.audiences import MIN_SHARED_VISITORS, Audiences
from clickweir.operators.graphs import connected_components
from clickweir.operators.joins import skew_join
from clickweir.operators.ordering import top_per_group
from clickweir.sources.datasets import read_table


def _cooccurrence_sql(actions: str) -> str:
    return f"""
choices AS (
    SELECT DISTINCT visitor, product FROM site_hits WHERE action IN ({actions}) AND visitor <> '' AND product <> ''),
sizes AS (SELECT product, count(*) AS size FROM choices GROUP BY ALL),
pairs AS (
    SELECT a.product, b.product AS other_product, count(*) AS shared FROM choices a JOIN choices b USING (visitor)
    WHERE a.product <> b.product GROUP BY 1, 2 HAVING shared >= 2)"""


def find_copurchased_products(hits: DataFrame, top_n: int = 5) -> DataFrame:
    """For each product, return the `top_n` products with the most shared buyers (at least two), counting all buyers."""
    purchases = hits.filter(is_action(PURCHASE) & all_non_empty("visitor", "product"))
    # Keep `top_n + 1` representatives because the product itself may be one of them.
    audiences = Audiences(purchases, F.lit(MIN_SHARED_VISITORS), ["product"], top_n + 1)
    pairs = audiences.pairs(F.lit(MIN_SHARED_VISITORS), places=top_n)
    return top_per_group(
        pairs, ["product"], [F.desc("shared"), "other_product"], top_n
    ).select(
        "product",
        "other_product",
        "place",
        F.col("shared").alias("shared_buyers"),
        (F.col("shared") / F.col("audience")).alias("confidence"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return find_copurchased_products(read_table(spark, data_dir, "site_hits"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_cooccurrence_sql("'purchase'")}
SELECT product, other_product,
       (row_number() OVER (PARTITION BY product ORDER BY shared DESC, other_product))::INT AS place,
       shared AS shared_buyers, shared / size AS confidence
FROM pairs JOIN sizes USING (product) QUALIFY place <= 5
"""


def find_affinity_groups(hits: DataFrame, jaccard_denominator: int = 20) -> DataFrame:
    """Group products into the connected components of their similarity graph.

    A product's audience is the visitors who added it to a cart or purchased it. Two products have an edge if
    their audiences share at least two visitors and have a Jaccard similarity of at least `1 / jaccard_denominator`.
    """
    shopping_hits = hits.filter(
        is_action(ADD_TO_CART, PURCHASE) & all_non_empty("visitor", "product")
    )
    size = F.col("audience")
    other_size = F.col("other_audience")
    min_shared = F.lit(MIN_SHARED_VISITORS)
    # One representative is enough: the smallest has an edge to both endpoints, so the component stays connected.
    audiences = Audiences(
        shopping_hits,
        F.greatest(min_shared, F.ceil(size / jaccard_denominator)),
        ["audience", "product"],
        1,
    )
    other_is_smaller = (other_size < size) | (
        (other_size == size) & (F.col("other_product") < F.col("product"))
    )
    required_overlap = F.greatest(
        min_shared, F.ceil((size + other_size) / (jaccard_denominator + 1))
    )
    edges = audiences.pairs(
        required_overlap, other_is_smaller & (required_overlap <= other_size)
    )
    edges = edges.select("product", "other_product").toDF("source", "target")

    components = connected_components(edges).toDF("product", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = audiences.products.join(components, "product", "left_anti").selectExpr(
        "product", "product AS group_id"
    )
    members = skew_join(
        components.unionByName(roots), group_sizes, ["group_id"], "left"
    )
    return members.select(
        "product", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected directly or transitively by audience overlap."""
    return find_affinity_groups(read_table(spark, data_dir, "site_hits"))


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_cooccurrence_sql("'add_to_cart', 'purchase'")},
links AS (
    SELECT p.product, other_product FROM pairs p JOIN sizes a USING (product) JOIN sizes b ON b.product = other_product
    WHERE 20 * shared >= a.size + b.size - shared),
reach(product, other) AS (
    SELECT product, product FROM sizes
    UNION
    SELECT r.product, other_product FROM reach r JOIN links l ON l.product = r.other)
SELECT product, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY product
"""
