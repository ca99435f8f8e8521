"""Exact audience overlap between products, without a full self-join of the largest baskets.

A basket (one visitor's products) of size n yields O(n^2) pairs, so a single reseller or crawler can make a
self-join prohibitive. Instead, each product's visitors are ranked by descending basket size, and the product
is indexed as a candidate match in only some of those baskets. Two lossless pruning rules apply:

- Prefix filtering: if it needs t shared visitors, skip its t - 1 largest baskets. Any match also shares a smaller one.
- Dominance: skip a basket in which enough higher-priority products have exactly the same larger baskets. Any
  product that shares no smaller basket with it shares at least as many visitors with each of those.

Candidate pairs are then checked against the skipped baskets to get exact counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import (
    hot_keys,
    lookup_join,
    many_to_many_join,
    skew_join,
)
from clickweir.operators.ordering import (
    top_per_group,
    with_range_blocks,
    with_prefix_sum,
)
from clickweir.runtime import materialize, release_materialized

MIN_SHARED_VISITORS = 2

_PAIR_COLUMNS = ("product", "audience", "other_product", "other_audience")


class Audiences:
    """An index of each product's distinct visitors, built from rows of `visitor` and `product`.

    `products` holds each product's `audience` size. A product qualifies as a match only if it has at least
    `min_shared` shared visitors, and fewer than `stand_ins` products that rank ahead of it by `priority_cols`
    share as many.
    """

    def __init__(
        self,
        choices: DataFrame,
        min_shared: Column,
        priority_cols: Sequence[str],
        stand_ins: int,
    ):
        choices = materialize(
            choices.select("visitor", "product").distinct(), "choices"
        )
        self.products = materialize(
            choices.groupBy("product").agg(F.count("*").alias("audience")), "audiences"
        )
        self._entries = materialize(
            _rank_choices(choices, self.products), "basket-entries"
        )
        release_materialized(choices)
        prefix_entries = self._entries.filter(F.col("larger") + 1 >= min_shared)
        indexed = top_per_group(
            prefix_entries,
            ["visitor", "larger", "larger_digest"],
            priority_cols,
            stand_ins,
        )
        self._offers = materialize(
            indexed.select("visitor", "product", "audience", "larger"), "offers"
        )

    def meetings(self, pair_filter: Column) -> DataFrame:
        """Return a row per basket where a `product` co-occurs with an indexed `other_product`. Dominates the cost."""
        indexed = self._offers.selectExpr(
            "visitor", "product AS other_product", "audience AS other_audience"
        )
        cooccurrences = many_to_many_join(
            self._entries.select("visitor", "product", "audience"), indexed, ["visitor"]
        )
        return cooccurrences.filter(
            (F.col("product") != F.col("other_product")) & pair_filter
        )

    def pairs(
        self,
        min_shared: Column,
        pair_filter: Column | None = None,
        places: int | None = None,
    ) -> DataFrame:
        """Return a superset of each `product`'s qualifying matches, limited to pairs with `shared` >= `min_shared`.

        Both expressions may reference the two products and their audience sizes. If `places` is set, candidates
        that cannot rank in a product's top `places` are pruned before their exact overlap is computed.
        """
        cooccurrences = self.meetings(
            F.lit(True) if pair_filter is None else pair_filter
        )
        # A product indexed in one basket is also indexed in all of its smaller baskets.
        skipped_counts = self._offers.groupBy("product").agg(
            F.min("larger").alias("withheld")
        )
        skipped_counts = materialize(skipped_counts, "withheld")
        pair_counts = cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("met")
        )
        skew_proxy = self._offers.selectExpr("product AS other_product")
        pair_counts = lookup_join(
            pair_counts,
            skipped_counts.toDF("other_product", "withheld"),
            ["other_product"],
            typical=skew_proxy,
        )
        candidates = materialize(
            pair_counts.filter(F.col("met") + F.col("withheld") >= min_shared),
            "candidates",
        )
        viable_candidates = (
            candidates if places is None else _prune_candidates(candidates, places)
        )

        skipped_entries = lookup_join(
            self._entries, skipped_counts, ["product"]
        ).filter("larger < withheld")
        skipped_entries = skipped_entries.selectExpr(
            "product AS other_product", "visitor"
        )
        probes = materialize(
            many_to_many_join(viable_candidates, skipped_entries, ["other_product"]),
            "probes",
        )
        release_materialized(candidates, skipped_counts)
        memberships = self._entries.select(
            "visitor", "product", F.lit(True).alias("held")
        )
        probe_results = skew_join(probes, memberships, ["visitor", "product"], "left")
        overlaps = probe_results.groupBy(*_PAIR_COLUMNS, "met").agg(
            (F.col("met") + F.count("held")).alias("shared")
        )
        return overlaps.filter(F.col("shared") >= min_shared).drop("met")


def _prune_candidates(candidates: DataFrame, places: int) -> DataFrame:
    """Keep candidates whose upper bound on overlap reaches the lower bound for their product's top `places`."""
    kth_best = top_per_group(candidates, ["product"], [F.desc("met")], places).filter(
        F.col("place") == places
    )
    lower_bounds = materialize(kth_best.selectExpr("product", "met AS floor"), "floors")
    return lookup_join(candidates, lower_bounds, ["product"], "left").filter(
        "met + withheld >= coalesce(floor, 0)"
    )


def _rank_choices(choices: DataFrame, products: DataFrame) -> DataFrame:
    """Annotate visitor-product rows with the count of the product's `larger` baskets and a hash of their visitors."""
    entries = lookup_join(
        choices, products.filter(F.col("audience") >= MIN_SHARED_VISITORS), ["product"]
    )
    baskets = choices.groupBy("visitor").agg((-F.count("*")).alias("smallness"))
    entries = lookup_join(entries, baskets, ["visitor"], typical=choices)
    order_by = ["smallness", "visitor"]
    entries = with_range_blocks(entries, hot_keys(choices, ["product"]), order_by)
    for name, value in {
        "larger": F.lit(1),
        "larger_digest": F.xxhash64("visitor").cast("decimal(19)"),
    }.items():
        entries = with_prefix_sum(
            entries, name, value, ["product"], order_by, F.col("block")
        )
    return entries.drop("smallness", "block")
