"""Test page graph algorithms and product affinity groups against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from clickweir.operators import joins
from clickweir.operators.audiences import Audiences
from clickweir.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from clickweir.reports.baskets import find_affinity_groups, find_copurchased_products
from clickweir.reports.pages import (
    compute_click_depths,
    importance,
    page_click_depth,
    page_importance,
)
from clickweir.runtime import create_literal_df, settings
from clickweir.schemas import TEXT, build_schema
from tests.support import connect_duckdb, hit, create_hits_df, collect_sorted_rows

TRANSITIONS_SQL = """SELECT prev_page, page FROM (SELECT DISTINCT * FROM site_hits)
           WHERE referrer = 'Internal' AND prev_page <> '' AND page <> ''"""


def create_transition_hits_df(spark, transitions):
    rows = [hit(i, move=transition) for i, transition in enumerate(transitions)]
    non_transition_rows = [
        hit(-1, referrer="Mail", move=("Page-0", "landing")),
        hit(-2, move=("Page-0", None)),
        hit(-3, move=("", "")),
    ]
    return create_hits_df(spark, [*rows, *rows[:2], *non_transition_rows])


def reference_page_rank(edges):
    pages = {page for edge in edges for page in edge}
    out_degrees = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        contributions = dict.fromkeys(
            pages, sum(ranks[page] for page in pages - set(out_degrees)) / len(pages)
        )
        for source, target in edges:
            contributions[target] += ranks[source] / out_degrees[source]
        ranks = {
            page: 0.15 / len(pages) + 0.85 * value
            for page, value in contributions.items()
        }
    return ranks


def reference_depths(edges):
    visited = {"Page-0": (0, None)}
    while frontier_edges := sorted(
        (edge for edge in edges if edge[0] in visited and edge[1] not in visited),
        reverse=True,
    ):
        visited |= {
            target: (visited[source][0] + 1, source)
            for source, target in frontier_edges
        }
    return visited


@pytest.mark.parametrize(
    "moves",
    [["ab", "ab", "ac", "bb", "ca", "cd", "ea"], ["ab", "bc"]],
    ids=["cycles", "dead end"],
)
def test_page_rank_handles_cycles_and_dangling_nodes(spark, moves):
    assert dict(
        collect_sorted_rows(importance(create_transition_hits_df(spark, moves)))
    ) == pytest.approx(reference_page_rank(moves), abs=1e-12)


def test_page_rank_and_click_depth_match_reference_on_recorded_hits(spark, tiny_dir):
    edges = connect_duckdb(tiny_dir).execute(TRANSITIONS_SQL).fetchall()
    assert dict(collect_sorted_rows(page_importance(spark, tiny_dir))) == pytest.approx(
        reference_page_rank(edges), abs=1e-12
    )
    depths = collect_sorted_rows(
        page_click_depth(spark, tiny_dir).filter("click_depth IS NOT NULL")
    )
    assert {
        page: (depth, parent) for page, depth, parent in depths
    } == reference_depths(edges)


def test_click_depth_handles_long_chains_and_is_null_for_unreachable_pages(spark):
    chain = list(pairwise(["Page-0", *(f"step {i}" for i in range(14))]))
    edges = [
        *chain,
        ("Page-0", "side"),
        ("side", "step 1"),
        ("step 9", "Page-0"),
        ("side", "side"),
        ("island", "side"),
    ]
    depths = {
        page: (depth, parent)
        for page, depth, parent in collect_sorted_rows(
            compute_click_depths(create_transition_hits_df(spark, edges))
        )
    }
    assert depths == reference_depths(edges) | {
        "island": (None, None),
        "landing": (None, None),
    }
    assert depths["step 1"] == (2, "side")


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = [f"c{i:03}" for i in random.Random(3).sample(range(300), 300)]
    edges = [
        *pairwise(chain),
        *(("hub", f"h{i:02}") for i in range(50)),
        ("self", "self"),
    ]
    components = dict(
        collect_sorted_rows(
            connected_components(
                create_literal_df(
                    spark, edges * 2, build_schema(source=TEXT, target=TEXT)
                )
            )
        )
    )
    assert Counter(components.values()) == {"c000": 299, "h00": 50}
    assert all(node[0] == component[0] for node, component in components.items())


def test_skew_handling_preserves_graph_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 500)
    spokes = [f"{prefix}{i}" for prefix in "Az" for i in range(1500)]
    edges = [
        *(("Page-0", page) for page in spokes),
        *((page, "Page-0") for page in spokes[::2]),
        ("A1", "end"),
    ]
    edges_df = create_literal_df(
        spark, edges, build_schema(source=TEXT, target=TEXT)
    ).withColumn("weight", F.lit(1))
    assert joins.hot_keys(edges_df, ["source"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert dict(collect_sorted_rows(page_rank(edges_df))) == pytest.approx(
            reference_page_rank(edges), abs=1e-12
        )
        assert {
            row[0]: row[1:]
            for row in collect_sorted_rows(breadth_first_search(edges_df, "Page-0"))
        } == reference_depths(edges)
        assert dict(
            collect_sorted_rows(connected_components(edges_df))
        ) == dict.fromkeys([*spokes[1:], "Page-0", "end"], "A0")


def generate_buyers(seed, bulk_buyers):
    """Generate buyers per product from many small baskets and `bulk_buyers` large ones over the same catalog."""
    rng = random.Random(seed)
    buyers = defaultdict(set)
    basket_sizes = [rng.randint(1, 4) for _ in range(120)] + [
        rng.randint(8, 45) for _ in range(bulk_buyers)
    ]
    for visitor_id, size in enumerate(basket_sizes):
        for product in rng.choices(range(90), weights=range(1, 91), k=size):
            buyers[f"product {product}"].add(f"Visitor-{visitor_id}")
    return buyers


def create_purchases_df(spark, buyers):
    rows = [
        hit(0, 0, "purchase", visitor, product)
        for product, visitors in buyers.items()
        for visitor in visitors
    ]
    anonymous_rows = [
        hit(0, 0, "purchase", visitor, product)
        for product in buyers
        for visitor in ("", None)
    ]
    return create_hits_df(spark, [*rows, *rows[:40], *anonymous_rows])


@pytest.mark.parametrize("bulk_buyers", [1, 2, 6, 70, 200])
def test_top_copurchased_products_are_exact_with_bulk_buyers(spark, bulk_buyers):
    buyers = generate_buyers(bulk_buyers, bulk_buyers)
    expected = []
    for product, product_buyers in buyers.items():
        ranked = sorted(
            (-len(product_buyers & other_buyers), other)
            for other, other_buyers in buyers.items()
            if other != product
        )
        top_products = [
            (other, -negated_overlap)
            for negated_overlap, other in ranked[:5]
            if -negated_overlap >= 2
        ]
        expected += [
            (product, other, rank, overlap, overlap / len(product_buyers))
            for rank, (other, overlap) in enumerate(top_products, 1)
        ]
    assert collect_sorted_rows(
        find_copurchased_products(create_purchases_df(spark, buyers))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("bulk_buyers", "one_in"), [(1, 5), (3, 4), (8, 3), (70, 3), (200, 3)]
)
def test_affinity_groups_are_exact_with_bulk_buyers(spark, bulk_buyers, one_in):
    buyers = generate_buyers(bulk_buyers, bulk_buyers)
    groups = {product: {product} for product in buyers}
    for a, b in combinations(buyers, 2):
        overlap = len(buyers[a] & buyers[b])
        if overlap >= 2 and one_in * overlap >= len(buyers[a] | buyers[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = sorted(
        (product, min(group), len(group)) for product, group in groups.items()
    )
    assert 1 < max(size for *_, size in expected) < len(buyers)
    assert (
        collect_sorted_rows(
            find_affinity_groups(create_purchases_df(spark, buyers), one_in)
        )
        == expected
    )


def test_skew_handling_preserves_copurchase_results(spark, monkeypatch):
    hits_df = create_purchases_df(spark, generate_buyers(0, 6))
    expected = collect_sorted_rows(find_copurchased_products(hits_df))
    for name, value in {
        "HOT_ROWS": 1,
        "HOT_PAIRS": 1,
        "shuffle_width": lambda _: 20,
    }.items():
        monkeypatch.setattr(joins, name, value)
    assert collect_sorted_rows(find_copurchased_products(hits_df)) == expected


def test_full_catalog_buyers_generate_few_candidate_pairs_per_product(spark):
    purchases_df = spark.range(60_000).selectExpr(
        "string(id % 3) AS visitor", "string(id div 3) AS product"
    )
    audiences = Audiences(purchases_df, F.lit(2), ["product"], stand_ins=2)
    assert audiences.meetings(F.lit(True)).count() == 2 * 2 * 19_999
    assert set(
        collect_sorted_rows(audiences.pairs(F.lit(2)), "other_product", "shared")
    ) == {("0", 3), ("1", 3)}
