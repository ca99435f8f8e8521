"""Navigation graph reports, with pages as vertices and page transitions as edges."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import SESSION_GAP, millis
from clickweir.functions.hits import INTERNAL, all_non_empty, unique_visitors
from clickweir.functions.numbers import saturating_subtract
from clickweir.operators.counts import deduplicate_hits
from clickweir.operators.graphs import breadth_first_search, page_rank
from clickweir.operators.joins import hot_keys, skew_join
from clickweir.operators.ordering import with_prefix_max, with_range_blocks
from clickweir.runtime import materialize
from clickweir.schemas import HIT_SORT_KEY
from clickweir.sources.datasets import read_table

HOME_PAGE = "Page-0"

_MOVES_SQL = "(SELECT DISTINCT * FROM site_hits WHERE referrer = 'Internal' AND prev_page <> '' AND page <> '')"


def _is_page_transition() -> Column:
    return (F.col("referrer") == INTERNAL) & all_non_empty("prev_page", "page")


def _build_transition_edges(hits: DataFrame) -> DataFrame:
    return hits.filter(_is_page_transition()).select(
        "hit_id", F.col("prev_page").alias("source"), F.col("page").alias("target")
    )


def transitions(hits: DataFrame) -> DataFrame:
    """Count transitions and visitors per page pair, with the pair's share of all transitions from its source page."""
    counts = (
        deduplicate_hits(
            hits.filter(_is_page_transition()), "prev_page", "page", "visitor"
        )
        .groupBy("prev_page", "page")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(F.nullif("visitor", F.lit(""))).alias("visitors"),
        )
    )
    counts = materialize(counts, "transitions")
    exits = counts.groupBy("prev_page").agg(F.sum("moves").alias("exits"))
    return (
        skew_join(counts, exits, ["prev_page"])
        .withColumn("share", F.col("moves") / F.col("exits"))
        .drop("exits")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where visitors navigate from each page."""
    return transitions(read_table(spark, data_dir, "site_hits"))


PAGE_TRANSITIONS_SQL = f"""
SELECT prev_page, page, count(*) AS moves, count(DISTINCT nullif(visitor, '')) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_page) AS share
FROM {_MOVES_SQL} GROUP BY prev_page, page
"""


def count_three_page_paths(hits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count traversals and distinct visitors for each three-page path.

    A traversal is two consecutive transitions by one visitor, the second starting where the first ended and at
    most `gap` later. Hot visitor keys are split into range blocks, so a crawler's hits are not sorted in one task.
    """
    visitor_hits = hits.filter(_is_page_transition() & all_non_empty("visitor"))
    transition_hits = deduplicate_hits(
        visitor_hits, "ts_ms", "visitor", "prev_page", "page"
    )
    transition_hits = with_range_blocks(
        transition_hits, hot_keys(visitor_hits, ["visitor"]), HIT_SORT_KEY
    )
    transition = F.struct(*HIT_SORT_KEY, "prev_page", "page")
    elapsed_ms = saturating_subtract(F.col("ts_ms"), F.col("before.ts_ms"))
    return (
        with_prefix_max(
            transition_hits,
            "before",
            transition,
            ["visitor"],
            HIT_SORT_KEY,
            F.col("block"),
        )
        .filter(
            (F.col("before.page") == F.col("prev_page")) & (elapsed_ms <= millis(gap))
        )
        .selectExpr(
            "before.prev_page AS first_page",
            "prev_page AS second_page",
            "page AS third_page",
            "visitor",
        )
        .groupBy("first_page", "second_page", "third_page")
        .agg(F.count("*").alias("walks"), unique_visitors())
    )


def page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three-page navigation paths, which show where visitors go given where they came from."""
    return count_three_page_paths(read_table(spark, data_dir, "site_hits"))


PAGE_PATHS_SQL = f"""
SELECT first_page, prev_page AS second_page, page AS third_page, count(*) AS walks,
       count(DISTINCT visitor) AS unique_visitors
FROM (SELECT *, lag(prev_page) OVER in_time AS first_page FROM {_MOVES_SQL} WHERE visitor <> ''
      WINDOW in_time AS (PARTITION BY visitor ORDER BY ts_ms, hit_id)
      QUALIFY lag(page) OVER in_time = prev_page AND ts_ms::HUGEINT - lag(ts_ms) OVER in_time <= 1800000)
GROUP BY ALL
"""


def importance(hits: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each page, with edges weighted by transition count."""
    edges = (
        _build_transition_edges(hits)
        .groupBy("source", "target")
        .agg(F.count_distinct("hit_id").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("page", "importance")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's PageRank based on internal clicks."""
    return importance(read_table(spark, data_dir, "site_hits"))


def compute_click_depths(hits: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Return each page's minimum click depth from the home page and its predecessor, or nulls if unreachable."""
    observed_page = F.explode(
        F.array("page", F.when(_is_page_transition(), F.col("prev_page")))
    ).alias("page")
    pages = hits.select(observed_page).filter(all_non_empty("page")).distinct()
    reachable = breadth_first_search(_build_transition_edges(hits), home_page).toDF(
        "page", "click_depth", "via_page"
    )
    return pages.join(reachable, "page", "left")


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's click depth from the home page, based on observed transitions."""
    return compute_click_depths(read_table(spark, data_dir, "site_hits"))


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT prev_page, page FROM {_MOVES_SQL}),
reached(page, click_depth, via_page) USING KEY (page) AS (
    SELECT '{HOME_PAGE}', 0, NULL::TEXT
    UNION ALL
    SELECT l.page, min(r.click_depth) + 1, min(r.page) FROM reached r JOIN links l ON l.prev_page = r.page
    WHERE l.page NOT IN (SELECT page FROM recurring.reached) GROUP BY l.page)
SELECT * FROM (SELECT page FROM site_hits WHERE page <> '' UNION SELECT prev_page FROM links)
LEFT JOIN reached USING (page)
"""
