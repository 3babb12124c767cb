"""Bill-of-materials closure by iterative frontier joins.

Each step joins the current frontier to the edge table and aggregates by
(start, node), so the frontier never grows beyond (skus x ancestors) per depth
even with diamonds: path products are summed as they are extended, which is
exact because multiplication distributes over the sum of paths. Cycles are
detected on the distinct reachability pairs before any path is expanded, so the
steps end by themselves. Every step is checkpointed: the next one reads its
rows instead of repeating all steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import cut_lineage

MAX_DEPTH = 10
RATE = "decimal(38,9)"
# Rates keep 15 decimals on the way up. Their product with a quantity fits a
# decimal's 38 digits, so Spark rounds nothing off; larger values are an error.
STEP_RATE, STEP_QTY = "decimal(26,15)", "decimal(11,3)"


class BomCycleError(ValueError):
    """Raised when a cycle is reachable from a requested sku."""


def distinct_edges(bom: DataFrame) -> DataFrame:
    return bom.select("parent_sku", "component_sku", "component_qty").distinct()


def _ancestor_pairs(edges: DataFrame, max_steps: int) -> DataFrame:
    """Distinct (sku, ancestor) pairs reachable upward, to a fixed point."""
    e = edges.select("component_sku", "parent_sku").distinct()
    pairs = e.select(F.col("component_sku").alias("sku"), F.col("parent_sku").alias("ancestor"))
    frontier = pairs
    for _ in range(max_steps):
        frontier = cut_lineage(frontier.join(e, frontier["ancestor"] == e["component_sku"])
                               .select("sku", F.col("parent_sku").alias("ancestor")).distinct()
                               .join(pairs, ["sku", "ancestor"], "left_anti"))
        if frontier.isEmpty():
            break
        pairs = pairs.unionByName(frontier)
    return pairs


def check_acyclic(edges: DataFrame, skus: DataFrame | None = None) -> None:
    """Fail, naming the skus, when a cycle is reachable from any of them."""
    n_nodes = (edges.select(F.col("parent_sku").alias("s"))
               .union(edges.select(F.col("component_sku").alias("s"))).distinct().count())
    pairs = _ancestor_pairs(edges, n_nodes + 1)
    cyclic = pairs.where(F.col("sku") == F.col("ancestor")).select(F.col("sku").alias("node"))
    reach = (pairs.join(cyclic, pairs["ancestor"] == cyclic["node"]).select("sku")
             .union(cyclic.select(F.col("node").alias("sku"))).distinct())
    if skus is not None:
        reach = reach.join(skus.select("sku").distinct(), "sku", "left_semi")
    bad = [r["sku"] for r in reach.orderBy("sku").collect()]  # catalogue skus only
    if bad:
        raise BomCycleError(f"bill of materials has a cycle reachable from: {', '.join(bad)}")


def where_used(bom: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Every edge on an upward path from each component sku, within ``max_depth``."""
    edges = distinct_edges(bom)
    check_acyclic(edges)
    e = edges
    frontier = edges.select(F.col("component_sku").alias("sku"),
                            F.col("component_sku").alias("node")).distinct()
    found = None
    for _ in range(max_depth):
        step = (frontier.join(e, frontier["node"] == e["component_sku"])
                .select("sku", "parent_sku", "component_sku", "component_qty"))
        step = cut_lineage(step)
        found = step if found is None else found.unionByName(step)
        frontier = step.select("sku", F.col("parent_sku").alias("node")).distinct()
        if frontier.isEmpty():
            break
    return found.distinct()


def conversion_rates(bom: DataFrame, skus: DataFrame,
                     excluded_parents: DataFrame | None = None,
                     group_col: str | None = None) -> DataFrame:
    """Base units of each sku held by each ancestor, summed over all paths.

    ``skus`` lists the start skus (column ``sku``, plus ``group_col`` when
    closures are computed per group). ``excluded_parents`` (``group_col``,
    ``parent_sku``) removes edges whose parent is excluded for that group.
    Each sku is its own ancestor with rate 1.
    """
    edges = distinct_edges(bom)
    check_acyclic(edges, skus)
    e = edges
    keys = [group_col] if group_col else []
    start = skus.select(*keys, "sku").distinct()
    frontier = start.select(*keys, "sku", F.col("sku").alias("ancestor"),
                            F.lit(1).cast(STEP_RATE).alias("rate"))
    total = frontier
    while not frontier.isEmpty():
        step = (frontier.join(e, frontier["ancestor"] == e["component_sku"])
                .select(*keys, "sku", F.col("parent_sku").alias("ancestor"),
                        (F.col("rate") * F.col("component_qty").cast(STEP_QTY)).alias("rate")))
        if excluded_parents is not None:
            ex = excluded_parents.select(*keys, F.col("parent_sku").alias("ancestor"))
            step = step.join(ex, keys + ["ancestor"], "left_anti")
        frontier = cut_lineage(step.groupBy(*keys, "sku", "ancestor")
                               .agg(F.sum("rate").cast(STEP_RATE).alias("rate")))
        total = total.unionByName(frontier)
    return total.groupBy(*keys, "sku", "ancestor").agg(F.sum("rate").cast(RATE).alias("rate"))
