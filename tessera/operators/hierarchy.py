"""Transitive closure of a parent/child graph.

Breadth-first, semi-naive: each round joins only the rows found in the previous
round (the frontier) with the edges, and keeps pairs not seen before, so every
(node, ancestor) pair is found once, at its fewest edges. A node on a cycle
reaches itself at the cycle's length and the search stops when a round adds
nothing. Each child has one parent per system, so a round never produces more
rows than its frontier; rounds are checkpointed to the session's checkpoint
directory so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transitive_closure(edges: DataFrame, group: str, child: str, parent: str, max_rounds: int | None = None) -> DataFrame:
    """``(group, node, ancestor, depth)`` for every ancestor reachable by one or
    more edges from ``child`` to ``parent`` within the same ``group``."""
    e = edges.select(F.col(group).alias("_g"), F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    first = e.select(F.col("_g").alias(group), F.col("_c").alias("node"), F.col("_p").alias("ancestor"), F.lit(1).alias("depth")).distinct()
    known = first.checkpoint()
    frontier = known
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        step = frontier.join(e, (frontier[group] == e["_g"]) & (frontier["ancestor"] == e["_c"])).select(
            frontier[group], frontier["node"], e["_p"].alias("ancestor"), (frontier["depth"] + 1).alias("depth")
        )
        fresh = step.join(known, [group, "node", "ancestor"], "left_anti").distinct().checkpoint()
        if fresh.isEmpty():
            break
        known = known.unionByName(fresh).checkpoint()
        frontier = fresh
        rounds += 1
    return known
