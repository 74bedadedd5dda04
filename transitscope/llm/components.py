"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscope.llm.common import saved


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it. Links run node -> other
    in the given direction; both tables are plain scans, so a crowded node's rows can be split."""
    least = saved(links.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
    return links.join(least, "node")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (node, other): component is its smallest node.

    Alternates between linking a node's larger neighbours and its smaller ones to the smallest node
    around it, until every component is a star. Each step is written to shared storage.
    """
    turned = F.col("other").alias("node"), F.col("node").alias("other")
    links = saved(links.where("node <> other").distinct(), "links")
    state = None
    while True:
        both = saved(links.unionByName(links.select(*turned)), "both-ways")
        larger = _stars(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = saved(larger.distinct(), "links")
        smaller = _stars(larger)
        smaller = smaller.select("other", "least").union(smaller.select("node", "least")).toDF("node", "other")
        links = saved(smaller.where("node <> other").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38)"))).first()
        if state == before:
            break
    tops = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(tops)


def smallest_reachable(codes: DataFrame, links: DataFrame) -> DataFrame:
    """(code, component_id) for every row of `codes` (code, smallest): the smallest `smallest` that
    links (node, other) between codes lead to, a code's own included."""
    parts = saved(connected(links), "components")
    joined = saved(codes.join(parts, codes["code"] == parts["node"]).select("code", "component", "smallest"), "joined")
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = saved(joined.join(smallest, "component").select("code", "component_id"), "named")
    every = codes.join(named, "code", "left").select("code", F.coalesce("component_id", "smallest").alias("component_id"))
    return saved(every, "code-components")
