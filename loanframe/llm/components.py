"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanframe.llm.text_rows import save


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the integer ``links`` (src, dst) that is not its component's smallest node.

    Each pass points every node's larger neighbours, then its smaller ones, at the smallest
    node it can see; the passes end when every component is a star around its smallest node.
    Passes grow with the logarithm of a component's diameter. Only links between distinct
    nodes count; null ends are ignored; no links give an empty result. The minima of the
    first half-pass are stored before they are joined, so that adaptive execution can split
    the join where one node has most of the links.
    """
    ends = links.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a != b")
    now = save(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    before, seen = None, _signature(now)
    while seen != before and seen[0]:
        both = now.union(now.select("v", "u"))
        lowest = save(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
        outward = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        inward = outward.groupBy("u").agg(F.min("v").alias("m"), F.collect_set("v").alias("vs"))
        # A node sees few smaller neighbours after the first half-pass: at most one for each neighbour it had.
        now = save(
            inward.select(F.explode(F.concat("vs", F.array("u"))).alias("u"), F.col("m").alias("v")).where("u != v").distinct(),
            "components",
        )
        before, seen = seen, _signature(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
