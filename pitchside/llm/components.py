"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Group the nodes of links (a, b), both 64-bit integers: rows (node, root).

    Each round merges every node into its smallest neighbour and draws the links
    between what is left, so the graph shrinks by a steady factor. Nodes are
    compared by hash, since ordered chains would shrink by one node a round.
    Every round's result is a written table; nothing is gathered on the driver.
    """
    # XXH64 of one 64-bit value never maps two values to one.
    edges = materialize(links.where("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"),
                                                     F.col("a").alias("name_a"), F.col("b").alias("name_b")), "links")
    names = edges.select(F.col("a").alias("node"), F.col("name_a").alias("name")).union(
        edges.select("b", "name_b")).groupBy("node").agg(F.first("name").alias("name"))
    edges, merged = edges.select("a", "b"), []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged.append(materialize(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")),
            "merged"))
        to_a, to_b = (merged[-1].select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        edges = materialize(edges.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
                            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .distinct(), "links")
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    final = merged.pop()
    while merged:
        later = final.select(F.col("node").alias("root"), F.col("root").alias("final"))
        final = materialize(merged.pop().join(later, "root", "left")
                            .select("node", F.coalesce("final", "root").alias("root")), "roots")
    return final.join(names, "node").select(F.col("name").alias("node"), "root")
