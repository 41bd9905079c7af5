"""Connected components of a graph given as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichloop.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every linked node a root that all nodes of its component share.

    ``links`` has two bigint columns ``a`` and ``b``; nulls, loops and repeats
    are ignored. Returns ``node``, ``root`` for each node with a link to another
    one; an empty input gives an empty result.

    Each round joins every node to the neighbour (or itself) that comes first in
    a random order and contracts the graph, which removes a constant share of
    the nodes, so the number of rounds grows with the logarithm of the graph.
    The links stay distributed throughout; per-node minima are pre-aggregated.
    """
    links = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "components",
    )
    rounds: list[DataFrame] = []
    while not rounds or not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(rounds))).alias("h"), F.col(c).alias("node"))
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("first"))
            .select("node", F.least(F.col("first"), order("node"))["node"].alias("parent")),
            "components",
        )
        rounds.append(parents)
        ends = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")) for c in "ab"]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "components",
        )
    roots = rounds.pop().withColumnRenamed("parent", "root")
    while rounds:
        above = roots.select(F.col("node").alias("parent"), "root")
        roots = stored(
            rounds.pop().join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("root")),
            "components",
        )
    return roots
