"""Connected components by contraction, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes share a root when linked, directly or not.

    Each round every node joins the neighbour (or itself) that comes first in an
    order drawn anew, and links move to what their ends joined. A fair share of the
    nodes vanishes each round, so long chains take few rounds too.
    """

    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), F.col(node).alias("node"))

    links, roots, turn = saved(links.where("a <> b").distinct(), "component-links"), None, 0
    while roots is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        joined = saved(first.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("to")), "component-joined")
        if roots is None:
            roots = joined.withColumnRenamed("to", "root")
        else:
            moved = joined.withColumnRenamed("node", "root")
            roots = saved(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "component-roots")
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = saved(links.select("a", "b").where("a <> b").distinct(), "component-links")
        turn += 1
    return roots
