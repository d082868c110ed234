"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every linked node.

    ``edges`` has two columns of one comparable type.  Two steps alternate until nothing
    changes: every node hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Both are a grouped minimum and a join, the number of links does not grow,
    and each round is stored in the shared folder, which cuts the lineage.  Edges with a
    null end are ignored; nodes without an edge to another node have no row.
    """
    ends = edges.toDF("a", "b").where("a != b")
    links = stored(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        links = stored(_to_own_minimum(_to_neighbours_minimum(links)), "links")
    return links


def _to_neighbours_minimum(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours with the smallest of its neighbours and itself."""
    both = links.union(links.select("root", "node"))
    lowest = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("other"))
    return links.join(lowest, "root").select("node", F.least("root", "other").alias("root")).distinct()


def _to_own_minimum(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours with the smallest of these."""
    lowest = links.groupBy("node").agg(F.min("root").alias("lowest"))
    ends = F.explode(F.array("node", "root")).alias("node")
    return links.join(lowest, "node").select(ends, F.col("lowest").alias("root")).where("node != root").distinct()
