"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has columns a and b; their order, repeats and links of a node with itself don't
    matter. Returns (node, component) for every node that has a link to another one.

    Each round hangs every node's larger neighbours, then its smaller ones, under its smallest
    neighbour, until each component is a star around its smallest node. The number of rounds
    grows with the logarithm of a component's size, and no component is gathered in one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .where("a <> b")
            .distinct()
        )
        edges = stored(small, "links")
