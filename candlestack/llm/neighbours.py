"""Nearest neighbours by collision counting.

Vectors are projected on single random lines and sorted along each. A query opens a window around
its own place on every line; a vector that lies in enough windows is compared exactly. In a first
block of vectors the windows widen until the neighbours found are nearer than the windows reach. In
all other blocks they open just as wide as it takes to find something nearer still.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.groups import map_groups
from candlestack.llm.storage import stored
from candlestack.llm.vectors import matrix, usable

LINES = 64
COLLISIONS = 39  # a vector at the windows' reach lies in 43.7 of them on average, 3.7 being the deviation
WIDEN = 1.25
VECTORS, QUERIES = 8192, 2048  # searched together


class SortedLines:
    """The projections of some equally long vectors, sorted along each line."""

    def __init__(self, vectors: np.ndarray, lines: np.ndarray):
        self.vectors, self.lines = vectors, lines
        places = vectors @ lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.sort(places, axis=0).T.copy()

    def colliding(self, centre: np.ndarray, reach: float, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each vector lies in windows of this reach but not in the ``inner`` ones, and the
        windows' bounds."""
        bounds = np.array([p.searchsorted((c - reach, c + reach)) for p, c in zip(self.places, centre)])
        new = [o[a:b] for o, (a, _), (b, _) in zip(self.order, bounds, inner)] + [o[a:b] for o, (_, a), (_, b) in zip(self.order, inner, bounds)]
        return np.bincount(np.concatenate(new), minlength=len(self.vectors)), bounds

    def within(self, query: np.ndarray, reach: float) -> np.ndarray:
        """The vectors that collide with the query often enough to be nearer than ``reach``."""
        centre = query @ self.lines
        start = np.array([p.searchsorted((c, c)) for p, c in zip(self.places, centre)])
        return np.flatnonzero(self.colliding(centre, reach, start)[0] >= COLLISIONS)

    def near(self, query: np.ndarray, count: int) -> np.ndarray:
        """The vectors that collide with the query often enough to hold its ``count`` nearest."""
        centre = query @ self.lines
        bounds = np.array([p.searchsorted((c, c)) for p, c in zip(self.places, centre)])
        collisions = np.zeros(len(self.vectors), dtype=np.int64)
        distance = np.full(len(self.vectors), np.inf)
        square = query @ query
        reach = 0.5 * np.sqrt(square)
        while True:
            more, bounds = self.colliding(centre, reach, bounds)
            collisions += more
            fresh = np.flatnonzero((collisions >= COLLISIONS) & np.isinf(distance))
            distance[fresh] = np.sqrt(np.maximum(2 * square - 2 * (self.vectors[fresh] @ query), 0))
            found = np.flatnonzero(np.isfinite(distance))
            if len(found) == len(distance) or np.count_nonzero(distance <= reach) >= count:
                return found
            reach *= WIDEN


def _search(count: int, longest: float):
    """Work on one block of vectors and one of queries: each query's best candidates. A query's bound
    is an inner product that enough vectors elsewhere reach, or not a number if that isn't known."""

    def work(group: pa.Table) -> pa.RecordBatch | None:
        asks = group.column("asks").to_numpy()
        ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
        queries, query_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
        if not len(queries) or not len(ids):
            return None
        # One more component makes all vectors equally long, so that the largest inner product
        # with a query is the nearest vector.
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        lines = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, LINES))
        index = SortedLines(np.column_stack([vectors, rest]), lines)
        rows = []
        bounds = group.column("bound").to_numpy()[asks]
        for query_id, query, bound in zip(query_ids, queries, bounds):
            scale = longest / np.sqrt(query @ query)
            place = np.append(query * scale, 0)
            if np.isnan(bound):
                near = index.near(place, count + 1)
            else:
                near = index.within(place, np.sqrt(max(2 * longest**2 - 2 * bound * scale, 0)))
            near = near[ids[near] != query_id]
            product = vectors[near] @ query
            best = np.lexsort((ids[near], -product))[:count]
            rows.append((np.full(len(best), query_id), ids[near][best], product[best]))
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["query_id", "id", "score"])

    return work


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``count`` vectors with the largest inner product, other than its own row.

    Returns (query_id, rank, id_col, score), nearest first, ties by the smaller id, computed in
    double precision. Rows of either table that are null, zero or hold null or non-finite
    components take no part; all others must have equally many components. Both tables are cut
    into blocks, and every block of queries meets every block of vectors.
    """
    base, asked = (
        t.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable("vector"))
        for t in (vectors, queries)
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = base.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks, query_blocks = (max(1, -(-rows // size)) for rows, size in ((n, VECTORS), (asked.count(), QUERIES)))

    block, query_block = (F.pmod(F.xxhash64("id"), F.lit(k).cast("long")) for k in (blocks, query_blocks))
    every_block, every_query_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))) for k in (blocks, query_blocks))
    dealt = base.select("id", "vector", F.lit(False).alias("asks"), F.lit(float("nan")).alias("bound"), block.alias("block"), every_query_block.alias("queries"))

    def search(queries: DataFrame) -> DataFrame:
        together = dealt.union(queries.select("id", "vector", F.lit(True), "bound", "block", "queries")).withColumn("meeting", F.xxhash64("block", "queries"))
        return map_groups(together.drop("block", "queries"), "meeting", _search(count, longest or 0.0), "query_id long, id long, score double")

    first_block = F.col("queries") % blocks
    asked = asked.withColumn("queries", query_block)
    found = search(asked.withColumn("bound", F.lit(float("nan"))).withColumn("block", first_block))
    if blocks > 1:
        found = stored(found, "first-neighbours")
        bounds = found.groupBy("query_id").agg(F.when(F.count("*") >= count, F.min("score")).otherwise(float("nan")).alias("bound"))
        bounded = asked.join(bounds.withColumnRenamed("query_id", "id"), "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("nan"))))
        found = found.union(search(bounded.withColumn("block", every_block).where(F.col("block") != first_block)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
