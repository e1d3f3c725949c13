"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and passes the vectors that point its way. The directions are the
combinations of three short random codes, so a hundred thousand of them cost a hundred products,
and a vector's filters are listed without trying them all. Vectors that pass a filter together are
compared in double precision.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.components import connected_components
from candlestack.llm.groups import block_pairs, local_components, map_groups
from candlestack.llm.storage import stored

PARTS = 3
SETS, PASSED = 6, 8  # sets of directions, and those of each set that a vector passes
DIRECTIONS = 5  # in a set, for each vector
GROUP = 1024  # distinct vectors compared at once


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class CapFilters:
    """Filters for about ``vectors`` vectors of ``size`` components.

    A vector passes, of each set of directions, the ``PASSED`` that it points to most: those beyond
    the cap around it that holds so many. The directions' number grows with that of the vectors, so
    that unlike vectors meet as rarely among more of them. Equal arguments give equal filters.
    """

    def __init__(self, vectors: int, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.codes = max(2 * PASSED, round((DIRECTIONS * vectors) ** (1 / PARTS)))
        self.parts = np.array_split(np.arange(size), PARTS)
        self.sets = []
        for _ in range(SETS):
            turn = np.linalg.qr(random.normal(size=(size, size)))[0]
            tables = [random.normal(size=(len(part), self.codes)) for part in self.parts]
            self.sets.append((turn, [t / np.maximum(np.linalg.norm(t, axis=0), 1e-12) for t in tables]))
        # The best sums of one product from each part lie among these ranks.
        ranks = np.indices((PASSED,) * PARTS).reshape(PARTS, -1)
        self.ranks = ranks[:, np.prod(ranks + 1, axis=0) <= PASSED]

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """The filters that each vector passes, a row of ``SETS * PASSED``."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.concatenate([self._list(unit @ turn, tables, k) for k, (turn, tables) in enumerate(self.sets)], axis=1)

    def _list(self, vectors: np.ndarray, tables: list[np.ndarray], filters: int) -> np.ndarray:
        total = 0
        for part, table, ranks in zip(self.parts, tables, self.ranks):
            products = vectors[:, part] @ table
            best = np.argsort(-products, axis=1)[:, :PASSED]
            total = total + np.take_along_axis(products, best, axis=1)[:, ranks]
            filters = filters * self.codes + best[:, ranks]
        most = np.argsort(-total, axis=1)[:, :PASSED]
        return np.take_along_axis(filters, most, axis=1)


def _links(least: float):
    """Work on the vectors that pass one filter: a row for each with its links and local root.

    Two vectors with several filters in common count under the first one, and vectors of two blocks
    under the meeting of these blocks.
    """

    def work(group: pa.Table) -> pa.RecordBatch | None:
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        vectors = matrix(group.column("vector"))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        root = local_components(linked)
        counted = linked & ((block[:, None] != block[None, :]) == group.column("across")[0].as_py())
        filters = group.column("filters").to_pylist()
        earlier = [[f for f in row if f < own] for row, own in zip(filters, group.column("filter").to_pylist())]
        names, column = np.unique(np.concatenate([np.array(e, np.int64) for e in earlier]), return_inverse=True)
        passes = np.zeros((len(ids), len(names)), dtype=np.float32)
        passes[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), column] = 1
        counted &= passes @ passes.T == 0
        some = linked.any(axis=1)
        return pa.record_batch([pa.array(ids[some]), pa.array(ids[root[some]]), pa.array((counted @ copies)[some])], names=["a", "b", "n"])

    return work


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them.

    Returns (id_col, n_links, component_id, kept), one row per vector: the number of other vectors
    linked to it directly, the smallest id it can reach, and whether that is its own. Vectors that
    are null, zero or hold null or non-finite components link with nothing; all others must have
    equally many components. Equal vectors are compared once for all.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = rows.where(usable("vector"))
    equal = valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    equal = stored(equal, "equal-vectors")
    count, size = equal.agg(F.count("*"), F.max(F.size("vector"))).first()
    filters = CapFilters(count, size or PARTS)

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                passed = filters.passed(matrix(batch.column("vector")))
                yield pa.record_batch([batch.column("id"), pa.array(list(passed), pa.list_(pa.int64()))], names=["id", "filters"])

    passed = stored(equal.repartition("id").mapInArrow(list_filters, "id long, filters array<long>"), "filters")
    meetings = block_pairs(passed.select("id", F.explode("filters").alias("filter")), "filter", "id", GROUP)
    shared = meetings.groupBy("id").agg(F.collect_set("filter").alias("filters"))
    together = meetings.join(equal, "id").join(shared, "id")
    links = stored(map_groups(together, "meeting", _links(least), "a long, b long, n long"), "vector-links")
    components = connected_components(links)

    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = equal.select("vector", F.col("id").alias("first"), "copies").join(counts, "first", "left")
    groups = groups.join(components.withColumnRenamed("node", "first"), "first", "left")
    result = rows.where(~usable("vector")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = valid.join(groups, "vector").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    return result.union(found).withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)
