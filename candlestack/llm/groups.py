"""Grouped work in bounded pieces: large groups are cut into pairs of blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, row_id: str, size: int) -> DataFrame:
    """Deal each key's rows so that every two of them meet in a group of at most about 2 * ``size``.

    Adds a long column ``meeting``, each row's own ``block``, and ``across``: whether two blocks meet
    or one meets itself. A key with up to ``size`` rows is one meeting. A larger one is
    cut into blocks by a hash of ``row_id``, and each two blocks meet, so its rows are repeated
    once for each block. Keys with a single row are left out: their row meets nobody.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / size)
    own = F.pmod(F.xxhash64(row_id), F.col("blocks"))
    return (
        rows.join(counts, key)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("meeting", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("across", F.col("own") != F.col("other"))
        .withColumnRenamed("own", "block")
        .drop("members", "blocks", "other")
    )


def map_groups(rows: DataFrame, key: str, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each value of the long column ``key``.

    Groups are sorted and streamed through a task one after another, so only the current
    batch and group are in memory, and thousands of small groups cost little each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            if held and held[0].column(key)[0].as_py() != keys[0]:
                yield from result(work(pa.Table.from_batches(held)))
                held = []
            for a, b in zip(cuts[:-2], cuts[1:-1]):
                yield from result(work(pa.Table.from_batches([*held, batch.slice(a, b - a)])))
                held = []
            held.append(batch.slice(cuts[-2]))
        if held:
            yield from result(work(pa.Table.from_batches(held)))

    def result(batch):
        return [] if batch is None or not batch.num_rows else [batch]

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index each row can reach."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest
