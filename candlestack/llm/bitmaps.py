"""Sets of 64-bit keys as bitmaps of fixed size, small enough for every task whatever the data.

A key that isn't in the set may share the bit of one that is: use these where a few keys too many
only cost work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_CHUNK = 32768  # bits in one of Spark's bitmaps


def bitmaps(rows: DataFrame, count: int, bits: int = BITS) -> list[bytes]:
    """``count`` bitmaps of the long column ``key``; ``part``, from 0, says in which one a row goes.

    Spark puts them together in pieces, so the driver receives ``count`` * ``bits`` bits at most.
    """
    place = F.col("key").bitwiseAND(bits - 1) + 1  # Spark's bitmaps count from 1
    pieces = rows.groupBy("part", F.bitmap_bucket_number(place).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = [bytearray(bits // 8) for _ in range(count)]
    for row in pieces.collect():
        start = (row["piece"] - 1) * _CHUNK // 8
        found[row["part"]][start : start + _CHUNK // 8] = row["bits"]
    return [bytes(f) for f in found]


def contains(bitmap: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    table = np.frombuffer(bitmap, dtype=np.uint8)
    places = keys.view(np.uint64) & np.uint64(8 * len(table) - 1)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def likely_among(rows: DataFrame, ids: DataFrame, column: str, others: bool = False) -> DataFrame:
    """The rows whose long ``column`` is in the only column of ``ids``, and a few others.

    Unlike a join, this moves no rows between tasks; null ids never match. With ``others``, returns
    exactly the rows that are left out otherwise.
    """
    key = F.xxhash64(F.col(ids.columns[0]).cast("long"))
    shared = rows.sparkSession.sparkContext.broadcast(bitmaps(ids.select(F.lit(0).alias("part"), key.alias("key")), 1)[0])
    schema = rows.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = contains(shared.value, batch.column("_key").to_numpy()) & batch.column(column).is_valid().to_numpy(zero_copy_only=False)
            yield batch.select(schema.names).filter(pa.array(found != others))

    return rows.withColumn("_key", F.xxhash64(F.col(column).cast("long"))).mapInArrow(keep, schema)
