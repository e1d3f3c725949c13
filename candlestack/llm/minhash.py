"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles over 2^32 places; a second one, shifted by one
place for each coordinate, orders them. The first place in each order gives the signature, so two
permutations serve any number of coordinates. Bands of equal coordinates bring candidates
together; only the Jaccard similarity of full shingle sets links them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.bitmaps import likely_among
from candlestack.llm.components import connected_components
from candlestack.llm.groups import block_pairs, local_components, map_groups
from candlestack.llm.storage import stored
from candlestack.llm.words import mix, shingle_hashes, text_slices, word_hashes

BANDS, ROWS = 24, 4  # two sets at 0.8 share no band with probability 3e-6
GROUP = 512  # distinct sets compared at once


def _order(places: np.ndarray) -> np.ndarray:
    """The second permutation, of the integers below 2^32."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, begins: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``size`` coordinates for each set; the sets lie in a row and aren't empty."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins) - 1, size), dtype=np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_order(places + np.uint32(k)), begins[:-1])
    return out


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted set of shingles, in a row, and where each set begins."""
    hashes, _, begins = word_hashes(texts)
    shingles, begins = shingle_hashes(hashes, begins, words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(begins[:-1], begins[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """For each document the size and a 128-bit key of its set, its band keys, and a byte of each
    coordinate; the last three are null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, "text")):
            shingles, begins = distinct_shingles(part.column("text"), words)
            sizes = np.diff(begins)
            keys, bands, coarse = ([None] * len(sizes) for _ in range(3))
            some = np.flatnonzero(sizes)
            if len(some):
                starts = np.append(begins[:-1][some], begins[-1])
                both = [np.add.reduceat(mix(shingles ^ np.uint64(seed)), starts[:-1]) for seed in (1, 2)]
                signature = signatures(shingles, starts)
                band = np.zeros((len(some), BANDS), dtype=np.uint64)
                for row in range(ROWS):
                    band = mix(band * np.uint64(31) + signature[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
                band = band.view(np.int64)
                for i, k in enumerate(some):
                    keys[k] = both[0][i].tobytes() + both[1][i].tobytes()
                    bands[k], coarse[k] = band[i], signature[i].astype(np.uint8).tobytes()
            yield pa.record_batch(
                [part.column("id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(coarse, pa.binary())],
                names=["id", "n_shingles", "set_key", "bands", "coarse"],
            )

    return documents.mapInArrow(sketch, "id long, n_shingles long, set_key binary, bands array<long>, coarse binary")


def _likely(similarity: float):
    """Work on a bucket: join sets whose estimated similarity is at most 0.2 below the threshold,
    five standard errors of the estimate."""

    def work(bucket: pa.Table) -> pa.RecordBatch | None:
        ids = bucket.column("id").to_numpy()
        coarse = np.frombuffer(b"".join(bucket.column("coarse").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        need = (similarity - 0.2) * coarse.shape[1]
        linked = np.stack([(coarse == row).sum(axis=1) >= need for row in coarse])
        return _star(ids, linked)

    return work


def _star(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    root = local_components(linked)
    other = root != np.arange(len(ids))
    return pa.record_batch([pa.array(ids[other]), pa.array(ids[root[other]])], names=["a", "b"]) if other.any() else None


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each two sets of distinct 64-bit integers."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(1, (1 << 23) // len(sets))
    for first in range(0, len(values), width):
        a, b = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), min(width, len(values) - first)), dtype=np.float32)
        member[row[a:b], column[a:b] - first] = 1
        total += member @ member.T
    return np.rint(total).astype(np.int64)


def _confirmed(percent: int):
    def work(group: pa.Table) -> pa.RecordBatch | None:
        ids = group.column("id").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        shared, sizes = intersections(sets), np.array([len(s) for s in sets])
        return _star(ids, 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))

    return work


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    Returns (id_col, n_shingles, component_id, kept) with one row per document: component_id is the
    smallest id of its group, and kept marks that document. Words are split at white space and
    A-Z count as a-z. A text with fewer words is one shingle; a null, empty or blank text has none
    and links with nothing. Documents with equal sets stand for one set in every comparison. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, words), "sketches")
    equal = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    equal = stored(equal, "equal-sets")
    sets = sketches.join(equal.select(F.col("first").alias("id")), "id", "left_semi")

    buckets = sets.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    buckets = buckets.join(shared, "band").join(sets.select("id", "coarse"), "id")
    likely = map_groups(block_pairs(buckets, "band", "id", GROUP).select("meeting", "id", "coarse"), "meeting", _likely(percent / 100), "a long, b long")
    groups = connected_components(likely)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, "text")):
            values, begins = distinct_shingles(part.column("text"), words)
            packed = [values[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
            yield pa.record_batch([part.column("id"), part.column("component"), pa.array(packed, pa.binary())], names=["id", "component", "shingles"])

    # Most documents have no likely partner: their texts stay out of the exchange. The hint makes
    # the plan, and so the disk it needs, the same at every size.
    some = likely_among(texts, groups.select("node"), "id")
    full = some.join(groups.withColumnRenamed("node", "id").hint("merge"), "id").select("id", "component", "text")
    meetings = block_pairs(full, "component", "id", GROUP).select("meeting", "id", F.col("meeting").alias("component"), "text")
    confirmed = map_groups(
        meetings.mapInArrow(shingles, "id long, component long, shingles binary"), "component", _confirmed(percent), "a long, b long"
    )
    components = connected_components(confirmed)

    copies = equal.where("copies > 1").select("set_key", "first")
    first = F.coalesce("first", "id")
    return (
        sketches.select("id", "n_shingles", "set_key")
        .join(copies, "set_key", "left")
        .select("id", "n_shingles", first.alias("first"))
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
