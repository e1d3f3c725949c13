"""Draw the documents that look most like a target corpus, by importance resampling.

Words and runs of words are hashed into a fixed number of buckets. A bucket that the target fills
more than the corpus does adds to a document's weight, one that it fills less takes from it. Random
noise that depends on the document's id alone turns the highest weights into a weighted draw.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.storage import stored
from candlestack.llm.words import text_slices

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # letters a-z, digits and all characters beyond ASCII
BUCKETS = 10_000
_ROWS = 33  # bits that Spark leaves for the row within its partition in an increasing id


def splitter():
    """An untrained pre-tokeniser that keeps words alone, each with its place in the text."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), "removed", invert=True)


def feature_buckets(text: str, split, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """The number of words in ``text``, and the bucket of every run of 1 to ``longest`` words.

    The letters A-Z count as a-z. The words of a run are joined by one space, whatever lies
    between them, and the bucket is the CRC-32 of the run's UTF-8 bytes modulo ``buckets``.
    """
    text = text.encode().lower().decode()
    places = [place for _, place in split.pre_tokenize_str(text)]
    found = []
    for size in range(1, longest + 1):
        for window in zip(*(places[k:] for k in range(size))):
            run = " ".join([text[start:end] for start, end in window])
            found.append(zlib.crc32(run.encode()) % buckets)
    return len(places), found


def hashed(texts: DataFrame, id_col: str | None, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_words, features): the buckets of each whole text as little-endian integers.

    A null text has none. ``id`` is null if no column is named.
    """
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for part in (p for b in batches for p in text_slices(b, "text")):
            found = [feature_buckets(t or "", split, longest, buckets) for t in part.column("text").to_pylist()]
            features = pa.array([np.array(f, dtype=kind).tobytes() for _, f in found], pa.binary())
            yield pa.record_batch([part.column("id"), pa.array([n for n, _ in found], pa.int64()), features], names=["id", "n_words", "features"])

    ids = F.col(id_col) if id_col else F.lit(None)
    rows = texts.select(ids.cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, features binary")


def _joined(features: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows one after another, and where each row begins."""
    width = 2 if buckets <= 1 << 16 else 4
    offsets = np.frombuffer(features.buffers()[1], dtype=np.int32)[features.offset : features.offset + len(features) + 1]
    data = features.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(f"<u{width}"), (offsets - offsets[0]) // width


def histogram(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows lie in each bucket: counted in each task, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0), buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to corpus, with one feature added to each bucket of both,
    in thousandths and rounded down."""
    n, corpus_all, target_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = [(t + 1.0) * (corpus_all + n) / ((s + 1.0) * (target_all + n)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weighted(features: DataFrame, bucket_gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight): the sum of gains over all features of each row."""
    buckets = len(bucket_gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, begins = _joined(batch.column("features"), buckets)
            sums = np.concatenate([[0], np.cumsum(bucket_gains[found])])
            columns = [*batch.columns[:2], pa.array(np.diff(begins).astype(np.int64)), pa.array(sums[begins[1:]] - sums[begins[:-1]])]
            yield pa.record_batch(columns, names=["id", "n_words", "n_features", "weight"])

    return features.select("id", "n_words", "features").mapInArrow(run, "id long, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, each row's number from 1 in the given order of the whole table.

    Rows are sorted in ranges, numbered within each, and shifted by the sizes of the ranges before,
    so that no task holds more than one range.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", _ROWS)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    shifts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    place = F.col("place").bitwiseAND((1 << _ROWS) - 1) + F.col("before") + 1
    return placed.withColumn("part", part).join(shifts, "part").withColumn("place", place).drop("part", "before")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    longest: int = 1,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, rounded down.

    Returns one row per document: (id_col, n_features, weight, score, rank). rank numbers the drawn
    ones by falling score, ties to the smaller id; the others have none. A null text has no
    features and weight 0. The same ``seed`` and id give the same noise in every run. Repeated ids
    are scored and drawn row by row. If the target has no text, only the corpus decides.
    """
    features = stored(hashed(documents, id_col, text_col, longest, buckets), "features")
    wanted = histogram(hashed(target, None, text_col, longest, buckets), buckets)
    scored = weighted(features, gains(histogram(features, buckets), wanted))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    usable = F.col("n_words") >= min_words
    placed = numbered(scored.withColumn("score", F.col("weight") + noise).withColumn("usable", usable), F.desc("usable"), F.desc("score"), F.asc("id"))
    drawn = placed.where("usable").count() * percent // 100
    rank = F.when(F.col("usable") & (F.col("place") <= drawn), F.col("place"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
