"""Pack tokenised documents into sequences of a fixed length, with few sequences and no truncation.

Documents are dealt over partitions and packed by best-fit decreasing. Dual feasible functions
bound the number of sequences from below; a partition that meets its bound can't be improved. The
others give back every sequence that isn't full, exchange those pieces, and pack again.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.groups import map_groups
from candlestack.llm.storage import stored
from candlestack.llm.wordids import WordEncoder
from candlestack.llm.words import text_slices

LENGTH = 2048
PARTITION = 20_000  # pieces packed together
ROUNDS = 4


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder for tokenizers that lower-case texts, drop white space, and split words into runs of
    letters, single digits and runs of other characters. Tasks of one Python process share it."""
    from tokenizers import Tokenizer

    runs = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    return WordEncoder(Tokenizer.from_file(tokenizer_file), runs, lower=True)


def pieces(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Encode each whole text, end it with ``end_id``, and cut what is longer than ``length``.

    Returns (id_col, piece, start, length, ids_crc32): ids_crc32 is the checksum of the piece's ids
    as little-endian 32-bit integers. A null or empty text is one piece with the end alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for part in (p for b in batches for p in text_slices(b, "text")):
            rows = []
            words = [(t or "").replace("\n", " ").split(" ") for t in part.column("text").to_pylist()]
            for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(words)):
                ids += end
                for i, start in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[start : start + 4 * length]
                    rows.append((doc, i, start // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "piece", "start", "length", "ids_crc32"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "id long, piece long, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For each limit a, the dual feasible function counts pieces longer than capacity - a as full
    sequences and drops those shorter than a.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    a = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - a + 1]
    middle = tokens[capacity - a + 1] - tokens[a]
    return int(np.max(large - (-middle // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place each piece, longest first, in the sequence that it fills best.

    Returns the sequence and the offset of each piece, and the number of sequences.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while a sequence with g free places is open
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            into = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, into = capacity, used
            used += 1
        sequence[i], offset[i] = into, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(into)
            gaps |= 1 << (gap - size)
    return sequence, offset, used


def _packed(capacity: int, last: bool):
    def work(part: pa.Table) -> pa.RecordBatch:
        lengths = part.column("length").to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        certified = last or used == least_sequences(lengths, capacity)
        settled = certified | (np.bincount(sequence, weights=lengths)[sequence] == capacity)
        return pa.record_batch(
            [*(part.column(c).combine_chunks() for c in ("id", "piece", "length", "part")), pa.array(sequence), pa.array(offset), pa.array(settled)],
            names=["id", "piece", "length", "part", "sequence", "offset", "settled"],
        )

    return work


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    The pieces of a sequence follow each other without gaps from offset 0. Every row is placed once,
    also if its id is null or occurs in other rows. A piece of full length is a sequence of its own.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    left = pieces.where(F.col("length") < length).select(F.col("_row").alias("id"), "piece", "length")
    rows = left.count()
    done = None
    for turn in range(ROUNDS):
        parts = -(-rows // PARTITION) or 1
        dealt = left.withColumn("part", F.pmod(F.xxhash64("id", "piece", F.lit(turn)), F.lit(parts)))
        last = turn == ROUNDS - 1 or parts == 1
        placed = map_groups(dealt, "part", _packed(length, last), "id long, piece long, length long, part long, sequence long, offset long, settled boolean")
        placed = stored(placed, "placed")
        number = F.lit(turn + 1) * F.lit(1 << 56) + F.col("part") * F.lit(1 << 20) + F.col("sequence")
        settled = placed.where("settled").select(F.col("id").alias("_row"), number.alias("sequence_id"), "offset")
        done = settled if done is None else done.union(settled)
        left = placed.where("not settled").select("id", "piece", "length")
        rows = 0 if last else left.count()
        if not rows:
            break
    alone = pieces.where(F.col("length") == length).select(columns).withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return pieces.where(F.col("length") < length).join(done, "_row").select(alone.columns).union(alone)
