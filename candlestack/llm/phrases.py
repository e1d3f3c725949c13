"""Collocations: phrases whose words stand together more often than apart, mined by sampling.

A sample of the documents proposes frequent phrases. One pass over all documents counts these
exactly, and with them their negative border: every phrase whose parts were all proposed. Only a
phrase with a part that is frequent but wasn't proposed can be missing then, so such parts are
added and further passes count what they open up, until nothing is added.

Which phrases are proposed travels to the tasks as a bitmap of fixed size. Two phrases that share a
bit only cause more counting: results don't depend on the sample or the bitmap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.bitmaps import bitmaps, contains
from candlestack.llm.storage import stored
from candlestack.llm.words import mix, text_buffers, text_slices, word_hashes

BITS = 1 << 25  # of the bitmap for phrases of one length
SAMPLE = 1 / 16  # of the documents
PROPOSED = 2  # occurrences in the sample that propose a phrase
SLICE = 1 << 20  # bytes of text counted together; a task needs about 50 bytes of memory for each
_BASE = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "words int, first long, rest long, lang string, word string, n long"


def _letters() -> bytes:
    """A byte table: A-Z become a-z, and every character that ends a piece becomes a line end."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for end in b".,;:!?\x0b\x0c\r":
        table[end] = 10
    return bytes(table)


_TABLE = np.frombuffer(_letters(), dtype=np.uint8)


def phrase_keys(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of itself without its last word and without its first one."""
    return mix(first * _BASE + rest)


def _sequence(texts: pa.Array, groups: np.ndarray):
    """(key of each word with its group, word bytes, byte ranges, whether the next word of the same
    piece follows, text of each word)."""
    data, offsets = text_buffers(texts)
    data = _TABLE[data]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    words, ranges, begins = word_hashes(plain)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    piece = np.append(0, np.cumsum(data == 10))[ranges[:, 0]] if len(data) else np.zeros(0, np.int64)
    follows = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
    return mix(words ^ groups[owner]), data, ranges, follows, owner


def _slices(data: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as strings."""
    sizes = ranges[:, 1] - ranges[:, 0]
    offsets = np.append(0, np.cumsum(sizes))
    taken = data[np.arange(offsets[-1]) + np.repeat(ranges[:, 0] - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def _has(bitmap: bytes | None, keys: np.ndarray) -> np.ndarray:
    return np.ones(len(keys), dtype=bool) if bitmap is None else contains(bitmap, keys)


def counted(documents: DataFrame, longest: int, proposed: list[bytes | None], before: list[bytes | None] | None) -> DataFrame:
    """Count phrases of up to ``longest`` words whose parts are all in the bitmaps ``proposed`` (by
    length; None holds everything), but not all in ``before``: those were counted already.

    ``documents`` has text, lang, and a number for each language. Returns one row per phrase:
    words, the keys of its ``first`` words and its ``rest``, and n. Single words come with lang and
    word, their key being ``first``; a row with 0 words holds the number of words of a language.
    """
    shared = documents.sparkSession.sparkContext.broadcast((proposed, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, before = shared.value
        for part in (p for b in batches for p in text_slices(b, "text", SLICE)):
            groups = part.column("number").to_numpy().view(np.uint64)
            words, data, ranges, follows, owner = _sequence(part.column("text"), groups)
            langs = part.column("lang")
            if before is None:
                keys, at, n = np.unique(words, return_index=True, return_counts=True)
                yield _rows(1, keys, np.zeros(len(keys), np.uint64), n, langs.take(pa.array(owner[at])), _slices(data, ranges[at]))
                _, at, which = np.unique(groups, return_index=True, return_inverse=True)
                sizes = np.bincount(which[owner], minlength=len(at))
                nothing = np.zeros(len(at), np.uint64)
                yield _rows(0, nothing, nothing, sizes, langs.take(pa.array(at)))
            keys, places = words, np.arange(len(words))
            for size in range(2, longest + 1):
                # A phrase goes on where the one after it begins at the next word of the same piece.
                on = np.flatnonzero((np.diff(places) == 1) & follows[places[:-1]])
                first, rest, places = keys[on], keys[on + 1], places[on]
                keys = phrase_keys(first, rest)
                wanted = _has(proposed[size - 2], first) & _has(proposed[size - 2], rest)
                if before is not None:
                    wanted &= ~(_has(before[size - 2], first) & _has(before[size - 2], rest))
                some = np.flatnonzero(wanted)
                _, at, n = np.unique(keys[some], return_index=True, return_counts=True)
                yield _rows(size, first[some[at]], rest[some[at]], n)

    rows = documents.mapInArrow(run, COUNTS)
    return rows.groupBy("words", "first", "rest", "lang", "word").agg(F.sum("n").alias("n"))


def _rows(size: int, first: np.ndarray, rest: np.ndarray, n: np.ndarray, langs: pa.Array | None = None, words: pa.Array | None = None) -> pa.RecordBatch:
    nulls = pa.nulls(len(n), pa.string())
    columns = [pa.array(np.full(len(n), size, np.int32)), pa.array(first.view(np.int64)), pa.array(rest.view(np.int64))]
    columns += [nulls if langs is None else langs, nulls if words is None else words, pa.array(n.astype(np.int64))]
    return pa.record_batch(columns, names=["words", "first", "rest", "lang", "word", "n"])


def keyed(counts: DataFrame) -> DataFrame:
    """Add ``key``, by which longer phrases name this one as a part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, rest = (batch.column(c).to_numpy() for c in ("words", "first", "rest"))
            keys = np.where(size > 1, phrase_keys(first.view(np.uint64), rest.view(np.uint64)).view(np.int64), first)
            yield pa.record_batch([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "key"])

    return counts.mapInArrow(run, f"{COUNTS}, key long")


def _proposals(phrases: DataFrame, longest: int) -> list[bytes]:
    """One bitmap of the keys for each length below ``longest``."""
    parts = phrases.where(F.col("words").between(1, longest - 1)).select((F.col("words") - 1).alias("part"), "key")
    return bitmaps(parts, longest - 1, BITS)


def frequent_phrases(documents: DataFrame, longest: int = 3, minimum: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that a language has ``minimum`` times.

    Returns the columns of `counted` and ``key``; the rows with 0 words have each language's size.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = documents.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("number"))
    sample = counted(texts.sample(SAMPLE, seed=1), longest - 1, [None] * longest, None)
    proposed = _proposals(keyed(sample.where(F.col("n") >= PROPOSED)), longest)
    before, found = None, None
    while True:
        counts = keyed(counted(texts, longest, proposed, before).where((F.col("words") == 0) | (F.col("n") >= minimum)))
        passed = stored(counts, "phrases")
        found = passed if found is None else found.union(passed)
        grown = [_union(a, b) for a, b in zip(proposed, _proposals(passed, longest))]
        if grown == proposed:
            return found
        before, proposed = proposed, grown


def _union(a: bytes, b: bytes) -> bytes:
    return (np.frombuffer(a, dtype=np.uint8) | np.frombuffer(b, dtype=np.uint8)).tobytes()


def collocations(
    documents: DataFrame, longest: int = 3, minimum: int = 10, top: int = 2000, cover: int = 50, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    Words end at spaces and tabs, phrases at line ends and the characters .,;:!? as well; A-Z count
    as a-z. A phrase that occurs a times is cut where 1,000,000 a * a / (l * r), rounded down, is
    lowest, l and r being the occurrences of both sides; that is its score. A phrase goes if a longer
    one around it has ``cover`` % of its occurrences. Ties in the score go to the more frequent
    phrase, then by the UTF-8 bytes. Returns (lang, rank, phrase, a, l, r, n, score), n being the
    number of words in the language. Null texts are empty, a null language is ``und``, and repeated
    rows count each time.
    """
    counts = frequent_phrases(documents, longest, minimum, text_col, lang_col)
    sizes = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    no_counts = F.array().cast("array<long>")
    parts = counts.where("words = 1").select(
        "key", "lang", "n", F.col("word").alias("phrase"), F.col("word").alias("last"), no_counts.alias("lefts"), no_counts.alias("rights")
    )
    found = None
    for size in range(2, longest + 1):
        same = counts.where(F.col("words") == size).select("key", "first", "rest", "n")
        before = parts.select(F.col("key").alias("first"), "lang", "phrase", "lefts", F.col("n").alias("first_n"))
        after = parts.select(F.col("key").alias("rest"), "last", "rights", F.col("n").alias("rest_n"))
        parts = stored(
            same.join(before, "first")
            .join(after, "rest")
            .select(
                "key", "lang", "n", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
                F.concat("lefts", F.array("first_n")).alias("lefts"), F.concat(F.array("rest_n"), "rights").alias("rights"),
            ),
            "collocations",
        )
        # A phrase inside a longer one is also inside that one's first or last words.
        longer = counts.where(F.col("words") == size + 1) if size < longest else counts.limit(0)
        around = longer.select(F.explode(F.array("first", "rest")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("around"))
        kept = parts.join(around, "key", "left").where(F.coalesce(100 * F.col("around") < cover * F.col("n"), F.lit(True)))
        found = kept if found is None else found.union(kept)

    def exact(number):
        return number.cast("decimal(19,0)")

    def cut(left, place):
        right = F.col("rights")[place]
        square = exact(F.col("n")) * exact(F.col("n"))
        scaled = (square * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
        score = F.call_function("div", scaled, exact(left) * exact(right))
        return F.struct(score.cast("long").alias("score"), place.alias("place"), left.alias("l"), right.alias("r"))

    best = found.withColumn("cut", F.array_min(F.transform("lefts", cut)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )
