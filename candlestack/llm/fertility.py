"""Quality rules: repetition, and how well public vocabularies fit a text.

Ordinary text of a language needs much the same number of tokens per character everywhere. Text
full of symbols, broken encodings or noise needs more tokens, falls back to bytes, or repeats few
tokens. The usual range of each measure is learned for every language and text length from all
documents, and a document outside of it is rejected.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.bytebpe import PATTERN, read_ranks
from candlestack.llm.storage import stored
from candlestack.llm.words import BLANK, mix, text_slices

SYMBOLS = b"#*$%&|<>"
WINDOW = 5  # words that must recur together to count as repeated
MEMORY = 400_000  # words remembered before starting anew
LONG = 64  # bytes of the longest word remembered
# The measures with a usual range, whether too little or too much is suspicious, and how far
# from the quartile, at least, a value must lie: as a share of the median, or absolutely.
RANGES = {
    "chars_per_piece": ("low", 0.05, 0.0),
    "chars_per_byte_token": ("low", 0.05, 0.0),
    "entropy": ("low", 0.05, 0.0),
    "fallback_share": ("high", 0.0, 0.02),
}
SPREAD = 2.0  # quartile distances beyond a quartile that are still usual
FEWEST = 20  # different documents that a range needs
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_pieces long"
MEASURES += ", chars_per_piece double, chars_per_byte_token double, entropy double, fallback_share double"


def repeated_words(words: np.ndarray, owner: np.ndarray, texts: int, window: int = WINDOW) -> np.ndarray:
    """For each text, how many words lie in runs of ``window`` words that it has twice or more, the
    first included. ``words`` are numbers, and ``owner`` says which text each one is in."""
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(texts, np.int64)
    runs = owner[:n].astype(np.uint64)
    for k in range(window):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n].astype(np.uint64) + np.uint64(1))
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
    _, which, counts = np.unique(runs[inside], return_inverse=True, return_counts=True)
    again = inside[counts[which] > 1]
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + window, minlength=len(words) + 1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=texts)


def repeated_lines(data: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    seen, again = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return again


class WordTokens:
    """Encodes words, each behind a space, by a vocabulary of pieces with byte fallback and by a
    byte-level one. Each distinct word is encoded once, as long as it is remembered."""

    def __init__(self, piece_file: str, rank_file: str):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        ranks = {token: rank for rank, token in enumerate(read_ranks(rank_file))}
        self.byte_level = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, tuple[array, int]] = {}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all words in a row, where each word's begin, and its number of byte-level
        tokens. Only short words are remembered, so that the memory used stays bounded."""
        if len(self.known) + len(words) > MEMORY:
            self.known = {}
        found = dict.fromkeys(words)
        new = [word for word in words if word not in self.known]
        plain = [word.decode() for word in new]
        for word, text, ids in zip(new, plain, self.pieces.encode(plain, num_threads=1)):
            found[word] = array("i", ids), len(self.byte_level.encode_ordinary(" " + text))
        both = [found[word] or self.known[word] for word in words]
        self.known |= {word: found[word] for word in new if len(word) <= LONG}
        begins = np.cumsum([0, *(len(ids) for ids, _ in both)])
        return np.frombuffer(b"".join(ids for ids, _ in both), dtype=np.int32), begins, np.array([n for _, n in both], dtype=np.int64)


@lru_cache(maxsize=1)
def word_tokens(piece_file: str, rank_file: str) -> WordTokens:
    """The encoder of two vocabularies; tasks of one Python process share it."""
    return WordTokens(piece_file, rank_file)


def token_measures(words: np.ndarray, owner: np.ndarray, texts: int, encoded, is_byte: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text: its number of pieces and of byte-level tokens, the entropy of its pieces in
    bits, and how many of them are bytes. ``encoded`` is what `WordTokens.encode` gives."""
    pieces, begins, byte_tokens = encoded
    sizes = np.diff(begins)[words]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins[words], sizes)
    piece, owns = pieces[place], np.repeat(owner, sizes)
    total = np.bincount(owns, minlength=texts)
    kinds, counts = np.unique(owns * np.int64(len(is_byte)) + piece, return_counts=True)
    spread = np.bincount(kinds // len(is_byte), weights=counts * np.log2(counts), minlength=texts)
    some = np.maximum(total, 1)
    entropy = np.maximum(np.log2(some) - spread / some, 0)
    level = np.bincount(owner, weights=byte_tokens[words], minlength=texts).astype(np.int64)
    return total, level, entropy, np.bincount(owns[is_byte[piece]], minlength=texts)


def measure(documents: DataFrame, piece_file: str, rank_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang, and the measures) of each whole text; words end at ASCII white space.

    A null text has no words. The shares are null where a text has no tokens. A null language is
    ``und``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(piece_file, rank_file)
        unseen, marks = bytes(np.flatnonzero(BLANK).tolist()) + bytes(range(128, 192)), bytes(set(range(256)) - set(SYMBOLS))
        for part in (p for b in batches for p in text_slices(b, "text")):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            split = [text.split() for text in texts]
            n_words = np.array(list(map(len, split)), dtype=np.int64)
            owner = np.repeat(np.arange(len(texts)), n_words)
            coded = pa.array(list(chain.from_iterable(split)), pa.large_binary()).dictionary_encode()
            words = coded.indices.to_numpy()
            encoded = tokens.encode(coded.dictionary.to_pylist())
            total, level, entropy, fallback = token_measures(words, owner, len(texts), encoded, tokens.is_byte)
            # Code points are the bytes that don't continue a character; blanks aren't part of words.
            chars = np.array([len(t.translate(None, unseen)) for t in texts], dtype=np.int64)
            counts = [n_words, chars, [len(t.translate(None, marks)) for t in texts], list(map(repeated_lines, texts))]
            counts += [repeated_words(words, owner, len(texts)), total]
            none = total == 0
            shares = [chars / np.maximum(total, 1), chars / np.maximum(level, 1), entropy, fallback / np.maximum(total, 1)]
            columns = [pa.array(c, pa.int64()) for c in counts] + [pa.array(c, pa.float64(), mask=none) for c in shares]
            yield pa.record_batch([part.column("id"), part.column("lang"), *columns], names=names)

    schema = f"id long, lang string, {MEASURES}"
    names = [field.split()[0] for field in schema.split(", ")]
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = documents.select(F.col(id_col).cast("long").alias("id"), lang.alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema)


def usual_ranges(measured: DataFrame) -> DataFrame:
    """The furthest usual value of each measure, as ``end_`` and its name, for each language and
    ``size`` (the power of two below the number of characters), and with a null size for all of a
    language.

    Documents that agree in every measure count once, so copies don't narrow a range.
    """
    different = measured.where("size is not null").select("lang", "size", "n_pieces", *RANGES).distinct()
    quartiles = [F.percentile_approx(name, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(name) for name in RANGES]
    ends = []
    for name, (side, share, least) in RANGES.items():
        low, middle, high = (F.col(name)[i] for i in range(3))
        reach = F.greatest((high - low) * SPREAD, middle * share, F.lit(least))
        ends.append((low - reach if side == "low" else high + reach).alias(f"end_{name}"))
    ranges = different.rollup("lang", "size").agg(F.count("*").alias("different"), *quartiles)
    return ranges.where((F.col("different") >= FEWEST) & F.col("lang").isNotNull()).select("lang", "size", *ends)


def judge(documents: DataFrame, piece_file: str, rank_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Decide for each document whether to keep it; returns its measures, base_failed and kept.

    base_failed: fewer than 10 words, or more than 20 % of them repeated. Of the others, those
    outside a usual range of their language and length are dropped. A length with fewer than 20
    different documents uses the ranges of its whole language, and a language with fewer drops none.
    Ranges assume that at least three of four documents of a length are ordinary.
    """
    size = F.floor(F.log2(F.when(F.col("n_pieces") > 0, F.greatest("word_chars", F.lit(1)))))
    measured = stored(measure(documents, piece_file, rank_file, id_col, text_col, lang_col).withColumn("size", size), "fertility")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ranges = stored(usual_ranges(measured), "ranges")
    whole = ranges.where("size is null").select("lang", *(F.col(f"end_{name}").alias(f"whole_{name}") for name in RANGES))
    judged = measured.join(ranges.where("size is not null"), ["lang", "size"], "left").join(whole, "lang", "left")
    unusual = F.lit(False)
    for name, (side, _, _) in RANGES.items():
        end = F.coalesce(f"end_{name}", f"whole_{name}")
        unusual |= F.coalesce(F.col(name) < end if side == "low" else F.col(name) > end, F.lit(False))
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return judged.select(F.col("id").alias(id_col), *names[:5], failed.alias("base_failed"), (~failed & ~unusual).alias("kept"), *names[5:])
