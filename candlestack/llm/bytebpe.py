"""Byte-level BPE: texts to token ids and character offsets, and back.

Ids travel as binary columns of little-endian unsigned 32-bit integers. A token may end within a
character; offsets then cover the whole character, and decoding joins bytes before it reads text.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from candlestack.llm.wordids import WordEncoder, byte_characters
from candlestack.llm.words import text_slices

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GAP_AT_EDGE = re.compile(r"^ |\s | \s| $")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


@lru_cache(maxsize=1)
def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, one per line as base64 and rank, in order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def tokenizer(tokens: list[bytes]):
    """A tokenizer that joins, again and again, the two neighbours whose union ranks lowest.

    Any two tokens that make up a third one may be joined, so each way to cut a token is a merge.
    Texts are split before white space and between letters, digits and other characters.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    names = ["".join(letters[b] for b in token) for token in tokens]
    known = dict(zip(names, range(len(names))))
    merges = [(name[:i], name[i:]) for name in names for i in range(1, len(name)) if name[:i] in known and name[i:] in known]
    made = Tokenizer(models.BPE(vocab=known, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made


@lru_cache(maxsize=1)
def word_encoder(rank_file: str) -> WordEncoder:
    """The encoder of a rank file; tasks of one Python process share it."""
    return WordEncoder(tokenizer(read_ranks(rank_file)), PATTERN)


def words_of(text: str) -> list[str]:
    """Cut a text before single spaces between words, where the split pattern always cuts."""
    if _GAP_AT_EDGE.search(text):
        return _BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


def character_offsets(text: str, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first character of each token and the end after its last, also where it holds only part
    of a character. ``sizes`` has the bytes of each token of the vocabulary."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(sizes[ids])
    return character[ends - sizes[ids]], character[ends - 1] + 1


def encode(texts: DataFrame, rank_file: str, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``ids`` to each whole text and, if asked, ``starts`` and ``ends``: character offsets.

    A null or empty text has no ids. Nothing in a text counts as a special token. Columns of
    ``texts`` with these names are replaced.
    """
    added = ["ids", "starts", "ends"] if offsets else ["ids"]
    columns = [c for c in texts.columns if c not in added]
    schema = texts.select(columns).schema.add("ids", "binary")
    for name in added[1:]:
        schema = schema.add(name, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = word_encoder(rank_file), np.array(list(map(len, read_ranks(rank_file))))
        for part in (p for b in batches for p in text_slices(b, text_col)):
            plain = [t or "" for t in part.column(text_col).to_pylist()]
            ids = encoder.encode(list(map(words_of, plain)))
            arrays = [pa.array(ids, pa.binary())]
            if offsets:
                both = [character_offsets(t, np.frombuffer(i, dtype="<u4"), sizes) if i else ([], []) for t, i in zip(plain, ids)]
                arrays += [pa.array([b[k] for b in both], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.record_batch([*part.columns, *arrays], names=schema.names)

    return texts.select(columns).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for; null ids give no bytes."""
    columns = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(columns).schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(rank_file)
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(columns).mapInArrow(run, schema)
