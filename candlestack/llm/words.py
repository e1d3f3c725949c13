"""Words and shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13; the letters A-Z
count as a-z. Hashes depend only on the word's bytes, so they agree between executors and runs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18  # bytes hashed at a time, so that the arrays stay in the processor's cache
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, PIECE + 1), _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one entry more than texts).

    A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes between texts or, in a long text, after a blank; a longer word stays whole."""
    start, end = 0, len(data)
    while start < end:
        stop = min(start + PIECE, end)
        if stop < end:
            blanks = np.flatnonzero(BLANK[data[start:stop]])
            after_text = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            cut = max(after_text, start + blanks[-1] + 1 if len(blanks) else 0)
            if cut <= start:
                text_end = offsets[np.searchsorted(offsets, start, side="right")]
                blanks = np.flatnonzero(BLANK[data[stop:text_end]])
                cut = stop + blanks[0] + 1 if len(blanks) else text_end
            stop = cut
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, byte range of each word, where each text's words begin).

    Byte ranges are (start, end) rows that count from the first text's first byte.
    """
    data, offsets = text_buffers(texts)
    hashes, ranges = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
    for a, b in _pieces(data, offsets):
        piece = data[a:b]
        word = ~BLANK[piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = offsets[np.searchsorted(offsets, a, side="right") : np.searchsorted(offsets, b)] - a
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _power("up", len(piece)), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _power("down", len(piece))[starts]))
        ranges.append(np.stack([starts, ends], axis=1) + a)
    ranges = np.concatenate(ranges)
    return np.concatenate(hashes), ranges, np.searchsorted(ranges[:, 0], offsets)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int, short_whole: bool = True):
    """(hash of each run of ``size`` words within a text, where each text's shingles begin).

    A text with fewer words gives its whole sequence as one shingle if ``short_whole``, else none.
    """
    lengths = np.diff(begins)
    n = max(len(words) - size + 1, 0)
    rolled = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled * _U(_BASE) + words[k : k + n])
    inside = np.arange(n) + size <= np.repeat(begins[1:], lengths)[:n]

    counts = np.maximum(lengths - size + 1, 0)
    short = np.flatnonzero((lengths > 0) & (lengths < size) & short_whole)
    counts[short] = 1
    out_begins = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_begins[-1], dtype=np.uint64)
    full = np.ones(len(out), dtype=bool)
    full[out_begins[short]] = False
    out[full] = rolled[inside]
    for i in short:
        whole = np.full(1, lengths[i], dtype=np.uint64)
        for word in words[begins[i] : begins[i + 1]]:
            whole = mix(whole * _U(_BASE) + word)
        out[out_begins[i]] = whole[0]
    return out, out_begins


def text_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    lengths = np.diff(text_buffers(batch.column(column))[1])
    owner = (np.cumsum(lengths) - lengths) // size
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)
