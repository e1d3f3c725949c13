"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes; the strongest response of
each filter in a window feeds a softmax over the languages. Training and prediction are numpy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.words import text_buffers, text_slices

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
UNKNOWN = "und"


def _codes() -> np.ndarray:
    """Letters without case, and every byte of non-ASCII letters; all else is a gap (0)."""
    codes = np.zeros(256, dtype=np.uint8)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


CODES = _codes()


@dataclass
class Network:
    """Weights: one table per width, indexed by (place in the filter, byte code, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray, places: bool = False):
        """The strongest response of each filter in each window and, if asked, where it lies."""
        best, where = [], []
        for table in self.filters:
            n = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :n], axis=0)
            for k in range(1, len(table)):
                response += table[k].take(windows[:, k : k + n], axis=0)
            if places:
                where.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        features = np.tanh(np.concatenate(best, axis=1) + self.bias)
        return (features, where) if places else features

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cut each whole text into windows of byte codes, the last one padded with gaps.

    Returns the windows and the text that each belongs to.
    """
    data, offsets = text_buffers(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    windows = np.zeros(int(counts.sum()) * WINDOW, dtype=np.uint8)
    shift = np.repeat(first * WINDOW - offsets[:-1], lengths)
    windows[np.arange(len(data)) + shift] = CODES[data]
    return windows.reshape(-1, WINDOW), owner


def train(windows: np.ndarray, languages: np.ndarray, epochs: int = 8, rate: float = 0.05, seed: int = 1) -> Network:
    """Fit the network by stochastic gradient descent with AdaGrad steps."""
    names, target = np.unique(languages, return_inverse=True)
    random = np.random.default_rng(seed)
    net = Network(
        [str(n) for n in names],
        [random.normal(0, 0.3, (w, int(CODES.max()) + 1, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, -1, dtype=np.float32),
        random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    weights = [*net.filters, net.bias, net.output, net.output_bias]
    seen = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for part in (order[i : i + 64] for i in range(0, len(order), 64)):
            features, where = net.pooled(windows[part], places=True)
            error = net.probabilities(features)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = (error @ net.output.T) * (1 - features**2)
            slopes = [np.zeros_like(f) for f in net.filters]
            for i, (slope, places) in enumerate(zip(slopes, where)):
                mine = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(slope)):
                    code = np.take_along_axis(windows[part], places + k, axis=1)
                    np.add.at(slope[k], (code, np.arange(FILTERS)[None, :]), mine)
            slopes += [back.sum(axis=0), features.T @ error, error.sum(axis=0)]
            for weight, total, slope in zip(weights, seen, slopes):
                total += slope**2
                weight -= rate * slope / np.sqrt(total)
    return net


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 3000) -> Network | None:
    """Train on at most ``sample`` texts, those with the smallest hash of their id, and on at most
    four windows of each, spread over the text. Rows without text or language are left out; None
    if no row is left."""
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    usable = usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, "text")):
            windows, owner = windows_of(part.column("text"))
            size = np.bincount(owner, minlength=part.num_rows)
            rank = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
            keep = np.flatnonzero((rank * 4 % np.maximum(size[owner], 4) < 4) & windows.any(axis=1))
            yield pa.record_batch(
                [pa.array([windows[i].tobytes() for i in keep], pa.binary()), part.column("lang").take(pa.array(owner[keep]))],
                names=["window", "lang"],
            )

    rows = usable.join(chosen, "id").select("text", "lang").mapInArrow(cut, "window binary, lang string").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["window", "lang"])
    windows = np.frombuffer(b"".join(rows["window"]), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, rows["lang"].to_numpy(dtype=str))


def identify(documents: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (the mean probability of that language over all windows of the text).

    A text that is null or has no letter gets ``und`` with score 0, and so does every text if there
    is no network. Columns of ``documents`` with these names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    schema = documents.select(columns).schema.add("lang_pred", "string").add("score", "double")
    text_at = columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, text_col)):
            predicted, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            if network is not None:
                windows, owner = windows_of(part.column(text_at))
                shares = np.zeros((part.num_rows, len(network.languages)))
                weight = (windows > 0).sum(axis=1)
                for i in range(0, len(windows), 64):
                    some = slice(i, i + 64)
                    np.add.at(shares, owner[some], network.probabilities(network.pooled(windows[some])) * weight[some, None])
                total = np.bincount(owner, weights=weight, minlength=part.num_rows)
                best = shares.argmax(axis=1)
                for i in np.flatnonzero(total):
                    if _has_letter(part.column(text_at)[int(i)].as_py()):
                        predicted[i] = network.languages[best[i]]
                        score[i] = min(1.0, shares[i, best[i]] / total[i])
            yield pa.record_batch([*part.columns, pa.array(predicted, pa.string()), pa.array(score)], names=schema.names)

    return documents.select(columns).mapInArrow(predict, schema)


def least_usual_score(identified: DataFrame, lang_col: str = "lang") -> float:
    """Half of the score that all but one in a thousand texts in a known language reach.

    It is taken from all labelled texts of ``identified``, rows of ``identify``, that the network puts
    right. Scores count to four decimals, so few distinct ones meet. 0 if there are none.
    """
    right = identified.where(F.col("lang_pred") == F.col(lang_col))
    scores = right.groupBy(F.round("score", 4).alias("score")).agg(F.count("*").alias("texts"))
    return (scores.agg(F.percentile("score", 0.001, F.col("texts"))).first()[0] or 0.0) / 2


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
