"""A class-based bigram language model whose word classes are found by exchange clustering.

The probability of a word is that of its class after the class before it, times that of the word
within its class. Frequent words are exchanged between classes until these predict best; then every
other word that occurs often enough joins the class where it gains most. The few words left form a
class of their own, which also keeps some probability for unknown words.

Counts and classes of all words stay in tables. Only frequent words, of which there can't be more
than a fixed number, are held by the driver and the tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.storage import discard, stored
from candlestack.llm.words import text_slices, word_hashes

CLASSES = 48
MINIMUM = 3  # words that occur this often get a class
EXCHANGED = 5e-5  # words with this share of all tokens, so at most 20,000, are exchanged in rounds
LOOKUP = 1e-6  # tasks hold the counts and classes of words with this share, so of at most a million
ROUNDS = 10
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
HELD = 1 << 22  # values a task gathers before it counts them and hands them on


@dataclass
class ClassModel:
    """``words`` (sorted hashes), ``counts`` and ``classes`` describe the frequent words; the table
    ``others`` (word, n, class) describes the rest. The last class is that of rare words.

    ``transition`` is log10 P(class | class before), ``class_tokens`` the tokens of each class, and
    ``unknown`` log10 P(unknown word | last class). Words of that class lose ``discount`` for it.
    """

    others: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    transition: np.ndarray
    class_tokens: np.ndarray
    discount: float
    unknown: float


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, an end after each text, and where each text begins."""
    words, _, begins = word_hashes(texts)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(begins))] = words
    return out, begins + np.arange(len(begins))


def _combined(batches: Iterator[pa.RecordBatch], items: Callable, combine: Callable) -> Iterator[pa.RecordBatch]:
    """Gather what ``items(texts)`` gives, and hand it on as ``combine`` counts it."""
    held, size = [], 0
    for part in (p for b in batches for p in text_slices(b, "text")):
        held.append(items(part.column("text")))
        size += held[-1].size
        if size >= HELD:
            yield combine(np.concatenate(held, axis=-1))
            held, size = [], 0
    if held:
        yield combine(np.concatenate(held, axis=-1))


def _counted(rows: DataFrame, items: Callable, name: str) -> DataFrame:
    """Count what ``items(texts)`` gives, first within each task."""

    def combine(values: np.ndarray) -> pa.RecordBatch:
        values, n = np.unique(values, return_counts=True)
        return pa.record_batch([pa.array(values.view(np.int64)), pa.array(n)], names=[name, "n"])

    counted = rows.mapInArrow(lambda batches: _combined(batches, items, combine), f"{name} long, n long")
    return counted.groupBy(name).agg(F.sum("n").alias("n"))


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted array ``known``, or its length if it isn't there."""
    at = np.searchsorted(known, words)
    found = at < len(known)
    found[found] = known[at[found]] == words[found]
    return np.where(found, at, len(known))


def exchange(pairs: DataFrame, words: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Assign ``words`` words to classes so that class bigrams predict best.

    ``pairs`` has pair (word before * (words + 1) + word) and n; the last word number stands for all
    words that keep a class of their own. Each round counts, over all pairs, which classes stand
    beside each word, and moves half of the words to the class where they gain most. Returns the
    class of each word and the counts of class pairs.
    """
    own = classes  # the class of the words that aren't clustered
    assigned = np.append(np.arange(words) % classes, own)
    for turn in range(rounds + 1):
        beside = _beside(pairs, assigned, words + 1, classes + 1)
        after, before = beside[0], beside[1]  # by word: classes after it, classes before it
        table = np.zeros((classes + 1, classes + 1))
        np.add.at(table, assigned, after)
        if turn == rounds:
            return assigned, table
        best = (np.hstack([before, after]) @ _gains(table)).argmax(axis=1)
        moves = (np.arange(words + 1) * 2654435761 >> 7) % 2 == turn % 2
        moves[words] = False
        assigned = np.where(moves, best, assigned)


def _gains(table: np.ndarray) -> np.ndarray:
    """What a word gains in each class (but the last) for each class before it, then after it."""
    smooth = table + 0.1
    size = smooth.sum(axis=1)
    follows = np.log(smooth / size[:, None])
    return np.vstack([follows, follows.T - np.log(size)])[:, :-1]


def _beside(pairs: DataFrame, assigned: np.ndarray, words: int, classes: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * words * classes, dtype=np.int64)
        for batch in batches:
            first, second = np.divmod(batch.column("pair").to_numpy(), words)
            n = batch.column("n").to_numpy()
            np.add.at(total, first * classes + assigned[second], n)
            np.add.at(total, (words + second) * classes + assigned[first], n)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["cell", "n"])

    cells = pairs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(2 * words * classes)
    total[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"].to_numpy(dtype=np.float64)
    return total.reshape(2, words, classes)


def _join_classes(texts: DataFrame, known: np.ndarray, assigned: np.ndarray, table: np.ndarray) -> DataFrame:
    """Give each word that isn't ``known`` the class where it gains most: (word, n, class).

    What counts is the classes of the known words beside it. Words below ``MINIMUM`` get the last.
    """
    size, gains = len(table), _gains(table)

    def beside(column: pa.Array) -> np.ndarray:
        sequence = np.append(END, _sequence(column)[0])
        place = _places(sequence, known)
        own = assigned[place]
        at = np.flatnonzero(place[:-1] == len(known))  # never the last one, which is an end
        return np.stack([sequence[at].view(np.int64), own[at - 1] * size + own[at + 1]])

    def combine(values: np.ndarray) -> pa.RecordBatch:
        words, place = np.unique(values[0], return_inverse=True)
        cells, n = np.unique(place * size**2 + values[1], return_counts=True)
        return pa.record_batch([pa.array(words[cells // size**2]), pa.array(cells % size**2), pa.array(n)], names=["word", "beside", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cells")
            begins = np.append(0, np.cumsum(cells.value_lengths().to_numpy()))[:-1]
            pair, n = (cells.flatten().field(k).to_numpy() for k in (0, 1))
            count = np.add.reduceat(n, begins)
            best = np.add.reduceat((gains[pair // size] + gains[size + pair % size]) * n[:, None], begins).argmax(axis=1)
            best[count < MINIMUM] = size - 1
            yield pa.record_batch([batch.column("word"), pa.array(count), pa.array(best)], names=["word", "n", "class"])

    counted = texts.mapInArrow(lambda batches: _combined(batches, beside, combine), "word long, beside long, n long")
    # One exchange serves both steps; a word has at most one cell for each pair of classes.
    cells = counted.repartition("word").groupBy("word", "beside").agg(F.sum("n").alias("n"))
    return cells.groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("cells")).mapInArrow(choose, "word long, n long, class long")


@dataclass
class Read:
    """Texts as words, with the classes of those in the arrays at hand; -1 stands for any other."""

    sequence: np.ndarray
    begins: np.ndarray
    place: np.ndarray
    own: np.ndarray
    before: np.ndarray

    @classmethod
    def texts(cls, texts: pa.Array, words: np.ndarray, classes: np.ndarray, last: int) -> "Read":
        sequence, begins = _sequence(texts)
        place = _places(sequence, words)
        own = classes[place]
        end = classes[_places(np.array([END]), words)][0]
        before = np.append(end, own[:-1])
        before[begins[:-1]] = end if end >= 0 else last
        return cls(sequence, begins, place, own, before)

    def other_words(self) -> tuple[np.ndarray, list[pa.Array]]:
        """The places of the words to look up, and as columns: word, class before, class after."""
        at = np.flatnonzero(self.own < 0)
        after = np.append(self.own[1:], -1)
        after[self.begins[1:] - 1] = -1
        sides = [pa.array(side[at], mask=side[at] < 0) for side in (self.before, after)]
        return at, [pa.array(self.sequence[at].view(np.int64)), *sides]

    def other_pairs(self) -> tuple[np.ndarray, list[pa.Array]]:
        """The places of words to look up that follow another one, and both as columns."""
        at = np.flatnonzero((self.own < 0) & (self.before < 0))
        return at, [pa.array(self.sequence[at - 1].view(np.int64)), pa.array(self.sequence[at].view(np.int64))]


def _pair_classes(pairs: DataFrame, others: DataFrame, last: int) -> DataFrame:
    """Replace the columns first and second, which hold words, by their classes."""
    for side in ("first", "second"):
        found = others.select(F.col("word").alias(side), "class")
        pairs = pairs.join(found, side, "left").withColumn(side, F.coalesce("class", F.lit(last))).drop("class")
    return pairs


def _class_pairs(texts: DataFrame, words: np.ndarray, classes: np.ndarray, others: DataFrame, last: int) -> np.ndarray:
    """How often each class follows each other one, over all words."""
    size = last + 1
    shared = texts.sparkSession.sparkContext.broadcast((words, np.append(classes, -1)))

    def reads(batches: Iterator[pa.RecordBatch]) -> Iterator[Read]:
        for part in (p for b in batches for p in text_slices(b, "text")):
            yield Read.texts(part.column("text"), *shared.value, last)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        names = ["word", "before", "after", "n"]
        for read in reads(batches):
            both = (read.before >= 0) & (read.own >= 0)
            total += np.bincount(read.before[both] * size + read.own[both], minlength=size * size)
            at, columns = read.other_words()
            yield pa.record_batch([*columns, pa.array(np.ones(len(at), np.int64))], names=names)
        some = np.flatnonzero(total)
        # Counts of class pairs take their number, which spreads them, in place of a word.
        yield pa.record_batch([pa.array(some), pa.array(-1 - some // size), pa.array(some % size), pa.array(total[some])], names=names)

    def double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in reads(batches):
            yield pa.record_batch(read.other_pairs()[1], names=["first", "second"])

    found = texts.mapInArrow(single, "word long, before long, after long, n long").join(others.select("word", "class"), "word", "left")
    own, before, after = F.coalesce("class", F.lit(last)), F.col("before"), F.col("after")
    sides = F.when(before < 0, F.array(F.struct((-1 - before).alias("first"), after.alias("second")))).otherwise(
        F.array(F.struct(before.alias("first"), own.alias("second")), F.struct(own.alias("first"), after.alias("second")))
    )
    pairs = found.groupBy("class", "before", "after").agg(F.sum("n").alias("n")).select(F.inline(sides), "n").where("first is not null and second is not null")
    pairs = pairs.union(_pair_classes(texts.mapInArrow(double, "first long, second long"), others, last).select("first", "second", F.lit(1)))
    table = np.zeros((size, size))
    for first, second, n in pairs.groupBy("first", "second").agg(F.sum("n")).collect():  # one row a pair of classes
        table[first, second] = n
    return table


def _constants(values: np.ndarray) -> Column:
    """An array column from one literal, which is parsed once."""
    return F.split(F.lit(" ".join(map(repr, values.ravel().tolist()))), " ").cast("array<double>")


def fit(documents: DataFrame, text_col: str = "text", classes: int = CLASSES) -> ClassModel:
    """Learn from all rows; a null text is empty, and an end follows every text."""
    texts = documents.select(F.col(text_col).alias("text"))
    vocabulary = stored(_counted(texts, lambda t: _sequence(t)[0], "word"), "vocabulary")
    n = F.col("n")
    tokens, distinct, once, twice = vocabulary.agg(F.coalesce(F.sum(n), F.lit(0)), F.count("*"), F.count_if(n == 1), F.count_if(n == 2)).first()
    end = F.col("word") == int(END.view(np.int64))
    frequent = vocabulary.where((n >= max(EXCHANGED * tokens, MINIMUM)) | end).toPandas().to_numpy(dtype=np.int64)
    rare_words = vocabulary.where((n < MINIMUM) & ~end).count()
    discard(vocabulary)
    frequent = frequent[np.argsort(frequent[:, 0].view(np.uint64))]
    known = frequent[:, 0].copy().view(np.uint64)

    def pairs(column: pa.Array) -> np.ndarray:
        place = _places(np.append(END, _sequence(column)[0]), known)
        return place[:-1] * (len(known) + 1) + place[1:]

    counted = stored(_counted(texts, pairs, "pair"), "word-pairs")
    assigned, table = exchange(counted, len(known), classes)
    discard(counted)

    others = stored(_join_classes(texts, known, assigned, table), "word-classes")
    more = others.where(n >= LOOKUP * tokens).toPandas().to_numpy(dtype=np.int64)
    held = np.vstack([np.column_stack([frequent, assigned[:-1]]), more])
    held = held[np.argsort(held[:, 0].copy().view(np.uint64))]
    words, counts, own = held[:, 0].copy().view(np.uint64), held[:, 1].copy(), held[:, 2].copy()
    others = others.where(n < LOOKUP * tokens)
    table = _class_pairs(texts, words, own, others, classes)
    smooth = table + 0.1
    discount = (once + 1) / (once + 2 * twice + 2)
    class_tokens = np.maximum(table.sum(axis=0), 1)
    return ClassModel(
        others, tokens, distinct, words, counts, own,
        np.log10(smooth / smooth.sum(axis=1, keepdims=True)),
        class_tokens,
        discount,
        float(np.log10(discount * rare_words / class_tokens[-1])) if rare_words else 0.0,
    )


def score(documents: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, one row for each row of ``documents``.

    Returns (id_col, n_tokens, n_known, base_score, score). Tokens are the words and one end; known
    ones occur in the training texts. base_score is that of single words with 0.1 added to each
    count, score that of the class model. A null or empty text is an end alone. Ids may repeat or
    be null.
    """
    last = len(model.class_tokens) - 1
    base_total = model.tokens + 0.1 * (model.distinct + 1)
    discounted = model.counts - np.where(model.classes == last, model.discount, 0)
    shared = documents.sparkSession.sparkContext.broadcast(
        (
            model.words,
            np.append(model.classes, -1),
            np.append(np.log10((model.counts + 0.1) / base_total), 0),
            np.append(np.log10(discounted / model.class_tokens[model.classes]), 0),
            model.transition,
        )
    )

    sums = ["n_tokens", "n_known", "base_score", "score"]

    def reads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Read]]:
        for part in (p for b in batches for p in text_slices(b, "text")):
            yield part, Read.texts(part.column("text"), *shared.value[:2], last)

    def owners(part: pa.RecordBatch, read: Read, at: np.ndarray) -> list[pa.Array]:
        owner = pa.array(np.searchsorted(read.begins, at, side="right") - 1)
        return [part.column("id").take(owner), part.column("hash").take(owner)]

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, base, within, transition = shared.value
        names = ["id", "hash", "word", "before", "after", *sums]
        for part, read in reads(batches):
            follows = np.where((read.before >= 0) & (read.own >= 0), transition[read.before, read.own], 0)
            values = np.ones(len(read.own), np.int64), (read.own >= 0).astype(np.int64), base[read.place], within[read.place] + follows
            totals = [pa.array(np.add.reduceat(x, read.begins[:-1])) for x in values]
            text_hash, none = part.column("hash"), pa.nulls(part.num_rows, pa.int64())
            # The text's hash in place of a word spreads the totals over the tasks.
            yield pa.record_batch([part.column("id"), text_hash, text_hash, none, none, *totals], names=names)
            at, columns = read.other_words()
            nothing = [pa.nulls(len(at), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.record_batch([*owners(part, read, at), *columns, *nothing], names=names)

    def double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, read in reads(batches):
            at, columns = read.other_pairs()
            yield pa.record_batch([*owners(part, read, at), *columns], names=["id", "hash", "first", "second"])

    # Rows are known by their id and text, so that both passes agree on them; equal ones are scored together.
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    single_schema = "id long, hash long, word long, before long, after long, n_tokens long, n_known long, base_score double, score double"
    transition, class_tokens = _constants(model.transition), _constants(model.class_tokens)

    def follows(first: Column, second: Column) -> Column:
        return F.coalesce(F.get(transition, (first * (last + 1) + second).cast("int")), F.lit(0.0))

    n, own = F.coalesce("n", F.lit(0)), F.coalesce("class", F.lit(last))
    within = F.when(n > 0, F.log10((n - F.when(own == last, model.discount).otherwise(0.0)) / F.get(class_tokens, own.cast("int")))).otherwise(model.unknown)
    looked_up = {
        "n_tokens": F.lit(0),
        "n_known": (n > 0).cast("long"),
        "base_score": F.log10((n + 0.1) / base_total),
        "score": within + follows(F.col("before"), own) + follows(own, F.col("after")),
    }
    scored = texts.mapInArrow(single, single_schema).join(model.others, "word", "left")
    scored = scored.select("id", "hash", *(F.coalesce(F.col(name), looked_up[name]).alias(name) for name in sums))
    pairs = _pair_classes(texts.mapInArrow(double, "id long, hash long, first long, second long"), model.others, last)
    pairs = pairs.select("id", "hash", follows(F.col("first"), F.col("second")).alias("score"))
    copies = F.count_if(F.col("n_tokens") > 0)
    return (
        scored.unionByName(pairs, allowMissingColumns=True)
        .groupBy("id", "hash")
        .agg(*((F.sum(name) / copies).cast("long" if name[0] == "n" else "double").alias(name) for name in sums), copies.alias("copies"))
        .select(F.col("id").alias(id_col), *sums, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .drop("copy")
    )
