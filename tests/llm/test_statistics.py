"""Resampling, collocations and quality rules against plain Python on small made-up tables."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from candlestack.llm import fertility, phrases, resampling, words

SCHEMA = "doc_id long, text string, lang string, id string, n long, score double, place string, size int"
COMMON = ["the", "old", "Mill", "by", "river", "stood", "quiet", "été", "x9", "new", "york", "city", "hall"]


def corpus() -> dict[int, tuple[str | None, str | None]]:
    """Made-up documents by id: (text, language), copies, long and odd ones included."""
    chance = random.Random(3)

    def piece(n):
        words = [chance.choice(COMMON) if chance.random() < 0.7 else "w%d" % chance.randint(0, 60) for _ in range(n)]
        if chance.random() < 0.4:
            words[1:1] = ["New", "York", "City"]
        return " ".join(words)

    rows = {i: (chance.choice([". ", "\n", " | ", ",\t", "\r\n"]).join(piece(chance.randint(2, 30)) for _ in range(5)), ["en", "fr", None][i % 3]) for i in range(90)}
    rows |= dict.fromkeys(range(100, 140), rows[4])
    rows |= {200: (None, "en"), 201: ("", None), 202: (" \t\n.!", "fr"), 203: ("one", "en"), 204: ("a b " * 40_000, "long"), 205: ("q" * 300_000, "en"), 206: (None, None)}
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    """The corpus with columns whose names the operators use themselves."""
    rows = [(i, t, lang, "clash", 5, 0.5, "clash", 7) for i, (t, lang) in corpus().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_collocations(rows, longest, minimum, top):
    found, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= minimum}
        inside = set()
        for longer, n in frequent.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    part = longer[i : i + size]
                    if 100 * n >= 50 * f[part]:
                        inside.add(part)
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("longest", "minimum", "top"), [(3, 10, 2000), (4, 5, 25), (2, 10, 2000)])
def test_collocations_equal_plain_counting(documents, longest, minimum, top):
    expected = plain_collocations(corpus().values(), longest, minimum, top)
    assert sorted(map(tuple, phrases.collocations(documents, longest, minimum, top).collect())) == expected
    assert len(expected) > 20


def test_collocations_do_not_depend_on_the_sample_or_the_bitmap(documents, monkeypatch):
    whole = sorted(phrases.collocations(documents).collect())
    for sample, proposed, bits in ((1e-9, 2, 1 << 25), (0.5, 1, 1 << 25), (0.1, 3, 1 << 15)):
        monkeypatch.setattr(phrases, "SAMPLE", sample)
        monkeypatch.setattr(phrases, "PROPOSED", proposed)
        monkeypatch.setattr(phrases, "BITS", bits)
        assert sorted(phrases.collocations(documents).collect()) == whole


def test_collocations_of_an_empty_table(documents):
    assert phrases.collocations(documents.limit(0)).collect() == []


def test_counting_phrases_takes_little_memory_at_once():
    texts = pa.record_batch([pa.array([f"w{i} of the old mill " * 50 for i in range(8000)])], names=["text"])
    part = next(words.text_slices(texts, "text", phrases.SLICE))
    tracemalloc.start()
    phrases._sequence(part.column("text"), np.zeros(part.num_rows, dtype=np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def plain_draw(rows, target, percent, min_words, seed, longest, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = collections.Counter(), collections.Counter()
    found = {i: features(text) for i, text in rows.items()}
    for _, f in found.values():
        s.update(f)
    for text in target:
        t.update(features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    scores = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scores[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    usable = sorted((-scores[i][2], i) for i in found if found[i][0] >= min_words)
    rank = {i: n for n, (_, i) in enumerate(usable[: percent * len(usable) // 100], 1)}
    return {i: (*scores[i], rank.get(i)) for i in found}


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 97, 35), (2, 70_000, 100)])
def test_resampling_equals_plain_scoring(spark, documents, longest, buckets, percent):
    target = ["the new york city hall", None, "river mill, river MILL été", ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    expected = plain_draw({i: t for i, (t, _) in corpus().items()}, target, percent, 20, 2024, longest, buckets)
    found = resampling.resample(documents, items, percent=percent, longest=longest, buckets=buckets).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_resampling_with_empty_tables_null_and_repeated_ids(spark, documents):
    nothing = documents.limit(0)
    assert resampling.resample(nothing, documents).collect() == []
    rows = spark.createDataFrame([(None, "a b " * 20), (7, "a b " * 20), (7, "a b " * 20), (8, None)], "doc_id long, text string")
    found = resampling.resample(rows, nothing, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4


def test_scored_rows_are_numbered_across_ranges(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as score")
    placed = resampling.numbered(rows.repartition(9), "score", "id").collect()
    assert [(r.score, r.id) for r in sorted(placed, key=lambda r: r.place)] == sorted((i % 7, i) for i in range(5000))
    assert sorted(r.place for r in placed) == list(range(1, 5001))


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    runs = collections.defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i : i + 5])].append(i)
    again = {j for places in runs.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(again)


@pytest.fixture(scope="module")
def vocabulary_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")]


def test_quality_measures_equal_plain_counting(spark, documents, vocabulary_files):
    odd = {900: "a#b |x|\n\nsame line\n same line\nsame line\n\n", 901: "é ü\x0bx " * 30, 902: "a b c d e a b c d e f", 903: "One two three four five one two three four five"}
    odd_rows = spark.createDataFrame([(i, t, "en") for i, t in odd.items()], "doc_id long, text string, lang string")
    judged = fertility.judge(documents.select("doc_id", "text", "lang").union(odd_rows), *vocabulary_files).collect()
    texts = {i: t for i, (t, _) in corpus().items()} | odd
    assert {r.doc_id: tuple(r[1:6]) for r in judged} == {i: plain_measures(t) for i, t in texts.items()} and len(judged) == len(texts)
    for r in judged:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert fertility.judge(documents.limit(0), *vocabulary_files).collect() == []


def test_texts_that_are_hard_to_tokenise_are_rejected(spark, vocabulary_files):
    """Held-out check: ordinary made-up sentences stay, the same ones strewn with symbols or garbled go."""
    chance = random.Random(8)
    words = "the house of my old friend stands near a small lake where many people walk in summer and talk about their work".split()
    plain = {i: " ".join(chance.choice(words) + chance.choice(["", "", "s", "er"]) for _ in range(chance.randint(100, 400))) for i in range(400)}
    noisy = {1000 + i: re.sub(r"(\w) ", lambda m: m[1] + chance.choice(["@@", "^^~", "=="]) + " ", plain[i]) for i in range(15)}
    garbled = {2000 + i: "".join(chr(ord(c) + 0x1F00) if c.isalpha() else c for c in plain[i]) for i in range(15)}
    rows = spark.createDataFrame([(i, t, "en") for i, t in (plain | noisy | garbled).items()], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in fertility.judge(rows, *vocabulary_files).collect() if r.kept}
    assert len([i for i in plain if i in kept]) >= 390 and not any(i in kept for i in noisy | garbled)
