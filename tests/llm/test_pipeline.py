"""Each stage of the pipeline on small made-up documents, rows without id or language included."""

import random

import pytest

import corpus_pipeline
from candlestack.llm.language import least_usual_score

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"aa": "kabo lode mifa nugo resa tibu vado kemi sola".split(), "bb": "xyrz wjik qwpt zhvv jxck pfgh ttrw skwy zqqr".split()}


def sentence(seed: int, lang: str, n: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS[lang]) + chance.choice("abcde") for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    good = [(i, sentence(i, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(60)]
    return good + [(100, None, "aa"), (101, " 12 345 ... ", None), (None, sentence(7000, "aa"), None)]


@pytest.mark.parametrize("labels", [True, False])
def test_language_stage_keeps_texts_in_known_languages(spark, rows, labels):
    docs = table(spark, [(i, t, lang if labels else None) for i, t, lang in rows])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60)) | {None}


def test_every_labelled_text_counts_for_the_least_usual_score(spark):
    # Seven in 5,000 texts have a low score, whatever their ids; wrong and unlabelled ones don't count.
    scored = spark.range(6000).selectExpr(
        "case when id < 5500 then 'aa' end as lang", "case when id < 5000 then 'aa' else 'bb' end as lang_pred",
        "case when id >= 5000 then 0.1 when id % 800 = 0 then 0.4 else 0.9 end as score",
    )
    assert least_usual_score(scored) == pytest.approx(0.2)
    assert least_usual_score(scored.where("lang is null")) == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, rows):
    copies = [(200, rows[3][1], "aa"), (201, rows[3][1] + " end", "aa")]
    docs = table(spark, rows + copies)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, *range(60), 100, 101]


def test_passage_stage_cuts_later_copies_of_a_passage(spark, rows):
    passage = sentence(9000, "aa", 70)
    docs = table(spark, [(1, f"{rows[0][1]} {passage}", "aa"), (2, f"{rows[1][1]} {passage}", "aa"), (None, passage, None)])
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept[1].text == f"{rows[0][1]} {passage}" and kept[None].text == passage
    assert 78 <= len(kept[2].text.split()) <= 82 and kept[2].n_chars == len(kept[2].text)


def test_packing_stage_places_every_row(spark, rows):
    placed = corpus_pipeline.pack_sequences(spark, table(spark, rows), "").collect()
    assert len(placed) == len(rows) and {r.doc_id for r in placed} == {i for i, _, _ in rows}
