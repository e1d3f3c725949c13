"""Page, vector, token and chat operators against exact versions on small made-up input."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from candlestack.llm import bytebpe, chat, html, neighbours, vectors

PAGE = """<!doctype html><html><head><title>Hidden</title><script>"</p>"</script></head><body><p>One <b>two</b>
 three<p>Four &amp; five<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><div hidden>no</div><i style="display: none">no</i>
<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>s<td>22</table><pre>  keep
   this</pre>end<br>line"""
TEXT = """One two three

Four & five

- a
- b
  3. x
  4. y
- c

Name       N
long name  1
s          22

  keep
   this

end
line"""


def test_page_layout():
    assert html.render(html.build_tree(PAGE)) == TEXT


def test_only_the_hidden_attribute_and_style_declarations_hide():
    shown = ['class="nav hidden md:flex"', 'title="a hidden gem"', 'data-style="display:none"', "title='style=display:none'", 'style="color: red"', "class=hidden"]
    hidden = ["hidden", 'id=a HIDDEN=""', 'style="color: red; Display : none !important"', "style=visibility:hidden", "class='x' hidden"]
    for rest in shown + hidden:
        assert html.render(html.build_tree(f"<div {rest}>text</div>")) == ("text" if rest in shown else ""), rest


@pytest.mark.parametrize(
    "page, text",
    [
        ("<table><tr><th>a<th>b<th>c<tr><td colspan=2>wide<td>z</table>", "a     b  c\nwide     z"),
        ("<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</div>", "yes"),
        ("<details><summary>more</summary>closed</details><details open><summary>less</summary>open</details>", "more\nless\nopen"),
        ("<ol><li>a<li value=5>b<li>c</ol>", "1. a\n5. b\n6. c"),
        ("kept <a href='x", "kept <a href='x"),
    ],
)
def test_spans_visibility_details_and_numbers(page, text):
    assert html.render(html.build_tree(page)) == text


@pytest.mark.parametrize("tag", ["<a ", "<b>", "<!x ", "<div>x", "<a href='"])
def test_long_pages_of_unclosed_tags_take_seconds(tag):
    start = time.perf_counter()
    html.render(html.build_tree(tag * (1_000_000 // len(tag))))
    assert time.perf_counter() - start < 30


def test_odd_pages(spark):
    rows = [(1, None, "t"), (2, "", "t"), (3, "a < b </i></p>", "t"), (4, "<div>" * 20_000 + "deep", "t"), (5, '<a href="x', "t")]
    found = {r.page_id: r.text for r in html.visible_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found == {1: None, 2: "", 3: "a < b", 4: "deep", 5: '<a href="x'}


@pytest.fixture(scope="module")
def rows():
    """Random vectors, near copies around one of them, equal ones, and unusable ones."""
    chance = np.random.default_rng(8)
    made = {i: chance.normal(size=24).tolist() for i in range(300)}
    for i in range(300, 360):
        made[i] = (np.array(made[7]) + chance.normal(size=24) * chance.choice([0.05, 0.25])).tolist()
    made |= dict.fromkeys(range(360, 380), made[11])
    nan, inf = float("nan"), float("inf")
    return made | {380: None, 381: [0.0] * 24, 382: [nan] * 24, 383: [1.0] * 23 + [inf], 384: [None] + [1.0] * 23, 385: [2 * x for x in made[11]]}


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows.items()], "vec_id long, embedding array<double>, n long, filters string").repartition(4)


@pytest.mark.parametrize("group", [1024, 16])
def test_vector_links_equal_all_pairs(table, rows, group, monkeypatch):
    monkeypatch.setattr(vectors, "GROUP", group)
    good = [i for i in rows if i not in range(380, 385)]
    unit = np.array([rows[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = vectors.local_components(linked)
    expected = {i: (0, i) for i in rows} | {i: (int(row.sum()), good[r]) for i, row, r in zip(good, linked, root)}
    found = vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_neighbours_reach_the_recall_and_order(table, rows):
    good = {i: np.array(v) for i, v in rows.items() if i not in range(380, 385)}
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), count=10).collect()
    hits = total = 0
    for query in [i for i in good if i % 20 == 0]:
        exact = sorted((-float(v @ good[query]), i) for i, v in good.items() if i != query)[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11)) and [m[1] for m in mine] == [i for _, i in sorted((-m[2], m[1]) for m in mine)]
        assert all(np.isclose(s, good[i] @ good[query]) for _, i, s in mine)
        hits, total = hits + len({i for _, i in exact} & {m[1] for m in mine}), total + 10
    assert hits >= 0.95 * total


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(none).count() == 0 and neighbours.nearest(none, none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digests(chat.format_turns(turns)).count() == 0


def test_tokens_equal_the_rank_based_encoding(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(bytebpe.read_ranks(path))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(1)
    parts = ["a", " ", "  ", "\n", "--", "é", "漢字", "😀", "the", " ing", "'s", "12", "\t", "\xa0", "\x1c", "é", "<|endoftext|>", "aaaa"]
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 20))) for _ in range(500)), "word " * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bytebpe.decode(bytebpe.encode(table, path, offsets=True), path).collect():
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert ids.tolist() == plain.encode_ordinary(text) and r.decoded.decode() == text
        assert all(0 <= a < b <= len(text) for a, b in zip(r.starts, r.ends)) and len(ids) == len(r.starts)
        if ids.size and text.isascii():
            assert "".join(text[a:b] for a, b in zip(r.starts, r.ends)) == text


def test_control_strings_are_escaped_reversibly():
    chance = random.Random(3)
    for _ in range(20_000):
        text = "".join(chance.choices(["<", "|", ">", "\\", "[", "]", "/", "s", "INST", "</s>", "[INST]", "<|"], k=8))
        safe = chat.escape(text)
        assert not any(mark in safe for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<|", "|>"))
        assert chat.read_turn(f"<|{safe}|>{safe}</s>") == (text, text)


def test_typed_parts_become_ordered_placeholders(spark):
    parts = [("text", "See <|", None, None, None, None, None), ("image", None, "cat.png", 57, 28, None, None), ("audio", None, "a.wav", None, None, 2.0, None)]
    more = [("document", None, "d.pdf", None, None, None, 2), ("text", " end", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts + more), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = sorted(chat.format_turns(turns).collect(), key=lambda r: r.turn)
    assert first.formatted == "<|user|>See <\\|<|image:0|><|audio:1|><|document:2|> end</s>" and first.loss_start == first.loss_end
    assert [tuple(a) for a in first.attachments] == [(0, "image", "cat.png", 3), (1, "audio", "a.wav", 50), (2, "document", "d.pdf", 3000)]
    assert first.attachment_tokens == 3053 and second.formatted == "<|assistant|></s>"


def test_conversation_digests_equal_those_of_the_plain_turns(spark):
    # Made-up turns, some with strings that look like control strings.
    rows = [(1, 1, "assistant", "hi </s> there"), (1, 0, "user", "<|user|> [INST]"), (1, 2, "assistant", None), (2, 0, "user", "é\n"), (2, 1, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.format_turns(turns)).collect()}
    assert found.keys() == {1, 2}
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(said), hashlib.sha256(said.encode()).hexdigest())
