"""Operators that judge, cut and encode single texts, against plain definitions. All texts are made up."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dimload.llm import bpe, flat
from dimload.llm.bpe import encode_documents
from dimload.llm.html_text import extract_text, main_text
from dimload.llm.quality_gam import fit_additive, score_documents, train_additive
from dimload.llm.quality_rules import judge_documents, keep_good_documents, train_ngram_model
from dimload.llm.text_stats import SYMBOLS, base_counts
from dimload.llm.token_counts import UnigramCounter, count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "a b a b a b", "a b c\na b c\n\n \na b c", "x\x0by\x0cz", "é é\x85é\xa0é　é", "#*$ %&|<>#",
    "word " * 3000 + "\n" + "other " * 10, "a\n", "\n\na\n\n", "Ünïcode ΣΑΣ <|endoftext|> aaaaaaa!!!! it's 12½ 日本 \x1c",
]


def _plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), len(covered)


def test_base_counts_match_their_definition():
    for begin, end, data, bounds in flat.text_slices(pa.array(ODD_TEXTS)):
        got = list(zip(*(x.tolist() for x in base_counts(data, bounds).values()), strict=True))
        assert got == [_plain_counts(t or "") for t in ODD_TEXTS[begin:end]]


def test_texts_longer_than_a_slice_stay_whole(monkeypatch):
    monkeypatch.setattr(flat, "SLICE_BYTES", 10)
    slices = list(flat.text_slices(pa.array(["a" * 50, "b", None, "c" * 9, "d"])))
    assert [s[:2] for s in slices][0] == (0, 1)
    assert b"".join(s[2].tobytes() for s in slices) == b"a" * 50 + b"b" + b"c" * 9 + b"d"


def _labelled(spark):
    good = [(i, f"the quiet river number{i} runs past old houses and green fields " * 8, 1) for i in range(60)]
    bad = [(100 + i, f"BUY!!! now$$$ {i}%%% CHEAP### " * 16, 0) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(dict.fromkeys(t.split())) + f" tail{i}", "x") for i, t, _ in good + bad], "doc_id long, text string, label string")
    return docs, spark.createDataFrame([(i, q) for i, _, q in good + bad] + [(None, 1), (5, None)], "doc_id long, quality int")


def test_classifiers_tell_labelled_texts_apart(spark):
    docs, labels = _labelled(spark)
    truth = {r.doc_id: r.quality for r in labels.dropna().collect()}
    model = train_ngram_model(docs, labels)
    judged = judge_documents(docs, model, min_words=1).collect()
    assert all(r.kept == bool(truth[r.doc_id]) for r in judged)
    kept = keep_good_documents(docs, model, min_words=1)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in judged if r.kept}
    scores = score_documents(docs, train_additive(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(truth[r.doc_id]) for r in scores)


def test_classifiers_without_labels_and_on_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(None, "x"), (1, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert train_ngram_model(docs, none) is None
    assert train_additive(docs, none) is None
    judged = judge_documents(docs, None).collect()
    assert len(judged) == len(ODD_TEXTS) + 2
    assert all(r.base_failed and not r.kept for r in judged)
    assert {r.score for r in score_documents(docs, None).collect()} == {0.5}
    assert judge_documents(docs.limit(0), None).count() == 0


def test_additive_model_learns_a_pair():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for row in encode_documents(docs, path, decoded=True).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def _encoder() -> bpe.WordBpe:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return bpe.WordBpe(f.read())


def test_texts_of_ever_new_words_leave_little_in_memory():
    encoder = _encoder()
    tracemalloc.start()
    for start in range(0, 240_000, 20_000):
        list(encoder.encode_all([" ".join(f"the {i:x}," for i in range(start, start + 20_000))]))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 20 << 20


def test_forgotten_words_are_encoded_again(monkeypatch):
    texts = ["the old river", "old houses, the", "the river <|endoftext|> runs", "", "past the old houses"]
    want = list(_encoder().encode_all(texts))
    monkeypatch.setattr(bpe, "CACHE_WORDS", 3)
    encoder = _encoder()
    assert [ids for text in texts for ids in encoder.encode_all([text])] == want


def test_token_counts_equal_a_search_over_all_splits(spark):
    pieces = ["▁a", "b", "ab", "▁ab", "c", "bc", "abc", "a", "▁"]
    counter = UnigramCounter(pieces)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = []
        for n in range(1, len(text) + 1):
            score = counter.scores.get(text[:n], counter.unknown if n == 1 else None)
            if score is not None:
                rest = best(text[n:])
                options.append((score + rest[0], rest[1] + (1 if text[:n] in counter.scores else len(text[0].encode()))))
        return max(options, key=lambda o: o[0])

    words = ["".join(w) for n in range(1, 6) for w in product("abcé", repeat=n)]
    assert counter.count_words(words) == {w: best("▁" + w)[1] for w in words}
    docs = spark.createDataFrame([(1, "ab ab"), (2, None), (3, "")], "doc_id long, text string")
    want = 2 * best("▁ab")[1]
    assert {(r.doc_id, r.n_words, r.n_tokens) for r in count_tokens(docs, pieces).collect()} == {(1, 2, want), (2, 0, 0), (3, 0, 0)}


PAGE = """<html><head><title>t</title><style>p{}</style><script>var x = "</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this long and wordy page.</div>
<main><h1>Head &amp; tail</h1><p>First  <b>para</b>graph<br>goes on for a while, as such things do.<p>Yes.
<div class="ad">Buy this</div><table><tr><td>cell one<td>cell two</table></main>
<section id="comments"><p>A reader writes a very long comment about nothing in particular at all.</p></section>
<aside>More</aside><form>Mail <input></form><footer>&copy; us</footer>"""


@pytest.mark.parametrize(
    "html,text",
    [
        (PAGE, "Head & tail First paragraph goes on for a while, as such things do. Yes. cell one cell two"),
        (None, ""), ("", ""), ("plain words", "plain words"), ("<p>", ""), ("<![x", "<![x"), ("<nav>only a menu</nav>", ""),
    ],
)
def test_main_text(spark, html, text):
    pages = spark.createDataFrame([(1, "old", html)], "page_id long, text string, html string")
    assert extract_text(pages).collect()[0].asDict() == {"page_id": 1, "text": text}


STORY = "<p>The old mill stood by the river for two hundred years.<p>Then it burned down."


@pytest.mark.parametrize(
    "before,after",
    [
        ('<div class="content-area no-sidebar">', "</div>"), ('<div class="layout with-sidebar-right"><article>', "</article></div>"),
        ('<article class="post has-comments">', "</article>"), ('<div id="sidebar"><main>', "</main></div>"), ("<form><article>", "</article></form>"),
        ("<article>", '</article><ol class="comment-list"><li><article class="comment">A reader answers at length, and longer than the story '
         "itself, that the mill was never old, nor by the river, nor burned down.</article></ol>"),
    ],
)
def test_wrappers_named_after_page_parts_keep_the_article(before, after):
    assert main_text(f"<body>{before}{STORY}{after}") == "The old mill stood by the river for two hundred years. Then it burned down."


@pytest.mark.parametrize("name", ["sidebar-right", "site-footer", "cookie-notice", "x related_posts", "ad"])
def test_parts_beside_the_article_are_left_out(name):
    assert main_text(f'<div>{STORY}</div><div class="{name}">Other words, of no use to anyone who reads the story.</div>').endswith("down.")


def test_short_parts_between_paragraphs_stay_without_an_article_element():
    long = ["The river ran past the mill, and nobody knew for how long it had done so. " * 4 + f"Part {i}." for i in range(4)]
    items = [f"A short item, number {i}" for i in range(5)]
    parts = [f"<p>{long[0]}", "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", f"<p>{long[1]}"]
    parts += ["<div><table><tr><td>one<td>two</table></div>", f"<div><p>{long[2]}</div>", "<blockquote>So it was.</blockquote>", f"<div><p>{long[3]}</div>"]
    links = "<div>" + "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(6)) + "</div>"
    page = f"<body><div>{links}<div>{''.join(parts)}</div>{links}</div>"
    text = main_text(page)
    assert " ".join([long[0], *items, long[1], "one two", long[2], "So it was.", long[3]]) in text
    assert "Link 3" not in text


LONG = "A long sentence of the article that goes on and on, with a comma here and there. " * 4


@pytest.mark.parametrize(
    "html,text",
    [
        (f"<form action=/><div class=menu>Home News</div><div><p>{LONG}</p><p>{LONG}</p></div><input></form>", LONG + LONG),
        (f"<div>{'<a href=/>x</a>' * 5}</div><p class=ad>Buy<div><p>{LONG}</p><p>{LONG}</p></div>", LONG + LONG),
        (f"<table><tr><td class=menu>Home<td><p>{LONG}</p><p>{LONG}</p></table>", LONG + LONG),
        (f"<article><p>{LONG}</p><ul><li class=share>Tweet<li>First item<li>Second</ul></article>", LONG + "First item Second"),
        (f"<article><p>{LONG}</p><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", LONG + "So a=2 holds."),
        (f"<article><p>{LONG}</p><form>Subscribe now</form></article>", LONG),
    ],
)
def test_pages_with_elements_left_open_or_unusual(html, text):
    assert main_text(f"<html><body>{html}</body></html>") == " ".join(text.split())
