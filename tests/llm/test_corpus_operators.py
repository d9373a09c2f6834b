"""Operators that compare documents with each other, against plain definitions. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dimload.llm import line_dedup, ngram_join
from dimload.llm.components import connected_components
from dimload.llm.exact_dedup import drop_exact_copies, exact_groups
from dimload.llm.mixing import mix_documents, mix_plan
from dimload.llm.spans import drop_repeats

SCHEMA = "doc_id long, text string, source string, size int"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture
def odd(spark):
    rows = [(1, "a  b", "s", 0), (2, "a\tb", "s", 0), (2, "a\tb", "s", 0), (3, None, None, 0), (4, "", "t", 0), (None, "a b", "s", 0), (5, " a b", "s", 0), (6, "z " * 5000, "t", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_groups(odd):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(odd).collect()}
    assert got == {(1, 1, 4, True), (2, 1, 4, False), (None, 1, 4, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True), (6, 6, 1, True)}
    assert sorted(r.doc_id for r in drop_exact_copies(odd).collect()) == [1, 3, 5, 6]
    assert exact_groups(odd.limit(0)).count() == 0


def test_mix_meets_targets(spark, odd):
    rng = random.Random(1)
    rows = [(i, _words(rng, rng.randint(1, 400)), f"s{min(i % 9, 4)}", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mix_plan(docs).toPandas()
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"]).sum()
    target = plan.groupby("source")["target"].first()
    assert (abs(taken - target) <= 0.01 * target).all()
    assert plan["copies"].max() <= 3
    assert abs(target.sum() - plan["size"].sum()) < 1e-3
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan["copies"].sum()
    assert mix_plan(odd).count() == 7
    assert mix_plan(odd.limit(0)).count() == 0


def _plain_groups(rows: list[tuple], width: int, percent: int) -> dict:
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_miss_no_link(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    rng = random.Random(width)
    rows = [(100, None), (101, ""), (102, "one"), (103, "One"), (104, "one two"), (105, " \n")]
    for base in range(6):
        words = _words(rng, rng.choice([4, 9, 12, 20, 60, 150])).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "more"])
            rows.append((len(rows) + 200, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, width, percent).collect()}
    assert got == _plain_groups(rows, width, percent)


def test_shared_passages_make_no_clusters(spark, monkeypatch):
    met, deal = [], ngram_join.deal_blocks

    def watched(members):
        met.append(members.count())
        return deal(members)

    monkeypatch.setattr(ngram_join, "deal_blocks", watched)
    rng = random.Random(5)
    passages = [_words(rng, 25) for _ in range(121)]
    rows = [(i, f"{passages[i]} {_words(rng, 70)} {passages[i + 1]}") for i in range(120)]  # each quotes the one before
    rows.append((500, rows[7][1] + " end"))
    groups = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i for i in range(120)} | {500: 7}
    assert met[0] == 2


@pytest.mark.parametrize("paired,task_keys", [(2, 1000), (4, 1_000_000)])
def test_keys_of_many_documents_miss_no_link(spark, monkeypatch, paired, task_keys):
    monkeypatch.setattr(ngram_join, "TASK_KEYS", task_keys)
    monkeypatch.setattr(ngram_join, "PAIRED_DOCUMENTS", paired)
    test_similar_groups_miss_no_link(spark, monkeypatch, 5, 80)


def test_sketches_never_overstate_differences():
    rng = np.random.default_rng(3)
    for sizes in [(0, 1), (50, 70), (64, 65), (300, 300), (40, 1000)]:
        common = rng.integers(0, 2**63, 200, dtype=np.uint64)
        a, b = (np.unique(np.concatenate([common[: n // 2], rng.integers(0, 2**63, n - n // 2, dtype=np.uint64)])) for n in sizes)
        found = ngram_join.least_differences(ngram_join.sketch(a), ngram_join.sketch(b))
        assert found == ngram_join.least_differences(ngram_join.sketch(b), ngram_join.sketch(a)) <= len(np.setxor1d(a, b))
        assert found > 100 or min(sizes) < 300


def test_similar_groups_of_odd_tables(odd):
    assert ngram_join.similar_groups(odd).count() == 8
    assert ngram_join.similar_groups(odd.limit(0)).count() == 0
    assert ngram_join.keep_one_of_each_group(odd).columns == odd.columns


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 70), (70, 70), (200, 100), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 50: 50, 70: 50, 100: 50, 200: 50}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(5)
    sentence = lambda n=12: _words(rng, n) + "."
    passage = " ".join(sentence() for _ in range(5))
    own = [sentence() for _ in range(8)]
    rows = [(3, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}\n{own[3]}"), (2, f"{passage}"), (4, f"{own[4]} {own[5]}"), (5, None), (6, ""), (7, f"{passage} {own[6]} {passage}")]
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        1: (rows[1][1], 0), 2: ("", 5), 3: (f"{own[0]} {own[1]}", 5), 4: (rows[3][1], 0), 5: ("", 0), 6: ("", 0), 7: (f"{own[6]} ", 10),
    }


def test_passages_that_begin_and_end_within_sentences_are_removed(spark):
    rng = random.Random(6)
    shared = [_words(rng, n).split() for n in (49, 50, 51, 80, 130)]
    rows = []
    for i in range(40):
        words = _words(rng, rng.randint(1, 30)).split()
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            cut = rng.choice([0, 0, rng.randrange(30)])
            words += part[cut:] + _words(rng, rng.randint(1, 30)).split()
        rows.append((i, " ".join(words)))
    seen, want = set(), {}
    for i, text in rows:
        words = text.split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen or w in windows[:k] for j in range(50)}
        seen.update(windows)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text.split() for r in drop_repeats(docs).collect()} == want
    assert sum(map(len, want.values())) < sum(len(t.split()) for _, t in rows)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_lines_miss_no_pair(spark, edits):
    rng = random.Random(edits)
    bases = [_words(rng, 9)[: rng.choice([41, 42, 44])] for _ in range(12)]
    lines = set()
    for _ in range(150):
        line = list(rng.choice(bases))
        for _ in range(rng.randint(0, edits + 1)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        lines.add("".join(line))
    docs = spark.createDataFrame(list(enumerate(sorted(lines))), "doc_id long, text string")
    got = {tuple(sorted((r.line, r.other_line))) for r in line_dedup.similar_lines(docs, edits, 40).collect()}
    long = sorted(x for x in lines if len(x) >= 40)
    assert got == {(a, b) for i, a in enumerate(long) for b in long[i + 1 :] if _distance(a, b) <= edits}


def test_short_lines_one_edit_apart_are_dropped(spark):
    rng = random.Random(4)
    lines = {"x" * n for n in range(13, 20)}
    for base in [_words(rng, 8)[:n] for n in (15, 16, 24, 39, 40)] * 12:
        line = list(base)
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        lines.add("".join(line))
    docs = spark.createDataFrame(list(enumerate(sorted(lines))), "doc_id long, text string")
    ids = {r.id: r.line for r in line_dedup._lines(docs, "doc_id", "text").collect()}
    got = {tuple(sorted((ids[r.id], ids[r.other]))) for r in line_dedup.similar_short_lines(docs).collect()}
    short = sorted(x for x in lines if 15 <= len(x) <= 40)
    assert got == {(a, b) for i, a in enumerate(short) for b in short[i + 1 :] if _distance(a, b) <= 1}
    docs = spark.createDataFrame([(1, "A line of few words."), (2, "A line, of few words.\nPage 1"), (3, "Page 2")], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs).collect()} == {1: [], 2: [0], 3: []}


def test_repeated_lines_are_dropped(spark):
    line = "this line is long enough to be compared with others"
    rows = [(1, f"{line}\nshort\n\nshort"), (2, f"{line}!\nshort\nnew"), (3, None), (4, ""), (None, f"own\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.dropped) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {1: (3, [3]), 2: (3, [0, 1]), 3: (0, []), 4: (0, []), None: (2, [1])}
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert texts == {1: f"{line}\nshort\n", 2: "new", 3: None, 4: "", None: "own"}
