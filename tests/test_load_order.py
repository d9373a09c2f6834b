"""Load order of catalogue tables against a plain graph search. The catalogues are made up."""

from __future__ import annotations

import random

import pytest

from dimload.operators.load_order import load_order


def _plain_order(rows: list[tuple]) -> set[tuple]:
    tables = {t for _, t in rows if t}
    needs = {t: {s for s, u in rows if u == t and s in tables} for t in tables}

    def reach(start):
        seen, todo = set(), list(needs[start])
        while todo:
            t = todo.pop()
            if t not in seen:
                seen.add(t)
                todo += needs[t]
        return seen

    reached = {t: reach(t) for t in tables}
    loops = {t for t in tables if t in reached[t]}
    waves: dict = {}
    for t in sorted(tables, key=lambda t: len(reached[t])):
        waves[t] = None if loops & (reached[t] | {t}) else 1 + max((waves[n] for n in needs[t]), default=0)
    return {(t, len(needs[t]), t in loops, waves[t]) for t in tables}


@pytest.mark.parametrize("seed", [1, 2])
def test_load_order(spark, seed):
    rng = random.Random(seed)
    rows = [(f"t{i}", f"t{i + 1}") for i in range(12)]  # a chain
    rows += [(None, "t0"), ("", "t0"), ("file", "T0"), ("t0", None), ("t0", ""), ("t3", "t9"), ("t3", "t9")]
    rows += [("self", "self"), ("self", "after"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "between"), ("between", "x"), ("x", "y"), ("y", "x"), ("t2", "a")]
    rows += [(f"r{rng.randrange(25)}", f"r{rng.randrange(25)}") for _ in range(26)]
    got = load_order(spark.createDataFrame(rows, "source_table string, target_table string"))
    assert {tuple(r) for r in got.collect()} == _plain_order(rows)


def test_load_order_of_empty_catalogue(spark):
    assert load_order(spark.createDataFrame([], "source_table string, target_table string")).count() == 0
