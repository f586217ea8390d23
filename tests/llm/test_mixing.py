"""Budgets against a recursive split, and prefixes of the seeded epochs."""

from __future__ import annotations

import random

import pytest

from nestrec.llm import mixing

LEVELS = {"domain": "domain", "lang": "lang", "source": "source"}


def split(tree, path, budget, weights):
    """Reference: share a budget among children again and again until no child is over its room."""
    if not isinstance(tree, dict):
        return {path: min(tree, budget)}
    def room(t, path):
        if not isinstance(t, dict):
            return t
        return sum(room(x, (*path, k)) for k, x in t.items() if weights.get((*path, k), 1.0) > 0)
    weight = {k: weights.get((*path, k), 1.0) for k in tree}
    open_, share = {k for k in tree if weight[k] > 0}, dict.fromkeys(tree, 0.0)
    left = min(budget, sum(room(tree[k], (*path, k)) for k in open_))
    while open_:
        total = sum(weight[k] for k in open_)
        full = {k for k in open_ if room(tree[k], (*path, k)) <= left * weight[k] / total + 1e-9}
        for k in full or open_:
            share[k] = room(tree[k], (*path, k)) if full else left * weight[k] / total
        left -= sum(share[k] for k in full)
        open_ = open_ - full if full else set()
    return {k: v for c in tree for k, v in split(tree[c], (*path, c), share[c], weights).items()}


@pytest.mark.parametrize("total", [0, 10, 900, 3000, 10**6])
def test_budgets_match_a_recursive_split(spark, total):
    rng = random.Random(total)
    tree = {d: {lang: {s: float(rng.choice([0, 5, 80, 400])) for s in "pqr"[:rng.randrange(1, 4)]} for lang in ("en", "de")}
            for d in ("web", "books", "code")}
    weights = {("web",): 3, ("books",): 0.5, ("web", "en"): 4, ("web", "en", "p"): 0, ("code", "de"): 0}
    leaves = [(d, lang, s, c) for d, x in tree.items() for lang, y in x.items() for s, c in y.items()]
    got = mixing.share_budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double"),
                               list(LEVELS), weights, total).collect()
    want = split(tree, (), total, weights)
    assert len(got) == len(want)
    assert all(r.budget == pytest.approx(want[r.domain, r.lang, r.source], abs=1e-6) for r in got)


def test_leaves_without_weight_leave_their_room_to_others(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 10.0), ("b", "z", 100.0)], "top string, leaf string, capacity double")
    got = mixing.share_budgets(leaves, ["top", "leaf"], {("a", "x"): 0.0}, 100)
    assert got.columns == ["top", "leaf", "capacity", "budget"]
    assert {r.leaf: round(r.budget, 6) for r in got.collect()} == {"x": 0, "y": 10, "z": 90}


def test_leaves_are_read_to_their_budgets(spark):
    rng = random.Random(1)
    rows = [(i, "web" if i % 3 else "books", "en", f"s{i % 2}", "w " * rng.randrange(1, 30), 7) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, text string, repeats int")
    weights = {("books",): 2.0, ("web", "en", "s1"): 3.0}

    def run(seed):
        out = mixing.mix(docs, LEVELS, weights, mixing.words("text"), total_tokens=12000, max_epochs=3, seed=seed)
        assert out.columns == docs.columns
        return {r.doc_id: r.repeats for r in out.collect()}
    used = run(5)
    assert used == run(5) != run(6)
    size, taken, most = {}, {}, {}
    for i, d, lang, s, text, _ in rows:
        n, k = len(text.split()), (d, lang, s)
        size[k] = size.get(k, 0) + n
        taken[k] = taken.get(k, 0) + n * used.get(i, 0)
        most.setdefault(k, set()).add(used.get(i, 0))
    tree = {}
    for (d, lang, s), n in size.items():
        tree.setdefault(d, {}).setdefault(lang, {})[s] = 3.0 * n
    for k, budget in split(tree, (), 12000, weights).items():
        assert budget - 30 <= taken[k] <= budget + 1e-6
        assert max(most[k]) - min(most[k]) <= 1 and max(most[k]) <= 3


def test_odd_rows(spark):
    rows = [(1, None, None, None, "a b"), (1, None, None, None, "a b"), (None, "web", "en", "s", "c"), (2, "web", "en", "s", None),
            (3, "void", "en", "s", "")]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, text string")
    got = mixing.mix(docs, LEVELS, {}, mixing.words("text"), total_tokens=10**6, max_epochs=2).collect()
    assert sorted((str(r.doc_id), r.repeats) for r in got) == [("1", 2), ("1", 2), ("2", 2), ("None", 2)]
    assert mixing.mix(docs.limit(0), LEVELS, {}, mixing.words("text")).count() == 0
