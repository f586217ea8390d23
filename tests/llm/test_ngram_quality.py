"""The smoothed n-gram model against plain Python counts, and its decisions on made-up text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from nestrec.llm import ngram_quality


def brute_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over characters with plain dictionaries."""
    grams = [p[i:i + 4] for t in trusted for p in ["\0\0\0" + t] for i in range(len(t))]
    counts = {4: Counter(grams)}
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    off, totals = {}, {k: defaultdict(list) for k in counts}
    for k, table in counts.items():
        n = [sum(c == i for c in table.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        off[k] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] and n[0] else 0.5 for i in (1, 2, 3)]
        for g, c in table.items():
            totals[k][g[:-1]].append(c)

    def p(g):
        if not g:
            return 1 / 65536
        k, seen = len(g), totals[len(g)].get(g[:-1])
        if not seen:
            return p(g[1:])
        d = off[k]
        own = max(counts[k][g] - d[min(counts[k][g], 3) - 1], 0) if g in counts[k] else 0
        return (own + sum(d[min(c, 3) - 1] for c in seen) * p(g[1:])) / sum(seen)
    padded = "\0\0\0" + text
    return math.exp(-sum(math.log(p(padded[i:i + 4])) for i in range(len(text))) / len(text))


def test_perplexity_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_quality, "BLOCK_CHARS", 200)
    monkeypatch.setattr(ngram_quality, "CHUNK_UNITS", 50)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde é", weights=[9, 5, 4, 2, 1, 6, 1], k=rng.randrange(1, 60))) for _ in range(40)] + ["xyz!"]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.perplexity for r in ngram_quality.perplexities(docs, docs.where("doc_id < 25").select("doc_id")).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(brute_perplexity(texts[:25], t), rel=1e-6)


def test_junk_is_rejected_and_odd_rows_have_results(spark):
    rng = random.Random(2)
    words = ["river", "stone", "the", "walked", "under", "morning", "and", "quiet", "of", "a"]
    def prose():
        return " ".join(rng.choices(words, k=60))
    rows = [(i, "en", prose() if i % 4 else "#%$ " * 40 + str(i), "x") for i in range(80)]
    rows += [(900, None, prose(), "x"), (901, "de", prose(), "x"), (902, "en", None, "x"), (903, "en", "", "x"),
             (None, "en", prose(), "x"), (5, *rows[5][1:]), (4, "en", prose(), "x"), (None, *rows[4][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, keep string")
    trusted = spark.createDataFrame([(i,) for i in range(40) if i % 4] + [(None,)], "doc_id long")
    got = ngram_quality.judge(docs, trusted).collect()
    assert len(got) == len(rows)
    bad = {902, 903} | set(range(0, 80, 4))
    assert {r.doc_id for r in got if not r.keep} == bad | {None}
    left = ngram_quality.keep_good(docs, trusted)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.where(
        "doc_id IS NULL AND text NOT LIKE '#%' OR doc_id = 4 AND text NOT LIKE '#%' OR doc_id % 4 <> 0 AND doc_id < 900 OR doc_id IN (900, 901)").collect()))
    assert ngram_quality.judge(docs.limit(0), trusted).count() == 0
    assert {r.doc_id for r in ngram_quality.judge(docs, trusted.limit(0)).collect() if not r.keep} == {902, 903}


def test_a_few_toxic_words_in_long_prose_are_rejected(spark):
    """The toxic texts are made up for the test."""
    rng = random.Random(4)
    words = ["river", "stone", "the", "walked", "under", "morning", "and", "quiet", "of", "a"]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=300)
        if i % 4 == 0:
            for word in ("idiot", "scum"):
                text.insert(rng.randrange(len(text)), word)
        rows.append((i, "en", " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    trusted, toxic = (docs.where(f"doc_id < 100 AND doc_id % 4 {sign} 0").select("doc_id") for sign in ("<>", "="))
    assert {r.doc_id for r in ngram_quality.judge(docs, trusted, toxic=toxic).collect() if not r.keep} == set(range(0, 200, 4))
