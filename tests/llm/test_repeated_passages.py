"""Removal of repeated passages against a set of all windows seen so far."""

from __future__ import annotations

import random

import numpy as np
import pytest

from nestrec.llm import repeated_passages
from nestrec.llm.fm_index import FMIndex


def removed(docs: list[tuple], window: int) -> dict:
    """Words and words left of every document, by reading them in order."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            one = tuple(words[i:i + window])
            if one in seen:
                gone |= set(range(i, i + window))
            seen.add(one)
        found[doc_id] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return found


def corpus() -> list[tuple]:
    """Made-up documents with copies, edited copies, shared passages and periodic text."""
    rng = random.Random(8)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(n)]
    common, docs = words(30), []
    for i in range(120):
        text = words(rng.randrange(60))
        if i % 3 == 0:
            text[len(text) // 2:len(text) // 2] = common[rng.randrange(8):30 - rng.randrange(8)]
        if i % 5 == 0 and docs:
            text = docs[rng.randrange(len(docs))][1].split()
            text[len(text) // 3:len(text) // 3 + rng.randrange(2)] = words(1)
        docs.append((i * 7 % 121, " ".join(text)))
    return docs + [(200, " \\t".join(docs[3][1].split())), (201, docs[3][1]), (202, "a " * 700), (203, "a b c " * 50), (204, None), (205, ""),
                   (206, "É x " * 30), (207, " ".join(words(40_000))), (None, docs[9][1]), (208, " ".join(common[:20]))]


@pytest.mark.parametrize(("window", "busy"), [(20, 40_000), (20, 5), (7, 30), (1, 40_000)])
def test_matches_reading_in_order(spark, monkeypatch, window, busy):
    monkeypatch.setattr(repeated_passages, "BUSY", busy)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 200)
    docs = corpus()
    table = spark.createDataFrame([(t, i, 0) for i, t in [*docs, docs[0]]], "text string, doc_id long, name int")
    got = repeated_passages.drop_repeated(table, window=window).collect()
    assert len(got) == len(docs) + 1
    assert {r["doc_id"]: tuple(r[1:]) for r in got} == removed(docs, window)
    assert repeated_passages.drop_repeated(table.limit(0)).collect() == []


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8, 20])
def test_index_finds_first_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(1, 4, 2000)
    text[rng.integers(0, 2000, 30)] = 0
    text[1000:1100], text[-1] = text[100:200], 0
    starts = np.array([i for i in range(2000 - length) if text[i:i + length].all()])
    seen: dict = {}
    assert list(FMIndex(text, length).earliest(starts)) == [seen.setdefault(tuple(text[i:i + length]), i) for i in starts]
