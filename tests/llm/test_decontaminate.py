"""Leaks of made-up test items into made-up documents: verbatim, edited and absent."""

from __future__ import annotations

import random

import numpy as np

from nestrec.llm import decontaminate


def brute_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / (2 * len(a))


def test_alignment_matches_the_full_table():
    rng = random.Random(2)
    items = [np.array(rng.choices(range(6), k=rng.randrange(1, 20)), np.int32) for _ in range(60)]
    texts = [np.array(rng.choices(range(6), k=rng.randrange(1, 40)), np.int32) for _ in range(60)]
    assert np.allclose(decontaminate.align(items, texts), [brute_score(a, b) for a, b in zip(items, texts, strict=True)])


def test_edited_copies_are_found_and_clean_documents_left(spark):
    rng = random.Random(5)
    common = ["the", "of", "and", "in", "is"]
    vocabulary = common * 40 + [f"word{i}" for i in range(900)]
    def prose(n):
        return rng.choices(vocabulary, k=n)
    items = [(i, prose(40)) for i in range(12)]
    docs, want = [], set()
    for i in range(120):
        words = prose(rng.randrange(0, 300))
        if i % 3 == 0:
            item, copy = items[i % 12][0], list(items[i % 12][1])
            for _ in range(0 if i % 2 else 6):
                copy[rng.randrange(len(copy))] = "changed"
            del copy[7]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            want.add((i, item))
        docs.append((i, " ".join(words).capitalize() + ".", -1.0))
    docs += [(500, None, 0.0), (501, "", 0.0), (3, docs[3][1], 0.0), (0, "clean text", 0.0), (None, " ".join(items[0][1]), 0.0)]
    want.add((None, 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, score double")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(table, tests).collect()} == want
    left = decontaminate.drop_leaking(table, tests)
    assert left.columns == table.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(
        str(d[0]) for d in docs if d[0] not in {w[0] for w in want} or d[1] == "clean text")
    assert decontaminate.leaks(table.limit(0), tests).count() == decontaminate.leaks(table, tests.limit(0)).count() == 0


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    item = [f"word{i}" for i in range(40)]
    changed = [w if i % 5 else "changed" for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "added"] if i % 2 else [w])]
    around = " ".join(f"other{i}" for i in range(150))
    docs = spark.createDataFrame([(i, f"{around} {' '.join(w)} {around}") for i, w in enumerate((item, changed, added))],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontaminate.leaks(docs, tests).collect()}
    assert got == {i: brute_score(item, w) for i, w in enumerate((item, changed, added))}


def test_a_phrase_common_to_all_items_and_a_very_long_document(spark):
    rng = random.Random(8)
    phrase = "which of the following is true".split()
    items = {i: phrase + [f"i{i}w{j}" for j in range(30)] for i in range(20)}
    long = [f"x{rng.randrange(10**6)}" for _ in range(1_000_000)]
    for at in range(0, len(long), 90):
        long[at:at + 6] = phrase
    want = {}
    for item, at in ((3, 200), (7, 500_001), (9, 999_900)):
        copy = [w if j % 6 else "changed" for j, w in enumerate(items[item])]
        long[at:at + len(copy)] = copy
        want[900, item] = brute_score(items[item], copy)
    docs = [(i, " ".join([f"d{i}w{j}" for j in range(50)] + phrase)) for i in range(100)] + [(900, " ".join(long))]
    got = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == want


def test_long_ranges_are_cut_into_pieces_that_hold_every_copy_whole():
    words = np.arange(5000, dtype=np.uint32)
    needed = np.ones(1 << decontaminate.FILTER_BITS, np.uint8)
    found = list(decontaminate._cut_passages(words, needed, [3], 50))
    assert max(end - start for start, end, _ in found) <= 200
    assert all(any(start <= at and at + 50 <= end for start, end, _ in found) for at in range(4951))


def test_short_items_are_found(spark):
    items = {1: "zebra", 2: "blue whale", 3: "who wrote hamlet", 5: "one two three four five", 8: "a b c d e f g h"}
    copies = [(1, "zebra"), (2, "Blue whale!"), (3, "who wrote hamlet"), (5, "one two changed four five"), (8, "a b c changed e f g h"),
              (5, "one x two x three x four x five"), (8, "a b changed d e changed g h")]
    around = " ".join(f"other{i}" for i in range(40))
    docs = [(i, f"{around} {copy} {around}") for i, (_, copy) in enumerate(copies)] + [(50, around), (51, "blue"), (52, "zebra")]
    want = {(i, item) for i, (item, copy) in enumerate(copies) if brute_score(items[item].split(), copy.lower().strip("!").split()) >= 0.6}
    assert len(want) == len(copies)
    got = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(52, 1)}


def test_no_copy_above_the_score_lacks_the_seeds_it_is_looked_up_by():
    rng = random.Random(9)
    for _ in range(4000):
        item = list(range(rng.randrange(1, 30)))
        copy = []
        for word in item:
            edit = rng.random()
            copy += [-1] if edit < 0.08 else [] if edit < 0.12 else [word, -2] if edit < 0.6 else [word]
        if copy and brute_score(item, copy) >= 0.6:
            size, needed = decontaminate.seed_plan(len(item), 0.6)
            a, b = (np.array(x, np.int32).view(np.uint32) for x in (item, copy))
            held = np.concatenate([decontaminate.seeds(b, shape) for shape in decontaminate.SHAPES[size]])
            assert np.isin(decontaminate.seeds(a, decontaminate.SHAPES[size][0]), held).sum() >= needed
