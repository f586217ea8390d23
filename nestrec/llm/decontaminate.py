"""Benchmark items that leaked into training documents, edited copies included.

Word n-grams of the test items seed the search. Passages are joined to items on the items' rarest seeds alone, and those
that share enough seeds with an item are then aligned with it after Smith and Waterman, which tolerates changed, added and missing words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

#: For seeds of one, two and three words, their places in a document: side by side, or with one added word among three.
SHAPES = {1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2), (0, 1, 3), (0, 2, 3))}
FILTER_BITS = 25                # the seed filter is a table of 2^25 bytes (32 MiB) for any benchmark
TABLE_PARTS = 64                # pieces in which the tasks build that table
PASSAGE_REACH = 4               # length of a passage at most, in lengths of the longest copy
ALIGNED_CELLS = 1 << 20         # words of passages, with padding, that are aligned at once
MATCH, MISMATCH, GAP = 2, -1, -1
WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """One 32-bit hash per word; words are runs of letters, digits and underscores in lower case."""
    return np.fromiter((crc32(w.encode()) for w in WORD.findall((text or "").lower())), np.uint32)


def seeds(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """64-bit hash of the words at the places ``shape`` from each word on, as far as they fit."""
    size = max(0, len(words) - shape[-1])
    out = np.zeros(size, np.uint64)
    for place in shape:
        out = (out ^ words[place:place + size]) * MIX
        out ^= out >> np.uint64(29)
    return out


def seed_plan(length: int, min_score: float) -> tuple[int, int]:
    """Words in a seed for an item of ``length`` words, and how many of its seeds are left in any copy that scores ``min_score``.

    Such a copy loses at most ``2 * length * (1 - min_score)`` points. An added word costs one point, a changed
    or missing one three, and none of them spoils more seeds than it costs points: a seed of three words
    survives one added word. Items too short for a seed to be sure to survive are looked up by shorter ones.
    """
    for size in (3, 2):
        left = (2 * min_score - 1) * length - (size - 1)
        if left > 1e-9:
            return size, math.ceil(left - 1e-9)
    return 1, max(1, math.ceil(min_score * length - 1e-9))


def _cut_passages(words: np.ndarray, needed: np.ndarray, sizes: list[int], reach: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Word ranges that may hold a copy, with the known seeds inside.

    ``needed`` tells for each slot of the filter how many seeds the least demanding item with such a seed asks for,
    and is 0 if there is none; ``sizes`` are the seeds' lengths in use. A seed counts if so many lie within ``reach`` words, the length of the longest copy.
    Long ranges are cut into pieces that overlap by the length of the longest copy, so one piece holds it whole.
    """
    if not sizes:
        return
    at, grams, ends = [], [], []
    for shape in (shape for size in sizes for shape in SHAPES[size]):
        found = seeds(words, shape)
        hits = np.flatnonzero(needed[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        at.append(hits)
        grams.append(found[hits])
        ends.append(hits + shape[-1] + 1)
    order = np.argsort(np.concatenate(at), kind="stable")
    at, grams, ends = (np.concatenate(x)[order] for x in (at, grams, ends))
    near = np.searchsorted(at, at + reach, "right") - np.searchsorted(at, at - reach)
    kept = at[near >= needed[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
    for group in np.split(kept, np.flatnonzero(np.diff(kept) > reach) + 1):
        if len(group):
            first, last = max(0, group[0] - reach), min(len(words), group[-1] + reach)
            for start in range(first, max(first + 1, last - reach), (PASSAGE_REACH - 1) * reach):
                end = min(last, start + PASSAGE_REACH * reach)
                inside = slice(*np.searchsorted(at, (start, end)))
                held = np.unique(grams[inside][ends[inside] <= end])
                if len(held):
                    yield start, end, held


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item against its passage, as a share of the item's best possible score.

    All pairs advance together, one item word at a time. Gaps cost the same per word, so the best
    way along a row is a running maximum.
    """
    rows, width = max(map(len, items)), max(map(len, passages))
    a = np.full((len(items), rows), -1, np.int64)
    b = np.full((len(items), width), -2, np.int64)
    for i, (x, y) in enumerate(zip(items, passages, strict=True)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    above, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for j in range(rows):
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(a[:, j, None] == b, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        best = np.maximum(best, above.max(axis=1))
    return best / (MATCH * np.array([max(1, len(x)) for x in items]))


def leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text", min_score: float = 0.6) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``min_score`` after alignment.

    Returns one row per pair: ``doc_id``, ``item_id`` and ``score``, the best alignment in the
    document as a share of a verbatim copy's score. Null and empty texts match nothing; rows with a
    null id are reported under it; repeated rows count once; empty tables give an empty result.

    Documents are read once. Their n-grams are looked up in a table of fixed size that marks the items'
    n-grams, and only passages where enough fall close together are shuffled, each distinct passage once
    however many documents repeat it. A copy with the score holds a known number of the item's n-grams at least, so it
    holds one of the rarest, if all but one less than that number are taken: these alone are joined, and common phrases
    pair nothing. A passage is then aligned with every item of which it holds as many n-grams as such a copy must.
    """
    spark = docs.sparkSession

    def item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, body in zip(batch["item_id"], batch["text"], strict=True):
                words = word_hashes(body)
                if len(words):
                    size, needed = seed_plan(len(words), min_score)
                    yield pd.DataFrame({"item_id": pd.array([name], "Int64"), "words": [words.view(np.int32)],
                                        "seeds": [seeds(words, SHAPES[size][0]).view(np.int64)], "size": [size], "needed": [needed]})
    tests = stored(items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).distinct()
                   .mapInPandas(item_rows, "item_id long, words array<int>, seeds array<long>, size int, needed int")
                   .withColumn("item", F.xxhash64("words")), "test-items")
    wordings = tests.dropDuplicates(["item"])

    part_size = (1 << FILTER_BITS) // TABLE_PARTS

    def table_part(key: tuple, marks: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(part_size, np.uint8)
        part[marks["slot"].to_numpy(np.int64) % part_size] = marks["needed"].to_numpy(np.uint8)
        return pd.DataFrame({"part": [key[0]], "bytes": [part.tobytes()]})
    slots = tests.select(F.explode("seeds").alias("seed"), "needed").groupBy(
        F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("slot")).agg(
        F.least(F.min("needed"), F.lit(255)).cast("short").alias("needed"))
    parts = slots.groupBy(F.floor(F.col("slot") / part_size).cast("int").alias("part")).applyInPandas(table_part, "part int, bytes binary").collect()
    longest, sizes = tests.agg(F.max(F.size("words")), F.collect_set("size")).first()
    reach = math.ceil((longest or 0) * (3 - 2 * min_score))
    table = np.zeros(1 << FILTER_BITS, np.uint8)
    for part in parts:
        table[part["part"] * part_size:(part["part"] + 1) * part_size] = np.frombuffer(part["bytes"], np.uint8)
    known = spark.sparkContext.broadcast(table)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found, shared = [], [], []
            for name, body in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(body)
                for start, end, inside in _cut_passages(words, known.value, sizes, reach):
                    ids.append(name)
                    found.append(words[start:end].view(np.int32))
                    shared.append(inside.view(np.int64))
            if ids:
                yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "words": found, "seeds": shared})
    held = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        passages, "doc_id long, words array<int>, seeds array<long>").withColumn("passage", F.xxhash64("words")), "passages")
    distinct = held.groupBy("passage").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"))
    seen = stored(distinct.select("passage", F.explode("seeds").alias("seed")), "passage-seeds")
    by_rarity = Window.partitionBy("item").orderBy(F.coalesce("passages", F.lit(0)), "seed")
    rare = (wordings.select("item", (F.size("seeds") - F.col("needed") + 1).alias("enough"), F.explode("seeds").alias("seed"))
            .join(seen.groupBy("seed").agg(F.count("*").alias("passages")), "seed", "left")
            .withColumn("place", F.row_number().over(by_rarity)).where("place <= enough AND passages > 0"))
    pairs = seen.join(stored(rare.select("item", "seed").distinct(), "rare-seeds"), "seed").select("passage", "item").distinct()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            enough = [np.isin(own, held).sum() >= needed for own, held, needed in zip(
                batch["item_seeds"], batch["passage_seeds"], batch["needed"], strict=True)]
            batch = batch[np.array(enough, bool)]
            batch = batch.iloc[np.argsort(batch["passage_words"].map(len), kind="stable")]
            step = max(1, ALIGNED_CELLS // max(1, batch["passage_words"].map(len).max() if len(batch) else 1))
            for start in range(0, len(batch), step):
                part = batch.iloc[start:start + step]
                yield pd.DataFrame({"passage": part["passage"], "item": part["item"], "score": align(
                    list(part["item_words"]), list(part["passage_words"]))})
    scored = (pairs.join(distinct.select("passage", F.col("words").alias("passage_words"), F.col("seeds").alias("passage_seeds")), "passage")
              .join(wordings.select("item", "needed", F.col("words").alias("item_words"), F.col("seeds").alias("item_seeds")), "item")
              .mapInPandas(score, "passage long, item long, score double").where(F.col("score") >= min_score))
    return (held.select("doc_id", "passage").join(scored, "passage").join(tests.select("item_id", "item"), "item")
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score")))


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text", **options: str | float) -> DataFrame:
    """``docs`` without the documents that hold a test item.

    Rows are dropped by their text, so a clean one that shares its id with a leaking one stays, and leaking ones without an id go.
    """
    content = F.xxhash64(text)
    found = stored(leaks(docs.select(content.alias("content"), F.col(text).alias("text")), items, "content", **options).select(
        F.col("doc_id").alias("leaking")).distinct(), "leaking")
    return docs.join(found, content == found["leaking"], "left_anti")
