"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within ``max_bits`` of each other are found by meeting in the middle: every
fingerprint is sent to all variants of itself within half that distance, and two fingerprints that
are close share a variant. An odd distance has no middle, so there one block of bits is blanked
first: some block holds at least one of the differing bits, and without it the distance left is even.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec.llm.components import connected_components
from nestrec.llm.storage import checkpointed, stored

BITS = 64
BLOCKS = 3          # blocks of bits blanked in turn when the distance is odd
SLICE = 1 << 16     # shingle hashes whose bits are counted at once


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text: bit i is set if it is set in over half the shingle hashes.

    Words are separated by ASCII white space and only A-Z are lower-cased. A text with fewer words
    than a shingle has one shingle, the whole sequence; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SLICE):
        part = hashes[start:start + SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, name: str) -> DataFrame:
    """``docs`` with the fingerprint of its ``text`` column as a signed long ``name``."""
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return docs.withColumn(name, fingerprint(text))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(rows: DataFrame, radius: int, blanked: range = range(0)) -> DataFrame:
    """Every row once per variant of its ``fp``: each value, as ``key``, within ``radius`` bits of it.

    The ``blanked`` bits are cleared first and never flipped.
    """
    keep = _signed((1 << BITS) - 1 - sum(1 << b for b in blanked))
    free = [b for b in range(BITS) if b not in blanked]
    flips = [_signed(sum(1 << b for b in bits)) for n in range(radius + 1) for bits in combinations(free, n)]
    return rows.select("*", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        *rows.columns, F.col("fp").bitwiseAND(F.lit(keep)).bitwiseXOR(F.col("flip")).alias("key"))


def fingerprint_components(fps: DataFrame, max_bits: int) -> DataFrame:
    """Group distinct fingerprints linked by chains of steps of at most ``max_bits`` differing bits.

    Takes distinct values in ``fp`` and returns ``(fp, component)`` for every one of them.

    Fingerprints that share a full variant are always linked, so a chain through the smallest of
    them stands for all their pairs. That joins large groups of near copies first. For an odd
    distance, the blanked variants then only have to link groups that are still apart, and those
    pairs are checked bit by bit.
    """
    half = max_bits // 2
    shared = _ball(fps, half).selectExpr("fp AS a", "min(fp) OVER (PARTITION BY key) AS b") if half else fps.selectExpr(
        "fp AS a", "fp AS b")
    found = connected_components(shared.where("a <> b"))
    grouped = checkpointed(
        fps.join(found.withColumnRenamed("node", "fp"), "fp", "left")
        .select("fp", F.coalesce("component", "fp").alias("component")))
    if max_bits % 2 == 0:
        return grouped
    edges = [round(BITS * i / BLOCKS) for i in range(BLOCKS + 1)]
    balls = [_ball(grouped, half, range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    rows = balls[0]
    for ball in balls[1:]:
        rows = rows.union(ball)
    met = stored(rows.selectExpr(
        "*", "min(component) OVER (PARTITION BY key) AS low", "max(component) OVER (PARTITION BY key) AS high")
        .where("low < high").select("key", "fp", "component"), "met-variants")
    pairs = met.alias("x").join(met.alias("y"), "key").where(
        (F.col("x.component") < F.col("y.component"))
        & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits))
    merged = connected_components(pairs.select(F.col("x.component").alias("a"), F.col("y.component").alias("b")))
    return grouped.join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")),
                        "component", "left").select("fp", F.coalesce("merged", "component").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Class of every document among documents linked by close fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over links of at most ``max_bits`` differing bits, its own
    included. Empty and null texts have fingerprint 0 and are linked like any other. Rows with a
    null id take part and get their group's smallest known id, or null if it has none. Repeated
    rows stay repeated, an empty table gives an empty result, and other columns are not read.
    """
    prints = checkpointed(with_fingerprint(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words, "fp").drop("text"))
    first = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = first.join(fingerprint_components(first.select("fp"), max_bits), "fp")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(smallest, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """The documents left when each near-duplicate group keeps the one with its smallest id.

    All columns of ``docs`` are returned. Of rows that repeat both the kept id and its text one stays;
    rows that share an id but not their text are told apart. Rows with a null id cannot be named by a
    group: they stay, once per text.
    """
    content = F.xxhash64(text)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), content.alias("content"), F.when(
        F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), content.alias("content"))).alias("name"))
    dropped = near_duplicates(rows, "name", "text", shingle_words, max_bits).where(
        "doc_id <> component_id").select(F.col("doc_id").alias("name")).distinct()
    return (rows.select("row", "name", "content").join(dropped, "name", "left_anti")
            .dropDuplicates(["name", "content"]).select("row.*"))
