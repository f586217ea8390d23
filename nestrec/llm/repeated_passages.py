"""Passages that repeat within a corpus, found with a compressed full-text index and removed but for the first.

Every window of words is named by the smallest hash among its shorter word sequences, so equal
windows have equal names wherever they stand. Only windows whose name occurs again can be repeated.
These passages are dealt into shards by name, each shard is indexed, and its documents' windows
are searched backwards in the index for the place where they occur first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrec.llm.fm_index import FMIndex
from nestrec.llm.storage import stored

SHARD_PASSAGES = 40_000     # passages in a shard, on average
BUSY = 40_000               # a name with more occurrences is dealt out window by window
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def names(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows named by one place in the text: name, first window and the end of the run.

    A name is the smallest hash of the sequences of half a window's words, the first among equals.
    """
    if len(words) < window:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    part = (window + 1) // 2
    sequences = np.zeros(len(words) - part + 1, dtype=np.uint64)
    for i in range(part):
        sequences = (sequences ^ hashes[i:i + len(sequences)]) * MIX
        sequences ^= sequences >> SPREAD
    count = len(words) - window + 1
    least, place = sequences[:count], np.arange(count)
    for i in range(1, window - part + 1):
        other = sequences[i:i + count]
        place = np.where(other < least, np.arange(i, i + count), place)
        least = np.minimum(least, other)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return least[starts].view(np.int64), starts, np.append(starts[1:], count)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _passages(text: str, some: np.ndarray, busy: np.ndarray, window: int) -> Iterator[dict]:
    """Passages of a text that are named in ``some``, and single windows of those named in ``busy``."""
    words = _words(text)
    seeds, starts, ends = names(words, window)
    for i in np.flatnonzero(np.isin(seeds, some)):
        yield {"seed": seeds[i], "start": starts[i], "words": b" ".join(words[starts[i]:ends[i] + window - 1]).decode()}
    for i in np.flatnonzero(np.isin(seeds, busy)):
        for start in range(starts[i], ends[i]):
            one = b" ".join(words[start:start + window])
            yield {"seed": np.uint64(xxhash.xxh64_intdigest(one)).view(np.int64), "start": start, "words": one.decode()}


def _kept(text: str, wanted: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> tuple[int, int, str]:
    """Words of a text, how many of them lie in repeated windows, and the others: of the windows wanted all repeat but the given ones."""
    words = _words(text)
    if not len(wanted):
        return len(words), 0, b" ".join(words).decode()
    seeds, begins, ends = names(words, window)
    again = np.repeat(np.isin(seeds, wanted), ends - begins)
    for start, count in zip(starts, counts, strict=True):
        again[start:start + count] = False
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, np.flatnonzero(again), 1)
    np.add.at(change, np.flatnonzero(again) + window, -1)
    left = list(compress(words, np.cumsum(change)[:-1] == 0))
    return len(words), len(words) - len(left), b" ".join(left).decode()


def first_windows(passages: pd.DataFrame, window: int) -> pd.DataFrame:
    """Windows of a shard's passages that occur nowhere earlier in it, as runs by document."""
    passages = passages.sort_values(["known", "id", "name", "start"])
    words = [p.split(" ") for p in passages["words"]]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = pd.factorize(np.array([w for p in words for w in p], dtype=object))[0] + 1
    windows = sizes - window + 1
    passage = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (ends - sizes - 1)[passage] + offset
    fresh = FMIndex(text, window).earliest(starts) == starts
    passage, offset = passage[fresh], offset[fresh]
    new = np.append(True, (passage[1:] != passage[:-1]) | (offset[1:] != offset[:-1] + 1)) if len(passage) else np.empty(0, bool)
    first = np.flatnonzero(new)
    return pd.DataFrame({"name": passages["name"].to_numpy()[passage[first]],
                         "start": passages["start"].to_numpy()[passage[first]] + offset[first],
                         "count": np.diff(np.append(first, len(passage)))})


def drop_repeated(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which already began earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document. Words are parted by ASCII white space and compared
    as they are; all windows are judged on the documents as given. Returns one row for each row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces.

    Null and empty texts have no words. Rows without an id come before all others. Rows that share an id are in the order of a hash
    of their text; if they share the text too they are one document, and each gets its result. Other columns are not read, and
    an empty table gives an empty result.

    Passages that many documents share are reduced to their first occurrence before they are dealt out, and the windows
    around a very frequent passage are spread one by one, so a shard stays small however often a passage occurs.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "name", F.xxhash64("doc_id", "text"))

    def all_names(texts: pd.Series) -> pd.Series:
        return pd.Series([names(_words(t), window)[0] for t in texts])

    def passages(texts: pd.Series, some: pd.Series, busy: pd.Series) -> pd.Series:
        return pd.Series([list(_passages(*row, window)) for row in zip(texts, some, busy, strict=True)])

    def rest(texts: pd.Series, wanted: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = [_kept(*row, window) for row in zip(texts, wanted, starts, counts, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    def longs(*columns: str) -> Column:
        return F.concat(*[F.coalesce(c, F.array().cast("array<long>")) for c in columns])
    seeds = given.select("name", F.explode(F.pandas_udf(all_names, "array<long>")("text")).alias("seed"))
    repeated = seeds.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1")
    # Windows near a busy name are dealt out one by one, and there are up to half a window's words of them in a passage.
    found = stored(seeds.join(repeated, "seed").groupBy("name").agg(
        F.collect_set(F.when(F.col("times") <= BUSY, F.col("seed"))).alias("some"),
        F.collect_set(F.when(F.col("times") > BUSY, F.col("seed"))).alias("busy"),
        F.sum(F.when(F.col("times") <= BUSY, 1).otherwise(window // 2 + 1)).alias("passages")), "repeated-names")
    shards = 1 + (found.agg(F.sum("passages")).first()[0] or 0) // SHARD_PASSAGES
    asked = given.join(found.drop("passages"), "name", "left")

    known, number = F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0).cast(given.schema["doc_id"].dataType))
    shipped = asked.where(F.col("some").isNotNull()).select(
        known.alias("known"), number.alias("id"), "name", F.explode(F.pandas_udf(
            passages, "array<struct<seed long, start int, words string>>")("text", "some", "busy")).alias("p"))
    first = shipped.groupBy("p.seed", "p.words").agg(F.min(F.struct("known", "id", "name", "p.start")).alias("at"))
    fresh = first.select(F.pmod("seed", F.lit(shards)).alias("shard"), "words", "at.*").groupBy("shard").applyInPandas(
        lambda shard: first_windows(shard, window), "name long, start long, count long")
    by_doc = fresh.groupBy("name").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    return asked.join(by_doc, "name", "left").withColumn("rest", F.pandas_udf(rest, "n_words long, n_removed long, kept string")(
        "text", longs("some", "busy"), longs("starts"), longs("counts"))).select("doc_id", "rest.*")
