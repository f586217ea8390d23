"""Text quality by the perplexity of a character n-gram model with modified Kneser-Ney smoothing.

A second model of the same kind, learnt from toxic text, finds toxic wording in otherwise good prose. A model counts
runs of four UTF-16 units in the text it learns. A run packs into one long, so its history and its shorter suffixes are
plain shifts and masks. Counts of both models stand side by side and are keyed, shuffled and joined as numbers.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

ORDER = 4
UNIT_BITS = 16
BLOCK_CHARS = 16_000_000        # text scored against one slice of the model
CHUNK_UNITS = 1 << 20           # text turned into n-grams at once
WINDOW = 24                     # units over which toxic wording is weighed, a few words
HELD_BACK = 5                   # one trusted text in so many sets the limits and is not learnt


def ngrams(text: str) -> np.ndarray:
    """Every unit of the text with the three before it, packed into signed longs; zeros stand before the start."""
    units = np.frombuffer(("\0" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    packed = np.zeros(len(units) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(UNIT_BITS) | units[i:len(packed) + i]
    return packed.view(np.int64)


def _counted(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of many texts and their counts, a chunk of text at a time."""
    grams, counts, waiting, size = [], [], [], 0

    def settle() -> None:
        nonlocal size
        if waiting:
            for out, new in zip((grams, counts), np.unique(np.concatenate(waiting), return_counts=True), strict=True):
                out.append(new)
            waiting.clear()
            size = 0
    for text in texts:
        if text:
            waiting.append(ngrams(text))
            size += len(waiting[-1])
            if size >= CHUNK_UNITS:
                settle()
    settle()
    if not grams:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    merged, place = np.unique(np.concatenate(grams), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _suffix(gram: str, order: int) -> Column:
    """The last ``order`` units of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << UNIT_BITS * order) - 1))


def count_blocks(dealt: DataFrame, learnt: DataFrame) -> DataFrame:
    """``(block, gram, count, toxic)``: the n-grams each block of documents holds, and how often its trusted and its toxic ones do."""
    def counted(key: tuple, rows: pd.DataFrame, ids: pd.DataFrame) -> pd.DataFrame:
        grams, _ = _counted(rows["text"])
        counts = np.zeros((2, len(grams)), np.int64)
        for toxic in (0, 1):
            own, times = _counted(rows["text"][rows["doc_id"].isin(ids["doc_id"][ids["toxic"] == toxic])])
            counts[toxic, np.searchsorted(grams, own)] = times
        block = rows["block"].iloc[0] if len(rows) else 0
        return pd.DataFrame({"block": np.full(len(grams), block, np.int32), "gram": grams, "count": counts[0], "toxic": counts[1]})
    return stored(dealt.groupBy("block").cogroup(learnt.groupBy("block")).applyInPandas(
        counted, "block int, gram long, count long, toxic long"), "block-ngrams")


def count_ngrams(blocks: DataFrame, kinds: list[str]) -> dict[int, DataFrame]:
    """Every n-gram of each order as ``gram`` with its count in each kind of learnt text, 0 where that lacks it.

    The highest order counts occurrences. Each lower one counts the distinct units seen before the
    n-gram, as Kneser and Ney ask.
    """
    tables = {ORDER: stored(blocks.groupBy("gram").agg(*[F.sum(kind).alias(kind) for kind in kinds]), f"counts-{ORDER}")}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = stored(tables[order + 1].groupBy(_suffix("gram", order).alias("gram")).agg(
            *[F.count_if(F.col(kind) > 0).alias(kind) for kind in kinds]), f"counts-{order}")
    return tables


def _discounts(counts: dict[int, DataFrame], kinds: list[str]) -> dict[tuple[int, str], list[float]]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more, by order and kind of text."""
    rare = [F.count_if(F.col(kind) == i) for kind in kinds for i in range(1, 5)]
    found = reduce(DataFrame.union, [table.agg(F.lit(order), *rare) for order, table in counts.items()]).collect()

    def discounts(n: tuple[int, ...]) -> list[float]:
        if not n[0]:
            return [0.5, 0.5, 0.5]
        share = n[0] / (n[0] + 2 * n[1])
        return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5 for i in (1, 2, 3)]
    return {(row[0], kind): discounts(row[1 + 4 * k:5 + 4 * k]) for row in found for k, kind in enumerate(kinds)}


def probabilities(counts: dict[int, DataFrame], discounts: dict[tuple[int, str], list[float]], kinds: list[str],
                  order: int = ORDER) -> DataFrame:
    """Probability of the last unit of each n-gram given the units before it, in a column for each kind of text.

    Every order joins the n-grams with the totals of their histories, and hands what it discounts to the
    next lower order; below the first, all units are equally likely.
    """
    def off(kind: str) -> Column:
        one, two, more = discounts[order, kind]
        return F.when(F.col(kind) == 0, 0.0).when(F.col(kind) == 1, one).when(F.col(kind) == 2, two).otherwise(more)
    grams = counts[order].withColumn("history", F.shiftrightunsigned("gram", UNIT_BITS))
    totals = grams.groupBy("history").agg(*[F.sum(kind).alias(f"{kind}_total") for kind in kinds],
                                          *[F.sum(off(kind)).alias(f"{kind}_spare") for kind in kinds])
    rows = grams.join(totals, "history")
    if order > 1:
        lower = probabilities(counts, discounts, kinds, order - 1).select(
            F.col("gram").alias("suffix"), *[F.col(kind).alias(f"{kind}_lower") for kind in kinds])
        rows = rows.withColumn("suffix", _suffix("gram", order - 1)).join(lower, "suffix")
    else:
        rows = rows.select("*", *[F.lit(1.0 / (1 << UNIT_BITS)).alias(f"{kind}_lower") for kind in kinds])

    def likely(kind: str) -> Column:
        total, spare, lower = (F.col(f"{kind}_{part}") for part in ("total", "spare", "lower"))
        return F.when(total == 0, lower).otherwise((F.col(kind) - off(kind) + spare * lower) / total)
    return rows.select("gram", *[likely(kind).alias(kind) for kind in kinds])


def content(lang: str, text: str) -> Column:
    """What a document's verdict depends on, as one number."""
    return F.xxhash64(F.col(lang).cast("string"), F.col(text))


def perplexities(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """``(doc_id, content, lang, units, perplexity, toxicity)`` for each row of ``docs(doc_id, lang, text)``; no scores without text.

    ``content`` is a hash of the language and the text, which tells apart rows that share an id.

    ``toxicity`` is the highest log likelihood ratio, over all runs of ``WINDOW`` units, of a model of the
    ``toxic`` documents to that of the trusted ones: a few insults stand out however long the text. It is 0 without toxic ones.

    Texts are dealt into blocks of similar size, trusted ids with them. Each block reports its distinct n-grams
    once, with their counts in trusted text; those are summed over all blocks into sharded count tables and
    joined back, and the block is scored with that slice of the model alone. So no task needs the
    whole model, and no n-gram is shuffled once per occurrence.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0

    def block(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 + chars // BLOCK_CHARS)).cast("int").alias("block")
    dealt = docs.select("doc_id", content("lang", "text").alias("content"), "lang", "text", block(F.coalesce("doc_id", F.length("text")))).repartition("block")
    learnt = trusted.select("doc_id", F.lit(0).alias("toxic"))
    if toxic is not None:
        learnt = learnt.union(toxic.select("doc_id", F.lit(1)))
    blocks = count_blocks(dealt, learnt.where("doc_id IS NOT NULL").select("doc_id", "toxic", block(F.col("doc_id"))))
    kinds = ["count"] if toxic is None else ["count", "toxic"]
    counts = count_ngrams(blocks, kinds)
    ratio = F.log(F.col(kinds[-1]) / F.col("count")).cast("float").alias("ratio")
    model = stored(probabilities(counts, _discounts(counts, kinds), kinds).select("gram", F.col("count").alias("p"), ratio),
                   "ngram-probabilities")

    def scored(key: tuple, rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        model = model.sort_values("gram")
        known, costs = model["gram"].to_numpy(), -np.log(model["p"].to_numpy())

        ratios = model["ratio"].to_numpy(np.float64)

        def score(text: str | None) -> tuple[float | None, float | None]:
            if not text:
                return None, None
            at = np.searchsorted(known, ngrams(text))
            sums = np.concatenate([[0.0], np.cumsum(ratios[at])])
            width = min(WINDOW, len(at))
            return float(np.exp(costs[at].mean())), float((sums[width:] - sums[:-width]).max())
        scores = pd.DataFrame([score(t) for t in rows["text"]], rows.index, ["perplexity", "toxicity"], "float64")
        return pd.DataFrame({"doc_id": rows["doc_id"], "content": rows["content"], "lang": rows["lang"], "units": rows["text"].str.len().fillna(0)}).join(scores)
    slices = blocks.select("block", "gram").join(model, "gram")
    return dealt.groupBy("block").cogroup(slices.groupBy("block")).applyInPandas(
        scored, "doc_id long, content long, lang string, units long, perplexity double, toxicity double")


def judge(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          quantile: float = 0.95, slack: float = 1.1, deviation: float = 2.0, toxic: DataFrame | None = None,
          false_alarms: float = 0.01) -> DataFrame:
    """Decide for each document whether it reads like trusted text of its language and holds no toxic wording.

    ``trusted`` holds the ids of trusted documents in a column ``doc_id``. The model learns from most of them.
    The others, chosen by a hash of the id, show what unseen good text scores, which a small corpus makes
    much higher than learnt text: a document is kept if its perplexity is at most ``slack`` times the
    ``quantile`` of theirs in its language, or in all languages where that one has none.
    Short texts vary more, so the limit is raised by the standard error of a text's mean surprise,
    ``deviation`` being the standard deviation of one character's.

    ``toxic`` holds the ids of documents known to be toxic, for a second model. A document is rejected if any few
    words in a row are so much likelier under it that, if the model of trusted text were true, at most a share
    ``false_alarms`` of such documents would be rejected by chance. By Markov's inequality that is a
    likelihood ratio of the number of places in the text over ``false_alarms``.

    Returns ``doc_id``, ``content``, ``lang``, ``perplexity``, ``limit`` and ``keep`` for every row. A null or
    empty text has no perplexity and is not kept. A null language counts as one of its own. With no
    trusted text held back there is no limit and every text is kept. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    learnt = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) > 0
    scores = stored(perplexities(rows, known.where(learnt), None if toxic is None else toxic.select(
        F.col("doc_id").cast("long").alias("doc_id")).distinct()), "perplexities")
    limit = F.percentile_approx("perplexity", quantile, 1000) * slack
    unseen = scores.join(known.where(~learnt), "doc_id", "left_semi")
    by_lang = unseen.groupBy(F.coalesce("lang", F.lit("")).alias("of_lang")).agg(limit.alias("own_limit"))
    overall = unseen.agg(limit).first()[0]
    return (scores.join(by_lang, F.coalesce(scores["lang"], F.lit("")) == by_lang["of_lang"], "left")
            .withColumn("limit", F.coalesce("own_limit", F.lit(overall).cast("double")) * F.exp(
                deviation / F.sqrt(F.greatest("units", F.lit(1)))))
            .select("doc_id", "content", "lang", "perplexity", "limit", (
                F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
                & (F.col("toxicity") <= F.log(F.col("units") / false_alarms))).alias("keep")))


def keep_good(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
              **options: float | DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects.

    Rows are dropped by their language and text, so a good one that shares its id with a bad one stays, and bad
    ones without an id go.
    """
    rejected = stored(judge(docs, trusted, doc_id, text, lang, **options).where("NOT keep").select(
        F.col("content").alias("rejected")).distinct(), "rejected")
    return docs.join(rejected, content(lang, text) == rejected["rejected"], "left_anti")
