"""Mixing sources to target weights through a tree such as domain, language and source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

PATH_SEPARATOR = "\x1f"


def words(text: str) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float],
                  total_tokens: float) -> DataFrame:
    """Split ``total_tokens`` down the tree whose leaves hold at most ``capacity`` tokens each.

    ``weights`` maps a path, such as ``("web",)`` or ``("web", "en")``, to its weight among its
    siblings; a path without an entry weighs 1, and one that weighs 0 gets nothing, nor does it count
    as room of the nodes above it. A node that cannot use its share leaves the shortage to its siblings in proportion to their weights. Only
    what a whole subtree cannot hold goes to the siblings of its parent, and so on upwards.

    Returns ``leaves`` with a ``budget`` column. The method fills every family of siblings to one
    common level of tokens per weight: with siblings ordered by capacity per weight, the highest level that
    what is left after the smaller ones allows is that level.
    """
    known = F.create_map(*(F.lit(x) for path, w in weights.items() for x in (PATH_SEPARATOR.join(path), float(w)))) \
        if weights else F.create_map().cast("map<string,double>")

    def weight(path: Sequence[str]) -> Column:
        return F.coalesce(known[F.concat_ws(PATH_SEPARATOR, *path)], F.lit(1.0))
    open_to_all = F.least(F.lit(1.0), *(weight(levels[:depth]) for depth in range(1, len(levels) + 1))) > 0
    budgets = leaves.withColumn("usable", F.when(open_to_all, F.col("capacity")).otherwise(0.0)).withColumn(
        "budget", F.lit(float(total_tokens)))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = budgets.groupBy(path).agg(F.sum("usable").alias("room"), F.first("budget").alias("to_share")).withColumn(
            "weight", weight(path))
        family = Window.partitionBy(*parent)
        by_fill = family.orderBy(F.col("room") / F.greatest("weight", F.lit(1e-300)), path[-1])
        smaller = F.coalesce(F.sum("room").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavier = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.when(heavier > 0, (F.col("to_share") - smaller) / heavier))
        nodes = nodes.withColumn("share", F.coalesce(
            F.least("room", F.col("weight") * F.max("level").over(family)), F.lit(0.0)))
        budgets = budgets.drop("budget").join(nodes.select(*path, F.col("share").alias("budget")), path)
    return budgets.drop("usable")


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float], tokens: Column,
        doc_id: str = "doc_id", total_tokens: float | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose how often each document is used so that the mixture meets the target weights.

    ``levels`` names the tree's levels from the top and gives an SQL expression for each; a null value
    counts as the value ``unknown``. ``tokens`` counts a document's tokens. ``total_tokens`` is the
    size of the mixture, by default that of the corpus; no document is used more than
    ``max_epochs`` times, so the mixture is smaller if the corpus cannot fill it.

    Each leaf reads its documents in epochs, every epoch in another order drawn from ``seed``, and
    stops before the document that would exceed its budget. Returns the rows of ``docs`` that are
    used at least once with ``repeats``, the number of their uses; a column of that name is
    replaced. Rows with the same id and size are used alike, documents without tokens come with
    their neighbours in the order, and an empty table gives an empty result.

    The prefix of the last epoch is found without sorting a leaf in one task: its documents are
    dealt into about as many slots as each slot holds documents, slots are summed first, and
    only the slot in which the budget ends is read in order.
    """
    names = list(levels)
    inner = [f"level_{i}" for i in range(len(names))]
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), tokens.alias("tokens"), *(
        F.coalesce(F.expr(levels[n]).cast("string"), F.lit("unknown")).alias(i) for n, i in zip(names, inner, strict=True)))
    sizes = stored(rows.select("doc_id", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), *inner), "sizes")
    leaves = stored(sizes.groupBy(inner).agg(F.sum("tokens").alias("size"), F.count("*").alias("docs")), "leaves")
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("size")).first()[0] or 0
    plan = stored(
        share_budgets(leaves.withColumn("capacity", F.col("size") * float(max_epochs)), inner, weights, total_tokens)
        .where("budget >= 1 AND size > 0")
        .withColumn("epochs", F.floor((F.col("budget") + 1e-6) / F.col("size")))
        .withColumn("rest", F.floor(F.col("budget") + 1e-6) - F.col("epochs") * F.col("size"))
        .withColumn("slots", F.ceil(F.sqrt("docs"))).select(*inner, "epochs", "rest", "slots"), "leaf-plan")

    draw = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    place = F.struct(F.pmod(draw, F.col("slots")).alias("slot"), draw.alias("draw"), F.col("doc_id").alias("doc_id"))
    dealt = sizes.join(plan, inner).withColumn("place", place)
    slots = dealt.groupBy(*inner, "rest", F.col("place.slot").alias("slot")).agg(F.sum("tokens").alias("held"))
    through = slots.withColumn("end", F.sum("held").over(Window.partitionBy(*inner).orderBy("slot")))
    last = through.withColumn("start", F.col("end") - F.col("held"))
    partly = last.where("start <= rest AND end > rest").select(*inner, "slot", "start")
    in_order = Window.partitionBy(*inner, "slot").orderBy("place.draw", "place.doc_id")
    cut = (dealt.withColumn("slot", F.col("place.slot")).join(partly, [*inner, "slot"])
           .withColumn("end", F.col("start") + F.sum("tokens").over(in_order))
           .groupBy(inner).agg(F.min("slot").alias("cut_slot"),
                               F.max(F.when(F.col("end") <= F.col("rest"), F.col("place"))).alias("cut")))
    plan = stored(plan.join(cut, inner, "left"), "cut-points")
    in_prefix = (F.col("rest") > 0) & (
        F.coalesce(F.pmod(draw, F.col("slots")) < F.col("cut_slot"), F.lit(True))
        | F.coalesce(place <= F.col("cut"), F.lit(False)))
    used = (rows.select("row", "doc_id", *inner).join(plan, inner)
            .withColumn("repeats", (F.col("epochs") + in_prefix.cast("int")).cast("int")).where("repeats > 0"))
    kept = [c for c in docs.columns if c.lower() != "repeats"]
    return used.select(*(F.col("row").getField(c).alias(c) for c in kept), "repeats")
