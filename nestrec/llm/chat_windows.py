"""Conversations as training text: windows of whole turns within a token budget.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``. Control strings
inside roles and texts get a backslash after their first character, one more than they had, so
taking one away restores them. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

TURN, END = "<|turn|>", "<|end|>"
#: What follows the first character of a control string: this template's marks and other models' common ones.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"
SLOT_TURNS = 256            # turns summed together before sums are run through a conversation
STRETCH = 16                # a stretch of a conversation that is cut on its own, in budgets


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def windows(turns: DataFrame, tokens: str, budget: int = 1024, history: int = 256, conv_id: str = "conv_id",
            turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Cut every conversation into windows of at most ``budget`` tokens.

    ``tokens`` is an SQL expression that counts a turn's tokens. Turns are never cut: a window closes before the
    turn that would not fit any more, so only one that is too long by itself, with the system turn, exceeds the
    budget. A window after the first repeats the opening system turn, if there is one, and the turns before it
    that start at most ``history`` tokens back, as far as the budget allows. Room for both is set aside.
    Only assistant turns are targets, each in the one window where it is new; where it is repeated
    it is masked. ``history`` must be at most half the budget.

    Prefix sums of the counts split long conversations into stretches of bounded length, which are cut into windows
    independently; a stretch starts with a new window.

    Returns ``conv_id``, ``window`` from 0 in order, ``text``, ``repeated`` (how many leading turns were in an
    earlier window) and ``targets``, an array of structs (start, end) in code points, end exclusive.
    Turns with the same number follow each other by role and text, null ones first; null roles and
    texts count as empty; repeated rows are turns of their own; an empty table gives an empty result.
    """
    if not 0 <= history <= budget - history:
        raise ValueError("history must be between 0 and half the budget")
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.expr(tokens), F.lit(0)).cast("long").alias("tokens")).withColumn(
        "slot", F.floor(F.coalesce("turn", F.lit(-1)) / SLOT_TURNS))
    slots = rows.groupBy("conv_id", "slot").agg(F.sum("tokens").alias("held"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("conv_id").alias("of_conv"), F.col("slot").alias("of_slot"), *(
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("held", "turns")))
    in_slot = Window.partitionBy("conv_id", "slot").orderBy("turn", "role", "text")
    start = F.col("held_before") + F.sum("tokens").over(in_slot.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    placed = stored(
        rows.join(slots, rows["conv_id"].eqNullSafe(slots["of_conv"]) & (rows["slot"] == slots["of_slot"]))
        .withColumn("at", F.col("turns_before") + F.row_number().over(in_slot) - 1).withColumn("start", start)
        .select("conv_id", "at", "start", "tokens", F.floor((F.col("start") + F.col("at")) / (STRETCH * budget)).alias("stretch"),
                "role", "text"), "placed-turns")
    opening = (F.col("at") == 0) & (F.col("role") == "system")
    system = placed.where(opening).select(F.col("conv_id").alias("system_conv"), F.col("tokens").alias("system_tokens"),
                                          F.col("role").alias("system_role"), F.col("text").alias("system_text"))

    # A window's new turns: each one joins the open window if it fits, and opens the next if not.
    sizes = placed.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list(F.struct(
        "at", "start", F.when(opening, 0).otherwise(F.col("tokens")).alias("tokens")))).alias("turns"))
    sizes = sizes.join(system, sizes["conv_id"].eqNullSafe(system["system_conv"]), "left").withColumn(
        "system_tokens", F.coalesce("system_tokens", F.lit(0)))
    room = F.lit(budget - history) - F.col("system_tokens")
    span = "struct<first:bigint,opens:bigint,tokens:bigint>"

    def packed(acc: Column, t: Column) -> Column:
        fits = (acc["open"]["tokens"] + t["tokens"] <= room) | (acc["open"]["tokens"] == 0)
        return F.when(acc["open"].isNotNull() & fits, F.struct(acc["closed"].alias("closed"), F.struct(
            acc["open"]["first"].alias("first"), acc["open"]["opens"].alias("opens"),
            (acc["open"]["tokens"] + t["tokens"]).alias("tokens")).alias("open"))).otherwise(F.struct(
                F.when(acc["open"].isNull(), acc["closed"]).otherwise(F.array_append(acc["closed"], acc["open"])).alias("closed"),
                F.struct(t["at"].alias("first"), t["start"].alias("opens"), t["tokens"].alias("tokens")).alias("open")))
    spans = stored(sizes.select("conv_id", "stretch", "system_tokens", F.explode(F.aggregate(
        "turns", F.struct(F.array().cast(f"array<{span}>").alias("closed"), F.lit(None).cast(span).alias("open")), packed,
        lambda acc: F.array_append(acc["closed"], acc["open"]))).alias("span")).select(
        F.col("conv_id").alias("of_conv"), F.col("stretch").alias("of_stretch"), "span.*",
        F.greatest(F.lit(0), F.least(F.lit(history), budget - F.col("system_tokens") - F.col("span.tokens"))).alias("spare")), "spans")
    by_first = Window.partitionBy("of_conv").orderBy("first")
    spans = spans.select("*", (F.row_number().over(by_first) - 1).cast("long").alias("window"), F.lead("opens").over(by_first).alias("next_opens"),
                         F.lead("spare").over(by_first).alias("next_spare"))
    by_stretch = spans.groupBy("of_conv", "of_stretch").agg(F.array_sort(F.collect_list(F.struct(
        "first", "window", "next_opens", "next_spare"))).alias("spans"))
    numbered = placed.join(by_stretch, placed["conv_id"].eqNullSafe(by_stretch["of_conv"]) & (
        placed["stretch"] == by_stretch["of_stretch"])).withColumn(
        "span", F.element_at(F.filter("spans", lambda s: s["first"] <= F.col("at")), -1))
    again = F.when(~opening & (F.col("span.next_opens") - F.col("start") <= F.col("span.next_spare")), F.array(
        F.col("span.window") + 1)).otherwise(F.array().cast("array<bigint>"))
    uses = numbered.select("conv_id", "at", "role", "text", F.col("span.window").alias("new_in"), F.explode(
        F.concat(F.array("span.window"), again)).alias("window"))
    later = spans.where("window > 0").select("of_conv", "window")
    uses = uses.union(later.join(system, later["of_conv"].eqNullSafe(system["system_conv"])).select(
        "of_conv", F.lit(0).cast("long"), "system_role", "system_text", F.lit(0).cast("long"), "window"))

    name = F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(TURN), escaped(name), F.lit("\n"))
    piece = F.struct("at", head.alias("head"), escaped(F.col("text")).alias("body"), (F.col("new_in") < F.col("window")).alias("old"),
                     ((F.col("role") == "assistant") & (F.col("new_in") == F.col("window"))).alias("target"))
    gathered = uses.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    marked = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(t["target"], F.array_append(acc["targets"], F.struct(
                (acc["at"] + F.length(t["head"])).alias("start"),
                (acc["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end")))).otherwise(acc["targets"]).alias("targets")),
        lambda acc: acc["targets"])
    return gathered.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["old"])).alias("repeated"), marked.alias("targets"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and targets that the windows of ``windows`` hold, one row per conversation.

    Returns ``conv_id``, ``turns`` (structs of role and text, each turn once, in order), ``targets`` (the
    texts under the loss mask, in order) and ``formatted_chars``.
    """
    def turn(piece: Column) -> Column:
        cut = F.instr(piece, F.lit("\n"))
        role = unescaped(F.substring(piece, F.lit(len(TURN) + 1), cut - len(TURN) - 1))
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(role.alias("role"), unescaped(F.substring(piece, cut + 1, F.length(piece))).alias("text"))
    pieces = F.split("text", r"<\|end\|>", -1)
    fresh = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    masked_in = F.transform("targets", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    per_window = formatted.select("conv_id", F.length("text").alias("chars"), F.struct(
        "window", F.transform(fresh, turn).alias("turns"), masked_in.alias("targets")).alias("held"))
    held = per_window.groupBy("conv_id").agg(F.array_sort(F.collect_list("held")).alias("held"), F.sum("chars").alias("formatted_chars"))
    return held.select("conv_id", F.flatten("held.turns").alias("turns"), F.flatten("held.targets").alias("targets"), "formatted_chars")


def digests(turns: DataFrame) -> DataFrame:
    """Format conversations and summarise, from the formatted text alone, what it holds.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break per turn), ``loss_chars``
    and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``.
    """
    held = read_back(windows(turns, r"regexp_count(text, '\\S+')"))
    loss = F.array_join("targets", "")
    return held.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias(
            "turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
