"""The cheapest repair of conversations whose turns are broken or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The ways to
reach one by keeping, relabelling, deleting and inserting turns form a lattice: a node is the number
of turns read and the role written last, an arc is one edit with its cost. An auction finds the
shortest path through it. Every node has a price, never more than the cost still to come; a path grows
along the arc with the least cost and price, and shrinks where a node's price can rise. Arcs that
are tight at the final prices are those of cheapest repairs, and the path is traced along them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of leaving in a turn whose text breaks off.
DELETE, INSERT, KEEP, REROLE, BROKEN = 4, 3, 0, 3, 3
#: The role written last: none, system, user or assistant. A repair may end after the first or the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
END = (-1, START)
BLOCK = 64          # turns between layers of the lattice whose prices are settled in advance
WORD = r"[^\x20\x09-\x0D]"


class Auction:
    """Prices over the lattice of one conversation.

    ``roles`` holds each turn's initial and ``faults`` its fault: ``x`` must be deleted, ``t`` breaks off, ``-`` is sound.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults = roles, faults
        self.prices = np.zeros((len(roles) + 1, 4), dtype=np.int64)
        self.settled = np.zeros((len(roles) + 1, 4), dtype=bool)
        # Prices settle from the end in blocks, so that no path is longer than a block.
        for turn in range(len(roles) - len(roles) % BLOCK, -1, -BLOCK):
            for last in range(4):
                self.settle((turn, last))

    def arcs(self, node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
        """Edits that can follow, in the order of their initials: initial, cost and the node they lead to."""
        turn, last = node
        role, then = ("a", ASSISTANT) if last == USER else ("u", USER)
        if turn == len(self.roles):
            return [("", 0, END)] * (last in ENDS) + [("I", INSERT, (turn, then))]
        found = [("D", DELETE, (turn + 1, last)), ("I", INSERT, (turn, then))]
        if self.faults[turn] != "x":
            more = BROKEN if self.faults[turn] == "t" else 0
            if self.roles[turn] == role:
                found.append(("K", KEEP + more, (turn + 1, then)))
            elif self.roles[turn] == "s" and last == START:
                found.append(("K", KEEP + more, (turn + 1, SYSTEM)))
            found.append(("R", REROLE + more, (turn + 1, then)))
        return found

    def price(self, node: tuple[int, int]) -> int:
        return 0 if node == END else int(self.prices[node])

    def settle(self, origin: tuple[int, int]) -> int:
        """Bid until a path of tight arcs leads from ``origin`` to a known price: its own price is then its distance."""
        path = [origin]
        while path[-1] != END and not self.settled[path[-1]]:
            node = path[-1]
            least, then = min((cost + self.price(to), to) for _, cost, to in self.arcs(node))
            if self.prices[node] < least:
                self.prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(then)
        for node in path:
            if node != END:
                self.settled[node] = True
        return self.price(origin)

    def trace(self) -> tuple[int, str]:
        """The least cost and the first, in alphabetical order, of the edits that reach it."""
        cost, node, edits = self.settle((0, START)), (0, START), []
        while node != END:
            # A price that is not settled may be too low and its arc only look tight.
            edit, node = next((e, to) for e, c, to in self.arcs(node) if c + self.price(to) == self.price(node)
                              and (to == END or c + self.settle(to) == self.price(node)))
            edits.append(edit)
        return cost, "".join(edits)


def repaired_turns(edits: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation, the turn its text comes from and its new role, where it has one."""
    written = len(edits) - edits.count("D")
    found, turn = [], 0
    for edit in edits:
        if edit in "IR":
            role = ROLES["ua"[(len(found) - written % 2) % 2]]
            found.append((None if edit == "I" else turn, role))
        elif edit == "K":
            found.append((turn, None))
        turn += edit != "I"
    return found


def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    known: dict[tuple[str, str], tuple] = {}
    for key in zip(roles, faults, strict=True):
        if key not in known:
            cost, audit = Auction(*key).trace()
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(key[0], key[0][1:], strict=False))
            known[key] = cost, audit, illegal, [{"turn": t, "role": r} for t, r in repaired_turns(audit)]
    return pd.DataFrame([known[key] for key in zip(roles, faults, strict=True)], columns=["cost", "audit", "illegal", "turns"])


def repair(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
           role: str = "role", text: str = "text") -> DataFrame:
    """Find faults in conversations and repair each at the least cost.

    A turn is ``blank`` if its text has no word, else ``duplicate`` if an earlier turn has its role and text, else
    ``truncated`` if it does not end in a full stop, question or exclamation mark. Blank and
    duplicate turns are always deleted. Returns one row per conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), the number of turns with each fault, ``illegal`` (pairs of neighbours whose roles
    cannot follow each other), ``cost``, ``audit`` (initials of the edits Delete, Insert, Keep and Rerole in order, the first in
    the alphabet among equally cheap ones) and ``repaired``, the roles and texts that result.

    Turns are taken by number, those without one first; turns of one number by role and text. Null roles
    and texts are read as empty, turns with a null ``conv_id`` form one conversation, and other columns are not read.
    ``conversations`` may name ids, in a column called like ``conv_id``, that are reported even if they have no turn:
    with zeros, an empty audit and nothing repaired. An empty table without them gives an empty result.

    Conversations with the same faults are repaired once per batch; texts never leave the JVM. The work on a conversation grows in
    proportion to its turns. Its turns meet in one row, as its audit and repaired turns do in the result.
    """
    said = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("place") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    # Among equal turns the first is the one that is not a duplicate, so its place comes before the fault.
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "place", fault.alias("fault"))))
    grouped = said.withColumn("place", earlier).groupBy("conv_id").agg(ordered.alias("said"))
    if conversations is not None:
        named = conversations.select(F.col(conv_id).alias("named")).distinct()
        grouped = named.join(grouped, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(F.col("named").alias("conv_id"), "said")
    grouped = grouped.withColumn("said", F.coalesce("said", F.array()))

    def letters(letter: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform("said", letter), "")

    def number(fault: str) -> Column:
        return F.size(F.filter("said", lambda s: s["fault"] == fault)).cast("long").alias(fault)
    roles = letters(lambda s: F.when(s["role"].rlike("^[sua]"), F.substring(s["role"], 1, 1)).otherwise("-"))
    faults = letters(lambda s: F.when(s["fault"] == "truncated", "t").when(s["fault"].isNotNull(), "x").otherwise("-"))
    numbers = F.array_distinct(F.filter(F.col("said.turn"), lambda t: t.isNotNull()))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    best = F.pandas_udf(_repairs, "cost long, audit string, illegal long, turns array<struct<turn int, role string>>")
    return grouped.withColumn("best", best(roles, faults)).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), number("blank"), number("duplicate"), number("truncated"),
        "best.illegal", "best.cost", "best.audit", F.transform("best.turns", lambda t: F.struct(
            F.coalesce(t["role"], F.get("said", t["turn"])["role"]).alias("role"),
            F.coalesce(F.get("said", t["turn"])["text"], F.lit("")).alias("text"))).alias("repaired"))
