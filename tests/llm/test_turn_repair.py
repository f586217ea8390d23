"""Repairs against a search through all edits in order of cost."""

from __future__ import annotations

import heapq
import random
import re

from nestrec.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and first audit by trying edits in order of cost and audit; written roles are checked at the end."""
    most = len(roles) + 3
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, turn, written = heapq.heappop(queue)
        if turn == len(roles) and SOUND.fullmatch(written):
            return cost, audit
        state = (turn, written[:1], written[-1:], len(written) % 2, audit) if len(written) <= most else None
        if state is None or state in seen or not re.fullmatch("(s?(ua)*u?)?", written):
            continue
        seen.add(state)
        steps = [("I", 3, 0, r) for r in "ua"]
        if turn < len(roles):
            steps.append(("D", 4, 1, ""))
            if faults[turn] != "x":
                more = 3 * (faults[turn] == "t")
                steps += [("K", more, 1, roles[turn])] + [("R", 3 + more, 1, r) for r in "ua"]
        for edit, price, read, role in steps:
            heapq.heappush(queue, (cost + price, audit + edit, turn + read, written + role))
    raise AssertionError("no repair")


def test_auction_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(2)
    for _ in range(400):
        n = rng.randrange(8)
        roles = "".join(rng.choice("uauas-") for _ in range(n))
        faults = "".join(rng.choice("---tx") for _ in range(n))
        assert turn_repair.Auction(roles, faults).trace() == cheapest(roles, faults), (roles, faults)


def test_blocks_do_not_change_the_repair(monkeypatch):
    rng = random.Random(3)
    cases = [("".join(rng.choice("uauas-") for _ in range(n)), "".join(rng.choice("---tx") for _ in range(n))) for n in (63, 64, 65, 200)]
    found = [turn_repair.Auction(*c).trace() for c in cases]
    monkeypatch.setattr(turn_repair, "BLOCK", 1000)
    assert found == [turn_repair.Auction(*c).trace() for c in cases]


def test_repairs_of_a_table(spark):
    # Made-up turns with the faults that the repair has to find.
    long = [("long", i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    rows = [("sound", 0, "system", "Be kind."), ("sound", 1, "user", "Hi!"), ("sound", 2, "assistant", "Hello. "),
            ("late", 5, "assistant", "Yes."), ("late", 2, "user", "Is it"), ("late", None, None, "x."), ("late", 9, "user", " \t"),
            ("twice", 1, "user", "So"), ("twice", 1, "user", "So"), ("twice", 2, "assistant", "Yes."), ("twice", 3, "user", "So"),
            ("null", None, None, None), (None, 1, "user", "Who?"), ("big", 0, "user", "word " * 200_000 + "end.")]
    table = spark.createDataFrame([(t, r, x, c, 0) for c, t, r, x in rows + long], "turn int, role string, text string, conv_id string, cost int")
    ids = spark.createDataFrame([("gone",), ("sound",), ("gone",), ("late",), ("twice",), ("null",), (None,), ("big",), ("long",)], "conv_id string")
    found = turn_repair.repair(table).collect()
    got = {r["conv_id"]: (*r[1:8], [(t["role"], t["text"]) for t in r["repaired"]]) for r in found}
    assert len(found) == len(got) == 7
    assert got["sound"] == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")])
    assert got["late"] == (5, 1, 0, 1, 1, 11, "DKKD", [("user", "Is it"), ("assistant", "Yes.")])
    assert got["twice"] == (0, 0, 2, 1, 1, 11, "KDKD", [("user", "So"), ("assistant", "Yes.")])
    assert got["null"] == (0, 1, 0, 0, 0, 4, "D", [])
    assert got[None] == (0, 0, 0, 0, 0, 3, "KI", [("user", "Who?"), ("assistant", "")])
    assert got["big"][5:7] == (3, "KI") and got["big"][7][0][1].endswith("end.")
    assert got["long"][:7] == (0, 0, 0, 0, 0, 0, "K" * 20_000)
    named = {r["conv_id"]: r for r in turn_repair.repair(table, ids).collect()}
    assert set(named) == {"gone", *got}
    assert named[None]["audit"] == "KI"
    assert tuple(named["gone"][1:]) == (0, 0, 0, 0, 0, 0, "", [])
    assert turn_repair.repair(table.limit(0)).collect() == []


def test_roles_follow_from_the_edits():
    assert turn_repair.repaired_turns("DRIKIR") == [(1, "assistant"), (None, "user"), (2, None), (None, "user"), (3, "assistant")]
    assert turn_repair.repaired_turns("DD") == turn_repair.repaired_turns("") == []
