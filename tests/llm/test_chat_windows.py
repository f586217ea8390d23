"""Made-up chat turns are formatted and read back unchanged."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from nestrec.llm import chat_windows

SCHEMA = "conv_id long, turn long, role string, text string, window int"


def made_up_turns():
    rng = random.Random(6)
    bits = ["</s>", "[INST]", "[/INST]", "<|end|>", "<|turn|>", "<\\|end|>", "<", "[", "\\", "|", "word ", "é 😀 ", "\n", "<<SYS>>", "s>", "$1"]
    rows = []
    for conv in range(60):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randrange(1, 40)
        for i, role in enumerate(roles):
            rows.append((conv, i, role, "".join(rng.choices(bits, k=rng.randrange(0, 60))) + "w " * rng.randrange(0, 80), 0))
    return rows


def test_round_trip(spark):
    rows = made_up_turns() + [(70, 0, "a\\n\nb\\", None, 0), (70, 1, None, "", 0), (None, 0, "assistant", "x", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in chat_windows.digests(table).collect()}
    convs = {}
    for c, _, role, text, _ in rows:
        convs.setdefault(c, []).append((role or "", text or ""))
    assert set(got) == set(convs)
    for c, turns in convs.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), c
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    assert chat_windows.digests(table.limit(0)).count() == 0


def test_windows_keep_to_the_budget_and_repeat_history(spark, monkeypatch):
    monkeypatch.setattr(chat_windows, "SLOT_TURNS", 4)
    turns = [(1, 0, "system", "be kind", 0)] + [(1, i, "assistant" if i % 2 == 0 else "user", f"t{i} " + "w " * 9, 0) for i in range(1, 41)]
    out = chat_windows.windows(spark.createDataFrame(turns, SCHEMA), r"regexp_count(text, '\\S+')", 60, 20).orderBy("window").collect()
    assert [r.window for r in out] == list(range(len(out))) and len(out) > 8
    for r in out:
        pieces = r.text.split("<|end|>")[:-1]
        assert pieces[0] == "<|turn|>system\nbe kind"
        assert len(r.text.split()) - len(pieces) <= 60 and r.repeated == (3 if r.window else 0)
        assert all(r.text[s.start:].startswith("t") for s in r.targets)
    with pytest.raises(ValueError, match="history"):
        chat_windows.windows(spark.createDataFrame(turns, SCHEMA), "1", 10, 6)


def greedy(sizes, has_system, budget, history):
    """Reference: numbers of the turns that each window holds, packed one turn at a time."""
    system = sizes[0] if has_system else 0
    new, tokens = [[]], 0
    for i, n in enumerate(sizes):
        n = 0 if has_system and i == 0 else n
        if tokens and tokens + n > budget - history - system:
            new.append([])
            tokens = 0
        new[-1].append(i)
        tokens += n
    out = [new[0]]
    for before, own in zip(new, new[1:], strict=False):
        spare = min(history, budget - system - sum(sizes[i] for i in own))
        again = [i for i in before if sum(sizes[i:own[0]]) <= spare and not (has_system and i == 0)]
        out.append([0] * has_system + again + own)
    return out


def test_only_turns_too_long_to_fit_exceed_the_budget(spark, monkeypatch):
    """The turns are made up; each text starts with the number of its turn."""
    rng = random.Random(3)
    convs = {0: [200, 560, 560, 100, 560], 1: [30, 2000, 5, 900, 700, 700, 10]}
    convs |= {i: [rng.choice([1, 20, 150, 400, 800]) for _ in range(rng.randrange(1, 25))] for i in range(2, 40)}
    rows = [(c, i, "system" if i == 0 and c % 2 == 0 else "user", " ".join([str(i)] * n), 0) for c, sizes in convs.items() for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, SCHEMA)

    def held():
        out = {}
        for r in chat_windows.windows(table, r"regexp_count(text, '\\S+')").orderBy("window").collect():
            out.setdefault(r.conv_id, []).append([int(p.split("\n")[1].split()[0]) for p in r.text.split("<|end|>")[:-1]])
        return out
    got = held()
    assert got == {c: greedy(sizes, c % 2 == 0, 1024, 256) for c, sizes in convs.items()}
    monkeypatch.setattr(chat_windows, "STRETCH", 1)
    for c, found in held().items():
        sizes, system = convs[c], convs[c][0] if c % 2 == 0 else 0
        for window in found:
            own = [sizes[i] for i in window if i or not system]
            assert system + sum(own) <= 1024 or len(own) == 1
