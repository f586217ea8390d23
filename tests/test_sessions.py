"""Batch sessions against a brute-force sessionizer, with chunks shorter and longer than the gap."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from nestrec.operators import actions as A


def _brute(rows, gap_s):
    out = []
    by_pair = {}
    for user, product, t in rows:
        if user is not None and product is not None:
            by_pair.setdefault((user, product), []).append(t)
    for (user, product), times in by_pair.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if (t - last).total_seconds() > gap_s:
                out.append((user, product, start, last + dt.timedelta(seconds=gap_s), n))
                start, n = t, 0
            last = t
            n += 1
        out.append((user, product, start, last + dt.timedelta(seconds=gap_s), n))
    return sorted(out)


@pytest.mark.parametrize("chunk", ["10 seconds", "1 minute", "1 hour"])
def test_sessions_match_brute_force(spark, chunk):
    rng = np.random.default_rng(9)
    base = dt.datetime(2024, 3, 1, 23, 59, 0)
    rows = []
    t = base
    for _ in range(400):        # one hot pair: steps around the 30 s gap, across midnight
        t += dt.timedelta(seconds=int(rng.choice([1, 5, 29, 30, 31, 90])))
        rows.append(("U1", 7, t))
    rows.append(("U1", 7, rows[-1][2]))             # same time twice
    rows += [("U2", 8, base + dt.timedelta(seconds=s)) for s in (0, 30, 60, 91, 200)]
    rows += [(None, 8, base), ("U3", None, base)]   # not valid: never sessioned
    events = spark.createDataFrame(
        [(f"s{i}", t, u, p, "PROPERTY_VIEWED", i) for i, (u, p, t) in enumerate(rows)],
        "session_id string, event_time timestamp, user_id string, product_id bigint, action string, "
        "arrival_seq bigint")
    got = sorted(tuple(r) for r in A.batch_sessions(events, "30 seconds", chunk).collect())
    assert got == _brute(rows, 30)
