"""Requesting users scored against the most viewed listings, over small built tables."""

from __future__ import annotations

import datetime as dt
import math

from nestrec.operators import scoring as SC
from nestrec.schemas import EVENT_SCHEMA

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def test_grid_scores_each_user_against_the_top_listings(spark):
    # Ids made up for the test: a repeated request, ids that are not 'U' plus a number, a user without factors.
    requests = spark.createDataFrame(
        [(1, "U7"), (2, "U7"), (3, "U1C2"), (4, "C7"), (5, "u7"), (6, "U8")], "request_id bigint, user_id string")
    views = {10: 3, 11: 3, 12: 2, 13: 1}      # 10 and 11 tie; 12 has no factors
    rows, i = [], 0
    for product, n in views.items():
        for _ in range(n):
            rows.append((f"s{i}", T0 + dt.timedelta(seconds=i), "U1", product, "PROPERTY_VIEWED", i))
            i += 1
    rows.append(("x", T0, "U1", 13, "PROPERTY_SAVED", 99))        # not a view
    rows.append(("y", T0, "U1", None, "PROPERTY_VIEWED", 100))    # no listing
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    uf = spark.createDataFrame([(7, [1.0, 2.0]), (12, [5.0, 5.0])], "user_num bigint, features array<float>")
    itf = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 1.0]), (13, [1.0, 1.0])],
                                "product_id bigint, features array<float>")
    got = {(r["user_id"], r["product_id"]): r["prediction"]
           for r in SC.user_product_grid(requests, events, uf, itf, n=3).collect()}
    assert set(got) == {(u, p) for u in ("U7", "U8") for p in (10, 11, 12)}
    assert got[("U7", 10)] == 1.0 and got[("U7", 11)] == 2.0
    assert math.isnan(got[("U7", 12)]) and all(math.isnan(got[("U8", p)]) for p in (10, 11, 12))
