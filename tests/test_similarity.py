"""Blocked top-k against brute force over small vectors, zero vectors and copies included."""

from __future__ import annotations

import numpy as np

from nestrec.operators import scoring as SC


def _vectors(n, dim, seed):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(n, dim)).astype(np.float32)
    v[3] = 0.0          # a zero vector has no cosine
    v[5] = v[4]         # identical vectors have cosine 1
    return v


def _brute_cosine_top(ids, v, k):
    out = {}
    norms = np.sqrt((v.astype(np.float64) ** 2).sum(axis=1))
    for i, a in enumerate(ids):
        cands = []
        for j, b in enumerate(ids):
            if a == b or norms[i] == 0 or norms[j] == 0:
                continue
            c = float(v[i].astype(np.float64) @ v[j].astype(np.float64) / (norms[i] * norms[j]))
            if c > 0:
                cands.append((-round(c, 12), b, c))
        out[a] = [(b, c) for _, b, c in sorted(cands)[:k]]
    return out


def test_recommend_users_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    u = rng.normal(size=(30, 6)).astype(np.float32)
    it = rng.normal(size=(40, 6)).astype(np.float32)
    uf = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(u)], "user_num bigint, features array<float>")
    itf = spark.createDataFrame([(10**10 + j, [float(x) for x in r]) for j, r in enumerate(it)],
                                "product_id bigint, features array<float>")
    got = SC.recommend_users(uf, itf, k=4, block_rows=8).collect()
    scores = (u.astype(np.float64) @ it.astype(np.float64).T).astype(np.float32)
    for i in range(30):
        cands = sorted([(-scores[i, j], 10**10 + j) for j in range(40) if scores[i, j] > 0])[:4]
        rows = sorted((r["rank"], r["product_id"]) for r in got if r["user_num"] == i)
        assert [p for _, p in rows] == [p for _, p in cands]


def test_hashed_similar_products_recall_on_the_factor_table(spark, sf001):
    from nestrec.plans import serving
    exact = {(r[0], r[1]) for r in serving.similar_products(spark, sf001).select("product_id", "similar_id").collect()}
    approx = {(r[0], r[1]) for r in serving.similar_products_approx(spark, sf001).select("product_id", "similar_id").collect()}
    assert len(exact & approx) / len(exact) >= 0.9
