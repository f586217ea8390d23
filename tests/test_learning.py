"""Ratings split, ALS properties on a planted low-rank matrix and model save/load."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from nestrec.operators import ratings as RT
from nestrec.tables import load


def _planted(spark, n_users=60, n_items=50, rank=3, seed=0):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(n_users, rank)), rng.normal(size=(n_items, rank))
    full = u @ v.T
    mask = rng.random(full.shape) < 0.5
    rows = [(f"U{i}", i, 5_000_000_000 + j, float(full[i, j])) for i in range(n_users) for j in range(n_items)
            if mask[i, j]]
    return spark.createDataFrame(rows, "user_id string, user_num bigint, product_id bigint, rating float")


def test_split_is_stable_and_near_eighty_twenty(spark):
    df = _planted(spark, 200, 100)
    a = RT.split(df, seed=7)
    b = RT.split(df.repartition(5), seed=7)
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("part") == "test").count() / a.count()
    assert 0.18 < share < 0.22
