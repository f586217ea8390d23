"""Rating rules by name and handed in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.operators import ratings as RT

DAY = dt.datetime(2024, 3, 31)
ACTIONS = [("U1", 5, DAY - dt.timedelta(days=60), "POSITIVE", 2, 0, 0), ("U1", 6, DAY - dt.timedelta(days=15), None, 0, 1, 0),
           ("C1", 6, DAY, None, 1, 0, 0), ("U2", 6, DAY - dt.timedelta(days=30), None, 0, 0, 0)]


def test_a_rule_may_use_every_column_of_the_action_row(spark):
    actions = spark.createDataFrame(ACTIONS, S.ACTION_SCHEMA)
    faded = {(r["user_id"], r["product_id"]): r["rating"] for r in RT.ratings(actions, RT.fading(actions)).collect()}
    assert faded == {("U1", 5): 1.25, ("U1", 6): pytest.approx(4 * 0.5 ** 0.5), ("U2", 6): 0.0}
    own = RT.ratings(actions, F.col("views") + F.dayofmonth("last_action")).collect()
    assert {(r["user_id"], r["product_id"]): r["rating"] for r in own} == {("U1", 5): 2 + 31, ("U1", 6): 16, ("U2", 6): 1}


def test_the_named_rule_equals_its_own_expression_and_others_fail(spark):
    actions = spark.createDataFrame(ACTIONS, S.ACTION_SCHEMA)
    assert sorted(RT.ratings(actions, RT.rating("explicit")).collect()) == sorted(RT.ratings(actions).collect())
    with pytest.raises(ValueError, match="explicitt"):
        RT.ratings(actions, "explicitt")
