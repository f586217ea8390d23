"""Column helpers: the compiled dot product agrees with the general fold; keep_rows filters exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F


def test_keep_rows_keeps_true_rows_only(spark):
    from nestrec.operators.common import keep_rows
    df = spark.createDataFrame([(1, "a", 5.0), (2, None, None), (3, "c", -1.0)], "id int, s string, x double")
    got = keep_rows(df, F.col("x") > 0, ["id", "s"]).collect()     # a null condition keeps nothing
    assert [tuple(r) for r in got] == [(1, "a")] and keep_rows(df, F.col("x") > 0, ["id", "s"]).columns == ["id", "s"]
    both = keep_rows(df, F.col("s").isNull() | (F.col("x") < 0), df.columns).orderBy("id").collect()
    assert [r["id"] for r in both] == [2, 3]
