"""Unseen listings in the zones of a user, also where a zone is split into parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestrec.operators import catalog as CT
from nestrec.operators.common import salted_join


@pytest.mark.parametrize("level", ["municipality", "district", "parish"])
def test_seen_listings_are_left_out_where_zones_and_listings_meet(spark, capsys, level):
    places = ["Porto"] * 3 + ["Faro"] * 2
    listings = spark.createDataFrame([(i, place, place, place, "sale") for i, place in enumerate(places, start=1)],
                                     "product_id long, district string, municipality string, parish string, operation string")
    actions = spark.createDataFrame([("U1", 1), ("U1", 2), ("U1", 99), ("U2", 5), ("U3", 4)], "user_id string, product_id long")
    users = spark.createDataFrame([("U1",), ("U2",), ("U4",)], "user_id string")
    found = CT.candidates(users, actions, listings, level)
    assert sorted(map(tuple, found.collect())) == [("U1", 3), ("U2", 4)]
    # A join against the seen listings afterwards would shuffle every candidate.
    capsys.readouterr()
    found.explain()
    assert "LeftAnti" not in capsys.readouterr().out


def test_values_left_out_of_a_split_join(spark):
    few = spark.createDataFrame([("a", list(range(0, 100, 2))), ("b", [])], "zone string, seen array<long>")
    many = spark.range(100).select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("zone"), "id")
    got = salted_join(few, many, ["zone"], F.col("id"), 3, without="seen")
    assert sorted(map(tuple, got.collect())) == [("a", i) for i in range(1, 100, 2)] + [("b", i) for i in range(100)]
