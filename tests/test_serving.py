"""Recommendations for unknown users, liked listings, request problems and changes to saved listings."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.operators import reports as R
from nestrec.plans import ingest, reports, serving
from nestrec.tables import load

T0 = dt.datetime(2024, 3, 5, 10)


def test_request_problems_name_the_reason(spark, scratch):
    rows = [(1, T0, "U1", "parish"), (2, T0, "C1", None), (3, T0, "Ux", "district"), (4, T0, "U1", "none"), (5, T0, "U2", " Concelho ")]
    spark.createDataFrame(rows, "request_id long, requested_at timestamp, user_id string, zone_level string").write.parquet(
        f"{scratch}/predict_requests.parquet")
    assert {r["request_id"]: r["problem"] for r in serving.request_problems(spark, scratch).collect()} == {
        2: "user id does not start with U", 3: "unreadable user number", 4: "unreadable zone level"}


def test_liked_listings_stand_beside_recommendations(spark, sf001):
    got = serving.liked_and_recommended(spark, sf001)
    recommended = serving.recommend_in_zone(spark, sf001).select("request_id", "product_id", "prediction", "rank")
    assert sorted(got.where("kind = 'recommended'").drop("kind").collect()) == sorted(recommended.collect())
    liked = load(spark, sf001, "property_events").where(F.col("action").isin(S.ACTION_SAVED, S.ACTION_CONTACTED, S.ACTION_SHARED)).join(
        load(spark, sf001, "listings"), "product_id", "left_semi")
    want = load(spark, sf001, "predict_requests").join(liked, "user_id").select("request_id", "product_id").distinct()
    assert sorted(got.where("kind = 'liked'").select("request_id", "product_id").collect()) == sorted(want.collect())


def test_changes_reach_only_users_who_still_save_the_listing(spark):
    def listing(i, **changes):
        row = {"product_id": i, "district": "Évora", "municipality": "Évora", "parish": "Sé", "latitude": 38.5, "longitude": -7.9,
               "typology": "flat", "operation": "sale", "listing_condition": None, "bedrooms": 2, "bathrooms": 1, "constructed_area": 80,
               "plot_area": None, "elevator": None, "parking": True} | changes
        return tuple(row[c] for c in S.LISTING_COLUMNS)
    old = spark.createDataFrame([listing(1), listing(2), listing(3), listing(4)], S.LISTING_SCHEMA)
    new = spark.createDataFrame([listing(1, parish="Sé ", elevator=False), listing(2), listing(3, bedrooms=3), listing(9)], S.LISTING_SCHEMA)
    acts = [("U1", 1, "PROPERTY_SAVED"), ("C2", 1, "PROPERTY_DISCARTED"), ("C2", 1, "PROPERTY_SAVED"), ("U3", 1, "PROPERTY_SAVED"),
            ("U3", 1, "PROPERTY_ROLLBACK"), ("U1", 2, "PROPERTY_SAVED"), ("U1", 3, "PROPERTY_VIEWED"), ("U1", 9, "PROPERTY_SAVED")]
    events = spark.createDataFrame([(f"s{i}", T0 + dt.timedelta(minutes=i), u, p, a, i) for i, (u, p, a) in enumerate(acts)], S.EVENT_SCHEMA)
    got = sorted(tuple(r) for r in R.saved_listing_changes(new, old, events).collect())
    assert got == [("C2", 1, ["parish", "elevator"]), ("U1", 1, ["parish", "elevator"])]


def test_a_merged_delivery_changes_nothing_any_more(spark, sf001, scratch):
    assert reports.saved_listing_changes(spark, sf001).count() > 0
    ingest.listings_upsert(spark, sf001).write.parquet(f"{scratch}/listings.parquet")
    for name in ("listing_feed", "property_events"):
        load(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    assert reports.saved_listing_changes(spark, scratch).count() == 0
