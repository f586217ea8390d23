"""JSON exports carry the served values with the wire field names."""

from __future__ import annotations

import json

from nestrec import tables
from nestrec.plans import serving


def test_recommendation_json_round_trips(spark, sf001):
    recs = {(r["request_id"], r["product_id"]): r for r in serving.recommend_in_zone(spark, sf001).collect()}
    exported = serving.results_json_export(spark, sf001).collect()
    assert len(exported) == len(recs)
    listings = {r["product_id"]: r for r in spark.read.parquet(f"{sf001}/listings.parquet").collect()}
    for row in exported:
        obj = json.loads(row["json"])
        rec = recs[(row["request_id"], row["product_id"])]
        src = listings[row["product_id"]]
        assert obj["productId"] == row["product_id"] and obj["rank"] == rec["rank"]
        assert abs(obj["prediction"] - rec["prediction"]) < 1e-5
        assert obj["districto"] == src["district"] and obj["freguesia"] == src["parish"]
        assert obj["plotArea"] == (src["plot_area"] or 0) and obj["elevator"] == bool(src["elevator"])
        assert "condiction" in obj and obj["condiction"] == src["listing_condition"]


def test_exported_rows_are_stored_as_values_and_lines_packed(spark, scratch):
    rows = spark.range(2000).selectExpr("id AS request_id", "struct(38.5D AS latitude, CAST(null AS double) AS longitude, id AS actions) AS json")
    out = tables.write_json_lines(rows, scratch)
    assert out.where("request_id = 3").first()["json"] == '{"latitude":38.5,"actions":3}'
    lines = spark.read.text(f"{scratch}/lines")
    assert lines.count() == 2000 and all(f.endswith(".gz") for f in lines.inputFiles())
    assert dict(spark.read.parquet(f"{scratch}/rows").dtypes)["json"].startswith("struct")
    kept = tables.write_json_lines(rows.limit(1), f"{scratch}/nulls", null_fields=True)
    assert json.loads(kept.first()["json"])["longitude"] is None
