"""Batch jobs that write the stored tables, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from nestrec import schemas as S
from nestrec.plans import ingest

T0 = dt.datetime(2024, 3, 5, 10)
MS = 1709632800000  # T0 in epoch milliseconds
EVENTS = [("s1", T0, "U1", 1, "PROPERTY_VIEWED", 1), ("s2", T0, "U1", 1, "PROPERTY_SHARED", 2), ("s3", T0, None, 1, "PROPERTY_SAVED", 3)]
ACTIONS = [("U1", 1, T0 - dt.timedelta(days=9), "NEGATIVE", 7, 7, 7), ("U2", 2, T0, None, 1, 0, 0)]


@pytest.fixture()
def tables(spark, scratch) -> str:
    def line(sid, user, action):
        return json.dumps({"sessionId": sid, "eventTime": MS, "userId": user, "propertyId": 1, "eventAction": action})
    log = [(10, T0.date(), line("s1", "U1", "PROPERTY_SAVED")), (11, T0.date(), line("s4", "U3", "PROPERTY_CONTACTED")),
           (12, T0.date(), line("s4", "U3", "PROPERTY_VIEWED")), (13, T0.date(), "PROPERTY_VIEWED")]
    for name, rows, schema in [("property_events", EVENTS, S.EVENT_SCHEMA), ("property_actions", ACTIONS, S.ACTION_SCHEMA),
                               ("event_log", log, S.LOG_SCHEMA), ("listings", [], S.LISTING_SCHEMA)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _by_pair(df) -> dict:
    return {(r["user_id"], r["product_id"]): tuple(r[3:]) for r in df.collect()}


def test_actions_upsert_replaces_the_counters_of_pairs_in_the_log(spark, tables):
    assert _by_pair(ingest.actions_upsert(spark, tables)) == {
        ("U1", 1): ("POSITIVE", 0, 0, 0), ("U3", 1): (None, 1, 0, 0), ("U2", 2): (None, 1, 0, 0)}


def test_actions_rollup_replaces_pairs_by_their_stored_history(spark, tables):
    assert _by_pair(ingest.actions_rollup(spark, tables)) == {("U1", 1): (None, 1, 0, 1), ("U2", 2): (None, 1, 0, 0)}


def test_tables_reset_leaves_three_empty_tables(spark, tables):
    got = {r["table_name"]: r for r in ingest.tables_reset(spark, tables).collect()}
    assert {n: r["row_count"] for n, r in got.items()} == {"events": 0, "actions": 0, "catalogue": 0}
    assert got["actions"]["columns"] == ",".join(S.ACTION_COLUMNS)


def test_the_checked_scan_fails_on_bad_keys(spark):
    rows = spark.createDataFrame(EVENTS, S.EVENT_SCHEMA)
    assert sorted(ingest.checked_scan(rows, S.EVENT_KEY).collect(), key=str) == sorted(rows.collect(), key=str)
    loose = spark.createDataFrame([(None, *EVENTS[0][1:])], "session_id string, event_time timestamp, user_id string, product_id long, action string, "
                                  "arrival_seq long")
    for bad in (rows.union(rows.limit(1)), rows.union(loose)):
        with pytest.raises(Exception, match="null or repeated key"):
            ingest.checked_scan(bad, S.EVENT_KEY).collect()
