"""Reports on small built tables, and plain text inputs; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from nestrec.operators import reports as R
from nestrec.plans.ingest import ingest_text_log
from nestrec.schemas import ACTION_SCHEMA, EVENT_SCHEMA
from nestrec.sources import event_log as EL
from nestrec.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
MS = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
LISTING = "product_id long, district string, municipality string, parish string, operation string"


def _events(spark, rows):
    """Events from (session, user, listing, action), a second apart."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=i), u, p, f"PROPERTY_{a}", i)
                                  for i, (s, u, p, a) in enumerate(rows)], EVENT_SCHEMA)


def _actions(spark, pairs):
    return spark.createDataFrame([(u, p, T0, None, 1, 0, 0) for u, p in pairs], ACTION_SCHEMA)


def test_also_viewed_counts_sessions_once_and_breaks_ties_by_id(spark):
    events = _events(spark, [("a", "U1", 1, "VIEWED"), ("a", None, 2, "VIEWED"), ("a", "U1", 2, "VIEWED"),
                             ("a", "U1", 3, "VIEWED"), ("b", "U2", 3, "VIEWED"), ("b", "U2", 1, "VIEWED"),
                             ("b", "U2", 4, "SAVED"), ("c", "U2", 5, "VIEWED"), ("c", "U2", None, "VIEWED")])
    got = {tuple(r) for r in R.also_viewed(events, k=1).collect()}
    assert got == {(1, 3, 2, 1), (2, 1, 1, 1), (3, 1, 2, 1)}


def test_new_listings_reach_users_active_in_their_parish(spark):
    listings = spark.createDataFrame([(1, "d", "m", "p", "sale"), (2, "d", "m", "p", "sale"), (3, "d", "m", "q", "sale")],
                                     LISTING)
    delivered = spark.createDataFrame([(1, "d", "m", "p", "sale"), (8, "d", "m", "p", "sale"), (9, "d", "m", "P", "sale")],
                                      LISTING)
    actions = _actions(spark, [("U1", 1), ("U1", 2), ("c2", 2), ("U3", 3), ("U4", 1), ("U4", 8)])
    got = {tuple(r) for r in R.new_listing_matches(delivered, listings, actions).collect()}
    assert got == {("U1", 8, 2), ("c2", 8, 1)}
    assert R.new_listing_matches(listings, listings, actions).isEmpty()


def test_zone_activity_counts_a_user_once_per_zone(spark):
    listings = spark.createDataFrame([(1, "d", "m", "p", "sale"), (2, "d", "m", "q", "sale")], LISTING)
    events = _events(spark, [("a", "U1", 1, "VIEWED"), ("a", "U1", 2, "SAVED"), ("a", None, 2, "OTHER"),
                             ("a", "U1", 7, "VIEWED"), ("a", "U1", None, "VIEWED")])
    got = {(r["level"], r["parish"]): tuple(r)[5:] for r in R.zone_activity(events, listings).collect()}
    assert got == {("district", None): (2, 3, 1, 1, 0, 0, 1), ("municipality", None): (2, 3, 1, 1, 0, 0, 1),
                   ("parish", "p"): (1, 1, 1, 1, 0, 0, 0), ("parish", "q"): (1, 2, 1, 0, 0, 0, 1)}


def test_backtest_ranks_without_listings_acted_on(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "user_num long, features array<float>")
    items = spark.createDataFrame([(i, [float(i)]) for i in range(1, 5)], "product_id long, features array<float>")
    actions = _actions(spark, [("U1", 4), ("U9", 1)])
    events = _events(spark, [("a", "U1", 3, "SAVED"), ("a", "U1", 4, "SAVED"), ("a", "U2", 3, "VIEWED")])
    got = {(r["ranking"], r["k"]): tuple(r)[2:] for r in R.ranking_backtest(users, items, actions, events, k=3).collect()}
    assert got["model", 1] == (1, 1, 1, 1.0, 1.0)
    assert got["popular", 2] == (1, 1, 0, 0.0, 0.0) and got["popular", 3] == (1, 1, 1, 1 / 3, 1.0)
    untested = R.ranking_backtest(users, items, actions, events.limit(0), k=3).collect()
    assert len(untested) == 6 and all(tuple(r)[2:] == (0, 0, 0, None, None) for r in untested)


def _line(session: str, user: str) -> str:
    return f'{{"sessionId":"{session}","eventTime":{MS},"userId":"{user}","propertyId":1}}'


def test_text_logs_cut_into_pieces_keep_their_order(spark, scratch):
    days = {"2024-03-05": [_line("s1", f"U{i}") for i in range(200)] + ["", "broken"],
            "2024-03-04": [_line("s1", "early"), _line("s2", "U7")]}
    for day, lines in days.items():
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/logs/{day}")
    wh = Warehouse(spark, f"{scratch}/tables")
    wh.create("events", spark.createDataFrame([("s1", T0, "old", 1, None, 900)], EVENT_SCHEMA))
    results = []
    for piece in ("128m", "1000b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        try:
            ingest_text_log(wh, EL.scan_text_log(spark, f"{scratch}/logs"), f"{scratch}/rejects-{piece}")
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        results.append(sorted(wh.read("events").collect()))
        assert spark.read.parquet(f"{scratch}/rejects-{piece}").count() == 2
    assert results[0] == results[1]
    assert [(r["session_id"], r["user_id"]) for r in results[0]] == [("s1", "U199"), ("s2", "U7")]
    assert EL.scan_text_log(spark, f"{scratch}/logs", ["2024-03-04"]).count() == 2
