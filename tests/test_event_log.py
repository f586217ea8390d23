"""Decoding raw log lines: value kinds, rejects with reasons, and the split of every line."""

from __future__ import annotations

import datetime as dt



from nestrec.schemas import LOG_SCHEMA
from nestrec.sources import event_log as EL
from nestrec.tables import table_path

# Log lines made up for the test, one per case.
LINES = [
    (1, '{"sessionId":"s1","eventTime":1711411224379,"userId":"U1","propertyId":3000000017,"eventAction":"PROPERTY_VIEWED"}', "ok"),
    (2, '{"eventAction":"property_viewed","propertyId":7,"eventTime":1000,"sessionId":"s2","note":"Olá ü"}', "ok"),
    (3, '{"sessionId":"s3","eventTime":5}', "ok"),
    (4, '{"sessionId":"s4","eventTime":5,"userId":12,"propertyId":"9","eventAction":null}', "ok"),
    (5, '{"sessionId":"s5","eventTime":"2024-03-01","userId":"U1"}', "reject"),
    (6, '{"sessionId":5,"eventTime":5}', "reject"),
    (7, '{"eventTime":5}', "reject"),
    (8, '{"sessionId":null,"eventTime":5}', "reject"),
    (9, '{"sessionId":"s9","eventTime":1.5}', "reject"),
    (10, '{"sessionId":"s10"', "reject"),
    (11, "PROPERTY_VIEWED", "reject"),
    (12, "", "reject"),
    (13, "[1,2]", "reject"),
    (14, '{"sessionId":"s14","eventTime":null}', "reject"),
    (15, '{"sessionId":" s15 ","eventTime":-1,"userId":"u7","propertyId":1e3}', "ok"),
]


def _log(spark):
    rows = [(i, dt.date(2024, 3, 27), v) for i, v, _ in LINES]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_decode_and_rejects_split_every_line(spark):
    log = _log(spark)
    decoded = {r["line_id"]: r for r in EL.decode(log).collect()}
    rejected = {r["line_id"]: r for r in EL.rejects(log).collect()}
    assert set(decoded) | set(rejected) == {i for i, _, _ in LINES}
    assert not set(decoded) & set(rejected)
    for i, _, kind in LINES:
        assert (i in decoded) == (kind == "ok"), i
    assert all(r["reason"] for r in rejected.values())


def test_decoded_values_keep_kinds_and_text(spark):
    decoded = {r["line_id"]: r for r in EL.decode(_log(spark)).collect()}
    first = decoded[1]
    assert first["session_id"] == "s1" and first["user_id"] == "U1" and first["product_id"] == 3000000017
    assert first["event_time"] == dt.datetime(2024, 3, 26, 0, 0, 24, 379000)
    assert decoded[2]["action"] == "property_viewed" and decoded[2]["user_id"] is None
    # A number where a string is expected, and text where a number is expected, read as null.
    assert decoded[4]["user_id"] is None and decoded[4]["product_id"] is None and decoded[4]["action"] is None
    assert decoded[15]["session_id"] == " s15 " and decoded[15]["product_id"] is None
    assert decoded[15]["user_id"] == "u7"


def test_every_line_of_the_log_lands_once(spark, sf001):
    log = EL.scan_log(spark, table_path(sf001, "event_log"))
    n = log.count()
    assert EL.decode(log).count() + EL.rejects(log).count() == n


def test_day_scan_is_a_union_of_day_scans(spark, sf001):
    path = table_path(sf001, "event_log")
    days = [r[0] for r in EL.scan_log(spark, path).select("log_day").distinct().collect()]
    first, rest = days[:2], days[2:]
    a = EL.scan_log(spark, path, [str(d) for d in first]).count()
    b = EL.scan_log(spark, path, [str(d) for d in rest]).count()
    assert a + b == EL.scan_log(spark, path).count()


def test_publish_round_trip_is_exact(spark, sf001, scratch):
    log = EL.scan_log(spark, table_path(sf001, "event_log"))
    obs = EL.publish(log, "text", f"{scratch}/out")
    back = EL.read_published(spark, f"{scratch}/out")
    assert obs.get["lines"] == log.count()
    assert back.exceptAll(log.select("value")).count() == 0
    assert log.select("value").exceptAll(back).count() == 0


def test_reject_reasons_are_specific(spark):
    reasons = {r["line_id"]: r["reason"] for r in EL.rejects(_log(spark)).collect()}
    assert reasons[5] == "eventTime is not an integer"
    assert reasons[6] == "sessionId is not a string"
    assert reasons[7] == "missing sessionId"
    assert reasons[12] == "not valid JSON"
    assert reasons[13] == "not a JSON object"


def test_a_line_holds_one_object_alone(spark):
    good = '{"sessionId":"a","eventTime":1711500000000}'
    lines = [good, f" {good} ", f"{good} trailing", f"{good}{good}", f"{good},{good}", f"{good}] more", "", "[]"]
    log = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], "line_id long, log_day date, value string")
    assert sorted(r["line_id"] for r in EL.decode(log).collect()) == [0, 1]


def test_brackets_in_a_line_do_not_end_it(spark):
    # Lines made up for the test: text after the object that looks like the end of a list, and a field given twice.
    lines = ['{"sessionId":"a","eventTime":1711500000000},7] trailing text', '{"sessionId":"a","eventTime":1,"note":1,"note":2}',
             '{"sessionId":"a","sessionId":"b","eventTime":1}']
    log = spark.createDataFrame([(i, dt.date(2024, 3, 27), v) for i, v in enumerate(lines)], LOG_SCHEMA)
    assert [r["line_id"] for r in EL.rejects(log).collect()] == [0]
    assert {r["line_id"]: r["session_id"] for r in EL.decode(log).collect()} == {1: "a", 2: "b"}
