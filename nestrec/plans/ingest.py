"""Ingest jobs: raw log scans and publishing, decoding, and upserts into the stored tables.

Jobs that change stored tables first copy the given tables into a fresh warehouse under
the shared working folder, then run the keyed upsert there and return the table as
stored afterwards. Running a job twice on the same input leaves the same table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.operators import actions as A
from nestrec.sources import catalogue_feed as CF
from nestrec.sources import event_log as EL
from nestrec.sources.warehouse import Warehouse
from nestrec.session import new_work_dir
from nestrec.tables import load, table_path

LOGGER = logging.getLogger(__name__)

# Day folders read by the log scan job.
SCAN_DAYS = ["2024-03-27", "2024-03-29", "2024-04-02"]


def _log(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return EL.scan_log(spark, table_path(data_dir, "event_log"), days)


def event_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir, SCAN_DAYS)


EVENT_LOG_SCAN_SQL = f"""
SELECT line_id, log_day, value FROM event_log
WHERE log_day IN ({", ".join(f"DATE '{d}'" for d in SCAN_DAYS)})
"""


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line to a fresh output folder as text records and return what it holds."""
    path = new_work_dir(spark, "published")
    published = EL.publish(_log(spark, data_dir), "text", path)
    LOGGER.info("published %d log lines", published.get["lines"])
    return EL.read_published(spark, path)


EVENT_PUBLISH_SQL = "SELECT value FROM event_log"


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


EVENT_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS lines FROM event_log"


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return EL.decode(_log(spark, data_dir))


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return EL.rejects(_log(spark, data_dir))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, name))


def _stored_events(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    wh.adopt("events", load(spark, data_dir, "property_events"))


def _decoded_lines(log: DataFrame, quarantine: str) -> DataFrame:
    """Decode log lines once, write rejects with their reason to ``quarantine`` and return the rest."""
    path = new_work_dir(log.sparkSession, "parsed")
    EL.parse_lines(log).write.parquet(path)
    parsed = log.sparkSession.read.parquet(path)
    parsed.where(F.col("reason").isNotNull()).select("line_id", "log_day", "value", "reason").write.mode(
        "append").parquet(quarantine)
    LOGGER.info("read %d log lines", parsed.count())
    return parsed.where(F.col("reason").isNull())


def ingest_log(wh: Warehouse, log: DataFrame, quarantine: str) -> None:
    """Upsert the events of log lines whose ``line_id`` gives their order; rejects go to ``quarantine``."""
    wh.upsert("events", EL.as_stored_events(_decoded_lines(log, quarantine)))


def ingest_text_log(wh: Warehouse, log: DataFrame, quarantine: str) -> None:
    """Upsert the events of plain text logs; rejects go to ``quarantine``.

    Each key keeps its last line. That replaces any stored row, since it takes the greatest
    stored arrival number and the newer write wins among equals; a second run changes nothing.
    """
    place = F.struct("log_day", "file_name", "piece", "line_id")
    last = (_decoded_lines(log, quarantine).groupBy(*S.EVENT_KEY)
            .agg(F.max_by(F.struct("user_id", "product_id", "action"), place).alias("row")))
    newest = wh.read("events").agg(F.max("arrival_seq")).first()[0] or 0
    wh.upsert("events", last.select(*S.EVENT_KEY, "row.*", F.lit(newest).cast("bigint").alias("arrival_seq")))


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "events-upsert")
    _stored_events(spark, data_dir, wh)
    wh.upsert("events", EL.as_stored_events(EL.decode(_log(spark, data_dir))))
    return wh.read("events")


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "event-log-ingest")
    _stored_events(spark, data_dir, wh)
    ingest_log(wh, _log(spark, data_dir), f"{wh.root}/quarantine")
    return wh.read("events")


def text_log_ingest(spark: SparkSession, log_root: str, data_dir: str) -> DataFrame:
    """Ingest the plain text day folders under ``log_root`` into the stored events."""
    wh = _warehouse(spark, "text-log-ingest")
    _stored_events(spark, data_dir, wh)
    ingest_text_log(wh, EL.scan_text_log(spark, log_root), f"{wh.root}/quarantine")
    return wh.read("events").drop("arrival_seq")


EVENTS_UPSERT_SQL = """
WITH new AS (
  SELECT json_extract_string(value, '$.sessionId') AS session_id,
         make_timestamptz(CAST(json_extract(value, '$.eventTime') AS BIGINT) * 1000) AS event_time,
         CASE WHEN json_type(value, '$.userId') = 'VARCHAR' THEN json_extract_string(value, '$.userId') END AS user_id,
         CASE WHEN json_type(value, '$.propertyId') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.propertyId') AS BIGINT) END AS product_id,
         CASE WHEN json_type(value, '$.eventAction') = 'VARCHAR'
              THEN json_extract_string(value, '$.eventAction') END AS action,
         line_id AS arrival_seq
  FROM event_log
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.sessionId') = 'VARCHAR' AND json_type(value, '$.eventTime') IN ('BIGINT', 'UBIGINT')
), allrows AS (
  SELECT session_id, event_time, user_id, product_id, action, arrival_seq FROM property_events
  UNION ALL SELECT * FROM new
)
SELECT session_id, event_time, user_id, product_id, action, arrival_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, event_time ORDER BY arrival_seq DESC) AS rn FROM allrows
) WHERE rn = 1
"""
EVENT_LOG_INGEST_SQL = EVENTS_UPSERT_SQL


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    touched = A.touched_pairs(EL.decode(_log(spark, data_dir)))
    return A.pair_history(load(spark, data_dir, "property_events"), touched)


def _new_actions_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup of the decoded log alone, each event key reduced to its latest line."""
    decoded = EL.as_stored_events(EL.decode(_log(spark, data_dir)))
    latest = decoded.groupBy(*S.EVENT_KEY).agg(
        F.max_by(F.struct(*[c for c in S.EVENT_COLUMNS if c not in S.EVENT_KEY]), F.col("arrival_seq")).alias("r"))
    return A.user_actions(latest.select(*S.EVENT_KEY, "r.*"))


def actions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "actions-upsert")
    wh.adopt("actions", load(spark, data_dir, "property_actions"))
    wh.upsert("actions", _new_actions_from_log(spark, data_dir))
    return wh.read("actions")


def actions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the stored event table up per pair and upsert it into the stored action table."""
    wh = _warehouse(spark, "actions-rollup")
    _stored_events(spark, data_dir, wh)
    wh.adopt("actions", load(spark, data_dir, "property_actions"))
    rollup_events_into_actions(wh)
    return wh.read("actions")


def rollup_events_into_actions(wh: Warehouse) -> None:
    wh.require("actions")
    wh.upsert("actions", A.user_actions(wh.read("events")))


def products_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalogue with the delivery: last passing line per listing id; rejects quarantined."""
    wh = _warehouse(spark, "products-reload")
    wh.adopt("catalogue", load(spark, data_dir, "listings"))
    reload_catalogue(wh, load(spark, data_dir, "listing_feed"), replace=True)
    return wh.read("catalogue")


def catalogue_charset_load(spark: SparkSession, files: str | list[str], charset: str, data_dir: str) -> DataFrame:
    """Replace the catalogue with delivered text files in the character set ``charset``."""
    wh = _warehouse(spark, "charset-load")
    wh.adopt("catalogue", load(spark, data_dir, "listings"))
    reload_catalogue(wh, CF.read_feed_files(spark, files, charset), replace=True)
    return wh.read("catalogue")


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored catalogue by listing id; unmentioned listings stay."""
    wh = _warehouse(spark, "listings-upsert")
    wh.adopt("catalogue", load(spark, data_dir, "listings"))
    reload_catalogue(wh, load(spark, data_dir, "listing_feed"), replace=False)
    return wh.read("catalogue")


def reload_catalogue(wh: Warehouse, feed: DataFrame, replace: bool) -> None:
    """Type the delivery once into a written table; failing lines stay there as the quarantine."""
    typed_path = f"{wh.root}/catalogue_delivery"
    CF.type_lines(feed).write.mode("errorifexists").parquet(typed_path)
    typed = feed.sparkSession.read.parquet(typed_path)
    delivered = CF.latest_per_listing(typed)
    if replace:
        wh.create("catalogue", delivered)
    else:
        wh.upsert("catalogue", delivered)


def tables_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the three stored tables empty; report their row counts and columns."""
    wh = _warehouse(spark, "tables-reset")
    for table, source in [("events", "property_events"), ("actions", "property_actions"), ("catalogue", "listings")]:
        wh.adopt(table, load(spark, data_dir, source))
    wh.reset()
    parts = []
    for name, table in [("events", "events"), ("actions", "actions"), ("catalogue", "catalogue")]:
        df = wh.read(table)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(",".join(df.columns)).alias("columns")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def checked_scan(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows unchanged; the scan fails on a null key part or a repeated key.

    Only a hash of the keys is counted, and keys that share one are compared in full, so no other column is
    shuffled. The check is read as a single value and runs before the rows.
    """
    hashed = F.xxhash64(*key)
    known = F.lit(True)
    for k in key:
        known = known & F.col(k).isNotNull()
    shared = df.select(hashed.alias("hash"), known.alias("known")).groupBy("hash").agg(
        F.count("*").alias("n"), F.min("known").alias("known")).where((F.col("n") > 1) | ~F.col("known"))
    doubtful = df.select(hashed.alias("hash"), *key).join(shared.select("hash", "known"), "hash")
    bad = doubtful.groupBy(*key).agg(F.count("*").alias("n"), F.min("known").alias("known")).where(
        (F.col("n") > 1) | ~F.col("known")).agg(F.count("*"))
    return df.where(F.assert_true(bad.scalar() == 0, "null or repeated key in the event table").isNull())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    events = spark.read.schema(S.EVENT_SCHEMA).parquet(table_path(data_dir, "property_events"))
    return checked_scan(events, S.EVENT_KEY)


TABLE_SCAN_SQL = "SELECT session_id, event_time, user_id, product_id, action, arrival_seq FROM property_events"
