"""Report jobs: co-viewed listings, log audits, matches for new listings, zone activity, ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestrec.operators import reports as R
from nestrec.plans import ingest, serving
from nestrec.session import new_work_dir
from nestrec.sources import catalogue_feed as CF
from nestrec.tables import load


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.also_viewed(load(spark, data_dir, "property_events"))


ALSO_VIEWED_SQL = """
WITH viewed AS (
  SELECT DISTINCT session_id, product_id FROM property_events
  WHERE action = 'PROPERTY_VIEWED' AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS also_viewed_id, count(*) AS sessions
  FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, also_viewed_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10
"""


def log_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.log_day_audit(load(spark, data_dir, "event_log"), load(spark, data_dir, "property_events"))


LOG_DAY_AUDIT_SQL = """
WITH docs AS (
  SELECT log_day, line_id, CASE WHEN json_valid(value) THEN value END AS doc FROM event_log
), lines AS (
  SELECT log_day, line_id,
         coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.sessionId') = 'VARCHAR'
                  AND json_type(doc, '$.eventTime') IN ('BIGINT', 'UBIGINT'), false) AS decoded,
         CASE WHEN decoded THEN json_extract_string(doc, '$.sessionId') END AS session_id,
         CASE WHEN decoded THEN make_timestamptz(CAST(json_extract(doc, '$.eventTime') AS BIGINT) * 1000) END AS event_time,
         {'u': CASE WHEN json_type(doc, '$.userId') = 'VARCHAR' THEN json_extract_string(doc, '$.userId') END,
          'p': CASE WHEN json_type(doc, '$.propertyId') IN ('BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(doc, '$.propertyId') AS BIGINT) END,
          'a': CASE WHEN json_type(doc, '$.eventAction') = 'VARCHAR'
                    THEN json_extract_string(doc, '$.eventAction') END} AS version
  FROM docs
), stored AS (
  SELECT session_id, event_time, arg_max({'u': user_id, 'p': product_id, 'a': action}, arrival_seq) AS version
  FROM property_events GROUP BY ALL
), compared AS (
  SELECT l.*, e.line_id IS NOT NULL OR s.session_id IS NOT NULL AS repeated,
         CASE WHEN e.line_id IS NOT NULL THEN e.version ELSE s.version END AS before
  FROM lines l
  ASOF LEFT JOIN (SELECT * FROM lines WHERE decoded) e
    ON l.session_id = e.session_id AND l.event_time = e.event_time AND l.line_id > e.line_id
  LEFT JOIN stored s ON l.session_id = s.session_id AND l.event_time = s.event_time
)
SELECT log_day, count(*) AS lines, count(*) FILTER (WHERE NOT decoded) AS rejected,
       count(*) FILTER (WHERE decoded AND (version.u IS NULL OR version.p IS NULL)) AS unpaired,
       count(*) FILTER (WHERE repeated) AS repeated,
       count(*) FILTER (WHERE repeated AND (version.u IS DISTINCT FROM before.u OR version.p IS DISTINCT FROM before.p
                                            OR version.a IS DISTINCT FROM before.a)) AS changed
FROM compared GROUP BY log_day
"""


def new_listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the delivery into a written table, where failing lines stay with their reason, and match its new listings."""
    path = new_work_dir(spark, "delivery")
    CF.type_lines(load(spark, data_dir, "listing_feed")).write.parquet(path)
    delivered = CF.latest_per_listing(spark.read.parquet(path))
    return R.new_listing_matches(delivered, load(spark, data_dir, "listings"), load(spark, data_dir, "property_actions"))


def zone_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_activity(load(spark, data_dir, "property_events"), load(spark, data_dir, "listings"))


ZONE_ACTIVITY_REPORT_SQL = """
WITH zones AS (
  SELECT 'district' AS level, district, NULL AS municipality, NULL AS parish, operation, product_id FROM listings
  UNION ALL SELECT 'municipality', district, municipality, NULL, operation, product_id FROM listings
  UNION ALL SELECT 'parish', district, municipality, parish, operation, product_id FROM listings
)
SELECT level, district, municipality, parish, operation, count(DISTINCT z.product_id) AS listings,
       count(e.session_id) AS events, count(DISTINCT e.user_id) AS users,
       count(*) FILTER (WHERE action = 'PROPERTY_VIEWED') AS views,
       count(*) FILTER (WHERE action = 'PROPERTY_CONTACTED') AS contacts,
       count(*) FILTER (WHERE action = 'PROPERTY_SHARED') AS shares,
       count(*) FILTER (WHERE action = 'PROPERTY_SAVED') AS saves
FROM zones z LEFT JOIN property_events e ON e.product_id = z.product_id
GROUP BY level, district, municipality, parish, operation
"""


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["user_factors", "item_factors", "property_actions", "property_events"]
    return R.ranking_backtest(*[load(spark, data_dir, t) for t in tables])


RANKING_BACKTEST_SQL = """
WITH likes AS (
  SELECT DISTINCT u.user_num, e.user_id, e.product_id
  FROM property_events e JOIN user_factors u ON e.user_id = 'U' || u.user_num
  WHERE e.action IN ('PROPERTY_SAVED', 'PROPERTY_CONTACTED', 'PROPERTY_SHARED')
    AND e.product_id IN (SELECT product_id FROM item_factors)
    AND NOT EXISTS (SELECT 1 FROM property_actions a WHERE a.user_id = e.user_id AND a.product_id = e.product_id)
), popular AS (
  SELECT product_id, count(*) AS n FROM property_actions GROUP BY product_id
), scored AS (
  SELECT u.user_num, i.product_id, coalesce(p.n, 0) AS n,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_factors u CROSS JOIN item_factors i LEFT JOIN popular p ON p.product_id = i.product_id
  WHERE u.user_num IN (SELECT user_num FROM likes)
    AND NOT EXISTS (SELECT 1 FROM property_actions a WHERE a.user_id = 'U' || u.user_num AND a.product_id = i.product_id)
), ranked AS (
  SELECT 'model' AS ranking, user_num, product_id,
         row_number() OVER (PARTITION BY user_num ORDER BY score DESC, product_id) AS place FROM scored
  UNION ALL
  SELECT 'popular', user_num, product_id,
         row_number() OVER (PARTITION BY user_num ORDER BY n DESC, product_id) FROM scored
), hits AS (
  SELECT ranking, place FROM ranked SEMI JOIN likes USING (user_num, product_id) WHERE place <= 10
), totals AS (
  SELECT count(DISTINCT user_num) AS users, count(*) AS likes FROM likes
)
SELECT r.ranking, CAST(c.k AS INTEGER) AS k, t.users, t.likes, count(h.place) AS hits,
       count(h.place) / nullif(c.k * t.users, 0) AS precision, count(h.place) / nullif(t.likes, 0) AS recall
FROM (VALUES ('model'), ('popular')) r(ranking) CROSS JOIN range(1, 11) c(k) CROSS JOIN totals t
LEFT JOIN hits h ON h.ranking = r.ranking AND h.place <= c.k
GROUP BY r.ranking, c.k, t.users, t.likes
"""


def saved_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivery changes about listings that users have saved; its failing lines stay beside the typed ones."""
    typed_path = f"{new_work_dir(spark, 'saved-changes')}/typed"
    CF.type_lines(load(spark, data_dir, "listing_feed")).write.parquet(typed_path)
    delivered = CF.latest_per_listing(spark.read.parquet(typed_path))
    return R.saved_listing_changes(delivered, load(spark, data_dir, "listings"), load(spark, data_dir, "property_events"))


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users did with the listings recommended to them, new log lines included."""
    return R.recommendation_outcomes(load(spark, data_dir, "predict_requests"), serving.recommend_in_zone(spark, data_dir),
                                     ingest.events_upsert(spark, data_dir))


RECOMMENDATION_OUTCOMES_SQL = f"""
WITH rec AS (SELECT r.*, q.requested_at FROM ({serving.RECOMMEND_IN_ZONE_SQL}) r JOIN predict_requests q ON q.request_id = r.request_id),
told AS (
  SELECT e.session_id, e.event_time, e.product_id, e.action,
         arg_max(rec.request_id, struct_pack(t := rec.requested_at, i := rec.request_id)) AS request_id
  FROM ({ingest.EVENTS_UPSERT_SQL}) e
  JOIN rec ON rec.user_id = e.user_id AND rec.product_id = e.product_id AND rec.requested_at < e.event_time
  GROUP BY ALL
), seen AS (
  SELECT request_id, product_id, bool_or(action = 'PROPERTY_VIEWED') AS viewed,
         bool_or(action IN ('PROPERTY_SAVED', 'PROPERTY_CONTACTED', 'PROPERTY_SHARED')) AS liked,
         bool_or(action = 'PROPERTY_DISCARTED') AS discarded
  FROM told WHERE action IS NOT NULL GROUP BY ALL
)
SELECT rec.request_id, rec.user_id, count(*) AS recommended, count(*) FILTER (viewed) AS viewed, count(*) FILTER (liked) AS liked,
       count(*) FILTER (discarded) AS discarded, min(rank) FILTER (viewed OR liked) AS best_rank
FROM rec LEFT JOIN seen ON seen.request_id = rec.request_id AND seen.product_id = rec.product_id GROUP BY ALL
"""
