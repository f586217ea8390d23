"""Jobs over the stored events and action rows: rollups, sessions, orderings and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestrec import schemas as S
from nestrec.operators import actions as A
from nestrec.operators import ratings as RT
from nestrec.tables import load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "property_events")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "property_actions")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.valid_events(_events(spark, data_dir))


VALID_EVENTS_SQL = """
SELECT session_id, event_time, user_id, product_id, action, arrival_seq
FROM property_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_signals(_events(spark, data_dir))


EVENT_SIGNALS_SQL = """
SELECT session_id, event_time, user_id, product_id,
       CAST(CASE WHEN action = 'PROPERTY_VIEWED' THEN 1 ELSE 0 END AS BIGINT) AS views,
       CAST(CASE WHEN action = 'PROPERTY_CONTACTED' THEN 1 ELSE 0 END AS BIGINT) AS contacts,
       CAST(CASE WHEN action = 'PROPERTY_SHARED' THEN 1 ELSE 0 END AS BIGINT) AS shares,
       CASE action WHEN 'PROPERTY_SAVED' THEN 'POSITIVE' WHEN 'PROPERTY_DISCARTED' THEN 'NEGATIVE'
                   WHEN 'PROPERTY_ROLLBACK' THEN 'NEUTRAL' END AS reaction
FROM property_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_actions(_events(spark, data_dir))


_ROLLUP_TEMPLATE = """
SELECT user_id, product_id, max(event_time) AS last_action,
       {reaction} AS reaction,
       CAST(sum(CASE WHEN action = 'PROPERTY_VIEWED' THEN 1 ELSE 0 END) AS BIGINT) AS views,
       CAST({contacts} AS BIGINT) AS contacts,
       CAST({shares} AS BIGINT) AS shares
FROM property_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""
_PRIORITY_REACTION = """CASE max(CASE action WHEN 'PROPERTY_SAVED' THEN 3 WHEN 'PROPERTY_ROLLBACK' THEN 2
                                 WHEN 'PROPERTY_DISCARTED' THEN 1 END)
         WHEN 3 THEN 'POSITIVE' WHEN 2 THEN 'NEUTRAL' WHEN 1 THEN 'NEGATIVE' END"""
_LATEST_REACTION = """arg_max(CASE action WHEN 'PROPERTY_SAVED' THEN 'POSITIVE' WHEN 'PROPERTY_DISCARTED' THEN 'NEGATIVE'
                              WHEN 'PROPERTY_ROLLBACK' THEN 'NEUTRAL' END,
                         CASE WHEN action IN ('PROPERTY_SAVED', 'PROPERTY_DISCARTED', 'PROPERTY_ROLLBACK')
                              THEN struct_pack(t := event_time, s := arrival_seq) END)"""

USER_ACTIONS_SQL = _ROLLUP_TEMPLATE.format(
    reaction=_PRIORITY_REACTION, contacts="sum(CASE WHEN action = 'PROPERTY_CONTACTED' THEN 1 ELSE 0 END)",
    shares="sum(CASE WHEN action = 'PROPERTY_SHARED' THEN 1 ELSE 0 END)")


def user_actions_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_actions(_events(spark, data_dir), counters="flags")


USER_ACTIONS_FLAGS_SQL = _ROLLUP_TEMPLATE.format(
    reaction=_PRIORITY_REACTION, contacts="max(CASE WHEN action = 'PROPERTY_CONTACTED' THEN 1 ELSE 0 END)",
    shares="max(CASE WHEN action = 'PROPERTY_SHARED' THEN 1 ELSE 0 END)")


def user_actions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_actions(_events(spark, data_dir), reaction="latest")


USER_ACTIONS_LATEST_SQL = _ROLLUP_TEMPLATE.format(
    reaction=_LATEST_REACTION, contacts="sum(CASE WHEN action = 'PROPERTY_CONTACTED' THEN 1 ELSE 0 END)",
    shares="sum(CASE WHEN action = 'PROPERTY_SHARED' THEN 1 ELSE 0 END)")


def actions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored action rows merged with the rollup of the stored events."""
    return A.merge_actions(_actions(spark, data_dir), A.user_actions(_events(spark, data_dir)))


ACTIONS_MERGE_SQL = f"""
WITH parts AS (
  SELECT user_id, product_id, last_action, reaction, views, contacts, shares FROM property_actions
  UNION ALL
  SELECT * FROM ({USER_ACTIONS_SQL})
)
SELECT user_id, product_id, max(last_action) AS last_action, max(reaction) AS reaction,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(contacts) AS BIGINT) AS contacts,
       CAST(sum(shares) AS BIGINT) AS shares
FROM parts GROUP BY user_id, product_id
"""


def pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pair_keys(_events(spark, data_dir))


PAIR_KEY_SQL = """
SELECT session_id, event_time, user_id || '_' || CAST(product_id AS VARCHAR) AS pair_key
FROM property_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def batch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.batch_sessions(_events(spark, data_dir))


BATCH_SESSIONS_SQL = """
WITH v AS (
  SELECT user_id, product_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS starts
  FROM property_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, product_id ORDER BY event_time)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id, product_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM v
)
SELECT user_id, product_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 30 SECOND AS session_end, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY user_id, product_id, sid
"""


def events_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.events_recent(_events(spark, data_dir), 1000)


EVENTS_RECENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, session_id) AS INTEGER) AS position,
       session_id, event_time, user_id, product_id, action
FROM property_events ORDER BY event_time DESC, session_id LIMIT 1000
"""


def actions_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.actions_recent(_actions(spark, data_dir), 1000)


ACTIONS_RECENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_action DESC, user_id, product_id) AS INTEGER) AS position,
       user_id, product_id, last_action, reaction, views, contacts, shares
FROM property_actions ORDER BY last_action DESC, user_id, product_id LIMIT 1000
"""


def event_time_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.time_units(_events(spark, data_dir))


EVENT_TIME_UNITS_SQL = """
SELECT session_id, event_time, epoch_ms(event_time) AS event_ms, make_timestamptz(epoch_ms(event_time) * 1000) AS back
FROM property_events
"""

RANGE_ACTION = S.ACTION_CONTACTED
RANGE_START = "2024-03-11 00:00:00"
RANGE_END = "2024-03-18 00:00:00"


def events_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.events_in_range(_events(spark, data_dir), RANGE_ACTION, RANGE_START, RANGE_END)


EVENTS_IN_RANGE_SQL = f"""
SELECT session_id, event_time, user_id, product_id, action, arrival_seq FROM property_events
WHERE action = '{RANGE_ACTION}' AND event_time >= TIMESTAMPTZ '{RANGE_START}+00'
  AND event_time < TIMESTAMPTZ '{RANGE_END}+00'
"""


def trainable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.trainable(_actions(spark, data_dir))


TRAINABLE_USERS_SQL = """
SELECT user_id, product_id, last_action, reaction, views, contacts, shares
FROM property_actions WHERE starts_with(user_id, 'U')
"""


def user_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.user_numbers(_actions(spark, data_dir))


_USER_NUM_EXPR = ("CASE WHEN regexp_full_match(replace(replace({c}, 'U', ''), 'C', ''), '-?[0-9]+') "
                  "THEN TRY_CAST(replace(replace({c}, 'U', ''), 'C', '') AS BIGINT) END")
USER_NUMBER_SQL = f"""
SELECT user_id, {_USER_NUM_EXPR.format(c='user_id')} AS user_num FROM (SELECT DISTINCT user_id FROM property_actions)
"""


def rating_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rate(_actions(spark, data_dir), "explicit")


_EXPLICIT_EXPR = """CAST(CASE WHEN upper(reaction) = 'POSITIVE' THEN 5 WHEN upper(reaction) = 'NEGATIVE' THEN 1
  WHEN contacts > 0 THEN 4 WHEN shares > 0 THEN 3 WHEN views > 0 THEN 2
  WHEN upper(reaction) = 'NEUTRAL' THEN 1 ELSE 0 END AS FLOAT)"""
RATING_EXPLICIT_SQL = f"SELECT user_id, product_id, {_EXPLICIT_EXPR} AS rating FROM property_actions"


def rating_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rate(_actions(spark, data_dir), "implicit")


RATING_IMPLICIT_SQL = """
SELECT user_id, product_id, CAST(CASE WHEN upper(reaction) = 'POSITIVE' THEN 100
  WHEN upper(reaction) = 'NEGATIVE' THEN 0
  WHEN views + 2 * shares + 5 * contacts = 0 AND upper(reaction) = 'NEUTRAL' THEN 1
  ELSE views + 2 * shares + 5 * contacts END AS FLOAT) AS rating
FROM property_actions
"""


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.ratings(_actions(spark, data_dir))


RATINGS_SQL = f"""
WITH merged AS (
  SELECT user_id, product_id, max(reaction) AS reaction, sum(views) AS views, sum(contacts) AS contacts,
         sum(shares) AS shares
  FROM property_actions WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
), numbered AS (
  SELECT *, {_USER_NUM_EXPR.format(c='user_id')} AS user_num FROM merged WHERE starts_with(user_id, 'U')
)
SELECT user_id, user_num, product_id, {_EXPLICIT_EXPR} AS rating FROM numbered WHERE user_num IS NOT NULL
"""


def custom_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix under a rule handed in: explicit ratings that lose half their value every 30 days."""
    actions = _actions(spark, data_dir)
    return RT.ratings(actions, RT.fading(actions, half_life_days=30))


CUSTOM_RATINGS_SQL = f"""
WITH newest AS (
  SELECT user_id, product_id, max(last_action) AS last_action FROM property_actions
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
)
SELECT r.user_id, r.user_num, r.product_id, CAST(r.rating * pow(0.5, (epoch_us((SELECT max(last_action) FROM property_actions))
       - epoch_us(n.last_action)) / (30 * 86400e6)) AS FLOAT) AS rating
FROM ({RATINGS_SQL}) r JOIN newest n ON r.user_id = n.user_id AND r.product_id = n.product_id
"""


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.split(RT.ratings(_actions(spark, data_dir)), seed=42)
