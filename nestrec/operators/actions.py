"""From stored events to per-user, per-listing action rows.

The canonical rollup keeps, per (user_id, product_id): the latest event time, the
highest reaction (POSITIVE > NEUTRAL > NEGATIVE, whatever the order in time) and the
sums of views, contacts and shares. Two variants exist: contacts and shares as 0/1
flags, and the newest reaction winning instead of the highest. All are hash aggregates
with map-side partial aggregation, so one hot user or listing is pre-reduced per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestrec import schemas as S
from nestrec.functions import events as E
from nestrec.operators.common import with_position


def valid_events(events: DataFrame) -> DataFrame:
    """Events that have both a user and a listing; the rest stay stored but are not rolled up."""
    return events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def event_signals(events: DataFrame) -> DataFrame:
    """Each valid event as 0/1 view, contact and share counters and a reaction."""
    a = F.col("action")
    return valid_events(events).select(
        "session_id", "event_time", "user_id", "product_id",
        E.views(a).alias("views"), E.contacts(a).alias("contacts"), E.shares(a).alias("shares"),
        E.reaction(a).alias("reaction"),
    )


def _signals_with_order(events: DataFrame) -> DataFrame:
    a = F.col("action")
    return valid_events(events).select(
        "user_id", "product_id", "event_time", "arrival_seq",
        E.views(a).alias("views"), E.contacts(a).alias("contacts"), E.shares(a).alias("shares"),
        E.reaction(a).alias("reaction"),
    )


def user_actions(events: DataFrame, reaction: str = "priority", counters: str = "counts") -> DataFrame:
    """Roll valid events up per (user_id, product_id).

    ``reaction``: ``"priority"`` keeps the highest reaction, ``"latest"`` the newest one
    (ties on time go to the later arrival). ``counters``: ``"counts"`` sums contacts and
    shares, ``"flags"`` keeps them as 0/1.
    """
    sig = _signals_with_order(events)
    if reaction == "priority":
        reaction_agg = E.reaction_from_rank(F.max(E.reaction_rank(F.col("reaction"))))
    elif reaction == "latest":
        newest = F.when(F.col("reaction").isNotNull(), F.struct("event_time", "arrival_seq"))
        reaction_agg = F.max_by(F.col("reaction"), newest)
    else:
        raise ValueError(f"unknown reaction rule: {reaction}")
    if counters == "counts":
        contact_agg, share_agg = F.sum("contacts"), F.sum("shares")
    elif counters == "flags":
        contact_agg, share_agg = F.max("contacts"), F.max("shares")
    else:
        raise ValueError(f"unknown counter rule: {counters}")
    return sig.groupBy("user_id", "product_id").agg(
        F.max("event_time").alias("last_action"),
        reaction_agg.alias("reaction"),
        F.sum("views").cast("bigint").alias("views"),
        contact_agg.cast("bigint").alias("contacts"),
        share_agg.cast("bigint").alias("shares"),
    ).select(*S.ACTION_COLUMNS)


def merge_actions(*parts: DataFrame) -> DataFrame:
    """Combine partial action rows of the same pair: latest time, greatest reaction text, summed counts.

    The merge is associative and commutative, so partial rollups of any split of the
    events merge to the rollup of all of them.
    """
    union = parts[0].select(*S.ACTION_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*S.ACTION_COLUMNS))
    return union.groupBy("user_id", "product_id").agg(
        F.max("last_action").alias("last_action"),
        F.max("reaction").alias("reaction"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("contacts").cast("bigint").alias("contacts"),
        F.sum("shares").cast("bigint").alias("shares"),
    ).select(*S.ACTION_COLUMNS)


def pair_keys(events: DataFrame) -> DataFrame:
    return valid_events(events).select(
        "session_id", "event_time", E.pair_key(F.col("user_id"), F.col("product_id")).alias("pair_key"))


def touched_pairs(decoded: DataFrame) -> DataFrame:
    return valid_events(decoded).select(*S.PAIR_KEY).distinct()


def pair_history(events: DataFrame, touched: DataFrame) -> DataFrame:
    """Every stored event of the touched (user_id, product_id) pairs, each once."""
    return events.join(touched.select(*S.PAIR_KEY).distinct(), S.PAIR_KEY, "left_semi").select(*events.columns)


def batch_sessions(events: DataFrame, gap: str = S.SESSION_GAP, chunk: str = "1 hour", spread: int = 64) -> DataFrame:
    """Sessions of each pair's valid events: a gap longer than ``gap`` starts a new one.

    One pair may hold a large share of all events, so sessions are not cut per pair in one
    task. They are cut per (pair, time chunk) first, which spreads a hot pair over its
    chunks. A session lying well inside its chunk is final. Only a chunk's first and last
    sessions can continue into a neighbouring chunk; those few rows (at most two per pair
    and chunk) are merged per pair in time order, joining two when the second starts no
    more than ``gap`` after the first one's last event. One window pass over all partial
    sessions does both, with final sessions spread over ``spread`` groups per pair.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    chunk_us = _interval_micros(chunk)
    micros = F.unix_micros(F.col("event_time"))
    start_of_chunk = F.timestamp_micros(micros - F.pmod(micros, F.lit(chunk_us)))
    parts = (valid_events(events)
             .select("user_id", "product_id", "event_time", start_of_chunk.alias("chunk_start"))
             .groupBy("user_id", "product_id", "chunk_start", F.session_window("event_time", gap).alias("w"))
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                  F.count(F.lit(1)).alias("events")))
    chunk_end = F.col("chunk_start") + F.expr(f"INTERVAL {chunk_us} MICROSECONDS")
    edge = (F.col("first") <= F.col("chunk_start") + gap_us) | (F.col("last") + gap_us >= chunk_end)
    # Edge sessions of a pair share group 0 and are merged in time order. A session inside
    # its chunk is final; such sessions are spread over other groups by their start, so a
    # pair with many of them is not one window partition. In any group a session starts a
    # new one unless it begins within ``gap`` of the previous one's last event, which only
    # edge sessions of neighbouring chunks can do.
    group = F.when(edge, F.lit(0)).otherwise(F.lit(1) + F.pmod(F.xxhash64("first"), F.lit(spread)))
    parts = parts.select("user_id", "product_id", "first", "last", "events", group.alias("grp"))
    by_time = Window.partitionBy("user_id", "product_id", "grp").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(by_time) + gap_us, F.lit(True))
    merged = (parts.withColumn("sid", F.sum(starts.cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("user_id", "product_id", "grp", "sid")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")))
    return merged.select("user_id", "product_id", F.col("first").alias("session_start"),
                         (F.col("last") + gap_us).alias("session_end"), F.col("events").cast("bigint").alias("events"))


def _interval_micros(text: str) -> int:
    """Length of a simple interval such as '1 hour' or '30 seconds' in microseconds."""
    amount, unit = text.split()
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}
    return int(float(amount) * scale[unit.lower().rstrip("s")])


def events_recent(events: DataFrame, n: int = 1000) -> DataFrame:
    ordered = with_position(events, [F.col("event_time").desc(), F.col("session_id").asc()], limit=n)
    return ordered.select(F.col("position").cast("int"), "session_id", "event_time", "user_id",
                          "product_id", "action")


def actions_recent(actions: DataFrame, n: int = 1000) -> DataFrame:
    ordered = with_position(actions, [F.col("last_action").desc(), F.col("user_id").asc(),
                                      F.col("product_id").asc()], limit=n)
    return ordered.select(F.col("position").cast("int"), *S.ACTION_COLUMNS)


def time_units(events: DataFrame) -> DataFrame:
    ms = E.epoch_millis(F.col("event_time"))
    return events.select("session_id", "event_time", ms.alias("event_ms"),
                         E.from_epoch_millis(ms).alias("back"))


def events_in_range(events: DataFrame, action: str, start: str, end: str) -> DataFrame:
    """Events of one action within [start, end), compared exactly and case-sensitively."""
    t = F.col("event_time")
    return events.where((F.col("action") == F.lit(action))
                        & (t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp")))
