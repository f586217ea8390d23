"""Running rollup of a stream: each event key counts once, and every pair's counts are kept in Spark's keyed state."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.functions import events as E
from nestrec.operators import actions as A

# Ship this module's task code by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = ["views", "contacts", "shares"]
#: Groups into which the event keys of a batch are dealt, so that one holds few of its lines.
KEY_GROUPS = 1024


def _first_lines(lines: pa.Table) -> pa.Table:
    """Of each event key the line with the smallest number."""
    lines = lines.sort_by("line_id")
    rows = pa.table({"session_id": lines["session_id"], "event_time": lines["event_time"], "row": pa.array(range(lines.num_rows), pa.int64())})
    return lines.take(rows.group_by(S.EVENT_KEY, use_threads=False).aggregate([("row", "min")])["row_min"])


def running_actions(decoded: DataFrame) -> DataFrame:
    """Action rows of a stream of decoded lines, for a query in update mode: sent anew for every pair that new events touch.

    Each (session_id, event_time) counts at its first arrival only. Copies within a batch are reduced to the first line
    before the keys seen are asked, as these let through whichever copy comes first. All state is Spark's own, kept with the
    stream's checkpoint, so no table is read or written to keep it.
    """
    decoded.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    lines = decoded.select("line_id", *S.EVENT_KEY, *S.PAIR_KEY, "action")
    group = F.pmod(F.xxhash64(*S.EVENT_KEY), F.lit(KEY_GROUPS))
    first = lines.groupBy(group).applyInArrow(_first_lines, lines.schema).dropDuplicates(S.EVENT_KEY)
    a = F.col("action")
    return A.valid_events(first).groupBy(*S.PAIR_KEY).agg(
        F.max("event_time").alias("last_action"), E.reaction_from_rank(F.max(F.coalesce(E.reaction_rank(E.reaction(a)), F.lit(0)))).alias("reaction"),
        *[F.sum(signal(a)).cast("bigint").alias(name) for name, signal in zip(COUNTS, (E.views, E.contacts, E.shares), strict=True)])
