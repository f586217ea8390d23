"""Per-event column expressions: activity signals, reactions, time units and pair keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestrec import schemas as S

# Reactions ranked for the canonical rollup: the text order POSITIVE > NEUTRAL > NEGATIVE,
# held as small integers so the aggregate stays a hash aggregate.
REACTION_RANK = {S.REACTION_NEGATIVE: 1, S.REACTION_NEUTRAL: 2, S.REACTION_POSITIVE: 3}


def _flag(action: Column, name: str) -> Column:
    return F.when(action == F.lit(name), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def views(action: Column) -> Column:
    return _flag(action, S.ACTION_VIEWED)


def contacts(action: Column) -> Column:
    return _flag(action, S.ACTION_CONTACTED)


def shares(action: Column) -> Column:
    return _flag(action, S.ACTION_SHARED)


def reaction(action: Column) -> Column:
    """SAVED is positive, DISCARTED negative, ROLLBACK neutral; anything else (or null) has none."""
    return (
        F.when(action == F.lit(S.ACTION_SAVED), F.lit(S.REACTION_POSITIVE))
        .when(action == F.lit(S.ACTION_DISCARTED), F.lit(S.REACTION_NEGATIVE))
        .when(action == F.lit(S.ACTION_ROLLBACK), F.lit(S.REACTION_NEUTRAL))
    )


def reaction_rank(reaction_col: Column) -> Column:
    expr = None
    for name, rank in REACTION_RANK.items():
        expr = (F.when(reaction_col == F.lit(name), F.lit(rank)) if expr is None
                else expr.when(reaction_col == F.lit(name), F.lit(rank)))
    return expr


def reaction_from_rank(rank: Column) -> Column:
    expr = None
    for name, value in REACTION_RANK.items():
        expr = (F.when(rank == F.lit(value), F.lit(name)) if expr is None
                else expr.when(rank == F.lit(value), F.lit(name)))
    return expr


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def pair_key(user_id: Column, product_id: Column) -> Column:
    """Text key '<user>_<listing>' with the listing id in plain decimal."""
    return F.concat(user_id, F.lit("_"), product_id.cast("string"))
