"""Ratings for training: merged action rows of trainable users on the 0-to-5 ladder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrec.functions import ratings as R
from nestrec.operators.actions import merge_actions


def trainable(actions: DataFrame) -> DataFrame:
    """Action rows of users whose id starts with an upper-case 'U'."""
    return actions.where(R.is_trainable(F.col("user_id")))


def user_numbers(actions: DataFrame) -> DataFrame:
    return actions.select("user_id").distinct().select("user_id", R.user_number(F.col("user_id")).alias("user_num"))


#: Rating rules that can be asked for by name.
RULES = {"explicit": R.explicit_rating, "implicit": R.implicit_rating}


def rating(rule: str | Column = "explicit") -> Column:
    """The rating of an action row: a rule of ``RULES`` by name, or the caller's own expression over its columns."""
    if isinstance(rule, Column):
        return rule.cast("float")
    if rule not in RULES:
        raise ValueError(f"unknown rating rule '{rule}'; known are {', '.join(RULES)}, or pass a column expression")
    return RULES[rule](F.col("reaction"), F.col("views"), F.col("contacts"), F.col("shares"))


def rate(actions: DataFrame, rule: str | Column = "explicit") -> DataFrame:
    """(user_id, product_id, rating) of every action row under ``rule`` (see ``rating``)."""
    return actions.select("user_id", "product_id", rating(rule).alias("rating"))


def ratings(actions: DataFrame, rule: str | Column = "explicit") -> DataFrame:
    """The rating matrix: merged pairs of trainable users with a numeric id, rated by ``rule``; zero ratings kept.

    An expression handed in as ``rule`` may use every column of the merged action row.
    """
    keyed = actions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    merged = trainable(merge_actions(keyed))
    with_num = merged.withColumn("user_num", R.user_number(F.col("user_id"))).where(F.col("user_num").isNotNull())
    return with_num.select("user_id", "user_num", "product_id", rating(rule).alias("rating"))


def fading(actions: DataFrame, rule: str | Column = "explicit", half_life_days: float = 30) -> Column:
    """A rule that halves the rating of ``rule`` for every ``half_life_days`` since a pair's last action.

    Age is counted to the latest action in all of ``actions``.
    """
    latest = actions.agg(F.max(F.unix_micros("last_action"))).scalar()
    age_days = (latest - F.unix_micros("last_action")) / F.lit(86_400_000_000)
    return rating(rule) * F.pow(F.lit(0.5), age_days / F.lit(half_life_days))


def split(ratings_df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Tag each rating 'train' or 'test' by a seeded hash of its pair.

    The assignment depends only on the seed and the pair, not on row order or partitioning.
    """
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), F.col("product_id")), F.lit(scale))
    part = F.when(bucket < F.lit(int(test_share * scale)), F.lit("test")).otherwise(F.lit("train"))
    return ratings_df.withColumn("part", part)
