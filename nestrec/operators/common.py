"""Small helpers shared by operators: salted joins and ordered positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALT = "_salt"
PARTS = "_parts"


def measured_parts(rows: DataFrame, keys: list[str], part_rows: int = 100_000) -> DataFrame:
    """How many parts of about ``part_rows`` the rows of each key make, for ``salted_join``."""
    return rows.groupBy(*keys).agg(F.ceil(F.count("*") / part_rows).cast("int").alias(PARTS))


def salted_join(few: DataFrame, many: DataFrame, keys: list[str], spread_by: Column, parts: int | DataFrame,
                how: str = "inner", without: str | None = None) -> DataFrame:
    """Equi-join on low-cardinality ``keys`` with the ``many`` side split into ``parts``.

    A zone such as (district, operation) may hold a large share of the catalogue, so a plain
    hash join would put each zone in one task. Rows of ``many`` get a salt from
    ``spread_by`` and rows of ``few`` are repeated once per salt value; the join key becomes
    (keys, salt) and the work of one zone is spread over its parts. ``parts`` is one number for all keys or
    a table of them (see ``measured_parts``), so that small keys are not split and large ones evenly.

    ``without`` names an array column of ``few``: values of ``spread_by`` that its row is not joined with. They are left out
    as the rows meet, so the joined rows need no shuffle for it, and each repeated row keeps those of its own part.
    """
    if isinstance(parts, DataFrame):
        few, many, number = few.join(parts, keys), many.join(parts, keys), F.col(PARTS)
    else:
        number = F.lit(parts)
    salted_many = many.withColumn(SALT, F.pmod(F.xxhash64(spread_by), number).cast("int")).drop(PARTS)
    salted_few = few.withColumn(SALT, F.explode(F.sequence(F.lit(0), number - 1)))
    if without:
        salted_few = salted_few.withColumn(without, F.filter(without, lambda v: F.pmod(F.xxhash64(v), number) == F.col(SALT)))
    joined = salted_few.drop(PARTS).join(salted_many, keys + [SALT], how).drop(SALT)
    return joined.where(~F.coalesce(F.array_contains(without, spread_by), F.lit(False))).drop(without) if without else joined


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` meeting ``condition``.

    Use it instead of a filter when ``condition`` reads columns computed by costly
    expressions (parsing, splitting): Spark pushes a filter below the projections and
    inlines them, so each costly expression would run again wherever the condition
    reads it. A zero-or-one-row generator per input row is never inlined, so each
    expression runs once and the condition reads its result.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def with_position(df: DataFrame, order: list[Column], limit: int | None = None,
                  name: str = "position") -> DataFrame:
    """Rows in ``order`` numbered from 1; with ``limit`` only the first rows are kept.

    With a limit Spark plans a distributed top-k (TakeOrderedAndProject) and numbers the
    bounded result; without one the ordered rows are numbered in a single window, so use
    it only for bounded inputs such as a dimension's distinct values.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int | None,
                  name: str = "rank") -> DataFrame:
    """Rank rows within each group; keep the first ``k`` (all when ``k`` is None).

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each group sends at most ``k`` rows per map task.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(name) <= k)
