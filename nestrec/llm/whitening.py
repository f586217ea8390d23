"""Whitening of embedding vectors: components without correlation, each with variance one.

Vectors are first turned into whole numbers, so that copies are exactly equal and sums are exact.
Copies are grouped, the covariance is fitted to the distinct vectors, each of these is whitened once,
and every row then gets the result of its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

LONG_MAX = np.iinfo(np.int64).max


def _sums(vectors: DataFrame, column: str, width: int) -> list:
    """Total weight and the weighted sum of every dimension of ``column``, in its own number type."""
    return list(vectors.agg(F.sum("weight"), *[F.sum(F.col(column)[i] * F.col("weight")) for i in range(width)]).first())


def _covariance(vectors: DataFrame, column: str, width: int) -> tuple[list, np.ndarray]:
    """Sums of ``column`` and its covariance, with the total weight as divisor.

    Every task centres its rows and multiplies them out, so only ``width`` x ``width`` numbers a task are added up.
    """
    sums = _sums(vectors, column, width)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(np.stack(batch[column]), sums)
            total += (rows * batch["weight"].to_numpy()[:, None]).T @ rows
        down, across = np.indices(total.shape)
        yield pd.DataFrame({"i": down.ravel(), "j": across.ravel(), "value": total.ravel()})
    cells = vectors.select(column, "weight").mapInPandas(products, "i int, j int, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()
    found = np.zeros((width, width))
    found[cells["i"], cells["j"]] = cells["value"] / sums[0]
    return sums, (found + found.T) / 2


def centred(rows: np.ndarray, sums: list) -> np.ndarray:
    """Rows less their mean. Whole numbers are subtracted exactly, before they are divided."""
    if rows.dtype == np.int64:
        return (rows * sums[0] - np.array(sums[1:], dtype=np.int64)) / sums[0]
    return rows - np.array(sums[1:], dtype=float) / sums[0]


def deviations(rows: np.ndarray, sums: list) -> list[int | None]:
    """Per row, the exact sum of (n * x - S)^2 over its dimensions; None where a long cannot hold it."""
    apart = rows * sums[0] - np.array(sums[1:], dtype=np.int64)
    near = (apart.astype(float) ** 2).sum(axis=1)
    exact = (apart * apart).sum(axis=1)
    return [int(e) if n < LONG_MAX / 2 else whole if (whole := sum(int(a) ** 2 for a in row)) <= LONG_MAX else None
            for e, n, row in zip(exact, near, apart, strict=True)]


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues and their unit eigenvectors, those without any variance left out."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000,
           most: int = 16, count_copies: bool = False) -> DataFrame:
    """Project every vector on the ``most`` strongest components of all, each scaled to variance one.

    An entry c becomes the whole number x = floor(scale * c) + shift. Each distinct vector of such numbers
    counts once in the fit, or with ``count_copies`` as often as it occurs. Returns one row for each
    row and ``component`` (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (vectors in the fit),
    ``deviation`` (the exact sum of (n * x - S)^2 over the dimensions, S being their sums; null beyond a
    long), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``,
    the greatest distance of the whitened vectors' covariance from the identity.

    Vectors that are null or hold a null or non-finite entry are left out, as are those that are not of the
    most common length (the greater of two equally common ones). Repeated rows stay repeated, rows with a
    null id are kept, and other columns are not read. Components without variance are left out, so a table whose
    vectors are all equal gives an empty result, as an empty table does.

    Only sums and products by dimension reach the driver. A vector that many rows share is grouped before
    the shuffle, and the join that hands out results is one whose large partitions Spark can split.
    """
    spark = vectors.sparkSession
    entries = F.col(vector).cast("array<double>")
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))).select(
        F.col(vec_id).alias("vec_id"), F.transform(entries, lambda c: F.floor(c * scale) + F.lit(shift)).alias("x"))
    distinct = stored(usable.groupBy("x").agg(F.count("*").alias("copies")).select(
        "x", "copies", (F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight")), "distinct-vectors")
    empty = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(
        usable.schema["vec_id"].dataType.simpleString())
    common = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("rows")).orderBy(
        F.desc("rows"), F.desc("width")).first()
    if common is None or common["width"] == 0:
        return spark.createDataFrame([], empty)
    width = common["width"]
    fit = distinct.where(F.size("x") == width)
    sums, covariance = _covariance(fit, "x", width)
    values, axes = components(covariance, most)
    if not len(values):
        return spark.createDataFrame([], empty)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch["x"])
            yield pd.DataFrame({"x": batch["x"], "weight": batch["weight"], "deviation": pd.array(deviations(rows, sums), "Int64"),
                                "whitened": list(centred(rows, sums) @ axes / np.sqrt(values))})
    white = stored(fit.select("x", "weight").mapInPandas(
        project, "x array<long>, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    error = float(np.abs(_covariance(white, "whitened", len(values))[1] - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return usable.join(white.drop("weight"), "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(int(sums[0])).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
