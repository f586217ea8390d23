"""Stored tables with keyed upserts on plain Parquet.

Three tables keep the application state: ``events`` keyed by (session_id, event_time),
``actions`` keyed by (user_id, product_id) and ``catalogue`` keyed by product_id.

Nothing that is stored is ever changed. Every write makes a folder of its own under the table,
numbered in order, and counts once Spark has marked it complete:

* ``<number>-table`` holds a whole table, one row per key, partitioned by event day or by a hash
  bucket of the key;
* ``<number>-rows`` holds the rows of one upsert as they came. A deletion is a row too;
* ``<number>-since-<first>`` holds the winning rows of the upserts from ``first`` on.

Readers take the newest whole table and the upserts after it, and pick one winner per key. So an
upsert costs as much as its own rows, a write that is cut short loses nothing and is not seen, and
a DataFrame read earlier keeps its files. Every ``MERGE`` upserts are gathered into one folder, and as many of
those into a greater one, so the folders to read grow with the logarithm of the upserts.
``compact`` folds all upserts into a new whole table; folders before it are no longer read and may be
removed once no reader is left that began on them. This assumes one writer per table at a time.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestrec import schemas as S

DELETED = "_deleted"
WRITE = "_write"
WHOLE, ADDED, MERGED = "table", "rows", "since"
#: So many upserts, or folders of as many upserts, are gathered into one.
MERGE = 16


class MissingTableError(RuntimeError):
    """A writer was asked to change a table that does not exist."""


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; none if there is no such folder."""
    fs, hpath = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (callers never pass a path they were given)."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def _first_write(name: str) -> int:
    """Number of the first write that a folder holds."""
    return int(name.rsplit("-", 1)[1] if MERGED in name else name[:12])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition: str
    # Among rows of one key the greatest value of this column wins; None means newest write wins.
    order_by: str | None
    buckets: int = 0

    def partition_expr(self) -> Column:
        if self.name == "events":
            return F.to_date(F.col("event_time"))
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")


def events_spec() -> TableSpec:
    return TableSpec("events", S.EVENT_SCHEMA, tuple(S.EVENT_KEY), "event_day", "arrival_seq")


def actions_spec(buckets: int = 64) -> TableSpec:
    return TableSpec("actions", S.ACTION_SCHEMA, tuple(S.PAIR_KEY), "pair_bucket", None, buckets)


def catalogue_spec(buckets: int = 16) -> TableSpec:
    return TableSpec("catalogue", S.LISTING_SCHEMA, ("product_id",), "product_bucket", None, buckets)


class Warehouse:
    """The three stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, action_buckets: int = 64, catalogue_buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {
            "events": events_spec(),
            "actions": actions_spec(action_buckets),
            "catalogue": catalogue_spec(catalogue_buckets),
        }
        self.adopted: dict[str, DataFrame] = {}

    # -- layout -------------------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _storage_schema(self, spec: TableSpec) -> T.StructType:
        fields = [T.StructField(f.name, f.dataType, True) for f in spec.schema.fields]
        return T.StructType([
            *fields, T.StructField(DELETED, T.BooleanType()), T.StructField(WRITE, T.LongType()),
            T.StructField(spec.partition, T.DateType() if spec.name == "events" else T.IntegerType())])

    def _folders(self, table: str) -> list[str]:
        """Names of the table's folders in the order of their writes, incomplete ones included."""
        return folder_names(self.spark, self.path(table))

    def _current(self, table: str) -> list[str]:
        """Names of the newest whole table, unless it is an adopted one, and of the folders of upserts after it."""
        current: list[str] = []
        first = None
        for name in reversed(self._folders(table)):
            if (first is None or int(name[:12]) < first) and path_exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS"):
                current.insert(0, name)
                first = _first_write(name)
                if name.endswith(WHOLE):
                    return current
        return current if table in self.adopted else []

    def exists(self, table: str) -> bool:
        return table in self.adopted or bool(self._current(table))

    def require(self, table: str) -> None:
        if not self.exists(table):
            raise MissingTableError(f"table '{table}' does not exist under {self.root}")

    def _to_storage(self, spec: TableSpec, rows: DataFrame, write: int, deleted: bool = False) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        return rows.select(*cols).select("*", F.lit(deleted).alias(DELETED), F.lit(write).cast("bigint").alias(WRITE),
                                         spec.partition_expr().alias(spec.partition))

    def _next_write(self, table: str) -> int:
        folders = self._folders(table)
        return int(folders[-1].split("-")[0]) + 1 if folders else 0

    # -- whole-table operations -----------------------------------------------------------
    def create(self, table: str, rows: DataFrame | None = None) -> None:
        """Start the table anew with its fixed schema, empty or with rows; what it held before is gone."""
        spec, write = self.specs[table], self._next_write(table)
        if rows is None:
            rows = self.spark.createDataFrame([], spec.schema)
        # Rebalance clusters rows by partition and lets adaptive execution split a large day or
        # bucket into tasks of the advisory size, so a hot partition never lands in one task
        # and a small one is not cut into many tiny files.
        (self._winners(spec, self._to_storage(spec, rows, write)).hint("rebalance", spec.partition)
         .write.partitionBy(spec.partition).parquet(f"{self.path(table)}/{write:012d}-{WHOLE}"))

    def adopt(self, table: str, rows: DataFrame) -> None:
        """Use rows stored elsewhere as the table to start from, without copying them. Upserts are laid over them.

        Holds for this object only, and while no whole table is stored; ``compact`` stores one.
        """
        self.adopted[table] = rows

    def compact(self, table: str) -> None:
        """Fold all upserts into a new whole table, which is then read without a shuffle."""
        self.create(table, self.read(table))

    def reset(self) -> None:
        for table in self.specs:
            self.create(table)

    def _layers(self, spec: TableSpec) -> tuple[DataFrame, DataFrame | None]:
        """The stored whole table, which holds a key once, and what may hold a key again: an adopted table and the upserts, if any."""
        current = self._current(spec.name)
        if spec.name in self.adopted and not (current and current[0].endswith(WHOLE)):
            adopted = self._to_storage(spec, self.adopted[spec.name], -1)
            return adopted.where(F.lit(False)), adopted.unionByName(self._stored(spec, current)) if current else adopted
        if not current:
            raise MissingTableError(f"table '{spec.name}' does not exist under {self.root}")
        return self._stored(spec, current[:1]), self._stored(spec, current[1:]) if current[1:] else None

    def _versions(self, spec: TableSpec) -> tuple[DataFrame, bool]:
        """Every stored row that may count, and whether a key can have several."""
        whole, added = self._layers(spec)
        return (whole, False) if added is None else (whole.unionByName(added), True)

    def _stored(self, spec: TableSpec, names: list[str]) -> DataFrame:
        return self.spark.read.schema(self._storage_schema(spec)).parquet(*[f"{self.path(spec.name)}/{name}" for name in names])

    def _live(self, spec: TableSpec, rows: DataFrame, several: bool) -> DataFrame:
        rows = self._winners(spec, rows) if several else rows
        return rows.where(~F.col(DELETED)).select(*[f.name for f in spec.schema.fields])

    def read(self, table: str) -> DataFrame:
        """The live rows with the table's declared columns."""
        spec = self.specs[table]
        return self._live(spec, *self._versions(spec))

    def rows_for_keys(self, table: str, keys: DataFrame) -> DataFrame:
        """Live rows whose key is in ``keys``.

        The keys' event days or buckets are fetched first and given to the scan as literals, so
        Spark reads only their folders. Winners are chosen among the wanted keys' rows alone.
        """
        spec = self.specs[table]
        rows, several = self._versions(spec)
        wanted = keys.select(*spec.key).distinct()
        parts = [r[0] for r in wanted.select(spec.partition_expr()).distinct().collect()]
        pruned = rows.where(F.col(spec.partition).isin(parts)) if parts else rows.where(F.lit(False))
        return self._live(spec, pruned.join(wanted, list(spec.key), "left_semi"), several)

    def rows_like(self, table: str, wanted: DataFrame) -> DataFrame:
        """Live rows that agree with some row of ``wanted`` on all of its columns, which need not be the key.

        The table is searched once and what agrees is written to a folder of its own. A row found may have been replaced by one that
        does not agree, so rows of the same keys are looked up among the upserts. In the whole table they matter only to upserted
        rows, and only if they come first in order, so Parquet's statistics spare most or all of it.
        """
        spec = self.specs[table]
        whole, added = self._layers(spec)
        if added is None:
            return self._live(spec, whole.join(wanted, wanted.columns, "left_semi"), False)
        key, folder = list(spec.key), f"{self.root}/looked-up/{uuid.uuid4().hex}"

        def found(rows: DataFrame, name: str) -> DataFrame:
            like = rows.join(wanted, wanted.columns, "left_semi").dropna(subset=key)
            like.hint("rebalance").write.parquet(f"{folder}/{name}")
            return self.spark.read.schema(like.schema).parquet(f"{folder}/{name}")

        old, new = found(whole, "whole"), found(added, "added")
        order = spec.order_by or WRITE
        least, parts = new.agg(F.min(order), F.collect_set(spec.partition)).first()
        ahead = whole.where(F.col(spec.partition).isin(parts) & (F.col(order) > F.lit(least))).join(new, key, "left_semi")
        again = added.join(old.select(*key).unionByName(new.select(*key)), key, "left_semi")
        rows = self._live(spec, old.unionByName(ahead).unionByName(again), True)
        return rows.join(wanted, wanted.columns, "left_semi").select(*rows.columns)

    # -- keyed upsert -----------------------------------------------------------------------
    def _winners(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """One row per key: the greatest order column, then the newest write, a deletion, then the payload."""
        payload = [f.name for f in self._storage_schema(spec).fields]
        first = [*([spec.order_by] if spec.order_by else []), WRITE, DELETED]
        rank = first + [c for c in payload if c not in first and c not in spec.key]
        # The rank holds every column but the key, so the greatest one is the row itself and is shuffled once.
        return rows.groupBy(*spec.key).agg(F.max(F.struct(*rank)).alias("_row")).select(*spec.key, "_row.*").select(*payload)

    def upsert(self, table: str, new_rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Insert or replace ``new_rows`` by key and delete ``deleted_keys``; only these rows are written."""
        self.require(table)
        spec, write = self.specs[table], self._next_write(table)
        incoming = self._to_storage(spec, new_rows, write)
        if deleted_keys is not None:
            rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name not in spec.key]
            incoming = incoming.unionByName(
                self._to_storage(spec, deleted_keys.select(*spec.key, *rest), write, deleted=True))
        incoming.write.parquet(f"{self.path(table)}/{write:012d}-{ADDED}")
        self._merge_upserts(spec)

    def _merge_upserts(self, spec: TableSpec) -> None:
        """Gather the newest ``MERGE`` folders of upserts of one size into one, and so on up.

        A row that wins among all writes wins among those gathered with it, so readers find the same rows.
        """
        while len(newest := self._current(spec.name)[-MERGE:]) == MERGE and not newest[0].endswith(WHOLE):
            sizes = {round(math.log(int(name[:12]) - _first_write(name) + 1, MERGE)) for name in newest}
            if len(sizes) > 1:
                return
            merged = self._winners(spec, self._stored(spec, newest)).sort(spec.partition)
            merged.write.parquet(f"{self.path(spec.name)}/{self._next_write(spec.name):012d}-{MERGED}-{_first_write(newest[0]):012d}")
