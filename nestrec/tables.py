"""Loading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_json_lines(rows: DataFrame, path: str, null_fields: bool = False) -> DataFrame:
    """Write the structs in the column ``json`` as JSON objects to ``<path>/lines``, one a line, and return ``rows`` with the text in their place.

    The rows are computed once, into ``<path>/rows``; the lines and the result are read from there. They are stored
    as values there, not as text, and the lines are gzip files, so field names and repeated values take little room.
    """
    rows.write.parquet(f"{path}/rows")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    written = stored.withColumn("json", F.to_json("json", {"ignoreNullFields": str(not null_fields).lower()}))
    written.select("json").write.option("compression", "gzip").text(f"{path}/lines")
    return written
