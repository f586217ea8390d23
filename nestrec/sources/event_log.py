"""The raw JSON event log: day-folder scans, decoding, rejects and publishing.

A log line is one JSON object with ``sessionId`` (string), ``eventTime`` (epoch
milliseconds, an integer), ``userId`` (string), ``propertyId`` (integer) and
``eventAction`` (string), plus any other fields in any order. Lines are parsed once
into a Spark VARIANT so that JSON value kinds can be checked exactly: a number where a
string is expected is not silently turned into text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestrec import schemas as S
from nestrec.operators.common import keep_rows

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Epoch milliseconds that make a valid timestamp (years 0001 to 9999).
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

DECODED_COLUMNS = ["line_id", "log_day", "session_id", "event_time", "user_id", "product_id", "action"]


def scan_log(spark: SparkSession, path: str, days: Iterable[str] | None = None) -> DataFrame:
    """Read log lines (line_id, log_day, value), optionally only the listed day folders.

    ``path`` is a log table laid out by ``log_day`` (Hive-style day folders) or a single
    Parquet table with a ``log_day`` column; the day filter prunes folders or row groups.
    """
    df = spark.read.parquet(path).select(*[f.name for f in S.LOG_SCHEMA.fields])
    if days is not None:
        day_list = sorted({str(d) for d in days})
        df = df.where(F.col("log_day").isin([F.lit(d).cast("date") for d in day_list]))
    return df


def scan_text_log(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Read plain text logs kept in one folder per day, all days or the listed ones.

    A folder's name ends in its day, as in ``2024-03-27`` or ``log_day=2024-03-27``. Returns
    (log_day, file_name, piece, line_id, value); the first four give the order of all lines,
    into however many pieces Spark cuts a file.
    """
    digits = "[0-9]"
    names = [f"{digits * 4}-{digits * 2}-{digits * 2}"] if days is None else sorted({str(d) for d in days})
    lines = spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/*{name}" for name in names])
    path = F.col("_metadata.file_path")
    return lines.select(
        F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1)).alias("log_day"), path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("line_id"), "value")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_lines(log: DataFrame) -> DataFrame:
    """Add the decoded event fields and a ``reason`` (null when the line decodes)."""
    doc = F.col("_doc")
    # The parser stops after the first value it reads, so the line is read as the first of two elements. The second is a
    # hash of the line: it is in its place only if the line holds one value and nothing else, whatever brackets it has.
    mark = F.xxhash64("value")
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON allows a field to be repeated; the last counts
    held = log.select("*", F.try_parse_json(F.concat(F.lit("["), "value", F.lit(","), mark.cast("string"), F.lit("]"))).alias("_held"))
    alone = (F.try_variant_get("_held", "$[1]", "bigint") == mark) & F.variant_get("_held", "$[2]", "variant").isNull()
    parsed = held.select("*", F.when(alone, F.variant_get("_held", "$[0]", "variant")).alias("_doc")).select(
        "*",
        F.variant_get(doc, "$.sessionId", "variant").alias("_sid"),
        F.variant_get(doc, "$.eventTime", "variant").alias("_et"),
        F.variant_get(doc, "$.userId", "variant").alias("_user"),
        F.variant_get(doc, "$.propertyId", "variant").alias("_prop"),
        F.variant_get(doc, "$.eventAction", "variant").alias("_act"),
    )
    sid_c, et_c = F.col("_sid"), F.col("_et")
    et_ok = _kind(et_c).isin(INTEGER_KINDS)
    et_ms = F.try_variant_get(et_c, "$", "bigint")
    in_range = (et_ms >= F.lit(MIN_EVENT_MS)) & (et_ms <= F.lit(MAX_EVENT_MS))
    good = sid_c.isNotNull() & (_kind(sid_c) == F.lit("STRING")) & et_c.isNotNull() & et_ok
    reason = (
        F.when(good & in_range, F.lit(None).cast("string"))
        .when(doc.isNull(), F.lit("not valid JSON"))
        .when(~_kind(doc).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(sid_c.isNull(), F.lit("missing sessionId"))
        .when(F.is_variant_null(sid_c), F.lit("null sessionId"))
        .when(_kind(sid_c) != F.lit("STRING"), F.lit("sessionId is not a string"))
        .when(et_c.isNull(), F.lit("missing eventTime"))
        .when(F.is_variant_null(et_c), F.lit("null eventTime"))
        .when(~et_ok, F.lit("eventTime is not an integer"))
        .otherwise(F.lit("eventTime out of range"))
    )

    def text_field(v: Column) -> Column:
        return F.when(_kind(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))

    def int_field(v: Column) -> Column:
        return F.when(_kind(v).isin(INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))

    return parsed.select(
        *log.columns,
        reason.alias("reason"),
        F.when(good & in_range, F.try_variant_get(sid_c, "$", "string")).alias("session_id"),
        F.when(good & in_range, F.timestamp_millis(et_ms)).alias("event_time"),
        F.when(good & in_range, text_field(F.col("_user"))).alias("user_id"),
        F.when(good & in_range, int_field(F.col("_prop"))).alias("product_id"),
        F.when(good & in_range, text_field(F.col("_act"))).alias("action"),
    )


def last_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines as stored events, one per key: the line whose ``place`` and number ``within`` the read come last."""
    rest = F.struct("user_id", "product_id", "action", F.col("line_id").alias("arrival_seq"))
    return decoded.groupBy(*S.EVENT_KEY).agg(F.max_by(rest, F.struct("place", "within")).alias("row")).select(*S.EVENT_KEY, "row.*")


def decode(log: DataFrame) -> DataFrame:
    """Typed events of the lines that decode, repeats included, with the stored field names."""
    return keep_rows(parse_lines(log), F.col("reason").isNull(), DECODED_COLUMNS)


def rejects(log: DataFrame) -> DataFrame:
    """Lines that cannot be decoded or keyed, each with a short reason."""
    return keep_rows(parse_lines(log), F.col("reason").isNotNull(), ["line_id", "value", "reason"])


def as_stored_events(decoded: DataFrame) -> DataFrame:
    """Decoded lines in the event-table shape; the arrival order is the line position."""
    return decoded.select(
        "session_id", "event_time", "user_id", "product_id", "action",
        F.col("line_id").alias("arrival_seq"),
    )


def publish(log: DataFrame, fmt: str = "text", path: str | None = None,
            options: dict[str, str] | None = None) -> Observation:
    """Write every line unchanged and unkeyed; returns an observation holding ``lines``.

    ``fmt`` is a Spark sink such as ``kafka`` (with ``topic`` and bootstrap options) or a
    file format (``text`` writes one record per line with a bare newline separator).
    """
    observation = Observation("published")
    out = log.select("value").observe(observation, F.count(F.lit(1)).alias("lines"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)
    return observation


def read_published(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    return reader.load(path).select("value")
