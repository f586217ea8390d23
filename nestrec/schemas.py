"""Fixed schemas, action names and zone levels.

Stored tables keep the application's data model: an event table keyed by
(session_id, event_time), an action table keyed by (user_id, product_id) and a
catalogue keyed by product_id. Wire names of the raw JSON log and of the served
JSON objects keep their original spelling so that existing producers and clients
still fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("arrival_seq", T.LongType(), False),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
EVENT_KEY = ["session_id", "event_time"]

ACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("last_action", T.TimestampType(), False),
    T.StructField("reaction", T.StringType(), True),
    T.StructField("views", T.LongType(), False),
    T.StructField("contacts", T.LongType(), False),
    T.StructField("shares", T.LongType(), False),
])
ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]
PAIR_KEY = ["user_id", "product_id"]

LISTING_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("district", T.StringType(), False),
    T.StructField("municipality", T.StringType(), False),
    T.StructField("parish", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("typology", T.StringType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("listing_condition", T.StringType(), True),
    T.StructField("bedrooms", T.IntegerType(), False),
    T.StructField("bathrooms", T.IntegerType(), False),
    T.StructField("constructed_area", T.IntegerType(), False),
    T.StructField("plot_area", T.IntegerType(), True),
    T.StructField("elevator", T.BooleanType(), True),
    T.StructField("parking", T.BooleanType(), True),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

# Raw log line as stored in the day folders: arrival position, folder day, text.
LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("log_day", T.DateType(), False),
    T.StructField("value", T.StringType(), False),
])

# Catalogue delivery: one row per physical line of a pipe-delimited file.
FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Field order of a catalogue file line (the header names).
FEED_FIELDS = [
    "product_id", "bedrooms", "bathrooms", "constructed_area", "plot_area", "elevator", "parking",
    "listing_condition", "typology", "operation", "district", "municipality", "parish", "latitude", "longitude",
]

FACTOR_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("features", T.ArrayType(T.FloatType(), False), False),
])

# Event actions as the producers spell them (DISCARTED is the producers' spelling).
ACTION_VIEWED = "PROPERTY_VIEWED"
ACTION_CONTACTED = "PROPERTY_CONTACTED"
ACTION_SHARED = "PROPERTY_SHARED"
ACTION_SAVED = "PROPERTY_SAVED"
ACTION_DISCARTED = "PROPERTY_DISCARTED"
ACTION_ROLLBACK = "PROPERTY_ROLLBACK"

REACTION_POSITIVE = "POSITIVE"
REACTION_NEUTRAL = "NEUTRAL"
REACTION_NEGATIVE = "NEGATIVE"

# Zone levels, coarse to fine, and the request spellings of each (Portuguese and English).
ZONE_LEVELS = {
    "district": ["district"],
    "municipality": ["district", "municipality"],
    "parish": ["district", "municipality", "parish"],
}
ZONE_LEVEL_NAMES = {
    "districto": "district", "district": "district",
    "concelho": "municipality", "municipality": "municipality",
    "freguesia": "parish", "parish": "parish",
}
DEFAULT_ZONE_LEVEL = "parish"

# Serving defaults: minimum predicted rating, ALS settings and the session gap.
SERVING_THRESHOLD = 3.0
ALS_RANK = 50
ALS_MAX_ITER = 20
ALS_REG_PARAM = 0.1
SESSION_GAP = "30 seconds"
WATERMARK_DELAY = "1 second"
