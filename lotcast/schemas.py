"""Column sets, declared schemas and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one snapshot line, in the order the landed CSV header declares them.
READING_COLUMNS = [
    "CarParkID",
    "Area",
    "Development",
    "Location",
    "AvailableLots",
    "LotType",
    "Agency",
    "Date",
    "Day",
    "Time",
]

# The header line every landed snapshot file is expected to carry, byte for byte.
DECLARED_HEADER = ",".join(READING_COLUMNS)

# Categorical attributes that cleaning trims and fills.
CATEGORICAL_COLUMNS = ["Area", "Development", "LotType", "Agency"]

# Placeholder written for a blank or missing categorical value.
UNKNOWN = "Unknown"

# Profile key: what the label is averaged over.
PROFILE = ["Area", "Development", "LotType", "Agency", "IsWeekDay", "Hour"]

# Daily grain: one car park, one local date, one bucket.
GRAIN = ["CarParkID", "Area", "Development", "LotType", "Agency", "Date", "IsWeekDay", "Hour"]

# Local time of the feed: a fixed offset with no daylight saving.
LOCAL_OFFSET = "+08:00"

# Time-of-day buckets as (first hour, last hour, name), inclusive; any other hour is "night".
HOUR_BUCKETS = [
    (0, 1, "late"),
    (2, 6, "wee"),
    (7, 11, "morning"),
    (12, 13, "noon"),
    (14, 17, "afternoon"),
    (18, 21, "evening"),
    (22, 23, "night"),
]
FALLBACK_BUCKET = "night"
BUCKET_NAMES = [name for _, _, name in HOUR_BUCKETS]

# File names of landed snapshots: prefix, local capture time, suffix.
SNAPSHOT_PREFIX = "snapshot_data_"
SNAPSHOT_TIME_FORMAT = "dd:MM:yyyy_HH:mm:ss"
SNAPSHOT_NAME_PATTERN = r"_data_(.+)\.csv$"

# Record keys of one feed answer element.
FEED_RECORD_KEYS = ["CarParkID", "Area", "Development", "Location", "AvailableLots", "LotType", "Agency"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("CarParkID", T.StringType()),
        T.StructField("Area", T.StringType()),
        T.StructField("Development", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("AvailableLots", T.LongType()),
        T.StructField("LotType", T.StringType()),
        T.StructField("Agency", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Day", T.LongType()),
        T.StructField("Time", T.StringType()),
    ]
)

LOT_READINGS_SCHEMA = T.StructType([T.StructField("snapshot_file", T.StringType())] + READING_SCHEMA.fields)

SNAPSHOT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("tick_at", T.TimestampType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ]
)

FEED_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("page_skip", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("CarParkID", T.StringType()),
        T.StructField("Area", T.StringType()),
        T.StructField("Development", T.StringType()),
        T.StructField("LotType", T.StringType()),
        T.StructField("Agency", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("IsWeekDay", T.LongType()),
        T.StructField("Hour", T.StringType()),
        T.StructField("predicted_avail", T.LongType()),
    ]
)

PUBLISHED_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
    + PREDICTION_SCHEMA.fields
)

# Feed answer element as bound by name; AvailableLots may arrive as a JSON string.
FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("CarParkID", T.StringType()),
        T.StructField("Area", T.StringType()),
        T.StructField("Development", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("AvailableLots", T.StringType()),
        T.StructField("LotType", T.StringType()),
        T.StructField("Agency", T.StringType()),
    ]
)

RESULT_COLUMNS = [
    "CarParkID",
    "Area",
    "Development",
    "AvailableLots",
    "LotType",
    "Agency",
    "Date",
    "IsWeekDay",
    "Hour",
    "predicted_avail",
    "prediction_error",
]
