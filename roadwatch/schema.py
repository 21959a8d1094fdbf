"""Schemas and fixed vocabularies shared by the jobs."""

from pyspark.sql import types as T

# The nine offence names the cleaning job accepts, matched exactly.
VALID_VIOLATION_TYPES = (
    "Speeding",
    "Red Light",
    "Parking",
    "Wrong Lane",
    "Overspeeding",
    "Signal Jump",
    "No Helmet",
    "Seat Belt Violation",
    "Wrong Parking",
)

# Wall-clock layout of the feed's Timestamp text.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Time text of CSV exports: microseconds included, so times read back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The eight columns of the violation feed as it is delivered.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("ViolationID", T.StringType()),
        T.StructField("VehicleID", T.StringType()),
        T.StructField("ViolationType", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("LocationID", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)

# The stored feed: the eight feed columns plus landing metadata.
RAW_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CLEANED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("Timestamp_clean", T.TimestampType())]
)

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
CLEANED_COLUMNS = RAW_COLUMNS + ("Timestamp_clean",)

BOX_TYPE = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("confidence", T.FloatType()),
        T.StructField("x1", T.FloatType()),
        T.StructField("y1", T.FloatType()),
        T.StructField("x2", T.FloatType()),
        T.StructField("y2", T.FloatType()),
    ]
)

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("model_tag", T.StringType()),
        T.StructField("boxes", T.ArrayType(BOX_TYPE)),
    ]
)

# Spark's image struct, as written by the image data source.
IMAGE_TYPE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
