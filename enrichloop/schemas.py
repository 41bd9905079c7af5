"""Declared schemas of every table the jobs read; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

GEO_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("address", T.StringType()),
        T.StructField("eventtype", T.StringType()),
    ]
)

GEO_RESPONSES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

CACHE_CHANGELOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

CANDIDATE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("geometry", T.StructType([T.StructField("location", LOCATION)])),
    ]
)

GEOCODER_REPLIES = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("results", T.ArrayType(CANDIDATE)),
        T.StructField("replied_ts", T.TimestampType()),
    ]
)

RECORD_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

EVENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LOOKUP_ATTEMPTS = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("results", T.ArrayType(CANDIDATE)),
    ]
)

RECORD_SCHEMAS = T.StructType([T.StructField("schema_id", T.LongType()), T.StructField("definition", T.StringType())])

VERSIONED_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("written_ts", T.TimestampType()),
        T.StructField("schema_id", T.LongType()),
        T.StructField("body", T.BinaryType()),
    ]
)

TABLES = {
    "geo_events": GEO_EVENTS,
    "geo_responses": GEO_RESPONSES,
    "cache_changelog": CACHE_CHANGELOG,
    "geocoder_replies": GEOCODER_REPLIES,
    "record_log": RECORD_LOG,
    "event_lines": EVENT_LINES,
    "lookup_attempts": LOOKUP_ATTEMPTS,
    "record_schemas": RECORD_SCHEMAS,
    "versioned_records": VERSIONED_RECORDS,
}

# Lookup result of a resolver: one row per key asked.
LOOKUP_RESULT = "key string, lat double, lng double, status string, error string"
