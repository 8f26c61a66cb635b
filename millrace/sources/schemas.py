"""Declared schemas of the tables the jobs read. Jobs never infer a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Accelerometer samples as loaded from the sensor CSV batch directories.
ACCEL_SAMPLES = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("activity", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("acc_x", T.DoubleType()),
        T.StructField("acc_y", T.DoubleType()),
        T.StructField("acc_z", T.DoubleType()),
        T.StructField("batch_ms", T.LongType()),
    ]
)

# The six sensor columns without the batch directory.
SENSOR_SAMPLE = T.StructType([f for f in ACCEL_SAMPLES.fields if f.name != "batch_ms"])

# Columns of a message topic, as delivered by a Kafka-style source.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A binary file listing, shaped like Spark's ``binaryFile`` source.
FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# An object store listing with object bytes.
OBJECT_LISTING = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Writes to the wide-row keyed table (partition key id, name; clustering key clkey).
KEYED_ROWS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("clkey", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Key layout of keyed tables.
TABLE_COLUMNS = T.StructType(
    [
        T.StructField("keyspace", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
    ]
)

# 100-byte sort records with where they were stored.
SORT_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

TABLES = {
    "accel_samples": ACCEL_SAMPLES,
    "metric_messages": TOPIC_MESSAGES,
    "agent_messages": TOPIC_MESSAGES,
    "ingest_messages": TOPIC_MESSAGES,
    "source_files": FILE_LISTING,
    "stored_objects": OBJECT_LISTING,
    "keyed_rows": KEYED_ROWS,
    "table_columns": TABLE_COLUMNS,
    "sort_records": SORT_RECORDS,
    "events": EVENTS,
    "customer": CUSTOMER,
}
