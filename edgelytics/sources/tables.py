"""Fixed schemas of the stored input tables, and readers for them.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder. Reading with a fixed schema skips inference and lets a schema change
fail loudly at the scan instead of downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA

LINE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("xml", T.StringType()),
    ]
)

SESSION_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_received", T.LongType()),
        T.StructField(
            "command_data",
            T.StructType(
                [
                    T.StructField("event_type", T.StringType()),
                    T.StructField("channel", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "session",
            T.StructType(
                [
                    T.StructField("customer_hash", T.StringType()),
                    T.StructField("ip_hash", T.StringType()),
                    T.StructField("device_id", T.StringType()),
                ]
            ),
        ),
    ]
)

SOCKET_LINE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Regional collectors store partition numbers as long.
REGIONAL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType() if f.name == "kafka_partition" else f.dataType)
        for f in TOPIC_RECORD_SCHEMA
    ]
)

SCHEMAS = {
    "cdn_log_records": TOPIC_RECORD_SCHEMA,
    "regional_log_records": REGIONAL_RECORD_SCHEMA,
    "trap_messages": LINE_FILE_SCHEMA,
    "later_trap_messages": LINE_FILE_SCHEMA,
    "connection_records": LINE_FILE_SCHEMA,
    "later_connection_records": LINE_FILE_SCHEMA,
    "feed_documents": FEED_SCHEMA,
    "session_events": SESSION_EVENT_SCHEMA,
    "socket_lines": SOCKET_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, stream: bool = False, **options) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema.

    ``stream=True`` reads the same files as a file stream; options such as
    ``maxFilesPerTrigger`` pass through to the reader.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if stream:
        reader = spark.readStream.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_session_events(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Nested set-top-box events with a fixed schema, from Parquet or, where
    the package is present, Avro."""
    return spark.read.format(format).schema(SESSION_EVENT_SCHEMA).load(path)
