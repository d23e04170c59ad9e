"""Readers for the CDN log topic, live or as stored record files.

The stored form is the topic's records written as Parquet with the columns
``kafka_partition, kafka_offset, topic, message_key, value, arrival_time``.
Both readers return the same columns, so every job downstream runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

LINE_COLUMNS = ["kafka_partition", "kafka_offset", "value", "arrival_time"]


def read_topic_records(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stored topic records with a fixed schema, as a table or a file stream."""
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def kafka_records(
    spark: SparkSession,
    servers: str,
    topics: str,
    group: str | None = None,
    stream: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to comma-separated topics through Spark's Kafka source.

    Needs the ``spark-sql-kafka`` package on the classpath. Progress is kept
    in the query checkpoint, so a restarted query resumes from the last
    committed offsets.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load()


def decode_kafka(records: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Topic records of Spark's Kafka source as text lines, keys dropped.

    The record timestamp stands in for the arrival time.
    """
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("topic"),
        F.col("key").cast("string").alias("message_key"),
        F.decode(F.col("value"), charset).alias("value"),
        F.col("timestamp").alias("arrival_time"),
    )


def topic_filter(records: DataFrame, topics: str) -> DataFrame:
    """Stored records of the topics in a comma-separated list."""
    return records.where(F.col("topic").isin(*[t.strip() for t in topics.split(",") if t.strip()]))


def topic_lines(records: DataFrame, topics: str | None = None) -> DataFrame:
    """One text line per topic record with its position and arrival time.

    ``topics`` is a comma-separated list that filters stored records; the
    Kafka reader already subscribes to the topics it was given.
    """
    if topics:
        records = topic_filter(records, topics)
    return records.select(*LINE_COLUMNS)
