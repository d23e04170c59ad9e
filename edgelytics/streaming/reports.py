"""Other streaming jobs: console word counts, a topic preview, and scoring
device alerts with a saved detector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.operators import records as RC
from edgelytics.operators.text import windowed_word_counts
from edgelytics.session import configure, fresh_state_path
from edgelytics.sources.tables import LINE_FILE_SCHEMA, SOCKET_LINE_SCHEMA, table_path
from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA, topic_lines
from edgelytics.streaming.runner import (
    await_all,
    file_stream,
    start_batch_sink,
    start_file_sink,
)


# --------------------------------------------------------------------------
# Console lines
# --------------------------------------------------------------------------

def socket_source(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket, stamped with their arrival time."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select(F.col("timestamp").alias("arrival_time"), "value")
    )


def start_word_counts(
    lines: DataFrame, out: str, checkpoint: str, length: str = "10 seconds", trigger: dict | None = None
):
    """Count the words of each micro-batch per tumbling interval of arrival time.

    Counts are stored per batch and added up by :func:`read_word_counts`, so a
    line counts however late it comes and no state is kept.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = windowed_word_counts(batch, length).withColumn("batch_id", F.lit(batch_id))
        counts.write.mode("append").parquet(out)

    return start_batch_sink(lines, count, checkpoint, trigger)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Word counts per interval over all batches; a batch repeated after a failure counts once."""
    keys = ["window_start", "window_end", "word"]
    return spark.read.parquet(path).dropDuplicates(["batch_id", *keys]).groupBy(*keys).agg(F.sum("n").alias("n"))


def socket_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Replay stored console lines as a stream; return counts per interval."""
    configure(spark)
    run = fresh_state_path(spark, "socket-words")
    lines = file_stream(spark, table_path(root, "socket_lines"), SOCKET_LINE_SCHEMA)
    await_all([start_word_counts(lines, f"{run}/out", f"{run}/checkpoint")])
    return read_word_counts(spark, f"{run}/out")


# --------------------------------------------------------------------------
# Topic preview
# --------------------------------------------------------------------------

def preview(df: DataFrame, n: int = 10) -> None:
    """Show the first ``n`` rows of a table."""
    df.show(n, truncate=False)


def start_console_preview(df: DataFrame, n: int = 10, trigger: dict | None = None, checkpoint: str | None = None):
    """Print the first ``n`` rows of each micro-batch to the console."""
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_topic_preview(records: DataFrame, n: int = 10, trigger: dict | None = None, path: str | None = None,
                        checkpoint: str | None = None):
    """Show the first ``n`` records of each micro-batch.

    With ``path`` the shown rows are also kept, tagged with their batch id.
    """
    lines = topic_lines(records)

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("kafka_partition", "kafka_offset").limit(n)
        if path:
            first.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
        else:
            first.show(n, truncate=False)

    return start_batch_sink(lines, show, checkpoint, trigger)


def topic_preview(spark: SparkSession, root: str, n: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """The first records of each micro-batch of the stored topic."""
    configure(spark)
    run = fresh_state_path(spark, "topic-preview")
    records = file_stream(spark, table_path(root, "cdn_log_records"), TOPIC_RECORD_SCHEMA, files_per_batch)
    out = os.path.join(run, "out")
    await_all([start_topic_preview(records, n, path=out, checkpoint=os.path.join(run, "checkpoint"))])
    return spark.read.parquet(out)


# --------------------------------------------------------------------------
# Device alert scoring
# --------------------------------------------------------------------------

def score_traps(lines: DataFrame, detector) -> DataFrame:
    """Parse, encode with the saved vocabulary, standardize and score alerts.

    A value missing from the vocabulary leaves its one-hot block all zero.
    """
    parsed = RC.classify_trap_devices(RC.parse_traps(lines))
    return detector.score(parsed).select("file_name", "line_no", "cluster", "distance", "flagged")


def start_trap_scoring(lines: DataFrame, detector, out: str, checkpoint: str, trigger: dict | None = None):
    """Score an alert-line stream continuously into a Parquet table."""
    return start_file_sink(score_traps(lines, detector), out, checkpoint, trigger)


def trap_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the stored alerts as a stream with the latest saved trap detector.

    When none has been saved yet, one is fitted on the stored alerts first.
    """
    from edgelytics.operators.detector import Detector
    from edgelytics.plans.detectors import saved_detector

    detector = Detector.load(spark, saved_detector(spark, root, "traps"))
    run = fresh_state_path(spark, "trap-scoring")
    lines = file_stream(spark, table_path(root, "trap_messages"), LINE_FILE_SCHEMA)
    await_all([start_trap_scoring(lines, detector, os.path.join(run, "out"), os.path.join(run, "checkpoint"))])
    return spark.read.parquet(os.path.join(run, "out"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

def _word_sql():
    from edgelytics.plans.records import _WORDS
    from edgelytics.plans.traffic import windowed_sql

    source = f"SELECT arrival_time, unnest({_WORDS}) AS word FROM socket_lines"
    return windowed_sql(
        source, 10, 10, [("word", "word")], [("CAST(count(*) AS BIGINT)", "n")], time_col="arrival_time"
    )


SOCKET_WORD_COUNTS_SQL = _word_sql()
