"""Running Structured Streaming jobs: stored files as streams, and sinks.

Progress lives in each query's checkpoint folder; a restarted query resumes
from its last committed batch.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _is_one_file(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a path names a file, in any store that Spark reads."""
    name = os.path.basename(path)
    if not name.endswith(".parquet") or "*" in path:
        return False
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and unquote(files[0]).endswith(f"/{name}")


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files as a stream. A path naming one file streams its folder,
    filtered to that file name (the file source watches folders)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_one_file(spark, path, schema):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append rows to Parquet; the file sink's log makes this exactly once."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_batch_sink(
    df: DataFrame,
    finish,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``finish(batch_df, batch_id)`` on each micro-batch."""
    writer = (
        df.writeStream.outputMode("append")
        .foreachBatch(finish)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for queries started with ``availableNow``; re-raise a failure."""
    for q in queries:
        q.awaitTermination(timeout)
        if q.exception():
            raise q.exception()
