"""Plain text files as lines: access logs, CSV records, JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, stream: bool = False, with_file: bool = False) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``.

    ``stream=True`` reads the same files as a file stream. ``with_file`` adds
    the ``file_name`` each line came from.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path)
    if with_file:
        lines = lines.withColumn("file_name", F.input_file_name())
    return lines
