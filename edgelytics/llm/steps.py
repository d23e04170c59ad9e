"""Steps of long jobs, kept in the shared state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a step and read it back, releasing the shuffle files that only it needed.

    Later steps start from the written table, so a lost executor never repeats
    earlier ones, and disk use is that of one step at a time.
    """
    spark = frame.sparkSession
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE, before)
    return spark.read.schema(frame.schema).parquet(path)
