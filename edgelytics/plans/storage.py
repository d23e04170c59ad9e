"""The topic sorted into stored tables that other jobs and people read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.operators import enrich as E
from edgelytics.operators import logs as L
from edgelytics.plans import ingest
from edgelytics.session import stored
from edgelytics.versions import new_version, publish_version

#: Each stored table with the time that it is partitioned by.
TABLES = {"edge": "event_time", "midtier": "event_time", "rejected": "arrival_time"}


def write_by_hour(rows: DataFrame, path: str, time_col: str = "event_time") -> DataFrame:
    """Store rows by UTC date and hour, and read them back.

    Rows are dealt out by hour first: busy hours over several files, quiet
    ones to one each. Rows without a time have a partition of their own.
    """
    parted = L.with_event_partitions(rows, time_col)
    parted.hint("rebalance", "event_date", "event_hour").write.partitionBy("event_date", "event_hour").parquet(path)
    return rows.sparkSession.read.schema(parted.schema).parquet(path)


def write_log_tables(lines: DataFrame, path: str) -> dict[str, DataFrame]:
    """Sort topic lines, each record once, into enriched edge records, mid-tier records and all others."""
    lines = stored(L.distinct_records(lines), "distinct-lines")
    known = F.col("field_count").isin(L.EDGE_FIELD_COUNT, L.MIDTIER_FIELD_COUNT)
    rows = {
        "edge": E.enrich_edge_logs(L.parse_edge_logs(lines)),
        "midtier": L.parse_midtier_logs(lines),
        "rejected": L.rejected_lines(lines).where(~known),
    }
    return {name: write_by_hour(rows[name], f"{path}/{name}", time_col) for name, time_col in TABLES.items()}


def partition_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Records, content bytes and time range of every partition of the stored tables."""
    narrow = None
    for name, table in tables.items():
        size = F.col("content_bytes") if "content_bytes" in table.columns else F.lit(0)
        part = table.select(
            F.lit(name).alias("table_name"), "event_date", "event_hour",
            F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.col(TABLES[name]).alias("time"),
        )
        narrow = part if narrow is None else narrow.unionByName(part)
    return narrow.groupBy("table_name", "event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("size").alias("content_bytes"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def stored_log_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the topic as three tables partitioned by hour, and report what each partition holds.

    Every run writes a new version of the tables and makes it the current one
    when it is whole.
    """
    path = new_version(spark, "log-tables")
    tables = write_log_tables(ingest.records(spark, root), path)
    publish_version(spark, "log-tables", root, path)
    return partition_report(tables)


STORED_LOG_TABLES_SQL = f"""
WITH rows AS (
  SELECT 'edge' AS table_name, event_time AS t, coalesce(content_bytes, 0) AS size FROM ({ingest.EDGE_LOG_INGEST_SQL})
  UNION ALL SELECT 'midtier', event_time, coalesce(content_bytes, 0) FROM ({ingest.MIDTIER_LOG_INGEST_SQL})
  UNION ALL SELECT 'rejected', arrival_time, 0 FROM ({ingest.SPLIT_RECORDS_SQL}) WHERE n NOT IN (10, 18))
SELECT table_name, CAST(t AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(hour(t AT TIME ZONE 'UTC') AS INTEGER) AS event_hour,
       count(*) AS records, CAST(sum(size) AS BIGINT) AS content_bytes, min(t) AS first_time, max(t) AS last_time
FROM rows GROUP BY 1, 2, 3
"""
