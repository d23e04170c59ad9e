"""Alerts for minutes of unusual traffic, kept right while records still arrive.

The stream adds up each node's records per minute and stores only those
sums. Alerts are worked out from the sums, so a record that arrives late
corrects or withdraws the alerts it concerns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.operators import capacity as C
from edgelytics.operators import logs as L
from edgelytics.session import configure, fresh_state_path
from edgelytics.sources.tables import table_path
from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA, topic_lines
from edgelytics.streaming.ingest import first_records
from edgelytics.streaming.runner import await_all, file_stream, start_batch_sink

COUNTS_SCHEMA = "node string, minute long, requests long, batch_id long"


def start_minute_counts(
    records: DataFrame,
    out: str,
    checkpoint: str,
    notify: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
):
    """Store the requests per node and minute of a topic-record stream under ``out``.

    After each micro-batch ``notify(alerts, batch_id)`` gets the alerts as
    they then stand.
    """
    logs = L.parse_edge_logs(topic_lines(records)).where("event_time IS NOT NULL")
    minute = F.floor(F.unix_seconds("event_time") / 60)
    narrow = logs.select(*L.RECORD_KEY, F.coalesce("node", F.lit("Unknown")).alias("node"), minute.alias("minute"))

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = C.requests_per_minute(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts.write.mode("append").parquet(out)
        if notify:
            notify(read_alerts(batch.sparkSession, out), batch_id)

    return start_batch_sink(first_records(narrow), add, checkpoint, trigger)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that follow from all records counted so far."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(out)
    # A batch that was repeated after a failure has written the same sums twice.
    once = counts.groupBy("node", "minute", "batch_id").agg(F.max("requests").alias("requests"))
    return C.traffic_alerts(once.groupBy("node", "minute").agg(F.sum("requests").alias("requests")))


def node_traffic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored topic as a stream to its end; return the alerts that stand."""
    configure(spark)
    run = fresh_state_path(spark, "traffic-alerts")
    records = file_stream(spark, table_path(root, "cdn_log_records"), TOPIC_RECORD_SCHEMA)
    await_all([start_minute_counts(records, f"{run}/counts", f"{run}/checkpoint")])
    return read_alerts(spark, f"{run}/counts")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------


def _reference_sql() -> str:
    from edgelytics.plans.ingest import EDGE_LOG_INGEST_SQL

    return f"""
WITH logs AS (
  SELECT coalesce(node, 'Unknown') AS node, CAST(floor(epoch(event_time) / 60) AS BIGINT) AS m
  FROM ({EDGE_LOG_INGEST_SQL}) WHERE event_time IS NOT NULL),
counts AS (SELECT node, m, count(*) AS n FROM logs GROUP BY ALL),
grid AS (SELECT node, unnest(range(min(m), (SELECT max(m) + 1 FROM logs))) AS m FROM logs GROUP BY node),
dense AS (SELECT node, m, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (node, m)),
judged AS (
  SELECT node, m, n, row_number() OVER w AS place, sum(n) OVER before AS total, sum(n * n) OVER before AS squares FROM dense
  WINDOW w AS (PARTITION BY node ORDER BY m), before AS (PARTITION BY node ORDER BY m ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT node, to_timestamp(m * 60) AS minute, CASE WHEN 30 * n > total THEN 'surge' ELSE 'drop' END AS kind, n AS requests,
       total / 30.0 AS mean, sqrt(CAST(30 * squares - total * total AS DOUBLE)) / 30 AS stddev
FROM judged WHERE place > 30 AND (30 * n - total) * (30 * n - total) > 9 * (30 * squares - total * total)
"""


NODE_TRAFFIC_ALERTS_SQL = _reference_sql()
