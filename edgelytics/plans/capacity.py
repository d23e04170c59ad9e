"""Capacity reports over the stored topics, with reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgelytics.operators import capacity as C
from edgelytics.operators import enrich as E
from edgelytics.operators import logs as L
from edgelytics.plans import ingest
from edgelytics.plans.delivery import ALL_RECORDS_SQL, TOPICS, subscribed_records
from edgelytics.plans.enrichment import MEDIA_ATTRIBUTES_SQL, REQUEST_IDENTITY_SQL


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of playback sessions at the same time, per asset and for all together."""
    logs = ingest.edge_logs(spark, root, ["request", "cookie", "content_bytes", "event_time"])
    return C.concurrent_sessions(E.add_media_attributes(E.add_request_identity(logs)))


def daily_bandwidth_percentile(spark: SparkSession, root: str, topics: str = TOPICS) -> DataFrame:
    """95th percentile of each node's five-minute rates per day, over all listed topics."""
    key = ["topic", *L.RECORD_KEY]
    logs = L.parse_edge_logs(subscribed_records(spark, root, topics)).select(*key, "node", "event_time", "sent_bytes")
    return C.daily_bandwidth_percentile(L.distinct_records(logs, key))


def edge_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each field of the edge log lines holds, to notice writers that change."""
    return C.edge_field_profile(spark, ingest.distinct_lines(spark, root, ["value"]))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

CONCURRENT_SESSIONS_SQL = f"""
WITH logs AS (
  SELECT session_id, asset, event_time FROM ({ingest.EDGE_LOG_INGEST_SQL})
  JOIN (SELECT kafka_partition, kafka_offset, session_id FROM ({REQUEST_IDENTITY_SQL})) USING (kafka_partition, kafka_offset)
  JOIN (SELECT kafka_partition, kafka_offset, asset FROM ({MEDIA_ATTRIBUTES_SQL})) USING (kafka_partition, kafka_offset)
  WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
runs AS (
  SELECT asset, false AS is_total, min(event_time) AS a, max(event_time) AS b FROM logs GROUP BY session_id, asset
  UNION ALL SELECT NULL, true, min(event_time), max(event_time) FROM logs GROUP BY session_id),
instants AS (SELECT DISTINCT asset, is_total, a AS t FROM runs),
running AS (
  SELECT i.asset, i.is_total, i.t, count(*) AS n FROM instants i JOIN runs r
  ON i.is_total = r.is_total AND i.asset IS NOT DISTINCT FROM r.asset AND r.a <= i.t AND r.b >= i.t GROUP BY ALL),
peaks AS (
  SELECT asset, is_total, max(n) AS peak_sessions, arg_min(t, row(-n, t)) AS peak_start FROM running GROUP BY asset, is_total)
SELECT p.asset, p.is_total, s.sessions, peak_sessions, peak_start, running_seconds FROM peaks p JOIN (
  SELECT asset, is_total, count(*) AS sessions, CAST(sum(epoch(b) - epoch(a)) AS BIGINT) AS running_seconds
  FROM runs GROUP BY asset, is_total) s ON p.is_total = s.is_total AND p.asset IS NOT DISTINCT FROM s.asset
"""

# The typed edge table of both topics; a record's partition and topic together take the place of its partition.
_TOPICS_INGEST_SQL = ingest.EDGE_LOG_INGEST_SQL.replace(
    ingest.DISTINCT_RECORDS_SQL,
    f"""SELECT topic || kafka_partition AS kafka_partition, kafka_offset, any_value(value) AS value, any_value(arrival_time) AS arrival_time
        FROM ({ALL_RECORDS_SQL}) WHERE topic IN ('cdn-access-logs', 'cdn-access-logs-west') GROUP BY ALL""",
)

DAILY_BANDWIDTH_PERCENTILE_SQL = f"""
WITH logs AS (
  SELECT coalesce(node, 'Unknown') AS node, CAST(floor(epoch(event_time) / 300) AS BIGINT) AS sample, coalesce(sent_bytes, 0) AS size
  FROM ({_TOPICS_INGEST_SQL}) WHERE event_time IS NOT NULL),
sums AS (SELECT node, sample // 288 AS d, sample % 288 AS place, count(*) AS requests, sum(size) AS bytes FROM logs GROUP BY ALL),
grid AS (SELECT node, d, place FROM (SELECT DISTINCT node, d FROM sums), (SELECT unnest(range(288)) AS place)),
rates AS (
  SELECT node, d, place, coalesce(requests, 0) AS requests, coalesce(bytes, 0) AS bytes,
         row_number() OVER (PARTITION BY node, d ORDER BY coalesce(bytes, 0)) AS rising
  FROM grid LEFT JOIN sums USING (node, d, place))
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, node, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(max(bytes) FILTER (rising = 274) AS DOUBLE) * 8 / (300 * 1073741824.0) AS p95_gibps,
       CAST(max(bytes) AS DOUBLE) * 8 / (300 * 1073741824.0) AS peak_gibps,
       CASE WHEN max(bytes) <> 0 THEN to_timestamp((d * 288 + arg_min(place, row(-bytes, place))) * 300) END AS peak_start
FROM rates GROUP BY d, node
"""

# Typed column of each field of which a text may be unreadable.
_TYPED = {
    0: "node", 3: "log_time", 6: "status", 7: "content_bytes", 8: "sent_bytes", 11: "duration", 14: "utc", 17: "download_seconds",
}
_FIELDS = "\nUNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS field, f[{i + 1}] AS text, {_TYPED[i] + ' IS NULL' if i in _TYPED else 'false'} AS unread FROM lines"
    for i, name in enumerate(C.EDGE_FIELD_NAMES)
)

EDGE_FIELD_PROFILE_SQL = f"""
WITH lines AS (
  SELECT * FROM ({ingest.EDGE_LOG_INGEST_SQL})
  JOIN (SELECT kafka_partition, kafka_offset, f FROM ({ingest.SPLIT_RECORDS_SQL})) USING (kafka_partition, kafka_offset)),
texts AS (SELECT *, text IN ('-', '"-"') AS missing FROM ({_FIELDS})),
top AS (
  SELECT position, text, count(*) AS n FROM texts WHERE NOT missing GROUP BY position, text
  QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, text) = 1)
SELECT CAST(position AS INTEGER) AS position, field, count(*) AS records, CAST(count_if(missing) AS BIGINT) AS missing,
       CAST(count_if(unread AND NOT missing) AS BIGINT) AS unreadable, count(DISTINCT texts.text) FILTER (NOT missing) AS different,
       any_value(top.text) AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM texts LEFT JOIN top USING (position) GROUP BY position, field
"""
