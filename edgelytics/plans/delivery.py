"""Delivery reports over the stored topics and feeds, with reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.operators import delivery as D
from edgelytics.operators import enrich as E
from edgelytics.operators import logs as L
from edgelytics.plans import ingest
from edgelytics.plans.enrichment import DELIVERY_TOPOLOGY_SQL, MEDIA_ATTRIBUTES_SQL, REQUEST_IDENTITY_SQL
from edgelytics.plans.records import FEED_ENTRY_INGEST_SQL, feed_entry_ingest
from edgelytics.session import configure, fresh_state_path
from edgelytics.sources.feeds import well_formed
from edgelytics.sources.tables import read_table
from edgelytics.sources.topic import topic_filter

TOPICS = "cdn-access-logs,cdn-access-logs-west"


def playback_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chunks, level changes, errors and time span of each playback session per asset."""
    fields = ["request", "cookie", "content_bytes", "sent_bytes", "status", "download_seconds", "event_time"]
    logs = ingest.edge_logs(spark, root, fields)
    return D.playback_quality(E.add_media_attributes(E.add_request_identity(logs)))


def asset_cache_offload(spark: SparkSession, root: str) -> DataFrame:
    """Edge and mid-tier traffic per asset, and the share that the edge caches kept off the mid-tier."""
    shared = L.parse_deliveries(ingest.records(spark, root))
    return D.asset_cache_offload(E.add_media_attributes(L.distinct_records(shared)))


def missing_edge_logs(spark: SparkSession, root: str) -> DataFrame:
    """Access logs missing from the feeds, per edge, with the last one seen before.

    Feeds whose document can't be read are stored apart, and the others are used.
    """
    configure(spark)
    feeds = read_table(spark, root, "feed_documents")
    unread = feeds.where(~well_formed(F.col("xml")))
    unread.write.parquet(fresh_state_path(spark, "unreadable-feeds"))
    return D.missing_edge_logs(feed_entry_ingest(spark, root))


def subscribed_records(spark: SparkSession, root: str, topics: str = TOPICS) -> DataFrame:
    """Stored records of all listed topics, from both the central and the regional table."""
    configure(spark)
    central = read_table(spark, root, "cdn_log_records")
    central = central.withColumn("kafka_partition", F.col("kafka_partition").cast("long"))
    return topic_filter(central.unionByName(read_table(spark, root, "regional_log_records")), topics)


def topic_delivery_audit(spark: SparkSession, root: str, topics: str = TOPICS) -> DataFrame:
    """Gaps, copies, line formats and the longest delay per partition of every listed topic."""
    return D.topic_delivery_audit(L.with_edge_event_time(subscribed_records(spark, root, topics)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

PLAYBACK_QUALITY_SQL = f"""
WITH logs AS (
  SELECT * FROM ({ingest.EDGE_LOG_INGEST_SQL})
  JOIN (SELECT kafka_partition, kafka_offset, session_id FROM ({REQUEST_IDENTITY_SQL})) USING (kafka_partition, kafka_offset)
  JOIN (SELECT kafka_partition, kafka_offset, asset, abr_level FROM ({MEDIA_ATTRIBUTES_SQL})) USING (kafka_partition, kafka_offset)
  WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
chunks AS (
  SELECT kafka_partition, kafka_offset, CAST(abr_level AS INTEGER) - CAST(lag(abr_level) OVER (
    PARTITION BY session_id, asset ORDER BY event_time, kafka_partition, kafka_offset) AS INTEGER) AS change
  FROM logs WHERE abr_level IS NOT NULL)
SELECT session_id, asset, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       CAST(sum(coalesce(sent_bytes, 0)) AS BIGINT) AS bytes, max(download_seconds) AS slowest_download,
       count(abr_level) AS chunks, count(*) FILTER (change > 0) AS raised,
       count(*) FILTER (change < 0) AS lowered, min(event_time) AS started, max(event_time) AS ended
FROM logs LEFT JOIN chunks USING (kafka_partition, kafka_offset) GROUP BY session_id, asset
"""

# The asset of a mid-tier request follows from its text as on the edge.
_ASSET = """string_split(CASE WHEN instr(request, '.isml') > 0
  THEN substr(request, 1, instr(request, '.isml') - 1) || substr(request, instr(request, '.isml') + 5)
  ELSE request END, '/')[6]"""

ASSET_CACHE_OFFLOAD_SQL = f"""
WITH deliveries AS (
  SELECT tier, {_ASSET} AS asset, coalesce(content_bytes, 0) AS size, cache_status
  FROM ({ingest.EDGE_LOG_INGEST_SQL})
  JOIN (SELECT kafka_partition, kafka_offset, tier FROM ({DELIVERY_TOPOLOGY_SQL})) USING (kafka_partition, kafka_offset)
  WHERE tier IN ('Edge', 'Mid-Tier')
  UNION ALL SELECT 'Mid-Tier', {_ASSET}, coalesce(content_bytes, 0), cache_status FROM ({ingest.MIDTIER_LOG_INGEST_SQL})),
sums AS (
  SELECT asset, CAST(count_if(tier = 'Edge') AS BIGINT) AS edge_requests,
         CAST(count_if(tier = 'Edge' AND cache_status = 'MISS') AS BIGINT) AS edge_misses,
         CAST(coalesce(sum(size) FILTER (tier = 'Edge'), 0) AS BIGINT) AS edge_bytes,
         CAST(count_if(tier = 'Mid-Tier') AS BIGINT) AS midtier_requests,
         CAST(coalesce(sum(size) FILTER (tier = 'Mid-Tier'), 0) AS BIGINT) AS midtier_bytes
  FROM deliveries GROUP BY asset)
SELECT *, CASE WHEN edge_bytes <> 0 THEN CAST(edge_bytes - midtier_bytes AS DOUBLE) / edge_bytes END AS offload FROM sums
"""

MISSING_EDGE_LOGS_SQL = f"""
WITH entries AS (SELECT edge, log_name FROM ({FEED_ENTRY_INGEST_SQL})),
logs AS (SELECT DISTINCT edge, right(log_name, 14) AS stamp FROM entries
         WHERE contains(substr(log_name, 2), 'httpaccess') AND regexp_matches(log_name, '_[0-9]{{14}}$')),
grid AS (SELECT edge, stamp FROM (SELECT DISTINCT edge FROM entries), (SELECT DISTINCT stamp FROM logs))
SELECT edge, stamp, (SELECT max(l.stamp) FROM logs l WHERE l.edge = g.edge AND l.stamp < g.stamp) AS last_stamp
FROM grid g ANTI JOIN logs USING (edge, stamp)
"""

ALL_RECORDS_SQL = """
SELECT topic, CAST(kafka_partition AS BIGINT) AS kafka_partition, kafka_offset, value, arrival_time FROM cdn_log_records
UNION ALL SELECT topic, kafka_partition, kafka_offset, value, arrival_time FROM regional_log_records
"""
_EVENT_TIME = f"coalesce(to_timestamp({ingest._sql_int_part(ingest._sql_field(14))}), {ingest._sql_log_time(ingest._sql_field(3))})"

TOPIC_DELIVERY_AUDIT_SQL = f"""
WITH copies AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(value) AS value, any_value(arrival_time) AS arrival_time
  FROM ({ALL_RECORDS_SQL}) WHERE topic IN ('cdn-access-logs', 'cdn-access-logs-west') GROUP BY ALL),
split AS (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM copies),
timed AS (SELECT *, CASE WHEN len(f) = 18 THEN (epoch_us(arrival_time) - epoch_us({_EVENT_TIME})) / 1e6 END AS lag FROM split)
SELECT topic, kafka_partition, count(*) AS records, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       CAST(count_if(len(f) = 18) AS BIGINT) AS edge_lines, CAST(count_if(len(f) = 10) AS BIGINT) AS midtier_lines,
       CAST(count_if(len(f) NOT IN (10, 18)) AS BIGINT) AS other_lines, max(lag) AS max_lag_seconds
FROM timed GROUP BY topic, kafka_partition
"""
