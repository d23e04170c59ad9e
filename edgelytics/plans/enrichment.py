"""Enrichment jobs over typed edge records, and the batch reports built on them.

Enrichment is narrow: after the one de-duplication shuffle of the typed
records, every column is a built-in expression in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgelytics.functions import rules as R
from edgelytics.operators import enrich as E
from edgelytics.operators import reports as RP
from edgelytics.operators.logs import RECORD_KEY
from edgelytics.plans.ingest import EDGE_LOG_INGEST_SQL, edge_logs
from edgelytics.plans.traffic import PROTOCOL_SQL, REQUEST_CLASS_SQL, SERVICE_SQL


def request_classes(spark: SparkSession, root: str) -> DataFrame:
    """Protocol, service and request class of every edge request."""
    return E.classify_requests(edge_logs(spark, root, ["request", "target_server"])).select(
        *RECORD_KEY, "protocol", "service", "request_class"
    )


def asset_request_classes(spark: SparkSession, root: str) -> DataFrame:
    """Stream kind and asset-path request class of every edge request."""
    return E.classify_requests_by_asset(edge_logs(spark, root, ["request", "target_server"])).select(
        *RECORD_KEY, "stream_kind", "asset_request_class"
    )


def device_families(spark: SparkSession, root: str) -> DataFrame:
    """Basic and extended device family of every edge request."""
    return E.classify_devices(edge_logs(spark, root, ["user_agent"])).select(*RECORD_KEY, "device", "device_extended")


def media_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Asset, bitrate, adaptive level and chunk sequence of every edge request."""
    return E.add_media_attributes(edge_logs(spark, root, ["request", "content_bytes"])).select(
        *RECORD_KEY, "asset", "bitrate", "abr_level", "chunk_sequence"
    )


def request_identity(spark: SparkSession, root: str) -> DataFrame:
    """Session, customer and request ids of every edge request."""
    return E.add_request_identity(edge_logs(spark, root, ["request", "cookie"])).select(
        *RECORD_KEY, "session_tail", "session_id", "user_guid", "request_id"
    )


def http_fields(spark: SparkSession, root: str) -> DataFrame:
    """Host, HTTP version and cleaned agent, referrer and cookie of every edge request."""
    return E.add_http_fields(edge_logs(spark, root, ["uri", "request", "user_agent", "referrer", "cookie"])).select(
        *RECORD_KEY, "host", "http_version", "agent_text", "referrer_text", "cookie_text"
    )


def delivery_topology(spark: SparkSession, root: str) -> DataFrame:
    """Tier, site and protection class of every edge request."""
    return E.add_delivery_topology(edge_logs(spark, root, ["node", "uri", "target_server", "request"])).select(*RECORD_KEY, "tier", "site", "drm_class")


def log_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every edge record's time, in UTC and as logged."""
    return E.add_calendar(edge_logs(spark, root, ["log_time", "date_text"])).select(
        *RECORD_KEY, "year", "month", "day", "hour", "minute", "second",
        "logged_year", "logged_month", "logged_day", "logged_hour", "logged_minute", "logged_second",
    )


def edge_log_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The typed edge table with every enrichment column added."""
    return E.enrich_edge_logs(edge_logs(spark, root))


def hourly_site_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and cache efficiency per UTC hour, site and protection class."""
    return RP.hourly_site_traffic(E.add_delivery_topology(edge_logs(
        spark, root, ["node", "uri", "target_server", "request", "sent_bytes", "cache_status", "event_time"])))


def asset_bitrate_mix(spark: SparkSession, root: str) -> DataFrame:
    """Requests and content bytes per asset and bitrate rung."""
    return RP.asset_bitrate_mix(E.add_media_attributes(edge_logs(spark, root, ["request", "content_bytes"])))


def sessions_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: requests, distinct sessions, bytes, first and last time."""
    return RP.sessions_per_user(E.add_request_identity(edge_logs(
        spark, root, ["request", "cookie", "sent_bytes", "event_time"])))


def device_mix_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per service and extended device family."""
    logs = E.classify_devices(E.classify_requests(edge_logs(
        spark, root, ["request", "target_server", "user_agent", "sent_bytes"])))
    return RP.device_mix_by_service(logs)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

EDGE = f"({EDGE_LOG_INGEST_SQL})"

REQUEST_CLASSES_SQL = f"""
SELECT kafka_partition, kafka_offset, {PROTOCOL_SQL} AS protocol, {SERVICE_SQL} AS service,
       {REQUEST_CLASS_SQL} AS request_class
FROM {EDGE}
"""


def _frag(what: str) -> str:
    return f"(contains(request, 'Fragments({what}') OR contains(request, 'FragmentInfo({what}'))"


_S = "(CASE WHEN contains(request, '.com/Assets') THEN 'VOD' ELSE 'LINEAR' END)"

ASSET_REQUEST_CLASSES_SQL = f"""
SELECT kafka_partition, kafka_offset,
  CASE WHEN contains(target_server, 'linear') THEN 'lin' WHEN contains(target_server, 'video') THEN 'video' END
    AS stream_kind,
  CASE WHEN request IS NULL THEN NULL
    WHEN contains(request, 'hls-lin-test') THEN 'TEST_REQUEST'
    WHEN contains(request, '.ts') THEN
      CASE WHEN {_S} = 'LINEAR' AND instr(request, 'hls') > 1 THEN 'LINEAR_HLS_VIDEO_CHUNK' ELSE 'VOD_HLS_VIDEO_CHUNK' END
    WHEN {_frag('video')} THEN {_S} || '_SS_VIDEO_CHUNK'
    WHEN {_frag('textstream')} THEN {_S} || '_SS_TEXT_CHUNK'
    WHEN regexp_matches(request, 'isml?/[Mm]anifest') THEN {_S} || '_SS_MANIFEST_CHUNK'
    WHEN {_frag('audio')} THEN {_S} || '_SS_AUDIO_CHUNK'
    WHEN {_frag('301_eng')} OR {_frag('302_eng')} THEN
      CASE WHEN contains(request, 'ss-rsn') THEN 'LINEAR_SS_AUDIO_CHUNK_ENG' ELSE 'CDN_UNKNOWN' END
    WHEN contains(request, '.m3u8') THEN {_S} || '_HLS_MANIFEST'
    WHEN contains(request, '.key') THEN {_S} || '_HLS_KEY'
    WHEN contains(request, 'BAD_REQUEST') THEN 'BAD_REQUEST'
    WHEN contains(request, 'clientaccesspolicy.xml') THEN 'CLIENT_ACCESS_POLICY'
    WHEN contains(request, 'crossdomain.xml') THEN 'CROSS_DOMAIN_XML'
    WHEN contains(request, 'genres') THEN 'GENRE_SERVICE_REQUEST'
    ELSE 'CDN_UNKNOWN' END AS asset_request_class
FROM {EDGE}
"""

EXTENDED_DEVICE_SQL = (
    f"CASE WHEN user_agent IS NULL THEN '{R.EXTENDED_DEVICE_DEFAULT}' ELSE "
    f"{R.rules_sql('lower(user_agent)', R.EXTENDED_DEVICE_RULES, R.EXTENDED_DEVICE_DEFAULT)} END"
)
BASIC_DEVICE_SQL = (
    f"CASE WHEN user_agent IS NULL THEN '{R.BASIC_DEVICE_DEFAULT}' ELSE "
    f"{R.rules_sql('lower(user_agent)', R.BASIC_DEVICE_RULES, R.BASIC_DEVICE_DEFAULT)} END"
)

DEVICE_FAMILIES_SQL = f"""
SELECT kafka_partition, kafka_offset, {BASIC_DEVICE_SQL} AS device, {EXTENDED_DEVICE_SQL} AS device_extended
FROM {EDGE}
"""

_CHUNK = r"\d{8}T\d{6}-\d(\d)-(\d{6})"
_ASSET = (
    "string_split(CASE WHEN instr(request, '.isml') > 0 THEN substr(request, 1, instr(request, '.isml') - 1)"
    " || substr(request, instr(request, '.isml') + 5) ELSE request END, '/')[6]"
)
_QUALITY = r"regexp_extract(request, 'QualityLevels\(([^)]*)\)', 1)"
_LADDER = " ".join(f"WHEN content_bytes >= {low} THEN {rate}" for low, rate in R.HLS_BITRATE_LADDER)
BITRATE_SQL = f"""CASE WHEN request IS NULL THEN CAST(0 AS BIGINT)
  WHEN instr(request, '.ts') > 1 THEN CAST(CASE {_LADDER} END AS BIGINT)
  WHEN contains(request, 'QualityLevels(') AND regexp_full_match({_QUALITY}, '-?[0-9]+')
    THEN TRY_CAST({_QUALITY} AS BIGINT) END"""
ASSET_SQL = f"CASE WHEN request IS NOT NULL THEN {_ASSET} END"

MEDIA_ATTRIBUTES_SQL = f"""
SELECT kafka_partition, kafka_offset, {ASSET_SQL} AS asset,
  {BITRATE_SQL} AS bitrate,
  CASE WHEN regexp_matches(request, '{_CHUNK}') THEN regexp_extract(request, '{_CHUNK}', 1) END AS abr_level,
  CASE WHEN regexp_matches(request, '{_CHUNK}') THEN regexp_extract(request, '{_CHUNK}', 2) END AS chunk_sequence
FROM {EDGE}
"""


def _after_sql(t: str, marker: str, skip: int, stops: str) -> str:
    rest = f"substr({t}, instr({t}, '{marker}') + {len(marker) + skip})"
    return f"CASE WHEN instr({t}, '{marker}') > 0 THEN nullif(regexp_extract({rest}, '^([^{stops}]*)', 1), '') END"


_TOK = "replace(cookie, '\"', '')"
SESSION_TAIL_SQL = """nullif(CASE WHEN contains(request, 'SessionID=') THEN string_split(request, 'SessionID=')[2]
  WHEN contains(request, 'sessionId=') THEN string_split(request, 'sessionId=')[2] END, '')"""
USER_GUID_SQL = f"""CASE WHEN contains({_TOK}, 'RequestID') THEN {_after_sql(_TOK, 'customer_guid', 1, 'A&')}
  WHEN contains({_TOK}, 'customerGuid') THEN {_after_sql(_TOK, 'customerGuid', 1, '&')}
  WHEN contains({_TOK}, 'CustomerGUID') THEN {_after_sql(_TOK, 'CustomerGUID', 1, '&')}
  WHEN contains({_TOK}, 'customer_guid=') THEN {_after_sql(_TOK, 'customer_guid=', 0, '&')} END"""
SESSION_ID_SQL = f"nullif(string_split({SESSION_TAIL_SQL}, '&')[1], '')"

REQUEST_IDENTITY_SQL = f"""
SELECT kafka_partition, kafka_offset, {SESSION_TAIL_SQL} AS session_tail,
  {SESSION_ID_SQL} AS session_id,
  {USER_GUID_SQL} AS user_guid,
  {_after_sql(_TOK, 'RequestID', 1, '&')} AS request_id
FROM {EDGE}
"""

HOST_SQL = "string_split(uri, '/')[3]"
HTTP_FIELDS_SQL = f"""
SELECT kafka_partition, kafka_offset, {HOST_SQL} AS host,
  string_split(request, 'HTTP/')[2] AS http_version,
  string_split(user_agent, '"')[2] AS agent_text,
  replace(referrer, '"', '') AS referrer_text,
  replace(cookie, '"', '') AS cookie_text
FROM {EDGE}
"""

_N = f"TRY_CAST(nullif(regexp_extract({HOST_SQL}, '([0-9]+)', 1), '') AS BIGINT)"
_SITE_ARMS = " ".join(f"WHEN {_N} BETWEEN {lo} AND {hi} THEN '{site}'" for lo, hi, site, _ in R.SITE_RANGES)
_PROT_ARMS = " ".join(f"WHEN {_N} BETWEEN {lo} AND {hi} THEN '{p}'" for lo, hi, _, p in R.SITE_RANGES)
_PROT = f"(CASE {_PROT_ARMS} END)"
SITE_SQL = f"""CASE WHEN contains({HOST_SQL}, 'hls-lin') OR contains({HOST_SQL}, 'ss-lin') THEN CASE {_SITE_ARMS} END END"""
DRM_CLASS_SQL = f"""CASE WHEN (contains(target_server, 'linear') OR contains(request, 'ss')) AND {_PROT} IS NOT NULL THEN
    CASE WHEN contains(request, 'hls') THEN {_PROT} || ' HLS' WHEN contains(request, 'ss') THEN {_PROT} || ' SS'
         ELSE 'Unknown' END END"""
TIER_SQL = "CASE WHEN node IS NULL THEN 'Unknown' WHEN contains(node, 'de-gen') THEN 'Edge' ELSE 'Mid-Tier' END"

DELIVERY_TOPOLOGY_SQL = f"""
SELECT kafka_partition, kafka_offset, {TIER_SQL} AS tier, {SITE_SQL} AS site, {DRM_CLASS_SQL} AS drm_class
FROM {EDGE}
"""

_LOGGED = r"^\[(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})"


def _logged(i: int, cast: str | None = None) -> str:
    x = f"regexp_extract(date_text, '{_LOGGED}', {i})"
    if cast:
        x = f"TRY_CAST({x} AS {cast})"
    return f"CASE WHEN log_time IS NOT NULL THEN {x} END"


def _utc_part(fmt: str) -> str:
    return f"strftime(log_time AT TIME ZONE 'UTC', '{fmt}')"


LOG_CALENDAR_SQL = f"""
SELECT kafka_partition, kafka_offset,
  {_utc_part('%Y')} AS year, {_utc_part('%m')} AS month, {_utc_part('%d')} AS day,
  {_utc_part('%H')} AS hour, {_utc_part('%M')} AS minute, {_utc_part('%S')} AS second,
  {_logged(3)} AS logged_year, {_logged(2)} AS logged_month, {_logged(1, 'INTEGER')} AS logged_day,
  {_logged(4, 'INTEGER')} AS logged_hour, {_logged(5, 'INTEGER')} AS logged_minute,
  {_logged(6, 'INTEGER')} AS logged_second
FROM {EDGE}
"""

HOURLY_SITE_TRAFFIC_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(event_time) / 3600) * 3600 AS BIGINT)) AS hour, {SITE_SQL} AS site, {DRM_CLASS_SQL} AS drm_class,
  CAST(count(*) AS BIGINT) AS requests,
  CAST(sum(coalesce(sent_bytes, 0)) AS BIGINT) AS bytes,
  CAST(sum(CASE WHEN cache_status = 'MISS' THEN coalesce(sent_bytes, 0) ELSE 0 END) AS BIGINT) AS miss_bytes,
  CASE WHEN sum(coalesce(sent_bytes, 0)) <> 0 THEN
    CAST(sum(coalesce(sent_bytes, 0)) - sum(CASE WHEN cache_status = 'MISS' THEN coalesce(sent_bytes, 0) ELSE 0 END) AS DOUBLE)
    / sum(coalesce(sent_bytes, 0)) END AS efficiency
FROM {EDGE} WHERE event_time IS NOT NULL
GROUP BY ALL
"""

ASSET_BITRATE_MIX_SQL = f"""
SELECT {ASSET_SQL} AS asset, {BITRATE_SQL} AS bitrate, CAST(count(*) AS BIGINT) AS requests,
  CAST(sum(coalesce(content_bytes, 0)) AS BIGINT) AS content_bytes
FROM {EDGE} GROUP BY ALL
"""

SESSIONS_PER_USER_SQL = f"""
SELECT user_guid, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(sum(coalesce(sent_bytes, 0)) AS BIGINT) AS bytes, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT {USER_GUID_SQL} AS user_guid, {SESSION_ID_SQL} AS session_id, sent_bytes, event_time FROM {EDGE})
WHERE user_guid IS NOT NULL GROUP BY user_guid
"""

DEVICE_MIX_BY_SERVICE_SQL = f"""
SELECT coalesce({SERVICE_SQL}, 'Other') AS service, {EXTENDED_DEVICE_SQL} AS device_extended,
  CAST(count(*) AS BIGINT) AS requests, CAST(sum(coalesce(sent_bytes, 0)) AS BIGINT) AS bytes
FROM {EDGE} GROUP BY ALL
"""
