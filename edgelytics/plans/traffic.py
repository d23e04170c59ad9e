"""Windowed CDN traffic reports as jobs over the stored topic.

Each job takes ``(spark, root)`` and returns a DataFrame; the matching
``*_SQL`` constant states the same result in DuckDB SQL over the input
tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgelytics.functions import rules as R
from edgelytics.operators import enrich as E
from edgelytics.operators import traffic as T
from edgelytics.plans.ingest import (
    EDGE_AGENTS_SQL,
    MIDTIER_AGENTS_SQL,
    logged_agents,
    DISTINCT_RECORDS_SQL,
    EDGE_LOG_INGEST_SQL,
    MIDTIER_LOG_INGEST_SQL,
    SPLIT_RECORDS_SQL,
    distinct_lines,
    edge_logs,
    midtier_logs,
)


NODE_COLUMNS = ["node", "sent_bytes", "cache_status", "utc", "event_time"]


def node_report(spark: SparkSession, root: str) -> DataFrame:
    """Per node and 120 s window sliding by 20 s, with a fleet total row."""
    return T.node_report(edge_logs(spark, root, NODE_COLUMNS), "120 seconds", "20 seconds")


def node_report_display(spark: SparkSession, root: str) -> DataFrame:
    """The node report as people read it: efficiency as a percentage, the rate rounded.

    :func:`edgelytics.operators.traffic.print_node_report` writes it to the console.
    """
    report = T.node_report(edge_logs(spark, root, NODE_COLUMNS), "120 seconds", "20 seconds", utc_range=True)
    return T.display_node_report(report).select(
        "window_start", "window_end", "node", "is_total", "requests", "bytes", "miss_bytes",
        "efficiency_text", "rate_text", "utc_min", "utc_max", "span_seconds",
    )


def node_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes, miss bytes and utc range per node, 120 s windows sliding by 20 s."""
    return T.node_stats(edge_logs(spark, root, NODE_COLUMNS), "120 seconds", "20 seconds")


def cache_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per exact cache status, 120 s windows sliding by 20 s."""
    return T.cache_status_counts(edge_logs(spark, root, ["cache_status", "event_time"]), "120 seconds", "20 seconds")


def cache_status_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Content bytes per exact cache status, 30 s windows sliding by 10 s."""
    return T.cache_status_bytes(edge_logs(spark, root, ["cache_status", "content_bytes", "event_time"]), "30 seconds", "10 seconds")


def node_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests per node, 60 s windows sliding by 20 s."""
    return T.node_requests(edge_logs(spark, root, ["node", "event_time"]), "60 seconds", "20 seconds")


def node_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes sent per node, 60 s windows sliding by 20 s."""
    return T.node_bytes(edge_logs(spark, root, ["node", "sent_bytes", "event_time"]), "60 seconds", "20 seconds")


def node_requests_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Requests per node per 10 s interval, with a total row per interval."""
    return T.node_requests_with_total(edge_logs(spark, root, ["node", "event_time"]), "10 seconds")


def tier_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests per delivery tier, 60 s windows sliding by 20 s."""
    return T.tier_requests(edge_logs(spark, root, ["node", "event_time"]), "60 seconds", "20 seconds")


def tier_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes sent per delivery tier, 60 s windows sliding by 20 s."""
    return T.tier_bytes(edge_logs(spark, root, ["node", "sent_bytes", "event_time"]), "60 seconds", "20 seconds")


def service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests of linear against on-demand service, 30 s windows sliding by 10 s."""
    logs = E.classify_requests(edge_logs(spark, root, ["request", "target_server", "event_time"]))
    return T.service_counts(logs, "30 seconds", "10 seconds")


def protocol_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per streaming protocol, 30 s windows sliding by 10 s."""
    logs = E.classify_requests(edge_logs(spark, root, ["request", "target_server", "event_time"]))
    return T.protocol_counts(logs, "30 seconds", "10 seconds")


def request_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per request class, 30 s windows sliding by 10 s."""
    logs = E.classify_requests(edge_logs(spark, root, ["request", "target_server", "event_time"]))
    return T.request_class_counts(logs, "30 seconds", "10 seconds")


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per HTTP status, 30 s windows sliding by 10 s."""
    return T.status_counts(edge_logs(spark, root, ["status", "event_time"]), "30 seconds", "10 seconds")


def device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per basic device family, 30 s windows sliding by 10 s."""
    logs = E.classify_devices(edge_logs(spark, root, ["user_agent", "event_time"]))
    return T.device_counts(logs, "30 seconds", "10 seconds")


def channel_chunk_counts(spark: SparkSession, root: str, channel: str = "newsone") -> DataFrame:
    """Mid-tier fetches of one channel's video chunks per request line, 30 s windows."""
    return T.channel_chunk_counts(midtier_logs(spark, root, ["request", "event_time"]), channel, "30 seconds", "10 seconds")


def edge_agent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edge requests per raw agent (probe agents merged) with a total, 30 s windows."""
    return T.agent_counts(logged_agents(spark, root), "30 seconds", "10 seconds")


def midtier_agent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mid-tier requests per raw agent (probe agents merged) with a total, 30 s windows."""
    return T.agent_counts(logged_agents(spark, root, midtier=True), "30 seconds", "10 seconds")


def bytes_per_second(spark: SparkSession, root: str, run_seconds: int | None = None) -> DataFrame:
    """Bytes delivered per second, each download spread over its duration, 60 s windows."""
    logs = edge_logs(spark, root, ["sent_bytes", "download_seconds", "utc", "event_time"])
    return T.bytes_per_second(logs, "60 seconds", "20 seconds", run_seconds=run_seconds)


def bits_per_second(spark: SparkSession, root: str, run_seconds: int | None = None) -> DataFrame:
    """Content bits per second, each download spread over its duration, 120 s windows."""
    logs = edge_logs(spark, root, ["content_bytes", "download_seconds", "utc", "event_time"])
    return T.bits_per_second(logs, "120 seconds", "20 seconds", run_seconds=run_seconds)


def peak_byte_seconds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest seconds by bytes in each 60 s window."""
    return T.peak_byte_seconds(bytes_per_second(spark, root, run_seconds=k), k)


def peak_bandwidth_seconds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k seconds of highest bandwidth in each 120 s window."""
    return T.peak_bandwidth_seconds(bits_per_second(spark, root, run_seconds=k), k)


def content_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic lines per content keyword per 10 s of arrival time."""
    return T.content_keyword_counts(distinct_lines(spark, root, ["value", "arrival_time"]), "10 seconds", None, "arrival_time")


def field_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Topic lines per field count over 30 s windows of arrival time."""
    return T.field_count_histogram(distinct_lines(spark, root, ["value", "arrival_time"]), "30 seconds", "10 seconds", "arrival_time")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------


def windowed_sql(
    source: str,
    length: int,
    slide: int,
    keys: list[tuple[str, str]],
    measures: list[tuple[str, str]],
    time_col: str = "event_time",
    total_key: str | None = None,
) -> str:
    """A windowed aggregate in DuckDB: each row joins the ``length // slide``
    windows holding it; ``total_key`` adds a Total row per window."""
    assert length % slide == 0
    win = f"""
      SELECT *, CAST(floor(epoch({time_col}) / {slide}) * {slide} - {slide} * i AS BIGINT) AS ws
      FROM ({source}) src CROSS JOIN range({length // slide}) t(i)
      WHERE {time_col} IS NOT NULL"""
    key_sel = ", ".join(f"{expr} AS {alias}" for expr, alias in keys)
    key_grp = ", ".join(expr for expr, _ in keys)
    meas = ", ".join(f"{expr} AS {alias}" for expr, alias in measures)
    per_key = f"SELECT ws, {key_sel}, {meas} FROM ({win}) GROUP BY ws, {key_grp}"
    if total_key:
        others = [(e, a) for e, a in keys if a != total_key]
        tot_sel = ", ".join([*(f"{e} AS {a}" for e, a in others), f"'Total' AS {total_key}"])
        tot_grp = ", ".join(["ws", *(e for e, _ in others)])
        per_key = f"""
          SELECT *, false AS is_total FROM ({per_key})
          UNION ALL BY NAME
          SELECT ws, {tot_sel}, {meas}, true AS is_total FROM ({win}) GROUP BY {tot_grp}"""
    names = [a for _, a in keys] + (["is_total"] if total_key else []) + [a for _, a in measures]
    return f"""
      SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + {length}) AS window_end,
             {", ".join(names)}
      FROM ({per_key})"""


REQUESTS = ("CAST(count(*) AS BIGINT)", "requests")


def _sum(expr: str, alias: str) -> tuple[str, str]:
    return (f"CAST(coalesce(sum({expr}), 0) AS BIGINT)", alias)


NODE_MEASURES = [
    REQUESTS,
    _sum("coalesce(sent_bytes, 0)", "bytes"),
    _sum("CASE WHEN cache_status = 'MISS' THEN coalesce(sent_bytes, 0) ELSE 0 END", "miss_bytes"),
    ("min(utc)", "utc_min"),
    ("max(utc)", "utc_max"),
]
NODE_KEY = [("coalesce(node, 'Unknown')", "node")]

NODE_STATS_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 120, 20, NODE_KEY, NODE_MEASURES)

NODE_REPORT_SQL = f"""
SELECT window_start, window_end, node, is_total, requests, bytes, miss_bytes,
       CASE WHEN bytes <> 0 THEN CAST(bytes - miss_bytes AS DOUBLE) / bytes END AS efficiency,
       bytes * 8.0 / (120 * 1073741824.0) AS gibps,
       utc_max - utc_min AS span_seconds
FROM ({windowed_sql(EDGE_LOG_INGEST_SQL, 120, 20, NODE_KEY, NODE_MEASURES, total_key='node')})
"""

CACHE_STATUS_COUNTS_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 120, 20, [("coalesce(cache_status, 'Unknown')", "cache_status")], [REQUESTS]
)
CACHE_STATUS_BYTES_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 30, 10, [("coalesce(cache_status, 'Unknown')", "cache_status")],
    [_sum("coalesce(content_bytes, 0)", "bytes")],
)
NODE_REQUESTS_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 60, 20, NODE_KEY, [REQUESTS])
NODE_BYTES_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 60, 20, NODE_KEY, [_sum("coalesce(sent_bytes, 0)", "bytes")])
NODE_REQUESTS_WITH_TOTAL_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 10, 10, NODE_KEY, [REQUESTS], total_key="node")

TIER_SQL = (
    "CASE WHEN node IS NULL THEN 'Unknown' WHEN contains(node, 'de-gen') THEN 'Edge' ELSE 'Mid-Tier' END"
)
TIER_REQUESTS_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 60, 20, [(TIER_SQL, "tier")], [REQUESTS])
TIER_BYTES_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 60, 20, [(TIER_SQL, "tier")], [_sum("coalesce(sent_bytes, 0)", "bytes")]
)
STATUS_COUNTS_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 30, 10, [("status", "status")], [REQUESTS])

SERVICE_SQL = (
    "CASE WHEN contains(target_server, 'linear') THEN 'Linear' "
    "WHEN contains(target_server, 'vod') THEN 'Vod' END"
)
PROTOCOL_SQL = "CASE WHEN contains(request, '/ss/') THEN 'SS' WHEN contains(request, '/hls/') THEN 'HLS' END"


def _frag_sql(text: str, what: str) -> str:
    return f"(contains({text}, 'Fragments({what}') OR contains({text}, 'FragmentInfo({what}'))"


def _frag_lower_sql(text: str, what: str) -> str:
    return f"(contains({text}, 'fragments({what}') OR contains({text}, 'fragmentinfo({what}'))"


_REQ = "lower(request)"
CHUNK_SQL = f"""CASE WHEN {_frag_lower_sql(_REQ, 'audio')} THEN 'AUDIO_CHUNK'
  WHEN contains({_REQ}, '.ts') OR {_frag_lower_sql(_REQ, 'video')} THEN 'VIDEO_CHUNK'
  WHEN contains({_REQ}, '.isml') OR contains({_REQ}, 'isml/manifest') OR contains({_REQ}, 'ism/manifest') THEN 'MANIFEST_CHUNK'
  WHEN {_frag_lower_sql(_REQ, 'textstream')} THEN 'TEXT_CHUNK' END"""

REQUEST_CLASS_SQL = f"""CASE WHEN request IS NULL THEN NULL
  WHEN contains({_REQ}, 'hls-lin-test') THEN 'TEST_REQUEST'
  WHEN contains({_REQ}, 'genres') THEN 'GENRE_SERVICE_REQUEST'
  WHEN contains({_REQ}, 'crossdomain.xml') THEN 'CROSS_DOMAIN_XML'
  WHEN contains({_REQ}, 'clientaccesspolicy.xml') THEN 'CLIENT_ACCESS_POLICY'
  WHEN contains({_REQ}, 'bad_request') THEN 'BAD_REQUEST'
  WHEN {_frag_lower_sql(_REQ, '301_eng')} OR {_frag_lower_sql(_REQ, '302_eng')} THEN
       CASE WHEN ({SERVICE_SQL}) = 'Linear' AND ({PROTOCOL_SQL}) = 'SS' THEN 'LINEAR_SS_AUDIO_CHUNK_ENG' ELSE 'CDN_UNKNOWN' END
  WHEN contains({_REQ}, '.m3u8') THEN
       CASE WHEN ({PROTOCOL_SQL}) = 'HLS' AND ({SERVICE_SQL}) IS NOT NULL THEN upper({SERVICE_SQL}) || '_HLS_MANIFEST' ELSE 'UNKNOWN_HLS_MANIFEST' END
  WHEN contains({_REQ}, '.key') THEN
       CASE WHEN ({PROTOCOL_SQL}) = 'HLS' AND ({SERVICE_SQL}) IS NOT NULL THEN upper({SERVICE_SQL}) || '_HLS_KEY' ELSE 'UNKNOWN_HLS_KEY' END
  WHEN ({PROTOCOL_SQL}) IS NOT NULL THEN
       CASE WHEN ({CHUNK_SQL}) IS NULL THEN 'CDN_UNKNOWN'
            ELSE coalesce(upper({SERVICE_SQL}), 'UNKNOWN') || '_' || ({PROTOCOL_SQL}) || '_' || ({CHUNK_SQL}) END
  ELSE 'CDN_UNKNOWN' END"""

SERVICE_COUNTS_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 30, 10, [(f"coalesce({SERVICE_SQL}, 'Other')", "service")], [REQUESTS]
)
PROTOCOL_COUNTS_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 30, 10, [(f"coalesce({PROTOCOL_SQL}, 'Other')", "protocol")], [REQUESTS]
)
REQUEST_CLASS_COUNTS_SQL = windowed_sql(
    EDGE_LOG_INGEST_SQL, 30, 10, [(REQUEST_CLASS_SQL, "request_class")], [REQUESTS]
)
BASIC_DEVICE_SQL = (
    f"CASE WHEN user_agent IS NULL THEN '{R.BASIC_DEVICE_DEFAULT}' ELSE "
    f"{R.rules_sql('lower(user_agent)', R.BASIC_DEVICE_RULES, R.BASIC_DEVICE_DEFAULT)} END"
)
DEVICE_COUNTS_SQL = windowed_sql(EDGE_LOG_INGEST_SQL, 30, 10, [(BASIC_DEVICE_SQL, "device")], [REQUESTS])

CHANNEL_CHUNK_COUNTS_SQL = windowed_sql(
    f"SELECT * FROM ({MIDTIER_LOG_INGEST_SQL}) WHERE contains(request, 'newsone') AND contains(request, '.ts')",
    30, 10, [("request", "request")], [REQUESTS],
)
AGENT_SQL = "CASE WHEN contains(user_agent, 'http_cli/0.4') THEN 'http_cli/0.4' ELSE coalesce(user_agent, '-') END"
EDGE_AGENT_COUNTS_SQL = windowed_sql(
    EDGE_AGENTS_SQL, 30, 10, [(AGENT_SQL, "user_agent")], [REQUESTS], total_key="user_agent"
)
MIDTIER_AGENT_COUNTS_SQL = windowed_sql(
    MIDTIER_AGENTS_SQL, 30, 10, [(AGENT_SQL, "user_agent")], [REQUESTS], total_key="user_agent"
)

_SPREAD_D = "greatest(coalesce(CAST(download_seconds AS BIGINT), 1), 1)"
_SPREAD_SOURCE = f"""
SELECT event_time, s AS epoch_second, sent_bytes, content_bytes, {_SPREAD_D} AS d
FROM ({EDGE_LOG_INGEST_SQL}) e,
     LATERAL (SELECT unnest(range(utc - {_SPREAD_D} + 1, utc + 1)) AS s)
WHERE utc IS NOT NULL
"""
BYTES_PER_SECOND_SQL = windowed_sql(
    _SPREAD_SOURCE, 60, 20, [("epoch_second", "epoch_second")],
    [("CAST(sum(coalesce(sent_bytes, 0) // d) AS BIGINT)", "bytes")],
)
BITS_PER_SECOND_SQL = windowed_sql(
    _SPREAD_SOURCE, 120, 20, [("epoch_second", "epoch_second")],
    [("sum(coalesce(content_bytes, 0) * 8.0 / d)", "bits")],
)
PEAK_BYTE_SECONDS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY bytes DESC, epoch_second) AS INTEGER) AS rank
  FROM ({BYTES_PER_SECOND_SQL})) WHERE rank <= 10
"""
PEAK_BANDWIDTH_SECONDS_SQL = f"""
SELECT window_start, window_end, epoch_second, bits, bits / 1073741824.0 AS gibps, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY bits DESC, epoch_second) AS INTEGER) AS rank
  FROM ({BITS_PER_SECOND_SQL})) WHERE rank <= 10
"""

CONTENT_KEYWORD_COUNTS_SQL = windowed_sql(
    DISTINCT_RECORDS_SQL, 10, 10,
    [("CASE WHEN contains(value, 'linear') THEN 'Linear' WHEN contains(value, 'video') THEN 'VOD' "
      "WHEN contains(value, 'vod') THEN 'VOD-2' ELSE 'Other' END", "category")],
    [("CAST(count(*) AS BIGINT)", "lines")], time_col="arrival_time",
)
FIELD_COUNT_HISTOGRAM_SQL = windowed_sql(
    SPLIT_RECORDS_SQL, 30, 10, [("CAST(n AS INTEGER)", "field_count")],
    [("CAST(count(*) AS BIGINT)", "lines")], time_col="arrival_time",
)
