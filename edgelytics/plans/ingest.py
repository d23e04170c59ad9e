"""Ingest jobs over the stored CDN topic: typed edge and mid-tier tables,
client entries, raw lines and format-drift reports.

Each job takes ``(spark, root)``, where ``root`` holds the input tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the input tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelytics.functions.fields import field, split_fields
from edgelytics.operators import logs as L
from edgelytics.session import configure
from edgelytics.sources.tables import read_table
from edgelytics.sources.topic import topic_lines as _topic_lines

TOPIC = "cdn-access-logs"


def records(spark: SparkSession, root: str) -> DataFrame:
    """Topic lines of the stored CDN topic, one row per record."""
    configure(spark)
    return _topic_lines(read_table(spark, root, "cdn_log_records"))


def distinct_lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Topic lines, one per record; ``columns`` limits what is kept."""
    lines = records(spark, root)
    if columns is not None:
        lines = lines.select(*L.RECORD_KEY, *columns)
    return L.distinct_records(lines)


def _typed(spark: SparkSession, root: str, parser, columns: list[str] | None) -> DataFrame:
    """Typed records, one per record delivered at least once.

    With ``columns``, lines are parsed where they are read and only the key
    and those columns cross the de-duplication shuffle: a few typed fields
    are far smaller than the line. Without, the whole row is kept, which is
    about the size of the line itself, so the raw lines are de-duplicated
    first (two columns to carry, not twenty) and parsed after the shuffle.
    """
    if columns is None:
        return parser(L.distinct_records(records(spark, root)))
    typed = parser(records(spark, root)).select(*L.RECORD_KEY, *columns)
    return L.distinct_records(typed)


def edge_logs(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Typed edge records; ``columns`` limits what is kept (see :func:`_typed`)."""
    return _typed(spark, root, L.parse_edge_logs, columns)


def midtier_logs(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Typed mid-tier records; ``columns`` limits what is kept."""
    return _typed(spark, root, L.parse_midtier_logs, columns)


def logged_agents(spark: SparkSession, root: str, midtier: bool = False) -> DataFrame:
    """``user_agent`` exactly as logged (``-`` and ``"-"`` stay apart) and ``event_time`` of every record."""
    parser = L.parse_midtier_logs if midtier else L.parse_edge_logs
    position = (L.MIDTIER_FIELDS if midtier else L.EDGE_FIELDS)["user_agent"]

    def parse(lines: DataFrame) -> DataFrame:
        return parser(lines.withColumn("logged_agent", field(split_fields(F.col("value")), position)))

    return _typed(spark, root, parse, ["logged_agent", "event_time"]).withColumnRenamed("logged_agent", "user_agent")


def edge_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed edge access table, one row per record."""
    return edge_logs(spark, root)


def midtier_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed mid-tier table, one row per record."""
    return midtier_logs(spark, root).select(
        *L.RECORD_KEY, *L.MIDTIER_COLUMNS
    )


def client_entries(spark: SparkSession, root: str) -> DataFrame:
    """Client address, request time and raw agent of lines with 11 or more fields."""
    entries = L.client_entries(records(spark, root)).drop("arrival_time")
    return L.distinct_records(entries)


def irregular_lines(spark: SparkSession, root: str, expected: int = 15) -> DataFrame:
    """Records whose field count differs from the expected one."""
    return L.irregular_lines(distinct_lines(spark, root, ["value"]), expected)


def edge_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records the edge parser sets aside, with their field count."""
    return L.rejected_lines(distinct_lines(spark, root, ["value"]), L.EDGE_FIELD_COUNT)


def topic_lines(spark: SparkSession, root: str, topics: str = TOPIC) -> DataFrame:
    """Each topic record as a text line with its position and arrival time."""
    configure(spark)
    return L.distinct_records(_topic_lines(read_table(spark, root, "cdn_log_records"), topics))


def lines_with_keyword(spark: SparkSession, root: str, needle: str = "vod") -> DataFrame:
    """Topic records whose line holds a literal keyword."""
    from edgelytics.operators.text import filter_lines

    return filter_lines(distinct_lines(spark, root, ["value"]), needle)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

TAB = "chr(9)"


def _sql_null(x: str) -> str:
    return f"CASE WHEN {x} IN ('-', '\"-\"') THEN NULL ELSE {x} END"


def _sql_whole(x: str, to: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {to}) END"


def _sql_int_part(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({x}, '^(-?[0-9]+)', 1) AS BIGINT) END"
    )


def _sql_node(x: str) -> str:
    return (
        f"CASE WHEN instr({x}, 'nginx-access: ') > 0 "
        f"THEN substr({x}, instr({x}, 'nginx-access: ') + 14) END"
    )


def _sql_log_time(x: str) -> str:
    return f"try_strptime(regexp_extract({x}, '^\\[(.*)\\]$', 1), '%d/%b/%Y:%H:%M:%S %z')"


def _sql_field(i: int) -> str:
    return _sql_null(f"f[{i + 1}]")


DISTINCT_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, any_value(value) AS value, any_value(arrival_time) AS arrival_time
FROM cdn_log_records GROUP BY kafka_partition, kafka_offset
"""

SPLIT_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset, value, arrival_time,
       string_split(rtrim(value, {TAB}), {TAB}) AS f,
       CASE WHEN rtrim(value, {TAB}) = '' AND value <> '' THEN 0
            ELSE len(string_split(rtrim(value, {TAB}), {TAB})) END AS n
FROM ({DISTINCT_RECORDS_SQL})
"""

EDGE_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset,
       {_sql_node(_sql_field(0))} AS node,
       {_sql_field(1)} AS dynamic_ip,
       {_sql_field(2)} AS client_ip,
       {_sql_field(3)} AS date_text,
       {_sql_log_time(_sql_field(3))} AS log_time,
       {_sql_field(4)} AS request,
       {_sql_field(5)} AS referrer,
       {_sql_whole(_sql_field(6), 'INTEGER')} AS status,
       {_sql_whole(_sql_field(7), 'BIGINT')} AS content_bytes,
       {_sql_whole(_sql_field(8), 'BIGINT')} AS sent_bytes,
       {_sql_field(9)} AS uri,
       {_sql_field(10)} AS user_agent,
       {_sql_whole(_sql_field(11), 'INTEGER')} AS duration,
       {_sql_field(12)} AS cache_status,
       {_sql_field(13)} AS target_server,
       {_sql_int_part(_sql_field(14))} AS utc,
       {_sql_field(15)} AS http_range,
       {_sql_field(16)} AS cookie,
       TRY_CAST({_sql_int_part(_sql_field(17))} AS INTEGER) AS download_seconds,
       arrival_time
FROM ({SPLIT_RECORDS_SQL}) WHERE n = 18
"""

EDGE_LOG_INGEST_SQL = f"""
SELECT kafka_partition, kafka_offset, node, dynamic_ip, client_ip, date_text, log_time,
       request, referrer, status, content_bytes, sent_bytes, uri, user_agent, duration,
       cache_status, target_server, utc, http_range, cookie, download_seconds,
       coalesce(to_timestamp(utc), log_time) AS event_time, arrival_time
FROM ({EDGE_RECORDS_SQL})
"""

MIDTIER_LOG_INGEST_SQL = f"""
SELECT kafka_partition, kafka_offset,
       {_sql_node(_sql_field(0))} AS node,
       {_sql_field(1)} AS client_ip,
       {_sql_field(2)} AS date_text,
       {_sql_log_time(_sql_field(2))} AS log_time,
       {_sql_field(3)} AS request,
       {_sql_whole(_sql_field(4), 'INTEGER')} AS status,
       {_sql_whole(_sql_field(5), 'BIGINT')} AS content_bytes,
       {_sql_field(6)} AS uri,
       {_sql_field(7)} AS user_agent,
       {_sql_whole(_sql_field(8), 'INTEGER')} AS duration,
       {_sql_field(9)} AS cache_status,
       {_sql_log_time(_sql_field(2))} AS event_time
FROM ({SPLIT_RECORDS_SQL}) WHERE n = 10
"""

CLIENT_ENTRIES_SQL = f"""
SELECT kafka_partition, kafka_offset, f[3] AS client_ip,
       {_sql_log_time('f[4]')} AS log_time, f[11] AS user_agent
FROM ({SPLIT_RECORDS_SQL}) WHERE n >= 11
"""

IRREGULAR_LINES_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(n AS INTEGER) AS field_count,
       CASE WHEN n < 15 THEN 'fewer' ELSE 'more' END AS side,
       CASE WHEN n = 0 THEN '' ELSE array_to_string(f, '|') END AS fields
FROM ({SPLIT_RECORDS_SQL}) WHERE n <> 15
"""

TOPIC_LINES_SQL = f"""
SELECT kafka_partition, kafka_offset, value, arrival_time FROM ({DISTINCT_RECORDS_SQL})
"""

LINES_WITH_KEYWORD_SQL = f"""
SELECT kafka_partition, kafka_offset, value FROM ({DISTINCT_RECORDS_SQL})
WHERE contains(value, 'vod')
"""

EDGE_REJECTED_LINES_SQL = f"""
SELECT kafka_partition, kafka_offset, value, CAST(n AS INTEGER) AS field_count
FROM ({SPLIT_RECORDS_SQL}) WHERE n <> 18
"""

# The same records with the agent's text as logged.
EDGE_AGENTS_SQL = EDGE_LOG_INGEST_SQL.replace(EDGE_RECORDS_SQL, EDGE_RECORDS_SQL.replace(_sql_field(10), "f[11]"))
MIDTIER_AGENTS_SQL = MIDTIER_LOG_INGEST_SQL.replace(_sql_field(7), "f[8]")
