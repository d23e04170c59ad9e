"""Jobs over device alerts, connection records, XML feeds, nested events
and typed console lines, with DuckDB reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.functions import rules as R
from edgelytics.operators import records as RC
from edgelytics.operators import text as TX
from edgelytics.plans.ingest import CLIENT_ENTRIES_SQL, client_entries, distinct_lines
from edgelytics.session import configure, stored
from edgelytics.sources.feeds import feed_entries
from edgelytics.sources.tables import read_table

FEED_KIND = "httpaccess"
FEED_STAMP = "20260310001500"


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


# -- device alerts ---------------------------------------------------------

def traps(spark: SparkSession, root: str) -> DataFrame:
    """Parsed alerts with their equipment type."""
    return RC.classify_trap_devices(RC.parse_traps(_lines(spark, root, "trap_messages")))


def trap_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parsed device alerts: payload, market, device name and equipment type."""
    return traps(spark, root).select("file_name", "line_no", "payload", "market", "device_name", "device_type")


def trap_parse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert lines read, parsed and dropped."""
    return RC.trap_parse_counts(_lines(spark, root, "trap_messages"))


# -- connection records ----------------------------------------------------

def stored_connections(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Usable connection records, stored for several passes, and their number of fields.

    The lines are dealt out and written before they are parsed, so that every
    core has its share however few files or row groups they came in.
    """
    lines = stored(_lines(spark, root, "connection_records").repartition("file_name", "line_no"), "lines")
    fields = RC.most_common_field_count(lines)
    return stored(RC.parse_connections(lines, fields), "connections"), fields


def connections(spark: SparkSession, root: str) -> DataFrame:
    """Usable connection records: categories, numeric measures and label."""
    return RC.parse_connections(_lines(spark, root, "connection_records"))


def connection_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Usable connection records split into categories, measures and label."""
    return connections(spark, root)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Connection records per label, largest first."""
    return RC.label_counts(connections(spark, root))


# -- feeds -------------------------------------------------------------------

def feed_entry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed entry with its id split into edge and log name."""
    return feed_entries(_lines(spark, root, "feed_documents"))


def feed_edge_audit(spark: SparkSession, root: str, kind: str = FEED_KIND, stamp: str = FEED_STAMP) -> DataFrame:
    """Distinct edges whose entries list an access log for the given stamp."""
    return RC.feed_edge_count(feed_entry_ingest(spark, root), kind, stamp)


# -- nested events -------------------------------------------------------------

def session_event_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Set-top-box events flattened to time, event type and the two hashes."""
    return RC.flatten_session_events(_lines(spark, root, "session_events"))


def session_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Valid, invalid and total set-top-box event counts."""
    return RC.event_validity_counts(_lines(spark, root, "session_events"))


def events_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Set-top-box events per customer hash (NULL hashes form one group)."""
    return RC.events_per_customer(session_event_flatten(spark, root))


# -- console text ----------------------------------------------------------------

def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences over all console lines, split on single spaces."""
    return TX.word_counts(_lines(spark, root, "socket_lines"))


def char_counts(spark: SparkSession, root: str) -> DataFrame:
    """Code-point occurrences over all console lines, spaces included."""
    return TX.char_counts(_lines(spark, root, "socket_lines"))


def keyword_line_counts(spark: SparkSession, root: str, needles=("a", "b")) -> DataFrame:
    """Console lines holding each keyword, one row per keyword."""
    return TX.keyword_line_counts(_lines(spark, root, "socket_lines"), needles)


# -- user agents ---------------------------------------------------------------------

def user_agent_report(spark: SparkSession, root: str) -> DataFrame:
    """Entries per exact raw agent text."""
    return client_entries(spark, root).groupBy("user_agent").agg(F.count(F.lit(1)).alias("n"))


def distinct_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Number of different raw user-agent texts in the access logs."""
    return client_entries(spark, root).agg(F.count_distinct("user_agent").alias("n"))


def user_agent_summary(spark: SparkSession, root: str, needles=("a", "b"), top: int = 100) -> DataFrame:
    """The rest of the agent report in one table of sections.

    ``lines``: log lines holding each keyword; ``distinct``: the number of
    different agents; ``top``: the most frequent agents, ties by agent.
    """
    agents = user_agent_report(spark, root)
    first = agents.orderBy(F.desc("n"), F.asc("user_agent")).limit(top)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("user_agent"))))
    sections = [
        TX.keyword_line_counts(distinct_lines(spark, root, ["value"]), needles).select(
            F.lit("lines").alias("section"), F.col("needle").alias("item"), F.col("lines").alias("n")
        ),
        agents.agg(F.count(F.lit(1)).alias("n")).withColumn("section", F.lit("distinct")),
        ranked.select(F.lit("top").alias("section"), "rank", F.col("user_agent").alias("item"), "n"),
    ]
    rows = sections[2].unionByName(sections[0], True).unionByName(sections[1], True)
    return rows.select("section", "rank", "item", "n")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_MSG = (
    "CASE WHEN try(json_type(value)) = 'OBJECT' AND try(json_type(value, '$.message')) = 'VARCHAR' "
    "THEN json_extract_string(value, '$.message') END"
)


def _str_member(doc: str, name: str) -> str:
    return (
        f"CASE WHEN try(json_type({doc}, '$.{name}')) = 'VARCHAR' "
        f"THEN json_extract_string({doc}, '$.{name}') ELSE 'Unknown' END"
    )


TRAP_INGEST_SQL = f"""
WITH m AS (SELECT file_name, line_no, {_MSG} AS message FROM trap_messages),
p AS (SELECT file_name, line_no, substr(message, instr(message, '{{')) AS payload FROM m WHERE instr(message, '{{') > 0),
ok AS (SELECT * FROM p WHERE try(json_type(payload)) = 'OBJECT'
       AND len(json_keys(payload)) = len(list_distinct(json_keys(payload))))
SELECT file_name, line_no, payload, {_str_member('payload', 'market')} AS market,
       {_str_member('payload', 'device_name')} AS device_name,
       {R.rules_sql('payload', R.TRAP_DEVICE_RULES, R.TRAP_DEVICE_DEFAULT)} AS device_type
FROM ok
"""

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

CONNECTION_INGEST_SQL = f"""
WITH s AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM connection_records),
m AS (SELECT len(f) AS n FROM s GROUP BY 1 ORDER BY count(*) DESC, n DESC LIMIT 1),
u AS (SELECT s.*, list_concat(f[1:1], f[5:len(f) - 1]) AS meas FROM s JOIN m ON len(s.f) = m.n)
SELECT file_name, line_no, value AS line, f[2] AS protocol, f[3] AS service, f[4] AS tcp_state,
       list_transform(meas, lambda x: CAST(x AS DOUBLE)) AS numeric, f[len(f)] AS label
FROM u
WHERE list_bool_and(list_transform(meas, lambda x: coalesce(regexp_full_match(x, '{_NUMBER}')
      AND isfinite(TRY_CAST(x AS DOUBLE)), false)))
"""

LABEL_COUNTS_SQL = f"SELECT label, CAST(count(*) AS BIGINT) AS n FROM ({CONNECTION_INGEST_SQL}) GROUP BY label"

# Every id element of these feeds is the direct child of an entry, so
# pulling id texts out of the documents lists the same entries as the
# XPath query.
FEED_ENTRY_INGEST_SQL = r"""
WITH e AS (
  SELECT feed_url, regexp_replace(unnest(regexp_extract_all(xml, '<id>([^<]*)</id>', 1)), '^\s+|\s+$', '', 'g') AS id
  FROM feed_documents)
SELECT feed_url, id, string_split(id, ':')[2] AS edge, string_split(id, ':')[3] AS log_name
FROM e WHERE len(string_split(id, ':')) >= 3
"""

FEED_EDGE_AUDIT_SQL = f"""
SELECT CAST(count(DISTINCT edge) AS BIGINT) AS edges FROM ({FEED_ENTRY_INGEST_SQL})
WHERE contains(substr(log_name, 2), '{FEED_KIND}') AND contains(substr(log_name, 2), '{FEED_STAMP}')
"""

SESSION_EVENT_FLATTEN_SQL = """
SELECT timestamp_received, command_data.event_type AS event_type,
       session.customer_hash AS customer_hash, session.ip_hash AS ip_hash
FROM session_events
"""

SESSION_EVENT_AUDIT_SQL = """
WITH v AS (SELECT CASE WHEN session IS NULL OR command_data IS NULL OR session.customer_hash IS NULL
                        OR session.ip_hash IS NULL THEN 'Invalid' ELSE 'Valid' END AS validity FROM session_events)
SELECT validity, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY validity
UNION ALL SELECT 'Total', CAST(count(*) AS BIGINT) FROM v
"""

EVENTS_PER_CUSTOMER_SQL = f"""
SELECT customer_hash, CAST(count(*) AS BIGINT) AS n FROM ({SESSION_EVENT_FLATTEN_SQL}) GROUP BY customer_hash
"""

_WORDS = """CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END"""

WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest({_WORDS}) AS word FROM socket_lines) GROUP BY word
"""

CHAR_COUNTS_SQL = """
SELECT character, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(value, '')) AS character FROM socket_lines WHERE value <> '')
GROUP BY character
"""

KEYWORD_LINE_COUNTS_SQL = """
SELECT 'a' AS needle, CAST(count(*) FILTER (WHERE contains(value, 'a')) AS BIGINT) AS lines FROM socket_lines
UNION ALL
SELECT 'b', CAST(count(*) FILTER (WHERE contains(value, 'b')) AS BIGINT) FROM socket_lines
"""

USER_AGENT_REPORT_SQL = f"""
SELECT user_agent, CAST(count(*) AS BIGINT) AS n FROM ({CLIENT_ENTRIES_SQL}) GROUP BY user_agent
"""

DISTINCT_USER_AGENTS_SQL = f"""
SELECT CAST(count(DISTINCT user_agent) AS BIGINT) AS n FROM ({CLIENT_ENTRIES_SQL})
"""

TRAP_PARSE_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM trap_messages) AS BIGINT) AS lines,
       CAST((SELECT count(*) FROM ({TRAP_INGEST_SQL})) AS BIGINT) AS parsed,
       CAST((SELECT count(*) FROM trap_messages) - (SELECT count(*) FROM ({TRAP_INGEST_SQL})) AS BIGINT) AS dropped
"""

USER_AGENT_SUMMARY_SQL = f"""
WITH agents AS (SELECT user_agent, count(*) AS n FROM ({CLIENT_ENTRIES_SQL}) GROUP BY user_agent),
lines AS (SELECT any_value(value) AS value FROM cdn_log_records GROUP BY kafka_partition, kafka_offset)
SELECT 'lines' AS section, CAST(NULL AS INTEGER) AS rank, item, (SELECT count(*) FROM lines WHERE contains(value, item)) AS n
FROM (VALUES ('a'), ('b')) t(item)
UNION ALL SELECT 'distinct', NULL, NULL, count(*) FROM agents
UNION ALL SELECT * FROM (
  SELECT 'top', CAST(row_number() OVER (ORDER BY n DESC, user_agent) AS INTEGER) AS rank, user_agent, n FROM agents
) WHERE rank <= 100
"""
