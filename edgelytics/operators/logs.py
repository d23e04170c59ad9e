"""Typed tables from raw CDN access-log lines.

All functions here are narrow (no shuffle) except :func:`distinct_records`,
and all of them accept a batch or a streaming DataFrame.

Input is a DataFrame with a ``value`` string column holding one
tab-separated log line; any other columns (topic position, arrival time) are
carried through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelytics.functions.fields import (
    field,
    field_count,
    integer_part,
    nullable,
    parse_log_time,
    split_fields,
    text_after,
    whole_number,
)

NODE_MARKER = "nginx-access: "

# Position of every field of an 18-field edge line, by output column name.
EDGE_FIELDS = {
    "c_info": 0,
    "dynamic_ip": 1,
    "client_ip": 2,
    "date_text": 3,
    "request": 4,
    "referrer": 5,
    "status": 6,
    "content_bytes": 7,
    "sent_bytes": 8,
    "uri": 9,
    "user_agent": 10,
    "duration": 11,
    "cache_status": 12,
    "target_server": 13,
    "unix_time": 14,
    "http_range": 15,
    "cookie": 16,
    "download_speed": 17,
}
EDGE_FIELD_COUNT = 18

# Position of every field of a 10-field mid-tier line.
MIDTIER_FIELDS = {
    "c_info": 0,
    "client_ip": 1,
    "date_text": 2,
    "request": 3,
    "status": 4,
    "content_bytes": 5,
    "uri": 6,
    "user_agent": 7,
    "duration": 8,
    "cache_status": 9,
}
MIDTIER_FIELD_COUNT = 10

RECORD_KEY = ["kafka_partition", "kafka_offset"]

EDGE_COLUMNS = [
    "node", "dynamic_ip", "client_ip", "date_text", "log_time", "request",
    "referrer", "status", "content_bytes", "sent_bytes", "uri", "user_agent",
    "duration", "cache_status", "target_server", "utc", "http_range", "cookie",
    "download_seconds", "event_time",
]

MIDTIER_COLUMNS = [
    "node", "client_ip", "date_text", "log_time", "request", "status",
    "content_bytes", "uri", "user_agent", "duration", "cache_status",
    "event_time",
]


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per topic position.

    A record delivered twice carries the same partition and offset and the
    same content, so any copy may stand for it. On a table this is one
    shuffle on the key; project the columns a job needs first, so that only
    they cross it. ``dropDuplicates`` also stops later filters from being
    pushed below it, where they would evaluate the parse expressions a second
    time. On a stream with a watermark, duplicates are dropped while the
    watermark holds them. A line *sent* twice has two offsets and stays twice.
    """
    key = key or RECORD_KEY
    if df.isStreaming:
        return df.dropDuplicatesWithinWatermark(key)
    return df.dropDuplicates(key)


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "value"]


def _front_back(df: DataFrame) -> tuple[list[str], list[str]]:
    """Carried columns: the record key goes first, everything else last."""
    carried = _carried(df)
    return [c for c in carried if c in RECORD_KEY], [c for c in carried if c not in RECORD_KEY]


def parse_edge_logs(lines: DataFrame) -> DataFrame:
    """Typed edge access records from lines with exactly 18 fields.

    ``-`` and ``"-"`` become NULL; numbers that are not whole become NULL;
    ``utc`` and ``download_seconds`` keep the integer part of their decimal
    text. ``event_time`` is ``utc`` as a timestamp, else the logged time.
    The record key columns are carried in front, other columns at the end.
    """
    carried = _carried(lines)
    front, back = _front_back(lines)
    parts = lines.select(
        *carried,
        split_fields(F.col("value")).alias("_f"),
        field_count(F.col("value")).alias("_n"),
    ).where(F.col("_n") == EDGE_FIELD_COUNT)
    raw = {name: nullable(field(F.col("_f"), i)) for name, i in EDGE_FIELDS.items()}
    utc = integer_part(raw["unix_time"])
    log_time = parse_log_time(raw["date_text"])
    typed = parts.select(
        *carried,
        text_after(raw["c_info"], NODE_MARKER).alias("node"),
        raw["dynamic_ip"].alias("dynamic_ip"),
        raw["client_ip"].alias("client_ip"),
        raw["date_text"].alias("date_text"),
        log_time.alias("log_time"),
        raw["request"].alias("request"),
        raw["referrer"].alias("referrer"),
        whole_number(raw["status"], "int").alias("status"),
        whole_number(raw["content_bytes"]).alias("content_bytes"),
        whole_number(raw["sent_bytes"]).alias("sent_bytes"),
        raw["uri"].alias("uri"),
        raw["user_agent"].alias("user_agent"),
        whole_number(raw["duration"], "int").alias("duration"),
        raw["cache_status"].alias("cache_status"),
        raw["target_server"].alias("target_server"),
        utc.alias("utc"),
        raw["http_range"].alias("http_range"),
        raw["cookie"].alias("cookie"),
        integer_part(raw["download_speed"]).try_cast("int").alias("download_seconds"),
    )
    return typed.withColumn("event_time", event_time_of(F.col("utc"), F.col("log_time"))).select(*front, *EDGE_COLUMNS, *back)


def parse_midtier_logs(lines: DataFrame) -> DataFrame:
    """Typed mid-tier records from lines with exactly 10 fields.

    Mid-tier lines carry no epoch time, so ``event_time`` is the logged time.
    """
    carried = _carried(lines)
    front, back = _front_back(lines)
    parts = lines.select(
        *carried,
        split_fields(F.col("value")).alias("_f"),
        field_count(F.col("value")).alias("_n"),
    ).where(F.col("_n") == MIDTIER_FIELD_COUNT)
    raw = {name: nullable(field(F.col("_f"), i)) for name, i in MIDTIER_FIELDS.items()}
    log_time = parse_log_time(raw["date_text"])
    return parts.select(
        *front,
        text_after(raw["c_info"], NODE_MARKER).alias("node"),
        raw["client_ip"].alias("client_ip"),
        raw["date_text"].alias("date_text"),
        log_time.alias("log_time"),
        raw["request"].alias("request"),
        whole_number(raw["status"], "int").alias("status"),
        whole_number(raw["content_bytes"]).alias("content_bytes"),
        raw["uri"].alias("uri"),
        raw["user_agent"].alias("user_agent"),
        whole_number(raw["duration"], "int").alias("duration"),
        raw["cache_status"].alias("cache_status"),
        log_time.alias("event_time"),
        *back,
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """What edge and mid-tier lines have in common, in one pass: key, ``tier``,
    ``request``, ``content_bytes`` and ``cache_status``.

    Mid-tier lines belong to that tier; edge lines to the one their node names.
    """
    from edgelytics.operators.traffic import tier_of

    parts = lines.select(*RECORD_KEY, split_fields(F.col("value")).alias("_f"), field_count(F.col("value")).alias("_n"))
    edge = F.col("_n") == EDGE_FIELD_COUNT

    def either(name: str):
        return nullable(F.when(edge, field(F.col("_f"), EDGE_FIELDS[name])).otherwise(field(F.col("_f"), MIDTIER_FIELDS[name])))

    tier = F.when(edge, tier_of(text_after(either("c_info"), NODE_MARKER))).otherwise("Mid-Tier")
    return parts.where(F.col("_n").isin(EDGE_FIELD_COUNT, MIDTIER_FIELD_COUNT)).select(
        *RECORD_KEY,
        tier.alias("tier"),
        either("request").alias("request"),
        whole_number(either("content_bytes")).alias("content_bytes"),
        either("cache_status").alias("cache_status"),
    )


def with_edge_event_time(records: DataFrame) -> DataFrame:
    """Add the ``event_time`` of edge lines, NULL for others."""
    fields = split_fields(F.col("value"))
    raw = {name: nullable(field(fields, EDGE_FIELDS[name])) for name in ("unix_time", "date_text")}
    time = event_time_of(integer_part(raw["unix_time"]), parse_log_time(raw["date_text"]))
    return records.withColumn("event_time", F.when(field_count(F.col("value")) == EDGE_FIELD_COUNT, time))


def event_time_of(utc: Column, log_time: Column) -> Column:
    """The epoch seconds as a timestamp, else the logged time.

    Epoch seconds beyond the years 1 to 9999, such as microseconds logged by mistake, are no time.
    """
    return F.coalesce(F.when(utc.between(-62135596800, 253402300799), F.timestamp_seconds(utc)), log_time)


def lines_of_length(lines: DataFrame, fields: int, other: bool = False) -> DataFrame:
    """Lines with that many fields, or with ``other`` all lines without."""
    matches = field_count(F.col("value")) == fields
    return lines.where(~matches if other else matches)


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of two typed tables that are missing, repeated or different in either.

    Only keys and row hashes are shuffled. ``left`` and ``right`` count the
    record's rows; equal counts mean different values.
    """
    sides = [
        table.select(*RECORD_KEY, F.xxhash64(*left.columns).alias("row"), F.lit(i).alias("left"), F.lit(1 - i).alias("right"))
        for i, table in ((1, left), (0, right))
    ]
    found = sides[0].unionByName(sides[1]).groupBy(*RECORD_KEY).agg(
        F.sum("left").alias("left"), F.sum("right").alias("right"), F.min("row").alias("low"), F.max("row").alias("high")
    )
    return found.where("left != 1 or right != 1 or low != high").drop("low", "high")


def rejected_lines(lines: DataFrame, expected: int = EDGE_FIELD_COUNT) -> DataFrame:
    """Lines a parser for ``expected`` fields sets aside, with their field count."""
    carried = _carried(lines)
    return lines.select(
        *carried, F.col("value"), field_count(F.col("value")).alias("field_count")
    ).where(F.col("field_count") != expected)


def client_entries(lines: DataFrame) -> DataFrame:
    """Client address, request time and raw agent from lines of 11 or more fields.

    Fields keep their exact text (``-`` stays ``-``); an unparsable time is NULL.
    """
    carried = _carried(lines)
    parts = lines.select(
        *carried,
        split_fields(F.col("value")).alias("_f"),
        field_count(F.col("value")).alias("_n"),
    ).where(F.col("_n") >= 11)
    return parts.select(
        *carried,
        field(F.col("_f"), 2).alias("client_ip"),
        parse_log_time(field(F.col("_f"), 3)).alias("log_time"),
        field(F.col("_f"), 10).alias("user_agent"),
    )


def irregular_lines(lines: DataFrame, expected: int = 15) -> DataFrame:
    """Lines whose field count differs from ``expected``, fields rejoined with ``|``."""
    carried = _carried(lines)
    n = field_count(F.col("value"))
    fields = F.when(n == 0, F.array().cast("array<string>")).otherwise(
        split_fields(F.col("value"))
    )
    return (
        lines.select(*carried, n.alias("field_count"), fields.alias("_f"))
        .where(F.col("field_count") != expected)
        .select(
            *carried,
            "field_count",
            F.when(F.col("field_count") < expected, "fewer").otherwise("more").alias("side"),
            F.array_join(F.col("_f"), "|").alias("fields"),
        )
    )


def with_event_partitions(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``event_date`` and ``event_hour`` of the record time in UTC, the
    folder keys of stored tables (readers that filter on them skip folders).
    They are worked out from epoch seconds, so the session time zone does
    not matter."""
    secs = F.unix_seconds(F.col(time_col))
    return df.withColumns(
        {
            "event_date": F.date_from_unix_date(F.floor(secs / 86400).cast("int")),
            "event_hour": F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int"),
        }
    )
