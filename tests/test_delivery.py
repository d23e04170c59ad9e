"""Delivery reports, stored tables and the display forms, worked by hand on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import edge_line, records
from pyspark.sql import functions as F

from edgelytics.operators import delivery as D
from edgelytics.operators import logs as L
from edgelytics.operators import traffic as T
from edgelytics.plans import  traffic
from edgelytics.sources.tables import read_table
from edgelytics.streaming.ingest import edge_log_ingest_stream

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_level_changes_count_across_spans(spark):
    # (minute, offset, level): the session changes level within and between spans of ten minutes.
    chunks = [(0, 1, "2"), (0, 2, "3"), (1, 3, None), (9, 4, "3"), (11, 5, "1"), (12, 6, "2"), (45, 7, None), (59, 8, "5")]
    rows = [("s", "a", m, o, level, 200 + 300 * (o == 3), 10, o) for m, o, level in chunks]
    rows += [("s", None, 0, 9, "9", 200, None, None), (None, "a", 0, 10, "1", 200, 1, 1)]
    logs = spark.createDataFrame(
        rows, "session_id string, asset string, m int, kafka_offset long, abr_level string, status int, sent_bytes long, download_seconds int"
    ).withColumns({"kafka_partition": F.lit(0), "event_time": F.lit(NOON) + F.make_dt_interval(mins="m")})
    found = {r.asset: r for r in D.playback_quality(logs).collect()}
    own = found["a"]
    assert (own.requests, own.errors, own.bytes, own.slowest_download) == (8, 1, 80, 8)
    assert (own.chunks, own.raised, own.lowered) == (6, 3, 1)
    assert (own.ended - own.started).total_seconds() == 59 * 60
    assert (found[None].requests, found[None].bytes, found[None].slowest_download, found[None].raised) == (1, 0, None, 0)


def test_missing_logs_name_the_last_one_before(spark):
    entries = spark.createDataFrame(
        [("e1", "edge_httpaccess_2024010100000" + s) for s in "0235"]
        + [("e2", "edge_httpaccess_20240101000003"), ("e2", "httpaccess_20240101000009"), ("e3", "other")],
        "edge string, log_name string",
    )
    found = {(r.edge, r.stamp[-1], r.last_stamp and r.last_stamp[-1]) for r in D.missing_edge_logs(entries.union(entries)).collect()}
    assert found == {("e2", "0", None), ("e2", "2", None), ("e2", "5", "3")} | {("e3", s, None) for s in "0235"}
    assert D.missing_edge_logs(entries.where("edge = 'e3'")).count() == 0


def test_a_topic_audit_counts_gaps_and_copies(spark):
    lines = [edge_line(), "a\tb", edge_line(), "x"]
    arrival = dt.datetime.fromtimestamp(1704067213.5, dt.timezone.utc)
    stored = records(spark, lines, start_offset=5, arrival=arrival).where("kafka_offset != 6")
    found = D.topic_delivery_audit(L.with_edge_event_time(stored.union(stored.where("kafka_offset = 8")))).first()
    assert (found.records, found.redelivered, found.first_offset, found.last_offset, found.missing) == (3, 1, 5, 8, 1)
    assert (found.edge_lines, found.midtier_lines, found.other_lines, found.max_lag_seconds) == (2, 0, 1, 3.5)


def test_differing_records_are_found(spark):
    lines = records(spark, [edge_line(), edge_line(f6="404"), edge_line()])
    left = L.parse_edge_logs(lines.drop("topic", "message_key"))
    right = left.where("kafka_offset < 2").withColumn("status", F.lit(200)).union(left.where("kafka_offset = 0"))
    found = {r.kafka_offset: (r.left, r.right) for r in L.differing_records(left, right).collect()}
    assert found == {0: (1, 2), 1: (1, 1), 2: (1, 0)}


def test_display_rounds_half_to_even(spark):
    values = [(0.975, 12.346), (1.0, 0.5), (0.005, 3.0), (0.0, 0.0), (None, 0.125), (0.5, 12345.678)]
    shown = T.display_node_report(spark.createDataFrame(values, "efficiency double, gibps double")).collect()
    assert [r.efficiency_text for r in shown] == ["97.50%", "100.00%", ".50%", ".00%", None, "50.00%"]
    assert [r.rate_text for r in shown] == ["12.35", "0.5", "3", "0", "0.12", "12345.68"]


def test_the_printed_report_ends_each_window_with_its_total(spark, sf001):
    display = traffic.node_report_display(spark, sf001)
    report = traffic.node_report(spark, sf001)
    assert display.count() == report.count()
    first = display.where(F.col("window_start") == display.agg(F.min("window_start")).first()[0])
    lines: list[str] = []
    T.print_node_report(first, lines.append)
    assert not lines[0].startswith(" ") and lines[-1].startswith("  Total\t")
    assert all((r.utc_max - r.utc_min) == r.span_seconds for r in first.collect() if r.utc_min is not None)


def test_later_tables_have_fixed_schemas(spark, sf001):
    assert read_table(spark, sf001, "regional_log_records").schema["kafka_partition"].dataType.simpleString() == "bigint"
