"""Alerts, connection records, feeds, nested events and text counts, worked
by hand. Every input row here is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgelytics.operators import records as RC
from edgelytics.operators import text as TX
from edgelytics.sources.feeds import feed_entries
from edgelytics.sources.tables import LINE_FILE_SCHEMA, SESSION_EVENT_SCHEMA


def lines_df(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], LINE_FILE_SCHEMA)


def text_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_traps(spark):
    values = [
        '{"message":"trap: {\\"market\\":\\"east\\",\\"device_name\\":\\"d1\\",\\"model\\":\\"D9854\\"}"}',
        '{"message":"{\\"market\\":\\"NYC2\\",\\"model\\":\\"Sentry\\"}"}',
        '{"message":"{\\"market\\":7,\\"device_type\\":\\"dcm\\"}"}',
        '{"message":"no object"}',
        '{"message":"{\\"model\\":\\"a\\",\\"model\\":\\"b\\"}"}',
        '{"message":"{\\"market\\":\\"x\\""}',
        '{"other":"{}"}',
        "",
        "[1, 2]",
    ]
    lines = lines_df(spark, values)
    got = {
        r.line_no: (r.market, r.device_name, r.device_type)
        for r in RC.classify_trap_devices(RC.parse_traps(lines)).collect()
    }
    assert got == {
        1: ("east", "d1", "ird"),
        2: ("NYC2", "Unknown", "encoder"),
        3: ("Unknown", "Unknown", "unknown"),
    }
    counts = RC.trap_parse_counts(lines).first()
    assert (counts.lines, counts.parsed, counts.dropped) == (9, 3, 6)


def test_connections_usable_lines(spark):
    values = [
        "0,tcp,http,SF,1,5,normal.",
        "0,udp,dns,SF,2,5,normal.",
        "0,tcp,http,REJ,3,5,attack.",
        "0,tcp,http,REJ,?,5,attack.",
        "0,tcp,http,REJ,NaN,5,attack.",
        "1e2,tcp,http,REJ,3,5,attack.",
        "0,tcp,http,REJ,3",
        "",
    ]
    conn = RC.parse_connections(lines_df(spark, values))
    got = {r.line_no: (r.protocol, r.service, r.tcp_state, r.numeric, r.label) for r in conn.collect()}
    assert got == {
        1: ("tcp", "http", "SF", [0.0, 1.0, 5.0], "normal."),
        2: ("udp", "dns", "SF", [0.0, 2.0, 5.0], "normal."),
        3: ("tcp", "http", "REJ", [0.0, 3.0, 5.0], "attack."),
        6: ("tcp", "http", "REJ", [100.0, 3.0, 5.0], "attack."),
    }
    labels = RC.label_counts(conn).collect()
    assert [(r.label, r.n) for r in labels] == [("attack.", 2), ("normal.", 2)]


def test_feed_entries_and_audit(spark):
    xml = (
        '<feed xmlns="http://www.w3.org/2005/Atom">'
        "<entry><id>urn:edge1:log_httpaccess_20240101000000</id></entry>"
        "<entry><id>urn:edge1:retry_httpaccess_20240101000000</id></entry>"
        "<entry><id>urn:edge2:httpaccess_20240101000000</id></entry>"
        "<entry><id>urn:edge3:log_error_20240101000000</id></entry>"
        "<entry><id>short</id></entry>"
        "<entry><id>\n  urn:edge4:log_httpaccess_20240101000000 </id><entry><id>urn:edge5:x_httpaccess_20240101000000</id></entry></entry>"
        "</feed>"
    )
    feeds = spark.createDataFrame([("u1", xml)], "feed_url string, xml string")
    entries = feed_entries(feeds).collect()
    assert sorted(r.edge for r in entries) == ["edge1", "edge1", "edge2", "edge3", "edge4", "edge5"]
    assert [r.id for r in entries if r.edge == "edge4"] == ["urn:edge4:log_httpaccess_20240101000000"]
    audit = RC.feed_edge_count(feed_entries(feeds), "httpaccess", "20240101000000").first()
    assert audit.edges == 3
    assert RC.feed_edge_count(feed_entries(feeds), "nothing", "x").first().edges == 0


def test_session_events(spark):
    rows = [
        (1, ("play", "c"), ("h1", "i1", "d")),
        (2, ("play", "c"), None),
        (3, None, ("h1", "i1", "d")),
        (4, ("play", "c"), (None, "i1", "d")),
        (5, ("play", "c"), ("h2", None, "d")),
    ]
    events = spark.createDataFrame(rows, SESSION_EVENT_SCHEMA)
    got = {r.validity: r.n for r in RC.event_validity_counts(events).collect()}
    assert got == {"Valid": 1, "Invalid": 4, "Total": 5}
    flat = RC.flatten_session_events(events)
    assert flat.where(F.col("timestamp_received") == 2).first().customer_hash is None
    per = {r.customer_hash: r.n for r in RC.events_per_customer(flat).collect()}
    assert per == {"h1": 2, None: 2, "h2": 1}


def test_text_counts(spark):
    lines = text_df(spark, ["a b  a", "b ", "C"])
    assert {r.needle: r.lines for r in TX.keyword_line_counts(lines).collect()} == {"a": 1, "b": 2}
    assert {r.word: r.n for r in TX.word_counts(lines).collect()} == {"a": 2, "b": 2, "C": 1, "": 1}


def test_word_rules_for_empty_and_blank_lines(spark):
    lines = text_df(spark, ["", "   ", "x  y"])
    assert {r.word: r.n for r in TX.word_counts(lines).collect()} == {"": 2, "x": 1, "y": 1}


def test_char_counts_count_code_points(spark):
    lines = text_df(spark, ["ab a", "", "\U0001f600é"])
    got = {r.character: r.n for r in TX.char_counts(lines).collect()}
    assert got == {"a": 2, "b": 1, " ": 1, "\U0001f600": 1, "é": 1}


@pytest.mark.parametrize("needles", [("a", "zz"), ("C",)])
def test_keyword_rows_present_even_when_zero(spark, needles):
    lines = text_df(spark, ["a b", "C"])
    got = {r.needle for r in TX.keyword_line_counts(lines, needles).collect()}
    assert got == set(needles)


def test_feed_files_and_text_lines(spark, tmp_root):
    import os

    from edgelytics.sources.feeds import read_feed_entries
    from edgelytics.sources.text import read_lines

    folder = os.path.join(tmp_root, "feeds")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xml"), "w") as fh:
        fh.write(
            "<feed><entry><id>urn:edge1:log_httpaccess_20240101000000</id></entry>"
            "<entry><id> urn:edge2:httpaccess_20240101000000 </id></entry><entry><id>short</id></entry></feed>"
        )
    entries = read_feed_entries(spark, folder).collect()
    assert sorted((r.edge, r.log_name) for r in entries) == [
        ("edge1", "log_httpaccess_20240101000000"), ("edge2", "httpaccess_20240101000000"),
    ]
    text = os.path.join(tmp_root, "lines.txt")
    with open(text, "w") as fh:
        fh.write("a b\n\nc\n")
    assert [r.value for r in read_lines(spark, text).collect()] == ["a b", "", "c"]
