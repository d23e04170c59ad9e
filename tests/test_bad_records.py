"""One bad record costs its own row at most. All records here are made up for the test."""

import pathlib
import shutil

from edgelytics.operators import enrich, features, logs, records
from edgelytics.sources import feeds


def test_time_too_large_falls_back_to_the_logged_one(spark):
    line = "relay1 nginx-access: a\t-\t-\t[10/Mar/2026:00:00:01 +0000]\tGET /x HTTP/1.1\t-\t200\t1\t1\t/x\t-\t1\thit\ts\t{}\t-\t-\t1"
    lines = spark.createDataFrame([(line.format("1773100801.5"),), (line.format("1773100801000000"),)], "value string")
    rows = logs.parse_edge_logs(lines).select("utc", "event_time", "log_time").collect()
    assert len(rows) == 2
    assert [r.event_time == r.log_time for r in rows if r.utc > 10**12] == [True]


def test_empty_category_has_its_own_dimension(spark):
    rows = spark.createDataFrame([("",), ("b",), (None,), ("new",)], "c string")
    vocabulary = features.Vocabulary({"c": ["", "b"]})
    encoded = features.encode(rows, features.one_hot_encoder(vocabulary, ["c"], rows), ["c"])
    assert {r.c: r.features.toArray().tolist() for r in encoded.collect()} == {
        "": [1.0, 0.0], "b": [0.0, 1.0], None: [0.0, 0.0], "new": [0.0, 0.0]
    }


def test_malformed_feed_leaves_the_others(spark):
    entry = "<feed><entry><id>{}</id></entry></feed>"
    documents = [("good", entry.format("urn:a:<!-- x -->log")), ("bad", "<feed><entry><id>urn:a:b"), ("none", None)]
    found = feeds.feed_entries(spark.createDataFrame(documents, "feed_url string, xml string")).collect()
    assert [(r.feed_url, r.edge, r.log_name) for r in found] == [("good", "a", "log")]


def test_alert_with_repeated_outer_key_is_read(spark):
    good = '{"a": 1, "a": 2, "message": "x {\\"market\\": \\"M\\"}"}'
    lines = spark.createDataFrame([("f", 1, good), ("f", 2, good + "]")], "file_name string, line_no long, value string")
    assert [(r.line_no, r.market) for r in records.parse_traps(lines).collect()] == [(1, "M")]


def test_audit_of_no_events_has_a_total(spark, sf001):
    events = spark.read.parquet(f"{sf001}/session_events.parquet").limit(0)
    assert [tuple(r) for r in records.event_validity_counts(events).collect()] == [("Total", 0)]


def test_later_occurrence_counts_for_bitrate(spark):
    request = ".ts/x/a.ts"
    rows = spark.createDataFrame([(request, request, 10, "s")], "request string, uri string, content_bytes long, target_server string")
    assert enrich.add_media_attributes(rows).first().bitrate is not None
