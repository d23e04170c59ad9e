"""Capacity reports and traffic alerts, worked by hand on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import T, edge_line, records

from edgelytics.operators import capacity as C
from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA
from edgelytics.streaming.alerts import read_alerts, start_minute_counts
from edgelytics.streaming.runner import await_all, file_stream


def at(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(T + seconds, dt.timezone.utc)


def seconds(time: dt.datetime) -> int:
    return int(time.timestamp()) - T


def test_sessions_that_touch_run_at_the_same_time(spark):
    requests = [
        ("s1", "a", 0), ("s1", "a", 10), ("s1", "b", 7300),
        ("s2", "a", 10), ("s2", "a", 4000), ("s2", "a", 500),
        ("s3", "a", 3700), ("s4", None, 20), (None, "a", 10),
    ]
    rows = [(session, asset, at(s)) for session, asset, s in requests]
    logs = spark.createDataFrame([*rows, ("s5", "a", None)], "session_id string, asset string, event_time timestamp")
    found = {(r.asset, r.is_total): (r.sessions, r.peak_sessions, r.peak_start, r.running_seconds) for r in C.concurrent_sessions(logs).collect()}
    assert {key: (n, peak, seconds(start), length) for key, (n, peak, start, length) in found.items()} == {
        ("a", False): (3, 2, 10, 4000),
        ("b", False): (1, 1, 7300, 0),
        (None, False): (1, 1, 20, 0),
        # Over all assets s1 runs from 0 to 7,300, so s3 finds two others running an hour later.
        (None, True): (4, 3, 20, 7300 + 3990),
    }
    assert C.concurrent_sessions(logs.where("session_id IS NULL")).count() == 0


def test_the_percentile_counts_idle_samples(spark):
    # 20 busy samples of 1 to 20 GiB and 268 idle ones: the 274th smallest is the sixth busy one.
    rows = [("n", at(300 * i + 299), (i + 1) * 2**30) for i in range(20)]
    rows += [("n", at(86_400), None), (None, at(86_399), 5), ("n", None, 7)]
    logs = spark.createDataFrame(rows, "node string, event_time timestamp, sent_bytes long")
    found = {(r.node, r.day.day): r for r in C.daily_bandwidth_percentile(logs).collect()}
    busy, idle, unknown = found["n", 1], found["n", 2], found["Unknown", 1]
    assert (busy.requests, busy.bytes, busy.p95_gibps, busy.peak_gibps) == (20, 210 * 2**30, 6 * 8 / 300, 20 * 8 / 300)
    assert seconds(busy.peak_start) == 19 * 300
    assert (idle.requests, idle.bytes, idle.peak_gibps, idle.peak_start) == (1, 0, 0, None)
    assert (unknown.p95_gibps, seconds(unknown.peak_start)) == (0, 86_100)


def test_a_field_profile_has_every_field(spark):
    lines = [edge_line(), edge_line(f6="abc"), edge_line(f6="-"), edge_line(f6='"-"', f0="no marker"), edge_line(f6="99"), "a\tb"]
    found = {r.field: r for r in C.edge_field_profile(spark, records(spark, lines)).collect()}
    status = found["sc_status"]
    assert (status.position, status.records, status.missing, status.unreadable, status.different) == (6, 5, 2, 1, 3)
    # 200, 99 and abc occur once each; 200 comes first by its characters.
    assert (status.top_value, status.top_count) == ("200", 1)
    assert (found["c_info"].unreadable, found["c_info"].top_count, found["dynamic_ip"].top_value) == (1, 4, None)
    empty = C.edge_field_profile(spark, records(spark, ["a\tb"])).collect()
    assert sorted(r.position for r in empty) == list(range(18))
    assert {(r.records, r.different, r.top_value, r.top_count) for r in empty} == {(0, 0, None, 0)}


def test_alerts_compare_a_minute_with_the_thirty_before(spark):
    def alerts(per_minute, other_last=0):
        counts = [("n", i, n) for i, n in enumerate(per_minute) if n] + [("other", other_last, 1)]
        found = C.traffic_alerts(spark.createDataFrame(counts, "node string, minute long, requests long"))
        return [(r.minute.timestamp() / 60, r.kind, r.requests) for r in found.where("node = 'n'").orderBy("minute").collect()]

    uneven = [4, 6] * 15  # mean 5, deviation 1
    assert alerts([*uneven, 8]) == []
    assert alerts([*uneven, 9]) == [(30, "surge", 9)]
    assert alerts([*uneven, 1]) == [(30, "drop", 1)]
    # The first 30 minutes are not judged, and silence counts up to the last minute of any node.
    assert alerts([*uneven[:-1], 90]) == []
    assert alerts(uneven, other_last=30) == [(30, "drop", 0)]
    assert alerts(uneven, other_last=29) == []
    assert alerts([1] + [0] * 99 + [1]) == [(100, "surge", 1)]


def test_late_records_withdraw_alerts_and_copies_change_nothing(spark, tmp_root):
    src, out, checkpoint = (os.path.join(tmp_root, name) for name in ("records", "counts", "checkpoint"))
    told = []

    def run(lines, start_offset, name):
        records(spark, lines, start_offset).coalesce(1).write.parquet(os.path.join(src, name))
        stream = file_stream(spark, os.path.join(src, "*"), TOPIC_RECORD_SCHEMA)
        await_all([start_minute_counts(stream, out, checkpoint, lambda alerts, batch: told.append(alerts.count()))])
        return [(seconds(r.minute) // 60, r.kind, r.requests) for r in read_alerts(spark, out).collect()]

    def minutes(*wanted):
        return [edge_line(f14=str(T + 60 * m + 5)) for m in wanted]

    steady = minutes(*range(30), *range(30))
    assert run([*steady, *minutes(30)], 0, "p1") == [(30, "drop", 1)]
    assert run(steady, 0, "p2") == [(30, "drop", 1)]
    assert run(minutes(30), 1000, "p3") == []
    assert told[0] == 1 and told[-1] == 0
