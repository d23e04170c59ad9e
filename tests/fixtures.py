"""Small hand-made inputs for the tests.

All log lines, alerts, feeds and events here are made up for the tests;
their expected values are worked out by hand from the column rules.
"""

from __future__ import annotations

import datetime as dt

T = 1704067200  # 2024-01-01 00:00:00 UTC

BASE_FIELDS = [
    "relay nginx-access: a-de-gen1",
    "-",
    "192.0.2.1",
    "[31/Dec/2023:18:00:10 -0600]",
    "GET http://hls-lin105.example.com/hls/live/news/20240101T000000-03-000042.ts?SessionID=s1&x=1 HTTP/1.1",
    '"-"',
    "200",
    "900",
    "1000",
    "http://hls-lin105.example.com/hls/live/news/20240101T000000-03-000042.ts",
    '"AppleCoreMedia/1.0 (iPad)"',
    "12",
    "HIT",
    "linear.example.com",
    "1704067210.9",
    "-",
    '"customerGuid=u1&y=2"',
    "0.4",
]


def edge_line(**changes) -> str:
    """The base edge line with fields replaced by position name ``f<i>``."""
    fields = list(BASE_FIELDS)
    for key, value in changes.items():
        fields[int(key[1:])] = value
    return "\t".join(fields)


def window_case_lines() -> list[str]:
    """Five records in the single 120 s window starting at T."""
    rows = [
        ("relay nginx-access: a-de-gen1", T + 10.9, "HIT", "900", "1000", "0.4"),
        ("relay nginx-access: a-de-gen1", T + 11.0, "MISS", "3000", "3001", "3.9"),
        ("relay nginx-access: b-mid1", T + 11.5, "HIT", "2000", "2000", "2.0"),
        ("relay nginx-access: b-mid1", T + 12.0, "-", "-", "-", "-"),
        ("-", T + 12.0, "MISS", "500", "999", "1.9"),
    ]
    return [
        edge_line(f0=c, f14=f"{u:.1f}", f12=cache, f7=content, f8=sent, f17=d)
        for c, u, cache, content, sent, d in rows
    ]


def records(spark, lines, start_offset: int = 0, partition: int = 0, arrival=None):
    """Topic records holding ``lines`` at consecutive offsets."""
    arrival = arrival or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (partition, start_offset + i, "cdn-access-logs", None, line, arrival)
        for i, line in enumerate(lines)
    ]
    from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA

    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
