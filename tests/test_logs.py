"""Parsing and enrichment of edge log lines, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import edge_line, records

from edgelytics.operators import enrich as E
from edgelytics.operators import logs as L
from edgelytics.sources.topic import topic_lines


def parse(spark, lines):
    return L.parse_edge_logs(topic_lines(records(spark, lines)))


def one(spark, line, fn=None):
    df = parse(spark, [line])
    if fn:
        df = fn(df)
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_base_row_types(spark):
    r = one(spark, edge_line())
    assert r.node == "a-de-gen1"
    assert r.dynamic_ip is None and r.referrer is None and r.http_range is None
    assert r.status == 200 and r.content_bytes == 900 and r.sent_bytes == 1000
    assert r.duration == 12 and r.utc == 1704067210 and r.download_seconds == 0
    assert r.log_time == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert r.cookie == '"customerGuid=u1&y=2"'
    assert r.user_agent == '"AppleCoreMedia/1.0 (iPad)"'


def test_field_count_rules(spark):
    base = edge_line()
    lines = [
        base,
        base + "\t",  # a trailing tab is removed: kept
        base + "\textra",  # 19 fields: dropped
        "\t".join(base.split("\t")[:17]),  # 17 fields: dropped
        "\t".join(base.split("\t")[:17]) + "\t",  # empty 18th field: dropped
        "",
        "\t\t\t",
    ]
    got = parse(spark, lines).select("kafka_offset").collect()
    assert sorted(r.kafka_offset for r in got) == [0, 1]


def test_bad_numbers_and_dates_become_null(spark):
    r = one(spark, edge_line(f6="abc", f11="1.5", f3="[1704067210]", f14="-"))
    assert r.status is None and r.duration is None and r.log_time is None
    assert r.utc is None and r.event_time is None
    r = one(spark, edge_line(f3="[1/Jan/2024:00:00:10 +0000]"))
    assert r.log_time == dt.datetime(2024, 1, 1, 0, 0, 10)


def test_node_without_marker_is_null(spark):
    assert one(spark, edge_line(f0="relay a-de-gen1")).node is None
    assert one(spark, edge_line(f0="-")).node is None


def test_irregular_lines_and_field_counts(spark):
    lines = ["a\tb", "", "\t\t", "x\t" * 15 + "y"]
    got = {
        r.kafka_offset: (r.field_count, r.side, r.fields)
        for r in L.irregular_lines(records(spark, lines), expected=15).collect()
    }
    assert got[0] == (2, "fewer", "a|b")
    assert got[1] == (1, "fewer", "")
    assert got[2] == (0, "fewer", "")
    assert got[3] == (16, "more", "|".join(["x"] * 15 + ["y"]))


def test_distinct_records_keeps_lines_sent_twice(spark):
    lines = [edge_line(), edge_line()]
    df = records(spark, lines)
    copies = df.unionByName(df.where("kafka_offset = 0"))
    parsed = L.distinct_records(L.parse_edge_logs(topic_lines(copies)))
    assert parsed.count() == 2


def test_midtier_and_edge_take_their_own_lines(spark):
    edge = edge_line()
    f = edge.split("\t")
    mid = "\t".join(f[i] for i in (0, 2, 3, 4, 6, 7, 9, 10, 11, 12))
    lines = records(spark, [edge, mid])
    assert [r.kafka_offset for r in L.parse_midtier_logs(lines).collect()] == [1]
    assert [r.kafka_offset for r in L.parse_edge_logs(lines).collect()] == [0]
    m = L.parse_midtier_logs(lines).first()
    assert m.status == 200 and m.content_bytes == 900 and m.event_time == m.log_time


def test_client_entries_need_eleven_fields(spark):
    base = edge_line().split("\t")
    lines = ["\t".join(base[:11]), "\t".join(base[:10]), "\t".join(base[:11]).replace("192.0.2.1", "-")]
    got = L.client_entries(records(spark, lines)).orderBy("kafka_offset").collect()
    assert [r.kafka_offset for r in got] == [0, 2]
    assert got[1].client_ip == "-"


def test_base_row_enrichment(spark):
    r = one(spark, edge_line(), E.enrich_edge_logs)
    assert (r.year, r.month, r.day, r.hour, r.minute, r.second) == ("2024", "01", "01", "00", "00", "10")
    assert (r.logged_year, r.logged_month, r.logged_day, r.logged_hour, r.logged_minute, r.logged_second) == (
        "2023", "Dec", 31, 18, 0, 10,
    )
    assert (r.protocol, r.service, r.request_class) == ("HLS", "Linear", "LINEAR_HLS_VIDEO_CHUNK")
    assert (r.device, r.device_extended) == ("iPad", "ipad")
    assert (r.asset, r.bitrate, r.abr_level, r.chunk_sequence) == ("news", 600000, "3", "000042")
    assert (r.session_id, r.user_guid, r.request_id) == ("s1", "u1", None)
    assert (r.host, r.http_version, r.referrer_text) == ("hls-lin105.example.com", "1.1", None)
    assert (r.tier, r.site, r.drm_class) == ("Edge", "Peakview", "DRM HLS")


REQUEST_CASES = [
    ("linear", "/hls/c/a.ts", "LINEAR_HLS_VIDEO_CHUNK", "LINEAR_HLS_VIDEO_CHUNK", "LINEAR_HLS_VIDEO_CHUNK"),
    ("vod", "/hls/c/index.m3u8", "VOD_HLS_MANIFEST", "VOD_HLS_MANIFEST", "LINEAR_HLS_MANIFEST"),
    ("static", "/hls/c/k.key", "UNKNOWN_HLS_KEY", "VOD_HLS_KEY", "LINEAR_HLS_KEY"),
    ("linear", "/ss/c.isml/Fragments(textstream=1)", "LINEAR_SS_MANIFEST_CHUNK", "LINEAR_SS_MANIFEST_CHUNK",
     "LINEAR_SS_TEXT_CHUNK"),
    ("linear", "/ss/live/c.isml/QualityLevels(800000)/Fragments(video=1)", "LINEAR_SS_VIDEO_CHUNK",
     "LINEAR_SS_VIDEO_CHUNK", "LINEAR_SS_VIDEO_CHUNK"),
    ("linear", "/ss/c/Fragments(301_eng=1)", "LINEAR_SS_AUDIO_CHUNK_ENG", "LINEAR_SS_AUDIO_CHUNK_ENG", "CDN_UNKNOWN"),
    ("vod", "/Assets/ss/m/Fragments(audio=1)", "VOD_SS_AUDIO_CHUNK", "VOD_SS_AUDIO_CHUNK", "VOD_SS_AUDIO_CHUNK"),
    ("linear", "/BAD_REQUEST", "BAD_REQUEST", "CDN_UNKNOWN", "BAD_REQUEST"),
    ("linear", "/hls/c/logo.png", "CDN_UNKNOWN", "CDN_UNKNOWN", "CDN_UNKNOWN"),
    ("linear", "/hls/genres/a.ts", "GENRE_SERVICE_REQUEST", "GENRE_SERVICE_REQUEST", "LINEAR_HLS_VIDEO_CHUNK"),
    ("linear", "/CrossDomain.xml", "CROSS_DOMAIN_XML", "CROSS_DOMAIN_XML", "CDN_UNKNOWN"),
    ("linear", "/hls-lin-test/a.ts", "TEST_REQUEST", "TEST_REQUEST", "TEST_REQUEST"),
]


@pytest.mark.parametrize("server,path,by_path,by_path_compat,by_asset", REQUEST_CASES)
def test_request_classes(spark, server, path, by_path, by_path_compat, by_asset):
    line = edge_line(f4=f"GET http://cdn.example.com{path} HTTP/1.1", f13=server)
    r = one(spark, line, lambda d: E.classify_requests_by_asset(E.classify_requests(d)))
    assert r.request_class == by_path
    assert r.asset_request_class == by_asset
    assert one(spark, line, lambda d: E.classify_requests(d, compat=True)).request_class == by_path_compat


def test_bitrate_ladder_and_quality_levels(spark):
    def rate(request, size):
        return one(spark, edge_line(f4=request, f7=size), E.add_media_attributes).bitrate

    ts = "GET http://h/hls/a/b/c/x.ts HTTP/1.1"
    assert [rate(ts, s) for s in ("2200000", "1600000", "900000", "700000", "0")] == [
        3400000, 2400000, 1400000, 900000, 600000,
    ]
    assert rate(ts, "-") is None
    assert rate("GET http://h/ss/live/c.isml/QualityLevels(800000)/Fragments(video=1) HTTP/1.1", "5") == 800000
    assert rate("GET http://h/ss/live/c.isml/Manifest HTTP/1.1", "5") is None


def test_identity_tokens(spark):
    def ident(cookie, request=None):
        changes = {"f16": cookie}
        if request:
            changes["f4"] = request
        return one(spark, edge_line(**changes), E.add_request_identity)

    r = ident('"RequestID=r7&customer_guid=u9A&z=0"')
    assert (r.user_guid, r.request_id) == ("u9", "r7")
    assert ident('"CustomerGUID=u3&y=2"').user_guid == "u3"
    assert ident('"customer_guid=u4"').user_guid == "u4"
    assert ident("-").user_guid is None
    r = ident("-", "GET http://h/a.ts?sessionId=abc HTTP/1.1")
    assert (r.session_tail, r.session_id) == ("abc HTTP/1.1", "abc HTTP/1.1")


def test_devices_extended_rules(spark):
    def dev(agent):
        r = one(spark, edge_line(f10=agent), E.classify_devices)
        return r.device, r.device_extended

    assert dev('"Roku/DVP"') == ("Roku", "roku")
    assert dev('"SamsungHAS-Agent"') == ("Others", "samsung smart tv")
    assert dev('"Mozilla/5.0"') == ("Others", "online_video_portal")
    assert dev("-") == ("Others", "UNKNOWN")


def test_topology_ranges(spark):
    def topo(host, server="linear.example.com", request=None, node="relay nginx-access: x-mid2"):
        req = request or f"GET http://{host}/hls/a.ts HTTP/1.1"
        r = one(spark, edge_line(f0=node, f9=f"http://{host}/hls/a.ts", f4=req, f13=server), E.add_delivery_topology)
        return r.tier, r.site, r.drm_class

    assert topo("hls-lin7.example.com") == ("Mid-Tier", "Peakview", "Non-DRM HLS")
    assert topo("ss-lin305.example.com", request="GET http://h/ss/a HTTP/1.1") == ("Mid-Tier", "Charlotte", "DRM SS")
    assert topo("hls-lin77.example.com") == ("Mid-Tier", None, None)
    assert topo("vod-cdn3.example.com", server="vod.example.com") == ("Mid-Tier", None, None)
    assert topo("hls-lin7.example.com", node="-")[0] == "Unknown"


def test_kafka_records_decode_to_topic_lines(spark):
    from edgelytics.sources.topic import decode_kafka

    # Made-up records shaped like the rows of Spark's Kafka source.
    kafka = spark.createDataFrame(
        [
            (b"a-de-gen1", edge_line().encode("utf-8"), "cdn-access-logs", 3, 17, dt.datetime(2024, 1, 1, 0, 0, 11)),
            (None, "Δ line".encode("utf-8"), "other-topic", 0, 1, dt.datetime(2024, 1, 1, 0, 0, 12)),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    lines = topic_lines(decode_kafka(kafka), "cdn-access-logs, spare")
    rows = lines.collect()
    assert [(r.kafka_partition, r.kafka_offset) for r in rows] == [(3, 17)]
    assert rows[0].value == edge_line() and lines.columns == ["kafka_partition", "kafka_offset", "value", "arrival_time"]
    assert L.parse_edge_logs(lines).first().node == "a-de-gen1"
    both = topic_lines(decode_kafka(kafka), "cdn-access-logs,other-topic").orderBy("kafka_offset").collect()
    assert both[0].value == "Δ line"
