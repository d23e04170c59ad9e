"""Windowed traffic reports: a hand-worked window and properties on the
stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import T, edge_line, records, window_case_lines
from pyspark.sql import functions as F

from edgelytics.functions.windows import window_spec, windows_of_pane
from edgelytics.operators import logs as L
from edgelytics.operators import traffic as TR
from edgelytics.plans import ingest, traffic
from edgelytics.sources.topic import topic_lines

START = dt.datetime.fromtimestamp(T, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def window_logs(spark):
    return L.parse_edge_logs(topic_lines(records(spark, window_case_lines()))).cache()


def in_first(df):
    return df.where(F.col("window_start") == F.lit(START))


def test_cache_status_counts(window_logs):
    got = {r.cache_status: r.requests for r in in_first(TR.cache_status_counts(window_logs)).collect()}
    assert got == {"HIT": 2, "MISS": 2, "Unknown": 1}


def test_node_report_rows(window_logs):
    rows = in_first(TR.node_report(window_logs)).collect()
    got = {r.node: (r.requests, r.bytes, r.miss_bytes, round(r.efficiency, 6), r.span_seconds, r.is_total) for r in rows}
    assert got == {
        "Unknown": (1, 999, 999, 0.0, 0, False),
        "a-de-gen1": (2, 4001, 3001, 0.249938, 1, False),
        "b-mid1": (2, 2000, 0, 1.0, 1, False),
        "Total": (5, 7000, 4000, 0.428571, 2, True),
    }
    assert [r.node for r in rows] == ["Unknown", "a-de-gen1", "b-mid1", "Total"]
    total = [r for r in rows if r.is_total][0]
    assert total.gibps == pytest.approx(7000 * 8 / (120 * 2**30))


def test_every_window_holding_the_records(window_logs):
    starts = sorted({r.window_start for r in TR.node_report(window_logs).collect()})
    expected = [START - dt.timedelta(seconds=20 * i) for i in range(5, -1, -1)]
    assert starts == expected


def test_bytes_and_bits_per_second(window_logs):
    by = {r.epoch_second - T: r.bytes for r in in_first(TR.bytes_per_second(window_logs, "120 seconds")).collect()}
    assert by == {9: 1000, 10: 3000, 11: 2000, 12: 999}
    bits = {r.epoch_second - T: r.bits for r in in_first(TR.bits_per_second(window_logs)).collect()}
    assert bits == pytest.approx({9: 8000.0, 10: 23200.0, 11: 16000.0, 12: 4000.0})
    compat = {r.epoch_second - T: r.bits for r in in_first(TR.bits_per_second(window_logs, compat=True)).collect()}
    assert compat == pytest.approx({9: 8000.0, 10: 16900.0, 11: 16000.0, 12: 500.0})


def test_peak_seconds_rank_ties_by_second(window_logs):
    series = TR.bits_per_second(window_logs)
    top = in_first(TR.peak_bandwidth_seconds(series, k=2)).orderBy("rank").collect()
    assert [(r.epoch_second - T, r.rank) for r in top] == [(10, 1), (11, 2)]


def test_a_duration_of_decades_does_not_stop_the_peaks(spark):
    """An epoch time logged as the duration covers some 1.7 billion seconds."""
    lines = [edge_line(f14=f"{T}.0", f17="1773100801.0", f7="0"), edge_line(f14=f"{T + 5}.0", f17="20000", f8="40000")]
    logs = L.parse_edge_logs(records(spark, lines).select("kafka_partition", "kafka_offset", "value"))
    peaks = in_first(TR.peak_byte_seconds(TR.bytes_per_second(logs, "120 seconds", run_seconds=3), 3))
    assert [(r.epoch_second - T, r.bytes) for r in peaks.orderBy("rank").collect()] == [(-19994, 2), (-19993, 2), (-19992, 2)]
    bits = in_first(TR.peak_bandwidth_seconds(TR.bits_per_second(logs, run_seconds=3), 3)).orderBy("rank").collect()
    assert [r.epoch_second - T for r in bits] == [-19994, -19993, -19992]
    # A long download is listed second by second in the whole series.
    one = in_first(TR.bytes_per_second(logs.where("kafka_offset = 1"), "120 seconds"))
    assert (one.count(), one.select("epoch_second").distinct().count(), one.agg(F.sum("bytes")).first()[0]) == (20000, 20000, 40000)


def test_windows_of_pane_cover_exactly():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    length, slide = window_spec("60 seconds", "20 seconds")
    got = spark.range(1).select(windows_of_pane(F.lit(40_000_000).cast("bigint"), length, slide).alias("w")).first().w
    assert got == [40_000_000, 20_000_000, 0]
    # With L = 30 s and S = 20 s, panes are 10 s: [40, 50) lies in the
    # windows starting at 40 and 20, but [50, 60) only in the one at 40.
    length, slide = window_spec("30 seconds", "20 seconds")
    def of(p):
        return spark.range(1).select(windows_of_pane(F.lit(p).cast("bigint"), length, slide).alias("w")).first().w

    assert of(40_000_000) == [40_000_000, 20_000_000]
    assert of(50_000_000) == [40_000_000]


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError):
        window_spec("10 seconds", "20 seconds")


# -- properties on the stored tables ---------------------------------------------


def test_totals_equal_the_sum_of_their_nodes(spark, sf001):
    report = traffic.node_report(spark, sf001)
    nodes = report.where(~F.col("is_total")).groupBy("window_start").agg(
        F.sum("requests").alias("r"), F.sum("bytes").alias("b"), F.sum("miss_bytes").alias("m")
    )
    totals = report.where(F.col("is_total")).select("window_start", "requests", "bytes", "miss_bytes")
    bad = nodes.join(totals, "window_start", "full_outer").where(
        (F.col("r") != F.col("requests")) | (F.col("b") != F.col("bytes")) | (F.col("m") != F.col("miss_bytes"))
        | F.col("r").isNull() | F.col("requests").isNull()
    )
    assert bad.count() == 0


def test_bits_are_conserved_and_bytes_lose_under_d_per_record(spark, sf001):
    logs = ingest.edge_logs(spark, sf001).where(F.col("utc").isNotNull()).cache()
    length, slide = "60 seconds", "20 seconds"
    bits = TR.bits_per_second(logs, length, slide).groupBy("window_start").agg(F.sum("bits").alias("bits"))
    d = F.greatest(F.coalesce(F.col("download_seconds").cast("bigint"), F.lit(1)), F.lit(1))
    per_window = TR.windowed_aggregate(
        logs,
        {},
        [
            TR.Measure("content", "sum", F.coalesce(F.col("content_bytes"), F.lit(0)) * 8),
            TR.Measure("sent", "sum", F.coalesce(F.col("sent_bytes"), F.lit(0))),
            TR.Measure("loss_bound", "sum", d - 1),
        ],
        length,
        slide,
    )
    spread = TR.bytes_per_second(logs, length, slide).groupBy("window_start").agg(F.sum("bytes").alias("bytes"))
    joined = per_window.join(bits, "window_start").join(spread, "window_start").collect()
    assert joined
    for r in joined:
        assert r.bits == pytest.approx(r.content, rel=1e-9)
        assert 0 <= r.sent - r.bytes <= r.loss_bound


def test_display_patterns(window_logs):
    rows = {r.node: r for r in TR.display_node_report(in_first(TR.node_report(window_logs))).collect()}
    assert rows["a-de-gen1"].efficiency_text == "24.99%"
    assert rows["b-mid1"].efficiency_text == "100.00%"
    assert rows["Unknown"].efficiency_text == ".00%"
    assert rows["Total"].rate_text == "0"


def test_agents_are_counted_as_logged(spark, tmp_root):
    """The two ways to log a missing agent stay apart. The records are made up for the test."""
    from edgelytics.plans.traffic import edge_agent_counts

    lines = [edge_line(f10="-"), edge_line(f10='"-"'), edge_line(f10='"-"')]
    records(spark, lines).write.parquet(f"{tmp_root}/cdn_log_records.parquet")
    found = {(r.user_agent, r.requests) for r in edge_agent_counts(spark, tmp_root).collect()}
    assert found == {("-", 1), ('"-"', 2), ("Total", 3)}
