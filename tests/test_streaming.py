"""Streams give the batch result, resume from their checkpoint without
counting twice, and count late and re-delivered records correctly.
Every record here is made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from compare import rows_of_spark
from fixtures import T, edge_line, records
from pyspark.sql import DataFrame

from edgelytics.operators import logs as L
from edgelytics.sources.tables import SOCKET_LINE_SCHEMA
from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA, topic_lines
from edgelytics.streaming.reports import read_word_counts, start_word_counts
from edgelytics.streaming.runner import await_all, file_stream, start_file_sink


def lines_at(second_offsets, node="a-de-gen1"):
    return [
        edge_line(f0=f"relay nginx-access: {node}", f14=f"{T + s}.5", f8=str(100 + abs(s)), f12="MISS" if s % 3 else "HIT")
        for s in second_offsets
    ]


def write_part(spark, folder, name, lines, start_offset):
    recs = records(spark, lines, start_offset=start_offset)
    recs.coalesce(1).write.parquet(os.path.join(folder, name))
    return recs


def topic_stream(spark, src):
    return file_stream(spark, os.path.join(src, "*"), TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)


def parsed(*parts):
    everything = reduce(DataFrame.unionByName, parts)
    return L.distinct_records(L.parse_edge_logs(topic_lines(everything)))


def test_ingest_stream_equals_batch_and_resumes(spark, tmp_root):
    from edgelytics.streaming.ingest import ingest_stream

    src = os.path.join(tmp_root, "records")
    first = write_part(spark, src, "p1", lines_at(range(0, 50, 3)) + ["short\tline", ""], 0)
    out, bad, ck = (os.path.join(tmp_root, x) for x in ("typed", "rejected", "ck"))
    from edgelytics.streaming.runner import await_all as wait

    wait(ingest_stream(spark, os.path.join(src, "*"), out, bad, ck, max_files_per_trigger=1))
    second = write_part(spark, src, "p2", lines_at(range(50, 90, 4)), 100)
    # A partition that lags three hours behind, and a record delivered again.
    lagging = records(spark, lines_at(range(5)), partition=1, arrival=dt.datetime(2023, 12, 31, 21, tzinfo=dt.timezone.utc))
    lagging.coalesce(1).write.parquet(os.path.join(src, "p4"))
    copy = records(spark, lines_at([0]), start_offset=0)
    copy.coalesce(1).write.parquet(os.path.join(src, "p3"))
    wait(ingest_stream(spark, os.path.join(src, "*"), out, bad, ck, max_files_per_trigger=1))
    # The same rejected line once more, in a batch of its own.
    records(spark, ["short\tline"], start_offset=17).coalesce(1).write.parquet(os.path.join(src, "p5"))
    wait(ingest_stream(spark, os.path.join(src, "*"), out, bad, ck, max_files_per_trigger=1))

    everything = first.unionByName(second).unionByName(copy).unionByName(lagging)
    batch = L.distinct_records(L.parse_edge_logs(topic_lines(everything)))
    stored = spark.read.parquet(out).drop("event_date", "event_hour")
    assert rows_of_spark(stored.select(*batch.columns)) == rows_of_spark(batch)
    assert spark.read.parquet(bad).count() == 2
    assert {r.event_hour for r in spark.read.parquet(out).select("event_hour").distinct().collect()} == {0}


def test_words_count_however_late_their_line_is(spark, tmp_root):
    src, out = os.path.join(tmp_root, "lines"), os.path.join(tmp_root, "out")
    noon = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    for part, hours in enumerate((0, 5, 0)):
        rows = [(noon + dt.timedelta(hours=hours), "red blue red")]
        spark.createDataFrame(rows, SOCKET_LINE_SCHEMA).write.parquet(os.path.join(src, str(part)))
    lines = file_stream(spark, os.path.join(src, "*"), SOCKET_LINE_SCHEMA, max_files_per_trigger=1)
    await_all([start_word_counts(lines, out, os.path.join(tmp_root, "ck"))])
    counts = sorted((r.window_start.hour, r.word, r.n) for r in read_word_counts(spark, out).collect())
    assert [(word, n) for _, word, n in counts] == [("blue", 2), ("red", 4), ("blue", 1), ("red", 2)]


def test_a_stream_reads_one_file_of_any_store(spark, tmp_root):
    """The path may name a file or a folder; other files beside it are left alone."""
    folder = os.path.join(tmp_root, "in", "lines.parquet")
    write_part(spark, os.path.dirname(folder), "lines.parquet", lines_at(range(5)), 0)
    part = next(name for name in os.listdir(folder) if name.endswith(".parquet"))
    records(spark, lines_at([9])).coalesce(1).write.mode("append").parquet(folder)
    for number, (path, count) in enumerate([(folder, 6), (f"{folder}/{part}", 5), (f"file://{folder}/{part}", 5)]):
        out = os.path.join(tmp_root, f"out{number}")
        stream = file_stream(spark, path, TOPIC_RECORD_SCHEMA)
        await_all([start_file_sink(stream, out, f"{out}-checkpoint")])
        assert spark.read.parquet(out).count() == count
