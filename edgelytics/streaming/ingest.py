"""The ingest job as a restartable stream: typed edge (or mid-tier) records
to a table partitioned by UTC event date and hour, rejected lines to another.

Both tables hold every record once, however often and however late it was
delivered. The stream remembers one bit per topic offset, so its state stays
small next to the records."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edgelytics.operators import logs as L
from edgelytics.session import configure
from edgelytics.sources.topic import TOPIC_RECORD_SCHEMA, topic_lines
from edgelytics.streaming.runner import await_all, file_stream

#: Offsets whose bits are kept together: 8 KB of state for 65,536 records.
BLOCK_BITS = 16


def _first_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    size = 1 << BLOCK_BITS
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(size, np.uint8)
    for frame in frames:
        place = frame["kafka_offset"].to_numpy() & (size - 1)
        new = np.zeros(len(place), dtype=bool)
        new[np.unique(place, return_index=True)[1]] = True
        new &= seen[place] == 0
        seen[place] = 1
        yield frame[new]
    state.update((np.packbits(seen).tobytes(),))


def first_records(records: DataFrame) -> DataFrame:
    """Each record of a stream once, at its first delivery.

    Records are told apart by partition and offset. Copies count as such
    whatever time has passed since the first one; no watermark is needed.
    Other columns may be of any type that pandas holds exactly.
    """
    keyed = records.withColumn("block", F.shiftright("kafka_offset", BLOCK_BITS))
    return (
        keyed.groupBy("kafka_partition", "block")
        .applyInPandasWithState(_first_seen, keyed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
        .drop("block")
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each record of a stream of topic lines once; see :func:`first_records`."""
    arrival = F.unix_micros("arrival_time").alias("arrival_us")
    first = first_records(lines.select("kafka_partition", "kafka_offset", "value", arrival))
    return first.withColumn("arrival_time", F.timestamp_micros("arrival_us")).drop("arrival_us")


def start_ingest(
    records: DataFrame,
    out: str,
    rejected: str,
    checkpoints: str,
    midtier: bool = False,
    trigger: dict | None = None,
):
    """Start the typed-table and rejected-line queries over a record stream.

    Both sinks are Parquet file sinks, exactly once across restarts.
    """
    lines = topic_lines(records)
    parser = L.parse_midtier_logs if midtier else L.parse_edge_logs
    expected = L.MIDTIER_FIELD_COUNT if midtier else L.EDGE_FIELD_COUNT
    typed = L.with_event_partitions(parser(first_deliveries(L.lines_of_length(lines, expected))))
    bad = L.rejected_lines(first_deliveries(L.lines_of_length(lines, expected, other=True)), expected)
    trig = trigger or {"availableNow": True}

    def sink(df, path, name, partitions=()):
        writer = (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoints, name))
        )
        if partitions:
            writer = writer.partitionBy(*partitions)
        return writer.trigger(**trig).start()

    return [
        sink(typed, out, "typed", ("event_date", "event_hour")),
        sink(bad, rejected, "rejected"),
    ]


def ingest_stream(spark: SparkSession, path: str, out: str, rejected: str, checkpoints: str, **kwargs):
    """Ingest stored topic files as a stream; see :func:`start_ingest`."""
    configure(spark)
    records = file_stream(spark, path, TOPIC_RECORD_SCHEMA, kwargs.pop("max_files_per_trigger", None))
    return start_ingest(records, out, rejected, checkpoints, **kwargs)


def edge_log_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored topic as a stream and return the typed table it has written.

    A repeated call for the same tables resumes where the last one stopped
    and adds what has arrived since. Rows that differ from the batch ingest
    are stored beside the table; there should be none.
    """
    from edgelytics.plans.ingest import edge_logs
    from edgelytics.sources.tables import table_path
    from edgelytics.versions import current_version, new_version, publish_version

    configure(spark)
    run = current_version(spark, "edge-ingest-stream", root)
    if run is None:
        run = publish_version(spark, "edge-ingest-stream", root, new_version(spark, "edge-ingest-stream"))
    out = os.path.join(run, "edge")
    await_all(
        ingest_stream(
            spark, table_path(root, "cdn_log_records"), out, os.path.join(run, "rejected"), os.path.join(run, "checkpoints")
        )
    )
    batch = L.with_event_partitions(edge_logs(spark, root))
    columns = [*L.RECORD_KEY, *L.EDGE_COLUMNS, "arrival_time", "event_date", "event_hour"]
    stored = spark.read.schema(batch.select(*columns).schema).parquet(out)
    L.differing_records(stored, batch.select(*columns)).write.mode("append").parquet(os.path.join(run, "differences"))
    return stored.select(*columns)
