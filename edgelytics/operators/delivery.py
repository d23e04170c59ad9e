"""Reports on what was delivered: playback quality, cache offload between the
tiers, missing access logs, and the topic's own deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgelytics.functions.fields import field_count
from edgelytics.operators.logs import EDGE_FIELD_COUNT, MIDTIER_FIELD_COUNT
from edgelytics.operators.records import occurs_after_first
from edgelytics.operators.traffic import MISS

#: Playback is compared chunk by chunk within spans of this length, then span by span.
PLAYBACK_SPAN_US = 600_000_000

ACCESS_LOG = "httpaccess"


def playback_quality(logs: DataFrame) -> DataFrame:
    """Quality of each playback session per asset.

    ``logs`` are edge records with ``session_id``, ``asset`` and
    ``abr_level``. ``raised`` and ``lowered`` count chunks whose adaptive
    level differs from that of the chunk before. Sessions are cut into spans
    of ten minutes, so that one task never sorts more than a span of a
    session; each span then keeps only its first and last level.
    """
    session = ["session_id", "asset"]
    place = F.struct("event_time", "kafka_partition", "kafka_offset")
    used = logs.where("session_id IS NOT NULL AND event_time IS NOT NULL").withColumns(
        {"_span": F.floor(F.unix_micros("event_time") / PLAYBACK_SPAN_US), "_place": place}
    )
    before = Window.partitionBy(*session, "_span").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    used = used.withColumn("_before", F.last("abr_level", ignorenulls=True).over(before))
    chunk_place = F.when(F.col("abr_level").isNotNull(), F.col("_place"))
    spans = used.groupBy(*session, "_span").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.sum(F.coalesce("sent_bytes", F.lit(0))).alias("bytes"),
        F.max("download_seconds").alias("slowest_download"),
        F.count("abr_level").alias("chunks"),
        F.count_if(F.col("abr_level") > F.col("_before")).alias("raised"),
        F.count_if(F.col("abr_level") < F.col("_before")).alias("lowered"),
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        F.min_by("abr_level", chunk_place).alias("_first"),
        F.max_by("abr_level", chunk_place).alias("_last"),
    )
    earlier = Window.partitionBy(*session).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
    sums = [F.sum(name).alias(name) for name in ("requests", "errors", "bytes")]
    return spans.groupBy(*session).agg(
        *sums,
        F.max("slowest_download").alias("slowest_download"),
        F.sum("chunks").alias("chunks"),
        (F.sum("raised") + F.count_if(F.col("_first") > F.col("_before"))).alias("raised"),
        (F.sum("lowered") + F.count_if(F.col("_first") < F.col("_before"))).alias("lowered"),
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
    )


def asset_cache_offload(deliveries: DataFrame) -> DataFrame:
    """Per asset, the share of edge traffic that was not fetched from the mid-tier.

    ``deliveries`` are records of both tiers with ``tier`` (other tiers are
    left out), ``asset``, ``content_bytes`` and ``cache_status``. One
    aggregation reconciles the tiers, so assets without a name share a row.
    """
    size = F.coalesce("content_bytes", F.lit(0))
    edge, midtier = F.col("tier") == "Edge", F.col("tier") == "Mid-Tier"
    sums = deliveries.where(edge | midtier).groupBy("asset").agg(
        F.count_if(edge).alias("edge_requests"),
        F.count_if(edge & (F.col("cache_status") == MISS)).alias("edge_misses"),
        F.sum(F.when(edge, size).otherwise(0)).alias("edge_bytes"),
        F.count_if(midtier).alias("midtier_requests"),
        F.sum(F.when(midtier, size).otherwise(0)).alias("midtier_bytes"),
    )
    saved = (F.col("edge_bytes") - F.col("midtier_bytes")).cast("double") / F.col("edge_bytes")
    return sums.withColumn("offload", F.when(F.col("edge_bytes") != 0, saved))


def missing_edge_logs(entries: DataFrame, kind: str = ACCESS_LOG) -> DataFrame:
    """Access logs that an edge should have listed: ``edge, stamp, last_stamp``.

    An edge is expected to list a log for every stamp that any edge has.
    Stamps are numbered, and each hole between two neighbouring stamps of an
    edge is filled, so only missing rows are made. Numbering happens in one
    task, over distinct stamps, of which there are as many as log intervals.
    """
    stamp = F.regexp_extract("log_name", r"_([0-9]{14})\z", 1)
    logs = entries.where(occurs_after_first(F.col("log_name"), kind) & (stamp != "")).select("edge", stamp.alias("stamp"))
    listed = logs.distinct()
    stamps = listed.select("stamp").distinct().withColumn("at", F.row_number().over(Window.orderBy("stamp")))
    # One more place after the last stamp, for every edge that is known at all.
    end = stamps.agg(F.max("at").alias("at")).select(F.coalesce(F.col("at") + 1, F.lit(1)).alias("at"))
    ends = entries.select("edge").distinct().join(F.broadcast(end))
    places = listed.join(stamps, "stamp").unionByName(ends, allowMissingColumns=True)
    by_edge = Window.partitionBy("edge").orderBy("at")
    holes = places.select(
        "edge",
        F.lag("stamp").over(by_edge).alias("last_stamp"),
        F.lag("at", 1, 0).over(by_edge).alias("after"),
        F.col("at").alias("before"),
    ).where("before - after > 1")
    missing = holes.select("edge", "last_stamp", F.explode(F.sequence(F.col("after") + 1, F.col("before") - 1)).alias("at"))
    return missing.join(stamps, "at").select("edge", "stamp", "last_stamp")


def topic_delivery_audit(records: DataFrame) -> DataFrame:
    """Per topic and partition: records, copies, offsets without a record, line formats and the longest delay.

    ``records`` have ``topic``, the record key, ``value``, ``arrival_time``
    and the ``event_time`` of edge lines. Missing offsets follow from counts,
    so offsets are never sorted.
    """
    narrow = records.select(
        "topic",
        F.col("kafka_partition").cast("long").alias("kafka_partition"),
        "kafka_offset",
        field_count(F.col("value")).alias("fields"),
        ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6).alias("lag"),
    )
    once = narrow.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("fields").alias("fields"), F.max("lag").alias("lag")
    )
    edge, midtier = F.col("fields") == EDGE_FIELD_COUNT, F.col("fields") == MIDTIER_FIELD_COUNT
    return once.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if(edge).alias("edge_lines"),
        F.count_if(midtier).alias("midtier_lines"),
        F.count_if(~edge & ~midtier).alias("other_lines"),
        F.max(F.when(edge, F.col("lag"))).alias("max_lag_seconds"),
    )
