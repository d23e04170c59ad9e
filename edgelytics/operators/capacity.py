"""Capacity reports: how many sessions run at once, billed bandwidth, the
content of each log field, and minutes of unusual traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.functions.fields import (
    NULL_MARKERS,
    field_count,
    integer_part,
    parse_log_time,
    split_fields,
    text_after,
    whole_number,
)
from edgelytics.operators.logs import EDGE_FIELD_COUNT, NODE_MARKER

#: Running sums of sessions are taken within spans of this length, then span by span.
SESSION_SPAN_US = 3_600_000_000

SAMPLE_SECONDS = 300
SAMPLES_A_DAY = 86_400 // SAMPLE_SECONDS
#: Of a day's 288 rates in rising order, the one that 95% don't exceed.
P95_PLACE = 274

#: Names of the fields of an edge line, in order.
EDGE_FIELD_NAMES = [
    "c_info", "dynamic_ip", "c_ip", "date_string", "cs_method", "cs_referrer", "sc_status", "sc_stream_bytes",
    "sc_bytes", "cs_uri", "cs_user_agent", "x_duration", "s_cache_status", "event_type", "unix_time", "http_range",
    "cs_cookie", "download_speed",
]

#: Minutes before a minute that set its usual range, and the deviations it may be off.
BASELINE_MINUTES = 30
ALERT_DEVIATIONS = 3


def concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Greatest number of playback sessions at one instant, per asset and for all together.

    ``logs`` have ``session_id``, ``asset`` and ``event_time``. A session adds
    one at its first request and takes it back just after its last. Changes
    are added up per instant before they are put in order, and ordered within
    spans of an hour, so no task grows with the number of sessions.
    """
    used = logs.where("session_id IS NOT NULL AND event_time IS NOT NULL")
    ends = [F.min("first").alias("first"), F.max("last").alias("last")]
    at = F.unix_micros("event_time")
    by_asset = used.groupBy("session_id", "asset").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    whole = by_asset.groupBy("session_id").agg(*ends).withColumn("asset", F.lit(None).cast("string"))
    runs = by_asset.withColumn("is_total", F.lit(False)).unionByName(whole.withColumn("is_total", F.lit(True)))

    key = ["asset", "is_total"]
    begun = F.struct(F.col("first").alias("at"), F.lit(1).alias("change"), (F.col("last") - F.col("first")).alias("length"))
    ended = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length"))
    changes = runs.select(*key, F.inline(F.array(begun, ended))).groupBy(*key, "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"), F.sum("length").alias("length")
    )
    changes = changes.withColumn("span", F.floor(F.col("at") / SESSION_SPAN_US))
    so_far = Window.partitionBy(*key, "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.withColumn("running", F.sum("change").over(so_far)).groupBy(*key, "span").agg(
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"),
        *[F.sum(name).alias(name) for name in ("change", "begun", "length")],
    )
    earlier = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    spans = spans.withColumn("top", F.struct((F.col("top.running") + carried).alias("running"), F.col("top.before").alias("before")))
    peaks = spans.groupBy(*key).agg(F.sum("begun").alias("sessions"), F.max("top").alias("top"), F.sum("length").alias("length"))
    return peaks.select(
        *key,
        "sessions",
        F.col("top.running").alias("peak_sessions"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_start"),
        F.floor(F.col("length") / 1_000_000).alias("running_seconds"),
    )


def daily_bandwidth_percentile(logs: DataFrame) -> DataFrame:
    """95th percentile and peak of each node's five-minute rates per UTC day, in gibibits a second.

    A sample without records has the rate 0. Records are added up per sample
    first, so a day of a node is at most 288 numbers.
    """
    sample = F.floor(F.unix_seconds("event_time") / SAMPLE_SECONDS)
    samples = (
        logs.where("event_time IS NOT NULL")
        .groupBy(F.coalesce("node", F.lit("Unknown")).alias("node"), sample.alias("sample"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("sent_bytes", F.lit(0))).alias("bytes"))
    )
    days = samples.groupBy(F.floor(F.col("sample") / SAMPLES_A_DAY).cast("int").alias("day"), "node").agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.collect_list("bytes").alias("sums"),
        F.max(F.struct("bytes", (-F.col("sample")).alias("before"))).alias("top"),
    )
    idle = F.array_repeat(F.lit(0).cast("long"), F.lit(SAMPLES_A_DAY) - F.size("sums"))
    days = days.withColumn("sums", F.array_sort(F.concat("sums", idle)))

    def rate(place: int) -> Column:
        return F.element_at("sums", place).cast("double") * 8 / (SAMPLE_SECONDS * 2.0**30)

    busy = F.element_at("sums", SAMPLES_A_DAY) != 0
    return days.select(
        F.date_from_unix_date("day").alias("day"),
        "node",
        "requests",
        "bytes",
        rate(P95_PLACE).alias("p95_gibps"),
        rate(SAMPLES_A_DAY).alias("peak_gibps"),
        F.when(busy, F.timestamp_seconds(-F.col("top.before") * SAMPLE_SECONDS)).alias("peak_start"),
    )


def _readable(position: Column, text: Column) -> Column:
    """Whether the typed column of an edge field has a value for this text."""
    typed = {
        "c_info": text_after(text, NODE_MARKER),
        "date_string": parse_log_time(text),
        "sc_status": whole_number(text, "int"),
        "sc_stream_bytes": whole_number(text),
        "sc_bytes": whole_number(text),
        "x_duration": whole_number(text, "int"),
        "unix_time": integer_part(text),
        "download_speed": integer_part(text).try_cast("int"),
    }
    found = F.when(text.isNull(), False)
    for name, value in typed.items():
        found = found.when(position == EDGE_FIELD_NAMES.index(name), value.isNotNull())
    return found.otherwise(True)


def edge_field_profile(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Missing, unreadable and different values of each field of the edge lines, and the most frequent one.

    ``lines`` hold each record once. Texts are counted first, so each
    different text is checked once and a frequent one costs a row per task.
    """
    edge = lines.where(field_count(F.col("value")) == EDGE_FIELD_COUNT)
    texts = edge.select(F.posexplode(split_fields(F.col("value"))).alias("position", "text"))
    counted = texts.groupBy("position", "text").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("text").isin(*NULL_MARKERS)
    found = counted.withColumns({"missing": missing, "readable": missing | _readable(F.col("position"), F.col("text"))})
    profile = found.groupBy("position").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("readable"), 0).otherwise(F.col("n"))).alias("unreadable"),
        F.count_if(~F.col("missing")).alias("different"),
        F.min(F.when(~F.col("missing"), F.struct((-F.col("n")).alias("less"), "text"))).alias("top"),
    )
    fields = spark.createDataFrame(list(enumerate(EDGE_FIELD_NAMES)), "position int, field string")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("records", "missing", "unreadable", "different")]
    top = [F.col("top.text").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_count")]
    return fields.join(profile, "position", "left").select("position", "field", *counts, *top)


def requests_per_minute(logs: DataFrame) -> DataFrame:
    """``node, minute, requests``, where ``minute`` counts from the epoch."""
    return logs.groupBy("node", "minute").agg(F.count(F.lit(1)).alias("requests"))


def traffic_alerts(counts: DataFrame) -> DataFrame:
    """Minutes in which a node's requests leave the range of the 30 minutes before.

    ``counts`` are rows of :func:`requests_per_minute`, one per node and
    minute. Each adds itself to its own minute and to the baselines of the 30
    after it, so silent minutes need no rows: a node that was silent
    throughout its baseline can only be told by a new record. Whole numbers
    are compared, so that a tie is a tie.
    """
    last = counts.agg(F.max("minute").alias("last"))
    first = counts.groupBy("node").agg((F.min("minute") + BASELINE_MINUTES).alias("first"))
    n = F.col("requests").cast("decimal(18,0)")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES))).alias("ahead")
    shares = counts.select("node", "minute", n.alias("n"), ahead).withColumn("minute", F.col("minute") + F.col("ahead"))
    before = F.col("ahead") > 0
    judged = shares.groupBy("node", "minute").agg(
        F.sum(F.when(~before, F.col("n")).otherwise(0)).cast("decimal(18,0)").alias("requests"),
        F.sum(F.when(before, F.col("n")).otherwise(0)).cast("decimal(18,0)").alias("total"),
        F.sum(F.when(before, F.col("n") * F.col("n")).otherwise(0)).cast("decimal(36,0)").alias("squares"),
    )
    off = F.col("requests") * BASELINE_MINUTES - F.col("total")
    spread = F.col("squares") * BASELINE_MINUTES - F.col("total") * F.col("total")
    judged = judged.withColumns({"off": off, "spread": spread}).where(F.col("off") * F.col("off") > F.col("spread") * ALERT_DEVIATIONS**2)
    # One row: the last minute in which any node has records.
    judged = judged.join(first, "node").join(F.broadcast(last)).where("minute BETWEEN first AND last")
    return judged.select(
        "node",
        F.timestamp_seconds(F.col("minute") * 60).alias("minute"),
        F.when(F.col("off") > 0, "surge").otherwise("drop").alias("kind"),
        F.col("requests").cast("long").alias("requests"),
        (F.col("total").cast("double") / BASELINE_MINUTES).alias("mean"),
        (F.sqrt(F.col("spread").cast("double")) / BASELINE_MINUTES).alias("stddev"),
    )
