"""Windowed traffic reports over typed edge and mid-tier records.

Every report is a keyed count, sum, min or max per sliding window, so all of
them go through :func:`windowed_aggregate`. On a table it aggregates into
panes first (see :mod:`edgelytics.functions.windows`); on a stream it uses
``F.window`` so that Spark keeps incremental state per window.

Defaults follow the record time ``event_time``; pass ``time_col="arrival_time"``
to window by arrival instead. A record with no time joins no window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgelytics.functions.windows import (
    pane_start,
    spark_window,
    window_spec,
    windows_of_pane,
    with_window_columns,
)

GIB = float(1 << 30)
MISS = "MISS"
PROBE_AGENT = "http_cli/0.4"


@dataclass(frozen=True)
class Measure:
    """One decomposable aggregate: ``kind`` is count, sum, min or max."""

    name: str
    kind: str
    expr: Column | None = None

    def first(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1)).alias(self.name)
        return getattr(F, self.kind)(self.expr).alias(self.name)

    def merge(self) -> Column:
        merge_kind = "sum" if self.kind in ("count", "sum") else self.kind
        return getattr(F, merge_kind)(F.col(self.name)).alias(self.name)


def requests() -> Measure:
    return Measure("requests", "count")


def total_of(name: str, column: str) -> Measure:
    """Sum of a column with NULL counted as 0."""
    return Measure(name, "sum", F.coalesce(F.col(column), F.lit(0)))


def _key_columns(keys: dict[str, Column] | list[str]) -> dict[str, Column]:
    if isinstance(keys, dict):
        return keys
    return {k: F.col(k) for k in keys}


def windowed_aggregate(
    df: DataFrame,
    keys: dict[str, Column] | list[str],
    measures: list[Measure],
    length: str | int,
    slide: str | int | None = None,
    time_col: str = "event_time",
    with_total: str | None = None,
    total_label: str = "Total",
) -> DataFrame:
    """Aggregate ``measures`` per window and key.

    Returns ``window_start, window_end, *keys, *measures``. With
    ``with_total`` naming one key, a row per window is added with that key set
    to ``total_label`` and ``is_total`` true, aggregated over all the
    window's records (``is_total`` is false elsewhere).
    """
    length_us, slide_us = window_spec(length, slide)
    key_cols = _key_columns(keys)
    names = list(key_cols)
    src = df.where(F.col(time_col).isNotNull())
    if df.isStreaming:
        # Spark keeps one incremental state row per window and key. A total
        # is one more key: every record also counts under it.
        keyed = src.select(
            F.col(time_col), *[c.alias(n) for n, c in key_cols.items()],
            *[m.expr.alias(f"_m_{m.name}") for m in measures if m.expr is not None],
        )
        if with_total:
            keyed = keyed.withColumn(
                "_tot", F.explode(F.array(F.lit(False), F.lit(True)))
            ).withColumn(
                with_total, F.when(F.col("_tot"), F.lit(total_label)).otherwise(F.col(with_total))
            )
        group = [*names] + (["_tot"] if with_total else [])
        local = [
            Measure(m.name, m.kind, F.col(f"_m_{m.name}") if m.expr is not None else None) for m in measures
        ]
        grouped = keyed.groupBy(
            spark_window(time_col, length_us, slide_us).alias("_w"), *group
        ).agg(*[m.first() for m in local])
        out = grouped.select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            *names,
            *([F.col("_tot").alias("is_total")] if with_total else []),
            *[m.name for m in measures],
        )
        return out

    # No filter on the time here: a NULL time gives a NULL pane, whose window
    # list is NULL and explodes to nothing. A filter would be pushed below
    # de-duplication and evaluate the time expression twice.
    g = pane_size(length_us, slide_us)
    panes = df.groupBy(
        pane_start(F.col(time_col), g).alias("_pane"),
        *[c.alias(n) for n, c in key_cols.items()],
    ).agg(*[m.first() for m in measures])
    fanned = panes.withColumn(
        "_ws", F.explode(windows_of_pane(F.col("_pane"), length_us, slide_us))
    )
    if with_total:
        # Each pane group also counts under the total key: one aggregation,
        # one pass over the input, and the doubling applies to pane groups,
        # not to records.
        doubled = fanned.withColumn("_tot", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
            with_total, F.when(F.col("_tot"), F.lit(total_label)).otherwise(F.col(with_total))
        )
        merged = doubled.groupBy("_ws", *names, "_tot").agg(*[m.merge() for m in measures])
        merged = merged.withColumnRenamed("_tot", "is_total")
        return with_window_columns(merged, "_ws", length_us).select(
            "window_start", "window_end", *names, "is_total", *[m.name for m in measures]
        )
    merged = fanned.groupBy("_ws", *names).agg(*[m.merge() for m in measures])
    return with_window_columns(merged, "_ws", length_us).select(
        "window_start", "window_end", *names, *[m.name for m in measures]
    )


def pane_size(length_us: int, slide_us: int) -> int:
    return math.gcd(length_us, slide_us)


def label_or(column: str, label: str) -> Column:
    """A grouping key with NULL shown as ``label``."""
    return F.coalesce(F.col(column), F.lit(label))


# --------------------------------------------------------------------------
# Node statistics and the node report
# --------------------------------------------------------------------------

def node_measures() -> list[Measure]:
    sent = F.coalesce(F.col("sent_bytes"), F.lit(0))
    return [
        requests(),
        Measure("bytes", "sum", sent),
        Measure("miss_bytes", "sum", F.when(F.col("cache_status") == MISS, sent).otherwise(F.lit(0))),
        Measure("utc_min", "min", F.col("utc")),
        Measure("utc_max", "max", F.col("utc")),
    ]


def node_stats(
    logs: DataFrame, length="120 seconds", slide="20 seconds", time_col="event_time"
) -> DataFrame:
    """Per node and window: requests, bytes, miss bytes and the utc range."""
    return windowed_aggregate(
        logs, {"node": label_or("node", "Unknown")}, node_measures(), length, slide, time_col
    )


def node_efficiency(stats: DataFrame, length="120 seconds", compat: bool = False) -> DataFrame:
    """Cache efficiency, rate in binary gigabits per second, and time span.

    The rate divides by the window length; ``compat=True`` divides by 60 s
    whatever the window, for comparison with legacy reports.
    """
    length_us, _ = window_spec(length)
    seconds = 60.0 if compat else length_us / 1_000_000
    return stats.withColumns(
        {
            "efficiency": F.when(
                F.col("bytes") != 0,
                (F.col("bytes") - F.col("miss_bytes")).cast("double") / F.col("bytes"),
            ),
            "gibps": F.col("bytes") * F.lit(8.0) / F.lit(seconds * GIB),
            "span_seconds": F.col("utc_max") - F.col("utc_min"),
        }
    )


def node_report(
    logs: DataFrame,
    length="120 seconds",
    slide="20 seconds",
    time_col="event_time",
    compat: bool = False,
    utc_range: bool = False,
) -> DataFrame:
    """Per window: one row per node by name, then the fleet ``Total`` row.

    The total's ratios are recomputed from its sums, not averaged.
    ``utc_range`` also keeps the first and last second of each row's records.
    """
    stats = windowed_aggregate(
        logs,
        {"node": label_or("node", "Unknown")},
        node_measures(),
        length,
        slide,
        time_col,
        with_total="node",
    )
    report = node_efficiency(stats, length, compat).select(
        "window_start", "window_end", "node", "is_total", "requests", "bytes",
        "miss_bytes", "efficiency", "gibps", *(["utc_min", "utc_max"] if utc_range else []), "span_seconds",
    )
    if logs.isStreaming:
        return report
    return report.orderBy("window_start", "is_total", "node")


# Display patterns of the console report: efficiency as a percentage with two
# decimals, and the rate with at most two decimals.
EFFICIENCY_PATTERN = "##.00%"
RATE_PATTERN = "###.##"


def display_node_report(report: DataFrame) -> DataFrame:
    """Add the console report's text columns ``efficiency_text`` and
    ``rate_text``. ``format_number`` with a pattern formats like Java's
    ``DecimalFormat``: half-even rounding, and no leading zero below 1%."""
    return report.withColumns(
        {
            "efficiency_text": F.expr(f"format_number(efficiency, '{EFFICIENCY_PATTERN}')"),
            "rate_text": F.expr(f"format_number(gibps, '{RATE_PATTERN}')"),
        }
    )


def print_node_report(display: DataFrame, write=print) -> None:
    """Write each window's rows under its time, the total last.

    Rows are fetched from one partition after another, never all at once.
    """
    window = None
    for row in display.orderBy("window_start", "is_total", "node").toLocalIterator():
        if row["window_start"] != window:
            window = row["window_start"]
            write(f"{window} - {row['window_end']}")
        shown = (row[c] for c in ("node", "requests", "bytes", "efficiency_text", "rate_text", "span_seconds"))
        write("  " + "\t".join("-" if value is None else str(value) for value in shown))


def fleet_totals(stats: DataFrame, length="120 seconds", compat: bool = False) -> DataFrame:
    """Per-window totals of node statistics, ratios recomputed from the sums."""
    merged = stats.groupBy("window_start", "window_end").agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.sum("miss_bytes").alias("miss_bytes"),
        F.min("utc_min").alias("utc_min"),
        F.max("utc_max").alias("utc_max"),
    )
    return node_efficiency(merged.withColumn("node", F.lit("Total")), length, compat)


# --------------------------------------------------------------------------
# Keyed windowed counts and sums
# --------------------------------------------------------------------------

def keyed_requests(logs: DataFrame, key: str, column: Column, length, slide, time_col="event_time"):
    return windowed_aggregate(logs, {key: column}, [requests()], length, slide, time_col)


def cache_status_counts(logs, length="120 seconds", slide="20 seconds", time_col="event_time"):
    """Requests per exact cache status; NULL shown as ``Unknown``."""
    return keyed_requests(logs, "cache_status", label_or("cache_status", "Unknown"), length, slide, time_col)


def cache_status_bytes(logs, length="30 seconds", slide="10 seconds", time_col="event_time"):
    """Content bytes per exact cache status; NULL shown as ``Unknown``."""
    return windowed_aggregate(
        logs, {"cache_status": label_or("cache_status", "Unknown")},
        [total_of("bytes", "content_bytes")], length, slide, time_col,
    )


def tier_of(node: Column, marker: str = "de-gen") -> Column:
    """``Edge`` when the node name holds the edge marker, ``Mid-Tier`` for other
    nodes, ``Unknown`` without a node."""
    return (
        F.when(node.isNull(), F.lit("Unknown"))
        .when(node.contains(marker), F.lit("Edge"))
        .otherwise(F.lit("Mid-Tier"))
    )


def tier_requests(logs, length="60 seconds", slide="20 seconds", time_col="event_time"):
    return keyed_requests(logs, "tier", tier_of(F.col("node")), length, slide, time_col)


def tier_bytes(logs, length="60 seconds", slide="20 seconds", time_col="event_time"):
    return windowed_aggregate(
        logs, {"tier": tier_of(F.col("node"))}, [total_of("bytes", "sent_bytes")], length, slide, time_col
    )


def tier_traffic(logs, length="60 seconds", slide="20 seconds", time_col="event_time"):
    """Requests and bytes per delivery tier."""
    return windowed_aggregate(
        logs, {"tier": tier_of(F.col("node"))}, [requests(), total_of("bytes", "sent_bytes")],
        length, slide, time_col,
    )


def node_requests(logs, length="60 seconds", slide="20 seconds", time_col="event_time"):
    return keyed_requests(logs, "node", label_or("node", "Unknown"), length, slide, time_col)


def node_bytes(logs, length="60 seconds", slide="20 seconds", time_col="event_time"):
    return windowed_aggregate(
        logs, {"node": label_or("node", "Unknown")}, [total_of("bytes", "sent_bytes")], length, slide, time_col
    )


def node_requests_with_total(logs, length="10 seconds", slide=None, time_col="event_time"):
    """Requests per node per interval plus a ``Total`` row per interval."""
    return windowed_aggregate(
        logs, {"node": label_or("node", "Unknown")}, [requests()], length, slide, time_col,
        with_total="node",
    ).select("window_start", "window_end", "node", "is_total", "requests")


def service_counts(classified, length="30 seconds", slide="10 seconds", time_col="event_time"):
    return keyed_requests(classified, "service", label_or("service", "Other"), length, slide, time_col)


def protocol_counts(classified, length="30 seconds", slide="10 seconds", time_col="event_time"):
    return keyed_requests(classified, "protocol", label_or("protocol", "Other"), length, slide, time_col)


def request_class_counts(classified, length="30 seconds", slide="10 seconds", time_col="event_time"):
    return keyed_requests(classified, "request_class", F.col("request_class"), length, slide, time_col)


def status_counts(logs, length="30 seconds", slide="10 seconds", time_col="event_time"):
    return keyed_requests(logs, "status", F.col("status"), length, slide, time_col)


def device_counts(devices, length="30 seconds", slide="10 seconds", time_col="event_time"):
    return keyed_requests(devices, "device", F.col("device"), length, slide, time_col)


def channel_chunk_counts(
    mid, channel: str = "newsone", length="30 seconds", slide="10 seconds", time_col="event_time"
):
    """Mid-tier fetches per request line holding the channel name and ``.ts``."""
    chunks = mid.where(F.col("request").contains(channel) & F.col("request").contains(".ts"))
    return keyed_requests(chunks, "request", F.col("request"), length, slide, time_col)


def probe_merged_agent(agent: Column, probe: str = PROBE_AGENT) -> Column:
    """The raw agent text, with every agent holding ``probe`` merged into it.

    A missing agent is shown as ``-``, as it was logged.
    """
    return F.when(agent.contains(probe), F.lit(probe)).otherwise(F.coalesce(agent, F.lit("-")))


def agent_counts(records, length="30 seconds", slide="10 seconds", time_col="event_time"):
    """Requests per raw agent with probe agents merged, plus a per-window total."""
    return windowed_aggregate(
        records, {"user_agent": probe_merged_agent(F.col("user_agent"))}, [requests()],
        length, slide, time_col, with_total="user_agent",
    ).select("window_start", "window_end", "user_agent", "is_total", "requests")


def content_keyword_counts(lines, length="10 seconds", slide=None, time_col="arrival_time"):
    """Raw lines per content keyword: first of linear, video, vod, else Other."""
    category = (
        F.when(F.col("value").contains("linear"), "Linear")
        .when(F.col("value").contains("video"), "VOD")
        .when(F.col("value").contains("vod"), "VOD-2")
        .otherwise("Other")
    )
    return windowed_aggregate(
        lines, {"category": category}, [Measure("lines", "count")], length, slide, time_col
    )


def field_count_histogram(lines, length="30 seconds", slide="10 seconds", time_col="arrival_time", sep="\t"):
    """Lines per number of fields, to show format drift."""
    from edgelytics.functions.fields import field_count

    return windowed_aggregate(
        lines, {"field_count": field_count(F.col("value"), sep)}, [Measure("lines", "count")],
        length, slide, time_col,
    )


# --------------------------------------------------------------------------
# Per-second delivery: bytes and bits spread over each download
# --------------------------------------------------------------------------

def _spread_duration() -> Column:
    return F.greatest(F.coalesce(F.col("download_seconds").cast("bigint"), F.lit(1)), F.lit(1))


def _byte_share() -> Column:
    return F.expr("coalesce(sent_bytes, 0) div greatest(coalesce(cast(download_seconds as bigint), 1), 1)")


def _bit_numerator(compat: bool) -> Column:
    content = F.coalesce(F.col("content_bytes"), F.lit(0))
    if compat:
        return F.when(_spread_duration() > 1, content * 8).otherwise(content)
    return content * 8


#: Seconds listed by one row on the way to a series, so that no row holds an array of a long download's seconds.
PIECE_SECONDS = 3600


def _amount_runs(logs: DataFrame, length, slide, time_col: str, amount: Column) -> DataFrame:
    """Runs of seconds with a constant amount: ``_ws`` (window start), ``first, last, amount``.

    A record with duration ``d`` covers the seconds ``utc - d + 1 .. utc``: it
    adds its amount at the first second and takes it back after the last one.
    These changes are summed per pane and second, fanned out to windows, and
    added up in the order of seconds. A download costs two rows, whatever its
    duration; no window gathers more rows than it has seconds with a change.
    """
    length_us, slide_us = window_spec(length, slide)
    rows = logs.where(F.col("utc").isNotNull() & F.col(time_col).isNotNull()).select(
        pane_start(F.col(time_col), pane_size(length_us, slide_us)).alias("_pane"),
        (F.col("utc") - _spread_duration() + 1).alias("_from"),
        (F.col("utc") + 1).alias("_to"),
        amount.alias("_amount"),
    )
    start = F.struct(F.col("_from").alias("second"), F.col("_amount").alias("delta"), F.lit(1).alias("cover"))
    stop = F.struct(F.col("_to").alias("second"), (-F.col("_amount")).alias("delta"), F.lit(-1).alias("cover"))
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in (("delta", _kind(rows)), ("cover", "long"))]
    panes = rows.select("_pane", F.inline(F.array(start, stop))).groupBy("_pane", "second").agg(*sums)
    fanned = panes.withColumn("_ws", F.explode(windows_of_pane(F.col("_pane"), length_us, slide_us)))
    changes = fanned.groupBy("_ws", "second").agg(*sums)
    by_second = Window.partitionBy("_ws").orderBy("second")
    so_far = by_second.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "_ws",
        F.col("second").alias("first"),
        (F.lead("second").over(by_second) - 1).alias("last"),
        F.sum("delta").over(so_far).alias("amount"),
        F.sum("cover").over(so_far).alias("_cover"),
    ).where("_cover > 0").drop("_cover")


def _kind(rows: DataFrame) -> str:
    return rows.schema["_amount"].dataType.simpleString()


def _series(runs: DataFrame, length, name: str, kind: str, run_seconds: int | None) -> DataFrame:
    length_us, _ = window_spec(length)
    last = F.col("last") if run_seconds is None else F.least("last", F.col("first") + run_seconds - 1)
    pieces = runs.withColumn("last", last).withColumn("piece", F.explode(F.sequence("first", "last", F.lit(PIECE_SECONDS))))
    end = F.least("last", F.col("piece") + PIECE_SECONDS - 1)
    out = pieces.select("_ws", F.explode(F.sequence("piece", end)).alias("epoch_second"), F.col("amount").cast(kind).alias(name))
    return with_window_columns(out, "_ws", length_us).select("window_start", "window_end", "epoch_second", name)


def bytes_per_second(
    logs: DataFrame, length="60 seconds", slide="20 seconds", time_col="event_time", run_seconds: int | None = None
) -> DataFrame:
    """Bytes per second, each download spread over its duration.

    Each of a record's ``d`` seconds gets ``sent_bytes div d``, so up to
    ``d - 1`` bytes per record are lost to rounding. Seconds stay in the
    windows of their record's time. With ``run_seconds``, only so many
    seconds are listed of each run with the same amount: the busiest ``k``
    seconds are among the first ``k`` of their run, however long it is.
    """
    runs = _amount_runs(logs, length, slide, time_col, _byte_share())
    return _series(runs, length, "bytes", "bigint", run_seconds)


def bits_per_second(
    logs: DataFrame,
    length="120 seconds",
    slide="20 seconds",
    time_col="event_time",
    compat: bool = False,
    run_seconds: int | None = None,
) -> DataFrame:
    """Content bits per second, ``content_bytes * 8 / d`` to each second.

    Shares are decimals with 15 places, so what a record adds is taken back
    exactly. ``compat=True`` adds bytes, not bits, for downloads of one second
    or less, for comparison with legacy reports. ``run_seconds`` is as in
    :func:`bytes_per_second`.
    """
    share = (_bit_numerator(compat).cast("decimal(23,0)") / _spread_duration().cast("decimal(20,0)")).cast("decimal(38,15)")
    runs = _amount_runs(logs, length, slide, time_col, share)
    return _series(runs, length, "bits", "double", run_seconds)


def top_seconds(series: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` largest seconds per window by ``measure``, ties by earlier second."""
    w = Window.partitionBy("window_start").orderBy(F.desc(measure), F.asc("epoch_second"))
    return series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def peak_byte_seconds(series: DataFrame, k: int = 10) -> DataFrame:
    return top_seconds(series, "bytes", k).select(
        "window_start", "window_end", "epoch_second", "bytes", "rank"
    )


def peak_bandwidth_seconds(series: DataFrame, k: int = 10) -> DataFrame:
    return top_seconds(series, "bits", k).select(
        "window_start", "window_end", "epoch_second", "bits",
        (F.col("bits") / F.lit(GIB)).alias("gibps"), "rank",
    )
