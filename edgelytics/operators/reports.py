"""Batch reports over enriched edge records, by hour, site, asset, customer
and device.

All measures are decomposable, so Spark aggregates each partition before the
shuffle and a hot key (one site, one asset, one customer) costs one partial
row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelytics.operators.traffic import MISS

HOUR_US = 3_600_000_000


def _sent() -> F.Column:
    return F.coalesce(F.col("sent_bytes"), F.lit(0))


def _efficiency(bytes_col: str = "bytes", miss_col: str = "miss_bytes") -> F.Column:
    return F.when(
        F.col(bytes_col) != 0,
        (F.col(bytes_col) - F.col(miss_col)).cast("double") / F.col(bytes_col),
    )


def hourly_site_traffic(topology: DataFrame) -> DataFrame:
    """Requests, bytes and cache efficiency per UTC hour, site and protection class."""
    us = F.unix_micros(F.col("event_time"))
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))
    out = (
        topology.where(F.col("event_time").isNotNull())
        .groupBy(hour.alias("hour"), "site", "drm_class")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(_sent()).alias("bytes"),
            F.sum(F.when(F.col("cache_status") == MISS, _sent()).otherwise(F.lit(0))).alias("miss_bytes"),
        )
    )
    return out.withColumn("efficiency", _efficiency())


def asset_bitrate_mix(media: DataFrame) -> DataFrame:
    """Requests and content bytes per asset and bitrate rung."""
    return media.groupBy("asset", "bitrate").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("content_bytes"), F.lit(0))).alias("content_bytes"),
    )


def sessions_per_user(identity: DataFrame) -> DataFrame:
    """Per customer: requests, distinct sessions, bytes, first and last time.

    The distinct count is taken in two exact stages, first per customer and
    session, then per customer, so that a customer with very many sessions
    is spread over tasks by session rather than gathered into one.
    """
    per_session = (
        identity.where(F.col("user_guid").isNotNull())
        .groupBy("user_guid", "session_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(_sent()).alias("bytes"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return per_session.groupBy("user_guid").agg(
        F.sum("requests").alias("requests"),
        F.count("session_id").alias("sessions"),
        F.sum("bytes").alias("bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def device_mix_by_service(devices: DataFrame) -> DataFrame:
    """Requests and bytes per service (NULL as ``Other``) and extended device family."""
    return devices.groupBy(
        F.coalesce(F.col("service"), F.lit("Other")).alias("service"), "device_extended"
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum(_sent()).alias("bytes"))
