"""Ordered rule lists for classifying CDN requests and device alerts.

Every list is ``(needle, label)`` pairs tested in order; the first needle
found wins. They are defaults: the operators take a list as a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device families from the lower-cased user agent: the basic list.
BASIC_DEVICE_RULES = [
    ("ipad", "iPad"),
    ("roku", "Roku"),
    ("ipod", "iPod"),
    ("iphone", "iPhone"),
    ("ios_other", "ios_other"),
    ("android", "Android"),
    ("online_video_portal", "OVP"),
    ("samsung smart tv", "Samsung Smart tv"),
]
BASIC_DEVICE_DEFAULT = "Others"

# Device families from the lower-cased user agent: the extended list. A
# needle given alone is its own label.
EXTENDED_DEVICE_RULES = [
    ("ipad", "ipad"),
    ("roku", "roku"),
    ("ipod", "ipod"),
    ("iphone", "iphone"),
    ("ios_other", "ios_other"),
    ("android", "android"),
    ("online_video_portal", "online_video_portal"),
    ("twctv", "twctv"),
    ("xbox", "xbox"),
    ("samsung smart tv", "samsung smart tv"),
    ("samsunghas-agent", "samsung smart tv"),
    ("applecoremedia", "ios_other"),
    ("twcdeportes", "twcdeportes"),
    ("twcsportsnet", "twcsportsnet"),
    ("other", "other"),
    ("ruby", "ruby"),
    ("ios_rsn_espanol", "ios_rsn_espanol"),
    ("ios_rsn_english", "ios_rsn_english"),
    ("nativehost", "xbox"),
    ("mozilla", "online_video_portal"),
    ("htc streaming player", "android"),
]
EXTENDED_DEVICE_DEFAULT = "UNKNOWN"

# Equipment type of a device alert, from substrings of its payload text.
TRAP_DEVICE_RULES = [
    ("AVP2000", "encoder"),
    ("AVP4000", "encoder"),
    ("C2", "encoder"),
    ("Electra 8240", "encoder"),
    ("Muse", "encoder"),
    ("SPR1100", "encoder"),
    ("D9854", "ird"),
    ("Proview 7134", "ird"),
    ("Sentry", "probe"),
    ("iVMS", "probe"),
    ("DCM9900", "dcm"),
    ("DCM9902", "dcm"),
]
TRAP_DEVICE_DEFAULT = "unknown"

# Bitrate rung of an HLS chunk by its content size: (minimum bytes, bitrate).
HLS_BITRATE_LADDER = [
    (2_200_000, 3_400_000),
    (1_600_000, 2_400_000),
    (900_000, 1_400_000),
    (700_000, 900_000),
    (0, 600_000),
]

# Delivery sites and protection by the number in a host name: (low, high,
# site, protection), bounds inclusive.
SITE_RANGES = [
    (1, 40, "Peakview", "Non-DRM"),
    (101, 140, "Peakview", "DRM"),
    (201, 240, "Charlotte", "Non-DRM"),
    (301, 340, "Charlotte", "DRM"),
]


def first_match(
    text: Column, rules: Sequence[tuple[str, str]], default: str | None
) -> Column:
    """Label of the first rule whose needle ``text`` contains, else ``default``."""
    expr = None
    for needle, label in rules:
        cond = text.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def rules_sql(text: str, rules: Sequence[tuple[str, str]], default: str | None) -> str:
    """The same rule list as a SQL ``CASE`` expression."""
    def quote(s: str | None) -> str:
        return "NULL" if s is None else "'" + s.replace("'", "''") + "'"

    arms = " ".join(f"WHEN contains({text}, {quote(n)}) THEN {quote(lbl)}" for n, lbl in rules)
    return f"CASE {arms} ELSE {quote(default)} END"
