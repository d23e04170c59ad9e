"""Enrichment of typed edge records: calendar, request classes, devices,
media, identity, HTTP fields and delivery topology.

Every function adds columns with built-in expressions only, so enrichment is
shuffle-free, codegen-friendly and runs unchanged on streams. Rule lists are
parameters with the defaults of :mod:`edgelytics.functions.rules`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelytics.functions import rules as R

# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------

LOGGED_PARTS = r"^\[(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})"


def _pad(x: Column, width: int) -> Column:
    return F.lpad(x.cast("string"), width, "0")


def add_calendar(logs: DataFrame) -> DataFrame:
    """Calendar parts of ``log_time`` in UTC, and as logged in ``date_text``.

    The UTC parts are zero-padded strings worked out from epoch seconds, so
    they do not depend on the session time zone. The logged parts ignore the
    offset: year as text, the month name as written, and the rest as ints.
    All are NULL without a ``log_time``.
    """
    secs = F.unix_seconds(F.col("log_time"))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    of_day = F.pmod(secs, F.lit(86400))
    ok = F.col("log_time").isNotNull()

    def logged(i: int) -> Column:
        return F.when(ok, F.regexp_extract(F.col("date_text"), LOGGED_PARTS, i))

    return logs.withColumns(
        {
            "year": _pad(F.year(day), 4),
            "month": _pad(F.month(day), 2),
            "day": _pad(F.dayofmonth(day), 2),
            "hour": _pad(F.floor(of_day / 3600), 2),
            "minute": _pad(F.floor(F.pmod(of_day, F.lit(3600)) / 60), 2),
            "second": _pad(F.pmod(of_day, F.lit(60)), 2),
            "logged_year": logged(3),
            "logged_month": logged(2),
            "logged_day": logged(1).try_cast("int"),
            "logged_hour": logged(4).try_cast("int"),
            "logged_minute": logged(5).try_cast("int"),
            "logged_second": logged(6).try_cast("int"),
        }
    )


# --------------------------------------------------------------------------
# Request classes by path and server
# --------------------------------------------------------------------------

def _frag(text: Column, what: str) -> Column:
    return text.contains(f"Fragments({what}") | text.contains(f"FragmentInfo({what}")


def _frag_lower(text: Column, what: str) -> Column:
    return text.contains(f"fragments({what}") | text.contains(f"fragmentinfo({what}")


def protocol_of(request: Column) -> Column:
    return F.when(request.contains("/ss/"), "SS").when(request.contains("/hls/"), "HLS")


def service_of(target_server: Column, compat: bool = False) -> Column:
    linear = target_server.contains("linear")
    if compat:
        return F.when(linear, "Linear").when(target_server.isNotNull(), "Vod")
    return F.when(linear, "Linear").when(target_server.contains("vod"), "Vod")


def classify_requests(logs: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``protocol``, ``service`` and ``request_class``.

    ``request_class`` tests the lower-cased request, first match wins.
    ``compat=True`` gives legacy-compatible classes: every server that
    is not linear is on-demand, and ``BAD_REQUEST`` never matches.
    """
    req = F.lower(F.col("request"))
    protocol = protocol_of(F.col("request"))
    service = service_of(F.col("target_server"), compat)
    prefix = F.coalesce(F.upper(service), F.lit("UNKNOWN"))
    chunk = (
        F.when(_frag_lower(req, "audio"), "AUDIO_CHUNK")
        .when(req.contains(".ts") | _frag_lower(req, "video"), "VIDEO_CHUNK")
        .when(
            req.contains(".isml") | req.contains("isml/manifest") | req.contains("ism/manifest"),
            "MANIFEST_CHUNK",
        )
        .when(_frag_lower(req, "textstream"), "TEXT_CHUNK")
    )
    hls_known = (protocol == "HLS") & service.isNotNull()
    bad_request = F.lit(False) if compat else req.contains("bad_request")
    request_class = (
        F.when(F.col("request").isNull(), F.lit(None).cast("string"))
        .when(req.contains("hls-lin-test"), "TEST_REQUEST")
        .when(req.contains("genres"), "GENRE_SERVICE_REQUEST")
        .when(req.contains("crossdomain.xml"), "CROSS_DOMAIN_XML")
        .when(req.contains("clientaccesspolicy.xml"), "CLIENT_ACCESS_POLICY")
        .when(bad_request, "BAD_REQUEST")
        .when(
            _frag_lower(req, "301_eng") | _frag_lower(req, "302_eng"),
            F.when((service == "Linear") & (protocol == "SS"), "LINEAR_SS_AUDIO_CHUNK_ENG").otherwise(
                "CDN_UNKNOWN"
            ),
        )
        .when(
            req.contains(".m3u8"),
            F.when(hls_known, F.concat(F.upper(service), F.lit("_HLS_MANIFEST"))).otherwise(
                "UNKNOWN_HLS_MANIFEST"
            ),
        )
        .when(
            req.contains(".key"),
            F.when(hls_known, F.concat(F.upper(service), F.lit("_HLS_KEY"))).otherwise("UNKNOWN_HLS_KEY"),
        )
        .when(
            protocol.isNotNull(),
            F.when(chunk.isNotNull(), F.concat_ws("_", prefix, protocol, chunk)).otherwise("CDN_UNKNOWN"),
        )
        .otherwise("CDN_UNKNOWN")
    )
    return logs.withColumns(
        {"protocol": protocol, "service": service, "request_class": request_class}
    )


# --------------------------------------------------------------------------
# Request classes by asset path
# --------------------------------------------------------------------------

def classify_requests_by_asset(logs: DataFrame) -> DataFrame:
    """Add ``stream_kind`` and ``asset_request_class`` (case-sensitive tests).

    The asset folder ``.com/Assets`` marks on-demand content; everything else
    is linear.
    """
    req = F.col("request")
    target = F.col("target_server")
    stream_kind = F.when(target.contains("linear"), "lin").when(target.contains("video"), "video")
    s = F.when(req.contains(".com/Assets"), "VOD").otherwise("LINEAR")

    def named(suffix: str) -> Column:
        return F.concat(s, F.lit(suffix))

    cls = (
        F.when(req.isNull(), F.lit(None).cast("string"))
        .when(req.contains("hls-lin-test"), "TEST_REQUEST")
        .when(
            req.contains(".ts"),
            F.when((s == "LINEAR") & F.substr(req, F.lit(2)).contains("hls"), "LINEAR_HLS_VIDEO_CHUNK").otherwise(
                "VOD_HLS_VIDEO_CHUNK"
            ),
        )
        .when(_frag(req, "video"), named("_SS_VIDEO_CHUNK"))
        .when(_frag(req, "textstream"), named("_SS_TEXT_CHUNK"))
        .when(req.rlike("isml?/[Mm]anifest"), named("_SS_MANIFEST_CHUNK"))
        .when(_frag(req, "audio"), named("_SS_AUDIO_CHUNK"))
        .when(
            _frag(req, "301_eng") | _frag(req, "302_eng"),
            F.when(req.contains("ss-rsn"), "LINEAR_SS_AUDIO_CHUNK_ENG").otherwise("CDN_UNKNOWN"),
        )
        .when(req.contains(".m3u8"), named("_HLS_MANIFEST"))
        .when(req.contains(".key"), named("_HLS_KEY"))
        .when(req.contains("BAD_REQUEST"), "BAD_REQUEST")
        .when(req.contains("clientaccesspolicy.xml"), "CLIENT_ACCESS_POLICY")
        .when(req.contains("crossdomain.xml"), "CROSS_DOMAIN_XML")
        .when(req.contains("genres"), "GENRE_SERVICE_REQUEST")
        .otherwise("CDN_UNKNOWN")
    )
    return logs.withColumns({"stream_kind": stream_kind, "asset_request_class": cls})


# --------------------------------------------------------------------------
# Devices
# --------------------------------------------------------------------------

def classify_devices(
    logs: DataFrame,
    basic: Sequence[tuple[str, str]] = R.BASIC_DEVICE_RULES,
    extended: Sequence[tuple[str, str]] = R.EXTENDED_DEVICE_RULES,
) -> DataFrame:
    """Add ``device`` (basic families) and ``device_extended``.

    Both test the lower-cased agent; a missing agent takes the default.
    """
    agent = F.lower(F.col("user_agent"))
    return logs.withColumns(
        {
            "device": F.when(agent.isNull(), F.lit(R.BASIC_DEVICE_DEFAULT)).otherwise(
                R.first_match(agent, basic, R.BASIC_DEVICE_DEFAULT)
            ),
            "device_extended": F.when(agent.isNull(), F.lit(R.EXTENDED_DEVICE_DEFAULT)).otherwise(
                R.first_match(agent, extended, R.EXTENDED_DEVICE_DEFAULT)
            ),
        }
    )


# --------------------------------------------------------------------------
# Media attributes
# --------------------------------------------------------------------------

CHUNK_NAME = r"\d{8}T\d{6}-\d(\d)-(\d{6})"


def _remove_first(text: Column, piece: str) -> Column:
    pos = F.instr(text, piece)
    return F.when(
        pos > 0,
        F.concat(F.substr(text, F.lit(1), pos - 1), F.substr(text, pos + F.lit(len(piece)))),
    ).otherwise(text)


def add_media_attributes(
    logs: DataFrame, ladder: Sequence[tuple[int, int]] = R.HLS_BITRATE_LADDER
) -> DataFrame:
    """Add ``asset``, ``bitrate``, ``abr_level`` and ``chunk_sequence``.

    An HLS chunk's bitrate comes from its size on the ladder; a Smooth
    Streaming request states it in ``QualityLevels(...)``.
    """
    req = F.col("request")
    asset = F.get(F.split(_remove_first(req, ".isml"), "/"), 5)
    size = F.col("content_bytes")
    rung = None
    for low, rate in ladder:
        cond = size >= low
        rung = F.when(cond, F.lit(rate)) if rung is None else rung.when(cond, F.lit(rate))
    quality = F.regexp_extract(req, r"QualityLevels\(([^)]*)\)", 1)
    stated = F.when(
        req.contains("QualityLevels(") & quality.rlike(r"^-?[0-9]+\z"), quality.try_cast("bigint")
    )
    bitrate = (
        F.when(req.isNull(), F.lit(0).cast("bigint"))
        .when(F.substr(req, F.lit(2)).contains(".ts"), rung.cast("bigint"))
        .otherwise(stated)
    )
    has_chunk = req.rlike(CHUNK_NAME)
    return logs.withColumns(
        {
            "asset": asset,
            "bitrate": bitrate,
            "abr_level": F.when(has_chunk, F.regexp_extract(req, CHUNK_NAME, 1)),
            "chunk_sequence": F.when(has_chunk, F.regexp_extract(req, CHUNK_NAME, 2)),
        }
    )


# --------------------------------------------------------------------------
# Identity
# --------------------------------------------------------------------------

def _after(text: Column, marker: str, skip: int, stops: str) -> Column:
    """Text after ``marker`` plus ``skip`` characters, up to a stop character."""
    pos = F.instr(text, marker)
    rest = F.substr(text, pos + F.lit(len(marker) + skip))
    value = F.regexp_extract(rest, f"^([^{stops}]*)", 1)
    return F.when((pos > 0) & (value != ""), value)


def add_request_identity(logs: DataFrame, token: str = "cookie") -> DataFrame:
    """Add ``session_tail``, ``session_id``, ``user_guid`` and ``request_id``.

    The session comes from the request's ``SessionID=`` (or ``sessionId=``)
    parameter; the customer and request ids from the ``token`` column with
    its quotes removed. Every identifier ends at ``&`` or the end of text.
    """
    req = F.col("request")

    def tail(marker: str) -> Column:
        return F.get(F.split(req, marker), 1)

    session_tail = F.when(req.contains("SessionID="), tail("SessionID=")).when(
        req.contains("sessionId="), tail("sessionId=")
    )
    session_tail = F.when(session_tail != "", session_tail)
    session_id = F.get(F.split(session_tail, "&"), 0)
    tok = F.replace(F.col(token), F.lit('"'), F.lit(""))
    user_guid = (
        F.when(tok.contains("RequestID"), _after(tok, "customer_guid", 1, "A&"))
        .when(tok.contains("customerGuid"), _after(tok, "customerGuid", 1, "&"))
        .when(tok.contains("CustomerGUID"), _after(tok, "CustomerGUID", 1, "&"))
        .when(tok.contains("customer_guid="), _after(tok, "customer_guid=", 0, "&"))
    )
    return logs.withColumns(
        {
            "session_tail": session_tail,
            "session_id": F.when(session_id != "", session_id),
            "user_guid": user_guid,
            "request_id": _after(tok, "RequestID", 1, "&"),
        }
    )


# --------------------------------------------------------------------------
# HTTP fields
# --------------------------------------------------------------------------

def host_of(uri: Column) -> Column:
    return F.get(F.split(uri, "/"), 2)


def add_http_fields(logs: DataFrame) -> DataFrame:
    """Add ``host``, ``http_version``, ``agent_text``, ``referrer_text``, ``cookie_text``."""
    return logs.withColumns(
        {
            "host": host_of(F.col("uri")),
            "http_version": F.get(F.split(F.col("request"), "HTTP/"), 1),
            "agent_text": F.get(F.split(F.col("user_agent"), '"'), 1),
            "referrer_text": F.replace(F.col("referrer"), F.lit('"'), F.lit("")),
            "cookie_text": F.replace(F.col("cookie"), F.lit('"'), F.lit("")),
        }
    )


# --------------------------------------------------------------------------
# Delivery topology
# --------------------------------------------------------------------------

def add_delivery_topology(
    logs: DataFrame, ranges: Sequence[tuple[int, int, str, str]] = R.SITE_RANGES, edge_marker: str = "de-gen"
) -> DataFrame:
    """Add ``tier``, ``site`` and ``drm_class``.

    ``n`` is the first run of digits in the host. The site applies to linear
    hosts (``hls-lin``, ``ss-lin``); the protection class to linear servers
    or Smooth Streaming requests.
    """
    from edgelytics.operators.traffic import tier_of

    host = host_of(F.col("uri"))
    digits = F.regexp_extract(host, r"([0-9]+)", 1)
    n = F.when(digits != "", digits.try_cast("bigint"))
    site = None
    protection = None
    for low, high, name, prot in ranges:
        cond = n.between(low, high)
        site = F.when(cond, F.lit(name)) if site is None else site.when(cond, F.lit(name))
        protection = F.when(cond, F.lit(prot)) if protection is None else protection.when(cond, F.lit(prot))
    req = F.col("request")
    linear_host = host.contains("hls-lin") | host.contains("ss-lin")
    gated = F.col("target_server").contains("linear") | req.contains("ss")
    drm = F.when(
        F.coalesce(gated, F.lit(False)) & protection.isNotNull(),
        F.when(req.contains("hls"), F.concat(protection, F.lit(" HLS")))
        .when(req.contains("ss"), F.concat(protection, F.lit(" SS")))
        .otherwise("Unknown"),
    )
    return logs.withColumns(
        {
            "tier": tier_of(F.col("node"), edge_marker),
            "site": F.when(F.coalesce(linear_host, F.lit(False)), site),
            "drm_class": drm,
        }
    )


def enrich_edge_logs(logs: DataFrame) -> DataFrame:
    """Every enrichment at once: the stored, enriched edge table."""
    return (
        logs.transform(add_calendar)
        .transform(classify_requests)
        .transform(classify_requests_by_asset)
        .transform(classify_devices)
        .transform(add_media_attributes)
        .transform(add_request_identity)
        .transform(add_http_fields)
        .transform(add_delivery_topology)
    )
