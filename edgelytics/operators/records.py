"""Device alerts (JSON lines), connection records (CSV lines), XML feed
audits and nested set-top-box events.

All parsing is built-in expressions: JSON through ``VARIANT``, CSV through
``split`` and higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgelytics.functions import rules as R

UNKNOWN = "Unknown"

# --------------------------------------------------------------------------
# Device alerts
# --------------------------------------------------------------------------


def _member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _is_object(doc: Column) -> Column:
    return F.schema_of_variant(doc).startswith("OBJECT")


def _string_member(doc: Column, name: str, default: str | None = None) -> Column:
    """A top-level member when it is a JSON string, else ``default``."""
    member = _member(doc, name)
    is_string = F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))
    value = F.variant_get(member, "$", "string")
    if default is None:
        return F.when(is_string, value)
    return F.when(is_string, value).otherwise(F.lit(default))


def unwrap_traps(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Every line with its unwrapped ``payload``, the parsed ``doc`` and a
    ``parsed`` flag.

    A line parses when it is a JSON object whose ``message`` is a string
    holding ``{`` and the text from there is a JSON object without repeated
    keys.
    """
    outer = F.try_parse_json(F.col("value"))
    is_obj = F.coalesce(_is_object(outer), F.lit(False))
    # The strict parser refuses repeated keys, which only the payload rules out.
    loose = F.from_json(F.col("value"), "message variant, _malformed string", {"columnNameOfCorruptRecord": "_malformed"})
    repeats = outer.isNull() & F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & loose["_malformed"].isNull()
    loose_message = F.when(
        F.schema_of_variant(loose["message"]) == "STRING", F.variant_get(loose["message"], "$", "string")
    )
    message = F.when(is_obj, _string_member(outer, "message")).when(repeats, loose_message)
    pos = F.instr(message, "{")
    payload = F.when(pos > 0, F.substr(message, pos))
    staged = lines.select(*keep, payload.alias("payload"))
    doc = F.try_parse_json(F.col("payload"))
    staged = staged.withColumn("doc", doc)
    return staged.withColumn(
        "parsed", F.coalesce(F.col("doc").isNotNull() & _is_object(F.col("doc")), F.lit(False))
    )


def parse_traps(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Alerts that parse (see :func:`unwrap_traps`), with ``market`` and
    ``device_name`` taken from their top-level string members, else
    ``Unknown``."""
    docs = unwrap_traps(lines, keep).where(F.col("parsed"))
    return docs.select(
        *keep,
        "payload",
        "doc",
        _string_member(F.col("doc"), "market", UNKNOWN).alias("market"),
        _string_member(F.col("doc"), "device_name", UNKNOWN).alias("device_name"),
    )


def classify_trap_devices(
    traps: DataFrame, rules: Sequence[tuple[str, str]] = R.TRAP_DEVICE_RULES
) -> DataFrame:
    """Equipment type from substrings of the whole payload text.

    The label replaces any ``device_type`` the alert carried.
    """
    return traps.withColumn(
        "device_type", R.first_match(F.col("payload"), rules, R.TRAP_DEVICE_DEFAULT)
    )


def trap_parse_counts(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Lines read, parsed and dropped, in one pass and one row."""
    flagged = unwrap_traps(lines, keep)
    return flagged.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("parsed")).alias("parsed")
    ).withColumn("dropped", F.col("lines") - F.col("parsed"))


# --------------------------------------------------------------------------
# Connection records
# --------------------------------------------------------------------------

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite_number(x: Column) -> Column:
    d = x.try_cast("double")
    return x.rlike(NUMBER) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))


def connection_field_count(lines: DataFrame) -> Column:
    return F.size(F.split(F.col("value"), ","))


def most_common_field_count(lines: DataFrame) -> int:
    """The table's most common number of comma-separated fields (a scalar)."""
    row = (
        lines.groupBy(connection_field_count(lines).alias("n"))
        .count()
        .orderBy(F.desc("count"), F.desc("n"))
        .first()
    )
    return int(row["n"]) if row else 0


def parse_connections(
    lines: DataFrame, expected: int | None = None, keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Split CSV records into categories, a numeric array and the label.

    Usable lines have ``expected`` fields (by default the table's most common
    count) and finite numbers in field 0 and fields 4 to the second-last.
    ``numeric`` is field 0 followed by fields 4 to the second-last.
    """
    if expected is None:
        expected = most_common_field_count(lines)
    f = F.split(F.col("value"), ",")
    staged = lines.select(*keep, F.col("value").alias("line"), f.alias("_f")).where(
        F.size(F.col("_f")) == expected
    )
    measures = F.concat(F.slice(F.col("_f"), 1, 1), F.slice(F.col("_f"), 5, expected - 5))
    usable = staged.where(F.forall(measures, _finite_number))
    return usable.select(
        *keep,
        "line",
        F.get(F.col("_f"), 1).alias("protocol"),
        F.get(F.col("_f"), 2).alias("service"),
        F.get(F.col("_f"), 3).alias("tcp_state"),
        F.transform(measures, lambda x: x.cast("double")).alias("numeric"),
        F.get(F.col("_f"), expected - 1).alias("label"),
    )


def unusable_connections(
    lines: DataFrame, expected: int, keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Lines that :func:`parse_connections` leaves out, with their field count."""
    f = F.split(F.col("value"), ",")
    measures = F.concat(F.slice(f, 1, 1), F.slice(f, 5, expected - 5))
    usable = (F.size(f) == expected) & F.forall(measures, _finite_number)
    return lines.where(~F.coalesce(usable, F.lit(False))).select(
        *keep, F.col("value").alias("line"), F.size(f).alias("field_count")
    )


def label_counts(connections: DataFrame) -> DataFrame:
    """Rows per label, largest first, ties by label."""
    return (
        connections.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("label"))
    )


# --------------------------------------------------------------------------
# Feed audit
# --------------------------------------------------------------------------


def occurs_after_first(text: Column, needle: str) -> Column:
    """``needle`` occurs in ``text`` at a position after its first character."""
    return F.substr(text, F.lit(2)).contains(needle)


def feed_edge_count(entries: DataFrame, kind: str = "httpaccess", stamp: str = "") -> DataFrame:
    """Distinct edges whose entries' log names hold ``kind`` and ``stamp`` after
    their first character; one row, 0 when none match."""
    matching = entries.where(
        occurs_after_first(F.col("log_name"), kind) & occurs_after_first(F.col("log_name"), stamp)
    )
    return matching.agg(F.count_distinct("edge").alias("edges"))


# --------------------------------------------------------------------------
# Nested set-top-box events
# --------------------------------------------------------------------------


def flatten_session_events(events: DataFrame) -> DataFrame:
    """Four plain columns; a NULL parent gives NULL children."""
    return events.select(
        "timestamp_received",
        F.col("command_data.event_type").alias("event_type"),
        F.col("session.customer_hash").alias("customer_hash"),
        F.col("session.ip_hash").alias("ip_hash"),
    )


def event_validity_counts(events: DataFrame) -> DataFrame:
    """``Valid`` and ``Invalid`` counts where there are any, plus ``Total`` always.

    An event is invalid when its session, its command or either hash is NULL.
    """
    invalid = (
        F.col("session").isNull()
        | F.col("command_data").isNull()
        | F.col("session.customer_hash").isNull()
        | F.col("session.ip_hash").isNull()
    )
    counted = events.agg(F.count(F.lit(1)).alias("total"), F.count_if(invalid).alias("invalid"))
    rows = F.array(
        F.struct(F.lit("Invalid").alias("validity"), F.col("invalid").alias("n")),
        F.struct(F.lit("Valid").alias("validity"), (F.col("total") - F.col("invalid")).alias("n")),
        F.struct(F.lit("Total").alias("validity"), F.col("total").alias("n")),
    )
    return counted.select(F.explode(rows).alias("row")).select("row.*").where("n > 0 or validity = 'Total'")


def events_per_customer(flat: DataFrame) -> DataFrame:
    """Events per customer hash; NULL hashes form one group."""
    return flat.groupBy("customer_hash").agg(F.count(F.lit(1)).alias("n"))
