"""XML log-index feeds: one row per ``entry`` element.

Feeds arrive either as XML files or as a table with the document in a
string column. Both readers give ``id``, ``edge`` and ``log_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Every entry element at any depth; its direct id child's text.
ENTRY_ID_XPATH = "//*[local-name()='entry']/*[local-name()='id']/text()"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space, newlines included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_entry_id(entries: DataFrame, id_col: str = "id") -> DataFrame:
    """Split ``urn:EDGE:LOGNAME`` ids; ids with fewer than three parts are skipped."""
    parts = F.split(F.col(id_col), ":")
    return (
        entries.where(F.col(id_col).isNotNull() & (F.size(parts) >= 3))
        .withColumns({"edge": F.get(parts, 1), "log_name": F.get(parts, 2)})
    )


def well_formed(xml: Column) -> Column:
    """Whether a text is an XML document that can be read to its end."""
    read = F.from_xml(xml, "_malformed string", {"columnNameOfCorruptRecord": "_malformed"})
    return xml.isNotNull() & read["_malformed"].isNull()


def feed_entries(feeds: DataFrame, xml_col: str = "xml", keep: tuple[str, ...] = ("feed_url",)) -> DataFrame:
    """Entries of the XML documents held in a string column.

    ``xpath`` evaluates inside the JVM per document, so feeds are processed
    in parallel with no per-entry Python. Malformed documents give no rows;
    :func:`well_formed` finds them.
    """
    # A comment would split the text around it into two nodes.
    plain = F.regexp_replace(F.col(xml_col), r"(?s)<!--.*?-->", "")
    ids = F.when(well_formed(F.col(xml_col)), F.xpath(plain, F.lit(ENTRY_ID_XPATH)))
    exploded = feeds.select(*keep, F.explode(ids).alias("_id"))
    return split_entry_id(exploded.select(*keep, strip_space(F.col("_id")).alias("id"))).select(
        *keep, "id", "edge", "log_name"
    )


def read_feed_entries(spark: SparkSession, path: str) -> DataFrame:
    """Entries of XML feed files, read with Spark's XML source by row tag.

    The source finds ``entry`` elements at any depth and trims text.
    """
    entries = (
        spark.read.option("rowTag", "entry")
        .schema("id string")
        .xml(path)
        .withColumn("feed_file", F.input_file_name())
    )
    entries = entries.withColumn("id", strip_space(F.col("id")))
    return split_entry_id(entries).select("feed_file", "id", "edge", "log_name")
