"""Line, word and character counts over text lines in a ``value`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def filter_lines(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle`` as a case-sensitive substring."""
    return lines.where(F.col("value").contains(needle))


def keyword_line_counts(lines: DataFrame, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """Lines (not occurrences) holding each needle, in one pass over the input.

    Every needle has a row, with 0 when no line holds it.
    """
    counts = lines.agg(
        *[F.count_if(F.col("value").contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    )
    pairs = [F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("lines")) for i, n in enumerate(needles)]
    return counts.select(F.explode(F.array(*pairs)).alias("_p")).select(
        "_p.needle", F.col("_p.lines").cast("bigint").alias("lines")
    )


def words(value_col: str = "value"):
    """Tokens of a line split on single spaces after trailing spaces are removed.

    Empty tokens count; an empty line gives one empty word and a line of only
    spaces none.
    """
    trimmed = F.rtrim(F.col(value_col), F.lit(" "))
    return F.when(
        (trimmed == "") & (F.col(value_col) != ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " "))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word; case and script are kept exactly."""
    return (
        lines.select(F.explode(words()).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def char_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every Unicode code point, spaces included.

    ``split`` on the empty pattern cuts a string into code points (a
    character outside the basic plane stays whole); an empty line adds none.
    """
    chars = F.split(F.col("value"), "")
    return (
        lines.where(F.col("value") != "")
        .select(F.explode(chars).alias("character"))
        .groupBy("character")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def windowed_word_counts(
    lines: DataFrame, length="10 seconds", slide=None, time_col="arrival_time"
) -> DataFrame:
    """Word counts per window of the line's time; counts are not cumulative."""
    from edgelytics.operators.traffic import Measure, windowed_aggregate

    exploded = lines.select(F.col(time_col), F.explode(words()).alias("word"))
    return windowed_aggregate(exploded, ["word"], [Measure("n", "count")], length, slide, time_col)
