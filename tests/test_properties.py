"""Properties checked against brute force on generated inputs."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgelytics.functions.fields import field_count, split_fields
from edgelytics.functions.windows import windows_of_pane


def java_split_count(line: str) -> int:
    """Fields of ``line.split("\\t")`` in Java: trailing empty fields dropped,
    but an empty line keeps its one empty field."""
    if line == "":
        return 1
    parts = line.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab\t -", max_size=12), min_size=1, max_size=20))
def test_field_counts_follow_java_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [(r.value, r.n, r.f) for r in df.select("value", field_count(F.col("value")).alias("n"),
                                                   split_fields(F.col("value")).alias("f")).collect()]
    for value, n, fields in got:
        assert n == java_split_count(value)
        if n > 0:
            assert fields == value.rstrip("\t").split("\t")


@settings(max_examples=25, deadline=None)
@given(
    st.integers(min_value=1, max_value=12),
    st.integers(min_value=1, max_value=12),
    st.integers(min_value=-50, max_value=200),
)
def test_pane_windows_match_brute_force(spark, slide, extra, pane_index):
    length = slide + extra
    g = math.gcd(length, slide)
    pane = pane_index * g
    want = sorted(
        (w for w in range(pane - length, pane + 1) if w % slide == 0 and w <= pane and pane + g <= w + length),
        reverse=True,
    )
    got = spark.range(1).select(
        windows_of_pane(F.lit(pane).cast("bigint"), length, slide).alias("w")
    ).first().w
    assert got == want
