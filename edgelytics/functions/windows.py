"""Sliding and tumbling time windows for batch aggregation.

A window of length ``L`` and slide ``S`` covers ``[start, start + L)`` with
``start`` a multiple of ``S`` in epoch time, which is what ``F.window`` does.
Spark's ``window`` copies every row into ``L / S`` windows before it
aggregates. For decomposable aggregates (count, sum, min, max) the batch
helpers here aggregate first into *panes* of ``gcd(L, S)`` and only then fan
each pane group out to the windows that contain it, so the fan-out works on
pre-aggregated groups rather than on raw rows.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(duration: str | int) -> int:
    """Microseconds in a duration such as ``"120 seconds"`` or ``"2 minutes"``.

    A bare number is taken as seconds.
    """
    if isinstance(duration, int):
        return duration * 1_000_000
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+)", duration.strip().lower())
    if not parts:
        return int(float(duration) * 1_000_000)
    for amount, unit in parts:
        unit = unit.rstrip("s")
        if unit not in _UNITS:
            raise ValueError(f"unknown duration unit in {duration!r}")
        total += int(amount) * _UNITS[unit]
    return total


def window_spec(length: str | int, slide: str | int | None = None) -> tuple[int, int]:
    """(length, slide) in microseconds; the slide defaults to the length."""
    length_us = duration_micros(length)
    slide_us = duration_micros(slide) if slide is not None else length_us
    if length_us <= 0 or slide_us <= 0:
        raise ValueError("window length and slide must be positive")
    if slide_us > length_us:
        raise ValueError("a window slide may not exceed its length")
    return length_us, slide_us


def pane_start(time_col: Column, pane_us: int) -> Column:
    """Start, in epoch microseconds, of the pane holding each timestamp."""
    us = F.unix_micros(time_col)
    return us - F.pmod(us, F.lit(pane_us))


def windows_of_pane(pane_us_col: Column, length_us: int, slide_us: int) -> Column:
    """Array of the window starts (epoch microseconds) whose window holds a pane.

    With ``g = gcd(L, S)`` a pane ``[p, p + g)`` lies wholly inside every window
    ``[w, w + L)`` with ``w`` a multiple of ``S`` and ``p + g - L <= w <= p``.
    """
    g = math.gcd(length_us, slide_us)
    newest = pane_us_col - F.pmod(pane_us_col, F.lit(slide_us))
    count = (length_us - g) // slide_us + 1
    # Window w = newest - i * S holds the pane while w >= p + g - L.
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: newest - i.cast("bigint") * F.lit(slide_us),
    )
    return F.filter(starts, lambda w: w >= pane_us_col + F.lit(g - length_us))


def with_window_columns(df: DataFrame, start_us: str, length_us: int) -> DataFrame:
    """Replace a microsecond window start with ``window_start, window_end`` timestamps."""
    return df.withColumns(
        {
            "window_start": F.timestamp_micros(F.col(start_us)),
            "window_end": F.timestamp_micros(F.col(start_us) + F.lit(length_us)),
        }
    ).drop(start_us)


def spark_window(time_col: str, length_us: int, slide_us: int) -> Column:
    """``F.window`` over a timestamp column, for streaming plans."""
    return F.window(
        F.col(time_col), f"{length_us} microseconds", f"{slide_us} microseconds"
    )
