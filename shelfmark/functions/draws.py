"""Seeded draws that do not depend on partitioning.

Each value is a hash of the row's key, a seed and the column being drawn, so
the same seed gives the same rows however the data is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_long(key: Column, seed: int, name: str, low: int | Column, high: int | Column) -> Column:
    """A uniform integer in ``[low, high]``, both ends included."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    span = (high_c - low_c + 1).cast("long")
    h = F.xxhash64(key, F.lit(seed), F.lit(name))
    return low_c.cast("long") + F.pmod(h, span)


def uniform_choice(key: Column, seed: int, name: str, labels: list[str]) -> Column:
    """A uniform pick from ``labels``."""
    index = uniform_long(key, seed, name, 0, len(labels) - 1).cast("int")
    return F.get(F.array(*[F.lit(x) for x in labels]), index)


def uniform_wall_clock(key: Column, seed: int, name: str, start_text: str, days: int) -> Column:
    """A uniform midnight from ``start_text`` over ``days + 1`` days, both ends included."""
    offset = uniform_long(key, seed, name, 0, days)
    return F.lit(start_text).cast("timestamp_ntz") + F.make_dt_interval(offset)
