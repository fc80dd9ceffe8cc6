"""Seeded, reproducible random orders.

Every random draw is a hash order: ``md5(seed || ':' || key)`` as lower-case hex. It does not
depend on partitioning or on the engine, so a sample can be re-drawn and checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def seeded_hash(seed, *parts) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...``; plain values become literals, columns are cast to string."""
    pieces = [_part(seed)]
    for p in parts:
        pieces.extend([F.lit(":"), _part(p)])
    return F.md5(F.concat(*pieces))


def hex_int(hex_col: Column, digits: int = 8) -> Column:
    """Integer value of the first ``digits`` hex digits."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("bigint")
