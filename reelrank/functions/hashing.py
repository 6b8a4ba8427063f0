"""Repeatable hash keys for sampling and random draws.

``h(s)`` is the lowercase hex MD5 of the UTF-8 string ``'<seed>:' || s``.  Being a pure function
of the key, it gives the same sample on any partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296


def _as_str(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    if isinstance(part, str):
        return F.col(part).cast("string")
    return F.lit(str(part))


def seeded_hash(*parts, seed: int = DEFAULT_SEED) -> Column:
    """``md5('<seed>:' || p1 || ':' || p2 ...)``; string parts name columns."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(_as_str(part))
    return F.md5(F.concat(*pieces))


def hash_prefix_value(h: Column) -> Column:
    """The first 8 hex digits of a hash read as an unsigned 32-bit number."""
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def bernoulli_keep(h: Column, fraction: float) -> Column:
    """True when the hash falls in the lowest ``fraction`` of the 32-bit range."""
    return hash_prefix_value(h) < F.lit(float(fraction) * TWO_POW_32)
