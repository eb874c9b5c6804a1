"""Seeded pseudo-random draws that depend on a key and a seed only.

A draw computed from the row itself, rather than from ``rand()``, gives the same
answer under any partitioning or row order, and sends exact copies of a record to the
same side of a split. The draw is the first 32 bits of the MD5 of ``"<seed>:<key>"``;
MD5 is available with the same definition in every SQL engine, which keeps results
checkable outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_hash32(key, seed: int) -> Column:
    """Unsigned 32-bit integer from the MD5 of ``"<seed>:<key>"``, as a bigint."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_unit(key, seed: int) -> Column:
    """Uniform draw in [0, 1) from ``key`` and ``seed``."""
    return seeded_hash32(key, seed) / F.lit(TWO_POW_32)
