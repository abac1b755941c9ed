"""Bounded, reproducible samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1_000_000


def hash_share(df: DataFrame, rows: int, key: str = "doc_id") -> Column:
    """Condition that is true for about ``rows`` rows of ``df`` (all of them
    if it has no more), chosen by a hash of ``key``: the same rows each time,
    however the table is partitioned."""
    share = min(1.0, rows / max(df.count(), 1))
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(SLICES)) < int(share * SLICES) + 1


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key's decimal text, modulo ``parts``: the fixed split
    into rows to learn from and rows to test on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
