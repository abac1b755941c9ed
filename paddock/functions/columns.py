"""Scalar column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends.

    ``trim`` alone only removes spaces, and car numbers arrive with tabs.
    """
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def ms_to_seconds(c) -> Column:
    """Integer milliseconds to fractional seconds, null stays null."""
    return col(c) / F.lit(1000.0)


def finite_or_null(c) -> Column:
    """NaN and infinities become null, so averages and ranks skip them."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def best_of(*cols) -> Column:
    """Row-wise minimum that skips nulls (``least`` ignores nulls)."""
    return F.least(*[col(c) for c in cols])


def slug(c) -> Column:
    """File-name form of an event name: spaces become underscores."""
    return F.regexp_replace(col(c), " ", "_")


def file_label(*cols) -> Column:
    """Join parts with '_' and keep only ASCII letters, digits, '_' and '-'."""
    return F.regexp_replace(F.concat_ws("_", *[col(c) for c in cols]), r"[^A-Za-z0-9_\-]", "")


def first_word(c) -> Column:
    """First white-space separated word, lower-cased, after trimming."""
    return F.lower(F.get(F.split(strip_ws(c), r"\s+"), 0))


def status_clean(c) -> Column:
    return F.lower(strip_ws(c))


def lap_text_ms(c) -> Column:
    """Parse 'm:ss.fff' lap text to milliseconds; text that does not parse is null."""
    c = col(c)
    pattern = r"^(\d+):(\d{1,2})\.(\d{1,3})$"
    ok = c.rlike(pattern)
    minutes = F.regexp_extract(c, pattern, 1).cast("long")
    seconds = F.regexp_extract(c, pattern, 2).cast("long")
    frac = F.rpad(F.regexp_extract(c, pattern, 3), 3, "0").cast("long")
    return F.when(ok, minutes * 60000 + seconds * 1000 + frac)


def similarity(a, b) -> Column:
    """1 - edit distance / longer length, on the strings as given."""
    a, b = col(a), col(b)
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(
        1.0 - F.levenshtein(a, b) / longest.cast("double"))


def stable_hash(seed: int, *cols) -> Column:
    """Seeded 64-bit hash of key columns; used for reproducible shuffles."""
    return F.xxhash64(F.lit(seed), *[col(c) for c in cols])
