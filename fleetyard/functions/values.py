"""Column expressions shared by the lake jobs: blank tests, stripping, fingerprints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by stripping: space, tab, line feed, carriage return,
# form feed and vertical tab.
STRIP_CHARS = " \t\n\r\f\x0b"

# Text values that count as blank besides NULL, compared exactly.
BLANK_SENTINELS = ["", "null"]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_blank(df: DataFrame, name: str) -> Column:
    """NULL, or for text columns exactly one of the blank sentinels."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.isNull() | c.isin(*BLANK_SENTINELS)
    return c.isNull()


def strip(c: Column) -> Column:
    """Remove leading and trailing ``STRIP_CHARS``; inner white space stays."""
    return F.btrim(c, F.lit(STRIP_CHARS))


# Leading or trailing run of Unicode white space (space separators, tabs, line breaks).
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break spaces included."""
    return F.regexp_replace(c, UNICODE_EDGE_SPACE, "")


def as_text(df: DataFrame, name: str) -> Column:
    """A value as fingerprint text: decimals at their scale, dates yyyy-MM-dd,
    timestamps ``yyyy-MM-dd HH:mm:ss`` with the fraction's trailing zeros dropped
    (the session timezone is UTC)."""
    return F.col(f"`{name}`").cast("string")


def row_hash(df: DataFrame, exclude: Iterable[str] = (), length_prefixed: bool = False) -> Column:
    """Lower-case hex MD5 over every column not in ``exclude``, in byte order of names.

    Each value becomes text, NULL becomes ``NULL``, leading and trailing spaces
    (U+0020 only) are removed, and values are joined with no separator, so
    ("ab", "c") and ("a", "bc") collide. ``length_prefixed`` writes each value's
    length before it, which removes such collisions (and NULL/"NULL" ones).
    """
    skip = set(exclude)
    names = sorted((n for n in df.columns if n not in skip), key=lambda s: s.encode("utf-8"))
    parts = []
    for n in names:
        text = F.trim(as_text(df, n))
        if length_prefixed:
            parts.append(F.when(text.isNull(), F.lit("-1:"))
                         .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
        else:
            parts.append(F.coalesce(text, F.lit("NULL")))
    if not parts:
        return F.md5(F.lit(""))
    return F.md5(F.concat(*parts))


def full_match(c: Column, pattern: str) -> Column:
    """``c`` matches ``pattern`` as a whole. A closing ``$`` is applied as end of
    input, so a value ending in a line break never matches."""
    if pattern.endswith("$"):
        pattern = pattern[:-1] + r"\z"
    return c.rlike(pattern)
