"""Column expressions for whole texts that the document operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

WHITE = "\x20\t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
# Everything in ASCII that is neither a digit nor a lower-case letter.
NON_WORD_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take the fast built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def white_words(text: Column) -> Column:
    """Words between runs of ASCII white space; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_RUN), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NON_WORD_RUN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often the body uses it.

    The optimizer may paste a column's expression into every use, also into a
    lambda that runs per array element; a lambda variable can't be pasted.
    """
    return F.transform(F.array(value), body)[0]


def remainder(key: Column, parts: int) -> Column:
    """crc32 of the key's text modulo ``parts``: a split that stays the same on every run."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def hash_share(frame: DataFrame, column: str, most: int, total: int) -> DataFrame:
    """About ``most`` of ``total`` rows, picked by the hash of a column, so always the same ones."""
    if total <= most:
        return frame
    return frame.where(F.pmod(F.xxhash64(column), F.lit(1_000_003)) < int(1_000_003 * most / total))
