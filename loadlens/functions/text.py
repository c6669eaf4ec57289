"""String expressions. Positions count characters (code points) from 0."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def concat_strict(*parts) -> Column:
    """Concatenation that is NULL when any part is NULL (`concat`, not `concat_ws`)."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def is_upper(s: Column) -> Column:
    """True when `s` has at least one cased letter (upper or title case) and no
    lower-case letter; digits, spaces and punctuation do not count."""
    return s.rlike(r"[\p{Lu}\p{Lt}]") & ~s.rlike(r"\p{Ll}")


def char_at(s: Column, i: int) -> Column:
    """The character at position `i`, NULL when `s` is shorter."""
    return F.when(F.length(s) > i, F.substring(s, i + 1, 1))


def find(s: Column, needle: str) -> Column:
    """First position of `needle` in `s`, NULL when absent (what `str.index` finds)."""
    return (F.nullif(F.instr(s, needle), F.lit(0)) - 1).cast("int")


def replace_all(s: Column, old: str, new: str) -> Column:
    """Every literal, non-overlapping occurrence of `old` replaced by `new`."""
    if not old:
        raise ValueError("the text to replace must not be empty")
    return F.replace(s, F.lit(old), F.lit(new))


def count_occurrences(s: Column, old: str) -> Column:
    """How many non-overlapping occurrences of `old` a left-to-right replace removes."""
    if not old:
        raise ValueError("the text to count must not be empty")
    removed = F.length(s) - F.length(F.replace(s, F.lit(old), F.lit("")))
    return (removed / F.lit(len(old))).cast("int")


def is_palindrome(s: Column) -> Column:
    """`s` equals its own reverse after lower-casing; every other character counts. The two
    lower-case forms of the Greek sigma are one letter."""
    low = F.translate(F.lower(s), "ς", "σ")
    return low == F.reverse(low)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC); Spark has no built-in for it."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def squash_space(s: Column) -> Column:
    """White space (no-break space included) trimmed at both ends and inner runs made one
    space, then lower case by Unicode rules."""
    trimmed = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))
