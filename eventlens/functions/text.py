"""Splitting, trimming and decoding of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters through U+0020, which includes tabs but not non-breaking spaces.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def split_fields(line: Column, separator: str) -> Column:
    """Split on a single-character ``separator`` and drop trailing empty fields.

    Leading and consecutive separators produce empty fields. An empty line yields one empty field,
    and a line containing only separators yields an empty array.
    """
    pattern = separator if separator.isalnum() else f"\\{separator}"
    # The lookbehind limits matching to one attempt per run of separators, not one per character.
    stripped = F.regexp_replace(line, rf"(?<!{pattern}){pattern}++\z", "")
    return (
        F.when(~line.endswith(separator), F.split(line, pattern))
        .when(stripped != "", F.split(stripped, pattern))
        .otherwise(F.array().cast("array<string>"))
    )


def words(line: Column) -> Column:
    """Split a line on spaces, preserving case, punctuation and Unicode normalization form."""
    return split_fields(line, " ")


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_non_empty(text: Column) -> Column:
    """Check that ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")
