"""String expressions for names, paths and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.scalar import ColumnOrName, as_column

WORD_PATTERN = r"[\p{L}\p{N}]+"


def escape_regex(text: str) -> str:
    """Escape `text` so that it matches literally in a regular expression."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def split_token(text: ColumnOrName, steps: Sequence[tuple[str, int]]) -> Column:
    """Split on each literal separator in turn and take the token at its index, or null if out of range."""
    token = as_column(text)
    for separator, index in steps:
        extracted = F.substring_index(token, separator, index + 1)
        if index:
            is_present = F.substring_index(token, separator, index) != token
            extracted = F.when(is_present, F.substring_index(extracted, separator, -1))
        token = extracted
    return token


def extract_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match. No match gives null, not an empty string."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def first_char(text: ColumnOrName) -> Column:
    return F.substring(text, 1, 1)


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split text into lowercase words, preserving order. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(as_column(text), F.lit(""))), F.lit(pattern), 0
    )


def file_path(directory: ColumnOrName, name: ColumnOrName) -> Column:
    return F.concat(as_column(directory), F.lit("/"), as_column(name))


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)
