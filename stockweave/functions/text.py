"""String expressions for keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

KEY_SEPARATOR = "__"

# Matches word separators in a lowercase column name.
NAME_SEPARATORS = "[^a-z0-9]+"


def surrogate_key(first_column: str, *other_columns: str) -> Column:
    """Concatenate the columns into a string key, returning null if any of them is null."""
    parts = [col(first_column).cast("string")]
    for name in other_columns:
        parts += [lit(KEY_SEPARATOR), col(name).cast("string")]
    return concat(*parts)


def is_not_blank(text: Column | str) -> Column:
    """Check whether ``text`` contains a non-space character; null for null input."""
    return trim(text) != ""


def trimmed_or_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def clean_name(raw_name: Column) -> Column:
    """Normalize a header field to a column name: ``" Store-ID "`` becomes ``store_id``."""
    return btrim(regexp_replace(lower(raw_name), NAME_SEPARATORS, "_"), lit("_"))


def safe_folder_name(text: Column) -> Column:
    """Return ``text`` if it is a plain uppercase ID, else a hash-suffixed name that avoids collisions on any file system."""
    hashed = concat_ws("-", lit("id"), substring(clean_name(text), 1, 32), md5(text))
    return when(text.rlike(r"\A[A-Z][A-Z0-9_-]{0,63}\z"), text).otherwise(hashed)
