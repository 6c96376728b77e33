"""Column expressions for parsing raw CSV records into typed values.

``from_csv`` is unsuitable for these feeds: it requires one column order for all rows, cannot
distinguish a short record from empty fields, and parses numbers and dates too leniently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Strings that the source systems use to represent null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)'
_QUOTED_FIELD_PATTERN = _OPEN_QUOTED_FIELD_PATTERN + '"'
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"
_UNTERMINATED_RECORD_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
)

# Accepted format for each data type.
_INTEGER_PATTERN = r"[+-]?\d++(?:\.0)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d",
}


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters."""
    return line.rlike(r"\A[\x00-\x20]*+\z")


def can_continue_quotes(line: Column) -> Column:
    """Check whether a line is a valid continuation of a multiline quoted field.

    The field must either stay open or close just before a comma or the end of the line.
    """
    return line.rlike(r'\A[^"]*+(?:""[^"]*+)*+(?:",|"?\z)')


def ends_inside_quotes(record: Column) -> Column:
    """Check whether a record ends with an unterminated quoted field."""
    return record.contains('"') & record.rlike(_UNTERMINATED_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def is_present(text: Column) -> Column:
    """Check whether an unquoted field is neither empty nor a missing-value marker; null for null input."""
    return ~text.isin(*MISSING_MARKERS)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted field to ``data_type``, returning null if it is missing, malformed or out of range."""
    if isinstance(data_type, StringType):
        return when(is_present(text), text)
    has_valid_format = text.rlike(rf"\A *+{_TYPE_PATTERNS[type(data_type)]} *+\z")
    if isinstance(data_type, IntegralType):
        text = substring_index(text, ".", 1)
    return when(has_valid_format, text.try_cast(data_type))
