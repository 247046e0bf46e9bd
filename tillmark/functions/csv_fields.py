"""Strict parsing and casting of single-line CSV records.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``4.1E+09``. Such records must be quarantined
with a rejection reason, so parsing uses regular expressions instead. All quantifiers are possessive,
which keeps matching linear on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# The only formats accepted for each type.
_TYPE_PATTERNS = {
    LongType(): r"-?[0-9]++",
    IntegerType(): r"-?[0-9]++",
    DoubleType(): r"-?[0-9]++(?:\.[0-9]++)?",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def strip_bom_and_cr(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    has_bom_or_cr = line.startswith("\ufeff") | line.endswith("\r")
    return when(has_bom_or_cr, regexp_replace(line, "\\A\ufeff|\r\\z", "")).otherwise(
        line
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if the format is invalid or the value is out of range."""
    if data_type == StringType():
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
