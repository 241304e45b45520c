"""Strict RFC 4180 parsing of delivery files, with type and length validation.

Spark's built-in CSV functions are too permissive for a validating load: they accept stray quotes,
parse `1,5` as 15 and cannot distinguish an empty field (null) from `""` (empty string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from carehouse.model.spec import Field

# Matches one field and its trailing comma, anchored at the end of the previous match. The
# quantifiers are possessive, so matching takes linear time and constant stack for any field length.
FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'

# Required format for each non-string type.
VALUE_PATTERNS = {
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    IntegerType: r"\A-?[0-9]++\z",
    LongType: r"\A-?[0-9]++\z",
    DecimalType: r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes and stopping at the first malformed one."""
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN), 1)


def is_well_formed(record: Column, fields: Column) -> Column:
    """Check whether `split_fields` consumed the whole record."""
    return array_join(fields, ",") == record


def unquote(field: Column) -> Column:
    """Strip and unescape a field's quotes, returning null for an empty unquoted field."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def cast_sql(value: str, field: Field) -> str:
    """Build SQL that casts the string expression `value` to the field's type, or null if invalid.

    Decimals round half away from zero. Per-column expressions are built as SQL strings because
    building the equivalent `Column` objects for all tables takes thousands of Py4J calls.
    """
    if isinstance(field.type, StringType):
        return value
    pattern = VALUE_PATTERNS[type(field.type)]
    type_name = field.type.simpleString()
    return f"CASE WHEN {value} RLIKE r'{pattern}' THEN try_cast({value} AS {type_name}) END"


def is_invalid_sql(value: str, field: Field) -> str:
    """Build a SQL predicate that is true if `value` is too long for the field or fails to cast."""
    if field.max_length:
        return f"length({value}) > {field.max_length}"
    return f"isnotnull({value}) AND isnull({cast_sql(value, field)})"
