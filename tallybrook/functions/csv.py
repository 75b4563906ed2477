"""Parse and format CSV records with RFC 4180 quoting.

Spark's ``from_csv`` silently repairs unclosed quotes and cannot count a record's fields, and ``to_csv``
applies its own quoting rules. These expressions give exact control over both parsing and formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

# Possessive quantifiers prevent backtracking, so matching stays linear and long records cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by :func:`split_fields` and unescape its inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def format_csv_record(schema: StructType) -> Column:
    """Format the columns of ``schema`` as a CSV record, quoting fields only where necessary.

    Null is written as an empty field, so empty strings are quoted. A first field that starts with ``#`` is also
    quoted, so that the record is not parsed as a comment.
    """
    fields = []
    for position, column in enumerate(schema):
        text = F.col(column.name).cast("string")
        if not isinstance(column.dataType, NumericType):
            needs_quoting = (
                (text == "")
                | text.contains(",")
                | text.contains('"')
                | has_line_break(text)
            )
            if position == 0:
                needs_quoting |= text.startswith("#")
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(needs_quoting, quoted).otherwise(text)
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *fields)
