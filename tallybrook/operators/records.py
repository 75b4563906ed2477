"""Parse lines and messages into typed rows. All functions support batch and streaming DataFrames.

A record is one line of CSV whose fields map to a schema by position. Text is never trimmed, and an
empty field, quoted or not, is null. A record is unreadable if it is not valid UTF-8, contains a line
break, or has malformed quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType, StructType

from tallybrook.frames import Schema, strip_constraints, with_columns_evaluated_once
from tallybrook.functions.csv import has_line_break, split_fields, unquote
from tallybrook.functions.numbers import parse_value
from tallybrook.functions.text import try_decode_utf8
from tallybrook.operators.faults import flag_faults

# Faults that cause lenient decoding to drop the record.
SKIPPED_FAULTS = ("empty", "unreadable", "too_many_fields")

_TEXT_COL = "_text"
_FIELDS_COL = "_fields"


def check_csv(df: DataFrame, source_col: str, schema: Schema) -> DataFrame:
    """Parse the CSV text or bytes in ``source_col`` into typed columns and add a ``fault`` column.

    Faults in order of precedence: ``empty``, ``unreadable``, ``too_many_fields``, ``too_few_fields``,
    then ``bad_<column>`` for each column.
    """
    schema = strip_constraints(schema)
    structure_checks = {
        "empty": F.col(source_col).isNull() | (F.octet_length(source_col) == 0),
        "unreadable": F.col(_FIELDS_COL).isNull(),
        "too_many_fields": F.array_size(_FIELDS_COL) > len(schema),
        "too_few_fields": F.array_size(_FIELDS_COL) < len(schema),
    }
    value_checks = {
        f"bad_{field.name}": F.col(field.name).isNull()
        & _field_text(position).isNotNull()
        for position, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    }
    records = flag_faults(_with_fields(df, source_col), structure_checks)
    return flag_faults(
        with_columns_evaluated_once(records, _typed_fields(schema)), value_checks
    ).drop(_FIELDS_COL)


def decode_csv_leniently(df: DataFrame, source_col: str, schema: Schema) -> DataFrame:
    """Parse ``source_col`` into typed columns, with null for missing or invalid fields.

    Records that are empty, unreadable or have too many fields are dropped. Bad input never fails the query.
    """
    schema = strip_constraints(schema)
    records = _with_fields(df.where(F.octet_length(source_col) > 0), source_col)
    return (
        records.where(F.array_size(_FIELDS_COL) <= len(schema))
        .withColumns(_typed_fields(schema))
        .drop(_FIELDS_COL)
    )


def check_plain_fields(df: DataFrame, source_col: str, schema: Schema) -> DataFrame:
    """Parse and validate like :func:`check_csv`, but split on every comma.

    Quotes are ordinary characters and extra fields are ignored. Text may be empty, but numbers
    may not, and integers may not be padded with spaces.
    """
    schema = strip_constraints(schema)
    checks = {
        "unreadable": has_line_break(F.col(source_col)) | ~F.is_valid_utf8(source_col),
        "too_few_fields": F.array_size(_FIELDS_COL) < len(schema),
    }
    values = {}
    for position, field in enumerate(schema):
        text = F.get(_FIELDS_COL, position)
        if isinstance(field.dataType, IntegralType):
            text = F.when(~text.contains(" "), text)
        values[field.name] = parse_value(text, field.dataType)
        checks[f"bad_{field.name}"] = F.col(field.name).isNull()
    split_df = with_columns_evaluated_once(
        df, {_FIELDS_COL: F.split(source_col, ",", len(schema) + 1)}
    )
    return flag_faults(with_columns_evaluated_once(split_df, values), checks).drop(
        _FIELDS_COL
    )


def check_raw(df: DataFrame, source_col: str, schema: Schema) -> DataFrame:
    """Parse all of ``source_col`` as the single column of ``schema``, setting ``fault`` if the value is invalid."""
    field, *extra_fields = strip_constraints(schema)
    if extra_fields:
        raise ValueError(
            f"The raw format holds exactly one column, not {1 + len(extra_fields)}."
        )
    raw = F.col(source_col)
    value = (
        raw.cast("binary")
        if field.dataType == BinaryType()
        else parse_value(try_decode_utf8(raw), field.dataType)
    )
    is_invalid = F.col(field.name).isNull() & raw.isNotNull()
    return flag_faults(
        with_columns_evaluated_once(df, {field.name: value}),
        {f"bad_{field.name}": is_invalid},
    )


def drop_comment_lines(df: DataFrame, source_col: str) -> DataFrame:
    """Drop the rows whose record has ``#`` as its very first character."""
    record = F.col(source_col).cast("string")
    return df.where(record.isNull() | ~record.startswith("#"))


def _with_fields(df: DataFrame, source_col: str) -> DataFrame:
    text = F.col(_TEXT_COL)
    fields = F.when(~has_line_break(text), split_fields(text))
    return with_columns_evaluated_once(
        df.withColumn(_TEXT_COL, try_decode_utf8(F.col(source_col))),
        {_FIELDS_COL: fields},
    ).drop(_TEXT_COL)


def _field_text(position: int) -> Column:
    field = F.get(_FIELDS_COL, position)
    return F.when(~field.isin("", '""'), unquote(field))


def _typed_fields(schema: StructType) -> dict[str, Column]:
    return {
        field.name: parse_value(_field_text(position), field.dataType)
        for position, field in enumerate(schema)
    }
