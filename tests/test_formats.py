"""Test parsing and encoding with hand-written cases, Python reference implementations and round trips."""

from __future__ import annotations

import itertools
import math
import struct
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallybrook.functions.csv import split_fields, unquote
from tallybrook.functions.numbers import to_hundredths
from tallybrook.functions.text import words
from tallybrook.functions.times import (
    epoch_micros,
    epoch_millis,
    hour_start,
    to_utc_ntz,
)
from tallybrook.operators.faults import fail_on_fault
from tallybrook.operators.records import (
    check_csv,
    check_plain_fields,
    decode_csv_leniently,
    drop_comment_lines,
)
from tallybrook.plans.sensors import READING_SCHEMA
from tallybrook.session import temporary_settings
from tests.awkward import LONG_MAX
from tests.helpers import assert_rows, create_df

# The malformed records are synthetic test data.
RECORDS = {
    "s1,1,1.5": ("s1", 1, 1.5, None),
    '"s,""1""","2"," 2e1 "': ('s,"1"', 2, 20.0, None),
    " s1\\ , +3 ,.5": (" s1\\ ", 3, 0.5, None),
    ',"",': (None, None, None, None),
    "#c,1,2": ("#c", 1, 2.0, None),
    "s1,3.0,y": ("s1", None, None, "bad_ts"),
    f"s1,{LONG_MAX + 1},7.": ("s1", None, 7.0, "bad_ts"),
    "s1,1,nan": ("s1", 1, None, "bad_temperature"),
    "s1,1,1e999": ("s1", 1, None, "bad_temperature"),
    "s1,1, ": ("s1", 1, None, "bad_temperature"),
    "s1,1": ("s1", 1, None, "too_few_fields"),
}
SKIPPED_RECORDS = {
    "": "empty",
    "s1,1,2,": "too_many_fields",
    '"s1,1,2': "unreadable",
    '"s"1,1,2': "unreadable",
    "s1,1,2\r": "unreadable",
}


def create_single_column_df(spark, data_type, values):
    return create_df(spark, f"x {data_type}", [(value,) for value in values])


def reference_parse_csv(record: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in record:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        "a\tb ": ["a\tb"],
        None: None,
    }
    assert (
        dict(
            create_single_column_df(spark, "STRING", cases)
            .select("x", words(F.col("x")))
            .collect()
        )
        == cases
    )


def test_split_fields_matches_reference_parser_on_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    split_df = create_single_column_df(spark, "STRING", records).select(
        "x", F.transform(split_fields(F.col("x")), unquote)
    )
    assert dict(split_df.collect()) == {
        record: reference_parse_csv(record) for record in records
    }


def test_check_csv_reports_first_error_per_record(spark):
    validated_df = check_csv(
        create_single_column_df(spark, "STRING", RECORDS), "x", READING_SCHEMA
    )
    assert_rows(validated_df, [(text, *row) for text, row in RECORDS.items()])
    skipped_df = check_csv(
        create_single_column_df(spark, "STRING", SKIPPED_RECORDS), "x", READING_SCHEMA
    )
    assert_rows(skipped_df.select("x", "fault"), SKIPPED_RECORDS.items())


def test_lenient_decoding_keeps_parseable_fields(spark):
    messages_df = create_single_column_df(
        spark,
        "BINARY",
        [None, b"\xff,1,2", *map(str.encode, [*RECORDS, *SKIPPED_RECORDS])],
    )
    decoded_df = decode_csv_leniently(
        drop_comment_lines(messages_df, "x"), "x", READING_SCHEMA
    )
    assert_rows(
        decoded_df.drop("x"),
        [row[:3] for text, row in RECORDS.items() if not text.startswith("#")],
    )


def test_check_plain_fields_ignores_quoting_and_extra_fields(spark):
    cases = {
        '"a,1, 2 ,b"': ('"a', None),
        ",1,2": ("", None),
        "a, 1,2": ("a", "bad_ts"),
        "a,1,": ("a", "bad_temperature"),
    }
    validated_df = check_plain_fields(
        create_single_column_df(spark, "STRING", cases), "x", READING_SCHEMA
    )
    assert_rows(validated_df.select("id", "fault"), cases.values())


def test_fail_on_fault_raises_despite_column_pruning_and_downstream_filters(spark):
    strict_df = fail_on_fault(
        check_csv(
            create_single_column_df(spark, "STRING", ["a,1,2", "b,x,2"]),
            "x",
            READING_SCHEMA,
        )
    )
    with pytest.raises(PySparkException, match="bad_ts"):
        strict_df.where("id = 'a'").select("temperature").collect()


def test_to_hundredths_matches_decimal_half_up_rounding(spark):
    numbers = [
        sign * (base + step) / 1000
        for sign in (1, -1)
        for base in (0, 10**10)
        for step in range(3000)
    ]
    expected = [
        (n, int((Decimal(repr(n)) * 100).quantize(Decimal(1), ROUND_HALF_UP)))
        for n in numbers
    ]
    assert_rows(
        create_single_column_df(spark, "DOUBLE", numbers).select(
            "x", to_hundredths(F.col("x"))
        ),
        expected,
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(2025, 11, 2, 6, 30),
        datetime(1969, 12, 31, 23, 59, 58, 501),
    ]
    ts_col = F.col("x")
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = create_single_column_df(spark, "TIMESTAMP_NTZ", timestamps).select(
            epoch_millis(ts_col),
            hour_start(ts_col),
            to_utc_ntz(F.timestamp_micros(epoch_micros(ts_col))),
        )
        millis = [
            (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            for ts in timestamps
        ]
        hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
        assert_rows(result_df, zip(millis, hours, timestamps, strict=True))
