"""Helpers for building small inputs and comparing DataFrames with expected rows or DuckDB results."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallybrook.frames import strip_constraints
from tallybrook.sources.tables import SCHEMAS


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_tuples(df.toArrow())


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, normalizing NaN values so that they compare equal."""
    return Counter(
        tuple(("NaN",) if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in rows
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    _assert_same_rows(collect_rows(df), expected)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    actual = df.toArrow()
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def _assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:5]}, {len(missing)} missing {missing[:5]}"


def encode_avro(value: int | str) -> bytes:
    """Encode a long or a string in Avro binary format."""
    if isinstance(value, str):
        return encode_avro(len(value.encode())) + value.encode()
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids starting Python workers."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), strip_constraints(schema)
    )


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table, padding rows shorter than the schema with nulls."""
    arrow_schema = to_arrow_schema(strip_constraints(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def append_parquet_file(directory: Path, schema: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a query reads one."""
    return df.where(
        F.udf(lambda: read_counter.add(1) or True, "boolean").asNondeterministic()()
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
