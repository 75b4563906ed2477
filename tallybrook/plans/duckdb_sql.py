"""DuckDB SQL for parsing the raw tables, shared by the jobs' ``duckdb_sql`` modules."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END
    """


def round_two_places(expr: str) -> str:
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2)"


def with_fields(table: str, record_expr: str) -> str:
    """Build a query that adds ``f`` to ``table``: the unquoted CSV fields of ``record_expr``, or null if malformed."""
    return f"""
        SELECT *, CASE WHEN regexp_full_match(record, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*')
                        AND NOT contains(record, chr(10)) AND NOT contains(record, chr(13))
            THEN list_transform(
                regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1),
                lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, ''))
            END AS f
        FROM (SELECT *, {record_expr} AS record FROM {table})
    """


def _parse_readings(fields_query: str) -> str:
    return f"SELECT *, f[1] AS id, {integer('f[2]')} AS ts, {parse_decimal('f[3]')} AS temperature FROM ({fields_query})"


MESSAGE_TEXT = "try(decode(msg_value))"

CHECKED_SENSOR_LINES = f"""
    SELECT *, coalesce(len(f) = 3 AND (f[2] IS NULL) = (ts IS NULL) AND (f[3] IS NULL) = (temperature IS NULL), false)
        AS good
    FROM ({_parse_readings(with_fields("sensor_lines", "line"))})
"""

VALID_SENSOR_LINES = f"SELECT * FROM ({CHECKED_SENSOR_LINES}) WHERE good"

PARSED_SENSOR_MESSAGES = _parse_readings(with_fields("sensor_messages", MESSAGE_TEXT))

DECODED_SENSOR_MESSAGES = f"""
    SELECT partition_no, msg_offset, appended_at, id, ts, temperature
    FROM ({PARSED_SENSOR_MESSAGES}) WHERE record <> '' AND len(f) <= 3
"""

DECODED_PERSON_MESSAGES = f"""
    SELECT partition_no, msg_offset, appended_at, f[1] AS user_id, f[2] AS user_name, {integer("f[3]")} AS ts
    FROM ({with_fields("person_messages", MESSAGE_TEXT)})
    WHERE record <> '' AND NOT starts_with(record, '#') AND len(f) <= 3
"""

SITE = "split_part(id, '-', 1)"
ARRIVAL_MILLIS = "CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT)"
PLAUSIBLE_TS = "ts >= 0 AND ts < 4102444800000"
