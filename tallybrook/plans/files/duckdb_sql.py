"""DuckDB reference queries for the file jobs."""

from tallybrook.plans.duckdb_sql import (
    CHECKED_SENSOR_LINES,
    VALID_SENSOR_LINES,
    parse_decimal,
    integer,
    round_two_places,
)

FILE_CHECKS = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
           min(line_no) FILTER (NOT good) AS first_bad_line_no,
           arg_min(line, line_no) FILTER (NOT good) AS first_bad_line
    FROM ({CHECKED_SENSOR_LINES}) GROUP BY file_name
"""

READINGS_FROM_VALID_FILES = f"""
    SELECT file_name, id, ts, temperature FROM ({CHECKED_SENSOR_LINES})
    QUALIFY bool_and(good) OVER (PARTITION BY file_name)
"""

# The next two queries omit the processing time because it is nondeterministic.
DECLARED_TABLE_ROWS = (
    f"SELECT id, ts, temperature FROM ({VALID_SENSOR_LINES}) WHERE length(id) <= 20"
)

COMMA_SPLIT_READINGS = f"""
    SELECT * FROM (
        SELECT f[1] AS id, {parse_decimal("f[3]")} AS temperature, {integer("f[2]")} AS "timestamp"
        FROM (SELECT string_split(line, ',') AS f FROM sensor_lines
              WHERE NOT contains(line, chr(10)) AND NOT contains(line, chr(13)))
        WHERE NOT contains(f[2], ' '))
    WHERE temperature IS NOT NULL AND "timestamp" IS NOT NULL
"""

INDEXED_STATS = f"SELECT id, count(id) AS cnt, max(temperature) AS max_tmp FROM ({VALID_SENSOR_LINES}) GROUP BY id"

INDEXED_STATS_BY_SQL = (
    f"SELECT id, cnt AS ct, max_tmp AS max_temp FROM ({INDEXED_STATS})"
)

STORED_STATS_AFTER_FILES = f"""
    WITH fresh AS (
        SELECT id, count(*) AS cnt, CAST({round_two_places("max(temperature)")} AS DOUBLE) AS max_temp
        FROM ({VALID_SENSOR_LINES})
        WHERE length(id) <= 64 AND coalesce(abs(temperature) <= 99999999.99, true)
        GROUP BY id)
    SELECT * FROM fresh UNION ALL SELECT * FROM stored_sensor_stats ANTI JOIN fresh USING (id)
"""

DUPLICATE_FILES = """
    SELECT file_name, len(lines) AS line_count, min(file_name) OVER (PARTITION BY lines) AS original_name,
           original_name <> file_name AS is_resent
    FROM (SELECT file_name, list(line ORDER BY line_no) AS lines FROM sensor_lines GROUP BY file_name)
"""
