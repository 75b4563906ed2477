"""DuckDB reference queries for the example statements."""

from tallybrook.plans.duckdb_sql import (
    DECODED_PERSON_MESSAGES,
    DECODED_SENSOR_MESSAGES,
    VALID_SENSOR_LINES,
)

DECLARED_SINK_CONTENTS = f"""
    SELECT 'upsert' AS mode, id AS name, count(*) AS number, min(temperature) AS measure
    FROM ({VALID_SENSOR_LINES}) WHERE temperature < 0 GROUP BY id
    UNION ALL
    SELECT 'append', id, ts, temperature FROM ({DECODED_SENSOR_MESSAGES}) WHERE temperature >= 100
    UNION ALL
    SELECT 'retract', user_id, count(*), count(user_name) / count(*)
    FROM ({DECODED_PERSON_MESSAGES}) WHERE user_id LIKE 'uid_%' GROUP BY user_id
"""

COUNTS_IN_THREE_SINKS = f"""
    SELECT unnest(['database', 'topic', 'console']) AS sink, user_id, count(user_name) AS ct
    FROM ({DECODED_PERSON_MESSAGES}) WHERE length(user_id) <= 64 GROUP BY user_id
"""
