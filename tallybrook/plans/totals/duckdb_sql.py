"""DuckDB reference queries for the aggregation jobs."""

from tallybrook.plans.duckdb_sql import (
    DECODED_SENSOR_MESSAGES,
    VALID_SENSOR_LINES,
    PLAUSIBLE_TS,
)

SENSOR_STATS = "SELECT id, count(id) AS cnt, max(temperature) AS max_temp FROM sensor_readings GROUP BY id"

PERSON_STATS = "SELECT user_id, count(user_name) AS cnt, max(ts) AS max_ts FROM person_records GROUP BY user_id"

MATCHING_PEOPLE = "SELECT * FROM person_records WHERE user_id LIKE 'uid_%'"

# The exact distinct counts that the sketches approximate.
EXACT_ACTIVE_USERS = f"""
    SELECT activity_day, count(*) AS records, count(DISTINCT user_id) AS users
    FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS activity_day, user_id FROM person_records
          WHERE user_id IS NOT NULL AND {PLAUSIBLE_TS})
    GROUP BY ROLLUP (activity_day)
"""

ARCHIVED_READINGS = (
    "SELECT id, ts AS tm, temperature AS temp FROM sensor_readings WHERE id IS NOT NULL"
)

STATS_IN_BOTH_SINKS = (
    f"SELECT unnest(['table', 'log']) AS sink, * FROM ({SENSOR_STATS})"
)

MERGED_STATS = f"""
    SELECT id, CAST(sum(cnt) AS BIGINT) AS cnt, max(max_temp) AS max_temp
    FROM ({SENSOR_STATS} UNION ALL SELECT * FROM stored_sensor_stats) WHERE id IS NOT NULL GROUP BY id
"""

BACKFILLED_STATS = f"""
    SELECT id, count(id) AS cnt, max(temperature) AS max_temp
    FROM (SELECT id, temperature FROM ({VALID_SENSOR_LINES})
          UNION ALL SELECT id, temperature FROM ({DECODED_SENSOR_MESSAGES}))
    GROUP BY id
"""

STORED_STATS_REPAIRS = f"""
    SELECT id, CASE WHEN stored.id IS NULL THEN 'insert' WHEN fresh.id IS NULL THEN 'delete' ELSE 'update' END
               AS action,
           stored.cnt AS old_cnt, stored.max_temp AS old_max_temp,
           fresh.cnt AS new_cnt, fresh.max_temp AS new_max_temp
    FROM stored_sensor_stats stored
    FULL JOIN (SELECT * FROM ({SENSOR_STATS}) WHERE id IS NOT NULL) fresh USING (id)
    WHERE NOT coalesce(stored.cnt = fresh.cnt AND (stored.max_temp IS NOT DISTINCT FROM fresh.max_temp
                                                   OR abs(stored.max_temp - fresh.max_temp) < 0.0051), false)
"""
