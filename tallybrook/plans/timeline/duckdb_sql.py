"""DuckDB reference queries for the window and monitoring jobs."""

from tallybrook.plans.duckdb_sql import ARRIVAL_MILLIS, PLAUSIBLE_TS, SITE

_AGGREGATES = "count(*) AS cnt, max(temperature) AS max_temp"
_VALID_READINGS = (
    "SELECT * FROM sensor_readings WHERE id IS NOT NULL AND NOT isnan(temperature)"
)
_MAX_ARRIVAL_TIME = "(SELECT max(arrived_at) FROM sensor_readings)"

ARRIVAL_WINDOWS = f"""
    SELECT id, date_trunc('hour', arrived_at) AS window_start, {_AGGREGATES}
    FROM sensor_readings WHERE id IS NOT NULL GROUP BY ALL
"""

EVENT_WINDOWS = f"""
    SELECT id, CAST(floor(ts / 3600000) AS BIGINT) * 3600000 AS window_start, {_AGGREGATES}
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts BETWEEN {ARRIVAL_MILLIS} - 600000 AND {ARRIVAL_MILLIS} + 600000 GROUP BY ALL
"""

SLIDING_WINDOWS = f"""
    SELECT id, (ts // 21600000 - back) * 21600000 AS window_start, {_AGGREGATES}
    FROM (SELECT *, unnest(range(4)) AS back FROM sensor_readings WHERE id IS NOT NULL AND {PLAUSIBLE_TS})
    GROUP BY ALL
"""

USER_SESSIONS = f"""
    WITH marked AS (
        SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS opens
        FROM person_records WHERE user_id IS NOT NULL AND {PLAUSIBLE_TS})
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
    GROUP BY user_id, session
"""

DEDUPLICATED_READINGS = """
    SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id, ts, temperature ORDER BY seq) = 1
"""

RECORD_HIGHS = f"""
    SELECT seq, id, ts, temperature,
           max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS previous_max
    FROM ({_VALID_READINGS}) QUALIFY previous_max IS NULL OR temperature > previous_max
"""

LATEST_READINGS = f"""
    SELECT id, seq, ts, temperature FROM sensor_readings WHERE id IS NOT NULL AND ts <= {ARRIVAL_MILLIS} + 600000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""

HOTTEST_SENSORS = f"""
    SELECT {SITE} AS site,
           CAST(row_number() OVER (PARTITION BY {SITE} ORDER BY max(temperature) DESC, id) AS INT) AS place,
           id, max(temperature) AS max_temp
    FROM ({_VALID_READINGS}) GROUP BY id QUALIFY place <= 3
"""

INACTIVITY_GAPS = f"""
    SELECT id, arrived_at AS silent_from, lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at) AS silent_until
    FROM sensor_readings WHERE id IS NOT NULL
    QUALIFY coalesce(silent_until, {_MAX_ARRIVAL_TIME}) > silent_from + INTERVAL 6 HOURS
"""

ACTIVE_SENSOR_STATS = f"""
    SELECT id, min(arrived_at) AS active_since, {_AGGREGATES}
    FROM sensor_readings
    LEFT JOIN (SELECT id, max(silent_from) AS forgotten_after FROM ({INACTIVITY_GAPS}) GROUP BY id) USING (id)
    WHERE id IS NOT NULL AND coalesce(arrived_at > forgotten_after, true) GROUP BY id
"""

LATENESS_PROFILE = f"""
    SELECT site, cnt, untimed, early,
           {", ".join(f"sorted[({p} * cnt + 99) // 100] AS p{p}_ms" for p in (50, 90, 95, 99))}, max_ms
    FROM (
        SELECT site, count(lateness) AS cnt, count(*) - count(lateness) AS untimed,
               count(*) FILTER (lateness < 0) AS early, list_sort(list(lateness)) AS sorted, max(lateness) AS max_ms
        FROM (
            SELECT {SITE} AS site, CASE WHEN {PLAUSIBLE_TS} THEN {ARRIVAL_MILLIS} - ts END AS lateness
            FROM sensor_readings WHERE id IS NOT NULL)
        GROUP BY site)
"""

NAME_HISTORY = f"""
    WITH changes AS (
        SELECT user_id, ts, max(user_name) AS name FROM person_records
        WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND {PLAUSIBLE_TS} GROUP BY user_id, ts
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY user_id ORDER BY ts))
    SELECT user_id, row_number() OVER in_time AS version_no, name AS user_name, ts AS valid_from,
           lead(ts) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY user_id ORDER BY ts)
"""
