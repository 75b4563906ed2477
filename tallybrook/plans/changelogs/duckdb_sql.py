"""DuckDB reference queries for the changelog jobs."""

from tallybrook.plans.duckdb_sql import (
    DECODED_PERSON_MESSAGES,
    DECODED_SENSOR_MESSAGES,
    MESSAGE_TEXT,
    SITE,
    integer,
    round_two_places,
    with_fields,
)


def _retract_log_sql(states_sql: str, key_col: str, order_by: str, max_col: str) -> str:
    """Build a retract log query from consecutive rows of ``states_sql``, which must select ``cnt`` and ``max_col``."""
    return f"""
        WITH steps AS (
            SELECT *, lag(cnt) OVER w AS old_cnt, lag({max_col}) OVER w AS old_maximum
            FROM ({states_sql}) WINDOW w AS (PARTITION BY {key_col} ORDER BY {order_by})
            QUALIFY old_cnt IS DISTINCT FROM cnt OR old_maximum IS DISTINCT FROM {max_col})
        SELECT {order_by}, true AS is_add, {key_col}, cnt, {max_col} FROM steps
        UNION ALL SELECT {order_by}, false, {key_col}, old_cnt, old_maximum FROM steps WHERE old_cnt IS NOT NULL
    """


_SENSOR_STATES = """
    SELECT seq, id, count(id) OVER w AS cnt, max(temperature) OVER w AS max_temp
    FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq)
"""

_HOURLY_SENSOR_STATES = """
    SELECT DISTINCT hour_start, id, count(id) OVER w AS cnt, max(temperature) OVER w AS max_temp
    FROM (SELECT *, date_trunc('hour', arrived_at) AS hour_start FROM sensor_readings)
    WINDOW w AS (PARTITION BY id ORDER BY hour_start)
"""

_TOPIC_SENSOR_STATES = f"""
    SELECT partition_no, msg_offset, id, count(id) OVER w AS cnt, max(temperature) OVER w AS max_temp
    FROM ({DECODED_SENSOR_MESSAGES}) WINDOW w AS (PARTITION BY id ORDER BY partition_no, msg_offset)
"""

_USER_STATES = f"""
    SELECT partition_no, msg_offset, user_id, count(user_name) OVER w AS cnt, max(ts) OVER w AS max_ts
    FROM ({DECODED_PERSON_MESSAGES}) WINDOW w AS (PARTITION BY user_id ORDER BY partition_no, msg_offset)
"""

SENSOR_RETRACT_LOG = _retract_log_sql(_SENSOR_STATES, "id", "seq", "max_temp")

SENSOR_UPSERT_LOG = (
    f"SELECT seq, id, cnt, max_temp FROM ({SENSOR_RETRACT_LOG}) WHERE is_add"
)

HOURLY_SENSOR_RETRACT_LOG = f"""
    SELECT id, hour_start, is_add, cnt, max_temp
    FROM ({_retract_log_sql(_HOURLY_SENSOR_STATES, "id", "hour_start", "max_temp")})
"""

USER_RETRACT_LOG = _retract_log_sql(
    _USER_STATES, "user_id", "partition_no, msg_offset", "max_ts"
)

TOPIC_SENSOR_RETRACT_LOG = _retract_log_sql(
    _TOPIC_SENSOR_STATES, "id", "partition_no, msg_offset", "max_temp"
)

MATCHING_USER_RETRACT_LOG = f"""
    WITH adds AS (
        SELECT partition_no, msg_offset, true AS is_add, user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY partition_no, msg_offset) AS ct
        FROM ({DECODED_PERSON_MESSAGES}) WHERE user_id LIKE 'uid_%')
    SELECT * FROM adds UNION ALL SELECT partition_no, msg_offset, false, user_id, ct - 1 FROM adds WHERE ct > 1
"""

SITE_ROLLING_SUMS = f"""
    SELECT seq, {SITE} AS site, count(*) OVER w AS cnt,
           CAST(sum({round_two_places("temperature")} * 100) OVER w AS BIGINT) AS sum_hundredths
    FROM sensor_readings WHERE id IS NOT NULL AND NOT isnan(temperature) AND abs(temperature) <= 99999999.99
    WINDOW w AS (PARTITION BY {SITE} ORDER BY seq)
"""

_DISTINCT_CHANGES = "SELECT DISTINCT * FROM stats_changes"
_IS_LAST_CHANGE = "row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1"

MATERIALIZED_RETRACT_LOG = f"SELECT id, cnt, max_temp, change_no FROM stats_changes QUALIFY {_IS_LAST_CHANGE} AND is_add"

RETRACT_LOG_AS_UPSERTS = f"""
    SELECT change_no, CASE WHEN is_add THEN 'upsert' ELSE 'delete' END AS action, id,
           CASE WHEN is_add THEN cnt END AS cnt, CASE WHEN is_add THEN max_temp END AS max_temp
    FROM ({_DISTINCT_CHANGES}) QUALIFY is_add OR NOT lead(is_add, 1, false) OVER (PARTITION BY id ORDER BY change_no)
"""

RETRACT_LOG_FAULTS = f"""
    SELECT change_no, id, lag(change_no) OVER w AS previous_change_no,
           CASE WHEN is_add AND lag(is_add) OVER w THEN 'double_add'
                WHEN is_add THEN NULL
                WHEN NOT lag(is_add, 1, false) OVER w THEN 'nothing_to_withdraw'
                WHEN cnt <> lag(cnt) OVER w OR max_temp IS DISTINCT FROM lag(max_temp) OVER w
                    THEN 'wrong_values' END AS fault
    FROM ({_DISTINCT_CHANGES}) WINDOW w AS (PARTITION BY id ORDER BY change_no) QUALIFY fault IS NOT NULL
"""

# Omits the partition, which is assigned by the topic.
RETRACT_TOPIC_MESSAGES = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY change_no) AS message_no,
           CASE WHEN is_add THEN '+' ELSE '-' END AS op, cnt, max_temp AS temp
    FROM ({_DISTINCT_CHANGES})
"""

STORED_STATS_AFTER_CHANGES = f"""
    WITH latest AS (
        SELECT * FROM stats_changes
        WHERE length(id) <= 64 AND coalesce(NOT isnan(max_temp) AND abs(max_temp) <= 99999999.99, true)
        QUALIFY {_IS_LAST_CHANGE})
    SELECT id, cnt, CAST({round_two_places("max_temp")} AS DOUBLE) AS max_temp FROM latest WHERE is_add
    UNION ALL SELECT * FROM stored_sensor_stats ANTI JOIN latest USING (id)
"""

SITE_ROLLUP = f"""
    SELECT {SITE} AS site, count(*) AS sensors, CAST(sum(cnt) AS BIGINT) AS readings, max(max_temp) AS max_temp
    FROM ({MATERIALIZED_RETRACT_LOG}) WHERE id IS NOT NULL GROUP BY site
"""

# The varint length prefix ends at the first byte below 0x80; a trailing zero byte would be padding.
VALID_USER_COUNTS = f"""
    WITH prefixed AS (
        SELECT *, regexp_extract(hex(msg_key), '^([89A-F].)*[0-7].') AS prefix
        FROM ({with_fields("user_count_messages", MESSAGE_TEXT)})),
    decoded AS (
        SELECT *, try(decode(unhex(hex(msg_key)[length(prefix) + 1:]))) AS user_id, {integer("f[2]")} AS ct,
               list_sum(list_transform(range(length(prefix) // 2),
                   lambda i: (CAST('0x' || prefix[2 * i + 1:2 * i + 2] AS INT) & 127) * 128 ** i)) AS zigzag
        FROM prefixed)
    SELECT partition_no, msg_offset, appended_at, user_id, ct FROM decoded
    WHERE zigzag = 2 * strlen(user_id) AND (prefix = '00' OR NOT ends_with(prefix, '00'))
      AND (msg_value IS NULL OR (len(f) = 2 AND ct IS NOT NULL))
"""

MATERIALIZED_UPSERT_TOPIC = f"""
    SELECT user_id, ct FROM ({VALID_USER_COUNTS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY partition_no DESC, msg_offset DESC) = 1
        AND ct IS NOT NULL
"""

UPSERT_TOPIC_AS_RETRACT_LOG = f"""
    WITH steps AS (
        SELECT *, lag(ct) OVER (PARTITION BY user_id ORDER BY partition_no, msg_offset) AS old_ct
        FROM ({VALID_USER_COUNTS}) QUALIFY old_ct IS DISTINCT FROM ct)
    SELECT partition_no, msg_offset, true AS is_add, user_id, ct FROM steps WHERE ct IS NOT NULL
    UNION ALL SELECT partition_no, msg_offset, false, user_id, old_ct FROM steps WHERE old_ct IS NOT NULL
"""

COMPACTED_UPSERT_TOPIC = """
    SELECT partition_no, msg_offset, appended_at, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
    FROM user_count_messages WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY partition_no DESC, msg_offset DESC) = 1
        AND (msg_value IS NOT NULL
             OR appended_at + INTERVAL 24 HOUR >= (SELECT max(appended_at) FROM user_count_messages))
"""
