"""DuckDB reference queries for the topic jobs."""

from tallybrook.plans.changelogs.duckdb_sql import VALID_USER_COUNTS
from tallybrook.plans.duckdb_sql import (
    DECODED_PERSON_MESSAGES,
    DECODED_SENSOR_MESSAGES,
    PARSED_SENSOR_MESSAGES,
)


def _avro_long_hex(expr: str) -> str:
    zigzag = f"(CASE WHEN {expr} >= 0 THEN 2 * {expr}::HUGEINT ELSE -2 * {expr}::HUGEINT - 1 END)"
    remaining_bits = f"({zigzag} >> (7 * i))"
    return f"""array_to_string(list_transform(
        list_filter(range(10), lambda i: i = 0 OR {remaining_bits} > 0),
        lambda i: printf('%02X', CAST(({remaining_bits} & 127) + CASE WHEN {remaining_bits} > 127 THEN 128 ELSE 0 END AS INT))), '')"""


def _avro_string_hex(expr: str) -> str:
    return f"({_avro_long_hex(f'strlen({expr})')} || hex({expr}))"


def _csv_quote_field(expr: str, quote_pattern: str) -> str:
    return f"""CASE WHEN {expr} = '' OR regexp_matches({expr}, '{quote_pattern}')
                    THEN '"' || replace({expr}, '"', '""') || '"' ELSE {expr} END"""


_CSV_SPECIAL_CHARS = r'[,"\r\n]'

TOPIC_READINGS = f"SELECT * EXCLUDE (appended_at) FROM ({DECODED_SENSOR_MESSAGES})"

TOPIC_PEOPLE = f"SELECT * EXCLUDE (appended_at) FROM ({DECODED_PERSON_MESSAGES})"

DEAD_LETTERS = f"""
    SELECT partition_no, msg_offset,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN f IS NULL THEN 'unreadable'
                WHEN len(f) > 3 THEN 'too_many_fields'
                WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN f[2] IS NOT NULL AND ts IS NULL THEN 'bad_ts'
                WHEN f[3] IS NOT NULL AND temperature IS NULL THEN 'bad_temperature' END AS reason,
           reason IN ('empty', 'unreadable', 'too_many_fields') AS skipped, hex(msg_value) AS value_hex
    FROM ({PARSED_SENSOR_MESSAGES}) WHERE reason IS NOT NULL
"""

DAILY_FOLDER_SUMMARY = f"""
    SELECT CAST(appended_at AS DATE) AS arrival_day, count(*) AS records, count(DISTINCT id) AS sensors,
           max(temperature) AS max_temp
    FROM ({DECODED_SENSOR_MESSAGES}) GROUP BY arrival_day
"""

PERSON_CSV_MESSAGES = f"""
    SELECT concat({_csv_quote_field("user_id", f"^#|{_CSV_SPECIAL_CHARS}")}, ',', {_csv_quote_field("user_name", _CSV_SPECIAL_CHARS)}, ',', ts)
        AS message
    FROM person_records
"""

PERSON_AVRO_MESSAGES = f"""
    SELECT user_id, key_hex, key_hex
        || CASE WHEN user_name IS NULL THEN '00' ELSE '02' || {_avro_string_hex("user_name")} END
        || CASE WHEN ts IS NULL THEN '00' ELSE '02' || {_avro_long_hex("ts")} END AS value_hex
    FROM (SELECT *, {_avro_string_hex("user_id")} AS key_hex FROM person_records WHERE user_id IS NOT NULL)
"""

# Excludes the JSON document itself, because its exact formatting is unspecified.
JSON_DOCUMENT_MEMBERS = """
    SELECT seq, id, ts, CASE WHEN isfinite(temperature) THEN temperature END AS temperature FROM sensor_readings
"""

RAW_LINE_MESSAGES = (
    "SELECT seq, hex(line) AS value_hex, strlen(line) AS n_bytes FROM socket_lines"
)

_ALL_TOPIC_MESSAGES = """
    SELECT 'sensor_messages' AS topic, * FROM sensor_messages
    UNION ALL SELECT 'person_messages', * FROM person_messages
"""

_LATEST_COMMITTED_OFFSETS = """
    SELECT group_id, topic, partition_no, next_offset FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_no DESC) = 1
"""

OFFSET_RANGES = f"""
    SELECT topic, partition_no, min(msg_offset) AS earliest, max(msg_offset) + 1 AS latest, count(*) AS messages
    FROM ({_ALL_TOPIC_MESSAGES} UNION ALL SELECT 'user_count_messages', * FROM user_count_messages)
    GROUP BY topic, partition_no
"""

CONSUMER_LAG = f"""
    SELECT group_id, topic, partition_no, next_offset,
           count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
           min(appended_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread_at
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
    JOIN ({_ALL_TOPIC_MESSAGES}) USING (topic)
    LEFT JOIN ({_LATEST_COMMITTED_OFFSETS}) USING (group_id, topic, partition_no)
    GROUP BY ALL
"""

UNREAD_SENSOR_MESSAGES = f"""
    SELECT partition_no, msg_offset, appended_at, hex(msg_value) AS value_hex
    FROM sensor_messages
    LEFT JOIN (SELECT * FROM ({_LATEST_COMMITTED_OFFSETS}) WHERE group_id = 'stats' AND topic = 'sensor_messages')
        USING (partition_no)
    WHERE coalesce(msg_offset >= next_offset, true)
"""

TOPIC_SENSOR_STATS = f"""
    SELECT id, count(id) AS cnt, max(temperature) AS temp FROM ({DECODED_SENSOR_MESSAGES}) GROUP BY id
"""

TOPIC_USER_STATS = f"""
    SELECT user_id, count(user_name) AS cnt, max(ts) AS max_ts FROM ({TOPIC_PEOPLE}) GROUP BY user_id
"""

MATCHING_USER_COUNTS = f"""
    SELECT *, {_avro_string_hex("user_id")} AS key_hex
    FROM (SELECT user_id, count(*) AS ct FROM ({TOPIC_PEOPLE}) WHERE user_id LIKE 'uid_%' GROUP BY user_id)
"""

CONSUMER_REWINDS = f"""
    SELECT *, (
        SELECT count(*) FROM ({_ALL_TOPIC_MESSAGES}) m
        WHERE m.topic = c.topic AND m.partition_no = c.partition_no
          AND msg_offset < previous_offset AND coalesce(msg_offset >= next_offset, true)) AS read_twice
    FROM (
        SELECT commit_no, group_id, topic, partition_no, committed_at,
               lag(next_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_no) AS previous_offset,
               next_offset
        FROM (SELECT DISTINCT * FROM offset_commits) WHERE topic IN ('sensor_messages', 'person_messages')) c
    WHERE previous_offset IS NOT NULL AND (next_offset IS NULL OR next_offset < previous_offset)
"""

PEOPLE_WITH_POINT_IN_TIME_COUNTS = f"""
    WITH versions AS (
        SELECT * FROM ({VALID_USER_COUNTS})
        QUALIFY row_number() OVER (PARTITION BY user_id, appended_at ORDER BY partition_no DESC, msg_offset DESC) = 1)
    SELECT p.partition_no, p.msg_offset, p.user_id, ct, CASE WHEN ct IS NOT NULL THEN v.appended_at END AS version_at
    FROM ({DECODED_PERSON_MESSAGES}) p
    ASOF LEFT JOIN versions v ON p.user_id = v.user_id AND p.appended_at >= v.appended_at
"""
