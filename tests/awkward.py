"""A small dataset of edge cases. All data is synthetic, including the corrupted text.

One hot key holds about a third of each table's rows, and each table is shuffled and split into three files.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tallybrook.sources.tables import SCHEMAS
from tests.helpers import encode_avro, append_parquet_file

FILES_PER_TABLE = 3
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
# The data spans a DST transition: New York skips 02:00 to 03:00 on the second day.
START_TIME = datetime(2025, 3, 8, 20)

SENSOR_IDS = [
    *[
        None,
        "",
        " ",
        "-",
        "a",
        "a ",
        "A",
        "null",
        "~",
        "a-1",
        "a-2",
        "a-3",
        "a-4",
        "a-4-x",
        "b-1",
        "#c-1",
        "d,1",
    ],
    *[
        'e"1',
        '"',
        "f\\",
        "g'1",
        "line\nbreak",
        "é-1",
        "e\u0301-1",
        "\uffff-1",
        "\U0001f321-1",
    ],
    *["x" * 20, "x" * 21, "\U0001f321" * 64, "y" * 65, "z" * 600],
]
USER_IDS = [
    *[
        None,
        "",
        " ",
        "uid",
        "uid_",
        "uid_2",
        "uid_2 ",
        "uid-3",
        "uid\n",
        "UID_4",
        " uid_5",
        "#uid",
        "007",
    ],
    *[
        'uid"6',
        "uid,7",
        "uid\U0001f321",
        "uid\uffff",
        "uid" + "9" * 60,
        "uid" + "9" * 61,
        "uid" + "é" * 4200,
    ],
]
USER_NAMES = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r",
    "#1",
    "é",
    "e\u0301",
]
TEMPERATURES = [
    *[
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.005,
        -1.005,
        2.675,
        0.125,
        1e-7,
        999.9,
        -127.0,
        85.0,
    ],
    *[-100.0, 200.0, 99999999.99, -99999999.99, 99999999.995, 1e300],
]
TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    21_599_999,
    4_102_444_799_999,
    4_102_444_800_000,
    2**53 + 1,
    LONG_MIN,
    LONG_MAX,
]
NEAR_EPOCH_TIMESTAMPS = [-1, 599_999, 600_000, -600_001]
INTEGER_FIELDS = [
    "",
    '""',
    " ",
    " 7 ",
    "+7",
    "-0",
    "007",
    '"8"',
    "3.0",
    "1e3",
    "\t7",
    "7L",
    "\u0667",
    "x",
]
INTEGER_FIELDS += [str(LONG_MIN), str(LONG_MAX), str(LONG_MAX + 1)]
DECIMAL_FIELDS = [
    "",
    '""',
    " ",
    "7.",
    ".5",
    ".",
    "-.5e1",
    " 1.5E-01 ",
    '" 2 "',
    "1e",
    "1e999",
    "1e-999",
    "nan",
]
DECIMAL_FIELDS += [
    "NaN",
    "inf",
    "Infinity",
    "1d",
    "1f",
    "0x1p3",
    "1_0",
    "1.005",
    "-2.675",
    "4294967295",
    "ERR",
]
EDGE_CASE_RECORDS = [
    "",
    " ",
    ",",
    ",,",
    ",,,",
    '""',
    "id,ts,temperature",
    "#comment",
    "#a,1,2",
    " #a,1,2",
    '"#a",1,2',
]
EDGE_CASE_RECORDS += [
    "a-1",
    "a-1,1",
    "a-1,1,2,",
    "a-1,1,2,ok",
    '"a-1,1,2',
    '"a"b,1,2',
    'a"b,1,2',
    '"a""",1,2',
    'a,1,"2',
]
EDGE_CASE_RECORDS += [
    ' "a,1",2',
    "a\\,1,2",
    "a,1,2\r",
    "a,1,2\nb,3,4",
    '"a\nb",1,2',
    "a ,1,2",
    "a,1,2\u0085",
]
EDGE_CASE_RECORDS += ['"' + 'ab""' * 20_000 + '",1,2']
STORED_STATS = [
    ("hot-0", 5, 21.5),
    ("a", None, None),
    ("a ", 3, 1.25),
    ("", 1, None),
    ("old", None, 2.0),
]
LINES = [
    "",
    " ",
    "   ",
    " a",
    "a ",
    "a  b",
    "a\tb",
    "a\u00a0b\u3000",
    "A a, a",
    "é e\u0301",
    "a\r",
    "w" * 5000,
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(FILES_PER_TABLE if rows else 1):
            append_parquet_file(
                data_dir / f"{name}.parquet", schema, rows[part::FILES_PER_TABLE]
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    tables = {
        "sensor_readings": generator.readings(),
        "sensor_lines": generator.file_lines(),
        "sensor_messages": generator.topic(
            [(None, value) for value in generator.values(generator.sensor_record)]
        ),
        "person_messages": generator.topic(
            [(b"relay", value) for value in generator.values(generator.person_record)]
        ),
        "user_count_messages": generator.topic(
            [generator.user_count() for _ in range(500)]
        ),
        "person_records": generator.people(),
        "socket_lines": [
            (3 * seq - 90, timestamp, generator.line())
            for seq, timestamp in enumerate(generator.moments(400))
        ],
        "stats_changes": generator.changes(),
        "stored_sensor_stats": list(STORED_STATS),
        "offset_commits": generator.commits(),
        "documents": list(
            enumerate([None, "", "\n", "a\r\nb \n  \n", *["\n".join(LINES)] * 2])
        ),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def either(self, default, edge_cases, probability=0.3):
        return self.choice(edge_cases) if self.random() < probability else default

    def sensor(self):
        return self.either("hot-0", SENSOR_IDS, 0.66)

    def user(self):
        return self.either("uid_1", USER_IDS, 0.66)

    def temperature(self):
        return self.either(round(self.gauss(20, 3), 1), TEMPERATURES, 0.08)

    def moments(self, count):
        """Yield non-decreasing timestamps, including ties and gaps of exactly and just over six hours."""
        timestamp = START_TIME
        for index in range(count):
            timestamp += timedelta(
                seconds=self.choice([0, 1, 60, 600]),
                microseconds=self.choice([0, 1, 999]),
            )
            yield timestamp
            if index in (count // 3, count // 2):
                timestamp += timedelta(hours=6, microseconds=index == count // 3)
                yield timestamp

    def readings(self):
        rows = []
        for seq, arrival_time in enumerate(self.moments(900)):
            arrival_ms = (arrival_time - datetime(1970, 1, 1)) // timedelta(
                milliseconds=1
            )
            ts = self.either(
                arrival_ms + self.choice([0, -5, 600_000, 600_001, -600_000, -600_001]),
                TIMESTAMPS,
                0.15,
            )
            is_duplicate = rows and self.random() < 0.15
            reading = (
                self.choice(rows)[1:4]
                if is_duplicate
                else (self.sensor(), ts, self.temperature())
            )
            rows.append((7 * seq - 500, *reading, arrival_time))
        end_time = rows[-1][-1]
        six_hours = timedelta(hours=6)
        initial_readings = [
            ("zero-1", 5, -0.0),
            ("zero-1", 5, 0.0),
            ("nulls-1", None, None),
            ("nulls-1", None, None),
        ]
        rows += [
            (LONG_MIN + n, *reading, START_TIME)
            for n, reading in enumerate(initial_readings)
        ]
        rows += [
            (10**6 + n, "edge-1", 1, 1.0, end_time - n * six_hours) for n in (1, 2)
        ]
        rows += [
            (
                10**7 + n,
                "edge-2",
                1,
                1.0,
                end_time - n * (six_hours + timedelta(microseconds=1)),
            )
            for n in (1, 2)
        ]
        epoch = datetime(1970, 1, 1)
        rows += [
            (10**8 + n, "early-1", ts, 1.0, epoch - n * timedelta(microseconds=1))
            for n, ts in enumerate(NEAR_EPOCH_TIMESTAMPS)
        ]
        return [*rows, (LONG_MAX, None, 1, 1.0, end_time)]

    def field(self, text):
        if text and (self.random() < 0.2 or any(char in text for char in ',"')):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    def sensor_record(self):
        sensor_id = self.field(self.sensor())
        ts = self.either(17, INTEGER_FIELDS)
        return f"{sensor_id},{ts},{self.either(self.randrange(90), DECIMAL_FIELDS)}"

    def person_record(self):
        name = self.field(self.either("ann", USER_NAMES, 0.7))
        return f"{self.field(self.user())},{name},{self.either(self.randrange(30), INTEGER_FIELDS, 0.15)}"

    def file_lines(self):
        files = {
            "big.csv": [f"hot-0,{n},{n % 40}.5" for n in range(300)],
            "mixed.csv": [self.sensor_record() for _ in range(500)],
            "odd.csv": EDGE_CASE_RECORDS,
            "one bad line.csv": ["a,1,2", "a,x,2"],
            "": ["a,1,2", "a,1,2"],
            "big again.csv": [f"hot-0,{n},{n % 40}.5" for n in range(300)],
            "reordered.csv": ["a,x,2", "a,1,2"],
            "marked.csv": ["\ufeffa,1,2"] * 400,
            "../_50%=é" + "n" * 300: [",,"],
        }
        return [
            (name, 10**9 * index, line)
            for name, lines in files.items()
            for index, line in enumerate(lines)
        ]

    def values(self, make_record):
        records = [make_record() for _ in range(500)] + EDGE_CASE_RECORDS
        return [record.encode() for record in records] + [
            None,
            b"a\xff,1,2",
            b"\xed\xa0\x80,1,2",
            b"\xc0\x80,1,2",
            b"#\xff",
        ]

    def user_count(self):
        user_id = self.user() or ""
        key = encode_avro(user_id)
        edge_case_keys = [
            None,
            b"",
            key[:-1],
            key + b"x",
            user_id.encode(),
            b"\x82\x00a",
            b"\x01a",
            b"\x02\xff",
        ]
        edge_case_values = [None] * 6 + [
            b"",
            b"a",
            b"a,1,",
            b'"a,1',
            b"\xff,1",
            *[f",{n}".encode() for n in INTEGER_FIELDS],
        ]
        return self.either(key, edge_case_keys, 0.1), self.either(
            f"other,{self.randrange(3)}".encode(), edge_case_values, 0.4
        )

    def topic(self, messages):
        self.shuffle(messages)
        timestamped = zip(messages, self.moments(len(messages)), strict=False)
        return [
            (900 * n, self.choice([0, 0, 1, 5]), timestamp, *message)
            for n, (message, timestamp) in enumerate(timestamped)
        ]

    def people(self):
        def generate_ts():
            return self.either(
                1_741_000_000_000 + 1_800_000 * self.randrange(150) + self.randrange(2),
                TIMESTAMPS,
                0.1,
            )

        rows = [
            (user_id, self.either(f"{user_id}'s", USER_NAMES, 0.05), generate_ts())
            for user_id in (self.user() for _ in range(600))
        ]
        rows += [(None, name, None) for name in USER_NAMES]
        rows += [
            (f"chain{(n + step) * 37 % 41}", f"link{n}", generate_ts())
            for n in range(25)
            for step in (0, 1)
        ]
        return (
            rows
            + [(f"guest{n}", "unnamed", generate_ts()) for n in range(150)]
            + rows[:20]
        )

    def line(self):
        return self.either(
            " ".join(str(self.either("hot", range(60), 0.66)) for _ in range(6)),
            LINES,
            0.15,
        )

    def changes(self):
        rows = [
            (
                5 * n - 100,
                self.random() < 0.6,
                self.sensor(),
                self.randrange(2),
                self.either(1.5, TEMPERATURES, 0.5),
            )
            for n in range(600)
        ]
        return rows + rows[100:160] + [rows[0]] * 100

    def commits(self):
        consumer_groups = ["stats", "Stats", ""]
        topics = ["sensor_messages", "person_messages", "user_count_messages"]
        rows = []
        for seq in range(40):
            group_topic_partition = (
                self.choice(consumer_groups),
                self.choice(topics),
                self.choice([0, 1, 9]),
            )
            rows.append(
                (
                    seq,
                    *group_topic_partition,
                    self.either(self.randrange(500) * 900, [None, -3, 10**9]),
                    START_TIME,
                )
            )
        rows += [
            (50, "stats", "sensor_messages", 0, 65_536, START_TIME),
            (51, "stats", "sensor_messages", 1, None, START_TIME),
        ]
        return rows + rows[:10]
