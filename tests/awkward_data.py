"""Small input tables with hot keys, many ties and boundary values.

All data is synthetic, including the deliberately malformed file names, headers and fields.
"""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schema import CSV_NAMES
from tillroll.sources.inputs import INPUT_SCHEMAS

HOT_USER = 7
CLOCK_RESET_TIME = datetime(2020, 1, 1)
ENDPOINT_WEIGHTS = {
    "summary": 12,
    "risk-profile": 4,
    "spend-trend": 1,
    "dashboard": 1,
    "Summary": 1,
}

# Timestamps in daylight saving gaps and overlaps, and at month and year boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 9, 30, 23, 59, 59, 999999),
    datetime(2025, 12, 31, 23, 59, 30),
]
EDGE_CASE_GAPS = [
    0,
    0.299999,
    0.3,
    1,
    30,
    59.999999,
    60,
    60.000001,
    1800,
    1800.000001,
    3600,
    86400,
]

EDGE_CASE_NUMBER_STRINGS = [
    "12.0",
    "+12",
    "0012",
    " 7 ",
    "7.",
    ".5",
    "-.5",
    "1.005",
    "-1.005",
    "1e2",
    "1.5E-01",
    "12.5e0",
    "-0",
    "2147483647.4",
    "2147483647.5",
    "-2147483648.4",
    "99999999.994",
    "99999999.995",
    "0e999999999999",
    "1e-999999999999",
    "1e999999999",
    "0." + "0" * 60 + "5e61",
    "0.004" + "9" * 60,
    "0" * 70 + "3",
    "1" + "0" * 50 + "e-49",
    "1e+0000000000000002",
    ".",
    "e5",
    "1e",
    "1,000.5",
    "1 2",
    "\t5",
    "inf",
    "0x10",
    "5d",
    "１２",
    "−5",
    " ",
    " NA",
    "NA",
    "#N/A N/A",
    "",
    None,
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00",
    "2025-03-04T10:00:00+02:00",
    "2025-03-04 0:10-00:30",
    "2025-03-04 10:00+18:00",
    "03/04/2025",
    "13/04/2025",
    "2025/3/4 1:05 pm",
    "20250304T12:00:01.5 AM",
    "fEB 29, 2024 12:00 PM",
    "May 1, 2025T9:00Z",
    "  2025-01-01 23:59:59.999999  ",
    "1678-01-01 00:00+01:00",
    "2261-12-31",
    "1677-12-31 23:00:00",
    "2262-01-01",
    "2025-02-30",
    "2025-02-30 10:00:00",
    "2025-3-4",
    "31/04/2025",
    "13/13/2025",
    "00/10/2025",
    "20251301",
    "Foo 1, 2025",
    "2025-01-01 24:00:00",
    "2025-01-01 10:60",
    "2025-01-01 10:00:60",
    "2025-01-01 0:30 AM",
    "2025-01-01 13:00 PM",
    "2025-01-01 10:00+18:01",
    "2025-01-01 10:00+01:60",
    "2025-01-01 10:00:00.1234567",
    "2025-01-01  10:00",
    "2025-01-01t10:00",
    "2025-01-01Z",
    "2025-01-01 10:00 PMZ",
    "２０２５-01-01",
    "now",
    "a,b,c,d,e,f,g,h,i",
    "null",
    " ",
    "",
    None,
]
EDGE_CASE_HEADERS = [
    None,
    "",
    "  ",
    "\ufeff",
    '"transaction_id,user_id',
    ",".join(CSV_NAMES[:4]),
    ",".join(CSV_NAMES).upper(),
    ",".join(CSV_NAMES) + ",",
    ",".join(CSV_NAMES) + ',user_id,"a ""note"""',
    "\ufeff\ufeff" + ",".join(CSV_NAMES),
]
EDGE_CASE_FILE_NAMES = [
    "_hidden.csv",
    ".csv",
    "a/b:c*[1]{2}%20.csv",
    "ü" * 300 + ".csv",
    "../up.csv",
    "data.csv.gz",
    "data.CSV",
    "data.csv ",
    "",
    "upload_1_2_3_x.csv",
    "x._COPYING_",
]


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> None:
    generator = _TestDataGenerator(seed)
    stored_rows = generator.stored()
    files, lines = generator.uploads(stored_rows)
    tables = {
        "stored_transactions": stored_rows,
        "incoming_transactions": generator.incoming(stored_rows),
        "upload_files": files,
        "upload_lines": lines,
        "staged_rows": generator.staged(stored_rows),
        "lookup_requests": generator.requests(),
        "user_verdicts": generator.verdicts(),
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table([] if empty else rows, INPUT_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "boolean": pa.bool_(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
        "decimal(10,2)": pa.decimal128(10, 2),
    }
    arrow_schema = pa.schema(
        (name, types[dtype])
        for name, dtype in (field.split() for field in schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


class _TestDataGenerator(random.Random):
    def key(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def or_null(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def payment(self) -> tuple:
        user = HOT_USER if self.random() < 0.4 else self.randrange(-2, 60)
        timestamp = self.choice(
            [
                CLOCK_RESET_TIME if user == HOT_USER else EDGE_CASE_TIMESTAMPS[0],
                self.choice(EDGE_CASE_TIMESTAMPS)
                + timedelta(seconds=self.choice(EDGE_CASE_GAPS) * self.randrange(3)),
                EDGE_CASE_TIMESTAMPS[-1] + timedelta(seconds=self.uniform(-4000, 4000)),
                datetime(2025, 1, 1) + timedelta(seconds=self.uniform(0, 400 * 86400)),
            ]
        )
        cents = self.choices(
            [
                10_00,
                -10_00,
                0,
                round(self.lognormvariate(8, 1.5)),
                99_999_999_99,
                -99_999_999_99,
            ],
            [40, 8, 2, 50, 0.5, 0.5],
        )[0]
        values = (
            user,
            self.choice([1, 1, self.randrange(40)]),
            timestamp,
            Decimal(cents) / 100,
        )
        return self.key(), *map(self.or_null, values)

    def stored(self) -> list[tuple]:
        rows = [self.payment() for _ in range(3000)]
        noon = datetime(2025, 6, 1, 12)
        for user in range(100, 300):
            rows.append(
                (
                    self.key(),
                    user,
                    2,
                    noon + timedelta(seconds=self.uniform(0, 100)),
                    Decimal("49.99"),
                )
            )
        for user in range(400, 440):
            for day, offset in [(0, 0), (0, 1), (1, 0), (1, 1)]:
                rows.append(
                    (
                        self.key(),
                        user + offset,
                        3,
                        noon + timedelta(day, offset * 60),
                        Decimal(user),
                    )
                )
        for day in (0, 7, 7, 14, 21, 29):
            rows.append((self.key(), 500, 4, noon + timedelta(day), Decimal("9.99")))
        edge_cases = [
            (501, None, None),
            (502, noon, None),
            (503, None, Decimal(5)),
            (504, datetime(1969, 12, 31, 23, 59, 50), Decimal("85.50")),
            (504, datetime(1970, 1, 1, 0, 0, 10), Decimal("114.50")),
            (505, noon, Decimal(10)),
            (505, noon, Decimal(-10)),
            (2**31 - 1, noon, Decimal("0.10")),
        ]
        rows += [
            (self.key(), user, 5, timestamp, amount)
            for user, timestamp, amount in edge_cases
        ]
        self.shuffle(rows)
        return rows

    def incoming(self, stored_rows: list[tuple]) -> list[tuple]:
        hot_key, payments = self.key(), [self.payment()]
        for _ in range(1500):
            new = self.payment()
            backdated = (
                self.key(),
                self.randrange(500, 507),
                5,
                datetime(2025, 5, self.randrange(25, 32)),
                new[4],
            )
            duplicates = [
                self.choice(stored_rows),
                self.choice(payments),
                (self.choice(stored_rows)[0], *new[1:]),
            ]
            payments += self.choices(
                [new, backdated, (hot_key, *new[1:]), *duplicates], [50, 1, 35, 5, 5, 5]
            )
        start = datetime(2026, 1, 1)
        rows = [
            (i * 10**9 - 5, i // 100, start + timedelta(hours=i // 50 * 12), *row)
            for i, row in enumerate(payments)
        ]
        self.shuffle(rows)
        return rows

    def texts(self, keys: list[str], edge_case_rate: float) -> list[str | None]:
        key, *values = self.payment()
        key = self.choice([key, key, keys[0], self.choice(keys)])
        key_variants = [key, key.upper(), key.replace("-", ""), f"{{{key}}}"]
        valid = [
            self.choice(key_variants),
            *("NA" if value is None else str(value) for value in values),
        ]
        edge_cases = [
            [f"{{{key}", f" {key}", key + "-", key[1:], "NULL", None],
            EDGE_CASE_NUMBER_STRINGS,
            EDGE_CASE_NUMBER_STRINGS,
            EDGE_CASE_TIMESTAMP_STRINGS,
            EDGE_CASE_NUMBER_STRINGS,
        ]
        return [
            self.choice(cases) if self.random() < edge_case_rate else text
            for text, cases in zip(valid, edge_cases)
        ]

    def keys_to_repeat(self, stored_rows: list[tuple]) -> list[str]:
        return [self.key() for _ in range(50)] + [row[0] for row in stored_rows[:50]]

    def staged(self, stored_rows: list[tuple]) -> list[tuple]:
        keys = self.keys_to_repeat(stored_rows)
        return [
            (row_id, *self.texts(keys, 0.25))
            for row_id in self.sample(range(-10, 10_000), 1500)
        ]

    def uploads(self, stored_rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        keys, files, lines = (
            self.keys_to_repeat(stored_rows),
            [],
            [(999, "a line of no upload")],
        )
        for file_id in range(-2, 70):
            column_order = self.sample(range(5), 5)
            header = self.choice(["", "\ufeff"]) + ",".join(
                self.field(CSV_NAMES[i]) for i in column_order
            )
            num_rows, edge_case_rate = (
                (900, 0)
                if file_id == 9
                else (self.randrange(25), self.choice([0, 0, 0.03]))
            )
            rows = (self.texts(keys, edge_case_rate) for _ in range(num_rows))
            body = [
                ",".join(self.field(row[i]) for i in column_order) for row in rows
            ] + self.choice([[], ["", "  "]])
            if file_id % 7 == 0:
                malformed = [
                    header,
                    'a"b',
                    '"open',
                    "1,2,3,4,5,",
                    ",,,,",
                    self.key(),
                    '"' + 'x""' * 20_000 + '"',
                ]
                body += [malformed[file_id // 7 % len(malformed)]] * 2
            self.shuffle(body)
            name = (
                EDGE_CASE_FILE_NAMES[file_id - 20]
                if 0 <= file_id - 20 < len(EDGE_CASE_FILE_NAMES)
                else "daily.csv"
            )
            header = (
                EDGE_CASE_HEADERS[file_id - 40]
                if 0 <= file_id - 40 < len(EDGE_CASE_HEADERS)
                else header
            )
            versions = [body, body, body[::-1], [], []] if file_id % 10 == 0 else [body]
            for version_index, version in enumerate(versions):
                files.append(
                    (
                        file_id + 100 * version_index,
                        name,
                        datetime(2026, 1, self.randrange(14, 18)),
                        header,
                    )
                )
                lines += [(files[-1][0], line) for line in version]
        numbered_lines = [(3 * i, *line) for i, line in enumerate(lines)]
        self.shuffle(numbered_lines)
        return files, numbered_lines

    def field(self, text: str | None) -> str:
        text = text or ""
        return f'"{text}"' if "," in text or self.random() < 0.1 else text

    def requests(self) -> list[tuple]:
        rows = []
        for request_id in range(500):
            start = date(2025, 1, 1) + timedelta(self.randrange(400))
            typical_range = start, start + timedelta(
                self.choice([-1, 0, 1, 31, 32, 33, self.randrange(400)])
            )
            date_range = self.choice(
                [
                    typical_range,
                    typical_range,
                    (date.min, date.max),
                    (date(1969, 12, 31), start),
                ]
            )
            user = self.choice(
                [HOT_USER, self.randrange(-5, 70), self.randrange(498, 508)]
            )
            (endpoint,) = self.choices(
                list(ENDPOINT_WEIGHTS), ENDPOINT_WEIGHTS.values()
            )
            requested_at = datetime(2025, 12, 31) + timedelta(
                hours=12 * self.randrange(35)
            )
            rows += [
                (
                    request_id,
                    requested_at,
                    endpoint,
                    user,
                    *map(self.or_null, date_range),
                )
            ] * self.choice([1, 1, 3])
        return rows

    def verdicts(self) -> list[tuple]:
        flagged = [(user, None, True) for user in (400, 400, 430, 11, 9999)]
        return flagged + [
            (self.randrange(450), datetime(2026, 1, 5), self.or_null(False, 0.3))
            for _ in range(200)
        ]
