"""Generate small synthetic test tables that cover the edge cases their schemas allow.

A hot key accounts for a third of each topic, and a sixth of the records share one timestamp. The other
timestamps lie on a coarse grid, so gaps often equal a threshold exactly. A key can appear in multiple
partitions, and offsets overlap between partitions. Some payloads are deliberately corrupted.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from keytally.sources.catalog import SCHEMAS
from tests.builders import arrow_table, json_payload

FIRST_DAY = datetime(2024, 3, 4, tzinfo=UTC)
EDGE_CASE_KEYS = [
    None,
    "",
    "HOT",
    "hot ",
    "é" * 300,
    'quote"\\\t\n',
    "\U0001f642",
    "～",
    "none",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "{}",
    "[]",
    "null",
    "17",
    "{'amount':1}",
    '{"in":{"page":"/","amount":1}}',
]
EDGE_CASE_NUMBERS = [
    None,
    True,
    False,
    "true",
    "12",
    "-2.7",
    "n/a",
    10.9,
    [3],
    2**31 - 1,
    -(2**31),
    5e9,
]
EDGE_CASE_TIMES = [
    *(None, 5, "2024-03-04", "2024-02-30T00:00:00Z"),
    *("2024-03-10 02:30:00", "2024-03-21 00:00:00+05:30"),
    *("2024-03-20T01:00:00.0019-18:00", "2024-03-04T01:00:00+18:01"),
    *(
        "0002-01-01T00:00:00Z",
        "1582-10-10T12:00:00Z",
        "1969-12-31T23:59:59.9999Z",
        "9999-01-01T00:00:00.5Z",
    ),
]
EDGE_CASE_LINES = [
    None,
    "",
    "!!!",
    " indented",
    "Café İstanbul ΟΔΟΣ 東京",
    "tab\tand\nbreak ",
    "long " * 2000,
]
PAGES = ["/", "", '/"q"\\', "/\U0001f642", "/～", *(f"/p{i}" for i in range(25))]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _DataGenerator(seed)
    rows_by_table = {
        "text_lines": generator.topic(400, generator.line),
        "color_votes": generator.topic(400, generator.vote),
        "bank_transactions": generator.topic(900, generator.posting),
        "payment_transactions": generator.topic(400, generator.payment),
        "page_views": generator.topic(3000, generator.view, visit_length=5),
        "user_themes": generator.topic(
            400,
            lambda *_: generator.choice([None, "", "dark", "dark", "Dark", "light"]),
        ),
        "count_records": generator.with_repeats(generator.topic(400, generator.count)),
        "bank_outbox": generator.outbox([None, 0, -7, 2**31 - 1]),
        "payment_outbox": generator.outbox(
            [None, 0.1, -1e-9, 1e21, math.nan, math.inf]
        ),
        "view_outbox": generator.outbox([None, *PAGES[:5]], [None, -1, 10, 2**40]),
        "documents": [
            (doc_id, generator.line(), generator.choice([None, "", "en"]))
            for doc_id in range(80)
        ],
    }
    for name, rows in rows_by_table.items():
        generator.shuffle(rows)
        pq.write_table(arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")


class _DataGenerator(random.Random):
    page_no = 0

    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def key(self) -> str | None:
        return (
            "hot"
            if self.random() < 1 / 3
            else self.mostly(f"user{int(self.expovariate(1 / 25))}", EDGE_CASE_KEYS)
        )

    def time(self) -> datetime:
        if self.random() < 1 / 6:
            return FIRST_DAY + timedelta(days=7)
        day = self.choice([0, 1, *range(3, 14)])
        minutes = self.choice([0, 1, 5, 11, 30, 60, 720])
        micros = self.choice([0, 0, 0, 1, -1])
        return FIRST_DAY + timedelta(days=day, minutes=minutes, microseconds=micros)

    def topic(
        self, min_records: int, make_value: Callable, visit_length: int = 1
    ) -> list[tuple]:
        events = []
        while len(events) < min_records:
            key, time = self.key(), self.time()
            for _ in range(visit_length):
                events += [(time, key, make_value(key, time))] * self.mostly(1, [2, 3])
                time += timedelta(minutes=self.choice([1, 1, 5, 30]))
        events.sort(
            key=lambda event: event[0]
            + timedelta(minutes=self.choice([0, 0, 0, 2, 12, 61, 3000]))
        )
        offsets, records = Counter(), []
        for time, key, payload in events:
            partition = self.choice([len(key or "") % 3] * 3 + [self.randrange(3)])
            offsets[partition] += self.mostly(1, [2, 1000])
            records.append(
                (2**32 + offsets[partition], partition, "renamed", time, key, payload)
            )
        return [*records, (0, 9, "renamed", FIRST_DAY, None, None)]

    def outbox(self, *column_choices: list) -> list[tuple]:
        rows = [
            (i * 2**30, self.key(), *map(self.choice, column_choices), self.time())
            for i in range(150)
        ]
        return self.with_repeats(rows)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        """Add random duplicates, plus enough copies of one row to make up about a third of the result."""
        return [
            *rows,
            *self.choices(rows, k=20),
            *[self.choice(rows)] * (len(rows) // 2),
        ]

    def line(self, _key=None, time: datetime = FIRST_DAY) -> str | None:
        subject = self.randrange(8)
        words = [
            f"W{int(self.paretovariate(0.4))} s{subject}_{self.randrange(10)}"
            for _ in range(5)
        ]
        return self.mostly(" ".join([*words, f"day{time.day}"]), EDGE_CASE_LINES)

    def vote(self, key, _time) -> str | None:
        color = self.mostly(
            self.choice(["green", "red", "blue"]),
            ["", "Red", " red", "red\r", "red,x", ",red"],
        )
        return self.mostly(f"{key},{color}", [None, "", "red", ","])

    def transaction(self, amount, time: datetime, **fields) -> str | None:
        timestamp = self.mostly(f"{time:%Y-%m-%dT%H:%M:%S.%f}Z", EDGE_CASE_TIMES)
        return self.mostly(
            json_payload(
                **fields, amount=self.mostly(amount, EDGE_CASE_NUMBERS), time=timestamp
            ),
            MALFORMED_PAYLOADS,
        )

    def posting(self, key, time) -> str | None:
        name = self.mostly(key, [None, "", 7, self.key(), f"alias{self.randrange(9)}"])
        return self.transaction(self.randrange(-3, 4), time, name=name)

    def payment(self, _key, time) -> str | None:
        return self.transaction(self.randrange(-80, 400) / 8, time)

    def view(self, key, _time) -> str | None:
        self.page_no = (self.page_no + self.choice([1, 1, 2, 7, 13])) % len(PAGES)
        duration = 1000 if self.random() < (0.9 if self.page_no % 2 else 0.1) else 10
        page = self.mostly(
            PAGES[self.page_no], [None, 5, "/", f"/rare{self.randrange(40)}"]
        )
        return self.mostly(
            json_payload(
                userId=key, page=page, duration=self.mostly(duration, EDGE_CASE_NUMBERS)
            ),
            MALFORMED_PAYLOADS,
        )

    def count(self, *_) -> bytes | None:
        value = self.mostly(self.randrange(6), [-1, -(2**63), 2**40])
        return self.choice(
            [value.to_bytes(8, "big", signed=True)] * 8 + [None, None, b"", b"\x00" * 9]
        )
