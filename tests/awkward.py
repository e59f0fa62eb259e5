"""Generate a small, fully synthetic test archive that is far dirtier than real data.

The data is skewed: a third of the rows share one id, account, file or timestamp. Timestamps cluster around
DST transitions and window boundaries, deliveries arrive out of order, and lines from different files are interleaved.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txnlake import schema

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NULL",
    "n/a",
    "é😀",
    '"',
    '""',
    'a,"b"',
    "back\\slash\\",
    "#hash",
    "\tx",
]
MULTILINE_TEXT = ["two\nlines", "windows\r\nlines", "return\r", "\n"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-0.0",
    "-0.004",
    "0.005",
    "1.005",
    "-1.005",
    ".75",
    "5.",
    "+7.25",
    " 12.50 ",
    "1.5E3",
    "10000",
    "10000.004",
    "-10000.01",
    "9999999999.994",
    "9999999999.995",
    "1e400",
    "1e-30",
    "12,50",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1_000",
    "\t5",
    "١٢",
    "-",
    ".",
    "1e",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "null",
    "2026-03-08",
    " 2026-03-08 02:30:00 ",
    "2026-03-08T02:30:00.5",
    "2026-02-29",
    "2026-03-08T24:00:00",
    "2026-03-08T10:00",
    "2026-03-08T10:00:00Z",
    "2026-03-08T10:00:00.1234567",
    "2026-3-8",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 12:00:00",
    "1969-12-31T23:59:59.999999",
    "9999-12-30",
]
DST_TRANSITION = dt.datetime(2026, 3, 8, 2, 30)
_WINDOW_MINUTES = (0, 1, 15, 24 * 60, 72 * 60)
TIME_GAPS = [
    dt.timedelta(minutes=minutes, microseconds=micros)
    for minutes in _WINDOW_MINUTES
    for micros in (0, 1)
]


class _RandomSampler(random.Random):
    def mostly(self, typical_values, edge_cases):
        return self.choice(edge_cases if self.random() < 0.15 else typical_values)

    def skewed(self, hot_key, other_key):
        return hot_key if self.random() < 1 / 3 else other_key

    def moment(self) -> dt.datetime:
        return DST_TRANSITION + self.choice([0, 1, 1, 2, -1, 3]) * self.choice(
            TIME_GAPS
        )

    def amount(self) -> Decimal:
        typical = Decimal(round(self.lognormvariate(10, 2.5))).scaleb(-2) * self.choice(
            [1, 1, 1, -1]
        )
        boundary = self.choice([Decimal("10000.00"), Decimal("0.00"), typical])
        return self.choice([typical, typical, Decimal("2500.00"), boundary])

    def text_fields(self, edge_cases) -> dict:
        padded = [" online ", "pos\xa0", " Failed", "pending ", "UNKNOWN_STATUS"]
        return {
            "transaction_id": self.mostly(
                [self.skewed("placeholder", f"t{self.randrange(700)}")], edge_cases
            ),
            "account_id": self.mostly(
                [self.skewed("clearing", f"a{self.randrange(12)}")], edge_cases
            ),
            "transaction_type": self.mostly(
                schema.TRANSACTION_TYPES, [*edge_cases, "deposit"]
            ),
            "channel": self.mostly(schema.CHANNELS[:4], edge_cases + padded),
            "amount": self.mostly([str(self.amount())], EDGE_CASE_AMOUNTS),
            "currency": self.mostly(schema.CURRENCIES, [*edge_cases, "eur"]),
            "status": self.mostly(schema.STATUSES, edge_cases + padded),
            "transaction_timestamp": self.mostly(
                [self.moment().isoformat()], EDGE_CASE_TIMESTAMPS
            ),
        }

    def feed_date(self) -> dt.date:
        return DST_TRANSITION.date() + dt.timedelta(
            days=self.choice([-9, -1, 0, 1, 1, 3, 4, 5, 30])
        )


def _generate_booked_transactions(sampler: _RandomSampler) -> list[dict]:
    return [
        {
            "transaction_id": f"t{i}" if i else "placeholder",
            "account_id": sampler.mostly(
                [sampler.skewed("clearing", f"a{sampler.randrange(12)}")],
                ["", " ", "é😀", f"b{i}", f"c{i}"],
            ),
            "transaction_type": sampler.mostly(
                ["DEPOSIT", "DEPOSIT", "PAYMENT"], EDGE_CASE_TEXT
            ),
            "channel": sampler.mostly(schema.CHANNELS[:3], ["pos", ""]),
            "amount": sampler.mostly(
                [sampler.amount()],
                [None, None, None, Decimal("9999999999.99"), Decimal("-0.01")],
            ),
            "currency": sampler.mostly(schema.CURRENCIES, [None, ""]),
            "status": sampler.choice(schema.STATUSES),
            "transaction_timestamp": sampler.moment()
            - dt.timedelta(days=sampler.choice([0, 0, 0, 31, 95, 200])),
        }
        for i in [0, *range(450, 1250)]
    ]


def _generate_feed_lines(sampler: _RandomSampler) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = text or ""
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text or "," in text or sampler.random() < 0.1 else text

    def generate_csv_lines(columns, num_records: int, prefix: str = "") -> list[str]:
        lines = [prefix + ",".join(map(format_csv_field, columns))]
        for _ in range(num_records):
            values = sampler.text_fields([*EDGE_CASE_TEXT, "return\r"])
            line = ",".join(
                format_csv_field(values.get(column, str(sampler.randrange(99))))
                for column in columns
            )
            malformed_lines = [
                "",
                " ",
                lines[0],
                line + ",more",
                line + '"',
                '"' + line,
                line.rpartition(",")[0],
            ]
            lines.append(sampler.mostly([line], malformed_lines))
        return lines

    original = generate_csv_lines(schema.FIELDS, 30)
    files = {
        "large.csv": generate_csv_lines(schema.FIELDS, 300),
        "original.csv": original,
        "again, unchanged.csv": list(original),
        "again/reordered.csv": [original[0], *reversed(original[1:])],
        "_marked.csv": generate_csv_lines(schema.FIELDS[::-1], 40, "﻿"),
        "other columns.csv": generate_csv_lines(
            ["terminal", *schema.FIELDS[1:], "amount", ""], 40
        ),
        "header only.csv": generate_csv_lines(schema.FIELDS, 0),
        "broken header.csv": generate_csv_lines(schema.FIELDS, 5, 'x"'),
        "empty header.csv": ["", "one", "one,two"],
    }
    interleave_order = [name for name, lines in files.items() for _ in lines]
    sampler.shuffle(interleave_order)
    return [
        {"line_seq": 3 * i - 100, "file_name": name, "line_text": files[name].pop(0)}
        for i, name in enumerate(interleave_order)
    ]


def _generate_tables(seed: int) -> dict[str, list[dict]]:
    sampler = _RandomSampler(seed)
    edge_cases = EDGE_CASE_TEXT + MULTILINE_TEXT
    feed = [
        {
            "arrival_seq": arrival_seq,
            "feed_date": sampler.feed_date(),
            **sampler.text_fields(edge_cases),
        }
        for arrival_seq in sampler.sample(range(-500, 5000), 1200)
    ]
    reject_reasons = [
        "INVALID_STATUS;",
        "INVALID_STATUS;INVALID_CHANNEL;",
        "A;;A; B",
        "",
    ]
    quarantined = [
        sampler.text_fields(edge_cases)
        | {
            "amount": sampler.mostly([sampler.amount()], [None]),
            "reject_reason": sampler.choice(reject_reasons),
            "feed_date": sampler.feed_date(),
        }
        for _ in range(300)
    ]
    checks = [
        {"column_name": column, "check_kind": kind, "accepted": accepted}
        for column in ("transaction_id", "currency", "amount", "Currency")
        for kind, accepted in [
            ("not_null", None),
            ("unique", None),
            ("positive", None),
            ("accepted_values", None),
            ("accepted_values", []),
            ("accepted_values", ["EUR", None, "", "EUR", "placeholder"]),
        ]
    ]
    return {
        "raw_transactions": feed,
        "feed_lines": _generate_feed_lines(sampler),
        "booked_transactions": _generate_booked_transactions(sampler),
        "quarantined_transactions": quarantined + quarantined[:40],
        "column_checks": [
            {"check_id": check_id, **check} for check_id, check in enumerate(checks)
        ],
        "delivery_controls": [
            {
                "control_id": control_id,
                "feed_date": sampler.feed_date(),
                "batch_no": sampler.randrange(2),
                "row_count": sampler.mostly([sampler.randrange(200)], [None]),
                "amount_total": sampler.mostly([sampler.amount()], [None]),
            }
            for control_id in range(20)
        ],
    }


def write_archive(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write the six tables as Parquet and return the directory path. If `empty` is set, write only their schemas."""
    schemas = [
        schema.FEED_SCHEMA,
        schema.LINES_SCHEMA,
        schema.BOOKED_SCHEMA,
        schema.QUARANTINED_SCHEMA,
    ]
    schemas += [schema.COLUMN_CHECKS_SCHEMA, schema.DELIVERY_CONTROLS_SCHEMA]
    for (name, rows), table_schema in zip(_generate_tables(seed).items(), schemas):
        table = pa.Table.from_pylist(
            [] if empty else rows, to_arrow_schema(table_schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
