"""An edge-case test dataset. All data, including emails and corrupted lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventmart.functions.times import to_epoch_ms
from eventmart.sources.dataset import TABLE_SCHEMAS
from eventmart.tables import EVENT_COLUMNS, EXPORT_COLUMNS, USER_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_USER_ID = 7
USER_IDS = [-(2**63), 2**63 - 1, 2**53 + 1, -5, *range(40)]
EVENT_IDS = [-(2**63), 2**62, 2**53 + 1, *range(-70, 700)]
ITEM_IDS = [-(2**63), 2**63 - 1, *range(14)]

STANDARD_EVENT_TYPES = [
    "view",
    "view",
    "add_to_cart",
    "add_to_cart",
    "purchase",
    "remove_from_cart",
]
EDGE_CASE_EVENT_TYPES = [
    *(
        "",
        "  ",
        "\tview",
        "view ",
        " VIEW ",
        "Purchase",
        "ADD_TO_CART ",
        "NA",
        " NA",
        "null",
    ),
    *(
        'say "hi", twice',
        '"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "x" * 40_000,
    ),
    *("ÉVAL", "éval", "ПРОСМОТР", "￮", "\U0001f44d"),
]
EMAILS = [
    None,
    "",
    "  ",
    "NaN",
    "no-at-sign",
    "@",
    "\tp1@mail.example",
    " P1@Mail.Example ",
]
EMAILS += [f"p{number}@mail.example" for number in range(150)]
COUNTRIES = [
    None,
    "",
    "   ",
    "\t",
    "NA",
    " NA",
    "N/A",
    "de",
    "DE",
    " DE ",
    "Isles, Outer",
    "Övre",
]

# Near the min/max dates, the Gregorian cutover, the Unix epoch, New York DST changes and year end.
BASE_TIMESTAMPS = [
    datetime(1, 1, 4),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 11, 5, 1),
    datetime(2023, 11, 23, 18),
    datetime(2023, 11, 28, 5, 30),
    datetime(2023, 12, 31, 23, 59),
    datetime(2024, 3, 10, 1, 30),
    datetime(9999, 12, 1),
]
TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(milliseconds=1),
    timedelta(seconds=59, microseconds=999_999),
    timedelta(minutes=1),
    timedelta(minutes=30),
    timedelta(hours=24),
    timedelta(hours=168),
]
LOAD_TIMES = [
    datetime(2023, 11, 25, 18),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
]

ID_CELLS = [
    "7",
    "+007",
    "7.9",
    "-0.5",
    " 12 ",
    '"13"',
    "9007199254740993",
    "9223372036854775807.9",
]
ID_CELLS += [
    "-9223372036854775808",
    "9223372036854775808",
    "7.",
    ".5",
    "1e3",
    "\t7",
    "٣",
    "x",
]
EPOCH_CELLS = ["-1", "0", "9999999999999", "10000000000000", "+5", "5.0", " 5", '"17"']
TIME_CELLS = [
    "2024-03-10 02:30:00",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31T23:59:59.999999",
]
TIME_CELLS += [
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00",
]
TIME_CELLS += [
    "2024-01-01 10:00:00Z",
    "2024-01-01 10:00:00.1234567",
    " 2024-01-01",
    "epoch",
]
TEXT_CELLS = ["view", " View ", '"a,b"', '"say ""hi"""', '""""', "\\", "é"]
TEXT_CELLS += ['"' + 'ab""' * 9000 + '"']
EMPTY_CELLS = ["", '""', "NA", '"null"']
LENIENT_TIMES = [
    "02/29/2024 23:59-0530",
    "2024/03/10T02:30:00.123456789 UTC",
    "2024/01-01",
]
LENIENT_TIMES += [
    "0001-01-01 00:00+01",
    "9999-12-31 23:59-00:01",
    "2024-01-01 10:00 +18:01",
]
LENIENT_TIMES += [
    "2024-01-01Z",
    "2024-01-01 10:00z",
    "1582/10/10 00:00+18:00 ",
    "13/01/2024",
]
MALFORMED_CELLS = ['"open', 'in"side', '"a"b', ' "a"']


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    raw_events = [(key, *gen.event()) for key in gen.sample(EVENT_IDS, 400)]
    facts = {key: gen.event(nulls=0) for key in gen.sample(EVENT_IDS, 500)}
    facts |= {
        key: tuple(values) for key, *values in raw_events[:60] if None not in values
    }
    return {
        "clickstream": [*map(gen.click, gen.positions(900)), (2**41, 1, *[None] * 5)],
        "export_lines": gen.lines(EXPORT_COLUMNS),
        "user_lines": gen.lines(USER_COLUMNS),
        "event_lines": gen.lines(EVENT_COLUMNS),
        "user_feed": gen.feed([-1, 2, 3, 9], 3, lambda: (gen.user_id(), *gen.user())),
        "event_feed": gen.feed(
            [2, 3, 5, 9],
            9,
            lambda: (gen.choice(EVENT_IDS[:150]), gen.user_id(), *gen.event()[1:]),
        ),
        "raw_users": [(key, *gen.user()) for key in gen.sample(USER_IDS, 25)],
        "raw_events": raw_events,
        "dim_users": [
            (key, *gen.user(), *gen.lineage()) for key in gen.sample(USER_IDS, 25)
        ],
        "fact_events": [
            (key, *values, *gen.lineage()) for key, values in facts.items()
        ],
        "quarantined_users": gen.held(USER_COLUMNS, range(0, 300, 2)),
        "quarantined_events": gen.held(EVENT_COLUMNS, range(1, 300, 2)),
        "quarantine_mends": gen.mends(range(-5, 300)),
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet files and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def maybe(self, value, nulls=0.08):
        return None if self.random() < nulls else value

    def positions(self, count):
        return self.sample(range(-(10**6), 2**40, 999_983), count)

    def user_id(self):
        return HOT_USER_ID if self.random() < 1 / 3 else self.choice(USER_IDS)

    def time(self):
        return (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(TIME_DELTAS)
            + self.choice(TIME_DELTAS)
        )

    def event_type(self):
        return self.choice(
            EDGE_CASE_EVENT_TYPES if self.random() < 0.3 else STANDARD_EVENT_TYPES
        )

    def user(self):
        timestamps = self.maybe(self.time()), self.maybe(self.time())
        return (
            self.choice(EMAILS[: self.choice([8, len(EMAILS)])]),
            self.choice(COUNTRIES),
            *timestamps,
        )

    def event(self, nulls=0.08):
        values = self.user_id(), self.event_type(), self.time()
        return tuple(self.maybe(value, nulls) for value in values)

    def lineage(self):
        return self.choice(["shop", "Shop", ""]), self.choice(LOAD_TIMES)

    def click(self, position):
        values = (
            to_epoch_ms(self.time()),
            self.user_id(),
            self.event_type(),
            self.choice(ITEM_IDS),
        )
        transaction_id = self.maybe(self.randrange(60), nulls=0.7)
        return (
            position,
            self.choice([-2, 1, 4]),
            *map(self.maybe, values),
            transaction_id,
        )

    def feed(self, batches, batch_with_nulls, make_row):
        rows = [(batch_with_nulls, 2**41, *(None for _ in make_row()))]
        for position in self.positions(150):
            batch = self.choice(batches)
            row = list(make_row())
            if batch == batch_with_nulls:
                row[:2] = map(self.maybe, row[:2])
            rows += [(batch, position, *row)] * self.choice([1, 1, 1, 3])
        self.shuffle(rows)
        return rows

    def cell(self, name, dtype):
        sample = self.random()
        if sample < 0.1:
            return self.choice(MALFORMED_CELLS if sample < 0.01 else EMPTY_CELLS)
        if dtype == "bigint":
            edge_cases = EPOCH_CELLS if name == "timestamp" else ID_CELLS
            return self.choice(edge_cases) if sample < 0.35 else str(self.randrange(60))
        if dtype == "timestamp_ntz":
            return self.choice(TIME_CELLS if sample < 0.35 else TIME_CELLS[:4])
        return self.choice(TEXT_CELLS)

    def held_cell(self, name, dtype):
        if dtype == "timestamp_ntz" and self.random() < 0.2:
            return self.choice(LENIENT_TIMES)
        return self.maybe(self.cell(name, dtype))

    def held(self, columns, reject_ids):
        return [
            (key, *map(self.held_cell, columns, columns.values())) for key in reject_ids
        ]

    def mends(self, reject_ids):
        rows = []
        columns = USER_COLUMNS | EVENT_COLUMNS | {"USER_ID": "bigint"}
        for correction_id in self.positions(900):
            name, dtype = self.choice(list(columns.items()))
            target = self.maybe(self.choice(reject_ids)), self.maybe(name)
            correction = (
                self.choice([-1, 5]),
                correction_id,
                *target,
                self.held_cell(name, dtype),
            )
            rows += [correction] * self.choice([1, 1, 2])
        return rows

    def lines(self, columns):
        names = list(columns)
        headers = {
            "plain": names,
            "mixed": [*self.sample([*names, "note", ""], len(names) + 2), names[0]],
            "quoted": [f'"{name}"' for name in names],
            "misspelt": [names[0].upper(), f" {names[1]}", *names[2:]],
            "broken": [*names, 'no"te'],
            "blank": [""],
        }
        positions = sorted(self.positions(500), reverse=True)
        rows = [(positions.pop(), "only header", ",".join(names))]
        rows += [
            (positions.pop(), file, ",".join(header))
            for file, header in headers.items()
        ]
        for position in positions:
            file = self.choice(["plain", "plain", "mixed", "mixed", *headers])
            cells = [
                self.cell(name, columns.get(name.strip('"'))) for name in headers[file]
            ]
            num_fields = self.choice([0, 1, 3, len(cells) + 1, *[len(cells)] * 16])
            rows.append((position, file, ",".join([*cells, ""][:num_fields])))
        return rows
