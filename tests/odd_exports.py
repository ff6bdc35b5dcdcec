"""Small export folders with far more data quality issues than real ones. All data is synthetic.

Items, visitors and timestamps are sampled from small pools, so ties, duplicates and boundary-value
time gaps are common.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.sources.datasets import CATS, EVENTS, PROPS, Dataset
from tests.support import day, millis

ITEMS = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 0, -3, 2**63 - 1, None]
VISITORS = [1, 1, 1, 2, 3, 4, 0, -(2**63), None]
EVENT_NAMES = (
    ["view"] * 8 + ["addtocart"] * 4 + ["transaction"] * 5 + ["View", "view ", "", None]
)
PROPERTIES = (
    ["categoryid"] * 4
    + ["available"] * 4
    + ["price"] * 2
    + ["Available", "é", "", None]
)
VALUES = {
    "categoryid": [
        "1",
        "2",
        "3",
        "4",
        "5",
        "7",
        "9",
        "12",
        "12.7",
        " 12\t",
        "+3",
        "25",
        "99",
    ],
    "available": ["0", "0", "1", "1", "0.5", ".", "1.0", "-0", "2", "3000000000"],
    "price": [
        "1",
        "49.90",
        "0.5",
        "999999999.99",
        "1234567890",
        "1.234",
        "12,50",
        " 5",
        "5\n",
    ],
}
INVALID_VALUES = [
    None,
    "",
    "n/a",
    "1e3",
    "0x1F",
    "1 2",
    "١٢",
    "9" * 20,
    "1 ",
    "\U0001f600",
    "～",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -1500,
    1_704_067_200,
    2**63 - 1,
    -(2**63),
    253_402_300_800_000,
]
EDGE_CASE_TIMESTAMPS += [
    253_402_300_799_999,
    -62_135_596_800_000,
    -62_135_596_801_000,
    millis(days=3650),
]
DAYS = [
    0,
    1,
    2,
    7,
    8,
    30,
    31,
    59,
    89,
    90,
    91,
    110,
    111,
    112,
    118,
    119,
    120,
    123,
    124,
    125,
]
SECONDS = [
    0,
    1,
    59,
    60,
    1800,
    1801,
    3600,
    3601,
    12600,
    14399,
    14400,
    16200,
    84600,
    86399,
]
LAGS = [1, 1, 1, 1, 0, 2, 7, 8, 30, -1]

# A root, a 14-node chain, duplicates, multiple parents, an unknown parent, cycles and null IDs.
CATEGORY_TREE = [
    (1, None),
    (2, 1),
    (2, 1),
    (3, 2),
    (3, 1),
    (4, 404),
    (5, 5),
    (6, 7),
    (7, 8),
    (8, 6),
    (9, 7),
]
CATEGORY_TREE += [
    (9, None),
    (None, 1),
    (None, None),
    (12, 3),
    *((n + 1, n) for n in range(12, 25)),
]

# Duplicates, requests on and one day after the cutoff, an unknown visitor and a null visitor ID.
ERASURE_REQUESTS = [
    (3, day(0)),
    (3, day(0)),
    (0, day(126)),
    (4, day(127)),
    (99, day(1)),
]
ERASURE_REQUESTS += [(None, day(1))]

MALFORMED_LINES = [
    "",
    "   ",
    ",",
    ",,,",
    ",,,,",
    "export interrupted",
    "1",
    "1,2,3,4,5,6",
    '"1","2"',
]
MALFORMED_NUMBERS = ["NULL", "12.0", " 12", "12 ", '"12"', "+12", "1.7E+12", "9" * 20]
MALFORMED_NUMBERS += ["١٢", '""', "-"]


def write_dirty_exports(folder: Path, seed: int) -> str:
    """Write randomly generated dirty exports to a folder and return its path."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(2500)]
    # Add a burst that spans a four-hour bucket boundary, and an order containing every item.
    events += [
        (millis(14370 + 3 * n), 7, "view", n % 4, None, day(1)) for n in range(25)
    ]
    events += [(millis(), 2, "transaction", item, 1000, day(1)) for item in range(40)]
    props = [_random_property(rng) for _ in range(700)]
    props += [
        (millis(), 20, "categoryid", "1", day(1)),
        (millis(), 21, "available", "1", day(1)),
    ]
    props += [
        (None, 22, "categoryid", "1", day(1)),
        (millis(), 23, "title", 'a "b", c', day(1)),
    ]
    rows_by_dataset = {
        CATS.name: CATEGORY_TREE,
        EVENTS.name: events + rng.sample(events, 300),
        PROPS.name: props + rng.sample(props, 150),
    }
    return _write_export_tables(folder, rows_by_dataset, rng)


def write_exports(folder: Path, rows_by_dataset: dict[str, list[tuple]]) -> str:
    """Write the given rows for each dataset to a folder and return its path."""
    return _write_export_tables(folder, rows_by_dataset, random.Random(0))


def write_empty_exports(folder: Path) -> str:
    """Write empty exports to a folder and return its path."""
    return write_exports(folder, {CATS.name: [], EVENTS.name: [], PROPS.name: []})


def _random_timestamp_and_delivery(rng: random.Random, odd_share: float) -> tuple:
    days = rng.choice(DAYS)
    timestamp_ms = millis(rng.choice(SECONDS), days) + rng.choice([0, 999])
    if rng.random() < odd_share:
        timestamp_ms = rng.choice(EDGE_CASE_TIMESTAMPS)
    return timestamp_ms, day(min(days + rng.choice(LAGS), 126))


def _random_event(rng: random.Random) -> tuple:
    timestamp_ms, delivery_date = _random_timestamp_and_delivery(rng, odd_share=0.08)
    event = rng.choice(EVENT_NAMES)
    has_transaction_id = rng.random() < (0.9 if event == "transaction" else 0.03)
    transaction_id = rng.randrange(70) if has_transaction_id else None
    return (
        timestamp_ms,
        rng.choice(VISITORS),
        event,
        rng.choice([*ITEMS, 404]),
        transaction_id,
        delivery_date,
    )


def _random_property(rng: random.Random) -> tuple:
    timestamp_ms, delivery_date = _random_timestamp_and_delivery(rng, odd_share=0.04)
    name = rng.choice(PROPERTIES)
    value = rng.choice(
        VALUES[name] if name in VALUES and rng.random() < 0.85 else INVALID_VALUES
    )
    return timestamp_ms, rng.choice(ITEMS), name, value, delivery_date


def _lines(rng: random.Random, dataset: Dataset, rows: list[tuple]) -> list[tuple]:
    """Render rows as lines of malformed CSV files with valid, invalid, blank or missing headers."""
    headers = [dataset.header, dataset.header.upper(), "", None]
    files = {f"{dataset.name}_{n}.csv": [header] for n, header in enumerate(headers)}
    for row in rows:
        fields = [
            _format_csv_field(rng, value, dtype)
            for value, dtype in zip(row, dataset.fields.values())
        ]
        lines = files[rng.choice(list(files))]
        lines.append(",".join(fields))
        if rng.random() < 0.1:
            lines.append(rng.choice([*MALFORMED_LINES, dataset.header]))
    files["only_header.csv"] = [dataset.header]
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if rows and line is not None
    ]


def _format_csv_field(rng: random.Random, value, dtype: str) -> str:
    if dtype != "string" and rng.random() < 0.04:
        return rng.choice(MALFORMED_NUMBERS)
    text = "" if value is None else str(value).replace("\n", "")
    return '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text


def _write_export_tables(
    folder: Path, rows_by_dataset: dict[str, list[tuple]], rng: random.Random
) -> str:
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    line_fields = {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    for dataset in (CATS, EVENTS, PROPS):
        fields = {name: arrow_types[dtype] for name, dtype in dataset.fields.items()}
        if dataset is not CATS:
            fields["delivered"] = pa.date32()
        _write_table(
            folder / f"raw_{dataset.name}.parquet",
            fields,
            rows_by_dataset[dataset.name],
        )
        lines = _lines(rng, dataset, rows_by_dataset[dataset.name])
        _write_table(folder / f"{dataset.name[:-1]}_lines.parquet", line_fields, lines)
    request_fields = {"visitorid": pa.int64(), "requested": pa.date32()}
    requests = ERASURE_REQUESTS if rows_by_dataset[EVENTS.name] else []
    _write_table(folder / "erasure_requests.parquet", request_fields, requests)
    return str(folder)


def _write_table(path: Path, fields: dict, rows: list[tuple]) -> None:
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)
