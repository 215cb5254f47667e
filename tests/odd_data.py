"""A small retail dataset of mostly dirty data. All of it, including malformed text, is synthetic.

Keys are skewed: one customer, one stock code and one invoice each account for about a third of the
lines. Values have low cardinality, so ties, duplicates and equal timestamps are common, and every
column contains nulls.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillhouse import schemas
from tillhouse.sources.csv_source import ENCODING, HEADER

SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "invoice_text": schemas.INVOICE_TEXT,
    "invoice_csv": schemas.SOURCE_LINES,
    "invoice_feed": schemas.INVOICE_FEED,
    "segment_rules": schemas.SEGMENT_RULES,
}

EDGE_CASE_CODES = [
    "POST",
    " post ",
    "m",
    "BANK CHARGES",
    "DOT",
    "C2",
    "",
    " ",
    "POST\t",
    " 610000a",
]
EDGE_CASE_DESCRIPTIONS = [
    *(
        "",
        "  ",
        "\tMUG",
        "MUG ",
        " mug ",
        "Unknown Product",
        "BRASS LANTERN",
        "Lantern",
    ),
    *(
        'FRAME 7" WIDE, RED',
        '"',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "£5 CRÈME",
        "x" * 4000,
    ),
    *("\U0001f381 BOX", "ＢOX"),
]
COUNTRIES = ["Avelmark"] * 12 + [
    "AVELMARK",
    " Avelmark ",
    "Brenvolt",
    "Ilvaréne",
    "",
    'A, "B"',
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 12, 24, 0, -1, -7]
PRICES = ["2.5"] * 6 + [
    "1",
    "2.55",
    "0.005",
    "0.001",
    "0.25",
    "25",
    "250.1234",
    "0",
    "-1.255",
]

# The last of these falls in a daylight-saving gap of the tests' time zone.
EDGE_CASE_TIMESTAMPS = [
    "2023-01-31 23:59:59.999999",
    "2023-02-01",
    "2023-09-01",
    "2023-03-26 01:30",
]

EDGE_CASE_RAW_VALUES = {
    "quantity": [
        "12.0",
        "12.7",
        "-0.9",
        " 3 ",
        "+4",
        ".5",
        "1e3",
        "n/a",
        "12 pcs",
        "2147483648",
    ],
    "invoice_date": [
        *("2023-03-26T01:30", " 2023-03-04 09:15 ", "3/26/2023 1:30", "2/30/2023 9:15"),
        *(
            "2023-02-30 10:00:00",
            "2023-03-04",
            "2023-03-04 24:00",
            "2023-03-04 09:15Z",
            "pending",
        ),
    ],
    "price": [
        "2.5499999999999998",
        "0.00005",
        " 2.5 ",
        "2,55",
        "£2.55",
        "NaN",
        "1" * 15,
        "\t1",
    ],
    "customer_id": ["7.0", " 8.9 ", "5000000000.0", "9" * 19, "guest", "#7.0"],
}

RULES = [
    (1, "tiers", 2, "Anyone", None, None, None, None, None, None),
    (2, "tiers", 1, "Recent", 4, None, None, None, None, None),
    (3, "tiers", 1, "Rich", None, None, None, None, 4, 9),
    (4, "Tiers", 1, "Never", 4, 2, None, None, None, None),
    (5, "gaps", -3, "Middle", 2, 4, 2, 4, 0, 4),
]


def generate_edge_case_lines(rng: random.Random, count: int) -> list[dict]:
    lines = []
    while len(lines) < count:
        invoice_no = 1 if rng.random() < 1 / 3 else rng.randrange(2, 120)
        product_id = (
            0 if rng.random() < 1 / 3 else min(rng.randrange(40), rng.randrange(40))
        )
        prefix = rng.choice([""] * 12 + ["C", "C", "c", " C"])
        base_date = datetime(2021, 11, 1) + timedelta(
            days=7 * invoice_no + rng.choice([0] * 6 + [1, 20])
        )
        timestamp = (
            datetime.fromisoformat(rng.choice(EDGE_CASE_TIMESTAMPS))
            if rng.random() < 0.05
            else base_date
        )
        description = f"ITEM {product_id + (product_id % 7 > 0 and rng.random() < 0.2)}"
        row = {
            "invoice": "" if rng.random() < 0.01 else f"{prefix}{invoice_no}",
            "stock_code": (
                rng.choice(EDGE_CASE_CODES)
                if rng.random() < 0.1
                else str(610000 + product_id)
            ),
            "description": (
                rng.choice(EDGE_CASE_DESCRIPTIONS)
                if product_id > 20 or rng.random() < 0.003
                else description
            ),
            "quantity": rng.choice(QUANTITIES) * (-1 if prefix else 1),
            "invoice_date": timestamp,
            "price": Decimal(rng.choice(PRICES)),
            "customer_id": (
                2**40 if rng.random() < 1 / 3 else (invoice_no + rng.randrange(2)) % 37
            ),
            "country": rng.choice(COUNTRIES),
        }
        row = {
            column: None if rng.random() < 0.04 else value
            for column, value in row.items()
        }
        lines += [row] * rng.choice([1] * 12 + [2, 3])
    return lines


def _build_fixed_edge_case_lines() -> list[dict]:
    timestamp = datetime(2023, 11, 5)
    price = Decimal("0.01")
    rows = [
        (None,) * 8,
        ("C900", "700001", "ONLY CANCELLED", None, timestamp, price, 90, "Nowhere"),
        ("C901", "700002", "HUGE", -(2**31), timestamp, price, 91, "Avelmark"),
        ("902", "700002", "HUGE", 2**31 - 1, timestamp, price, 91, "Avelmark"),
        ("902", "700002", "HUGE", 2**31 - 1, timestamp, price, 91, "Avelmark"),
        ("903", "700003", "NEVER PRICED", 4, timestamp, None, 92, "Unpriced"),
        (None, "700004", "NO INVOICE", 1, timestamp, price, 93, "Avelmark"),
        ("904", "700005", "UNDATED", 1, None, price, 94, "Avelmark"),
    ]
    return [dict(zip(schemas.LINE_COLUMNS, row)) for row in rows]


def _to_raw_row(rng: random.Random, row: dict, corruption_rate: float) -> dict:
    raw_row = {
        column: None if value in (None, "") else str(value)
        for column, value in row.items()
    }
    overrides = {
        column: rng.choice(values)
        for column, values in EDGE_CASE_RAW_VALUES.items()
        if rng.random() < corruption_rate
    }
    return {**raw_row, **overrides}


def _to_csv_record(raw_row: dict, quote_all: bool = False) -> str:
    fields = [(value or "").replace("\n", " ") for value in raw_row.values()]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"')
            else field
        )
        for field in fields
    )


def generate_edge_case_files() -> dict[str, list[bytes]]:
    """Return the encoded physical lines of each test CSV file, keyed by file name."""
    rng = random.Random(3)

    def generate_records(
        count: int, corruption_rate: float, quote_all: bool = False
    ) -> list[str]:
        return [
            _to_csv_record(_to_raw_row(rng, row, corruption_rate), quote_all)
            for row in generate_edge_case_lines(rng, count)
        ]

    malformed_records = [
        "",
        "  ",
        "end of page",
        '7,1,"CUT, NO END',
        "1,2,3,4,5",
        "1,A,B,1,,1,1,X,extra",
    ]
    files = {
        "clean.csv": [HEADER, *generate_records(80, 0)],
        "dirty é+%.csv": [
            HEADER,
            *generate_records(120, 0.3),
            *malformed_records,
            ",,,,,,,",
            '8,A,B,1,,1,1,"X, Y',
        ],
        "quoted.csv": [
            '"In,voice",Code,Name,Qty,Date,Price,Id,Land',
            *generate_records(60, 0.05, True),
        ],
        "header_only.csv": [HEADER],
        "blank_header.csv": ["", *generate_records(2, 0)],
    }
    return {
        name: [text.encode(ENCODING, "replace") for text in lines]
        for name, lines in files.items()
    }


def generate_edge_case_feed() -> list[dict]:
    """Return shuffled feed rows with duplicates, late arrivals and identical lines with different IDs."""
    rng = random.Random(2)
    feed = []
    for line_id, row in enumerate(generate_edge_case_lines(rng, 500), start=1):
        delay = timedelta(
            days=rng.choice([-1, 0, 0, 0, 3, 4, 60]), minutes=rng.choice([0, 5])
        )
        sent_at = (row["invoice_date"] or datetime(2024, 1, 1)) + delay
        feed += [{"line_id": line_id, "sent_at": sent_at, **row}] * rng.choice(
            [1, 1, 1, 2, 3]
        )
    rng.shuffle(feed)
    return feed


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(1)
    return {
        "invoice_lines": generate_edge_case_lines(rng, 1500)
        + _build_fixed_edge_case_lines(),
        "invoice_text": [
            _to_raw_row(rng, row, 0.3) for row in generate_edge_case_lines(rng, 400)
        ],
        "invoice_csv": [
            (name, line_no, content)
            for name, lines in generate_edge_case_files().items()
            for line_no, content in enumerate(lines, start=1)
        ],
        "invoice_feed": generate_edge_case_feed(),
        "segment_rules": RULES,
    }


def write_data_dir(directory: Path, tables: dict[str, list]) -> str:
    """Write each input table to the directory as Parquet; omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_source_files(
    directory: Path, files: dict[str, list[bytes]], line_ending: bytes = b"\n"
) -> str:
    """Write source files to a directory and return its path."""
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(
            b"".join(content + line_ending for content in lines)
        )
    return str(directory)
