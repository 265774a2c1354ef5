"""Small input tables with edge-case rows and skewed keys.

All names, addresses and amounts are synthetic, and much of the text is intentionally malformed.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import SOURCES, STATUSES

TEXT = pa.string()
NUMBER = pa.float64()
INSTANT = pa.timestamp("us")
ARROW_SCHEMAS = {
    **{
        f"raw_{source.name}": pa.schema(
            {"line_no": pa.int64(), **dict.fromkeys(source.fields, TEXT)}
        )
        for source in SOURCES
    },
    "snapshot_rows": pa.schema(
        {
            "transaction_id": TEXT,
            "customer_id": TEXT,
            "transaction_date": pa.date32(),
            "transaction_amount": NUMBER,
            "transaction_status": TEXT,
            "transaction_type": TEXT,
            "qtty": NUMBER,
            "price": NUMBER,
            "customer_name": TEXT,
            "customer_email": TEXT,
            "run_at": INSTANT,
        }
    ),
    "deliveries": pa.schema(
        {
            "delivery_id": pa.int64(),
            "landed_at": INSTANT,
            **{f"{source.name}_csv": TEXT for source in SOURCES},
        }
    ),
    "movement_lists": pa.schema(
        {
            "list_id": pa.int64(),
            "types": pa.list_(TEXT),
            "qtds": pa.list_(NUMBER),
            "prices": pa.list_(NUMBER),
        }
    ),
}

EDGE_CASE_NAMES = [
    None,
    "Zê Orv",
    "Orv, Zê",
    'Kir "K" Nau',
    "back\\slash\\",
    "two\nlines",
    "𐌵𐌹𐌶",
    "ｚ",
    " padded ",
    '"',
    "x" * 3000,
]
MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A", "nan"]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "5.",
    ".5",
    "+2",
    " 3 ",
    "1e2",
    "1E-2",
    "1,5",
    "1d",
    "0x1p3",
    "1_0",
    "-inf",
    "NAN",
    ".",
    "1e",
    "7\n",
]
EDGE_CASE_VALUES_BY_FIELD = {
    "transaction_id": ["t1", "T1 ", "T01", " "],
    "customer_id": [
        "C001",
        "\tC02\xa0",
        "C000",
        "c01",
        "C01A",
        "  ",
        "C",
        "C03\n",
        "\u3000C4",
        "C999",
    ],
    "transaction_date": [
        "2024-2-9",
        "2024-02-30",
        "2023-02-29",
        "2024",
        "2024-01",
        "01/02/2024",
        "2024-01-02 10:00:00",
        " 2024-01-02",
        "2024-01-02\n",
        "0000-01-01",
        "12024-01-01",
        "2024-001-01",
    ],
    "transaction_amount": [*EDGE_CASE_NUMBERS, "Infinity", "+INF", "1e999"],
    "transaction_status": ["Approved", " approved", "refunded"],
    "transaction_type": ["BUY", "sell ", "hold"],
    "qtty": EDGE_CASE_NUMBERS,
    "price": EDGE_CASE_NUMBERS,
    "customer_name": EDGE_CASE_NAMES,
    "customer_email": [
        "no address",
        "-",
        " A1@EXAMPLE.TEST\xa0",
        "É@example.test",
        "é@example.test",
    ],
}


def write_tables(output_dir, rows_by_table):
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables(seed):
    rng = Random(seed)
    raw_tables = {}
    for source, count in zip(SOURCES, (900, 900, 90)):
        line_numbers = rng.sample(range(-5, 10 * count), count)
        raw_tables[f"raw_{source.name}"] = [
            {"line_no": line_no, **_generate_record(rng, source, 300)}
            for line_no in line_numbers
        ]
    return raw_tables | {
        "snapshot_rows": _generate_snapshot_rows(rng),
        "deliveries": [
            _generate_delivery(rng, delivery_id) for delivery_id in range(60)
        ],
        "movement_lists": [
            _generate_movement_list(rng, list_id) for list_id in range(60)
        ],
    }


def _day(rng):
    """Return a random date, skewed so that a third of rows share one day and some months have no rows."""
    boundary_dates = [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 8, 15),
        date(2024, 8, 16),
        date(2025, 2, 28),
    ]
    random_date = date(
        rng.choice([2023, 2024, 2025]), rng.choice([1, 2, 3, 5]), 1
    ) + timedelta(rng.randrange(31))
    return rng.choices(
        [date(2024, 5, 31), rng.choice(boundary_dates), random_date], [3, 1, 5]
    )[0]


def _generate_record(rng, source, num_ids):
    valid_values = {
        "transaction_id": (
            "T0" if rng.random() < 1 / 3 else f"T{rng.randrange(num_ids)}"
        ),
        "customer_id": (
            "C1"
            if rng.random() < 1 / 3
            else f"C{rng.randrange(40):0{rng.randint(1, 3)}}"
        ),
        "transaction_date": _day(rng).isoformat(),
        "transaction_amount": f"{rng.uniform(1, 900):.2f}",
        "transaction_status": rng.choice([*STATUSES, "approved"]),
        "transaction_type": rng.choice(["buy", "sell"]),
        "qtty": f"{rng.uniform(1, 50):.2f}",
        "price": f"{rng.uniform(1, 300):.2f}",
        "customer_name": rng.choice(EDGE_CASE_NAMES),
        "customer_email": f"a{rng.randrange(45)}@example.test",
    }
    return {
        field: (
            rng.choice([*EDGE_CASE_VALUES_BY_FIELD[field], *MISSING_VALUES])
            if rng.random() < 0.12
            else valid_values[field]
        )
        for field in source.fields
    }


def _generate_trade(rng):
    return {
        "customer_id": rng.choices(["C1", "", f"C{rng.randrange(30)}"], [10, 1, 19])[0],
        "transaction_date": _day(rng),
        "transaction_amount": rng.choice(
            [25.0, round(rng.uniform(1, 900), 2)] * 250 + [1e30, math.inf]
        ),
        "transaction_status": rng.choices(STATUSES, [5, 4, 1])[0],
        "transaction_type": rng.choice(["buy", "sell"]),
        "qtty": rng.choice([0.1, 0.2, 0.3, 0.3, round(rng.uniform(0.01, 2), 2)]),
        "price": rng.choice([math.pi, rng.uniform(1, 9)]),
        "customer_name": rng.choice([None, rng.choice(EDGE_CASE_NAMES)]),
        "customer_email": rng.choice([None, "a@example.test"]),
    }


def _generate_snapshot_rows(rng):
    # The second and third runs are one second apart, inside New York's daylight saving time gap.
    run_times = [
        datetime(2023, 6, 4),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 1),
    ]
    run_times += [
        datetime(2024, 6, 2, 23, 59, 59),
        datetime(2024, 12, 31, 13),
        datetime(2025, 5, 20, 2),
    ]
    rows = []
    for transaction_id in [
        "",
        "t1",
        "T1 ",
        "Tｚ",
        "T𐌵",
        *(f"T{i}" for i in range(700)),
    ]:
        initial_trade = trade = _generate_trade(rng)
        for run_at in sorted(rng.sample(run_times, rng.choice([1, 1, 2, 3, 6]))):
            rows.append({"transaction_id": transaction_id, **trade, "run_at": run_at})
            field = rng.choice([*trade, "transaction_date", "transaction_status"])
            trade = rng.choice(
                [
                    trade,
                    initial_trade,
                    trade | {field: _generate_trade(rng)[field]},
                    _generate_trade(rng),
                ]
            )
    rng.shuffle(rows)
    return rows


def _generate_delivery(rng, delivery_id):
    files = {
        f"{source.name}_csv": _generate_csv_text(
            rng, source, 400 if delivery_id == 0 else 15
        )
        for source in SOURCES
    }
    return {
        "delivery_id": delivery_id,
        "landed_at": datetime(2024, 1, rng.randint(1, 9)),
        **files,
    }


def _generate_csv_text(rng, source, max_records):
    def should_inject_fault(probability=0.025):
        return max_records < 100 and rng.random() < probability

    def format_field(value):
        text = value or ""
        needs_quotes = text.startswith('"') or any(char in text for char in ",\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    columns = [
        *source.fields,
        *rng.sample(["note", "", source.fields[-1], 'a,"b"'], rng.choice([0, 0, 1, 2])),
    ]
    rng.shuffle(columns)
    if should_inject_fault(0.08):
        columns[0] = rng.choice([columns[0].upper(), f"{columns[0]} "])

    lines = [",".join(map(format_field, columns))]
    for _ in range(
        0 if should_inject_fault() else rng.randint(max_records // 2, max_records)
    ):
        values = [
            _generate_record(rng, source, max_records // 2).get(column, "a\rb")
            for column in columns
        ]
        lines.append(
            ",".join(map(format_field, values[: -1 if rng.random() < 0.05 else None]))
        )
        lines += rng.choices([[], [""], ['""'], [" "], ['"a"b']], [40, 1, 1, 1, 1])[0]
    if should_inject_fault():
        lines.insert(rng.randint(1, len(lines)), "," * len(columns))
    if should_inject_fault():
        lines.append('"cut off')

    text = rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"])
    text += (
        "".join(line + rng.choice(["\n", "\r\n"]) for line in lines[:-1])
        + lines[-1]
        + rng.choice(["", "\n"])
    )
    return rng.choice([None, "", "\ufeff", "\n\r\n"]) if should_inject_fault() else text


def _generate_movement_list(rng, list_id):
    size = 1500 if list_id == 0 else rng.choice([0, 1, 5, 19, 20, 21, 44, 80])
    arrays = {
        "types": rng.choices(["buy", "sell", "BUY", None], [10, 8, 1, 1], k=size),
        "qtds": rng.choices(
            [0.1, 0.2, 0.3, 0.125, 7.0, 0.0, -0.125, -3.0, None], k=size
        ),
        "prices": rng.choices([1.005, 0.125, 12.5, 99.99, -2.0, None], k=size),
    }
    if list_id % 4 == 3:
        column = rng.choice(["qtds", "prices"])
        arrays[column] = rng.choice(
            [
                None,
                [*arrays[column], 1.0],
                [math.nan, *arrays[column][1:]],
                [-math.inf] * size,
            ]
        )
    return {"list_id": list_id, **arrays}
