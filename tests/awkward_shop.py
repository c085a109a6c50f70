"""A small shop dataset of edge cases. All data, including the corrupted text, is synthetic.

The data is skewed: product 1 has a third of the orders, and one stored item has many duplicates.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_PRICE = pa.decimal128(10, 2)
COLUMNS = {
    "order_items": {
        "product_id": pa.int64(),
        "quantity": pa.int32(),
        "price_per_unit": pa.float32(),
        "timestamp": pa.string(),
    },
    "order_messages": {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "arrived_at": _TIME,
        "key": pa.binary(),
        "value": pa.binary(),
    },
    "order_drafts": {
        "draft_id": pa.int64(),
        "product_id": pa.int64(),
        "quantity": pa.int32(),
        "created_at": _TIME,
    },
    "products": {
        "product_id": pa.int64(),
        "name": pa.string(),
        "description": pa.string(),
        "price": _PRICE,
        "category": pa.string(),
    },
    "product_csv": {
        "file_id": pa.int64(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    },
    "product_snapshots": {
        "product_id": pa.int64(),
        "price": _PRICE,
        "category": pa.string(),
        "loaded_at": _TIME,
    },
    "report_runs": {
        "run_id": pa.int64(),
        "scheduled_at": _TIME,
        "started_at": _TIME,
        "run_state": pa.string(),
    },
}

IDS = [*range(1, 25), 0, -5, 2**63 - 1, -(2**63)]
CATEGORIES = [
    *("Kitchen", "Sports", "Tools", "Home", "Home", "Office", "Garden"),
    *(
        None,
        "",
        "home",
        " Home ",
        "Hom",
        "Höme",
        "Tool`s.x",
        "杂货",
        "\U0001f9fa",
        "Ａ",
    ),
]
PRICES = [
    Decimal(text) for text in ("0.00", "2.25", "10.00", "10.50", "19.99", "-3.10")
] + [None]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2024-07-15",
        "2024/07/15 09:30",
        "2024-7-5-9-3-1",
        "20240715093000",
    ),
    *(
        " 2024-07-15-09-30-00 ",
        "2024-07-15-09-30-00\n",
        "2024-07-15T09:30:00",
        "2024.07.15.9",
    ),
    *(
        "2024-02-30-09-00-00",
        "2023-02-29-09-00-00",
        "2024-07-15-24-00-00",
        "2024-07-15-09-60-00",
    ),
    *("2024-07-15-09-00-60", "0000-01-01-09-00-00", "2024-07-15-09-30-0٠", "2024-07"),
    *(
        "2024-02-29-09-00-00",
        "1970-01-01-08-00-11",
        "1969-12-31-20-59-59",
        "1582-10-10-09-00-00",
    ),
    *(
        "0001-01-08-09-00-00",
        "9999-12-31-23-59-59",
        "2024-03-10-02-30-00",
        "2024-11-03-01-30-00",
    ),
    *(
        "2024-07-14-23-00-00",
        "2024-07-15-10-00-00",
        "2024-06-10-18-00-00",
        "2024-07-29-00-00-00",
    ),
    "9999-11-30-20-00-00",
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"42",
        b"ping",
        b"{}",
        b"[]",
        b'"text"',
        b"\x1f\x8b\xff",
    ),
    b'[{"product_id": 1, "quantity": 1, "price_per_unit": 2, "timestamp": "2024-08-05-20-00-00"}]',
    b'{"product_id": 1, "quantity": 1, "price_per_unit": 2, "timestamp": "2024-08-05-20-0',
    b'{"product_id": 1, "quantity": 1, "price_per_unit": 2, "timestamp": "2024-08-05-20-00-00"} x',
    b'{"product_id": 1, "quantity": 1, "price_per_unit": 2, "timestamp": "9999-12-31-23-59-59"}',
    b'{"product_id": "2", "quantity": "-1", "price_per_unit": "2.5", "timestamp": "2024/8/5 20:1"}',
    b'{"product_id": 1}{"product_id": 2}',
    b'{"product_id": 1},{"product_id": 2}',
    b"{'product_id': 1}",
    b'{"product_id": 1, "note": "\xff"}',
    b'{"product_id": 1, "note": "bad \\q escape"}',
    b'{"Product_ID": 1, "gift": {"quantity": 1, "quantity": 2}, "tags": ["a\\": "], "": false}',
    b' {\n"timestamp":20240805,"quantity":1e2,"price_per_unit":"NaN","note":"{\\"a\\": 1}"}\n',
]
EDGE_CASE_FIELDS = [None, "7", 2.5, True, [1], {"quantity": 1}, 2**31, 2**63, ""]
EDGE_CASE_RECORDS = [
    '2,"Pan, ""large""","Line one\nline two\\",10.995,Kitchen',
    '"3","","",+7,""',
    ",,,,",
    "4, padded ,,-0.005,Home ",
    '5,long,"' + 'word ""quoted"", ' * 3000 + '",99999999.994,Tools',
]
BAD_RECORDS = [
    *(
        "",
        "6,four,fields,1",
        "6,six,,1,Home,fields",
        '6,open,"never closed,1,Home',
        '"",a,b,1,c',
    ),
    *(
        '6,12" shelf,,1,Home',
        '6,"after"quote,,1,Home',
        "SKU-6,a,b,x,Home",
        " 6,a,b,1,Home",
    ),
    *(
        "9223372036854775808,a,b,1,Home",
        "7,a,b,1e2,Home",
        "8,a,b,99999999.995,Home",
        '9,a,b,"",c',
    ),
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(20240715)
    messages, delivered_items = _messages(rng)
    return {
        "order_items": _generate_order_items(rng) + delivered_items,
        "order_messages": messages,
        "order_drafts": _generate_drafts(rng),
        "products": _generate_products(rng),
        "product_csv": _generate_csv_records(rng),
        "product_snapshots": _generate_snapshots(rng),
        "report_runs": _generate_report_runs(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every shop table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the schema of ``table_name``."""
    columns = COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _generate_item(rng: random.Random, sold_at: datetime) -> tuple:
    def perturb(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    return (
        (
            1
            if rng.random() < 0.33
            else perturb(rng.choice(IDS[:-6] + IDS[-4:]), [None, 777, 778])
        ),
        perturb(rng.randint(1, 5), [None, 0, -2, -40, 70]),
        perturb(
            rng.choice([10.0, 10.0, 10.5, 19.99]), [None, 0.0, -0.0, -3.1, 55.5, 1050.0]
        ),
        perturb(f"{sold_at:%Y-%m-%d-%H-%M-%S}", EDGE_CASE_TIMESTAMPS),
    )


def _generate_order_items(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> datetime:
        day = datetime(2024, 5, 25) + timedelta(days=rng.randrange(66))
        return day + timedelta(
            hours=rng.choice([0, 9, 9, 20, 23]), seconds=rng.randrange(3600)
        )

    return [
        *(_generate_item(rng, random_timestamp()) for _ in range(3000)),
        *((2, 1, 2.25, timestamp) for timestamp in EDGE_CASE_TIMESTAMPS),
        *[(1, 2, 10.0, "2024-08-05-19-00-00")] * 40,
        *[(None, None, None, None)] * 2,
        (3, 1, math.nan, "2024-07-01-20-00-00"),
        (4, 1, math.inf, "2024-07-02-20-00-00"),
        (5, 0, -math.inf, "2024-07-03-09-00-00"),
        (6, 2**31 - 1, 1.0, "2024-07-03-05-00-00"),
        (6, 2**31 - 1, 1.0, "2024-07-04-05-00-00"),
        (7, None, 1.0, "2024-07-03-03-00-00"),
        (7, -4, 1.0, "2024-07-03-04-00-00"),
        (23, 1, 1.0, "2024-06-30-23-59-59"),
    ]


def _messages(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate messages with offset gaps, redeliveries and resends, plus the stored order items."""
    messages, stored_items = [], []
    offsets = {0: 65_400, 1: 2**40, 7: -3}
    now = datetime(2024, 8, 4, 12)

    def send(value: bytes | None) -> None:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 30 + [2, 9, 200_000])
        n_deliveries = rng.choice([1] * 9 + [3])
        messages.extend(
            [(partition, offsets[partition], now, None, value)] * n_deliveries
        )

    for i in range(900):
        now += timedelta(seconds=rng.choice([0, 0.25, 20, 60, 60.001, 200, 700]))
        delay = timedelta(
            seconds=rng.choice([0] * 8 + [1800, 3600, 7200, 90_000, -1800, -28_800])
        )
        item = _generate_item(rng, now + timedelta(hours=8) - delay)
        fields = dict(zip(COLUMNS["order_items"], item))
        if rng.random() < 0.08:
            fields[rng.choice([*fields, "extra"])] = rng.choice(EDGE_CASE_FIELDS)
        if rng.random() < 0.01:
            fields["price_per_unit"] = math.nan
        if i < 2 * len(EDGE_CASE_PAYLOADS):
            send(EDGE_CASE_PAYLOADS[i // 2])
        if rng.random() < 0.2:
            send(messages[-1][4])
        if rng.random() < 0.1:
            send(
                json.dumps(
                    dict(zip(fields, (1, 2, 10.0, "2024-08-05-19-00-00")))
                ).encode()
            )
        send(json.dumps(fields).encode())
        stored_items.extend([item] * rng.choice([0, 1, 1, 1, 2]))
    rng.shuffle(messages)
    return messages, stored_items


def _generate_drafts(rng: random.Random) -> list[tuple]:
    times = [
        datetime(2024, 8, 11, 16, 0, 0, 999_999),
        datetime(2024, 3, 9, 18, 30),
        datetime(988, 7, 1),
    ]
    return [
        (
            draft_id,
            rng.choice([*IDS, None, 777]),
            rng.choice([None, 0, -1, 3]),
            rng.choice(times),
        )
        for draft_id in range(300)
    ]


def _generate_products(rng: random.Random) -> list[tuple]:
    texts = [None, "", "Steel pan", 'A 12" shelf,\noak', "轻便 ball"]
    ids = [*IDS, None, None, 1, 1, 2, 2, 2, 9]
    rows = [
        (
            id_,
            rng.choice(texts),
            rng.choice(texts),
            rng.choice(PRICES),
            rng.choice(CATEGORIES),
        )
        for id_ in ids
    ]
    category_rows = [
        (100 + i, "Lamp", None, PRICES[1], name) for i, name in enumerate(CATEGORIES)
    ]
    null_price_rows = [(3, "Pan", "", None, "Kitchen"), (4, "", "", None, "Tools")]
    return rows + rows[:3] + category_rows + null_price_rows


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    header = "ProductID,Name,Description,Price,Category"

    def make_valid_record(product_id: int) -> str:
        price = rng.choice(["", "10", "10.5", "10.25", "0", "-1.005"])
        return f"{product_id},Lamp,,{price},{rng.choice(CATEGORIES) or ''}"

    files = [
        [
            header,
            *map(make_valid_record, IDS),
            "100,Lamp,,2.25,Kitchen",
            '101,Lamp,"",2.25,Sports',
        ],
        ['"id",,"",price,"a ""b"""', *EDGE_CASE_RECORDS, EDGE_CASE_RECORDS[0]],
        [header],
        ["broken header", make_valid_record(1)],
        *([header, make_valid_record(10), record] for record in BAD_RECORDS),
    ]
    rows = [
        (file_id, record_no, text)
        for file_id, records in enumerate(files)
        for record_no, text in enumerate(records, start=1)
    ]
    return [*rows, (99, 5, make_valid_record(11))]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    load_times = [
        *(datetime(2024, 6, day, 1, 30) for day in (2, 9, 16, 23)),
        *(datetime(2024, 7, 15, 1, minute, 0, 500) for minute in (10, 20, 40)),
        datetime(2024, 8, 4, 18),
    ]
    rows = [
        (
            id_,
            rng.choice(PRICES[2:4] * 4 + PRICES),
            rng.choice(["Home"] * 40 + CATEGORIES),
            load_ts,
        )
        for load_ts in load_times
        for id_ in [*IDS, None, 1, 1, 2, 777]
        if rng.random() < 0.85
    ]
    null_id_load_times = [datetime(2024, 6, 20), datetime(2024, 8, 5, 20)]
    return rows + [(None, None, None, load_ts) for load_ts in null_id_load_times]


def _generate_report_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(250):
        day = datetime(2024, 6, 14) + timedelta(rng.randrange(45))
        scheduled_at = day + timedelta(hours=rng.choice([2, 13, 16, 17]))
        delay = rng.choice([None, 0, 0, 5, 3599.5, 3600])
        started_at = None if delay is None else scheduled_at + timedelta(seconds=delay)
        rows.append(
            (
                run_id,
                scheduled_at,
                started_at,
                rng.choice(["success"] * 6 + ["failed", "Success"]),
            )
        )
    return rows
