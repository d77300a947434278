"""Small raw exports for tests. All ids, addresses, amounts and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.sources.schemas import RawTable
from tests.compare import RAW_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
    "date": pa.date32(),
}
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "0000-00-00 00:00:00",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:01",
    "2025-03-01",
    "2025-3-1 1:02:03",
    "2025-03-01 10:00:00\n",
]
_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -0.004,
    -5.0,
    0.004,
    0.005,
    1.005,
    2.675,
    900.0,
    float("nan"),
    float("inf"),
    1e12,
]
PAYMENT_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value"
)


def order(
    order_id,
    customer="c1",
    status="delivered",
    bought="2025-09-01 10:00:00",
    delivered=None,
    promised=None,
):
    return (order_id, customer, status, bought, None, None, delivered, promised)


def update(order_id, exported_at, drop_day, **fields):
    return (
        *order(order_id, **fields),
        datetime.fromisoformat(exported_at),
        date(2025, 10, drop_day),
    )


def item(
    order_id,
    product="p1",
    price=10.0,
    freight=0.0,
    seller="s1",
    due="2025-09-03 10:00:00",
):
    return (order_id, 1, product, seller, due, price, freight)


def payment(order_id, value=10.0, number=1, kind="voucher", installments=1):
    return (order_id, number, kind, installments, value)


def customer(account="c1", person="u1", zip_prefix=1, city="vila", state="SP"):
    return (account, person, zip_prefix, city, state)


def product(product_id="p1", category="redes", size=(2, 3, 4)):
    return (product_id, category, 10, 100, 1, 500, *size)


def payment_file(drop_day, *lines):
    drop_date = date(2025, 10, 1) + timedelta(days=drop_day - 1)
    return [
        (f"{drop_date}.csv", line_no, drop_date, line)
        for line_no, line in enumerate([PAYMENT_HEADER, *lines], start=1)
    ]


def make_shop_export(export, orders, **tables):
    """Build an export where, unless a table is overridden, each order has one item of 10.00 and is paid in full."""
    defaults = {
        "raw_order_items": [item(row[0]) for row in orders],
        "raw_order_payments": [payment(row[0]) for row in orders],
        "raw_customers": [
            customer(account, f"person of {account}")
            for account in {row[1] for row in orders}
        ],
        "raw_products": [product("p1"), product("p2")],
        "raw_category_translation": [("redes", "hammocks"), ("jogos", "games")],
    }
    return export(raw_orders=orders, **{**defaults, **tables})


def write_rows(path: Path, table: RawTable, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_export(folder: Path, **tables: list[tuple]) -> str:
    """Write all raw tables as Parquet. A table is empty unless rows are passed under its name."""
    assert set(tables) <= {table.name for table in RAW_TABLES}
    for table in RAW_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality rows, so that ties, duplicates, nulls and orphaned foreign keys are common."""
    rng = random.Random(seed)

    def sample(typical, edge_cases=(None,)):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    def random_key(prefix, cardinality):
        edge_cases = [
            None,
            None,
            "",
            f"{prefix.upper()}1",
            f"{prefix}1 ",
            "\uff5e",
            "\U0001f600",
        ]
        return sample([f"{prefix}{i}" for i in range(cardinality)], edge_cases)

    def random_timestamp():
        timestamp = datetime(2025, 10, 3) - timedelta(
            days=rng.choice([0, 2, 3, 32, 92, 93, rng.randrange(300)])
        )
        return sample(
            [str(timestamp - timedelta(seconds=rng.choice([0, 1, 40_000])))],
            _INVALID_TIMESTAMPS,
        )

    def random_amount():
        return sample(
            [10.0, 10.0, 10.01, 10.02, 9.99, 20.0, 0.1, 0.2], _EDGE_CASE_AMOUNTS
        )

    def random_size():
        return sample([1, 10, 25], [None, 0, -3, 9_999_999, 2**40])

    def random_address():
        cities = ["são joão", "sao joao", " SÃO JOÃO ", "são joao", "vila nova"]
        city = sample(cities, [None, "", " ", "\tvila", 'a,"b"\nc'])
        return (
            sample([1, 2, 3], [None, 0]),
            city,
            sample(["SP", "SP", "rj", "MG"], [None, "", "XX", " SP", "SP\t"]),
        )

    def make_order_row(n_ids):
        statuses = ["delivered", "delivered", " Deli vered", "cancelled", "shipped"]
        status = sample(statuses, [None, "canceled", "unavailable", "delivered\t"])
        return (
            sample([random_key("o", n_ids)], ["order_id", "o1"]),
            random_key("c", 25),
            status,
            *[random_timestamp() for _ in range(5)],
        )

    def make_payment_row():
        payment_type = sample(["voucher", "credit_card"], [None, "Voucher", 'a,"b"'])
        return (
            random_key("o", 130),
            sample([1, 1, 2, 4], [None, 0, -1]),
            payment_type,
            sample([1, 3, 7], [None, 0, 120, 121]),
            random_amount(),
        )

    def make_payment_line():
        fields = [
            "" if value is None else str(value)
            for value in rng.choice([make_payment_row(), rng.choice(payments)])
        ]
        quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        malformed = [
            "",
            " ",
            quoted + ",",
            quoted[:-1],
            "o1,1,x,1",
            'o1,1,x,1,"12,50"',
            f"o1,{2**63},x,1,1",
        ]
        return sample([quoted, ",".join(fields)], malformed)

    def make_item_row():
        return (
            random_key("o", 130),
            rng.randrange(3),
            random_key("p", 12),
            random_key("s", 8),
            random_timestamp(),
            random_amount(),
            sample([0.0, random_amount()]),
        )

    def make_product_row():
        return (
            random_key("p", 11),
            sample(["redes", "jogos", "água", "velas"], [None, "Redes"]),
            *[random_size() for _ in range(7)],
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        return rng.sample(rows, len(rows))

    def make_update_row():
        exported_at = datetime(2025, 9, 30) + timedelta(
            hours=12 * rng.randrange(8), microseconds=rng.choice([0, 0, 1])
        )
        version = make_order_row(rng.choice([10, 140]))
        return (
            *version,
            exported_at,
            date(2025, 9, 30) + timedelta(days=rng.choice([0, 1, 2, 4])),
        )

    payments = generate_with_duplicates(220, make_payment_row)
    return {
        "raw_orders": generate_with_duplicates(220, lambda: make_order_row(120)),
        "raw_customers": generate_with_duplicates(
            70, lambda: (random_key("c", 28), random_key("u", 70), *random_address())
        ),
        "raw_order_items": generate_with_duplicates(330, make_item_row),
        "raw_order_payments": payments,
        "raw_products": [
            *generate_with_duplicates(22, make_product_row),
            product("p11", "Redes"),
            product("P1", None),
        ],
        "raw_sellers": generate_with_duplicates(
            14, lambda: (random_key("s", 9), *random_address())
        ),
        "raw_category_translation": [
            ("redes", "hammocks"),
            ("jogos", "games"),
            ("água", "water"),
            ("velas", "games"),
        ],
        "raw_order_updates": generate_with_duplicates(150, make_update_row),
        "payment_file_lines": [
            *[
                line
                for day in (0, 1, 3, 4)
                for line in payment_file(
                    day, *generate_with_duplicates(30, make_payment_line)
                )
            ],
            *payment_file(7, "nothing usable"),
        ],
    }
