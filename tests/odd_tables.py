"""Generate small raw tables of edge cases: nulls, duplicates, ties, boundary values and malformed text.

All names, addresses, numbers and malformed JSON are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def _boundary_timestamps(*boundaries: str) -> list[datetime]:
    offsets = [
        -timedelta(microseconds=1),
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1, microseconds=1),
    ]
    return [
        datetime.fromisoformat(boundary) + offset
        for boundary in boundaries
        for offset in offsets
    ]


IDS = [1, 1, 1, 1, 1, 1, -5, 2**40, *range(2, 16)]
FLAGS = [True, False]
NAMES = [
    "",
    "  ",
    " Ann ",
    "ann",
    "\tBo",
    "Cé ",
    'a,"b"\\',
    '""',
    "two\nlines",
    "crlf\r\nend",
    "cr\rend",
]
NAMES += [
    "null",
    "NaN",
    "#1",
    "\\N",
    "😀",
    "～",
    "it's",
    "x" * 100,
    "é" * 101,
    "y" * 256,
]
EMAILS = [
    "",
    " ",
    "a@b.test",
    " A@B.test ",
    "a@b.test\n",
    "a@@b.test",
    "@b.test",
    "a.b@c",
    "x@till.invalid",
]
EMAILS += [
    "x@.invalid",
    "É@b.test",
    "é@b.test",
    *(f"user{number}@post.example" for number in range(40)),
]
CENTS = [
    0,
    1,
    -1,
    -250,
    99,
    100,
    101,
    102,
    4999,
    5000,
    10000,
    20000,
    50000,
    1000000,
    1000001,
]
MONEY = [
    "12.50",
    " 25 ",
    "25.01",
    "-3.5",
    "0",
    "0.00",
    "99999999.99",
    "123456789",
    "1e3",
    "1.234",
    "5.",
    "\t7",
    "7\n",
    "٣",
]
ORDER_TIMES = _boundary_timestamps(
    "2023-01-01",
    "2024-01-01",
    "2024-07-03",
    "2024-07-05",
    "2024-10-01",
    "2024-10-03",
    "2024-12-02",
)
ORDER_TIMES += _boundary_timestamps(
    "1969-12-31 23:00",
    "2024-03-10 02:00",
    "2024-11-03 01:00",
    "2024-12-31",
    "2025-01-01",
)
ORDER_TIMES += [datetime.min, datetime(1582, 10, 10), datetime.max]
FEED_TIMES = _boundary_timestamps(
    "2024-09-01",
    "2024-09-30",
    "2024-10-03",
    "2024-11-28",
    "2024-12-01",
    "2024-12-13",
    "2024-12-16",
)
FEED_TIMES += _boundary_timestamps("2024-12-25", "2024-12-31 11:00")
ISO_TIMES = [
    "2024-10-05T14:30:00Z",
    "2024-03-10T02:30:00-05:00",
    "2024-01-01T00:10:00+05:45",
    "2024-02-30T10:00:00Z",
]
ISO_TIMES += [
    "2024-10-05T24:00:00Z",
    "2024-10-05T14:30:00",
    "2024-10-05 14:30:00Z",
    "2024-10-05T14:30:00Z\n",
    "",
]
PROPERTIES = [
    "",
    "{}",
    "[]",
    "null",
    '{"page":"/a"} x',
    '{"page":"/a","device":{"os":',
    '[{"page":"/a"}]',
]
PROPERTIES += [
    '{"page":7,"term":"7","device":{"os":"\\u00e9","screen":{"width":1.0}},"cart":{"units":"2","value_cents":-3}}'
]
PROPERTIES += ['{"page":1e999,"term":"\\"quoted\\""}']
PROPERTIES += [
    '{"Page":"/a","term":"","device":"kiosk","cart":{"units":9223372036854775808,"value_cents":9}}'
]

LOOKUPS = {
    "country_codes": {
        "country_code": ["XA", "XB", "XC"],
        "country_name": ["Alpha", 'Île, "B"', "Alpha"],
        "region": ["North", None, "North"],
        "currency_code": ["EUR", "USD", None],
        "language_code": ["qaa", "qab", None],
    },
    "order_status_mapping": {
        "status_code": ["NEW", "DLV", "COL", "VOI", "ODD"],
        "status_name": ["New", "Delivered", "Collected", "Voided", "Unfiled"],
        "status_category": ["In Progress", "Completed", "Completed", "Cancelled", None],
        "is_final": [False, True, True, True, None],
        "display_order": [1, 2, 3, 4, None],
    },
    "payment_methods": {
        "payment_method_code": ["07", "W2"],
        "payment_method_name": ["Wire", "Purse"],
        "payment_category": ["Account", None],
        "is_active": [True, None],
    },
}


def write_edge_case_tables(output_dir: Path, seed: int = 0, rows: int = 240) -> str:
    """Write all raw tables to ``output_dir``. With ``rows=0``, only the lookup tables contain data."""
    rng = random.Random(seed)

    def write_random_table(
        name: str,
        num_samples: int,
        pools: Mapping[str, Sequence],
        non_null_cols: str = "",
        key_cols: str = "",
    ) -> None:
        """Write rows sampled from ``pools``. Rows sharing ``key_cols`` are exact duplicates; all but ``non_null_cols`` are nullable."""
        records, first_by_key = [], {}
        for _ in range(num_samples):
            record = {
                column: (
                    None
                    if column not in non_null_cols.split() and rng.random() < 0.1
                    else rng.choice(pool)
                )
                for column, pool in pools.items()
            }
            record = first_by_key.setdefault(
                tuple(record[column] for column in key_cols.split() or pools), record
            )
            records += [record] * rng.choice([1, 1, 1, 2])
        types = {column: pa.array(pool).type for column, pool in pools.items()}
        types = {
            column: pa.decimal128(10, 2) if pa.types.is_decimal(dtype) else dtype
            for column, dtype in types.items()
        }
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            output_dir / f"{name}.parquet",
        )

    order_ids = range(1, 120)
    prices = [Decimal("0.00"), Decimal("9.99"), Decimal("12.50")]
    customers = {
        "customer_id": [*IDS[4:], *range(16, 30)],
        "first_name": NAMES,
        "last_name": NAMES,
        "email": EMAILS,
    }
    customers |= {
        "country_code": ["XA", " xb", "xc ", "ZZ", ""],
        "created_at": ORDER_TIMES,
        "is_active": FLAGS,
    }
    write_random_table("raw_customers", rows // 5, customers)

    products = {
        "product_id": IDS[4:],
        "product_name": NAMES,
        "category": ["Toys", " toys", "", "😀", "～"],
    }
    write_random_table(
        "raw_products",
        rows // 12,
        products
        | {
            "price_cents": CENTS,
            "currency_code": [" usd", "EUR"],
            "is_available": FLAGS,
        },
    )

    orders = {
        "order_id": order_ids,
        "customer_id": IDS,
        "product_id": IDS,
        "quantity": [1, 1, 1, 2, 0, -1, 1001, 2**50],
    }
    orders |= {
        "status_code": ["DLV", " dlv ", "COL", "VOI", "NEW", "ODD", "\tDLV"],
        "payment_method_code": ["07", "w2", "7"],
    }
    orders |= {"order_total_cents": [*CENTS * 4, 10**13], "ordered_at": ORDER_TIMES}
    write_random_table(
        "raw_orders",
        rows,
        orders | {"shipped_at": ORDER_TIMES, "delivered_at": ORDER_TIMES},
    )

    payments = {
        "payment_id": [f"pay_{number}" for number in range(300)],
        "order_id": range(1, 140),
    }
    payments |= {
        "payment_method": ["credit_card", "wallet", "bank_transfer", "Wallet"],
        "amount": CENTS,
    }
    payments |= {
        "currency": ["usd", "Chf", "usd ", ""],
        "payment_status": ["succeeded", "succeeded", "pending", "failed", "FAILED"],
    }
    payments |= {"paid_at": [*ORDER_TIMES, *[None] * 9], "loaded_at": FEED_TIMES}
    write_random_table(
        "raw_payments", rows, payments, "payment_id loaded_at", "payment_id"
    )

    shop_orders = {
        "id": [*IDS, *range(16, 60)],
        "customer_id": IDS,
        "email": EMAILS,
        "currency": ["usd ", "EUR"],
    }
    shop_orders |= {
        "status": ["completed", "cancelled", "paid", "Completed"],
        "subtotal_price": MONEY,
        "discount_amount": MONEY,
    }
    shop_orders |= {
        "total_price": MONEY,
        "cancelled": ["true", "TRUE", "false"],
        "is_test": FLAGS,
        "created_at": ISO_TIMES,
    }
    write_random_table(
        "shop_orders",
        rows,
        shop_orders | {"updated_at": FEED_TIMES, "loaded_at": FEED_TIMES},
        "updated_at loaded_at",
        "id loaded_at",
    )

    events = {
        "event_id": order_ids,
        "user_id": IDS,
        "event_type": ["purchase", "Page View", "page_view ", "", "a.b`c,d", "null"],
    }
    events |= {
        "event_timestamp": [*FEED_TIMES, datetime.min, datetime(1582, 10, 10)],
        "event_properties": PROPERTIES,
        "loaded_at": FEED_TIMES,
    }
    write_random_table(
        "raw_events", rows, events, "event_id loaded_at", "event_id loaded_at"
    )

    extract_times = [datetime(2024, month, 1) for month in (2, 4, 6, 8, 10)]
    crm = {
        "customer_id": range(1, 40),
        "customer_name": NAMES[:3],
        "email": EMAILS,
        "phone": ["", "x204", "+9 (99) 12-345\n", "١٢٣٤٥6"],
    }
    crm |= {
        "city": ["Aa", "aa"],
        "segment": ["trade"],
        "is_deleted": [False, False, True],
    }
    crm |= {
        "updated_at": [datetime(2024, month, 1) for month in range(1, 12)],
        "extracted_at": extract_times,
    }
    write_random_table(
        "crm_customers",
        rows * 3 // 4,
        crm,
        "customer_id updated_at extracted_at",
        "customer_id extracted_at",
    )

    catalog = {
        "product_id": IDS,
        "product_name": NAMES,
        "category_id": range(1, 45),
        "price": prices,
        "unit_cost": prices,
    }
    catalog |= {
        "price_updated_at": [*ORDER_TIMES, *_boundary_timestamps("2023-06-15")],
        "loaded_at": FEED_TIMES,
    }
    write_random_table(
        "catalog_prices",
        rows,
        catalog,
        "product_id price_updated_at loaded_at",
        "product_id loaded_at",
    )

    write_random_table(
        "lineitem",
        rows,
        {"l_orderkey": range(30), "l_extendedprice": [0.5, -2.25, 1e6]},
        "l_orderkey",
    )
    runs = {
        "event_id": order_ids,
        "ts": _boundary_timestamps("2024-01-06", "2024-02-05"),
        "event_type": ["error", "view"],
    }
    write_random_table(
        "events",
        rows,
        runs
        | {"value": [0.0, -0.5, 59.9, 86400.0, 86400.5, float("nan"), float("inf")]},
        "event_id",
    )

    parent_ids = [
        None,
        *range(1, 20),
        22,
        23,
        21,
        21,
        25,
        999,
        26,
        None,
        *(rng.randint(1, 40) for _ in range(12)),
    ]
    categories = {
        "category_id": range(1, 41),
        "category_name": ["Shelf"] * 40,
        "parent_category_id": parent_ids,
    }
    order_headers = {"o_orderkey": pa.array(range(5, 5 + rows // 6), pa.int64())}
    for name, columns in (
        LOOKUPS | {"product_categories": categories, "orders": order_headers}
    ).items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    _write_rates(output_dir, rng, rows // 4)
    _align_load_times_with_event_times(output_dir, "shop_orders", "updated_at")
    _align_load_times_with_event_times(output_dir, "raw_events", "event_timestamp")
    return str(output_dir)


def _write_rates(output_dir: Path, rng: random.Random, rows: int) -> None:
    pools = {
        "from_currency": pa.array(["CHF", " chf", "usd", "", None]),
        "to_currency": pa.array(["USD", "usd ", "USD", "EUR", None]),
        "rate": pa.array(
            [*map(Decimal, ["0.5", "1.005", "999999.999999", "0", "-1"]), None],
            pa.decimal128(12, 6),
        ),
        "effective_date": pa.array(
            [*(timestamp.date() for timestamp in ORDER_TIMES[4:20]), None]
        ),
    }
    sampled_columns = {
        name: pa.array(rng.choices(pool.to_pylist(), k=rows), pool.type)
        for name, pool in pools.items()
    }
    pq.write_table(
        pa.table({"rate_id": pa.array(range(rows), pa.int64()), **sampled_columns}),
        output_dir / "currency_rates.parquet",
    )


def _align_load_times_with_event_times(
    output_dir: Path, table_name: str, time_col: str
) -> None:
    """Cap ``time_col`` at ``loaded_at``. Otherwise the first load would contain the maximum timestamp and stall the watermark."""
    path = output_dir / f"{table_name}.parquet"
    table = pq.read_table(path)
    records = [
        row | {time_col: row[time_col] and min(row[time_col], row["loaded_at"])}
        for row in table.to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(records, table.schema), path)
