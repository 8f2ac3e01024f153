"""Marketplace tables for tests. All values are synthetic, including the deliberately corrupted text."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.schemas import BRONZE_TABLES, SCHEMAS

PAYMENT_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value"
)

EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    " ",
    'a "quoted", word',
    '"',
    "two\nlines",
    "two\r\nlines",
    "gap\n\nbetween\n",
    'broken "in\n" quotes"\r',
    "ends in a backslash\\",
    '\\"',
    "tab\there",
    "#hash",
    "null",
    "Caf\u00e9 CAFE\u0301 caf\u00e9 \U0001f600 10/10",
]

_PAYMENT_LINES = [
    PAYMENT_HEADER,
    "o1,1,credit_card,2,10.50",
    '"o1","1","gift, ""spring""","2","-3"',
    ",,,,",
    '"","","","",""',
    "o2,-2147483648, voucher ,2147483647,0.1",
    "o2,0000000000007,cr\u00e9dit,-0,99.33",
    f"{'x' * 50},1,{chr(0x1F600) * 20},1,1",
    f"{'x' * 51},one,card,1,1",
    f"o3,1,{'y' * 21},1,1",
    "",
    "   ",
    "\t",
    "o3,1,card,1",
    "o3,1,card,1,1,50",
    'o3,1,"card,1,1',
    'o3,1,ca"rd,1,1',
    'o3,1,"card"x,1,1',
    "o3;1;card;1;1",
    "o3,2147483648,card,1,x",
    "o3,1,card, 1,1",
    "o3,+1,card,1,1",
    "o3,\u0661,card,1,1",
    "o3,1.0,card,1,1",
    'o3,1,card,1,"1,50"',
    "o3,1,card,1,1.",
    "o3,1,card,1,1e3",
    "o3,1,card,1,NaN",
]


def make_frame(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write every marketplace table to `data_dir` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def order(order_id: str, purchased: str | None = "2024-01-01", **columns) -> dict:
    """Build a delivered order row; `columns` override the defaults."""
    return {
        "order_id": order_id,
        "order_status": "delivered",
        "order_purchase_timestamp": purchased,
        **columns,
    }


def make_change(
    change_id: int,
    order_id: str,
    day: float,
    status: str | None,
    kind: str = "update",
    **columns,
) -> dict:
    """Build an order CDC event timestamped `day` days after 2024-01-01."""
    metadata = {"change_id": change_id, "change_type": kind, "changed_at": on_day(day)}
    return {**metadata, "order_id": order_id, "order_status": status, **columns}


def on_day(day: float) -> datetime:
    """Return the timestamp `day` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=day)


def make_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with frequent ties, duplicates, nulls, orphan records and hot keys."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_key(prefix: str, count: int) -> str:
        """Return a skewed foreign key: about a third are the first ID, and a few are missing from the parent table."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp() -> datetime:
        day = pick(
            datetime(2023, 9, 3),
            datetime(2023, 10, 1),
            datetime(2024, 6, 30),
            datetime(2024, 9, 8),
        )
        time_of_day = pick(
            timedelta(0),
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(seconds=86_399.9),
        )
        return day + timedelta(days=pick(0, 0, 1, 7, 14, 28, 90)) + time_of_day

    def random_timestamp_string() -> str | None:
        ts = random_timestamp()
        valid = pick(
            str(ts),
            ts.isoformat(),
            f" {ts}  ",
            f"{ts:%Y-%m-%d}",
            f"{ts:%Y-%m-%d %H:%M:%S.%f}999",
        )
        invalid = pick(
            None,
            "",
            "unknown",
            "2024-02-30",
            "2024-01-01 24:00:00",
            f"{ts}Z",
            f"{ts}\n",
            "2024-1-5",
        )
        return valid if rng.random() < 0.88 else invalid

    def random_amount() -> float | None:
        return maybe_null(
            pick(
                0.0,
                -0.0,
                0.01,
                0.29,
                19.99,
                19.99,
                20.0,
                20.0,
                -5.0,
                2500.1,
                90_000_000.07,
            )
        )

    def random_address(prefix: str) -> dict:
        city = pick(
            "S\u00e3o  Vale",
            " sa\u0303o vale",
            "SAO VALE",
            "porto",
            "",
            *EDGE_CASE_TEXTS[:7],
        )
        return {
            f"{prefix}_zip_code_prefix": maybe_null(random_key("0100", 11)),
            f"{prefix}_city": maybe_null(city),
            f"{prefix}_state": maybe_null(pick("AA", "AA", "aa", " BB", "BB", "")),
        }

    def random_category() -> str | None:
        return maybe_null(
            pick(
                "toys",
                "toys",
                "toys",
                "Toys ",
                "tools",
                "books",
                "m\u00f3veis",
                "garden",
            )
        )

    def make_order_row(order_id: str) -> dict:
        status = pick(
            *["delivered"] * 8,
            "shipped",
            "shipped",
            "canceled",
            "Delivered",
            "delivered ",
            None,
        )
        return {
            "order_id": order_id,
            "customer_id": maybe_null(random_key("c", 20)),
            "order_status": status,
            "order_purchase_timestamp": random_timestamp_string(),
            "order_approved_at": maybe_null(random_timestamp()),
            "order_delivered_carrier_date": maybe_null(random_timestamp()),
            "order_delivered_customer_date": random_timestamp_string(),
            "order_estimated_delivery_date": random_timestamp_string(),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(all_rows, len(all_rows))

    n_orders = 90
    base_rows_by_table = {
        "shop_orders": [make_order_row(f"o{n}") for n in range(n_orders)],
        "shop_customers": [
            {"customer_id": f"c{n}", **random_address("customer")} for n in range(20)
        ],
        "shop_sellers": [
            {"seller_id": f"s{n}", **random_address("seller")} for n in range(6)
        ],
        "shop_products": [
            {
                "product_id": f"p{n}",
                "product_category_name": random_category(),
                **{
                    name: maybe_null(pick(0, 1, 20, 300, -1))
                    for name in SCHEMAS["shop_products"].names[2:]
                },
            }
            for n in range(30)
        ],
        "order_items": [
            {
                "order_id": random_key("o", n_orders),
                "order_item_id": (n - 20) * 10**10,
                "product_id": maybe_null(random_key("p", 30)),
                "seller_id": maybe_null(random_key("s", 6)),
                "shipping_limit_date": maybe_null(random_timestamp()),
                "price": random_amount(),
                "freight_value": random_amount(),
            }
            for n in range(280)
        ],
        "order_payments": [
            {
                "order_id": maybe_null(f"o{rng.randrange(n_orders + 5)}"),
                "payment_sequential": maybe_null(pick(1, 1, 2)),
                "payment_type": maybe_null(
                    pick("voucher", "VOUCHER ", "card", "", 'a, "b"\nc')
                ),
                "payment_installments": maybe_null(pick(0, 1, 6)),
                "payment_value": random_amount(),
            }
            for _ in range(120)
        ],
        "order_reviews": [
            {
                "review_id": f"r{rng.randrange(100)}",
                "order_id": maybe_null(random_key("o", n_orders)),
                "review_score": maybe_null(rng.randint(0, 6)),
                "review_comment_title": pick(None, "", "Plain"),
                "review_comment_message": maybe_null(pick("", *EDGE_CASE_TEXTS)),
                "review_creation_date": maybe_null(random_timestamp()),
                "review_answer_timestamp": maybe_null(random_timestamp()),
            }
            for _ in range(160)
        ],
        "geolocation": [
            {
                **random_address("geolocation"),
                "geolocation_lat": maybe_null(
                    pick(-23.5, -23.4, -23.1, 0.0, 89.9, -131.0)
                ),
                "geolocation_lng": maybe_null(pick(-46.6, -46.5, 0.0, 179.9, -179.9)),
            }
            for _ in range(60)
        ],
        "order_changes": [
            {
                "change_id": 7 * n - 30,
                "change_type": pick(
                    "insert", "update", "update", "update", "delete", "DELETE"
                ),
                "changed_at": random_timestamp(),
                **make_order_row(
                    random_key("o", n_orders // 3) if n % 8 else f"new{n % 3}"
                ),
            }
            for n in range(120)
        ],
    }
    exported_tables = [table for table in BRONZE_TABLES if table != "order_payments"]
    return {
        **{table: add_duplicates(rows) for table, rows in base_rows_by_table.items()},
        "category_translations": [
            {
                "_id": f"{n:02x}",
                "product_category_name": random_category(),
                "product_category_name_english": maybe_null(
                    pick("playthings", 'odds, "ends"', " kit ")
                ),
            }
            for n in range(7)
        ],
        "ingest_manifest": [
            {"csv_relative_url": f"exports/{name}.csv", "file_name": f"raw_{name}"}
            for name in exported_tables
        ],
        "payment_lines": [
            {
                "source_file": f"{name}.csv",
                "line_number": line_number,
                "line_text": text,
            }
            for name in "abcd"
            for line_number, text in enumerate(
                rng.sample(_PAYMENT_LINES, len(_PAYMENT_LINES)), start=1
            )
        ],
    }


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
