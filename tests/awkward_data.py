"""Small input tables covering edge cases: nulls, ties, duplicates and unusual strings.

All names, addresses and data errors are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import (
    Record,
    build_csv_record,
    build_csv_content,
    to_numbered_lines,
    csv_record,
)
from tillstar.schemas import RAW_SALES, STAR_TABLES

# Includes pairs that differ only in case, whitespace or Unicode normalization form. The fullwidth
# letter sorts before the emoji by code point but after it in UTF-16.
_TEXTS = [
    "a",
    "A",
    " a",
    "",
    "NULL",
    "\xe9",
    "e\u0301",
    "\uff21",
    "\U0001f43e",
    '"q",\n\\',
    "~:",
]
_EMAILS = ["x@y", " X@Y ", "É@y", "é@y", "n/a", ""]
_DAYS = [
    date(2012, 2, 29),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 1, 7),
    date(2021, 1, 28),
    date(2022, 1, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2032, 6, 1),
]
_FIRST_RECEIVED_AT = datetime(2024, 1, 7, 23, 59, 59)
_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "date": _DAYS,
    "int": [-(2**31), -1, 0, 1, 1, 2, 2**31 - 1],
    "decimal(10,2)": [
        "-99999999.99",
        "-1.01",
        "-1.00",
        "0.00",
        "1.00",
        "1.01",
        "99999999.99",
    ],
    "decimal(3,1)": ["1.0", "2.5", "5.0"],
    "id": range(-5, 120),
    "sale_customer_id": [-(2**63), -1, 0, 2, 10, 11, 12, 13, 14, 15, 2**63 - 1],
    "sale_product_id": [-(2**63), -3, 1, 1, 1, 1, 2, 10, 15, 2**63 - 1],
    "sale_seller_id": [1, 1, 1, 1, 2, 3],
}


def generate_edge_case_sales(count: int, seed: int) -> list[Record]:
    """Generate random sales records with null values and some exact duplicates."""
    rng = random.Random(seed)

    def generate_record() -> Record:
        values = {
            name: (
                rng.choice(_VALUES_BY_TYPE.get(name) or _VALUES_BY_TYPE[dtype])
                if rng.random() > 0.1
                else None
            )
            for name, dtype in RAW_SALES.items()
        }
        default_email = f"{values['sale_customer_id']}@y"
        values["customer_email"] = (
            rng.choice(_EMAILS) if rng.random() < 0.02 else default_email
        )
        if values["store_name"] == "NULL" or values["sale_product_id"] == 15:
            values |= {
                "sale_total_price": None,
                "sale_quantity": None,
                "product_rating": None,
            }
        return values

    records = [generate_record() for _ in range(count)]
    return records + rng.choices(records, k=count // 5)


def build_edge_case_tables() -> dict[str, list[Record]]:
    """Build the rows of every input table, keyed by table name."""
    rng = random.Random(0)
    raw_sales = generate_edge_case_sales(400, seed=1)
    sales_feed = [
        record
        | {
            "feed_id": feed_id,
            "batch_no": rng.choice([1, 2, 10]),
            "received_at": _FIRST_RECEIVED_AT + timedelta(hours=rng.randrange(4) * 12),
        }
        for feed_id, record in enumerate(generate_edge_case_sales(150, seed=2))
    ]
    existing_sales = raw_sales[:4] + sales_feed[:4]
    return {
        "raw_sales": raw_sales,
        "sales_feed": sales_feed,
        "csv_export": _shuffle_rows(to_numbered_lines(_build_valid_csv_files()), rng),
        "csv_upload": _shuffle_rows(
            to_numbered_lines(_build_valid_csv_files() | _build_malformed_csv_files()),
            rng,
        ),
        "stored_fact": _build_fact_rows(generate_edge_case_sales(100, seed=3)),
        "stored_customer": _build_dimension_rows(existing_sales, "customer"),
        "stored_product": _build_dimension_rows(existing_sales, "product"),
        "stored_seller": _build_dimension_rows(existing_sales[:2], "seller"),
    }


def _build_valid_csv_files() -> dict[str, str]:
    return {
        "MOCK_DATA.csv": build_csv_content(
            *map(csv_record, generate_edge_case_sales(30, seed=4))
        ),
        "MOCK_DATA (1).csv": build_csv_content(
            *map(csv_record, generate_edge_case_sales(30, seed=5))
        ),
        "MOCK_DATA (2).csv": build_csv_content(),
        "MOCKxDATA.csv": build_csv_content("not a sale"),
        "mock_data.csv": build_csv_content("not a sale"),
        "MOCK_DATA.csv.bak": build_csv_content("not a sale"),
    }


def _build_malformed_csv_files() -> dict[str, str]:
    valid_record = build_csv_record(
        id="1", sale_total_price="1.005", sale_date="1/2/2024"
    )
    invalid_fields_record = build_csv_record(id="x", store_state="s" * 51)
    invalid_date_record = build_csv_record(sale_date="2/30/2024")
    return {
        "MOCK_DATA (3).csv": build_csv_content(
            valid_record, "", valid_record + ",", invalid_fields_record
        ),
        "MOCK_DATA (4).csv": build_csv_content(
            invalid_date_record, valid_record, '7,"open\nto the end'
        ),
    }


def _shuffle_rows(rows: list[Record], rng: random.Random) -> list[Record]:
    return rng.sample(rows, len(rows))


def _build_fact_rows(sales: list[Record]) -> list[Record]:
    keys = ("customer_id", "product_id", "seller_id", "date")
    return [
        {name: sale.get(f"sale_{name}") for name in STAR_TABLES["fact_sales"]}
        | {"full_date": sale["sale_date"], "date_id": f"{sale['sale_date']:%Y%m%d}"}
        for sale in sales
        if all(sale[f"sale_{key}"] is not None for key in keys)
    ]


def _build_dimension_rows(sales: list[Record], entity: str) -> list[Record]:
    key, *attributes = columns = STAR_TABLES[f"dim_{entity}"]
    versions = dict.fromkeys(
        (sale[f"sale_{key}"], *(sale[f"{entity}_{name}"] for name in attributes))
        for sale in sales
    )
    return [
        dict(zip(columns, version)) for version in versions if version[0] is not None
    ]
