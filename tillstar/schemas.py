"""Schemas of the raw sales table, the sales feed and the star schema tables."""

Columns = dict[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
RATING_TYPE = "decimal(3,1)"

# Raw sales columns in file order: (name, SQL type, maximum string length in characters).
_RAW_COLUMN_SPECS = (
    ("id", "bigint", None),
    ("customer_first_name", "string", 100),
    ("customer_last_name", "string", 100),
    ("customer_age", "int", None),
    ("customer_email", "string", 200),
    ("customer_country", "string", 100),
    ("customer_postal_code", "string", 20),
    ("customer_pet_type", "string", 50),
    ("customer_pet_name", "string", 100),
    ("customer_pet_breed", "string", 100),
    ("seller_first_name", "string", 100),
    ("seller_last_name", "string", 100),
    ("seller_email", "string", 200),
    ("seller_country", "string", 100),
    ("seller_postal_code", "string", 20),
    ("product_name", "string", 200),
    ("product_category", "string", 100),
    ("product_price", AMOUNT_TYPE, None),
    ("product_quantity", "int", None),
    ("sale_date", "date", None),
    ("sale_customer_id", "bigint", None),
    ("sale_seller_id", "bigint", None),
    ("sale_product_id", "bigint", None),
    ("sale_quantity", "int", None),
    ("sale_total_price", AMOUNT_TYPE, None),
    ("store_name", "string", 200),
    ("store_location", "string", 200),
    ("store_city", "string", 100),
    ("store_state", "string", 50),
    ("store_country", "string", 100),
    ("store_phone", "string", 50),
    ("store_email", "string", 200),
    ("pet_category", "string", 50),
    ("product_weight", "decimal(10,2)", None),
    ("product_color", "string", 50),
    ("product_size", "string", 50),
    ("product_brand", "string", 100),
    ("product_material", "string", 100),
    ("product_description", "string", None),
    ("product_rating", RATING_TYPE, None),
    ("product_reviews", "int", None),
    ("product_release_date", "date", None),
    ("product_expiry_date", "date", None),
    ("supplier_name", "string", 200),
    ("supplier_contact", "string", 200),
    ("supplier_email", "string", 200),
    ("supplier_phone", "string", 50),
    ("supplier_address", "string", None),
    ("supplier_city", "string", 100),
    ("supplier_country", "string", 100),
)

RAW_TABLE = "raw_sales"
RAW_SALES: Columns = {name: sql_type for name, sql_type, _ in _RAW_COLUMN_SPECS}
MAX_TEXT_LENGTHS = {
    name: max_length for name, _, max_length in _RAW_COLUMN_SPECS if max_length
}

SALES_FEED: Columns = {
    "feed_id": "bigint",
    "batch_no": "int",
    "received_at": "timestamp_ntz",
    **RAW_SALES,
}

CSV_LINES: Columns = {"file_name": "string", "line_no": "int", "line_text": "string"}

DIM_CUSTOMER: Columns = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "age": "int",
    "email": "string",
    "country": "string",
    "postal_code": "string",
    "pet_type": "string",
    "pet_name": "string",
    "pet_breed": "string",
}

DIM_PRODUCT: Columns = {
    "product_id": "bigint",
    "name": "string",
    "category": "string",
    "price": AMOUNT_TYPE,
    "brand": "string",
    "color": "string",
    "size": "string",
    "material": "string",
    "weight": "decimal(10,2)",
    "rating": RATING_TYPE,
    "reviews": "int",
    "release_date": "date",
    "expiry_date": "date",
}

DIM_SELLER: Columns = {
    "seller_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "country": "string",
    "postal_code": "string",
}

DIM_DATE: Columns = {
    "full_date": "date",
    "date_id": "int",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day": "int",
    "week_of_year": "int",
}

FACT_SALES: Columns = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "seller_id": "bigint",
    "quantity": "int",
    "total_price": AMOUNT_TYPE,
    "full_date": "date",
    "date_id": "int",
}

STAR_TABLES: dict[str, Columns] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

INPUT_TABLES: dict[str, Columns] = {
    RAW_TABLE: RAW_SALES,
    "sales_feed": SALES_FEED,
    "csv_export": CSV_LINES,
    "csv_upload": CSV_LINES,
    "stored_fact": FACT_SALES,
    "stored_customer": DIM_CUSTOMER,
    "stored_product": DIM_PRODUCT,
    "stored_seller": DIM_SELLER,
}


def to_ddl(columns: Columns) -> str:
    """Render a schema as the DDL string that Spark readers accept."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
