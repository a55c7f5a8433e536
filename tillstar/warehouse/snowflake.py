"""Snowflake schema: each sale references exactly one row per dimension, including locations.

Surrogate keys are hashes of the row's values, so each table is built directly from the wide table
without joins or sequential IDs. :func:`find_foreign_key_violations` detects any hash collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import date_id, surrogate_key
from tillstar.operators.joins import skew_join
from tillstar.operators.rows import union_all
from tillstar.schemas import RAW_SALES
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import DIMENSIONS, FACT_KEYS, dim_date, has_fact_keys

# Maps each table to the tables it references. The foreign key to ``x`` is the column ``x_key``.
FOREIGN_KEYS = {
    "sale": ("product", "customer", "seller", "store", "supplier", "date"),
    "customer": ("country",),
    "product": ("category", "brand"),
    "seller": ("country",),
    "store": ("city", "country"),
    "supplier": ("city", "country"),
    "city": ("country",),
}

# Stores and suppliers have no ID, so all their columns form a composite natural key.
_BUSINESS_ENTITIES = ("store", "supplier")

# Source columns in the wide table for each entity.
_ENTITY_COLUMNS = {
    **{
        dimension.entity: [
            FACT_KEYS[dimension.entity],
            *(f"{dimension.entity}_{name}" for name in dimension.attributes),
        ]
        for dimension in DIMENSIONS
    },
    **{
        entity: [name for name in RAW_SALES if name.startswith(f"{entity}_")]
        for entity in _BUSINESS_ENTITIES
    },
}


def build_snowflake_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Build all eleven tables from the wide table. The four lookup tables share a single scan."""
    names_df = materialize(_extract_lookup_names(raw), "snowflake-names")
    return {
        "sale": _build_sale_table(raw),
        **{entity: _build_entity_table(raw, entity) for entity in _ENTITY_COLUMNS},
        "date": dim_date(raw).withColumnRenamed("date_id", "date_key"),
        **{
            table: _build_lookup_table(names_df, table)
            for table in ("city", "country", "category", "brand")
        },
    }


def find_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``key`` and ``matches`` for keys that do not match exactly one row."""

    def extract_keys(table: str) -> DataFrame:
        primary_key_tables = [] if table == "sale" else [table]
        key_structs = ", ".join(
            f"struct('{name}' AS table_name, binary(string({name}_key)) AS key, "
            f"{int(name == table)} AS matches)"
            for name in (*primary_key_tables, *FOREIGN_KEYS.get(table, ()))
        )
        return tables[table].selectExpr(f"inline(array({key_structs}))")

    return (
        union_all(map(extract_keys, tables))
        .where("key IS NOT NULL")
        .groupBy("table_name", "key")
        .agg(F.sum("matches").alias("matches"))
        .where("matches <> 1")
    )


def denormalize(tables: dict[str, DataFrame], table: str = "sale") -> DataFrame:
    """Recursively join ``table`` on its foreign keys, prefixing joined columns with their table.

    Rows with a null foreign key are kept; rows with an orphaned foreign key are dropped.
    """
    df = tables[table]
    for ref_table in FOREIGN_KEYS.get(table, ()):
        join_key = f"{ref_table}_key"
        ref_df = denormalize(tables, ref_table)
        prefixed = [
            f"{name} AS {ref_table}_{name}"
            for name in ref_df.columns
            if name != join_key
        ]
        df = (
            skew_join(
                df,
                ref_df.selectExpr(join_key, *prefixed, "true AS _found"),
                [join_key],
                "left",
            )
            .where(f"_found OR {join_key} IS NULL")
            .drop(join_key, "_found")
        )
    return df


def _key(
    columns: Sequence[str], null_check_columns: Sequence[str] | None = None
) -> Column:
    """Hash ``columns`` into a surrogate key.

    The key is null if all ``null_check_columns`` (default: ``columns``) are null.
    """
    any_not_null = " OR ".join(
        f"{name} IS NOT NULL" for name in null_check_columns or columns
    )
    return F.when(F.expr(any_not_null), surrogate_key(columns))


def _foreign_key(entity: str, ref_table: str) -> Column:
    """Build an entity's foreign key to ``ref_table``. Cities are keyed by name and country."""
    column = f"{entity}_{ref_table}"
    return (
        _key([column, f"{entity}_country"], [column])
        if ref_table == "city"
        else _key([column])
    )


def _build_sale_table(raw: DataFrame) -> DataFrame:
    return raw.where(has_fact_keys()).select(
        *(
            _key(columns).alias(f"{entity}_key")
            for entity, columns in _ENTITY_COLUMNS.items()
        ),
        date_id("sale_date").alias("date_key"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
    )


def _build_entity_table(raw: DataFrame, entity: str) -> DataFrame:
    columns = _ENTITY_COLUMNS[entity]
    natural_key = columns if entity in _BUSINESS_ENTITIES else [FACT_KEYS[entity]]
    distinct_df = raw.select(columns).dropna("all", subset=natural_key).distinct()
    unprefixed_names = {column: column.partition("_")[2] for column in columns}
    return distinct_df.select(
        _key(columns).alias(f"{entity}_key"),
        *(
            (
                _foreign_key(entity, name).alias(f"{name}_key")
                if name in FOREIGN_KEYS[entity]
                else F.col(column).alias(name)
            )
            for column, name in unprefixed_names.items()
        ),
    )


def _extract_lookup_names(raw: DataFrame) -> DataFrame:
    """Return distinct lookup values: ``target`` table, ``name`` and, for cities, ``country``."""
    lookup_structs = ", ".join(
        f"struct('{ref_table}' AS target, {entity}_{ref_table} AS name, "
        f"{f'{entity}_country' if ref_table == 'city' else 'string(NULL)'} AS country)"
        for entity in _ENTITY_COLUMNS
        for ref_table in FOREIGN_KEYS[entity]
    )
    return (
        raw.selectExpr(f"inline(array({lookup_structs}))")
        .where("name IS NOT NULL")
        .distinct()
    )


def _build_lookup_table(names_df: DataFrame, table: str) -> DataFrame:
    lookup_df = names_df.where(F.col("target") == table)
    if table != "city":
        return lookup_df.select(_key(["name"]).alias(f"{table}_key"), "name")
    country_key = _key(["country"]).alias("country_key")
    return lookup_df.select(
        _key(["name", "country"]).alias("city_key"), "name", country_key
    )
