"""Convert reports to a property graph.

    (Mart)-[HAS_REPORT]->(Report)-[HAS_ROW]->(ReportRow)-[ABOUT]->(Product, Customer, ...)
    (City)-[PART_OF]->(Country)    (Month)-[PART_OF]->(Year)

Entity nodes are shared between reports, so one hop from a country reaches its customers, its cities
and its suppliers' revenue. Nodes and relationships share one row schema: ``id``, ``label``,
``start_id``, ``end_id`` and ``properties``. For nodes, ``start_id`` and ``end_id`` are null.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.exports.records import (
    to_json_object,
    build_composite_key,
    build_report_row_keys,
)
from tillstar.reports.catalog import MARTS, REPORTS, Report


class NodeSpec(NamedTuple):
    """A node label and a mapping from property names to report columns."""

    label: str
    properties: dict[str, str]


_PRODUCT = [NodeSpec("Product", {"name": "name"})]
_CUSTOMER = [
    NodeSpec("Customer", {"first_name": "first_name", "last_name": "last_name"})
]
_YEAR = [NodeSpec("Year", {"year": "year"})]
_MONTH = [NodeSpec("Month", {"year": "year", "month": "month"}), *_YEAR]
_STORE = [NodeSpec("Store", {"name": "store_name"})]
_SUPPLIER = [NodeSpec("Supplier", {"name": "supplier_name"})]

# Report rows link to the first entity via ABOUT; a second entity is its parent via PART_OF.
NODE_SPECS_BY_REPORT = {
    "top_products": _PRODUCT,
    "revenue_by_category": [NodeSpec("Category", {"name": "category"})],
    "product_rating": _PRODUCT,
    "top_customers": _CUSTOMER,
    "customers_country": [NodeSpec("Country", {"name": "country"})],
    "avg_check_cust": _CUSTOMER,
    "monthly_sales": _MONTH,
    "yearly_sales": _YEAR,
    "avg_monthly": _MONTH,
    "top_stores": _STORE,
    "sales_city": [
        NodeSpec("City", {"name": "store_city", "country": "store_country"}),
        NodeSpec("Country", {"name": "store_country"}),
    ],
    "avg_check_store": _STORE,
    "top_suppliers": _SUPPLIER,
    "avg_price_supp": _SUPPLIER,
    "supplier_country": [NodeSpec("Country", {"name": "supplier_country"})],
    "high_low_rating": _PRODUCT,
    "rating_correlation": [],
    "most_reviewed": _PRODUCT,
}


def report_elements(report: Report, rows: DataFrame) -> DataFrame:
    """Build the row node, entity nodes and relationships for each report row.

    Entities shared by several rows are not deduplicated.
    """
    unique_df, row_key = build_report_row_keys(report, rows)
    columns = {"row_key": row_key, "row_properties": to_json_object(rows.columns)}
    element_exprs = [
        _node_expr("row_key", "ReportRow", "row_properties"),
        _relationship_expr(f"'Report:{report.name}'", "HAS_ROW", "row_key"),
    ]
    start_id, relationship_type = "row_key", "ABOUT"
    for label, properties in NODE_SPECS_BY_REPORT[report.name]:
        id_col = f"{label}_id"
        properties_col = f"{label}_properties"
        columns[id_col] = build_composite_key([label], list(properties.values()))
        columns[properties_col] = to_json_object(
            [F.col(column).alias(name) for name, column in properties.items()]
        )
        element_exprs.append(_node_expr(id_col, label, properties_col))
        element_exprs.append(_relationship_expr(start_id, relationship_type, id_col))
        start_id, relationship_type = id_col, "PART_OF"
    return _explode_elements(unique_df.withColumns(columns), element_exprs)


def build_catalog_elements(spark: SparkSession) -> DataFrame:
    """Build the nodes and relationships for all marts and reports, including empty ones."""
    element_exprs = [_named_node_expr("Mart", mart) for mart in MARTS]
    for name, report in REPORTS.items():
        element_exprs.append(_named_node_expr("Report", name))
        element_exprs.append(
            _relationship_expr(
                f"'Mart:{report.mart}'", "HAS_REPORT", f"'Report:{name}'"
            )
        )
    return _explode_elements(spark.range(1, numPartitions=1), element_exprs)


def _explode_elements(rows: DataFrame, element_exprs: list[str]) -> DataFrame:
    return rows.selectExpr(f"inline(array({', '.join(element_exprs)}))")


def _named_node_expr(label: str, name: str) -> str:
    return _node_expr(f"'{label}:{name}'", label, f"""'{{"name":"{name}"}}'""")


def _node_expr(node_id: str, label: str, properties: str) -> str:
    return _element_expr(node_id, label, "string(NULL)", "string(NULL)", properties)


def _relationship_expr(start_id: str, label: str, end_id: str) -> str:
    return _element_expr("string(NULL)", label, start_id, end_id, "string(NULL)")


def _element_expr(
    element_id: str, label: str, start_id: str, end_id: str, properties: str
) -> str:
    return (
        f"struct({element_id} AS id, '{label}' AS label, {start_id} AS start_id, {end_id} AS end_id, "
        f"{properties} AS properties)"
    )
