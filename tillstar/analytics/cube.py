"""Sales totals for every combination of year, category, customer country and supplier country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.operators.rows import union_all
from tillstar.warehouse.star import fact_sales

# Cube dimension -> SQL expression over the wide table.
CUBE_DIMENSIONS = {
    "year": "year(sale_date)",
    "category": "product_category",
    "customer_country": "customer_country",
    "supplier_country": "supplier_country",
}

# Sizes the distinct customer count tasks, which hold up to 16 rows per sale.
SALES_PER_TASK = 50_000


def build_sales_cube(raw: DataFrame) -> DataFrame:
    """Aggregate revenue, units, orders and exact distinct customers over all grouping sets.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the most
    significant bit. It distinguishes subtotals from nulls in the data.
    """
    sales = fact_sales(
        raw, keep=[f"{expr} AS {dim}" for dim, expr in CUBE_DIMENSIONS.items()]
    )
    base_cells = sales.groupBy(*CUBE_DIMENSIONS).agg(
        total("total_price").alias("total_revenue"),
        F.sum("quantity").alias("total_sold"),
        F.count("*").alias("total_orders"),
    )
    return (
        union_all(
            [_expand_grouping_sets(base_cells), _count_customers_per_cell(sales)],
            fill_missing=True,
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            total("total_revenue").alias("total_revenue"),
            *(
                F.sum(name).alias(name)
                for name in ("total_sold", "total_orders", "customers")
            ),
        )
    )


def _count_customers_per_cell(sales: DataFrame) -> DataFrame:
    """Count the distinct customers in each cube cell.

    ``cube`` with a distinct count would shuffle 16 rows per sale. Instead, rows are repartitioned
    by customer once, then expanded and deduplicated within each partition, so only aggregated
    counts are shuffled afterwards. A customer has at most one row per finest-grain cell,
    regardless of purchase volume.

    Spark would size these tasks by their small input, before the rows are expanded. The partition
    count is therefore derived from the sales count, so task size does not grow with data volume.
    """
    num_partitions = sales.count() // SALES_PER_TASK + 1
    customer_cells = (
        sales.select("customer_id", *CUBE_DIMENSIONS)
        .distinct()
        .repartition(num_partitions, "customer_id")
    )
    cells = (
        _expand_grouping_sets(customer_cells)
        .distinct()
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
    )
    return cells.agg(F.count("*").alias("customers"))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for every ``rolled_up`` bitmask, setting rolled-up dimensions to null."""
    masked_dims = {
        dim: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(dim))
        for bit, dim in enumerate(reversed(CUBE_DIMENSIONS))
    }
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))
    return df.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(masked_dims)
