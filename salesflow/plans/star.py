"""The star ETL: sales enriched with product category and region name, written
as a year-partitioned processed-sales table, and the reports read from it.

The table is partitioned by ``year`` so that a one-year report reads one folder
(partition pruning) and a one-year rebuild rewrites one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.numeric import present
from salesflow.operators.joins import broadcast_if_small
from salesflow.session import work_dir
from salesflow.sources.files import read_fact_files, write_parquet
from salesflow.sources.tables import load

PROCESSED_COLUMNS = ["transaction_id", "region_name", "category", "amount", "year"]
# Declared schema of the processed-sales table, so that reading it back never
# depends on inference (an empty table has no data files to infer from).
PROCESSED_SCHEMA = "transaction_id string, region_name string, category string, amount float, year int"
FACT_PREFIX = "transactions_batch"


def processed_sales(sales: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Every sale once, with its category and region name (null when unmatched)."""
    p = broadcast_if_small(products.select("product_id", "category"))
    r = broadcast_if_small(regions.select("region_id", "region_name"))
    return sales.join(p, "product_id", "left").join(r, "region_id", "left").select(*PROCESSED_COLUMNS)


def write_processed(df: DataFrame, table: str) -> None:
    """Replace whatever is at ``table`` with ``df``, one folder per year (null included)."""
    write_parquet(df, table, partition_by="year")


def read_processed(spark: SparkSession, table: str) -> DataFrame:
    """The processed-sales table at ``table``, year folders included."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(table).select(*PROCESSED_COLUMNS)


def run_star_etl(
    spark: SparkSession, folder: str, table: str | None = None, prefix: str = FACT_PREFIX, report: str | None = None
) -> dict[str, DataFrame]:
    """Read the fact files by name prefix from ``folder`` (which also holds the
    products and regions tables), write the processed-sales table and report
    revenue per category from the written table, as Parquet in the folder
    ``report`` if one is given."""
    table = table or work_dir(spark, "processed_sales")
    facts = read_fact_files(spark, folder, prefix)
    write_processed(processed_sales(facts, load(spark, folder, "products"), load(spark, folder, "regions")), table)
    written = read_processed(spark, table)
    revenue = category_revenue_of(written)
    if report:
        write_parquet(revenue, report)
    return {"processed": written.select(*PROCESSED_COLUMNS), "category_revenue": revenue, "table": table}


def category_revenue_of(processed: DataFrame) -> DataFrame:
    """Total revenue per category, highest first (then by category, null last)."""
    return (
        processed.groupBy("category")
        .agg(F.sum(present("amount")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


CATEGORY_REVENUE_SQL = """
SELECT p.category, sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS total_revenue
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category COLLATE "binary" ASC NULLS LAST
"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per product category over all sales, ranked highest first.

    Sales are summed per product before the catalogue join, so the join sees
    one row per product sold.
    """
    per_product = load(spark, root, "transactions").groupBy("product_id").agg(F.sum(present("amount")).alias("_rev"))
    products = broadcast_if_small(load(spark, root, "products").select("product_id", "category"))
    return (
        per_product.join(products, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("_rev").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def category_revenue_for_year(spark: SparkSession, table: str, year: int = 2022) -> DataFrame:
    """Revenue per category for one year of the processed-sales table.

    The year filter is on the partition column, so only that year's folder is
    listed and read.
    """
    rows = read_processed(spark, table).where(F.col("year") == F.lit(int(year)))
    return rows.groupBy("category").agg(F.sum(present("amount")).alias("total_revenue"))


def refresh_year(
    spark: SparkSession,
    sales: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    table: str,
    year: int,
) -> DataFrame:
    """Recompute one year of the processed-sales table and replace only its folder.

    Other years are left in place; running it twice gives the same table.  A
    year without sales any more becomes an empty folder.
    Returns the whole table as read back.
    """
    rows = processed_sales(sales.where(F.col("year") == F.lit(int(year))), products, regions)
    write_parquet(rows.drop("year"), f"{table.rstrip('/')}/year={int(year)}")
    return read_processed(spark, table)


REGION_YEAR_REVENUE_SQL = """
SELECT r.region_name, t.year, count(*) AS transactions,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
FROM transactions t LEFT JOIN regions r ON t.region_id = r.region_id
GROUP BY r.region_name, t.year
ORDER BY t.year ASC NULLS LAST, revenue DESC NULLS LAST, r.region_name COLLATE "binary" ASC NULLS LAST
"""


def region_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and sales count per region name and year of the processed sales."""
    per = load(spark, root, "transactions").groupBy("region_id", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(present("amount")).alias("_rev")
    )
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    return (
        per.join(regions, "region_id", "left")
        .groupBy("region_name", "year")
        .agg(F.sum("_n").alias("transactions"), F.sum("_rev").alias("revenue"))
        .orderBy(
            F.col("year").asc_nulls_last(),
            F.col("revenue").desc_nulls_last(),
            F.col("region_name").asc_nulls_last(),
        )
    )
