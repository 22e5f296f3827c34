"""Profiling jobs: completeness, footprint, integer narrowing, category
dictionaries, quantiles and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.profile import (
    apply_narrowing,
    approx_quartiles,
    category_codes,
    completeness,
    encode_with,
    footprint,
    narrowing_plan,
    row_counts,
    WIDTHS,
)
from salesflow.sources.tables import SCHEMAS, TABLES, load

SALES_INTEGER_COLUMNS = ["customer_id", "product_id", "region_id", "quantity", "year", "month"]


def _sales_fields() -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")) for part in SCHEMAS["transactions"].split(",")]


COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
    + (f"count(CASE WHEN isnan({name}) THEN NULL ELSE {name} END)" if kind in ("float", "double") else f"count({name})")
    + " AS non_null_count FROM transactions"
    for name, kind in _sales_fields()
)

COLUMN_FOOTPRINT_SQL = (
    "WITH b AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, CAST("
        + (f"coalesce(sum(octet_length(encode({name}))), 0)" if kind == "string" else f"count({name}) * {WIDTHS[kind]}")
        + f" AS BIGINT) AS bytes FROM transactions"
        for name, kind in _sales_fields()
    )
    + ") SELECT column_name, bytes FROM b UNION ALL SELECT NULL, CAST(sum(bytes) AS BIGINT) FROM b"
)


def completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and present-value count of every sales column."""
    return completeness(load(spark, root, "transactions"))


def column_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Logical bytes per sales column and in total."""
    return footprint(load(spark, root, "transactions"))


NARROW_INTEGER_COLUMNS_SQL = """
WITH r AS (
  SELECT 'customer_id' AS column_name, min(customer_id) AS lo, max(customer_id) AS hi, 'bigint' AS cur FROM transactions
  UNION ALL SELECT 'product_id', min(product_id), max(product_id), 'bigint' FROM transactions
  UNION ALL SELECT 'region_id', min(region_id), max(region_id), 'bigint' FROM transactions
  UNION ALL SELECT 'quantity', min(quantity), max(quantity), 'tinyint' FROM transactions
  UNION ALL SELECT 'year', min(year), max(year), 'int' FROM transactions
  UNION ALL SELECT 'month', min(month), max(month), 'int' FROM transactions
)
SELECT column_name, CAST(lo AS BIGINT) AS min_value, CAST(hi AS BIGINT) AS max_value,
  CASE WHEN lo IS NULL THEN cur
       WHEN lo >= -128 AND hi <= 127 THEN 'tinyint'
       WHEN lo >= -32768 AND hi <= 32767 THEN 'smallint'
       WHEN lo >= -2147483648 AND hi <= 2147483647 THEN 'int'
       ELSE 'bigint' END AS narrow_type
FROM r
"""


def narrow_integer_columns(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest signed integer type for each integer sales column."""
    return narrowing_plan(load(spark, root, "transactions"), SALES_INTEGER_COLUMNS)


def narrowed_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales table with every integer column cast to its narrowest type."""
    sales = load(spark, root, "transactions")
    return apply_narrowing(sales, narrowing_plan(sales, SALES_INTEGER_COLUMNS))


CODED_COLUMNS = [
    ("products", "category"),
    ("products", "supplier"),
    ("customers", "loyalty_tier"),
    ("customers", "home_zone"),
    ("customers", "segment"),
]

CATEGORY_DICTIONARY_SQL = """
WITH v AS (
  SELECT DISTINCT 'products.category' AS column_name, category AS value FROM products WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'products.supplier', supplier FROM products WHERE supplier IS NOT NULL
  UNION ALL SELECT DISTINCT 'customers.loyalty_tier', loyalty_tier FROM customers WHERE loyalty_tier IS NOT NULL
  UNION ALL SELECT DISTINCT 'customers.home_zone', home_zone FROM customers WHERE home_zone IS NOT NULL
  UNION ALL SELECT DISTINCT 'customers.segment', segment FROM customers WHERE segment IS NOT NULL
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM v
"""


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based codes for the distinct values of the coded text columns."""
    tables = {name: load(spark, root, name) for name in ("products", "customers")}
    labels = {f"{t}.{c}": c for t, c in CODED_COLUMNS}
    sources = {f"{t}.{c}": tables[t] for t, c in CODED_COLUMNS}
    return category_codes(labels, sources)


def encoded_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Products and customers with each coded column replaced by its code."""
    codes = category_dictionary(spark, root)
    out = {}
    for table in ("products", "customers"):
        df = load(spark, root, table)
        for t, c in CODED_COLUMNS:
            if t == table:
                df = encode_with(df, codes, f"{t}.{c}", c)
        out[table] = df
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES
)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored row count of every input table."""
    return row_counts({name: load(spark, root, name) for name in TABLES})


AMOUNT_QUANTILES_BOUNDS_SQL = """
SELECT region_id,
       count(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS n,
       min(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS min_amount,
       max(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS max_amount
FROM transactions GROUP BY region_id
"""


def amount_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max, and approximate quartiles of sale amount per region id."""
    return approx_quartiles(load(spark, root, "transactions"), "region_id", "amount", accuracy).withColumn(
        "n", F.col("n").cast("long")
    )
