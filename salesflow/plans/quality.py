"""Data-quality jobs over the sales facts: repeated deliveries, version merge,
orphan keys, amounts that disagree with the catalogue, and a checked price lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.clean import latest_version
from salesflow.operators.joins import broadcast_if_small, unique_lookup
from salesflow.operators.ordinal import with_running_max
from salesflow.operators.quality import amount_mismatches, orphan_keys, repeated_keys
from salesflow.session import work_dir, written_once
from salesflow.sources.files import write_parquet
from salesflow.sources.tables import load

REPEATED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT batch_file) AS files,
       count(DISTINCT amount) AS distinct_amounts
FROM transactions GROUP BY transaction_id HAVING count(*) > 1
"""


def repeated_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once, with copies, files and distinct amounts."""
    return repeated_keys(load(spark, root, "transactions"), "transaction_id", "batch_file", "amount")


TRANSACTIONS_LATEST_BY_ID_SQL = """
SELECT transaction_id, customer_id, product_id, region_id, quantity, amount, ts, year, month, batch_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_file DESC,
             CASE WHEN amount IS NULL THEN 2 WHEN isnan(amount) THEN 1 ELSE 0 END,
             CASE WHEN isnan(amount) THEN NULL ELSE amount END ASC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, region_id DESC NULLS LAST,
             quantity DESC NULLS LAST, ts DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST) AS rn
  FROM transactions
) WHERE rn = 1
"""


def merge_latest(sales: DataFrame) -> DataFrame:
    """One current row per transaction id: the copy from the latest delivery file wins.

    Within that file the smallest amount wins (NaN above numbers, null last).
    """
    return latest_version(sales, "transaction_id", "batch_file", "amount")


def transactions_latest_by_id(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge re-sent and corrected sales into one row per id and write the merged table.

    Returns the merged table as read back from ``out`` (a fresh work folder by
    default).
    """
    out = out or work_dir(spark, "transactions_latest")
    write_parquet(merge_latest(load(spark, root, "transactions")), out)
    return spark.read.parquet(out)


ORPHAN_FACT_KEYS_SQL = """
SELECT 'customers' AS dimension, t.customer_id AS key_value, count(*) AS fact_rows
FROM transactions t WHERE t.customer_id IS NOT NULL
  AND t.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY t.customer_id
UNION ALL
SELECT 'products', t.product_id, count(*) FROM transactions t WHERE t.product_id IS NOT NULL
  AND t.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY t.product_id
UNION ALL
SELECT 'regions', t.region_id, count(*) FROM transactions t WHERE t.region_id IS NOT NULL
  AND t.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
GROUP BY t.region_id
"""


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values of the sales that match no customer, product or region."""
    sales = load(spark, root, "transactions")
    checks = [
        ("customer_id", "customers", "customers"),
        ("product_id", "products", "products"),
        ("region_id", "regions", "regions"),
    ]
    parts = [orphan_keys(sales, key, load(spark, root, table), key, label) for key, table, label in checks]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


AMOUNT_MISMATCH_CHECK_SQL = """
SELECT t.transaction_id, t.batch_file, t.quantity, CAST(t.amount AS DOUBLE) AS amount,
       CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE) AS expected_amount
FROM transactions t JOIN products p ON t.product_id = p.product_id
WHERE t.amount IS NOT NULL AND NOT isnan(t.amount) AND p.price IS NOT NULL AND t.quantity IS NOT NULL
  AND abs(CAST(t.amount AS DOUBLE) - CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE)) > 0.01
"""


def amount_mismatch_check(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose amount differs from quantity x list price by more than 0.01."""
    products = broadcast_if_small(load(spark, root, "products").select("product_id", "price"))
    return amount_mismatches(load(spark, root, "transactions"), products)


PRODUCT_PRICE_LOOKUP_SQL = """
SELECT t.transaction_id, t.product_id, t.quantity, CAST(p.price AS DOUBLE) AS price
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
"""


def product_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its product's current list price; unknown products get null.

    A product id held twice by the catalogue fails the job rather than
    duplicating sales.
    """
    sales = load(spark, root, "transactions").select("transaction_id", "product_id", "quantity")
    products = load(spark, root, "products").select("product_id", F.col("price").cast("double").alias("price"))
    return unique_lookup(sales, products, "product_id", ["price"], name="products")


LATE_SALES_BY_FILE_SQL = """
WITH f AS (SELECT batch_file, max(ts) AS last_day FROM transactions GROUP BY batch_file),
t AS (
  SELECT batch_file,
         max(last_day) OVER (ORDER BY batch_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
  FROM f
)
SELECT x.batch_file, count(*) AS rows,
       count(CASE WHEN x.ts < t.seen_until THEN 1 END) AS late_rows,
       CAST(max(CASE WHEN x.ts < t.seen_until THEN date_diff('day', x.ts, t.seen_until) END) AS INTEGER)
         AS max_delay_days,
       t.seen_until
FROM transactions x JOIN t ON x.batch_file = t.batch_file
GROUP BY x.batch_file, t.seen_until
"""


def late_sales_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery file: its rows, how many arrived late and by how many days at most.

    A sale is late when its day is earlier than the latest sale day already
    delivered by the files that sort before its own (file names sort in
    arrival order).  Sales are reduced to one row per file and day before the
    running maximum over the file list is attached to them.
    """
    sales = load(spark, root, "transactions")
    daily = written_once(sales.groupBy("batch_file", "ts").agg(F.count(F.lit(1)).alias("_n")), "file_days")
    per_file = daily.groupBy("batch_file").agg(F.max("ts").alias("_last"))
    seen = with_running_max(per_file, "batch_file", "_last", "seen_until").drop("_last")
    late = F.col("ts") < F.col("seen_until")
    return (
        daily.join(seen, "batch_file", "inner")
        .groupBy("batch_file", "seen_until")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_rows"),
            F.max(F.when(late, F.datediff(F.col("seen_until"), F.col("ts")))).alias("max_delay_days"),
        )
        .select("batch_file", "rows", "late_rows", "max_delay_days", "seen_until")
    )
