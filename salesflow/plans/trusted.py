"""Loading delivered sales into a trusted table, with a quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.numeric import present
from salesflow.operators.clean import first_per_key, numbers_first
from salesflow.operators.joins import broadcast_if_small
from salesflow.session import work_dir
from salesflow.sources.files import write_parquet
from salesflow.sources.tables import load

TRUSTED_COLUMNS = ["transaction_id", "ts", "region_name", "category", "amount", "problems"]
LOADED_SCHEMA = (
    "transaction_id string, ts timestamp_ntz, region_name string, category string, amount float, problems string, "
    "state string, year int"
)

TRUSTED_SALES_LOAD_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_file DESC, CASE WHEN amount IS NULL THEN 2 WHEN isnan(amount) THEN 1 ELSE 0 END, amount,
             ts ASC NULLS LAST, product_id ASC NULLS LAST, region_id ASC NULLS LAST) AS rn
  FROM transactions
)
SELECT v.transaction_id, v.ts, r.region_name, p.category, v.amount,
       nullif(concat_ws(',',
         CASE WHEN v.amount IS NULL OR isnan(v.amount) THEN 'amount' END,
         CASE WHEN v.ts IS NULL THEN 'ts' END,
         CASE WHEN p.product_id IS NULL THEN 'product' END,
         CASE WHEN r.region_id IS NULL THEN 'region' END), '') AS problems
FROM v LEFT JOIN products p ON v.product_id = p.product_id LEFT JOIN regions r ON v.region_id = r.region_id
WHERE v.rn = 1
"""


def checked_sales(sales: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Each sale once in its current version, with category and region name and
    ``problems``, which names what is wrong with it or is null.

    The version from the greatest file counts; within it the smallest amount, then
    the earliest time and the smallest product and region ids, null always last.
    """
    order = [F.col("batch_file").desc(), *numbers_first("amount"), *(F.col(c).asc_nulls_last() for c in ("ts", "product_id", "region_id"))]
    needed = sales.select("transaction_id", "batch_file", "amount", "ts", "product_id", "region_id")
    current = first_per_key(needed, ["transaction_id"], order)
    known_products = products.select("product_id", "category", F.lit(True).alias("_product"))
    known_regions = regions.select("region_id", "region_name", F.lit(True).alias("_region"))
    joined = current.join(broadcast_if_small(known_products), "product_id", "left").join(
        broadcast_if_small(known_regions), "region_id", "left"
    )
    wrong = {
        "amount": present("amount").isNull(),
        "ts": F.col("ts").isNull(),
        "product": F.col("_product").isNull(),
        "region": F.col("_region").isNull(),
    }
    named = F.concat_ws(",", *[F.when(found, name) for name, found in wrong.items()])
    return joined.withColumn("problems", F.when(named != "", named)).select(*TRUSTED_COLUMNS)


def load_trusted_sales(sales: DataFrame, products: DataFrame, regions: DataFrame, out: str) -> DataFrame:
    """Check ``sales`` and write them in one pass, replacing what ``out`` holds.

    ``out/state=trusted`` is a table of the sound sales, one folder per year;
    ``out/state=quarantine`` holds the others.  Loading the same files again writes
    the same tables.  Returns both together as read back.
    """
    rows = checked_sales(sales, products, regions)
    state = F.when(F.col("problems").isNull(), "trusted").otherwise("quarantine")
    write_parquet(rows.withColumn("state", state).withColumn("year", F.year("ts")), out, partition_by=["state", "year"])
    return sales.sparkSession.read.schema(LOADED_SCHEMA).parquet(out).select(*TRUSTED_COLUMNS)


def trusted_sales_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all delivered sales of a dataset folder (see :func:`load_trusted_sales`)."""
    tables = [load(spark, root, name) for name in ("transactions", "products", "regions")]
    return load_trusted_sales(*tables, out or work_dir(spark, "trusted_sales"))
