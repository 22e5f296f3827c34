"""Order enrichment: sales joined to products and customers, priced from the
list price, and filtered to large lines, with the hand-off exports and the
storage-footprint study (narrowing and dictionary encoding) beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import DAY_FORMAT
from salesflow.operators.joins import broadcast_if_small
from salesflow.operators.profile import apply_narrowing, category_codes, encode_with, footprint, narrowing_plan
from salesflow.session import work_dir
from salesflow.sources.files import run_concurrently, write_csv, write_json_array, write_parquet
from salesflow.sources.tables import load

ENRICHED_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "quantity", "ts",
    "category", "supplier", "home_zone", "segment", "price", "line_value",
]
CODED = ["category", "supplier", "home_zone", "segment"]


def enrich_orders(sales: DataFrame, products: DataFrame, customers: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Sales with product and customer attributes, priced, keeping lines worth over ``threshold``.

    Inner joins drop sales whose product or customer is null or unknown.
    ``line_value`` is list price x quantity in double (no narrow-type overflow);
    a null value never passes the filter.  Row order is left to the caller.
    """
    p = broadcast_if_small(
        products.select("product_id", "category", "supplier", F.col("price").cast("double").alias("price"))
    )
    c = broadcast_if_small(customers.select("customer_id", "home_zone", "segment"))
    joined = (
        sales.select("transaction_id", "customer_id", "product_id", "quantity", "ts")
        .join(p, "product_id", "inner")
        .join(c, "customer_id", "inner")
        .withColumn("line_value", F.col("price") * F.col("quantity").cast("double"))
    )
    return joined.where(F.col("line_value") > threshold).select(*ENRICHED_COLUMNS)


ORDER_ENRICHMENT_SQL = """
SELECT t.transaction_id, t.customer_id, t.product_id, t.quantity, t.ts, p.category, p.supplier,
       c.home_zone, c.segment, CAST(p.price AS DOUBLE) AS price,
       CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE) AS line_value
FROM transactions t JOIN products p ON t.product_id = p.product_id
JOIN customers c ON t.customer_id = c.customer_id
WHERE CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE) > 100
"""


def order_enrichment_outputs(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    """Run the whole order-enrichment job and return its outputs.

    Writes, under ``out``: the sales hand-off (customer, product, quantity,
    day) and customers as CSV with a header, products as JSON arrays, the
    enriched lines, and the column footprints before and after narrowing the
    integer columns and dictionary-encoding the text columns.  The enriched
    table is written once and every later step reads it, which also cuts the
    lineage of the joins.
    """
    out = out or work_dir(spark, "order_enrichment")
    sales = load(spark, root, "transactions")
    products = load(spark, root, "products")
    customers = load(spark, root, "customers")

    handoff = sales.select("customer_id", "product_id", "quantity", F.col("ts").alias("day"))
    run_concurrently(
        lambda: write_csv(handoff, f"{out}/sales_csv", day_format=DAY_FORMAT),
        lambda: write_json_array(products, f"{out}/products_json"),
        lambda: write_csv(customers, f"{out}/customers_csv", day_format=DAY_FORMAT),
        lambda: write_parquet(enrich_orders(sales, products, customers), f"{out}/enriched"),
    )
    enriched = spark.read.parquet(f"{out}/enriched")

    write_parquet(category_codes({c: c for c in CODED}, {c: enriched for c in CODED}), f"{out}/dictionary")
    codes = spark.read.parquet(f"{out}/dictionary")
    coded = enriched
    for c in CODED:
        coded = encode_with(coded, codes, c, c)
    # Ids, quantities and the dictionary codes all take their narrowest type.
    encoded = apply_narrowing(coded, narrowing_plan(coded, ["customer_id", "product_id", "quantity", *CODED]))
    run_concurrently(
        lambda: write_parquet(footprint(enriched).coalesce(1), f"{out}/footprint_before"),
        lambda: write_parquet(footprint(encoded).coalesce(1), f"{out}/footprint_after"),
    )
    return {
        "enriched": enriched.orderBy(F.col("ts").asc_nulls_last()),
        "footprint_before": spark.read.parquet(f"{out}/footprint_before"),
        "footprint_after": spark.read.parquet(f"{out}/footprint_after"),
        "dictionary": spark.read.parquet(f"{out}/dictionary"),
        "encoded": encoded,
    }


def order_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Priced sales lines worth over 100 with a known customer, by day."""
    return order_enrichment_outputs(spark, root)["enriched"]


ZONE_SEGMENT_ORDER_VALUE_SQL = """
WITH e AS (""" + ORDER_ENRICHMENT_SQL + """)
SELECT home_zone, segment, count(*) AS lines, sum(line_value) AS total_value, avg(line_value) AS mean_value
FROM e GROUP BY home_zone, segment
"""


def zone_segment_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Lines, total and mean value of large priced lines per home zone and segment."""
    lines = enrich_orders(load(spark, root, "transactions"), load(spark, root, "products"), load(spark, root, "customers"))
    return lines.groupBy("home_zone", "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_value").alias("total_value"),
        F.avg("line_value").alias("mean_value"),
    )
