"""Reports over the transaction star: facts with products, customers and regions.

Facts are aggregated down to their join key before any dimension is joined
("aggregate, then join"): the partial aggregation absorbs hot keys (one product
holds about a tenth of all sales) map-side, and the joins then see one row per
key instead of one per sale.  Revenue is the double sum of present amounts
(null and NaN add nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start
from salesflow.functions.numeric import present
from salesflow.operators.aggregate import monthly_series, top_k
from salesflow.operators.joins import broadcast_if_small
from salesflow.session import work_dir
from salesflow.sources.files import write_parquet
from salesflow.sources.tables import load


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "transactions")


def _partial(sales: DataFrame, *keys) -> DataFrame:
    """Rows, units, revenue and present-amount count per key combination."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_units"),
        F.sum(present("amount")).alias("_revenue"),
        F.count(present("amount")).alias("_priced"),
    )


REGION_CATEGORY_TOTALS_SQL = """
SELECT r.region_name, p.category, count(*) AS transactions,
       CAST(sum(t.quantity) AS BIGINT) AS units,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
FROM transactions t
LEFT JOIN regions r ON t.region_id = r.region_id
LEFT JOIN products p ON t.product_id = p.product_id
GROUP BY r.region_name, p.category
"""


def region_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, units and revenue per (region name, product category).

    Every sale counts once; unknown or null region and product ids land in the
    null groups, as left joins would put them.
    """
    partial = _partial(_sales(spark, root), "region_id", "product_id")
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    products = broadcast_if_small(load(spark, root, "products").select("product_id", "category"))
    joined = partial.join(regions, "region_id", "left").join(products, "product_id", "left")
    return joined.groupBy("region_name", "category").agg(
        F.sum("_n").alias("transactions"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").alias("revenue"),
    )


MONTHLY_REGION_REVENUE_SQL = """
SELECT r.region_name, CAST(date_trunc('month', t.ts) AS DATE) AS month, count(*) AS transactions,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
FROM transactions t LEFT JOIN regions r ON t.region_id = r.region_id
WHERE t.ts IS NOT NULL
GROUP BY 1, 2
"""


def monthly_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and sales count per region name and calendar month of sale."""
    sales = _sales(spark, root).where(F.col("ts").isNotNull())
    partial = _partial(sales, "region_id", month_start("ts").alias("month"))
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    return (
        partial.join(regions, "region_id", "left")
        .groupBy("region_name", "month")
        .agg(F.sum("_n").alias("transactions"), F.sum("_revenue").alias("revenue"))
    )


MONTHLY_TRANSACTION_TOTALS_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
         sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS revenue,
         sum(quantity) AS units
  FROM transactions WHERE ts IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
)
SELECT last_day(s.month) AS month_end, coalesce(m.revenue, 0.0) AS revenue,
       CAST(coalesce(m.units, 0) AS BIGINT) AS units
FROM spine s LEFT JOIN m ON s.month = m.month
"""


def monthly_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per calendar month of sale, empty months shown as zero."""
    return monthly_series(
        _sales(spark, root),
        "ts",
        {"revenue": F.sum(present("amount")), "units": F.sum("quantity").cast("long")},
    )


SUPPLIER_REVENUE_SQL = """
SELECT p.supplier, count(*) AS transactions, CAST(sum(t.quantity) AS BIGINT) AS units,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
FROM transactions t JOIN products p ON t.product_id = p.product_id
GROUP BY p.supplier
"""


def supplier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and sales count per supplier; unknown products drop out."""
    partial = _partial(_sales(spark, root), "product_id")
    products = broadcast_if_small(load(spark, root, "products").select("product_id", "supplier"))
    return (
        partial.join(products, "product_id", "inner")
        .groupBy("supplier")
        .agg(
            F.sum("_n").alias("transactions"),
            F.sum("_units").cast("long").alias("units"),
            F.sum("_revenue").alias("revenue"),
        )
    )


LOYALTY_TIER_REVENUE_SQL = """
SELECT c.loyalty_tier, count(DISTINCT t.customer_id) AS buyers, count(*) AS transactions,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue,
       avg(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS mean_amount
FROM transactions t JOIN customers c ON t.customer_id = c.customer_id
GROUP BY c.loyalty_tier
"""


def loyalty_tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, sales, revenue and mean sale amount per customer loyalty tier.

    Sales are first reduced to one row per customer, so ``buyers`` is a plain
    count after the join and no distinct-count shuffle is needed.
    """
    sales = _sales(spark, root).where(F.col("customer_id").isNotNull())
    partial = _partial(sales, "customer_id")
    customers = broadcast_if_small(load(spark, root, "customers").select("customer_id", "loyalty_tier"))
    return (
        partial.join(customers, "customer_id", "inner")
        .groupBy("loyalty_tier")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_n").alias("transactions"),
            F.sum("_revenue").alias("revenue"),
            F.sum("_priced").alias("_priced"),
        )
        .select(
            "loyalty_tier",
            "buyers",
            "transactions",
            "revenue",
            F.when(F.col("_priced") > 0, F.col("revenue") / F.col("_priced")).alias("mean_amount"),
        )
    )


PRODUCT_TOTALS_SQL = """
SELECT product_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS revenue
FROM transactions GROUP BY product_id
"""


def product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, units and revenue for every product id sold."""
    return _partial(_sales(spark, root), "product_id").select(
        "product_id",
        F.col("_n").alias("transactions"),
        F.col("_units").cast("long").alias("units"),
        F.col("_revenue").alias("revenue"),
    )


CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(*) AS purchases,
       sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS spend,
       min(ts) AS first_day, max(ts) AS last_day
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, spend and first and last purchase day per customer id."""
    return (
        _sales(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(present("amount")).alias("spend"),
            F.min("ts").alias("first_day"),
            F.max("ts").alias("last_day"),
        )
    )


TOP_PRODUCTS_REVENUE_SQL = """
WITH per AS (
  SELECT product_id,
         sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM transactions GROUP BY product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM per WHERE revenue IS NOT NULL
)
SELECT r.product_id, p.product_name, p.category, r.revenue, r.units, r.rank
FROM ranked r LEFT JOIN products p ON r.product_id = p.product_id
WHERE r.rank <= 10
ORDER BY r.rank
"""


def top_products_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties to the smaller id.

    The winners are written first.  The catalogue is then reduced to their ids
    where it is read, so it is never shuffled whatever its size.
    """
    per = _partial(_sales(spark, root), "product_id").where(F.col("_revenue").isNotNull())
    best = top_k(per, k, [F.col("_revenue").desc(), F.col("product_id").asc()])
    path = work_dir(spark, "top_products")
    write_parquet(best, path)
    best = spark.read.schema(best.schema).parquet(path)
    products = load(spark, root, "products").select("product_id", "product_name", "category")
    named = products.join(F.broadcast(best.select("product_id")), "product_id", "left_semi")
    return (
        best.join(F.broadcast(named), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.col("_revenue").alias("revenue"),
            F.col("_units").cast("long").alias("units"),
            "rank",
        )
        .orderBy("rank")
    )


REGION_REVENUE_SHARE_SQL = """
WITH per AS (
  SELECT r.region_name, count(*) AS transactions,
         sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
  FROM transactions t LEFT JOIN regions r ON t.region_id = r.region_id
  GROUP BY r.region_name
)
SELECT region_name, transactions, revenue, revenue / nullif((SELECT sum(revenue) FROM per), 0) AS revenue_share
FROM per
"""


def region_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue and share of all revenue per region name (null for unknown regions).

    The shares add up to 1 (null when all revenue is 0); the total is a
    window over the few per-region rows, so it costs no second pass over the
    sales.
    """
    partial = _partial(_sales(spark, root), "region_id")
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    per = (
        partial.join(regions, "region_id", "left")
        .groupBy("region_name")
        .agg(F.sum("_n").alias("transactions"), F.sum("_revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share", F.when(total != 0, F.col("revenue") / total))


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT p.category, CAST(date_trunc('month', t.ts) AS DATE) AS month, count(*) AS transactions,
       sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
WHERE t.ts IS NOT NULL
GROUP BY 1, 2
"""


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and revenue per product category and calendar month of sale."""
    sales = _sales(spark, root).where(F.col("ts").isNotNull())
    partial = _partial(sales, "product_id", month_start("ts").alias("month"))
    products = broadcast_if_small(load(spark, root, "products").select("product_id", "category"))
    return (
        partial.join(products, "product_id", "left")
        .groupBy("category", "month")
        .agg(F.sum("_n").alias("transactions"), F.sum("_revenue").alias("revenue"))
    )


CUSTOMER_RECENCY_SQL = """
SELECT customer_id, count(*) AS purchases,
       sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS spend,
       max(ts) AS last_day,
       CAST(date_diff('day', max(ts), (SELECT max(ts) FROM transactions)) AS INTEGER) AS days_since_last
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: purchases, spend, last purchase day and days from it to the
    latest sale day in the table (null when the customer has no dated sale)."""
    sales = _sales(spark, root)
    latest = sales.agg(F.max("ts")).scalar()
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(present("amount")).alias("spend"),
            F.max("ts").alias("last_day"),
        )
        .withColumn("days_since_last", F.datediff(latest, F.col("last_day")))
    )


REPEAT_BUYER_RATE_SQL = """
WITH cm AS (
  SELECT DISTINCT customer_id, region_id, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM transactions WHERE customer_id IS NOT NULL AND ts IS NOT NULL
), f AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY customer_id)
SELECT r.region_name, cm.month, count(DISTINCT cm.customer_id) AS buyers,
       count(DISTINCT CASE WHEN f.first_month < cm.month THEN cm.customer_id END) AS repeat_buyers,
       CAST(count(DISTINCT CASE WHEN f.first_month < cm.month THEN cm.customer_id END) AS DOUBLE)
         / count(DISTINCT cm.customer_id) AS repeat_share
FROM cm JOIN f ON cm.customer_id = f.customer_id LEFT JOIN regions r ON cm.region_id = r.region_id
GROUP BY r.region_name, cm.month
"""


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per region name and month: buyers, buyers who had bought in an earlier
    month (in any region), and their share.

    Sales are first reduced to distinct (customer, region name, month) triples,
    so that each is one buyer and plain counts do; a customer's first month is a
    window over those, so the sales are read once.
    """
    sales = _sales(spark, root).where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    visits = (
        sales.select("customer_id", "region_id", month_start("ts").alias("month"))
        .join(regions, "region_id", "left")
        .select("customer_id", "region_name", "month")
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        visits.withColumn("_first", first)
        .groupBy("region_name", "month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("_first") < F.col("month")).alias("repeat_buyers"),
        )
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )
