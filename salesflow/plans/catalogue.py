"""The product catalogue against its sales: repaired entries, prices that sales
no longer follow, and the products that bring most of the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.numeric import present, round_half_up
from salesflow.operators.joins import broadcast_if_small
from salesflow.operators.ordinal import with_running_sum
from salesflow.session import work_dir, written_once
from salesflow.sources.files import write_parquet
from salesflow.sources.tables import load

CATALOGUE_REPAIR_SQL = """
WITH c AS (SELECT *, trim(category, ' ') AS spelling FROM products),
k AS (SELECT spelling, lower(spelling) AS folded, count(*) AS n FROM c WHERE spelling IS NOT NULL GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY folded ORDER BY n DESC, spelling COLLATE "binary") AS place FROM k),
u AS (
  SELECT product_id, round(CAST(amount AS DOUBLE) / quantity, 2) AS unit, count(*) AS n
  FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount) AND quantity <> 0 GROUP BY ALL
), m AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, unit DESC) AS place FROM u)
SELECT c.product_id, c.product_name, s.spelling AS category, c.supplier,
       CASE WHEN c.price IS NULL OR isnan(c.price) THEN m.unit ELSE CAST(c.price AS DOUBLE) END AS price,
       (c.price IS NULL OR isnan(c.price)) AND m.unit IS NOT NULL AS price_filled
FROM c LEFT JOIN s ON lower(c.spelling) = s.folded AND s.place = 1
LEFT JOIN m ON c.product_id = m.product_id AND m.place = 1
"""


def most_frequent(df: DataFrame, key: str, value: str, smallest: bool) -> DataFrame:
    """Per ``key`` the ``value`` of most rows; of several the smallest or the largest."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    if smallest:
        return counts.groupBy(key).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(value))
    return counts.groupBy(key).agg(F.max(F.struct("_n", value))[value].alias(value))


def repaired_catalogue(products: DataFrame, sales: DataFrame) -> DataFrame:
    """One spelling per category, and missing list prices filled from sales.

    Categories that differ only in case or outer spaces take their most frequent
    spelling.  A missing price becomes the unit price that most sales of the
    product had; a price of 0 is a price.  Only sales of products without a price
    are counted.
    """
    spelled = products.withColumn("category", F.trim("category")).withColumn("_folded", F.lower("category"))
    spelling = most_frequent(spelled.where(F.col("category").isNotNull()), "_folded", "category", smallest=True)
    unpriced = products.where(present("price").isNull()).select("product_id")
    usable = present("amount").isNotNull() & (F.col("quantity") != 0)
    unit = round_half_up(F.col("amount").cast("double") / F.col("quantity"), 2)
    sold = sales.where(usable).join(broadcast_if_small(unpriced), "product_id", "left_semi")
    usual = most_frequent(sold.select("product_id", unit.alias("_unit")), "product_id", "_unit", smallest=False)
    return spelled.drop("category").join(spelling, "_folded", "left").join(usual, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "supplier",
        F.coalesce(present("price"), "_unit").alias("price"),
        (present("price").isNull() & F.col("_unit").isNotNull()).alias("price_filled"),
    )


def catalogue_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the repaired catalogue of a dataset folder to ``out`` and read it back."""
    repaired = repaired_catalogue(load(spark, root, "products"), load(spark, root, "transactions"))
    out = out or work_dir(spark, "catalogue")
    write_parquet(repaired, out)
    return spark.read.schema(repaired.schema).parquet(out)


SUPPLIER_PRICE_DRIFT_SQL = """
WITH s AS (
  SELECT p.supplier, p.product_id, CAST(t.amount AS DOUBLE) - CAST(p.price AS DOUBLE) * t.quantity AS gap,
         abs(CAST(t.amount AS DOUBLE) / t.quantity - CAST(p.price AS DOUBLE)) > 0.005 AS drifted
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  WHERE t.amount IS NOT NULL AND NOT isnan(t.amount) AND p.price IS NOT NULL AND NOT isnan(p.price) AND t.quantity <> 0
)
SELECT supplier, count(DISTINCT product_id) AS products,
       count(DISTINCT CASE WHEN drifted THEN product_id END) AS drifted_products,
       count(*) AS sales, count(CASE WHEN drifted THEN 1 END) AS drifted_sales,
       coalesce(sum(CASE WHEN drifted THEN gap END), 0.0) AS amount_gap
FROM s GROUP BY supplier
"""


def product_price_drift(sales: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per product with comparable sales: how many there are, how many had a unit
    price more than ``tolerance`` off the list price, and the money between."""
    priced = products.select("product_id", "supplier", present("price").alias("_price")).where(F.col("_price").isNotNull())
    amount = F.col("amount").cast("double")
    usable = sales.where(present("amount").isNotNull() & (F.col("quantity") != 0)).select("product_id", "quantity", amount.alias("amount"))
    drifted = F.abs(F.col("amount") / F.col("quantity") - F.col("_price")) > tolerance
    gap = F.col("amount") - F.col("_price") * F.col("quantity")
    return usable.join(broadcast_if_small(priced), "product_id").groupBy("product_id", "supplier").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(drifted, 1)).alias("drifted_sales"),
        F.coalesce(F.sum(F.when(drifted, gap)), F.lit(0.0)).alias("amount_gap"),
    )


def supplier_price_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per supplier, products and sales at another price than today's list price.

    The same figures per product are written to ``out``; the suppliers are added
    up from there, so the sales are read once and no distinct count is needed.
    """
    per_product = product_price_drift(load(spark, root, "transactions"), load(spark, root, "products"))
    if out:
        write_parquet(per_product, out)
        per_product = spark.read.schema(per_product.schema).parquet(out)
    else:
        per_product = written_once(per_product, "price_drift")
    return per_product.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("drifted_sales") > 0, 1)).alias("drifted_products"),
        F.sum("sales").alias("sales"),
        F.sum("drifted_sales").alias("drifted_sales"),
        F.sum("amount_gap").alias("amount_gap"),
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH r AS (
  SELECT p.product_id, coalesce(sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END), 0.0) AS revenue
  FROM products p LEFT JOIN transactions t ON t.product_id = p.product_id GROUP BY p.product_id
), s AS (
  SELECT *, greatest(revenue, 0) AS counted, nullif(sum(greatest(revenue, 0)) OVER (), 0) AS total,
         sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS so_far
  FROM r
)
SELECT product_id, revenue, so_far / total AS cumulative_share,
       CASE WHEN (so_far - counted) / total < 0.8 THEN 'A' WHEN (so_far - counted) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
"""


def abc_classes(products: DataFrame, sales: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Class A holds the best-selling products up to a share ``a`` of all revenue
    (with the one that passes it), B those up to ``b``, C the rest.

    Unsold products count too.  A revenue below 0 adds nothing to the shares.
    The running shares need no task that holds the whole catalogue.
    """
    sold = sales.groupBy("product_id").agg(F.sum(present("amount")).alias("revenue"))
    valued = products.select("product_id").join(sold, "product_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    valued = written_once(valued.withColumn("_counted", F.greatest("revenue", F.lit(0.0))), "abc-classes")
    total = F.nullif(valued.agg(F.sum("_counted")).scalar(), F.lit(0.0))
    ranked = with_running_sum(valued, [F.col("revenue").desc(), F.col("product_id").asc()], "_counted", "_before")
    before = F.col("_before") / total
    return ranked.select(
        "product_id",
        "revenue",
        ((F.col("_before") + F.col("_counted")) / total).alias("cumulative_share"),
        F.when(before < a, "A").when(before < b, "B").otherwise("C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of the products of a dataset folder (see :func:`abc_classes`)."""
    return abc_classes(load(spark, root, "products"), load(spark, root, "transactions"))
