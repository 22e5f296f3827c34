"""Reproducible synthetic datasets built over the real dimension tables.

Rows come from ``spark.range`` and every random choice is a hash of (seed,
column, row id), so the same parameters and tables give the same rows on any
cluster, however the work is split.  Foreign keys are drawn uniformly, with
replacement, from the dimension's actual keys: the keys are numbered 0..K-1
in key order (without funnelling them through one task) and each fact row
joins on a drawn number.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.lookup import map_lookup
from salesflow.functions.numeric import present, round_half_even
from salesflow.functions.random import choice, lognormal, uniform, uniform_int, uuid_text
from salesflow.operators.joins import broadcast_if_small
from salesflow.operators.ordinal import with_ordinal
from salesflow.plans.exports import sales_as_text
from salesflow.session import work_dir, written_once
from salesflow.sources.files import run_concurrently, write_json_lines, write_parquet
from salesflow.sources.tables import load

# Sub-categories of the synthetic regional order lines and their categories.
SYNTHETIC_SUBCATEGORIES = ["Chairs", "Binders", "Phones", "Tables", "Copiers"]
SYNTHETIC_SUBCATEGORY_CATEGORY = {
    "Chairs": "Furniture",
    "Tables": "Furniture",
    "Binders": "Office Supplies",
    "Phones": "Technology",
    "Copiers": "Technology",
}

TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "region_id",
    "quantity", "amount", "ts", "year", "month",
]


def _day(value: str | datetime.date) -> Column:
    return F.lit(str(value)).cast("date")


def draw_keys(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    seed: int,
    row_id: str = "id",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Attach a key of ``dim`` (plus ``extra`` columns) drawn uniformly per fact row."""
    keys = dim.select(key, *extra).where(F.col(key).isNotNull())
    numbered = with_ordinal(keys, [F.col(key).asc()], f"_{key}_n", start=0)
    size = keys.agg(F.count(F.lit(1))).scalar()
    drawn = facts.withColumn(f"_{key}_n", F.floor(uniform(seed, key, F.col(row_id)) * size).cast("long"))
    return drawn.join(broadcast_if_small(numbered, bounded_by=keys), f"_{key}_n", "inner").drop(f"_{key}_n")


def draw_weighted(facts: DataFrame, values: DataFrame, column: str, seed: int, row_id: str = "id") -> DataFrame:
    """Attach a value of ``column`` drawn as often as ``values`` holds it; null if
    it holds none.

    Each value covers a range of [0, 1) as wide as its share, and a uniform draw
    falls into one.  To find it by an ordinary join, [0, 1) is cut into as many cells
    as there are values: a draw meets only the ranges that touch its own cell.
    """
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0))
    everything = Window.partitionBy()
    ranges = (
        counts.withColumn("_upto", upto)
        .withColumn("_total", F.sum("_n").over(everything))
        .withColumn("_cells", F.count(F.lit(1)).over(everything))
        .withColumn("_low", (F.col("_upto") - F.col("_n")) / F.col("_total"))
        .withColumn("_high", F.col("_upto") / F.col("_total"))
    )
    last = F.least(F.floor(F.col("_high") * F.col("_cells")), F.col("_cells") - 1)
    table = ranges.select(column, "_low", "_high", F.explode(F.sequence(F.floor(F.col("_low") * F.col("_cells")), last)).alias("_cell"))
    cells = counts.agg(F.count(F.lit(1))).scalar()
    drawn = facts.withColumn("_u", uniform(seed, column, F.col(row_id))).withColumn("_cell", F.floor(F.col("_u") * cells))
    hit = (drawn["_cell"] == table["_cell"]) & (F.col("_u") >= F.col("_low")) & (F.col("_u") < F.col("_high"))
    return drawn.join(table, hit, "left").select(*facts.columns, column)


def sales_over_dimensions(
    spark: SparkSession,
    products: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    transactions: int = 500_000,
    seed: int = 42,
    start_day: str = "2020-01-01",
) -> DataFrame:
    """Sales over the given dimensions: uniform keys, quantity 1..5, amount =
    quantity x price (float, null when the price is), a day in the 1000 days
    from ``start_day``.  Keeps the row id ``id`` for batching."""
    facts = spark.range(int(transactions))
    facts = draw_keys(facts, customers, "customer_id", seed)
    facts = draw_keys(facts, products, "product_id", seed, extra=("price",))
    facts = draw_keys(facts, regions, "region_id", seed)
    quantity = uniform_int(seed, "quantity", F.col("id"), 1, 6).cast("tinyint")
    ts = F.date_add(_day(start_day), uniform_int(seed, "ts", F.col("id"), 0, 1000).cast("int")).cast("timestamp_ntz")
    return (
        facts.withColumn("quantity", quantity)
        .withColumn("amount", (F.col("quantity").cast("float") * F.col("price").cast("float")).cast("float"))
        .withColumn("ts", ts)
        .withColumn("transaction_id", uuid_text(seed, "transaction_id", F.col("id")))
        .withColumn("year", F.year("ts"))
        .withColumn("month", F.month("ts"))
        .select("id", *TRANSACTION_COLUMNS)
    )


def write_star(
    spark: SparkSession,
    dims: dict[str, DataFrame],
    out: str,
    transactions: int = 500_000,
    batch_size: int = 100_000,
    seed: int = 42,
    start_day: str = "2020-01-01",
) -> DataFrame:
    """Write a synthetic transactions star over ``dims`` under ``out``.

    ``parquet/`` holds products, customers and regions and the transactions in
    files of at most ``batch_size`` rows; ``json/`` holds the same transactions
    as JSON Lines, one file per batch, day as text.  Returns the transactions
    read back from Parquet.
    """
    facts = sales_over_dimensions(
        spark, dims["products"], dims["customers"], dims["regions"], transactions, seed, start_day
    )
    facts = written_once(facts, "synthetic_sales")
    batches = sales_as_text(facts).withColumn("batch", F.floor(F.col("id") / int(batch_size))).drop("id")
    run_concurrently(
        *[lambda name=name, df=df: write_parquet(df, f"{out}/parquet/{name}.parquet") for name, df in dims.items()],
        lambda: write_parquet(facts.drop("id"), f"{out}/parquet/transactions_batch.parquet", max_records=batch_size),
        lambda: write_json_lines(
            batches,
            f"{out}/json",
            max_records=batch_size,
            one_folder_per="batch",
            drop_folder_column=True,
            split_large_values=False,
        ),
    )
    return spark.read.parquet(f"{out}/parquet/transactions_batch.parquet")


def dataset_build(
    spark: SparkSession,
    root: str,
    transactions: int = 500_000,
    batch_size: int = 100_000,
    seed: int = 42,
    start_day: str = "2020-01-01",
    out: str | None = None,
) -> DataFrame:
    """Build and write the synthetic transactions star over the products,
    customers and regions of the dataset at ``root`` (see :func:`write_star`)."""
    out = out or work_dir(spark, "dataset_build")
    dims = {name: load(spark, root, name) for name in ("products", "customers", "regions")}
    return write_star(spark, dims, out, transactions, batch_size, seed, start_day)


def synthetic_orders(spark: SparkSession, root: str, orders: int = 100_000, seed: int = 42) -> DataFrame:
    """Orders over the given customers and products: quantity 1..99, a day of 2025."""
    facts = spark.range(int(orders))
    facts = draw_keys(facts, load(spark, root, "customers"), "customer_id", seed)
    facts = draw_keys(facts, load(spark, root, "products"), "product_id", seed)
    day = F.date_add(_day("2025-01-01"), uniform_int(seed, "order_day", F.col("id"), 0, 365).cast("int"))
    return facts.select(
        "customer_id",
        "product_id",
        uniform_int(seed, "quantity", F.col("id"), 1, 100).alias("quantity"),
        day.cast("timestamp_ntz").alias("order_day"),
    )


def synthetic_daily_units(
    spark: SparkSession,
    root: str,
    first_day: str | None = None,
    last_day: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """One row per calendar day: a product label drawn uniformly and units 0..999.

    Labels are the distinct labels of the daily reports, trimmed and lower-cased.
    The day range defaults to the reports' first and last day.  The row id of
    a day is its number of days since 1970-01-01, so any sub-range gives the
    same values for the days it shares.
    """
    reports = load(spark, root, "daily_units")
    labels = reports.select(
        F.lower(F.regexp_replace("product_label", r"^\s+|\s+$", "")).alias("product")
    ).where(F.col("product").isNotNull()).distinct()
    bounds = reports.agg(F.min("day").cast("date").alias("lo"), F.max("day").cast("date").alias("hi"))
    if first_day is not None:
        bounds = bounds.withColumn("lo", _day(first_day))
    if last_day is not None:
        bounds = bounds.withColumn("hi", _day(last_day))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_date")).select(
        F.datediff("_date", _day("1970-01-01")).cast("long").alias("id"), "_date"
    )
    drawn = draw_keys(days, labels, "product", seed)
    return drawn.select(
        F.col("_date").cast("timestamp_ntz").alias("day"),
        "product",
        uniform_int(seed, "units", F.col("id"), 0, 1000).alias("units"),
    )


def synthetic_order_lines(spark: SparkSession, root: str, rows: int = 100_000, seed: int = 42) -> DataFrame:
    """Order lines of 2025 for the regional report over the given districts.

    An area is drawn uniformly among the districts' areas, then a district
    uniformly among that area's districts.
    """
    districts = load(spark, root, "districts").select("district", "area")
    areas = districts.select("area").distinct()
    per_area = with_ordinal(districts, [F.col("district").asc()], "_d", group="area", start=0)
    area_sizes = districts.groupBy("area").agg(F.count(F.lit(1)).alias("_k"))
    facts = draw_keys(spark.range(int(rows)), areas, "area", seed)
    facts = facts.join(broadcast_if_small(area_sizes, bounded_by=districts), "area", "inner")
    facts = facts.withColumn("_d", F.floor(uniform(seed, "district", F.col("id")) * F.col("_k")).cast("long"))
    facts = facts.join(broadcast_if_small(per_area, bounded_by=districts), ["area", "_d"], "inner")
    i = F.col("id")
    order_date = F.date_add(_day("2025-01-01"), uniform_int(seed, "order_date", i, 0, 365).cast("int"))
    ship_date = F.date_add(order_date, uniform_int(seed, "ship_days", i, 1, 5).cast("int"))
    sub_category = choice(SYNTHETIC_SUBCATEGORIES, uniform(seed, "sub_category", i))
    sales = F.lit(10.0) + uniform(seed, "sales", i) * 990.0
    margin = F.lit(0.3) + uniform(seed, "margin", i) * 0.2
    return facts.select(
        order_date.cast("timestamp_ntz").alias("order_date"),
        ship_date.cast("timestamp_ntz").alias("ship_date"),
        sub_category.alias("sub_category"),
        map_lookup(sub_category, SYNTHETIC_SUBCATEGORY_CATEGORY).alias("category"),
        round_half_even(sales, 2).alias("sales"),
        round_half_even(sales * margin, 2).alias("profit"),
        "area",
        "district",
        uniform_int(seed, "quantity", i, 1, 20).alias("quantity"),
    )


def synthetic_products(
    spark: SparkSession, root: str, products: int = 5_000, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Write ``products`` products whose prices follow those of the given catalogue.

    Categories are drawn uniformly from the given ones, trimmed and lower-cased.
    The logarithms of prices are normal with the mean and deviation of the given
    prices above 0 (3 and 1 if there are none).
    """
    given = load(spark, root, "products")
    category = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    categories = given.where(F.col("category").isNotNull()).select(category.alias("category")).distinct()
    priced = given.where((present("price") > 0) & (F.col("price") < float("inf"))).select(F.log(F.col("price").cast("double")).alias("log"))
    mean = F.coalesce(priced.agg(F.avg("log")).scalar(), F.lit(3.0))
    deviation = F.coalesce(priced.agg(F.stddev_pop("log")).scalar(), F.lit(1.0))
    price = round_half_even(lognormal(seed, "price", F.col("id"), mean, deviation), 2).cast("float")
    rows = draw_weighted(spark.range(1, int(products) + 1), categories, "category", seed)
    rows = rows.select(F.col("id").alias("product_id"), "category", price.alias("price"))
    out = out or work_dir(spark, "synthetic_products")
    write_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def synthetic_customers(
    spark: SparkSession, root: str, customers: int = 50_000, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Write ``customers`` customers whose loyalty tiers are as frequent as among
    the given ones, signed up on one of the 2,000 days from 2018-01-01."""
    rows = draw_weighted(spark.range(1, int(customers) + 1), load(spark, root, "customers").select("loyalty_tier"), "loyalty_tier", seed)
    signup = F.date_add(_day("2018-01-01"), uniform_int(seed, "signup_date", F.col("id"), 0, 2000).cast("int"))
    rows = rows.select(F.col("id").alias("customer_id"), signup.cast("timestamp_ntz").alias("signup_date"), "loyalty_tier")
    out = out or work_dir(spark, "synthetic_customers")
    write_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)
