"""Data-quality checks over facts: repeated keys, orphan foreign keys and
values that disagree with their dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.numeric import present


def repeated_keys(df: DataFrame, key: str, file_col: str, value_col: str) -> DataFrame:
    """Keys held by more than one row: copies, distinct files and distinct values.

    Null values are not counted and all NaN values count as one.  Most keys
    occur once, so the job first counts rows per key (a shuffle of the key
    alone), keeps only the rows of repeated keys, and computes the exact
    distinct counts on those.  A key with a huge number of identical copies is
    collapsed map-side by the distinct pre-aggregations.
    """
    copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = df.select(key, file_col, value_col).join(copies, key, "inner")
    return repeated.groupBy(key).agg(
        F.max("copies").alias("copies"),
        F.count_distinct(F.col(file_col)).alias("files"),
        F.count_distinct(F.col(value_col)).alias("distinct_amounts"),
    )


def orphan_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """Non-null ``key`` values of ``fact`` missing from ``dim``, with their fact row counts.

    Facts are reduced to one row per key before the anti join, so the join
    input is the number of distinct keys, not the number of facts.
    """
    used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
    known = dim.select(F.col(dim_key).alias("_known")).where(F.col("_known").isNotNull())
    missing = used.join(known, F.col(key) == F.col("_known"), "left_anti")
    return missing.select(F.lit(label).alias("dimension"), F.col(key).cast("long").alias("key_value"), "fact_rows")


def amount_mismatches(sales: DataFrame, products: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Sales whose amount differs from quantity x list price by more than ``tolerance``.

    Rows with an unknown product, or a missing or NaN amount, price or
    quantity, are not reported.
    """
    priced = sales.join(products.select("product_id", "price"), "product_id", "inner")
    expected = F.col("price").cast("double") * F.col("quantity").cast("double")
    amount = present("amount")
    return priced.where(
        amount.isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
        & (F.abs(amount - expected) > tolerance)
    ).select(
        "transaction_id",
        "batch_file",
        "quantity",
        F.col("amount").cast("double").alias("amount"),
        expected.alias("expected_amount"),
    )
