"""Delivered sales files: reconcile per-file totals and summarise by region.

Sales arrive as JSON Lines batch files in one folder.  Each record names its
batch file; the reader also keeps the physical path of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.numeric import present
from salesflow.operators.aggregate import totals_with_grand_total
from salesflow.plans.exports import SALES_TEXT_SCHEMA
from salesflow.session import work_dir, written_once
from salesflow.sources.files import read_json_lines, write_parquet


def delivered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every JSON Lines file under ``folder``, with ``source_file``."""
    return read_json_lines(spark, folder, SALES_TEXT_SCHEMA).withColumn("source_file", F.col("_metadata.file_path"))


FILE_RECONCILIATION_SQL = """
WITH f AS (
  SELECT batch_file, coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END), 0.0) AS total_amount
  FROM transactions GROUP BY batch_file
)
SELECT batch_file, total_amount FROM f
UNION ALL SELECT NULL, coalesce(sum(total_amount), 0.0) FROM f
"""


def reconcile_files(sales: DataFrame, file_col: str = "batch_file") -> DataFrame:
    """Total amount per delivered file plus a grand-total row (null file)."""
    return totals_with_grand_total(sales, file_col, present("amount"), "total_amount")


def file_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-file amount totals and the grand total of a delivery folder.

    The mean amount per region is written as Parquet to ``region_means`` under ``out``.
    """
    outputs = reconcile_delivery(spark, folder)
    write_parquet(outputs["region_means"], f"{out or work_dir(spark, 'file_reconciliation')}/region_means")
    return outputs["files"]


MEAN_AMOUNT_PER_REGION_SQL = """
SELECT region_id, avg(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS mean_amount
FROM transactions WHERE region_id IS NOT NULL GROUP BY region_id
"""


def region_means(sales: DataFrame) -> DataFrame:
    """Mean present amount per non-null region id."""
    return sales.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.avg(present("amount")).alias("mean_amount")
    )


def mean_amount_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sale amount per region id over every file of a delivery folder."""
    return region_means(delivered_sales(spark, folder))


def reconcile_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Per-file totals with the grand total, and the mean amount per region.

    The delivery folder is read once and reduced to a row per file and region, which
    are kept and give both results.
    """
    amount = present("amount")
    sums = [F.sum(amount).alias("amount"), F.count(amount).alias("priced")]
    parts = written_once(delivered_sales(spark, folder).groupBy("batch_file", "region_id").agg(*sums), "delivery_totals")
    means = parts.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.try_divide(F.sum("amount"), F.sum("priced")).alias("mean_amount")
    )
    return {"files": reconcile_files(parts), "region_means": means}
