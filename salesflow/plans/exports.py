"""Hand-off exports and their round trips: JSON Lines sales, CSV and JSON-array
catalogues, and the Parquet fact batches that the star ETL reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import DAY_FORMAT, day_text, with_parsed_day
from salesflow.plans.star import FACT_PREFIX
from salesflow.session import work_dir
from salesflow.sources.files import (
    read_csv,
    read_fact_files,
    read_json_array,
    read_json_lines,
    run_concurrently,
    write_csv,
    write_json_array,
    write_json_lines,
    write_parquet,
)
from salesflow.sources.tables import SCHEMAS, load

# Sales as exchanged in JSON Lines: the day is text.
SALES_TEXT_SCHEMA = SCHEMAS["transactions"].replace("ts timestamp_ntz", "ts string")
SALES_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["transactions"].split(",")]
ROWS_PER_FILE = 100_000


TRANSACTIONS_JSONL_EXPORT_SQL = """
SELECT transaction_id, customer_id, product_id, region_id, quantity, amount,
       strftime(ts, '%Y-%m-%d') AS ts, year, month, batch_file
FROM transactions
"""
PRODUCTS_CSV_ROUND_TRIP_SQL = "SELECT * FROM products"
PRODUCTS_JSON_ARRAY_EXPORT_SQL = "SELECT * FROM products"
CUSTOMERS_CSV_EXPORT_SQL = "SELECT * FROM customers"
TRANSACTIONS_PARQUET_BATCHES_SQL = "SELECT * FROM transactions"


def sales_as_text(sales: DataFrame) -> DataFrame:
    """Sales with the day as ``yyyy-MM-dd`` text, the JSON Lines exchange shape."""
    return sales.withColumn("ts", day_text("ts"))


def transactions_jsonl_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all sales as JSON Lines (at most 100,000 rows per file, nulls kept,
    day as text) and return the files read back with the text schema."""
    out = out or work_dir(spark, "transactions_jsonl")
    write_json_lines(sales_as_text(load(spark, root, "transactions")), out, max_records=ROWS_PER_FILE)
    return read_json_lines(spark, out, SALES_TEXT_SCHEMA)


def ingest_sales_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSON Lines sales with the declared schema and parse the day text.

    Malformed lines and invalid day text fail the job.
    """
    raw = read_json_lines(spark, folder, SALES_TEXT_SCHEMA)
    return with_parsed_day(raw, "ts", "sale day").select(*SALES_COLUMNS)


def products_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the catalogue as standard CSV with a header and read it back."""
    out = out or work_dir(spark, "products_csv")
    write_csv(load(spark, root, "products"), out)
    return read_csv(spark, out, SCHEMAS["products"])


def products_json_array_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the catalogue as JSON arrays of records and read them back."""
    out = out or work_dir(spark, "products_json")
    write_json_array(load(spark, root, "products"), out, records_per_file=ROWS_PER_FILE)
    return read_json_array(spark, out, SCHEMAS["products"])


def customers_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export customers as CSV (signup day as ``yyyy-MM-dd``) and read them back."""
    out = out or work_dir(spark, "customers_csv")
    write_csv(load(spark, root, "customers"), out, day_format=DAY_FORMAT)
    return read_csv(spark, out, SCHEMAS["customers"], day_format=DAY_FORMAT)


def write_fact_folder(
    spark: SparkSession,
    root: str,
    folder: str,
    prefix: str = FACT_PREFIX,
    dimensions: tuple[str, ...] = ("products", "regions"),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write sales as Parquet fact files (at most ``rows_per_file`` rows each,
    named with ``prefix``) into ``folder``, with the dimensions beside them."""
    run_concurrently(
        lambda: write_parquet(load(spark, root, "transactions"), f"{folder}/{prefix}.parquet", max_records=rows_per_file),
        *[lambda name=name: write_parquet(load(spark, root, name), f"{folder}/{name}.parquet") for name in dimensions],
    )


def transactions_parquet_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write sales as bounded Parquet fact files beside products and regions,
    then read back only the fact files."""
    out = out or work_dir(spark, "parquet_batches")
    write_fact_folder(spark, root, out)
    return read_fact_files(spark, out, FACT_PREFIX)


def fact_files(spark: SparkSession, folder: str, prefix: str = FACT_PREFIX) -> DataFrame:
    """Every row of the files in ``folder`` whose names start with ``prefix``."""
    return read_fact_files(spark, folder, prefix).select(*SALES_COLUMNS)
