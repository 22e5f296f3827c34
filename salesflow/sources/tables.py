"""The retail tables and how to load them.

A dataset root holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Parquet carries its own schema; the declared schemas below
are used wherever files without one (JSON, CSV) are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "transactions": (
        "transaction_id string, customer_id bigint, product_id bigint, region_id bigint, "
        "quantity tinyint, amount float, ts timestamp_ntz, year int, month int, batch_file string"
    ),
    "products": "product_id bigint, product_name string, category string, supplier string, price float",
    "customers": (
        "customer_id bigint, signup_date timestamp_ntz, loyalty_tier string, home_zone string, segment string"
    ),
    "regions": "region_id bigint, region_name string",
    "daily_units": (
        "report_id bigint, shop_id bigint, day timestamp_ntz, product_label string, units bigint"
    ),
    "order_lines": (
        "line_id bigint, order_date timestamp_ntz, ship_date timestamp_ntz, sub_category string, "
        "area string, district string, quantity bigint, sales double, profit double"
    ),
    "districts": "district string, area string, lat double, lon double",
}

TABLES = tuple(SCHEMAS)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the dataset folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
