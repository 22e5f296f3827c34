"""The regional sales report over flat order lines: geolocated district totals,
with the earliest orders, monthly totals and the sub-category ranking beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.lookup import map_lookup
from salesflow.operators.aggregate import monthly_series, ranked
from salesflow.operators.joins import unique_lookup
from salesflow.session import work_dir
from salesflow.sources.files import run_concurrently, write_parquet
from salesflow.sources.tables import load

# Category of each sub-category in the order-line catalogue.
SUBCATEGORY_CATEGORY = {
    "Desks": "Furniture",
    "Shelves": "Furniture",
    "Notebooks": "Office Supplies",
    "Pens": "Office Supplies",
    "Headsets": "Technology",
    "Monitors": "Technology",
}


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "order_lines")


MONTHLY_PROFIT_QUANTITY_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(profit) AS p, sum(quantity) AS q
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
)
SELECT last_day(s.month) AS month_end, coalesce(m.p, 0.0) AS total_profit,
       CAST(coalesce(m.q, 0) AS BIGINT) AS total_quantity
FROM spine s LEFT JOIN m ON s.month = m.month
"""


def monthly_profit_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Profit and quantity per calendar month of order date, empty months as 0."""
    return monthly_series(
        _lines(spark, root),
        "order_date",
        {"total_profit": F.sum("profit"), "total_quantity": F.sum("quantity").cast("long")},
    )


SUBCATEGORY_RANKING_SQL = """
WITH t AS (SELECT sub_category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
           FROM order_lines WHERE sub_category IS NOT NULL GROUP BY sub_category)
SELECT sub_category, total_quantity,
       CAST(row_number() OVER (ORDER BY total_quantity DESC, sub_category COLLATE "binary") AS INTEGER) AS rank
FROM t
"""


def subcategory_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sub-categories by total quantity, highest first, ranked 1, 2, 3 without ties."""
    totals = (
        _lines(spark, root)
        .where(F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"))
    )
    return ranked(totals, [F.col("total_quantity").desc(), F.col("sub_category").asc()])


EARLIEST_ORDERS_SQL = """
SELECT * FROM order_lines ORDER BY order_date ASC NULLS LAST, line_id ASC LIMIT 5
"""


def earliest_orders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` earliest order lines (undated last, then by line id)."""
    return _lines(spark, root).orderBy(F.col("order_date").asc_nulls_last(), F.col("line_id").asc()).limit(int(k))


SUBCATEGORY_CATEGORY_LOOKUP_SQL = "SELECT line_id, sub_category, CASE sub_category " + " ".join(
    f"WHEN '{s}' THEN '{c}'" for s, c in SUBCATEGORY_CATEGORY.items()
) + " END AS category FROM order_lines"


def subcategory_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with the category of its sub-category (null if unknown)."""
    return _lines(spark, root).select(
        "line_id", "sub_category", map_lookup("sub_category", SUBCATEGORY_CATEGORY).alias("category")
    )


DISTRICT_GEO_LOOKUP_SQL = """
SELECT o.line_id, o.district, d.lat, d.lon FROM order_lines o JOIN districts d ON o.district = d.district
"""


def geolocate(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach lat/lon by exact district name; an unknown or null district fails the job."""
    return unique_lookup(lines, districts.select("district", "lat", "lon"), "district", ["lat", "lon"], name="districts", strict=True)


def district_geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its district's coordinates, failing on an unknown district."""
    lines = _lines(spark, root).select("line_id", "district")
    return geolocate(lines, load(spark, root, "districts"))


SHIP_DELAY_BY_SUBCATEGORY_SQL = """
SELECT sub_category, count(*) AS lines, avg(date_diff('day', order_date, ship_date)) AS mean_delay,
       CAST(min(date_diff('day', order_date, ship_date)) AS INTEGER) AS min_delay,
       CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_delay
FROM order_lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY sub_category
"""


def ship_delay_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Mean, shortest and longest days from order to shipment per sub-category."""
    delay = F.datediff(F.col("ship_date"), F.col("order_date"))
    return (
        _lines(spark, root)
        .where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy("sub_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(delay).alias("mean_delay"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


REGIONAL_REPORT_SQL = """
SELECT o.district, d.lat, d.lon, coalesce(sum(o.sales), 0.0) AS total_sales,
       coalesce(sum(o.profit), 0.0) AS total_profit, CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS total_quantity
FROM order_lines o JOIN districts d ON o.district = d.district
GROUP BY o.district, d.lat, d.lon
"""


def district_totals(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Sales, profit and quantity per district with its coordinates.

    Lines are reduced to one row per district before the strict coordinate
    lookup, so the lookup sees a handful of rows whatever the line count.
    """
    per = lines.groupBy("district").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
    )
    located = geolocate(per, districts)
    return located.select("district", "lat", "lon", "total_sales", "total_profit", "total_quantity")


def regional_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The regional report and its side outputs, all lazy."""
    lines = _lines(spark, root)
    return {
        "districts": district_totals(lines, load(spark, root, "districts")),
        "earliest_orders": earliest_orders(spark, root),
        "monthly": monthly_profit_quantity(spark, root),
        "subcategory_ranking": subcategory_ranking(spark, root),
        "categorised_lines": subcategory_category_lookup(spark, root),
    }


def regional_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Geolocated totals of sales, profit and quantity per district.

    The side outputs of :func:`regional_outputs` are written as Parquet, each to
    the folder of its name under ``out``.
    """
    out = out or work_dir(spark, "regional_report")
    outputs = regional_outputs(spark, root)
    report = outputs.pop("districts")
    run_concurrently(*(lambda name=name, df=df: write_parquet(df, f"{out}/{name}") for name, df in outputs.items()))
    return report
