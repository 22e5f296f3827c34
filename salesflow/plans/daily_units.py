"""Daily unit reports from shops: profile, inject gaps, impute, deduplicate,
price and summarise.

The cleaning order matters: the global mean is taken over every report before
repeated reports are dropped, and it is the rounded, imputed value that the
later totals see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.lookup import map_lookup
from salesflow.operators.aggregate import extremes
from salesflow.operators.clean import impute_mean, keep_first, mask_first
from salesflow.operators.ordinal import with_running_max
from salesflow.operators.profile import completeness, describe
from salesflow.session import work_dir
from salesflow.sources.files import run_concurrently, write_parquet
from salesflow.sources.tables import load

# List price of each product label (exact, case-sensitive labels).
LABEL_PRICES = {
    "basic tee": 4.5,
    "canvas tote": 6.0,
    "steel bottle": 8.0,
    "desk lamp": 12.5,
    "wool scarf": 9.0,
    "trail socks": 2.5,
}

REPORT_KEY = ["shop_id", "day", "product_label"]
_PRICE_CASE = "CASE product_label " + " ".join(
    f"WHEN '{label}' THEN {price}" for label, price in LABEL_PRICES.items()
) + " END"


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "daily_units")


MASK_FIRST_UNITS_SQL = """
SELECT report_id, shop_id, day, product_label,
       CASE WHEN report_id IN (SELECT report_id FROM daily_units ORDER BY report_id LIMIT 15)
            THEN NULL ELSE units END AS units
FROM daily_units
"""


def mask_first_units(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Blank the units of the first ``n`` reports by arrival (report id)."""
    return mask_first(_reports(spark, root), "units", n, "report_id")


IMPUTE_UNITS_MEAN_SQL = """
SELECT report_id, shop_id, day, product_label,
       round_even(coalesce(CAST(units AS DOUBLE), (SELECT avg(units) FROM daily_units)) * 100, 0) / 100 AS units
FROM daily_units
"""


def impute_units_mean(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing units with the mean of present units; round to 2 decimals, half to even."""
    return impute_mean(_reports(spark, root), ["units"], scale=2)


DEDUP_DAILY_REPORTS_SQL = """
SELECT report_id, shop_id, day, product_label, units FROM daily_units
QUALIFY row_number() OVER (PARTITION BY shop_id, day, product_label ORDER BY report_id) = 1
"""


def dedup_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first-arrived report (smallest id) per shop, day and label."""
    return keep_first(_reports(spark, root), REPORT_KEY, ["report_id"])


LABEL_PRICE_LOOKUP_SQL = f"""
SELECT report_id, product_label, CAST({_PRICE_CASE} AS DOUBLE) AS price FROM daily_units
"""


def label_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each report with its label's list price (null for an unknown label)."""
    return _reports(spark, root).select(
        "report_id", "product_label", map_lookup("product_label", LABEL_PRICES).cast("double").alias("price")
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Impute (global mean, rounded half to even), drop repeated reports, attach price."""
    imputed = impute_mean(reports, ["units"], scale=2)
    kept = keep_first(imputed, REPORT_KEY, ["report_id"])
    return kept.withColumn("price", map_lookup("product_label", LABEL_PRICES).cast("double"))


def profile_reports(reports: DataFrame) -> dict[str, DataFrame]:
    """Column types with non-null counts, and summary statistics, of raw reports."""
    return {"completeness": completeness(reports), "summary": describe(reports, ["units", "day"])}


_CLEAN_CTE = f"""
WITH imp AS (
  SELECT report_id, shop_id, day, product_label,
         round_even(coalesce(CAST(units AS DOUBLE), (SELECT avg(units) FROM daily_units)) * 100, 0) / 100 AS units
  FROM daily_units
), clean AS (
  SELECT report_id, shop_id, day, product_label, units, CAST({_PRICE_CASE} AS DOUBLE) AS price FROM imp
  QUALIFY row_number() OVER (PARTITION BY shop_id, day, product_label ORDER BY report_id) = 1
)
"""

DAILY_UNITS_CLEAN_SQL = _CLEAN_CTE + "SELECT * FROM clean"


def daily_units_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile the raw reports, clean them and write the cleaned table.

    The profile goes to ``out/profile``, the cleaned table to ``out/clean``;
    the returned DataFrame reads the written table back.
    """
    out = out or work_dir(spark, "daily_units_clean")
    reports = _reports(spark, root)
    run_concurrently(
        *[
            lambda name=name, profile=profile: write_parquet(profile.coalesce(1), f"{out}/profile/{name}")
            for name, profile in profile_reports(reports).items()
        ],
        lambda: write_parquet(clean_reports(reports), f"{out}/clean"),
    )
    return spark.read.parquet(f"{out}/clean")


UNITS_PER_LABEL_SQL = _CLEAN_CTE + """
SELECT product_label, coalesce(sum(units), 0.0) AS total_units FROM clean GROUP BY product_label
"""


def label_totals(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("product_label").isNotNull()).groupBy("product_label").agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("total_units")
    )


def units_per_label(spark: SparkSession, root: str) -> DataFrame:
    """Total cleaned units per product label (labels exact as stored)."""
    return label_totals(clean_reports(_reports(spark, root)))


BEST_WORST_LABEL_SQL = _CLEAN_CTE + """
, t AS (SELECT product_label, coalesce(sum(units), 0.0) AS total_units FROM clean GROUP BY product_label),
b AS (SELECT product_label, total_units FROM t WHERE total_units IS NOT NULL
      ORDER BY total_units DESC, product_label COLLATE "binary" LIMIT 1),
w AS (SELECT product_label, total_units FROM t WHERE total_units IS NOT NULL
      ORDER BY total_units ASC, product_label COLLATE "binary" LIMIT 1)
SELECT (SELECT product_label FROM b) AS best_label, (SELECT total_units FROM b) AS best_units,
       (SELECT product_label FROM w) AS worst_label, (SELECT total_units FROM w) AS worst_units
"""


def best_worst_label(spark: SparkSession, root: str) -> DataFrame:
    """The best- and worst-selling labels by cleaned units; ties to the first label."""
    totals = label_totals(clean_reports(_reports(spark, root)))
    return extremes(totals, "product_label", "total_units").select(
        F.col("best_product_label").alias("best_label"),
        F.col("best_total_units").alias("best_units"),
        F.col("worst_product_label").alias("worst_label"),
        F.col("worst_total_units").alias("worst_units"),
    )


DAILY_MEAN_UNITS_SQL = _CLEAN_CTE + "SELECT day, avg(units) AS mean_units FROM clean GROUP BY day"


def daily_mean_units(spark: SparkSession, root: str) -> DataFrame:
    """Mean cleaned units per reported day."""
    return clean_reports(_reports(spark, root)).groupBy("day").agg(F.avg("units").alias("mean_units"))


DESCRIBE_DAILY_UNITS_SQL = """
SELECT 'units' AS column_name, count(units) AS count, avg(units) AS mean, stddev_samp(units) AS stddev,
       CAST(min(units) AS DOUBLE) AS min, quantile_cont(units, 0.25) AS p25, quantile_cont(units, 0.5) AS p50,
       quantile_cont(units, 0.75) AS p75, CAST(max(units) AS DOUBLE) AS max
FROM daily_units
UNION ALL
SELECT 'day', count(day), avg(epoch(day)), CAST(NULL AS DOUBLE), min(epoch(day)),
       quantile_cont(epoch(day), 0.25), quantile_cont(epoch(day), 0.5), quantile_cont(epoch(day), 0.75),
       max(epoch(day))
FROM daily_units
"""


def describe_daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of raw units and report days (days in epoch seconds)."""
    return describe(_reports(spark, root), ["units", "day"])


LATE_DAILY_REPORTS_SQL = """
WITH r AS (
  SELECT report_id, day,
         max(day) OVER (ORDER BY report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM daily_units
)
SELECT day, count(*) AS reports, count(CASE WHEN day < seen THEN 1 END) AS late_reports,
       CAST(max(CASE WHEN day < seen THEN date_diff('day', day, seen) END) AS INTEGER) AS max_delay_days
FROM r GROUP BY day
"""


def late_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: reports, reports that arrived late, and the longest delay.

    A report is late when its day is earlier than the latest day already
    reported by reports that arrived before it (smaller report ids); its delay
    is the gap in days.  The latest earlier day is a running maximum in
    report-id order, computed range by range without gathering the reports in
    one task.
    """
    reports = _reports(spark, root).select("report_id", "day")
    seen = with_running_max(reports, "report_id", "day", "seen")
    late = F.col("day") < F.col("seen")
    return seen.groupBy("day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(late, F.lit(1))).alias("late_reports"),
        F.max(F.when(late, F.datediff(F.col("seen"), F.col("day")))).alias("max_delay_days"),
    )
