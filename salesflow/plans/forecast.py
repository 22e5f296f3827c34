"""Daily revenue per region: what to expect, and days out of the ordinary."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.numeric import present
from salesflow.operators.joins import broadcast_if_small
from salesflow.session import written_once
from salesflow.sources.tables import load

SEASON_WEEKS = 26


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per region id and day with a sale; rows without either are left out."""
    dated = sales.where(F.col("region_id").isNotNull() & F.col("ts").isNotNull())
    revenue = F.coalesce(F.sum(present("amount")), F.lit(0.0))
    return dated.groupBy("region_id", F.col("ts").cast("date").alias("day")).agg(revenue.alias("revenue"))


def predicted(daily: DataFrame, until: datetime.date, horizon: int, weeks: int = SEASON_WEEKS) -> DataFrame:
    """Predict the ``horizon`` days after ``until`` per region from the days up to then.

    A prediction is the region's mean over as many days before, plus what the day of
    the week usually adds.  That is learned from ``weeks`` weeks and shrunk by the part
    of it that chance would make up: a region without a weekly rhythm gets none.
    """
    past = daily.where(F.col("day") <= F.lit(until))
    ago = F.datediff(F.lit(until), F.col("day"))
    recent = F.sum(F.when(ago < horizon, F.col("revenue")).otherwise(0.0)) / horizon
    season = F.when(ago < 7 * weeks, F.col("revenue")).otherwise(0.0)
    levels = past.groupBy("region_id").agg(
        recent.alias("level"), (F.sum(season) / (7 * weeks)).alias("mean"), (F.sum(season * season) / (7 * weeks)).alias("square")
    )
    by_weekday = past.groupBy("region_id", F.weekday("day").alias("weekday")).agg((F.sum(season) / weeks).alias("usual"))
    ahead = F.explode(F.sequence(F.date_add(F.lit(until), 1), F.date_add(F.lit(until), horizon)))
    days = levels.withColumn("day", ahead).withColumn("weekday", F.weekday("day"))
    effect = F.coalesce("usual", F.lit(0.0)) - F.col("mean")
    # The effects of all seven weekdays: their variance, and that which noise alone gives.
    spread = by_weekday.groupBy("region_id").agg((F.sum(F.col("usual") * F.col("usual")) / 7).alias("between"))
    between = F.col("between") - F.col("mean") * F.col("mean")
    noise = (F.col("square") - F.col("between")) / (weeks - 1) * 6 / 7
    real = F.when(between > noise, 1 - noise / between).otherwise(0.0)
    return days.join(spread, "region_id").join(by_weekday, ["region_id", "weekday"], "left").select(
        "region_id", "day", (F.col("level") + real * effect).alias("predicted_revenue")
    )


def revenue_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Revenue per region for the ``horizon`` days after the last sale, and for the
    ``horizon`` days before as if they were still to come, beside what came.

    Regions without a sale before those days are left out.  Sales are reduced to
    days once; all else works on these.
    """
    daily = written_once(daily_revenue(load(spark, root, "transactions")), "daily_revenue")
    last = daily.agg(F.max("day")).first()[0] or datetime.date(1970, 1, 1)
    cut = last - datetime.timedelta(days=horizon)
    known = daily.where(F.col("day") <= F.lit(cut)).select("region_id").distinct()
    rows = predicted(daily, cut, horizon).unionByName(predicted(daily, last, horizon).join(known, "region_id", "left_semi"))
    actual = F.when(F.col("day") <= F.lit(last), F.coalesce("revenue", F.lit(0.0)))
    return rows.join(daily, ["region_id", "day"], "left").select("region_id", "day", actual.alias("actual_revenue"), "predicted_revenue")


REVENUE_ANOMALIES_SQL = """
WITH s AS (
  SELECT t.region_id, r.region_name, CAST(t.ts AS DATE) AS day,
         CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END AS amount
  FROM transactions t JOIN regions r ON t.region_id = r.region_id WHERE t.ts IS NOT NULL AND t.ts <> TIMESTAMP '1970-01-01'
), f AS (SELECT region_id, region_name, min(day) AS first FROM s GROUP BY ALL),
g AS (
  SELECT region_id, region_name, CAST(unnest(generate_series(first, (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day FROM f
), d AS (
  SELECT g.region_id, g.region_name, g.day, coalesce(sum(s.amount), 0.0) AS revenue
  FROM g LEFT JOIN s ON g.region_id = s.region_id AND g.day = s.day GROUP BY ALL
), w AS (
  SELECT *, count(*) OVER p AS n, avg(revenue) OVER p AS expected_revenue, stddev_pop(revenue) OVER p AS deviation
  FROM d WINDOW p AS (PARTITION BY region_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT region_id, region_name, day, revenue, expected_revenue,
       CASE WHEN deviation > 0 THEN (revenue - expected_revenue) / deviation END AS deviations
FROM w WHERE n = 28 AND CASE WHEN deviation > 0 THEN abs(revenue - expected_revenue) > 3 * deviation ELSE revenue <> expected_revenue END
"""


def revenue_anomalies(spark: SparkSession, root: str, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days on which a region's revenue was more than ``threshold`` deviations off
    the mean of its ``window`` days before.

    Days without a sale count as 0.  After equal days, any other revenue is reported,
    without a number of deviations.  1970-01-01 stands for an unknown day.
    """
    regions = broadcast_if_small(load(spark, root, "regions").select("region_id", "region_name"))
    daily = daily_revenue(load(spark, root, "transactions")).where(F.col("day") != "1970-01-01").join(regions, "region_id")
    last = F.max(F.max("day")).over(Window.partitionBy())
    spans = daily.groupBy("region_id", "region_name").agg(F.min("day").alias("_first"), last.alias("_last"))
    days = spans.select("region_id", "region_name", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = days.join(daily.drop("region_name"), ["region_id", "day"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    before = Window.partitionBy("region_id").orderBy("day").rowsBetween(-window, -1)
    equal = F.min("revenue").over(before) == F.max("revenue").over(before)
    expected = F.when(equal, F.min("revenue").over(before)).otherwise(F.avg("revenue").over(before))
    judged = filled.select(
        "*", F.count(F.lit(1)).over(before).alias("_n"), equal.alias("_equal"), expected.alias("expected_revenue"), F.stddev_pop("revenue").over(before).alias("_deviation")
    ).where(F.col("_n") == window)
    deviations = F.when(~F.col("_equal"), (F.col("revenue") - F.col("expected_revenue")) / F.col("_deviation"))
    unusual = F.when(F.col("_equal"), F.col("revenue") != F.col("expected_revenue")).otherwise(F.abs("deviations") > threshold)
    return judged.withColumn("deviations", deviations).where(unusual).select(
        "region_id", "region_name", "day", "revenue", "expected_revenue", "deviations"
    )
