"""How reported revenue changes after the fact, as files bring late, re-sent and
corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start
from salesflow.functions.numeric import present
from salesflow.operators.joins import broadcast_if_small
from salesflow.operators.ordinal import with_ordinal
from salesflow.session import written_once
from salesflow.sources.tables import load

MONTHLY_REVENUE_REVISIONS_SQL = """
WITH f AS (SELECT DISTINCT batch_file FROM transactions),
v AS (
  SELECT f.batch_file, t.amount, t.ts FROM f JOIN transactions t ON t.batch_file <= f.batch_file
  QUALIFY row_number() OVER (
    PARTITION BY f.batch_file, t.transaction_id ORDER BY t.batch_file DESC, t.amount NULLS LAST, t.ts NULLS LAST) = 1
)
SELECT batch_file, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS sales,
       sum(CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DOUBLE) END) AS revenue
FROM v GROUP BY ALL
"""


def revisions(sales: DataFrame) -> DataFrame:
    """Sales and revenue of each month as known after each delivered file.

    A version of a sale adds to its month and takes back what the version before
    had added, perhaps to another month.  These changes are summed per file and
    month first; only those sums are carried on from file to file.  Amounts are
    added as decimals, so that what is taken back leaves nothing behind.
    """
    amount = present("amount").cast("decimal(38,12)")
    best = F.min(F.struct(F.col("amount").isNull(), "amount", F.col("ts").isNull(), "ts"))
    versions = (
        sales.groupBy("transaction_id", "batch_file").agg(best.alias("best"))
        .select("transaction_id", "batch_file", "best.amount", "best.ts")
        .select("transaction_id", "batch_file", F.struct(month_start("ts").alias("month"), amount.alias("amount")).alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("batch_file"))
    changes = F.array(F.struct(F.lit(1).alias("sign"), "now"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("now")))
    changed = versions.withColumn("before", before).select("batch_file", F.explode(changes).alias("change")).select("batch_file", "change.sign", "change.now")
    sums = written_once(
        changed.where(F.col("now").isNotNull())
        .groupBy("batch_file", "now.month")
        .agg(
            F.sum("sign").alias("sales"),
            F.sum(F.when(F.col("now.amount").isNotNull(), F.col("sign"))).alias("amounts"),
            F.sum(F.when(F.col("sign") > 0, F.col("now.amount")).otherwise(-F.col("now.amount"))).alias("revenue"),
        ),
        "revisions",
    )
    files = with_ordinal(sums.select("batch_file").distinct(), [F.col("batch_file")], "place")
    by_place = Window.partitionBy("month").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("place").over(by_place) - 1, files.agg(F.max("place")).scalar())
    known = sums.join(broadcast_if_small(files), "batch_file").select(
        "month", "place", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("sales", "amounts", "revenue")]
    )
    spread = known.where(F.col("sales") > 0).withColumn("place", F.explode(F.sequence("place", "until")))
    return spread.join(broadcast_if_small(files), "place").select(
        "batch_file", "month", "sales", F.when(F.col("amounts") > 0, F.col("revenue").cast("double")).alias("revenue")
    )


def monthly_revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Revisions of monthly revenue over all files of a dataset folder (see :func:`revisions`)."""
    return revisions(load(spark, root, "transactions"))
