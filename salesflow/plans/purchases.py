"""Single purchases and what follows them: refunds, and the next purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import written_once
from salesflow.sources.tables import load

REFUND_MATCHING_SQL = """
WITH r AS (SELECT DISTINCT transaction_id, customer_id, product_id, quantity, ts FROM transactions WHERE quantity < 0)
SELECT r.*, p.transaction_id AS purchase_id, date_sub('day', p.ts, r.ts) AS days_since_purchase
FROM r LEFT JOIN transactions p ON p.customer_id = r.customer_id AND p.product_id = r.product_id
  AND p.quantity >= -CAST(r.quantity AS INTEGER) AND p.ts <= r.ts
QUALIFY row_number() OVER (
  PARTITION BY r.transaction_id, r.customer_id, r.product_id, r.quantity, r.ts ORDER BY p.ts DESC, p.transaction_id) = 1
"""


def matched_refunds(sales: DataFrame) -> DataFrame:
    """Each different refund with the purchase that it most likely takes back.

    That is the customer's latest purchase of the product, up to the refund, of
    at least as many units.  Purchases are reduced to one for each time and
    number of units asked for before they are ordered by time, so neither many
    purchases nor many refunds of one customer meet in pairs.
    """
    pair = ["customer_id", "product_id", "units"]
    refunds = (
        sales.where(F.col("quantity") < 0)
        .select("transaction_id", "customer_id", "product_id", "quantity", "ts").distinct()
        .withColumn("units", -F.col("quantity").cast("int"))
    )
    asked = refunds.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()).select(*pair, "ts").distinct()
    bought = (
        sales.where((F.col("quantity") > 0) & F.col("ts").isNotNull())
        .join(asked.select(pair).distinct(), ["customer_id", "product_id"])
        .where(F.col("quantity") >= F.col("units"))
        .groupBy(*pair, "ts")
        .agg(F.min("transaction_id").alias("purchase_id"))
    )
    events = bought.withColumn("purchase", F.struct("purchase_id", "ts")).drop("purchase_id").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*pair).orderBy("ts", F.col("purchase").isNull())
    latest = F.last("purchase", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn("latest", latest).where(F.col("purchase").isNull()).select(*pair, "ts", "latest")
    return refunds.join(found, [*pair, "ts"], "left").select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "ts",
        "latest.purchase_id",
        F.timestamp_diff("DAY", F.col("latest.ts"), F.col("ts")).cast("int").alias("days_since_purchase"),
    )


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    """All refunds of a dataset folder with their purchases (see :func:`matched_refunds`)."""
    return matched_refunds(load(spark, root, "transactions"))


# So many customers with the average chance are added to each group of customers.
PRIOR = 20


def purchase_chances(sales: DataFrame, days: int = 28) -> DataFrame:
    """How likely each customer buys in the coming ``days``, and a backtest: the
    same for the last ``days``, with what happened.

    Customers are grouped by how often they have bought and how long ago, both
    in powers of two.  A group's chance is the share of its members who bought
    in the period before, drawn towards the share of all customers where members
    are few.  Customers away for longer than any before count with those away the
    longest.  No chance depends on its own period or on later days.  It is one half
    for all if nobody had bought before the earlier period.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()).select("customer_id", F.col("ts").cast("date").alias("day"))
    last = known.agg(F.max("day")).scalar()
    starts = [F.date_add(last, 1 - days * back) for back in (2, 1, 0)]
    facts = [
        F.struct(
            F.lit(period).alias("period"),
            F.count(F.when(F.col("day") < start, 1)).alias("purchases"),
            F.max(F.when(F.col("day") < start, F.col("day"))).alias("latest"),
            (F.count(F.when((F.col("day") >= start) & (F.col("day") < F.date_add(start, days)), 1)) > 0).alias("bought"),
            start.alias("period_start"),
        )
        for period, start in enumerate(starts)
    ]
    customers = known.groupBy("customer_id").agg(F.array(*facts).alias("facts"))
    seen = written_once(
        customers.select("customer_id", F.inline("facts")).where(F.col("purchases") > 0).select(
            "customer_id", "period", "period_start", "bought",
            F.floor(F.log2("purchases")).alias("often"),
            F.floor(F.log2(F.datediff("period_start", "latest"))).alias("recent"),
        ),
        "purchase-chances",
    )
    learned = seen.where(F.col("period") < 2).withColumn("period", F.col("period") + 1)
    buyers = F.sum(F.col("bought").cast("long"))
    overall = learned.groupBy("period").agg((buyers / F.count(F.lit(1))).alias("share"), F.max("recent").alias("longest"))
    groups = learned.groupBy("period", "often", "recent").agg(buyers.alias("buyers"), F.count(F.lit(1)).alias("members"))
    share = F.coalesce("share", F.lit(0.5))
    chance = (F.coalesce("buyers", F.lit(0)) + PRIOR * share) / (F.coalesce("members", F.lit(0)) + PRIOR)
    # Powers of two leave a few hundred groups at most, whatever the number of customers.
    return (
        seen.where(F.col("period") > 0)
        .join(F.broadcast(overall), "period", "left")
        .withColumn("recent", F.least("recent", "longest"))
        .join(F.broadcast(groups), ["period", "often", "recent"], "left")
        .select("customer_id", "period_start", F.when(F.col("period") == 1, F.col("bought")).alias("bought"), chance.alias("probability"))
    )


def next_purchase_probability(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Chances of a next purchase for all customers of a dataset folder (see :func:`purchase_chances`)."""
    return purchase_chances(load(spark, root, "transactions"), days)
