"""What customers do: which products they share, whether they stay, and which
groups of similar buyers there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_start
from salesflow.functions.numeric import present
from salesflow.functions.random import uniform
from salesflow.operators.joins import broadcast_if_small
from salesflow.session import written_once
from salesflow.sources.tables import load

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM transactions WHERE customer_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
s AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_customers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL
), j AS (
  SELECT s.*, shared_customers / CAST(p.buyers + c.buyers - shared_customers AS DOUBLE) AS similarity
  FROM s JOIN n p ON s.product_id = p.product_id JOIN n c ON s.companion_id = c.product_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id) AS INTEGER) AS rank
FROM j QUALIFY rank <= 5
"""


# Buyers from which a product is counted in many tasks, pairs of products for one
# task, and products for which one task sends a customer's basket.
POPULAR_BUYERS = 100_000
TASK_PAIRS = 1_000_000
BASKET_SLICE = 1_000


def _shared(bought: DataFrame) -> DataFrame:
    """Customers in common for each product and every other one in its buyers' baskets."""
    pairs = bought.select("product_id", F.explode("basket").alias("companion_id"))
    return (
        pairs.where(F.col("product_id") != F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
    )


def companions(sales: DataFrame, k: int = 5, popular_buyers: int = POPULAR_BUYERS) -> DataFrame:
    """For each product the ``k`` others whose buyers are most nearly the same.

    Similarity is the share of customers who bought both among those who bought
    either.  The whole baskets of a product's buyers are sent to one task, which
    counts the companions there, so pairs, of which there are many more than
    sales, aren't shuffled (unless the products are too many for a broadcast of
    their numbers of buyers).  Products with more than ``popular_buyers`` buyers
    are counted where the baskets lie and only their sums are shuffled, so no task
    holds all buyers of a product that everyone has.
    """
    bought = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    baskets = written_once(bought.agg(F.collect_set("product_id").alias("basket")), "baskets")
    sold = baskets.select(F.explode("basket").alias("product_id"))
    buyers = written_once(sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "buyers")
    popular = F.broadcast(buyers.where(F.col("buyers") > popular_buyers).select("product_id"))
    held = F.size("basket").cast("long")
    tasks = (baskets.agg(F.sum(held * (held - 1))).first()[0] or 0) // TASK_PAIRS + 1
    # A basket is sent once for each of its products: a task gets few baskets, and
    # one slice of a very large one, so that it needn't spill.
    starts = F.sequence(F.lit(1), F.greatest(F.size("basket"), F.lit(1)), F.lit(BASKET_SLICE))
    dealt = baskets.withColumn("start", F.explode(starts)).repartition(tasks // 16 + 1, "customer_id", "start")
    each = dealt.select(F.explode(F.slice("basket", F.col("start"), BASKET_SLICE)).alias("product_id"), "basket")
    others = each.join(popular, "product_id", "left_anti").repartition(tasks, "product_id")
    shared = _shared(others).unionByName(_shared(each.join(popular, "product_id", "left_semi")))
    sizes = broadcast_if_small(buyers)
    sized = shared.join(sizes, "product_id").join(
        sizes.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("others")), "companion_id"
    )
    similarity = F.col("shared_customers") / (F.col("buyers") + F.col("others") - F.col("shared_customers"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "companion_id"))
    return (
        sized.select("product_id", "companion_id", "shared_customers", similarity.alias("similarity"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )


def products_bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Recommendations from all sales of a dataset folder (see :func:`companions`)."""
    return companions(load(spark, root, "transactions"), k)


SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM customers),
g AS (
  SELECT cohort_month, count(*) AS customers,
         unnest(generate_series(cohort_month, (SELECT date_trunc('month', max(ts)) FROM transactions), INTERVAL 1 MONTH)) AS month
  FROM c GROUP BY cohort_month
), s AS (
  SELECT c.cohort_month, date_trunc('month', t.ts) AS month, count(DISTINCT c.customer_id) AS buyers,
         sum(CASE WHEN isnan(t.amount) THEN NULL ELSE CAST(t.amount AS DOUBLE) END) AS revenue
  FROM transactions t JOIN c ON t.customer_id = c.customer_id GROUP BY ALL
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.customers,
       coalesce(s.buyers, 0) AS buyers, coalesce(s.buyers, 0) / CAST(g.customers AS DOUBLE) AS retention,
       coalesce(s.revenue, 0.0) AS revenue
FROM g LEFT JOIN s ON g.cohort_month = s.cohort_month AND g.month = s.month
"""


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each sign-up month buy in the months after, and for how much.

    Every cohort has a row for each month up to the last sale, with zeros where
    nobody bought.  Sales are reduced to one row per customer and month first.
    """
    sales = load(spark, root, "transactions")
    last = sales.agg(month_start(F.max("ts"))).scalar()
    members = load(spark, root, "customers").select("customer_id", month_start("signup_date").alias("cohort_month"))
    monthly = (
        sales.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("customer_id", month_start("ts").alias("month"))
        .agg(F.sum(present("amount")).alias("_revenue"))
    )
    active = (
        monthly.join(broadcast_if_small(members), "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_revenue").alias("revenue"))
    )
    months = F.when(F.col("cohort_month") <= last, F.sequence("cohort_month", F.greatest(last, "cohort_month"), F.expr("INTERVAL 1 MONTH")))
    grid = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).withColumn("month", F.explode(months))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        buyers.alias("buyers"),
        (buyers / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


MEASURES = ["purchases", "spend", "recency_days"]
CORE_CUSTOMERS = 20_000
STARTS = 20
STILL = 1e-5


def buying_behaviour(sales: DataFrame) -> DataFrame:
    """Per customer with a dated sale: purchases, spend and days since the last one.

    Amounts are added as decimals, so the order of the rows doesn't show.
    """
    latest = sales.agg(F.max("ts")).scalar()
    spend = F.coalesce(F.sum(present("amount").cast("decimal(38,12)")), F.lit(0)).cast("double")
    customers = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), spend.alias("spend"), F.max("ts").alias("_last")
    )
    return customers.where(F.col("_last").isNotNull()).select(
        "customer_id", "purchases", "spend", F.datediff(latest, F.col("_last")).alias("recency_days")
    )


def _steady(value: float) -> float:
    """A number without its last digits, in which the order of additions shows."""
    return float(f"{value:.11g}")


def first_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """The best of ``starts`` weighted k-means runs; each start spreads its centres."""
    best, chosen = np.inf, points[:0]
    pick = np.random.default_rng(0)
    for _ in range(starts):
        centres = points[pick.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            far = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if not far.sum() > 0:
                break
            centres = np.vstack([centres, points[pick.choice(len(points), 1, p=far / far.sum())]])
        before = np.inf
        while True:
            apart = ((points[:, None] - centres) ** 2).sum(axis=2)
            group, total = apart.argmin(axis=1), float((weights * apart.min(axis=1)).sum())
            if total >= before * (1 - 1e-6):
                break
            before = total
            for g in np.unique(group):
                centres[g] = np.average(points[group == g], axis=0, weights=weights[group == g])
        if total < best:
            best, chosen = total, centres
    return chosen


def segmented(customers: DataFrame, k: int = 4) -> DataFrame:
    """Add ``segment`` to ``customers`` (a stored table with the three measures):
    their k-means group, from 0 by mean spend, highest first.

    The measures are standardised.  A weighted core of about 20,000 customers, in
    which those far from the mean are the likelier the farther they are, gives the
    first centres.  Then all customers move them until they stand still.  Fewer
    than ``k`` different customers make fewer groups.
    """
    moments = customers.agg(F.count(F.lit(1)), *[f(m) for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        return customers.withColumn("segment", F.lit(0))
    scaled: list[Column] = []
    for place, name in enumerate(MEASURES):
        mean, deviation = _steady(moments[1 + 2 * place]), _steady(moments[2 + 2 * place])
        scaled.append((F.col(name) - mean) / deviation if deviation > 0 else F.lit(0.0))
    apart = sum((c * c for c in scaled), F.lit(0.0))
    # Squared distances from the mean add up to one per varying measure and customer.
    chance = F.least(F.lit(1.0), CORE_CUSTOMERS / moments[0] * (0.5 + apart / (2 * len(MEASURES))))
    core = customers.select("customer_id", *[c.alias(m) for c, m in zip(scaled, MEASURES)], chance.alias("chance"))
    rows = core.where(uniform(0, "core", F.col("customer_id")) < F.col("chance")).orderBy("customer_id").toArrow()
    points = np.column_stack([rows[m].to_numpy() for m in MEASURES])
    centres = first_centres(points, 1 / rows["chance"].to_numpy(), k) if len(points) else np.zeros((1, len(MEASURES)))

    def nearest() -> Column:
        far = [sum(((c - float(x)) * (c - float(x)) for c, x in zip(scaled, centre)), F.lit(0.0)) for centre in centres]
        return F.array_min(F.array(*[F.struct(d.alias("far"), F.lit(g).alias("group")) for g, d in enumerate(far)])).group

    while True:
        means = customers.groupBy(nearest().alias("group")).agg(*[F.avg(c).alias(m) for c, m in zip(scaled, MEASURES)], F.avg("spend").alias("mean")).collect()
        moved = centres.copy()
        for row in means:
            moved[row.group] = [_steady(row[m]) for m in MEASURES]
        if np.abs(moved - centres).max() < STILL:
            break
        centres = moved
    order = [row.group for row in sorted(means, key=lambda r: (-r["mean"], r.group))]
    return customers.withColumn("segment", (F.array_position(F.array(*map(F.lit, order)), nearest()) - 1).cast("int"))


def customer_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Segments of customers by how recently, how often and for how much they buy."""
    return segmented(written_once(buying_behaviour(load(spark, root, "transactions")), "behaviour"), k)
