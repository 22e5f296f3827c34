"""Jobs without one right answer, held to what their results promise, and the
side tables of loading jobs."""

import datetime
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesflow.plans import catalogue, customers, forecast, synthetic, trusted
from salesflow.sources import load
from tests.support import data_dir


def _written(spark, tmp_path, name: str, df) -> str:
    df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_segments_are_near_the_best_grouping(spark, name):
    got = customers.customer_segments(spark, data_dir(name)).toPandas()
    x = got[customers.MEASURES].astype(float)
    x = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    group = got.segment.to_numpy()
    means = np.array([x[group == g].mean(axis=0) for g in range(4)])
    apart = ((x[:, None] - means) ** 2).sum(axis=2)
    own = apart[np.arange(len(x)), group]
    assert (own > apart.min(axis=1) + 1e-9).mean() <= 0.001
    pick, best = np.random.default_rng(9), np.inf
    for _ in range(10):
        centres = x[pick.choice(len(x), 4, replace=False)]
        for _ in range(100):
            near = ((x[:, None] - centres) ** 2).sum(axis=2)
            g = near.argmin(axis=1)
            centres = np.array([x[g == k].mean(axis=0) if (g == k).any() else centres[k] for k in range(4)])
        best = min(best, near.min(axis=1).sum())
    assert own.sum() <= 1.1 * best
    spend = got.groupby("segment").spend.mean()
    assert spend.is_monotonic_decreasing


def test_segments_do_not_depend_on_partitions(spark):
    sales = load(spark, data_dir("sf0.001"), "transactions")
    runs = []
    for n in (1, 7):
        table = spark.createDataFrame(customers.buying_behaviour(sales.repartition(n)).toArrow()).repartition(n)
        runs.append(sorted(map(tuple, customers.segmented(table).collect())))
    assert runs[0] == runs[1] and len(runs[0]) > 4


def test_segments_of_few_customers(spark):
    schema = "customer_id bigint, purchases bigint, spend double, recency_days int"
    assert customers.segmented(spark.createDataFrame([], schema)).collect() == []
    rows = [(k, 1, 5.0, 3) for k in range(6)] + [(9, 2, 50.0, 3)]
    got = {r.customer_id: r.segment for r in customers.segmented(spark.createDataFrame(rows, schema)).collect()}
    assert got == {**{k: 1 for k in range(6)}, 9: 0}


def test_later_sales_change_no_backtest(spark, tmp_path):
    sales = load(spark, data_dir("sf0.01"), "transactions")
    last = sales.agg(F.max("ts")).first()[0]
    cut = last - datetime.timedelta(days=28)
    changed = sales.withColumn("amount", F.when(F.col("ts") > F.lit(cut), F.col("amount") * 9 + 5).otherwise(F.col("amount")))
    before = forecast.revenue_forecast(spark, data_dir("sf0.01")).toPandas()
    after = forecast.revenue_forecast(spark, _written(spark, tmp_path, "transactions", changed)).toPandas()
    merged = before.merge(after, on=["region_id", "day"], suffixes=("", "_changed"))
    past = merged[merged.day <= last.date()]
    assert len(merged) == len(before) == 56 * before.region_id.nunique()
    assert np.allclose(past.predicted_revenue, past.predicted_revenue_changed)
    assert not np.allclose(merged.predicted_revenue, merged.predicted_revenue_changed)
    assert np.isfinite(merged.predicted_revenue).all() and merged[merged.day > last.date()].actual_revenue.isna().all()


def test_forecast_learns_the_week_and_beats_the_mean(spark, tmp_path):
    first = datetime.datetime(2022, 1, 3)
    # Revenue made up for the test: weekends sell three times as much in region 1, at random in region 2.
    pick = np.random.default_rng(4)
    days = [first + datetime.timedelta(days=k) for k in range(300)]
    rows = [(1, 100.0 + 200.0 * (d.weekday() >= 5) + pick.normal(0, 10), d) for d in days] + [(2, 100.0 + pick.normal(0, 30), d) for d in days]
    rows += [(3, 7.0, days[-1]), (None, 1e9, days[5]), (1, float("nan"), days[-40]), (1, 1e9, None)]
    sales = spark.createDataFrame(rows, "region_id bigint, amount float, ts timestamp_ntz")
    got = forecast.revenue_forecast(spark, _written(spark, tmp_path, "transactions", sales)).toPandas()
    assert set(got.region_id) == {1, 2}
    table = pd.DataFrame([r for r in rows if r[0] in (1, 2) and r[2] is not None], columns=["region_id", "amount", "ts"])
    for region, most in ((1, 0.1), (2, 1.1)):
        past = table[(table.region_id == region) & (table.ts <= days[-29]) & (table.ts > days[-57])]
        judged = got[(got.region_id == region) & got.actual_revenue.notna()]
        errors = ((judged.actual_revenue - judged.predicted_revenue) ** 2).sum()
        assert len(judged) == 28 and errors <= most * ((judged.actual_revenue - past.amount.mean()) ** 2).sum()


def test_trusted_and_quarantined_sales_part_ways(spark, tmp_path):
    tables = [load(spark, data_dir("odd"), name) for name in ("transactions", "products", "regions")]
    runs = []
    for _ in range(2):
        trusted.load_trusted_sales(*tables, str(tmp_path / "sales"))
        sound = spark.read.parquet(f"{tmp_path}/sales/state=trusted")
        faulty = spark.read.parquet(f"{tmp_path}/sales/state=quarantine")
        assert sound.where(F.col("problems").isNotNull() | (F.year("ts") != F.col("year"))).count() == 0
        assert faulty.where(F.col("problems").isNull()).count() == 0
        ids = [r[0] for r in sound.select("transaction_id").union(faulty.select("transaction_id")).collect()]
        assert len(ids) == len(set(ids)) == tables[0].select("transaction_id").distinct().count()
        runs.append((sorted(ids), sound.count()))
    assert runs[0] == runs[1]


def test_repairing_the_catalogue_again_changes_nothing(spark):
    sales = load(spark, data_dir("odd"), "transactions")
    once = catalogue.repaired_catalogue(load(spark, data_dir("odd"), "products"), sales)
    again = catalogue.repaired_catalogue(once, sales)
    keep = ["product_id", "category", "price"]
    assert once.where("price_filled").count() > 0 and again.where("price_filled").count() == 0
    assert once.select(keep).exceptAll(again.select(keep)).count() == 0


def test_synthetic_dimensions_follow_the_given_ones(spark, tmp_path):
    root = data_dir("sf0.01")
    products = synthetic.synthetic_products(spark, root).toPandas()
    given = load(spark, root, "products").toPandas()
    logs = np.log(given.price[given.price > 0].astype(float))
    made = np.log(products.price[products.price > 0].astype(float))
    assert sorted(products.product_id) == list(range(1, 5001))
    assert abs(made.mean() - logs.mean()) < 0.08 * logs.std(ddof=0) and abs(made.std() - logs.std(ddof=0)) < 0.08 * logs.std(ddof=0)
    names = {c.strip().lower() for c in given.category.dropna()}
    shares = products.category.value_counts(normalize=True)
    assert set(shares.index) == names and (abs(shares - 1 / len(names)) < 0.03).all()
    people = synthetic.synthetic_customers(spark, root).toPandas()
    want = load(spark, root, "customers").toPandas().loyalty_tier.value_counts(normalize=True)
    tiers = people.loyalty_tier.value_counts(normalize=True)
    assert len(people) == 50_000 and set(tiers.index) == set(want.index) and (abs(tiers - want) < 0.012).all()


def test_weighted_draws_of_many_values(spark):
    values = spark.createDataFrame([(f"v{k}",) for k in range(40) for _ in range(1 + 100 * (k == 7))] + [(None,)], "name string")
    drawn = synthetic.draw_weighted(spark.range(30_000).repartition(5), values, "name", seed=1).toPandas()
    shares = drawn.name.value_counts(normalize=True)
    assert len(drawn) == 30_000 and len(shares) == 40 and abs(shares["v7"] - 101 / 140) < 0.02
    assert (abs(shares.drop("v7") - 1 / 140) < 0.004).all()
    none = synthetic.draw_weighted(spark.range(3), values.where("name IS NULL"), "name", seed=1)
    assert [r.name for r in none.collect()] == [None] * 3


@pytest.mark.parametrize("popular_buyers", [0, 6, 100_000])
def test_companions_of_products_with_many_and_few_buyers(spark, monkeypatch, popular_buyers):
    monkeypatch.setattr(customers, "BASKET_SLICE", 3)
    # Made-up sales: everyone has product 1, each other product has a fifth of the customers or fewer.
    bought = {(c, p) for c in range(30) for p in (1, 2 + c % 5, 7 + c % 7, 14 + c * c % 11)}
    sales = spark.createDataFrame([*bought, *list(bought)[:20], (None, 1), (None, 2), (99, None)], "customer_id long, product_id long")
    buyers = {p: {c for c, q in bought if q == p} for _, p in bought}
    expected = set()
    for p, own in buyers.items():
        near = sorted((-len(own & b) / len(own | b), q, len(own & b)) for q, b in buyers.items() if q != p and own & b)
        expected |= {(p, q, shared, -similarity, place) for place, (similarity, q, shared) in enumerate(near[:5], 1)}
    assert {tuple(r) for r in customers.companions(sales, popular_buyers=popular_buyers).collect()} == expected


def test_companions_are_counted_where_the_buyers_of_a_product_meet(spark, monkeypatch):
    monkeypatch.setattr(customers, "TASK_PAIRS", 1)
    sales = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "customer_id long, product_id long")
    found = customers.companions(sales)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 0.5, 1), (2, 1, 1, 0.5, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan)
    assert shuffled_by and all(keys.startswith(("product_id#", "customer_id#")) and keys.count("#") == 1 for keys in shuffled_by)
