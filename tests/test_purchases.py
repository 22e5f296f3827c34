"""Refunds, chances of a next purchase, revisions and revenue classes on small
tables, and the promises that hold for any table."""

import datetime

import pytest
from pyspark.sql import functions as F

from salesflow.plans import catalogue, purchases, revisions
from salesflow.sources import load
from tests.support import data_dir

DAY = datetime.datetime(2024, 3, 1)
SALES = "transaction_id string, customer_id bigint, product_id bigint, quantity tinyint, amount float, ts timestamp_ntz, batch_file string"


def on(day: int) -> datetime.datetime:
    return DAY + datetime.timedelta(days=day)


def test_refunds_find_the_latest_large_enough_purchase(spark):
    # Sales made up for the test.
    rows = [
        ("p1", 1, 7, 5, 1.0, on(0), "f"), ("p3", 1, 7, 2, 1.0, on(4), "f"), ("p2", 1, 7, 2, 1.0, on(4), "f"), ("p4", 1, 7, 1, 1.0, on(6), "f"),
        ("r1", 1, 7, -2, -1.0, on(8), "f"), ("r1", 1, 7, -2, -9.0, on(8), "g"), ("r2", 1, 7, -3, -1.0, on(8), "f"), ("r3", 1, 7, -2, -1.0, on(4), "f"),
        ("r4", 1, 7, -128, -1.0, on(8), "f"), ("r5", None, 7, -1, -1.0, on(8), "f"), ("r6", 1, 7, -1, -1.0, None, "f"), ("r7", 1, 8, -1, -1.0, on(8), "f"),
        ("p5", 1, 7, 9, 1.0, None, "f"), ("p6", None, 7, 9, 1.0, on(1), "f"), ("r8", 1, 7, -1, -1.0, on(7) - datetime.timedelta(hours=1), "f"),
    ]
    got = {r.transaction_id: (r.purchase_id, r.days_since_purchase) for r in purchases.matched_refunds(spark.createDataFrame(rows, SALES)).collect()}
    none = (None, None)
    assert got == {"r1": ("p2", 4), "r2": ("p1", 8), "r3": ("p2", 0), "r4": none, "r5": none, "r6": none, "r7": none, "r8": ("p4", 0)}


def test_refunds_of_repeated_rows(spark):
    sales = load(spark, data_dir("odd"), "transactions")
    once, twice = purchases.matched_refunds(sales), purchases.matched_refunds(sales.union(sales))
    assert once.count() == twice.count() > 0 and once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_chances_are_as_good_as_the_mean_and_learn_nothing_later(spark, name):
    sales = load(spark, data_dir(name), "transactions")
    known = sales.where("customer_id IS NOT NULL AND ts IS NOT NULL").select("customer_id", "ts").toPandas()
    last = known.ts.max().normalize()
    cut, earlier = (last - datetime.timedelta(days=n) for n in (27, 55))
    got = purchases.purchase_chances(sales).toPandas()
    first = known.groupby("customer_id").ts.min()
    assert got.probability.between(0, 1).all() and len(got) == (first < cut).sum() + len(first)
    past = got[got.bought.notna()].set_index("customer_id")
    bought = set(known[known.ts >= cut].customer_id)
    assert set(past.index) == set(first[first < cut].index) and all(past.bought == past.index.isin(bought))
    judged = past.bought.astype(float)
    members = set(known[known.ts < earlier].customer_id)
    share = len(members & set(known[(known.ts >= earlier) & (known.ts < cut)].customer_id)) / len(members)
    assert ((past.probability - judged) ** 2).sum() <= 1.1 * ((share - judged) ** 2).sum()
    others = sales.where((F.col("ts") < F.lit(cut)) | (F.col("ts") == F.lit(last)))
    again = purchases.purchase_chances(others.repartition(5)).where("bought IS NOT NULL").toPandas().set_index("customer_id")
    assert (again.probability.sort_index() == past.probability.sort_index()).all()


def test_chances_tell_regular_buyers_from_lost_ones(spark):
    # Sales made up for the test: half of the customers buy every week, half stopped long ago.
    rows = [(f"{c}-{k}", c, 1, 1, 1.0, on(7 * k), "f") for c in range(100) for k in range(52 if c % 2 else 12)]
    got = purchases.purchase_chances(spark.createDataFrame(rows, SALES)).toPandas()
    regular = got.customer_id % 2 == 1
    assert got[regular].probability.min() > 0.8 and got[~regular].probability.max() < 0.2
    assert purchases.purchase_chances(spark.createDataFrame([], SALES)).collect() == []
    alone = purchases.purchase_chances(spark.createDataFrame(rows[:1], SALES)).collect()
    assert [(r.customer_id, r.period_start, r.bought, r.probability) for r in alone] == [(0, on(1).date(), None, 0.5)]


def test_revisions_follow_late_and_moved_sales(spark):
    # Sales made up for the test: b moves from March to April, c arrives late, a is corrected to no amount.
    rows = [
        ("a", 1, 1, 1, 10.0, on(0), "f1"), ("b", 1, 1, 1, 0.1, on(0), "f1"), ("a", 1, 1, 1, None, on(0), "f3"),
        ("b", 1, 1, 1, 0.1, on(31), "f2"), ("c", 1, 1, 1, 5.0, None, "f3"), ("c", 1, 1, 1, 4.0, None, "f3"),
    ]
    got = sorted(((r.batch_file, str(r.month), r.sales, r.revenue) for r in revisions.revisions(spark.createDataFrame(rows, SALES)).collect()), key=lambda r: r[:2])
    april = pytest.approx(0.1)
    assert got == [
        ("f1", "2024-03-01", 2, pytest.approx(10.1)), ("f2", "2024-03-01", 1, 10.0), ("f2", "2024-04-01", 1, april),
        ("f3", "2024-03-01", 1, None), ("f3", "2024-04-01", 1, april), ("f3", "None", 1, 4.0),
    ]
    assert revisions.revisions(spark.createDataFrame([], SALES)).collect() == []


def test_classes_at_their_limits(spark):
    products = spark.createDataFrame([(k,) for k in range(6)], "product_id bigint")
    amounts = [80.0, 15.0, 5.0, -3.0, float("nan")]
    sales = spark.createDataFrame([("t", 1, k, 1, a, on(0), "f") for k, a in enumerate(amounts)], SALES)
    got = {r.product_id: (r.revenue, r.cumulative_share, r.abc_class) for r in catalogue.abc_classes(products, sales).collect()}
    assert got == {0: (80, 0.8, "A"), 1: (15, 0.95, "B"), 2: (5, 1, "C"), 3: (-3, 1, "C"), 4: (0, 1, "C"), 5: (0, 1, "C")}
    unsold = catalogue.abc_classes(products, sales.where("amount < 0")).collect()
    assert len(unsold) == 6 and {(r.cumulative_share, r.abc_class) for r in unsold} == {(None, "C")}
