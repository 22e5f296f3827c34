"""Hand-built inputs with hand-derived answers for the rules that are easy to
get wrong: order, ties, missing values, rounding, lookups and type widths.
All rows here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from salesflow.functions import map_lookup, round_half_even, round_half_up, with_parsed_day
from salesflow.operators.aggregate import extremes, monthly_series, totals_with_grand_total
from salesflow.operators.clean import impute_mean, keep_first, latest_version, mask_first
from salesflow.operators.joins import unique_lookup
from salesflow.operators.profile import describe, footprint, narrowing_plan
from salesflow.plans.orders import enrich_orders

D = datetime.datetime


def test_large_line_filter_needs_a_customer_not_an_odd_id(spark):
    sales = spark.createDataFrame(
        [("t1", 1, 1, 10, D(2024, 1, 1)), ("t2", 2, 1, 11, D(2024, 1, 2)), ("t3", 3, 1, 11, D(2024, 1, 3)),
         ("t4", None, 1, 11, D(2024, 1, 4))],
        "transaction_id string, customer_id bigint, product_id bigint, quantity tinyint, ts timestamp_ntz",
    )
    products = spark.createDataFrame([(1, "A", "S", 10.0)], "product_id bigint, category string, supplier string, price float")
    customers = spark.createDataFrame([(1, "Z", "A"), (2, "Z", "B"), (3, "Z", "C")], "customer_id bigint, home_zone string, segment string")
    enriched = enrich_orders(sales, products, customers)
    got = enriched.select("customer_id").toPandas().customer_id.tolist()
    assert sorted(got) == [2, 3]
    odd_only = enriched.where("customer_id % 2 = 1").select("customer_id").collect()
    assert [r.customer_id for r in odd_only] == [3]


def test_mask_first_by_order_column(spark):
    df = spark.createDataFrame([(3, 30), (1, 10), (2, 20)], "id bigint, v bigint")
    got = dict(mask_first(df, "v", 2, "id").select("id", "v").collect())
    assert got == {1: None, 2: None, 3: 30}


def test_keep_first_keeps_whole_first_row(spark):
    df = spark.createDataFrame([(2, "a", 9), (1, "a", None), (3, "b", 4)], "o bigint, k string, v bigint")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect())
    assert got == [(1, "a", None), (3, "b", 4)]


def test_extremes_ties_go_to_first_key_and_null_is_ignored(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("d", 1.0), ("c", 1.0), ("z", None)], "k string, v double")
    row = extremes(df, "k", "v").first()
    assert (row.best_k, row.best_v, row.worst_k, row.worst_v) == ("a", 5.0, "c", 1.0)


def test_extremes_over_nothing_is_all_null(spark):
    df = spark.createDataFrame([("z", None)], "k string, v double")
    assert tuple(extremes(df, "k", "v").first()) == (None, None, None, None)


def test_imputation_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, None), (5, float("nan"))], "id int, v double")
    got = dict(impute_mean(df, ["v"], 2).collect())
    assert got == {1: 1.0, 2: 2.0, 3: 2.0, 4: 1.67, 5: 1.67}


def test_impute_before_dedup(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", None), (4, "c", 60)], "o int, k string, v bigint")
    got = {r.k: r.v for r in keep_first(impute_mean(df, ["v"], 2), ["k"], ["o"]).collect()}
    assert got == {"a": 10.0, "b": 30.0, "c": 60.0}


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, v bigint")
    assert [r.v for r in impute_mean(df, ["v"], 2).collect()] == [None, None]


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert even == [0.12, 1.01]
    assert up == [0.13, 1.02]


def test_null_group_keys_and_empty_sums(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", None)], "k string, v double")
    got = {r.k: r.total_amount for r in totals_with_grand_total(df, "k", F.col("v"), "total_amount").collect() if r.k is not None}
    assert got == {"a": 1.0, "b": 0.0}


def test_lookup_miss_gives_null_and_strict_lookup_fails(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "y")], "id int, key string")
    dim = spark.createDataFrame([("x", 1.5)], "key string, val double")
    got = dict(unique_lookup(fact, dim, "key", ["val"], name="dim").select("id", "val").collect())
    assert got == {1: 1.5, 2: None}
    with pytest.raises(Exception, match="no match"):
        unique_lookup(fact, dim, "key", ["val"], name="dim", strict=True).collect()


def test_duplicate_lookup_key_fails(spark):
    fact = spark.createDataFrame([(1, "x")], "id int, key string")
    dim = spark.createDataFrame([("x", 1.5), ("x", 2.5)], "key string, val double")
    with pytest.raises(Exception, match="more than once"):
        unique_lookup(fact, dim, "key", ["val"], name="dim").collect()


def test_constant_lookup_is_exact(spark):
    df = spark.createDataFrame([("Desks",), ("desks",), ("Desks ",), (None,)], "s string")
    got = [r[0] for r in df.select(map_lookup("s", {"Desks": "Furniture"})).collect()]
    assert got == ["Furniture", None, None, None]


def test_month_gap_is_zero_filled(spark):
    df = spark.createDataFrame([(D(2024, 1, 31), 5), (D(2024, 3, 1), 7), (None, 100)], "ts timestamp_ntz, q bigint")
    got = [tuple(r) for r in monthly_series(df, "ts", {"q": F.sum("q")}).orderBy("month_end").collect()]
    assert got == [
        (datetime.date(2024, 1, 31), 5),
        (datetime.date(2024, 2, 29), 0),
        (datetime.date(2024, 3, 31), 7),
    ]


def test_summary_uses_exact_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v bigint")
    row = describe(df, ["v"]).first()
    assert row["count"] == 4 and row["mean"] == 4.0
    assert abs(row["stddev"] - 4.0825) < 1e-4
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 4.75)


def test_narrowing_boundaries(spark):
    df = spark.createDataFrame([(127, 128, 32768, 2**31, None)], "a bigint, b bigint, c bigint, d bigint, e int")
    got = {r.column_name: r.narrow_type for r in narrowing_plan(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "int", "d": "bigint", "e": "int"}


def test_narrow_values_are_widened_before_multiplying(spark):
    df = spark.createDataFrame([(49, 99)], "a tinyint, b tinyint")
    assert df.select(F.col("a").cast("double") * F.col("b").cast("double")).first()[0] == 4851.0


def test_footprint_total_is_sum_of_columns(spark):
    df = spark.createDataFrame([("ab", 1, float("nan")), (None, None, 1.0), ("é", 3, None)], "s string, i int, f float")
    got = {r.column_name: r.bytes for r in footprint(df).collect()}
    assert got == {"s": 4, "i": 8, "f": 8, None: 20}


def test_latest_version_rules(spark):
    rows = [
        ("a", "f1", 1.0), ("a", "f2", 5.0), ("a", "f2", 3.0),
        ("b", "f1", float("nan")), ("b", "f1", 7.0), ("b", "f1", None),
        ("c", "f3", None), ("c", "f3", float("nan")),
        ("d", "f1", 2.0), ("d", "f1", 2.0),
    ]
    df = spark.createDataFrame(rows, "id string, file string, amount float")
    got = {r.id: (r.file, r.amount) for r in latest_version(df, "id", "file", "amount").collect()}
    assert got["a"] == ("f2", 3.0)
    assert got["b"] == ("f1", 7.0)
    assert got["c"][0] == "f3" and got["c"][1] != got["c"][1]
    assert got["d"] == ("f1", 2.0)


def test_day_text_parsing_rejects_bad_text(spark):
    good = with_parsed_day(spark.createDataFrame([("2021-03-04",), (None,)], "t string"), "t")
    assert [r.t for r in good.collect()] == [D(2021, 3, 4), None]
    for text in ("2021-13-45", "2021-3-4", ""):
        bad = with_parsed_day(spark.createDataFrame([(text, 1)], "t string, n int"), "t")
        for run in (bad.collect, bad.count, bad.select("n").collect):
            with pytest.raises(Exception, match="invalid"):
                run()


def test_nanosecond_parquet_timestamps_load_as_days(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from salesflow.sources.files import NANOS_AS_LONG, read_parquet_nanos

    path = str(tmp_path / "ns.parquet")
    stamps = pa.array([1577836800000000000, None], type=pa.timestamp("ns"))
    pq.write_table(pa.table({"id": [1, 2], "ts": stamps}), path)
    try:
        df = read_parquet_nanos(spark, path, ["ts"])
        assert dict(df.collect()) == {1: D(2020, 1, 1), 2: None}
        assert df.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    finally:
        spark.conf.unset(NANOS_AS_LONG)


def test_repeated_key_fails_even_when_no_fact_uses_it(spark):
    fact = spark.createDataFrame([(1, "x")], "id int, key string")
    dim = spark.createDataFrame([("x", 1.5), ("y", 2.5), ("y", 3.5)], "key string, val double")
    with pytest.raises(Exception, match="more than once: y"):
        unique_lookup(fact, dim, "key", ["val"], name="dim", max_broadcast_rows=0).collect()


def test_lookup_checks_run_without_the_looked_up_columns(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "z")], "id int, key string")
    dim = spark.createDataFrame([("x", 1.5), ("y", 2.5)], "key string, val double")
    assert unique_lookup(fact, dim, "key", ["val"], name="dim").count() == 2
    for run in (lambda df: df.count(), lambda df: df.select("id").collect()):
        with pytest.raises(Exception, match="no match for key z"):
            run(unique_lookup(fact, dim, "key", ["val"], name="dim", strict=True))
        with pytest.raises(Exception, match="more than once: x"):
            run(unique_lookup(fact, dim.union(dim.limit(1)), "key", ["val"], name="dim"))


def test_year_refresh_and_full_overwrite_leave_no_old_rows(spark, tmp_path):
    from salesflow.plans import star
    from salesflow.sources import load
    from tests.support import data_dir

    root, table = data_dir("sf0.001"), str(tmp_path / "processed")
    sales, products, regions = (load(spark, root, t) for t in ("transactions", "products", "regions"))
    star.write_processed(star.processed_sales(sales, products, regions), table)
    after = star.refresh_year(spark, sales.where("year <> 2022"), products, regions, table, 2022)
    assert after.where("year = 2022").count() == 0
    assert after.count() == sales.where("year <> 2022 OR year IS NULL").count()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        star.write_processed(star.processed_sales(sales.where("year = 2021"), products, regions), table)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.year for r in star.read_processed(spark, table).select("year").distinct().collect()] == [2021]


def test_ordinals_over_many_partitions(spark):
    from salesflow.operators.ordinal import with_ordinal, with_running_max

    kept = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.exchange.reuse": "false"}
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("extra"))
    for name, value in kept.items():
        spark.conf.set(name, value)
    try:
        placed = with_ordinal(rows, [F.col("key")], "position").agg(
            F.count_distinct("position"), F.min("position"), F.max("position"), F.sum("extra")
        ).first()
        assert tuple(placed) == (400_000, 1, 400_000, sum(range(400_000)))
        highest = with_running_max(rows, "key", "extra", "before").agg(F.count("*"), F.count("before"), F.max("before")).first()
        assert highest[:2] == (400_000, 399_999) and highest[2] >= 399_998
    finally:
        for name in kept:
            spark.conf.unset(name)
