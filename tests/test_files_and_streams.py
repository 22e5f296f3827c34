"""Sinks round-trip awkward values, delivery folders reconcile, the processed
table refreshes one year, and the live monitor survives a restart.  All rows
here are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from salesflow.plans import deliveries, order_lines, sales, star
from salesflow.plans.exports import SALES_TEXT_SCHEMA, ingest_sales_json
from salesflow.sources.files import (
    read_csv,
    read_fact_files,
    read_json_array,
    read_json_lines,
    write_csv,
    write_json_array,
    write_json_lines,
    write_parquet,
)
from salesflow.streaming import (
    CORRECTION_SCHEMA,
    corrected_revenue,
    latest_snapshot,
    region_totals,
    sales_stream,
    start_corrected_revenue,
    start_region_monitor,
)

D = datetime.datetime
AWKWARD_SCHEMA = "id bigint, name string, price float, day timestamp_ntz"
AWKWARD = [
    (1, "plain", 1.5, D(2021, 1, 2)),
    (2, "comma, inside", None, D(2021, 1, 3)),
    (3, 'quote " inside', 2.25, None),
    (4, "  padded  ", 0.0, D(2022, 12, 31)),
    (5, None, 3.0, D(2020, 2, 29)),
    (6, "Café ; naïve – dash", 4.75, D(2023, 6, 1)),
    (7, "", 5.0, D(2023, 6, 2)),
]


def _rows(df):
    def clean(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(clean(v) for v in r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    write_csv(df, str(tmp_path / "csv"), day_format="yyyy-MM-dd")
    assert _rows(read_csv(spark, str(tmp_path / "csv"), AWKWARD_SCHEMA, day_format="yyyy-MM-dd")) == _rows(df)


def test_json_array_round_trip_and_shape(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    write_json_array(df, str(tmp_path / "arr"), records_per_file=3)
    assert _rows(read_json_array(spark, str(tmp_path / "arr"), AWKWARD_SCHEMA)) == _rows(df)
    texts = spark.read.text(str(tmp_path / "arr"), wholetext=True).collect()
    assert len(texts) >= 2
    assert all(t.value.startswith("[") and t.value.rstrip().endswith("]") for t in texts)


def test_json_lines_keep_nulls_and_cap_rows(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    write_json_lines(df.repartition(1), str(tmp_path / "jl"), max_records=2)
    lines = spark.read.text(str(tmp_path / "jl"))
    assert lines.where(F.col("value").contains('"price":null')).count() == 1
    per_file = lines.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 2
    assert _rows(read_json_lines(spark, str(tmp_path / "jl"), AWKWARD_SCHEMA)) == _rows(df)


def test_malformed_json_line_fails_ingest(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up delivery whose second line is deliberately not JSON.
    (folder / "part.json").write_text('{"transaction_id": "t1", "ts": "2021-01-01"}\nnot json\n')
    with pytest.raises(Exception):
        ingest_sales_json(spark, str(folder)).collect()


def _sales(spark):
    rows = [
        ("t1", 1, 1, "1", 1, 1.5, "2021-01-01", 2021, 1, "f-a"),
        ("t2", 1, 1, "1", 1, 2.0, "2021-01-02", 2021, 1, "f-a"),
        ("t3", 1, 1, "2", 1, 3.0, "2022-01-02", 2022, 1, "f-b"),
        ("t4", 1, 2, None, 1, float("nan"), None, None, None, "f-b"),
    ]
    schema = (
        "transaction_id string, customer_id bigint, product_id bigint, region_id string, quantity tinyint, "
        "amount float, ts string, year int, month int, batch_file string"
    )
    return spark.createDataFrame(rows, schema)


def test_file_totals_add_up_and_empty_delivery_totals_zero(spark, tmp_path):
    sales = _sales(spark).withColumn("region_id", F.col("region_id").cast("bigint"))
    write_json_lines(sales, str(tmp_path / "in"), one_folder_per="batch_file")
    got = {r.batch_file: r.total_amount for r in deliveries.file_reconciliation(spark, str(tmp_path / "in")).collect()}
    assert got == {"f-a": 3.5, "f-b": 3.0, None: 6.5}
    empty = spark.createDataFrame([], SALES_TEXT_SCHEMA)
    assert [tuple(r) for r in deliveries.reconcile_files(empty).collect()] == [(None, 0.0)]


def test_year_refresh_replaces_only_that_year(spark, tmp_path):
    sales = _sales(spark).withColumn("region_id", F.col("region_id").cast("bigint"))
    products = spark.createDataFrame([(1, "Kitchen")], "product_id bigint, category string")
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "region_id bigint, region_name string")
    table = str(tmp_path / "processed")
    star.write_processed(star.processed_sales(sales, products, regions), table)
    before = _rows(spark.read.parquet(table).select(*star.PROCESSED_COLUMNS))
    renamed = regions.withColumn("region_name", F.upper("region_name"))
    after = _rows(star.refresh_year(spark, sales, products, renamed, table, 2022))
    again = _rows(star.refresh_year(spark, sales, products, renamed, table, 2022))
    assert len(after) == len(before) == 4
    assert after == again
    assert [r for r in after if r[4] == 2021] == [r for r in before if r[4] == 2021]
    assert [r[1] for r in after if r[4] == 2022] == ["SOUTH"]
    year_rows = star.category_revenue_for_year(spark, table, 2022)
    plan = year_rows._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2022)" in plan
    assert [tuple(r) for r in year_rows.collect()] == [("Kitchen", 3.0)]


def test_fact_prefix_reads_only_facts(spark, tmp_path):
    folder = str(tmp_path / "mixed")
    write_parquet(spark.range(5).withColumnRenamed("id", "x"), f"{folder}/transactions_batch.parquet", max_records=2)
    write_parquet(spark.range(3).withColumnRenamed("id", "x"), f"{folder}/products.parquet")
    assert read_fact_files(spark, folder, "transactions_batch").count() == 5


def test_monitor_restart_counts_each_file_once(spark, tmp_path):
    incoming, snaps, ckpt = str(tmp_path / "in"), str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    schema = "transaction_id string, region_id bigint, amount double"
    first = spark.createDataFrame([("a", 1, 1.5), ("b", 2, 2.0), ("c", 1, 3.0)], schema)
    second = spark.createDataFrame([("d", 2, 10.0)], schema)
    write_json_lines(first, incoming, mode="append")
    start_region_monitor(sales_stream(spark, incoming), snaps, ckpt, available_now=True).awaitTermination()
    write_json_lines(second, incoming, mode="append")
    start_region_monitor(sales_stream(spark, incoming), snaps, ckpt, available_now=True).awaitTermination()
    got = [tuple(r) for r in latest_snapshot(spark, snaps).collect()]
    assert got == [("1", 2, 4.5), ("2", 2, 12.0)]
    batch = region_totals(first.unionByName(second).withColumn("region_id", F.col("region_id").cast("string")))
    assert sorted(tuple(r) for r in batch.collect()) == sorted(got)


def test_monitor_fails_on_missing_folder(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        sales_stream(spark, str(tmp_path / "missing"))


def test_hot_folder_value_is_split_over_files(spark, tmp_path):
    rows = [("hot", i) for i in range(25)] + [("cold", 1)]
    df = spark.createDataFrame(rows, "file string, n bigint")
    out = str(tmp_path / "split")
    write_json_lines(df, out, max_records=10, one_folder_per="file")
    per_file = spark.read.text(out).groupBy(F.input_file_name().alias("f")).count().collect()
    assert max(r["count"] for r in per_file) <= 10
    assert sum(1 for r in per_file if "hot" in r.f) >= 3
    assert sum(1 for r in per_file if "cold" in r.f) == 1
    back = read_json_lines(spark, out, "file string, n bigint")
    assert _rows(back) == _rows(df)


def test_json_array_spreads_identical_records(spark, tmp_path):
    df = spark.createDataFrame([(1, "same")] * 9, "id bigint, name string")
    write_json_array(df, str(tmp_path / "dups"), records_per_file=3)
    texts = spark.read.text(str(tmp_path / "dups"), wholetext=True).collect()
    assert len(texts) == 3
    assert read_json_array(spark, str(tmp_path / "dups"), "id bigint, name string").count() == 9


def test_json_lines_schema_inference_when_no_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5)], "id bigint, name string, v double")
    write_json_lines(df, str(tmp_path / "inf"))
    back = read_json_lines(spark, str(tmp_path / "inf"))
    assert sorted(back.columns) == ["id", "name", "v"]
    assert back.first().asDict() == {"id": 1, "name": "a", "v": 2.5}


def test_reconcile_delivery_side_output(spark, tmp_path):
    sales = _sales(spark).withColumn("region_id", F.col("region_id").cast("bigint"))
    write_json_lines(sales, str(tmp_path / "in"), one_folder_per="batch_file")
    deliveries.file_reconciliation(spark, str(tmp_path / "in"), out=str(tmp_path / "out"))
    means = spark.read.parquet(str(tmp_path / "out/region_means")).collect()
    assert {r.region_id: r.mean_amount for r in means} == {1: 1.75, 2: 3.0}


def test_monitor_on_a_timed_trigger_can_be_stopped(spark, tmp_path):
    incoming, snaps, ckpt = str(tmp_path / "in"), str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    rows = spark.createDataFrame([("a", 3, 1.25), ("b", 3, 2.5)], "transaction_id string, region_id bigint, amount double")
    write_json_lines(rows, incoming)
    query = start_region_monitor(sales_stream(spark, incoming), snaps, ckpt, trigger_seconds=0.5)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert not query.isActive
    assert [tuple(r) for r in latest_snapshot(spark, snaps).collect()] == [("3", 2, 3.75)]


def test_monitor_state_partitions_do_not_leak_into_the_session(spark, tmp_path):
    incoming = str(tmp_path / "in")
    write_json_lines(spark.createDataFrame([("a", 1, 1.0)], "transaction_id string, region_id bigint, amount double"), incoming)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_region_monitor(
        sales_stream(spark, incoming), str(tmp_path / "s"), str(tmp_path / "c"), available_now=True, state_partitions=2
    )
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert [tuple(r) for r in latest_snapshot(spark, str(tmp_path / "s")).collect()] == [("1", 1, 1.0)]


def test_regional_report_writes_its_side_outputs(spark, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    order_lines.regional_report(spark, root, out=str(tmp_path))
    for name, df in order_lines.regional_outputs(spark, root).items():
        if name != "districts":
            assert spark.read.parquet(f"{tmp_path}/{name}").count() == df.count() > 0


@pytest.mark.parametrize("job", [sales.region_revenue_share, sales.repeat_buyer_rate, sales.monthly_transaction_totals])
def test_report_reads_the_sales_once(spark, job):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("transactions.parquet") == 1


def test_corrected_revenue_in_any_order_of_arrival(spark, tmp_path):
    # Deliveries made up for the test: c1 is corrected and moves to another day, c2 is sent again.
    files = {
        "f1": [("c1", 10.1, "2023-01-01"), ("c2", 5.0, "2023-01-01"), ("c3", None, "2023-01-03"), ("c4", 1.0, None)],
        "f2": [("c1", 20.2, "2023-01-02"), ("c2", 5.0, "2023-01-01"), ("c2", 4.0, "2023-01-02")],
        "f3": [("c2", 5.5, "2023-01-02"), ("c5", float("nan"), "2023-01-02")],
    }
    for number, order in enumerate((["f1", "f2", "f3"], ["f3", "f2", "f1"], ["f2", "f1", "f3"])):
        base = tmp_path / str(number)
        for name in order:
            rows = spark.createDataFrame([(*r, name) for r in files[name]], "transaction_id string, amount float, ts string, batch_file string")
            write_json_lines(rows, str(base / "in"), mode="append")
            stream = sales_stream(spark, str(base / "in"), CORRECTION_SCHEMA)
            start_corrected_revenue(stream, str(base / "days"), str(base / "state"), available_now=True).awaitTermination()
        got = {str(r.day): (r.sales, r.revenue) for r in corrected_revenue(spark, str(base / "days")).collect()}
        assert got == {"2023-01-02": (3, pytest.approx(25.7, abs=1e-6)), "2023-01-03": (1, None), "None": (1, 1.0)}
        assert spark.read.parquet(str(base / "days")).select("batch_id").distinct().count() == 3


def test_corrected_revenue_keeps_its_state_in_few_partitions(spark, tmp_path):
    rows = spark.createDataFrame([("c1", 1.0, "2023-01-01", "f1")], "transaction_id string, amount float, ts string, batch_file string")
    write_json_lines(rows, str(tmp_path / "in"))
    stream = sales_stream(spark, str(tmp_path / "in"), CORRECTION_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = start_corrected_revenue(stream, str(tmp_path / "days"), str(tmp_path / "state"), available_now=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 32
    assert [tuple(r)[1:] for r in corrected_revenue(spark, str(tmp_path / "days")).collect()] == [(1, 1.0)]


def test_repeat_buyers_are_counted_without_copies_of_the_visits(spark):
    plan = sales.repeat_buyer_rate(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
