"""Properties that must hold on real data: results do not depend on how the
work is split, cleaning is idempotent, totals add up and plans stay in the JVM."""

from pyspark.sql import functions as F

from salesflow.operators.clean import keep_first
from salesflow.plans import daily_units, order_lines, quality, sales, synthetic
from salesflow.plans.daily_units import REPORT_KEY, clean_reports
from salesflow.sources.tables import load
from tests.support import assert_same_rows, data_dir

ROOT = data_dir("odd")


def test_results_survive_repartitioning(spark):
    before = sales.region_category_totals(spark, ROOT).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sales.region_category_totals(spark, ROOT)
        assert_same_rows(after, before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_dedup_and_merge_are_idempotent(spark):
    once = keep_first(load(spark, ROOT, "daily_units"), REPORT_KEY, ["report_id"])
    assert_same_rows(keep_first(once, REPORT_KEY, ["report_id"]), once.toPandas())
    merged = quality.merge_latest(load(spark, ROOT, "transactions"))
    assert_same_rows(quality.merge_latest(merged), merged.toPandas())
    assert merged.count() == merged.select("transaction_id").distinct().count()


def test_cleaning_is_idempotent(spark):
    clean = clean_reports(load(spark, ROOT, "daily_units")).drop("price")
    assert_same_rows(clean_reports(clean), clean_reports(load(spark, ROOT, "daily_units")).toPandas())


def test_monthly_totals_add_up(spark):
    months = sales.monthly_transaction_totals(spark, ROOT).agg(F.sum("units")).first()[0]
    table = load(spark, ROOT, "transactions").where(F.col("ts").isNotNull()).agg(F.sum("quantity")).first()[0]
    assert months == table
    profit = order_lines.monthly_profit_quantity(spark, ROOT).agg(F.sum("total_quantity")).first()[0]
    lines = load(spark, ROOT, "order_lines").where(F.col("order_date").isNotNull()).agg(F.sum("quantity")).first()[0]
    assert profit == lines


def test_joins_to_unique_dimensions_keep_row_count(spark):
    assert quality.product_price_lookup(spark, ROOT).count() == load(spark, ROOT, "transactions").count()
    assert order_lines.district_geo_lookup(spark, ROOT).count() == load(spark, ROOT, "order_lines").count()
    totals = sales.region_category_totals(spark, ROOT).agg(F.sum("transactions")).first()[0]
    assert totals == load(spark, ROOT, "transactions").count()


def test_units_per_label_add_up(spark):
    total = daily_units.units_per_label(spark, ROOT).agg(F.sum("total_units")).first()[0]
    clean = clean_reports(load(spark, ROOT, "daily_units")).agg(F.sum("units")).first()[0]
    assert abs(total - clean) < 1e-6


def test_generators_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    first = synthetic.synthetic_order_lines(spark, root, rows=2000).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        assert_same_rows(synthetic.synthetic_order_lines(spark, root, rows=2000), first)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_python_udfs_and_columns_pruned(spark):
    jobs = [sales.region_category_totals, sales.top_products_revenue, quality.repeated_transaction_ids,
            daily_units.best_worst_label, order_lines.regional_report, synthetic.synthetic_orders]
    for job in jobs:
        plan = job(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = sales.supplier_revenue(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:bigint,quantity:tinyint,amount:float>" in plan


def test_shuffle_join_path_gives_the_same_results(spark):
    jobs = [sales.region_category_totals, sales.supplier_revenue, quality.product_price_lookup,
            order_lines.regional_report, quality.orphan_fact_keys]
    expected = {job.__name__: job(spark, ROOT).toPandas() for job in jobs}
    spark.conf.set("salesflow.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        for job in jobs:
            df = job(spark, ROOT)
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan
            assert_same_rows(df, expected[job.__name__])
    finally:
        spark.conf.unset("salesflow.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_broadcast_hint_needs_a_small_dimension(spark):
    from salesflow.operators.joins import broadcast_if_small

    dim = spark.range(5)
    assert broadcast_if_small(dim, max_rows=4) is dim
    assert broadcast_if_small(dim, max_rows=5) is not dim


def test_broadcast_hint_needs_few_bytes(spark, monkeypatch):
    from salesflow.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1000)
    wide = spark.range(5).selectExpr("id", "repeat('x', 300) AS name")
    assert joins.broadcast_if_small(wide) is wide
    assert joins.broadcast_if_small(wide.select("id")) is not wide


def test_top_products_never_shuffle_the_catalogue(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales.top_products_revenue(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_hot_region_is_split_when_the_join_shuffles(spark):
    from salesflow.plans.star import processed_sales

    settings = {
        "salesflow.broadcast.maxRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        root = data_dir("sf0.01")
        sales = load(spark, root, "transactions")
        df = processed_sales(sales, load(spark, root, "products"), load(spark, root, "regions"))
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
        assert len(rows) == sales.count()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_jobs_accept_empty_tables(spark, tmp_path):
    from salesflow.plans import exports, orders, profiling, star
    from salesflow.streaming import latest_snapshot
    from tests.support import TABLES

    empty = str(tmp_path / "empty")
    for table in TABLES:
        load(spark, data_dir("sf0.001"), table).limit(0).write.parquet(f"{empty}/{table}.parquet")
    jobs = [
        sales.region_category_totals, sales.monthly_transaction_totals, sales.top_products_revenue,
        sales.region_revenue_share, sales.repeat_buyer_rate, quality.repeated_transaction_ids,
        quality.late_sales_by_file, quality.orphan_fact_keys, profiling.category_dictionary,
        profiling.column_footprint, daily_units.best_worst_label, daily_units.late_daily_reports,
        daily_units.describe_daily_units, order_lines.regional_report, order_lines.subcategory_ranking,
        orders.order_enrichment, star.category_revenue, exports.products_json_array_export,
    ]
    for job in jobs:
        job(spark, empty).collect()
    folder = str(tmp_path / "facts")
    exports.write_fact_folder(spark, empty, folder)
    report = str(tmp_path / "report")
    assert star.run_star_etl(spark, folder, str(tmp_path / "processed"), report=report)["processed"].count() == 0
    assert spark.read.parquet(report).count() == 0
    assert latest_snapshot(spark, str(tmp_path / "no-snapshots")).count() == 0
    assert [tuple(r) for r in daily_units.best_worst_label(spark, empty).collect()] == [(None, None, None, None)]


def test_encoded_tables_decode_back_to_the_source(spark):
    from salesflow.plans import profiling

    codes = profiling.category_dictionary(spark, ROOT)
    encoded = profiling.encoded_tables(spark, ROOT)
    for table, column in profiling.CODED_COLUMNS:
        label = f"{table}.{column}"
        key = "product_id" if table == "products" else "customer_id"
        mapping = codes.where(F.col("column_name") == label).select(F.col("code").alias("_c"), F.col("value").alias("_v"))
        decoded = encoded[table].join(mapping, F.col(column) == F.col("_c"), "left").select(key, F.col("_v").alias(column))
        assert_same_rows(decoded, load(spark, ROOT, table).select(key, column).toPandas())
        assert encoded[table].schema[column].dataType.simpleString() == "int"
