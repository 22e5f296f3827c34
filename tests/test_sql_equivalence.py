"""Each table-reading job equals its equivalent SQL (run in DuckDB) on the
sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from salesflow.plans import (
    catalogue,
    customers,
    daily_units,
    exports,
    forecast,
    order_lines,
    orders,
    profiling,
    purchases,
    quality,
    revisions,
    sales,
    star,
    trusted,
)
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (sales, "region_category_totals"),
    (sales, "monthly_region_revenue"),
    (sales, "monthly_transaction_totals"),
    (sales, "supplier_revenue"),
    (sales, "loyalty_tier_revenue"),
    (sales, "product_totals"),
    (sales, "customer_totals"),
    (sales, "top_products_revenue"),
    (sales, "region_revenue_share"),
    (sales, "monthly_category_revenue"),
    (sales, "customer_recency"),
    (sales, "repeat_buyer_rate"),
    (quality, "late_sales_by_file"),
    (quality, "repeated_transaction_ids"),
    (quality, "orphan_fact_keys"),
    (quality, "amount_mismatch_check"),
    (quality, "product_price_lookup"),
    (quality, "transactions_latest_by_id"),
    (profiling, "narrow_integer_columns"),
    (profiling, "category_dictionary"),
    (profiling, "table_row_counts"),
    (profiling, "completeness_profile"),
    (profiling, "column_footprint"),
    (daily_units, "mask_first_units"),
    (daily_units, "impute_units_mean"),
    (daily_units, "dedup_daily_reports"),
    (daily_units, "label_price_lookup"),
    (daily_units, "daily_units_clean"),
    (daily_units, "units_per_label"),
    (daily_units, "best_worst_label"),
    (daily_units, "daily_mean_units"),
    (daily_units, "describe_daily_units"),
    (daily_units, "late_daily_reports"),
    (order_lines, "monthly_profit_quantity"),
    (order_lines, "subcategory_ranking"),
    (order_lines, "earliest_orders"),
    (order_lines, "subcategory_category_lookup"),
    (order_lines, "district_geo_lookup"),
    (order_lines, "ship_delay_by_subcategory"),
    (order_lines, "regional_report"),
    (orders, "order_enrichment"),
    (orders, "zone_segment_order_value"),
    (star, "category_revenue"),
    (star, "region_year_revenue"),
    (exports, "transactions_jsonl_export"),
    (exports, "products_csv_round_trip"),
    (exports, "products_json_array_export"),
    (exports, "customers_csv_export"),
    (exports, "transactions_parquet_batches"),
    (trusted, "trusted_sales_load"),
    (catalogue, "catalogue_repair"),
    (catalogue, "supplier_price_drift"),
    (customers, "products_bought_together"),
    (customers, "signup_cohort_retention"),
    (forecast, "revenue_anomalies"),
    (catalogue, "product_abc_classes"),
    (purchases, "refund_matching"),
    (revisions, "monthly_revenue_revisions"),
]
ORDERED = {"subcategory_ranking", "category_revenue", "region_year_revenue", "top_products_revenue"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_its_sql(spark, module, name, dataset):
    root = data_dir(dataset)
    got = getattr(module, name)(spark, root)
    expected = duck(getattr(module, name.upper() + "_SQL"), root)
    assert_same_rows(got, expected, ordered=name in ORDERED)


def test_ordered_outputs_keep_their_order(spark):
    root = data_dir("sf0.01")
    got = order_lines.earliest_orders(spark, root).toPandas()
    dates = list(got.order_date)
    assert dates == sorted(dates)
    enriched = orders.order_enrichment(spark, root).select("ts").toPandas().ts.tolist()
    present = [d for d in enriched if d is not None and d == d]
    assert present == sorted(present)
