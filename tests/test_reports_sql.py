"""Reports, sales and customer analytics against their DuckDB reference SQL."""

import os

import pytest

from shoplake.operators import reports, sales
from tests.oracle import check_against_sql

CASES = [
    ("customer_listing", reports.customer_listing_job, reports.CUSTOMER_LISTING_SQL, True),
    ("product_catalog_report", reports.product_catalog_report_job, reports.PRODUCT_CATALOG_REPORT_SQL, False),
    ("customer_purchase_history", reports.customer_purchase_history_job, reports.CUSTOMER_PURCHASE_HISTORY_SQL, True),
    ("customer_spend_summary", reports.customer_spend_summary_job, reports.CUSTOMER_SPEND_SUMMARY_SQL, False),
    ("category_list", reports.category_list_job, reports.CATEGORY_LIST_SQL, True),
    ("cards_per_customer", reports.cards_per_customer_job, reports.CARDS_PER_CUSTOMER_SQL, False),
    ("category_stock_summary", reports.category_stock_summary_job, reports.CATEGORY_STOCK_SUMMARY_SQL, False),
    ("order_line_summary", reports.order_line_summary_job, reports.ORDER_LINE_SUMMARY_SQL, True),
    ("table_row_counts", reports.table_row_counts_job, reports.TABLE_ROW_COUNTS_SQL, False),
    ("unsold_products", reports.unsold_products_job, reports.UNSOLD_PRODUCTS_SQL, False),
    ("customers_without_purchases", reports.customers_without_purchases_job, reports.CUSTOMERS_WITHOUT_PURCHASES_SQL, False),
    ("expiring_cards", reports.expiring_cards_job, reports.EXPIRING_CARDS_SQL, False),
    ("staff_payroll_by_role", reports.staff_payroll_by_role_job, reports.STAFF_PAYROLL_BY_ROLE_SQL, False),
    ("sales_overview", sales.sales_overview_job, sales.SALES_OVERVIEW_SQL, False),
    ("top_selling_products", sales.top_selling_products_job, sales.TOP_SELLING_PRODUCTS_SQL, True),
    ("daily_sales_totals", sales.daily_sales_totals_job, sales.DAILY_SALES_TOTALS_SQL, False),
    ("monthly_revenue_by_category", sales.monthly_revenue_by_category_job, sales.MONTHLY_REVENUE_BY_CATEGORY_SQL, False),
    ("category_revenue_share", sales.category_revenue_share_job, sales.CATEGORY_REVENUE_SHARE_SQL, False),
    ("sales_by_state", sales.sales_by_state_job, sales.SALES_BY_STATE_SQL, False),
    ("order_status_breakdown", sales.order_status_breakdown_job, sales.ORDER_STATUS_BREAKDOWN_SQL, False),
    ("top_customers_by_spend", sales.top_customers_by_spend_job, sales.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    ("product_sales_rank_by_category", sales.product_sales_rank_by_category_job, sales.PRODUCT_SALES_RANK_BY_CATEGORY_SQL, False),
    ("basket_size_distribution", sales.basket_size_distribution_job, sales.BASKET_SIZE_DISTRIBUTION_SQL, False),
    ("product_price_drift", sales.product_price_drift_job, sales.PRODUCT_PRICE_DRIFT_SQL, False),
    ("payment_method_mix", sales.payment_method_mix_job, sales.PAYMENT_METHOD_MIX_SQL, False),
    ("monthly_status_mix", sales.monthly_status_mix_job, sales.MONTHLY_STATUS_MIX_SQL, False),
    ("product_return_rate", sales.product_return_rate_job, sales.PRODUCT_RETURN_RATE_SQL, False),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, dataset, name, job, sql, ordered):
    root = os.path.join(data_dir, dataset)
    check_against_sql(job(spark, root), root, sql, ordered=ordered)
