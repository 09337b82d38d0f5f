"""Physical-plan checks: filters reach the scans, columns are pruned, top-k avoids a full
sort, and batch reports never evaluate Python."""

import os

import pytest

from shoplake.operators import customers, integrity, inventory, reports, sales
from shoplake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_customer_filter_reaches_both_scans(spark, root):
    df = reports.customer_purchase_history(
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_card"),
        customer_id=7,
    )
    plan = _plan(df)
    assert plan.count("EqualTo(customer_id,7)") >= 2


def test_top_k_without_full_sort(spark, root):
    plan = _plan(sales.top_selling_products_job(spark, root))
    assert "TakeOrderedAndProject" in plan


def test_date_window_pushed_and_columns_pruned(spark, root):
    plan = _plan(inventory.low_stock_reorder_list_job(spark, root))
    assert "GreaterThan(purchase_date" in plan
    listing = _plan(reports.customer_listing_job(spark, root))
    assert "address" not in listing and "zip_code" not in listing


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_listing_job,
        reports.category_list_job,
        sales.sales_overview_job,
        sales.monthly_revenue_by_category_job,
        sales.product_sales_rank_by_category_job,
        customers.rfm_scores_job,
        customers.running_customer_spend_job,
        integrity.orphan_reference_check_job,
        inventory.stock_change_log_job,
    ],
)
def test_no_python_in_batch_plans(spark, root, job):
    plan = _plan(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
