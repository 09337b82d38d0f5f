"""Jobs over order lines deal large tables to more tasks, so that none has to hold more rows than on small tables."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators import baskets, cube, integrity, warehouse
from shoplake.plans import batches, store
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir
from shoplake.sources import tables
from tests.helpers import money, table, ts

ORDERS = 30


@pytest.fixture
def shop(spark, monkeypatch):
    """Orders of two lines each, the first line twice (made-up rows), with room for two rows in a task."""
    monkeypatch.setattr(tables, "TASK_ROWS", 2)
    one, day = money("1.00"), ts("2024-01-01")
    lines = [(2 * i + j, i, 1 + j, 1, one, one) for i in range(ORDERS) for j in (0, 0, 1)]
    return {
        "shop_purchase": table(spark, "shop_purchase", [(i, i, 1, day, money("3.00"), "completed") for i in range(ORDERS)]),
        "shop_purchase_item": table(spark, "shop_purchase_item", lines),
        "line_dispatches": table(spark, "line_dispatches", [(i, i, 1, day, ts("2024-01-03")) for i in range(2 * ORDERS)]),
        "stock_receipts": table(spark, "stock_receipts", [(1, 1, 40, ts("2024-02-01"))]),
        "shop_product": table(spark, "shop_product", [(i, "P", None, one, 5, "C", None) for i in (1, 2)]),
    }


def parts(df, key):
    """Whether the plan deals rows by ``key`` to one task for every two lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(f"hashpartitioning({key}#" in x and f", {3 * ORDERS // 2 + 1})" in x for x in plan.splitlines())


def test_order_totals(shop):
    found = integrity.order_total_reconciliation(shop["shop_purchase"], shop["shop_purchase_item"])
    assert parts(found, "purchase_item_id") and parts(found, "purchase_id")
    assert {(r["lines_total"], r["line_count"]) for r in found.collect()} == {(money("2.00"), 2)}
    assert found.count() == ORDERS


def test_deliveries(shop):
    found = warehouse.order_deliveries(shop["shop_purchase"], shop["shop_purchase_item"], shop["line_dispatches"])
    assert parts(found, "purchase_item_id") and parts(found, "purchase_id")
    assert [r["days"] for r in found.collect()] == [2.0] * ORDERS


def test_stock_history(shop):
    names = ("shop_product", "shop_purchase_item", "line_dispatches", "stock_receipts")
    assert parts(warehouse.daily_movements(*[shop[x] for x in names[1:]]), "purchase_item_id")
    found = {(r["product_id"], str(r["month"])): r for r in warehouse.stock_history(*[shop[x] for x in names]).collect()}
    assert len(found) == 4
    assert [found[1, x]["closing_stock"] for x in ("2024-01-01", "2024-02-01")] == [-35, 5]
    assert found[2, "2024-01-01"]["dispatched"] == ORDERS


def test_product_pairs(shop):
    found = baskets.product_pair_counts(shop["shop_purchase_item"])
    assert parts(found, "purchase_id")
    assert [tuple(r) for r in found.collect()] == [(1, 2, ORDERS, ORDERS, ORDERS)]


def test_cube_counts(spark, shop):
    """Rows are told apart for two subsets when orders are counted, and for eight when buyers are."""
    names = ("shop_purchase", "shop_purchase_item", "shop_customer", "shop_product")
    found = cube.sales_cube(*[(shop | {"shop_customer": table(spark, "shop_customer", [])})[x] for x in names])
    plan = found._jdf.queryExecution().executedPlan().toString()
    for key, subsets in (("purchase_id", 2), ("customer_id", 8)):
        assert any(f"hashpartitioning({key}#" in x and f", {subsets * 3 * ORDERS // 2 + 1})" in x for x in plan.splitlines())
    assert {(r["orders"], r["buyers"]) for r in found.collect()} == {(ORDERS, ORDERS)}


def test_duplicate_keys(spark, shop):
    others = {name: table(spark, name, []) for name in ("shop_customer", "shop_card", "shop_staff")}
    found = integrity.duplicate_key_check(others | shop)
    assert parts(found, "row_id")
    assert {tuple(r) for r in found.collect()} == {("shop_purchase_item", "primary_key", 2 * i) for i in range(ORDERS)}


def test_few_refused_rows_are_found_without_sorting_all(shop):
    """An order line of an unknown product, in a store load and in a batch of new lines."""
    lines = shop["shop_purchase_item"].filter("purchase_item_id < 4").distinct()
    parents = {"shop_purchase": shop["shop_purchase"], "shop_product": shop["shop_product"].filter("product_id = 1")}
    assessed = store.assess_rows("shop_purchase_item", lines, parents)
    broken = batches.broken_rules("shop_purchase_item", lines.withColumn("batch", lines["purchase_id"]), lines, parents)
    for found in (assessed, broken):
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["purchase_item_id"] for r in assessed.filter("rule = 'reference:product_id'").collect()} == {1, 3}
    assert {tuple(r) for r in broken.collect()} == {(0, "reference:product_id"), (1, "reference:product_id")}


def test_new_rows_are_checked_in_one_scan(spark, shop):
    """Order lines with a missing, an unknown and a repeated unknown reference (made-up rows)."""
    one = money("1.00")
    lines = [(1, 1, 1, 1, one, one), (2, None, 9, 1, one, one), (3, 99, 9, 1, one, one), (3, 99, 9, 1, one, one)]
    path = tables.write_new(table(spark, "shop_purchase_item", lines), fresh_dir(spark, "lines"))
    rows = spark.read.schema(SCHEMAS["shop_purchase_item"]).parquet(path).withColumn("batch", F.col("purchase_item_id"))
    broken = batches.broken_rules("shop_purchase_item", rows, rows, shop)
    assert broken._jdf.queryExecution().executedPlan().toString().count("FileScan parquet [purchase_item_id#") == 1
    assert sorted(map(tuple, broken.collect())) == [
        (2, "not_null:purchase_id"), (2, "reference:product_id"), (3, "reference:product_id"), (3, "reference:purchase_id"),
    ]
