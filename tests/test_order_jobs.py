"""Cubes, stored summaries, sequences, layouts, versions and streams of orders, on made-up rows."""

import os
from collections import defaultdict

import pytest

from shoplake.operators import cube, linkage, sequences
from shoplake.plans import lookup, order_store, versions
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir
from tests.helpers import money, table, ts
from tests.oracle import check_against_sql


def order(i, customer, date, total="1.00", card=1, status="completed"):
    return (i, customer, card, date and ts(date), money(total), status)


def line(i, purchase, product, subtotal="1.00", quantity=1):
    return (i, purchase, product, quantity, money("1.00"), money(subtotal))


def customer(i, state):
    return (i, "A", "B", f"c{i}@example.test", None, None, None, state, None, None)


def product(i, category):
    return (i, "P", None, money("1.00"), 1, category, None)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    check_against_sql(cube.sales_cube_job(spark, root), root, cube.SALES_CUBE_SQL)
    check_against_sql(order_store.order_line_store_job(spark, root), root, order_store.ORDER_LINE_STORE_SQL)


def test_cube_subtotals_and_missing_values(spark):
    purchases = [order(1, 1, "2024-01-05"), order(2, 1, None), order(3, 2, "2024-01-31"), order(4, 9, "2024-02-01")]
    lines = [line(1, 1, 1, "2.00"), line(1, 1, 1, "2.00"), line(2, 1, 2, "3.00"), line(3, 2, 3, "5.00")]
    lines += [line(4, 3, 1, "7.00"), line(5, 4, 99, "11.00"), line(6, 77, 1, "13.00")]
    found = cube.sales_cube(
        table(spark, "shop_purchase", purchases), table(spark, "shop_purchase_item", lines),
        table(spark, "shop_customer", [customer(1, " ny"), customer(2, " ")]),
        table(spark, "shop_product", [product(1, "Café"), product(2, "CAFE"), product(3, None)]),
    )
    rows = {tuple(r)[:6]: (int(r["revenue"]), r["orders"], r["buyers"]) for r in found.collect()}
    assert rows[False, False, False, None, None, None] == (28, 4, 3)
    assert rows[False, True, False, None, "NY", None] == (10, 2, 1)
    assert rows[False, True, False, None, "UNKNOWN", None] == (18, 2, 2)
    assert rows[False, False, True, None, None, "CAFE"] == (12, 2, 2)
    assert rows[False, False, True, None, None, None] == (16, 2, 2)  # no category, unlike the total
    assert rows[True, False, False, None, None, None] == (5, 1, 1)  # no date
    totals = defaultdict(int)
    for key, (revenue, _, _) in rows.items():
        totals[key[:3]] += revenue
    assert len(totals) == 8 and set(totals.values()) == {28}


def test_cube_counts_without_shuffling_every_subset(spark, data_dir):
    plan = cube.sales_cube_job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") == 1  # that of the summed revenue


def test_cube_counts_repeated_orders_and_customers_once(spark):
    """An order stored under two months and a customer stored under two states (made-up rows)."""
    purchases = [order(1, 1, "2024-01-05"), order(1, 1, "2024-02-05"), order(2, 2, None), order(2, 2, None), order(3, None, None)]
    lines = [line(1, 1, 1), line(2, 1, 2), line(3, 2, 1), line(4, 3, 1)]
    found = cube.sales_cube(
        table(spark, "shop_purchase", purchases), table(spark, "shop_purchase_item", lines),
        table(spark, "shop_customer", [customer(1, "NY"), customer(1, "CA"), customer(2, "NY")]),
        table(spark, "shop_product", [product(1, "A"), product(2, "B")]),
    )
    rows = {tuple(r)[:6]: (r["orders"], r["buyers"]) for r in found.collect()}
    assert rows[False, False, False, None, None, None] == (3, 2)
    assert rows[True, False, False, None, None, None] == (2, 1)
    assert [rows[False, True, False, None, x, None] for x in ("NY", "CA", "UNKNOWN")] == [(2, 2), (1, 1), (1, 0)]
    assert [rows[False, False, True, None, None, x] for x in "AB"] == [(3, 2), (1, 1)]


def test_stored_orders_are_joined_without_a_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("shop_purchase", "shop_purchase_item")]
    stored = order_store.write_order_store(*tables, fresh_dir(spark, "orders"), buckets=5)
    for before, after in zip(tables, stored):
        assert after.exceptAll(before).isEmpty() and before.count() == after.count()
    plan = order_store.order_line_totals(*stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_sequences_equal_a_direct_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    purchases = spark.read.parquet(f"{root}/shop_purchase.parquet").collect()
    items = defaultdict(set)
    for r in spark.read.parquet(f"{root}/shop_purchase_item.parquet").collect():
        items[r["purchase_id"]].add(r["product_id"])
    history = defaultdict(list)
    for r in sorted((r for r in purchases if r["purchase_date"]), key=lambda r: (r["purchase_date"], r["purchase_id"])):
        if items[r["purchase_id"]]:
            history[r["customer_id"]].append(items[r["purchase_id"]])
    least = max(3, -(-len(history) // 200))
    followers = defaultdict(set)
    for buyer, baskets in history.items():
        for i in range(len(baskets) - 1):
            for first in baskets[i]:
                for second in baskets[i + 1]:
                    followers[first, second].add(buyer)
                    for third in baskets[i + 2] if i + 2 < len(baskets) else ():
                        followers[first, second, third].add(buyer)
    expected = {products: len(who) for products, who in followers.items() if len(who) >= least}
    found = {tuple(r["products"]): r["customers"] for r in sequences.next_order_sequences_job(spark, root).collect()}
    assert expected and {k: n for k, n in found.items() if len(k) < 4} == expected


def test_files_cover_few_customers_and_dates(spark, data_dir):
    purchase = spark.read.parquet(os.path.join(data_dir, "sf0.01", "shop_purchase.parquet"))
    folder = fresh_dir(spark, "lookup")
    files = lookup.write_for_lookup(purchase, folder).collect()
    stored = spark.read.schema(purchase.schema).parquet(folder)
    assert stored.exceptAll(purchase).isEmpty() and sum(f["rows"] for f in files) == purchase.count()
    rows = [r for r in purchase.limit(2000).collect() if r["purchase_date"]]
    for value, first, last in (
        ("customer_id", "first_customer", "last_customer"), ("purchase_date", "first_date", "last_date")
    ):
        covering = sum(f[first] <= r[value] <= f[last] for f in files for r in rows)
        assert covering <= 0.4 * len(files) * len(rows)
    few = table(spark, "shop_purchase", [order(1, 1, "2024-01-01"), order(2, 1, None)])
    assert [f["rows"] for f in lookup.write_for_lookup(few, fresh_dir(spark, "lookup")).collect()] == [1, 1]
    assert lookup.write_for_lookup(few.limit(0), fresh_dir(spark, "lookup")).count() == 0


def test_a_difference_turns_the_old_version_into_the_new(spark):
    old = [order(1, 1, None), order(2, 1, "2024-01-01"), order(3, 1, None, status=None), order(4, 5, None)]
    new = [order(1, 1, None), order(2, 1, "2024-01-01", "2.00", status="Completed"), order(4, 5, "2024-01-01"), order(5, 1, None)]
    old, new = (table(spark, "shop_purchase", rows) for rows in (old, new))
    diff = versions.table_diff(old, new, "purchase_id")
    assert {r["purchase_id"]: (r["change"], r["changed_columns"]) for r in diff.collect()} == {
        2: ("changed", ["total_amount", "status"]), 3: ("removed", None), 4: ("changed", ["purchase_date"]), 5: ("added", None)
    }
    assert sorted(versions.apply_diff(old, diff, "purchase_id").collect()) == sorted(new.collect())
    back = {r["purchase_id"]: r["change"] for r in versions.table_diff(new, old, "purchase_id").collect()}
    assert back == {2: "changed", 3: "added", 4: "changed", 5: "removed"}
    assert versions.table_diff(old, old, "purchase_id").isEmpty()


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_misspelt_people_are_found(spark):
    # Made-up people; the second list has their names and addresses with mistakes.
    people = "first_name string, last_name string, address string, city string, state string, zip_code string"
    stored = [(1, "Ana", "Oldmere", "38 Main St", None, "NY", "1"), (2, "Ana", "Oldmere", "39 Main St", None, "NY", "1")]
    stored += [(3, "Zoë", "Li", "5 Rue des Fleurs", "X", None, None), (4, "ZOË ", "li", " 5 rue des fleurs", "X", None, None)]
    stored += [(5, "Bo", None, "1 Mill Ln", None, None, None), (6, "Cy", "Ash", None, None, None, None)]
    second = [(-1, "Anna", "Oldmere", "38 Mian St", None, "ny", None), (-2, "Ana", "Oldmre", "39 Main S", "Y", "NY", "2")]
    second += [(-3, "Zoe", "Li", "5 Rue des Fleur", "X", None, None), (-4, "Ana", "Oldmere", "40 Main St", None, "NY", "1")]
    second += [(-5, "Bo", None, "1 Mill Ln", None, None, None), (-6, "Someone", "Else", "38 Main St", None, "NY", "1")]
    lists = spark.createDataFrame(stored, f"customer_id long, {people}"), spark.createDataFrame(second, f"second_id long, {people}")
    assert sorted(map(tuple, linkage.probable_same_customers(*lists).collect())) == [(-3, 3), (-2, 2), (-1, 1)]
    assert linkage.probable_same_customers(lists[0].limit(0), lists[1]).count() == 0
