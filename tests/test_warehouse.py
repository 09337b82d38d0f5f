"""Delivery times, past stock, reservations and erased customers, on made-up rows."""

import datetime as dt
import os

import pytest

from shoplake.operators import warehouse
from shoplake.plans import erasure
from shoplake.session import fresh_dir, table_path
from shoplake.sources.tables import SchemaMismatch, read_table, scan_table
from tests.helpers import money, table, ts
from tests.oracle import check_against_sql


def order(i, customer, date):
    return (i, customer, 1, date and ts(date), money("1.00"), "completed")


def line(i, purchase, product=1, quantity=1):
    return (i, purchase, product, quantity, money("1.00"), money("1.00"))


def dispatch(i, line_id, quantity, sent, delivered=None):
    return (i, line_id, quantity, ts(sent), delivered and ts(delivered))


def person(i, state=None, registered="2020-01-01"):
    name = ("Ann", "Example", f"ann{i}@example.test", "555", "1 Road", "Town")
    return (i, *name, state, "12345", registered and ts(registered))


def product(i, stock):
    return (i, "P", None, money("1.00"), stock, "C", None)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    check_against_sql(warehouse.delivery_time_report_job(spark, root), root, warehouse.DELIVERY_TIME_REPORT_SQL)
    check_against_sql(warehouse.stock_history_job(spark, root), root, warehouse.STOCK_HISTORY_SQL)
    check_against_sql(erasure.customer_data_erasure_job(spark, root), root, erasure.CUSTOMER_DATA_ERASURE_SQL)


def test_delivery_times(spark):
    purchases = [order(i, 1, "2024-01-01") for i in range(1, 6)] + [order(6, 9, None), order(7, 9, "2024-01-31")]
    lines = [line(i, i) for i in range(1, 8)] + [line(1, 1), line(10, 1)]
    sent = [dispatch(i, i, 1, "2024-01-01", f"2024-01-0{i + 1}") for i in (1, 2, 3, 4)]
    sent += [dispatch(10, 10, 1, "2024-01-01", "2024-01-06 12:00"), dispatch(11, 5, 1, "2024-01-01"), dispatch(12, 99, 1, "2024-01-01")]
    found = warehouse.delivery_time_report(
        table(spark, "shop_purchase", purchases), table(spark, "shop_purchase_item", lines),
        table(spark, "shop_customer", [person(1, " ny ")]), table(spark, "line_dispatches", sent),
    )
    month = dt.date(2024, 1, 1)
    # Orders 1 to 4 took 5.5, 2, 3 and 4 days; a parcel of order 5 is still on its way; order 7 was never sent.
    assert {tuple(r) for r in found.collect()} == {(month, "NY", 5, 4, 3.5, 5.5), (month, "UNKNOWN", 1, 0, None, None)}


def test_past_stock(spark):
    receipts = [(1, 1, 5, ts("2024-01-30 10:00")), (2, 1, -1, ts("2024-03-02")), (3, 77, 9, ts("2019-01-01"))]
    sent = [dispatch(1, 1, 5, "2024-02-10 23:59"), dispatch(2, 55, 3, "2025-01-01")]
    found = warehouse.stock_history(
        table(spark, "shop_product", [product(1, 0), product(2, 4)]), table(spark, "shop_purchase_item", [line(1, 1), line(1, 1)]),
        table(spark, "line_dispatches", sent), table(spark, "stock_receipts", receipts),
    )
    rows = {(r["product_id"], r["month"].month): tuple(r)[2:] for r in found.collect()}
    # From 1 unit before, to 6 on 30 January, 1 on 10 February and none from 2 March on.
    assert rows == {
        (1, 1): (5, 0, 6, 0), (1, 2): (0, 5, 1, 0), (1, 3): (-1, 0, 0, 30),
        (2, 1): (0, 0, 4, 0), (2, 2): (0, 0, 4, 0), (2, 3): (0, 0, 4, 0),
    }
    empty = [table(spark, n, []) for n in ("shop_purchase_item", "line_dispatches", "stock_receipts")]
    assert warehouse.stock_history(table(spark, "shop_product", [product(1, 0)]), *empty).count() == 0


def test_erasure_keeps_recent_and_undated_customers_and_can_run_again(spark):
    root = fresh_dir(spark, "people")
    people = [person(1), person(2), person(3), person(4, registered=None), person(5, registered="2024-01-01")]
    # The card numbers are made up for this test.
    cards = [(i, i, number, "Ann Example", 1, 2030, "Visa") for i, number in ((1, "4000123412341234"), (2, "4000"), (3, "123"))]
    purchases = [order(1, 1, "2021-01-01"), order(2, 2, "2021-01-01"), order(3, 2, None)]
    for name, rows in (("shop_customer", people), ("shop_card", cards), ("shop_purchase", purchases)):
        table(spark, name, rows).write.parquet(table_path(root, name))
    out = f"{root}/out"
    found = {r["customer_id"]: r for r in erasure.customer_data_erasure_job(spark, root, ts("2023-01-01"), out).collect()}
    assert {i for i, r in found.items() if r["erased"]} == {1, 3}
    assert (found[1]["email"], found[1]["phone"], found[1]["cards_masked"]) == ("erased-1@invalid", None, 1)
    assert found[2]["email"] == "ann2@example.test" and found[2]["cards_masked"] == 0
    numbers = {r["card_id"]: r["card_number"] for r in read_table(spark, out, "shop_card").collect()}
    assert numbers == {1: "****1234", 2: "4000", 3: "****123"}
    table(spark, "shop_purchase", purchases).write.parquet(table_path(out, "shop_purchase"))
    again = erasure.customer_data_erasure_job(spark, out, ts("2023-01-01"))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.values()}


def test_scan_names_the_one_file_with_a_wrong_type(spark):
    root = fresh_dir(spark, "scan")
    path = table_path(root, "stock_deltas")
    good = table(spark, "stock_deltas", [(i, i, 1) for i in range(20)])
    good.repartition(5).write.parquet(path)
    assert scan_table(spark, root, "stock_deltas").count() == 20
    before = set(good.sparkSession.read.parquet(path).inputFiles())
    good.withColumn("quantity", good["quantity"].cast("string")).coalesce(1).write.mode("append").parquet(path)
    (wrong,) = set(read_table(spark, root, "stock_deltas").inputFiles()) - before
    with pytest.raises(SchemaMismatch) as error:
        scan_table(spark, root, "stock_deltas")
    assert wrong in str(error.value) and "quantity is string" in str(error.value)
