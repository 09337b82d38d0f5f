"""Streaming jobs over made-up files that arrive in two deliveries with a restart between
them: results must equal one pass over all rows, with nothing lost or repeated."""

import datetime as dt

from shoplake.operators import sales
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir
from shoplake.streaming import jobs
from tests.helpers import money, table, ts


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def _dirs(spark, label):
    base = fresh_dir(spark, label)
    return f"{base}/source", f"{base}/out", f"{base}/checkpoint"


def test_first_arrivals_across_restarts(spark):
    src, out, ck = _dirs(spark, "lines")

    def line(i, q):
        return (i, 1, 10, q, money("1.00"), money(f"{q}.00"))

    _arrive(spark, src, "shop_purchase_item", [line(1, 1), line(2, 2), line(1, 1)])
    first = jobs.first_arrivals(jobs.arriving(spark, src, "shop_purchase_item"), "purchase_item_id", f"{out}/t", ck)
    assert sorted(r["purchase_item_id"] for r in first.collect()) == [1, 2]
    _arrive(spark, src, "shop_purchase_item", [line(2, 2), line(3, 3)])
    again = jobs.first_arrivals(jobs.arriving(spark, src, "shop_purchase_item"), "purchase_item_id", f"{out}/t", ck)
    assert sorted(r["purchase_item_id"] for r in again.collect()) == [1, 2, 3]


def test_stock_decrement_is_sequential_and_restartable(spark):
    src, out, ck = _dirs(spark, "deltas")
    product = table(
        spark,
        "shop_product",
        [(1, "A", None, money("1.00"), 5, None, None), (2, "B", None, money("1.00"), 0, None, None)],
    )
    _arrive(spark, src, "stock_deltas", [(1, 1, 3), (2, 1, 3), (3, 2, 1)])
    jobs.streaming_stock_decrement(jobs.arriving(spark, src, "stock_deltas", 1), product, out, ck)
    _arrive(spark, src, "stock_deltas", [(4, 1, 2), (5, 9, 4), (6, 1, 1)])
    res = jobs.streaming_stock_decrement(jobs.arriving(spark, src, "stock_deltas", 1), product, out, ck)
    got = {r["product_id"]: tuple(r)[1:] for r in res.collect()}
    # Product 1: 5 -3 = 2, refuse 3, -2 = 0, refuse 1.
    assert got[1] == (5, 0, 5, 4, 2)
    assert got[2] == (0, 0, 0, 1, 1)
    assert got[9] == (None, None, 0, 4, 1)
    refused = {r["src_row"]: r["reason"] for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {2: "insufficient_stock", 3: "insufficient_stock", 5: "unknown_product", 6: "insufficient_stock"}


def test_registration_claims_hold_across_batches(spark):
    src, out, ck = _dirs(spark, "signups")
    stored = table(spark, "shop_customer", [(10, "A", "B", "taken@example.test", None, None, None, None, None, None)])
    as_of = dt.datetime(2026, 1, 1)
    _arrive(spark, src, "customer_signups", [(1, "C", "D", "new@example.test", "", "", "", "", ""),
                                             (2, "E", "F", "TAKEN@example.test", "", "", "", "", "")])
    jobs.streaming_customer_registration(jobs.arriving(spark, src, "customer_signups", 1), stored, as_of, out, ck)
    _arrive(spark, src, "customer_signups", [(3, "G", "H", " New@Example.test ", "", "", "", "", ""),
                                             (4, "I", "J", "other@example.test", "", "", "", "", "")])
    res = jobs.streaming_customer_registration(jobs.arriving(spark, src, "customer_signups", 1), stored, as_of, out, ck)
    got = {r["src_row"]: (r["customer_id"], r["reason"]) for r in res.collect()}
    assert got == {1: (11, None), 2: (None, "duplicate_email"), 3: (None, "duplicate_email"), 4: (14, None)}
    added = spark.read.parquet(f"{out}/shop_customer.parquet")
    assert sorted(r["customer_id"] for r in added.collect()) == [10, 11, 14]


def test_purchase_validation_rules_and_repeats(spark):
    src, out, ck = _dirs(spark, "purchases")
    customer = table(spark, "shop_customer", [(1, "A", "B", "a@x.test", None, None, None, None, None, None)])
    card = table(spark, "shop_card", [(5, 1, "4111", "A B", 1, 2030, "Visa")])
    t = ts("2024-01-01 00:00:00")
    _arrive(spark, src, "shop_purchase", [(100, 1, 5, t, money("3.00"), "completed"),
                                          (101, 1, 5, t, money("0.00"), "completed"),
                                          (102, 2, 5, t, money("3.00"), "completed"),
                                          (103, 1, 6, t, money("3.00"), "x" * 21)])
    jobs.streaming_purchase_validation(jobs.arriving(spark, src, "shop_purchase", 1), customer, card, out, ck)
    _arrive(spark, src, "shop_purchase", [(100, 1, 5, t, money("4.00"), "completed"),
                                          (104, 1, 6, t, money("3.00"), "completed"),
                                          (105, None, 5, t, money("3.00"), None)])
    res = jobs.streaming_purchase_validation(jobs.arriving(spark, src, "shop_purchase", 1), customer, card, out, ck)
    got = sorted((r["purchase_id"], r["accepted"], r["rule"]) for r in res.collect())
    assert got == [
        (100, False, "duplicate_id"), (100, True, None), (101, False, "range"), (102, False, "unknown_customer"),
        (103, False, "limit"), (104, False, "unknown_card"), (105, False, "not_null"),
    ]
    assert [r["purchase_id"] for r in spark.read.parquet(f"{out}/clean").collect()] == [100]


def test_daily_revenue_and_overview_take_late_rows(spark):
    src, out, ck = _dirs(spark, "daily")
    rows1 = [(1, 1, 1, ts("2024-03-02 10:00:00"), money("5.00"), "completed"),
             (2, 2, 1, ts("2024-03-03 10:00:00"), money("7.00"), "completed")]
    rows2 = [(3, 1, 1, ts("2024-03-02 23:59:59"), money("1.50"), "cancelled"),  # late row for an emitted day
             (4, 3, 1, None, money("2.00"), None)]
    _arrive(spark, src, "shop_purchase", rows1)
    jobs.streaming_daily_revenue(jobs.arriving(spark, src, "shop_purchase"), out, ck)
    _arrive(spark, src, "shop_purchase", rows2)
    days = jobs.streaming_daily_revenue(jobs.arriving(spark, src, "shop_purchase"), out, ck)
    got = {r["day"]: (r["orders"], r["revenue"]) for r in days.collect()}
    assert got == {dt.date(2024, 3, 2): (2, money("6.50")), dt.date(2024, 3, 3): (1, money("7.00"))}

    src2, out2, ck2 = _dirs(spark, "overview")
    _arrive(spark, src2, "shop_purchase", rows1)
    jobs.streaming_sales_overview(jobs.arriving(spark, src2, "shop_purchase"), out2, ck2)
    _arrive(spark, src2, "shop_purchase", rows2)
    live = jobs.streaming_sales_overview(jobs.arriving(spark, src2, "shop_purchase"), out2, ck2).first()
    batch = sales.sales_overview(table(spark, "shop_purchase", rows1 + rows2)).first()
    assert live.asDict() == batch.asDict()


def test_line_load_keeps_lines_of_other_jobs(spark):
    src, out, ck = _dirs(spark, "load")

    def line(i):
        return (i, 1, 10, 1, money("1.00"), money("1.00"))

    _arrive(spark, out, "shop_purchase_item", [line(1), line(99)])
    _arrive(spark, src, "shop_purchase_item", [line(1), line(2), line(2)])
    jobs.incremental_line_load(spark, src, out, ck)
    _arrive(spark, src, "shop_purchase_item", [line(2), line(3)])
    loaded = jobs.incremental_line_load(spark, src, out, ck)
    assert sorted(r["purchase_item_id"] for r in loaded.collect()) == [1, 2, 3, 99]
