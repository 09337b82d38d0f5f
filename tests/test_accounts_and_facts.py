"""Account merging, order gaps, the sales fact table and the catalog's day, on made-up rows."""

import datetime as dt

import pytest

from shoplake.functions.text import elapsed_micros, email_key
from shoplake.operators import accounts, integrity, reports
from shoplake.plans import catalog_day
from shoplake.schema import STORED_TABLES
from shoplake.session import fresh_dir
from tests.helpers import money, table, ts


def test_merge_fills_blanks_from_the_lowest_id(spark):
    customer = table(spark, "shop_customer", [
        (3, "Zoe", None, " ann@x.test", "33", None, None, None, None, ts("2020-01-01 00:00:00")),
        (1, "Ann", " ", "Ann@X.test ", None, "", None, None, None, None),
        (2, "Ana", "Lee", "ánn@x.test", "22", None, None, None, None, ts("2021-01-01 00:00:00")),
        (4, "Bo", "B", " ", None, None, None, None, None, None),
        (5, "Cy", "C", "", None, None, None, None, None, None),
    ])
    kept, moves = accounts.merged_accounts(customer)
    got = {r["customer_id"]: r for r in kept.collect()}
    assert {k: r["accounts"] for k, r in got.items()} == {1: 3, 4: 1, 5: 1}
    one = got[1]
    assert (one["first_name"], one["last_name"], one["email"], one["phone"], one["address"]) == (
        "Ann", "Lee", "Ann@X.test ", "22", "")
    assert one["registration_date"] == ts("2020-01-01 00:00:00")
    assert sorted(tuple(r) for r in moves.collect()) == [(2, 1), (3, 1)]


def _orders(spark, customer, days):
    start = ts("2024-03-01 02:30:00")
    return [(customer * 100 + i, customer, 1, start + dt.timedelta(days=d), money("1.00"), None) for i, d in enumerate(days)]


def test_gap_trend(spark):
    rows = _orders(spark, 1, [0, 1, 3, 6]) + _orders(spark, 2, [0, 10, 20, 30, 40]) + _orders(spark, 3, [0, 5, 6, 6.5])
    rows += _orders(spark, 4, [0, 1, 3])
    got = accounts.customer_churn_signal(table(spark, "shop_purchase", rows), ts("2024-03-08 02:30:00")).collect()
    # Customer 1 has gaps of 1, 2 and 3 days.  Equal gaps, shrinking gaps and too few gaps give no row.
    assert [(r["customer_id"], r["gaps"]) for r in got] == [(1, 3)]
    assert (got[0]["mean_gap_days"], got[0]["gap_trend"], got[0]["days_since_last"]) == pytest.approx((2, 1, 1))


def test_elapsed_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = table(spark, "shop_purchase", [(1, 1, 1, ts("2024-03-09 02:30:00"), None, None)])
        end = accounts.local_timestamp(ts("2024-03-10 02:30:00"))  # an hour that New York skipped
        assert rows.select(elapsed_micros(rows["purchase_date"], end)).first()[0] == 86_400_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_invisible_characters_count_in_emails(spark):
    def person(i, email):
        return (i, "A", "B", email, None, None, None, None, None, None)

    rows = [person(1, "a@x.test"), person(2, "a\u200b@x.test"), person(3, "Á@x.test"), person(4, "a@\u200bx.test")]
    tables = {t: table(spark, t, []) for t in STORED_TABLES} | {"shop_customer": table(spark, "shop_customer", rows)}
    assert sorted(r["row_id"] for r in integrity.duplicate_key_check(tables).collect()) == [1, 3]
    assert table(spark, "shop_customer", rows).groupBy(email_key("email")).count().count() == 3


def test_catalog_reports_read_the_days_result(spark):
    product = table(spark, "shop_product", [(7, "Old", None, money("1.00"), 5, None, None)])
    added = table(spark, "product_submissions", [(1, " New ", "", "2.50", "20", "Toys"), (2, "", "", "1", "1", "")])
    stocks = table(spark, "stock_requests", [(1, "8", "30"), (2, "7", "-1"), (3, "9", "5")])
    sold = table(spark, "stock_deltas", [(1, 8, 25), (2, 7, 6)])
    out = fresh_dir(spark, "day-test")
    catalog_day.daily_catalog_update(spark, product, added, stocks, sold, ts("2024-01-01 00:00:00"), out)
    got = [tuple(r) for r in reports.product_catalog_report_job(spark, out).collect()]
    assert got == [(7, "Old", "N/A", money("1.00"), 5, "Low Stock"), (8, "New", "Toys", money("2.50"), 5, "Low Stock")]
