"""Validation, id assignment and stock rules on hand-built request batches (made-up values)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.operators import ingest, inventory
from shoplake.sources.tables import SchemaMismatch, scan_table
from tests.helpers import money, table, ts

AS_OF = dt.datetime(2026, 1, 1, 12, 0, 0)


def _stored_products(spark):
    return table(
        spark,
        "shop_product",
        [
            (5, "Kettle", None, money("20.00"), 3, "Home", ts("2020-01-01 00:00:00")),
            (9, "Mug", None, money("4.00"), 0, None, None),
        ],
    )


def test_product_intake_reasons_and_ids(spark):
    raw = table(
        spark,
        "product_submissions",
        [
            (10, "  \t ", "", "1", "1", ""),
            (11, "A", "", "abc", "1", ""),
            (12, "A", "", "nan", "1", ""),
            (13, "A", "", "inf", "1", ""),
            (14, "A", "", "1_0", "1", ""),
            (15, "A", "", "$9.99", "1", ""),
            (16, "A", "", "12,50", "1", ""),
            (17, "A", "", "", "1", ""),
            (18, "A", "", "-0.001", "1", ""),
            (19, "Good", "desc", "1e2", "+4", "Home"),
            (20, "Padded\t", "", " 7.5 ", " 12 ", ""),
            (21, "A", "", "1", "", ""),
            (22, "A", "", "1", "3.0", ""),
            (23, "A", "", "1", "ten", ""),
            (24, "A", "", "1", "-1", ""),
            (25, "N" * 101, "", "1", "1", ""),
            (26, "A", "", "100000000", "1", ""),
            (27, "A", "", "99999999.995", "1", ""),
            (28, "A", "", "99999999.994", "0", ""),
            (29, "A", "", "1", "99999999999", ""),
            (40, "", "", "abc", "ten", ""),  # several faults: the first one names the reason
            (41, "Zero", "", "0", "0", "C" * 50),
        ],
    )
    out = {r["src_row"]: r for r in ingest.product_intake(_stored_products(spark), raw, AS_OF).collect()}
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons[10] == "empty_name"
    assert all(reasons[k] == "bad_price" for k in (11, 12, 13, 14, 15, 16, 17))
    assert reasons[18] == "negative_price"
    assert reasons[19] is None and reasons[20] is None and reasons[28] is None and reasons[41] is None
    assert all(reasons[k] == "bad_stock" for k in (21, 22, 23))
    assert reasons[24] == "negative_stock"
    assert reasons[25] == "too_long"
    assert reasons[26] == "out_of_range" and reasons[27] == "out_of_range" and reasons[29] == "out_of_range"
    assert reasons[40] == "empty_name"
    # Accepted rows get ids after the largest stored id, in src_row order.
    assert [out[k]["product_id"] for k in (19, 20, 28, 41)] == [10, 11, 12, 13]
    assert out[19]["price"] == money("100.00") and out[19]["stock_quantity"] == 4
    assert out[20]["product_name"] == "Padded" and out[20]["description"] is None
    assert out[28]["price"] == money("99999999.99")
    assert out[19]["date_added"] == AS_OF


def test_price_is_rounded_once(spark):
    prices = ["0.00499999999999", "0.005", "99999999.99499999999999"]
    raw = table(spark, "product_submissions", [(i, "A", "", p, "1", "") for i, p in enumerate(prices)])
    out = ingest.validate_products(raw).orderBy("src_row").collect()
    assert [str(r["_price_cents"]) for r in out] == ["0.00", "0.01", "99999999.99"]


def test_signup_with_a_null_field_claims_its_email(spark):
    # Made-up sign-ups: the same address twice, both without a phone.
    row = ("A", "B", "a@x", None, "", "", "", "")
    raw = table(spark, "customer_signups", [(1, *row), (2, *row)])
    stored = table(spark, "shop_customer", [])
    out = ingest.resolve_signups(ingest.signup_checks(raw, stored)).collect()
    assert {r["src_row"]: r["reason"] for r in out} == {1: None, 2: "duplicate_email"}


def test_emails_are_compared_once(spark):
    # A made-up sign-up.
    raw = table(spark, "customer_signups", [(1, "A", "B", "a@x", "", "", "", "", "")])
    out = ingest.customer_registration(table(spark, "shop_customer", []), raw, AS_OF)
    assert "_key" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_registration_claims_in_arrival_order(spark):
    stored = table(
        spark,
        "shop_customer",
        [(3, "Ann", "Lee", " Ann@Example.test ", None, None, None, None, None, None)],
    )
    raw = table(
        spark,
        "customer_signups",
        [
            (1, "Ann", "Lee", "ann@example.TEST", "", "", "", "", ""),  # already stored, other case
            (2, "Bea", "Cole", "@", "", "", "", "", ""),  # a lone @ passes
            (3, "Cy", "Dunn", "cy@example.test", "", "", "", "", "123456789012"),  # too long: claims nothing
            (4, "Cy", "Dunn", " CY@EXAMPLE.TEST ", "", "", "", "", ""),  # claims it
            (5, "Cy", "Dunn", "cy@example.test", "", "", "", "", ""),  # repeat
            (6, "", "Dunn", "cy@example.test", "", "", "", "", ""),
            (7, "Di", " ", "di@example.test", "", "", "", "", ""),
            (8, "Ed", "Fox", "no-at-sign", "", "", "", "", ""),
            (9, "Éd", "Fox", "éd@example.test", "555", "", "", "", ""),
            (10, "Ed", "Fox", "ed@example.test", "", "", "", "", ""),  # equal ignoring accents
        ],
    )
    out = {r["src_row"]: r for r in ingest.customer_registration(stored, raw, AS_OF).collect()}
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons == {
        1: "duplicate_email", 2: None, 3: "too_long", 4: None, 5: "duplicate_email", 6: "empty_first_name",
        7: "empty_last_name", 8: "bad_email", 9: None, 10: "duplicate_email",
    }
    assert [out[k]["customer_id"] for k in (2, 4, 9)] == [4, 5, 6]
    assert out[4]["email"] == "CY@EXAMPLE.TEST" and out[9]["phone"] == "555" and out[9]["city"] is None


def test_surrogate_ids_ignore_partitioning(spark):
    subs = table(spark, "product_submissions", [(s, "n", "", "1", "1", "") for s in (3, 10, 11, 50, 7, 99, 1)])
    stored = _stored_products(spark)
    a = {r["src_row"]: r["product_id"] for r in ingest.surrogate_id_assignment(stored, subs).collect()}
    b = {r["src_row"]: r["product_id"] for r in ingest.surrogate_id_assignment(stored, subs.repartition(7)).collect()}
    assert a == b == {1: 10, 3: 11, 7: 12, 10: 13, 11: 14, 50: 15, 99: 16}
    empty = table(spark, "shop_product", [])
    assert ingest.surrogate_id_assignment(empty, subs, last_id=None).agg(F.min("product_id")).first()[0] == 1


def test_stock_requests_last_valid_wins(spark):
    requests = table(
        spark,
        "stock_requests",
        [
            (1, "5", "10"),
            (2, " 5 ", "7"),
            (3, "5", "-3"),  # invalid, does not win
            (4, "9", "5.0"),
            (5, "abc", "1"),
            (6, "77", "1"),
            (7, "9", "1e3"),
            (8, "+9", "2"),
            (9, "", "1"),
            (10, "99999999999999999999", "1"),
        ],
    )
    product = _stored_products(spark)
    checked = inventory.check_stock_requests(product, requests)
    reasons = {r["src_row"]: r["reason"] for r in checked.collect()}
    assert reasons == {
        1: None, 2: None, 3: "negative_stock", 4: "bad_stock", 5: "bad_product_id", 6: "unknown_product",
        7: "bad_stock", 8: None, 9: "bad_product_id", 10: "bad_product_id",
    }
    stock = {r["product_id"]: r["stock_quantity"] for r in inventory.stock_level_update(product, checked).collect()}
    assert stock == {5: 7, 9: 2}
    log = {r["src_row"]: (r["stock_before"], r["stock_after"]) for r in inventory.stock_change_log(product, checked).collect()}
    assert log == {1: (3, 10), 2: (10, 7), 8: (0, 2)}


def test_decrement_to_zero_and_past_zero(spark):
    product = _stored_products(spark)
    deltas = table(spark, "stock_deltas", [(1, 5, 2), (2, 5, 1), (3, 9, 1), (4, 42, 3)])
    out = {r["product_id"]: r for r in inventory.sales_stock_decrement(product, deltas).collect()}
    assert (out[5]["stock_after"], out[5]["outcome"]) == (0, "applied")
    assert (out[9]["stock_after"], out[9]["outcome"]) == (0, "insufficient_stock")
    assert out[42]["outcome"] == "unknown_product" and out[42]["stock_before"] is None


def test_typed_scan_refuses_wrong_types(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = spark.createDataFrame([(1, "x")], "purchase_id int, status string")
    bad.write.parquet(os.path.join(root, "shop_purchase.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, root, "shop_purchase")


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame(
        [(1, 7, 3, None, "", None)], "src_row long, customer_id long, card_id long, total_amount string, status string, purchase_date timestamp_ntz"
    ).drop("purchase_date")
    out = ingest.apply_defaults(rows, "shop_purchase", AS_OF).first()
    assert out["purchase_date"] == AS_OF  # omitted: filled
    assert out["status"] == ""  # explicit value kept
    assert out["total_amount"] is None  # explicit NULL kept
    assert out["purchase_id"] is None and out["src_row"] == 1
    products = spark.createDataFrame([(2, "Lamp", "9.99")], "src_row long, product_name string, price string")
    p = ingest.apply_defaults(products, "shop_product", AS_OF).first()
    assert p["stock_quantity"] == 0 and p["date_added"] == AS_OF and str(p["price"]) == "9.99"


def test_emails_are_compared_without_sorting_the_stored_ones(spark):
    """Stored e-mails that are missing or repeated, and a request without one (all made up)."""
    emails = ["Zoé@shop.test", " zoe@SHOP.test", None, None, "other@shop.test"]
    stored = spark.createDataFrame([(e,) for e in emails], "email string")
    given = ["zoe@shop.test", None, "new@shop.test", "NEW@shop.test", None]
    raw = table(spark, "customer_signups", [(i, "A", "B", e, "1", "a", "c", "s", "z") for i, e in enumerate(given)])
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        decided = ingest.resolve_signups(ingest.signup_checks(raw, stored)).select("src_row", "reason")
        assert "SortMergeJoin" not in decided._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert dict(decided.collect()) == {0: "duplicate_email", 1: None, 2: None, 3: "duplicate_email", 4: None}
    assert decided.count() == len(given)
