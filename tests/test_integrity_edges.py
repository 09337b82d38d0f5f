"""Rule checks and deletes on hand-built rows with one injected fault each (made-up data)."""

from shoplake.operators import integrity
from shoplake.session import fresh_dir
from tests.helpers import money, table, ts


def _tables(spark):
    return {
        "shop_customer": table(
            spark,
            "shop_customer",
            [
                (1, "Ann", "Lee", "ann@example.test", "1" * 15, None, None, None, None, None),
                (2, "Bo", None, "ANN@example.test", "1" * 16, None, None, None, None, None),
                (3, "Cy", "Dunn", "cy@example.test", None, None, None, None, "12345678901", None),
                (4, "Di", "Eck", "di@example.test", None, None, None, None, None, None),
            ],
        ),
        "shop_card": table(
            spark,
            "shop_card",
            [
                (10, 1, "4111", "Ann Lee", 0, 2030, "Visa"),
                (11, 1, "4112", "Ann Lee", 1, 2030, "Visa"),
                (12, 3, "4113", "Cy Dunn", 12, 2030, "Visa"),
                (13, 3, "4114", "Cy Dunn", 13, 2030, "Visa"),
                (14, 77, "4115", "Nobody", 5, 2030, "Visa"),
                (15, 4, "4116", "Di Eck", 5, 2030, "Visa"),
            ],
        ),
        "shop_staff": table(
            spark,
            "shop_staff",
            [
                (1, "S", "T", "s@x.test", "Clerk", ts("2020-01-01 00:00:00").date(), None),
                (2, "U", "V", "u@x.test", "Clerk", ts("2020-01-01 00:00:00").date(), money("0.00")),
            ],
        ),
        "shop_product": table(
            spark,
            "shop_product",
            [
                (100, "P" * 100, "d", money("1.00"), 1, "c", None),
                (101, "P" * 101, "d", money("-1.00"), -1, "c", None),
                (102, "Q", None, None, 0, None, None),
            ],
        ),
        "shop_purchase": table(
            spark,
            "shop_purchase",
            [
                (1000, 1, 11, None, money("0.00"), "completed"),
                (1001, 2, 12, None, money("5.00"), "completed"),  # pays with customer 3's card
                (1002, 88, 99, None, money("5.00"), "completed"),
            ],
        ),
        "shop_purchase_item": table(
            spark,
            "shop_purchase_item",
            [
                (1, 1000, 100, 0, money("1.00"), money("0.00")),
                (1, 1000, 100, 0, money("1.00"), money("0.00")),  # export copy
                (2, 1001, 555, 1, money("1.00"), money("1.00")),
                (3, 4040, 100, 1, money("1.00"), money("1.00")),
            ],
        ),
    }


def _triples(df):
    return {(r["table_name"], r["rule"], r["row_id"]) for r in df.collect()}


def test_required_columns(spark):
    got = _triples(integrity.required_column_check(_tables(spark)))
    assert got == {("shop_customer", "last_name", 2), ("shop_product", "price", 102)}


def test_ranges_null_passes(spark):
    got = _triples(integrity.range_rule_check(_tables(spark)))
    assert ("shop_card", "expiry_month", 10) in got and ("shop_card", "expiry_month", 13) in got
    assert ("shop_card", "expiry_month", 11) not in got and ("shop_card", "expiry_month", 12) not in got
    assert ("shop_staff", "salary", 2) in got and ("shop_staff", "salary", 1) not in got
    assert ("shop_purchase", "total_amount", 1000) in got
    assert {("shop_product", "price", 101), ("shop_product", "stock_quantity", 101)} <= got
    assert ("shop_purchase_item", "quantity", 1) in got
    assert len([t for t in got if t[2] == 1]) == 1  # copies report once


def test_limits_at_and_over(spark):
    got = _triples(integrity.column_limit_check(_tables(spark)))
    assert got == {("shop_customer", "phone", 2), ("shop_customer", "zip_code", 3), ("shop_product", "product_name", 101)}


def test_duplicates(spark):
    got = _triples(integrity.duplicate_key_check(_tables(spark)))
    assert got == {("shop_purchase_item", "primary_key", 1), ("shop_customer", "email", 1), ("shop_customer", "email", 2)}


def test_orphans(spark):
    got = {(r["table_name"], r["rule"], r["row_id"], r["missing_id"]) for r in integrity.orphan_reference_check(_tables(spark)).collect()}
    assert got == {
        ("shop_card", "customer_id", 14, 77),
        ("shop_purchase", "customer_id", 1002, 88),
        ("shop_purchase", "card_id", 1002, 99),
        ("shop_purchase_item", "purchase_id", 3, 4040),
        ("shop_purchase_item", "product_id", 2, 555),
    }


def test_few_orphans_are_found_without_sorting_the_child_tables(spark):
    plan = integrity.orphan_reference_check(_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_delete_blockers_follow_cards(spark):
    t = _tables(spark)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (500,)], "id long")
    blocked = {r["id"]: r["blocked_by"] for r in integrity.delete_blockers(t, "customer", ids).collect()}
    # 1 and 2 bought; 3 bought nothing but its card paid customer 2's order; 4 only holds a card.
    assert blocked == {1: "shop_purchase", 2: "shop_purchase", 3: "shop_purchase"}
    products = spark.createDataFrame([(100,), (102,)], "id long")
    assert {r["id"] for r in integrity.delete_blockers(t, "product", products).collect()} == {100}


def test_cascading_delete_writes_new_tables(spark):
    t = _tables(spark)
    out = fresh_dir(spark, "delete-test")
    ids = spark.createDataFrame([(4,), (1,), (404,)], "id long")
    deleted, written = integrity.cascading_delete(t, "customer", ids, out)
    assert {(r["table_name"], r["row_id"]) for r in deleted.collect()} == {("shop_customer", 4), ("shop_card", 15)}
    assert {r["customer_id"] for r in spark.read.parquet(written["shop_customer"]).collect()} == {1, 2, 3}
    assert 15 not in {r["card_id"] for r in spark.read.parquet(written["shop_card"]).collect()}
    refused = {r["id"]: r["reason"] for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {1: "blocked", 404: "unknown"}
    lines_out = fresh_dir(spark, "delete-test")
    gone, _ = integrity.cascading_delete(t, "purchase", spark.createDataFrame([(1000,)], "id long"), lines_out)
    assert {(r["table_name"], r["row_id"]) for r in gone.collect()} == {("shop_purchase", 1000), ("shop_purchase_item", 1)}


def test_cascading_delete_cards_and_products(spark):
    t = _tables(spark)
    out = fresh_dir(spark, "delete-test")
    cards = spark.createDataFrame([(10,), (11,), (12,), (999,)], "id long")
    deleted, written = integrity.cascading_delete(t, "card", cards, out)
    # Card 11 and 12 paid for orders; 10 did not.
    assert {(r["table_name"], r["row_id"]) for r in deleted.collect()} == {("shop_card", 10)}
    assert set(written) == {"shop_card"}
    refused = {r["id"]: r["reason"] for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {11: "blocked", 12: "blocked", 999: "unknown"}
    out2 = fresh_dir(spark, "delete-test")
    products = spark.createDataFrame([(100,), (101,), (102,)], "id long")
    gone, _ = integrity.cascading_delete(t, "product", products, out2)
    assert {r["row_id"] for r in gone.collect()} == {101, 102}  # 100 is on order lines
