"""Store setup with quarantine, all-or-nothing appends, and layouts (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import layout, store
from shoplake.schema import STORED_TABLES
from shoplake.session import fresh_dir
from tests.helpers import money, table, ts


def _exports(spark):
    return {
        "shop_customer": table(
            spark,
            "shop_customer",
            [
                (1, "Ann", "Lee", "ann@x.test", None, None, None, None, None, None),
                (2, "Ann", "Lee", "ANN@x.test", None, None, None, None, None, None),  # e-mail taken by 1
                (3, None, "Dunn", "cy@x.test", None, None, None, None, None, None),  # not null
                (4, "Cy", "Dunn", "CY@x.test", None, None, None, None, None, None),  # 3 failed, so 4 loads
            ],
        ),
        "shop_card": table(
            spark,
            "shop_card",
            [(10, 1, "4111", "Ann", 5, 2030, "Visa"), (11, 2, "4112", "Ann", 5, 2030, "Visa"),
             (12, 4, "4113", "Cy", 13, 2030, "Visa")],
        ),
        "shop_staff": table(
            spark, "shop_staff", [(1, "S", "T", "s@x.test", "Clerk", ts("2020-01-01 00:00:00").date(), money("-1.00"))]
        ),
        "shop_product": table(spark, "shop_product", [(100, "P", None, money("1.00"), 1, None, None),
                                                     (100, "Q", None, money("1.00"), 1, None, None)]),
        "shop_purchase": table(spark, "shop_purchase", [(1000, 1, 10, None, money("5.00"), None),
                                                       (1001, 2, 10, None, money("5.00"), None)]),
        "shop_purchase_item": table(
            spark,
            "shop_purchase_item",
            [(1, 1000, 100, 1, money("1.00"), money("1.00")), (2, 1000, 100, 1, money("1.00"), money("1.00")),
             (2, 1000, 100, 1, money("1.00"), money("1.00"))],
        ),
    }


def test_store_setup_quarantines_and_registers(spark):
    location = fresh_dir(spark, "store-test")
    summary = store.shop_store_setup(spark, _exports(spark), "shop_test", location, reset=True)
    got = {r["table_name"]: (r["loaded_rows"], r["quarantined_rows"]) for r in summary.collect()}
    assert got == {
        "shop_customer": (2, 2),
        "shop_card": (1, 2),  # 11's owner was quarantined, 12 breaks the month range
        "shop_staff": (0, 1),
        "shop_product": (0, 2),  # same key, different rows
        "shop_purchase": (1, 1),  # 1001's customer was quarantined
        "shop_purchase_item": (0, 3),  # the product did not load
    }
    assert {r["customer_id"] for r in spark.table("shop_test.shop_customer").collect()} == {1, 4}
    for t in STORED_TABLES:
        assert spark.catalog.tableExists(f"shop_test.{t}")


def test_append_all_or_nothing(spark):
    purchase = table(spark, "shop_purchase", [(1000, 1, 10, None, money("5.00"), None)])
    product = table(spark, "shop_product", [(100, "P", None, money("1.00"), 1, None, None)])
    target = fresh_dir(spark, "append-test")
    good = table(spark, "shop_purchase_item", [(1, 1000, 100, 1, money("1.00"), money("1.00"))])
    assert store.batch_append_all_or_nothing(spark, good, target, purchase, product).count() == 0
    bad = table(spark, "shop_purchase_item", [(2, 1000, 100, 1, money("1.00"), money("1.00")),
                                              (1, 1000, 100, 1, money("1.00"), money("1.00")),
                                              (3, 999, 100, 0, money("1.00"), money("1.00"))])
    v = {(r["rule"], r["row_id"]) for r in store.batch_append_all_or_nothing(spark, bad, target, purchase, product).collect()}
    assert v == {("unique:purchase_item_id", 1), ("range:quantity", 3), ("reference:purchase_id", 3)}
    assert [r["purchase_item_id"] for r in spark.read.parquet(target).collect()] == [1]  # unchanged


def test_append_stops_when_the_target_cannot_be_read(spark, tmp_path):
    purchase = table(spark, "shop_purchase", [(1000, 1, 10, None, money("5.00"), None)])
    product = table(spark, "shop_product", [(100, "P", None, money("1.00"), 1, None, None)])
    row = table(spark, "shop_purchase_item", [(1, 1000, 100, 1, money("1.00"), money("1.00"))])
    (tmp_path / "part-0.parquet").write_bytes(b"not a table, made up for the test")
    with pytest.raises(Exception):
        store.batch_append_all_or_nothing(spark, row, str(tmp_path), purchase, product)
    assert [f.name for f in tmp_path.glob("*.parquet")] == ["part-0.parquet"]


def test_dedup_and_clustered_layout(spark):
    exports = _exports(spark)
    out = fresh_dir(spark, "layout-test")
    clean, removed = layout.purchase_item_dedup(spark, exports["shop_purchase_item"], out)
    assert removed == 1 and clean.count() == 2
    back = layout.clustered_table_write(spark, exports["shop_purchase"], exports["shop_purchase_item"], f"{out}/c")
    assert sorted(back.collect()) == sorted(exports["shop_purchase"].collect())
    parts = spark.read.parquet(f"{out}/c/shop_purchase").select("year", "month").distinct().collect()
    assert [tuple(r) for r in parts] == [(None, None)]  # NULL dates get their own partition
    assert spark.read.parquet(f"{out}/c/shop_purchase").filter(F.col("year").isNull()).count() == 2


def test_swapped_nulls_are_different_rows(spark):
    exports = _exports(spark)
    exports["shop_purchase_item"] = table(spark, "shop_purchase_item", [])
    rows = [(1, "A", "B", "a@x.test", None, None, "Rome", None, None, None), (1, "A", "B", "a@x.test", None, None, None, "Rome", None, None)]
    exports["shop_customer"] = table(spark, "shop_customer", rows)
    summary = store.shop_store_setup(spark, exports, "shop_swapped", fresh_dir(spark, "store-test"))
    assert {r["table_name"]: tuple(r)[1:] for r in summary.collect()}["shop_customer"] == (0, 2)


def test_failed_registration_keeps_the_old_tables(spark, monkeypatch):
    location = fresh_dir(spark, "store-test")
    store.shop_store_setup(spark, _exports(spark), "shop_kept", location)
    create = type(spark.catalog).createTable

    def fail_on_cards(self, name, *args, **kwargs):
        if name.endswith("shop_card"):
            raise RuntimeError("made up for the test")
        return create(self, name, *args, **kwargs)

    monkeypatch.setattr(type(spark.catalog), "createTable", fail_on_cards)
    empty = {t: table(spark, t, []) for t in STORED_TABLES}
    with pytest.raises(RuntimeError):
        store.shop_store_setup(spark, empty, "shop_kept", location)
    assert {r["customer_id"] for r in spark.table("shop_kept.shop_customer").collect()} == {1, 4}
    assert sorted(t.name for t in spark.catalog.listTables("shop_kept")) == sorted(STORED_TABLES)
