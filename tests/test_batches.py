"""Batch inserts on made-up rows, against inserting one batch after the other."""

import random

from shoplake.plans.batches import insert_batches
from shoplake.session import fresh_dir
from shoplake.sources.tables import read_table
from tests.helpers import money, table, ts

NOW = ts("2024-01-01 00:00:00")


def test_batches_load_whole_or_not_at_all(spark):
    rng = random.Random(3)
    rows = [
        (b, b * 10 + i, rng.choice(["A"] * 30 + [None]), "B", rng.choice(["", "X"]) + f"p{rng.randrange(150)}@x.test")
        for b in range(60) for i in range(rng.randrange(1, 4))
    ]
    given = spark.createDataFrame(rows, "batch long, row_order long, first_name string, last_name string, email string")
    stored = {"shop_customer": table(spark, "shop_customer", [(7, "S", "T", "P1@X.test", *[None] * 6)])}
    out = fresh_dir(spark, "batch-test")
    got = {r["batch"]: r for r in insert_batches(spark, {"shop_customer": given}, stored, {}, NOW, out).collect()}
    taken, next_id, expected = {"p1@x.test"}, 8, {}
    for b in range(60):
        batch = [r for r in rows if r[0] == b]
        emails = {r[4].lower() for r in batch}
        good = all(r[2] for r in batch) and len(emails) == len(batch) and not emails & taken
        expected[b] = (len(batch), good, next_id if good else None)
        if good:
            taken |= emails
            next_id += len(batch)
    assert {b: (r["row_count"], r["loaded"], r["first_id"]) for b, r in got.items()} == expected
    written = read_table(spark, out, "shop_customer").collect()
    assert sorted(r["customer_id"] for r in written) == list(range(7, next_id))
    assert {r["registration_date"] for r in written} == {None, NOW}


def test_batches_of_purchases_fill_ids_dates_and_status(spark):
    given = spark.createDataFrame(
        [(0, 1, 1, 5, money("3.00")), (0, 2, 1, 5, money("4.00")), (1, 3, 2, 5, money("4.00")), (2, 4, 1, 5, money("0.00"))],
        "batch long, row_order long, customer_id long, card_id long, total_amount decimal(10,2)",
    )
    stored = {"shop_purchase": table(spark, "shop_purchase", [])}
    parents = {
        "shop_customer": table(spark, "shop_customer", [(1, "S", "T", "s@x.test", *[None] * 6)]),
        "shop_card": table(spark, "shop_card", [(5, 1, "4111", "S T", 5, 2030, "Visa")]),
    }
    out = fresh_dir(spark, "batch-test")
    report = insert_batches(spark, {"shop_purchase": given}, stored, parents, NOW, out)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(0, 2, True, 1), (1, 1, False, None), (2, 1, False, None)]
    assert sorted(tuple(r) for r in read_table(spark, out, "shop_purchase").collect()) == [
        (1, 1, 5, NOW, money("3.00"), "completed"), (2, 1, 5, NOW, money("4.00"), "completed")]
    refused = spark.read.parquet(f"{out}/refused/shop_purchase").collect()
    assert sorted(tuple(r) for r in refused) == [(1, "reference:customer_id"), (2, "range:total_amount")]
