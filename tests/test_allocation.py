"""Order allocation against serving one order at a time, and recommendations against later orders."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from shoplake.operators import allocation, recommend
from shoplake.session import fresh_dir
from shoplake.sources.tables import read_table
from tests.helpers import money, table, ts


def _one_at_a_time(purchases, lines, products):
    stock = {p[0]: p[4] for p in products}
    needs = defaultdict(Counter)
    for _, order, product, quantity, *_ in {line[0]: line for line in lines}.values():
        if quantity > 0:
            needs[order][product] += quantity
    pending = [p for p in purchases if p[5] is not None and p[5].strip().lower() == "pending"]
    served = {}
    for p in sorted(pending, key=lambda p: (p[3] is None, p[3] or dt.datetime.min, p[0])):
        if needs[p[0]]:
            short = sum(n > stock.get(i, 0) for i, n in needs[p[0]].items())
            served[p[0]] = (short == 0, short)
            if not short:
                for i, n in needs[p[0]].items():
                    stock[i] -= n
    return served, stock


def _check(spark, purchases, lines, products):
    out = fresh_dir(spark, "allocation-test")
    result = allocation.pending_order_allocation(
        spark, table(spark, "shop_purchase", purchases), table(spark, "shop_purchase_item", lines),
        table(spark, "shop_product", products), out,
    )
    served, stock = _one_at_a_time(purchases, lines, products)
    assert {r["purchase_id"]: (r["filled"], r["short_products"]) for r in result.collect()} == served
    assert {r["product_id"]: r["stock_quantity"] for r in read_table(spark, out, "shop_product").collect()} == stock
    return served


def test_allocation_equals_one_order_at_a_time(spark):
    rng = random.Random(5)
    products = [(i, "P", None, money("1.00"), rng.choice([-2, 0, 5, 40, 1000]), None, None) for i in range(12)]
    start = ts("2024-01-01 00:00:00")
    purchases = [
        (i, 1, 1, rng.choice([None, start + dt.timedelta(days=rng.randrange(20))]), money("1.00"),
         rng.choice(["pending", " Pending ", "completed", None]))
        for i in range(150)
    ]
    lines = [(i, rng.randrange(150), min(rng.randrange(26), 12), rng.randrange(0, 6), None, None) for i in range(400)]
    served = _check(spark, purchases, lines + lines[:20], products)
    assert {filled for filled, _ in served.values()} == {True, False}


def test_long_chains_of_orders_are_settled(spark):
    # Each order shares a product with the one before, so each round settles one order only.
    start, n = ts("2024-01-01 00:00:00"), 24
    products = [(i, "P", None, money("1.00"), 1, None, None) for i in range(n + 1)]
    purchases = [(i, 1, 1, start + dt.timedelta(days=i), money("1.00"), "pending") for i in range(n)]
    lines = [(2 * i + j, i, i + j, 1, None, None) for i in range(n) for j in range(2)]
    assert _check(spark, purchases, lines, products) == {i: (i % 2 == 0, i % 2) for i in range(n)}


def test_allocation_of_stored_orders(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, root, t) for t in ("shop_purchase", "shop_purchase_item", "shop_product")]
    assert _check(spark, *[[tuple(r) for r in t.collect()] for t in tables])


def test_recommendations_hold_on_later_orders(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    k = 10
    got = defaultdict(list)
    for r in sorted(recommend.customer_product_recommendations_job(spark, root, k).collect()):
        got[r["customer_id"]].append((r["rank"], r["product_id"]))
    purchases = {r["purchase_id"]: r for r in read_table(spark, root, "shop_purchase").collect() if r["purchase_date"]}
    cut = max(p["purchase_date"] for p in purchases.values()) - dt.timedelta(days=90)
    before, after, units = defaultdict(set), defaultdict(set), Counter()
    for line in read_table(spark, root, "shop_purchase_item").dropDuplicates(["purchase_item_id"]).collect():
        p = purchases.get(line["purchase_id"])
        if p:
            (before if p["purchase_date"] < cut else after)[p["customer_id"]].add(line["product_id"])
            units[line["product_id"]] += line["quantity"] if p["purchase_date"] < cut else 0
    sold = set().union(*before.values())
    best = sorted(sold, key=lambda p: (-units[p], p))
    assert set(got) == set(before)
    hits = plain_hits = 0
    for customer, has in before.items():
        ranks, products = zip(*got[customer])
        assert ranks == tuple(range(1, min(k, len(sold - has)) + 1))
        assert len(set(products)) == len(products) and set(products) <= sold - has
        new = after[customer] - has
        hits += bool(new & set(products))
        plain_hits += bool(new & set([p for p in best if p not in has][:k]))
    assert hits >= 0.9 * plain_hits > 0
