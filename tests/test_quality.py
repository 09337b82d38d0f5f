"""Queries without exact SQL: models, approximations, sampling and itemsets, checked by
held-out quality, stated error bounds, or a brute-force model in Python."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplake.operators import approx, baskets, models
from shoplake.sources.tables import read_table


def _root(data_dir, sf):
    return os.path.join(data_dir, sf)


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs (ties get half credit)."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_cancellation_model_auc(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    scores = models.order_cancellation_model_job(spark, root)
    purchase = read_table(spark, root, "shop_purchase")
    labels = purchase.select(
        "purchase_id", (F.lower(F.trim("status")) == "cancelled").cast("int").alias("y")
    ).filter(F.col("status").isNotNull())
    rows = scores.join(labels, "purchase_id").collect()
    assert all(r["purchase_id"] % 5 == 0 for r in rows)
    assert all(0.0 <= r["cancel_score"] <= 1.0 for r in rows)
    assert scores.count() == labels.filter(F.col("purchase_id") % 5 == 0).count()
    assert _auc([(r["cancel_score"], r["y"]) for r in rows]) >= 0.60
    again = {r["purchase_id"]: r["cancel_score"] for r in models.order_cancellation_model_job(spark, root).collect()}
    assert again == {r["purchase_id"]: r["cancel_score"] for r in rows}


def test_weekly_forecast_error(spark, data_dir):
    root = _root(data_dir, "sf0.1")
    fc = models.weekly_demand_forecast_job(spark, root).collect()
    assert fc, "at least one product qualifies at this scale"
    actual = {
        (r["product_id"], r["week"]): r["units"]
        for r in models.weekly_units(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_purchase_item")).collect()
    }
    err = sum(abs(r["forecast_units"] - actual.get((r["product_id"], r["week"]), 0)) for r in fc)
    total = sum(actual.get((r["product_id"], r["week"]), 0) for r in fc)
    assert all(r["forecast_units"] >= 0 for r in fc)
    assert err / total <= 0.25


def test_distinct_buyers_within_five_percent(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    est = {r["month"]: r["buyers_estimate"] for r in approx.approx_distinct_buyers_by_month_job(spark, root).collect()}
    con = duckdb.connect()
    exact = dict(
        con.sql(
            f"SELECT date_trunc('month', purchase_date)::DATE, count(DISTINCT customer_id) "
            f"FROM '{root}/shop_purchase.parquet' WHERE purchase_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_bounds(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    got = {r["status"]: r for r in approx.approx_order_value_quantiles_job(spark, root).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, root, "shop_purchase").select("status", "total_amount").collect():
        key = r["status"].strip().lower() if r["status"] is not None else None
        groups[key].append(float(r["total_amount"]))
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            est = got[key][col]
            rank_ok = any(v == est for v in values[max(0, int(q * n - 0.01 * n) - 1): int(q * n + 0.01 * n) + 1])
            assert abs(est - exact) <= 0.05 * abs(exact) or rank_ok


def test_heavy_hitters_error_bound(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    phi = 0.01
    got = {r["product_id"]: r["units_estimate"] for r in approx.approx_heavy_hitter_products_job(spark, root, phi).collect()}
    units = Counter()
    for r in read_table(spark, root, "shop_purchase_item").dropDuplicates(["purchase_item_id"]).collect():
        units[r["product_id"]] += r["quantity"]
    n = sum(units.values())
    assert {p for p, u in units.items() if u >= phi * n} <= set(got)
    assert all(units[p] >= (phi - 0.001) * n and abs(got[p] - units[p]) <= 0.001 * n for p in got)


def test_sample_is_seeded_and_partition_free(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    purchase = read_table(spark, root, "shop_purchase")
    a = approx.sampled_revenue_estimate(purchase, 0.1, 5).collect()
    b = approx.sampled_revenue_estimate(purchase.repartition(13), 0.1, 5).collect()
    assert sorted(a) == sorted(b)
    kept = purchase.filter(approx.sample_mask("purchase_id", 0.1, 5)).count()
    assert abs(kept - 0.1 * purchase.count()) < 0.02 * purchase.count()


def _brute_force_itemsets(baskets_, min_orders):
    """Count every k-subset of every basket whose (k-1)-subsets are all frequent."""
    result = {}
    prev = None
    k = 1
    while True:
        counts = Counter()
        for b in baskets_:
            items = sorted(b if prev is None else {i for c in prev for i in c} & b)
            for cand in combinations(items, k):
                if prev is None or all(sub in prev for sub in combinations(cand, k - 1)):
                    counts[cand] += 1
        frequent = {c: n for c, n in counts.items() if n >= min_orders}
        if not frequent:
            return result
        result.update(frequent)
        prev = set(frequent)
        k += 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_frequent_itemsets_match_brute_force(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    lines = read_table(spark, root, "shop_purchase_item")
    got = {tuple(r["items"]): (r["size"], r["orders"]) for r in baskets.frequent_itemsets_job(spark, root).collect()}
    sets = defaultdict(set)
    for r in lines.select("purchase_id", "product_id").collect():
        if r["purchase_id"] is not None and r["product_id"] is not None:
            sets[r["purchase_id"]].add(r["product_id"])
    threshold = baskets.default_min_orders(len(sets))
    expected = {k: (len(k), v) for k, v in _brute_force_itemsets(list(sets.values()), threshold).items()}
    assert got == expected


def _pair_counts_brute_force(sets, min_orders):
    together, single = Counter(), Counter()
    for items in sets:
        single.update(items)
        together.update(combinations(sorted(items), 2))
    return {
        (a, b): (n, single[a], single[b]) for (a, b), n in together.items() if n >= min_orders
    }


def test_pair_counts_with_huge_baskets(spark):
    import random

    rnd = random.Random(11)
    rows = []
    # Made-up baskets: many small ones, plus three huge orders sharing part of a catalog.
    for order in range(400):
        for p in rnd.sample(range(60), rnd.randint(1, 6)):
            rows.append((order * 10 + 1, order, p, 1, None, None))
    for order, lo, hi in ((9001, 0, 150), (9002, 100, 260), (9003, 140, 200)):
        for p in range(lo, hi):
            rows.append((order * 1000 + p, order, p, 1, None, None))
    from tests.helpers import table

    lines = table(spark, "shop_purchase_item", [(i, o, p, q, u, s) for i, (_, o, p, q, u, s) in enumerate(rows)])
    sets = defaultdict(set)
    for _, o, p, *_ in rows:
        sets[o].add(p)
    got = {
        (r["product_a"], r["product_b"]): (r["orders_together"], r["orders_a"], r["orders_b"])
        for r in baskets.product_pair_counts(lines, 2).collect()
    }
    assert got == _pair_counts_brute_force(list(sets.values()), 2)


def test_pair_counts_keep_the_pairs_of_a_single_large_order(spark):
    from tests.helpers import table

    lines = table(spark, "shop_purchase_item", [(p, 1, p, 1, None, None) for p in range(70)])
    assert baskets.product_pair_counts(lines, min_orders=1).count() == 70 * 69 // 2
