"""Edge cases of the reports on hand-built rows (names and e-mails are made up)."""

import datetime as dt
from decimal import Decimal

from shoplake.operators import reports, sales
from tests.helpers import money, table, ts


def _customers(spark):
    return table(
        spark,
        "shop_customer",
        [
            (1, "Zoë", "Östberg", "zoe@example.test", None, None, "Ashford", "NY", None, ts("2024-01-02 10:00:00")),
            (2, "Ana", "Li", "ana@example.test", "", None, "Ashford", None, None, ts("2024-01-02 10:00:00")),
            (3, "Ana", "Li", "ana2@example.test", "555-0101", None, "", "CA", None, None),
            (4, "Bo", None, "bo@example.test", "555-0102", None, " Brinmoor", "ca", None, ts("2025-03-01 00:00:00")),
        ],
    )


def test_customer_listing_fallbacks_and_order(spark):
    rows = reports.customer_listing(_customers(spark)).collect()
    assert [r["customer_id"] for r in rows] == [4, 1, 2, 3]  # newest first, ties by id, NULL date last
    by_id = {r["customer_id"]: r for r in rows}
    assert by_id[1]["phone"] == "N/A" and by_id[2]["phone"] == "N/A"
    assert by_id[1]["location"] == "Ashford, NY"
    assert by_id[2]["location"] == "N/A"  # city without state
    assert by_id[3]["location"] == "N/A"  # empty city
    assert by_id[4]["location"] == " Brinmoor, ca"  # kept as stored
    assert by_id[4]["name"] is None and by_id[1]["name"] == "Zoë Östberg"


def _products(spark):
    return table(
        spark,
        "shop_product",
        [
            (1, "Lamp", "short", money("10.00"), 0, "Home", None),
            (2, "lamp", "exactly twenty chars", money("5.00"), 1, "HOME", None),
            (3, "Água", "twenty-one characters", money("7.50"), 9, "Hôme", None),
            (4, "Bottle", "", money("1.00"), 10, None, None),
            (5, "Cup", None, money("2.00"), -2, "Home ", None),
            (6, "Desk", "d", money("3.00"), 12, "", None),
            (7, "Mat", "m", None, 5, "Toys\\Games", None),
            (8, "Pot", "p", money("4.00"), 3, "50%_off", None),
        ],
    )


def test_catalog_bands_and_labels(spark):
    rows = reports.product_catalog_report(_products(spark)).collect()
    status = {r["product_id"]: r["status"] for r in rows}
    assert status == {1: "Out of Stock", 2: "Low Stock", 3: "Low Stock", 4: "In Stock", 5: "Low Stock",
                      6: "In Stock", 7: "Low Stock", 8: "Low Stock"}
    cats = {r["product_id"]: r["category"] for r in rows}
    assert cats[4] == "N/A" and cats[6] == "N/A"
    assert rows[0]["product_id"] == 4  # NULL category first


def test_category_list_groups_case_and_accents(spark):
    rows = reports.category_list(_products(spark)).collect()
    cats = [r["category"] for r in rows]
    assert "HOME" in cats and "Home" not in cats and "Hôme" not in cats  # one group, smallest spelling
    assert "Home " in cats and "" in cats  # white space counts; empty string is a category
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    # Law: changing the case or accents of a stored category changes no position.
    changed = _products(spark).withColumn("category", reports.F.upper("category"))
    again = {r["position"] for r in reports.category_list(changed).collect()}
    assert again == {r["position"] for r in rows}


def test_category_search_wildcards_and_preview(spark):
    p = _products(spark)

    def ids(term):
        return sorted(r["product_id"] for r in reports.category_product_search(p, term).collect())

    assert ids("home") == [1, 2, 3, 5]  # case and accent blind
    assert ids("") == [1, 2, 3, 5, 6, 7, 8]  # every non-null category
    assert ids("h_me") == [1, 2, 3, 5]
    assert ids("50%off") == [8]
    assert ids("s\\g") == [7]  # backslash is literal
    assert ids("%_%_%_%_%_%_%") == [7, 8]
    prev = {r["product_id"]: r["preview"] for r in reports.category_product_search(p, "").collect()}
    assert prev[2] == "exactly twenty chars"
    assert prev[3] == "twenty-one character..."
    assert prev[6] == "d"


def test_cards_per_customer_zero_and_namesakes(spark):
    cards = table(
        spark,
        "shop_card",
        [
            (1, 2, "4111 1111", "Ana Li", 1, 2030, "Visa"),
            (2, 2, "4111", "Ana Li", 12, 2030, "visa"),
            (3, 99, "5555", "Nobody", 5, 2030, "Visa"),
        ],
    )
    rows = reports.cards_per_customer(_customers(spark), cards).collect()
    counts = {r["customer_id"]: r["number_of_cards"] for r in rows}
    assert counts == {1: 0, 2: 2, 3: 0, 4: 0}
    assert rows[0]["customer_id"] == 4  # NULL name first


def test_sales_overview_empty_and_half_even(spark):
    empty = table(spark, "shop_purchase", [])
    r = sales.sales_overview(empty).first()
    assert r["total_orders"] == 0 and r["unique_customers"] == 0 and r["total_revenue"] == 0
    assert r["avg_order_value"] is None and r["latest_order"] is None
    rows = [
        (1, 1, 1, ts("2024-01-01 00:00:00"), money("2.00"), "cancelled"),
        (2, 1, 1, None, money("2.25"), None),
        (3, 2, 1, ts("2024-02-01 00:00:00"), money("2.00"), "completed"),
        (4, 2, 1, ts("2023-02-01 00:00:00"), money("2.25"), "refunded"),
    ]
    r = sales.sales_overview(table(spark, "shop_purchase", rows)).first()
    assert r["avg_order_value"] == Decimal("2.125000")
    assert r["avg_order_value_rounded"] == Decimal("2.12")  # half to even
    assert r["first_order"] == dt.datetime(2023, 2, 1) and r["unique_customers"] == 2


def test_top_products_ties_copies_and_unknown(spark):
    lines = table(
        spark,
        "shop_purchase_item",
        [
            (1, 1, 10, 3, money("1.00"), money("3.00")),
            (1, 1, 10, 3, money("1.00"), money("3.00")),  # export copy
            (2, 1, 11, 3, money("2.00"), money("6.00")),
            (3, 2, 12, 5, money("1.00"), money("5.00")),
            (4, 2, 99, 9, money("1.00"), money("9.00")),  # unknown product
        ],
    )
    products = table(
        spark,
        "shop_product",
        [(10, "A", None, money("1.00"), 1, None, None), (11, "B", None, money("1.00"), 1, None, None),
         (12, "C", None, money("1.00"), 1, None, None), (13, "D", None, money("1.00"), 1, None, None)],
    )
    rows = sales.top_selling_products(products, lines, k=2).collect()
    assert [(r["product_id"], r["total_sold"]) for r in rows] == [(12, 5), (10, 3)]
    assert rows[1]["revenue"] == Decimal("3.00")


def test_expiring_cards_window_and_bad_months(spark):
    cards = table(
        spark,
        "shop_card",
        [
            (1, 1, "4111222233334444", "A", 12, 2025, "Visa"),  # expired
            (2, 1, "4111222233335555", "A", 3, 2026, "Visa"),  # within three months
            (3, 9, "123", "B", 4, 2026, "Visa"),  # four months out; owner unknown
            (4, 1, "4111222233336666", "A", 0, 2025, "Visa"),  # invalid month
            (5, 1, "4111222233337777", "A", 13, 2025, "Visa"),  # invalid month
        ],
    )
    out = {r["card_id"]: r for r in reports.expiring_cards(cards, _customers(spark), dt.date(2025, 12, 31), 3).collect()}
    assert set(out) == {1, 2}
    assert out[1]["months_left"] == 0 and out[2]["months_left"] == 3
    assert out[1]["masked_card"] == "****4444" and out[1]["email"] == "zoe@example.test"
    wide = {r["card_id"]: r for r in reports.expiring_cards(cards, _customers(spark), dt.date(2025, 12, 31), 4).collect()}
    assert wide[3]["email"] is None and wide[3]["masked_card"] == "****123"


def test_sales_by_state_normalises_labels(spark):
    customers = table(
        spark,
        "shop_customer",
        [
            (1, "A", "B", "a@x.test", None, None, None, " ny ", None, None),
            (2, "C", "D", "c@x.test", None, None, None, "NY", None, None),
            (3, "E", "F", "e@x.test", None, None, None, "", None, None),
            (4, "G", "H", "g@x.test", None, None, None, None, None, None),
        ],
    )
    purchases = table(
        spark,
        "shop_purchase",
        [
            (1, 1, 1, None, money("1.00"), None),
            (2, 1, 1, None, money("2.00"), None),
            (3, 2, 1, None, money("3.00"), None),
            (4, 3, 1, None, money("4.00"), None),
            (5, 4, 1, None, money("5.00"), None),
            (6, 99, 1, None, money("6.00"), None),  # unknown customer: left out
        ],
    )
    got = {r["state"]: (r["orders"], r["buyers"], r["revenue"]) for r in sales.sales_by_state(customers, purchases).collect()}
    assert got == {"NY": (3, 2, Decimal("6.00")), "UNKNOWN": (2, 2, Decimal("9.00"))}


def test_status_variants_merge_and_null_stays(spark):
    purchases = table(
        spark,
        "shop_purchase",
        [
            (1, 1, 1, None, money("1.00"), "completed"),
            (2, 1, 1, None, money("2.00"), " Completed"),
            (3, 1, 1, None, money("3.00"), "COMPLETED\t"),
            (4, 1, 1, None, money("4.00"), None),
        ],
    )
    got = {r["status"]: (r["orders"], r["revenue"], r["share_of_orders"]) for r in sales.order_status_breakdown(purchases).collect()}
    assert got == {"completed": (3, Decimal("6.00"), 0.75), None: (1, Decimal("4.00"), 0.25)}


def test_product_lookup_of_unknown_and_repeated_ids(spark):
    products = table(spark, "shop_product", [(i, f"P{i}", None, money("1.00"), i, None, None) for i in (1, 2, 3)])
    ids = spark.createDataFrame([(2,), (2,), (3,), (99,), (None,)], "product_id long")
    found = reports.product_stock_lookup(products, ids).collect()
    assert sorted(map(tuple, found)) == [(2, "P2", 2), (3, "P3", 3)]


def test_email_lookup_ignores_case_accents_and_white_space(spark):
    emails = spark.createDataFrame([(" ZOE@example.test\t",), ("zoë@example.test",), ("nobody@example.test",), (None,)], "email string")
    assert sorted(map(tuple, reports.customer_email_lookup(_customers(spark), emails).collect())) == [(1, "zoe@example.test")]


def _orders(spark):
    """Orders of known and unknown customers and cards, one without a date."""
    orders = [(10, 1, 1, ts("2024-01-01 08:00:00"), money("5.00"), "completed"), (11, 1, 2, None, money("7.00"), None)]
    orders += [(12, 1, 99, ts("2024-01-02 08:00:00"), money("9.00"), "shipped"), (13, 77, 1, None, money("1.00"), None)]
    orders += [(14, 4, 1, ts("2024-01-03 08:00:00"), money("2.50"), "pending")]
    # Made-up card numbers.
    cards = [(1, 1, "4111 1111 1111 1234", "Z", 1, 2030, "Visa"), (2, 3, "987", "A", 1, 2030, "amex")]
    return table(spark, "shop_purchase", orders), table(spark, "shop_card", cards)


def test_purchase_history_needs_a_known_customer_and_card(spark):
    purchases, cards = _orders(spark)
    rows = reports.customer_purchase_history(_customers(spark), purchases, cards).collect()
    assert [(r["purchase_id"], r["customer_id"], r["last_name"]) for r in rows] == [
        (14, 4, None), (10, 1, "Östberg"), (11, 1, "Östberg")  # newest first, without a date last
    ]
    assert rows[1]["masked_card"].endswith("1234") and "4111" not in rows[1]["masked_card"]
    assert rows[1]["purchase_day"] == "2024-01-01" and rows[2]["purchase_day"] is None
    one = reports.customer_purchase_history(_customers(spark), purchases, cards, customer_id=1).collect()
    assert [r["purchase_id"] for r in one] == [10, 11]


def test_spend_counts_the_orders_of_the_history(spark):
    rows = reports.customer_spend_summary(_customers(spark), *_orders(spark)).collect()
    found = {r["customer_id"]: (r["customer_name"], r["total_purchases"], r["total_spent"]) for r in rows}
    assert found == {1: ("ZOË ÖSTBERG", 2, money("12.00")), 4: (None, 1, money("2.50"))}


def test_orders_count_repeated_lines_once(spark):
    purchases, _ = _orders(spark)
    lines = [(i, order, 1, 1, money("1.00"), money("1.00")) for i, order in ((1, 10), (1, 10), (2, 10), (3, 13), (4, 55))]
    found = reports.order_line_summary(_customers(spark), purchases, table(spark, "shop_purchase_item", lines)).collect()
    assert [(r["purchase_id"], r["customer"], r["items_in_order"]) for r in found] == [(10, "Zoë Östberg", 2)]


def test_stock_of_products_without_category_or_price(spark):
    rows = [(1, "A", None, money("1.00"), 5, "Toys", None), (2, "B", None, None, -2, "TOYS", None), (3, "C", None, None, 1, None, None)]
    found = reports.category_stock_summary(table(spark, "shop_product", rows)).collect()
    assert [(r["category"], r["product_count"], r["total_stock"]) for r in found] == [(None, 1, 1), ("TOYS", 2, 3)]
    assert found[0]["avg_price"] is None and found[1]["avg_price"] == 1


def test_row_counts_of_all_tables(spark):
    purchases, cards = _orders(spark)
    tables = {name: table(spark, name, []) for name in ("shop_staff", "shop_product")}
    lines = [(1, 10, 1, 1, money("1.00"), money("1.00"))] * 2 + [(2, 10, 1, 1, money("1.00"), money("1.00"))]
    tables |= {"shop_customer": _customers(spark), "shop_card": cards, "shop_purchase": purchases}
    tables["shop_purchase_item"] = table(spark, "shop_purchase_item", lines)
    assert tuple(reports.table_row_counts(tables).first()) == (4, 2, 0, 0, 5, 2)


def test_monthly_categories_merge_spellings_within_an_order(spark):
    when = [ts("2024-01-05"), ts("2024-02-05")]
    purchases = [(i + 1, 1, 1, when[i], money("1.00"), "completed") for i in range(2)]
    lines = [(1, 1, 1, 1, money("2.00"), money("2.00")), (2, 1, 2, 2, money("1.00"), money("2.00"))]
    lines += [(3, 2, 1, 4, money("1.00"), money("4.00")), (4, 2, 3, 8, money("1.00"), money("8.00"))]
    products = [(i + 1, "P", None, money("1.00"), 1, c, None) for i, c in enumerate(["Café", "CAFE", None])]
    found = sales.monthly_revenue_by_category(
        table(spark, "shop_purchase", purchases), table(spark, "shop_purchase_item", lines), table(spark, "shop_product", products)
    )
    rows = {(r["month"].month, r["category"]): (r["units"], int(r["revenue"]), r["orders"]) for r in found.collect()}
    assert rows == {(1, "CAFE"): (3, 4, 1), (2, "Café"): (4, 4, 1), (2, None): (8, 8, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    sums = [step for step in plan if "Aggregate" in step and "sum(" in step]
    assert sums and not any("SortAggregate" in step for step in sums)
