"""Catalog and customer reports: listings, lookups, searches and per-group summaries.

Each report is a function of DataFrames returning a lazy DataFrame; ``*_job`` wrappers
read the tables under a data root.  Aggregations run before joins wherever the join key
is unique on the other side, so the big side is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.fold import fold, fold_text
from shoplake.functions.text import ci_ai, email_key, full_name, mask_card, na_if_blank, preview, ustrip
from shoplake.operators.ordering import with_position
from shoplake.sources.tables import distinct_lines, latest_purchase_time, read_table, shop_tables

# Stock bands of the catalog report.
LOW_STOCK = 10


def customer_listing(customer: DataFrame) -> DataFrame:
    """All customers, newest registration first, with display name, phone and location."""
    city, state = F.col("city"), F.col("state")
    has_both = city.isNotNull() & state.isNotNull() & (city != "") & (state != "")
    return customer.select(
        "customer_id",
        full_name("first_name", "last_name").alias("name"),
        "email",
        na_if_blank("phone").alias("phone"),
        "city",
        "state",
        "registration_date",
        F.when(has_both, F.concat(city, F.lit(", "), state)).otherwise(F.lit("N/A")).alias("location"),
    ).orderBy(F.col("registration_date").desc_nulls_last(), "customer_id")


def stock_band(stock: Column, low: int = LOW_STOCK) -> Column:
    """'Out of Stock' at 0, 'Low Stock' below ``low`` (negative too), else 'In Stock'."""
    return (
        F.when(stock == 0, F.lit("Out of Stock"))
        .when(stock < low, F.lit("Low Stock"))
        .otherwise(F.lit("In Stock"))
    )


def product_catalog_report(product: DataFrame, low: int = LOW_STOCK) -> DataFrame:
    """All products with a stock band, by category and name (case and accent blind)."""
    return product.orderBy(
        ci_ai("category").asc_nulls_first(), ci_ai("product_name").asc_nulls_first(), "product_id"
    ).select(
        "product_id",
        "product_name",
        na_if_blank("category").alias("category"),
        "price",
        "stock_quantity",
        stock_band(F.col("stock_quantity"), low).alias("status"),
    )


def product_stock_lookup(product: DataFrame, ids: DataFrame) -> DataFrame:
    """Name and stock of the stored products whose id is in ``ids.product_id``.

    A semi join returns each product once however often its id is requested.
    """
    wanted = ids.select(F.col("product_id").cast("long").alias("product_id"))
    return product.join(wanted, "product_id", "left_semi").select("product_id", "product_name", "stock_quantity")


def customer_email_lookup(customer: DataFrame, emails: DataFrame) -> DataFrame:
    """Customers whose stripped email equals a requested one, ignoring case and accents."""
    wanted = emails.select(email_key(ustrip(F.col("email"))).alias("_key"))
    stored = customer.withColumn("_key", email_key(ustrip(F.col("email"))))
    return stored.join(wanted, "_key", "left_semi").select("customer_id", "email")


def customer_purchase_history(
    customer: DataFrame, purchase: DataFrame, card: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Orders with the paying card masked, newest first; all customers when id is None.

    The card is joined on card_id alone: it may belong to another customer.
    """
    p = purchase
    c = customer.select("customer_id", "first_name", "last_name")
    if customer_id is not None:
        p = p.filter(F.col("customer_id") == F.lit(customer_id))
        c = c.filter(F.col("customer_id") == F.lit(customer_id))
    cards = card.select("card_id", "card_type", "card_number")
    joined = p.join(c, "customer_id").join(cards, "card_id")
    masked = mask_card("card_number")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "purchase_id",
        "purchase_date",
        "total_amount",
        "status",
        "card_type",
        masked.alias("masked_card"),
        F.date_format("purchase_date", "yyyy-MM-dd").alias("purchase_day"),
        F.concat(F.col("card_type"), F.lit(" "), masked).alias("payment"),
    ).orderBy(F.col("purchase_date").desc_nulls_last(), "purchase_id")


def customer_spend_summary(customer: DataFrame, purchase: DataFrame, card: DataFrame) -> DataFrame:
    """Order count and spend per customer over the purchase-history rows.

    Purchases with an unknown card are dropped by a semi join, aggregated per customer
    (partial aggregation map-side, so a hot customer costs one row per task), and only
    then joined to the customers.
    """
    per_customer = (
        purchase.join(card.select("card_id"), "card_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_purchases"), F.sum("total_amount").alias("total_spent"))
    )
    return per_customer.join(customer.select("customer_id", "first_name", "last_name"), "customer_id").select(
        "customer_id",
        F.upper(full_name("first_name", "last_name")).alias("customer_name"),
        "total_purchases",
        "total_spent",
    )


def category_list(product: DataFrame) -> DataFrame:
    """Distinct non-null categories (case and accent blind), numbered from 1 in order."""
    groups = (
        product.filter(F.col("category").isNotNull())
        .groupBy(ci_ai("category").alias("_key"))
        .agg(F.min("category").alias("category"))
    )
    # The group count is the number of distinct categories; positions are still computed
    # without a single-task window.
    return (
        with_position(groups, ["_key"], "position")
        .select(F.col("position").cast("int").alias("position"), "category")
        .orderBy("position")
    )


def category_like(category: Column, term: str) -> Column:
    """Substring match of ``term`` in ``category``, case and accent blind; '%' and '_'
    in the term are wildcards, every other character is literal."""
    escape = "\u0001"
    pattern = "".join(escape + ch if ch == escape else ch for ch in fold_text(term))
    return F.like(fold(category), F.lit("%" + pattern + "%"), F.lit(escape))


def category_product_search(product: DataFrame, term: str) -> DataFrame:
    """Products whose non-null category contains ``term``, by name, with a preview."""
    return (
        product.filter(F.col("category").isNotNull() & category_like(F.col("category"), term))
        .orderBy(ci_ai("product_name").asc_nulls_first(), "product_id")
        .select(
            "product_id",
            "product_name",
            "description",
            "price",
            "stock_quantity",
            preview("description").alias("preview"),
        )
    )


def cards_per_customer(customer: DataFrame, card: DataFrame) -> DataFrame:
    """Stored cards per customer, zero included, ordered by name then id."""
    counts = card.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_cards"))
    return (
        customer.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
        .join(counts, "customer_id", "left")
        .select("customer_id", "customer_name", F.coalesce("number_of_cards", F.lit(0)).alias("number_of_cards"))
        .orderBy(ci_ai("customer_name").asc_nulls_first(), "customer_id")
    )


def category_stock_summary(product: DataFrame) -> DataFrame:
    """Per category group: product count, mean non-null price (6 places), total stock."""
    return (
        product.groupBy(ci_ai("category").alias("_key"))
        .agg(
            F.min("category").alias("category"),
            F.count(F.lit(1)).alias("product_count"),
            F.avg("price").alias("avg_price"),
            F.sum("stock_quantity").cast("long").alias("total_stock"),
        )
        .orderBy(F.col("_key").asc_nulls_first())
        .drop("_key")
    )


def order_line_summary(customer: DataFrame, purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with lines and a known customer: buyer, time, total and line count."""
    per_order = distinct_lines(lines.select("purchase_item_id", "purchase_id")).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("items_in_order")
    )
    return (
        purchase.select("purchase_id", "customer_id", "purchase_date", "total_amount")
        .join(per_order, "purchase_id")
        .join(customer.select("customer_id", full_name("first_name", "last_name").alias("customer")), "customer_id")
        .select("purchase_id", "customer", "purchase_date", "total_amount", "items_in_order")
        .orderBy(F.col("purchase_date").desc_nulls_last(), "purchase_id")
    )


def table_row_counts(tables) -> DataFrame:
    """One row with the size of each stored table; repeated line copies count once."""
    counts = [
        tables["shop_customer"].agg(F.count(F.lit(1)).alias("customers")),
        tables["shop_card"].agg(F.count(F.lit(1)).alias("credit_cards")),
        tables["shop_staff"].agg(F.count(F.lit(1)).alias("staff_members")),
        tables["shop_product"].agg(F.count(F.lit(1)).alias("products")),
        tables["shop_purchase"].agg(F.count(F.lit(1)).alias("purchases")),
        tables["shop_purchase_item"].agg(F.count_distinct("purchase_item_id").alias("purchase_items")),
    ]
    out = counts[0]
    for one_row in counts[1:]:
        out = out.crossJoin(one_row)  # one-row aggregates: the product is one row
    return out


def unsold_products(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored products that appear on no order line.

    The line side is first reduced to its distinct product ids (collapsed map-side, so a
    best seller on a tenth of all lines costs nothing), then anti-joined.
    """
    sold = lines.select("product_id").distinct()
    return product.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price", "stock_quantity", "date_added"
    )


def customers_without_purchases(customer: DataFrame, purchase: DataFrame, card: DataFrame) -> DataFrame:
    """Stored customers named by no purchase, with their number of stored cards."""
    buyers = purchase.select("customer_id").distinct()
    cards = card.groupBy("customer_id").agg(F.count(F.lit(1)).alias("card_count"))
    return (
        customer.select("customer_id", "email", "registration_date")
        .join(buyers, "customer_id", "left_anti")
        .join(cards, "customer_id", "left")
        .select("customer_id", "email", "registration_date", F.coalesce("card_count", F.lit(0)).alias("card_count"))
    )


def expiring_cards(card: DataFrame, customer: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """Cards expired or expiring within ``months`` of ``as_of``, with the owner's email."""
    as_of = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    now_index = as_of.year * 12 + as_of.month
    left = F.col("expiry_year") * 12 + F.col("expiry_month") - F.lit(now_index)
    due = card.filter(F.col("expiry_month").between(1, 12)).withColumn("months_left", left.cast("int"))
    due = due.filter(F.col("months_left") <= months)
    return due.join(customer.select("customer_id", "email"), "customer_id", "left").select(
        "card_id", "customer_id", "email", mask_card("card_number").alias("masked_card"), "months_left"
    )


def staff_payroll_by_role(staff: DataFrame) -> DataFrame:
    """Head count and salary totals per role group (case and accent blind)."""
    return (
        staff.groupBy(ci_ai("role").alias("_key"))
        .agg(
            F.min("role").alias("role"),
            F.count(F.lit(1)).alias("staff"),
            F.count("salary").alias("paid_staff"),
            F.sum("salary").alias("total_salary"),
            F.avg("salary").alias("avg_salary"),
        )
        .drop("_key")
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def customer_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_listing(read_table(spark, root, "shop_customer"))


def product_catalog_report_job(spark: SparkSession, root: str) -> DataFrame:
    return product_catalog_report(read_table(spark, root, "shop_product"))


def customer_purchase_history_job(spark: SparkSession, root: str, customer_id: int | None = None) -> DataFrame:
    return customer_purchase_history(
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_card"),
        customer_id,
    )


def customer_spend_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_summary(
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_card"),
    )


def category_list_job(spark: SparkSession, root: str) -> DataFrame:
    return category_list(read_table(spark, root, "shop_product"))


def cards_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return cards_per_customer(read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_card"))


def category_stock_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return category_stock_summary(read_table(spark, root, "shop_product"))


def order_line_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_summary(
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
    )


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(shop_tables(spark, root))


def unsold_products_job(spark: SparkSession, root: str) -> DataFrame:
    return unsold_products(read_table(spark, root, "shop_product"), read_table(spark, root, "shop_purchase_item"))


def customers_without_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_purchases(
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_card"),
    )


def expiring_cards_job(spark: SparkSession, root: str, as_of: dt.date | None = None, months: int = 3) -> DataFrame:
    as_of = as_of or latest_purchase_time(spark, root).date()
    return expiring_cards(read_table(spark, root, "shop_card"), read_table(spark, root, "shop_customer"), as_of, months)


def staff_payroll_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_payroll_by_role(read_table(spark, root, "shop_staff"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns.


CUSTOMER_LISTING_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS name, email,
       coalesce(nullif(phone, ''), 'N/A') AS phone, city, state, registration_date,
       CASE WHEN city IS NOT NULL AND state IS NOT NULL AND city <> '' AND state <> ''
            THEN city || ', ' || state ELSE 'N/A' END AS location
FROM shop_customer
ORDER BY registration_date DESC NULLS LAST, customer_id
"""

PRODUCT_CATALOG_REPORT_SQL = """
SELECT product_id, product_name, coalesce(nullif(category, ''), 'N/A') AS category, price, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock' WHEN stock_quantity < 10 THEN 'Low Stock'
            ELSE 'In Stock' END AS status
FROM shop_product
"""

CUSTOMER_PURCHASE_HISTORY_SQL = """
SELECT p.customer_id, c.first_name, c.last_name, p.purchase_id, p.purchase_date, p.total_amount, p.status,
       k.card_type, '****' || right(k.card_number, 4) AS masked_card,
       strftime(p.purchase_date, '%Y-%m-%d') AS purchase_day,
       k.card_type || ' ' || '****' || right(k.card_number, 4) AS payment
FROM shop_purchase p
JOIN shop_customer c ON c.customer_id = p.customer_id
JOIN shop_card k ON k.card_id = p.card_id
ORDER BY p.purchase_date DESC NULLS LAST, p.purchase_id
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT p.customer_id, upper(c.first_name || ' ' || c.last_name) AS customer_name,
       count(*) AS total_purchases, sum(p.total_amount) AS total_spent
FROM shop_purchase p
JOIN shop_customer c ON c.customer_id = p.customer_id
JOIN shop_card k ON k.card_id = p.card_id
GROUP BY p.customer_id, c.first_name, c.last_name
"""

CATEGORY_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, category
FROM (SELECT {_q.fold_key('category')} AS k, min(category) AS category
      FROM shop_product WHERE category IS NOT NULL GROUP BY 1)
ORDER BY position
"""

CARDS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, count(k.card_id) AS number_of_cards
FROM shop_customer c LEFT JOIN shop_card k ON k.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

CATEGORY_STOCK_SUMMARY_SQL = f"""
SELECT min(category) AS category, count(*) AS product_count,
       {_q.avg_half_up('price', 6)} AS avg_price, sum(stock_quantity) AS total_stock
FROM shop_product GROUP BY {_q.fold_key('category')}
"""

ORDER_LINE_SUMMARY_SQL = """
SELECT p.purchase_id, c.first_name || ' ' || c.last_name AS customer, p.purchase_date, p.total_amount,
       l.items_in_order
FROM shop_purchase p
JOIN shop_customer c ON c.customer_id = p.customer_id
JOIN (SELECT purchase_id, count(DISTINCT purchase_item_id) AS items_in_order
      FROM shop_purchase_item GROUP BY purchase_id) l ON l.purchase_id = p.purchase_id
ORDER BY p.purchase_date DESC NULLS LAST, p.purchase_id
"""

TABLE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM shop_customer) AS customers,
       (SELECT count(*) FROM shop_card) AS credit_cards,
       (SELECT count(*) FROM shop_staff) AS staff_members,
       (SELECT count(*) FROM shop_product) AS products,
       (SELECT count(*) FROM shop_purchase) AS purchases,
       (SELECT count(DISTINCT purchase_item_id) FROM shop_purchase_item) AS purchase_items
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price, stock_quantity, date_added
FROM shop_product p
WHERE NOT EXISTS (SELECT 1 FROM shop_purchase_item l WHERE l.product_id = p.product_id)
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT c.customer_id, c.email, c.registration_date,
       (SELECT count(*) FROM shop_card k WHERE k.customer_id = c.customer_id) AS card_count
FROM shop_customer c
WHERE NOT EXISTS (SELECT 1 FROM shop_purchase p WHERE p.customer_id = c.customer_id)
"""

EXPIRING_CARDS_SQL = f"""
WITH now AS (SELECT CAST({_q.LATEST_PURCHASE} AS DATE) AS d)
SELECT k.card_id, k.customer_id, c.email, '****' || right(k.card_number, 4) AS masked_card,
       CAST(k.expiry_year * 12 + k.expiry_month - (year(now.d) * 12 + month(now.d)) AS INTEGER) AS months_left
FROM shop_card k CROSS JOIN now
LEFT JOIN shop_customer c ON c.customer_id = k.customer_id
WHERE k.expiry_month BETWEEN 1 AND 12
  AND k.expiry_year * 12 + k.expiry_month - (year(now.d) * 12 + month(now.d)) <= 3
"""

STAFF_PAYROLL_BY_ROLE_SQL = f"""
SELECT min(role) AS role, count(*) AS staff, count(salary) AS paid_staff, sum(salary) AS total_salary,
       {_q.avg_half_up('salary', 6)} AS avg_salary
FROM shop_staff GROUP BY {_q.fold_key('role')}
"""
