"""Sales reports over order headers and order lines.

Stored order totals and stored line subtotals are summed as they are; the two need not
reconcile.  Every order status counts as revenue.  Line reports first drop repeated
export copies of a line (one shuffle on the evenly spread line id), then aggregate with
map-side partial aggregation before any join, so a best seller on a tenth of all lines
never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.text import ci_ai, full_name, month_start, ustrip
from shoplake.operators.ordering import with_position
from shoplake.sources.tables import distinct_lines, read_table


def sales_overview(purchase: DataFrame) -> DataFrame:
    """One row: orders, distinct buyers, revenue, mean order value, first and last order."""
    agg = purchase.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.max("purchase_date").alias("latest_order"),
        F.min("purchase_date").alias("first_order"),
    )
    exact_mean = F.col("_sum") / F.col("_n")
    return agg.select(
        "total_orders",
        "unique_customers",
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
        exact_mean.cast("decimal(14,6)").alias("avg_order_value"),
        "latest_order",
        "first_order",
        F.bround(exact_mean, 2).cast("decimal(14,2)").alias("avg_order_value_rounded"),
    )


def line_totals_by_product(lines: DataFrame) -> DataFrame:
    """Units and line revenue per product id over distinct lines."""
    return (
        distinct_lines(lines.select("purchase_item_id", "product_id", "quantity", "subtotal"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )


def top_selling_products(product: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most units sold (ties by smaller id), with line revenue."""
    per_product = line_totals_by_product(lines)
    return (
        per_product.join(product.select("product_id", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("units").alias("total_sold"),
            "revenue",
        )
        .orderBy(F.col("total_sold").desc(), "product_id")
        .limit(k)
    )


def daily_sales_totals(purchase: DataFrame) -> DataFrame:
    """Per calendar day of purchase_date: orders, distinct buyers, stored revenue."""
    return (
        purchase.filter(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def monthly_revenue_by_category(purchase: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """Line units, revenue and distinct orders per month and category group.

    Spellings are compared once per product.  Order lines carry the smallest spelling of their category and the
    number of their own, which group faster than text under a collation.
    """
    dated = purchase.filter(F.col("purchase_date").isNotNull()).select(
        "purchase_id", month_start("purchase_date").alias("month")
    )
    keyed = product.select("product_id", "category", ci_ai("category").alias("_key"))
    spellings = keyed.groupBy("_key").agg(F.array_sort(F.collect_set("category")).alias("_spellings"))
    spellings = spellings.withColumn("_group", F.get("_spellings", F.lit(0)))
    cats = keyed.join(spellings, "_key", "left").select(
        "product_id", "_group", F.array_position("_spellings", F.col("category")).alias("_spelling")
    )
    totals = (
        distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id", "quantity", "subtotal"))
        .join(dated, "purchase_id")
        .join(cats, "product_id")
        .groupBy("month", "_group")
        .agg(
            F.min("_spelling").alias("_spelling"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
            F.count_distinct("purchase_id").alias("orders"),
        )
    )
    category = F.get("_spellings", (F.col("_spelling") - 1).cast("int")).alias("category")
    return totals.join(spellings.select("_group", "_spellings"), "_group", "left").select(
        "month", category, "units", "revenue", "orders"
    )


def category_revenue_share(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Each category group's share of line revenue, ranked by revenue."""
    per_product = line_totals_by_product(lines)
    per_cat = (
        per_product.join(product.select("product_id", "category"), "product_id")
        .groupBy(ci_ai("category").alias("_key"))
        .agg(F.min("category").alias("category"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        .drop("_key")
    )
    ranked = with_position(per_cat, [F.col("revenue").desc(), F.col("category").asc_nulls_first()], "rank")
    total = ranked.agg(F.sum("revenue").alias("_all"))
    return ranked.crossJoin(total).select(  # the total is a single row
        "category",
        "revenue",
        (F.col("revenue").cast("double") / F.col("_all").cast("double")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def sales_by_state(customer: DataFrame, purchase: DataFrame) -> DataFrame:
    """Orders, buyers and stored revenue per normalised customer state.

    Purchases are summed per customer before the join, so the join sees one row per buyer.
    """
    per_customer = purchase.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    state = F.upper(ustrip(F.col("state")))
    labelled = customer.select(
        "customer_id", F.when(state.isNull() | (state == ""), F.lit("UNKNOWN")).otherwise(state).alias("state")
    )
    return (
        per_customer.join(labelled, "customer_id")
        .groupBy("state")
        .agg(
            F.sum("orders").alias("orders"),
            F.count(F.lit(1)).alias("buyers"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def normalized_status(c="status"):
    return F.lower(ustrip(F.col(c)))


def order_status_breakdown(purchase: DataFrame) -> DataFrame:
    """Orders, revenue and share of orders per status, spelling variants merged."""
    per_status = purchase.groupBy(normalized_status().alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    total = per_status.agg(F.sum("orders").alias("_all"))
    return per_status.crossJoin(total).select(  # the total is a single row
        "status", "orders", "revenue", (F.col("orders") / F.col("_all")).alias("share_of_orders")
    )


def top_customers_by_spend(customer: DataFrame, purchase: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the largest stored spend, ties by smaller id."""
    per_customer = purchase.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend")
    )
    top = (
        per_customer.join(customer.select("customer_id", full_name("first_name", "last_name").alias("customer_name")), "customer_id")
        .orderBy(F.col("spend").desc(), "customer_id")
        .limit(k)
    )
    # At most k rows remain, so numbering them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("spend").desc(), "customer_id")).alias("rank"),
        "customer_id",
        "customer_name",
        "orders",
        "spend",
    )


def product_sales_rank_by_category(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Sold products ranked by units within their category group (ties by id).

    Ranks come from one global position in (category, units desc, id) order minus the
    position where the category starts, so a large category is never ranked in one task.
    """
    sold = line_totals_by_product(lines).join(product.select("product_id", "category"), "product_id")
    sold = sold.withColumn("_key", ci_ai("category"))
    ranked = with_position(sold, [F.col("_key").asc_nulls_first(), F.col("units").desc(), F.col("product_id")], "_pos")
    groups = ranked.groupBy(F.col("_key").alias("_gkey")).agg(
        F.min("category").alias("_label"), F.min("_pos").alias("_start")
    )
    return ranked.join(groups, ranked["_key"].eqNullSafe(groups["_gkey"])).select(
        F.col("_label").alias("category"),
        "product_id",
        "units",
        "revenue",
        (F.col("_pos") - F.col("_start") + 1).cast("int").alias("rank"),
    )


def basket_size_distribution(purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of orders (and their units) for each count of distinct lines per order."""
    per_order = (
        distinct_lines(lines.select("purchase_item_id", "purchase_id", "quantity"))
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return (
        purchase.select("purchase_id")
        .join(per_order, "purchase_id", "left")
        .select(
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        )
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
    )


def product_price_drift(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: line unit prices against the catalog price.

    Lines are first counted per (product, unit price): a product has few distinct unit
    prices, so this collapses the line table map-side before the join to the catalog.
    """
    per_price = (
        distinct_lines(lines.select("purchase_item_id", "product_id", "unit_price"))
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    priced = product.filter(F.col("price").isNotNull()).select("product_id", "price")
    j = per_price.join(priced, "product_id")
    return j.groupBy("product_id").agg(
        F.first("price").alias("price"),
        F.sum("_n").alias("lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum(F.when(F.col("unit_price") < F.col("price"), F.col("_n")).otherwise(0)).alias("below_price_lines"),
        F.sum(F.when(F.col("unit_price") > F.col("price"), F.col("_n")).otherwise(0)).alias("above_price_lines"),
        (F.sum(F.col("unit_price") * F.col("_n")).cast("double") / F.sum("_n")).alias("mean_unit_price"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def sales_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_overview(read_table(spark, root, "shop_purchase"))


def top_selling_products_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_selling_products(read_table(spark, root, "shop_product"), read_table(spark, root, "shop_purchase_item"), k)


def daily_sales_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_totals(read_table(spark, root, "shop_purchase"))


def monthly_revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_category(
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        read_table(spark, root, "shop_product"),
    )


def category_revenue_share_job(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue_share(read_table(spark, root, "shop_purchase_item"), read_table(spark, root, "shop_product"))


def sales_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_state(read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_purchase"))


def order_status_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_breakdown(read_table(spark, root, "shop_purchase"))


def top_customers_by_spend_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_customers_by_spend(read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_purchase"), k)


def product_sales_rank_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return product_sales_rank_by_category(
        read_table(spark, root, "shop_product"), read_table(spark, root, "shop_purchase_item")
    )


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_purchase_item"))


def product_price_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return product_price_drift(read_table(spark, root, "shop_product"), read_table(spark, root, "shop_purchase_item"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each report returns.


SALES_OVERVIEW_SQL = f"""
SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       coalesce(sum(total_amount), 0) AS total_revenue,
       {_q.avg_half_up('total_amount', 6)} AS avg_order_value,
       max(purchase_date) AS latest_order, min(purchase_date) AS first_order,
       {_q.avg_half_even_cents('total_amount')} AS avg_order_value_rounded
FROM shop_purchase
"""

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT l.product_id, p.product_name, sum(l.quantity) AS total_sold, sum(l.subtotal) AS revenue
FROM {_q.DISTINCT_LINES} l JOIN shop_product p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name
ORDER BY total_sold DESC, l.product_id LIMIT 5
"""

DAILY_SALES_TOTALS_SQL = """
SELECT CAST(purchase_date AS DATE) AS day, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(total_amount) AS revenue
FROM shop_purchase WHERE purchase_date IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT {_q.month_start('p.purchase_date')} AS month, min(pr.category) AS category, sum(l.quantity) AS units,
       sum(l.subtotal) AS revenue, count(DISTINCT l.purchase_id) AS orders
FROM {_q.DISTINCT_LINES} l
JOIN shop_purchase p ON p.purchase_id = l.purchase_id
JOIN shop_product pr ON pr.product_id = l.product_id
WHERE p.purchase_date IS NOT NULL
GROUP BY 1, {_q.fold_key('pr.category')}
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (
  SELECT min(pr.category) AS category, sum(l.subtotal) AS revenue
  FROM {_q.DISTINCT_LINES} l JOIN shop_product pr ON pr.product_id = l.product_id
  GROUP BY {_q.fold_key('pr.category')})
SELECT category, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
"""

SALES_BY_STATE_SQL = f"""
SELECT CASE WHEN upper({_q.ustrip('c.state')}) IS NULL OR upper({_q.ustrip('c.state')}) = '' THEN 'UNKNOWN'
            ELSE upper({_q.ustrip('c.state')}) END AS state,
       count(*) AS orders, count(DISTINCT p.customer_id) AS buyers, sum(p.total_amount) AS revenue
FROM shop_purchase p JOIN shop_customer c ON c.customer_id = p.customer_id
GROUP BY 1
"""

ORDER_STATUS_BREAKDOWN_SQL = f"""
SELECT lower({_q.ustrip('status')}) AS status, count(*) AS orders, sum(total_amount) AS revenue,
       count(*) / (SELECT count(*) FROM shop_purchase) AS share_of_orders
FROM shop_purchase GROUP BY 1
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.spend DESC, s.customer_id) AS INTEGER) AS rank, s.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, s.orders, s.spend
FROM (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend FROM shop_purchase GROUP BY 1) s
JOIN shop_customer c ON c.customer_id = s.customer_id
ORDER BY s.spend DESC, s.customer_id LIMIT 10
"""

PRODUCT_SALES_RANK_BY_CATEGORY_SQL = f"""
WITH sold AS (
  SELECT l.product_id, pr.category, {_q.fold_key('pr.category')} AS k, sum(l.quantity) AS units,
         sum(l.subtotal) AS revenue
  FROM {_q.DISTINCT_LINES} l JOIN shop_product pr ON pr.product_id = l.product_id
  GROUP BY l.product_id, pr.category)
SELECT min(category) OVER (PARTITION BY k) AS category, product_id, units, revenue,
       CAST(row_number() OVER (PARTITION BY k ORDER BY units DESC, product_id) AS INTEGER) AS rank
FROM sold
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT coalesce(l.lines, 0) AS lines, count(*) AS orders, sum(coalesce(l.units, 0)) AS units
FROM shop_purchase p
LEFT JOIN (SELECT purchase_id, count(*) AS lines, sum(quantity) AS units FROM {_q.DISTINCT_LINES} d
           GROUP BY purchase_id) l ON l.purchase_id = p.purchase_id
GROUP BY 1
"""

PRODUCT_PRICE_DRIFT_SQL = f"""
SELECT p.product_id, p.price, count(*) AS lines, min(l.unit_price) AS min_unit_price,
       max(l.unit_price) AS max_unit_price,
       count(*) FILTER (WHERE l.unit_price < p.price) AS below_price_lines,
       count(*) FILTER (WHERE l.unit_price > p.price) AS above_price_lines,
       avg(l.unit_price) AS mean_unit_price
FROM {_q.DISTINCT_LINES} l JOIN shop_product p ON p.product_id = l.product_id
WHERE p.price IS NOT NULL
GROUP BY p.product_id, p.price
"""


# ---------------------------------------------------------------------------------------
# Payment and order-outcome mixes.

RETURN_STATUSES = ("cancelled", "refunded")


def payment_method_mix(purchase: DataFrame, card: DataFrame) -> DataFrame:
    """Orders, buyers and stored revenue per card type (stripped, lower-cased); purchases
    whose card is not stored count under 'unknown'.  Purchases are reduced per card
    before the join, so the join sees one row per used card."""
    per_card = purchase.groupBy("card_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    types = card.select("card_id", F.lower(ustrip(F.col("card_type"))).alias("_type"))
    joined = per_card.join(types, "card_id", "left").withColumn(
        "card_type", F.coalesce(F.col("_type"), F.lit("unknown"))
    )
    return joined.groupBy("card_type").agg(
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def monthly_status_mix(purchase: DataFrame) -> DataFrame:
    """Per calendar month of dated purchases and normalised status: orders, stored revenue
    and the share of the month's orders."""
    per = (
        purchase.filter(F.col("purchase_date").isNotNull())
        .groupBy(month_start("purchase_date").alias("month"), normalized_status().alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    totals = per.groupBy(F.col("month").alias("_m")).agg(F.sum("orders").alias("_month_orders"))
    return per.join(totals, per["month"] == totals["_m"]).select(
        "month", "status", "orders", "revenue", (F.col("orders") / F.col("_month_orders")).alias("share_of_orders")
    )


def product_return_rate(purchase: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """Per stored product with lines: distinct lines, lines on orders that ended cancelled
    or refunded, and their share; orders with NULL status count as not returned."""
    returned = purchase.select(
        "purchase_id", F.coalesce(normalized_status().isin(*RETURN_STATUSES), F.lit(False)).alias("_returned")
    )
    per = (
        distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id"))
        .join(returned, "purchase_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_returned"), F.lit(1))).alias("returned_lines"),
        )
    )
    return per.join(product.select("product_id"), "product_id", "left_semi").withColumn(
        "return_rate", F.col("returned_lines") / F.col("lines")
    )


def payment_method_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_mix(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_card"))


def monthly_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_status_mix(read_table(spark, root, "shop_purchase"))


def product_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return product_return_rate(
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        read_table(spark, root, "shop_product"),
    )


PAYMENT_METHOD_MIX_SQL = f"""
SELECT coalesce(lower({_q.ustrip('k.card_type')}), 'unknown') AS card_type, count(*) AS orders,
       count(DISTINCT p.customer_id) AS buyers, sum(p.total_amount) AS revenue
FROM shop_purchase p LEFT JOIN shop_card k ON k.card_id = p.card_id
GROUP BY 1
"""

MONTHLY_STATUS_MIX_SQL = f"""
SELECT {_q.month_start('purchase_date')} AS month, lower({_q.ustrip('status')}) AS status, count(*) AS orders,
       sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY {_q.month_start('purchase_date')}) AS share_of_orders
FROM shop_purchase WHERE purchase_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_RETURN_RATE_SQL = f"""
SELECT l.product_id, count(*) AS lines,
       count(*) FILTER (WHERE lower({_q.ustrip('p.status')}) IN ('cancelled', 'refunded')) AS returned_lines,
       count(*) FILTER (WHERE lower({_q.ustrip('p.status')}) IN ('cancelled', 'refunded')) / count(*) AS return_rate
FROM (SELECT DISTINCT * FROM shop_purchase_item) l LEFT JOIN shop_purchase p ON p.purchase_id = l.purchase_id
WHERE l.product_id IN (SELECT product_id FROM shop_product)
GROUP BY l.product_id
"""
