"""What customers buy after what: products of consecutive orders that many customers follow."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ordering import with_running
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

#: Share of the customers with orders that must follow a sequence, and the least number of them.
LEAST_SHARE, LEAST_CUSTOMERS = Fraction(1, 200), 3


def next_order_sequences(purchase: DataFrame, lines: DataFrame, min_customers: int | None = None) -> DataFrame:
    """Sequences of two or more products that at least ``min_customers`` customers bought in consecutive orders:
    (products, length, customers).

    An order is a dated purchase with a line; a customer's orders follow one another by date, then id.  A sequence
    occurs for a customer if one order holds its first product, the very next order the second, and so on.  It may
    repeat a product and may be of any length.  By default ``LEAST_SHARE`` of the customers with orders must follow it.

    Sequences grow by one order at a time.  Only those that enough customers follow are extended, and only with products
    that enough customers bought, as no other can lead to a result.
    """
    shared_dir(purchase.sparkSession)
    sold = lines.select("purchase_id", "product_id").distinct()
    dated = purchase.filter(F.col("purchase_date").isNotNull()).select("purchase_id", "customer_id", "purchase_date")
    orders = dated.join(sold, "purchase_id", "left_semi")
    # A customer with very many orders is spread over tasks here, and by order number below.
    numbered = with_running(orders, ["customer_id"], ["purchase_date", "purchase_id"], count_name="_order")
    steps = numbered.join(sold, "purchase_id").select("customer_id", "_order", "product_id").checkpoint()
    if min_customers is None:
        customers = steps.select("customer_id").distinct().count()
        min_customers = max(LEAST_CUSTOMERS, math.ceil(customers * LEAST_SHARE))

    def followed(found: DataFrame, by: str) -> DataFrame:
        counted = found.groupBy(by).agg(F.count_distinct("customer_id").alias("customers"))
        return counted.filter(F.col("customers") >= min_customers)

    steps = steps.join(followed(steps, "product_id"), "product_id", "left_semi").checkpoint()
    current = steps.select("customer_id", (F.col("_order") + 1).alias("_order"), F.array("product_id").alias("products"))
    results = []
    while True:
        longer = current.join(steps, ["customer_id", "_order"]).select(
            "customer_id", (F.col("_order") + 1).alias("_order"), F.array_append("products", F.col("product_id")).alias("products")
        )
        found = followed(longer, "products").checkpoint()
        results.append(found)
        if found.isEmpty():
            break
        current = longer.join(found, "products", "left_semi").checkpoint()
    return reduce(DataFrame.union, results).select("products", F.size("products").alias("length"), "customers")


def next_order_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return next_order_sequences(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_purchase_item"))
