"""Market-basket analysis: product pairs and frequent itemsets.

A basket is the set of distinct products on one order's lines.  Products below the
support threshold are pruned first; pairs are then listed only inside small baskets, and
large baskets are counted through membership joins, so a basket holding a large share of
all lines is never expanded into all of its pairs.
Frequent itemsets of any size use Spark's distributed FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ordering import with_running
from shoplake.session import shared_dir
from shoplake.sources.tables import dealt, read_table


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (purchase_id, product_id) pairs; copies and repeats collapse map-side."""
    return lines.select("purchase_id", "product_id").filter(
        F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()


def product_pair_counts(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders, with each
    product's own order count.  Products on fewer orders than that are left out before pairs
    are formed, as none of their pairs can qualify."""
    rows = lines.count()
    items = baskets(dealt(lines, rows, "purchase_id"))
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    support = support.filter(F.col("orders") >= min_orders)
    frequent = dealt(items.join(support.select("product_id"), "product_id", "left_semi"), rows, "purchase_id")
    a = frequent.select("purchase_id", F.col("product_id").alias("product_a"))
    b = frequent.select("purchase_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "purchase_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    sa = support.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


def default_min_orders(basket_count: int) -> int:
    """0.2% of the baskets, rounded up, and at least 2."""
    return max(2, math.ceil(0.002 * basket_count))


def frequent_itemsets(lines: DataFrame, min_orders: int | None = None) -> DataFrame:
    """All product sets contained in at least ``min_orders`` baskets (FP-growth)."""
    sets = baskets(lines).groupBy("purchase_id").agg(F.collect_set("product_id").alias("items"))
    sets = sets.checkpoint()
    n = sets.count()
    if n == 0:
        return sets.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
    threshold = min_orders if min_orders is not None else default_min_orders(n)
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a basket below the
    # threshold makes that ceiling exactly the threshold despite rounding.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0).fit(sets)
    return model.freqItemsets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
    ).filter(F.col("orders") >= threshold)


def product_pair_counts_job(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return product_pair_counts(read_table(spark, root, "shop_purchase_item"), min_orders)


def frequent_itemsets_job(spark: SparkSession, root: str, min_orders: int | None = None) -> DataFrame:
    shared_dir(spark)
    return frequent_itemsets(read_table(spark, root, "shop_purchase_item"), min_orders)


# Reference SQL (DuckDB) of the pair counts with the default threshold.
PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, product_id FROM shop_purchase_item
           WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
       FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
       GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT pr.product_a, pr.product_b, pr.orders_together, sa.orders AS orders_a, sb.orders AS orders_b
FROM pr JOIN s sa ON sa.product_id = pr.product_a JOIN s sb ON sb.product_id = pr.product_b
"""


def product_cross_sell(lines: DataFrame, k: int = 5, min_orders: int = 2) -> DataFrame:
    """For each product, the ``k`` products most often bought in the same order (at least
    ``min_orders`` orders), ranked by shared orders, ties by smaller product id.

    Ranks within a product come from running counts over range slices, so a best seller
    paired with most of the catalog is split across tasks.
    """
    pairs = product_pair_counts(lines, min_orders)
    both_ways = pairs.select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("partner_id"), "orders_together"
    ).unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("partner_id"), "orders_together")
    )
    ranked = with_running(
        both_ways.withColumn("_neg", -F.col("orders_together")),
        ["product_id"],
        ["_neg", "partner_id"],
        count_name="rank",
    )
    return ranked.filter(F.col("rank") <= k).select(
        "product_id", "partner_id", "orders_together", F.col("rank").cast("int").alias("rank")
    )


def product_cross_sell_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return product_cross_sell(read_table(spark, root, "shop_purchase_item"), k)


PRODUCT_CROSS_SELL_SQL = f"""
WITH p AS ({PRODUCT_PAIR_COUNTS_SQL}),
b AS (SELECT product_a AS product_id, product_b AS partner_id, orders_together FROM p
      UNION ALL SELECT product_b, product_a, orders_together FROM p),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id)
                     AS INTEGER) AS rank FROM b)
SELECT product_id, partner_id, orders_together, rank FROM r WHERE rank <= 5
"""
