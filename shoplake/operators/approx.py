"""Approximate and sampled sales statistics.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are mergeable, so they aggregate map-side and shuffle only small
sketches.  Sampling is a deterministic hash of the purchase id and a seed, so the same
seed keeps the same purchases however the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import month_start
from shoplake.operators.sales import normalized_status
from shoplake.sources.tables import distinct_lines, read_table

# Relative standard deviation of the distinct-count sketch: 1% keeps a 5% error bound
# five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Counters of the frequent-items sketch.
TRACKED_ITEMS = 10_000


def approx_distinct_buyers_by_month(purchase: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per calendar month of dated purchases."""
    return (
        purchase.filter(F.col("purchase_date").isNotNull())
        .groupBy(month_start("purchase_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate"))
    )


def approx_order_value_quantiles(purchase: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored totals per status."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = purchase.groupBy(normalized_status().alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return agg.select(
        "status",
        "orders",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_products(lines: DataFrame, phi: float = 0.01) -> DataFrame:
    """Products carrying at least ``phi`` of all units sold over distinct lines.

    Every unit goes through a frequent-items sketch, whose size doesn't grow with the number of products.
    With ``TRACKED_ITEMS`` counters its estimates are at most 0.022 % of all units too high and never
    too low, so no heavy product is missed.
    """
    units = distinct_lines(lines.select("purchase_item_id", "product_id", "quantity")).filter(F.col("quantity") > 0)
    units = units.select("product_id", F.explode(F.sequence(F.lit(1), "quantity")))
    most = min(TRACKED_ITEMS, math.ceil(1 / phi) + 1)
    found = units.agg(
        F.expr(f"approx_top_k(product_id, {most}, {TRACKED_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    return (
        found.select(F.explode("_top").alias("_found"), "_n")
        .filter(F.col("_found.count") >= F.lit(phi) * F.col("_n"))
        .select(F.col("_found.item").alias("product_id"), F.col("_found.count").cast("double").alias("units_estimate"))
    )


def sample_mask(key: str, fraction: float, seed: int):
    """True for a key kept by independent Bernoulli(fraction) sampling, decided by a
    seeded 64-bit hash so the choice depends only on the key and the seed."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    unit = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_revenue_estimate(purchase: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly revenue estimated from a hash sample of dated purchases."""
    kept = purchase.filter(F.col("purchase_date").isNotNull() & sample_mask("purchase_id", fraction, seed))
    return kept.groupBy(month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        (F.sum("total_amount").cast("double") / F.lit(fraction)).alias("revenue_estimate"),
    )


def approx_distinct_buyers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_by_month(read_table(spark, root, "shop_purchase"))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(read_table(spark, root, "shop_purchase"))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    return approx_heavy_hitter_products(read_table(spark, root, "shop_purchase_item"), phi)


def sampled_revenue_estimate_job(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sampled_revenue_estimate(read_table(spark, root, "shop_purchase"), fraction, seed)
