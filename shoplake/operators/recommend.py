"""Product recommendations: what sells best lately, without what a customer already has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import elapsed_micros, local_timestamp
from shoplake.operators.customers import MICROS_PER_DAY
from shoplake.operators.ordering import with_position, with_running
from shoplake.session import shared_dir
from shoplake.sources.tables import distinct_lines, latest_purchase_time, read_table

# A sale counts half as much when it is this much older.
HALF_LIFE_DAYS = 180


def customer_product_recommendations(
    purchase: DataFrame, lines: DataFrame, cut: dt.datetime, k: int = 10, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """The ``k`` best products that each customer has not bought before ``cut``, learned from the orders
    before it: (customer_id, rank, product_id).  A customer who lacks fewer than k products gets them all.

    Products are placed by units sold, recent ones weighing more.  A customer with b products finds k new ones
    among the first k + b places, so the candidates grow with the order lines and not with all pairs.
    """
    shared_dir(purchase.sparkSession)
    t = local_timestamp(cut)
    age = elapsed_micros(F.col("purchase_date"), t) / F.lit(half_life_days * MICROS_PER_DAY)
    # Whole weights add up exactly, in whatever order the rows arrive.
    weight = F.greatest(F.round(F.pow(F.lit(0.5), age) * 1_000_000), F.lit(1)).cast("decimal(7,0)")
    seen = purchase.filter(F.col("purchase_date") < t).select("purchase_id", "customer_id", weight.alias("_weight"))
    sold = distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id", "quantity")).join(seen, "purchase_id")
    pairs = sold.groupBy("customer_id", "product_id").agg(F.sum(F.col("quantity") * F.col("_weight")).alias("_units"))
    pairs = pairs.checkpoint()
    scores = pairs.groupBy("product_id").agg(F.sum("_units").alias("_units"))
    places = with_position(scores, [F.col("_units").desc(), "product_id"], "_place").select("product_id", "_place")
    places = places.checkpoint()
    bought = pairs.join(places, "product_id").select("customer_id", "_place")
    last = F.least(F.count(F.lit(1)) + k, F.lit(places.count()))
    candidates = bought.groupBy("customer_id").agg(last.alias("_last")).select(
        "customer_id", F.explode(F.sequence(F.lit(1).cast("long"), "_last")).alias("_place")
    )
    new = candidates.join(bought, ["customer_id", "_place"], "left_anti")
    ranked = with_running(new, ["customer_id"], ["_place"], count_name="rank").filter(F.col("rank") <= k)
    return ranked.join(places, "_place").select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id")


def customer_product_recommendations_job(
    spark: SparkSession, root: str, k: int = 10, cut: dt.datetime | None = None
) -> DataFrame:
    """``cut`` is by default 90 days before the latest purchase."""
    return customer_product_recommendations(
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        cut or latest_purchase_time(spark, root) - dt.timedelta(days=90),
        k,
    )
