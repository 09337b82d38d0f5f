"""Serving pending orders from stock, one after the other in effect, many at a time in practice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import ustrip
from shoplake.operators.ordering import running_in_slices, sliced_by, with_position
from shoplake.session import fresh_dir, shared_dir, table_path
from shoplake.sources.tables import distinct_lines, read_table, stored, write_new


def order_needs(purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """What each pending order needs: (purchase_id, turn, product_id, need).  Turns go by purchase date, NULL
    last, then by purchase id."""
    pending = purchase.filter(F.lower(ustrip("status")) == "pending").select(
        "purchase_id", F.col("purchase_date").isNull().alias("_undated"), "purchase_date"
    )
    turns = with_position(pending, ["_undated", "purchase_date", "purchase_id"], "turn").select("purchase_id", "turn")
    lines = distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id", "quantity"))
    return (
        lines.filter(F.col("quantity") > 0)
        .join(turns, "purchase_id")
        .groupBy("purchase_id", "turn", "product_id")
        .agg(F.sum("quantity").alias("need"))
    )


def allocate(needs: DataFrame, product: DataFrame) -> DataFrame:
    """``needs`` with ``filled`` and ``short`` (too little of this product was left at the order's turn).

    An order is filled whole or takes nothing.  Each round settles every order whose fate doesn't depend on
    open ones: filled if stock lasts even when all open orders before it are filled, refused if some
    product is short even when none of them is.  The first open order is always settled, so the rounds
    end, with the result of serving one order at a time.  Products with enough stock for all orders never
    decide anything and stay out of the rounds.  Settled orders leave them once the stock of later orders
    is reduced by what they took.
    """
    shared_dir(needs.sparkSession)
    stock = product.select("product_id", F.col("stock_quantity").cast("long").alias("_stock"))
    totals = needs.groupBy("product_id").agg(F.sum("need").alias("_all")).join(stock, "product_id", "left")
    totals = totals.select("product_id", F.coalesce("_stock", F.lit(0)).alias("_stock"), "_all")
    rows = needs.join(totals, "product_id").withColumn("_scarce", F.col("_all") > F.col("_stock")).checkpoint()
    scarce = sliced_by(rows.filter("_scarce").drop("_scarce", "_all"), ["product_id", "turn"])
    taken = F.when(F.col("filled"), F.col("need")).otherwise(0)
    order = Window.partitionBy("purchase_id")
    # ``_stock`` is what the orders filled in earlier rounds left at the turn of the row.
    state = scarce.withColumn("filled", F.lit(None).cast("boolean"))
    settled = []
    while not settled or not state.filter("filled IS NULL").isEmpty():
        running = running_in_slices(
            state.filter("filled IS NULL OR filled").withColumns(
                {"_taken": taken, "_open": F.when(F.col("filled").isNull(), F.col("need")).otherwise(0)}
            ),
            ["product_id"], ["turn"], sums={"_taken_by": "_taken", "_open_by": "_open"},
        )
        judged = running.filter("filled IS NULL").withColumn("_stock", F.col("_stock") - F.col("_taken_by"))
        refused = F.max(F.col("need") > F.col("_stock")).over(order)
        sure = F.min(F.col("_open_by") <= F.col("_stock")).over(order)
        judged = judged.withColumn("filled", F.when(refused, False).when(sure, True)).select(*state.columns)
        state = stored(judged, "allocation-round")
        settled.append(state.filter("filled IS NOT NULL").select("purchase_id", "filled"))
    fates = reduce(DataFrame.union, settled).distinct()
    served = running_in_slices(
        scarce.join(fates, "purchase_id").withColumn("_taken", taken),
        ["product_id"], ["turn"], sums={"_taken_by": "_taken"},
    )
    short = F.col("need") > F.col("_stock") - (F.col("_taken_by") - F.col("_taken"))
    return (
        rows.select("purchase_id", "turn", "product_id", "need")
        .join(served.select("purchase_id", "product_id", short.alias("short")), ["purchase_id", "product_id"], "left")
        .join(fates, "purchase_id", "left")
        .withColumns({"short": F.coalesce("short", F.lit(False)), "filled": F.coalesce("filled", F.lit(True))})
    )


def pending_order_allocation(
    spark: SparkSession, purchase: DataFrame, lines: DataFrame, product: DataFrame, out_dir: str
) -> DataFrame:
    """Fill pending orders from stock, oldest first, and write the products with the stock that is left as the
    table ``shop_product`` below ``out_dir``.  Returns (purchase_id, filled, short_products)."""
    served = spark.read.parquet(write_new(allocate(order_needs(purchase, lines), product), f"{out_dir}/served"))
    used = served.filter("filled").groupBy("product_id").agg(F.sum("need").alias("_used"))
    left = (F.col("stock_quantity") - F.coalesce("_used", F.lit(0))).cast("int")
    rest = product.join(used, "product_id", "left").withColumn("stock_quantity", left).select(*product.columns)
    write_new(rest, table_path(out_dir, "shop_product"))
    short = F.when(F.first("filled"), F.lit(0)).otherwise(F.count_if("short")).cast("long")
    return served.groupBy("purchase_id").agg(F.first("filled").alias("filled"), short.alias("short_products"))


def pending_order_allocation_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return pending_order_allocation(
        spark,
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        read_table(spark, root, "shop_product"),
        out_dir or fresh_dir(spark, "allocation"),
    )
