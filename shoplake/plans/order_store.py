"""Purchases and order lines stored in matching parts, for joins that move neither table.

Both tables are bucketed by ``purchase_id`` into the same number of parts.  Spark then joins, groups and removes
repeated lines part by part, without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import fresh_dir
from shoplake.sources.tables import read_table


def write_order_store(
    purchase: DataFrame, lines: DataFrame, out_dir: str, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write both tables unchanged, each in ``buckets`` parts by order, and return them as stored.

    They become external tables of the session's catalog under new names, as the catalog keeps the division; the files
    lie below ``out_dir``.  There are as many parts as shuffle partitions unless told otherwise.  Rows are dealt to
    their part before writing, so each part is one file.
    """
    spark = purchase.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run, stored = uuid.uuid4().hex, []
    for name, table in (("shop_purchase", purchase), ("shop_purchase_item", lines)):
        writer = table.repartition(count, "purchase_id").write.bucketBy(count, "purchase_id").sortBy("purchase_id")
        writer.option("path", f"{out_dir}/{name}").format("parquet").saveAsTable(f"{name}_{run}")
        stored.append(spark.table(f"{name}_{run}"))
    return stored[0], stored[1]


def order_line_totals(purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """Every purchase with its number of distinct lines, units and line total; zeros without lines.

    On tables from :func:`write_order_store` no row leaves its part."""
    # Copies of a line belong to one purchase, so the purchase may be part of the key.
    once = lines.dropDuplicates(["purchase_id", "purchase_item_id"])
    totals = once.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal").cast("decimal(20,2)").alias("line_total"),
    )
    joined = purchase.hint("merge").join(totals, "purchase_id", "left")
    zero = {"lines": F.lit(0).cast("long"), "units": F.lit(0).cast("long"), "line_total": F.lit(0).cast("decimal(20,2)")}
    return joined.select(
        "purchase_id", "customer_id", "total_amount", *[F.coalesce(c, value).alias(c) for c, value in zero.items()]
    )


def order_line_store_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store purchases and lines by order and join what was stored."""
    tables = [read_table(spark, root, name) for name in ("shop_purchase", "shop_purchase_item")]
    return order_line_totals(*write_order_store(*tables, out_dir or fresh_dir(spark, "orders")))


# Reference SQL (DuckDB).
ORDER_LINE_STORE_SQL = """
SELECT p.purchase_id, p.customer_id, p.total_amount, count(i.purchase_item_id) AS lines,
       coalesce(sum(i.quantity), 0)::BIGINT AS units, coalesce(sum(i.subtotal), 0)::DECIMAL(20,2) AS line_total
FROM shop_purchase p LEFT JOIN (SELECT DISTINCT * FROM shop_purchase_item) i USING (purchase_id)
GROUP BY p.purchase_id, p.customer_id, p.total_amount"""
