"""Purchases laid out for two kinds of search at once: by customer and by date.

Sorting by one column leaves the other scattered over all files.  Here both are cut into equal shares, and the bits of
the two share numbers alternate in one number, a Z-order curve.  Rows close on the curve are close in both columns, so
each file holds a narrow range of either, which Parquet statistics let a search skip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ordering import with_position
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir
from shoplake.sources.tables import read_table

#: Bits of each column's share number: 64 shares of each, enough for some thousand files.
SHARE_BITS = 6


def _share(value: Column, bounds: list) -> Column:
    """Which of the equal shares a value lies in; NULL lies in the first one."""
    below = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < value)
    return F.coalesce(F.size(below), F.lit(0))


def curve_position(table: DataFrame, first: str, second: str) -> Column:
    """The place of a row on the Z-order curve of two numeric columns."""
    points = [i / (1 << SHARE_BITS) for i in range(1, 1 << SHARE_BITS)]
    cuts = table.agg(*[F.percentile_approx(c, points, 10_000).alias(c) for c in (first, second)]).first()
    shares = [_share(F.col(c), sorted(set(cuts[c] or [0]))) for c in (first, second)]
    bits = [
        F.shiftleft(F.shiftright(share, bit).bitwiseAND(1), 2 * bit + 1 - side)
        for side, share in enumerate(shares)
        for bit in range(SHARE_BITS)
    ]
    return reduce(Column.bitwiseOR, bits)


def write_for_lookup(purchase: DataFrame, out_dir: str, files: int = 64) -> DataFrame:
    """Write purchases unchanged as ``files`` files of equal size (one per row if there are fewer rows) and list them:
    (file, rows, first_customer, last_customer, first_date, last_date)."""
    spark, columns = purchase.sparkSession, purchase.columns
    timed = purchase.withColumn("_time", F.unix_micros(F.col("purchase_date").cast("timestamp")))
    placed = timed.withColumn("_curve", curve_position(timed, "customer_id", "_time")).drop("_time")
    placed = with_position(placed, ["_curve", "purchase_id"], "_position")
    rows = purchase.count()
    count = max(1, min(files, rows))
    part = F.expr(f"int((_position - 1) * {count} div {max(rows, 1)})")
    placed.repartitionById(count, part).select(*columns).write.parquet(out_dir)
    return (
        spark.read.schema(purchase.schema)
        .parquet(out_dir)
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("customer_id").alias("first_customer"),
            F.max("customer_id").alias("last_customer"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
    )


def purchase_lookup_layout_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store purchases for searches by customer and by date, and report what each file covers."""
    purchase = read_table(spark, root, "shop_purchase").select(*SCHEMAS["shop_purchase"].fieldNames())
    return write_for_lookup(purchase, f"{out_dir or fresh_dir(spark, 'lookup')}/shop_purchase")
