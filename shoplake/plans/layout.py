"""Physical layouts of the big tables: de-duplicated and clustered copies.

The exported line table repeats some rows; a clean copy is written once so later jobs
can skip the de-duplication shuffle.  Purchases are partitioned by year and month of
their date and sorted by customer within files, lines are sorted by purchase, so date
filters prune directories and key lookups skip row groups by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir
from shoplake.sources.tables import distinct_lines, read_table, write_clustered, write_new


def purchase_item_dedup(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write the line table without repeated export copies to ``out_dir/shop_purchase_item``
    and a one-row report of removed copies to ``out_dir/report``.  Returns the written
    table and the number of removed copies."""
    path = write_new(distinct_lines(lines), f"{out_dir}/shop_purchase_item")
    clean = spark.read.parquet(path)
    report = lines.agg(F.count(F.lit(1)).alias("input_rows")).crossJoin(
        clean.agg(F.count(F.lit(1)).alias("output_rows"))
    )
    report = report.withColumn("removed_copies", F.col("input_rows") - F.col("output_rows"))
    report_path = write_new(report, f"{out_dir}/report")
    removed = spark.read.parquet(report_path).first()["removed_copies"]
    return clean, int(removed)


def clustered_table_write(spark: SparkSession, purchase: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write purchases by year/month of purchase_date sorted by customer_id, and lines
    sorted by purchase_id, to new folders below ``out_dir``; return purchases read back."""
    p_path = write_clustered(
        purchase,
        f"{out_dir}/shop_purchase",
        sort_by=["customer_id"],
        partition_exprs={"year": F.year("purchase_date"), "month": F.month("purchase_date")},
    )
    write_clustered(lines, f"{out_dir}/shop_purchase_item", sort_by=["purchase_id"])
    return spark.read.parquet(p_path).select(*SCHEMAS["shop_purchase"].fieldNames())


def purchase_item_dedup_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    clean, _ = purchase_item_dedup(spark, read_table(spark, root, "shop_purchase_item"), out_dir or fresh_dir(spark, "dedup"))
    return clean


def clustered_table_write_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return clustered_table_write(
        spark,
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        out_dir or fresh_dir(spark, "clustered"),
    )


# Reference SQL (DuckDB): the written tables read back equal these.
PURCHASE_ITEM_DEDUP_SQL = "SELECT DISTINCT * FROM shop_purchase_item"
CLUSTERED_TABLE_WRITE_SQL = "SELECT * FROM shop_purchase"
