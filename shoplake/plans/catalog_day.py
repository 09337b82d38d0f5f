"""A day's changes to the catalog, each step working on the product table that the step before it wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions import sqltext as _q
from shoplake.operators import ingest, inventory, reports
from shoplake.session import fresh_dir, table_path
from shoplake.sources.tables import latest_purchase_time, read_table, write_new


def daily_catalog_update(
    spark: SparkSession,
    product: DataFrame,
    submissions: DataFrame,
    stock_requests: DataFrame,
    deltas: DataFrame,
    as_of: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Add the submitted products, set stocks, subtract sold units, and list the final catalog.

    Every step writes to a new folder below ``out_dir``, with what it refused and why.  The final products
    are the table ``shop_product`` directly below ``out_dir``, which exists only once all steps succeeded
    and can be given to any report as its root.  The stored catalog is never touched.
    """
    added, stocked = f"{out_dir}/1-submissions", f"{out_dir}/2-stock"
    ingest.apply_product_intake(spark, product, submissions, as_of, added)
    inventory.apply_stock_requests(spark, read_table(spark, added, "shop_product"), stock_requests, stocked)
    inventory.apply_stock_deltas(spark, read_table(spark, stocked, "shop_product"), deltas, f"{out_dir}/3-sales")
    final = read_table(spark, f"{out_dir}/3-sales", "shop_product")
    write_new(final, table_path(out_dir, "shop_product"))
    return reports.product_catalog_report_job(spark, out_dir)


def daily_catalog_update_job(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    names = ("shop_product", "product_submissions", "stock_requests", "stock_deltas")
    tables = [read_table(spark, root, name) for name in names]
    return daily_catalog_update(
        spark, *tables, as_of or latest_purchase_time(spark, root), out_dir or fresh_dir(spark, "catalog-day")
    )


# Reference SQL (DuckDB).
DAILY_CATALOG_UPDATE_SQL = f"""
WITH outcome AS ({ingest.PRODUCT_INTAKE_SQL}),
added AS (
  SELECT product_id, product_name, category, price, stock_quantity FROM shop_product
  UNION ALL
  SELECT o.product_id, {_q.ustrip('product_name')}, {_q.ustrip('category')},
         round(TRY_CAST({_q.ustrip('price')} AS DECIMAL(38,10)), 2)::DECIMAL(10,2),
         TRY_CAST({_q.ustrip('stock_quantity')} AS INTEGER)
  FROM product_submissions s JOIN outcome o ON o.src_row = s.src_row WHERE o.reason IS NULL),
asked AS (
  SELECT TRY_CAST(p AS BIGINT) AS product_id, arg_max(TRY_CAST(n AS INTEGER), src_row) AS stock
  FROM (SELECT src_row, {_q.ustrip('product_id')} AS p, {_q.ustrip('new_stock')} AS n
        FROM stock_requests)
  WHERE regexp_full_match(p, '[+-]?[0-9]+') AND regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) >= 0
  GROUP BY 1),
stocked AS (SELECT a.* EXCLUDE (stock_quantity), coalesce(q.stock, a.stock_quantity) AS stock
            FROM added a LEFT JOIN asked q ON q.product_id = a.product_id),
sold AS (SELECT product_id, sum(quantity) AS units FROM stock_deltas GROUP BY 1),
final AS (SELECT s.*, CASE WHEN s.stock - d.units >= 0 THEN s.stock - d.units ELSE s.stock END AS stock_quantity
          FROM stocked s LEFT JOIN sold d ON d.product_id = s.product_id)
SELECT product_id, product_name, coalesce(nullif(category, ''), 'N/A') AS category, price,
       stock_quantity::INTEGER AS stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock' WHEN stock_quantity < 10 THEN 'Low Stock'
            ELSE 'In Stock' END AS status
FROM final
"""
