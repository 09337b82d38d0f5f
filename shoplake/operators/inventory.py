"""Stock changes: set-stock requests, sold-unit decrements, and stock reconciliations.

A product table is never changed in place.  Each job computes the new stock per product
as a DataFrame and, when asked, writes the new product table and the refused requests
to new locations.  Per-product work is aggregation (``max_by``, ``sum``) with map-side
partial aggregation, so a product on a tenth of all requests costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.parse import is_integer_text
from shoplake.functions.text import local_timestamp, ustrip
from shoplake.operators.ingest import PRODUCT_COLUMNS, first_failure
from shoplake.operators.ordering import with_previous
from shoplake.session import fresh_dir, table_path
from shoplake.sources.tables import distinct_lines, latest_purchase_time, read_table, write_new

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _whole_number(text, low: int, high: int):
    """Sign-and-digits text within [low, high] as decimal(38,0), else NULL."""
    value = F.when(is_integer_text(text), text.try_cast("decimal(38,0)"))
    return F.when(value.between(F.lit(low), F.lit(high)), value)


def parse_stock_requests(requests: DataFrame) -> DataFrame:
    """Set-stock requests with ``product_id`` and ``new_stock`` as numbers, NULL where the text is none."""
    return requests.select(
        "src_row",
        _whole_number(ustrip("product_id"), LONG_MIN, LONG_MAX).cast("long").alias("product_id"),
        _whole_number(ustrip("new_stock"), INT_MIN, INT_MAX).cast("int").alias("new_stock"),
    )


def check_stock_requests(product: DataFrame, requests: DataFrame) -> DataFrame:
    """Every set-stock request with parsed ``product_id`` and ``new_stock`` and the first
    failed check as ``reason`` (NULL for a valid request)."""
    stored = product.select("product_id").withColumn("_known", F.lit(True))
    s = parse_stock_requests(requests).join(stored, "product_id", "left")
    reason = first_failure(
        [
            ("bad_product_id", F.col("product_id").isNull()),
            ("unknown_product", F.col("_known").isNull()),
            ("bad_stock", F.col("new_stock").isNull()),
            ("negative_stock", F.col("new_stock") < 0),
        ]
    )
    return s.select("src_row", "product_id", "new_stock", reason.alias("reason"))


def stock_level_update(product: DataFrame, parsed: DataFrame) -> DataFrame:
    """The product table after applying parsed requests: the last one per product with a stock of 0 or more wins.

    Requests are reduced to one per product before they meet the table, where those of unknown products drop out.
    """
    last = (
        parsed.filter(F.col("product_id").isNotNull() & (F.col("new_stock") >= 0))
        .groupBy("product_id")
        .agg(F.max_by("new_stock", "src_row").alias("_new"))
    )
    return product.join(last, "product_id", "left").select(
        *[F.coalesce("_new", "stock_quantity").alias(c) if c == "stock_quantity" else F.col(c) for c in PRODUCT_COLUMNS]
    )


def stock_change_log(product: DataFrame, checked: DataFrame) -> DataFrame:
    """For each valid request: product name, stock before (previous valid request of the
    product, or the stored stock) and after, per product in arrival order."""
    valid = checked.filter(F.col("reason").isNull()).select("src_row", "product_id", "new_stock")
    prev = with_previous(valid, ["product_id"], ["src_row"], "new_stock", "_prev")
    return prev.join(product.select("product_id", "product_name", "stock_quantity"), "product_id").select(
        "src_row",
        "product_id",
        "product_name",
        F.coalesce("_prev", "stock_quantity").cast("int").alias("stock_before"),
        F.col("new_stock").cast("int").alias("stock_after"),
    )


def sales_stock_decrement(product: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per product in the deltas: summed units, stock before and after, and outcome
    ('applied', 'insufficient_stock' or 'unknown_product')."""
    units = deltas.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    j = units.join(product.select("product_id", F.col("stock_quantity").alias("stock_before")), "product_id", "left")
    remaining = F.col("stock_before") - F.col("units")
    outcome = (
        F.when(F.col("stock_before").isNull(), F.lit("unknown_product"))
        .when(remaining < 0, F.lit("insufficient_stock"))
        .otherwise(F.lit("applied"))
    )
    return j.select(
        "product_id",
        F.col("units").cast("long").alias("units"),
        "stock_before",
        F.when(remaining >= 0, remaining).otherwise(F.col("stock_before")).cast("int").alias("stock_after"),
        outcome.alias("outcome"),
    )


def apply_stock_requests(spark: SparkSession, product: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Apply set-stock requests: write the new table ``shop_product`` and the invalid requests below
    ``out_dir``; return the new product table as written."""
    checked = check_stock_requests(product, requests)
    path = write_new(stock_level_update(product, parse_stock_requests(requests)), table_path(out_dir, "shop_product"))
    write_new(checked.filter(F.col("reason").isNotNull()).select("src_row", "reason"), f"{out_dir}/rejected")
    return spark.read.parquet(path)


def apply_stock_deltas(spark: SparkSession, product: DataFrame, deltas: DataFrame, out_dir: str) -> DataFrame:
    """Apply summed deltas: write the table ``shop_product`` (applied products get their new stock) and the
    refused products below ``out_dir``; return the per-product outcome."""
    outcome = spark.read.parquet(write_new(sales_stock_decrement(product, deltas), f"{out_dir}/outcome"))
    applied = outcome.filter(F.col("outcome") == "applied").select("product_id", F.col("stock_after").alias("_new"))
    new_product = product.join(applied, "product_id", "left").select(
        *[F.coalesce("_new", "stock_quantity").alias(c) if c == "stock_quantity" else F.col(c) for c in PRODUCT_COLUMNS]
    )
    write_new(new_product, table_path(out_dir, "shop_product"))
    write_new(outcome.filter(F.col("outcome") != "applied"), f"{out_dir}/refused")
    return outcome


def stock_delta_reconciliation(product: DataFrame, lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Units on distinct order lines against units recorded as deltas, per product."""
    sold = (
        distinct_lines(lines.select("purchase_item_id", "product_id", "quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    deducted = deltas.groupBy("product_id").agg(F.sum("quantity").alias("units_deducted"))
    both = sold.join(deducted, "product_id", "full")
    known = product.select("product_id").withColumn("known", F.lit(True))
    return both.join(known, "product_id", "left").select(
        "product_id",
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("units_deducted", F.lit(0)).cast("long").alias("units_deducted"),
        (F.coalesce("units_sold", F.lit(0)) - F.coalesce("units_deducted", F.lit(0))).cast("long").alias("gap"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def low_stock_reorder_list(
    product: DataFrame,
    purchase: DataFrame,
    lines: DataFrame,
    as_of: dt.datetime,
    window_days: int = 28,
    cover_days: int = 14,
) -> DataFrame:
    """Products whose stock covers fewer than ``cover_days`` days of recent sales.

    Only purchases in the window are read (the date filter reaches the Parquet scan),
    and lines are semi-joined to them before de-duplication and aggregation.
    """
    t = local_timestamp(as_of)
    recent = purchase.filter(
        (F.col("purchase_date") > t - F.make_interval(days=F.lit(window_days))) & (F.col("purchase_date") <= t)
    ).select("purchase_id")
    units = (
        distinct_lines(
            lines.select("purchase_item_id", "purchase_id", "product_id", "quantity").join(recent, "purchase_id", "left_semi")
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("recent_units"))
        .filter(F.col("recent_units") > 0)
    )
    rate = F.col("recent_units") / F.lit(float(window_days))
    return (
        units.join(product.select("product_id", "product_name", "stock_quantity"), "product_id")
        .withColumn("daily_rate", rate)
        .withColumn("days_of_cover", F.col("stock_quantity") / F.col("daily_rate"))
        .filter(F.col("days_of_cover") < cover_days)
        .select("product_id", "product_name", "stock_quantity", "recent_units", "daily_rate", "days_of_cover")
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def stock_level_update_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return apply_stock_requests(
        spark,
        read_table(spark, root, "shop_product"),
        read_table(spark, root, "stock_requests"),
        out_dir or fresh_dir(spark, "stock-level-update"),
    )


def stock_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    product = read_table(spark, root, "shop_product")
    return stock_change_log(product, check_stock_requests(product, read_table(spark, root, "stock_requests")))


def sales_stock_decrement_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return apply_stock_deltas(
        spark,
        read_table(spark, root, "shop_product"),
        read_table(spark, root, "stock_deltas"),
        out_dir or fresh_dir(spark, "sales-stock-decrement"),
    )


def stock_delta_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_delta_reconciliation(
        read_table(spark, root, "shop_product"),
        read_table(spark, root, "shop_purchase_item"),
        read_table(spark, root, "stock_deltas"),
    )


def low_stock_reorder_list_job(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | None = None,
    window_days: int = 28,
    cover_days: int = 14,
) -> DataFrame:
    return low_stock_reorder_list(
        read_table(spark, root, "shop_product"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_purchase_item"),
        as_of or latest_purchase_time(spark, root),
        window_days,
        cover_days,
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CHECKED_REQUESTS = f"""
WITH r AS (SELECT src_row, {_q.ustrip('product_id')} AS pt, {_q.ustrip('new_stock')} AS st FROM stock_requests),
p AS (
  SELECT src_row,
         CASE WHEN regexp_full_match(pt, '[+-]?[0-9]+')
               AND TRY_CAST(pt AS DECIMAL(38,0)) BETWEEN {LONG_MIN} AND {LONG_MAX}
              THEN TRY_CAST(pt AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(st, '[+-]?[0-9]+')
               AND TRY_CAST(st AS DECIMAL(38,0)) BETWEEN {INT_MIN} AND {INT_MAX}
              THEN TRY_CAST(st AS INTEGER) END AS new_stock
  FROM r)
SELECT src_row, product_id, new_stock,
       CASE WHEN product_id IS NULL THEN 'bad_product_id'
            WHEN product_id NOT IN (SELECT product_id FROM shop_product) THEN 'unknown_product'
            WHEN new_stock IS NULL THEN 'bad_stock'
            WHEN new_stock < 0 THEN 'negative_stock' END AS reason
FROM p
"""

STOCK_LEVEL_UPDATE_SQL = f"""
WITH c AS ({_CHECKED_REQUESTS}),
last AS (SELECT product_id, arg_max(new_stock, src_row) AS new_stock FROM c WHERE reason IS NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.description, p.price, coalesce(last.new_stock, p.stock_quantity) AS stock_quantity,
       p.category, p.date_added
FROM shop_product p LEFT JOIN last ON last.product_id = p.product_id
"""

STOCK_CHANGE_LOG_SQL = f"""
WITH c AS ({_CHECKED_REQUESTS})
SELECT c.src_row, c.product_id, p.product_name,
       CAST(coalesce(lag(c.new_stock) OVER (PARTITION BY c.product_id ORDER BY c.src_row), p.stock_quantity) AS INTEGER)
         AS stock_before,
       c.new_stock AS stock_after
FROM c JOIN shop_product p ON p.product_id = c.product_id
WHERE c.reason IS NULL
"""

SALES_STOCK_DECREMENT_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS units FROM stock_deltas GROUP BY product_id)
SELECT u.product_id, u.units, p.stock_quantity AS stock_before,
       CAST(CASE WHEN p.stock_quantity - u.units >= 0 THEN p.stock_quantity - u.units ELSE p.stock_quantity END
            AS INTEGER) AS stock_after,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.stock_quantity - u.units < 0 THEN 'insufficient_stock' ELSE 'applied' END AS outcome
FROM u LEFT JOIN shop_product p ON p.product_id = u.product_id
"""

STOCK_DELTA_RECONCILIATION_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS units_sold FROM (SELECT DISTINCT * FROM shop_purchase_item)
           GROUP BY product_id),
d AS (SELECT product_id, sum(quantity) AS units_deducted FROM stock_deltas GROUP BY product_id),
b AS (SELECT coalesce(s.product_id, d.product_id) AS product_id, coalesce(s.units_sold, 0) AS units_sold,
             coalesce(d.units_deducted, 0) AS units_deducted
      FROM s FULL OUTER JOIN d ON s.product_id = d.product_id)
SELECT product_id, units_sold, units_deducted, units_sold - units_deducted AS gap,
       product_id IN (SELECT product_id FROM shop_product) AS known
FROM b
"""

LOW_STOCK_REORDER_LIST_SQL = f"""
WITH t AS (SELECT {_q.LATEST_PURCHASE} AS now),
r AS (SELECT l.product_id, sum(l.quantity) AS recent_units
      FROM (SELECT DISTINCT * FROM shop_purchase_item) l JOIN shop_purchase p ON p.purchase_id = l.purchase_id, t
      WHERE p.purchase_date > t.now - INTERVAL 28 DAY AND p.purchase_date <= t.now
      GROUP BY l.product_id HAVING sum(l.quantity) > 0)
SELECT p.product_id, p.product_name, p.stock_quantity, r.recent_units, r.recent_units / 28.0 AS daily_rate,
       p.stock_quantity / (r.recent_units / 28.0) AS days_of_cover
FROM r JOIN shop_product p ON p.product_id = r.product_id
WHERE p.stock_quantity / (r.recent_units / 28.0) < 14
"""
