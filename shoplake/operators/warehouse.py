"""Goods on their way: delivery times of orders, and each product's past stock rebuilt from the warehouse records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.text import elapsed_micros, month_start, ustrip
from shoplake.operators.ordering import with_running
from shoplake.session import shared_dir
from shoplake.sources.tables import dealt, distinct_lines, read_table, task_count

DAY_MICROS = 86_400_000_000


def order_deliveries(purchase: DataFrame, lines: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Dated orders with lines: purchase_id, customer_id, month and ``days`` until the last delivery.

    ``days`` is NULL while a line has no dispatch or a dispatch has not been delivered.  Repeated copies of a line
    count once.
    """
    rows = lines.count()
    sent = dealt(dispatches, rows, "purchase_item_id").groupBy("purchase_item_id").agg(
        F.max("delivered_at").alias("last"), F.count_if(F.col("delivered_at").isNull()).alias("on_the_way")
    )
    complete = F.coalesce(F.col("on_the_way") == 0, F.lit(False))
    sent_lines = distinct_lines(lines.select("purchase_item_id", "purchase_id"), rows).join(sent, "purchase_item_id", "left")
    per_order = (
        dealt(sent_lines, rows, "purchase_id")
        .groupBy("purchase_id")
        .agg(F.max("last").alias("last"), F.bool_and(complete).alias("complete"))
    )
    waited = elapsed_micros(F.col("purchase_date"), F.col("last")) / F.lit(DAY_MICROS)
    dated = purchase.filter(F.col("purchase_date").isNotNull())
    return dated.join(per_order, "purchase_id").select(
        "purchase_id",
        "customer_id",
        month_start("purchase_date").alias("month"),
        F.when(F.col("complete"), waited).alias("days"),
    )


def delivery_time_report(
    purchase: DataFrame, lines: DataFrame, customer: DataFrame, dispatches: DataFrame
) -> DataFrame:
    """Orders, delivered orders, and the exact median and 90th percentile of their days, per month and state.

    A customer without a state, or not stored, counts as 'UNKNOWN'.  Orders are ranked by their days over even
    slices, so a state with most of the orders does not end up in one task.
    """
    state = F.upper(ustrip("state"))
    states = customer.select("customer_id", F.when(state != "", state).alias("state"))
    orders = (
        order_deliveries(purchase, lines, dispatches)
        .join(states, "customer_id", "left")
        .select("purchase_id", "month", F.coalesce("state", F.lit("UNKNOWN")).alias("state"), "days")
    )
    group = ["month", "state"]
    order = [F.col("days").asc_nulls_last(), "purchase_id"]
    slices = task_count(purchase.sparkSession, purchase.count())
    ranked = with_running(orders, group, order, count_name="rank", slices=slices)
    sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("orders"), F.count("days").alias("delivered"))
    n, rank = F.col("delivered"), F.col("rank")
    middle = rank.between(F.floor((n + 1) / 2), F.floor(n / 2) + 1)
    return (
        ranked.join(sizes, group)
        .groupBy(*group, "orders", "delivered")
        .agg(
            F.avg(F.when(middle, F.col("days"))).alias("median_days"),
            F.max(F.when(rank == F.floor((9 * n + 9) / 10), F.col("days"))).alias("p90_days"),
        )
    )


def delivery_time_report_job(spark: SparkSession, root: str) -> DataFrame:
    names = ("shop_purchase", "shop_purchase_item", "shop_customer", "line_dispatches")
    return delivery_time_report(*[read_table(spark, root, name) for name in names])


def daily_movements(lines: DataFrame, dispatches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Units received and dispatched per product and day; dispatches of unknown lines are left out."""
    rows = lines.count()
    products = distinct_lines(lines.select("purchase_item_id", "product_id"), rows)
    none = F.lit(0).cast("long")
    out = dealt(dispatches, rows, "purchase_item_id").join(products, "purchase_item_id").select(
        "product_id", F.to_date("dispatched_at").alias("day"), none.alias("received"), F.col("quantity").alias("dispatched")
    )
    into = receipts.select(
        "product_id", F.to_date("received_at").alias("day"), F.col("quantity").alias("received"), none.alias("dispatched")
    )
    return dealt(out.unionByName(into), rows, "product_id", "day").groupBy("product_id", "day").agg(
        F.sum("received").alias("received"), F.sum("dispatched").alias("dispatched")
    )


def stock_history(product: DataFrame, lines: DataFrame, dispatches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each product's stock at the end of every month, counted back from today's, with the days it was sold out.

    Months run from the earliest movement of a stored product to the latest; without movements there are none.
    Movements are summed per day first, so the window over one product never holds more rows than there are days.
    """
    shared_dir(product.sparkSession)
    stored = product.select("product_id", "stock_quantity")
    moves = daily_movements(lines, dispatches, receipts).join(stored, "product_id", "left_semi").checkpoint()
    span = moves.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    every_month = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    none = F.lit(0).cast("long")
    # A row on the first of each month, so that no stretch of unchanged stock reaches into the next month.
    firsts = stored.crossJoin(span).select("product_id", every_month.alias("day"), none.alias("received"), none.alias("dispatched"))
    days = moves.unionByName(firsts)
    # Dealt by product once, for the sums, the window and the months alike.
    days = dealt(days, days.count(), "product_id").groupBy("product_id", "day").agg(
        F.sum("received").alias("received"), F.sum("dispatched").alias("dispatched")
    )
    by_day = Window.partitionBy("product_id").orderBy(F.col("day").desc())
    later = F.sum(F.col("received") - F.col("dispatched")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    month = F.trunc("day", "month")
    until = F.coalesce(F.lag("day").over(by_day), F.add_months(month, 1))
    stretches = days.select(
        "*", month.alias("month"), F.coalesce(later, none).alias("later"), F.date_diff(until, "day").alias("length")
    ).join(stored, "product_id")
    stock = F.col("stock_quantity") - F.col("later")
    return stretches.groupBy("product_id", "month").agg(
        F.sum("received").alias("received"),
        F.sum("dispatched").alias("dispatched"),
        F.max_by(stock, "day").alias("closing_stock"),
        F.sum(F.when(stock <= 0, F.col("length")).otherwise(0)).cast("int").alias("days_out"),
    )


def stock_history_job(spark: SparkSession, root: str) -> DataFrame:
    names = ("shop_product", "shop_purchase_item", "line_dispatches", "stock_receipts")
    return stock_history(*[read_table(spark, root, name) for name in names])


# Reference SQL (DuckDB).
DELIVERY_TIME_REPORT_SQL = f"""
WITH sent AS (SELECT purchase_item_id, max(delivered_at) AS last, bool_and(delivered_at IS NOT NULL) AS complete
              FROM line_dispatches GROUP BY 1),
per_order AS (SELECT i.purchase_id, max(s.last) AS last, bool_and(coalesce(s.complete, false)) AS complete
              FROM shop_purchase_item i LEFT JOIN sent s USING (purchase_item_id) GROUP BY 1),
waits AS (SELECT {_q.month_start('p.purchase_date')} AS month,
                 coalesce(nullif(upper({_q.ustrip('c.state')}), ''), 'UNKNOWN') AS state,
                 CASE WHEN o.complete THEN (epoch_us(o.last) - epoch_us(p.purchase_date)) / 86400000000 END AS days
          FROM shop_purchase p JOIN per_order o USING (purchase_id) LEFT JOIN shop_customer c USING (customer_id)
          WHERE p.purchase_date IS NOT NULL)
SELECT month, state, count(*) AS orders, count(days) AS delivered, median(days) AS median_days,
       list_sort(list(days) FILTER (WHERE days IS NOT NULL))[(9 * count(days) + 9) // 10] AS p90_days
FROM waits GROUP BY month, state"""

STOCK_HISTORY_SQL = """
WITH moves AS (
    SELECT product_id, received_at::DATE AS day, quantity AS received, 0 AS dispatched FROM stock_receipts
    UNION ALL
    SELECT i.product_id, d.dispatched_at::DATE, 0, d.quantity
    FROM line_dispatches d JOIN (SELECT DISTINCT * FROM shop_purchase_item) i USING (purchase_item_id)),
known AS (SELECT * FROM moves WHERE product_id IN (SELECT product_id FROM shop_product)),
calendar AS (SELECT unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY))::DATE AS day
             FROM known),
daily AS (SELECT product_id, day, sum(received) AS received, sum(dispatched) AS dispatched FROM known GROUP BY ALL),
stocks AS (
    SELECT p.product_id, c.day, coalesce(d.received, 0) AS received, coalesce(d.dispatched, 0) AS dispatched,
           p.stock_quantity - coalesce(sum(coalesce(d.received, 0) - coalesce(d.dispatched, 0)) OVER (
               PARTITION BY p.product_id ORDER BY c.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stock
    FROM shop_product p CROSS JOIN calendar c LEFT JOIN daily d ON d.product_id = p.product_id AND d.day = c.day)
SELECT product_id, date_trunc('month', day)::DATE AS month, sum(received)::BIGINT AS received,
       sum(dispatched)::BIGINT AS dispatched, arg_max(stock, day)::BIGINT AS closing_stock,
       count(*) FILTER (WHERE stock <= 0)::INTEGER AS days_out
FROM stocks GROUP BY 1, 2"""
