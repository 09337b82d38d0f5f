"""Sales by month, state and category with every subtotal, from one pass over the order lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.text import ci_ai, month_start, ustrip
from shoplake.sources.tables import distinct_lines, read_table, stored, task_count

DIMENSIONS = ("month", "state", "category")
GROUP_COLUMNS = (*[f"by_{c}" for c in DIMENSIONS], *DIMENSIONS)


def category_labels(product: DataFrame) -> DataFrame:
    """(product_id, category) with all spellings of a category replaced by the smallest one."""
    keyed = product.select("product_id", "category", ci_ai("category").alias("_key"))
    labels = keyed.groupBy("_key").agg(F.min("category").alias("category"))
    return keyed.drop("category").join(labels, "_key").select("product_id", "category")


def _subsets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every subset of ``columns``.  ``by_<column>`` tells whether a column is in the subset; those
    that are not become NULL."""
    if not columns:
        return df
    subsets = [
        F.struct(*[F.lit(c in subset).alias(f"by_{c}") for c in columns],
                 *[(F.col(c) if c in subset else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in columns])
        for size in range(len(columns) + 1) for subset in combinations(columns, size)
    ]
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.explode(F.array(*subsets)).alias("_group")).select(*others, "_group.*")


def _groups_of(df: DataFrame, rows: int, key: str, count_name: str, fixed: Sequence[str] = ()) -> DataFrame:
    """Distinct values of ``key`` in every group of the cube; ``df`` has about ``rows`` rows.

    All rows of a value meet in one task first, so the rows of the subsets are never shuffled, and the number of tasks
    follows theirs.  No value of ``key`` may have several values in one of the ``fixed`` columns.  Counts then add up
    over these columns, and only the subsets of the others have to be told apart row by row.
    """
    free = [c for c in DIMENSIONS if c not in fixed]
    tasks = task_count(df.sparkSession, rows * 2 ** len(free))
    groups = _subsets(df.select(key, *DIMENSIONS).repartition(tasks, key), free).distinct()
    counts = groups.groupBy(*[c for c in groups.columns if c != key]).agg(F.count(key).alias(count_name))
    return _subsets(counts, fixed)


def sales_cube(purchase: DataFrame, lines: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Line revenue, distinct orders and distinct buyers for each subset of month, state and category.

    ``by_month``, ``by_state`` and ``by_category`` tell which of the three a row is grouped by; a column that it is
    not grouped by is NULL.  A NULL month (undated) or category (none stored) in a grouped column is a group of its
    own.  Repeated copies of a line count once, lines of unknown purchases are left out, and a customer without a
    state, or not stored, counts as 'UNKNOWN'.  Lines are summed per order and category before they meet their order,
    so a best seller costs no more than other products.
    """
    rows = lines.count()
    sold = distinct_lines(lines.select("purchase_item_id", "purchase_id", "product_id", "subtotal"), rows)
    sold = sold.groupBy("purchase_id", "product_id").agg(F.sum("subtotal").alias("revenue"))
    per_order = (
        sold.join(category_labels(product), "product_id", "left")
        .groupBy("purchase_id", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    state = F.upper(ustrip("state"))
    states = customer.select("customer_id", F.when(state != "", state).alias("state"))
    orders = (
        purchase.select("purchase_id", "customer_id", month_start("purchase_date").alias("month"))
        .join(states, "customer_id", "left")
        .withColumn("state", F.coalesce("state", F.lit("UNKNOWN")))
        .withColumn("once", F.count(F.lit(1)).over(Window.partitionBy("purchase_id")) == 1)
    )
    sold = stored(per_order.join(orders, "purchase_id"), "sales-cube")
    revenue = (
        sold.groupBy(*DIMENSIONS)
        .agg(F.sum("revenue").alias("revenue"))
        .cube(*DIMENSIONS)
        .agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in DIMENSIONS], F.sum("revenue").alias("revenue"))
    )
    once, repeated = sold.filter("once"), sold.filter("NOT once")
    counts = [
        # An order that is stored once has one month and one state.
        _groups_of(once, rows, "purchase_id", "orders", fixed=("month", "state")),
        _groups_of(repeated, repeated.count(), "purchase_id", "orders"),
        _groups_of(sold, rows, "customer_id", "buyers"),
    ]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, revenue)
    return parts.groupBy(*GROUP_COLUMNS).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"),
    )


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    names = ("shop_purchase", "shop_purchase_item", "shop_customer", "shop_product")
    return sales_cube(*[read_table(spark, root, name) for name in names])


# Reference SQL (DuckDB).
SALES_CUBE_SQL = f"""
WITH labels AS (
    SELECT product_id, min(category) OVER (PARTITION BY {_q.fold_key('category')}) AS category
    FROM shop_product WHERE category IS NOT NULL),
states AS (SELECT customer_id, nullif(upper({_q.ustrip('state')}), '') AS state FROM shop_customer),
sold AS (
    SELECT {_q.month_start('p.purchase_date')} AS month, coalesce(s.state, 'UNKNOWN') AS state, l.category,
           i.subtotal, p.purchase_id, p.customer_id
    FROM {_q.DISTINCT_LINES} i JOIN shop_purchase p USING (purchase_id)
    LEFT JOIN states s ON s.customer_id = p.customer_id LEFT JOIN labels l ON l.product_id = i.product_id)
SELECT grouping(month) = 0 AS by_month, grouping(state) = 0 AS by_state, grouping(category) = 0 AS by_category,
       month, state, category, sum(subtotal)::DECIMAL(20,2) AS revenue, count(DISTINCT purchase_id) AS orders,
       count(DISTINCT customer_id) AS buyers
FROM sold GROUP BY CUBE (month, state, category)"""
