"""Customer accounts over time: merging accounts that share an email, and order gaps that grow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.text import elapsed_micros, email_key, local_timestamp, ustrip
from shoplake.operators.customers import MICROS_PER_DAY
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir, table_path
from shoplake.sources.tables import latest_purchase_time, read_table, write_new

# Text columns that a merged account takes over from the accounts merged into it.
FILLED_COLUMNS = ("first_name", "last_name", "phone", "address", "city", "state", "zip_code")


def _filled(c: str) -> Column:
    return F.coalesce(ustrip(F.col(c)) != "", F.lit(False))


def merged_accounts(customer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge accounts whose emails are equal, ignoring case, accents and surrounding white space.

    Returns the accounts that stay, with ``accounts`` (how many went into each), and the moves
    (customer_id, kept_id) of those that go.  The lowest id of a group stays and keeps its email; its other
    text columns, where NULL or blank, take the value of the lowest id that has one; its registration date
    is the earliest.  Blank emails match nothing.
    """
    keyed = customer.withColumn("_key", F.when(_filled("email"), email_key(ustrip("email"))))
    keyed = keyed.withColumn("_single", F.when(F.col("_key").isNull(), F.col("customer_id")))

    def best(c: str) -> Column:
        own = F.min_by(c, "customer_id")
        if c not in FILLED_COLUMNS:
            return own.alias(c)
        return F.coalesce(F.min_by(c, F.when(_filled(c), F.col("customer_id"))), own).alias(c)

    columns = [best(c) for c in customer.columns if c not in ("customer_id", "registration_date")]
    groups = keyed.groupBy("_key", "_single").agg(
        F.min("customer_id").alias("_kept"),
        *columns,
        F.min("registration_date").alias("registration_date"),
        F.count(F.lit(1)).alias("accounts"),
    )
    kept = groups.select(F.col("_kept").alias("customer_id"), *customer.columns[1:], "accounts")
    shared = groups.filter(F.col("accounts") > 1).select("_key", F.col("_kept").alias("kept_id"))
    moves = keyed.join(shared, "_key").filter(F.col("customer_id") != F.col("kept_id")).select("customer_id", "kept_id")
    return kept, moves


def customer_account_merge(
    spark: SparkSession, customer: DataFrame, card: DataFrame, purchase: DataFrame, out_dir: str
) -> DataFrame:
    """Write the merged customers, the cards and purchases renamed to the accounts that stay, and the moves
    as tables below ``out_dir``.  Returns the merged customers with their accounts, cards and orders."""
    kept, moves = merged_accounts(customer.select(*SCHEMAS["shop_customer"].fieldNames()))
    moves = spark.read.parquet(write_new(moves, table_path(out_dir, "merged_accounts")))
    kept = spark.read.parquet(write_new(kept, f"{out_dir}/accounts"))
    write_new(kept.drop("accounts"), table_path(out_dir, "shop_customer"))
    for table, rows, name in (("shop_card", card, "cards"), ("shop_purchase", purchase, "orders")):
        columns = SCHEMAS[table].fieldNames()
        moved = rows.join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
        written = spark.read.parquet(write_new(moved.select(*columns), table_path(out_dir, table)))
        counts = written.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
        kept = kept.join(counts, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return kept


def customer_churn_signal(purchase: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customers with at least three gaps between orders and a growing trend: the slope of the least-squares
    line through the gaps in time order, in days per order.

    The slope follows from how far the mean order time lies from the middle between first and last order,
    so one aggregation finds it, without sorting any customer's orders.  It is computed in whole
    microseconds: equal gaps give exactly 0.
    """
    ago = elapsed_micros(F.col("purchase_date"), local_timestamp(as_of)).cast("decimal(20,0)")
    days = F.lit(float(MICROS_PER_DAY))
    orders = purchase.filter(F.col("customer_id").isNotNull() & (F.col("purchase_date") <= local_timestamp(as_of)))
    per_customer = (
        orders.select("customer_id", ago.alias("_ago"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"), F.sum("_ago").alias("_sum"), F.min("_ago").alias("_last"),
            F.max("_ago").alias("_first"),
        )
        .withColumn("gaps", F.col("_n") - 1)
    )
    bend = F.lit(2) * F.col("_sum") - F.col("_n") * (F.col("_first") + F.col("_last"))
    gaps = F.col("gaps").cast("double")
    return per_customer.filter((F.col("gaps") >= 3) & (bend > 0)).select(
        "customer_id",
        "gaps",
        ((F.col("_first") - F.col("_last")).cast("double") / gaps / days).alias("mean_gap_days"),
        (F.lit(6.0) * bend.cast("double") / (gaps * (gaps * gaps - 1)) / days).alias("gap_trend"),
        (F.col("_last").cast("double") / days).alias("days_since_last"),
    )


def customer_account_merge_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return customer_account_merge(
        spark,
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "shop_card"),
        read_table(spark, root, "shop_purchase"),
        out_dir or fresh_dir(spark, "account-merge"),
    )


def customer_churn_signal_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return customer_churn_signal(read_table(spark, root, "shop_purchase"), as_of or latest_purchase_time(spark, root))


# Reference SQL (DuckDB).
CUSTOMER_CHURN_SIGNAL_SQL = f"""
WITH o AS (SELECT customer_id, epoch(purchase_date) AS t,
                  lag(epoch(purchase_date)) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS before,
                  row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date) - 1 AS i
           FROM shop_purchase WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL),
g AS (SELECT customer_id, count(*) AS gaps, avg((t - before) / 86400) AS mean_gap_days,
             regr_slope((t - before) / 86400, i) AS gap_trend,
             (epoch({_q.LATEST_PURCHASE}) - max(t)) / 86400 AS days_since_last
      FROM o WHERE i > 0 GROUP BY customer_id)
SELECT * FROM g WHERE gaps >= 3 AND gap_trend > 1e-9
"""


def _filled_sql(c: str) -> str:
    filled = f"{_q.ustrip(c)} <> ''"
    return f"coalesce(arg_min({c}, customer_id) FILTER ({filled}), min({c}) FILTER (customer_id = kept)) AS {c}"


CUSTOMER_ACCOUNT_MERGE_SQL = f"""
WITH k AS (SELECT *, CASE WHEN {_q.ustrip('email')} <> '' THEN {_q.fold_key(_q.ustrip('email'))}
                          ELSE 'single ' || customer_id END AS k FROM shop_customer),
m AS (SELECT *, min(customer_id) OVER (PARTITION BY k) AS kept FROM k),
cards AS (SELECT m.kept, count(*) AS n FROM shop_card c JOIN m ON m.customer_id = c.customer_id GROUP BY 1),
orders AS (SELECT m.kept, count(*) AS n FROM shop_purchase p JOIN m ON m.customer_id = p.customer_id GROUP BY 1),
g AS (SELECT kept, {', '.join(_filled_sql(c) for c in FILLED_COLUMNS)},
             min(email) FILTER (customer_id = kept) AS email, min(registration_date) AS registration_date,
             count(*) AS accounts
      FROM m GROUP BY kept)
SELECT g.kept AS customer_id, first_name, last_name, email, phone, address, city, state, zip_code,
       registration_date, accounts, coalesce(cards.n, 0) AS cards, coalesce(orders.n, 0) AS orders
FROM g LEFT JOIN cards ON cards.kept = g.kept LEFT JOIN orders ON orders.kept = g.kept
"""
