"""Customer analytics: lifetime value, RFM, cohorts, repeat buyers, dormancy, running
spend, and identity checks (shared emails, shared cards, foreign-card purchases,
linked-identity clusters).

Purchases are aggregated per customer before any join with the customer table; the
partial aggregation runs map-side, so a reseller account holding a large share of all
orders never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.text import ci_ai, elapsed_micros, email_key, local_timestamp, month_start, remove_whitespace, ustrip
from shoplake.operators.components import connected_components
from shoplake.operators.ordering import with_position, with_running
from shoplake.session import shared_dir
from shoplake.sources.tables import latest_purchase_time, read_table

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``: elapsed time / 24 hours, rounded down."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def customer_lifetime_value(customer: DataFrame, purchase: DataFrame) -> DataFrame:
    """Per known buying customer: orders, spend, first/last order, mean days between."""
    per_customer = purchase.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.min("purchase_date").alias("first_order"),
        F.max("purchase_date").alias("last_order"),
        F.count("purchase_date").alias("_dated"),
    )
    gap = elapsed_micros(F.col("first_order"), F.col("last_order")) / F.lit(float(MICROS_PER_DAY))
    return per_customer.join(customer.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        "orders",
        "spend",
        "first_order",
        "last_order",
        F.when(F.col("_dated") >= 2, gap / (F.col("_dated") - 1)).cast("double").alias("mean_gap_days"),
    )


def _quintile(position: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (position - 1) / n)).cast("int")


def rfm_scores(purchase: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1..5) per buying customer.

    Quintiles come from exact positions in each sort order; positions are computed over
    range slices so the customer table is never sorted in a single task.
    """
    t = local_timestamp(as_of)
    per_customer = (
        purchase.filter(F.col("purchase_date").isNotNull() & (F.col("purchase_date") <= t))
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
        .withColumn("recency_days", whole_days(F.col("_last"), t))
        .drop("_last")
    )
    # Three orderings read the same per-customer table: materialise it once in the
    # shared checkpoint folder instead of re-aggregating the purchases for each.
    shared_dir(purchase.sparkSession)
    per_customer = per_customer.checkpoint()
    n = per_customer.agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_position(per_customer, ["recency_days", "customer_id"], "_pr")
    ranked = with_position(ranked, ["frequency", "customer_id"], "_pf")
    ranked = with_position(ranked, ["monetary", "customer_id"], "_pm")
    return ranked.crossJoin(n).select(  # n is a single row
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - _quintile(F.col("_pr"), F.col("_n"))).alias("r_score"),
        _quintile(F.col("_pf"), F.col("_n")).alias("f_score"),
        _quintile(F.col("_pm"), F.col("_n")).alias("m_score"),
    )


def _buyer_months(purchase: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs of dated purchases; at most one row per month per
    customer, so even a hot customer shrinks to a few dozen rows."""
    return (
        purchase.filter(F.col("purchase_date").isNotNull())
        .select("customer_id", month_start("purchase_date").alias("month"))
        .distinct()
    )


def cohort_retention(purchase: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying again k months later."""
    months = _buyer_months(purchase)
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = (
        months.join(firsts, "customer_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(purchase: DataFrame) -> DataFrame:
    """Per month: buyers, buyers who bought in an earlier month, and their share."""
    months = _buyer_months(purchase)
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("_first"))
    return (
        months.join(firsts, "customer_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("month") > F.col("_first"), F.lit(1))).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def dormant_customers(customer: DataFrame, purchase: DataFrame, as_of: dt.datetime, days: int = 180) -> DataFrame:
    """Stored customers whose last purchase up to ``as_of`` is older than ``days`` days."""
    t = local_timestamp(as_of)
    last = (
        purchase.filter(F.col("purchase_date").isNotNull() & (F.col("purchase_date") <= t))
        .groupBy("customer_id")
        .agg(F.max("purchase_date").alias("last_purchase"))
        .filter(F.col("last_purchase") < t - F.make_interval(days=F.lit(days)))
    )
    return last.join(customer.select("customer_id", "email"), "customer_id").select(
        "customer_id", "email", "last_purchase", whole_days(F.col("last_purchase"), t).alias("days_since")
    )


def running_customer_spend(purchase: DataFrame) -> DataFrame:
    """Each customer's order number and cumulative spend after each dated order.

    Running totals are computed over range slices of the (customer, date, id) order, so
    a customer with millions of orders is split across tasks.
    """
    dated = purchase.filter(F.col("purchase_date").isNotNull()).select(
        "purchase_id", "customer_id", "purchase_date", "total_amount"
    )
    run = with_running(
        dated,
        ["customer_id"],
        ["purchase_date", "purchase_id"],
        sums={"cumulative_spend": "total_amount"},
        count_name="order_number",
    )
    return run.select(
        "purchase_id",
        "customer_id",
        "purchase_date",
        F.col("order_number").cast("int").alias("order_number"),
        F.col("cumulative_spend").cast("decimal(20,2)").alias("cumulative_spend"),
    )


def customer_email_duplicates(customer: DataFrame) -> DataFrame:
    """Customers whose stripped emails match ignoring case and accents, in groups of 2+."""
    keyed = customer.filter(F.col("email").isNotNull()).select(
        "customer_id", email_key(ustrip(F.col("email"))).alias("_key")
    )
    groups = (
        keyed.groupBy("_key")
        .agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "_key").select("customer_id", "group_id", "group_size")


def shared_card_numbers(card: DataFrame) -> DataFrame:
    """Card numbers (white space removed) stored on two or more cards."""
    return (
        card.groupBy(remove_whitespace(F.col("card_number")).alias("card_number"))
        .agg(
            F.count(F.lit(1)).alias("card_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("card_id").alias("min_card_id"),
        )
        .filter(F.col("card_count") >= 2)
    )


def foreign_card_purchases(purchase: DataFrame, card: DataFrame) -> DataFrame:
    """Purchases paid with a stored card whose owner is not the buyer."""
    owners = card.select("card_id", F.col("customer_id").alias("card_owner_id"))
    return (
        purchase.join(owners, "card_id")
        .filter(F.col("card_owner_id") != F.col("customer_id"))
        .select("purchase_id", "customer_id", "card_id", "card_owner_id", "total_amount")
    )


# ---------------------------------------------------------------------------------------
# Linked identities: connected components over customer links.


def _star_edges(members: DataFrame, key: str) -> DataFrame:
    """Link every member of a key group to the group's smallest member.

    A star per group keeps the edge count linear in the group size, never all pairs.
    """
    heads = members.groupBy(key).agg(F.min("customer_id").alias("dst"))
    return members.join(heads, key).select(F.col("customer_id").alias("src"), "dst").filter(F.col("src") != F.col("dst"))


def identity_links(customer: DataFrame, card: DataFrame, purchase: DataFrame) -> DataFrame:
    """Undirected links between stored customers: equal card numbers (white space
    removed), equal stripped emails (case and accent blind), or a purchase paid with a
    card owned by the other customer.  Returned as distinct (src, dst) pairs, both ways."""
    stored = customer.select("customer_id")
    by_number = _star_edges(
        card.join(stored, "customer_id", "left_semi").select(
            "customer_id", remove_whitespace(F.col("card_number")).alias("_num")
        ).filter(F.col("_num").isNotNull()),
        "_num",
    )
    by_email = _star_edges(
        customer.filter(F.col("email").isNotNull()).select("customer_id", email_key(ustrip(F.col("email"))).alias("_em")),
        "_em",
    )
    owners = card.select("card_id", F.col("customer_id").alias("_owner"))
    by_use = (
        purchase.select("customer_id", "card_id")
        .join(owners, "card_id")
        .filter(F.col("_owner") != F.col("customer_id"))
        .select(F.col("customer_id").alias("src"), F.col("_owner").alias("dst"))
        .distinct()
        .join(stored.withColumnRenamed("customer_id", "src"), "src", "left_semi")
        .join(stored.withColumnRenamed("customer_id", "dst"), "dst", "left_semi")
    )
    one_way = by_number.unionByName(by_email).unionByName(by_use)
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def shared_card_identity_clusters(customer: DataFrame, card: DataFrame, purchase: DataFrame) -> DataFrame:
    """Customers linked by shared card numbers, emails or card use, in clusters of 2+."""
    comps = connected_components(identity_links(customer, card, purchase))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_purchase"))


def rfm_scores_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return rfm_scores(read_table(spark, root, "shop_purchase"), as_of or latest_purchase_time(spark, root))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "shop_purchase"))


def repeat_purchase_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate(read_table(spark, root, "shop_purchase"))


def dormant_customers_job(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, days: int = 180
) -> DataFrame:
    return dormant_customers(
        read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_purchase"), as_of or latest_purchase_time(spark, root), days
    )


def running_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return running_customer_spend(read_table(spark, root, "shop_purchase"))


def customer_email_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_email_duplicates(read_table(spark, root, "shop_customer"))


def shared_card_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_card_numbers(read_table(spark, root, "shop_card"))


def foreign_card_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_card_purchases(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_card"))


def shared_card_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_card_identity_clusters(
        read_table(spark, root, "shop_customer"), read_table(spark, root, "shop_card"), read_table(spark, root, "shop_purchase")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; date-relative queries use the
# latest stored purchase time as 'now', as their jobs do.

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend, min(purchase_date) AS first_order,
       max(purchase_date) AS last_order,
       CASE WHEN count(purchase_date) >= 2
            THEN date_diff('second', min(purchase_date), max(purchase_date)) / 86400.0 / (count(purchase_date) - 1)
       END AS mean_gap_days
FROM shop_purchase
WHERE customer_id IN (SELECT customer_id FROM shop_customer)
GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH t AS (SELECT {_q.LATEST_PURCHASE} AS now),
c AS (
  SELECT customer_id, max(purchase_date) AS last, count(*) AS frequency, sum(total_amount) AS monetary
  FROM shop_purchase, t WHERE purchase_date IS NOT NULL AND purchase_date <= t.now GROUP BY customer_id),
r AS (SELECT c.*, {_q.whole_days('c.last', 't.now')} AS recency_days FROM c, t),
n AS (SELECT count(*) AS n FROM r)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - (1 + floor(5 * (row_number() OVER (ORDER BY recency_days, customer_id) - 1) / n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM r, n
"""

_BUYER_MONTHS = f"""
SELECT DISTINCT customer_id, {_q.month_start('purchase_date')} AS month
FROM shop_purchase WHERE purchase_date IS NOT NULL
"""

COHORT_RETENTION_SQL = f"""
WITH m AS ({_BUYER_MONTHS}),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month) AS INTEGER)
         AS month_offset,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM m JOIN f ON f.customer_id = m.customer_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH m AS ({_BUYER_MONTHS}),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id)
SELECT m.month, count(*) AS buyers, count(*) FILTER (WHERE m.month > f.first) AS repeat_buyers,
       count(*) FILTER (WHERE m.month > f.first) / count(*) AS repeat_rate
FROM m JOIN f ON f.customer_id = m.customer_id
GROUP BY m.month
"""

DORMANT_CUSTOMERS_SQL = f"""
WITH t AS (SELECT {_q.LATEST_PURCHASE} AS now),
l AS (SELECT customer_id, max(purchase_date) AS last_purchase FROM shop_purchase, t
      WHERE purchase_date IS NOT NULL AND purchase_date <= t.now GROUP BY customer_id)
SELECT c.customer_id, c.email, l.last_purchase, {_q.whole_days('l.last_purchase', 't.now')} AS days_since
FROM l JOIN shop_customer c ON c.customer_id = l.customer_id, t
WHERE l.last_purchase < t.now - INTERVAL 180 DAY
"""

RUNNING_CUSTOMER_SPEND_SQL = """
SELECT purchase_id, customer_id, purchase_date,
       CAST(row_number() OVER w AS INTEGER) AS order_number, sum(total_amount) OVER w AS cumulative_spend
FROM shop_purchase WHERE purchase_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date, purchase_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_EMAIL_KEY = _q.fold_key(_q.ustrip("email"))

CUSTOMER_EMAIL_DUPLICATES_SQL = f"""
WITH k AS (SELECT customer_id, {_EMAIL_KEY} AS k FROM shop_customer WHERE email IS NOT NULL),
g AS (SELECT k, min(customer_id) AS group_id, count(*) AS group_size FROM k GROUP BY k HAVING count(*) >= 2)
SELECT k.customer_id, g.group_id, g.group_size FROM k JOIN g ON g.k = k.k
"""

SHARED_CARD_NUMBERS_SQL = r"""
SELECT regexp_replace(card_number, '\s', '', 'g') AS card_number, count(*) AS card_count,
       count(DISTINCT customer_id) AS customer_count, min(card_id) AS min_card_id
FROM shop_card GROUP BY 1 HAVING count(*) >= 2
"""

FOREIGN_CARD_PURCHASES_SQL = """
SELECT p.purchase_id, p.customer_id, p.card_id, k.customer_id AS card_owner_id, p.total_amount
FROM shop_purchase p JOIN shop_card k ON k.card_id = p.card_id
WHERE k.customer_id <> p.customer_id
"""

SHARED_CARD_IDENTITY_CLUSTERS_SQL = rf"""
WITH RECURSIVE
stored AS (SELECT customer_id FROM shop_customer),
cards AS (SELECT customer_id, regexp_replace(card_number, '\s', '', 'g') AS num FROM shop_card
          WHERE customer_id IN (SELECT customer_id FROM stored) AND card_number IS NOT NULL),
emails AS (SELECT customer_id, {_EMAIL_KEY} AS em FROM shop_customer WHERE email IS NOT NULL),
edges AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM cards a JOIN cards b ON a.num = b.num
  UNION SELECT a.customer_id, b.customer_id FROM emails a JOIN emails b ON a.em = b.em
  UNION SELECT p.customer_id, k.customer_id FROM shop_purchase p JOIN shop_card k ON k.card_id = p.card_id
        WHERE p.customer_id IN (SELECT customer_id FROM stored) AND k.customer_id IN (SELECT customer_id FROM stored)
  UNION SELECT k.customer_id, p.customer_id FROM shop_purchase p JOIN shop_card k ON k.card_id = p.card_id
        WHERE p.customer_id IN (SELECT customer_id FROM stored) AND k.customer_id IN (SELECT customer_id FROM stored)),
links AS (SELECT src, dst FROM edges WHERE src <> dst),
reach(v, c) AS (
  SELECT src, src FROM links
  UNION SELECT l.dst, r.c FROM reach r JOIN links l ON l.src = r.v),
comp AS (SELECT v, min(c) AS cluster_id FROM reach GROUP BY v)
SELECT v AS customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
