"""Personal data of customers who left long ago, removed from the stored tables while their orders stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import local_timestamp, mask_card
from shoplake.schema import SCHEMAS
from shoplake.session import fresh_dir, table_path
from shoplake.sources.tables import latest_purchase_time, read_table, write_new

#: Customers without a purchase for this long are erased by default.
KEEP_FOR = dt.timedelta(days=730)
_CLEARED = ("phone", "address", "city", "zip_code")


def departed_customers(customer: DataFrame, purchase: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of customers who registered before ``cutoff`` and bought nothing since; an unknown date keeps a customer."""
    limit = local_timestamp(cutoff)
    dated_before = F.coalesce(F.col("purchase_date") < limit, F.lit(False))
    active = purchase.filter(~dated_before).select("customer_id").distinct()
    old = customer.filter(F.col("registration_date") < limit).select("customer_id").distinct()
    return old.join(active, "customer_id", "left_anti")


def erase_customers(customer: DataFrame, departed: DataFrame) -> DataFrame:
    """The customers with ``erased``, and neutral values in place of what tells who an erased one was."""
    marked = customer.join(departed.withColumn("erased", F.lit(True)), "customer_id", "left")
    marked = marked.withColumn("erased", F.coalesce("erased", F.lit(False)))
    email = F.concat(F.lit("erased-"), F.col("customer_id").cast("string"), F.lit("@invalid"))
    neutral = {"first_name": F.lit("erased"), "last_name": F.lit("erased"), "email": email}
    neutral |= {name: F.lit(None) for name in _CLEARED}
    changed = {name: F.when(F.col("erased"), value).otherwise(F.col(name)) for name, value in neutral.items()}
    return marked.withColumns(changed).select(*SCHEMAS["shop_customer"].fieldNames(), "erased")


def mask_cards(card: DataFrame, departed: DataFrame) -> DataFrame:
    """The cards with those of departed customers reduced to the last four characters of their number."""
    marked = card.join(departed.withColumn("_departed", F.lit(True)), "customer_id", "left")
    hidden = {"cardholder_name": F.lit("erased"), "card_number": mask_card("card_number")}
    changed = {name: F.when(F.col("_departed"), value).otherwise(F.col(name)) for name, value in hidden.items()}
    return marked.withColumns(changed).select(*SCHEMAS["shop_card"].fieldNames())


def customer_data_erasure_job(
    spark: SparkSession, root: str, cutoff: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write ``shop_customer`` and ``shop_card`` without the data of departed customers below ``out_dir``.

    Returns the new customers with ``erased`` and the number of their cards masked.  The list of erased ids is
    written first, so both tables follow the same list, also when an executor is lost half way.
    """
    customer, card, purchase = (read_table(spark, root, n) for n in ("shop_customer", "shop_card", "shop_purchase"))
    cutoff = cutoff or latest_purchase_time(spark, root) - KEEP_FOR
    out_dir = out_dir or fresh_dir(spark, "erasure")
    departed = spark.read.parquet(
        write_new(departed_customers(customer, purchase, cutoff), f"{out_dir}/erased_customers")
    )
    customers = erase_customers(customer, departed)
    write_new(customers.drop("erased"), table_path(out_dir, "shop_customer"))
    write_new(mask_cards(card, departed), table_path(out_dir, "shop_card"))
    masked = card.join(departed, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cards_masked")
    )
    kept = read_table(spark, out_dir, "shop_customer").join(
        departed.withColumn("erased", F.lit(True)), "customer_id", "left"
    )
    return kept.join(masked, "customer_id", "left").fillna({"erased": False, "cards_masked": 0})


# Reference SQL (DuckDB).
CUSTOMER_DATA_ERASURE_SQL = """
WITH cutoff AS (SELECT max(purchase_date) - INTERVAL 730 DAY AS t FROM shop_purchase),
gone AS (
    SELECT customer_id FROM shop_customer c, cutoff WHERE registration_date < t AND NOT EXISTS (
        SELECT 1 FROM shop_purchase p WHERE p.customer_id = c.customer_id
        AND (p.purchase_date IS NULL OR p.purchase_date >= t))),
marked AS (SELECT c.*, c.customer_id IN (SELECT customer_id FROM gone) AS erased FROM shop_customer c)
SELECT customer_id, if(erased, 'erased', first_name) AS first_name, if(erased, 'erased', last_name) AS last_name,
       if(erased, 'erased-' || customer_id || '@invalid', email) AS email, if(erased, NULL, phone) AS phone,
       if(erased, NULL, address) AS address, if(erased, NULL, city) AS city, state,
       if(erased, NULL, zip_code) AS zip_code, registration_date, erased,
       if(erased, (SELECT count(*) FROM shop_card k WHERE k.customer_id = m.customer_id), 0) AS cards_masked
FROM marked m"""
