"""Validated bulk ingest of raw request batches.

Requests arrive as typed-in strings with a unique ``src_row`` giving arrival order.  Each
batch is validated with column expressions (first failed check names the reason),
accepted rows get consecutive ids after the largest stored id in ``src_row`` order, and
the outcome of every request is reported.  Numbering uses range slices plus small
offsets (see ``ordering``), never a single-task window, so it stays exact and
partition-independent on any batch size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.parse import is_decimal_text, is_integer_text, text_sign
from shoplake.functions.text import email_key, local_timestamp, ustrip
from shoplake.operators.ordering import with_position
from shoplake.schema import (
    DEFAULT_STATUS,
    DEFAULT_STOCK,
    INT_MAX,
    MONEY_LIMIT,
    NOW_DEFAULTS,
    SCHEMAS,
    TEXT_LIMITS,
)
from shoplake.session import fresh_dir, shared_dir, table_path
from shoplake.sources.tables import latest_purchase_time, read_table, write_new


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else NULL."""
    expr = None
    for name, failed in reversed(checks):
        failed = F.coalesce(failed, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def last_stored_id(table: DataFrame, key: str) -> DataFrame:
    """One row holding the largest stored id, or 0 for an empty table."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_last_id"))


def assign_ids(
    rows: DataFrame, id_col: str, last_id: DataFrame | int, order: str = "src_row", slices: int | None = None
) -> DataFrame:
    """Give ``rows`` consecutive ids ``last_id + 1, ...`` in ``order`` (unique column), sorted in so many ``slices``."""
    numbered = with_position(rows, [order], "_pos", slices)
    if isinstance(last_id, int):
        return numbered.withColumn(id_col, F.lit(last_id) + F.col("_pos")).drop("_pos")
    # last_id is a one-row aggregate.
    return numbered.crossJoin(last_id).withColumn(id_col, F.col("_last_id") + F.col("_pos")).drop("_pos", "_last_id")


def surrogate_id_assignment(product: DataFrame, submissions: DataFrame, last_id: int | None = None) -> DataFrame:
    """Every submission (valid or not) gets product_id = last_id + its rank by src_row."""
    last = last_stored_id(product, "product_id") if last_id is None else last_id
    return assign_ids(submissions.select("src_row"), "product_id", last).select("src_row", "product_id")


def apply_defaults(rows: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Complete ``rows`` to the declared columns of ``table``.

    Only columns absent from ``rows`` are filled: the creation timestamp with ``as_of``
    (one value per batch), stock with 0, order status with 'completed', any other column
    with NULL.  Given values, explicit NULLs and empty strings included, are kept and cast
    to the declared types.  Extra columns of ``rows`` (such as ``src_row``) come first.
    """
    declared = SCHEMAS[table]
    defaults = {
        NOW_DEFAULTS.get(table): local_timestamp(as_of),
        "stock_quantity": F.lit(DEFAULT_STOCK) if table == "shop_product" else None,
        "status": F.lit(DEFAULT_STATUS) if table == "shop_purchase" else None,
    }
    extra = [c for c in rows.columns if c not in declared.fieldNames()]
    filled = []
    for field in declared.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name)
            value = F.lit(None) if value is None else value
        filled.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*extra, *filled)


def insert_defaults_fill(signups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Complete sign-up rows to the customer columns; only the omitted registration_date
    is filled (with ``as_of``); given values, empty strings included, are kept."""
    return apply_defaults(signups, "shop_customer", as_of).drop("customer_id")


# ---------------------------------------------------------------------------------------
# Products.


def validate_products(raw: DataFrame) -> DataFrame:
    """Stripped fields, parsed price and stock, and the first failed check as ``reason``."""
    s = raw.select(
        "src_row",
        ustrip("product_name").alias("product_name"),
        ustrip("description").alias("description"),
        ustrip("price").alias("_price"),
        ustrip("stock_quantity").alias("_stock"),
        ustrip("category").alias("category"),
    )
    price_ok = is_decimal_text(F.col("_price"))
    stock_ok = is_integer_text(F.col("_stock"))
    # The cast rounds half away from zero, once.
    price_cents = F.when(price_ok, F.col("_price").try_cast("decimal(38,2)"))
    price_sign = F.when(price_ok, text_sign(F.col("_price")))
    stock_exact = F.when(stock_ok, F.col("_stock").try_cast("decimal(38,0)"))
    stock_sign = F.when(stock_ok, text_sign(F.col("_stock")))
    s = s.withColumns(
        {
            "_price_cents": price_cents,
            "_price_sign": price_sign,
            "_stock_value": stock_exact,
            "_stock_sign": stock_sign,
        }
    )
    limits = TEXT_LIMITS["shop_product"]
    too_long = (F.char_length("product_name") > limits["product_name"]) | (
        F.char_length("category") > limits["category"]
    )
    # Overflowing text (NULL exact value) is far beyond either limit.
    out_of_range = (
        F.col("_price_cents").isNull()
        | (F.col("_price_cents") >= F.lit(MONEY_LIMIT))
        | F.col("_stock_value").isNull()
        | (F.col("_stock_value") > F.lit(INT_MAX))
    )
    reason = first_failure(
        [
            ("empty_name", F.col("product_name") == ""),
            ("bad_price", ~price_ok),
            ("negative_price", F.col("_price_sign") < 0),
            ("bad_stock", ~stock_ok),
            ("negative_stock", F.col("_stock_sign") < 0),
            ("too_long", too_long),
            ("out_of_range", out_of_range),
        ]
    )
    return s.withColumn("reason", reason)


def product_intake(product: DataFrame, raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Outcome of every add-product request, with the full new row for accepted ones:
    src_row, product_id (NULL when rejected), reason (NULL when accepted) and the product
    columns."""
    checked = validate_products(raw)
    accepted = assign_ids(checked.filter(F.col("reason").isNull()), "product_id", last_stored_id(product, "product_id"))
    rejected = checked.filter(F.col("reason").isNotNull()).withColumn("product_id", F.lit(None).cast("long"))
    both = accepted.unionByName(rejected)
    return both.select(
        "src_row",
        "product_id",
        "reason",
        "product_name",
        F.nullif(F.col("description"), F.lit("")).alias("description"),
        F.when(F.col("reason").isNull(), F.col("_price_cents")).cast("decimal(10,2)").alias("price"),
        F.when(F.col("reason").isNull(), F.col("_stock_value")).cast("int").alias("stock_quantity"),
        F.nullif(F.col("category"), F.lit("")).alias("category"),
        local_timestamp(as_of).alias("date_added"),
    )


PRODUCT_COLUMNS = ("product_id", "product_name", "description", "price", "stock_quantity", "category", "date_added")


def apply_product_intake(
    spark: SparkSession, product: DataFrame, raw: DataFrame, as_of: dt.datetime, out_dir: str
) -> DataFrame:
    """Run the intake and write its results below ``out_dir``: ``outcome`` (every request),
    ``shop_product`` (stored rows plus accepted ones) and ``rejected``.  The outcome is
    written first and everything else is read from it, so ids are assigned once."""
    outcome_path = write_new(product_intake(product, raw, as_of), f"{out_dir}/outcome")
    outcome = spark.read.parquet(outcome_path)
    added = outcome.filter(F.col("reason").isNull()).select(*PRODUCT_COLUMNS)
    write_new(product.select(*PRODUCT_COLUMNS).unionByName(added), table_path(out_dir, "shop_product"))
    write_new(outcome.filter(F.col("reason").isNotNull()).select("src_row", "reason"), f"{out_dir}/rejected")
    return outcome.select("src_row", "product_id", "reason")


# ---------------------------------------------------------------------------------------
# Customers.

SIGNUP_FIELDS = ("first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code")


def signup_checks(raw: DataFrame, stored_emails: DataFrame) -> DataFrame:
    """Stripped sign-ups with the checks before the batch-order rule resolved.

    Adds ``_key`` (case/accent-blind email), ``_pre`` (first failure among empty names,
    bad email and an email already stored), and ``_long`` (a field over its limit).
    """
    s = raw.select("src_row", *[ustrip(c).alias(c) for c in SIGNUP_FIELDS])
    s = s.withColumn("_key", email_key(F.col("email")))
    # Each comparison of two e-mails works out their collation keys anew, which makes sorting them dear.  Hash joins do so
    # once per row, and hold no more than the e-mails of the requests, however many are stored.
    known = stored_emails.select(email_key(ustrip(F.col("email"))).alias("_key"))
    known = known.join(s.select("_key").hint("shuffle_hash"), "_key", "left_semi").distinct()
    s = s.join(known.withColumn("_stored", F.lit(True)).hint("shuffle_hash"), "_key", "left")
    limits = TEXT_LIMITS["shop_customer"]
    too_long = None
    for c in SIGNUP_FIELDS:
        cond = F.coalesce(F.char_length(c) > limits[c], F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    pre = first_failure(
        [
            ("empty_first_name", F.col("first_name") == ""),
            ("empty_last_name", F.col("last_name") == ""),
            ("bad_email", ~F.col("email").contains("@")),
            ("duplicate_email", F.coalesce(F.col("_stored"), F.lit(False))),
        ]
    )
    return s.withColumns({"_pre": pre, "_long": too_long}).drop("_stored")


def resolve_signups(checked: DataFrame) -> DataFrame:
    """Apply the in-batch rule: the earliest request of an email that passes every check
    claims it; later requests with that email are duplicates, and a request refused
    for another reason claims nothing."""
    claims = (
        checked.filter(F.col("_pre").isNull() & ~F.col("_long"))
        .groupBy("_key")
        .agg(F.min("src_row").alias("_claim"))
    )
    j = checked.join(claims.hint("shuffle_hash"), "_key", "left")
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_claim").isNotNull() & (F.col("_claim") < F.col("src_row")), F.lit("duplicate_email"))
        .when(F.col("_long"), F.lit("too_long"))
    )
    return j.withColumn("reason", reason).drop("_claim", "_pre", "_long", "_key")


def customer_registration(customer: DataFrame, raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Outcome of every sign-up: src_row, customer_id (NULL when rejected), reason (NULL
    when accepted), plus the stored form of accepted customers."""
    shared_dir(customer.sparkSession)
    # Comparing e-mails costs the most, and both steps are read more than once.
    checked = signup_checks(raw, customer.select("email")).checkpoint()
    decided = resolve_signups(checked).checkpoint()
    accepted = assign_ids(decided.filter(F.col("reason").isNull()), "customer_id", last_stored_id(customer, "customer_id"))
    rejected = decided.filter(F.col("reason").isNotNull()).withColumn("customer_id", F.lit(None).cast("long"))
    optional = ("phone", "address", "city", "state", "zip_code")
    return accepted.unionByName(rejected).select(
        "src_row",
        "customer_id",
        "reason",
        "first_name",
        "last_name",
        "email",
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in optional],
        local_timestamp(as_of).alias("registration_date"),
    )


CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "registration_date",
)


def apply_customer_registration(
    spark: SparkSession, customer: DataFrame, raw: DataFrame, as_of: dt.datetime, out_dir: str
) -> DataFrame:
    """Register a batch and write ``outcome``, ``shop_customer`` (stored plus accepted)
    and ``rejected`` below ``out_dir``; stored customers are copied unchanged."""
    outcome_path = write_new(customer_registration(customer, raw, as_of), f"{out_dir}/outcome")
    outcome = spark.read.parquet(outcome_path)
    added = outcome.filter(F.col("reason").isNull()).select(*CUSTOMER_COLUMNS)
    write_new(customer.select(*CUSTOMER_COLUMNS).unionByName(added), table_path(out_dir, "shop_customer"))
    write_new(outcome.filter(F.col("reason").isNotNull()).select("src_row", "reason"), f"{out_dir}/rejected")
    return outcome.select("src_row", "customer_id", "reason")


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def surrogate_id_assignment_job(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    return surrogate_id_assignment(
        read_table(spark, root, "shop_product"), read_table(spark, root, "product_submissions"), last_id
    )


def insert_defaults_fill_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return insert_defaults_fill(read_table(spark, root, "customer_signups"), as_of or latest_purchase_time(spark, root))


def product_intake_job(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    return apply_product_intake(
        spark,
        read_table(spark, root, "shop_product"),
        read_table(spark, root, "product_submissions"),
        as_of or latest_purchase_time(spark, root),
        out_dir or fresh_dir(spark, "product-intake"),
    )


def customer_registration_job(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    return apply_customer_registration(
        spark,
        read_table(spark, root, "shop_customer"),
        read_table(spark, root, "customer_signups"),
        as_of or latest_purchase_time(spark, root),
        out_dir or fresh_dir(spark, "customer-registration"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB); 'now' is the latest stored purchase time, as in the jobs.

SURROGATE_ID_ASSIGNMENT_SQL = """
SELECT src_row, (SELECT coalesce(max(product_id), 0) FROM shop_product) + row_number() OVER (ORDER BY src_row)
       AS product_id
FROM product_submissions
"""

INSERT_DEFAULTS_FILL_SQL = f"""
SELECT src_row, first_name, last_name, email, phone, address, city, state, zip_code,
       {_q.LATEST_PURCHASE} AS registration_date
FROM customer_signups
"""

_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRODUCT_INTAKE_SQL = f"""
WITH s AS (
  SELECT src_row, {_q.ustrip('product_name')} AS name, {_q.ustrip('price')} AS pt,
         {_q.ustrip('stock_quantity')} AS st, {_q.ustrip('category')} AS category
  FROM product_submissions),
v AS (
  SELECT *, regexp_full_match(pt, '{_DECIMAL_RE}') AS price_ok, regexp_full_match(st, '[+-]?[0-9]+') AS stock_ok
  FROM s),
r AS (
  SELECT src_row,
         CASE WHEN name = '' THEN 'empty_name'
              WHEN NOT price_ok THEN 'bad_price'
              WHEN TRY_CAST(pt AS DOUBLE) < 0 THEN 'negative_price'
              WHEN NOT stock_ok THEN 'bad_stock'
              WHEN TRY_CAST(st AS DOUBLE) < 0 THEN 'negative_stock'
              WHEN length(name) > 100 OR length(category) > 50 THEN 'too_long'
              WHEN TRY_CAST(pt AS DECIMAL(38,10)) IS NULL OR round(TRY_CAST(pt AS DECIMAL(38,10)), 2) >= 100000000
                   OR TRY_CAST(st AS DECIMAL(38,0)) IS NULL OR TRY_CAST(st AS DECIMAL(38,0)) > 2147483647
                THEN 'out_of_range'
         END AS reason
  FROM v)
SELECT src_row,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(product_id), 0) FROM shop_product)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY src_row) END AS product_id,
       reason
FROM r
"""


def registration_sql(id_rule: str) -> str:
    """Reference SQL of the sign-up outcome; ``id_rule`` is 'consecutive' (batch job:
    last id + rank among accepted) or 'src_row' (stream job: last id + src_row)."""
    fields = ", ".join(f"{_q.ustrip(c)} AS {c}" for c in SIGNUP_FIELDS)
    limits = TEXT_LIMITS["shop_customer"]
    too_long = " OR ".join(f"coalesce(length({c}) > {limits[c]}, false)" for c in SIGNUP_FIELDS)
    stored_key = _q.fold_key(_q.ustrip("email"))
    new_id = (
        "row_number() OVER (PARTITION BY reason IS NULL ORDER BY src_row)" if id_rule == "consecutive" else "src_row"
    )
    return f"""
WITH s AS (SELECT src_row, {fields} FROM customer_signups),
k AS (SELECT s.*, {_q.fold_key('email')} AS k,
             {_q.fold_key('email')} IN (SELECT {stored_key} FROM shop_customer WHERE email IS NOT NULL) AS stored,
             ({too_long}) AS too_long
      FROM s),
pre AS (SELECT *, CASE WHEN first_name = '' THEN 'empty_first_name' WHEN last_name = '' THEN 'empty_last_name'
                       WHEN NOT contains(email, '@') THEN 'bad_email' WHEN stored THEN 'duplicate_email' END AS pre
        FROM k),
c AS (SELECT k, min(src_row) AS claim FROM pre WHERE pre IS NULL AND NOT too_long GROUP BY k),
d AS (SELECT pre.src_row, CASE WHEN pre.pre IS NOT NULL THEN pre.pre
                               WHEN c.claim < pre.src_row THEN 'duplicate_email'
                               WHEN pre.too_long THEN 'too_long' END AS reason
      FROM pre LEFT JOIN c ON c.k = pre.k)
SELECT src_row,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(customer_id), 0) FROM shop_customer) + {new_id} END
         AS customer_id,
       reason
FROM d
"""


CUSTOMER_REGISTRATION_SQL = registration_sql("consecutive")
