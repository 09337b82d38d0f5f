"""Data-quality checks of the declared shop rules, reconciliations, and relationship-aware
deletes.

The stored tables are plain Parquet, which enforces none of the declared rules, so the
rules are checked as whole-table jobs.  Each check returns one row per violation:
``(table_name, rule, row_id)``.  Row-level checks run in a single pass per table (an
array of failed rule names per row, exploded), and reference checks first reduce the
child to its distinct keys, so a hot key costs one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import email_key
from shoplake.schema import (
    BYTE_LIMITS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_RULES,
    REQUIRED_COLUMNS,
    STORED_TABLES,
    TEXT_LIMITS,
    UNIQUE_EMAILS,
)
from shoplake.session import fresh_dir
from shoplake.sources.tables import dealt, distinct_lines, read_table, shop_tables, stored, write_new

VIOLATION_COLUMNS = ("table_name", "rule", "row_id")


def _explode_failures(df: DataFrame, table: str, failures: list[Column]) -> DataFrame:
    """One row per (row, failed rule) from a list of ``when(fails, rule_name)`` columns."""
    if not failures:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_id bigint")
    key = PRIMARY_KEYS[table]
    return (
        df.select(F.col(key).alias("row_id"), F.explode(F.array_compact(F.array(*failures))).alias("rule"))
        .select(F.lit(table).alias("table_name"), "rule", "row_id")
        .distinct()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_violation(c: Column, low, low_inclusive: bool, high) -> Column:
    """True when a non-null value breaks its range; a NULL value passes (SQL CHECK)."""
    ok = c >= F.lit(low) if low_inclusive else c > F.lit(low)
    if high is not None:
        ok = ok & (c <= F.lit(high))
    return ~F.coalesce(ok, F.lit(True))


def required_column_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in primary keys and required columns; row_id is NULL when the key is."""
    parts = []
    for t in STORED_TABLES:
        cols = [PRIMARY_KEYS[t], *REQUIRED_COLUMNS[t]]
        parts.append(_explode_failures(tables[t], t, [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return _union(parts)


def range_rule_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking a declared CHECK range; the rule is the column name."""
    by_table: dict[str, list[Column]] = {}
    for t, c, low, inc, high in RANGE_RULES:
        by_table.setdefault(t, []).append(F.when(range_violation(F.col(c), low, inc, high), F.lit(c)))
    return _union([_explode_failures(tables[t], t, rules) for t, rules in by_table.items()])


def column_limit_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values longer than their column allows (characters; description in bytes)."""
    parts = []
    for t in STORED_TABLES:
        rules = [F.when(F.char_length(c) > n, F.lit(c)) for c, n in TEXT_LIMITS.get(t, {}).items()]
        rules += [F.when(F.octet_length(c) > n, F.lit(c)) for c, n in BYTE_LIMITS.get(t, {}).items()]
        if rules:
            parts.append(_explode_failures(tables[t], t, rules))
    return _union(parts)


def duplicate_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Members of groups sharing a primary key, or a case/accent-blind email."""
    parts = []
    for t in STORED_TABLES:
        key = PRIMARY_KEYS[t]
        keys = tables[t].filter(F.col(key).isNotNull()).select(F.col(key).alias("row_id"))
        dup = (
            dealt(keys, tables[t].count(), "row_id")
            .groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
        )
        parts.append(dup.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"), "row_id"))
    for t, col in UNIQUE_EMAILS.items():
        key = PRIMARY_KEYS[t]
        keyed = tables[t].filter(F.col(col).isNotNull()).select(F.col(key).alias("row_id"), email_key(col).alias("_k"))
        shared = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
        parts.append(
            keyed.join(shared, "_k", "left_semi").select(
                F.lit(t).alias("table_name"), F.lit("email").alias("rule"), "row_id"
            )
        )
    return _union(parts).distinct()


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child key values with no parent row (usually a small set)."""
    keys = child.filter(F.col(column).isNotNull()).select(F.col(column).alias("_id")).distinct()
    return keys.join(parent.select(F.col(parent_key).alias("_id")), "_id", "left_anti")


def orphan_reference_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key names no parent row, with the missing key value.

    The missing keys are stored first.  Spark then knows that they are few, and finds their rows while it reads the
    child tables, without sorting or moving all of these.
    """
    found = [
        missing_parents(tables[child], col, tables[parent], parent_key).select(
            F.lit(child).alias("_table"), F.lit(col).alias("_column"), "_id"
        )
        for child, col, parent, parent_key, _ in FOREIGN_KEYS
    ]
    found = stored(_union(found), "missing-keys")
    parts = []
    for child_t, col, *_ in FOREIGN_KEYS:
        child = tables[child_t]
        missing = found.filter((F.col("_table") == child_t) & (F.col("_column") == col))
        orphans = child.join(missing, child[col] == missing["_id"], "left_semi")
        parts.append(
            orphans.select(
                F.lit(child_t).alias("table_name"),
                F.lit(col).alias("rule"),
                F.col(PRIMARY_KEYS[child_t]).alias("row_id"),
                F.col(col).alias("missing_id"),
            )
        )
    return _union(parts).distinct()


AUDIT_FAMILIES = ("not_null", "range", "limit", "unique", "reference")


def integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All violation rows of the five rule families: (table_name, check, rule, row_id)."""
    parts = [
        required_column_check(tables).withColumn("check", F.lit("not_null")),
        range_rule_check(tables).withColumn("check", F.lit("range")),
        column_limit_check(tables).withColumn("check", F.lit("limit")),
        duplicate_key_check(tables).withColumn("check", F.lit("unique")),
        orphan_reference_check(tables).drop("missing_id").withColumn("check", F.lit("reference")),
    ]
    return _union(parts).select("table_name", "check", "rule", "row_id")


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Violation count and distinct affected rows per table and rule family."""
    return violations.groupBy("table_name", "check").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("row_id").alias("rows_affected")
    )


def full_integrity_audit(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every violation row to ``out_dir/violations`` and the per-family summary next
    to it (``out_dir/summary``); the summary is computed from the written detail, so the
    checks run once.  Returns the summary as written."""
    spark = tables["shop_purchase"].sparkSession
    detail = write_new(integrity_violations(tables), f"{out_dir}/violations")
    summary = write_new(summarize_violations(spark.read.parquet(detail)), f"{out_dir}/summary")
    return spark.read.parquet(summary)


def order_total_reconciliation(purchase: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their distinct line subtotals."""
    rows = lines.count()
    once = distinct_lines(lines.select("purchase_item_id", "purchase_id", "subtotal"), rows)
    per_order = (
        dealt(once, rows, "purchase_id")
        .groupBy("purchase_id")
        .agg(F.sum("subtotal").alias("lines_total"), F.count(F.lit(1)).alias("line_count"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    out = purchase.select("purchase_id", "total_amount").join(per_order, "purchase_id", "left").select(
        "purchase_id",
        "total_amount",
        F.coalesce("lines_total", zero).alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )
    out = out.withColumn("difference", (F.col("total_amount") - F.col("lines_total")).cast("decimal(21,2)"))
    return out.filter(F.col("difference") != 0).select(
        "purchase_id", "total_amount", "lines_total", "difference", "line_count"
    )


def line_subtotal_mismatch(lines: DataFrame) -> DataFrame:
    """Distinct lines whose stored subtotal is not quantity times unit price (exact)."""
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(21,2)")
    return (
        distinct_lines(lines)
        .withColumn("expected", expected)
        .filter(F.col("subtotal") != F.col("expected"))
        .withColumn("difference", (F.col("subtotal") - F.col("expected")).cast("decimal(22,2)"))
        .select(
            "purchase_item_id", "purchase_id", "product_id", "quantity", "unit_price", "subtotal", "expected", "difference"
        )
    )


# ---------------------------------------------------------------------------------------
# Deletes that respect the declared references.

DELETABLE = {
    "customer": ("shop_customer", "customer_id"),
    "card": ("shop_card", "card_id"),
    "product": ("shop_product", "product_id"),
    "purchase": ("shop_purchase", "purchase_id"),
}


def _requested(tables: Mapping[str, DataFrame], name: str, ids: DataFrame) -> DataFrame:
    """Distinct requested ids that are stored."""
    table, key = DELETABLE[name]
    wanted = ids.select(F.col("id").cast("long").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return wanted.join(tables[table].select(F.col(key).alias("id")), "id", "left_semi")


def delete_blockers(tables: Mapping[str, DataFrame], name: str, ids: DataFrame) -> DataFrame:
    """Stored requested ids that a restricting reference keeps from being deleted.

    A customer is also blocked when a purchase, of anyone, paid with one of the
    customer's cards: deleting the customer would delete that card.
    """
    stored = _requested(tables, name, ids)
    purchase = tables["shop_purchase"]
    if name == "card":
        used = purchase.select(F.col("card_id").alias("id")).distinct()
        blocked = stored.join(used, "id", "left_semi")
        by = "shop_purchase"
    elif name == "customer":
        buyers = purchase.select(F.col("customer_id").alias("id")).distinct()
        used_cards = purchase.select("card_id").distinct()
        card_owners = (
            tables["shop_card"].join(used_cards, "card_id", "left_semi").select(F.col("customer_id").alias("id")).distinct()
        )
        blocked = stored.join(buyers.unionByName(card_owners), "id", "left_semi")
        by = "shop_purchase"
    elif name == "product":
        sold = tables["shop_purchase_item"].select(F.col("product_id").alias("id")).distinct()
        blocked = stored.join(sold, "id", "left_semi")
        by = "shop_purchase_item"
    elif name == "purchase":
        blocked = stored.limit(0)
        by = "shop_purchase"
    else:
        raise ValueError(f"cannot delete from {name!r}")
    return blocked.select("id", F.lit(by).alias("blocked_by"))


def cascading_delete(
    tables: Mapping[str, DataFrame], name: str, ids: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Delete the stored, unblocked requested rows with their cascading children.

    Changed tables are written as new tables below ``out_dir`` (the stored ones are never
    touched), and refused ids go to ``out_dir/refused`` with reason 'blocked' or
    'unknown'.  Returns the deleted rows ``(table_name, row_id)`` as written to
    ``out_dir/deleted`` and the locations of the new tables.
    """
    spark = ids.sparkSession
    table, key = DELETABLE[name]
    wanted = ids.select(F.col("id").cast("long").alias("id")).filter(F.col("id").isNotNull()).distinct()
    stored = _requested(tables, name, wanted)
    blocked = delete_blockers(tables, name, wanted).select("id")
    allowed = stored.join(blocked, "id", "left_anti")
    refused = wanted.join(allowed, "id", "left_anti").join(
        stored.withColumn("_stored", F.lit(True)), "id", "left"
    ).select("id", F.when(F.col("_stored"), F.lit("blocked")).otherwise(F.lit("unknown")).alias("reason"))

    deleted_parts = {table: (allowed, key)}
    if name == "customer":
        cards = tables["shop_card"].join(allowed.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi")
        deleted_parts["shop_card"] = (cards.select(F.col("card_id").alias("id")), "card_id")
    if name == "purchase":
        lines = tables["shop_purchase_item"].join(allowed.withColumnRenamed("id", "purchase_id"), "purchase_id", "left_semi")
        deleted_parts["shop_purchase_item"] = (lines.select(F.col("purchase_item_id").alias("id")).distinct(), "purchase_item_id")

    deleted = _union(
        [ids_df.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id")) for t, (ids_df, _) in deleted_parts.items()]
    )
    deleted_path = write_new(deleted, f"{out_dir}/deleted")
    write_new(refused, f"{out_dir}/refused")
    done = spark.read.parquet(deleted_path)
    written = {}
    for t in deleted_parts:
        gone = done.filter(F.col("table_name") == t).select(F.col("row_id").alias(PRIMARY_KEYS[t]))
        written[t] = write_new(tables[t].join(gone, PRIMARY_KEYS[t], "left_anti"), f"{out_dir}/{t}")
    return done, written


# ---------------------------------------------------------------------------------------
# Jobs over a data root.


def required_column_check_job(spark: SparkSession, root: str) -> DataFrame:
    return required_column_check(shop_tables(spark, root))


def range_rule_check_job(spark: SparkSession, root: str) -> DataFrame:
    return range_rule_check(shop_tables(spark, root))


def column_limit_check_job(spark: SparkSession, root: str) -> DataFrame:
    return column_limit_check(shop_tables(spark, root))


def duplicate_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_check(shop_tables(spark, root))


def orphan_reference_check_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reference_check(shop_tables(spark, root))


def full_integrity_audit_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return full_integrity_audit(shop_tables(spark, root), out_dir or fresh_dir(spark, "integrity-audit"))


def order_total_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return order_total_reconciliation(read_table(spark, root, "shop_purchase"), read_table(spark, root, "shop_purchase_item"))


def line_subtotal_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return line_subtotal_mismatch(read_table(spark, root, "shop_purchase_item"))


def delete_blocker_report_job(spark: SparkSession, root: str, name: str, ids: DataFrame) -> DataFrame:
    return delete_blockers(shop_tables(spark, root), name, ids)


def cascading_delete_job(
    spark: SparkSession, root: str, name: str, ids: DataFrame, out_dir: str | None = None
) -> DataFrame:
    deleted, _ = cascading_delete(shop_tables(spark, root), name, ids, out_dir or fresh_dir(spark, f"delete-{name}"))
    return deleted


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB), generated from the same declared rules.


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _required_sql() -> str:
    parts = []
    for t in STORED_TABLES:
        key = PRIMARY_KEYS[t]
        for c in (key, *REQUIRED_COLUMNS[t]):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS rule, {key} AS row_id FROM {t} WHERE {c} IS NULL")
    return f"SELECT DISTINCT * FROM (\n{_union_sql(parts)}\n)"


def _range_sql() -> str:
    parts = []
    for t, c, low, inc, high in RANGE_RULES:
        ok = f"{c} {'>=' if inc else '>'} {low}" + (f" AND {c} <= {high}" if high is not None else "")
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS rule, {PRIMARY_KEYS[t]} AS row_id FROM {t} "
            f"WHERE {c} IS NOT NULL AND NOT ({ok})"
        )
    return f"SELECT DISTINCT * FROM (\n{_union_sql(parts)}\n)"


def _limit_sql() -> str:
    parts = []
    for t in STORED_TABLES:
        key = PRIMARY_KEYS[t]
        for c, n in TEXT_LIMITS.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS rule, {key} AS row_id FROM {t} WHERE length({c}) > {n}")
        for c, n in BYTE_LIMITS.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS rule, {key} AS row_id FROM {t} WHERE strlen({c}) > {n}")
    return f"SELECT DISTINCT * FROM (\n{_union_sql(parts)}\n)"


def _unique_sql() -> str:
    parts = []
    for t in STORED_TABLES:
        key = PRIMARY_KEYS[t]
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, {key} AS row_id FROM {t} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"
        )
    for t, c in UNIQUE_EMAILS.items():
        key = PRIMARY_KEYS[t]
        parts.append(
            f"SELECT '{t}' AS table_name, 'email' AS rule, {key} AS row_id FROM {t} WHERE {c} IS NOT NULL "
            f"AND lower(strip_accents({c})) IN (SELECT lower(strip_accents({c})) FROM {t} WHERE {c} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) >= 2)"
        )
    return f"SELECT DISTINCT * FROM (\n{_union_sql(parts)}\n)"


def _orphan_sql() -> str:
    parts = []
    for child, col, parent, parent_key, _ in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS rule, c.{PRIMARY_KEYS[child]} AS row_id, c.{col} AS missing_id "
            f"FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{col})"
        )
    return f"SELECT DISTINCT * FROM (\n{_union_sql(parts)}\n)"


REQUIRED_COLUMN_CHECK_SQL = _required_sql()
RANGE_RULE_CHECK_SQL = _range_sql()
COLUMN_LIMIT_CHECK_SQL = _limit_sql()
DUPLICATE_KEY_CHECK_SQL = _unique_sql()
ORPHAN_REFERENCE_CHECK_SQL = _orphan_sql()

FULL_INTEGRITY_AUDIT_SQL = f"""
WITH v AS (
  SELECT table_name, 'not_null' AS "check", row_id FROM ({REQUIRED_COLUMN_CHECK_SQL})
  UNION ALL SELECT table_name, 'range', row_id FROM ({RANGE_RULE_CHECK_SQL})
  UNION ALL SELECT table_name, 'limit', row_id FROM ({COLUMN_LIMIT_CHECK_SQL})
  UNION ALL SELECT table_name, 'unique', row_id FROM ({DUPLICATE_KEY_CHECK_SQL})
  UNION ALL SELECT table_name, 'reference', row_id FROM ({ORPHAN_REFERENCE_CHECK_SQL}))
SELECT table_name, "check", count(*) AS violations, count(DISTINCT row_id) AS rows_affected
FROM v GROUP BY 1, 2
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT purchase_id, sum(subtotal) AS lines_total, count(*) AS line_count
           FROM (SELECT DISTINCT * FROM shop_purchase_item) GROUP BY purchase_id)
SELECT p.purchase_id, p.total_amount, coalesce(l.lines_total, 0) AS lines_total,
       p.total_amount - coalesce(l.lines_total, 0) AS difference, coalesce(l.line_count, 0) AS line_count
FROM shop_purchase p LEFT JOIN l ON l.purchase_id = p.purchase_id
WHERE p.total_amount <> coalesce(l.lines_total, 0)
"""

LINE_SUBTOTAL_MISMATCH_SQL = """
SELECT purchase_item_id, purchase_id, product_id, quantity, unit_price, subtotal,
       quantity * unit_price AS expected, subtotal - quantity * unit_price AS difference
FROM (SELECT DISTINCT * FROM shop_purchase_item)
WHERE subtotal <> quantity * unit_price
"""


def delete_blockers_sql(name: str, ids_sql: str) -> str:
    """Reference SQL of ``delete_blockers`` for requested ids given by ``ids_sql``
    (a query with one column ``id``)."""
    table, key = DELETABLE[name]
    stored = f"SELECT DISTINCT r.id FROM ({ids_sql}) r JOIN {table} t ON t.{key} = r.id"
    if name == "card":
        cond, by = "id IN (SELECT card_id FROM shop_purchase)", "shop_purchase"
    elif name == "customer":
        cond = (
            "id IN (SELECT customer_id FROM shop_purchase) OR id IN (SELECT k.customer_id FROM shop_card k "
            "WHERE k.card_id IN (SELECT card_id FROM shop_purchase))"
        )
        by = "shop_purchase"
    elif name == "product":
        cond, by = "id IN (SELECT product_id FROM shop_purchase_item)", "shop_purchase_item"
    else:
        cond, by = "false", "shop_purchase"
    return f"SELECT id, '{by}' AS blocked_by FROM ({stored}) WHERE {cond}"


def cascading_delete_sql(name: str, ids_sql: str) -> str:
    """Reference SQL of the rows ``cascading_delete`` removes."""
    table, key = DELETABLE[name]
    blocked = delete_blockers_sql(name, ids_sql)
    allowed = (
        f"SELECT DISTINCT r.id FROM ({ids_sql}) r JOIN {table} t ON t.{key} = r.id "
        f"WHERE r.id NOT IN (SELECT id FROM ({blocked}))"
    )
    parts = [f"SELECT '{table}' AS table_name, id AS row_id FROM ({allowed})"]
    if name == "customer":
        parts.append(f"SELECT 'shop_card', card_id FROM shop_card WHERE customer_id IN ({allowed})")
    if name == "purchase":
        parts.append(f"SELECT DISTINCT 'shop_purchase_item', purchase_item_id FROM shop_purchase_item WHERE purchase_id IN ({allowed})")
    return "\nUNION ALL\n".join(parts)
