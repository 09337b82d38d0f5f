"""Creating the shop store from exported rows, and appending batches safely.

Parquet enforces none of the declared rules, so every load validates first and writes
second.  Loads write to new folders and register tables in the catalog only after all
writes succeeded; a failed load leaves the registered tables as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import email_key
from shoplake.operators.ingest import first_failure
from shoplake.operators.integrity import missing_parents, range_violation
from shoplake.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_RULES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    STORED_TABLES,
    TEXT_LIMITS,
    UNIQUE_EMAILS,
)
from shoplake.session import fresh_dir
from shoplake.sources.tables import distinct_lines, read_or_empty, read_table, stored, write_new

# The export repeats rows of this table, so equal copies of a row count as one.
COPIED_TABLE = "shop_purchase_item"


def row_rule_failure(df: DataFrame, table: str) -> Column:
    """First failed row-level rule: 'not_null:<col>', 'range:<col>' or 'limit:<col>'."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in (PRIMARY_KEYS[table], *REQUIRED_COLUMNS[table])]
    checks += [
        (f"range:{c}", range_violation(F.col(c), low, inc, high))
        for t, c, low, inc, high in RANGE_RULES
        if t == table
    ]
    checks += [(f"limit:{c}", F.char_length(c) > n) for c, n in TEXT_LIMITS.get(table, {}).items()]
    return first_failure(checks)


def _mark(assessed: DataFrame, column: Column, found: DataFrame, failed: Column, rule: str) -> DataFrame:
    """Set ``rule`` on rows that no earlier rule refused, whose ``column`` is in ``found._id`` and that meet
    ``failed``.  ``found`` is stored first: Spark then sees how few it holds, and need not shuffle the rows."""
    found = stored(found, "offending-keys")
    joined = assessed.join(found, column == found["_id"], "left")
    verdict = F.coalesce("rule", F.when(F.col("_id").isNotNull() & failed, F.lit(rule)))
    return joined.withColumn("rule", verdict).select(*assessed.columns)


def assess_rows(table: str, rows: DataFrame, loaded_parents: Mapping[str, DataFrame]) -> DataFrame:
    """Every input row of ``table`` with ``rule`` = first failed rule (NULL when it loads).

    Order of rules: row rules, key (rows sharing one are all refused; of order lines, only if they differ),
    email uniqueness (the lowest id among otherwise valid rows wins), then references to rows of the parent
    tables that loaded.  Offending keys, emails and references are found first, so that only these few are
    joined to the rows.
    """
    key = PRIMARY_KEYS[table]
    repeated = rows.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    if table == COPIED_TABLE:
        versions = rows.join(repeated, rows[key] == repeated["_id"], "left_semi").distinct()
        repeated = versions.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    assessed = rows.withColumn("rule", row_rule_failure(rows, table))
    assessed = _mark(assessed, F.col(key), repeated, F.lit(True), f"unique:{key}")
    if table in UNIQUE_EMAILS:
        col = UNIQUE_EMAILS[table]
        claims = assessed.filter(F.col("rule").isNull()).groupBy(email_key(col).alias("_id"))
        claims = claims.agg(F.min(key).alias("_winner"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
        assessed = _mark(assessed, email_key(col), claims, F.col("_winner") != F.col(key), f"unique:{col}")
    for child, col, parent, parent_key, _ in FOREIGN_KEYS:
        if child == table:
            missing = missing_parents(rows, col, loaded_parents[parent], parent_key)
            assessed = _mark(assessed, F.col(col), missing, F.lit(True), f"reference:{col}")
    return assessed


def _register(spark: SparkSession, namespace: str, folder: str, reset: bool) -> None:
    """Register the tables below ``folder``.  With ``reset``, tables of these names are set aside first and
    dropped once all new ones are registered; if any step fails, they come back."""
    aside, made = [], []
    suffix = uuid.uuid4().hex
    try:
        for table in STORED_TABLES:
            name = f"{namespace}.{table}"
            if reset and spark.catalog.tableExists(name):
                spark.sql(f"ALTER TABLE {name} RENAME TO {name}_{suffix}")
                aside.append(name)
            spark.catalog.createTable(name, path=f"{folder}/{table}", source="parquet")
            made.append(name)
    except Exception:
        for name in made:
            spark.sql(f"DROP TABLE {name}")
        for name in aside:
            spark.sql(f"ALTER TABLE {name}_{suffix} RENAME TO {name}")
        raise
    for name in aside:
        spark.sql(f"DROP TABLE {name}_{suffix}")


def shop_store_setup(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    namespace: str,
    location: str,
    reset: bool = True,
) -> DataFrame:
    """Load the six exported tables into ``namespace`` with quarantine.

    Loaded and quarantined rows of every table are written below a new folder under
    ``location`` (parents before children, each assessed against the parents that loaded).
    Only when every write succeeded are the catalog tables replaced (with ``reset``) by tables
    over the new folders; a failure leaves the old ones registered.  Returns (table_name, loaded_rows, quarantined_rows).
    """
    run = f"{location.rstrip('/')}/load-{uuid.uuid4().hex}"
    loaded: dict[str, DataFrame] = {}
    counts = []
    for table in STORED_TABLES:
        rows = exports[table].select(*SCHEMAS[table].fieldNames())
        # Both outputs read the same assessment; keep it (spilling to disk if needed)
        # rather than computing it twice.  A lost executor recomputes its part from the
        # exports and the parents already written.
        assessed = assess_rows(table, rows, loaded).persist(StorageLevel.MEMORY_AND_DISK)
        good = assessed.filter(F.col("rule").isNull()).drop("rule")
        if table == COPIED_TABLE:
            good = distinct_lines(good)
        bad = assessed.filter(F.col("rule").isNotNull()).select(
            F.lit(table).alias("table_name"), "rule", *SCHEMAS[table].fieldNames()
        )
        good_path = write_new(good, f"{run}/{table}")
        bad_path = write_new(bad, f"{run}/_quarantine/{table}")
        assessed.unpersist()
        loaded[table] = spark.read.parquet(good_path)
        counts.append((table, loaded[table].count(), spark.read.parquet(bad_path).count()))
    summary_path = write_new(
        spark.createDataFrame(counts, "table_name string, loaded_rows long, quarantined_rows long"), f"{run}/_summary"
    )
    # Every write succeeded: only now touch the catalog.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}/{namespace}.db'")
    _register(spark, namespace, run, reset)
    return spark.read.parquet(summary_path)


def append_violations(batch: DataFrame, target: DataFrame, purchase: DataFrame, product: DataFrame) -> DataFrame:
    """Rule violations of appending order lines ``batch`` to ``target``:
    (table_name, rule, row_id), each once; empty means the batch may be appended."""
    table = "shop_purchase_item"
    key = PRIMARY_KEYS[table]
    row_rules = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in (key, *REQUIRED_COLUMNS[table])
    ] + [
        F.when(range_violation(F.col(c), low, inc, high), F.lit(f"range:{c}"))
        for t, c, low, inc, high in RANGE_RULES
        if t == table
    ]
    per_row = batch.select(F.col(key).alias("row_id"), F.explode(F.array_compact(F.array(*row_rules))).alias("rule"))
    existing = target.select(F.col(key).alias("row_id")).distinct().withColumn("_stored", F.lit(1))
    counts = batch.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("row_id")).agg(F.count(F.lit(1)).alias("_n"))
    dup = (
        counts.join(existing, "row_id", "left")
        .filter((F.col("_n") > 1) | F.col("_stored").isNotNull())
        .select("row_id", F.lit(f"unique:{key}").alias("rule"))
    )
    refs = []
    for child, col, parent, parent_key, _ in FOREIGN_KEYS:
        if child != table:
            continue
        parent_df = purchase if parent == "shop_purchase" else product
        missing = (
            batch.filter(F.col(col).isNotNull())
            .select(F.col(col).alias("_id"))
            .distinct()
            .join(parent_df.select(F.col(parent_key).alias("_id")), "_id", "left_anti")
        )
        refs.append(
            batch.join(missing, batch[col] == missing["_id"], "left_semi").select(
                F.col(key).alias("row_id"), F.lit(f"reference:{col}").alias("rule")
            )
        )
    out = per_row.unionByName(dup)
    for r in refs:
        out = out.unionByName(r)
    return out.distinct().select(F.lit(table).alias("table_name"), "rule", "row_id")


def batch_append_all_or_nothing(
    spark: SparkSession, batch: DataFrame, target_path: str, purchase: DataFrame, product: DataFrame
) -> DataFrame:
    """Append ``batch`` to the line table at ``target_path`` only if no row breaks a rule.

    The violations are written next to the target first; the append happens only when
    there are none, so a refused batch leaves the target exactly as it was.  A missing
    target counts as an empty table; one that cannot be read stops the job.
    """
    report_path = fresh_dir(spark, "append-violations")
    target = read_or_empty(spark, target_path, "shop_purchase_item")
    write_new(append_violations(batch, target, purchase, product), report_path)
    violations = spark.read.parquet(report_path)
    if violations.limit(1).count() == 0:
        batch.select(*SCHEMAS["shop_purchase_item"].fieldNames()).write.mode("append").parquet(target_path)
    return violations


def shop_store_setup_job(
    spark: SparkSession, root: str, namespace: str = "shop", location: str | None = None, reset: bool = True
) -> DataFrame:
    exports = {t: read_table(spark, root, t) for t in STORED_TABLES}
    return shop_store_setup(spark, exports, namespace, location or fresh_dir(spark, "store"), reset)


def batch_append_all_or_nothing_job(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    return batch_append_all_or_nothing(
        spark,
        read_table(spark, root, "shop_purchase_item"),
        target_path or fresh_dir(spark, "line-table"),
        read_table(spark, root, "shop_purchase"),
        read_table(spark, root, "shop_product"),
    )


# Reference SQL (DuckDB) of the violations found when the whole line export is appended
# to an empty line table.
BATCH_APPEND_ALL_OR_NOTHING_SQL = """
WITH b AS (SELECT * FROM shop_purchase_item),
v AS (
  SELECT 'not_null:purchase_item_id' AS rule, purchase_item_id AS row_id FROM b WHERE purchase_item_id IS NULL
  UNION ALL SELECT 'not_null:purchase_id', purchase_item_id FROM b WHERE purchase_id IS NULL
  UNION ALL SELECT 'not_null:product_id', purchase_item_id FROM b WHERE product_id IS NULL
  UNION ALL SELECT 'not_null:quantity', purchase_item_id FROM b WHERE quantity IS NULL
  UNION ALL SELECT 'not_null:unit_price', purchase_item_id FROM b WHERE unit_price IS NULL
  UNION ALL SELECT 'not_null:subtotal', purchase_item_id FROM b WHERE subtotal IS NULL
  UNION ALL SELECT 'range:quantity', purchase_item_id FROM b WHERE quantity <= 0
  UNION ALL SELECT 'range:unit_price', purchase_item_id FROM b WHERE unit_price < 0
  UNION ALL SELECT 'range:subtotal', purchase_item_id FROM b WHERE subtotal < 0
  UNION ALL SELECT 'unique:purchase_item_id', purchase_item_id FROM b WHERE purchase_item_id IS NOT NULL
            GROUP BY purchase_item_id HAVING count(*) > 1
  UNION ALL SELECT 'reference:purchase_id', purchase_item_id FROM b
            WHERE purchase_id IS NOT NULL AND purchase_id NOT IN (SELECT purchase_id FROM shop_purchase)
  UNION ALL SELECT 'reference:product_id', purchase_item_id FROM b
            WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_product))
SELECT DISTINCT 'shop_purchase_item' AS table_name, rule, row_id FROM v
"""


def _row_rule_sql(table: str) -> str:
    whens = [f"WHEN {c} IS NULL THEN 'not_null:{c}'" for c in (PRIMARY_KEYS[table], *REQUIRED_COLUMNS[table])]
    for t, c, low, inc, high in RANGE_RULES:
        if t == table:
            ok = f"{c} {'>=' if inc else '>'} {low}" + (f" AND {c} <= {high}" if high is not None else "")
            whens.append(f"WHEN {c} IS NOT NULL AND NOT ({ok}) THEN 'range:{c}'")
    whens += [f"WHEN length({c}) > {n} THEN 'limit:{c}'" for c, n in TEXT_LIMITS.get(table, {}).items()]
    return "CASE " + " ".join(whens) + " END"


def _store_setup_sql() -> str:
    ctes = []
    for table in STORED_TABLES:
        key = PRIMARY_KEYS[table]
        cols = ", ".join(SCHEMAS[table].fieldNames())
        versions = f"count(DISTINCT ({cols}))" if table == COPIED_TABLE else "count(*)"
        ctes.append(f"{table}_j AS (SELECT *, {_row_rule_sql(table)} AS r0 FROM {table})")
        ctes.append(
            f"{table}_v AS (SELECT {key} AS k, {versions} AS versions FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key})"
        )
        ctes.append(
            f"{table}_k AS (SELECT j.*, coalesce(j.r0, CASE WHEN v.versions > 1 THEN 'unique:{key}' END) AS r1 "
            f"FROM {table}_j j LEFT JOIN {table}_v v ON v.k = j.{key})"
        )
        last = f"{table}_k"
        rule = "r1"
        if table in UNIQUE_EMAILS:
            col = UNIQUE_EMAILS[table]
            ctes.append(
                f"{table}_w AS (SELECT lower(strip_accents({col})) AS ek, min({key}) AS winner FROM {table}_k "
                f"WHERE r1 IS NULL GROUP BY 1)"
            )
            ctes.append(
                f"{table}_e AS (SELECT k.*, coalesce(k.r1, CASE WHEN w.winner IS NOT NULL AND w.winner <> k.{key} "
                f"THEN 'unique:{col}' END) AS r2 FROM {table}_k k LEFT JOIN {table}_w w "
                f"ON w.ek = lower(strip_accents(k.{col})))"
            )
            last, rule = f"{table}_e", "r2"
        refs = [
            f"CASE WHEN {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent}_loaded) "
            f"THEN 'reference:{col}' END"
            for child, col, parent, pk, _ in FOREIGN_KEYS
            if child == table
        ]
        ctes.append(f"{table}_r AS (SELECT *, coalesce({', '.join([rule, *refs])}) AS rule FROM {last})")
        ctes.append(f"{table}_loaded AS (SELECT DISTINCT {cols} FROM {table}_r WHERE rule IS NULL)")
    summary = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}_loaded) AS loaded_rows, "
        f"(SELECT count(*) FROM {t}_r WHERE rule IS NOT NULL) AS quarantined_rows"
        for t in STORED_TABLES
    )
    return "WITH " + ",\n".join(ctes) + "\n" + summary


# Reference SQL (DuckDB) of the store setup summary: loaded and quarantined rows per table.
SHOP_STORE_SETUP_SQL = _store_setup_sql()
