"""Inserting batches of new rows into the shop tables, each batch whole or not at all."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import email_key
from shoplake.operators.ingest import apply_defaults, assign_ids, last_stored_id
from shoplake.operators.integrity import missing_parents, range_violation
from shoplake.schema import (
    BYTE_LIMITS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RANGE_RULES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    STORED_TABLES,
    TEXT_LIMITS,
    UNIQUE_EMAILS,
)
from shoplake.session import shared_dir, table_path
from shoplake.sources import tables
from shoplake.sources.tables import write_new


def later_claims(claims: DataFrame) -> DataFrame:
    """Batches that come too late for an email: an earlier batch that loads holds it.

    ``claims`` has one row per batch and email (``_email``).  A refused batch claims nothing, so whether a
    batch loads can depend on a chain of earlier ones.  Each round loads the batches that are first for all
    their emails and refuses those that share one with them; the earliest open batch is always settled.
    """
    shared = claims.groupBy("_email").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    waiting = claims.join(shared, "_email", "left_semi").checkpoint()
    refused = []
    while not refused or not waiting.isEmpty():
        first = waiting.groupBy("_email").agg(F.min("batch").alias("_first"))
        judged = waiting.join(first, "_email").select("batch", "_email", (F.col("batch") == F.col("_first")).alias("_leads"))
        loaded = judged.groupBy("batch").agg(F.min("_leads").alias("_loads")).filter("_loads").select("batch").checkpoint()
        taken = waiting.join(loaded, "batch", "left_semi").select("_email")
        late = waiting.join(taken, "_email", "left_semi").join(loaded, "batch", "left_anti").select("batch").distinct()
        refused.append(late.checkpoint())
        waiting = waiting.join(loaded.union(refused[-1]), "batch", "left_anti").checkpoint()
    return reduce(DataFrame.union, refused)


def broken_rules(table: str, rows: DataFrame, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The declared rules that each batch of new rows breaks: (batch, rule), each once."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_COLUMNS[table]]
    checks += [
        F.when(range_violation(F.col(c), low, inclusive, high), F.lit(f"range:{c}"))
        for t, c, low, inclusive, high in RANGE_RULES
        if t == table
    ]
    checks += [F.when(F.char_length(c) > n, F.lit(f"limit:{c}")) for c, n in TEXT_LIMITS.get(table, {}).items()]
    checks += [F.when(F.octet_length(c) > n, F.lit(f"limit:{c}")) for c, n in BYTE_LIMITS.get(table, {}).items()]
    references = [col for child, col, *_ in FOREIGN_KEYS if child == table]
    broken = rows.select("batch", *references, F.array_compact(F.array(*checks)).alias("rules"))
    for child, col, parent, parent_key, _ in FOREIGN_KEYS:
        if child == table:
            # Stored first, so that Spark sees how few there are and need not shuffle all rows to find theirs.
            missing = tables.stored(missing_parents(rows, col, parents[parent], parent_key), "missing-keys")
            orphan = F.when(F.col("_id").isNotNull(), F.array_append("rules", F.lit(f"reference:{col}")))
            broken = broken.join(missing, F.col(col) == F.col("_id"), "left")
            broken = broken.withColumn("rules", F.coalesce(orphan, "rules")).drop(col, "_id")
    broken = broken.select("batch", F.explode("rules").alias("rule"))
    if table not in UNIQUE_EMAILS:
        return broken.distinct()
    col = UNIQUE_EMAILS[table]
    claims = rows.filter(F.col(col).isNotNull()).groupBy("batch", email_key(col).alias("_email"))
    claims = claims.agg(F.count(F.lit(1)).alias("_n")).checkpoint()  # read more than once, and dear to compare
    known = stored.select(email_key(col).alias("_email")).dropna().distinct()
    repeated = claims.filter("_n > 1").select("batch").union(claims.join(known, "_email", "left_semi").select("batch"))
    broken = broken.union(repeated.select("batch", F.lit(f"unique:{col}"))).distinct().checkpoint()
    late = later_claims(claims.join(broken, "batch", "left_anti").select("batch", "_email"))
    return broken.union(late.select("batch", F.lit(f"unique:{col}")))


def insert_batches(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    stored: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    as_of: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Append batches of new rows to the stored tables, filling in ids and omitted columns.

    ``batches`` maps a table to its new rows, which have the columns given for them, ``batch`` (a number;
    batches load in ascending order) and ``row_order`` (their order within the table).  A batch with a row
    that breaks a declared rule is refused whole and takes neither ids nor emails.  References are judged
    against ``parents``.  The new tables, and the refused batches with the rules they break, are written below
    ``out_dir``; the stored tables are not touched.  Returns (table_name, batch, row_count, loaded, first_id).
    """
    shared_dir(spark)
    reports = []
    for table in [t for t in STORED_TABLES if t in batches]:
        key = PRIMARY_KEYS[table]
        rows = apply_defaults(batches[table], table, as_of).drop(key)
        broken = broken_rules(table, rows, stored[table], parents)
        broken = spark.read.parquet(write_new(broken, f"{out_dir}/refused/{table}"))
        refused = broken.select("batch").distinct()
        accepted = rows.join(refused, "batch", "left_anti")
        counts = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("row_count"))
        counts = tables.stored(counts, "batch-sizes")
        slices = tables.task_count(spark, counts.agg(F.sum("row_count")).first()[0] or 0)
        new = assign_ids(accepted, key, last_stored_id(stored[table], key), "row_order", slices)
        columns = SCHEMAS[table].fieldNames()
        write_new(stored[table].select(*columns).union(new.select(*columns)), table_path(out_dir, table))
        first = new.groupBy("batch").agg(F.min(key).alias("first_id"))
        loaded = F.col("first_id").isNotNull().alias("loaded")
        report = counts.join(first, "batch", "left")
        reports.append(report.select(F.lit(table).alias("table_name"), "batch", "row_count", loaded, "first_id"))
    return spark.read.parquet(write_new(reduce(DataFrame.union, reports), f"{out_dir}/report"))
