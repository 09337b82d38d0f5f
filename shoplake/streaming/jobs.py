"""Streaming versions of the sales, stock, validation, de-duplication and registration
jobs.

State lives in Spark's state store (``dropDuplicates``, streaming aggregation,
``applyInPandasWithState``) and in the checkpoint folder given to each job.  Sinks are
either the exactly-once Parquet file sink or ``foreachBatch`` writers that overwrite a
folder named after the batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplake.functions.text import local_timestamp
from shoplake.operators.ingest import first_failure, resolve_signups, signup_checks
from shoplake.schema import SCHEMAS, TEXT_LIMITS
from shoplake.session import table_path as path_of
from shoplake.sources.tables import distinct_lines, read_or_empty

# The per-key state functions below run in Python workers.  Shipping them by value means
# executors need pandas and PyArrow, but not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arriving(spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``, under the declared
    schema of ``table``."""
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder)
    unless the session chose a provider: de-duplication state holds every key ever seen
    and would not fit in executor memory at scale.  A checkpoint keeps the provider it
    was created with, so this is applied the same way on every run."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None) or spark.conf.get(STATE_PROVIDER_CONF).endswith(
        "HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_each_batch(path: str):
    """A foreachBatch writer that replaces ``path`` with each batch's complete result."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return write


def _batch_folders(path: str):
    """A foreachBatch writer that writes each batch to ``path/batch=<id>``; a replayed
    batch overwrites its own folder and nothing else."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


# ---------------------------------------------------------------------------------------
# Running aggregates.


def streaming_sales_overview(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep order count, revenue, first/last time and exact distinct buyers current.

    Two streaming queries share the source: one aggregates all rows, the other counts
    buyers after de-duplicating customer ids in the state store.  Returns the one-row
    summary built from both results.
    """
    spark = stream.sparkSession
    totals = stream.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.max("purchase_date").alias("latest_order"),
        F.min("purchase_date").alias("first_order"),
    )
    _run(
        totals.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/totals")),
        f"{checkpoint}/totals",
    )
    buyers = (
        stream.filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .dropDuplicates(["customer_id"])
        .agg(F.count(F.lit(1)).alias("unique_customers"))
    )
    _run(
        buyers.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/buyers")),
        f"{checkpoint}/buyers",
    )
    return summary_from_parts(spark.read.parquet(f"{out_dir}/totals"), spark.read.parquet(f"{out_dir}/buyers"))


def summary_from_parts(totals: DataFrame, buyers: DataFrame) -> DataFrame:
    exact_mean = F.col("_sum") / F.col("_n")
    return totals.crossJoin(buyers).select(  # both are single rows
        "total_orders",
        "unique_customers",
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_revenue"),
        exact_mean.cast("decimal(14,6)").alias("avg_order_value"),
        "latest_order",
        "first_order",
        F.bround(exact_mean, 2).cast("decimal(14,2)").alias("avg_order_value_rounded"),
    )


def streaming_daily_revenue(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Per-day orders and revenue, updated by late rows however late they arrive.

    There is no watermark: the state holds one row per calendar day, which stays small,
    and every batch rewrites the complete per-day result.
    """
    daily = (
        stream.filter(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    _run(
        daily.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/daily")),
        checkpoint,
    )
    return stream.sparkSession.read.parquet(f"{out_dir}/daily")


def streaming_top_products(stream: DataFrame, product: DataFrame, out_dir: str, checkpoint: str, k: int = 5) -> DataFrame:
    """Units and revenue per known product over first arrivals of each line, with the
    top ``k`` rewritten after every batch."""
    per_product = (
        stream.dropDuplicates(["purchase_item_id"])
        .join(product.select("product_id", "product_name"), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.sum("quantity").alias("total_sold"), F.sum("subtotal").alias("revenue"))
    )

    def write_top(df: DataFrame, batch_id: int) -> None:
        df.orderBy(F.col("total_sold").desc(), "product_id").limit(k).write.mode("overwrite").parquet(f"{out_dir}/top")

    _run(per_product.writeStream.outputMode("complete").foreachBatch(write_top), checkpoint)
    return stream.sparkSession.read.parquet(f"{out_dir}/top").select(
        "product_id", "product_name", F.col("total_sold").cast("long"), F.col("revenue").cast("decimal(20,2)")
    )


# ---------------------------------------------------------------------------------------
# De-duplication and incremental loads.


def first_arrivals(stream: DataFrame, key: str, target: str, checkpoint: str) -> DataFrame:
    """Append to the Parquet table at ``target`` every row whose ``key`` has not arrived
    before.  Seen keys live in the state store; the file sink commits each batch once,
    so a restart neither loses nor repeats rows.  Returns the target table."""
    _run(stream.dropDuplicates([key]).writeStream.format("parquet").option("path", target), checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(target)


def incremental_line_load(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Append order-line files that arrived in ``source_dir`` since the last run to the line table at
    ``table_path``; run it on a schedule or after a stop.

    ``checkpoint`` records the processed files.  Lines whose id the table already holds, from whatever job,
    are left out, so a batch that is repeated after a failure adds only what is missing."""

    def append(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_empty(spark, table_path, "shop_purchase_item").select(F.col("purchase_item_id").alias("_id"))
        new = distinct_lines(batch).join(stored, F.col("purchase_item_id").eqNullSafe(F.col("_id")), "left_anti")
        new.write.mode("append").parquet(table_path)

    lines = arriving(spark, source_dir, "shop_purchase_item", max_files_per_batch)
    _run(lines.writeStream.foreachBatch(append), checkpoint)
    return read_or_empty(spark, table_path, "shop_purchase_item")


def streaming_line_dedup(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str) -> DataFrame:
    """Pass arriving order lines on to ``out_path``, dropping any line whose id arrived
    before, however far apart the copies are."""
    return first_arrivals(arriving(spark, source_dir, "shop_purchase_item"), "purchase_item_id", out_path, checkpoint)


# ---------------------------------------------------------------------------------------
# Sequential stock decrements.

DELTA_OUT = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("stock_before", T.IntegerType()),
        T.StructField("applied", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("stock_after", T.IntegerType()),
    ]
)
# Current stock is kept per block of PRODUCT_BLOCK consecutive product ids: one state row
# holding an int64 array (UNSET until a product's first delta), so Python runs once per
# block per micro-batch rather than once per product.
PRODUCT_BLOCK = 256
UNSET = np.iinfo(np.int64).min
DELTA_STATE = T.StructType([T.StructField("stocks", T.BinaryType())])


def _apply_deltas(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the deltas of one block of products in src_row order per product, refusing
    any delta that would take a product's stock below zero."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["product_id", "src_row"], kind="stable")
    rows = rows.reset_index(drop=True)
    block = key[0]
    stocks = np.frombuffer(state.get[0], dtype=np.int64).copy() if state.exists else np.full(PRODUCT_BLOCK, UNSET)
    applied, after, reasons = [], [], []
    for pid, q, stored in zip(rows["product_id"], rows["quantity"].astype("int64"), rows["stored_stock"]):
        if pd.isna(stored) or block is None:
            applied.append(False)
            reasons.append("unknown_product")
            after.append(None)
            continue
        offset = int(pid) - int(block) * PRODUCT_BLOCK
        stock = int(stored) if stocks[offset] == UNSET else int(stocks[offset])
        if stock - q >= 0:
            stock -= q
            applied.append(True)
            reasons.append(None)
        else:
            applied.append(False)
            reasons.append("insufficient_stock")
        stocks[offset] = stock
        after.append(stock)
    if block is not None:
        state.update((stocks.tobytes(),))
    yield pd.DataFrame(
        {
            "src_row": rows["src_row"].astype("int64"),
            "product_id": rows["product_id"].astype("int64"),
            "quantity": rows["quantity"].astype("int32"),
            "stock_before": rows["stored_stock"].astype("Int32"),
            "applied": applied,
            "reason": reasons,
            "stock_after": pd.array(after, dtype="Int32"),
        }
    )


def streaming_stock_decrement(
    stream: DataFrame, product: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Apply sold-unit deltas one at a time per product as they arrive.

    The current stock of each product is the state of a grouped stateful operator (kept
    per block of product ids); it starts from the stored stock carried in by a
    stream-static join.  Every delta's
    outcome is appended to ``out_dir/deltas`` (exactly-once file sink); refused deltas
    and the current stock per product are derived from it.  Returns one row per product
    id of the deltas: stock_before, stock_after, applied_units, refused_units,
    refused_deltas.
    """
    spark = stream.sparkSession
    with_stock = stream.join(
        product.select("product_id", F.col("stock_quantity").cast("long").alias("stored_stock")), "product_id", "left"
    )
    block = F.floor(F.col("product_id") / F.lit(PRODUCT_BLOCK)).cast("long")
    outcomes = with_stock.withColumn("_block", block).groupBy("_block").applyInPandasWithState(
        _apply_deltas, DELTA_OUT, DELTA_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run(outcomes.writeStream.format("parquet").option("path", f"{out_dir}/deltas").outputMode("append"), checkpoint)
    deltas = spark.read.schema(DELTA_OUT).parquet(f"{out_dir}/deltas")
    deltas.filter(~F.col("applied")).select("src_row", "product_id", "quantity", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/refused")
    summary = deltas.groupBy("product_id").agg(
        F.first("stock_before").alias("stock_before"),
        F.sum(F.when(F.col("applied"), F.col("quantity")).otherwise(0)).alias("applied_units"),
        F.sum(F.when(~F.col("applied"), F.col("quantity")).otherwise(0)).alias("refused_units"),
        F.count(F.when(~F.col("applied"), F.lit(1))).alias("refused_deltas"),
    )
    summary = summary.select(
        "product_id",
        "stock_before",
        (F.col("stock_before") - F.col("applied_units")).cast("int").alias("stock_after"),
        F.col("applied_units").cast("long"),
        F.col("refused_units").cast("long"),
        F.col("refused_deltas").cast("long"),
    )
    summary.write.mode("overwrite").parquet(f"{out_dir}/stock")
    return spark.read.parquet(f"{out_dir}/stock")


# ---------------------------------------------------------------------------------------
# Validation of arriving purchases.

VALIDATION_OUT = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("purchase_date", T.TimestampNTZType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("rule", T.StringType()),
    ]
)
# Seen purchase ids are kept as bitmaps over blocks of consecutive ids: one state row per
# block of ID_BLOCK ids, a fixed ID_BLOCK / 8 bytes each, so the state grows with the id
# range and not with how often ids repeat, and Python runs once per block per batch.
ID_BLOCK = 1024
SEEN_STATE = T.StructType([T.StructField("seen", T.BinaryType())])


def _first_of_id(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Mark repeats of purchase ids within one block of ids, in arrival order: only the
    first arrival of an id can be accepted; any later one is a duplicate."""
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["_time", "_file", "_row"], kind="stable").reset_index(drop=True)
    block = key[0]
    seen = bytearray(state.get[0]) if state.exists else bytearray(ID_BLOCK // 8)
    rules = []
    for pid, pre in zip(rows["purchase_id"], rows["_pre"]):
        if pd.isna(pid):
            repeat = False
        else:
            offset = int(pid) - int(block) * ID_BLOCK
            byte, bit = divmod(offset, 8)
            repeat = bool(seen[byte] >> bit & 1)
            seen[byte] |= 1 << bit
        if isinstance(pre, str):
            rules.append(pre)
        else:
            rules.append("duplicate_id" if repeat else None)
    if block is not None:
        state.update((bytes(seen),))
    out = rows.drop(columns=["_pre", "_time", "_file", "_row", "_block"])
    out["rule"] = rules
    out["accepted"] = [r is None for r in rules]
    yield out[[f.name for f in VALIDATION_OUT.fields]]


def streaming_purchase_validation(
    stream: DataFrame, customer: DataFrame, card: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Check each arriving purchase against the declared rules, in order: not_null,
    range, limit, unknown_customer, unknown_card, duplicate_id.  Accepted rows go to
    ``out_dir/clean``, refused ones with their rule to ``out_dir/quarantine``.  Returns
    (purchase_id, accepted, rule) for every arrival."""
    spark = stream.sparkSession
    known_customers = customer.select("customer_id").distinct().withColumn("_kc", F.lit(True))
    known_cards = card.select("card_id").distinct().withColumn("_kk", F.lit(True))
    checked = (
        stream.withColumns(
            {
                "_time": F.col("_metadata.file_modification_time"),
                "_file": F.col("_metadata.file_path"),
                "_row": F.col("_metadata.row_index"),
            })
        .join(known_customers, "customer_id", "left")
        .join(known_cards, "card_id", "left")
    )
    pre = first_failure(
        [
            ("not_null", F.col("customer_id").isNull() | F.col("card_id").isNull() | F.col("total_amount").isNull()),
            ("range", F.col("total_amount") <= 0),
            ("limit", F.char_length("status") > TEXT_LIMITS["shop_purchase"]["status"]),
            ("unknown_customer", F.col("_kc").isNull()),
            ("unknown_card", F.col("_kk").isNull()),
        ]
    )
    block = F.floor(F.col("purchase_id") / F.lit(ID_BLOCK)).cast("long")
    checked = checked.withColumns({"_pre": pre, "_block": block}).select(
        *SCHEMAS["shop_purchase"].fieldNames(), "_pre", "_time", "_file", "_row", "_block"
    )
    assessed = checked.groupBy("_block").applyInPandasWithState(
        _first_of_id, VALIDATION_OUT, SEEN_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.filter(F.col("accepted")).drop("accepted", "rule").write.mode("overwrite").parquet(
            f"{out_dir}/clean/batch={batch_id}"
        )
        df.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}"
        )
        df.select("purchase_id", "accepted", "rule").write.mode("overwrite").parquet(
            f"{out_dir}/outcome/batch={batch_id}"
        )
        df.unpersist()

    _run(assessed.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(f"{out_dir}/outcome").select("purchase_id", "accepted", "rule")


# ---------------------------------------------------------------------------------------
# Registration from a stream of sign-ups.


def streaming_customer_registration(
    stream: DataFrame, customer: DataFrame, as_of, out_dir: str, checkpoint: str
) -> DataFrame:
    """Register sign-ups as they arrive with the same checks as the batch registration.

    Each micro-batch is decided by the batch rules, with the e-mails of stored customers
    and of customers accepted in earlier micro-batches counting as taken; within the batch
    the earliest fully valid request of an e-mail claims it.  The table ``shop_customer`` below
    ``out_dir`` starts with the stored customers; the accepted ones of each batch get a folder
    ``batch=<id>`` of their own in it and are themselves the
    record of claimed e-mails, so a claim holds across batches and restarts, a replayed
    batch rewrites only its own folder, and no Python runs per row or key.  New ids are the
    largest stored id plus src_row: unique, never a stored id, and the same after a
    replay.  Accepted customers are registered at ``as_of``; refused requests go to
    ``out_dir/rejected``.  Returns (src_row, customer_id, reason) for every request.
    """
    spark = stream.sparkSession
    last_id = customer.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).first()["m"]
    customer_dir = path_of(out_dir, "shop_customer")
    columns = SCHEMAS["shop_customer"].fieldNames()
    customer.select(*columns).write.mode("overwrite").parquet(f"{customer_dir}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        taken = spark.read.parquet(customer_dir).filter(F.col("batch") < batch_id).select("email")
        decided = resolve_signups(signup_checks(batch, taken)).withColumn(
            "customer_id", F.when(F.col("reason").isNull(), F.lit(last_id) + F.col("src_row"))
        )
        decided = decided.persist()
        decided.filter(F.col("reason").isNull()).select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("phone", "address", "city", "state", "zip_code")],
            local_timestamp(as_of).alias("registration_date"),
        ).write.mode("overwrite").parquet(f"{customer_dir}/batch={batch_id}")
        decided.filter(F.col("reason").isNotNull()).select("src_row", "reason").write.mode("overwrite").parquet(
            f"{out_dir}/rejected/batch={batch_id}"
        )
        decided.select("src_row", "customer_id", "reason").write.mode("overwrite").parquet(
            f"{out_dir}/outcome/batch={batch_id}"
        )
        decided.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(f"{out_dir}/outcome").select("src_row", "customer_id", "reason")
