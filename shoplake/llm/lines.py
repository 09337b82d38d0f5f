"""Remove lines that many documents share: menus, notices, boilerplate.

Lines are compared by a normalised key.  Only 128-bit hashes of the keys are shuffled, and the text of a
document moves once, to meet the positions of its dropped lines.  The lines of a very common key are spread over
several tasks when they meet its count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.arrays import once
from shoplake.session import shared_dir, table_path

#: Tasks that the lines of one key are spread over.
SPREAD = 16
_WHITE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents, except in the document with the largest id that has it, which keeps all of them.

    Returns all rows and columns of ``docs`` with the remaining lines of each text joined again in their
    order, plus ``n_lines`` (before dropping) and ``n_dropped``; columns of ``docs`` with those names are
    replaced.  A NULL or empty text is one empty line and becomes an empty text.  Rows with the same id count
    as one document, but each row loses only lines of its own.  Rows with a NULL id count as one document too, and
    keep their lines.
    """
    shared_dir(docs.sparkSession)
    line = F.col("_at._line")
    keys = F.transform(_lines(F.col(text_col)), lambda x, i: F.struct(i.alias("_pos"), _key(x).alias("_line")))
    keyed = docs.select(
        F.col(id_col).alias("_id"),
        F.xxhash64(text_col).alias("_text"),
        F.filter(keys, lambda x: F.char_length(x["_line"]) >= min_chars).alias("_keys"),
    ).select("_id", "_text", F.explode("_keys").alias("_at"))
    found = (
        keyed.select("_id", "_text", "_at._pos", F.xxhash64(line).alias("_h1"), F.xxhash64(F.lit(1), line).alias("_h2"))
        .groupBy("_h1", "_h2", "_id", "_text")
        .agg(F.collect_list("_pos").alias("_pos"))
        .checkpoint()
    )
    shared = (
        found.groupBy("_h1", "_h2")
        .agg(
            (F.count_distinct("_id") + F.max(F.col("_id").isNull().cast("int"))).alias("_docs"),
            F.max("_id").alias("_keeper"),
        )
        .filter(F.col("_docs") >= min_docs)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    dropped = (
        found.withColumn("_part", F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int"))
        .join(shared, ["_h1", "_h2", "_part"])
        .filter(F.col("_id") != F.col("_keeper"))
        .groupBy("_id", "_text")
        .agg(F.array_distinct(F.flatten(F.collect_list("_pos"))).alias("_drop"))
    )
    kept = docs.drop("n_lines", "n_dropped")
    same_row = (kept[id_col] == dropped["_id"]) & (F.xxhash64(kept[text_col]) == dropped["_text"])
    joined = kept.join(dropped, same_row, "left")
    lines = _lines(F.col(text_col))
    none = F.array().cast("array<int>")
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_drop", none))
    rest = F.array_join(once(lines, lambda ls: F.transform(positions, lambda i: F.get(ls, i))), "\n")
    changed = F.when(F.col("_drop").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(rest)
    return joined.select(
        *[changed.alias(c) if c == text_col else kept[c] for c in kept.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.coalesce("_drop", none)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Shared lines dropped from all documents: (doc_id, n_lines, n_dropped, kept_sha256)."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
