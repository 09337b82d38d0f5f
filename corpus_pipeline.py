"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept, and returns
documents with the same columns; the last one returns the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.lines import drop_shared_lines
from shoplake.llm.mixing import mix_documents
from shoplake.llm.near_duplicates import near_duplicate_groups
from shoplake.llm.packing import default_tokenizer, pack_documents, packed_sequences
from shoplake.llm.toxicity import REJECT_FROM, score_severity, train_severity_model
from shoplake.session import fresh_dir, table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the severity model, fitted on the labelled ones, finds toxic."""
    model = train_severity_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_severity(docs, model).filter(F.col("toxic_probability") < REJECT_FROM).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share; ``n_chars`` follows the new text."""
    cleaned = drop_shared_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.  Documents with a NULL
    id stay."""
    repeated = near_duplicate_groups(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until their sources have the target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4,096 tokens that hold all documents: (sequence_id, n_tokens, doc_ids, ids)."""
    return packed_sequences(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.  Each stage's result is written as Parquet to a new folder
    below the shared checkpoint folder and read again for the next one."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
