"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

Words are counted per source, targets follow from the weights, and the ratio of the two is the rate at
which a source's documents are repeated.  Each document is emitted floor(rate) times, plus once more with
the remaining fraction as probability.  The draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir, table_path

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its size.
MOST_REPEATS = 3
#: Different draws that a document can get.
_DRAWS = 1 << 14
#: Up to this many sources, their table of a few numbers each is sent to every executor.
_FEW_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Targets for a table of (source, source_size), one row per source: adds ``target``.

    The targets share the total size by weight.  None exceeds ``most_repeats`` times its source's size; what
    is cut off is shared by weight among the others.  Sources are ordered by name, NULL last.  The table
    has one row per source, and one task orders it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    known = sizes.withColumns(
        {
            "_weight": F.get(F.array(*map(F.lit, weights)), turn).cast("double"),
            "_most": F.col("source_size") * F.lit(float(most_repeats)),
        }
    )
    # Sources fill up in the order of limit per weight.  The common level per weight, computed as if all
    # sources before this one were full and no later one, peaks at its true value.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source"))
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) - full) / F.sum("_weight").over(from_here)
    return known.withColumn("_level", level).select(
        "source",
        "source_size",
        F.least("_most", F.col("_weight") * F.max("_level").over(every)).alias("target"),
    )


def _draw_limits(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source the copies that every document gets (``_whole``) and the draw below which it
    gets one more (``_limit``).

    Draws are even, so the share of documents below a limit is the probability of the extra copy.  The
    limit is set where the words taken come nearest to the target, close to the fraction of the rate:
    a few long documents would otherwise carry a small source far off.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rates = targets.withColumn("_whole", F.floor(F.least(rate, F.lit(float(MOST_REPEATS))) + 1e-9))
    so_far = Window.partitionBy("source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))
    reached = drawn.withColumn("_reached", F.sum("_words").over(so_far)).withColumnRenamed("source", "_of")
    best = F.min(F.struct(F.abs(F.col("_reached") - wanted).alias("off"), (F.col("_draw") + 1).alias("limit")))
    return (
        rates.join(reached, rates["source"].eqNullSafe(reached["_of"]))
        .groupBy("source", "source_size", "target", "_whole", wanted.alias("_wanted"))
        .agg(best.alias("_best"))
        .withColumn("_limit", F.when(F.col("_best.off") < F.col("_wanted"), F.col("_best.limit")).otherwise(0))
        .drop("_best", "_wanted")
    )


def plan_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Decide how often each document enters the mix.

    Keeps all rows and columns and adds ``size`` (words of the text, 0 for NULL), ``source_size``, ``target``
    (of the document's source) and ``copies``; columns with those names are replaced.  NULL is a source of
    its own.  Documents of a source without any word are taken once.  Repeated rows get the same copies.
    """
    shared_dir(docs.sparkSession)
    kept = docs.drop("size", "source_size", "target", "copies")
    words = F.regexp_count(F.col(text_col), F.lit(r"[^ \t-\r]+"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")), F.lit(_DRAWS))
    sized = kept.withColumn("size", F.coalesce(words, F.lit(0)).cast("long")).withColumn("_draw", draw)
    drawn = (
        sized.groupBy(F.col(source_col).alias("source"), "_draw").agg(F.sum("size").alias("_words")).checkpoint()
    )
    totals = drawn.groupBy("source").agg(F.sum("_words").alias("source_size"))
    rates = _draw_limits(drawn, source_targets(totals)).withColumnRenamed("source", "_source").checkpoint()
    if rates.count() <= _FEW_SOURCES:
        rates = F.broadcast(rates)
    copies = F.col("_whole") + F.when(F.col("_draw") < F.col("_limit"), 1).otherwise(0)
    return sized.join(rates, sized[source_col].eqNullSafe(rates["_source"])).select(
        *kept.columns, "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The mix itself: every document as often as planned, with the columns of ``docs``."""
    planned = plan_copies(docs, **columns)
    return planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        *[planned[c] for c in docs.columns]
    )


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document: (doc_id, size, source_size, target, taken)."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    planned = plan_copies(docs)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken)
