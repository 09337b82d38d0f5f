"""Exact near-duplicate groups of documents by the Jaccard similarity of their word shingles.

The join follows the token-group matrix method: similar texts are put into groups, each group
stores the union of its shingles, and a text is compared with a group's members only when its
overlap with that union can still reach the threshold.

1. Texts with equal shingle sets are one set from here on, however many copies there are.
2. A set with too many shingles found in no other set cannot reach the threshold with any partner.
   A fixed slice of the hash space shows this for most texts at a fraction of the volume.
3. In the remaining sets, shingles are ordered from rare to frequent.  Two sets above the threshold
   always share one of their first few shingles, so only those meet in joins.
4. Sets sharing such a shingle are compared with a few hubs each, not with one another.  The links
   found form the groups; members of a group are already connected.
5. The matrix (shingle, group) then finds the groups that a set outside might still belong to.  Sizes,
   positions and the union bound the overlap, and only qualifying groups are opened.

Every link between two different groups is decided by the exact overlap of the two sets, so the
connected components equal those of a comparison of all pairs.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.marks import mark, marked
from shoplake.llm.words import hash_shingles, text_slices
from shoplake.operators.components import connected_components
from shoplake.session import shared_dir, table_path

#: Share of the hash space used to find sets that cannot have a partner.  It must exceed the share
#: of shingles that partners may differ in; more costs volume, less lets more sets through.
SLICE = 0.3
#: Hubs that each shingle's sets are compared with are drawn by this many different orders.
HUB_ORDERS = 8
#: Mean number of sets in a stored group.  Larger components are stored as several groups.
GROUP_SIZE = 32


def _fingerprint(tokens: np.ndarray) -> tuple[int, int]:
    digest = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def shingle_sets(
    docs: DataFrame, id_col: str, text_col: str, width: int, share: float = 1.0, wanted: Broadcast | None = None
) -> DataFrame:
    """One row per document: (id, n, set_id, set_check, tokens).

    ``n`` is the number of distinct shingles, ``set_id`` and ``set_check`` identify the set, and
    ``tokens`` holds the hashed shingles of the lowest ``share`` of the hash space.  With ``wanted``, a table of
    marked ids, other documents are left out, rows without an id too.
    """
    limit = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if wanted:
                whole = whole.filter(pc.is_valid(whole.column(0)))
                whole = whole.filter(pa.array(marked(wanted.value, whole.column(0).to_numpy().view(np.uint64))))
            for batch in text_slices(whole, 1):
                n, first, second, tokens = [], [], [], []
                for shingles in hash_shingles(batch.column(1), width):
                    a, b = _fingerprint(shingles)
                    n.append(len(shingles))
                    first.append(a)
                    second.append(b)
                    tokens.append(shingles[shingles <= limit].view(np.int64))
                columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(first, pa.int64())]
                columns += [pa.array(second, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_id", "set_check", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(build, "id long, n long, set_id long, set_check long, tokens array<long>")


def _missing(n: Column, percent: int) -> Column:
    """Most shingles of a set of size n that a partner may lack."""
    return F.floor(n * (100 - percent) / 100)


def _reaches(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether the overlap (or a bound on it) suffices: overlap / union >= percent / 100."""
    return overlap * (100 + percent) >= (n_a + n_b) * percent


def _sizes_fit(n_a: Column, n_b: Column, percent: int) -> Column:
    return (n_a * 100 >= n_b * percent) & (n_b * 100 >= n_a * percent)


def _candidate_sets(
    docs: DataFrame, classes: DataFrame, id_col: str, text_col: str, width: int, percent: int
) -> DataFrame:
    """Sets that may have a partner, with all their tokens: (set_id, n, tokens), hashed by set_id."""
    share = max(SLICE, 1.5 * (100 - percent) / 100)
    sliced = shingle_sets(docs, id_col, text_col, width, share)
    alone = (
        sliced.select("set_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("_last"))
        .filter("set_id = _last")
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("_alone"))
    )
    possible = (
        classes.join(alone, "set_id", "left")
        .filter(F.coalesce("_alone", F.lit(0)) <= _missing(F.col("n"), percent))
        .select(F.col("first_id").alias("_id"), "set_id", "set_check")
        .checkpoint()
    )
    # The tasks that read the texts pick those of possible sets themselves, so no text is moved.
    named = shingle_sets(docs, id_col, text_col, width, wanted=mark(possible, "_id"))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    # Sets found only in rows without an id have no id to choose a text by.
    unnamed = shingle_sets(texts.filter("_id IS NULL"), "_id", "_text", width).join(
        possible.filter("_id IS NULL"), ["set_id", "set_check"], "left_semi"
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        named.select("set_id", "n", "tokens")
        .union(unnamed.select("set_id", "n", "tokens"))
        .repartition(partitions, "set_id")
        .dropDuplicates(["set_id"])
        .checkpoint()
    )


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shared tokens among each set's rarest, enough that partners have one in common:
    (token, set_id, n, rest), where ``rest`` counts the set's tokens from this one on."""
    tokens = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_sets")).filter("_sets > 1")
    ordered = (
        tokens.join(frequent, "token")
        .groupBy("set_id")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("_sets", "token"))).alias("_shared"))
        .withColumn("_alone", F.col("n") - F.size("_shared"))
        .withColumn("_take", _missing(F.col("n"), percent) + 1 - F.col("_alone"))
        .filter("_take > 0")
    )
    return ordered.select(
        "set_id", "n", "_alone", F.posexplode(F.slice("_shared", F.lit(1), F.col("_take").cast("int")))
    ).select("col.token", "set_id", "n", (F.col("n") - F.col("_alone") - F.col("pos")).alias("rest"))


def _hub_links(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links (src, dst) of each set with the hubs of its rare tokens.

    Each token names one of its sets as hub, so the pairs grow with the tokens and not with the
    square of a group.  The hub is the first set in one of several hashed orders: tokens that the
    same sets share agree on few hubs, yet a set that differs too much from one hub meets others.
    """
    order = F.xxhash64("set_id", F.pmod("token", F.lit(HUB_ORDERS)))
    hubs = prefixes.groupBy("token").agg(F.min_by(F.struct("set_id", "n"), order).alias("hub"))
    pairs = (
        prefixes.join(hubs, "token")
        .filter((F.col("set_id") != F.col("hub.set_id")) & _sizes_fit(F.col("n"), F.col("hub.n"), percent))
        .select(F.least("set_id", "hub.set_id").alias("src"), F.greatest("set_id", "hub.set_id").alias("dst"))
        .distinct()
    )
    left = sets.select(F.col("set_id").alias("src"), F.col("n").alias("_n"), F.col("tokens").alias("_tokens"))
    right = sets.select(F.col("set_id").alias("dst"), "n", "tokens")
    overlap = F.size(F.array_intersect("tokens", "_tokens"))
    linked = pairs.join(left, "src").join(right, "dst")
    return linked.filter(_reaches(overlap, F.col("n"), F.col("_n"), percent)).select("src", "dst")


def _group_links(prefixes: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Verified links (src, dst) between sets and groups of other components.

    A link names a set and the component of the group it was found in; one member above the threshold
    is enough, as the members of a group are connected.
    """
    members = (
        sets.select("set_id")
        .join(components.withColumnRenamed("vertex", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    large = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("_parts"))
    members = members.join(large, "component").select(
        "set_id", "component", F.pmod(F.xxhash64("set_id"), F.col("_parts")).alias("part")
    )
    members = members.checkpoint()
    placed = prefixes.join(members, "set_id")
    matrix = placed.groupBy("token", "component", "part").agg(
        F.min("n").alias("_least"), F.max("n").alias("_most"), F.max("rest").alias("_rest")
    )
    # The smallest size a partner in the group can have; the overlap must reach the threshold with it.
    smallest = F.greatest("_least", F.ceil(F.col("n") * percent / 100))
    queries = placed.select("token", "set_id", "n", "rest", F.col("component").alias("own"))
    wanted = (
        queries.join(matrix, "token")
        .filter(F.col("own") > F.col("component"))
        .filter((F.col("_most") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("_least") * percent))
        .filter(_reaches(F.least("rest", "_rest"), F.col("n"), smallest, percent))
        .select("set_id", "component", "part")
        .distinct()
        .checkpoint()
    )
    opened = wanted.select("component", "part").distinct()
    groups = (
        sets.join(members.join(opened, ["component", "part"], "left_semi"), "set_id")
        .groupBy("component", "part")
        .agg(F.collect_list(F.struct("n", "tokens")).alias("members"), F.min("n").alias("_least"))
        .withColumn("union", F.array_distinct(F.flatten("members.tokens")))
    )
    bound = F.size(F.array_intersect("tokens", "union"))

    def is_partner(member: Column) -> Column:
        overlap = F.size(F.array_intersect(member["tokens"], F.col("tokens")))
        return _reaches(overlap, F.col("n"), member["n"], percent)

    return (
        wanted.join(sets, "set_id")
        .join(groups, ["component", "part"])
        .filter(_reaches(bound, F.col("n"), smallest, percent))
        .filter(F.exists("members", is_partner))
        .select(F.col("set_id").alias("src"), F.col("component").alias("dst"))
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked, directly or through others, by similar texts.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A document's
    set holds its distinct runs of ``width`` words, or its whole word sequence when it is shorter.  Two
    documents link when the intersection of their sets is at least ``percent`` of the union.

    Returns one row per input row: (id_col, n_shingles, component_id), where ``component_id`` is the
    smallest id in the group.  A NULL, empty or blank text has no shingles and forms no link, so its
    ``component_id`` is its own id.  Rows with a NULL id are kept; they take part in groups but never
    name one.  Repeated rows stay repeated.  Columns other than the two named are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = shingle_sets(docs, id_col, text_col, width, share=0.0).drop("tokens").checkpoint()
    classes = (
        texts.filter("n > 0").groupBy("set_id", "set_check").agg(F.min("id").alias("first_id"), F.first("n").alias("n"))
    )
    sets = _candidate_sets(docs, classes, id_col, text_col, width, percent)
    prefixes = _rare_prefixes(sets, percent).checkpoint()
    links = _hub_links(prefixes, sets, percent).checkpoint()
    more = _group_links(prefixes, sets, connected_components(links), percent)
    components = connected_components(links.union(more))
    named = (
        classes.join(components.withColumnRenamed("vertex", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .select("set_id", "set_check", "component", "first_id")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "set_check", "component_id")
    linked = texts.filter("n > 0").join(named, ["set_id", "set_check"])
    out = linked.select("id", "n", "component_id").union(
        texts.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    )
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
