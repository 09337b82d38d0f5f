"""Approximate nearest neighbours by cross-polytope hashing.

Several tables each rotate the unit vectors pseudo-randomly (sign flips and Walsh-Hadamard transforms), twice, and
assign every vector to the nearest signed axis of both rotations: its cell.  A query opens the cells where its
neighbours are most likely to lie, and the vectors found there are ranked by their exact distance.

How many cells that takes depends on how near the neighbours are.  A first look into one table tells, so queries open
fewer cells where neighbours are close, as they are in large tables, and the share of vectors compared falls as a
table grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir, table_path

TABLES = 8
#: Share of the neighbours that the opened cells of all tables together are to hold.
RECALL = 0.96
#: The first look: the cosine it expects, and the share of such neighbours that its cells are to hold.
FIRST_COSINE, FIRST_SHARE = 0.4, 0.3
#: Random neighbours by which the chance of each axis is estimated.
TRIALS = 1024
#: Mean number of vectors that one task compares queries with; larger groups are split.
CELL_ROWS = 4096
#: Bits for one axis in the number of a cell.
_AXIS_BITS = 20


def _transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length must be a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2)
        x = x.reshape(len(x), -1)
        half *= 2
    return x / np.sqrt(x.shape[1])


def rotate(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """The vectors in a pseudo-random rotation.  Zeros fill them up to a width that is a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    for flips in np.random.default_rng(rotation).choice([-1.0, 1.0], (3, width)):
        x = _transform(x * flips)
    return x


def nearest_axis(rotated: np.ndarray) -> np.ndarray:
    """The nearest signed axis of each vector: i for the positive axis i, i + width for the negative one."""
    axis = np.abs(rotated).argmax(axis=1)
    return axis + rotated.shape[1] * (rotated[np.arange(len(axis)), axis] < 0)


def cells_of(vectors: np.ndarray) -> np.ndarray:
    """The cell of each vector (rows) in each table (columns): the table and two axes in one number."""
    cells = []
    for table in range(TABLES):
        first, second = (nearest_axis(rotate(vectors, 2 * table + i)) for i in (0, 1))
        cells.append((table << 2 * _AXIS_BITS) + (first << _AXIS_BITS) + second)
    return np.stack(cells, axis=1)


@lru_cache(maxsize=8)
def _directions(width: int, seed: int) -> np.ndarray:
    """Random directions of about unit length, one a row."""
    return np.random.default_rng(seed).normal(size=(TRIALS, width)) / np.sqrt(width)


def likely_cells(vector: np.ndarray, cosine: float, share: float, tables: int) -> Iterator[tuple[int, np.ndarray]]:
    """The fewest cells that hold a ``share`` of the neighbours at a ``cosine`` from a vector, in each of the first
    ``tables`` tables: (table and first axis in one number, second axes)."""
    unit = vector[None] / np.abs(vector).max()
    unit = unit / np.linalg.norm(unit)
    for table in range(tables):
        chances = []
        for i in (0, 1):
            own = rotate(unit, 2 * table + i)
            width = own.shape[1]
            axes = nearest_axis(cosine * own + np.sqrt(max(0.0, 1 - cosine**2)) * _directions(width, i))
            chances.append(np.bincount(axes, minlength=2 * width) / TRIALS)
        both = np.outer(*chances).ravel()
        possible = np.flatnonzero(both)
        order = possible[np.argsort(-both[possible], kind="stable")]
        chosen = order[: np.searchsorted(np.cumsum(both[order]), share) + 1]
        first, second = np.divmod(np.sort(chosen), 2 * width)
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        for axis, axes in zip(first[starts], np.split(second, starts[1:])):
            yield (table << _AXIS_BITS) + int(axis), axes


def _every_cell(vector: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """All cells of the first table, in the form of ``likely_cells``."""
    axes = np.arange(2 << max(0, len(vector) - 1).bit_length())
    return ((int(axis), axes) for axis in axes)


def _with_cells(vectors: DataFrame) -> DataFrame:
    """Adds ``cells``, the cells of each vector in all tables."""

    @F.pandas_udf("array<long>")
    def cells(column: pd.Series) -> pd.Series:
        out = np.empty(len(column), object)
        sizes = column.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for row, found in zip(rows, cells_of(np.stack(column.iloc[rows].to_list()).astype(np.float64))):
                out[row] = found
        return pd.Series(out)

    return vectors.withColumn("cells", cells("vector"))


def _open_cells(asked: DataFrame, share: float, tables: int, blocks: int) -> DataFrame:
    """One row per query, first axis and block of second axes that it looks into, with those ``axes``.  A query without
    a ``cosine`` looks into every cell of one table."""

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector, cosine in zip(batch["id"], batch["vector"], batch["cosine"]):
                known = np.isfinite(cosine)
                found = likely_cells(vector, min(cosine, 1.0), share, tables) if known else _every_cell(vector)
                rows = [
                    (query, vector, len(vector), cell, block, axes[axes % blocks == block])
                    for cell, axes in found
                    for block in np.unique(axes % blocks)
                ]
                yield pd.DataFrame(rows, columns=["id", "vector", "size", "cell", "block", "axes"])

    schema = "id long, vector array<double>, size int, cell long, block long, axes array<int>"
    # Each query becomes hundreds of rows, so even a few are spread over all tasks.  By the id itself Spark would keep
    # the few partitions that a join on it leaves.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = asked.select("id", "vector", "cosine").repartition(tasks, F.xxhash64("id"))
    return spread.mapInPandas(opened, schema)


def _search(known: DataFrame, asked: DataFrame, k: int, share: float, tables: int, blocks: int) -> DataFrame:
    """The k nearest vectors in each group of cells that a query opens: (query_id, vec_id, score, cosine).

    A group holds the cells of one first axis and one block of second axes.  Crowded groups are split by id."""
    axis = F.col("code").bitwiseAND((1 << _AXIS_BITS) - 1)
    index = known.select("id", "vector", F.explode(F.slice("cells", 1, tables)).alias("code")).select(
        "id",
        "vector",
        F.size("vector").alias("size"),
        F.shiftright("code", _AXIS_BITS).alias("cell"),
        F.pmod(axis, F.lit(blocks).cast("long")).alias("block"),
        axis.cast("int").alias("axis"),
    )
    keys = ["size", "cell", "block"]
    parts = index.groupBy(*keys).agg((1 + F.floor(F.count(F.lit(1)) / (2 * CELL_ROWS))).alias("parts"))
    split = index.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    spread = _open_cells(asked, share, tables, blocks).join(parts, keys)
    spread = spread.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def rank(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        if len(vectors) and len(queries):
            ids, second = vectors["id"].to_numpy(), vectors["axis"].to_numpy()
            x = np.stack(vectors["vector"].to_list()).astype(np.float64)
            lengths = np.linalg.norm(x, axis=1)
            opened = np.zeros(max(second.max(), queries["axes"].map(max).max()) + 1, bool)
            for query, vector, axes in zip(queries["id"], queries["vector"], queries["axes"]):
                opened[:] = False
                opened[axes] = True
                rows = np.flatnonzero(opened[second] & (ids != query))
                score = np.sqrt(((x[rows] - vector) ** 2).sum(axis=1))
                if len(rows) > k:
                    near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
                    rows, score = rows[near], score[near]
                order = np.lexsort((ids[rows], score))[:k]
                rows, score = rows[order], score[order]
                cosine = x[rows] @ vector / (lengths[rows] * np.linalg.norm(vector))
                found.append((np.full(len(rows), query), ids[rows], score, cosine))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score", "cosine"), map(np.concatenate, zip(*found)))))

    keys = [*keys, "part"]
    pairs = split.groupBy(*keys).cogroup(spread.groupBy(*keys))
    return pairs.applyInPandas(rank, "query_id long, vec_id long, score double, cosine double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    distinct = found.dropDuplicates(["query_id", "vec_id"])
    return distinct.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, the query's own id excluded:
    (query_id, rank, vec_id, score), ties to the smaller id.

    Every vector is indexed.  A query whose first look finds fewer than ``k`` vectors is compared with all of
    them.  Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers, take no part; neither do
    rows with a NULL id.  Of rows with one id the smallest vector counts.  Vectors are compared with those of the same
    length.  Of equal vectors only the ``k + 1`` smallest ids can be neighbours, so only those are indexed.
    """
    shared_dir(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return (
            df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = usable(vectors).withColumn("_copy", copy).filter(F.col("_copy") <= k + 1).drop("_copy")
    known = _with_cells(distinct).checkpoint()
    asked = usable(queries).checkpoint()
    width = known.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = min(2 * width, 1 + known.count() // (2 * width * CELL_ROWS))
    look = asked.withColumn("cosine", F.lit(FIRST_COSINE))
    first = _best(_search(known, look, k, FIRST_SHARE, 1, blocks), k).checkpoint()
    # The first look misses most neighbours, so the middle one of those it finds is about as far as the last true one.
    middle = F.min(F.when(F.col("rank") <= (k + 1) // 2, F.col("cosine")))
    reach = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.max("rank") == k, middle).alias("cosine"))
    share = 1 - (1 - RECALL) ** (1 / TABLES)
    more = _search(known, asked.join(reach, "id", "left"), k, share, TABLES, blocks)
    return _best(first.drop("rank").unionByName(more), k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched among all."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
