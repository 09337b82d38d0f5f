"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import stored


def _roots(edges: DataFrame) -> DataFrame:
    """Point each vertex at its smallest neighbour (or itself) and follow the pointers to their
    end: (vertex, component).  Pointers never lead to a larger id, so they end, and each jump
    doubles the distance covered."""
    labels = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.least(F.first("src"), F.min("dst")).alias("component")
    )
    labels = stored(labels, "components")
    while True:
        target = labels.select(F.col("vertex").alias("component"), F.col("component").alias("_next"))
        jumped = labels.join(target, "component").select(
            "vertex", F.col("_next").alias("component"), (F.col("_next") != F.col("component")).alias("_moved")
        )
        jumped = stored(jumped, "components")
        labels = jumped.drop("_moved")
        if jumped.filter("_moved").isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of the edge list (src, dst) with the smallest vertex id of its component:
    (vertex, component).  Edges may be given in one direction or both, repeated, or from a vertex
    to itself; an edge with a NULL end is ignored.

    Every round merges each vertex with its smallest neighbours, then goes on with the graph of the
    merged vertices only.  That graph has at most half as many connected vertices, so finished
    components drop out and the number of rounds grows with the logarithm of the graph.  Each round
    is stored below the shared checkpoint folder, so a lost executor costs that round only.
    """
    ends = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")).dropna()
    current = ends.union(ends.select("dst", "src")).distinct()
    current = stored(current, "components")
    rounds = []
    while True:
        rounds.append(_roots(current))
        src = rounds[-1].select(F.col("vertex").alias("src"), F.col("component").alias("_src"))
        dst = rounds[-1].select(F.col("vertex").alias("dst"), F.col("component").alias("_dst"))
        merged = current.join(src, "src").join(dst, "dst").filter("_src != _dst")
        merged = merged.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct()
        current = stored(merged, "components")
        if current.isEmpty():
            return reduce(_through, reversed(rounds))


def _through(final: DataFrame, earlier: DataFrame) -> DataFrame:
    """Carry the labels of an earlier round on to the components found later."""
    later = final.select(F.col("vertex").alias("component"), F.col("component").alias("_final"))
    return earlier.join(later, "component", "left").select(
        "vertex", F.coalesce("_final", "component").alias("component")
    )
