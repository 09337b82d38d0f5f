"""Positions, ranks, running totals and previous values that survive hot keys.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task, and a window
without a partition sends the whole table to one task.  The helpers below instead
range-partition the rows on the full sort order, so each task receives an even slice,
work inside each slice, and then add small per-slice carry values (one row per slice,
or per slice and group) computed from a tiny aggregate.  A key holding a third of all
rows is thereby spread over many tasks.

Every ``order`` list must be a total order (end it with a unique column), so results do
not depend on how the input happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir

_SLICE = "__slice"


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _slices(df: DataFrame, order: Sequence[str | Column], slices: int | None) -> DataFrame:
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples the sort keys and cuts them into n even slices.  The
    # sample depends on the order rows arrive in, which a shuffle does not fix, so the
    # slice of each row is materialised once (checkpoint to the shared folder) and every
    # later branch reads the same assignment.
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *_names(order))
    return ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint()


def _with_carries(local: DataFrame, carries: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows with the carries of their slice and group, NULL where there are none; rows with NULL in the group columns
    form groups like others.  Only the first group of a slice can have begun in an earlier one, so ``carries``, which
    holds no other groups, has at most one row per slice and is broadcast safely."""
    keys = {c: f"__carry_key_{i}" for i, c in enumerate([_SLICE, *group])}
    carries = carries.withColumnsRenamed(keys)
    same = [local[c].eqNullSafe(carries[key]) for c, key in keys.items()]
    return local.join(F.broadcast(carries), same, "left").drop(*keys.values())


def with_position(
    df: DataFrame, order: Sequence[str | Column], name: str = "position", slices: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (ascending columns or
    ``Column.desc()`` expressions), without funnelling the table through one task.

    After the range shuffle each slice is sorted locally; ``monotonically_increasing_id``
    then numbers the rows of a slice consecutively (the slice id sits in its upper bits),
    so no second shuffle is needed.  The slice sizes form a table of one row per slice
    whose running sum gives each slice's offset.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _names(order)
    shared_dir(df.sparkSession)
    # Slice ids and in-slice numbers depend on the range sample and on row order, so they
    # are materialised once; the slice sizes and the final join read the same rows.
    local = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumns({_SLICE: F.spark_partition_id(), "__mono": F.monotonically_increasing_id()})
        .withColumn("__rn", F.col("__mono") - F.shiftleft(F.col(_SLICE).cast("long"), 33) + 1)
        .checkpoint()
    )
    sizes = local.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _SLICE,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    # One row per slice: a proven, small size bound, so broadcasting it is safe.
    return (
        local.join(F.broadcast(offsets), _SLICE)
        .withColumn(name, (F.col("__off") + F.col("__rn")).cast("long"))
        .drop(_SLICE, "__rn", "__off", "__mono")
    )


def with_running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: dict[str, str] | None = None,
    count_name: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add running totals within each group along ``order``.

    ``sums`` maps an output name to the column summed from the group's first row up to
    and including the current row; ``count_name`` adds the 1-based row number within the
    group.  A hot group is split across range slices; each slice's part is completed by
    the totals of the same group in earlier slices.
    """
    sliced = _slices(df, [*group, *order], slices)
    return running_in_slices(sliced, group, order, sums, count_name).drop(_SLICE)


def sliced_by(df: DataFrame, order: Sequence[str | Column], slices: int | None = None) -> DataFrame:
    """The rows cut into even slices along ``order``, for repeated calls of ``running_in_slices``."""
    return _slices(df, order, slices)


def running_in_slices(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: dict[str, str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """``with_running`` for rows that ``sliced_by`` has cut along ``group`` and ``order``.  Rows may have been dropped
    and columns changed since; the slices stay, so running totals that are needed again and again move no row
    to a new slice."""
    sums = dict(sums or {})
    group_cols = list(group)
    w = (
        Window.partitionBy(_SLICE, *group_cols)
        .orderBy(*_names(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_cols = {f"__loc_{k}": F.sum(v).over(w) for k, v in sums.items()}
    local_cols["__loc_n"] = F.count(F.lit(1)).over(w)
    local = sliced.withColumns(local_cols)
    slice_totals = sliced.groupBy(_SLICE, *group_cols).agg(
        *[F.sum(v).alias(f"__tot_{k}") for k, v in sums.items()],
        F.count(F.lit(1)).alias("__tot_n"),
    )
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carries = slice_totals.select(
        _SLICE,
        *group_cols,
        *[F.sum(f"__tot_{k}").over(before).alias(f"__carry_{k}") for k in sums],
        F.sum("__tot_n").over(before).alias("__carry_n"),
    ).filter(F.col("__carry_n").isNotNull())
    out = _with_carries(local, carries, group_cols)
    results = {
        k: F.col(f"__loc_{k}") + F.coalesce(F.col(f"__carry_{k}"), F.lit(0)).cast(local.schema[f"__loc_{k}"].dataType)
        for k in sums
    }
    if count_name:
        results[count_name] = F.col("__loc_n") + F.coalesce(F.col("__carry_n"), F.lit(0))
    drop = ["__loc_n", "__carry_n", *[f"__loc_{k}" for k in sums], *[f"__carry_{k}" for k in sums]]
    return out.withColumns(results).drop(*drop)


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add the ``value`` of the previous row of the same group along ``order`` (NULL for
    the group's first row), splitting hot groups across range slices.  ``order`` must
    be ascending columns."""
    group_cols = list(group)
    order_cols = _names(order)
    sliced = _slices(df, [*group_cols, *order], slices)
    w = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols)
    local = sliced.withColumns(
        {"__prev": F.lag(value).over(w), "__first": F.row_number().over(w) == 1, "__ord": F.struct(*order_cols)}
    )
    last_in_slice = local.groupBy(_SLICE, *group_cols).agg(F.max_by(value, "__ord").alias("__last"))
    # The previous slice holding the same group ends with the row just before this
    # slice's first row of the group.
    carries = last_in_slice.select(
        _SLICE, *group_cols, F.lag("__last").over(Window.partitionBy(*group_cols).orderBy(_SLICE)).alias("__carry")
    ).filter(F.col("__carry").isNotNull())
    out = _with_carries(local, carries, group_cols)
    return out.withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))).drop(
        _SLICE, "__prev", "__first", "__ord", "__carry"
    )
