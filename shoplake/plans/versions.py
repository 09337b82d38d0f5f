"""The difference between two versions of a table, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks that rows are dealt into by key.  Blocks with equal digests are not compared row by row.
BLOCKS = 4096


def _digests(table: DataFrame) -> DataFrame:
    """Size and digest of each block.  Sums do not depend on the order of rows, and repeated rows do not cancel out."""
    columns = [c for c in table.columns if c != "_block"]
    # The hash functions skip NULLs, so where they stand is hashed as well.
    nulls = [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(38,0)") for seed in (1, 2)]
    return table.groupBy("_block").agg(F.struct(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).alias("digest"))


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values, and rows that are gone: (key, change,
    changed_columns, the other columns).

    ``change`` is 'added', 'removed' or 'changed'.  Removed rows show their old values, others the new ones.
    ``changed_columns`` names what differs, in table order.  NULL equals NULL; text is compared exactly.  Both versions
    need the same columns and a key that no version repeats.
    """
    others = [c for c in new.columns if c != key]
    block = F.pmod(F.xxhash64(key), F.lit(BLOCKS)).alias("_block")
    old, new = (table.select(key, *others, block) for table in (old, new))
    before, after = _digests(old), _digests(new).withColumnRenamed("digest", "_new")
    differing = before.join(after, "_block", "full").filter(~F.col("digest").eqNullSafe(F.col("_new"))).select("_block")
    left, right = (
        table.join(F.broadcast(differing), "_block", "left_semi").select(F.col(key), F.struct(*others).alias(name))
        for table, name in ((old, "_old"), (new, "_new"))
    )  # the list of blocks is at most BLOCKS rows long
    pairs = left.join(right, key, "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    names = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in others]
    return pairs.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        key,
        change.alias("change"),
        F.when(change == "changed", F.array_compact(F.array(*names))).alias("changed_columns"),
        *[F.when(F.col("_new").isNull(), F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c) for c in others],
    )


def apply_diff(old: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """The new version of a table from the old one and the difference."""
    kept = old.join(diff.select(key), key, "left_anti").select(*old.columns)
    return kept.union(diff.filter(F.col("change") != "removed").select(*old.columns))
