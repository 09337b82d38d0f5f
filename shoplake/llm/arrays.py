"""Column expressions over long arrays whose cost grows with their length, not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once however often it occurs in lambdas."""
    return F.transform(F.array(value), use)[0]


def starts(lengths: Column) -> Column:
    """For each of some lengths laid end to end, where it begins: the sum of those before it.

    Sums of whole blocks come first, so that no sum runs over more than a block."""

    def total(items: Column, first: Column, count: Column) -> Column:
        places = F.sequence(first, first + F.greatest(count, F.lit(1)) - 1)
        summed = F.aggregate(places, F.lit(0), lambda a, i: a + F.coalesce(F.get(items, i), F.lit(0)))
        return F.when(count > 0, summed).otherwise(0)

    def blocks(own: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(own) - 1, F.lit(0)), F.lit(_BLOCK))
        return F.transform(firsts, lambda at: total(own, at, F.lit(_BLOCK)))

    def before(sums: Column) -> Column:
        return F.transform(sums, lambda _, i: total(sums, F.lit(0), i))

    def placed(own: Column, blocks_before: Column) -> Column:
        def start(_: Column, i: Column) -> Column:
            inside = i % _BLOCK
            return F.get(blocks_before, (i / _BLOCK).cast("int")) + total(own, i - inside, inside)

        return F.transform(own, start)

    return once(lengths, lambda own: once(once(blocks(own), before), lambda sums: placed(own, sums)))
