"""Tables of a fixed number of bits that tell tasks which numbers are in a set.

A number that is in the set is always found.  Others may be found too, the more of them the fuller the table is, so
callers must give right results with any superset.  However large the set, the table's size stays the same, and it
can go to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 26


def mark(rows: DataFrame, column: str) -> Broadcast:
    """The table of all values of a ``long`` column, on every executor.  Their lowest bits should be well spread."""
    place = F.col(column).bitwiseAND((1 << TABLE_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(31).cast("int"))
    words = rows.filter(F.col(column).isNotNull()).groupBy(F.shiftright(place, 5).alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()  # at most 2**21 rows
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return rows.sparkSession.sparkContext.broadcast(table)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit values the table holds."""
    place = values & np.uint64((1 << TABLE_BITS) - 1)
    return (table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 > 0
