"""Find people of another list among the stored customers, in spite of misspelt names and addresses.

A misspelt letter hits one word.  Two records of a person therefore agree on one of the two names, on the house number,
on the state, and on all other words of the address but one.  Only records that agree so far are compared letter by
letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import ustrip

#: Letters that two spellings of a name or an address may differ by.
MOST_CHANGES = 2
_COMPARED = ("first_name", "last_name", "address", "city", "state", "zip_code")


def _records(people: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct record, in lower case and without surrounding white space, with its smallest id.  Records
    without both names and an address are left out."""
    fields = [F.lower(ustrip(c)).alias(c) for c in _COMPARED]
    rows = people.select(F.col(id_col), *fields).filter("first_name != '' AND last_name != '' AND address != ''")
    return rows.groupBy(*_COMPARED).agg(F.min(id_col).alias(id_col))


def _blocks(first: Column, last: Column, address: Column, state: Column) -> Column:
    """Hashes of the state and one name with the address less one word that has letters, for each choice of both."""
    words = F.split(address, r"\s+")

    def without(name: Column, side: int) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).rlike(r"\p{L}"))
        left_out = F.transform(places, lambda i: F.array_join(F.filter(words, lambda _, j: i != j), " "))
        return F.transform(left_out, lambda rest: F.xxhash64(F.lit(side), name, F.coalesce(state, F.lit("")), rest))

    return F.array_distinct(F.concat(without(first, 0), without(last, 1)))


def probable_same_customers(stored: DataFrame, second: DataFrame) -> DataFrame:
    """For each entry of the list ``second`` the stored customer it most probably is: (second_id, customer_id).

    Both lists have names, address, city, state and zip code.  Names and addresses must agree but for ``MOST_CHANGES``
    letters each; among several such customers the fewest changes decide, then equal zip code, city and state.  Entries
    without a likely customer, or without both names and an address, give no row.  Customers with equal records cannot be
    told apart: the smallest id stands for them, so that no group of namesakes makes many pairs.
    """
    known, asked = _records(stored, "customer_id"), second.select("second_id", *_COMPARED)
    asked = asked.select("second_id", *[F.lower(ustrip(c)).alias(c) for c in _COMPARED])
    block = _blocks(F.col("first_name"), F.col("last_name"), F.col("address"), F.col("state"))
    left = asked.select("second_id", F.struct(*_COMPARED).alias("a"), F.explode(block).alias("block"))
    right = known.select("customer_id", F.struct(*_COMPARED).alias("b"), F.explode(block).alias("block"))
    name = F.levenshtein(F.concat_ws(" ", "a.first_name", "a.last_name"), F.concat_ws(" ", "b.first_name", "b.last_name"))
    address = F.levenshtein("a.address", "b.address")
    agreed = [F.coalesce((F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int"), F.lit(0)) for c in ("zip_code", "city", "state")]
    rank = F.struct((name + address).alias("changes"), (agreed[0] + agreed[1] + agreed[2]).alias("other"), "customer_id")
    return (
        left.join(right, "block")
        .filter((name <= MOST_CHANGES) & (address <= MOST_CHANGES))
        .groupBy("second_id")
        .agg(F.min(rank).alias("best"))
        .select("second_id", "best.customer_id")
    )
