"""Positions, running totals and previous values against a plain Python model, with a
hot key, ties broken by a unique column, and different slice counts."""

import random

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ordering import with_position, with_previous, with_running


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # About a third of all rows share group 7, the hot key.
        g = 7 if rnd.random() < 0.35 else rnd.randint(1, 40)
        rows.append((i, g, rnd.randint(0, 20), rnd.randint(-5, 50)))
    return rows


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_position_is_rank_in_total_order(spark, slices):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "id long, g long, t int, v int").repartition(5)
    got = {r["id"]: r["position"] for r in with_position(df, ["t", "id"], "position", slices).collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == expected


def test_position_descending_order(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "id long, g long, t int, v int")
    got = {r["id"]: r["p"] for r in with_position(df, [F.col("v").desc(), F.col("id")], "p", 4).collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[3], r[0])))}
    assert got == expected


@pytest.mark.parametrize("slices", [1, 4, 8])
def test_running_sums_within_groups(spark, slices):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id long, g long, t int, v int").repartition(3)
    out = with_running(df, ["g"], ["t", "id"], sums={"cum": "v"}, count_name="n", slices=slices).collect()
    got = {r["id"]: (r["cum"], r["n"]) for r in out}
    expected = {}
    for g in {r[1] for r in rows}:
        total, count = 0, 0
        for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0])):
            total += r[3]
            count += 1
            expected[r[0]] = (total, count)
    assert got == expected


@pytest.mark.parametrize("slices", [1, 5])
def test_previous_value_within_groups(spark, slices):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "id long, g long, t int, v int")
    got = {r["id"]: r["prev"] for r in with_previous(df, ["g"], ["t", "id"], "v", "prev", slices).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        prev = None
        for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0])):
            expected[r[0]] = prev
            prev = r[3]
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, g long, t int, v int")
    assert with_position(df, ["id"]).count() == 0
    assert with_running(df, ["g"], ["id"], sums={"c": "v"}, count_name="n").count() == 0


def test_ranks_stable_on_shuffled_input(spark):
    """Input coming out of a shuffle arrives in no fixed order; every branch of the
    ranking must still see the same slices."""
    rows = _rows(5, 2000)
    base = spark.createDataFrame(rows, "id long, g long, t int, v int")
    shuffled = base.groupBy("id", "g", "t").agg(F.sum("v").alias("v")).repartition(7, "t")
    out = with_running(shuffled, ["g"], [F.col("v").desc(), "id"], count_name="rank", slices=6)
    got = {r["id"]: r["rank"] for r in out.collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[1] == g), key=lambda r: (-r[3], r[0]))):
            expected[r[0]] = i + 1
    assert got == expected
    pos = {r["id"]: r["p"] for r in with_position(shuffled, ["t", "id"], "p", 6).collect()}
    assert pos == {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}


@pytest.mark.parametrize("slices", [1, 3])
def test_rows_without_a_group_form_a_group(spark, slices):
    df = spark.createDataFrame([(1, None, 5), (2, None, 6), (3, 7, 8)], "id long, g long, v int")
    running = with_running(df, ["g"], ["id"], sums={"cum": "v"}, count_name="n", slices=slices).collect()
    assert {r["id"]: (r["cum"], r["n"]) for r in running} == {1: (5, 1), 2: (11, 2), 3: (8, 1)}
    before = with_previous(df, ["g"], ["id"], "v", "prev", slices).collect()
    assert {r["id"]: r["prev"] for r in before} == {1: None, 2: 5, 3: None}
