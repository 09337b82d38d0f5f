"""Typed scans and safe writes of the shop tables.

Scans read under the declared schema, so Spark skips schema inference and the Parquet
reader prunes columns and pushes filters as usual.  Writes never replace an existing
location: a job that changes a table writes the new version to a new path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import SCHEMAS, STORED_TABLES
from shoplake.session import fresh_dir, table_path


#: Rows that one task sorts or groups at a time, about.
TASK_ROWS = 1 << 20


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it under another type."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema without inspecting the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the files of table ``name`` at ``path``.  A missing path is an empty table; files that cannot be
    read stop the job."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[name])


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _merged_schema(spark: SparkSession, paths: list[str]) -> T.StructType | None:
    """The schema that all files below ``paths`` share; None when a column has several types."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _check_files(spark: SparkSession, files: list[str], declared: T.StructType, name: str) -> None:
    """Halve a list of files that do not fit the declared schema until one is left, and name it."""
    while len(files) > 1:
        half = files[: len(files) // 2]
        try:
            merged = _merged_schema(spark, half)
            fits = merged is not None
            if fits:
                check_schema(merged, declared, name)
        except SchemaMismatch:
            fits = False
        files = files[len(half) :] if fits else half
    check_schema(spark.read.parquet(files[0]).schema, declared, f"{name} ({files[0]})")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table after checking the stored schema of all its files against the declared one.

    Tasks read the Parquet footers only; a column stored under another type in any file stops the scan, and the
    error names the file.  A column that only some files lack reads as NULL in their rows.  The rows are returned
    unchanged, repeated rows included, with the declared columns in the declared order.
    """
    declared, path = SCHEMAS[name], table_path(root, name)
    merged = _merged_schema(spark, [path])
    if merged is None:
        _check_files(spark, sorted(read_table(spark, root, name).inputFiles()), declared, name)
        raise SchemaMismatch(f"{name}: files differ in their column types")
    check_schema(merged, declared, name)
    return read_table(spark, root, name)


def typed_table_scan_job(spark: SparkSession, root: str, name: str = "shop_purchase") -> DataFrame:
    """Scan one of the ten tables under its declared schema, failing on a mismatch."""
    return scan_table(spark, root, name)


class ShopTables(Mapping):
    """The shop tables under one root, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] = STORED_TABLES):
        self._spark = spark
        self._root = root
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names and name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def shop_tables(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables(spark, root)


def task_count(spark: SparkSession, rows: int) -> int:
    """How many parts hold about ``TASK_ROWS`` of ``rows`` rows each, or as many parts as the session's shuffles have.

    Spark sizes the parts of a shuffle by their compressed bytes, and a few MB can hold millions of ids, which take
    many times that in a sort.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS + 1)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """The rows dealt to ``task_count`` tasks by ``keys``; a shuffle of so few ``rows`` that one task can hold them is
    left to Spark.  Give frames that are to be joined the same ``rows``, so that they are dealt alike."""
    return df if rows <= TASK_ROWS else df.repartition(task_count(df.sparkSession, rows), *keys)


def distinct_lines(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """Order lines with repeated export copies removed; ``rows`` is their number, if known.

    Copies share every column, so one row per purchase_item_id is kept.  The shuffle is on
    the line id, which spreads evenly even when a product or order is very hot.
    """
    # Counting a stored table reads only the footers of its files.
    rows = lines.count() if rows is None else rows
    return dealt(lines, rows, "purchase_item_id").dropDuplicates(["purchase_item_id"])


def write_new(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Write a table to a location that must not exist yet; return the path."""
    writer = df.write.mode("errorifexists")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a new folder below the shared one and read back, for jobs that work in rounds.

    A checkpoint keeps Spark's size estimate, which multiplies at every join: over rounds of joins its digits
    double each time, until planning takes minutes and fills the driver.  Files have the size they have.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, fresh_dir(df.sparkSession, label)))


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    sort_by: Iterable[str] = (),
    partition_exprs: Mapping[str, F.Column] | None = None,
) -> str:
    """Lay a table out for its lookup columns: directory partitions plus sorted files.

    ``partition_exprs`` adds derived partition columns (such as year and month of a date).
    Rows are range-partitioned on the partition and sort columns so each task writes a
    few large, internally sorted files; files of a partition then cover narrow key ranges
    and Parquet min/max statistics let later filters skip them.
    """
    part_cols = list(partition_by)
    if partition_exprs:
        df = df.withColumns(dict(partition_exprs))
        part_cols += [c for c in partition_exprs if c not in part_cols]
    sort_cols = list(sort_by)
    keys = part_cols + sort_cols
    if keys:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_new(df, path, part_cols)


def latest_purchase_time(spark: SparkSession, root: str) -> dt.datetime:
    """The newest stored purchase time: the default 'now' of date-relative reports."""
    row = read_table(spark, root, "shop_purchase").agg(F.max("purchase_date").alias("t")).first()
    return row["t"] if row and row["t"] is not None else dt.datetime(1970, 1, 1)
